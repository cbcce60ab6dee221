"""DataFrame operators of the billing pipeline.

Each operator is a pure function from DataFrames to a DataFrame built from
built-in expressions, so Catalyst can push filters into scans, prune columns
and plan partial aggregation.
"""

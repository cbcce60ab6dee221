"""Stored tables and landed files.

``tables`` holds the hour-partitioned Parquet stores (ledger, hourly and
month-to-date usage, quarantine); ``jsonl`` reads and lands the raw JSONL log.
"""

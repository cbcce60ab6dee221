"""Structured Streaming over the landed JSONL log.

Streams read new files with a declared schema, keep their progress in a
checkpoint and run with ``availableNow`` triggers: each run processes what
has landed and stops, as an hourly schedule would.
"""

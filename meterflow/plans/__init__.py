"""Batch jobs: one billing run per ingestion window, replays, backfills and reports."""

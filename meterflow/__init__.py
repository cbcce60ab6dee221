"""meterflow: incremental billing of metered water usage on Spark.

Meters send readings late, out of order and more than once. meterflow admits
them against lateness and clock-drift bounds, deduplicates them into an
insert-only ledger keyed by recording hour, and maintains hourly usage and
month-to-date totals per customer whose last value in a month is the bill.
Every step is a DataFrame transformation; the jobs in ``meterflow.plans`` and
``meterflow.streaming`` compose them into batch runs, replays and streams.
"""

from meterflow.model import (
    CUMULATIVE_SCHEMA,
    HOURLY_SCHEMA,
    LEDGER_SCHEMA,
    RAW_SCHEMA,
    READING_SCHEMA,
)

__all__ = [
    "CUMULATIVE_SCHEMA",
    "HOURLY_SCHEMA",
    "LEDGER_SCHEMA",
    "RAW_SCHEMA",
    "READING_SCHEMA",
]

"""Schemas, admission bounds and reason codes shared by every job.

All times are UTC instants. An hour label is ``yyyy-MM-dd-HH`` text, so text
order is time order; a month label is ``yyyy-MM``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

HOUR_FORMAT = "yyyy-MM-dd-HH"

# A delivery is admitted when T - LATENESS <= recording_time <= T + DRIFT_LIMIT,
# where T is the start of its ingestion hour: meters buffer up to 7 days while
# offline, and a meter clock may run up to 5 minutes past the hour's end.
LATENESS_DAYS = 7
DRIFT_LIMIT_MINUTES = 65

# The event-time watermark delay of the reading stream. It exceeds the widest
# span of admitted recording times within one ingestion hour (7 days and 65
# minutes), so no admitted reading is ever late for it.
STREAM_WATERMARK = "170 hours"

# Reasons a delivery is refused, in the order they are tested.
REJECT_REASONS = (
    "bad_label",
    "broken",
    "missing_record_id",
    "missing_customer_id",
    "missing_recording_time",
    "bad_volume",
    "too_late",
    "future",
)

# Among deliveries of one reading, the survivor is the smallest by these
# columns in order (nulls first): the earliest arrival wins, then the rest of
# the payload breaks ties so that the choice never depends on file order.
SURVIVOR_ORDER = (
    "ingestion_hour",
    "recording_time",
    "usage_gallons",
    "customer_id",
    "meter_id",
)

READING_FIELDS = ("meter_id", "customer_id", "recording_time", "usage_gallons", "record_id")

READING_SCHEMA = StructType(
    [
        StructField("meter_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("recording_time", TimestampType()),
        StructField("usage_gallons", DoubleType()),
        StructField("record_id", StringType()),
    ]
)

# A landed reading: the five fields plus the ingestion hour taken from its folder.
RAW_SCHEMA = StructType(READING_SCHEMA.fields + [StructField("ingestion_hour", StringType())])

LEDGER_SCHEMA = StructType(READING_SCHEMA.fields + [StructField("recording_hour", StringType())])

HOURLY_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("recording_hour", StringType()),
        StructField("total_usage_gallons", DoubleType()),
    ]
)

CUMULATIVE_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("recording_hour", StringType()),
        StructField("cumulative_usage_gallons", DoubleType()),
    ]
)

LEDGER_KEY = ("recording_hour", "record_id")

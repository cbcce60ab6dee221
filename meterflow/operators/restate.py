"""What an ingestion window forces to be restated.

A run re-aggregates the recording hours its admitted readings touch and
restates the month-to-date totals from the earliest of them to the end of
the latest one's month. These operators compute those ranges for every
ingestion hour at once, as if each hour were run as its own window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import month_end_label, month_of, month_start_label, parse_hour_label
from meterflow.operators.admission import admitted, with_recording_hour


def _admitted_by_ingestion_hour(raw: DataFrame) -> DataFrame:
    return with_recording_hour(admitted(raw)).select("ingestion_hour", "recording_hour")


def touched_range(raw: DataFrame) -> DataFrame:
    """Per parsing ingestion hour: the smallest and largest admitted recording hour.

    Counted before deduplication, so a rerun finds the same range as the run
    it repeats. ``hours_restated`` counts the hours from ``lo_hour`` to
    ``hi_hour`` inclusive; both are null when nothing is admitted.
    """
    hours = (
        raw.select("ingestion_hour")
        .where(parse_hour_label(F.col("ingestion_hour")).isNotNull())
        .distinct()
    )
    ranges = _admitted_by_ingestion_hour(raw).groupBy("ingestion_hour").agg(
        F.min("recording_hour").alias("lo_hour"),
        F.max("recording_hour").alias("hi_hour"),
        F.count(F.lit(1)).alias("admitted_rows"),
    )
    span = (
        F.unix_timestamp(parse_hour_label(F.col("hi_hour")))
        - F.unix_timestamp(parse_hour_label(F.col("lo_hour")))
    ) / 3600 + 1
    return (
        hours.join(ranges, "ingestion_hour", "left")
        .select(
            "ingestion_hour",
            "lo_hour",
            "hi_hour",
            span.cast("bigint").alias("hours_restated"),
            F.coalesce(F.col("admitted_rows"), F.lit(0)).cast("bigint").alias("admitted_rows"),
        )
    )


def affected_months(raw: DataFrame) -> DataFrame:
    """Per ingestion hour, the months whose running totals its admitted readings restate."""
    return (
        _admitted_by_ingestion_hour(raw)
        .withColumn("usage_month", month_of(F.col("recording_hour")))
        .groupBy("ingestion_hour", "usage_month")
        .agg(F.count(F.lit(1)).alias("admitted_rows"))
    )


def recompute_horizon(raw: DataFrame, stored_ledger: DataFrame) -> DataFrame:
    """Per ingestion hour: its newest admitted hour and the later of it and the newest stored hour.

    This is the horizon a run would take from stored state. Batch runs in this
    library take theirs from the input alone (see ``month_end_label``), which
    stays right when a crash has lost the newest stored hour.
    """
    # One value: the newest stored hour, folded into the plan as a literal.
    newest_stored = stored_ledger.agg(F.max("recording_hour")).first()[0]
    hours = (
        raw.select("ingestion_hour")
        .where(parse_hour_label(F.col("ingestion_hour")).isNotNull())
        .distinct()
    )
    hi = _admitted_by_ingestion_hour(raw).groupBy("ingestion_hour").agg(
        F.max("recording_hour").alias("hi_hour")
    )
    return hours.join(hi, "ingestion_hour", "left").select(
        "ingestion_hour",
        "hi_hour",
        F.greatest(F.col("hi_hour"), F.lit(newest_stored).cast("string")).alias("horizon_hour"),
    )


def month_context(hourly: DataFrame, lo: str, hi: str) -> DataFrame:
    """Hourly rows of every month the range ``[lo, horizon]`` touches, from month start.

    The horizon is the last hour of ``hi``'s month. The month filter is a
    literal label range, so it reaches the scan and prunes hour partitions.
    """
    horizon = month_end_label(hi)
    in_range = hourly.where(
        (F.col("recording_hour") >= month_start_label(lo)) & (F.col("recording_hour") <= horizon)
    ).withColumn("usage_month", month_of(F.col("recording_hour")))
    months = (
        in_range.where(F.col("recording_hour") >= lo).select("usage_month").distinct()
    )
    # At most one row per calendar month between lo and the horizon.
    return in_range.join(F.broadcast(months), "usage_month", "left_semi").select(
        "customer_id", "recording_hour", "total_usage_gallons", "usage_month"
    )

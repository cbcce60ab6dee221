"""Windowing, validation and admission of raw deliveries.

A delivery is one landed line: the five reading fields plus the
``ingestion_hour`` label of the folder it arrived in. Its ingestion time T is
the start of that hour. Admission keeps deliveries recorded no more than
7 days before T and no more than 65 minutes after it, measured per row from
its own ingestion hour.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions import floor_hour_label, hour_label, is_finite, parse_hour_label, utc
from meterflow.model import DRIFT_LIMIT_MINUTES, LATENESS_DAYS, READING_FIELDS

T = "ingestion_time"


def _instant(bound: datetime | str) -> datetime:
    """The time a window bound names, in UTC; an hour label is the start of its hour."""
    if isinstance(bound, str):
        if bound[10:11] == "-":
            return datetime.strptime(bound, "%Y-%m-%d-%H")
        bound = datetime.fromisoformat(bound)
    return utc(bound)


def window_labels(start: datetime | str, end: datetime | str) -> tuple[str, str]:
    """Floor both bounds of an ingestion window to hour labels.

    A window ending before it starts is a scheduling error, not an empty run.
    """
    start_label, end_label = floor_hour_label(start), floor_hour_label(end)
    if end_label < start_label or _instant(end) < _instant(start):
        raise ValueError(f"ingestion window ends before it starts: {start} > {end}")
    return start_label, end_label


def ingestion_window(df: DataFrame, start: datetime | str, end: datetime | str) -> DataFrame:
    """Deliveries with ``start <= ingestion_hour < end`` as text, bounds floored to the hour."""
    start_label, end_label = window_labels(start, end)
    return df.where((F.col("ingestion_hour") >= start_label) & (F.col("ingestion_hour") < end_label))


def with_ingestion_time(df: DataFrame) -> DataFrame:
    """Add ``ingestion_time``: the start of the ingestion hour, null for a malformed label."""
    return df.withColumn(T, parse_hour_label(F.col("ingestion_hour")))


def _not_too_late(t: Column) -> Column:
    return F.col("recording_time") >= t - F.make_dt_interval(F.lit(LATENESS_DAYS))


def _not_future(t: Column) -> Column:
    return F.col("recording_time") <= t + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(DRIFT_LIMIT_MINUTES)
    )


def drop_late(df: DataFrame) -> DataFrame:
    """Keep deliveries recorded at most 7 days before their ingestion hour started."""
    t = parse_hour_label(F.col("ingestion_hour"))
    return df.where(F.coalesce(_not_too_late(t), F.lit(False)))


def drop_future(df: DataFrame) -> DataFrame:
    """Keep deliveries recorded at most 65 minutes after their ingestion hour started."""
    t = parse_hour_label(F.col("ingestion_hour"))
    return df.where(F.coalesce(_not_future(t), F.lit(False)))


def reject_reason() -> Column:
    """The first reason a delivery is refused, or null when it is admitted.

    A null ``meter_id`` and zero or negative volumes are billed like any other
    reading; they are not reasons.
    """
    t = parse_hour_label(F.col("ingestion_hour"))
    any_field = F.col(READING_FIELDS[0]).isNotNull()
    for c in READING_FIELDS[1:]:
        any_field = any_field | F.col(c).isNotNull()
    return (
        F.when(t.isNull(), "bad_label")
        .when(~any_field, "broken")
        .when(F.col("record_id").isNull(), "missing_record_id")
        .when(F.col("customer_id").isNull(), "missing_customer_id")
        .when(F.col("recording_time").isNull(), "missing_recording_time")
        .when(~is_finite(F.col("usage_gallons")), "bad_volume")
        .when(~_not_too_late(t), "too_late")
        .when(~_not_future(t), "future")
    )


def with_reject_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: why the delivery is refused, null when admitted."""
    return df.withColumn("reason", reject_reason())


def quarantine(df: DataFrame) -> DataFrame:
    """Every refused delivery, repeats included, with all its columns and its reason."""
    return with_reject_reason(df).where(F.col("reason").isNotNull())


def admitted(df: DataFrame) -> DataFrame:
    """Valid deliveries within the lateness and drift bounds of their ingestion hour."""
    return with_reject_reason(df).where(F.col("reason").isNull()).drop("reason")


def with_recording_hour(df: DataFrame) -> DataFrame:
    """Re-key by event time: add the label of the hour holding ``recording_time``."""
    return df.withColumn("recording_hour", hour_label(F.col("recording_time")))


def admit_readings(df: DataFrame) -> DataFrame:
    """Admitted deliveries, repeats included, keyed by recording hour."""
    return with_recording_hour(admitted(df)).select(
        *READING_FIELDS, "ingestion_hour", "recording_hour"
    )

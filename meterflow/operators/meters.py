"""What a meter's stored readings tell when set against each other, and against who holds the meter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import exact_sum, month_of


def double_billed(ledger: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Pairs of readings of one meter with equal volume, less than ``within_seconds`` apart.

    A reading that reached the server by two ways has two record ids and is billed
    twice. Readings are joined by meter, volume and time bucket; the earlier one also
    looks into the next bucket, so no pair is lost at an edge and none is found twice.
    Readings without a meter or with a volume of zero are left out.
    """
    used = ledger.where("meter_id IS NOT NULL AND usage_gallons != 0")
    bucket = F.floor(F.unix_seconds("recording_time") / within_seconds)
    side = lambda name: (F.col("record_id").alias(f"{name}_record_id"), F.col("recording_time").alias(f"{name}_recording_time"))
    first = used.select("meter_id", "usage_gallons", *side("first"), F.explode(F.array(bucket, bucket + 1)).alias("bucket"))
    second = used.select("meter_id", "usage_gallons", *side("second"), bucket.alias("bucket"))
    a, b = F.col("first_recording_time"), F.col("second_recording_time")
    later = (a < b) | ((a == b) & (F.col("first_record_id") < F.col("second_record_id")))
    close = F.unix_micros(b) - F.unix_micros(a) < within_seconds * 1_000_000
    return (
        first.join(second, ["meter_id", "usage_gallons", "bucket"])
        .where(later & close & (F.col("first_record_id") != F.col("second_record_id")))
        .select("meter_id", "first_record_id", a, "second_record_id", b, "usage_gallons")
    )


def outages(ledger: DataFrame, hours: int = 24) -> DataFrame:
    """Gaps of more than ``hours`` hours between successive readings of a meter.

    Only the first and last reading of each recording hour can border on such a gap,
    so readings are reduced to those before a meter's hours are put in order.
    """
    ends = (
        ledger.where("meter_id IS NOT NULL")
        .groupBy("meter_id", "recording_hour")
        .agg(F.min("recording_time").alias("first_after"), F.max("recording_time").alias("last"))
    )
    before = F.lag("last").over(Window.partitionBy("meter_id").orderBy("recording_hour"))
    gap = (F.unix_micros("first_after") - F.unix_micros("last_before")) / 3_600_000_000
    return (
        ends.withColumn("last_before", before)
        .select("meter_id", "last_before", "first_after", gap.alias("gap_hours"))
        .where(F.col("gap_hours") > hours)
    )


def holdings(assignments: DataFrame) -> DataFrame:
    """From when until when each customer holds a meter; the last holding is open.

    Of entries for one meter and instant, the one made last counts.
    """
    holder = F.max_by("customer_id", "assignment_id").alias("holder_customer_id")
    entries = assignments.groupBy("meter_id", "effective_from").agg(holder)
    next_from = F.lead("effective_from").over(Window.partitionBy("meter_id").orderBy("effective_from"))
    return entries.withColumn("effective_until", next_from)


def billed_to_others(ledger: DataFrame, assignments: DataFrame) -> DataFrame:
    """Usage billed to a customer who didn't hold the meter when it was recorded, by month."""
    held = (F.col("recording_time") >= F.col("effective_from")) & (
        F.col("effective_until").isNull() | (F.col("recording_time") < F.col("effective_until"))
    )
    return (
        ledger.join(holdings(assignments), "meter_id")
        .where(held & (F.col("customer_id") != F.col("holder_customer_id")))
        .groupBy(
            "meter_id",
            F.col("customer_id").alias("billed_customer_id"),
            "holder_customer_id",
            month_of(F.col("recording_hour")).alias("usage_month"),
        )
        .agg(F.count(F.lit(1)).alias("readings"), exact_sum(F.col("usage_gallons")).alias("usage_gallons"))
    )

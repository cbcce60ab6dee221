"""What an open bill will grow to, judged by how late earlier readings came."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions import exact_sum, parse_hour_label


def _hours(start: Column, end: Column) -> Column:
    return ((F.unix_seconds(end) - F.unix_seconds(start)) / 3600).cast("int")


def arrived_shares(sent: DataFrame, first: str, end: str) -> list[float]:
    """The share of readings that had arrived 0, 1, 2, ... hours after the start of their recording hour.

    ``sent`` holds stored readings with the ``ingestion_hour`` that delivered them; those
    of the recording hours ``first <= h < end`` are counted. From the end of the list on
    all have arrived. Admission bounds the delay, so the list has at most 170 entries.
    """
    delay = _hours(parse_hour_label(F.col("recording_hour")), parse_hour_label(F.col("ingestion_hour")))
    known = sent.where((F.col("recording_hour") >= first) & (F.col("recording_hour") < end))
    counts = {r.delay: r["count"] for r in known.groupBy(delay.alias("delay")).count().collect()}
    total = sum(counts.values())
    ages = range(max(counts, default=-1) + 1)
    return [sum(n for late, n in counts.items() if late < age) / total for age in ages]


def expected_bills(sent: DataFrame, opening: DataFrame, month: str, cutoff: str, shares: list[float]) -> DataFrame:
    """Each customer's bill of ``month`` at ``cutoff``, and what it is expected to become.

    A volume recorded ``a`` hours before the cut-off stands for all that was used then,
    of which a share has arrived by now: it is divided by ``shares[a]`` (see
    ``arrived_shares``), unless that share is zero or unknown. Readings of the ``opening``
    ledger are complete and count as they are.
    """
    usage = sent.select("customer_id", "recording_hour", "usage_gallons", F.lit(True).alias("growing")).unionByName(
        opening.select("customer_id", "recording_hour", "usage_gallons", F.lit(False).alias("growing"))
    )
    hourly = (
        usage.where(F.col("recording_hour").startswith(month))
        .groupBy("customer_id", "recording_hour", "growing")
        .agg(exact_sum(F.col("usage_gallons")).alias("usage_gallons"))
    )
    age = _hours(parse_hour_label(F.col("recording_hour")), parse_hour_label(F.lit(cutoff)))
    share = F.get(F.lit(shares or [1.0]), F.greatest(age, F.lit(0)))
    arrived = F.when(F.col("growing") & (share > 0), share).otherwise(1.0)
    return hourly.groupBy("customer_id").agg(
        exact_sum(F.col("usage_gallons")).alias("billed_usage_gallons"),
        F.sum(F.col("usage_gallons") / arrived).alias("expected_usage_gallons"),
    )

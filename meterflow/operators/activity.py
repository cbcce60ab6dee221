"""How many customers were active lately, from summaries that can be combined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Registers of a sketch, as a power of two: estimates are off by about 0.4 % (one standard deviation).
SKETCH_SIZE = 16


def hourly_activity(ledger: DataFrame) -> DataFrame:
    """Per recording hour: the number of ``readings`` and a sketch of their distinct ``customers``.

    A sketch takes at most 64 KB however many customers there are. An hour whose ledger
    rows changed can be summarised again by itself.
    """
    # Hashed first, as sketches leave out an empty id.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_SIZE)
    return ledger.groupBy("recording_hour").agg(sketch.alias("customers"), F.count(F.lit(1)).alias("readings"))


def active_customers(activity: DataFrame, days: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Estimated distinct customers in the ``days`` days up to and with each day, from ``hourly_activity``.

    One row per UTC day with readings: ``usage_day``, ``customers_<n>_day(s)`` for each
    of ``days``, and the exact number of ``readings``. Hours are combined into days
    first, so a summary is sent on once for each day of the longest range.
    """
    daily = activity.groupBy(F.to_date(F.substring("recording_hour", 1, 10)).alias("day")).agg(
        F.hll_union_agg("customers").alias("customers"), F.sum("readings").alias("readings")
    )
    ahead = daily.select("*", F.explode(F.sequence(F.lit(0), F.lit(max(days) - 1))).alias("age"))
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("customers")))).cast("double")
        .alias(f"customers_{n}_day{'s' if n > 1 else ''}")
        for n in days
    ]
    readings = F.sum(F.when(F.col("age") == 0, F.col("readings"))).alias("readings")
    return (
        ahead.groupBy(F.date_format(F.date_add("day", F.col("age")), "yyyy-MM-dd").alias("usage_day"))
        .agg(*estimates, readings)
        .where("readings IS NOT NULL")
    )

"""Hourly usage, month-to-date totals and monthly bills.

Totals are exact decimal sums of volumes. The month-to-date window is
partitioned by customer and month, so one window partition holds at most
744 hourly rows however large the customer is.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import beyond_exact, exact, exact_sum, month_of, next_month_start
from meterflow.model import LATENESS_DAYS
from meterflow.operators.admission import admit_readings
from meterflow.operators.ledger import LEDGER_COLUMNS, dedup_readings


def hourly_usage(ledger: DataFrame) -> DataFrame:
    """Usage per customer and recording hour across all meters; empty hours get no row."""
    return ledger.groupBy("customer_id", "recording_hour").agg(
        exact_sum(F.col("usage_gallons")).alias("total_usage_gallons")
    )


def meter_hourly_usage(ledger: DataFrame) -> DataFrame:
    """Usage and reading count per meter and recording hour; a null meter is its own group."""
    return ledger.groupBy("customer_id", "meter_id", "recording_hour").agg(
        F.count(F.lit(1)).alias("readings"),
        exact_sum(F.col("usage_gallons")).alias("total_usage_gallons"),
    )


def _month_window() -> Window:
    return (
        Window.partitionBy("customer_id", "usage_month")
        .orderBy("recording_hour")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def month_to_date(hourly: DataFrame) -> DataFrame:
    """Add ``cumulative_usage_gallons``: the running total within each calendar month."""
    running = exact_sum(F.col("total_usage_gallons"), _month_window())
    return (
        hourly.withColumn("usage_month", month_of(F.col("recording_hour")))
        .withColumn("cumulative_usage_gallons", running)
        .drop("usage_month")
    )


def carry_forward(hourly: DataFrame, lo: str, seed: DataFrame | None = None) -> DataFrame:
    """Month-to-date totals from hour ``lo`` on, seeded with the last total before ``lo``.

    ``seed`` holds month-to-date rows (``customer_id``, ``recording_hour``,
    ``cumulative_usage_gallons``); by default it is computed from the hourly
    rows of ``lo``'s month before ``lo``. Each customer's seed is its total at
    its last hour before ``lo`` in that month, or 0; later months restart at 0.
    """
    total = F.col("total_usage_gallons")
    month_start = lo[:7] + "-01-00"
    before = (F.col("recording_hour") >= month_start) & (F.col("recording_hour") < lo)
    if seed is None:
        seeds = (
            hourly.where(before)
            .groupBy("customer_id")
            .agg(F.sum(exact(total)).alias("_seed"), F.sum(beyond_exact(total)).alias("_seed_rest"))
        )
    else:
        seeds = (
            seed.where(before)
            .groupBy("customer_id")
            .agg(F.max_by("cumulative_usage_gallons", "recording_hour").alias("_last"))
            .select("customer_id", exact(F.col("_last")).alias("_seed"), beyond_exact(F.col("_last")).alias("_seed_rest"))
        )
    suffix = hourly.where(F.col("recording_hour") >= lo).withColumn(
        "usage_month", month_of(F.col("recording_hour"))
    )
    zero, month = F.lit(0), _month_window()

    def since_start(seed: str, part: Column) -> Column:
        start = F.when(F.col("usage_month") == lo[:7], F.col(seed))
        return (F.coalesce(start, zero) + F.coalesce(F.sum(part).over(month), zero)).cast("double")

    return (
        suffix.join(seeds, "customer_id", "left")
        .withColumn(
            "cumulative_usage_gallons",
            since_start("_seed", exact(total)) + since_start("_seed_rest", beyond_exact(total)),
        )
        .select("customer_id", "recording_hour", "cumulative_usage_gallons")
    )


def monthly_bills(ledger: DataFrame) -> DataFrame:
    """Billable usage per customer and month: the month-to-date total at its last hour.

    That total equals the month's exact volume sum, so it is one aggregation;
    ``last_hour`` is the customer's last recording hour of the month with usage.
    """
    return (
        ledger.withColumn("usage_month", month_of(F.col("recording_hour")))
        .groupBy("customer_id", "usage_month")
        .agg(
            F.max("recording_hour").alias("last_hour"),
            exact_sum(F.col("usage_gallons")).alias("billed_usage_gallons"),
        )
    )


def bill_finality(bills: DataFrame, processed_until: datetime | str) -> DataFrame:
    """Add ``is_final``: no delivery admitted after ``processed_until`` can change the bill.

    A month's bill is final once all input up to the next month's start plus
    the 7-day lateness bound has been processed.
    """
    month_start = F.to_timestamp(F.concat(F.col("usage_month"), F.lit("-01")), "yyyy-MM-dd")
    closes = next_month_start(month_start) + F.make_dt_interval(F.lit(LATENESS_DAYS))
    until = F.lit(processed_until).cast("timestamp")
    return bills.withColumn("is_final", until >= closes)


def top_monthly_usage(bills: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the largest bill in each month, ranked without ties.

    A top-k per month: the window sorts only one month's bills, and Spark
    applies the rank limit within each task before the shuffle.
    """
    w = Window.partitionBy("usage_month").orderBy(
        F.col("billed_usage_gallons").desc(), F.col("customer_id").asc()
    )
    return (
        bills.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("usage_month", "rank", "customer_id", "billed_usage_gallons")
    )


def bills_at_close(readings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every month's bills as they stood at its close, in one plan.

    The bill at close of month M counts deliveries ingested before the first
    hour of M + 1, deduplicated and merged into the stored ``ledger`` as a
    run over them would. A delivery can change the bill of M only through its
    record id's readings recorded in M, so each delivery is paired with the
    closes of the months its record id was recorded in (usually one) rather
    than with every later month.
    """
    sent = admit_readings(readings).withColumn("_month", month_of(F.col("recording_hour")))
    months_of_id = sent.groupBy("record_id").agg(F.collect_set("_month").alias("_months"))
    closing = F.col("closing")
    cutoff = F.date_format(
        F.add_months(F.to_date(F.concat(closing, F.lit("-01"))), 1), "yyyy-MM-dd-00"
    )
    per_close = (
        sent.join(months_of_id, "record_id")
        .withColumn("closing", F.explode("_months"))
        .where(F.col("ingestion_hour") < cutoff)
        .drop("_months", "_month")
    )
    kept = dedup_readings(per_close, ["closing", "record_id"]).where(
        month_of(F.col("recording_hour")) == closing
    )
    stored = ledger.select(*LEDGER_COLUMNS)
    new = kept.join(stored.select("recording_hour", "record_id"), ["recording_hour", "record_id"], "left_anti")
    rows = new.select("customer_id", "closing", "usage_gallons").unionByName(
        stored.select("customer_id", month_of(F.col("recording_hour")).alias("closing"), "usage_gallons")
    )
    return rows.groupBy("customer_id", F.col("closing").alias("usage_month")).agg(
        exact_sum(F.col("usage_gallons")).alias("billed_usage_gallons")
    )

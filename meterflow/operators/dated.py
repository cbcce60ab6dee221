"""Totals as they stood day by day, from dated changes instead of one recomputation per day.

A stored reading never changes, so it adds its volume once: on the day it was ingested.
What a total was on any day is the sum of the changes up to then.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import EXACT_TYPE, beyond_exact, exact, exact_sum, month_of
from meterflow.model import LATENESS_DAYS
from meterflow.operators.admission import admit_readings
from meterflow.operators.ledger import LEDGER_COLUMNS, dedup_readings, unseen_readings

_HOUR = "yyyy-MM-dd-HH"


def first_midnight_after(label: str) -> str:
    """The first midnight after an hour, as an hour label."""
    return (datetime.strptime(label[:10], "%Y-%m-%d") + timedelta(days=1)).strftime("%Y-%m-%d-00")


def _midnight_after(ingestion_hour: Column) -> Column:
    return F.date_add(F.to_date(F.substring(ingestion_hour, 1, 10)), 1)


def _month_closes(month: Column) -> Column:
    """The day from which on no delivery can change a month."""
    return F.date_add(F.add_months(F.to_date(F.concat(month, F.lit("-01"))), 1), LATENESS_DAYS)


def bills_by_cutoff(readings: DataFrame, ledger: DataFrame, first: str, last: str) -> DataFrame:
    """Each month's bills at every midnight from ``first`` to ``last``, or until they are final.

    The bill at a cut-off counts the ``ledger`` and all ``readings`` ingested before it,
    stored as billing runs would. Among the deliveries of a record id the earliest is
    stored, so it stays the same at all later cut-offs and is one dated change. Changes
    are summed for each customer, month and day, and a running sum over at most 45 days
    gives the bills; a customer's month is listed from its first reading on.
    """
    sent = unseen_readings(dedup_readings(admit_readings(readings)), ledger)
    first_day, last_day = (F.to_date(F.lit(label), _HOUR) for label in (first, last))
    changes = sent.select(
        *LEDGER_COLUMNS, F.greatest(_midnight_after(F.col("ingestion_hour")), first_day).alias("day")
    ).unionByName(ledger.select(*LEDGER_COLUMNS, first_day.alias("day")))
    volume = F.col("usage_gallons")
    per_day = changes.groupBy("customer_id", month_of(F.col("recording_hour")).alias("usage_month"), "day").agg(
        F.sum(exact(volume)).alias("whole"), F.sum(beyond_exact(volume)).alias("rest")
    )
    until = F.least(_month_closes(F.col("usage_month")), last_day)
    by_day = Window.partitionBy("customer_id", "usage_month").orderBy("day")
    up_to_now = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Each running sum holds from its day to the day before the next change.
    next_day = F.date_sub(F.lead("day").over(by_day), 1)
    bill = _as_double(F.sum("whole").over(up_to_now), F.sum("rest").over(up_to_now))
    return (
        per_day.where(F.col("day") <= until)
        .select("*", F.coalesce(next_day, until).alias("until"), bill.alias("billed_usage_gallons"))
        .select("*", F.explode(F.sequence("day", "until")).alias("at"))
        .select("customer_id", "usage_month", F.date_format("at", "yyyy-MM-dd-00").alias("cutoff"), "billed_usage_gallons")
    )


def _as_double(whole: Column, rest: Column) -> Column:
    return F.coalesce(whole.cast(EXACT_TYPE).cast("double"), F.lit(0.0)) + F.coalesce(rest, F.lit(0.0))


def usage_changes(added: DataFrame) -> DataFrame:
    """What newly stored readings (``batch_day`` and ledger columns) add to each customer's hours."""
    return added.groupBy("customer_id", "recording_hour", "batch_day").agg(
        exact_sum(F.col("usage_gallons")).alias("usage_gallons")
    )


def restated_totals(changes: DataFrame, since: str) -> DataFrame:
    """The month-to-date rows that each day from ``since`` on changed or added, before and after.

    ``changes`` (see ``usage_changes``) must hold every change to the months concerned.
    A day's changes move all later hours of their month, by the sum of what was added
    up to each hour. So each hour is paired with the days whose earliest change it isn't
    before, and two running sums follow: over hours within a day, then over days within
    an hour. Both stay within one customer's month, so the changes are dealt out by it
    once and the many pairs never leave their task. Days before ``since`` count as one.
    """
    month = ["customer_id", "usage_month"]
    day = F.when(F.col("batch_day") >= since, F.col("batch_day")).otherwise("")
    volume = F.col("usage_gallons")
    added = (
        changes.select("customer_id", "recording_hour", day.alias("batch_day"), "usage_gallons")
        .withColumn("usage_month", month_of(F.col("recording_hour")))
        .repartition(*month)
        .groupBy(*month, "recording_hour", "batch_day")
        .agg(F.sum(exact(volume)).alias("added"), F.sum(beyond_exact(volume)).alias("added_rest"))
    )
    begins = F.row_number().over(Window.partitionBy(*month, "batch_day").orderBy("recording_hour")) == 1
    until_hour = Window.partitionBy(*month).orderBy("recording_hour").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    moved = (
        added.withColumn("begins", F.when(begins, F.col("batch_day")))
        .withColumn("days", F.collect_list("begins").over(until_hour))
        .groupBy(*month, "recording_hour")
        .agg(
            F.first("days").alias("days"),
            F.min("batch_day").alias("stored_on"),
            F.map_from_entries(F.collect_list(F.struct("batch_day", F.struct("added", "added_rest")))).alias("by_day"),
        )
        .select(*month, "recording_hour", "stored_on", "by_day", F.explode("days").alias("batch_day"))
        .withColumn("new", F.col("by_day")[F.col("batch_day")])
        .select(*month, "recording_hour", "stored_on", "batch_day", "new.added", "new.added_rest")
    )
    by_hour = Window.partitionBy(*month, "batch_day").orderBy("recording_hour")
    by_day = Window.partitionBy(*month, "recording_hour").orderBy("batch_day")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    shift, rest = F.sum("added"), F.sum("added_rest")
    zero = F.lit(0).cast(EXACT_TYPE)
    totals = moved.select(
        "*",
        F.coalesce(shift.over(by_hour.rowsBetween(*so_far)), zero).cast(EXACT_TYPE).alias("shift"),
        F.coalesce(rest.over(by_hour.rowsBetween(*so_far)), F.lit(0.0)).alias("shift_rest"),
    ).select(
        "*",
        F.sum("shift").over(by_day.rowsBetween(*so_far)).alias("total"),
        F.sum("shift_rest").over(by_day.rowsBetween(*so_far)).alias("total_rest"),
    )
    new = _as_double(F.col("total"), F.col("total_rest"))
    old = _as_double(F.col("total") - F.col("shift"), F.col("total_rest") - F.col("shift_rest"))
    return (
        totals.where((F.col("batch_day") >= since) & (F.col("stored_on") <= F.col("batch_day")))
        .select(
            "batch_day",
            "customer_id",
            "recording_hour",
            F.when(F.col("stored_on") < F.col("batch_day"), old).alias("old_cumulative_usage_gallons"),
            new.alias("new_cumulative_usage_gallons"),
        )
        .where("NOT old_cumulative_usage_gallons <=> new_cumulative_usage_gallons")
    )

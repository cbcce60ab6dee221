"""Feed-health reports: refusals, lateness, retries, clocks and identifiers.

These run over the whole delivery log. Each is a grouped aggregation with
partial (map-side) combining, or a join against a per-hour summary whose size
is bounded by the number of hours, not by the number of deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from meterflow.functions import exact_sum, hour_label, is_finite, month_of, parse_hour_label
from meterflow.model import DRIFT_LIMIT_MINUTES, LATENESS_DAYS, SURVIVOR_ORDER
from meterflow.operators.admission import admitted, quarantine, with_recording_hour

# Rank error of the percentile sketches: 1/10000 of the rows in a group.
PERCENTILE_ACCURACY = 10000

_MICROS_PER_MINUTE = 60_000_000


def _minutes_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / _MICROS_PER_MINUTE


def reject_report(raw: DataFrame) -> DataFrame:
    """Refused deliveries per ingestion hour and reason, with their finite gallons."""
    finite = F.when(is_finite(F.col("usage_gallons")), F.col("usage_gallons"))
    return quarantine(raw).groupBy("ingestion_hour", "reason").agg(
        F.count(F.lit(1)).alias("rejected_rows"),
        F.coalesce(exact_sum(finite), F.lit(0.0)).alias("gallons"),
    )


def lateness_profile(raw: DataFrame) -> DataFrame:
    """Deliveries and admitted deliveries per ingestion day and whole hours of delay."""
    t = parse_hour_label(F.col("ingestion_hour"))
    delay = F.floor(_minutes_between(t, F.col("recording_time")) / 60)
    in_bounds = (
        F.col("recording_time") >= t - F.make_dt_interval(F.lit(LATENESS_DAYS))
    ) & (
        F.col("recording_time")
        <= t + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(DRIFT_LIMIT_MINUTES))
    )
    return (
        raw.where(F.col("recording_time").isNotNull() & t.isNotNull())
        .select(
            F.date_format(t, "yyyy-MM-dd").alias("ingestion_day"),
            delay.cast("bigint").alias("delay_hours"),
            in_bounds.alias("_in"),
        )
        .groupBy("ingestion_day", "delay_hours")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count(F.when(F.col("_in"), 1)).alias("admitted"),
        )
    )


def arrival_delay_quantiles(raw: DataFrame) -> DataFrame:
    """Per ingestion day: admitted rows and the 50th, 95th and 99th percentile delay in minutes."""
    t = parse_hour_label(F.col("ingestion_hour"))
    delays = admitted(raw).select(
        F.date_format(t, "yyyy-MM-dd").alias("ingestion_day"),
        _minutes_between(t, F.col("recording_time")).alias("delay"),
    )
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (
        delays.groupBy("ingestion_day")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "ingestion_day",
            "rows",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
        )
    )


def retry_profile(raw: DataFrame) -> DataFrame:
    """Per ingestion hour: deliveries, distinct ids, in-hour repeats and ids seen in an earlier hour."""
    rows = raw.where(
        F.col("record_id").isNotNull() & parse_hour_label(F.col("ingestion_hour")).isNotNull()
    ).select("ingestion_hour", "record_id")
    per_hour = rows.groupBy("ingestion_hour").agg(F.count(F.lit(1)).alias("deliveries"))
    first_seen = F.min("ingestion_hour").over(Window.partitionBy("record_id"))
    ids = (
        rows.distinct()
        .withColumn("_first", first_seen)
        .groupBy("ingestion_hour")
        .agg(
            F.count(F.lit(1)).alias("distinct_ids"),
            F.count(F.when(F.col("_first") < F.col("ingestion_hour"), 1)).alias("carried_over"),
        )
    )
    return per_hour.join(ids, "ingestion_hour").select(
        "ingestion_hour",
        "deliveries",
        "distinct_ids",
        (F.col("deliveries") - F.col("distinct_ids")).alias("repeats_in_hour"),
        "carried_over",
    )


def conflicting_retries(raw: DataFrame) -> DataFrame:
    """Record ids whose admitted deliveries disagree, with the values billing keeps."""
    values = F.struct("meter_id", "customer_id", "recording_time", "usage_gallons")
    survivor = F.min(F.struct(*SURVIVOR_ORDER))
    return (
        admitted(raw)
        .groupBy("record_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct(values).alias("versions"),
            survivor.alias("_kept"),
            F.min("usage_gallons").alias("min_usage_gallons"),
            F.max("usage_gallons").alias("max_usage_gallons"),
        )
        .where(F.col("versions") > 1)
        .select(
            "record_id",
            "deliveries",
            "versions",
            F.col("_kept.recording_time").alias("kept_recording_time"),
            F.col("_kept.usage_gallons").alias("kept_usage_gallons"),
            "min_usage_gallons",
            "max_usage_gallons",
        )
    )


def reused_record_ids(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Record ids used in two or more recording hours across the log and the ledger."""
    sent = with_recording_hour(admitted(raw)).select(
        "record_id", "recording_hour", F.lit(False).alias("_stored")
    )
    stored = ledger.select("record_id", "recording_hour", F.lit(True).alias("_stored"))
    return (
        sent.unionByName(stored)
        .groupBy("record_id")
        .agg(
            F.count_distinct("recording_hour").alias("hours"),
            F.min("recording_hour").alias("first_hour"),
            F.max("recording_hour").alias("last_hour"),
            F.max("_stored").alias("in_ledger"),
        )
        .where(F.col("hours") >= 2)
    )


def meter_clock_drift(raw: DataFrame) -> DataFrame:
    """Meters that recorded readings after their ingestion hour ended, and by how much."""
    t = parse_hour_label(F.col("ingestion_hour"))
    ahead = _minutes_between(F.col("recording_time"), t) - 60
    limit = DRIFT_LIMIT_MINUTES - 60
    return (
        raw.where(F.col("meter_id").isNotNull() & F.col("recording_time").isNotNull() & t.isNotNull())
        .select("meter_id", "customer_id", ahead.alias("_ahead"))
        .groupBy("meter_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.count(F.when(F.col("_ahead") > 0, 1)).alias("ahead_rows"),
            F.count(F.when(F.col("_ahead") > limit, 1)).alias("refused_rows"),
            F.max("_ahead").alias("max_ahead_minutes"),
        )
        .where(F.col("ahead_rows") > 0)
    )


def canonical_customer_id(c):
    """Customer id without surrounding white space, each letter in its one-letter upper case if it has one."""
    letters = F.split(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), "")
    return F.array_join(F.transform(letters, lambda x: F.when(F.char_length(F.upper(x)) == 1, F.upper(x)).otherwise(x)), "")


def customer_id_variants(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Canonical customer ids spelled two or more ways across the log and the ledger.

    Billing keeps the spellings apart; this report only surfaces them.
    """
    ids = raw.select("customer_id").unionAll(ledger.select("customer_id")).where(
        F.col("customer_id").isNotNull()
    )
    per_id = ids.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_id.groupBy(canonical_customer_id(F.col("customer_id")).alias("canonical_id"))
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_rows").alias("rows"))
        .where(F.col("variants") >= 2)
    )


def ignored_corrections(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """Batch readings whose stored copy has another volume or customer; the stored one stands."""
    stored = ledger.select(
        "recording_hour",
        "record_id",
        F.col("customer_id").alias("_stored_customer"),
        F.col("usage_gallons").alias("stored_usage_gallons"),
    )
    return (
        batch.join(stored, ["recording_hour", "record_id"])
        .where(
            (F.col("usage_gallons") != F.col("stored_usage_gallons"))
            | ~F.col("customer_id").eqNullSafe(F.col("_stored_customer"))
        )
        .select(
            "recording_hour",
            "record_id",
            F.col("_stored_customer").alias("customer_id"),
            "stored_usage_gallons",
            F.col("usage_gallons").alias("sent_usage_gallons"),
        )
    )


def approx_distinct_customers(ledger: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per month: a HyperLogLog++ estimate of distinct customers, and the exact reading count."""
    return (
        ledger.withColumn("usage_month", month_of(F.col("recording_hour")))
        .groupBy("usage_month")
        .agg(
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def hourly_usage_quantiles(hourly: DataFrame) -> DataFrame:
    """Per month: the number of hourly values and their approximate 50th, 90th and 99th percentiles."""
    q = F.percentile_approx("total_usage_gallons", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        hourly.withColumn("usage_month", month_of(F.col("recording_hour")))
        .groupBy("usage_month")
        .agg(F.count(F.lit(1)).alias("hours"), q.alias("_q"))
        .select(
            "usage_month",
            "hours",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def _window_hours(windows: DataFrame) -> DataFrame:
    """One row per (run, ingestion hour label) a window covers, bounds floored to the hour.

    The result grows with the schedule (runs times hours per run), not with
    the delivery log.
    """
    start = F.date_trunc("hour", F.col("window_start"))
    end = F.date_trunc("hour", F.col("window_end"))
    hours = F.when(
        end > start, F.sequence(start, end - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    ).otherwise(F.array().cast("array<timestamp>"))
    return windows.select("run_id", F.explode(hours).alias("_h")).select(
        "run_id", hour_label(F.col("_h")).alias("ingestion_hour")
    )


def _deliveries_per_hour(raw: DataFrame) -> DataFrame:
    return (
        raw.where(parse_hour_label(F.col("ingestion_hour")).isNotNull())
        .groupBy("ingestion_hour")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )


def window_plan(windows: DataFrame, raw: DataFrame) -> DataFrame:
    """Per requested window: floored bounds, refused/empty/ok, and the input it covers."""
    covered = (
        _window_hours(windows)
        .join(_deliveries_per_hour(raw), "ingestion_hour")
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("hours"), F.sum("deliveries").alias("deliveries"))
    )
    refused = F.col("window_end") < F.col("window_start")
    hours = F.coalesce(F.col("hours"), F.lit(0)).cast("bigint")
    return windows.join(covered, "run_id", "left").select(
        "run_id",
        hour_label(F.col("window_start")).alias("start_hour"),
        hour_label(F.col("window_end")).alias("end_hour"),
        F.when(refused, "refused").when(hours == 0, "empty").otherwise("ok").alias("status"),
        hours.alias("hours"),
        F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint").alias("deliveries"),
    )


def window_coverage(windows: DataFrame, raw: DataFrame) -> DataFrame:
    """Per ingestion hour: how many accepted windows covered it, the first of them, and its deliveries."""
    accepted = windows.where(F.col("window_end") >= F.col("window_start"))
    cover = (
        _window_hours(accepted)
        .groupBy("ingestion_hour")
        .agg(F.count(F.lit(1)).alias("times_covered"), F.min("run_id").alias("first_run_id"))
    )
    return _deliveries_per_hour(raw).join(cover, "ingestion_hour", "left").select(
        "ingestion_hour",
        F.coalesce(F.col("times_covered"), F.lit(0)).cast("bigint").alias("times_covered"),
        "first_run_id",
        "deliveries",
    )


def silent_meters(raw: DataFrame, min_hours: float = 24.0) -> DataFrame:
    """Meters whose newest admitted reading is more than ``min_hours`` behind the fleet's.

    The fleet's clock is the newest admitted recording time of any meter. A
    meter that falls silent while others report is usually offline and
    buffering readings for up to 7 days, so its customer's recent totals can
    still grow; this lists such meters with their customer, newest reading
    and delivery, and how long they have been silent.
    """
    readings = admitted(raw).where(F.col("meter_id").isNotNull())
    # One value: the fleet's newest reading, folded into the plan as a literal.
    newest = readings.agg(F.max("recording_time")).first()[0]
    silent = _minutes_between(F.lit(newest).cast("timestamp"), F.col("last_recording_time")) / 60
    return (
        readings.groupBy("meter_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.max("recording_time").alias("last_recording_time"),
            F.max("ingestion_hour").alias("last_ingestion_hour"),
            F.count(F.lit(1)).alias("readings"),
        )
        .withColumn("silent_hours", silent)
        .where(F.col("silent_hours") > min_hours)
    )

"""Named jobs over a folder of input tables.

Each job takes a session and the folder holding ``meter_readings``,
``usage_ledger``, ``reading_lines`` and ``run_windows`` as Parquet, and returns
a DataFrame. Jobs that store tables write them under the session's shared
checkpoint folder and return what they read back. Defaults of the keyword
parameters are the values of the standard reports.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import exact, month_end_label, month_start_label
from meterflow.model import HOURLY_SCHEMA, CUMULATIVE_SCHEMA, LEDGER_SCHEMA, READING_FIELDS
from meterflow.operators import admission, diagnostics, ledger as ledger_ops, report, restate, rollup
from meterflow.plans.billing import QUARANTINE_SCHEMA, BillingStore, TableLog, JsonlLog, run_window, seed_store
from meterflow.plans.replay import (
    backfill_by_day as run_backfill,
    ingested_before,
    label_bounds,
    replay_schedule,
)
from meterflow.session import prepare, work_dir
from meterflow.sources import jsonl, tables

USAGE_COLUMNS = ("customer_id", "recording_hour", "total_usage_gallons", "cumulative_usage_gallons")
RAW_COLUMNS = (*READING_FIELDS, "ingestion_hour", "source_file")


def read_input(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One input table of the folder, as Parquet."""
    return prepare(spark).read.parquet(f"{sf_dir}/{name}.parquet")


def _readings(spark, sf_dir):
    return read_input(spark, sf_dir, "meter_readings")


def _ledger(spark, sf_dir):
    return read_input(spark, sf_dir, "usage_ledger").select(*ledger_ops.LEDGER_COLUMNS)


def _batch(spark, sf_dir):
    return ledger_ops.batch_readings(_readings(spark, sf_dir))


def _full_ledger(spark, sf_dir):
    """The stored ledger after one run over the whole delivery log."""
    return ledger_ops.ledger_after(_readings(spark, sf_dir), _ledger(spark, sf_dir))


def _usage(ledger: DataFrame) -> DataFrame:
    return rollup.month_to_date(rollup.hourly_usage(ledger)).select(*USAGE_COLUMNS)


def _whole_log_window(readings: DataFrame) -> tuple[str, str]:
    lo, hi = label_bounds(readings)
    if hi is None:  # no delivery has an hour: a window that holds none changes nothing
        return "1970-01-01-00", "1970-01-01-00"
    end = datetime.strptime(hi, "%Y-%m-%d-%H") + timedelta(hours=1)
    return lo, end.strftime("%Y-%m-%d-%H")


# --- admission -------------------------------------------------------------


def ingestion_window(spark, sf_dir, start="2025-12-01 10:30:00", end="2025-12-03 12:30:00"):
    """Raw deliveries of one ingestion window, both bounds floored to the hour."""
    return admission.ingestion_window(_readings(spark, sf_dir), start, end).select(*RAW_COLUMNS)


def ingestion_time(spark, sf_dir):
    """Each delivery's ingestion hour as the timestamp the hour starts at."""
    return admission.with_ingestion_time(_readings(spark, sf_dir)).select(
        "record_id", "ingestion_hour", "ingestion_time"
    )


def drop_late(spark, sf_dir):
    """Deliveries recorded at most 7 days before their ingestion hour."""
    return admission.drop_late(_readings(spark, sf_dir)).select(*RAW_COLUMNS)


def drop_future(spark, sf_dir):
    """Deliveries recorded at most 65 minutes after their ingestion hour started."""
    return admission.drop_future(_readings(spark, sf_dir)).select(*RAW_COLUMNS)


def admit_readings(spark, sf_dir):
    """Valid, admitted deliveries keyed by recording hour."""
    return admission.admit_readings(_readings(spark, sf_dir))


def quarantine_rejects(spark, sf_dir):
    """Refused deliveries with their first reason, written to a quarantine table and read back."""
    path = work_dir(spark, "quarantine") + "/quarantine"
    rejects = admission.quarantine(_readings(spark, sf_dir))
    tables.write_partitioned(rejects, path, "overwrite", "ingestion_hour")
    return tables.read_table(spark, path, QUARANTINE_SCHEMA).select(*RAW_COLUMNS, "reason")


def recording_hour_rekey(spark, sf_dir):
    """Every delivery labelled with the hour its reading was recorded."""
    return admission.with_recording_hour(_readings(spark, sf_dir)).select(
        *READING_FIELDS, "ingestion_hour", "recording_hour"
    )


def dedup_batch(spark, sf_dir):
    """One admitted reading per record id, by the fixed survivor rule."""
    return _batch(spark, sf_dir).select("record_id", "meter_id", "customer_id", "recording_time",
                                        "usage_gallons", "recording_hour")


def unseen_readings(spark, sf_dir):
    """Deduplicated readings whose ledger key is not stored yet."""
    new = ledger_ops.unseen_readings(_batch(spark, sf_dir), _ledger(spark, sf_dir))
    return new.select("record_id", "meter_id", "customer_id", "recording_time", "usage_gallons",
                      "recording_hour")


# --- restatement ranges ----------------------------------------------------


def touched_range(spark, sf_dir):
    """Per ingestion hour: the recording-hour range its admitted readings touch."""
    return restate.touched_range(_readings(spark, sf_dir))


def affected_months(spark, sf_dir):
    """Per ingestion hour: the months whose running totals it restates."""
    return restate.affected_months(_readings(spark, sf_dir))


def recompute_horizon(spark, sf_dir):
    """Per ingestion hour: the newest admitted hour and the stored-state horizon."""
    return restate.recompute_horizon(_readings(spark, sf_dir), _ledger(spark, sf_dir))


def month_context(spark, sf_dir, lo="2025-12-30-00", hi="2026-01-02-23"):
    """Hourly rows of the months ``[lo, end of hi's month]`` touches, from month start."""
    hourly = rollup.hourly_usage(_batch(spark, sf_dir))
    return restate.month_context(hourly, lo, hi)


# --- usage, totals and bills -----------------------------------------------


def hourly_usage(spark, sf_dir):
    """Usage per customer and recording hour of the stored ledger."""
    return rollup.hourly_usage(_ledger(spark, sf_dir))


def meter_hourly_usage(spark, sf_dir):
    """Usage per meter and recording hour after a full run."""
    return rollup.meter_hourly_usage(_full_ledger(spark, sf_dir)).select(
        "customer_id", "meter_id", "recording_hour", "readings", "total_usage_gallons"
    )


def month_to_date(spark, sf_dir):
    """Month-to-date usage by hour from the delivery log alone, without writing anything."""
    return _usage(_batch(spark, sf_dir))


def carry_forward(spark, sf_dir, lo="2025-12-15-00"):
    """Month-to-date totals from ``lo`` on, seeded with each customer's total before ``lo``."""
    return rollup.carry_forward(rollup.hourly_usage(_batch(spark, sf_dir)), lo)


def monthly_bills(spark, sf_dir):
    """Billable usage per customer and month after a full run."""
    return rollup.monthly_bills(_full_ledger(spark, sf_dir)).select(
        "customer_id", "usage_month", "last_hour", "billed_usage_gallons"
    )


def bill_finality(spark, sf_dir, processed_until="2026-01-15 00:00:00"):
    """Monthly bills marked final once no later delivery can be admitted for their month."""
    bills = rollup.monthly_bills(_full_ledger(spark, sf_dir))
    return rollup.bill_finality(bills, processed_until).select(
        "customer_id", "usage_month", "billed_usage_gallons", "is_final"
    )


def bill_as_of(spark, sf_dir, cutoff="2026-01-01-06"):
    """Monthly bills as they stood when only deliveries before ``cutoff`` were processed."""
    early = ingested_before(_readings(spark, sf_dir), cutoff)
    ledger = ledger_ops.extend_ledger(_ledger(spark, sf_dir), ledger_ops.batch_readings(early))
    return rollup.monthly_bills(ledger).select("customer_id", "usage_month", "billed_usage_gallons")


def bill_changes_after_close(spark, sf_dir):
    """Bills that deliveries ingested after their month closed changed.

    The bill at close of month M counts deliveries ingested before the first
    hour of M + 1; the final bill counts them all. Both come from one plan
    each (see ``rollup.bills_at_close``).
    """
    readings = _readings(spark, sf_dir)
    stored = _ledger(spark, sf_dir)
    final = rollup.monthly_bills(ledger_ops.extend_ledger(stored, ledger_ops.batch_readings(readings)))
    at_close = rollup.bills_at_close(readings, stored)
    a = at_close.select("customer_id", "usage_month", F.col("billed_usage_gallons").alias("at_close_gallons"))
    b = final.select("customer_id", "usage_month", F.col("billed_usage_gallons").alias("final_gallons"))
    both = a.join(b, ["customer_id", "usage_month"], "full")
    before, after = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("at_close_gallons", "final_gallons"))
    delta = F.coalesce((exact(after) - exact(before)).cast("double"), after - before)
    return both.where(~F.col("at_close_gallons").eqNullSafe(F.col("final_gallons"))).select(
        "customer_id", "usage_month", "at_close_gallons", "final_gallons", delta.alias("delta_gallons")
    )


def top_monthly_usage(spark, sf_dir, n=20):
    """The customers with the largest bill in each month."""
    return rollup.top_monthly_usage(rollup.monthly_bills(_full_ledger(spark, sf_dir)), n)


# --- reports ---------------------------------------------------------------


def usage_summary(spark, sf_dir):
    """Count, mean, standard deviation and range of hourly and month-to-date values, in one pass."""
    usage = _usage(_full_ledger(spark, sf_dir))
    return report.usage_summary(usage, usage)


def run_counts(spark, sf_dir):
    """What a full run stores: ledger, hourly and month-to-date rows and distinct customers."""
    return report.run_counts(_full_ledger(spark, sf_dir))


def preview(spark, sf_dir, n=10):
    """The first month-to-date rows in customer and hour order."""
    return report.preview(_usage(_full_ledger(spark, sf_dir)), n)


def partition_inventory(spark, sf_dir):
    """Rows and files per recording-hour partition of the stored ledger."""
    path = work_dir(spark, "inventory") + "/ledger"
    tables.write_partitioned(_full_ledger(spark, sf_dir), path, "overwrite")
    return report.partition_inventory(tables.read_table(spark, path, LEDGER_SCHEMA))


def approx_distinct_customers(spark, sf_dir):
    """Estimated distinct customers and exact readings per month."""
    return diagnostics.approx_distinct_customers(_full_ledger(spark, sf_dir))


def hourly_usage_quantiles(spark, sf_dir):
    """Approximate percentiles of hourly usage per month."""
    return diagnostics.hourly_usage_quantiles(rollup.hourly_usage(_full_ledger(spark, sf_dir)))


def arrival_delay_quantiles(spark, sf_dir):
    """Approximate arrival delay percentiles per ingestion day."""
    return diagnostics.arrival_delay_quantiles(_readings(spark, sf_dir))


def reject_report(spark, sf_dir):
    """Refused deliveries per ingestion hour and reason."""
    return diagnostics.reject_report(_readings(spark, sf_dir))


def lateness_profile(spark, sf_dir):
    """Deliveries and admissions per ingestion day and whole hours of delay."""
    return diagnostics.lateness_profile(_readings(spark, sf_dir))


def retry_profile(spark, sf_dir):
    """Retries per ingestion hour."""
    return diagnostics.retry_profile(_readings(spark, sf_dir))


def conflicting_retries(spark, sf_dir):
    """Record ids whose admitted deliveries disagree."""
    return diagnostics.conflicting_retries(_readings(spark, sf_dir))


def reused_record_ids(spark, sf_dir):
    """Record ids used in more than one recording hour."""
    return diagnostics.reused_record_ids(_readings(spark, sf_dir), _ledger(spark, sf_dir))


def meter_clock_drift(spark, sf_dir):
    """Meters whose clocks run ahead of the ingestion server."""
    return diagnostics.meter_clock_drift(_readings(spark, sf_dir)).select(
        "meter_id", "customer_id", "ahead_rows", "refused_rows", "max_ahead_minutes"
    )


def silent_meters(spark, sf_dir, min_hours=24.0):
    """Meters silent for more than ``min_hours`` while the rest of the fleet reports."""
    return diagnostics.silent_meters(_readings(spark, sf_dir), min_hours).select(
        "meter_id", "customer_id", "last_recording_time", "last_ingestion_hour", "readings", "silent_hours"
    )


def customer_id_variants(spark, sf_dir):
    """Customer ids spelled several ways across log and ledger."""
    return diagnostics.customer_id_variants(_readings(spark, sf_dir), _ledger(spark, sf_dir))


def ignored_corrections(spark, sf_dir):
    """Resent readings whose changed value the insert-only ledger ignores."""
    return diagnostics.ignored_corrections(_batch(spark, sf_dir), _ledger(spark, sf_dir))


def window_plan(spark, sf_dir):
    """Floored bounds, status and covered input of every requested window."""
    return diagnostics.window_plan(read_input(spark, sf_dir, "run_windows"), _readings(spark, sf_dir))


def window_coverage(spark, sf_dir):
    """Ingestion hours no accepted window covered, or several did."""
    return diagnostics.window_coverage(read_input(spark, sf_dir, "run_windows"), _readings(spark, sf_dir))


def line_reject_report(spark, sf_dir):
    """Per landed file: blank, malformed, incomplete and unusable-volume lines."""
    lines = jsonl.parse_lines(read_input(spark, sf_dir, "reading_lines"))
    problem = jsonl.line_problem()
    counts = [F.count(F.when(problem == p, 1)).alias(p) for p in ("blank", "malformed", "incomplete", "bad_volume")]
    return lines.groupBy("source_file").agg(
        F.min("ingestion_hour").alias("ingestion_hour"), F.count(F.lit(1)).alias("lines"), *counts
    )


# --- stored tables ---------------------------------------------------------


def create_ledger(spark, sf_dir):
    """Create the ledger from a first batch, partitioned by recording hour, and read it back."""
    path = work_dir(spark, "create-ledger") + "/ledger"
    tables.create_ledger(spark, _batch(spark, sf_dir), path)
    return tables.read_table(spark, path, LEDGER_SCHEMA).select(*ledger_ops.LEDGER_COLUMNS)


def insert_missing(spark, sf_dir):
    """Merge a batch into the stored ledger twice; the second merge adds nothing."""
    path = work_dir(spark, "insert-missing") + "/ledger"
    tables.write_partitioned(_ledger(spark, sf_dir), path, "append")
    batch = _batch(spark, sf_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(2):
            tables.insert_missing(spark, batch, path, LEDGER_SCHEMA)
    finally:
        batch.unpersist()
    return tables.read_table(spark, path, LEDGER_SCHEMA).select(*ledger_ops.LEDGER_COLUMNS)


def replace_hours(spark, sf_dir, lo="2025-11-10-00", hi="2025-11-16-23"):
    """Replace stored hourly rows of ``[lo, hi]`` with ones recomputed after a batch."""
    path = work_dir(spark, "replace-hours") + "/hourly_usage"
    tables.write_partitioned(rollup.hourly_usage(_ledger(spark, sf_dir)), path, "overwrite")
    fresh = rollup.hourly_usage(
        _full_ledger(spark, sf_dir).where(F.col("recording_hour").between(lo, hi))
    )
    tables.replace_hours(spark, fresh, path, HOURLY_SCHEMA, lo, hi)
    return tables.read_table(spark, path, HOURLY_SCHEMA).select(*HOURLY_SCHEMA.fieldNames())


def replace_from(spark, sf_dir, lo="2025-11-12-00"):
    """Replace stored month-to-date rows from ``lo`` on with ones recomputed after a batch."""
    path = work_dir(spark, "replace-from") + "/cumulative_usage"
    stored = rollup.month_to_date(rollup.hourly_usage(_ledger(spark, sf_dir)))
    tables.write_partitioned(stored.select(*CUMULATIVE_SCHEMA.fieldNames()), path, "overwrite")
    fresh = rollup.month_to_date(rollup.hourly_usage(_full_ledger(spark, sf_dir))).where(
        F.col("recording_hour") >= lo
    )
    tables.replace_from(spark, fresh.select(*CUMULATIVE_SCHEMA.fieldNames()), path, CUMULATIVE_SCHEMA, lo)
    return tables.read_table(spark, path, CUMULATIVE_SCHEMA).select(*CUMULATIVE_SCHEMA.fieldNames())


def read_hours(spark, sf_dir, lo="2025-11-08-00", hi="2025-11-09-23"):
    """Stored ledger rows of the hour range ``[lo, hi]``, reading only those partitions."""
    path = work_dir(spark, "read-hours") + "/ledger"
    tables.write_partitioned(_ledger(spark, sf_dir), path, "overwrite")
    return tables.read_hours(spark, path, LEDGER_SCHEMA, lo, hi).select(*ledger_ops.LEDGER_COLUMNS)


# --- billing runs ----------------------------------------------------------


def _seeded_store(spark, sf_dir, job) -> BillingStore:
    store = BillingStore(work_dir(spark, job))
    seed_store(spark, store, _ledger(spark, sf_dir))
    return store


def _final_usage(spark, store: BillingStore) -> DataFrame:
    return store.read_usage(spark).select(*USAGE_COLUMNS)


def _landed_log(spark, readings: DataFrame, job: str) -> JsonlLog:
    """The deliveries landed as the raw JSONL log, one folder per ingestion hour."""
    root = work_dir(spark, job) + "/raw"
    jsonl.land_readings(readings, root)
    return JsonlLog(spark, root)


def hourly_billing_run(spark, sf_dir):
    """One window over the whole landed log on top of the stored ledger.

    The deliveries are landed as JSONL first; the run reads the window's
    folders with the fixed reading schema, as it does in production.
    """
    store = _seeded_store(spark, sf_dir, "billing-run")
    readings = _readings(spark, sf_dir)
    start, end = _whole_log_window(readings)
    run_window(spark, store, _landed_log(spark, readings, "billing-run-log"), start, end)
    return _final_usage(spark, store)


def scheduled_replay(spark, sf_dir):
    """The tables after running every requested window in order, computed in one plan."""
    store = BillingStore(work_dir(spark, "replay"))
    windows = read_input(spark, sf_dir, "run_windows")
    final = replay_schedule(windows, _readings(spark, sf_dir), _ledger(spark, sf_dir))
    seed_store(spark, store, final)
    return _final_usage(spark, store)


def late_restatement(spark, sf_dir, split="2025-12-20-00"):
    """Hourly and month-to-date values a second window restates, before and after."""
    store = _seeded_store(spark, sf_dir, "restatement")
    readings = _readings(spark, sf_dir)
    log = TableLog(readings)
    start, end = _whole_log_window(readings)
    run_window(spark, store, log, start, split)
    before = f"{store.root}/after_first_run"
    store.read_usage(spark).write.option("compression", "zstd").parquet(before)
    run_window(spark, store, log, split, end)
    old = spark.read.parquet(before).select(
        "customer_id", "recording_hour",
        F.col("total_usage_gallons").alias("old_total_usage_gallons"),
        F.col("cumulative_usage_gallons").alias("old_cumulative_usage_gallons"),
    )
    new = store.read_usage(spark).select(
        "customer_id", "recording_hour",
        F.col("total_usage_gallons").alias("new_total_usage_gallons"),
        F.col("cumulative_usage_gallons").alias("new_cumulative_usage_gallons"),
    )
    changed = ~F.col("old_total_usage_gallons").eqNullSafe(F.col("new_total_usage_gallons")) | ~F.col(
        "old_cumulative_usage_gallons"
    ).eqNullSafe(F.col("new_cumulative_usage_gallons"))
    return old.join(new, ["customer_id", "recording_hour"], "full").where(changed).select(
        "customer_id", "recording_hour", "old_total_usage_gallons", "new_total_usage_gallons",
        "old_cumulative_usage_gallons", "new_cumulative_usage_gallons",
    )


RERUN_WINDOWS = (
    ("2025-11-17-00", "2025-12-17-00"),
    ("2025-11-17-00", "2025-12-17-00"),
    ("2025-12-10-00", "2026-01-20-00"),
    ("2025-12-10-00", "2026-01-20-00"),
)


def rerun_window(spark, sf_dir, windows=RERUN_WINDOWS):
    """The ledger after repeating and overlapping windows; repeats change nothing."""
    store = _seeded_store(spark, sf_dir, "rerun")
    log = TableLog(_readings(spark, sf_dir))
    for start, end in windows:
        run_window(spark, store, log, start, end)
    return store.read_ledger(spark).select(*ledger_ops.LEDGER_COLUMNS)


def backfill_by_day(spark, sf_dir):
    """The tables after backfilling the whole log as one-day windows in order."""
    store = _seeded_store(spark, sf_dir, "backfill")
    readings = _readings(spark, sf_dir)
    lo, hi = label_bounds(readings)
    if hi is not None:
        run_backfill(spark, store, _landed_log(spark, readings, "backfill-log"), lo[:10], hi[:10])
    return _final_usage(spark, store)


def empty_window_run(spark, sf_dir):
    """Runs over windows without input, and over a missing log, change no stored row."""
    store = _seeded_store(spark, sf_dir, "empty-runs")
    readings = _readings(spark, sf_dir)
    plan = diagnostics.window_plan(read_input(spark, sf_dir, "run_windows"), readings)
    empty = plan.where(F.col("status") == "empty").select("start_hour", "end_hour").collect()
    log = TableLog(readings)
    for w in empty:
        run_window(spark, store, log, w.start_hour, w.end_hour)
    missing = JsonlLog(spark, f"{store.root}/no-such-log")
    run_window(spark, store, missing, "2025-12-01-00", "2025-12-02-00")
    return _final_usage(spark, store)


# --- landed JSONL files ----------------------------------------------------


def land_readings(spark, sf_dir):
    """Land all deliveries as JSONL in two appends and read the whole log back."""
    root = work_dir(spark, "land") + "/raw"
    readings = _readings(spark, sf_dir)
    t = admission.with_ingestion_time(readings)
    pivot = t.agg(F.percentile_approx(F.unix_seconds("ingestion_time"), 0.5)).first()[0]
    early = F.coalesce(F.unix_seconds("ingestion_time") <= F.lit(pivot), F.lit(False))
    jsonl.land_readings(t.where(early), root)
    jsonl.land_readings(t.where(~early), root)
    return jsonl.read_readings(spark, root).select(*READING_FIELDS, "ingestion_hour")


def _landed_lines(spark, sf_dir, job):
    root = work_dir(spark, job) + "/lines"
    jsonl.land_lines(read_input(spark, sf_dir, "reading_lines"), root)
    return root


def json_file_ingest(spark, sf_dir):
    """Landed JSONL lines read back with the fixed schema, each flagged ok or malformed."""
    root = _landed_lines(spark, sf_dir, "json-ingest")
    parsed = jsonl.parse_lines(jsonl.read_lines(spark, root))
    status = F.when(F.col("line_kind") == "object", "ok").otherwise("malformed")
    return parsed.where(F.col("line_kind") != "blank").select(
        "source_file", "line_no", *READING_FIELDS, "ingestion_hour", status.alias("status")
    )


def json_billing_run(spark, sf_dir):
    """The billing job end to end from landed JSONL files on empty stores."""
    root = _landed_lines(spark, sf_dir, "json-run")
    store = BillingStore(work_dir(spark, "json-run-store"))
    parsed = jsonl.parse_lines(jsonl.read_lines(spark, root))
    problem = jsonl.line_problem()
    unreadable = parsed.where(problem.isin("blank", "malformed"))
    (
        unreadable.select("ingestion_hour", "source_file", "line_no", "line", problem.alias("reason"))
        .write.mode("overwrite")
        .partitionBy("ingestion_hour")
        .parquet(f"{store.root}/unreadable_lines")
    )
    deliveries = parsed.where(F.col("line_kind") == "object").select(*RAW_COLUMNS)
    start, end = _whole_log_window(deliveries)
    run_window(spark, store, TableLog(deliveries), start, end)
    return _final_usage(spark, store)

"""Named jobs that correct, withdraw, compact and cross-check stored readings, over a folder of input tables.

As in ``meterflow.plans.jobs``, each takes a session and the folder, keeps its tables
under the session's shared checkpoint folder and returns what it reads back.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import month_of
from meterflow.model import LATENESS_DAYS, LEDGER_KEY, LEDGER_SCHEMA
from meterflow.operators import meters
from meterflow.operators.activity import active_customers, hourly_activity
from meterflow.operators.admission import admit_readings
from meterflow.operators.completion import arrived_shares, expected_bills
from meterflow.operators.corrections import restated_usage
from meterflow.operators.dated import bills_by_cutoff, first_midnight_after
from meterflow.operators.ledger import (
    LEDGER_COLUMNS,
    batch_readings,
    compact_ids,
    dedup_readings,
    extend_ledger,
    plain_ids,
    unseen_readings,
)
from meterflow.operators.landings import files_read
from meterflow.operators.rollup import monthly_bills
from meterflow.plans import corrections
from meterflow.plans.billing import BillingStore, TableLog, seed_store
from meterflow.plans.jobs import USAGE_COLUMNS, read_input
from meterflow.plans.replay import label_bounds
from meterflow.session import work_dir
from meterflow.sources import tables


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The delivery log and the ledger stored before it."""
    ledger = read_input(spark, folder, "usage_ledger").select(*LEDGER_COLUMNS)
    return read_input(spark, folder, "meter_readings"), plain_ids(compact_ids(ledger).dropDuplicates(list(LEDGER_KEY)))


def ledger_rebuild_with_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Usage after every stored reading took the values it was delivered with last."""
    readings, ledger = _inputs(spark, folder)
    store = BillingStore(work_dir(spark, "corrected"))
    seed_store(spark, store, ledger)
    corrections.apply_corrections(spark, store, readings)
    return store.read_usage(spark).select(*USAGE_COLUMNS)


def withdraw_deliveries(
    spark: SparkSession, folder: str, start: str = "2025-12-10-00", end: str = "2025-12-11-00"
) -> DataFrame:
    """Every total that changes when the deliveries of a faulty ingestion day are taken back."""
    readings, opening = _inputs(spark, folder)
    store = BillingStore(work_dir(spark, "withdrawn"))
    seed_store(spark, store, extend_ledger(opening, batch_readings(readings, LEDGER_KEY, compact=True)))
    before = f"{store.root}/before"
    store.read_usage(spark).write.option("compression", "zstd").parquet(before)
    corrections.withdraw_deliveries(spark, store, TableLog(readings), opening, start, end)
    return restated_usage(spark.read.parquet(before), store.read_usage(spark))


def _ledger_of_daily_runs(spark: SparkSession, folder: str, job: str) -> str:
    """The ledger with the files that one billing run a day leaves in each hour."""
    readings, opening = _inputs(spark, folder)
    path = work_dir(spark, job) + "/ledger"
    tables.write_partitioned(opening, path, "append")
    first, last = label_bounds(readings)
    if first is not None:
        new = unseen_readings(dedup_readings(admit_readings(readings), LEDGER_KEY), opening)
        runs = new.select(*LEDGER_COLUMNS, F.substring("ingestion_hour", 1, 10).alias("day"))
        days = (datetime.fromisoformat(last[:10]) - datetime.fromisoformat(first[:10])).days + 1
        tables.append_runs(runs, path, "day", first[:10], days)
    return path


def ledger_file_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, files and bytes of each ledger hour after daily runs."""
    return corrections.hour_files(spark, _ledger_of_daily_runs(spark, folder, "file-sizes"))


def ledger_compaction(spark: SparkSession, folder: str, processed_until: str = "2026-01-06 00:00:00") -> DataFrame:
    """Each ledger hour after compaction, with its files before and after."""
    path = _ledger_of_daily_runs(spark, folder, "compaction")
    before = f"{path}_files_before"
    corrections.hour_files(spark, path).write.parquet(before)
    corrections.compact_ledger(spark, path, processed_until)
    files = spark.read.parquet(before).select("recording_hour", F.col("files").alias("files_before"))
    after = corrections.hour_files(spark, path).select("recording_hour", F.col("files").alias("files_after"))
    return (
        corrections.hour_totals(tables.read_table(spark, path, LEDGER_SCHEMA))
        .withColumn("is_closed", corrections.is_closed(processed_until))
        .join(files, "recording_hour")
        .join(after, "recording_hour")
    )


def bill_changes_by_cutoff(spark: SparkSession, folder: str, first_cutoff: str = "2025-11-17-00") -> DataFrame:
    """Every customer's bill of every month at each daily ingestion cut-off until it is final."""
    readings, ledger = _inputs(spark, folder)
    _, last = label_bounds(readings)
    return bills_by_cutoff(readings, ledger, first_cutoff, first_midnight_after(last or first_cutoff))


def _stored(readings: DataFrame, opening: DataFrame) -> DataFrame:
    return extend_ledger(opening, batch_readings(readings, LEDGER_KEY, compact=True))


def double_billed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings stored twice because a street relay sent them on under an id of its own."""
    readings, opening = _inputs(spark, folder)
    relayed = read_input(spark, folder, "relayed_readings").select(*readings.columns)
    return meters.double_billed(_stored(readings.unionByName(relayed), opening))


def meter_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Every gap of more than a day between a meter's readings."""
    return meters.outages(_stored(*_inputs(spark, folder)))


def meter_handovers(spark: SparkSession, folder: str) -> DataFrame:
    """Usage billed to someone other than the customer who held the meter."""
    return meters.billed_to_others(_stored(*_inputs(spark, folder)), read_input(spark, folder, "meter_assignments"))


def rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated customers with readings in the last day, week and month, from stored hourly summaries."""
    path = work_dir(spark, "activity") + "/hourly_activity"
    hourly_activity(_stored(*_inputs(spark, folder))).write.parquet(path)
    return active_customers(spark.read.parquet(path))


def expected_final_bills(
    spark: SparkSession, folder: str, cutoff: str = "2026-01-01-00", known_from: str = "2025-11-17-00"
) -> DataFrame:
    """Bills of the month before the cut-off, and what late readings are expected to make of them.

    Delays are taken from readings recorded since ``known_from`` and so long before the
    cut-off that none of the same age can still arrive.
    """
    readings, opening = _inputs(spark, folder)
    batch = dedup_readings(admit_readings(readings.where(F.col("ingestion_hour") < cutoff)), LEDGER_KEY)
    path = work_dir(spark, "expected-bills") + "/sent"
    unseen_readings(batch, opening).write.parquet(path)
    sent = spark.read.parquet(path)
    end = datetime.strptime(cutoff, "%Y-%m-%d-%H")
    known_until = (end - timedelta(days=LATENESS_DAYS + 1)).strftime("%Y-%m-%d-%H")
    month = (end - timedelta(hours=1)).strftime("%Y-%m")
    return expected_bills(sent, opening, month, cutoff, arrived_shares(sent, known_from, known_until))


def recover_missed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every monthly bill that gains readings from files which landed too late for all runs over their hour."""
    readings, opening = _inputs(spark, folder)
    root = work_dir(spark, "missed-files")
    files_read(read_input(spark, folder, "file_landings"), read_input(spark, folder, "run_windows")).write.parquet(f"{root}/read")
    known = spark.read.parquet(f"{root}/read")
    missed = readings.join(known, "source_file", "left_anti")
    store = BillingStore(f"{root}/store")
    seed_store(spark, store, _stored(readings.join(known, "source_file", "left_semi"), opening))
    customer_month = ["customer_id", "usage_month"]

    def bills(name: str) -> DataFrame:
        ledger = store.read_ledger(spark)
        counts = ledger.groupBy("customer_id", month_of(F.col("recording_hour")).alias("usage_month")).agg(F.count(F.lit(1)).alias("readings"))
        monthly_bills(ledger).drop("last_hour").join(counts, customer_month).write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    old = bills("before").select(*customer_month, F.col("readings").alias("had"), F.col("billed_usage_gallons").alias("old_billed_usage_gallons"))
    corrections.add_missed_deliveries(spark, store, missed)
    new = bills("after").withColumnRenamed("billed_usage_gallons", "new_billed_usage_gallons")
    added = F.col("readings") - F.coalesce("had", F.lit(0))
    return (
        new.join(old, customer_month, "left")
        .select(*customer_month, added.alias("added_readings"), "old_billed_usage_gallons", "new_billed_usage_gallons")
        .where("added_readings > 0")
    )

"""Corrections, withdrawals and compaction of a deployment's stored tables.

Besides adding what runs missed, these are the only operations that change or remove
stored readings. The ledger is rewritten through ``meterflow.sources.rewrites``, so a stop loses nothing. What is
rewritten depends on the deliveries alone, so running an operation again completes it,
and running it after it completed changes nothing.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import exact_sum
from meterflow.model import LATENESS_DAYS, LEDGER_KEY, LEDGER_SCHEMA
from meterflow.operators.admission import admit_readings, window_labels
from meterflow.operators.corrections import latest_versions, without_deliveries
from meterflow.plans.billing import BillingStore, ReadingLog, add_to_ledger, restate_usage
from meterflow.sources import tables
from meterflow.sources.rewrites import finish_rewrites, rewrite_partitions


def _hours_of(deliveries: DataFrame) -> list[str]:
    """The recording hours of some deliveries: at most one label for each hour of the calendar."""
    return sorted(row[0] for row in deliveries.select("recording_hour").distinct().collect())


def apply_corrections(spark: SparkSession, store: BillingStore, deliveries: DataFrame) -> list[str]:
    """Let the latest delivery of each reading replace the stored one, and restate the totals.

    Billing runs ignore a resent reading with another value. After a data fix, this
    gives the resent values effect, also where they name another customer. Readings
    not stored yet are added. Returns the recording hours that were rewritten.
    """
    versions = admit_readings(deliveries)
    hours = _hours_of(versions)
    if hours:
        rewrite_partitions(
            spark,
            store.ledger,
            LEDGER_SCHEMA,
            lambda: latest_versions(tables.read_hour_set(spark, store.ledger, LEDGER_SCHEMA, hours), versions),
            hours,
        )
        restate_usage(spark, store, hours)
    return hours


def add_missed_deliveries(spark: SparkSession, store: BillingStore, deliveries: DataFrame) -> list[str]:
    """Store the readings of files that no run has read, and restate the totals.

    What is stored already stays as it is, so adding the same deliveries again changes
    nothing. Refused deliveries are left out. Returns the recording hours that were restated.
    """
    admitted = admit_readings(deliveries)
    hours = _hours_of(admitted)
    if hours:
        add_to_ledger(spark, store, admitted, hours, LEDGER_KEY)
        restate_usage(spark, store, hours)
    return hours


def withdraw_deliveries(
    spark: SparkSession, store: BillingStore, log: ReadingLog, opening: DataFrame, start: datetime | str, end: datetime | str
) -> list[str]:
    """Take back what the ingestion hours ``floor(start) <= h < floor(end)`` delivered.

    Their readings leave the ledger, unless they were in the ``opening`` ledger that the
    deployment started from or were delivered at another time too; then that delivery
    counts. Of the log, only hours that can hold such a delivery are read. Returns the
    recording hours that were rewritten.
    """
    first, last = window_labels(start, end)
    withdrawn = admit_readings(log.window(first, last))
    hours = _hours_of(withdrawn)
    if not hours:
        return hours
    # A reading arrives from two hours before its recording hour to a week after it.
    at = lambda label, **shift: datetime.strptime(label, "%Y-%m-%d-%H") + timedelta(**shift)
    around = log.window(at(hours[0], hours=-2), at(hours[-1], days=LATENESS_DAYS, hours=2))
    others = admit_readings(around).where((F.col("ingestion_hour") < first) | (F.col("ingestion_hour") >= last))
    rewrite_partitions(
        spark,
        store.ledger,
        LEDGER_SCHEMA,
        lambda: without_deliveries(
            tables.read_hour_set(spark, store.ledger, LEDGER_SCHEMA, hours), withdrawn, others, opening
        ),
        hours,
    )
    restate_usage(spark, store, hours)
    return hours


def hour_files(spark: SparkSession, path: str) -> DataFrame:
    """Readings, data files and their bytes for each stored ledger hour."""
    file = F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes"))
    rows = tables.read_table(spark, path, LEDGER_SCHEMA).select("recording_hour", file.alias("file"))
    return (
        rows.groupBy("recording_hour", "file")
        .agg(F.count(F.lit(1)).alias("readings"))
        .groupBy("recording_hour")
        .agg(
            F.sum("readings").alias("readings"),
            F.count(F.lit(1)).alias("files"),
            F.sum("file.bytes").alias("bytes"),
        )
    )


def is_closed(processed_until: datetime | str, hour: str = "recording_hour"):
    """Whether no reading can be admitted for an hour any more once all input up to a time is processed."""
    end = F.to_timestamp(hour, "yyyy-MM-dd-HH") + F.make_dt_interval(F.lit(LATENESS_DAYS), F.lit(1))
    return end <= F.lit(processed_until).cast("timestamp")


def compact_ledger(spark: SparkSession, path: str, processed_until: datetime | str) -> list[str]:
    """Merge the files of every closed ledger hour into one; open hours and single files stay as they are.

    Returns the hours that were rewritten: none when called again.
    """
    finish_rewrites(spark, path, LEDGER_SCHEMA)
    crowded = hour_files(spark, path).where((F.col("files") > 1) & is_closed(processed_until))
    hours = _hours_of(crowded)
    if hours:
        rewrite_partitions(
            spark, path, LEDGER_SCHEMA, lambda: tables.read_hour_set(spark, path, LEDGER_SCHEMA, hours), hours, one_file=True
        )
    return hours


def hour_totals(ledger: DataFrame) -> DataFrame:
    """Readings and volume of each recording hour."""
    return ledger.groupBy("recording_hour").agg(
        F.count(F.lit(1)).alias("readings"), exact_sum(F.col("usage_gallons")).alias("total_usage_gallons")
    )

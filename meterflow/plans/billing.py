"""The billing run: one ingestion window into the ledger, hourly and month-to-date tables.

A run reads the window's deliveries, sets refused ones aside in the
quarantine, deduplicates the admitted ones and appends unseen readings to the
insert-only ledger. It then re-aggregates the recording hours those readings
touch from the ledger and restates month-to-date totals from the earliest
touched hour to the end of the latest touched hour's month.

Every range a run rewrites is taken from its input alone, and every write is
either insert-only or a replacement of whole partitions, so repeating a
window changes nothing and rerunning a window that stopped part way gives the
tables an uninterrupted run would have.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meterflow.functions import hour_label, month_end_label, month_start_label
from meterflow.model import CUMULATIVE_SCHEMA, HOURLY_SCHEMA, LEDGER_SCHEMA, RAW_SCHEMA
from meterflow.operators.admission import ingestion_window, window_labels, with_reject_reason
from meterflow.operators.ledger import LEDGER_COLUMNS, compact_ids, dedup_readings
from meterflow.operators.rollup import hourly_usage, month_to_date
from meterflow.sources import tables
from meterflow.sources.jsonl import read_readings

QUARANTINE_SCHEMA = StructType(
    [f for f in RAW_SCHEMA.fields if f.name != "ingestion_hour"]
    + [
        StructField("source_file", StringType()),
        StructField("reason", StringType()),
        StructField("ingestion_hour", StringType()),
    ]
)


@dataclass(frozen=True)
class BillingStore:
    """Folder layout of one deployment's stored tables."""

    root: str

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def hourly(self) -> str:
        return f"{self.root}/hourly_usage"

    @property
    def cumulative(self) -> str:
        return f"{self.root}/cumulative_usage"

    @property
    def restated(self) -> str:
        """Hourly rows of the run under way."""
        return f"{self.root}/restated_hours"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def streamed_quarantine(self) -> str:
        return f"{self.root}/quarantine_by_batch"

    def read_ledger(self, spark: SparkSession) -> DataFrame:
        return tables.read_table(spark, self.ledger, LEDGER_SCHEMA)

    def read_hourly(self, spark: SparkSession) -> DataFrame:
        return tables.read_table(spark, self.hourly, HOURLY_SCHEMA)

    def read_cumulative(self, spark: SparkSession) -> DataFrame:
        return tables.read_table(spark, self.cumulative, CUMULATIVE_SCHEMA)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        """Deliveries refused by window runs and by stream batches."""
        refused = [
            tables.read_table(spark, path, QUARANTINE_SCHEMA).select(*QUARANTINE_SCHEMA.fieldNames())
            for path in (self.quarantine, self.streamed_quarantine)
        ]
        return refused[0].union(refused[1])

    def read_usage(self, spark: SparkSession) -> DataFrame:
        """Hourly and month-to-date values side by side, one row per customer and hour."""
        return self.read_hourly(spark).join(
            self.read_cumulative(spark), ["customer_id", "recording_hour"], "full"
        )


class ReadingLog(ABC):
    """Where a run reads deliveries from: landed JSONL folders or a table of deliveries."""

    @abstractmethod
    def window(self, start_label: str, end_label: str) -> DataFrame:
        """Deliveries of the ingestion hours ``start_label <= h < end_label``."""


@dataclass(frozen=True)
class JsonlLog(ReadingLog):
    """The raw log as landed: ``root/ingestion_hour=<label>/*.json``."""

    spark: SparkSession
    root: str

    def window(self, start_label: str, end_label: str) -> DataFrame:
        return read_readings(self.spark, self.root, start_label, end_label)


@dataclass(frozen=True)
class TableLog(ReadingLog):
    """Deliveries already in a table with ``ingestion_hour`` and ``source_file`` columns."""

    deliveries: DataFrame

    def window(self, start_label: str, end_label: str) -> DataFrame:
        return ingestion_window(self.deliveries, start_label, end_label)


@dataclass
class RunSummary:
    """What one run did: the recording hours it restated and its floored window."""

    hours: list[str] = field(default_factory=list)
    rejected: bool = False
    start_label: str | None = None
    end_label: str | None = None

    @property
    def empty(self) -> bool:
        return not self.hours


def seed_store(spark: SparkSession, store: BillingStore, ledger: DataFrame) -> None:
    """Start a deployment from an existing ledger, with its hourly and month-to-date totals.

    The ledger is written first, so that whatever computes it runs only once.
    The totals are taken from the stored one, in two concurrent Spark jobs.
    """
    tables.write_partitioned(ledger.select(*LEDGER_COLUMNS), store.ledger, "append")
    hourly = hourly_usage(store.read_ledger(spark))
    writes = [
        (hourly, store.hourly),
        (month_to_date(hourly).select(*CUMULATIVE_SCHEMA.fieldNames()), store.cumulative),
    ]
    with ThreadPoolExecutor(len(writes)) as pool:
        list(pool.map(lambda w: tables.write_partitioned(w[0], w[1], "append"), writes))


def _write_quarantine(classified: DataFrame, store: BillingStore, batch: int | None) -> None:
    """Replace what the same run refused before: a window's hours, or one stream batch.

    Files of an hour can reach a stream in several batches, so each batch has
    hour folders of its own.
    """
    rejects = classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames())
    path = store.quarantine if batch is None else f"{store.streamed_quarantine}/batch={batch}"
    tables.write_partitioned(rejects, path, "overwrite", "ingestion_hour")


def add_to_ledger(
    spark: SparkSession,
    store: BillingStore,
    admitted: DataFrame,
    hours: list[str],
    keys: Sequence[str] = ("record_id",),
) -> None:
    """Stage 1: deduplicate admitted readings by ``keys`` and append the unseen ones."""
    batch = dedup_readings(compact_ids(admitted), keys).select(*LEDGER_COLUMNS)
    tables.insert_missing(spark, batch, store.ledger, LEDGER_SCHEMA, hours)


def restate_usage(spark: SparkSession, store: BillingStore, hours: list[str]) -> None:
    """Stages 2 and 3: bring hourly and month-to-date tables in line with the ledger of ``hours``.

    Running totals are restated from the first of the hours to the end of the last
    one's month. That horizon comes from the input alone, and totals restart every
    month, so no later month can change. Replaced hours hold only what the ledger has,
    and hours it has no reading for are emptied.

    The new hourly rows are few next to the readings behind them. They are written once
    to a table of their own, from which both stored tables are then written at the same
    time: the totals take the changed hours from there and the others as stored.
    """
    ledger = tables.read_hour_set(spark, store.ledger, LEDGER_SCHEMA, hours)
    summed = hourly_usage(ledger).select(*HOURLY_SCHEMA.fieldNames())
    summed.write.mode("overwrite").option("compression", "zstd").parquet(store.restated)
    fresh = spark.read.schema(HOURLY_SCHEMA).parquet(store.restated)
    gone = sorted(set(hours) - {row[0] for row in fresh.select("recording_hour").distinct().collect()})
    stored = tables.read_hours(
        spark, store.hourly, HOURLY_SCHEMA, month_start_label(hours[0]), month_end_label(hours[-1])
    ).select(*HOURLY_SCHEMA.fieldNames())
    totals = month_to_date(stored.where(~F.col("recording_hour").isin(hours)).unionByName(fresh))
    writes = [
        (fresh, store.hourly, HOURLY_SCHEMA),
        (totals.where(F.col("recording_hour") >= hours[0]), store.cumulative, CUMULATIVE_SCHEMA),
    ]
    with ThreadPoolExecutor(len(writes)) as pool:
        list(pool.map(lambda write: tables.replace_partitions(spark, *write, gone), writes))


def process_deliveries(
    spark: SparkSession,
    store: BillingStore,
    deliveries: DataFrame,
    keys: Sequence[str] = ("record_id",),
    batch: int | None = None,
) -> RunSummary:
    """Quarantine, deduplicate, store and restate one batch of deliveries.

    ``keys`` identifies a reading within the batch: ``record_id`` for a
    window run, the ledger key for stream batches, whose result must not
    depend on where the stream was cut into batches. ``batch`` is a stream
    batch's number.
    """
    classified = (
        with_reject_reason(deliveries)
        .withColumn("recording_hour", hour_label(F.col("recording_time")))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        # One row per touched recording hour, plus one when anything was refused.
        seen = (
            classified.select(
                F.when(F.col("reason").isNull(), F.col("recording_hour")).alias("h"),
                F.col("reason").isNotNull().alias("refused"),
            )
            .distinct()
            .collect()
        )
        summary = RunSummary(
            hours=sorted(r.h for r in seen if not r.refused), rejected=any(r.refused for r in seen)
        )
        if summary.rejected:
            _write_quarantine(classified, store, batch)
        if summary.empty:
            return summary
        admitted = classified.where(F.col("reason").isNull()).drop("reason", "source_file")
        add_to_ledger(spark, store, admitted, summary.hours, keys)
        restate_usage(spark, store, summary.hours)
        return summary
    finally:
        classified.unpersist()


def run_window(
    spark: SparkSession,
    store: BillingStore,
    log: ReadingLog,
    start: datetime | str,
    end: datetime | str,
) -> RunSummary:
    """Process the ingestion hours ``floor(start) <= h < floor(end)`` into the stored tables.

    Raises ``ValueError`` when the window ends before it starts. A window
    without admitted readings returns early and changes no stored row.
    """
    start_label, end_label = window_labels(start, end)
    summary = process_deliveries(spark, store, log.window(start_label, end_label))
    summary.start_label, summary.end_label = start_label, end_label
    return summary

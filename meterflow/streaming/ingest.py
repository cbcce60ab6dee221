"""Streaming billing: incremental ledger, deduplication, hourly upserts, quarantine and bills.

Stateful work runs in ``foreachBatch`` against hour-partitioned tables. Each
batch handler only appends unseen keys or replaces whole partitions it
recomputes, so a batch replayed after a failure leaves the tables as they
were: the sinks are idempotent and the checkpoint makes the whole exactly
once. Deduplication state is the deduplicated table itself, consulted only
for recording hours the event-time watermark has not passed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from meterflow.functions import exact_sum, hour_label, month_end_label, month_of, month_start_label
from meterflow.model import HOURLY_SCHEMA, LEDGER_KEY, STREAM_WATERMARK
from meterflow.operators.admission import admitted, with_recording_hour, with_reject_reason
from meterflow.operators.ledger import compact_ids, dedup_readings, plain_ids
from meterflow.plans.billing import BillingStore, process_deliveries
from meterflow.sources import tables
from meterflow.sources.jsonl import LANDED_SCHEMA, with_source_file

WATERMARK_DELAY = timedelta(hours=int(STREAM_WATERMARK.split()[0]))

DEDUP_SCHEMA = StructType(
    [
        StructField("record_id", StringType()),
        StructField("meter_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("recording_time", TimestampType()),
        StructField("usage_gallons", DoubleType()),
        StructField("ingestion_hour", StringType()),
        StructField("recording_hour", StringType()),
        StructField("batch_id", StringType()),
    ]
)

HOURLY_WINDOW_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("total_usage_gallons", DoubleType()),
        StructField("recording_hour", StringType()),
    ]
)

BILLS_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("billed_usage_gallons", DoubleType()),
        StructField("usage_month", StringType()),
    ]
)


def reading_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of the landed log as a stream, with the fixed schema and their file name.

    ``ingestion_hour`` is the last field of the schema, so partition values
    are taken from the folder names even when the stream starts on an empty log.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA).option("basePath", root)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_source_file(reader.json(root))


def run_available(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], name: str
) -> None:
    """Process everything landed since the checkpoint, in batches, then stop."""
    query = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def billing_handler(spark: SparkSession, store: BillingStore) -> Callable[[DataFrame, int], None]:
    """Batch handler that runs the billing job on each stream batch.

    Readings are deduplicated by ledger key, so the stored tables do not
    depend on how the stream is cut into batches.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_deliveries(spark, store, batch, LEDGER_KEY, batch_id)

    return handle


PROGRESS_SCHEMA = StructType(
    [StructField("newest_event", TimestampType()), StructField("batch_id", StringType())]
)


def _state_hours(spark: SparkSession, path: str, batch_id: int) -> tuple[str, str] | None:
    """First and last recording hour that batches before ``batch_id`` may still be asked about."""
    progress = tables.read_table(spark, f"{path}_progress", PROGRESS_SCHEMA)
    newest = F.max("newest_event")
    delay = F.make_dt_interval(F.lit(0), F.lit(int(WATERMARK_DELAY.total_seconds() // 3600)))
    earlier = progress.where(F.col("batch_id").cast("long") < batch_id)
    row = earlier.agg(hour_label(newest - delay).alias("first"), hour_label(newest).alias("last")).first()
    return None if row["last"] is None else (row["first"], row["last"])


def append_first_seen(spark: SparkSession, batch: DataFrame, path: str, batch_id: int = 0) -> list[str]:
    """Store batch survivors whose ``record_id`` no earlier batch stored.

    Admission runs first, so every row here is within 7 days and 65 minutes of
    its ingestion hour and none is late for the watermark. Within the batch
    the survivor rule picks one delivery per id; across batches the first
    stored wins, which is the earliest ingestion hour as the log is streamed
    in ingestion order.

    A batch consults only rows and progress of the batches before it, from the
    watermark to their newest event, and replaces its own partitions (recording
    hour and batch). Replayed after a stop at any step it therefore finds the
    same state and stores the same rows. Hour labels are computed by Spark, in
    the session's time zone. Returns the recording hours of all admitted rows,
    stored before or not, so a replay restates them too.
    """
    stored = [c for c in DEDUP_SCHEMA.fieldNames() if c != "batch_id"]
    rows = with_recording_hour(admitted(batch)).select(*stored).persist()
    try:
        hours = sorted(r[0] for r in rows.select("recording_hour").distinct().collect())
        if not hours:
            return []
        # The hour follows from the time, so it needn't be shuffled with it.
        new = with_recording_hour(dedup_readings(compact_ids(rows.drop("recording_hour")), ["record_id"]))
        if bounds := _state_hours(spark, path, batch_id):
            state = tables.read_hours(spark, path, DEDUP_SCHEMA, *bounds)
            state = state.where(F.col("batch_id").cast("long") < batch_id)
            new = new.join(compact_ids(state.select("record_id")), "record_id", "left_anti")
        (
            plain_ids(new.select(*stored).hint("rebalance", "recording_hour"))
            .withColumn("batch_id", F.lit(str(batch_id)))
            .select(*DEDUP_SCHEMA.fieldNames())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy("recording_hour", "batch_id")
            .parquet(path)
        )
        progress = rows.agg(F.max("recording_time").alias("newest_event")).withColumn("batch_id", F.lit(str(batch_id)))
        tables.write_partitioned(progress, f"{path}_progress", "overwrite", "batch_id")
        return hours
    finally:
        rows.unpersist()


def dedup_handler(spark: SparkSession, path: str) -> Callable[[DataFrame, int], None]:
    """Batch handler keeping one reading per ``record_id`` in the table at ``path``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_first_seen(spark, batch, path, batch_id)

    return handle


def hourly_upsert_handler(spark: SparkSession, dedup_path: str, hourly_path: str):
    """Batch handler that deduplicates and upserts one-hour usage windows per customer.

    The hours of the batch's readings are re-summed from the deduplicated
    table and their partitions replaced, so every key of a touched hour holds
    its current total, keys of other hours keep their rows, and a replayed
    batch writes the same values again.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        hours = append_first_seen(spark, batch, dedup_path, batch_id)
        if not hours:
            return
        readings = tables.read_hour_set(spark, dedup_path, DEDUP_SCHEMA, hours)
        windows = (
            readings.groupBy("customer_id", F.window("recording_time", "1 hour").alias("w"))
            .agg(exact_sum(F.col("usage_gallons")).alias("total_usage_gallons"))
            .select(
                "customer_id",
                F.col("w.start").alias("window_start"),
                F.col("w.end").alias("window_end"),
                "total_usage_gallons",
                hour_label(F.col("w.start")).alias("recording_hour"),
            )
        )
        tables.replace_partitions(spark, windows, hourly_path, HOURLY_WINDOW_SCHEMA)

    return handle


def monthly_bills_handler(spark: SparkSession, store: BillingStore, bills_path: str):
    """Batch handler that runs the billing job and then restates the bills of touched months.

    A month's bill is the sum of its hourly totals, which the billing job has
    just restated; summing the hourly table (one row per customer and hour)
    instead of the ledger keeps the work per batch proportional to customers
    times hours, not to readings.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        summary = process_deliveries(spark, store, batch, LEDGER_KEY, batch_id)
        if summary.empty:
            return
        months = sorted({h[:7] for h in summary.hours})
        hourly = tables.read_hours(
            spark, store.hourly, HOURLY_SCHEMA, month_start_label(months[0] + "-01-00"),
            month_end_label(months[-1] + "-01-00"),
        ).where(month_of(F.col("recording_hour")).isin(months))
        bills = (
            hourly.withColumn("usage_month", month_of(F.col("recording_hour")))
            .groupBy("customer_id", "usage_month")
            .agg(exact_sum(F.col("total_usage_gallons")).alias("billed_usage_gallons"))
        )
        tables.replace_partitions(spark, bills, bills_path, BILLS_SCHEMA, column="usage_month")

    return handle


def quarantine_stream(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Route refused deliveries with their reason to a Parquet quarantine table.

    The file sink records each committed batch in its own log, so a row is
    written exactly once across stops and restarts.
    """
    refused = with_reject_reason(stream).where(F.col("reason").isNotNull())
    query = (
        refused.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("ingestion_hour")
        .trigger(availableNow=True)
        .start(path)
    )
    query.awaitTermination()

"""Named streaming jobs over a folder of input tables.

The delivery log is landed as JSONL in ingestion-hour order, in several
appends; after each append one ``availableNow`` run picks up what landed, so
every job exercises stopping and resuming from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import exact_sum
from meterflow.model import LEDGER_KEY, READING_FIELDS
from meterflow.operators.ledger import LEDGER_COLUMNS, compact_ids
from meterflow.plans.billing import QUARANTINE_SCHEMA, BillingStore, JsonlLog, seed_store
from meterflow.plans.jobs import USAGE_COLUMNS, read_input
from meterflow.session import work_dir
from meterflow.sources import tables
from meterflow.sources.jsonl import land_readings
from meterflow.streaming import ingest
from meterflow.streaming.audit import AuditedStore, audit_handler

LANDINGS = 3


def land_in_order(deliveries: DataFrame, root: str, parts: int = LANDINGS) -> Iterator[None]:
    """Land the log in ``parts`` appends of consecutive ingestion-hour ranges, oldest first.

    Yields after each append. Labels are split by text, so a malformed label
    lands with the hour it sorts next to.
    """
    # The distinct labels: one per ingestion hour, bounded by the log's time span.
    labels = sorted(r[0] for r in deliveries.select("ingestion_hour").distinct().collect())
    step = max(1, len(labels) // parts)
    bounds = labels[step::step][: parts - 1]
    lower = None
    for upper in [*bounds, None]:
        part = deliveries
        if lower is not None:
            part = part.where(F.col("ingestion_hour") >= lower)
        if upper is not None:
            part = part.where(F.col("ingestion_hour") < upper)
        land_readings(part, root)
        yield
        lower = upper


def _stream_runs(
    spark: SparkSession, sf_dir: str, job: str, handler_for: Callable[[str], Callable]
) -> str:
    base = work_dir(spark, job)
    root = f"{base}/raw"
    for _ in land_in_order(read_input(spark, sf_dir, "meter_readings"), root):
        ingest.run_available(ingest.reading_stream(spark, root), f"{base}/checkpoint", handler_for(base), job)
    return base


def stream_available_now(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Billing tables kept by repeated ``availableNow`` runs over the landed log."""
    store = BillingStore(work_dir(spark, "stream-billing-store"))
    seed_store(spark, store, read_input(spark, sf_dir, "usage_ledger").select(*LEDGER_COLUMNS))
    _stream_runs(spark, sf_dir, "stream-billing", lambda base: ingest.billing_handler(spark, store))
    return store.read_usage(spark).select(*USAGE_COLUMNS)


def stream_dedup_watermark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One reading per record id from the stream, with watermark-bounded state."""
    base = _stream_runs(
        spark, sf_dir, "stream-dedup", lambda base: ingest.dedup_handler(spark, f"{base}/dedup")
    )
    return tables.read_table(spark, f"{base}/dedup", ingest.DEDUP_SCHEMA).select(
        "record_id", "meter_id", "customer_id", "recording_time", "usage_gallons", "recording_hour",
        "ingestion_hour",
    )


def stream_hourly_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hour usage windows per customer, upserted by key from the deduplicated stream."""
    base = _stream_runs(
        spark,
        sf_dir,
        "stream-hourly",
        lambda base: ingest.hourly_upsert_handler(spark, f"{base}/dedup", f"{base}/hourly"),
    )
    return tables.read_table(spark, f"{base}/hourly", ingest.HOURLY_WINDOW_SCHEMA).select(
        "customer_id", "window_start", "window_end", "total_usage_gallons"
    )


def stream_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refused deliveries of the stream with their reason, each written once."""
    base = work_dir(spark, "stream-quarantine")
    root = f"{base}/raw"
    for _ in land_in_order(read_input(spark, sf_dir, "meter_readings"), root):
        ingest.quarantine_stream(ingest.reading_stream(spark, root), f"{base}/quarantine", f"{base}/checkpoint")
    return tables.read_table(spark, f"{base}/quarantine", QUARANTINE_SCHEMA).select(
        *READING_FIELDS, "ingestion_hour", "source_file", "reason"
    )


def stream_monthly_bills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly bills kept current while the stream is processed."""
    store = BillingStore(work_dir(spark, "stream-bills-store"))
    seed_store(spark, store, read_input(spark, sf_dir, "usage_ledger").select(*LEDGER_COLUMNS))
    bills = f"{store.root}/monthly_bills"
    seeded = store.read_ledger(spark).withColumn("usage_month", F.substring("recording_hour", 1, 7))
    tables.write_partitioned(
        seeded.groupBy("customer_id", "usage_month").agg(
            exact_sum(F.col("usage_gallons")).alias("billed_usage_gallons")
        ),
        bills,
        "overwrite",
        "usage_month",
    )
    _stream_runs(spark, sf_dir, "stream-bills", lambda base: ingest.monthly_bills_handler(spark, store, bills))
    return tables.read_table(spark, bills, ingest.BILLS_SCHEMA).select(
        "customer_id", "usage_month", "billed_usage_gallons"
    )


def stream_late_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every month-to-date row that an ingestion day of the stream changed or added, before and after."""
    store = AuditedStore(work_dir(spark, "stream-audit-store"))
    ledger = read_input(spark, sf_dir, "usage_ledger").select(*LEDGER_COLUMNS)
    store.open_with(compact_ids(ledger).dropDuplicates(list(LEDGER_KEY)))
    _stream_runs(
        spark, sf_dir, "stream-audit", lambda base: audit_handler(spark, store, JsonlLog(spark, f"{base}/raw"))
    )
    return store.audit(spark).select(
        "batch_day", "customer_id", "recording_hour", "old_cumulative_usage_gallons", "new_cumulative_usage_gallons"
    )

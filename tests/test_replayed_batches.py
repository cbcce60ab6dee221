"""Batches run again after a stop, window bounds, whole JSON lines and unusual volumes."""

import pytest

from meterflow.model import LEDGER_KEY
from meterflow.operators import rollup
from meterflow.operators.admission import window_labels
from meterflow.operators.diagnostics import customer_id_variants
from meterflow.plans.billing import BillingStore, process_deliveries
from meterflow.session import work_dir
from meterflow.sources import tables
from meterflow.streaming import ingest
from tests.conftest import deliveries, delivery


def _first_batch(spark):
    """Two weeks of readings at once: wider than the watermark."""
    return deliveries(
        spark,
        [
            delivery("m", "c", "2026-01-01T05:10:00", 1.0, "old", "2026-01-01-05"),
            delivery("m", "c", "2026-01-15T05:10:00", 2.0, "new", "2026-01-15-05"),
        ],
    )


def _totals(spark, base):
    rows = tables.read_table(spark, f"{base}/hourly", ingest.HOURLY_WINDOW_SCHEMA).collect()
    return sorted((r.recording_hour, r.total_usage_gallons) for r in rows)


def test_a_replayed_batch_changes_nothing(spark):
    base = work_dir(spark, "replayed")
    handle = ingest.hourly_upsert_handler(spark, f"{base}/dedup", f"{base}/hourly")
    # A run that stopped after storing the readings, before it wrote the hourly table.
    ingest.append_first_seen(spark, _first_batch(spark), f"{base}/dedup", 0)
    for _ in range(2):
        handle(_first_batch(spark), 0)
    retry = deliveries(spark, [delivery("m", "c", "2026-01-15T05:10:00", 2.0, "new", "2026-01-15-06")])
    for _ in range(2):
        handle(retry, 1)
    assert _totals(spark, base) == [("2026-01-01-05", 1.0), ("2026-01-15-05", 2.0)]


def test_refused_rows_of_two_batches_of_one_hour_stay(spark):
    store = BillingStore(work_dir(spark, "refused"))
    for batch, record in ((0, "a"), (1, "b"), (1, "b")):
        rows = deliveries(spark, [delivery("m", None, "2026-01-15T10:05:00", 1.0, record)])
        process_deliveries(spark, store, rows, LEDGER_KEY, batch)
    assert sorted(r.record_id for r in store.read_quarantine(spark).collect()) == ["a", "b"]


def test_a_window_that_ends_before_it_starts_is_refused():
    for start, end in (("2026-01-15T10:40:00", "2026-01-15T10:20:00"), ("2026-01-15T10:00:00", "2026-01-15T11:00:00+02:00")):
        with pytest.raises(ValueError):
            window_labels(start, end)
    assert window_labels("2026-01-15T10:20:00", "2026-01-15T12:40:00+01:00") == ("2026-01-15-10", "2026-01-15-11")


def test_huge_and_tiny_volumes_are_summed(spark):
    ledger = deliveries(
        spark,
        [
            delivery("m", "big", "2026-01-15T10:05:00", 1e33, "1"),
            delivery("m", "tiny", "2026-01-15T10:05:00", 1e-7, "2"),
            delivery("m", "tiny", "2026-01-15T11:05:00", 1.5, "3"),
        ],
    ).withColumnRenamed("ingestion_hour", "recording_hour")
    usage = rollup.month_to_date(rollup.hourly_usage(ledger)).collect()
    assert {(r.customer_id, r.recording_hour[-2:]): r.cumulative_usage_gallons for r in usage} == {
        ("big", "10"): 1e33, ("tiny", "10"): pytest.approx(1e-7), ("tiny", "11"): pytest.approx(1.5000001, abs=1e-12),
    }


def test_customer_ids_keep_letters_without_one_upper_case(spark):
    ids = spark.createDataFrame([("straße",), ("STRAßE ",), ("STRASSE",)], "customer_id string")
    found = customer_id_variants(ids, ids.limit(0)).collect()
    assert [(r.canonical_id, r.variants) for r in found] == [("STRAßE", 2)]

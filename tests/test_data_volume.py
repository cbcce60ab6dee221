"""Readings are computed, moved and stored no more often or larger than needed."""

import random

from pyspark.sql import functions as F

from meterflow.model import LEDGER_SCHEMA
from meterflow.operators.admission import admit_readings
from meterflow.operators.corrections import latest_versions, without_deliveries
from meterflow.operators.dated import restated_totals
from meterflow.operators.ledger import batch_readings, compact_ids, ledger_after, plain_ids, unseen_readings
from meterflow.plans import jobs
from meterflow.plans.billing import BillingStore, seed_store
from meterflow.streaming.ingest import append_first_seen
from tests.conftest import DELIVERY_DDL, delivery


def _deliveries(spark):
    rows = [delivery(f"m{i}", f"c{i % 3}", "2025-12-01 10:15:00", 1.5, f"r{i}", "2025-12-01-10") for i in range(8)]
    return spark.createDataFrame(rows, DELIVERY_DDL)


def test_stored_totals_come_from_the_stored_ledger(spark, tmp_path):
    # A volume that differs whenever it is computed shows whether the ledger was computed again.
    volume = F.udf(lambda: random.random(), "double").asNondeterministic()
    ledger = batch_readings(_deliveries(spark)).withColumn("usage_gallons", volume())
    store = BillingStore(str(tmp_path))
    seed_store(spark, store, ledger)
    stored, total = (
        df.agg(F.round(F.sum(c), 4)).first()[0]
        for df, c in ((store.read_ledger(spark), "usage_gallons"), (store.read_hourly(spark), "total_usage_gallons"))
    )
    assert stored == total


def _shuffles(df):
    """How often the rows of ``df`` are dealt out anew, where no table is small enough to be copied to all tasks."""
    spark = df.sparkSession
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        return df.select("*")._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_compact_ids_are_small_and_restored_exactly(spark):
    # Ids made up for this test: UUIDs, near misses of them, and texts around 16 bytes.
    uuid = "18e0f54f-14bc-4e84-bc9f-c443711a0cea"
    ids = [uuid, uuid.upper(), uuid + "\n", uuid[:-1], "", "r1", "a" * 15, "a" * 16, "a" * 15 + "\0", "a" * 17, "é" * 8, None]
    compact = compact_ids(spark.createDataFrame([(x,) for x in ids], "record_id string"))
    stored = [row[0] for row in compact.collect()]
    assert len(stored[0]) == 16 and len({bytes(x) for x in stored if x is not None}) == len(ids) - 1
    assert [row[0] for row in plain_ids(compact).collect()] == ids


def test_restated_totals_deal_out_the_changes_once(spark):
    changes = spark.createDataFrame([], "customer_id string, recording_hour string, usage_gallons double, batch_day string")
    assert _shuffles(restated_totals(changes, "2025-12-01")) == 1


def test_ids_are_sent_as_bytes(spark):
    stored, sent = spark.createDataFrame([], LEDGER_SCHEMA), admit_readings(_deliveries(spark))
    for changed in (latest_versions(stored, sent), without_deliveries(stored, sent, sent, stored), ledger_after(_deliveries(spark), stored)):
        assert dict(changed.dtypes)["record_id"] == "string"
        plan = changed._jdf.queryExecution().optimizedPlan().toString()
        assert "unhex(" in plan


def test_deduplicated_readings_are_not_shuffled_again_to_find_unseen_ones(spark, tmp_path):
    ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        batch_readings(_deliveries(spark)).write.parquet(f"{tmp_path}/ledger")
        stored = spark.read.schema(ledger.schema).parquet(f"{tmp_path}/ledger")
        new = unseen_readings(batch_readings(_deliveries(spark)), stored)
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2 and new.count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_a_batch_merged_twice_is_computed_once(spark, tmp_path, monkeypatch):
    batch_readings(_deliveries(spark)).write.parquet(f"{tmp_path}/usage_ledger.parquet")
    # Ids that differ whenever they are computed would be unseen again in the second merge.
    new_id = F.udf(lambda: str(random.random()), "string").asNondeterministic()
    monkeypatch.setattr(jobs, "_batch", lambda spark, folder: batch_readings(_deliveries(spark)).withColumn("record_id", new_id()))
    assert jobs.insert_missing(spark, str(tmp_path)).count() == 16


def test_streamed_readings_are_stored_as_small_as_the_ledger(spark, tmp_path):
    assert append_first_seen(spark, _deliveries(spark), f"{tmp_path}/dedup", 4) == ["2025-12-01-10"]
    files = list(tmp_path.glob("dedup/recording_hour=*/batch_id=4/part-*"))
    assert files and all(f.name.endswith(".zstd.parquet") for f in files)
    assert spark.read.parquet(f"{tmp_path}/dedup").count() == 8

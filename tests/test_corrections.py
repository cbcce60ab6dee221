"""Later corrections, withdrawn deliveries and compaction, also when stopped part way."""

import pytest
from pyspark.sql import functions as F

from meterflow.model import LEDGER_SCHEMA
from meterflow.operators.ledger import LEDGER_COLUMNS, batch_readings
from meterflow.plans import corrections
from meterflow.plans.billing import BillingStore, TableLog, seed_store
from meterflow.session import work_dir
from meterflow.sources import rewrites, tables
from tests.conftest import deliveries, delivery


def _usage(spark, store):
    rows = store.read_usage(spark).collect()
    return {(r.customer_id, r.recording_hour): (r.total_usage_gallons, r.cumulative_usage_gallons) for r in rows}


def _store(spark, readings, name):
    store = BillingStore(work_dir(spark, name))
    seed_store(spark, store, batch_readings(readings))
    return store


FIRST = [
    delivery("m1", "ann", "2026-01-15T10:10:00", 1.0, "a"),
    delivery("m2", "bob", "2026-01-15T10:20:00", 2.0, "b"),
    delivery("m1", "ann", "2026-01-15T12:10:00", 4.0, "c"),
    delivery("m1", "ann", "2026-02-01T00:10:00", 8.0, "d"),
]


def test_latest_delivery_replaces_the_stored_reading(spark):
    store = _store(spark, deliveries(spark, FIRST), "correct")
    fixes = deliveries(
        spark,
        [
            delivery("m1", "ann", "2026-01-15T10:10:00", 5.0, "a", "2026-01-16-09"),
            delivery("m1", "ann", "2026-01-15T10:10:00", 3.0, "a", "2026-01-16-10"),
            delivery("m1", "ann", "2026-01-15T10:10:00", 7.0, "a", "2026-01-16-10"),
            delivery("m2", "cid", "2026-01-15T10:20:00", 2.0, "b", "2026-01-17-00"),
            delivery("m2", "cid", "2026-01-15T10:20:00", 9.0, "b", "2026-01-30-00"),  # too late to count
        ],
    )
    want = {
        ("ann", "2026-01-15-10"): (3.0, 3.0),
        ("cid", "2026-01-15-10"): (2.0, 2.0),  # bob keeps no row of the hour
        ("ann", "2026-01-15-12"): (4.0, 7.0),
        ("ann", "2026-02-01-00"): (8.0, 8.0),
    }
    for _ in range(2):
        assert corrections.apply_corrections(spark, store, fixes) == ["2026-01-15-10"]
        assert _usage(spark, store) == want


def _withdrawn_case(spark):
    opening = deliveries(spark, [delivery("m1", "ann", "2026-01-14T23:10:00", 1.0, "old")])
    later = [
        delivery("m1", "ann", "2026-01-14T23:10:00", 1.0, "old", "2026-01-15-01"),  # resent, stays
        delivery("m1", "ann", "2026-01-15T01:10:00", 2.0, "only"),
        delivery("m1", "ann", "2026-01-15T02:10:00", 4.0, "again"),
        delivery("m1", "ann", "2026-01-15T02:10:00", 5.0, "again", "2026-01-16-02"),
        delivery("m1", "ann", "2026-01-16T03:10:00", 8.0, "next"),
    ]
    readings = deliveries(spark, later)
    store = BillingStore(work_dir(spark, "withdraw"))
    ledger = batch_readings(opening)
    seed_store(spark, store, ledger.unionByName(batch_readings(readings).where("record_id != 'old'")))
    return store, readings, ledger


def test_withdrawn_readings_leave_all_tables(spark):
    store, readings, opening = _withdrawn_case(spark)
    want = {
        ("ann", "2026-01-14-23"): (1.0, 1.0),
        ("ann", "2026-01-15-02"): (5.0, 6.0),
        ("ann", "2026-01-16-03"): (8.0, 14.0),
    }
    for _ in range(2):
        corrections.withdraw_deliveries(spark, store, TableLog(readings), opening, "2026-01-15-00", "2026-01-16-00")
        assert _usage(spark, store) == want


def test_withdrawal_stopped_while_replacing_hours(spark, monkeypatch):
    store, readings, opening = _withdrawn_case(spark)

    def lose_an_hour(spark, rows, path, schema, *rest):
        # Stands for a stop after one hour's folder was removed and before its new files were in place.
        tables.empty_partitions(spark, path, schema, ["2026-01-14-23"])
        raise RuntimeError("stopped")

    day = (TableLog(readings), opening, "2026-01-15-00", "2026-01-16-00")
    with monkeypatch.context() as stop:
        stop.setattr(rewrites.tables, "replace_partitions", lose_an_hour)
        with pytest.raises(RuntimeError, match="stopped"):
            corrections.withdraw_deliveries(spark, store, *day)
    assert store.read_ledger(spark).where("record_id = 'old'").isEmpty()
    corrections.withdraw_deliveries(spark, store, *day)
    assert {r.record_id for r in store.read_ledger(spark).collect()} == {"old", "again", "next"}
    assert _usage(spark, store)["ann", "2026-01-16-03"] == (8.0, 14.0)


def _rows(spark, path):
    return sorted(tuple(r) for r in tables.read_table(spark, path, LEDGER_SCHEMA).select(*LEDGER_COLUMNS).collect())


def _files(spark, path):
    return {r.recording_hour: r.files for r in corrections.hour_files(spark, path).collect()}


@pytest.mark.parametrize("step", ["_note", "_put_in_place", "notes after the copy", None])
def test_compaction_stopped_at_any_step_loses_nothing(spark, monkeypatch, step):
    path = work_dir(spark, "compact") + "/ledger"
    rows = [delivery("m", "c", f"2026-01-01T{h:02d}:00:00", float(d), f"{d}-{h}") for d in (1, 2, 3) for h in (1, 2)]
    rows.append(delivery("m", "c", "2026-01-03T05:00:00", 1.0, "3-open"))
    day = F.concat(F.lit("2026-01-0"), F.substring("record_id", 1, 1))
    ledger = batch_readings(deliveries(spark, rows)).withColumn("day", day)
    tables.append_runs(ledger, path, "day", "2026-01-01", 3, tasks_per_day=2)
    before = _rows(spark, path)
    assert _files(spark, path) == {"2026-01-01-01": 3, "2026-01-01-02": 3, "2026-01-03-05": 1}
    until = "2026-01-09 00:00:00"
    if step:
        with monkeypatch.context() as stop:
            note = rewrites._note

            def fail(*args):
                if step == "notes after the copy" and not args[3]:
                    return note(*args)
                raise RuntimeError("stopped")

            stop.setattr(rewrites, "_note" if "note" in step else step, fail)
            with pytest.raises(RuntimeError, match="stopped"):
                corrections.compact_ledger(spark, path, until)
    corrections.compact_ledger(spark, path, until)
    assert _rows(spark, path) == before
    assert set(_files(spark, path).values()) == {1}
    assert corrections.compact_ledger(spark, path, until) == []


def test_hour_files_tells_the_stored_bytes(spark, tmp_path):
    path = tmp_path / "ledger"
    tables.write_partitioned(batch_readings(deliveries(spark, FIRST)), str(path), "append")
    on_disk = {p.parent.name.split("=")[1]: p.stat().st_size for p in path.glob("*/*.parquet")}
    found = corrections.hour_files(spark, str(path)).collect()
    assert {r.recording_hour: r.bytes for r in found} == on_disk
    assert {r.recording_hour: r.readings for r in found}["2026-01-15-10"] == 2

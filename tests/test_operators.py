"""Operator-level checks on small made-up deliveries."""

from pyspark.sql import functions as F

from meterflow.operators import admission, report, rollup
from meterflow.operators.ledger import batch_readings, dedup_readings, extend_ledger
from meterflow.session import work_dir
from tests.conftest import deliveries, delivery


def test_admission_bounds_are_inclusive(spark):
    rows = deliveries(
        spark,
        [
            delivery("m", "c", "2026-01-08T10:00:00", 1.0, "exactly_7_days", "2026-01-15-10"),
            delivery("m", "c", "2026-01-08T09:59:59.999999", 1.0, "one_micro_more", "2026-01-15-10"),
            delivery("m", "c", "2026-01-15T11:05:00", 1.0, "exactly_65_min", "2026-01-15-10"),
            delivery("m", "c", "2026-01-15T11:05:00.000001", 1.0, "one_micro_ahead", "2026-01-15-10"),
            delivery("m", "c", "2026-01-15T10:00:00", 1.0, "bad_label", "2026-01-15-10.tmp"),
        ],
    )
    kept = {r.record_id: r.recording_hour for r in admission.admit_readings(rows).collect()}
    assert kept == {"exactly_7_days": "2026-01-08-10", "exactly_65_min": "2026-01-15-11"}
    reasons = {r.record_id: r.reason for r in admission.quarantine(rows).collect()}
    assert reasons == {"one_micro_more": "too_late", "one_micro_ahead": "future", "bad_label": "bad_label"}


def test_window_bounds_are_floored(spark):
    rows = deliveries(
        spark,
        [delivery("m", "c", f"2026-01-15T{h:02d}:05:00", 1.0, f"r{h}") for h in range(9, 14)],
    )
    picked = admission.ingestion_window(rows, "2026-01-15T10:30:00", "2026-01-15T12:30:00")
    assert sorted(r.ingestion_hour for r in picked.collect()) == ["2026-01-15-10", "2026-01-15-11"]


def test_survivor_is_earliest_arrival_then_smallest_values(spark):
    rows = deliveries(
        spark,
        [
            delivery("m2", "c", "2026-01-15T10:05:00", 2.0, "r", "2026-01-15-11"),
            delivery("m1", "c", "2026-01-15T10:05:00", 3.0, "r", "2026-01-15-10"),
            delivery(None, "c", "2026-01-15T10:05:00", 3.0, "r", "2026-01-15-10"),
        ],
    )
    (kept,) = dedup_readings(admission.admit_readings(rows)).collect()
    assert (kept.meter_id, kept.usage_gallons) == (None, 3.0)


def test_carry_forward_equals_full_running_total_suffix(spark):
    rows = deliveries(
        spark,
        [delivery("m", c, f"2026-01-{d:02d}T{h:02d}:10:00", float(d + h), f"{c}{d}{h}")
         for c in ("a", "b") for d in (30, 31) for h in (5, 22)]
        + [delivery("m", "a", "2026-02-01T01:10:00", 4.0, "feb")],
    )
    hourly = rollup.hourly_usage(batch_readings(rows))
    full = rollup.month_to_date(hourly).where(F.col("recording_hour") >= "2026-01-31-00")
    expected = sorted((r.customer_id, r.recording_hour, r.cumulative_usage_gallons) for r in full.collect())
    got = sorted(tuple(r) for r in rollup.carry_forward(hourly, "2026-01-31-00").collect())
    assert got == expected


def test_top_k_breaks_ties_by_customer(spark):
    bills = spark.createDataFrame(
        [("2026-01", c, v) for c, v in [("b", 5.0), ("a", 5.0), ("c", 9.0), ("d", 1.0)]],
        "usage_month string, customer_id string, billed_usage_gallons double",
    )
    top = rollup.top_monthly_usage(bills, 3).orderBy("rank").collect()
    assert [(r.rank, r.customer_id) for r in top] == [(1, "c"), (2, "a"), (3, "b")]


def test_bill_is_final_seven_days_after_month_end(spark):
    bills = spark.createDataFrame([("c", "2026-01", 1.0)], "customer_id string, usage_month string, billed_usage_gallons double")
    assert rollup.bill_finality(bills, "2026-02-08 00:00:00").first().is_final
    assert not rollup.bill_finality(bills, "2026-02-07 23:59:59").first().is_final


def test_extend_ledger_keeps_stored_values(spark):
    stored = batch_readings(deliveries(spark, [delivery("m", "c", "2026-01-15T10:05:00", 1.0, "r")]))
    resent = batch_readings(deliveries(spark, [delivery("m", "c", "2026-01-15T10:05:00", 5.0, "r")]))
    assert [r.usage_gallons for r in extend_ledger(stored, resent).collect()] == [1.0]


def test_ledger_is_created_only_when_absent(spark):
    from meterflow.model import LEDGER_SCHEMA
    from meterflow.sources import tables

    path = work_dir(spark, "create") + "/ledger"
    first = batch_readings(deliveries(spark, [delivery("m", "c", "2026-01-15T10:05:00", 1.0, "a")]))
    second = batch_readings(deliveries(spark, [delivery("m", "c", "2026-01-15T11:05:00", 2.0, "b")]))
    assert tables.create_ledger(spark, first, path)
    assert not tables.create_ledger(spark, second, path)
    assert [r.record_id for r in tables.read_table(spark, path, LEDGER_SCHEMA).collect()] == ["a"]


def test_replace_range_empties_stale_hours_and_refuses_outside_rows(spark):
    import pytest
    from meterflow.model import HOURLY_SCHEMA
    from meterflow.sources import tables

    path = work_dir(spark, "replace") + "/hourly"
    stored = spark.createDataFrame(
        [("c", "2026-01-15-09", 1.0), ("c", "2026-01-15-10", 2.0), ("c", "2026-01-15-11", 3.0)],
        HOURLY_SCHEMA,
    )
    tables.write_partitioned(stored, path, "overwrite")
    fresh = spark.createDataFrame([("c", "2026-01-15-10", 5.0)], HOURLY_SCHEMA)
    tables.replace_hours(spark, fresh, path, HOURLY_SCHEMA, "2026-01-15-10", "2026-01-15-11")
    got = sorted(tuple(r) for r in tables.read_table(spark, path, HOURLY_SCHEMA).select(*HOURLY_SCHEMA.fieldNames()).collect())
    assert got == [("c", "2026-01-15-09", 1.0), ("c", "2026-01-15-10", 5.0)]
    outside = spark.createDataFrame([("c", "2026-01-15-12", 9.0)], HOURLY_SCHEMA)
    with pytest.raises(Exception):
        tables.replace_hours(spark, outside, path, HOURLY_SCHEMA, "2026-01-15-10", "2026-01-15-11")
    got = sorted(tuple(r) for r in tables.read_table(spark, path, HOURLY_SCHEMA).select(*HOURLY_SCHEMA.fieldNames()).collect())
    assert got == [("c", "2026-01-15-09", 1.0), ("c", "2026-01-15-10", 5.0)]


def test_any_finite_volumes_have_a_total_and_a_mean(spark):
    # Made up: volumes far beyond what a meter can measure, as a faulty one may send them.
    rows = [("c", "2026-01-15-10", 6e31), ("c", "2026-01-15-10", 6e31), ("c", "2026-01-15-11", 6e31), ("d", "2026-01-15-10", 1e-7)]
    hourly = rollup.hourly_usage(spark.createDataFrame(rows, "customer_id string, recording_hour string, usage_gallons double"))
    totals = {(r[0], r[1]): r[2:] for r in rollup.month_to_date(hourly).collect()}
    assert totals == {
        ("c", "2026-01-15-10"): (1.2e32, 1.2e32),
        ("c", "2026-01-15-11"): (6e31, 1.8e32),
        ("d", "2026-01-15-10"): (1e-7, 1e-7),
    }
    for volumes, mean in (([1e33, 2.0], 5e32), ([1e-7, 3e-7], 2e-7)):
        table = spark.createDataFrame([(v, v) for v in volumes], "total_usage_gallons double, cumulative_usage_gallons double")
        assert all(abs(r["mean"] / mean - 1) < 1e-12 for r in report.usage_summary(table, table).collect())

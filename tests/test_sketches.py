"""Approximate queries against exact answers, within their stated tolerances."""

import math
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from meterflow.functions import parse_hour_label
from meterflow.operators.admission import admitted
from meterflow.operators import rollup
from meterflow.plans import correction_jobs, jobs
from meterflow.plans.reference_sql import ACTIVE_CUSTOMERS_SQL


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _rank_ok(values, q, estimate):
    """The estimate is one of the values, ranked within 1% of the rows of ceil(q * n)."""
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == estimate]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_customers_within_two_percent(spark, folder):
    ledger = jobs._full_ledger(spark, folder)
    exact = {
        r.m: (r.c, r.n)
        for r in ledger.groupBy(F.substring("recording_hour", 1, 7).alias("m"))
        .agg(F.count_distinct("customer_id").alias("c"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    got = {r.usage_month: r for r in jobs.approx_distinct_customers(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, (customers, readings) in exact.items():
        assert abs(got[month].customers_estimate - customers) <= 0.02 * customers
        assert got[month].readings == readings


def test_hourly_usage_percentiles_rank_within_tolerance(spark, folder):
    values = defaultdict(list)
    for r in rollup.hourly_usage(jobs._full_ledger(spark, folder)).collect():
        values[r.recording_hour[:7]].append(r.total_usage_gallons)
    rows = jobs.hourly_usage_quantiles(spark, folder).collect()
    assert {r.usage_month for r in rows} == set(values)
    for r in rows:
        v = values[r.usage_month]
        assert r.hours == len(v)
        assert _rank_ok(v, 0.5, r.p50) and _rank_ok(v, 0.9, r.p90) and _rank_ok(v, 0.99, r.p99)


def test_arrival_delay_percentiles_rank_within_tolerance(spark, folder):
    readings = jobs.read_input(spark, folder, "meter_readings")
    t = parse_hour_label(F.col("ingestion_hour"))
    delays = defaultdict(list)
    for r in admitted(readings).select(
        F.date_format(t, "yyyy-MM-dd").alias("d"), F.col("recording_time").alias("rt"), t.alias("t")
    ).collect():
        delays[r.d].append((r.t - r.rt).total_seconds() / 60)
    rows = jobs.arrival_delay_quantiles(spark, folder).collect()
    assert {r.ingestion_day for r in rows} == set(delays)
    for r in rows:
        v = delays[r.ingestion_day]
        assert r.rows == len(v)
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert any(abs(est - x) < 1e-9 for x in v)
            close = [x for x in v if abs(est - x) < 1e-9]
            assert _rank_ok(v, q, close[0])


def test_partition_inventory_counts_every_ledger_row(spark, folder):
    inventory = jobs.partition_inventory(spark, folder).collect()
    ledger = jobs._full_ledger(spark, folder)
    expected = {r.recording_hour: r["count"] for r in ledger.groupBy("recording_hour").count().collect()}
    assert {r.recording_hour: r.row_count for r in inventory} == expected
    assert all(r.file_count >= 1 for r in inventory)


def test_active_customers_within_two_percent(spark, folder):
    got = {r.usage_day: r for r in correction_jobs.rolling_active_customers(spark, folder).collect()}
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for table in ("meter_readings", "usage_ledger"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    exact = con.sql(ACTIVE_CUSTOMERS_SQL).fetchall()
    assert set(got) == {row[0] for row in exact}
    for day, *customers, readings in exact:
        assert got[day].readings == readings
        estimates = (got[day].customers_1_day, got[day].customers_7_days, got[day].customers_30_days)
        assert all(abs(e - c) <= 0.02 * c for e, c in zip(estimates, customers))

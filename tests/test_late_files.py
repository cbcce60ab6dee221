"""Files that no run has read, and what late readings make of open bills."""

from datetime import datetime

import pytest

from meterflow.operators.activity import active_customers, hourly_activity
from meterflow.operators.completion import arrived_shares, expected_bills
from meterflow.operators.landings import files_read
from meterflow.operators.ledger import batch_readings
from meterflow.plans import corrections
from meterflow.plans.billing import BillingStore, seed_store
from meterflow.session import work_dir
from tests.conftest import deliveries, delivery, usage_rows


def _at(text):
    return datetime.fromisoformat(f"2026-01-15T{text}")


def test_a_file_is_read_by_a_run_requested_after_it_landed(spark):
    landings = [
        ("in time", "2026-01-15-10", _at("11:00")),
        ("in time", "2026-01-15-10", _at("23:00")),  # uploaded again
        ("at the request", "2026-01-15-10", _at("11:05")),
        ("late", "2026-01-15-10", _at("11:06")),
        ("end excluded", "2026-01-15-11", _at("11:00")),
        ("no hour", "2026-01-15-10.tmp", _at("11:00")),
    ]
    windows = [
        (_at("10:30"), _at("11:30"), _at("11:05")),
        (_at("12:00"), _at("10:00"), _at("23:30")),  # ends before it starts
        (_at("10:10"), _at("10:50"), _at("23:30")),  # floors to no hour
    ]
    found = files_read(
        spark.createDataFrame(landings, "source_file string, ingestion_hour string, landed_at timestamp"),
        spark.createDataFrame(windows, "window_start timestamp, window_end timestamp, requested_at timestamp"),
    )
    assert sorted(r.source_file for r in found.collect()) == ["at the request", "in time"]


def test_missed_deliveries_are_billed_once(spark):
    store = BillingStore(work_dir(spark, "missed"))
    seed_store(spark, store, batch_readings(deliveries(spark, [delivery("m1", "ann", "2026-01-15T10:10:00", 1.0, "a")])))
    missed = deliveries(
        spark,
        [
            delivery("m1", "ann", "2026-01-15T10:10:00", 9.0, "a", "2026-01-15-11"),  # stored already
            delivery("m1", "ann", "2026-01-15T09:10:00", 2.0, "b", "2026-01-15-11"),
            delivery("m1", None, "2026-01-15T09:10:00", 4.0, "c", "2026-01-15-11"),
        ],
    )
    for _ in range(2):
        corrections.add_missed_deliveries(spark, store, missed)
        totals = usage_rows(store.read_cumulative(spark), "cumulative_usage_gallons")
        assert totals == [("ann", "2026-01-15-09", 2.0), ("ann", "2026-01-15-10", 3.0)]
    assert corrections.add_missed_deliveries(spark, store, missed.limit(0)) == []


def _sent(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, recording_hour string, usage_gallons double, ingestion_hour string")


def test_expected_bills_grow_by_what_is_still_to_come(spark):
    # Of four readings one came an hour early by its meter's clock, one at once, two after two hours.
    past = [("ann", "2026-01-10-10", 1.0, f"2026-01-10-{hour}") for hour in ("09", "10", "12", "12")]
    shares = arrived_shares(_sent(spark, past), "2026-01-10-00", "2026-01-11-00")
    assert shares == [0.25, 0.5, 0.5]
    now = [("ann", "2026-01-31-23", 3.0, "2026-01-31-23"), ("ann", "2026-01-31-21", 5.0, "2026-01-31-22")]
    opening = _sent(spark, [("ann", "2026-01-31-23", 7.0, None), ("bob", "2025-12-31-23", 1.0, None)])
    bill = expected_bills(_sent(spark, now), opening, "2026-01", "2026-02-01-00", shares).collect()
    assert [tuple(r) for r in bill] == [("ann", 15.0, 3.0 / 0.5 + 5.0 + 7.0)]
    assert arrived_shares(_sent(spark, []), "2026-01-10-00", "2026-01-11-00") == []
    bill = expected_bills(_sent(spark, now), opening, "2026-01", "2026-02-01-00", []).collect()
    assert [tuple(r) for r in bill] == [("ann", 15.0, 15.0)]


@pytest.mark.parametrize("again", [False, True])
def test_active_customers_of_a_few_days(spark, again):
    rows = [("ann", "2026-01-01-10"), ("bob", "2026-01-01-11"), ("ann", "2026-01-02-10"), ("", "2026-01-08-10")]
    activity = hourly_activity(spark.createDataFrame(rows * (1 + again), "customer_id string, recording_hour string"))
    got = sorted(tuple(r) for r in active_customers(activity).collect())
    n = 1 + again
    assert got == [("2026-01-01", 2, 2, 2, 2 * n), ("2026-01-02", 1, 2, 2, n), ("2026-01-08", 1, 2, 3, n)]

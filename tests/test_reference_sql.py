"""Jobs against their reference SQL in DuckDB, over the small and the odd tables."""

from collections import Counter
from datetime import datetime

import duckdb
import pytest

from meterflow.plans import correction_jobs, jobs
from meterflow.plans import reference_sql as ref
from meterflow.streaming import jobs as stream_jobs

TABLES = (
    "meter_readings", "usage_ledger", "reading_lines", "run_windows", "events", "relayed_readings", "meter_assignments",
    "file_landings",
)

CASES = {
    "admit_readings": (jobs.admit_readings, ref.ADMITTED_READINGS_SQL),
    "quarantine_rejects": (jobs.quarantine_rejects, ref.QUARANTINED_DELIVERIES_SQL),
    "dedup_batch": (jobs.dedup_batch, ref.DEDUPLICATED_BATCH_SQL),
    "unseen_readings": (jobs.unseen_readings, ref.UNSEEN_READINGS_SQL),
    "hourly_usage": (jobs.hourly_usage, ref.LEDGER_HOURLY_USAGE_SQL),
    "month_to_date": (jobs.month_to_date, ref.BATCH_MONTH_TO_DATE_SQL),
    "monthly_bills": (jobs.monthly_bills, ref.MONTHLY_BILLS_SQL),
    "run_counts": (jobs.run_counts, ref.RUN_COUNTS_SQL),
    "meter_hourly_usage": (jobs.meter_hourly_usage, ref.METER_HOURLY_USAGE_SQL),
    "touched_range": (jobs.touched_range, ref.TOUCHED_RANGE_SQL),
    "reject_report": (jobs.reject_report, ref.REJECT_REPORT_SQL),
    "top_monthly_usage": (jobs.top_monthly_usage, ref.TOP_MONTHLY_USAGE_SQL),
    "window_plan": (jobs.window_plan, ref.WINDOW_PLAN_SQL),
    "window_coverage": (jobs.window_coverage, ref.WINDOW_COVERAGE_SQL),
    "scheduled_replay": (jobs.scheduled_replay, ref.REPLAYED_SCHEDULE_USAGE_SQL),
    "hourly_billing_run": (jobs.hourly_billing_run, ref.FULL_RUN_USAGE_SQL),
    "ingestion_window": (jobs.ingestion_window, ref.INGESTION_WINDOW_SQL),
    "ingestion_time": (jobs.ingestion_time, ref.INGESTION_TIME_SQL),
    "drop_late": (jobs.drop_late, ref.NOT_TOO_LATE_SQL),
    "drop_future": (jobs.drop_future, ref.NOT_FUTURE_SQL),
    "recording_hour_rekey": (jobs.recording_hour_rekey, ref.RECORDING_HOUR_LABELS_SQL),
    "conflicting_retries": (jobs.conflicting_retries, ref.CONFLICTING_RETRIES_SQL),
    "reused_record_ids": (jobs.reused_record_ids, ref.REUSED_RECORD_IDS_SQL),
    "meter_clock_drift": (jobs.meter_clock_drift, ref.METER_CLOCK_DRIFT_SQL),
    "customer_id_variants": (jobs.customer_id_variants, ref.CUSTOMER_ID_VARIANTS_SQL),
    "ignored_corrections": (jobs.ignored_corrections, ref.IGNORED_CORRECTIONS_SQL),
    "affected_months": (jobs.affected_months, ref.AFFECTED_MONTHS_SQL),
    "recompute_horizon": (jobs.recompute_horizon, ref.RECOMPUTE_HORIZON_SQL),
    "month_context": (jobs.month_context, ref.MONTH_CONTEXT_SQL),
    "carry_forward": (jobs.carry_forward, ref.CARRY_FORWARD_SQL),
    "bill_finality": (jobs.bill_finality, ref.BILL_FINALITY_SQL),
    "bill_as_of": (jobs.bill_as_of, ref.BILL_AS_OF_SQL),
    "bill_changes_after_close": (jobs.bill_changes_after_close, ref.BILL_CHANGES_AFTER_CLOSE_SQL),
    "usage_summary": (jobs.usage_summary, ref.USAGE_SUMMARY_SQL),
    "preview": (jobs.preview, ref.PREVIEW_SQL),
    "retry_profile": (jobs.retry_profile, ref.RETRY_PROFILE_SQL),
    "lateness_profile": (jobs.lateness_profile, ref.LATENESS_PROFILE_SQL),
    "create_ledger": (jobs.create_ledger, ref.CREATED_LEDGER_SQL),
    "insert_missing": (jobs.insert_missing, ref.MERGED_LEDGER_SQL),
    "replace_hours": (jobs.replace_hours, ref.REPLACED_HOURS_SQL),
    "replace_from": (jobs.replace_from, ref.REPLACED_FROM_SQL),
    "read_hours": (jobs.read_hours, ref.READ_HOURS_SQL),
    "land_readings": (jobs.land_readings, ref.LANDED_READINGS_SQL),
    "silent_meters": (jobs.silent_meters, ref.SILENT_METERS_SQL),
    "bill_changes_by_cutoff": (correction_jobs.bill_changes_by_cutoff, ref.BILLS_BY_CUTOFF_SQL),
    "double_billed_readings": (correction_jobs.double_billed_readings, ref.DOUBLE_BILLED_SQL),
    "meter_outages": (correction_jobs.meter_outages, ref.METER_OUTAGES_SQL),
    "meter_handovers": (correction_jobs.meter_handovers, ref.METER_HANDOVERS_SQL),
    "ledger_rebuild_with_corrections": (
        correction_jobs.ledger_rebuild_with_corrections,
        ref.CORRECTED_LEDGER_USAGE_SQL,
    ),
    "withdraw_deliveries": (correction_jobs.withdraw_deliveries, ref.WITHDRAWN_DAY_SQL),
    "ledger_compaction": (correction_jobs.ledger_compaction, ref.COMPACTED_HOURS_SQL),
    "expected_final_bills": (correction_jobs.expected_final_bills, ref.EXPECTED_BILLS_SQL),
    "recover_missed_files": (correction_jobs.recover_missed_files, ref.MISSED_FILES_SQL),
}

# Jobs that write stores run on the small tables only, to keep the suite short.
WRITING = {
    "quarantine_rejects", "scheduled_replay", "hourly_billing_run", "create_ledger", "insert_missing",
    "replace_hours", "replace_from", "read_hours", "land_readings", "ledger_rebuild_with_corrections",
    "withdraw_deliveries", "ledger_compaction", "recover_missed_files",
}

SLOW_CASES = {
    "stream_available_now": (stream_jobs.stream_available_now, ref.STREAM_LEDGER_USAGE_SQL),
    "stream_quarantine": (stream_jobs.stream_quarantine, ref.QUARANTINED_DELIVERIES_SQL),
    "stream_dedup_watermark": (stream_jobs.stream_dedup_watermark, ref.STREAM_DEDUP_SQL),
    "stream_hourly_upsert": (stream_jobs.stream_hourly_upsert, ref.STREAM_HOURLY_WINDOWS_SQL),
    "stream_monthly_bills": (stream_jobs.stream_monthly_bills, ref.STREAM_MONTHLY_BILLS_SQL),
    "empty_window_run": (jobs.empty_window_run, ref.STORED_LEDGER_USAGE_SQL),
    "rerun_window": (jobs.rerun_window, ref.RERUN_LEDGER_SQL),
    "late_restatement": (jobs.late_restatement, ref.LATE_RESTATEMENT_SQL),
    "stream_late_restatement": (stream_jobs.stream_late_restatement, ref.RESTATED_BY_DAY_SQL),
}


def _value(v):
    if isinstance(v, float):
        return "nan" if v != v else round(v, 5)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    return Counter(tuple(_value(x) for x in r) for r in rows)


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(set(CASES) - WRITING))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    got = _bag(job(spark, folder).collect())
    assert got == _bag(_duck(folder).sql(sql).fetchall())


@pytest.mark.parametrize("name", sorted(WRITING))
def test_store_job_matches_reference_sql(spark, sf_small, name):
    job, sql = CASES[name]
    assert _bag(job(spark, sf_small).collect()) == _bag(_duck(sf_small).sql(sql).fetchall())


@pytest.mark.parametrize("name", sorted(SLOW_CASES))
def test_stream_matches_reference_sql(spark, sf_small, name):
    job, sql = SLOW_CASES[name]
    assert _bag(job(spark, sf_small).collect()) == _bag(_duck(sf_small).sql(sql).fetchall())

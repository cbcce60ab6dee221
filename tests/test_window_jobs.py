"""Multi-run jobs checked against the one-plan replay and against their laws."""

from pyspark.sql import functions as F

from meterflow.functions import parse_hour_label
from meterflow.operators.admission import admit_readings
from meterflow.plans import jobs


def test_late_restatement_changes_only_months_the_second_run_admitted(spark, sf_small):
    changed = jobs.late_restatement(spark, sf_small).collect()
    assert changed
    readings = jobs.read_input(spark, sf_small, "meter_readings")
    second = admit_readings(
        readings.where(parse_hour_label(F.col("ingestion_hour")).isNotNull() & (F.col("ingestion_hour") >= "2025-12-20-00"))
    )
    months = {r[0] for r in second.select(F.substring("recording_hour", 1, 7)).distinct().collect()}
    assert {r.recording_hour[:7] for r in changed} <= months

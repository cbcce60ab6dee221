"""An audit of what each ingestion day changes in the month-to-date totals.

Tables are kept by the day on which readings came in. A batch works out every day it
has files of anew, from that day's whole log, and replaces the day's rows. So it doesn't
matter where a stream was cut into batches, and a batch that is repeated after a failure
writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from meterflow.functions import exact_sum, month_of, parse_hour_label
from meterflow.model import LATENESS_DAYS, LEDGER_KEY, LEDGER_SCHEMA
from meterflow.operators.admission import admit_readings
from meterflow.operators.dated import restated_totals, usage_changes
from meterflow.operators.ledger import LEDGER_COLUMNS, compact_ids, dedup_readings, unseen_readings
from meterflow.operators.rollup import month_to_date
from meterflow.plans.billing import ReadingLog
from meterflow.sources import tables

#: The day of readings that were stored before the stream began; it sorts before any other.
OPENING = "0000-00-00"
DAY = "batch_day"

_DAY_FIELD = StructField(DAY, StringType())
DATED_LEDGER_SCHEMA = StructType([*LEDGER_SCHEMA.fields, _DAY_FIELD])
CHANGES_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("recording_hour", StringType()),
        StructField("usage_gallons", DoubleType()),
        _DAY_FIELD,
    ]
)
AUDIT_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("recording_hour", StringType()),
        StructField("old_cumulative_usage_gallons", DoubleType()),
        StructField("new_cumulative_usage_gallons", DoubleType()),
        _DAY_FIELD,
    ]
)
TOTALS_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("recording_hour", StringType()),
        StructField("cumulative_usage_gallons", DoubleType()),
        StructField("usage_month", StringType()),
    ]
)


@dataclass(frozen=True)
class AuditedStore:
    """Tables by ingestion day, and the current totals by month."""

    root: str

    def write(self, df: DataFrame, name: str, schema: StructType) -> None:
        column = schema.fieldNames()[-1]
        tables.write_partitioned(df.select(*schema.fieldNames()), f"{self.root}/{name}", "overwrite", column)

    def ledger(self, spark: SparkSession) -> DataFrame:
        return tables.read_table(spark, f"{self.root}/ledger", DATED_LEDGER_SCHEMA)

    def changes(self, spark: SparkSession) -> DataFrame:
        return tables.read_table(spark, f"{self.root}/changes", CHANGES_SCHEMA)

    def audit(self, spark: SparkSession) -> DataFrame:
        return tables.read_table(spark, f"{self.root}/audit", AUDIT_SCHEMA)

    def totals(self, spark: SparkSession) -> DataFrame:
        return tables.read_table(spark, f"{self.root}/month_to_date", TOTALS_SCHEMA)

    def open_with(self, ledger: DataFrame) -> None:
        """Start from readings stored earlier."""
        stored = ledger.select(*LEDGER_COLUMNS, F.lit(OPENING).alias(DAY))
        self.write(stored, "ledger", DATED_LEDGER_SCHEMA)
        self.write(usage_changes(stored), "changes", CHANGES_SCHEMA)
        self.restate(ledger.sparkSession, None)

    def restate(self, spark: SparkSession, months: list[str] | None) -> None:
        """Bring the current totals of some months, or of all, in line with the changes."""
        changes = self.changes(spark)
        if months is not None:
            changes = changes.where(month_of(F.col("recording_hour")).isin(months))
        hourly = changes.groupBy("customer_id", "recording_hour").agg(
            exact_sum(F.col("usage_gallons")).alias("total_usage_gallons")
        )
        totals = month_to_date(hourly).withColumn("usage_month", month_of(F.col("recording_hour")))
        self.write(totals, "month_to_date", TOTALS_SCHEMA)


def _days_before(day: str, days: int) -> str:
    return (datetime.fromisoformat(day) - timedelta(days=days)).strftime("%Y-%m-%d")


def add_days(spark: SparkSession, store: AuditedStore, log: ReadingLog, first: str, last: str) -> None:
    """Store the readings of the ingestion days ``first`` to ``last`` and audit what they restate."""
    readings = log.window(f"{first}-00", f"{_days_before(last, -1)}-00")
    # A reading can be sent again for a week, so only days since then can hold it already.
    recent = (F.col(DAY) == OPENING) | F.col(DAY).between(_days_before(first, LATENESS_DAYS + 2), _days_before(first, 1))
    new = unseen_readings(dedup_readings(compact_ids(admit_readings(readings)), LEDGER_KEY), store.ledger(spark).where(recent))
    store.write(new.withColumn(DAY, F.substring("ingestion_hour", 1, 10)), "ledger", DATED_LEDGER_SCHEMA)
    added = store.ledger(spark).where(F.col(DAY).between(first, last))
    store.write(usage_changes(added), "changes", CHANGES_SCHEMA)
    changes = store.changes(spark)
    touched = changes.where(F.col(DAY).between(first, last)).select(month_of(F.col("recording_hour"))).distinct()
    months = sorted(row[0] for row in touched.collect())
    if months:
        concerned = changes.where(month_of(F.col("recording_hour")).isin(months) & (F.col(DAY) <= last))
        store.write(restated_totals(concerned, first), "audit", AUDIT_SCHEMA)
        store.restate(spark, months)


def audit_handler(spark: SparkSession, store: AuditedStore, log: ReadingLog) -> Callable[[DataFrame, int], None]:
    """Batch handler that audits every ingestion day the batch has files of.

    The log is expected in the order of its ingestion hours. ``log`` gives the whole of
    a day, also where earlier batches had a part of it.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        hours = batch.where(parse_hour_label(F.col("ingestion_hour")).isNotNull())
        first, last = hours.agg(F.min("ingestion_hour"), F.max("ingestion_hour")).first()
        if first is not None:
            add_days(spark, store, log, first[:10], last[:10])

    return handle

"""Hour-partitioned Parquet stores with insert-only and range-replace writes.

Every stored table is partitioned by ``recording_hour`` (the quarantine by
``ingestion_hour``), so reads of an hour range prune to those folders and a
rewrite touches only the partitions it replaces. Writes use Spark's dynamic
partition overwrite; one writer per table is assumed, and a failed run is
recovered by running the same window again.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.functions import hour_labels_between
from meterflow.model import LEDGER_KEY
from meterflow.operators.ledger import compact_ids, plain_ids, unseen_readings

HOUR = "recording_hour"


def exists(spark: SparkSession, path: str) -> bool:
    """True when a table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return False
        raise


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table, or an empty one with ``schema`` when nothing is stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return spark.createDataFrame([], schema)
        raise


def read_hours(
    spark: SparkSession,
    path: str,
    schema: StructType,
    lo: str | None = None,
    hi: str | None = None,
    column: str = HOUR,
) -> DataFrame:
    """Stored rows with ``lo <= hour <= hi``; a missing bound means no bound.

    The bounds are literals on the partition column, so only the folders in
    the range are listed and read.
    """
    if lo is not None and hi is not None and column == HOUR and len(lo) == len(hi) == 13:
        hours = hour_labels_between(lo, _next_hour(hi))
        days = sorted({h[:10] + "*" for h in hours})
        return _read_globbed(spark, path, schema, days, column).where(F.col(column).between(lo, hi))
    df = read_table(spark, path, schema)
    if lo is not None:
        df = df.where(F.col(column) >= lo)
    if hi is not None:
        df = df.where(F.col(column) <= hi)
    return df


def _next_hour(label: str) -> str:
    return (datetime.strptime(label, "%Y-%m-%d-%H") + timedelta(hours=1)).strftime("%Y-%m-%d-%H")


def _read_globbed(
    spark: SparkSession, path: str, schema: StructType, names: list[str], column: str
) -> DataFrame:
    pattern = f"{path}/{column}={{{','.join(names)}}}"
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(pattern)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return spark.createDataFrame([], schema)
        raise


def read_hour_set(
    spark: SparkSession, path: str, schema: StructType, hours: Iterable[str], column: str = HOUR
) -> DataFrame:
    """Stored rows of the given hour partitions only.

    The folders of their days are named in a glob, so only they are listed; the
    rest of the table's history is never touched. Hours with no folder are skipped.
    """
    hours = sorted(set(hours))
    if not hours:
        return spark.createDataFrame([], schema)
    days = sorted({h[:10] + "*" for h in hours})
    return _read_globbed(spark, path, schema, days, column).where(F.col(column).isin(hours))


def _laid_out(df: DataFrame, column: str) -> DataFrame:
    # A rebalance lets adaptive execution size the files of each partition:
    # small hours are coalesced into one file, a hot hour is split across tasks.
    return plain_ids(compact_ids(df).hint("rebalance", column))


def write_partitioned(df: DataFrame, path: str, mode: str, column: str = HOUR) -> None:
    """Write ``df`` partitioned by ``column`` with the given save mode."""
    (
        _laid_out(df, column)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(column)
        .parquet(path)
    )


def append_runs(df: DataFrame, path: str, day: str, first_day: str, days: int, tasks_per_day: int = 8) -> None:
    """Append what daily runs would add one after the other, in a single write.

    ``day`` (``yyyy-MM-dd``) says which run a row belongs to, counted from
    ``first_day``. Every run leaves files of its own in the hours it adds to. The
    column ``day`` itself isn't stored.
    """
    run = F.datediff(F.col(day).cast("date"), F.lit(first_day).cast("date"))
    task = run * tasks_per_day + F.pmod(F.hash(HOUR), F.lit(tasks_per_day))
    (
        df.repartitionById(days * tasks_per_day, task.cast("int"))
        .drop(day)
        .write.mode("append")
        .partitionBy(HOUR)
        .parquet(path)
    )


def create_ledger(spark: SparkSession, batch: DataFrame, path: str) -> bool:
    """Create the ledger from a first batch; returns False when one already exists."""
    if exists(spark, path):
        return False
    write_partitioned(batch, path, "errorifexists")
    return True


def insert_missing(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    schema: StructType,
    hours: Iterable[str] | None = None,
) -> None:
    """Insert-only merge: append batch rows whose ledger key is not stored yet.

    ``hours``, the recording hours the batch touches, prunes the stored side
    of the anti-join to those partitions. Stored rows are never rewritten, so
    running the same merge again appends nothing, and a merge that stopped
    part way is completed by running it again.
    """
    stored = (
        read_hour_set(spark, path, schema, hours) if hours is not None else read_table(spark, path, schema)
    )
    new = unseen_readings(batch, stored.select(*LEDGER_KEY))
    write_partitioned(new.select(*schema.fieldNames()), path, "append")


def _guard_range(df: DataFrame, lo: str | None, hi: str | None, column: str) -> DataFrame:
    inside = F.lit(True)
    if lo is not None:
        inside = inside & (F.col(column) >= lo)
    if hi is not None:
        inside = inside & (F.col(column) <= hi)
    message = F.concat(F.lit(f"row outside [{lo}, {hi}] in {column}: "), F.col(column))
    return df.withColumn(
        column, F.when(F.coalesce(inside, F.lit(False)), F.col(column)).otherwise(F.raise_error(message))
    )


def replace_partitions(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    schema: StructType,
    clear: Iterable[str] = (),
    column: str = HOUR,
) -> None:
    """Replace the partitions ``df`` has rows for, and empty those listed in ``clear``.

    Partitions not in either keep their files.
    """
    write_partitioned(df.select(*schema.fieldNames()), path, "overwrite", column)
    empty_partitions(spark, path, schema, clear, column)


def empty_partitions(
    spark: SparkSession, path: str, schema: StructType, values: Iterable[str], column: str = HOUR
) -> None:
    """Leave no row in the partitions of the given ``values``."""
    empty = spark.createDataFrame([], StructType([f for f in schema.fields if f.name != column]))
    for value in values:
        empty.write.mode("overwrite").parquet(f"{path}/{column}={value}")


def replace_range(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    schema: StructType,
    lo: str | None,
    hi: str | None,
    column: str = HOUR,
) -> None:
    """Make hours in ``[lo, hi]`` hold exactly the rows of ``df``; leave other hours alone.

    Rows outside the range are refused with an error when the write runs. A
    stored hour in the range that ``df`` has no row for is emptied.
    """
    guarded = _guard_range(df, lo, hi, column).persist()
    try:
        new_hours = {r[0] for r in guarded.select(column).distinct().collect()}
        stored_hours = {
            r[0]
            for r in read_hours(spark, path, schema, lo, hi, column).select(column).distinct().collect()
        }
        replace_partitions(spark, guarded, path, schema, sorted(stored_hours - new_hours), column)
    finally:
        guarded.unpersist()


def replace_hours(
    spark: SparkSession, df: DataFrame, path: str, schema: StructType, lo: str, hi: str
) -> None:
    """Replace stored rows of the closed hour range ``[lo, hi]`` with ``df``."""
    replace_range(spark, df, path, schema, lo, hi)


def replace_from(spark: SparkSession, df: DataFrame, path: str, schema: StructType, lo: str) -> None:
    """Replace stored rows from hour ``lo`` onwards with ``df``; earlier hours are kept."""
    replace_range(spark, df, path, schema, lo, None)

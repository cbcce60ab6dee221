"""Rewriting stored partitions so that a stop part way loses nothing.

An insert-only merge can always be run again, but replacing ledger rows can't:
once an hour's folder is gone, its readings may exist nowhere else. So the new
rows are first written beside the table, then noted as complete, and only then
put in place. Whoever writes to the table next finishes a replacement that was
noted but not finished, which repeats the same copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from meterflow.sources import tables
from meterflow.sources.tables import HOUR

_NOTES = StructType(
    [
        StructField("name", StringType()),
        StructField("finished", BooleanType()),
        StructField("one_file", BooleanType()),
        StructField("emptied", ArrayType(StringType())),
    ]
)


def _beside(path: str, name: str) -> str:
    return f"{path}_rewrites/{name}"


def _note(spark: SparkSession, path: str, name: str, finished: bool, one_file: bool, emptied: list[str]) -> None:
    note = spark.createDataFrame([(name, finished, one_file, emptied)], _NOTES)
    note.coalesce(1).write.mode("append").parquet(_beside(path, "notes"))


def _put_in_place(
    spark: SparkSession, path: str, schema: StructType, name: str, one_file: bool, emptied: list[str]
) -> None:
    rows = spark.read.schema(schema).parquet(_beside(path, name))
    if one_file:
        # A partition's rows meet in one task, which writes them as one file.
        (
            rows.repartition(HOUR)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(HOUR)
            .parquet(path)
        )
    else:
        tables.replace_partitions(spark, rows, path, schema)
    tables.empty_partitions(spark, path, schema, emptied)
    _note(spark, path, name, True, one_file, emptied)
    # The copy has served; an empty table takes its place.
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(_beside(path, name))


def finish_rewrites(spark: SparkSession, path: str, schema: StructType) -> None:
    """Finish the replacement that an earlier run noted for the table at ``path`` but didn't complete."""
    notes = tables.read_table(spark, _beside(path, "notes"), _NOTES)
    open_ones = notes.groupBy("name", "one_file", "emptied").agg(F.max("finished").alias("done")).where("NOT done")
    for note in open_ones.collect():  # one at most, as every rewrite finishes earlier ones first
        _put_in_place(spark, path, schema, note["name"], note["one_file"], note["emptied"])


def rewrite_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    rows: Callable[[], DataFrame],
    hours: Iterable[str],
    one_file: bool = False,
) -> None:
    """Make the partitions of ``hours`` hold exactly the rows that ``rows`` returns.

    ``rows`` may read the table itself; it is called once earlier replacements are
    finished. Hours without a row are emptied. With ``one_file``, every hour becomes
    a single file.
    """
    finish_rewrites(spark, path, schema)
    name = uuid.uuid4().hex
    rows().select(*schema.fieldNames()).write.option("compression", "zstd").parquet(_beside(path, name))
    written = spark.read.schema(schema).parquet(_beside(path, name))
    filled = {row[0] for row in written.select(HOUR).distinct().collect()}
    emptied = sorted(set(hours) - filled)
    _note(spark, path, name, False, one_file, emptied)
    _put_in_place(spark, path, schema, name, one_file, emptied)

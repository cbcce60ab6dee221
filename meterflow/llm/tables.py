"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import work_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids and texts of the ``documents`` table; a null text counts as an empty one."""
    return texts_of(spark.read.parquet(f"{folder}/documents.parquet"))


def texts_of(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` (long) and ``text`` (never null); any other column is left behind."""
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.coalesce(docs["text"], F.lit("")).alias("text"),
    )


class Workspace:
    """A fresh folder under the cluster's shared one for the tables one call writes.

    Writing a table cuts lineage: what is read back survives the loss of any
    executor without recomputing the steps before it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = work_dir(spark, job)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

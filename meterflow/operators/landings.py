"""Which landed files no billing run has read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import hour_label


def files_read(landings: DataFrame, windows: DataFrame) -> DataFrame:
    """``source_file`` of every file that had landed when some run over its ingestion hour was requested.

    A file uploaded again counts from its first landing. Of the runs over an hour only
    the last one requested matters, so files meet one row per hour, not every run.
    """
    start, end = (F.date_trunc("hour", c) for c in ("window_start", "window_end"))
    hour = F.expr("INTERVAL 1 HOUR")
    last_read = (
        windows.where(start < end)
        .select("requested_at", F.explode(F.sequence(start, end - hour, hour)).alias("hour"))
        .groupBy(hour_label(F.col("hour")).alias("ingestion_hour"))
        .agg(F.max("requested_at").alias("last_read_at"))
    )
    landed = landings.groupBy("source_file", "ingestion_hour").agg(F.min("landed_at").alias("landed_at"))
    return landed.join(last_read, "ingestion_hour").where("landed_at <= last_read_at").select("source_file")

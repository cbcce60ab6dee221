"""Summaries of the stored outputs for operators and auditors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import exact_mean


_STATS = ("n", "mean", "stddev", "min_value", "max_value")


def _stats(column: str):
    x = F.col(column)
    return [
        F.count(x).alias(f"{column}:n"),
        exact_mean(x).alias(f"{column}:mean"),
        F.stddev_samp(x).alias(f"{column}:stddev"),
        F.min(x).alias(f"{column}:min_value"),
        F.max(x).alias(f"{column}:max_value"),
    ]


def _as_rows(summary: DataFrame, columns: list[str]) -> DataFrame:
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("metric"), *[F.col(f"`{c}:{s}`").alias(s) for s in _STATS])
            for c in columns
        ]
    )
    return summary.select(F.inline(rows))


def usage_summary(hourly: DataFrame, cumulative: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of both output tables."""
    columns = ["total_usage_gallons", "cumulative_usage_gallons"]
    if hourly is cumulative:
        return _as_rows(hourly.agg(*_stats(columns[0]), *_stats(columns[1])), columns)
    return _as_rows(hourly.agg(*_stats(columns[0])), columns[:1]).unionByName(
        _as_rows(cumulative.agg(*_stats(columns[1])), columns[1:])
    )


def run_counts(ledger: DataFrame) -> DataFrame:
    """Ledger rows, hourly and month-to-date rows, and exact distinct customers, in one pass.

    Hourly and month-to-date tables have one row per (customer, hour) of the
    ledger, so both counts come from the same grouping.
    """
    per_hour = ledger.groupBy("customer_id", "recording_hour").agg(F.count(F.lit(1)).alias("_n"))
    return per_hour.agg(
        F.sum("_n").cast("bigint").alias("ledger_rows"),
        F.count(F.lit(1)).alias("hourly_rows"),
        F.count(F.lit(1)).alias("cumulative_rows"),
        F.count_distinct("customer_id").alias("customers"),
    )


def preview(cumulative: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` month-to-date rows in customer and hour order (binary text order)."""
    return cumulative.orderBy("customer_id", "recording_hour").limit(n)


def partition_inventory(table: DataFrame) -> DataFrame:
    """Rows and data files per recording-hour partition of a stored table."""
    return table.groupBy("recording_hour").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.col("_metadata.file_path")).alias("file_count"),
    )

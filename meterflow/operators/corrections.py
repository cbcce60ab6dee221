"""Changing what the ledger holds: later corrections, and deliveries taken back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import parse_hour_label
from meterflow.model import LEDGER_KEY
from meterflow.operators.ledger import LEDGER_COLUMNS, compact_ids, dedup_readings, plain_ids

_PAYLOAD = ("recording_time", "usage_gallons", "customer_id", "meter_id")
_USAGE_KEY = ["customer_id", "recording_hour"]
_VALUES = ("total_usage_gallons", "cumulative_usage_gallons")


def latest_versions(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The ledger with each reading as it was delivered last.

    ``stored`` rows are older than any delivery. ``deliveries`` are admitted ones with
    their ``ingestion_hour``. Within one hour no order is known, so the smallest
    payload wins, null first. One grouped ``min`` finds the version: hours count
    backwards, so each task keeps only its latest before the shuffle.
    """
    hours_ago = -F.unix_timestamp(parse_hour_label(F.col("ingestion_hour")))
    oldest = F.lit(2**62)
    versions = stored.select(*LEDGER_KEY, oldest.alias("age"), *_PAYLOAD).unionByName(
        deliveries.select(*LEDGER_KEY, hours_ago.alias("age"), *_PAYLOAD)
    )
    latest = F.min(F.struct("age", *_PAYLOAD)).alias("latest")
    found = compact_ids(versions).groupBy(*LEDGER_KEY).agg(latest).select(*LEDGER_KEY, "latest.*")
    return plain_ids(found.select(*LEDGER_COLUMNS))


def without_deliveries(
    stored: DataFrame, withdrawn: DataFrame, others: DataFrame, opening: DataFrame
) -> DataFrame:
    """The ledger without what only the ``withdrawn`` deliveries brought.

    A reading they delivered is taken out, unless the ``opening`` ledger had it. If one
    of the ``others`` delivered it too, the first of those takes its place.
    """
    key = list(LEDGER_KEY)
    stored, withdrawn, others, opening = map(compact_ids, (stored, withdrawn, others, opening))
    brought = withdrawn.select(*key).distinct().join(opening.select(*key), key, "left_anti")
    again = dedup_readings(others.join(brought, key, "left_semi"), key)
    kept = stored.select(*LEDGER_COLUMNS).join(brought, key, "left_anti")
    return plain_ids(kept.unionByName(again.select(*LEDGER_COLUMNS)))


def restated_usage(before: DataFrame, after: DataFrame) -> DataFrame:
    """Hourly and month-to-date values that differ, before (``old_``) and after (``new_``), null where absent."""
    old = before.select(*_USAGE_KEY, *(F.col(c).alias(f"old_{c}") for c in _VALUES))
    new = after.select(*_USAGE_KEY, *(F.col(c).alias(f"new_{c}") for c in _VALUES))
    same = F.col(f"old_{_VALUES[0]}").eqNullSafe(F.col(f"new_{_VALUES[0]}")) & F.col(f"old_{_VALUES[1]}").eqNullSafe(
        F.col(f"new_{_VALUES[1]}")
    )
    columns = [f"{age}_{c}" for c in _VALUES for age in ("old", "new")]
    return old.join(new, _USAGE_KEY, "full").where(~same).select(*_USAGE_KEY, *columns)

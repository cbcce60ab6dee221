"""Deduplication of readings and the insert-only ledger.

Within one batch a reading is identified by ``record_id``; across runs the
ledger is keyed by ``(recording_hour, record_id)`` and its rows never change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from meterflow.model import LEDGER_KEY, READING_FIELDS, SURVIVOR_ORDER
from meterflow.operators.admission import admit_readings

LEDGER_COLUMNS = (*READING_FIELDS, "recording_hour")


_UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def is_compact(df: DataFrame) -> bool:
    """Whether ``record_id`` is in the form of ``compact_ids``."""
    return "record_id" in df.columns and isinstance(df.schema["record_id"].dataType, BinaryType)


def compact_ids(df: DataFrame) -> DataFrame:
    """``df`` with each ``record_id`` as bytes, for steps that send readings between tasks.

    An id takes a third to a half of a reading's room there. As a UUID in lower case it
    needs 16 bytes instead of 36. Any other text keeps its bytes, with one more at the end
    if it has 16 or more, so different ids stay different and ``plain_ids`` restores each.
    """
    if "record_id" not in df.columns or is_compact(df):
        return df
    text, raw = F.col("record_id"), F.col("record_id").cast("binary")
    short = F.when(text.rlike(_UUID), F.unhex(F.replace(text, F.lit("-"), F.lit(""))))
    return df.withColumn("record_id", short.when(F.octet_length(raw) < 16, raw).otherwise(F.concat(raw, F.lit(b"\0"))))


def plain_ids(df: DataFrame) -> DataFrame:
    """``df`` with the ids as they were before ``compact_ids``."""
    if not is_compact(df):
        return df
    raw, size = F.col("record_id"), F.octet_length("record_id")
    digits = F.lower(F.hex(raw))
    parts = (F.substring(digits, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))
    long = F.substring(raw, F.lit(1), size - 1).cast("string")
    return df.withColumn("record_id", F.when(size == 16, F.concat_ws("-", *parts)).when(size < 16, raw.cast("string")).otherwise(long))


def dedup_readings(df: DataFrame, keys: Sequence[str] = ("record_id",)) -> DataFrame:
    """One row per ``keys``: the smallest delivery by ``SURVIVOR_ORDER``, nulls first.

    Planned as a grouped ``min`` over a struct, so each task combines its own
    retries before the shuffle and only one candidate per key and task crosses
    the network. Columns outside the order follow the survivor.
    """
    keys = list(keys)
    order = [c for c in SURVIVOR_ORDER if c in df.columns and c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*order, *rest)).alias("_survivor")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_survivor.{c}") for c in order + rest])


def batch_readings(raw: DataFrame, keys: Sequence[str] = ("record_id",), compact: bool = False) -> DataFrame:
    """Admitted deliveries deduplicated into ledger rows, on request with ``compact_ids``.

    ``keys`` is ``record_id`` for a batch run; streams that must not depend on
    how they are split into batches use the ledger key instead.
    """
    admitted = admit_readings(raw)
    return dedup_readings(compact_ids(admitted) if compact else admitted, keys).select(*LEDGER_COLUMNS)


def unseen_readings(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """Batch readings whose ``(recording_hour, record_id)`` is not yet in the ledger.

    A resent reading with another volume is dropped as well: the stored value stands.
    If the batch has compact ids, so has the result.
    """
    stored = ledger.select(*LEDGER_KEY)
    return batch.join(compact_ids(stored) if is_compact(batch) else stored, list(LEDGER_KEY), "left_anti")


def extend_ledger(ledger: DataFrame, batch: DataFrame) -> DataFrame:
    """The ledger after an insert-only merge of ``batch``."""
    stored = ledger.select(*LEDGER_COLUMNS)
    return stored.unionByName(plain_ids(unseen_readings(batch.select(*LEDGER_COLUMNS), stored)))


def ledger_after(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """The stored ledger after one run over all of ``raw``."""
    return extend_ledger(ledger, batch_readings(raw, compact=True))

"""Embedding vectors that can be compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sound_vectors(table: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` (doubles) and its ``width`` of the rows with an id and a usable vector.

    Null and zero vectors and those with a null, NaN or infinite component are
    not usable. Only vectors of the same width can be compared.
    """
    parts = F.col("embedding")
    wrong = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.select(table["vec_id"].cast("long").alias("vec_id"), table["embedding"].cast("array<double>").alias("embedding"))
    rows = rows.where(F.col("vec_id").isNotNull() & parts.isNotNull() & ~wrong & F.exists(parts, lambda x: x != 0))
    return rows.withColumn("width", F.size(parts))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

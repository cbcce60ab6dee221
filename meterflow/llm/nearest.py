"""Nearest neighbours by cross-polytope hashing.

Three rounds of random signs and a fast Hadamard transform rotate a vector about
as well as a random rotation would. The signed axis it then lies nearest to is
its cell. Each of several tables rotates in its own way. A query looks into the
cells of the axes nearest to it in every table and ranks what it finds there by
the exact inner product. If that is less than what was asked for, it ranks all.

The largest inner product isn't the smallest angle unless all vectors are
equally long. One more coordinate makes them so: it takes up what a vector lacks
to the longest, and is zero for queries.

Queries and vectors are dealt into blocks that fit in memory; each pair of
blocks is one task's group, and only its best candidates leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.vectors import matrix, sound_vectors

VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 2_048
RESULT = "query_id long, vec_id long, score double"


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The normalised Hadamard transform of each row; the row length is a power of two."""
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return rows / np.sqrt(width)


def rotations(rows: np.ndarray, tables: int, seed: int = 9) -> Iterator[np.ndarray]:
    """Each table's pseudo-random rotation of ``rows``, padded to a power of two."""
    width = 1 << (rows.shape[1] - 1).bit_length()
    padded = np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
    random = np.random.default_rng(seed)
    for _ in range(tables):
        turned = padded
        for _ in range(3):
            turned = hadamard(turned * random.choice([-1.0, 1.0], width))
        yield turned


def cells_of(vectors: np.ndarray, longest: float, tables: int) -> list[np.ndarray]:
    """In each table, the signed axis nearest to each vector."""
    lack = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    cells = []
    for v in rotations(np.column_stack([vectors, lack]), tables):
        axis = np.abs(v).argmax(axis=1)
        cells.append(np.where(v[np.arange(len(v)), axis] >= 0, axis, axis + v.shape[1]))
    return cells


def candidates(queries: np.ndarray, cells: list[np.ndarray], share: float) -> np.ndarray:
    """Which vectors, given by their ``cells``, lie in a cell that each query looks into."""
    found = np.zeros((len(queries), len(cells[0])), dtype=bool)
    for q, cell in zip(rotations(np.pad(queries, ((0, 0), (0, 1))), len(cells)), cells):
        signed = np.hstack([q, -q])
        probes = max(1, round(share * signed.shape[1]))
        looked = signed >= np.partition(signed, -probes, axis=1)[:, -probes, None]
        found |= looked[:, cell]
    return found


def nearest(
    table: DataFrame, is_query: Column, k: int = 20, tables: int = 8, share: float = 0.25
) -> DataFrame:
    """The ``k`` vectors of ``table`` with the largest inner product with each query found.

    Queries are the rows of ``table`` (``vec_id``, ``embedding``) where
    ``is_query`` holds; candidates all others. Each query looks into ``share`` of
    the cells of each table; one that finds fewer than ``k`` there looks at all
    vectors. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; of equal scores the smaller id comes first. Null, zero or not finite
    vectors and rows without an id take no part; a vector of another width than
    the query and a row that repeats the query's id aren't candidates.
    """
    sound = sound_vectors(table)
    queries = sound.where(is_query)
    size = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    widths = sound.groupBy("width").agg(F.count("*").alias("n"), F.max(size).alias("longest")).collect()
    longest_of = {r.width: r.longest for r in widths}
    across, down = max(1, -(-sum(r.n for r in widths) // VECTORS_PER_BLOCK)), max(1, -(-queries.count() // QUERIES_PER_BLOCK))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in one of ``blocks``, and there once for every one of ``others``."""
        rows = rows.withColumn(own, F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def best(asked: pa.Table, held: pa.Table) -> pa.Table:
        columns: list[list[np.ndarray]] = [[], [], []]
        if asked.num_rows and held.num_rows:
            q, v = matrix(asked["embedding"]), matrix(held["embedding"])
            longest = longest_of[v.shape[1]]
            q_ids, v_ids = asked["vec_id"].to_numpy(), held["vec_id"].to_numpy()
            cells = cells_of(v, longest, tables)
            for at in range(0, len(q), 256):
                some, ids = q[at : at + 256], q_ids[at : at + 256]
                others = ids[:, None] != v_ids
                seen = candidates(some, cells, share) & others
                # If all blocks together hold too few, so does each, and all vectors are ranked.
                few = seen.sum(axis=1) < k
                seen[few] = others[few]
                scores = np.where(seen, some @ v.T, -np.inf)
                kth = np.partition(scores, -min(k, len(v)), axis=1)[:, -min(k, len(v))]
                # Products of a matrix can differ in the last digit between equal vectors.
                a, b = np.nonzero(seen & (scores >= kth[:, None] - 1e-9 * longest**2))
                exact = (some[a] * v[b]).sum(axis=1)
                order = np.lexsort((v_ids[b], -exact, a))
                a, b, exact = a[order], b[order], exact[order]
                top = np.arange(len(a)) - np.searchsorted(a, a) < k
                for column, values in zip(columns, (ids[a[top]], v_ids[b[top]], exact[top])):
                    column.append(values)
        joined = [np.concatenate(c) if c else np.zeros(0) for c in columns]
        return pa.table([pa.array(joined[0], pa.int64()), pa.array(joined[1], pa.int64()), pa.array(joined[2], pa.float64())], names=["query_id", "vec_id", "score"])

    asked = dealt(queries, "down", down, "across", across).groupBy("width", "down", "across")
    held = dealt(sound, "across", across, "down", down).groupBy("width", "down", "across")
    found = asked.cogroup(held).applyInArrow(best, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)

"""Near-duplicate embeddings by lattice hashing.

Random projections take each unit vector to eight dimensions, several times
over. There the nearest points of the E8 lattice are its cells: the closest one
and three neighbours. Vectors that share a cell in any of the tables are
compared by their exact cosine. With the default scale and five tables, a pair
of cosine 0.9 shares a cell with a probability above 0.99, a closer pair sooner.

A pair often shares several cells. It counts only in the one with the smallest
code, so links are counted without listing them. Equal vectors are one node
with a weight. A crowded cell is compared in blocks, each a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.linking import components
from meterflow.llm.tables import Workspace
from meterflow.llm.vectors import matrix, sound_vectors

CELLS = 4
BLOCK = 1024


def lattice_cells(points: np.ndarray) -> np.ndarray:
    """The E8 points nearest to each row, as doubled coordinates: two of each coset, closest first.

    E8 holds the integer points with an even sum and the same points moved by one
    half. In either coset the closest point rounds every coordinate, and if the
    sum is odd, rounds the most doubtful one the other way; the next closest
    changes the next most doubtful choice.
    """
    found, away = [], []
    rows = np.arange(len(points))
    for shift in (0.0, 0.5):
        rounded = np.rint(points - shift)
        error = points - shift - rounded
        doubt = np.argsort(-np.abs(error), axis=1, kind="stable")
        other = np.where(error >= 0, 1.0, -1.0)
        odd = rounded.sum(axis=1) % 2 != 0
        first, second = rounded.copy(), rounded.copy()
        first[rows[odd], doubt[odd, 0]] += other[rows[odd], doubt[odd, 0]]
        second[rows, doubt[:, 1]] += other[rows, doubt[:, 1]]
        second[rows[~odd], doubt[~odd, 0]] += other[rows[~odd], doubt[~odd, 0]]
        for point in (first, second):
            found.append(np.rint(2 * (point + shift)).astype(np.int64))
            away.append(((points - shift - point) ** 2).sum(axis=1))
    order = np.argsort(np.stack(away, axis=1), axis=1, kind="stable")
    return np.take_along_axis(np.stack(found, axis=1), order[:, :, None], axis=1)


def cell_codes(vectors: np.ndarray, tables: int, scale: float, seed: int = 8) -> np.ndarray:
    """64-bit codes of the cells of each unit vector, in all tables, ascending."""
    random = np.random.default_rng(seed)
    projections = random.normal(size=(tables, vectors.shape[1], 8)) / scale
    factors = random.integers(1, 1 << 62, size=(tables, 9), dtype=np.int64) | 1
    with np.errstate(over="ignore"):
        codes = [
            ((lattice_cells(vectors @ p) + 1) * f[:8]).sum(axis=2) * f[8] + t for t, (p, f) in enumerate(zip(projections, factors))
        ]
    return np.sort(np.concatenate(codes, axis=1), axis=1)


def _links(unit: np.ndarray, codes: np.ndarray, code: int, half: np.ndarray, least: float) -> np.ndarray:
    """Which rows are linked and to be counted in cell ``code``; two halves are compared with each other only."""
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    if half.any():
        linked &= half[:, None] != half[None, :]
    a, b = np.nonzero(np.triu(linked))
    for at in range(0, len(a), 20_000):
        x, y = a[at : at + 20_000], b[at : at + 20_000]
        earlier = codes[x] < code
        same = (codes[x][:, :, None] == codes[y][:, None, :]).any(axis=2) & earlier
        again = same.any(axis=1)
        linked[x[again], y[again]] = linked[y[again], x[again]] = False
    return linked


def _smallest_reached(linked: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each row, the smallest node reachable within the block."""
    labels, largest = nodes.copy(), np.iinfo(np.int64).max
    while True:
        new = np.minimum(labels, np.where(linked, labels[None, :], largest).min(axis=1, initial=largest))
        if (new == labels).all():
            return labels
        labels = new


def near_vectors(table: DataFrame, least: float = 0.9, tables: int = 5, scale: float = 1.5) -> DataFrame:
    """Links between the vectors of ``table`` (``vec_id``, ``embedding``) of cosine ``least`` or more.

    One row per input row: ``vec_id``, ``n_links`` (other vectors linked with
    it), ``component_id`` (the smallest id reachable, its own included) and
    ``kept`` (whether that is its own id). Vectors that are null, zero or not
    finite, and rows without an id, have no links, nor have vectors of different
    widths with each other. Rows that repeat an id count as vectors of their own
    but share a component.
    """
    spark = table.sparkSession
    space = Workspace(spark, "near-vectors")
    sound = sound_vectors(table)
    nodes = sound.groupBy("embedding", "width").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = space.save(nodes, "nodes")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["width"].to_numpy()
            for width in np.unique(widths):
                some = batch.filter(pa.array(widths == width))
                vectors = matrix(some["embedding"])
                unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                codes = cell_codes(unit, tables, scale)
                yield pa.RecordBatch.from_arrays([some["node"], pa.array(list(codes), pa.list_(pa.int64()))], names=["node", "codes"])

    codes = space.save(nodes.select("node", "embedding", "width").mapInArrow(place, "node long, codes array<long>"), "codes")
    cells = codes.select("node", F.explode(F.array_distinct("codes")).alias("code"))
    sizes = cells.groupBy("code").agg(F.count("*").alias("n")).where("n > 1")
    part = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cells = cells.join(sizes, "code").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")).withColumn("own", part.cast("int"))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "code", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).alias("half")
    )
    # Several small cells share a group, so that each call has enough to do.
    groups = max(1, cells.count() // 20_000)
    cells = cells.withColumn("group", F.pmod(F.xxhash64("code", "low", "high"), F.lit(groups)))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("code", "ascending"), ("low", "ascending"), ("high", "ascending"), ("node", "ascending")])
        code, low, high, half, node, copies = (
            rows[c].to_numpy() for c in ("code", "low", "high", "half", "node", "copies")
        )
        vectors, all_codes = matrix(rows["embedding"]), matrix(rows["codes"])
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        new = (np.diff(code, prepend=code[0]) != 0) | (np.diff(low, prepend=low[0]) != 0) | (np.diff(high, prepend=high[0]) != 0)
        edges = [0, *np.flatnonzero(new).tolist(), len(code)]
        found = []
        for a, b in zip(edges, edges[1:]):
            # Both halves of a split cell are here only if low and high differ.
            linked = _links(unit[a:b], all_codes[a:b], code[a], half[a:b], least) if low[a] == high[a] or half[a:b].any() else None
            if linked is None or not linked.any():
                continue
            hit = linked.any(axis=1)
            found.append((node[a:b][hit], (linked @ copies[a:b])[hit], _smallest_reached(linked, node[a:b])[hit]))
        columns = [np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else [()] * 3)]
        return pa.table([pa.array(x, pa.int64()) for x in columns], names=["node", "links", "to"])

    full = cells.join(codes, "node").join(nodes, "node")
    found = full.groupBy("width", "group").applyInArrow(compare, "node long, links long, to long")
    found = space.save(found.groupBy("node", "to").agg(F.sum("links").alias("links")), "found")
    labels = components(found.select(F.col("node").alias("a"), F.col("to").alias("b")), space)
    counts = found.groupBy("node").agg(F.sum("links").alias("links")).join(labels, "node", "left")
    by_vector = nodes.join(counts, "node", "left").select("embedding", "node", "copies", "links", "component")
    by_vector = by_vector.withColumnRenamed("embedding", "vector")

    rows = table.select(table["vec_id"].cast("long").alias("vec_id"), table["embedding"].cast("array<double>").alias("embedding"))
    same = (F.col("embedding") == F.col("vector")) & F.col("vec_id").isNotNull()
    return rows.join(by_vector, same, "left").select(
        "vec_id",
        F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component", "node", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component", "node", "vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.9 or more, whatever their labels."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))

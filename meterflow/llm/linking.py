"""Groups of linked rows, found without listing all pairs of a group."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import Workspace

#: Elements of the sets that one block of a crowded key holds, and the least that a set counts for.
BLOCK, LEAST = 1 << 20, 512
#: Elements that are compared in one matrix product.
WIDTH = 2048


def components(links: DataFrame, space: Workspace, name: str = "components") -> DataFrame:
    """The connected components of ``links`` (``a``, ``b``): ``node`` and its smallest reachable ``component``.

    Distributed union-find by alternating stars: every node's larger neighbours
    are linked to its smallest neighbour, then every node's smaller neighbours
    and itself likewise, until each component is one star around its smallest
    node. A round costs two aggregations and two joins, and rounds grow with the
    logarithm of the number of links. Every round is written, so a lost executor
    costs one round at most. Nodes without links are absent.
    """
    greater, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = space.save(links.where("a <> b").select(greater.alias("a"), smaller.alias("b")).distinct(), f"{name}-0")
    turn = 0
    while not _only_stars(edges):
        turn += 1
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = space.save(moved.union(lowest).distinct(), f"{name}-{turn}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _only_stars(edges: DataFrame) -> bool:
    """Whether every ``a`` has a single ``b`` and no ``b`` is an ``a`` elsewhere."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("leaf")).union(edges.select("b", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("leaf").alias("leaf"), F.count("*").alias("links"))
    return nodes.where("leaf > 1 or (leaf = 1 and links > 1)").isEmpty()


def connect(
    members: DataFrame,
    distance: Callable[[Column, Column], Column],
    farthest: int,
    confirm: Callable[[DataFrame], DataFrame],
    compare: Callable[[DataFrame], DataFrame],
    space: Workspace,
    tries: int = 3,
    rounds: int = 3,
) -> DataFrame:
    """Components of the nodes that share a ``key`` and whose link ``confirm`` upholds.

    ``members`` has ``key``, ``node`` and ``sketch``. Two nodes are candidates if
    they share a key and the ``distance`` of their sketches, a whole number, is at
    most ``farthest``; ``confirm`` takes candidates (``a``, ``b``) and returns
    those truly linked.

    In each round every key picks one node, by another order each time, and every
    node is tried against the nearest ``tries`` of those its keys picked. That
    joins dense groups in a few rounds, at a cost in proportion to the members.
    What may still be missing is a link between two components that share a key.
    ``compare`` finds these: it takes ``key``, ``node``, ``component`` and ``sketch`` of the keys
    that several components have, and returns links (``a``, ``b``).
    """
    members = space.save(members, "members")
    labels = None
    for turn in range(rounds):
        first = F.min(F.struct(F.xxhash64("node", F.lit(turn)).alias("order"), "node", "sketch")).alias("first")
        near = F.struct(distance(F.col("sketch"), F.col("first.sketch")).alias("far"), F.col("first.node").alias("b"))
        pairs = members.join(members.groupBy("key").agg(first), "key").select(F.col("node").alias("a"), near.alias("near"))
        pairs = pairs.where(f"a <> near.b and near.far <= {farthest}").distinct()
        if labels is not None:
            of_a, of_b = (labels.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab")
            pairs = pairs.withColumn("b", F.col("near.b")).join(of_a, "a", "left").join(of_b, "b", "left")
            pairs = pairs.where("coalesce(of_a, a) <> coalesce(of_b, b)")
        nearest = F.slice(F.sort_array(F.collect_list("near")), 1, tries)
        pairs = pairs.groupBy("a").agg(nearest.alias("near")).select("a", F.explode("near.b").alias("b"))
        found = space.save(confirm(pairs), f"links-{turn}")
        if turn and found.isEmpty():
            break
        labels = components(_joined(labels, found), space, f"stars-{turn}")

    placed = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = space.save(placed.select("key", "node", "component", "sketch").join(mixed.select("key"), "key"), "mixed")
    found = space.save(compare(placed), "links-rest")
    return labels if found.isEmpty() else components(_joined(labels, found), space, "joined")


def _joined(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """``links`` with those that hold the components found so far together."""
    return links if labels is None else links.union(labels.select("node", "component"))


def links_in_pairs(
    members: DataFrame, distance: Callable[[Column, Column], Column], farthest: int, confirm: Callable[[DataFrame], DataFrame], space: Workspace
) -> DataFrame:
    """Links between ``members`` of different components, each pair near by its sketches confirmed on its own."""
    main = members.groupBy("key").agg(F.min("component").alias("main"))
    placed = space.save(members.join(main, "key"), "placed")
    other = placed.select("key", *(F.col(c).alias(f"{c}_b") for c in ("node", "component", "sketch")))
    apart = (
        (placed["key"] == other["key"])
        & (placed["component"] != F.col("component_b"))
        # If neither is in the key's main component, the pair is met from both sides: once is enough.
        & ((F.col("component_b") == F.col("main")) | (placed["node"] < F.col("node_b")))
        & (distance(placed["sketch"], F.col("sketch_b")) <= farthest)
    )
    pairs = placed.where("component <> main").join(other, apart).select(F.col("node").alias("a"), F.col("node_b").alias("b"))
    return confirm(space.save(pairs.distinct(), "pairs-rest"))


def links_in_blocks(
    members: DataFrame, contents: DataFrame, percent: int, sets: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]
) -> DataFrame:
    """Links (``a``, ``b``) that join all components with members at least ``percent`` % alike under one key.

    ``members`` has ``key``, ``node`` and ``component``; ``contents`` has ``node``,
    ``weight`` (about how many elements its set has) and ``content``, and members it
    lacks have no links. ``sets`` takes rows with ``content`` and returns the elements of
    all rows' sets one after another, how many each row has there, and the full sizes
    of the sets, which may count elements that no other component has.

    All members of a key are compared, by matrix products in blocks of bounded size.
    No pair is written unless it joins components, so a large group of texts
    that are not quite alike costs computing time but no rows.
    """
    weights = contents.select("node", F.greatest("weight", F.lit(LEAST)).cast("long").alias("weight"))
    members = members.join(weights, "node")
    node = F.xxhash64("node")
    keys = members.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.sum("weight").alias("total"),
        F.bit_xor(node).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"),
    )
    # Of keys with the same members one is enough.
    keys = keys.where("low < high").groupBy("x", "y", "total").agg(F.min("key").alias("key"))
    cells = members.join(keys.select("key", F.ceil(F.col("total") / BLOCK).cast("int").alias("blocks")), "key")
    cells = cells.withColumn("own", F.pmod(node, F.col("blocks")).cast("int"))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "key", "node", "component", "weight",
        F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).alias("half"),
    )
    # Several small blocks share a group, so that each call has enough to do.
    groups = 1 + (cells.agg(F.sum("weight")).first()[0] or 0) // (2 * BLOCK)
    cells = cells.withColumn("group", F.pmod(F.xxhash64("key", "low", "high"), F.lit(groups)))
    kind = members.schema["node"].dataType.simpleString()

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("key", "low", "high", "half")])
        of = rows["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        key, low, high, half = (rows[c].to_numpy() for c in ("key", "low", "high", "half"))
        values, counts, sizes = sets(rows)
        ends = np.concatenate([[0], np.cumsum(counts)])
        new = (np.diff(key) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)
        edges = [0, *(np.flatnonzero(new) + 1).tolist(), len(key)]
        found = [np.zeros((0, 2), np.int64)]
        for a, b in zip(edges, edges[1:]):
            # The halves of two different blocks are compared with each other only.
            cut = b - int(np.count_nonzero(half[a:b])) if low[a] < high[a] else a
            if low[a] < high[a] and cut in (a, b):
                continue
            one, two = np.arange(a, cut if cut > a else b), np.arange(cut, b)
            both = _shared(values[ends[a] : ends[b]], counts[a:b], cut - a)
            linked = (100 + percent) * both >= percent * (sizes[one, None] + sizes[None, two])
            linked &= of[one, None] != of[None, two]
            if linked.any():
                found.append(_joining(linked, one, two))
        at = np.concatenate(found)
        return pa.table([rows["node"].take(pa.array(at[:, i])) for i in range(2)], names=["a", "b"])

    full = cells.join(contents.select("node", "content"), "node")
    return full.groupBy("group").applyInArrow(compare, f"a {kind}, b {kind}").distinct()


def _shared(values: np.ndarray, counts: np.ndarray, cut: int) -> np.ndarray:
    """How many elements each set before ``cut`` shares with each one after it; all with all if ``cut`` is 0."""
    rows = np.repeat(np.arange(len(counts)), counts)
    _, names, often = np.unique(values, return_inverse=True, return_counts=True)
    rows, names = rows[often[names] > 1], (np.cumsum(often > 1) - 1)[names[often[names] > 1]]
    order = np.argsort(names, kind="stable")
    rows, names = rows[order], names[order]
    both = np.zeros((cut or len(counts), len(counts) - cut), np.float32)
    for start in range(0, int(names[-1]) + 1 if len(names) else 0, WIDTH):
        a, b = np.searchsorted(names, [start, start + WIDTH])
        held = np.zeros((len(counts), names[b - 1] - start + 1), np.float32)
        held[rows[a:b], names[a:b] - start] = 1
        both += held[: cut or len(counts)] @ held[cut:].T
    return both.astype(np.int64)


def _joining(linked: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Pairs that connect what the matrix links, one for each row and column at most."""
    first, none = np.arange(len(one)), len(one)
    while True:
        columns = np.where(linked, first[:, None], none).min(axis=0)
        new = np.minimum(first, np.where(linked, columns[None, :], none).min(axis=1))
        if (new == first).all():
            break
        first = new
    hit = columns < none
    pairs = np.concatenate([np.stack([one, one[first]], axis=1), np.stack([two[hit], one[columns[hit]]], axis=1)])
    return pairs[pairs[:, 0] != pairs[:, 1]]

"""Near-duplicate documents by a multi-index join of MinHash signatures.

A document's set holds its distinct shingles of five words. Its signature is the
smallest value of the set under each of 30 hash functions; two signatures
differ at a place with a probability of one less the sets' similarity. The
signature is split into 10 chunks of three places. If two signatures differ at
19 places or fewer, some chunk has at most one error (pigeonhole), so each chunk
is listed once for every place that may be wrong, with that place left out.
All pairs within that distance meet under one of the 30 keys. A pair of
similarity 0.75 lies beyond it with a probability of about one in a million.

Links are confirmed on the full sets. Documents with equal sets are one node, so
copies aren't compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.hashing import LONGEST, mix, string_hashes
from meterflow.llm.linking import connect, links_in_blocks
from meterflow.llm.tables import Workspace, documents, texts_of

WORDS = 5
PLACES, CHUNK, ERRORS = 30, 3, 1
#: Signatures that differ at no more places than this share a key.
FARTHEST = PLACES // CHUNK * (ERRORS + 1) - 1

_RANDOM = np.random.default_rng(20_240_229)
_PLACE, _SHINGLE = (_RANDOM.integers(1, 1 << 63, n, dtype=np.uint64) | np.uint64(1) for n in (PLACES, WORDS))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word: of each run of bytes other than blanks, in lower case (A to Z only)."""
    if len(text) > LONGEST:
        words, found, at = text.split(), [], 0
        while at < len(words):
            size, to = len(words[at]) + 1, at + 1
            while to < len(words) and size + len(words[to]) < LONGEST:
                size, to = size + len(words[to]) + 1, to + 1
            if size > LONGEST:
                found.append(np.frombuffer(hashlib.blake2b(words[at].lower(), digest_size=8).digest(), np.uint64))
            else:
                found.append(word_hashes(b" ".join(words[at:to])))
            at = to
        return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)
    letters = np.frombuffer(text.lower(), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[letters], prepend=True, append=True))
    return string_hashes(letters, edges[::2], edges[1::2])


def shingle_set(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; all words as one shingle if there are fewer than five."""
    words = word_hashes(text.encode())
    if not len(words):
        return words
    count = max(1, len(words) - WORDS + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(min(WORDS, len(words))):
        total += mix(words[i : i + count] * _SHINGLE[i])
    return np.unique(mix(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the shingles' values under each hash function, as 32 bits."""
    least = np.full(PLACES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at : at + 4096, None] * _PLACE).min(axis=0), out=least)
    return (mix(least) >> np.uint64(32)).astype(np.uint32)


def chunk_keys(places: np.ndarray) -> np.ndarray:
    """One key for each chunk and each choice of places that may be wrong in it."""
    chunks = places.astype(np.uint64).reshape(-1, CHUNK)
    keys = []
    for kept in combinations(range(CHUNK), CHUNK - ERRORS):
        key = np.arange(len(chunks), dtype=np.uint64) * np.uint64(CHUNK**ERRORS * 8) + np.uint64(sum(1 << i for i in kept))
        for i in kept:
            key = mix(key + chunks[:, i] * _SHINGLE[0])
        keys.append(key)
    return np.concatenate(keys)


def _set_id(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (id of the set, null if empty), ``sketch`` (4 longs) and ``keys``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                sets = [shingle_set(t) for t in some["text"].to_pylist()]
                places = [signature(s) if len(s) else None for s in sets]
                low = [None if p is None else np.append(p, [0, 0]).astype(np.uint8).view(np.int64) for p in places]
                yield pa.RecordBatch.from_arrays(
                    [
                        some["doc_id"],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_set_id(s) if len(s) else None for s in sets], pa.binary()),
                        pa.array(low, pa.list_(pa.int64())),
                        pa.array([None if p is None else chunk_keys(p).view(np.int64) for p in places], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "node", "sketch", "keys"],
                )

    schema = "doc_id long, n_shingles long, node binary, sketch array<long>, keys array<long>"
    return texts_of(docs).mapInArrow(sketch, schema)


def differing_places(a: Column, b: Column) -> Column:
    """At how many places two signatures differ, judged by the lowest byte of each."""
    total = F.lit(0)
    for i in range(4):
        x = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        for shift in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        total = total + F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))
    return total


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are at least ``percent`` % alike; ``texts``: ``node``, ``text``."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, np.ndarray] = {}
        for batch in batches:
            good = []
            for a, b, *own in zip(*(batch[c].to_pylist() for c in ("a", "b", "text_a", "text_b"))):
                for node, text in zip((a, b), own):
                    if node not in known:
                        if len(known) > 200:
                            known.clear()
                        known[node] = shingle_set(text)
                x, y = (known[n] if n in known else shingle_set(t) for n, t in zip((a, b), own))
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(good, pa.bool_()))

    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(check, "a binary, b binary")


def links_between(members: DataFrame, texts: DataFrame, percent: int, space: Workspace) -> DataFrame:
    """Links (``a``, ``b``) that join the components of ``members`` (``key``, ``node``, ``component``).

    Two sets of different components have in common at most what either shares with any
    other component. That costs one row for each shingle, and rules out most texts that
    have a passage in common with many others but go on differently. The rest is compared
    on the shingles that several components hold.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, component, text in zip(*(batch[c].to_pylist() for c in ("node", "component", "text"))):
                shingles = shingle_set(text)
                for at in range(0, len(shingles), 1 << 16):
                    some = shingles[at : at + (1 << 16)].view(np.int64)
                    same = [pa.repeat(pa.scalar(x, kind), len(some)) for x, kind in ((node, pa.binary()), (component, pa.int64()), (len(shingles), pa.int64()))]
                    yield pa.RecordBatch.from_arrays([*same, pa.array(some)], names=["node", "component", "size", "shingle"])

    nodes = members.select("node", F.xxhash64("component").alias("component")).distinct()
    held = nodes.join(texts, "node").select("node", "component", "text")
    held = space.save(held.mapInArrow(spread, "node binary, component long, size long, shingle long"), "shingles")
    several = held.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    shared = held.join(several.select("shingle"), "shingle").groupBy("node", "size").agg(F.collect_list("shingle").alias("shingles"))
    able = shared.where(100 * F.size("shingles") >= percent * F.col("size"))
    able = space.save(able.select("node", F.col("size").alias("weight"), F.struct("size", "shingles").alias("content")), "able")

    def sets(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        size, shingles = rows["content"].combine_chunks().flatten()
        return shingles.flatten().to_numpy(), pc.list_value_length(shingles).to_numpy(), size.to_numpy()

    return links_in_blocks(members, able, percent, sets)


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents (``doc_id``, ``text``) linked by a similarity of ``percent`` % or more.

    One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable by links, its own included) and ``kept`` (whether that
    is its own id). A null, empty or blank text has no shingles and no links.
    Repeated rows share a component. A row without an id is linked as any other
    but gives no component its id; with no id in its component it is kept.
    """
    space = Workspace(docs.sparkSession, "near-documents")
    rows = space.save(signatures(docs), "signatures")
    nodes = rows.where("node is not null").groupBy("node").agg(F.min(F.struct("doc_id", "sketch", "keys")).alias("own"))
    spread = nodes.select("node", F.explode("own.keys").alias("key"))
    shared = spread.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = space.save(spread.join(shared, "key"), "shared")
    compared = members.select("node").distinct().join(nodes, "node").select("node", "own.doc_id", "own.sketch")
    compared = space.save(compared, "compared")
    texts = space.save(_texts_by_node(docs, compared), "texts")
    labels = connect(
        members.join(compared.select("node", "sketch"), "node"),
        differing_places,
        FARTHEST,
        lambda pairs: confirmed(pairs, texts, percent),
        lambda members: links_between(members, texts, percent, space),
        space,
    )
    linked = rows.select("doc_id", "n_shingles", "node").join(labels, "node", "left")
    group = F.coalesce("component", "node")
    smallest = linked.where("node is not null").groupBy(group.alias("group")).agg(F.min("doc_id").alias("component_id"))
    result = linked.withColumn("group", group).join(smallest, "group", "left")
    result = result.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return result.select(
        "doc_id", "n_shingles", "component_id", F.coalesce(F.expr("doc_id = component_id"), F.expr("component_id is null")).alias("kept")
    )


def _texts_by_node(docs: DataFrame, compared: DataFrame) -> DataFrame:
    """One text for each node; an id that several rows share can bring texts of other sets, which go."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch["node"].to_pylist(), batch["text"].to_pylist())
            yield batch.filter(pa.array([_set_id(shingle_set(t)) == node for node, t in texts], pa.bool_()))

    wanted = compared.select("node", F.col("doc_id").alias("of"))
    found = texts_of(docs).join(wanted, F.expr("doc_id <=> of")).select("node", "text")
    return found.mapInArrow(own, "node binary, text string").dropDuplicates(["node"])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity 0.75 or more."""
    return near_duplicates(documents(spark, folder))


def one_of_each_group(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row of ``docs``, with all its columns, for each group: one with the smallest id.

    Rows without an id come last. Rows are told apart by a number of their own,
    so ids may repeat or be missing.
    """
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), F.monotonically_increasing_id().alias("number"))
    # Written, as the numbers could differ if they were given again.
    rows = Workspace(docs.sparkSession, "one-of-each").save(rows, "rows")
    groups = near_duplicates(rows.select(F.col("number").alias("doc_id"), "doc.text"), percent)
    own = rows.select("number", F.col("doc.doc_id").cast("long").alias("doc_id"))
    own = own.join(groups.select(F.col("doc_id").alias("number"), "component_id"), "number")
    first = own.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number")).alias("first"))
    return rows.join(first.select("first.number"), "number", "left_semi").select("doc.*")

"""Shared beginnings of conversations that branch off each other, as a trie with statistics.

A conversation may be rebuilt from the first turns of another one (its head) and
its own later turns. Instead of writing out the rebuilt texts, every sequence of
turns gets a fingerprint that composes: that of two sequences in a row follows
from theirs and the second one's length. So running fingerprints of the stored
turns are enough: a rebuilt prefix is a head's fingerprint joined with that of a
stretch of own turns. Conversations with equal fingerprints share a node.

Equal fingerprints are then checked on the turns themselves. Each member of a node
keeps a reference to its last stored turn, and the texts behind all references of
a node must be equal; as equal fingerprints with equal last turns leave equal
fingerprints before them, this proves whole prefixes equal. Should a check ever
fail, everything is computed anew with other random constants.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tables import Workspace

WORD = r"[^\x20\x09-\x0D]+"
#: Fingerprints are polynomials modulo this prime.
_PRIME = (1 << 127) - 1
_NOTHING = bytes(16)
#: Ids of conversations that end in one node are joined in ranges of this many ids.
_ID_RANGE = 1 << 14


def _number(raw: bytes) -> int:
    return int.from_bytes(raw, "big")


def _raw(number: int) -> bytes:
    return number.to_bytes(16, "big")


def _turn_value(a: int, b: int) -> int:
    """One number from a turn's two 64-bit hashes."""
    return ((a & (1 << 64) - 1) << 63 ^ b & (1 << 64) - 1) % _PRIME


def _joined(left: int, right: int, right_turns: int, base: int) -> int:
    """Fingerprint of two sequences in a row."""
    return (left * pow(base, right_turns, _PRIME) + right) % _PRIME


def _with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], names=[*batch.schema.names, *columns])


def _sorted_turns(conversations: DataFrame, seed: int, base: int) -> DataFrame:
    """Turns in order with position, words and fingerprint so far, counted within each partition.

    Turns are dealt out by ranges, so a very long conversation lies in several partitions.
    """
    turns = (
        conversations.where("conv_id IS NOT NULL")
        .select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.col("turn").cast("long").alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .repartitionByRange("conv_id", "turn")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select(
            "conv_id",
            "role",
            "text",
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("ref"),
            F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
            F.xxhash64(F.lit(seed), "role", "text").alias("a"),
            F.xxhash64("text", "role", F.lit(seed)).alias("b"),
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = None
        for batch in batches:
            so_far = []
            for c, words, a, b in zip(*(batch[x].to_pylist() for x in ("conv_id", "words", "a", "b"))):
                if c != conv:
                    conv, position, total, fingerprint = c, 0, 0, 0
                position += 1
                total += words
                fingerprint = (fingerprint * base + _turn_value(a, b)) % _PRIME
                so_far.append((position, total, _raw(fingerprint)))
            positions, totals, prints = zip(*so_far) if so_far else ((), (), ())
            yield _with_columns(
                batch,
                position=pa.array(positions, pa.int64()),
                total=pa.array(totals, pa.int64()),
                fingerprint=pa.array(prints, pa.binary()),
            )

    types = ", ".join(f"{name} {kind}" for name, kind in turns.dtypes)
    return turns.mapInArrow(run, f"{types}, position long, total long, fingerprint binary")


def _carried_on(turns: DataFrame, base: int) -> DataFrame:
    """The same figures counted from each conversation's first turn, wherever partitions cut it.

    Only one row per partition goes to the driver: how its last conversation ends.
    """
    ends = turns.groupBy("part").agg(
        F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "position", "total", "fingerprint")).alias("last")
    )
    before: dict[int, tuple[int, int, int, int]] = {}
    open_end = None
    for row in sorted(ends.collect(), key=lambda r: r["part"]):
        last = (row["last"][0], row["last"][1], row["last"][2], _number(row["last"][3]))
        if open_end and open_end[0] == row["first"]:
            before[row["part"]] = open_end
            if last[0] == open_end[0]:
                last = (last[0], open_end[1] + last[1], open_end[2] + last[2], _joined(open_end[3], last[3], last[1], base))
        open_end = last

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                start = before.get(row["part"])
                if start and start[0] == row["conv_id"]:
                    row["fingerprint"] = _raw(_joined(start[3], _number(row["fingerprint"]), row["position"], base))
                    row["position"] += start[1]
                    row["total"] += start[2]
            yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)

    narrow = turns.drop("role", "text")
    return narrow.mapInArrow(run, narrow.schema)


def _rebuilt(places: DataFrame, source: Column, head: Column, longest_head: int) -> DataFrame:
    """One row per conversation: its head's turns, what it skips of its own, and its length."""
    in_head = F.when(F.col("position") <= longest_head, F.struct("position", "total", "fingerprint", "ref", "words"))
    convs = (
        places.withColumn("skip", head)
        .groupBy("conv_id", "skip")
        .agg(
            F.max("position").alias("turns"),
            F.max("total").alias("own_words"),
            F.max(F.when(F.col("position") == F.col("skip"), F.struct("total", "fingerprint"))).alias("skipped"),
            F.array_sort(F.collect_list(in_head)).alias("starts"),
        )
        .withColumn("source", source)
    )
    heads = convs.select(F.col("conv_id").alias("source"), F.col("starts").alias("head"))
    has_own = F.col("turns") > F.col("skip")
    skipped_words = F.when(has_own, F.coalesce("skipped.total", F.lit(0))).otherwise(F.col("own_words"))
    return (
        convs.join(heads, "source", "left")
        .withColumn("head", F.coalesce(F.slice("head", F.lit(1), F.col("skip").cast("int")), F.slice("starts", 1, 0)))
        .select(
            "conv_id",
            "skip",
            "head",
            F.size("head").cast("long").alias("head_turns"),
            F.coalesce(F.try_element_at("head", F.lit(-1))["total"], F.lit(0)).alias("head_words"),
            F.coalesce(F.try_element_at("head", F.lit(-1))["fingerprint"], F.lit(_NOTHING)).alias("head_print"),
            skipped_words.alias("skipped_words"),
            F.coalesce("skipped.fingerprint", F.lit(_NOTHING)).alias("skipped_print"),
            (F.size("head") + F.greatest(F.col("turns") - F.col("skip"), F.lit(0))).alias("length"),
            F.col("own_words").alias("own_words"),
        )
        .withColumn("all_words", F.col("head_words") + F.col("own_words") - F.col("skipped_words"))
    )


_MEMBER = ("conv_id", "depth", "node", "parent", "ref", "words_before", "length", "all_words")


def _members(places: DataFrame, convs: DataFrame, base: int) -> DataFrame:
    """One row for each conversation and prefix of it, the empty one included."""
    root = convs.withColumns(
        {"depth": F.lit(0).cast("long"), "node": F.lit(_NOTHING), "parent": F.lit(None).cast("binary"),
         "ref": F.lit(None).cast("long"), "words_before": F.lit(0).cast("long")}
    )
    in_head = convs.select("conv_id", "length", "all_words", "head", F.posexplode("head").alias("at", "turn")).select(
        "*",
        (F.col("at") + 1).cast("long").alias("depth"),
        F.col("turn.fingerprint").alias("node"),
        F.when(F.col("at") > 0, F.try_element_at("head", F.col("at"))["fingerprint"]).otherwise(F.lit(_NOTHING)).alias("parent"),
        F.col("turn.ref").alias("ref"),
        (F.col("turn.total") - F.col("turn.words")).alias("words_before"),
    )
    own = (
        places.join(convs.drop("head", "own_words"), "conv_id")
        .where("position > skip")
        .select(
            "conv_id", "ref", "length", "all_words", "a", "b", "fingerprint", "head_print", "skipped_print",
            (F.col("position") - F.col("skip")).alias("tail"),
            (F.col("head_turns") + F.col("position") - F.col("skip")).alias("depth"),
            (F.col("head_words") + F.col("total") - F.col("words") - F.col("skipped_words")).alias("words_before"),
        )
    )
    back = pow(base, -1, _PRIME)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("fingerprint", "head_print", "skipped_print", "tail", "a", "b")
        for batch in batches:
            nodes, parents = [], []
            for whole, head, skipped, tail, a, b in zip(*(batch[x].to_pylist() for x in names)):
                # The own turns after the skipped ones, put behind the head.
                node = _joined(_number(head) - _number(skipped), _number(whole), tail, base)
                nodes.append(_raw(node))
                parents.append(_raw((node - _turn_value(a, b)) * back % _PRIME))
            full = _with_columns(batch, node=pa.array(nodes, pa.binary()), parent=pa.array(parents, pa.binary()))
            yield full.select(list(_MEMBER))

    found = own.mapInArrow(run, root.select(*_MEMBER).schema)
    return root.select(*_MEMBER).unionByName(in_head.select(*_MEMBER)).unionByName(found)


def _proven(members: DataFrame, turns: DataFrame) -> bool:
    """Whether the last turns behind every node are equal texts of equal roles."""
    shared = (
        members.where("depth > 0")
        .groupBy("depth", "node")
        .agg(F.min("ref").alias("least"), F.max("ref").alias("most"))
        .where("least < most")
        .select("depth", "node")
    )
    last = members.join(shared, ["depth", "node"]).select("depth", "node", "ref").distinct()
    texts = last.join(turns.select("ref", F.struct("role", "text").alias("said")), "ref")
    differ = texts.groupBy("depth", "node").agg(F.min("said").alias("least"), F.max("said").alias("most")).where("least < most")
    return differ.isEmpty()


def _ends(members: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end in each node.

    Ids are joined in ranges, and the ranges of a node follow each other through
    one running digest, so no list of all its ids is ever held.
    """
    ranges = (
        members.where("depth = length")
        .groupBy("depth", "node", F.floor(F.col("conv_id") / _ID_RANGE).alias("range"))
        .agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
        .select("depth", "node", "range", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
        .repartition("depth", "node")
        .sortWithinPartitions("depth", "node", "range")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(done: list[tuple[int, bytes, str]]) -> pa.RecordBatch:
            depths, nodes, sums = zip(*done) if done else ((), (), ())
            arrays = [pa.array(depths, pa.int64()), pa.array(nodes, pa.binary()), pa.array(sums, pa.string())]
            return pa.RecordBatch.from_arrays(arrays, names=["depth", "node", "ends_sha256"])

        now, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for depth, node, ids in zip(*(batch[x].to_pylist() for x in ("depth", "node", "ids"))):
                if (depth, node) == now:
                    digest.update(b",")
                else:
                    if now:
                        done.append((*now, digest.hexdigest()))
                    now, digest = (depth, node), hashlib.sha256()
                digest.update(ids.encode())
            yield result(done)
        if now:
            yield result([(*now, digest.hexdigest())])

    return ranges.mapInArrow(run, "depth long, node binary, ends_sha256 string")


def conversation_trie(
    conversations: DataFrame,
    source: Callable[[Column], Column],
    head: Callable[[Column], Column],
    longest_head: int,
) -> DataFrame:
    """The trie of rebuilt conversations, one row per node.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Conversation
    ``c`` is rebuilt from the first ``head(c)`` turns (at most ``longest_head``) of
    conversation ``source(c)``, or what there is of them, and its own turns after its
    first ``head(c)``.

    Returns ``conv_id`` (the node's smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (words that members
    share, over the whole subtree) and ``ends_sha256``.

    Turns are ordered by ``turn``, null first, then role and text; repeated rows are
    turns of their own. A null role or text counts as empty, rows without ``conv_id``
    are ignored, and other columns are left behind. An empty table has no nodes.

    Within a node the smallest member speaks for all. A conversation speaks for a run
    of nodes down to its end, so subtree sums are sums over members: each adds the
    words, children and leaves of its own path, and no level waits for the one below.
    """
    space = Workspace(conversations.sparkSession, "conversation-trie")
    c = F.col("conv_id")
    for seed in count():
        base = random.Random(seed).randrange(1 << 120, _PRIME)
        turns = space.save(_sorted_turns(conversations, seed, base), f"turns-{seed}")
        places = space.save(_carried_on(turns, base), f"places-{seed}")
        convs = space.save(_rebuilt(places, source(c), head(c), longest_head), f"rebuilt-{seed}")
        members = space.save(_members(places, convs, base), f"members-{seed}")
        if _proven(members, turns):
            break

    speakers = (
        members.groupBy("depth", "node")
        .agg(F.min(F.struct("conv_id", "words_before")).alias("first"), F.max("length").alias("longest"))
        .groupBy(F.col("first.conv_id").alias("conv_id"))
        .agg(
            F.min(F.struct("depth", "first.words_before")).alias("own"),
            F.max(F.col("longest") == F.col("depth")).cast("long").alias("leaf"),
        )
    )
    shared_words = F.coalesce("own.words_before", "all_words") - F.col("words_before")
    opens_child = (F.col("own.depth") <= F.col("depth") + 1) & (F.col("depth") < F.col("length"))
    nodes = space.save(
        members.join(speakers, "conv_id", "left")
        .groupBy("depth", "node")
        .agg(
            F.min(F.struct("conv_id", "parent")).alias("first"),
            F.count(F.lit(1)).alias("n_convs"),
            F.count(F.when(opens_child, 1)).alias("n_children"),
            F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
            F.sum(F.greatest(shared_words, F.lit(0))).alias("saved_tokens"),
        )
        .select("*", "first.conv_id", "first.parent")
        .drop("first"),
        "nodes",
    )
    above = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return (
        nodes.join(above, ["depth", "parent"], "left")
        .join(_ends(members), ["depth", "node"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
        )
    )


def branched_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of the ``conversations`` table, where every twentieth is the source of those up to the next."""
    return conversation_trie(
        spark.read.parquet(f"{folder}/conversations.parquet"),
        source=lambda c: c - c % 20,
        head=lambda c: F.crc32(c.cast("string")) % 4,
        longest_head=3,
    )

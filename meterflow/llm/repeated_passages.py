"""Passages that occur more than once, removed byte for byte.

A byte goes if it lies in a string of 200 bytes that starts anywhere else too.
Finding those strings is a question of suffix order: sort all suffixes, and a
string that repeats stands beside its copy. Only the first 200 bytes of the
order matter, which the difference-cover algorithm reaches in one level:

1. Positions are sampled by a difference cover: 12 of 133 residues, such that
   any two positions have a distance below 133 at which both are sampled. Every
   sampled position is named after the 68 bytes from it, and names are sorted.
   Two equal strings of 200 bytes share such a name at the same distance.
2. Of the remaining positions, only those within that distance before a name
   that repeats can start a repeated string. They are named after their full 200
   bytes and sorted in turn; equal neighbours are the repeated strings.

Names are 64-bit hashes. Packs of documents send each range of names one sorted
list and get back one bit for each name, so a string that occurs a million times
is sent once by each pack, and no task sees more than its range.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.hashing import LONGEST, string_hashes
from meterflow.llm.tables import Workspace, documents, texts_of

PERIOD = 133
#: A perfect difference set: every residue but 0 is the difference of exactly one pair.
COVER = (1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121)
PACK_BYTES = 4 << 20
_SAMPLED = np.isin(np.arange(PERIOD), COVER)


class Pack:
    """Documents one after another, and the positions in them that a question is about."""

    def __init__(self, text: bytes, lengths: list[int], shortest: int):
        self.letters = np.frombuffer(text, dtype=np.uint8)
        self.ends = np.cumsum(lengths, dtype=np.int64)
        self.starts = self.ends - lengths
        self.shortest = shortest
        self.block = shortest - PERIOD + 1

    def _inside(self, length: int) -> np.ndarray:
        """Positions from which ``length`` bytes lie in one document."""
        room = np.zeros(len(self.letters) + 1, dtype=np.int8)
        fits = self.ends - self.starts >= length
        np.add.at(room, self.starts[fits], 1)
        np.add.at(room, self.ends[fits] - length + 1, -1)
        return np.cumsum(room[:-1], dtype=np.int8) > 0

    def names(self, positions: np.ndarray, length: int) -> np.ndarray:
        found, step = np.empty(len(positions), dtype=np.uint64), LONGEST - length
        for at in range(0, len(self.letters), step):
            a, b = np.searchsorted(positions, [at, at + step])
            own = positions[a:b] - at
            found[a:b] = string_hashes(self.letters[at : at + LONGEST], own, own + length)
        return found

    def sampled(self) -> tuple[np.ndarray, np.ndarray]:
        """Sampled positions, counted from their document's start, and their names."""
        within = np.arange(len(self.letters)) - np.repeat(self.starts, self.ends - self.starts)
        positions = np.flatnonzero(_SAMPLED[within % PERIOD] & self._inside(self.block))
        return positions, self.names(positions, self.block)

    def remaining(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions less than a period before one of ``repeated``, and the names of their strings."""
        near = np.zeros(len(self.letters) + 1, dtype=np.int32)
        np.add.at(near, np.maximum(repeated - PERIOD + 1, 0), 1)
        np.add.at(near, repeated + 1, -1)
        positions = np.flatnonzero((np.cumsum(near[:-1]) > 0) & self._inside(self.shortest))
        return positions, self.names(positions, self.shortest)

    def covered(self, repeated: np.ndarray) -> np.ndarray:
        """Which bytes lie in a string that starts at one of ``repeated``."""
        edges = np.zeros(len(self.letters) + 1, dtype=np.int32)
        np.add.at(edges, repeated, 1)
        np.add.at(edges, repeated + self.shortest, -1)
        return np.cumsum(edges[:-1]) > 0


def _ranges(names: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct names, how often each occurs, its place for every input, and the first one of each range."""
    distinct, place, counts = np.unique(names, return_inverse=True, return_counts=True)
    bounds = np.array([(i << 64) // ranges for i in range(ranges)], dtype=np.uint64)
    return distinct, counts, place, np.append(np.searchsorted(distinct, bounds), len(distinct))


def _bytes_of(names: np.ndarray, width: int) -> bytes:
    return names.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _names_of(raw: bytes, width: int) -> np.ndarray:
    full = np.zeros((len(raw) // width, 8), dtype=np.uint8)
    full[:, :width] = np.frombuffer(raw, np.uint8).reshape(-1, width)
    return full.view("<u8").ravel()


def _questions(pack: int, names: np.ndarray, ranges: int, width: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    distinct, counts, _, edges = _ranges(names, ranges)
    for i in np.flatnonzero(np.diff(edges)).tolist():
        own = slice(edges[i], edges[i + 1])
        yield i, pack, _bytes_of(distinct[own], width), np.packbits(counts[own] > 1).tobytes()


def _repeated(names: np.ndarray, ranges: int, answers: list[dict] | None) -> np.ndarray:
    """Which of a pack's ``names`` repeat, by the bits that came back for each range."""
    distinct, _, place, edges = _ranges(names, ranges)
    known = np.zeros(len(distinct), dtype=bool)
    for answer in answers or []:
        a, b = edges[answer["range"]], edges[answer["range"] + 1]
        known[a:b] = np.unpackbits(np.frombuffer(answer["bits"], np.uint8), count=b - a)
    return known[place]


def _answers(questions: DataFrame, width: int) -> DataFrame:
    """For each pack, one bit for each name it asked about: whether it occurs more than once."""

    def sort(rows: pa.Table) -> pa.Table:
        lists = [_names_of(x, width) for x in rows["names"].to_pylist()]
        _, place, packs = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        repeated, at, bits = packs > 1, 0, []
        twice = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(n)) for x, n in zip(rows["twice"].to_pylist(), lists)]
        repeated[place[np.concatenate(twice).astype(bool)]] = True
        for own in lists:
            bits.append(np.packbits(repeated[place[at : at + len(own)]]).tobytes())
            at += len(own)
        return pa.table([rows["range"], rows["pack"], pa.array(bits, pa.binary())], names=["range", "pack", "bits"])

    found = questions.groupBy("range").applyInArrow(sort, "range int, pack long, bits binary")
    return found.groupBy("pack").agg(F.collect_list(F.struct("range", "bits")).alias("answers"))


def _packs(docs: DataFrame) -> DataFrame:
    """Rows of about ``PACK_BYTES``: ``pack``, ``doc_ids``, ``lengths`` and the texts as one ``text``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids: list[int | None] = []
        texts: list[bytes] = []
        size = 0

        def row() -> pa.RecordBatch:
            columns = [[number], [ids], [list(map(len, texts))], [b"".join(texts)]]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), names=["pack", "doc_ids", "lengths", "text"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids.append(doc_id)
                texts.append(text.encode())
                size += len(texts[-1])
                if size >= PACK_BYTES:
                    yield row()
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield row()

    return texts_of(docs).mapInArrow(pack, "pack long, doc_ids array<long>, lengths array<long>, text binary")


def without_repeats(docs: DataFrame, shortest: int = 200) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the bytes of any repeated string of ``shortest`` bytes.

    One row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept``, the bytes that remain. Strings never
    cross documents and are judged on the input. All copies of a passage go; of
    two equal documents long enough nothing remains. A null text is empty;
    repeated rows are documents of their own; other columns are ignored.
    """
    if shortest < PERIOD + 16:
        raise ValueError(f"strings shorter than {PERIOD + 16} bytes need a smaller difference cover")
    spark = docs.sparkSession
    space = Workspace(spark, "repeated-passages")
    packs = _packs(docs)
    # Bucketed by pack, the texts stay where they are when answers are joined to them.
    buckets = max(8, spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    table = f"packs_{uuid.uuid4().hex}"
    packs.write.bucketBy(buckets, "pack").option("path", f"{space.root}/packs").option("compression", "zstd").saveAsTable(table)
    packs = spark.table(table)
    ranges = max(1, (packs.agg(F.sum(F.length("text"))).first()[0] or 0) // PACK_BYTES)

    def ask(rows: DataFrame, about: Callable[[Pack, dict], np.ndarray], width: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in _rows(batch):
                    asked = list(_questions(row["pack"], about(Pack(row["text"], row["lengths"], shortest), row), ranges, width))
                    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
                    if asked:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*asked), kinds)), names=["range", "pack", "names", "twice"])

        return rows.mapInArrow(run, "range int, pack long, names binary, twice binary")

    def live(pack: Pack, row: dict) -> tuple[np.ndarray, np.ndarray]:
        positions, names = pack.sampled()
        return pack.remaining(positions[_repeated(names, ranges, row["answers"])])

    # Half a name will do for the samples: a false match only adds positions to the second step.
    sampled = space.save(_answers(ask(packs, lambda pack, _: pack.sampled()[1], 4), 4), "sampled")
    first = packs.join(sampled, "pack", "left")
    strings = space.save(_answers(ask(first, lambda pack, row: live(pack, row)[1], 7), 7), "strings")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                pack = Pack(row["text"], row["lengths"], shortest)
                positions, names = live(pack, row)
                gone = pack.covered(positions[_repeated(names, ranges, row["strings"])])
                own = [gone[a:b] for a, b in zip(pack.starts, pack.ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["lengths"], pa.int64()),
                        pa.array([int(x.sum()) for x in own], pa.int64()),
                        pa.array([int((np.diff(x.astype(np.int8), prepend=0) == 1).sum()) for x in own], pa.int64()),
                        pa.array([pack.letters[a:b][~x].tobytes() for x, a, b in zip(own, pack.starts, pack.ends)], pa.binary()),
                    ],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    answered = first.join(strings.withColumnRenamed("answers", "strings"), "pack", "left")
    return answered.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for at in range(batch.num_rows):
        yield {name: batch[name][at].as_py() for name in batch.schema.names}


def cut_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the repeated strings of 200 bytes, as counts and a SHA-256."""
    cut = without_repeats(documents(spark, folder))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def without_repeated_passages(docs: DataFrame, shortest: int = 200) -> DataFrame:
    """``docs`` with all their columns, their texts without any repeated string of ``shortest`` bytes.

    A character that is cut in two goes as a whole.
    """

    @F.pandas_udf("string")
    def readable(kept: pd.Series) -> pd.Series:
        return kept.map(lambda raw: bytes(raw).decode("utf-8", "ignore"))

    # Rows with the same id and text lose the same bytes, so one result serves them all.
    key = F.xxhash64(docs["doc_id"], docs["text"])
    cut = without_repeats(docs.select(key.alias("doc_id"), docs["text"].alias("text")), shortest).where("n_removed > 0")
    cut = cut.select(F.col("doc_id").alias("of"), readable("kept").alias("rest")).dropDuplicates(["of"])
    joined = docs.join(cut, key == cut["of"], "left")
    return joined.select(*(F.coalesce(cut["rest"], docs[c]).alias(c) if c == "text" else docs[c] for c in docs.columns))

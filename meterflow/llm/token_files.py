"""Token-id files that give any token by its position, without decoding a block.

Directly addressable codes split every id into chunks of bits. Level 0 holds
the lowest chunk of each id, level 1 the next chunk of those ids that need one,
and so on. A bitmap beside each level marks the ids that go on, and a directory
of the marks before each 64-byte stretch of the bitmap turns the position on
one level into that on the next with one count over at most 64 bytes.

The files are Parquet, one row per document in ascending ``doc_id`` order, so
any store Spark writes to will do and a column that is not asked for is not
read. ``tokens`` holds the documents, ``parts`` the tokens before each part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.tables import Workspace, documents, texts_of
from meterflow.llm.word_cache import ID_TYPE, tokenizer_cache, tokenizer_file
from meterflow.llm.workers import kept

#: Bytes of the chunk on each level: ids below 256, below 65,536, and all others.
LEVEL_BYTES = (1, 1, 2)
#: Bytes of bitmap that one entry of the rank directory covers.
STRETCH = 64
_POPCOUNT = np.array([bin(x).count("1") for x in range(256)], dtype=np.uint32)

TOKENS_SCHEMA = (
    "doc_id long, part int, part_start long, n_tokens long, "
    "chunks array<binary>, continued array<binary>, ranks array<binary>"
)


def encode_levels(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunks, continuation bitmap and rank directory of each level that ``ids`` need."""
    chunks, continued, ranks = [], [], []
    rest = ids.astype(np.uint32)
    for level, width in enumerate(LEVEL_BYTES):
        chunks.append((rest & ((1 << 8 * width) - 1)).astype(f"<u{width}").tobytes())
        if level == len(LEVEL_BYTES) - 1:
            break
        rest = rest >> (8 * width)
        goes_on = rest > 0
        bits = np.packbits(goes_on, bitorder="little")
        before = np.cumsum(np.add.reduceat(_POPCOUNT[bits], np.arange(0, len(bits), STRETCH))) if len(bits) else bits
        continued.append(bits.tobytes())
        ranks.append(np.concatenate([[0], before[:-1]]).astype("<u4").tobytes())
        rest = rest[goes_on]
        if not len(rest):
            break
    return chunks, continued, ranks


def decode_levels(chunks: list[bytes], continued: list[bytes], n_tokens: int) -> np.ndarray:
    """All ids of a document."""
    ids = np.zeros(n_tokens, dtype=np.uint32)
    at, shift = np.arange(n_tokens), 0
    for level, chunk in enumerate(chunks):
        width = LEVEL_BYTES[level]
        ids[at] |= np.frombuffer(chunk, dtype=f"<u{width}").astype(np.uint32) << np.uint32(shift)
        shift += 8 * width
        if level + 1 < len(chunks):
            goes_on = np.unpackbits(np.frombuffer(continued[level], np.uint8), count=len(at), bitorder="little")
            at = at[goes_on.astype(bool)]
    return ids


def token_at(chunks: list[bytes], continued: list[bytes], ranks: list[bytes], position: int) -> int:
    """The id at ``position``, from one chunk of each level it reaches."""
    value, shift = 0, 0
    for level, width in enumerate(LEVEL_BYTES):
        value |= int.from_bytes(chunks[level][position * width : (position + 1) * width], "little") << shift
        shift += 8 * width
        if level >= len(continued) or not continued[level][position // 8] >> position % 8 & 1:
            return value
        stretch = position // (8 * STRETCH)
        before = int.from_bytes(ranks[level][stretch * 4 : stretch * 4 + 4], "little")
        bits = int.from_bytes(continued[level][stretch * STRETCH : position // 8 + 1], "little")
        position = before + (bits & ((1 << position - stretch * STRETCH * 8) - 1)).bit_count()
    return value


class TokenFiles:
    """Reads token-id files; see the module's description for the format."""

    def __init__(self, spark: SparkSession, path: str):
        self._rows = spark.read.schema(TOKENS_SCHEMA).parquet(f"{path}/tokens")
        self._parts = spark.read.parquet(f"{path}/parts")

    def documents(self) -> DataFrame:
        """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids`` as bytes."""

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
                lengths = batch["n_tokens"].to_pylist()
                levels = zip(batch["chunks"].to_pylist(), batch["continued"].to_pylist(), lengths)
                ids = [decode_levels(*x).astype(ID_TYPE).tobytes() for x in levels]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

        placed = self._rows.join(F.broadcast(self._parts), "part").select(
            "doc_id", (F.col("first") + F.col("part_start")).alias("start"), "n_tokens", "chunks", "continued"
        )
        return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")

    def tokens_at(self, wanted: DataFrame) -> DataFrame:
        """The id at each (``doc_id``, ``position``) of ``wanted``; null beyond a document's end."""

        @F.pandas_udf("long")
        def one(chunks: pd.Series, continued: pd.Series, ranks: pd.Series, position: pd.Series) -> pd.Series:
            return pd.Series([token_at(*x) for x in zip(chunks, continued, ranks, position)], dtype="int64")

        inside = (F.col("position") >= 0) & (F.col("position") < F.col("n_tokens"))
        found = wanted.select("doc_id", "position").distinct().join(self._rows, "doc_id").where(inside)
        token = found.select("doc_id", "position", one("chunks", "continued", "ranks", "position").alias("token_id"))
        return wanted.select("doc_id", "position").join(token, ["doc_id", "position"], "left")


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encodes ``docs`` (``doc_id``, ``text``) and writes their ids, each document followed by ``end_id``.

    A null or empty text gives the end id alone; rows without a ``doc_id`` come
    first; rows with the same id follow each other in an order set by their
    text; an empty table gives empty files; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    end = np.array([end_id], dtype=ID_TYPE)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = kept(("token files", definition), lambda: tokenizer_cache(definition))
        part, held = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                ids = [np.append(np.frombuffer(x, ID_TYPE), end) for x in cache.encode(some["text"].to_pylist())]
                lengths = np.array([len(x) for x in ids], dtype=np.int64)
                levels = list(zip(*map(encode_levels, ids)))
                yield pa.RecordBatch.from_arrays(
                    [
                        some["doc_id"],
                        pa.array(np.full(len(ids), part), pa.int32()),
                        pa.array(held + np.cumsum(lengths) - lengths),
                        pa.array(lengths),
                        *(pa.array(x, pa.list_(pa.binary())) for x in levels),
                    ],
                    names=[x.split()[0] for x in TOKENS_SCHEMA.split(", ")],
                )
                held += int(lengths.sum())
        cache.forget()

    order = ["doc_id", F.xxhash64("text")]
    ordered = texts_of(docs).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, TOKENS_SCHEMA).write.option("compression", "zstd").parquet(f"{path}/tokens")
    spark = docs.sparkSession
    totals = spark.read.schema(TOKENS_SCHEMA).parquet(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row per part, so the running sum is over as many rows as there were tasks.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    totals.select("part", first).coalesce(1).write.parquet(f"{path}/parts")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's byte-level ids and reads them back: start, length and crc32 of each."""
    path = f"{Workspace(spark, 'token-files').root}"
    write_token_files(documents(spark, folder), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return TokenFiles(spark, path).documents().select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence give whole sequences and a remainder. The
remainders' lengths form a histogram. Combinations of two or three lengths
that fill a sequence exactly are enumerated; non-negative least squares finds
how often to repeat each so that together they use up the histogram. Rounded
down, these repeats place most remainders without a further cut. What rounding
leaves is packed greedily: the longest piece first, then the longest that still
fits, and the last gap filled by cutting one piece. The final pieces, less than
a sequence together, are laid out in power-of-two lengths, which batches of
their own length take without padding.

Each block of consecutive documents is packed by itself, in the task that
tokenized it: nothing is shuffled, and memory depends on the block, not on the
table. A block holds thousands of remainders, enough for exact combinations.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from meterflow.llm.tables import documents, texts_of
from meterflow.llm.word_cache import ID_TYPE, tokenizer_cache, tokenizer_file
from meterflow.llm.workers import kept

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
#: What a task's word cache holds at most. Rare words make up most of the work, and more room finds more of them again.
CACHE_BYTES = 96 << 20
#: Sequence ids count from the task's number times this.
SEQUENCES_PER_TASK = 1 << 33


def fitting_combinations(counts: np.ndarray, window: int, partners: int = 24) -> np.ndarray:
    """Rows of three lengths, 0 for none, that occur in ``counts`` and add up to ``window``.

    All pairs are listed, and for each length the triples with one of the
    ``partners`` most frequent lengths.
    """
    present = np.flatnonzero(counts[: window + 1])
    present = present[present > 0]
    frequent = present[np.argsort(-counts[present], kind="stable")[:partners]]
    first, second = (x.ravel() for x in np.meshgrid(present, np.append(frequent, 0)))
    third = window - first - second
    fits = (third >= 0) & ((third == 0) | (counts[np.maximum(third, 0)] > 0))
    found = np.sort(np.stack([first, second, third], axis=1)[fits], axis=1)
    return np.unique(found, axis=0)


def repeat_counts(combinations: np.ndarray, counts: np.ndarray, rounds: int = 60) -> np.ndarray:
    """How often to repeat each combination: least squares against the histogram, none below zero.

    Multiplicative updates keep every count non-negative and never raise the
    squared error.
    """
    wanted = counts.astype(float)
    wanted[0] = 0
    used = (combinations > 0).astype(float)
    toward = (wanted[combinations] * used).sum(axis=1)
    repeats = np.full(len(combinations), wanted.sum() / max(1, 3 * len(combinations)))
    for _ in range(rounds):
        made = np.bincount(combinations.ravel(), np.repeat(repeats, 3) * used.ravel(), len(counts))
        repeats *= toward / np.maximum((made[combinations] * used).sum(axis=1), 1e-12)
    return repeats


def pack_lengths(lengths: np.ndarray, window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that cover every document once.

    ``lengths`` are positive. Every sequence is full, but for at most one of
    each smaller power of two.
    """
    if window & (window - 1):
        raise ValueError("the sequence length must be a power of two")
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence = 0
    for document in np.flatnonzero(lengths >= window).tolist():
        for start in range(0, int(lengths[document]) - window + 1, window):
            pieces.append((document, start, window, sequence, 0))
            sequence += 1
    rest = lengths % window
    order = np.argsort(rest, kind="stable")
    order = order[np.searchsorted(rest[order], 1) :]
    counts = np.bincount(rest[order], minlength=window + 1)
    # shelves[n]: remainders of n tokens not placed yet, as (document, start)
    shelves: dict[int, list[tuple[int, int]]] = {}
    for document in order.tolist():
        size = int(rest[document])
        shelves.setdefault(size, []).append((document, int(lengths[document]) - size))

    def place(parts: list[tuple[int, int, int]]) -> None:
        nonlocal sequence
        offset = 0
        for document, start, size in parts:
            pieces.append((document, start, size, sequence, offset))
            offset += size
        sequence += 1

    combinations = fitting_combinations(counts, window)
    repeats = np.floor(repeat_counts(combinations, counts) + 1e-6).astype(int)
    for chosen in np.flatnonzero(repeats)[np.argsort(-repeats[repeats > 0], kind="stable")].tolist():
        sizes = [int(x) for x in combinations[chosen] if x]
        for _ in range(int(repeats[chosen])):
            if any(len(shelves.get(size, ())) < sizes.count(size) for size in sizes):
                break
            place([(*shelves[size].pop(), size) for size in sizes])
    _pack_greedily(shelves, window, place)
    return pieces


def _pack_greedily(shelves: dict[int, list[tuple[int, int]]], window: int, place) -> None:
    """Fills sequences longest piece first, cutting one piece where no other fits the gap."""
    sizes = np.zeros(window + 1, dtype=np.int64)
    for size, shelf in shelves.items():
        sizes[size] = len(shelf)
    left = int((sizes * np.arange(window + 1)).sum())

    def take(size: int) -> tuple[int, int]:
        sizes[size] -= 1
        return shelves[size].pop()

    def longest(limit: int) -> int:
        found = np.flatnonzero(sizes[: limit + 1])
        return int(found[-1]) if len(found) else 0

    while left:
        target = window if left >= window else 1 << (left.bit_length() - 1)
        gap, parts = target, []
        while gap:
            if size := longest(gap):
                parts.append((*take(size), size))
            else:
                size = gap + 1 + int(np.flatnonzero(sizes[gap + 1 :])[0])
                document, start = take(size)
                parts.append((document, start, gap))
                shelves.setdefault(size - gap, []).append((document, start + gap))
                sizes[size - gap] += 1
                size = gap
            gap -= size
        place(parts)
        left -= target


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096, block_tokens: int = 12_000_000, with_ids: bool = True
) -> DataFrame:
    """Tokenizes ``docs`` (``doc_id``, ``text``) and packs them into sequences of ``window`` tokens.

    One row per piece: the document, where the piece starts in it, its length,
    the crc32 of its ids, the document's token count with ``end_id``, the
    piece's place in its sequence and, unless ``with_ids`` is false, the ids
    themselves (little-endian unsigned 32-bit). A null
    or empty text is its end id alone; equal rows are packed each for itself;
    an empty table gives no piece; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    end = np.array([end_id], dtype=ID_TYPE).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = kept(("packing", definition), lambda: tokenizer_cache(definition, CACHE_BYTES))
        first = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        names: list[int | None] = []
        ids: list[bytes] = []
        held = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                names += part["doc_id"].to_pylist()
                new = [x + end for x in cache.encode(part["text"].to_pylist())]
                ids += new
                held += sum(map(len, new)) // ID_TYPE.itemsize
                if held >= block_tokens:
                    first = yield from _packed(names, ids, window, first, with_ids)
                    names, ids, held = [], [], 0
        if ids:
            yield from _packed(names, ids, window, first, with_ids)
        cache.forget()

    return texts_of(docs).mapInArrow(pack, PIECES_SCHEMA if with_ids else PIECES_SCHEMA.removesuffix(", ids binary"))


def _packed(names: list, ids: list[bytes], window: int, first: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """Batches of pieces; returns the next free sequence id."""
    size = ID_TYPE.itemsize
    lengths = np.array([len(x) // size for x in ids], dtype=np.int64)
    pieces = pack_lengths(lengths, window)
    for at in range(0, len(pieces), 2000):
        some = pieces[at : at + 2000]
        document, start, length, sequence, offset = (np.array(x, dtype=np.int64) for x in zip(*some))
        cut = [ids[d][s * size : (s + n) * size] for d, s, n, _, _ in some]
        columns = [
            pa.array([names[d] for d in document.tolist()], pa.int64()),
            pa.array(start),
            pa.array(length),
            pa.array([zlib.crc32(x) for x in cut], pa.int64()),
            pa.array(lengths[document]),
            pa.array(sequence + first),
            pa.array(offset),
        ]
        if with_ids:
            columns.append(pa.array(cut, pa.binary()))
        names_of = [x.split()[0] for x in PIECES_SCHEMA.split(", ")]
        yield pa.RecordBatch.from_arrays(columns, names=names_of[: len(columns)])
    return first + 1 + max(p[3] for p in pieces)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the table packed into sequences of 4096 word tokens: one row per piece."""
    return pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), end_id=2, with_ids=False)


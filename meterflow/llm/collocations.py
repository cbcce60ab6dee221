"""Phrases whose words occur together far more often than apart, counted with suffix subtrees.

Every word starts a suffix of the text. Suffixes are cut to the longest phrase of
interest and dealt out by their first words, so that each group holds about as many
as fit in memory: first words that too many suffixes share are extended by one more
word until they don't. Each group sorts its suffixes on its own, which is its part of
the suffix tree, and a phrase's count is the sum over the leaves below it. A phrase
shorter than the prefix that its suffixes were dealt by gets its count from several
groups.

Words are 64-bit hashes until the end; a table of all words tells whether two share
one, in which case everything is counted anew with other hashes. Suffixes stop where
a pair of words is too rare to be part of a phrase. That is looked up in a bit map of
fixed size, whose false hits only cost work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterflow.llm.hashing import mix
from meterflow.llm.tables import Workspace

#: What a byte does: 0 is part of a word, 1 parts words, 2 parts pieces that no phrase crosses.
_ROLE = np.zeros(256, dtype=np.uint8)
_ROLE[[0x20, 0x09]] = 1
_ROLE[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Texts are read in blocks of about this many bytes, cut between pieces.
BLOCK = 1 << 20
#: Size of the bit maps that tell rare words and pairs.
_BITS = 1 << 26
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Words:
    """Finds the words in a run of bytes and hashes them."""

    def __init__(self, seed: int):
        source = np.random.default_rng(seed)
        self._byte = source.integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
        self._base = int(source.integers(1, 1 << 60)) * 8 + 5
        self._powers = np.ones(1, dtype=np.uint64)
        self._seed = seed

    def __call__(self, raw: np.ndarray, lang: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end, hash and piece of each word. Equal words of two languages have different hashes."""
        role = _ROLE[raw]
        inside = np.zeros(len(raw) + 2, dtype=np.int8)
        inside[1:-1] = role == 0
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return starts, ends, np.empty(0, np.uint64), starts
        lengths = ends - starts
        if lengths.max() > len(self._powers):
            factors = np.full(2 * lengths.max(), self._base, dtype=np.uint64)
            factors[0] = 1
            self._powers = np.cumprod(factors, dtype=np.uint64)
        first = np.cumsum(lengths) - lengths
        within = np.arange(lengths.sum()) - np.repeat(first, lengths)
        values = self._byte[raw[role == 0]] * self._powers[within]
        hashes = mix(np.add.reduceat(values, first) + np.uint64(xxhash.xxh64_intdigest(lang, self._seed)))
        return starts, ends, np.maximum(hashes, np.uint64(1)), np.cumsum(role == 2)[starts]


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    """The texts of each language in blocks of whole pieces; a line break ends every text."""
    texts: dict[str, list[bytes]] = {}
    for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
        texts.setdefault(lang, []).append(text)
    for lang, own in texts.items():
        raw = np.frombuffer(b"\n".join([*own, b""]), np.uint8)
        breaks = np.flatnonzero(_ROLE[raw] == 2)
        at = 0
        while at < len(raw):
            end = int(breaks[min(np.searchsorted(breaks, at + BLOCK), len(breaks) - 1)]) + 1
            yield lang, raw[at:end]
            at = end


def _word_counts(texts: DataFrame, seed: int) -> DataFrame:
    """Each word of each language with its hash and its count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(seed)
        for batch in batches:
            for lang, raw in _blocks(batch):
                starts, ends, hashes, _ = words(raw, lang)
                distinct, places, counts = np.unique(hashes, return_index=True, return_counts=True)
                lower = _LOWER[raw].tobytes()
                names = [lower[a:b] for a, b in zip(starts[places].tolist(), ends[places].tolist())]
                columns = [
                    pa.array([lang] * len(names), pa.string()),
                    pa.array(distinct.view(np.int64)),
                    pa.array(names, pa.binary()).cast(pa.string()),
                    pa.array(counts.astype(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "name", "n"])

    found = texts.mapInArrow(run, "lang string, word long, name string, n long")
    return found.groupBy("lang", "word", "name").agg(F.sum("n").alias("n"))


def _bit_map(keys: DataFrame) -> np.ndarray:
    """Bits of a fixed number, set at the places of the hashes in the column ``key``."""
    place = F.pmod("key", F.lit(_BITS)) + 1
    rows = (
        keys.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .collect()
    )
    found = np.zeros((_BITS >> 15, 4096), dtype=np.uint8)
    for row in rows:
        found[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return found.reshape(-1)


def _in(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(_BITS - 1)
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _extended(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a prefix with one more word."""
    return mix(prefix * _STEP + word)


def _pairs(words: _Words, raw: np.ndarray, lang: str, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of the pairs they start, and whether both words are common and in one piece."""
    _, _, hashes, pieces = words(raw, lang)
    usual = _in(common, hashes)
    return hashes, _extended(hashes[:-1], hashes[1:]), usual[:-1] & usual[1:] & (pieces[:-1] == pieces[1:])


def _pair_counts(texts: DataFrame, seed: int, common: np.ndarray) -> DataFrame:
    """How often each pair of common words occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(seed)
        for batch in batches:
            for lang, raw in _blocks(batch):
                _, pairs, joined = _pairs(words, raw, lang, common)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[joined].view(np.int64))], names=["key"])

    return texts.mapInArrow(run, "key long").groupBy("key").agg(F.count(F.lit(1)).alias("n"))


def _suffixes(
    texts: DataFrame, seed: int, common: np.ndarray, frequent: np.ndarray, crowded: np.ndarray, longest: int
) -> DataFrame:
    """Every suffix that starts with a frequent pair, cut to ``longest`` words or before the first rare pair.

    ``prefix`` is the hash of its first ``dealt`` words: two, or more while the shorter
    prefix is ``crowded``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(seed)
        for batch in batches:
            for lang, raw in _blocks(batch):
                hashes, pairs, joined = _pairs(words, raw, lang, common)
                goes_on = np.zeros(len(pairs) + longest, dtype=bool)
                goes_on[: len(pairs)] = joined & _in(frequent, pairs)
                at = np.flatnonzero(goes_on)
                padded = np.concatenate([hashes, np.zeros(longest, np.uint64)])
                table = np.zeros((len(at), longest), dtype=np.uint64)
                table[:, 0] = padded[at]
                alive = np.ones(len(at), dtype=bool)
                for k in range(1, longest):
                    alive &= goes_on[at + k - 1]
                    table[alive, k] = padded[at[alive] + k]
                prefix, dealt = pairs[at], np.full(len(at), 2, dtype=np.int32)
                for k in range(2, longest):
                    longer = (dealt == k) & np.isin(prefix, crowded)
                    prefix[longer] = _extended(prefix[longer], table[longer, k])
                    dealt[longer] += 1
                columns = [pa.array(prefix.view(np.int64)), pa.array(dealt), _lists(table)]
                yield pa.RecordBatch.from_arrays(columns, names=["prefix", "dealt", "words"])

    return texts.mapInArrow(run, "prefix long, dealt int, words array<long>")


def _lists(table: np.ndarray) -> pa.Array:
    """Rows without the zeros at their end."""
    filled = table != 0
    ends = np.concatenate([[0], np.cumsum(filled.sum(axis=1))])
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(table[filled].view(np.int64)))


def _crowded(suffixes, longest: int, budget: int) -> np.ndarray:
    """Prefixes that start more than ``budget`` suffixes, each level below the crowded ones of the last."""
    found = np.empty(0, dtype=np.uint64)
    for _ in range(2, longest):
        counts = suffixes(found).groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > budget)
        new = np.array([row["prefix"] for row in counts.collect()], dtype=np.int64).view(np.uint64)
        if not len(np.setdiff1d(new, found)):
            break
        found = np.union1d(found, new)
    return found


def _subtree(leaves: pa.Table, longest: int, min_count: int) -> pa.Table:
    """Counts of the phrases at the nodes of one group's subtree.

    Rare phrases are left out, unless their other suffixes may lie in other groups.
    """
    lists = leaves["words"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    table = np.zeros((len(sizes), longest), dtype=np.int64)
    table[np.arange(longest) < sizes[:, None]] = lists.flatten().to_numpy()
    order = np.lexsort(table.T[::-1])
    table, n, dealt = table[order], leaves["n"].to_numpy()[order], leaves["dealt"].to_numpy()[order]
    new = np.ones(len(table), dtype=bool)
    new[1:] = table[1:, 0] != table[:-1, 0]
    phrases, counts = [], []
    for size in range(2, longest + 1):
        new[1:] |= table[1:, size - 1] != table[:-1, size - 1]
        starts = np.flatnonzero(new)
        total = np.add.reduceat(n, starts)
        told = (total >= min_count) | (np.maximum.reduceat(dealt, starts) > size)
        told &= table[starts, size - 1] != 0
        node = np.zeros((told.sum(), longest), dtype=np.uint64)
        node[:, :size] = table[starts[told], :size].view(np.uint64)
        phrases.append(_lists(node))
        counts.append(total[told])
    return pa.table({"words": pa.concat_arrays(phrases), "n": pa.array(np.concatenate(counts))})


def phrase_counts(
    docs: DataFrame, space: Workspace, min_count: int, longest: int, budget: int
) -> tuple[DataFrame, DataFrame]:
    """All words, and all phrases of up to ``longest`` words that occur ``min_count`` times.

    The first table has ``lang``, ``word`` (its hash), ``name`` and ``n``; the second
    ``words`` (hashes) and ``n``. ``docs`` has ``lang`` and ``text`` without nulls.
    """
    for seed in count():
        words = space.save(_word_counts(docs, seed), f"words-{seed}")
        if words.groupBy("word").count().where("count > 1").isEmpty():
            break
    usual = words.where(F.col("n") >= min_count)
    common = _bit_map(usual.select(F.col("word").alias("key")))
    pairs = space.save(_pair_counts(docs, seed, common).where(F.col("n") >= min_count), "pairs")
    frequent = _bit_map(pairs)
    total, most = pairs.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()
    # At most 4 million prefixes of each length can be crowded, whatever the corpus.
    budget = max(budget, total >> 22)

    def suffixes(crowded: np.ndarray) -> DataFrame:
        return _suffixes(docs, seed, common, frequent, crowded, longest)

    crowded = _crowded(suffixes, longest, budget) if most > budget else np.empty(0, dtype=np.uint64)
    leaves = (
        suffixes(crowded)
        .groupBy(F.pmod("prefix", F.lit(total // budget + 1)).alias("group"), "dealt", "words")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    nodes = leaves.groupBy("group").applyInArrow(
        lambda group: _subtree(group, longest, min_count), "words array<long>, n long"
    )
    phrases = nodes.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    singles = usual.select(F.array("word").alias("words"), "n")
    return words, space.save(phrases.unionByName(singles), "phrases")


def _scored(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Each candidate (``words``, ``a``, ``n``) with its lowest-scoring cut: ``score``, ``k``, ``l`` and ``r``."""
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "*",
        F.slice("words", F.lit(1), F.col("k")).alias("left"),
        F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("right"),
    )
    return (
        cuts.join(phrases.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
        .join(phrases.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")
        .withColumn("score", exact_score("a", "n", "l", "r"))
        .groupBy("words", "lang", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("words", "lang", "a", "n", "cut.*")
    )


def exact_score(a: str, n: str, left: str, right: str):
    """1000 * a * n / (left * right) of long columns, rounded down without any loss before."""
    wide = "CAST({} AS DECIMAL(17, 0))".format
    return F.expr(f"CAST(1000 * {wide(a)} * {wide(n)} AS DECIMAL(38, 0)) DIV ({wide(left)} * {wide(right)})")


def collocations(
    docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000, budget: int = 1 << 20
) -> DataFrame:
    """The phrases of each language whose words attract each other most.

    ``docs`` has ``text`` and ``lang``; a null text counts as empty, a null language as
    ``und``; other columns are ignored, and repeated rows count each time. Texts are
    lower-cased (A to Z), cut into pieces at punctuation and line breaks, and into words
    at blanks. Texts of any length are read whole. An empty table has no phrases.

    A phrase of 2 to ``longest`` words is a candidate if it occurs ``min_count`` times
    within pieces. Its score compares its count ``a`` with those of its two parts, ``l``
    and ``r``, at the cut that scores lowest, given ``n`` words of the language. Candidates
    that only occur inside one longer candidate are dropped. Returns the ``top`` of each
    language as ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``budget`` is the number of suffixes one group should hold at most.
    """
    space = Workspace(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words, phrases = phrase_counts(texts, space, min_count, longest, budget)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    usual = words.where(F.col("n") >= min_count)
    found = phrases.where(F.size("words") > 1).select("words", F.col("n").alias("a"))
    # A longer phrase around this one that occurs as often has a part with just one more word that does, too.
    without_ends = F.array(
        F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1)
    )
    around = found.select(F.explode(without_ends).alias("words"), "a").groupBy("words").agg(F.max("a").alias("around"))
    candidates = (
        found.join(around, "words", "left")
        .where("around IS NULL OR around < a")
        .withColumn("word", F.col("words")[0])
        .join(usual.select("word", "lang"), "word")
        .join(sizes, "lang")
        .select("words", "lang", "a", "n")
    )
    scored = _scored(candidates, phrases)
    named = (
        scored.select("*", F.posexplode("words").alias("at", "word"))
        .join(usual.select("word", "name"), "word")
        .groupBy("words", "lang", "a", "l", "r", "n", "score")
        .agg(F.array_sort(F.collect_list(F.struct("at", "name"))).alias("names"))
        .withColumn("phrase", F.array_join("names.name", " "))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        named.withColumn("rank", F.row_number().over(best).cast("long"))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of the ``documents`` table by language."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))

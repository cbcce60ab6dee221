"""Byte-level BPE by merge ranks, in time linear in the text.

Byte strings are read as Latin-1, one character for each byte, so an
Aho-Corasick automaton over characters finds the longest token at a position.
Tokens are chosen from left to right, the longest first. Two
neighbours are compatible if merging their joined bytes by rank gives the same
two tokens again; a sequence of compatible neighbours is exactly what the merges
produce. Where no token at a position is compatible with the one before, that
one is taken back and shortened; positions known to lead nowhere are not tried
again, so the work stays linear. Compatibility is remembered for each pair.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from meterflow.llm.tables import documents, texts_of
from meterflow.llm.word_cache import ID_TYPE, tokenizer_file
from meterflow.llm.workers import kept

#: How texts are split into pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces up to this many characters are remembered.
LONGEST_KNOWN = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their rank, which is also their id, from a ``.tiktoken`` file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f.read().splitlines())}


def merge_by_rank(piece: bytes, ranks: dict[bytes, int], least: int = 1) -> list[bytes]:
    """The plain definition: join the neighbours of lowest rank, leftmost first, until none or ``least`` parts are left."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > least:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        best = min(joined)
        if best == len(ranks):
            break
        at = joined.index(best)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class Compatibility(dict):
    """Whether merging by rank leaves two neighbouring tokens as they are, worked out once for each pair.

    Merges are taken back from the border outwards, the latest first. The pair
    falls apart if the two tokens that meet at the border at some time would have been
    joined before the merge that was taken back last.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._ranks = ranks
        self._halves: dict[bytes, tuple[bytes, bytes]] = {}

    def __missing__(self, pair: tuple[bytes, bytes]) -> bool:
        self[pair] = fits = self._stay_apart(*pair)
        return fits

    def _halves_of(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens that the last merge of ``token`` joins."""
        halves = self._halves.get(token)
        if halves is None:
            halves = self._halves[token] = tuple(merge_by_rank(token, self._ranks, 2))
        return halves

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        ranks, none = self._ranks, len(self._ranks)
        limit = none
        while True:
            if ranks.get(left + right, none) < limit:
                return False
            of_left = ranks[left] if len(left) > 1 else -1
            of_right = ranks[right] if len(right) > 1 else -1
            if of_left == of_right == -1:
                return True
            if of_left > of_right:
                # Of equal ranks the leftmost merge comes first, so one at the border has to be earlier.
                limit, left = of_left, self._halves_of(left)[1]
            else:
                limit, right = of_right + 1, self._halves_of(right)[0]


class Pieces(dict):
    """Ids of the pieces met lately: of the last ``max_known``, and of as many before them."""

    def __init__(self, encode: Callable[[str], bytes], max_known: int):
        super().__init__()
        self._encode = encode
        self._max = max_known
        self._older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece)
        if ids is None:
            ids = self._encode(piece)
        if len(piece) <= LONGEST_KNOWN:
            if len(self) >= self._max:
                self._older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class Shorter(dict):
    """The longest other token that a token begins with, or nothing."""

    def __init__(self, tokens: ahocorasick.Automaton):
        super().__init__()
        self._tokens = tokens

    def __missing__(self, token: bytes) -> bytes:
        begins = (token[:size] for size in range(len(token) - 1, 0, -1))
        self[token] = found = next((t for t in begins if t.decode("latin-1") in self._tokens), b"")
        return found


class ByteLevelBPE:
    """Encodes and decodes with the given merge ranks; every single byte must be a token."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, max_known: int = 100_000):
        self._ranks = ranks
        self._split = regex.compile(pattern).findall
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._ids = {token: rank.to_bytes(ID_TYPE.itemsize, "little") for token, rank in ranks.items()}
        self._max = max_known
        self._pieces = Pieces(self._encode_one, max_known)
        self._compatible = Compatibility(ranks)
        self._tokens = ahocorasick.Automaton()
        for token in ranks:
            # A token that the merges never build can't be part of their result.
            if len(token) < 2 or merge_by_rank(token, ranks) == [token]:
                self._tokens.add_word(token.decode("latin-1"), token)
        self._tokens.make_automaton()
        self._shorter = Shorter(self._tokens)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers."""
        if len(self._compatible) > self._max:
            self._compatible.clear()
        return [b"".join(map(self._pieces.__getitem__, self._split(text))) for text in texts]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, ID_TYPE).tolist()))

    def _encode_one(self, piece: str) -> bytes:
        raw = piece.encode()
        return self._ids.get(raw) or b"".join(map(self._ids.__getitem__, self.encode_piece(raw)))

    def encode_piece(self, piece: bytes) -> list[bytes]:
        """The tokens that merging ``piece`` by rank gives."""
        letters = piece.decode("latin-1")
        longest, compatible, shorter = self._tokens.iter_long, self._compatible, self._shorter
        chosen: list[bytes] = []
        dead: set[int] = set()
        at, before = 0, None
        while at < len(piece):
            token = next(longest(letters, at))[1]
            while True:
                while token and (at + len(token) in dead or (before and not compatible[before, token])):
                    token = shorter[token]
                if token:
                    break
                dead.add(at)
                token = shorter[chosen[-1]]
                at -= len(chosen.pop())
                before = chosen[-1] if chosen else None
            chosen.append(token)
            before = token
            at += len(token)
        return chosen


def round_trip(docs: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """Encodes ``docs`` (``doc_id``, ``text``) and decodes the ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit) and
    the ``decoded`` bytes. A null or empty text has no ids; equal rows give equal
    rows; an empty table gives none; other columns are ignored.
    """
    ranks = read_ranks(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = kept(("byte pairs", len(ranks), ranks_path, pattern), lambda: ByteLevelBPE(ranks, pattern))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                ids = bpe.encode(some["text"].to_pylist())
                columns = [
                    some["doc_id"],
                    pa.array([len(x) // ID_TYPE.itemsize for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array([bpe.decode(x) for x in ids], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids", "decoded"])

    return texts_of(docs).mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document and SHA-256 of its ids and of the text decoded from them."""
    tokens = round_trip(documents(spark, folder), tokenizer_file("byte_bpe_multi_50k.tiktoken"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = ([hashlib.sha256(x).hexdigest() for x in batch[c].to_pylist()] for c in ("ids", "decoded"))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_tokens"], *map(pa.array, sums)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return tokens.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

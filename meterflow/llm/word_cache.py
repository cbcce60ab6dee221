"""Exact token ids of whole texts, encoding each distinct word once.

Tokenizers that first split a text into pieces and encode every piece alone
never let a piece run from a character that is not white space into white
space. A text can therefore be cut in front of each run of white space, the
parts encoded separately and their ids joined. Words repeat, so most parts
come from a cache; a text's ids are then one join of byte strings.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Collection, Iterable
from itertools import chain, compress

import numpy as np
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
#: Python counts the separators U+001C to U+001F as white space; Unicode and the tokenizers don't.
_PARTS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
_MARK = "\x00"
SIGNS = ".,;:!?"
#: Letters, with one sign behind them at most.
_PLAIN = re.compile(f"[A-Za-zÀ-ÖØ-öø-ÿ]+[{SIGNS}]?")
#: How byte-level tokenizers write each byte, and from it every letter of a plain word.
_BYTES = [chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else "" for b in range(256)]
_BYTES = [c or chr(256 + _BYTES[:b].count("")) for b, c in enumerate(_BYTES)]
_LETTERS = [chr(c) if c < 128 else "".join(_BYTES[b] for b in chr(c).encode()) for c in range(256)]
_SPACE = _BYTES[32]
#: What a worker's cache holds at most between calls.
CACHE_BYTES = 48 << 20
#: What Python needs for a cached word besides its letters and ids.
_EACH = 200


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Ids of texts as little-endian unsigned 32-bit integers.

    ``encode_parts`` returns the ids of each given string; ``encode_spaced``
    those of each word with one space before it. After a call that leaves the
    caches above ``max_bytes`` they are emptied, so memory stays bounded on any
    corpus, also one of very long words.
    """

    def __init__(
        self,
        encode_parts: Callable[[list[str]], Iterable[bytes]],
        encode_spaced: Callable[[list[str]], Iterable[bytes]] | None = None,
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode_parts = encode_parts
        self._encode_spaced = encode_spaced or (lambda words: encode_parts([" " + w for w in words]))
        self._max_bytes = max_bytes
        self._held = 0
        self._spaced: dict[str, bytes | None] = {}
        self._parts: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text; words not seen before are encoded together."""
        try:
            return self._encode(texts)
        finally:
            if self._held > self._max_bytes:
                self.forget()

    def forget(self) -> None:
        """Empties the caches, which gives their memory to whatever runs next."""
        self._spaced.clear()
        self._parts.clear()
        self._held = 0

    def _encode(self, texts: list[str]) -> list[bytes]:
        words = [text.split(" ") for text in texts]
        firsts = [w.pop(0) for w in words]
        self._learn_spaced(set(chain.from_iterable(words)).difference(self._spaced))
        look = self._spaced.__getitem__
        found: list[bytes | None] = []
        for first, rest in zip(firsts, words):
            try:
                found.append(b"".join(map(look, rest)))
            except TypeError:  # white space next to a space: the simple cut is not exact here
                found.append(None)
        cut = [[first] if rest is not None else _PARTS.findall(text) for first, rest, text in zip(firsts, found, texts)]
        self._learn_parts(set(chain.from_iterable(cut)).difference(self._parts))
        part = self._parts.__getitem__
        return [b"".join(map(part, parts)) + (rest or b"") for parts, rest in zip(cut, found)]

    def _learn_spaced(self, new: set[str]) -> None:
        plain = [w for w in new if w and not w[0].isspace()]
        self._spaced.update(dict.fromkeys(new))
        ids = list(self._encode_spaced(plain))
        self._spaced.update(zip(plain, ids, strict=True))
        self._count(new, ids)

    def _learn_parts(self, new: set[str]) -> None:
        parts = list(new)
        ids = list(self._encode_parts(parts))
        self._parts.update(zip(parts, ids, strict=True))
        self._count(parts, ids)

    def _count(self, words: Collection[str], ids: list[bytes]) -> None:
        self._held += _EACH * len(words) + 2 * sum(map(len, words)) + sum(map(len, ids))


#: Steps before the merges for which ``plain_words`` knows the pieces of a plain word.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_KEEPS_SPACE = (None, _BYTE_LEVEL | {"use_regex": True})
_DROPS_SPACE = (
    {
        "type": "Sequence",
        "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL | {"use_regex": False},
        ],
    },
)


def plain_words(definition: str) -> Callable[[list[str]], Iterable[bytes]] | None:
    """Encodes words that match ``_PLAIN``, each with one space before it; None for tokenizers of another kind.

    The pieces of such a word are known: its letters and its sign. The tokenizer
    gets each distinct run of letters ready-made and only merges, which saves most
    of the time that new words take.
    """
    parts = json.loads(definition)
    steps = (parts["normalizer"], parts["pre_tokenizer"])
    if steps not in (_KEEPS_SPACE, _DROPS_SPACE):
        return None
    keeps, end = steps == _KEEPS_SPACE, parts["model"]["end_of_word_suffix"]
    if not keeps and not end:
        return None
    parts |= {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "post_processor": None, "added_tokens": []}
    merges = Tokenizer.from_str(json.dumps(parts))
    # Where one word's ids stop and the next one's begin shows in the tokens: by the space in front, or by the word end.
    vocabulary = merges.get_vocab()
    border = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    border[[i for t, i in vocabulary.items() if (t.startswith(_SPACE) if keeps else t.endswith(end))]] = True
    signs = {s: np.array(merges.encode(s).ids, dtype=ID_TYPE).tobytes() for s in SIGNS}

    def merged(runs: list[str], together: int = 200) -> Iterable[bytes]:
        lead, size = _SPACE if keeps else "", ID_TYPE.itemsize
        texts = [" ".join(runs[i : i + together]) for i in range(0, len(runs), together)]
        texts = [lead + (t if t.isascii() else t.translate(_LETTERS)).replace(" ", " " + lead) for t in texts]
        for found in merges.encode_batch_fast(texts):
            ids = np.array(found.ids, dtype=ID_TYPE)
            at = np.flatnonzero(border[ids])
            bounds = (np.append(at, len(ids)) if keeps else np.append(0, at + 1)) * size
            raw, bounds = ids.tobytes(), bounds.tolist()
            yield from (raw[a:b] for a, b in zip(bounds, bounds[1:]))

    def encode(words: list[str]) -> Iterable[bytes]:
        letters = [w[:-1] if w[-1] in signs else w for w in words]
        if not keeps:
            letters = [w.lower() for w in letters]
        runs = list(set(letters))
        known = dict(zip(runs, merged(runs), strict=True))
        return [known[run] + signs.get(w[-1], b"") for run, w in zip(letters, words)]

    return encode


def tokenizer_cache(definition: str, max_bytes: int = CACHE_BYTES) -> WordCache:
    """A cache over a ``tokenizers`` definition whose pieces end before white space.

    Special tokens spelled out in a text are ordinary text. New words are
    encoded many to a string, parted by a character whose id marks the border.
    Tasks already keep all cores busy, so the tokenizer starts no threads of its own.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    border = tokenizer.encode(f" {_MARK}", add_special_tokens=False).ids
    lone = tokenizer.encode(f"a {_MARK} a", add_special_tokens=False).ids.count(border[-1]) == 1 if border else False

    def parts(strings: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [np.array(x.ids, dtype=ID_TYPE).tobytes() for x in found]

    def any_words(words: list[str], together: int = 200) -> Iterable[bytes]:
        groups = [words[i : i + together] for i in range(0, len(words), together)]
        joined = ["".join(f" {w} {_MARK}" for w in group) for group in groups]
        for group, found in zip(groups, tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(found.ids, dtype=ID_TYPE)
            ends = np.flatnonzero(ids == border[-1]) + 1 if lone else ids[:0]
            if len(ends) != len(group):  # a word holds the mark itself
                yield from parts([" " + w for w in group])
                continue
            raw, size = ids.tobytes(), ID_TYPE.itemsize
            starts = [0, *(ends[:-1] * size).tolist()]
            stops = ((ends - len(border)) * size).tolist()
            yield from (raw[a:b] for a, b in zip(starts, stops))

    plain_ones = plain_words(definition)

    def spaced(words: list[str]) -> Iterable[bytes]:
        if plain_ones is None:
            return any_words(words)
        plain = [m is not None for m in map(_PLAIN.fullmatch, words)]
        quick, others = iter(plain_ones(list(compress(words, plain)))), iter(any_words([w for w, p in zip(words, plain) if not p]))
        return [next(quick if p else others) for p in plain]

    return WordCache(parts, spaced, max_bytes)

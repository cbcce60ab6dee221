"""Toxicity by a string-kernel support vector machine.

The gap-weighted subsequence kernel compares two words by the letter triples
they share in order, near or apart; each counts less the more it is stretched.
An inserted, dropped or repeated letter therefore changes little. Landmark
words span the space in which a linear support vector machine is trained
(Nyström's approximation), and its weights fold into one weight for each letter
triple, so scoring a word costs one sum over its own triples.

A text is as toxic as its most toxic word. Words broken up by signs or spaces
("i.d.i.o.t", "i d i o t") are also read joined, and digits or signs that stand
for letters are read as those letters. Scripts written without spaces are read
in overlapping pieces. A logistic model turns the highest score
into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.labelled import examples, fit_logistic, fold, sigmoid
from meterflow.llm.tables import documents
from meterflow.llm.workers import kept

ORDER, SPAN, DECAY, LETTERS = 3, 6, 0.8, 32
#: Triples of a to z have numbers of their own; all others are hashed to as many numbers as ``OTHERS``.
PLAIN, OTHERS = LETTERS**ORDER, 32_749
TRIPLES = PLAIN + OTHERS
#: Offsets of the letters of a subsequence from its first one, and the weight of each stretch.
_OFFSETS = np.array([(0, *rest) for rest in combinations(range(1, SPAN), ORDER - 1)])
_WEIGHTS = DECAY ** (_OFFSETS[:, -1] + 1.0)
#: The decision value that the machine is trained to give to words that aren't toxic.
HARMLESS = -1.0
_STAND_INS = str.maketrans("013457@$!", "oieastasi")
_SPACED = re.compile(r"(?<![^\W_])[^\W\d_](?:[\W_]{1,3}[^\W\d_]){2,}(?![^\W_])")
_NO_LETTER = re.compile(r"[\W\d_]+")
#: Thai, Lao, Burmese, Khmer, kana and Han.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]+)")
PIECES = (2, 3, 4)


def _letter_codes() -> np.ndarray:
    """1 to 26 for a to z; the other letters have codes above, and 0 is never used."""
    codes = 27 + np.arange(1 << 16)
    codes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return codes


_CODES = _letter_codes()


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, triple and weight of each word's triples; each word's weights have length 1.

    Words too short for a triple are filled up with zeros.
    """
    units = [w.encode("utf-16-le").ljust(2 * ORDER, b"\0") for w in words]
    lengths = np.array([len(u) // 2 for u in units], dtype=np.int64)
    letters = _CODES[np.frombuffer(b"".join(units), "<u2")]
    word, end = np.repeat(np.arange(len(words)), lengths), np.repeat(np.cumsum(lengths), lengths)
    first, kind = np.nonzero(np.arange(len(letters))[:, None] + _OFFSETS[:, -1] < end[:, None])
    triple, mixed, other = (np.zeros(len(first), dtype=t) for t in (np.int64, np.int64, bool))
    for offset in _OFFSETS.T:
        own = letters[first + offset[kind]]
        triple = triple * LETTERS + own
        mixed = mixed * 1_000_003 + own
        other |= own > 26
    key = word[first] * TRIPLES + np.where(other, PLAIN + mixed % OTHERS, triple)
    found, place = np.unique(key, return_inverse=True)
    weight = np.bincount(place, _WEIGHTS[kind], len(found))
    owner = found // TRIPLES
    norm = np.sqrt(np.bincount(owner, weight**2, len(words)))
    return owner, found % TRIPLES, weight / norm[owner] if len(found) else weight


def similarities(words: list[str], landmarks: np.ndarray) -> np.ndarray:
    """Kernel of each word with each column of ``landmarks`` (weights by triple)."""
    result = np.zeros((len(words), landmarks.shape[1]))
    for at in range(0, len(words), 500):
        owner, triple, weight = subsequences(words[at : at + 500])
        if len(owner):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            result[owner[starts] + at] = np.add.reduceat(landmarks[triple] * weight[:, None], starts)
    return result


def spellings(token: str) -> set[str]:
    """Ways to read a token: its runs of letters, those joined, and with stand-ins as letters.

    Runs of a script written without spaces are cut into all their short pieces.
    """
    if _UNSPACED.search(token):
        found = set()
        for i, run in enumerate(_UNSPACED.split(token)):
            if i % 2:
                found.update(run[at : at + n] for n in PIECES for at in range(max(1, len(run) - n + 1)))
            elif run:
                found |= spellings(run)
        return found
    parts = _NO_LETTER.split(token)
    if len(parts) == 1:
        return {token}
    return {*parts, "".join(parts), "".join(_NO_LETTER.split(token.translate(_STAND_INS)))} - {""}


class SubsequenceSVM:
    """Probability that a text is toxic."""

    def __init__(self, triples: np.ndarray, bias: float, weights: np.ndarray, max_words: int = 1_000_000):
        self.triples, self.bias, self.weights, self.max_words = triples, bias, weights, max_words
        self._known: dict[str, float] = {}

    def __reduce__(self):
        return SubsequenceSVM, (self.triples, self.bias, self.weights, self.max_words)

    def words(self, words: list[str]) -> np.ndarray:
        """The machine's decision value of each word; ``HARMLESS`` if it is short or of another script, and unknown."""
        owner, triple, weight = subsequences(words)
        values = np.bincount(owner, self.triples[triple] * weight, len(words)) + self.bias
        known = (triple < PLAIN) | (self.triples[triple] != 0)
        values[np.bincount(owner, known, len(words)) == 0] = HARMLESS
        return values

    def highest(self, texts: list[str]) -> np.ndarray:
        """The highest decision value in each text; ``HARMLESS`` if it has no word."""
        if len(self._known) > self.max_words:
            self._known.clear()
        tokens = []
        for text in texts:
            lower = text.lower()
            tokens.append(lower.split())
            tokens[-1] += ["".join(_NO_LETTER.split(run)) for run in _SPACED.findall(lower)]
        new = list(set().union(*tokens).difference(self._known))
        for at in range(0, len(new), 2000):
            some = new[at : at + 2000]
            read = [spellings(token) for token in some]
            values = self.words([word for words in read for word in words])
            starts = np.cumsum([0, *map(len, read)])
            for token, a, b in zip(some, starts, starts[1:]):
                self._known[token] = float(values[a:b].max()) if b > a else HARMLESS
        look = self._known.__getitem__
        return np.array([max(map(look, own), default=HARMLESS) for own in tokens])

    def scores(self, texts: list[str]) -> np.ndarray:
        if not len(self.weights):
            return np.zeros(len(texts))
        return sigmoid(self.weights[0] + self.weights[1] * self.highest(texts))


def telling_words(texts: list[list[str]], toxic: np.ndarray) -> dict[str, float]:
    """Words that mark toxic texts, with how much each tells.

    The measure is the log-likelihood ratio of a word's two shares, which
    grows with the number of toxic texts that hold it: a word common to many
    outweighs one that a few texts share by chance. A single text tells nothing.
    """
    inside: Counter[str] = Counter()
    outside: Counter[str] = Counter()
    for words, label in zip(texts, toxic):
        (inside if label else outside).update(set(words))
    bad, good = max(1, int((toxic == 1).sum())), max(1, int((toxic == 0).sum()))
    told = {}
    for word, n in inside.items():
        m = outside[word]
        share = (n + m) / (bad + good)
        if n >= 2 and n / bad > 5 * m / good:
            told[word] = n * np.log(n / bad / share) + (m * np.log(m / good / share) if m else 0.0)
    return told


def fit(samples: list[tuple[str, int]], landmarks: int = 256, hard: int = 4000) -> SubsequenceSVM:
    """A model from (text, label) pairs, label 1 for toxic text.

    Two thirds of the texts train the machine. Its toxic words are those that
    clearly tell and, for each toxic text, the one that tells most there, as
    written and with one letter put in;
    its other words come from texts that aren't toxic: those most like a common
    toxic word, and as many others. The remaining third fits the probability.
    Without such words every score is 0.
    """
    toxic = np.array([label for _, label in samples])
    words = [[w for token in set(text.lower().split()) for w in spellings(token)] for text, _ in samples]
    train = np.arange(len(samples)) % 3 != 0
    tells = telling_words([w for w, t in zip(words, train) if t], toxic[train]) if len(samples) else {}
    telling: Counter[str] = Counter()
    clear = 0.3 * max(tells.values(), default=0.0)
    for own, label, t in zip(words, toxic, train):
        if t and label and (told := sorted((tells[w], w) for w in set(own) if w in tells)):
            telling.update({told[-1][1], *(w for x, w in told if x >= clear)})
    if not telling or not (toxic == 0).any():
        return SubsequenceSVM(np.zeros(TRIPLES), 0.0, np.zeros(0))
    bad = sorted(telling)
    with_gap = [w[:i] + "x" + w[i:] for w in bad for i in range(1, len(w))]
    clean = sorted({w for own, label, t in zip(words, toxic, train) if t and not label for w in own} - set(bad))
    near = _spread([w for w, _ in telling.most_common(64)])
    closest = np.argsort(-similarities(clean, near).max(axis=1), kind="stable") if clean else np.zeros(0, int)
    good = [clean[i] for i in [*closest[:hard], *closest[hard :: max(1, len(closest) // hard)]]]

    chosen = [*(w for w, _ in telling.most_common(landmarks // 2)), *good[: landmarks // 2]]
    columns = _spread(chosen)
    values, vectors = np.linalg.eigh(similarities(chosen, columns))
    sound = values > 1e-6
    to_space = vectors[:, sound] / np.sqrt(values[sound])
    rows = similarities([*bad, *with_gap, *good], columns) @ to_space
    labels = np.repeat([1.0, 1.0, -1.0], [len(bad), len(with_gap), len(good)])
    seen = [telling[w] for w in bad]
    share = np.concatenate(
        [seen, [n / (len(w) - 1) for w, n in zip(bad, seen) for _ in range(1, len(w))], np.ones(len(good))]
    )
    direction, bias = _support_vector_machine(rows, labels, share)
    model = SubsequenceSVM(columns @ (to_space @ direction), bias, np.ones(2))

    highest = model.highest([text for (text, _), t in zip(samples, train) if not t])
    model.weights = fit_logistic(np.stack([np.ones(len(highest)), highest], axis=1), toxic[~train].astype(float))
    return model


def _spread(words: list[str]) -> np.ndarray:
    """One column for each word: its weights by triple."""
    owner, triple, weight = subsequences(words)
    columns = np.zeros((TRIPLES, len(words)))
    columns[triple, owner] = weight
    return columns


def _support_vector_machine(
    rows: np.ndarray, labels: np.ndarray, share: np.ndarray, cost: float = 10_000.0
) -> tuple[np.ndarray, float]:
    """Linear machine with squared hinge loss, both classes weighing the same, by Newton's method.

    ``share`` is the weight of each row within its class.
    """
    x = np.hstack([rows, np.ones((len(rows), 1))])
    share = cost * share / np.where(labels > 0, share[labels > 0].sum(), share[labels < 0].sum())
    w = np.zeros(x.shape[1])
    penalty = np.append(np.ones(rows.shape[1]), 1e-3)
    for _ in range(40):
        active = labels * (x @ w) < 1
        a, c = x[active], share[active]
        new = np.linalg.solve((a * c[:, None]).T @ a + np.diag(penalty), (a * c[:, None]).T @ labels[active])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w[:-1], float(w[-1])


def toxicity_score(model: SubsequenceSVM, text: Column | str) -> Column:
    """Probability that ``text`` is toxic; a null text is scored as an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = kept(("toxicity", model.triples.tobytes(), model.weights.tobytes()), lambda: model)
        for texts in batches:
            yield pd.Series(own.scores(texts.fillna("").tolist()), dtype="float64")

    return score(text)


def scored_documents(spark: SparkSession, folder: str, per_class: int = 4000) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of ``labels.toxic``.

    ``held_out`` marks the fifth fold and documents without an id. Equal texts
    get equal scores; an empty table gives no rows.
    """
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit(examples(docs, labels, "toxic", fold("doc_id", 5) != 0, per_class))
    return docs.select(
        "doc_id",
        F.coalesce(fold("doc_id", 5) == 0, F.lit(True)).alias("held_out"),
        toxicity_score(model, "text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

"""Text quality by compression.

Two zstandard dictionaries are built, one from text labelled good and one from
text labelled bad. A text that resembles good text compresses better with the
first. The difference of the two compressed sizes, divided by the larger, is
the evidence; a logistic model fitted on other labelled texts turns it into a
probability. That model also sees how far the text compresses at all and how
long it is, since a difference means less in a short text and runs of one word
compress equally well with either dictionary.

Texts are compressed in chunks, so a dictionary counts throughout a long text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.labelled import examples, fit_logistic, fold, sigmoid
from meterflow.llm.tables import documents
from meterflow.llm.workers import kept

CHUNK = 2048


def chunks(text: str) -> list[bytes]:
    raw = text.encode()
    return [raw[i : i + CHUNK] for i in range(0, len(raw), CHUNK)]


class CompressionClassifier:
    """Probability that a text is good, from its compressed sizes."""

    def __init__(self, good: bytes, bad: bytes, weights: np.ndarray):
        self.good, self.bad, self.weights = good, bad, weights
        self._compressors: list[zstandard.ZstdCompressor] = []

    def __reduce__(self):
        return CompressionClassifier, (self.good, self.bad, self.weights)

    def features(self, text: str) -> list[float]:
        """Constant, evidence, log compression ratio, log length and their products."""
        if not self._compressors:
            for content in (self.good, self.bad):
                held = zstandard.ZstdCompressionDict(content)
                held.precompute_compress(level=3)
                self._compressors.append(zstandard.ZstdCompressor(dict_data=held, write_content_size=False))
        parts = chunks(text)
        good, bad = (sum(len(c.compress(x)) for x in parts) for c in self._compressors)
        size = sum(map(len, parts))
        evidence = 4 * (bad - good) / max(good, bad, 1)
        ratio = float(np.log((good + bad + 8) / (2 * size + 8 + 20 * len(parts))))
        length = float(np.log1p(size)) / 5
        return [1.0, evidence, ratio, evidence * ratio, ratio * ratio, length, evidence * length]

    def scores(self, texts: list[str]) -> np.ndarray:
        if not len(self.weights):
            return np.full(len(texts), 0.5)
        return sigmoid(np.array([self.features(t) for t in texts]).reshape(len(texts), -1) @ self.weights)


def _dictionary(texts: list[str], size: int = 112_640) -> bytes:
    samples = [x for text in texts for x in chunks(text)]
    try:
        return zstandard.train_dictionary(size, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from: the text itself serves as the dictionary
        return b"".join(samples)[-size:]


def fit(samples: list[tuple[str, int]]) -> CompressionClassifier:
    """A classifier from (text, label) pairs, label 1 for good text.

    One half of each class builds the dictionaries, the other the probability.
    Without two examples of each class every score is 0.5.
    """
    classes = [[text for text, label in samples if label == wanted] for wanted in (0, 1)]
    if min(map(len, classes)) < 2:
        return CompressionClassifier(b"", b"", np.zeros(0))
    bad, good = (_dictionary(texts[::2]) for texts in classes)
    model = CompressionClassifier(good, bad, np.ones(1))
    rows = np.array([model.features(text) for texts in classes for text in texts[1::2]])
    labels = np.repeat([0.0, 1.0], [len(texts) // 2 for texts in classes])
    model.weights = fit_logistic(rows, labels)
    return model


def quality_score(model: CompressionClassifier, text: Column | str) -> Column:
    """Probability that ``text`` is good; a null text is scored as an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = kept(("quality", hash(model.good), hash(model.bad), model.weights.tobytes()), lambda: model)
        for texts in batches:
            yield pd.Series(own.scores(texts.fillna("").tolist()), dtype="float64")

    return score(text)


def fit_on(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> CompressionClassifier:
    """Fits on about ``per_class`` labelled documents of each class outside the held-out fold."""
    return fit(examples(docs, labels, "quality", fold("doc_id", 3) != 1, per_class))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two of three folds of ``labels.quality``.

    ``held_out`` marks the third fold and documents without an id. Equal texts
    get equal scores; an empty table gives no rows.
    """
    docs = documents(spark, folder)
    model = fit_on(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.select(
        "doc_id",
        F.coalesce(fold("doc_id", 3) == 1, F.lit(True)).alias("held_out"),
        quality_score(model, "text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that score 0.5 or more, with all their columns."""
    model = fit_on(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_score(model, docs["text"]) >= 0.5)

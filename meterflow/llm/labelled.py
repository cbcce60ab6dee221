"""Labelled examples for fitting classifiers, and the one-dimensional models they share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import texts_of


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``; null without an id."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def examples(
    docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int, max_chars: int = 20_000
) -> list[tuple[str, int]]:
    """Texts and labels (0 or 1) of about ``per_class`` documents of each class.

    ``usable`` says by ``doc_id`` which documents may be learned from. Documents
    are picked by a hash of their id, so the sample is the same in every run.
    Texts over ``max_chars`` characters, null labels and documents with both
    labels are left out. The sample's size doesn't depend on the corpus.
    """
    known = (
        labels.where(usable & labels[label].isin(0, 1))
        .groupBy(labels["doc_id"].cast("long").alias("doc_id"))
        .agg(F.min(labels[label]).alias("label"), F.max(labels[label]).alias("other"))
        .where("label = other")
        .drop("other")
    )
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    shares = [F.when(F.col("label") == c, F.lit(min(1.0, per_class / n))) for c, n in sizes.items()]
    if not shares:
        return []
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.coalesce(*shares) * 1_000_000)
    rows = (
        texts_of(docs)
        .where(F.length("text") <= max_chars)
        .join(chosen, "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.min("label").alias("label"))
    )
    return [(row["text"], int(row["label"])) for row in sorted(rows.collect(), key=lambda r: r["doc_id"])]


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, rounds: int = 60) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method with a ridge penalty."""
    weights = np.zeros(features.shape[1])
    for _ in range(rounds):
        p = sigmoid(features @ weights)
        slope = features.T @ (labels - p) - ridge * weights
        bend = (features * (p * (1 - p) + 1e-9)[:, None]).T @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step / max(1.0, np.abs(step).max() / 4)
        if np.abs(step).max() < 1e-7:
            break
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

"""Labelled documents to fit a classifier on, and rows held out from it."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_analytics.llm import ragged


class TrainingRows(NamedTuple):
    """Texts with 0/1 labels; `weights` restores the classes' shares among all labelled rows."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold whose labels are never learned from. False without a doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def unlike_texts(texts: pa.Array, rounds: int = 6, shingle_words: int = 5) -> np.ndarray:
    """Rows of `texts` of which few are copies or near copies of each other.

    A family of copies would make its own words look typical of its label. In each round, texts that agree in
    their smallest shingle hash are reduced to the first; texts alike in four fifths of their shingles mostly do.
    """
    found = [ragged.shingles(ragged.words(part), shingle_words) for part in ragged.slices(texts)]
    kept = np.arange(len(texts))
    for k in range(rounds):
        least = [np.zeros(0, np.uint64)]
        for hashes, cuts in found:
            own = np.full(len(cuts) - 1, k, dtype=np.uint64)
            filled = cuts[1:] > cuts[:-1]
            if filled.any():
                own[filled] = np.minimum.reduceat(ragged.mix(hashes + np.uint64(k)), cuts[:-1][filled])
            least.append(own)
        _, first = np.unique(np.concatenate(least)[kept], return_index=True)
        kept = kept[np.sort(first)]
    return kept


def training_rows(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, per_class: int) -> TrainingRows:
    """At most `per_class` documents of each class, chosen by a hash of their id among all labelled ones not held out.

    `per_class` bounds what the driver receives, at any size of the corpus.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).where(~held_out(folds, fold))
    known = known.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
    counts = dict(map(tuple, known.groupBy("label").count().collect()))
    order = F.xxhash64("labelled_id"), F.col("labelled_id")
    chosen = known.where("label = 0").orderBy(*order).limit(per_class).union(known.where("label = 1").orderBy(*order).limit(per_class))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), F.col("doc_id") == F.col("labelled_id"))
    table = rows.select("text", "label").toArrow().sort_by([("label", "ascending"), ("text", "ascending")]).combine_chunks()
    table = table.take(unlike_texts(table["text"].combine_chunks())) if len(table) else table
    found = table["label"].to_numpy().astype(np.int64)
    sizes = np.maximum(np.bincount(found, minlength=2), 1)
    weights = np.array([counts.get(0, 0), counts.get(1, 0)]) / max(1, sum(counts.values())) * len(found) / sizes
    return TrainingRows(table["text"].combine_chunks(), found, weights[found])


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Coefficients of a logistic regression, the constant last, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta)), x.T @ (weights * (labels - p)) - ridge * beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta

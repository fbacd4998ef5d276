"""Document quality by supervised subword embeddings.

Words, pairs of neighbouring words and character n-grams are hashed to learned vectors. A document is the average of its
vectors, and a softmax over the two classes gives its quality. Vectors and output layer are trained together by stochastic
gradient descent. Averaging is linear, so scoring needs one number per vector instead of all its components.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.llm import ragged
from activity_analytics.llm.training_rows import TrainingRows, held_out, training_rows
from activity_analytics.sources.tables import read_table

#: Labelled documents of each class that the vectors are fitted on.
PER_CLASS = 2000
#: Held out: crc32(doc_id) mod 5 = 0.
FOLDS, FOLD = 5, 0
THRESHOLD = 0.3
_CELLS = 1 << 17
_DIMENSIONS = 12
_NGRAMS = (1, 2, 3, 4)


class Vectors(NamedTuple):
    """What each hashed vector adds to the logit of good quality, and the constant."""

    cells: np.ndarray
    constant: float


def hashed_features(part: ragged.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all features of a slice, text by text, and the offsets that cut them.

    A pair of neighbouring words is hashed by the difference of their hashes: all repetitions of a word
    share one vector, whatever the word.
    """
    words = ragged.words(part, values=ragged.PLAIN_VALUES)
    texts = len(part.offsets) - 1
    cells, text = [words.hashes], [np.repeat(np.arange(texts), np.diff(words.offsets))]
    inner = np.flatnonzero(text[0][1:] == text[0][:-1])
    cells.append(ragged.mix(words.hashes[inner + 1] - words.hashes[inner] + np.uint64(1)))
    text.append(text[0][inner])
    prefixes = ragged.prefix_hashes(part.data)
    length = words.ends - words.starts
    for n in _NGRAMS:
        many = np.maximum(length - n + 1, 0)
        starts = np.repeat(words.starts - np.concatenate([[0], np.cumsum(many)[:-1]]) if len(many) else words.starts, many) + np.arange(many.sum())
        cells.append(ragged.mix(ragged.range_hashes(prefixes, starts, starts + n) + np.uint64(n)))
        text.append(np.repeat(text[0], many))
    text = np.concatenate(text)
    order = np.argsort(text, kind="stable")
    out = (np.concatenate(cells) % np.uint64(_CELLS)).astype(np.int32)[order]
    return out, np.concatenate([[0], np.cumsum(np.bincount(text, minlength=texts))])


def fit_vectors(rows: TrainingRows, passes: int = 15, rate: float = 0.3) -> Vectors:
    """Train on labelled texts. Without both classes every document gets the score of the only one, or 0.5."""
    if len(np.unique(rows.labels)) < 2:
        return Vectors(np.zeros(_CELLS, np.float32), 10.0 * (2 * rows.labels.mean() - 1) if len(rows.labels) else 0.0)
    bags = []
    for part in ragged.slices(rows.texts):
        cells, cuts = hashed_features(part)
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            own, n = np.unique(cells[start:end], return_counts=True)
            bags.append((own, (n / max(1, n.sum())).astype(np.float32)))
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.1, (_CELLS, _DIMENSIONS)).astype(np.float32)
    output = rng.normal(0, 0.1, (_DIMENSIONS, 2)).astype(np.float32)
    constant = np.zeros(2, dtype=np.float32)
    squares = np.full(_CELLS, 1e-8, dtype=np.float32)
    for step in range(passes):
        now = rate * (1 - step / passes)
        for i in rng.permutation(len(bags)):
            own, share = bags[i]
            document = share @ vectors[own]
            logits = document @ output + constant
            p = np.exp(logits - logits.max())
            error = -p / p.sum()
            error[rows.labels[i]] += 1
            error *= min(rows.weights[i], 5.0)
            back = output @ error
            squares[own] += share**2 * (back @ back)
            output += now * 0.3 * np.outer(document, error)
            constant += now * 0.03 * error
            vectors[own] += now * (share / np.sqrt(squares[own]))[:, None] * back
    return Vectors((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(constant[1] - constant[0]))


def score_texts(docs: DataFrame, model: Vectors) -> DataFrame:
    """(doc_id, score) for every row of `docs`, from 0 to 1. Null and empty texts get the score of the constant alone."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ragged.slices(batch.column(1), ragged.SLICE_BYTES // 2):
                cells, cuts = hashed_features(part)
                sums = np.diff(np.concatenate([[0.0], np.cumsum(model.cells[cells], dtype=np.float64)])[cuts])
                logit = sums / np.maximum(1, np.diff(cuts)) + model.constant
                scores = pa.array(1 / (1 + np.exp(-np.clip(logit, -50, 50))))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(scores)), scores], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and predicted (score of 0.3 or more)."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_vectors(training_rows(docs, read_table(spark, tables_dir, "labels"), "quality", FOLDS, FOLD, PER_CLASS))
    return score_texts(docs, model).select(
        "doc_id", held_out(FOLDS, FOLD).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )

"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals.

Documents are labelled as a whole, tokens are not. Words (and word beginnings and endings) that toxic documents use and
clean ones don't give the token labels. The chain is trained on those, with hashed features of each word and
a weight for every transition between its two tags. Forward-backward marginals then say how likely each
word of a text is toxic; their sum, maximum and density give the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.llm import ragged
from activity_analytics.llm.training_rows import TrainingRows, fit_logistic, held_out, training_rows
from activity_analytics.sources.tables import read_table

#: Labelled documents of each class that the chain is fitted on.
PER_CLASS = 1500
#: Held out: crc32(doc_id) mod 4 = 2.
FOLDS, FOLD = 4, 2
THRESHOLD = 0.3
_CELLS = 1 << 18
#: Letters, digits and all bytes beyond ASCII.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Bytes taken from the start (or end, if negative) of a word as one feature each; 0 is the whole word.
_PIECES = (0, 4, 5, 6, 7, 8, -4)

SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class Chain(NamedTuple):
    """Weights of the hashed features for the toxic tag, of the transitions, and of the document score."""

    features: np.ndarray
    transitions: np.ndarray
    score: np.ndarray


def word_features(part: ragged.Slice, words: ragged.Words) -> np.ndarray:
    """Cells of every word's features, one column for each of `_PIECES`."""
    prefixes = ragged.prefix_hashes(part.data, ragged.FOLDED_VALUES)
    out = np.empty((len(words.starts), len(_PIECES)), dtype=np.int32)
    for k, n in enumerate(_PIECES):
        start = np.maximum(words.starts, words.ends + n) if n < 0 else words.starts
        end = np.minimum(words.ends, words.starts + n) if n > 0 else words.ends
        out[:, k] = ragged.mix(ragged.range_hashes(prefixes, start, end) + np.uint64(k)) % np.uint64(_CELLS)
    return out


def forward(emissions: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Log ratio of the two tags' forward sums at every word; `first` marks words that start a text.

    One step turns the ratio r into e (t01 + t11 r) / (t00 + t10 r), which a 2x2 matrix describes. The chain is cut into
    equal lanes: their matrices are multiplied side by side, then each lane runs from where the one before ends.
    """
    n = len(emissions)
    if not n:
        return emissions
    lanes = int(np.sqrt(n)) + 1
    steps = -(-n // lanes)
    pad = lanes * steps - n
    e = np.exp(np.clip(np.pad(emissions, (0, pad)), -30, 30)).reshape(lanes, steps).T
    new = np.pad(first, (0, pad), constant_values=True).reshape(lanes, steps).T
    t = np.exp(transitions)
    t00, t01, t10, t11 = (np.where(new, float(start), x) for x, start in ((t[0, 0], 1), (t[0, 1], 1), (t[1, 0], 0), (t[1, 1], 0)))
    whole = np.broadcast_to(np.eye(2)[:, :, None], (2, 2, lanes)).copy()  # rows: ratio's top and bottom
    for k in range(steps):
        top = e[k] * (t11[k] * whole[0] + t01[k] * whole[1])
        bottom = t10[k] * whole[0] + t00[k] * whole[1]
        whole = np.stack([top, bottom])
        whole /= whole.sum(axis=(0, 1))
    start, ratio = np.ones(lanes), 1.0
    for lane, ((a, b), (c, d)) in enumerate(whole.transpose(2, 0, 1).tolist()):
        start[lane] = ratio
        ratio = (a * ratio + b) / max(c * ratio + d, 1e-300)
        ratio = min(max(ratio, 1e-100), 1e100)
    out = np.empty((steps, lanes))
    now = start
    for k in range(steps):
        now = e[k] * (t01[k] + t11[k] * now) / (t00[k] + t10[k] * now)
        out[k] = now
    return np.log(out.T.reshape(-1)[:n])


def _starts(offsets: np.ndarray) -> np.ndarray:
    first = np.zeros(offsets[-1] + 1, dtype=bool)
    first[offsets[:-1]] = True
    return first[:-1]


def marginals(emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability that each word is toxic, with the forward and backward log ratios, both with the word's own emission."""
    ahead = forward(emissions, _starts(offsets), transitions)
    back = forward(emissions[::-1], _starts(offsets[-1] - offsets[::-1]), transitions.T)[::-1]
    return 1 / (1 + np.exp(-np.clip(ahead + back - emissions, -50, 50))), ahead, back


def token_labels(features: np.ndarray, offsets: np.ndarray, toxic: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """True for words of toxic documents with a feature that is found in toxic documents almost alone.

    That is judged by the texts in `learned`.
    """
    text = np.repeat(np.arange(len(toxic)), np.diff(offsets))
    known = np.isin(text, learned)
    used = np.zeros((2, _CELLS))
    for k in range(features.shape[1]):
        seen = np.unique((text * np.int64(_CELLS) + features[:, k])[known])
        used[0] += np.bincount(seen % _CELLS, weights=1 - toxic[seen // _CELLS], minlength=_CELLS)
        used[1] += np.bincount(seen % _CELLS, weights=toxic[seen // _CELLS], minlength=_CELLS)
    # log-likelihood gained by a share of toxic documents of its own; chance alone gives a few of 10 ** 5 features more than 12, and copies add to that
    usual, n = np.mean(toxic[learned]), np.maximum(used.sum(axis=0), 1)
    own = np.clip(used[1] / n, 1e-9, 1 - 1e-9)
    gain = used[1] * np.log(own / usual) + used[0] * np.log((1 - own) / (1 - usual))
    telling = (own > max(0.6, usual)) & (gain > 13)
    return telling[features].any(axis=1) & (toxic[text] == 1)


def document_features(p: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text: log of the expected number of toxic words, the highest marginal, and the root of the toxic share."""
    n = np.diff(offsets)
    sums = np.diff(np.concatenate([[0], np.cumsum(p)])[offsets])
    most = np.zeros(len(n))
    if len(p):
        most[n > 0] = np.maximum.reduceat(p, offsets[:-1][n > 0])
    return np.column_stack([np.log1p(np.maximum(sums, 0)), most, np.sqrt(np.maximum(sums, 0) / np.maximum(n, 1))])


def _rows_of(offsets: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of some texts, one after the other, and the offsets that cut them."""
    n = np.diff(offsets)[texts]
    cuts = np.concatenate([[0], np.cumsum(n)])
    return np.arange(cuts[-1]) + np.repeat(offsets[:-1][texts] - cuts[:-1], n), cuts


def fit_chain(rows: TrainingRows, passes: int = 12, rate: float = 0.5) -> Chain:
    """Train by stochastic gradient ascent on the likelihood of the token labels. Without both classes nothing is toxic."""
    weights, transitions = np.zeros(_CELLS), np.zeros((2, 2))
    if len(np.unique(rows.labels)) < 2:
        return Chain(weights.astype(np.float32), transitions, np.array([0.0, 0.0, 0.0, -10.0]))
    parts = []
    for part in ragged.slices(rows.texts):
        words = ragged.words(part, _IN_WORD)
        parts.append((word_features(part, words), words.offsets))
    offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(o) for _, o in parts]))])
    features = np.concatenate([f for f, _ in parts])
    rng = np.random.default_rng(1)
    # the score is fitted on texts the chain has not seen, or it would trust words learned by heart
    texts = rng.permutation(len(rows.labels))
    judged, learned = texts[: len(texts) // 4], texts[len(texts) // 4 :]
    tags = token_labels(features, offsets, rows.labels, learned)
    squares, turn_squares = np.full(_CELLS, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(passes):
        rng.shuffle(learned)
        for batch in np.array_split(learned, max(1, len(learned) // 250)):
            at, cuts = _rows_of(offsets, batch)
            own, y = features[at], tags[at].astype(float)
            p, ahead, back = marginals(weights[own].sum(axis=1), cuts, transitions)
            slope = np.bincount(own.ravel(), weights=np.repeat(y - p, own.shape[1]), minlength=_CELLS) - 1e-3 * weights
            squares += slope**2
            weights += rate * slope / np.sqrt(squares)
            follows = np.flatnonzero(~_starts(cuts))
            left = np.stack([np.zeros(len(follows)), ahead[follows - 1]])
            right = np.stack([np.zeros(len(follows)), back[follows]])
            joint = left[:, None] + transitions[:, :, None] + right[None]
            joint = np.exp(joint - joint.max(axis=(0, 1)))
            seen = np.bincount((2 * y[follows - 1] + y[follows]).astype(int), minlength=4).reshape(2, 2)
            turn = seen - (joint / joint.sum(axis=(0, 1))).sum(axis=2)
            turn_squares += turn**2
            transitions += 0.1 * turn / np.sqrt(turn_squares)
    at, cuts = _rows_of(offsets, judged)
    p, _, _ = marginals(weights[features[at]].sum(axis=1), cuts, transitions)
    score = fit_logistic(document_features(p, cuts), rows.labels[judged], rows.weights[judged])
    return Chain(weights.astype(np.float32), transitions, score)


def _spans(part: ragged.Slice, words: ragged.Words, p: np.ndarray) -> pa.Array:
    """Character ranges of runs of words that are more likely toxic than not."""
    toxic = p >= 0.5
    first = _starts(words.offsets)
    begins = np.flatnonzero(toxic & (first | ~np.concatenate([[False], toxic[:-1]])))
    ends = np.flatnonzero(toxic & np.concatenate([first[1:] | ~toxic[1:], [True]])) if len(toxic) else begins
    characters = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
    base = characters[part.offsets[:-1]]
    text = np.searchsorted(words.offsets, begins, side="right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(characters[words.starts[begins]] - base[text]), pa.array(characters[words.ends[ends]] - base[text])], ["start", "end"]
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, words.offsets), pa.int32()), spans)


def _scored(texts: pa.Array, chain: Chain) -> Iterator[tuple[ragged.Slice, ragged.Words, np.ndarray, np.ndarray]]:
    """For each slice of texts: its words, their marginals and the texts' scores."""
    for part in ragged.slices(texts):
        words = ragged.words(part, _IN_WORD)
        emissions = chain.features[word_features(part, words)].sum(axis=1, dtype=np.float64)
        p, _, _ = marginals(emissions, words.offsets, chain.transitions)
        logit = document_features(p, words.offsets) @ chain.score[:-1] + chain.score[-1]
        yield part, words, p, 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def score_texts(docs: DataFrame, chain: Chain) -> DataFrame:
    """(doc_id, score, spans) for every row of `docs`: the score from 0 to 1 and character offsets of toxic passages.

    Null and empty texts get the score of a text without toxic words.
    """

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words, p, scores in _scored(batch.column(1), chain):
                ids = batch.column(0).slice(part.first, len(scores))
                yield pa.RecordBatch.from_arrays([ids, pa.array(scores), _spans(part, words, p).cast(SPAN_TYPE)], ["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tag, "doc_id long, score double, spans array<struct<start:long,end:long>>"
    )


def fitted_chain(docs: DataFrame, labels: DataFrame) -> Chain:
    """The chain for `labels.toxic`, fitted on rows that are not held out."""
    return fit_chain(training_rows(docs, labels, "toxic", FOLDS, FOLD, PER_CLASS))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (score of 0.3 or more) and the toxic spans."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_texts(docs, fitted_chain(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id", held_out(FOLDS, FOLD).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans"
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that score below the threshold, with all their columns."""
    chain = fitted_chain(docs, labels)

    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _, scores in _scored(batch.column(at), chain):
                yield batch.slice(part.first, len(scores)).filter(pa.array(scores < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)

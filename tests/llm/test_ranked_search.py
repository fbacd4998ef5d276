"""Ranked documents against a plain computation of every score."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from activity_analytics.llm import ragged, ranked_search
from tests.llm.conftest import odd_texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def all_scores(docs, items, most=10):
    """(item_id, rank, doc_id, score) from every pair of item and document."""
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in held:
            m = 100 - 75 + 75 * sum(counts.values()) * n_docs // n_terms
            score = 0
            for term in terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in c for _, c in held) + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out, key=str)


def made_up(seed, n_docs=150, n_items=12):
    rng = random.Random(seed)
    vocabulary = ["the", "ÉTÉ", "漢字", "É", "é", *(f"W{i}" for i in range(80))]
    common = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, " ".join(rng.choices(vocabulary, common, k=rng.choice([1, 2, 30, 200])))) for i in range(n_docs)]
    # copies tie with each other
    docs += [(1000 + i, docs[7][1]) for i in range(30)]
    return docs, [(i, ", ".join(rng.choices(vocabulary, k=rng.choice([1, 5, 40])))) for i in range(n_items)]


def ranked(spark, docs, items, **options):
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = ranked_search.ranked_documents(docs, spark.createDataFrame(items, "item_id long, text string"), **options)
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_equals_all_scores(spark):
    docs, items = made_up(1)
    assert ranked(spark, docs, items) == all_scores(docs, items)


def test_small_tiles_and_several_passes(spark, monkeypatch):
    for name, size in {"DOC_TILE": 7, "TERM_TILE": 5, "QUERY_TILE": 3, "QUERY_BYTES": 200}.items():
        monkeypatch.setattr(ranked_search, name, size)
    docs, items = made_up(2)
    assert ranked(spark, docs, items, most=4) == all_scores(docs, items, most=4)


def test_products_beyond_double_precision():
    rng = np.random.default_rng(0)
    impact = rng.integers(0, ranked_search.FULL_IMPACT, (3, 50))
    weights = rng.integers(0, 10**11, (50, 4))
    exact = impact.astype(object) @ weights.astype(object)
    assert (ranked_search.tile_scores(impact.astype(np.float64), weights) == exact).all()


def test_long_text_in_pieces(monkeypatch):
    monkeypatch.setattr(ragged, "SLICE_BYTES", 64)
    text = " ".join(f"word{i % 50}" for i in range(5000)) + " " + "x" * 1000 + " end"
    vocabulary, _ = ranked_search.query_terms(["word3 word7 end", "x" * 1000])
    (part,) = ragged.slices(pa.array([text]))
    assert len(list(ragged.pieces(part, ranked_search.IN_TERM, 64))) > 100
    monkeypatch.setattr(ranked_search.ragged.pieces, "__defaults__", (ragged.NOT_SPACE, 64))
    length, _, _, counts = ranked_search._term_counts(part, vocabulary)
    assert length.tolist() == [5002] and sorted(counts.tolist()) == [1, 1, 100, 100]


def test_odd_rows(documents):
    rows = odd_texts("one two three")
    items = documents([(1, "two three", "a"), (1, "two three", "a"), (2, None, "a"), (3, "!", "a"), (None, "two", "a"), (4, "漢字 É", "a")])
    items = items.withColumnRenamed("doc_id", "item_id").withColumn("term", F.lit(1))
    got = ranked_search.ranked_documents(documents(rows).withColumn("rank", F.lit(0)).withColumn("terms", F.lit(0)), items).collect()
    expected = all_scores([r[:2] for r in rows], [(1, "two three"), (None, "two"), (4, "漢字 É")])
    assert sorted((tuple(r) for r in got), key=str) == expected


@pytest.mark.parametrize("empty", ["docs", "items", "both"])
def test_empty_tables(spark, empty):
    docs = [] if empty != "items" else [(1, "one")]
    items = [] if empty != "docs" else [(1, "one")]
    assert ranked(spark, docs, items) == []

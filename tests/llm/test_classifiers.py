"""Marginals of the chain against a sum over all taggings, and scores of odd rows without labels."""

import itertools

import numpy as np

from activity_analytics.llm import quality, toxicity
from tests.llm.conftest import odd_texts


def test_marginals_equal_sum_over_all_taggings():
    rng = np.random.default_rng(1)
    emissions, turns, offsets = rng.normal(size=9), rng.normal(size=(2, 2)), np.array([0, 4, 4, 5, 9])
    got, _, _ = toxicity.marginals(emissions, offsets, turns)
    for start, end in itertools.pairwise(offsets):
        total, toxic = 0.0, np.zeros(end - start)
        for tags in itertools.product((0, 1), repeat=int(end - start)):
            weight = np.exp(np.dot(tags, emissions[start:end]) + sum(turns[a, b] for a, b in itertools.pairwise(tags)))
            total, toxic = total + weight, toxic + weight * np.array(tags)
        assert np.allclose(got[start:end], toxic / total)


def test_odd_rows_without_labels(spark, documents):
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    df = documents(odd_texts("a text"))
    assert toxicity.without_toxic(df, labels).count() == df.count()
    model = quality.Vectors(np.zeros(1 << 17, np.float32), 0.0)
    assert {r["score"] for r in quality.score_texts(df, model).collect()} == {0.5}

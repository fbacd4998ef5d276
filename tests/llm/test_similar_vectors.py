"""Links between vectors against a comparison of all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from activity_analytics.llm.vector_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>"


def compare_all(rows, least=0.9):
    links = {}
    for i, (_, x) in enumerate(rows):
        links[i] = set()
        for j, (_, y) in enumerate(rows):
            usable = all(v and all(c is not None and math.isfinite(c) for c in v) and any(v) for v in (x, y))
            if i != j and usable and len(x) == len(y) and np.dot(x, y) / (np.linalg.norm(x) * np.linalg.norm(y)) >= least:
                links[i].add(j)
    return links


def test_links_and_components(spark):
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(150):
        base = rng.normal(size=64)
        for _ in range(int(rng.choice([1, 1, 3]))):
            rows.append((len(rows), (base + rng.normal(size=64) * rng.choice([0, 0.2, 0.3])).astype(np.float32).tolist()))
    expected = compare_all(rows)
    got = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).withColumn("class", F.lit(1))).collect()}
    found, wanted = sum(r["n_links"] for r in got.values()), sum(map(len, expected.values()))
    assert len(got) == len(rows) and wanted > 50
    assert 0.97 * wanted <= found <= wanted
    assert all(got[i]["n_links"] <= len(links) for i, links in expected.items())
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) and r["component_id"] <= r["vec_id"] for r in got.values())


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (2, [2.0, 4.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [1.0, None])]
    rows += [(7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (9, [1.0, 2.0, 0.0]), (None, [1.0, 2.0]), (10, [-1.0, -2.0])]
    got = sorted((tuple(r) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    expected = [(1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False), (None, 3, 1, False)]
    expected += [(i, 0, i, True) for i in range(3, 11)]
    assert got == sorted(expected, key=str)
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []

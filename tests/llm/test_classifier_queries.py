"""Toxicity and quality as whole queries: held-out accuracy, labels that must not leak, and tables without rows."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from activity_analytics.llm.quality import quality_of_documents
from activity_analytics.llm.toxicity import toxic_documents

QUERIES = [(toxic_documents, 4, 2), (quality_of_documents, 5, 0)]
DOCUMENTS, LABELS = "doc_id long, text string", "doc_id long, quality int, toxic int"


def is_held_out(doc_id, folds, fold):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == fold


def made_up_tables(n=600):
    """Invented sentences; every third one holds words that only rows with label 1 use."""
    rng = random.Random(8)
    plain = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    marked = ["".join(rng.choices("qrstuvwxyz", k=6)) for _ in range(12)]
    docs, labels = [], []
    for i in range(n):
        words, label = rng.choices(plain, k=30), int(i % 3 == 0)
        if label:
            at = rng.randrange(25)
            words[at : at + 5] = rng.choices(marked, k=5)
        docs.append((i, " ".join(words)))
        labels.append((i, label, label))
    return docs + [(n, None), (n + 1, ""), (None, "no id"), (0, docs[0][1])], labels


def write(spark, folder, docs, labels):
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize(("query", "folds", "fold"), QUERIES)
def test_held_out_rows(spark, scratch, query, folds, fold):
    docs, labels = made_up_tables()
    rows = query(spark, write(spark, f"{scratch}/given", docs, labels)).select("doc_id", "held_out", "score", "predicted").collect()
    assert sorted(str(r["doc_id"]) for r in rows) == sorted(str(i) for i, _ in docs)
    assert all(r["held_out"] == is_held_out(r["doc_id"], folds, fold) for r in rows)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    truth = {i: value for i, value, _ in labels}
    judged = [r["predicted"] == truth[r["doc_id"]] for r in rows if r["held_out"] and r["doc_id"] in truth]
    assert len(judged) > 80 and sum(judged) >= 0.95 * len(judged)

    # turning the labels of held-out rows around changes no score
    turned = [(i, 1 - q, 1 - t) if is_held_out(i, folds, fold) else (i, q, t) for i, q, t in labels]
    again = query(spark, write(spark, f"{scratch}/turned", docs, turned)).select("doc_id", "held_out", "score", "predicted").collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


@pytest.mark.parametrize(("query", "folds", "fold"), QUERIES)
def test_tables_without_rows(spark, scratch, query, folds, fold):
    assert query(spark, write(spark, f"{scratch}/empty", [], [])).count() == 0
    unlabelled = query(spark, write(spark, f"{scratch}/unlabelled", [(1, "a text"), (2, None)], []))
    assert unlabelled.where(F.col("score").between(0, 1)).count() == 2

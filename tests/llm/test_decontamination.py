"""Benchmark windows in documents against a plain scan of every position."""

import hashlib
import re

from pyspark.sql import functions as F

from activity_analytics.llm import decontamination
from tests.llm.conftest import odd_texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def scanned(docs, items, size=13, percent=5):
    windows = {}
    for item_id, text in items:
        own = words(text)
        for i in range(max(1, len(own) - size + 1) if own else 0):
            windows.setdefault(tuple(own[i : i + size]), set()).add(item_id)
    lengths = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if (ids := windows.get(tuple(own[i : i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= ids
        names = sorted(str(i) for i in found if i is not None)
        digest = hashlib.sha256(",".join(names).encode()).hexdigest()
        out.append((doc_id, len(own), len(hit), len(names), digest, bool(hit) and 100 * len(hit) >= percent * len(own)))
    return sorted(out, key=str)


def result(df):
    return sorted((tuple(r)[:6] for r in df.collect()), key=str)


def test_given_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()
    got = result(decontamination.contaminated_documents(spark, folder))
    assert got == scanned(docs, items)
    assert any(r[5] for r in got)


def test_odd_rows_and_several_passes(spark, documents, monkeypatch):
    long_item = "Une Élève alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi"
    items = [(1, long_item), (2, "two words"), (3, ""), (4, None), (None, "no id"), (5, "É"), (6, "word word"), (2, "two words")]
    docs = odd_texts(f"before {long_item.upper()} after") + [(8, f"x {long_item} y two, words NO-ID", "a"), (9, "é É", "a")]
    items_df = spark.createDataFrame(items, "item_id long, text string").withColumn("window", F.lit(0))
    df = documents(docs).withColumn("words", F.lit(1)).withColumn("probe", F.lit(1))
    expected = scanned([r[:2] for r in docs], items)
    assert result(decontamination.contamination(df, items_df)) == expected
    monkeypatch.setattr(decontamination, "WINDOWS_PER_PASS", 3)
    assert result(decontamination.contamination(df, items_df)) == expected
    kept = decontamination.without_contaminated(df, items_df)
    assert kept.columns == df.columns
    assert kept.count() == sum(not r[5] for r in expected)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(documents([]), items).collect() == []
    assert result(decontamination.contamination(documents([(1, "a b", "a")]), items)) == scanned([(1, "a b")], [])

"""Fingerprints: equal for copies, alike for edited copies, different for other texts."""

import random
import re

from pyspark.sql import functions as F

from activity_analytics.llm import lexicon_fingerprints as fp
from tests.llm.conftest import odd_texts


def rows_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_lexicon_band(spark):
    texts = [f"common Word{i % 5} once{i} Word{i % 5}" for i in range(100)] + [None, " - "]
    words = {r["word"] for r in fp.lexicon(rows_of(spark, texts), 0.7, 4.0).collect()}
    assert words == {f"word{i}" for i in range(5)}


def test_words_decide(spark):
    texts = ["b a c", "C, a; B a", "a b", "zzz", "ZZZ", "zzz"]
    words = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "word string, subsets long")
    found = [r["fingerprint"] for r in fp.fingerprints(rows_of(spark, texts), words).orderBy("doc_id").collect()]
    assert found[0] == found[1] != found[2]
    # the first subset holds a and c, the second b and c
    first, second = ([f.split(",")[k] for f in found[:3]] for k in (1, 2))
    assert first[0] == first[1] != first[2] and second[0] != second[2] and not any(found[0].split(",")[3:])
    # without lexicon words only equal texts agree
    assert found[3] == found[5] != found[4]


def test_edited_copies_are_alike(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(2000)]
    texts = [rng.choices(vocabulary, k=150) for _ in range(200)]
    edited = [t[:75] + other[:75] for t, other in zip(texts, texts[1:] + texts[:1], strict=True)]
    light = [["new"] + t[1:] for t in texts]
    df = rows_of(spark, [" ".join(t) for t in texts])
    words = fp.lexicon(df).cache()
    prints = [
        fp.fingerprints(rows_of(spark, [" ".join(t) for t in version]), words).select("doc_id", F.col("fingerprint").alias(name))
        for name, version in [("own", texts), ("half", edited), ("light", light), ("other", texts[1:] + texts[:1]), ("copy", texts)]
    ]
    joined = prints[0]
    for more in prints[1:]:
        joined = joined.join(more, "doc_id")
    half, light, other, copy = joined.select(*(F.avg(fp.likeness(F.col("own"), F.col(c))) for c in ("half", "light", "other", "copy"))).first()
    assert copy == 1 and light > 0.9 and 0.1 < half < light and other < half / 3


def test_odd_rows(documents):
    rows = odd_texts("one two three")
    df = documents(rows).withColumn("word", F.lit("clash")).withColumn("copies", F.lit(1))
    got = fp.fingerprints(df, fp.lexicon(df)).collect()
    assert sorted(str((r["doc_id"], r["n_chars"])) for r in got) == sorted(str((i, len(t or ""))) for i, t, _ in rows)
    assert all(re.fullmatch("[0-9a-f]{16}(,([0-9a-f]{4})?){32}", r["fingerprint"]) for r in got)
    assert len({r["fingerprint"] for r in got if r["n_chars"] == 0}) == 1
    assert len({r["fingerprint"] for r in got if r["n_chars"] == 13}) == 1


def test_empty_table(spark):
    df = rows_of(spark, ["a"]).limit(0)
    assert fp.fingerprints(df, fp.lexicon(df)).collect() == []

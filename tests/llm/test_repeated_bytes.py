"""Removal of repeated strings against a dictionary of all windows."""

import hashlib
import random
from collections import Counter

import numpy as np

from activity_analytics.llm import suffix_dedup
from tests.llm.conftest import odd_texts


def by_dictionary(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        covered = np.zeros(len(text) + 2, dtype=bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                covered[i + 1 : i + 1 + length] = True
        kept = bytes(b for b, c in zip(text, covered[1:], strict=False) if not c)
        spans = int((covered[1:] & ~covered[:-1]).sum())
        out.append((doc_id, len(text), int(covered.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def result(df):
    return sorted(((r[0], r[1], r[2], r[3], hashlib.sha256(bytes(r[4])).hexdigest()) for r in df.collect()), key=str)


def test_given_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted((tuple(r) for r in suffix_dedup.repeated_bytes(spark, folder).collect()), key=str)
    assert got == by_dictionary(rows, 200)


def test_short_windows(spark):
    rng = random.Random(6)
    pool = ["".join(rng.choices("abé ", k=rng.randint(5, 60))) for _ in range(30)]
    rows = [(i, "".join(rng.choices(pool + ["ab" * 20], k=rng.randint(0, 6))) + rng.choice("xyz")) for i in range(150)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert result(suffix_dedup.without_repeats(df, length=20, anchor=12)) == by_dictionary(rows, 20)
    assert result(suffix_dedup.without_repeats(df, length=20, anchor=12, most_runs=3)) == by_dictionary(rows, 20)


def test_a_common_footer_does_not_gather_in_one_place(spark):
    rng = random.Random(7)
    footer = "".join(rng.choices("abcdefgh ", k=150))
    rows = [(i, "".join(rng.choices("ijklmnop ", k=300)) + footer + "".join(rng.choices("ijklmnop ", k=300))) for i in range(100)]
    rows += [(100 + i, text) for i, text in rows[:5]]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    tables = suffix_dedup._repeated_anchors(df, 200, 128, 50)
    gathered = Counter(r["anchor"] for r in suffix_dedup._runs_of(df, *tables, 200, 128).select("anchor").collect())
    assert max(gathered.values()) <= 50
    assert result(suffix_dedup.without_repeats(df, most_runs=50)) == by_dictionary(rows, 200)


def test_odd_rows(documents):
    rows = odd_texts("short")[:8] + [(5, "word " * 300, "a"), (6, "x" * 900, "b"), (8, "y" * 200, "b"), (9, "z" * 201, "b")]
    got = result(suffix_dedup.without_repeats(documents(rows)))
    assert got == by_dictionary([r[:2] for r in rows], 200)
    assert suffix_dedup.without_repeats(documents([])).collect() == []


def test_repeated_suffixes():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    starts = np.arange(2900)
    groups = np.sort(rng.integers(0, 7, 2900))
    seen = Counter((g, data[s : s + 9].tobytes()) for g, s in zip(groups, starts, strict=True))
    expected = [seen[g, data[s : s + 9].tobytes()] > 1 for g, s in zip(groups, starts, strict=True)]
    assert suffix_dedup.repeated_suffixes(data, starts, groups, 9).tolist() == expected


def test_equal_hashes_of_other_bytes_are_no_repeats():
    data, start = b"abcabcabdxyz", np.array([0, 3, 6, 9])
    again, first = suffix_dedup._seen_again(data, np.array([7, 7, 7, 8]), start, start + 3)
    assert again.tolist() == [True, True, False, False] and first.tolist() == [0, 3]
    again, _ = suffix_dedup._seen_again(data, np.array([7, 5, 7, 8]), start, start + 3)
    assert not again.any()

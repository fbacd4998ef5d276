"""Source budgets against a plain water level, and the promises of shards."""

import math
import re
import zlib

import pytest
from pyspark.sql import functions as F

from activity_analytics.llm import mixing, sharding
from tests.llm.conftest import odd_texts


def targets_by_rounds(sizes, weights=(1, 2, 3), most=3):
    """Share by weight, cut what is above the limit, and share that again until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed = {}
    while True:
        free = [s for s in order if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: most * sizes[s] for s in over}


def check_mix(rows, got):
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    expected = targets_by_rounds(sizes)
    assert sorted(r["source_size"] for r in got) == sorted(sizes[s] for _, _, s in rows)
    by_target = {}
    for r in got:
        assert 0 <= r["taken"] <= 3 * r["size"]
        by_target.setdefault((r["source_size"], r["target"]), []).append(r["taken"])
    assert math.isclose(sum(expected.values()), sum(sizes.values()))
    for (size, target), taken in by_target.items():
        same = [s for s in sizes if sizes[s] == size and math.isclose(expected[s], target)]
        assert same and abs(sum(taken) - len(same) * target) <= len(same)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_mix_of_given_tables(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text", "source").collect()
    first, again = (mixing.mix_documents(spark, f"{data_root}/{folder}").collect() for _ in range(2))
    check_mix(rows, first)
    assert sorted(first) == sorted(again)


def test_mix_of_odd_rows(documents):
    rows = odd_texts("some words of a text") + [(10, "", "d"), (11, None, "d")]
    df = documents(rows).withColumn("target", F.lit("clash")).withColumn("size", F.lit(1))
    check_mix(rows, mixing.mix_sources(df).collect())
    mixed = mixing.mixed_documents(df)
    assert mixed.columns == df.columns
    assert {r["doc_id"] for r in mixed.collect()} <= {r[0] for r in rows}
    assert mixing.mix_sources(documents([])).collect() == []
    assert mixing.mixed_documents(documents([])).collect() == []


def test_mixed_documents_meet_targets(documents):
    rows = [(i, "word " * (1 + i % 7), f"s{i % 3}") for i in range(600)]
    df = documents(rows)
    targets = {r["source_size"]: r["target"] for r in mixing.mix_sources(df).collect()}
    sizes = df.groupBy("source").agg(F.sum(mixing.word_count(F.col("text")))).collect()
    taken = dict(map(tuple, mixing.mixed_documents(df).groupBy("source").agg(F.sum(mixing.word_count(F.col("text")))).collect()))
    assert all(abs(taken[s] - targets[n]) <= 7 for s, n in sizes)


def test_mixed_documents_with_clashing_columns(documents):
    rows = [(i, "word " * (1 + i % 7), f"s{i % 3}") for i in range(90)]
    df = documents(rows)
    clashing = df
    for name in ("epochs", "last_key", "copy", "range", "key", "cut_source"):
        clashing = clashing.withColumn(name, F.lit("own"))
    mixed = mixing.mixed_documents(clashing)
    assert mixed.columns == clashing.columns and {r["epochs"] for r in mixed.collect()} == {"own"}
    assert sorted(r["doc_id"] for r in mixed.collect()) == sorted(r["doc_id"] for r in mixing.mixed_documents(df).collect())


def test_shards_of_given_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = dict(map(tuple, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()))
    got = sharding.shard_documents(spark, folder).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(texts)
    loads = [0] * 16
    for r in got:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        loads[r["shard"]] += r["size"]
    assert max(loads) - min(loads) <= 0.02 * sum(loads) / 16
    for shard in range(16):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_slot_table_is_edited_not_rebuilt(spark, documents, tmp_path):
    docs = documents([(i, "t" * (i % 50), "a") for i in range(3000)])
    path = str(tmp_path / "slots")
    sizes = sharding.slot_sizes(docs)
    sharding.write_slot_table(sharding.assign_slots(sizes, 4), path)
    first = sharding.latest_slot_table(spark, path)
    old = {r["slot"]: r["shard"] for r in first.collect()}
    sharding.write_slot_table(sharding.assign_slots(sizes, 5, previous=first), path)
    table = sharding.latest_slot_table(spark, path).collect()
    assert {r["version"] for r in table} == {2} and len(table) == sharding.SLOTS
    moved = [r["bytes"] for r in table if r["shard"] != old[r["slot"]]]
    assert sum(moved) <= 0.22 * sum(r["bytes"] for r in table)
    loads = [sum(r["bytes"] for r in table if r["shard"] == s) for s in range(5)]
    assert max(loads) <= 1.02 * sum(loads) / 5


def test_shards_of_odd_rows(documents):
    df = documents(odd_texts("text")).withColumn("shard", F.lit("clash")).withColumn("slot", F.lit(1))
    got = sharding.sharded(df, 3)
    assert got.count() == df.count() and {r["shard"] for r in got.collect()} <= {0, 1, 2}
    assert sharding.sharded(documents([]), 3).collect() == []

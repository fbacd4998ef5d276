"""Near-duplicate groups against a comparison of all pairs."""

import random
import re
import uuid

import numpy as np
from pyspark.sql import functions as F

from activity_analytics.llm import components as graph
from activity_analytics.llm import jaccard_join, stored
from activity_analytics.llm.components import components
from tests.llm.conftest import odd_texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def all_pairs_groups(rows, size, percent):
    """Sorted (doc_id, set size, smallest linked doc_id), by comparing every pair of rows."""
    sets = [shingle_set(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = []
    for (doc_id, _), own, g in zip(rows, sets, group, strict=True):
        ids = [r[0] for r, other in zip(rows, group, strict=True) if other == g and r[0] is not None]
        out.append((doc_id, len(own), min(ids, default=None)))
    return sorted(out, key=str)


def edited_copies(seed, n):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for _ in range(n):
        base = rng.choices(vocabulary, k=rng.choice([3, 5, 40, 200]))
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = [rng.choice(vocabulary) if rng.random() < 0.02 else w for w in base]
            rows.append((len(rows), " ".join(copy)))
    return rows


def test_groups_equal_all_pairs(spark):
    rows = edited_copies(3, 60)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for size, percent in [(4, 85), (5, 80), (2, 60)]:
        got = jaccard_join.near_duplicate_groups(df, size, percent).collect()
        assert sorted((tuple(r) for r in got), key=str) == all_pairs_groups(rows, size, percent)


def test_large_cluster_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 400)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(f"new{rng.random()}" if rng.random() < 0.02 else w for w in base)) for i in range(40)]
    got = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert sorted((tuple(r) for r in got), key=str) == all_pairs_groups(rows, 4, 85)


def test_odd_rows(documents):
    rows = odd_texts("one two three four five six seven eight")
    df = documents(rows).withColumn("class", F.lit("clash")).withColumn("cluster", F.lit(1))
    got = jaccard_join.near_duplicate_groups(df).collect()
    assert sorted((tuple(r) for r in got), key=str) == all_pairs_groups([r[:2] for r in rows], 5, 80)


def test_empty_table(documents):
    assert jaccard_join.near_duplicate_groups(documents([])).collect() == []


def all_similar(sets, percent):
    """Every similar pair, the later set first, by comparing all of them."""
    pairs = ((i, j, len(np.intersect1d(sets[i], sets[j], assume_unique=True))) for i in range(len(sets)) for j in range(i))
    return {(i, j) for i, j, n in pairs if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n)}


def test_connecting_pairs_connect_what_all_pairs_connect():
    rng = np.random.default_rng(1)
    sets = []
    for _ in range(40):
        base = rng.choice(500, rng.integers(1, 80), replace=False)
        sets += [np.unique(np.where(rng.random(len(base)) < 0.05, rng.integers(0, 500, len(base)), base)) for _ in range(3)]
    sets = sorted((s.astype(np.uint64) for s in sets), key=len)
    blocks = rng.integers(0, 2, len(sets))
    for percent in (50, 80, 85, 100):
        similar = all_similar(sets, percent)
        for known, limit in (None, 2_000_000), (None, 20), (blocks, 2_000_000), (blocks, 20):
            expected = np.array(sorted(p for p in similar if known is None or known[p[0]] != known[p[1]])).reshape(-1, 2)
            links = jaccard_join.connecting_pairs(sets, percent, known, limit)
            assert set(map(tuple, links.tolist())) <= set(map(tuple, expected.tolist()))
            used, group = jaccard_join._spanning(len(sets), links)
            assert len(used) == len(links)
            assert (group[expected[:, 0]] == group[expected[:, 1]]).all()


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(100)] + [(200, 300), (300, 250), (400, 400)]
    got = {tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(1, 101)} | {(250, 200), (300, 200)}


def test_small_graphs_take_one_pass(spark, monkeypatch):
    """Each round leaves the driver a dozen shuffles to keep track of."""
    tables = []
    monkeypatch.setattr(graph, "stored", lambda df, name: tables.append(stored.stored(df, name)) or tables[-1])
    edges = [(i, i + 1) for i in range(100)]
    assert components(spark.createDataFrame(edges, "a long, b long")).count() == 100
    assert len(tables) == 1


def test_components_spread_over_many_tasks(spark, monkeypatch):
    """Contracting a few edges at a time and apart from each other changes no component."""
    monkeypatch.setattr(graph, "MOST_EDGES", 8)
    rng = np.random.default_rng(5)
    edges = rng.integers(0, 400, (300, 2)) * 3 - 500
    _, root = jaccard_join._spanning(1200, edges + 500)
    least = {}
    for node in np.unique(edges + 500).tolist():
        least.setdefault(root[node], node - 500)
    expected = {(node - 500, least[root[node]]) for node in np.unique(edges + 500).tolist() if least[root[node]] != node - 500}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = components(spark.createDataFrame(edges.tolist(), "a long, b long")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_few_connections_among_many_near_copies():
    """Copies just around the threshold meet in many pairs, but only one link per set is listed."""
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 50, 150)
    sets = []
    for _ in range(300):
        own = base.copy()
        own[rng.integers(0, 150, 8)] = rng.integers(0, 1 << 50, 8)
        sets.append(np.unique(own))
    sets.sort(key=len)
    sizes = np.array([len(s) for s in sets])
    lengths = jaccard_join.prefix_length(sizes, 80)
    place = np.concatenate([np.arange(n) for n in lengths])
    token = np.concatenate([s[:n] for s, n in zip(sets, lengths, strict=True)]).astype(np.int64)
    ranges = np.stack([jaccard_join.range_counts(s.astype(np.uint64)) for s in sets])
    pairs = jaccard_join._meeting(token, np.repeat(np.arange(300), lengths), place, sizes, 80)
    links = jaccard_join.connections(pairs, ranges, np.arange(300), 80, limit=1000)
    similar = np.array(sorted(all_similar(sets, 80)))
    assert len(similar) > 3000 and len(links) < 300
    _, group = jaccard_join._spanning(300, links)
    assert (group[similar[:, 0]] == group[similar[:, 1]]).all()


def test_pages_of_one_template_do_not_meet():
    """The template is common, so pages with a fifth of their own text share no shingle of the short prefix."""
    own, template = np.arange(40), 10_000 + np.arange(150)
    pages = [np.concatenate([own + 100 * i, template]).astype(np.uint64) for i in range(60)]
    sizes = np.full(60, 190)
    n = jaccard_join.prefix_length(190, 80)
    token = np.concatenate([p[:n] for p in pages]).astype(np.int64)
    pairs = jaccard_join._meeting(token, np.repeat(np.arange(60), n), np.tile(np.arange(n), 60), sizes, 80)
    assert sum(len(x) for x, _ in pairs) == 0


def test_similar_sets_have_a_part_in_common():
    rng = np.random.default_rng(4)
    for percent in (50, 80, 85, 100):
        for n in (1, 2, 7, 16, 33, 150, 1000):
            for _ in range(20):
                union = np.unique(rng.integers(0, 1 << 62, n).astype(np.uint64))
                lost = rng.permutation(n)[: n * (100 - percent) // 100]
                cut = rng.integers(0, len(lost) + 1)
                names = [jaccard_join.part_names(np.delete(union, part), percent) for part in (lost[:cut], lost[cut:])]
                assert len(np.intersect1d(*names))


def test_long_texts_that_share_some_shingles_are_not_compared_block_by_block(spark, monkeypatch):
    """Each text goes to as many tasks as its cluster has blocks, so a cluster of unlike texts must fall apart."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 4000)
    rng = random.Random(6)
    phrases = [" ".join(f"w{rng.randrange(5000)}" for _ in range(8)) for _ in range(2000)]
    rows = [(i, " ".join(rng.choices(phrases, k=400))) for i in range(30)]
    rows.append((30, rows[7][1] + " and one more"))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    tables, stored = {}, jaccard_join.stored
    monkeypatch.setattr(jaccard_join, "stored", lambda df, name: tables.setdefault(name, stored(df, name)))
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicate_groups(df, 4, 85).collect()}
    assert got == {i: i for i in range(30)} | {30: 7}
    assert tables["blocks"].count() <= 2 * len(rows)


def test_more_ids_than_are_sent_to_every_task(spark, monkeypatch):
    rng = random.Random(5)
    rows = []
    for i in range(40):
        words = [f"w{rng.randrange(10_000)}" for _ in range(60)]
        rows += [(3 * i, " ".join(words)), (3 * i + 1, " ".join([*words, "more"])), (3 * i + 1, " ".join([*words, "more"]))]
    rows += [(200, "one of its kind"), (201, ""), (202, None), (None, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = sorted(jaccard_join.without_near_duplicates(docs).collect(), key=str)
    assert len(expected) == 43
    monkeypatch.setattr(jaccard_join, "MOST_SENT", 5)
    assert sorted(jaccard_join.without_near_duplicates(docs).collect(), key=str) == expected


def test_what_is_no_longer_read_is_deleted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "run_folder", lambda spark, name: f"{tmp_path}/{name}-{uuid.uuid4().hex}")
    rows = [(i, " ".join(f"w{i // 2}-{k}" for k in range(40))) for i in range(20)]
    got = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in got.collect()} == set(range(0, 20, 2))
    left = {path.name.rsplit("-", 1)[0] for path in tmp_path.iterdir()}
    assert "classes-without-prefix" in left and not left & {"signatures", "shingle-classes"}

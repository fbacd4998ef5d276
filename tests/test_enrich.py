"""Languages, bots, fork networks, estimates and fetch audits against plain computations."""

import json
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F

from activity_analytics.operators.forks import fork_networks
from activity_analytics.plans import enrich, estimates, ingest
from tests.helpers import as_rows, spark_rows
from tests.test_staging import _staged_frame


def test_primary_language_matches_pandas(spark, data_root):
    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        pdf = spark.read.parquet(f"{folder}/repo_languages.parquet").toPandas()
        expected = []
        for repo, g in pdf.groupby("repo_name"):
            latest = g[g["fetched_at"] == g["fetched_at"].max()].drop_duplicates()
            latest = latest[latest["language"].notna()]
            sums = defaultdict(int)
            for r in latest.itertuples():
                sums[r.language.lower()] += int(r.byte_count)
            ranked = sorted(sums.items(), key=lambda kv: (-kv[1], kv[0]))
            expected.append((repo, ranked[0][0] if ranked else None, ranked[0][1] if ranked else None,
                             sum(sums.values()), [k for k, _ in ranked]))
        assert spark_rows(enrich.repo_primary_language(spark, folder)) == as_rows(expected)


def _login(text):
    v = json.loads(text).get("login")
    return v if isinstance(v, str) else None


def test_bot_share_and_exclusion(spark, sf001):
    pdf = _staged_frame(spark, sf001)
    flags = spark.read.parquet(f"{sf001}/account_flags.parquet").toPandas()
    bots = set(flags[flags["is_bot"]]["login"])
    pdf["login"] = pdf["actor"].map(_login)
    pdf["bot"] = pdf["login"].map(lambda l: l is not None and (l.lower().endswith("[bot]") or l in bots))
    per_day = pdf.groupby("day").agg(events=("bot", "size"), bot_events=("bot", "sum"))
    expected = [(d, int(r.events), int(r.bot_events), r.bot_events / r.events) for d, r in per_day.iterrows()]
    assert spark_rows(enrich.bot_share_per_day(spark, sf001)) == as_rows(expected)
    kept = enrich.exclude_bot_activity(spark, sf001)
    assert kept.count() == int((~pdf["bot"]).sum())


def test_bot_classifier_held_out_balanced_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = enrich.bot_account_classifier(spark, folder)
    flags = spark.read.parquet(f"{folder}/account_flags.parquet").filter(
        F.col("flagged_at") >= F.lit("2025-02-24").cast("timestamp")
    )
    joined = scores.join(flags.select("login", F.col("is_bot").alias("truth")), "login").toPandas()
    assert scores.filter((F.col("bot_score") < 0) | (F.col("bot_score") > 1)).count() == 0
    bots = joined[joined["truth"]]
    humans = joined[~joined["truth"]]
    balanced = (bots["is_bot"].mean() + (~humans["is_bot"]).mean()) / 2
    assert balanced >= 0.85, balanced


def _walk_roots(parent):
    """Root and depth per node by walking parents; a cycle is cut at its smallest name."""
    out = {}
    nodes = set(parent) | set(parent.values())
    for node in nodes:
        path, seen, cur = [node], {node}, node
        while cur in parent and parent[cur] not in seen:
            cur = parent[cur]
            path.append(cur)
            seen.add(cur)
        if cur in parent:
            cycle_start = path.index(parent[cur])
            cut = min(path[cycle_start:])
            depth = path.index(cut)
            out[node] = (cut, depth)
        else:
            out[node] = (cur, len(path) - 1)
    sizes = defaultdict(int)
    for root, _ in out.values():
        sizes[root] += 1
    return {n: (r, d, sizes[r]) for n, (r, d) in out.items()}


def test_fork_networks_match_walk(spark, sf001):
    got = {r.repo_name: (r.root, r.depth, r.network_size) for r in enrich.fork_network_roots(spark, sf001).collect()}
    pdf = _staged_frame(spark, sf001)
    forks = pdf[pdf["type"] == "ForkEvent"].sort_values(["created_at", "id", "repo_name"])
    parent = {}
    for r in forks.itertuples():
        url = json.loads(r.payload).get("forkee", {}).get("url")
        child = url.split("/repos/", 1)[1] if isinstance(url, str) and "/repos/" in url else ""
        if r.repo_name is None or not child or child == r.repo_name:
            continue
        parent.setdefault(child, r.repo_name)
    assert got == _walk_roots(parent)


def test_fork_networks_cut_cycles(spark):
    # Made-up edges: a two-cycle with a tail, a three-cycle, and a plain chain.
    edges = [("b", "a"), ("a", "b"), ("c", "b"), ("d", "c"), ("y", "x"), ("z", "y"), ("x", "z"), ("q", "p"), ("r", "q")]
    df = spark.createDataFrame(edges, "child string, parent string")
    got = {r.repo_name: (r.root, r.depth, r.network_size) for r in fork_networks(df).collect()}
    assert got == _walk_roots(dict(edges))


def test_estimates_within_bounds(spark, sf001):
    pdf = _staged_frame(spark, sf001)
    pdf["login"] = pdf["actor"].map(_login)
    exact = pdf[pdf["login"].notna()].groupby("day")["login"].nunique().to_dict()
    for r in estimates.approx_distinct_actors_per_day(spark, sf001).collect():
        assert abs(r.actors_estimate - exact[r.creation_date]) <= 0.05 * exact[r.creation_date]

    n = len(pdf)
    counts = pdf[pdf["repo_name"].notna()].groupby("repo_name").size()
    got = {r.repo_name: r.events_estimate for r in estimates.approx_heavy_hitter_repos(spark, sf001).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())

    pushes = pdf[pdf["type"] == "PushEvent"].copy()

    def listed(text):
        c = json.loads(text).get("commits")
        return len(c) if isinstance(c, list) else 0

    pushes["listed"] = pushes["payload"].map(listed)
    for r in estimates.approx_commits_per_push_quantiles(spark, sf001).collect():
        values = sorted(pushes[pushes["day"] == r.creation_date]["listed"])
        size = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * size) for k in ranks) <= 0.01 * size + 1


def test_fetch_audits(spark, sf001):
    hours = spark.read.parquet(f"{sf001}/archive_hours.parquet").toPandas()
    manifest = ingest.hourly_manifest(spark, sf001).toPandas()
    shards = {f.split("/")[0] for f in hours["file_name"]}
    assert len(manifest) == 24 * len(shards) * hours["archive_date"].nunique()
    fetched = set(hours[hours["http_status"] == 200]["file_name"])
    assert set(manifest[manifest["present"]]["file_name"]) == fetched
    status = ingest.fetch_status_by_hour(spark, sf001).toPandas().set_index("file_name")
    for name, g in hours.groupby("file_name"):
        last = g.sort_values("attempt").iloc[-1]
        assert status.loc[name, "attempts"] == g["attempt"].nunique()
        assert status.loc[name, "final_status"] == last["http_status"]
    audit = ingest.file_parse_audit(spark, sf001).toPandas()
    assert set(audit["file_name"]) == fetched
    assert (audit["complete"] == (audit["rejected_lines"] == 0)).all()


def test_top_forked_with_languages_is_the_enriched_top_list(spark, sf001):
    from activity_analytics.plans import reports

    top = reports.most_forked_per_day(spark, sf001)
    langs = enrich.repo_primary_language(spark, sf001)
    expected = top.join(langs, top["repo_forked"] == langs["repo_name"], "left").select(
        "creation_date", "repo_forked", "count", "primary_language", "languages"
    )
    assert spark_rows(enrich.top_forked_with_languages(spark, sf001)) == spark_rows(expected)


def test_language_activity_matches_pandas(spark, sf001):
    pdf = _staged_frame(spark, sf001)
    langs = {r.repo_name: r.primary_language for r in enrich.repo_primary_language(spark, sf001).collect()}
    pdf["lang"] = pdf["repo_name"].map(lambda n: langs.get(n) if n is not None else None)
    expected = []
    for (day, lang), g in pdf.groupby(["day", "lang"], dropna=False):
        expected.append((day, None if pd.isna(lang) else lang, len(g), g["repo_name"].dropna().nunique()))
    assert spark_rows(enrich.language_activity_per_day(spark, sf001)) == as_rows(expected)

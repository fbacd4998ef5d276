"""Activity views against plain pandas computations over the same staged events."""

import json
import os

import pandas as pd
import pytest

from activity_analytics.plans import activity, estimates, reports
from tests.helpers import as_rows, spark_rows
from tests.test_staging import _label, _staged_frame


def _get(text, *path, kind=str):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    for p in path:
        if not isinstance(v, dict) or p not in v:
            return None
        v = v[p]
    if kind is str:
        return v if isinstance(v, str) else None
    if kind == "number":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    return v


def _top10(rows, name_idx, count_idx):
    by_day = {}
    for r in rows:
        by_day.setdefault(r[0], []).append(r)
    out = []
    for day, rs in by_day.items():
        rs.sort(key=lambda r: (-r[count_idx], r[name_idx] is not None, r[name_idx] or ""))
        out.extend(rs[:10])
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


@pytest.fixture(scope="module")
def staged_pdf(spark, folder):
    return _staged_frame(spark, folder)


def _commits(pdf):
    rows = []
    for r in pdf[pdf["type"] == "PushEvent"].itertuples():
        commits = _get(r.payload, "commits", kind=None)
        if not isinstance(commits, list):
            continue
        for i, c in enumerate(commits):
            author = c.get("author") if isinstance(c, dict) else None
            name = author.get("name") if isinstance(author, dict) else None
            sha = c.get("sha") if isinstance(c, dict) else None
            dist = c.get("distinct") if isinstance(c, dict) else None
            rows.append((r.id, r.created_at, r.repo_name, i, sha if isinstance(sha, str) else None,
                         name if isinstance(name, str) else None, dist if isinstance(dist, bool) else None,
                         _get(r.actor, "display_login"), r.day))
    return rows


def test_unnest_and_author_rankings(spark, folder, staged_pdf):
    commits = _commits(staged_pdf)
    got = spark_rows(reports.unnest_commits(spark, folder))
    assert got == as_rows([c[:7] for c in commits])

    pushers = {}
    for c in commits:
        pushers[(c[8], c[7])] = pushers.get((c[8], c[7]), 0) + 1
    expected = _top10([(d, "Commit", p, n) for (d, p), n in pushers.items()], 2, 3)
    assert spark_rows(reports.top_pushers_per_day(spark, folder)) == as_rows(expected)

    shas = {}
    for c in commits:
        if c[4] is not None:
            shas.setdefault((c[8], c[5]), set()).add(c[4])
    expected = _top10([(d, a, len(s)) for (d, a), s in shas.items()], 1, 2)
    assert spark_rows(reports.top_commit_authors_distinct_commits(spark, folder)) == as_rows(expected)


def test_action_ref_and_wiki_counts(spark, folder, staged_pdf):
    actions, wiki = {}, {}
    for r in staged_pdf.itertuples():
        p = _get(r.payload, kind=None)
        if isinstance(p, dict) and "action" in p:
            a = p["action"] if isinstance(p["action"], str) else None
            actions[(r.day, r.type, a)] = actions.get((r.day, r.type, a), 0) + 1
        if r.type == "GollumEvent" and isinstance(p, dict) and isinstance(p.get("pages"), list):
            for page in p["pages"]:
                pn = page.get("page_name") if isinstance(page, dict) else None
                ac = page.get("action") if isinstance(page, dict) else None
                k = (r.repo_name, pn if isinstance(pn, str) else None, ac if isinstance(ac, str) else None)
                wiki[k] = wiki.get(k, 0) + 1
    assert spark_rows(activity.action_counts_by_type(spark, folder)) == as_rows([(*k, v) for k, v in actions.items()])
    assert spark_rows(activity.wiki_page_edits(spark, folder)) == as_rows([(*k, v) for k, v in wiki.items()])


def test_push_commit_stats(spark, folder, staged_pdf):
    per_day = {}
    for r in staged_pdf[staged_pdf["type"] == "PushEvent"].itertuples():
        p = _get(r.payload, kind=None)
        commits = p.get("commits") if isinstance(p, dict) else None
        listed = len(commits) if isinstance(commits, list) else 0
        size = p.get("size") if isinstance(p, dict) else None
        size = size if isinstance(size, (int, float)) and not isinstance(size, bool) else None
        d = per_day.setdefault(r.day, [0, 0, set(), 0, 0])
        d[0] += 1
        d[1] += listed
        for c in commits if isinstance(commits, list) else []:
            if isinstance(c, dict) and isinstance(c.get("sha"), str):
                d[2].add(c["sha"])
        d[3] += listed == 0
        d[4] += size is not None and size > listed
    expected = [(day, v[0], v[1], len(v[2]), v[3], v[4]) for day, v in per_day.items()]
    assert spark_rows(activity.push_commit_stats(spark, folder)) == as_rows(expected)


def test_profiles(spark, folder, staged_pdf):
    pdf = staged_pdf.copy()
    pdf["actor_id"] = pdf["actor"].map(lambda t: _get(t, "id", kind="number"))
    pdf["login"] = pdf["actor"].map(lambda t: _get(t, "login"))
    pdf["org_login"] = pdf["org"].map(lambda t: _get(t, "login"))
    pdf["lab"] = pdf["type"].map(lambda t: _label(t) if isinstance(t, str) else None)

    exp = []
    for (day, repo), g in pdf.groupby(["day", "repo_name"], dropna=False):
        t = g["type"]
        exp.append((day, None if pd.isna(repo) else repo, len(g), int((t == "PushEvent").sum()),
                    int((t == "WatchEvent").sum()), int((t == "ForkEvent").sum()), int((t == "PullRequestEvent").sum()),
                    int((t == "IssuesEvent").sum()), int((g["lab"] == "Comment").sum()), g["actor_id"].dropna().nunique()))
    assert spark_rows(activity.repo_activity_profile(spark, folder)) == as_rows(exp)

    exp = []
    for (day, login), g in pdf.groupby(["day", "login"], dropna=False):
        exp.append((day, None if pd.isna(login) else login, len(g), g["repo_name"].dropna().nunique(),
                    g["created_at"].min().to_pydatetime(), g["created_at"].max().to_pydatetime()))
    assert spark_rows(activity.actor_daily_activity(spark, folder)) == as_rows(exp)

    exp = []
    for (day, org), g in pdf[pdf["org_login"].notna()].groupby(["day", "org_login"]):
        exp.append((day, org, len(g), g["repo_name"].dropna().nunique(), g["actor_id"].dropna().nunique()))
    assert spark_rows(activity.org_activity_counts(spark, folder)) == as_rows(exp)

    stars = pdf[pdf["type"] == "WatchEvent"]
    exp = []
    for (day, repo), g in stars.groupby(["day", "repo_name"], dropna=False):
        exp.append((day, None if pd.isna(repo) else repo, len(g), g["actor_id"].dropna().nunique()))
    assert spark_rows(activity.distinct_stargazers_per_day(spark, folder)) == as_rows(exp)

    exact = stars[stars["repo_name"].notna()].groupby("repo_name")["actor_id"].nunique().to_dict()
    for r in estimates.approx_distinct_stargazers_per_repo(spark, folder).collect():
        assert abs(r.stargazers_estimate - exact[r.repo_name]) <= 0.05 * exact[r.repo_name]

"""Staging laws and the activity views against plain pandas computations."""

import json

import pandas as pd
from pyspark.sql import functions as F

from activity_analytics.operators import staging as S
from activity_analytics.plans import activity, reports
from activity_analytics.schema import EVENT_COLUMNS
from activity_analytics.session import prepare_session
from tests.helpers import as_rows, spark_rows


def _events(spark, folder):
    prepare_session(spark)
    return spark.read.parquet(f"{folder}/activity_events.parquet")


def _label(t):
    if t is None:
        return None
    rules = [
        (lambda x: x == "CreateEvent", "Create"), (lambda x: "Comment" in x, "Comment"),
        (lambda x: x == "ForkEvent", "Fork a Repo"), (lambda x: x == "IssuesEvent", "Action on Issue"),
        (lambda x: x == "MemberEvent", "Collab Change"), (lambda x: x == "PullRequestEvent", "Pull Request"),
        (lambda x: x.startswith("PullRequestReview"), "Pull Request Review"), (lambda x: x == "ReleaseEvent", "Release"),
        (lambda x: x == "SponsorshipEvent", "Sponsorship"), (lambda x: x == "DeleteEvent", "Delete"),
        (lambda x: x == "GollumEvent", "Wiki Page"), (lambda x: x == "PublicEvent", "Public a Repo"),
        (lambda x: x == "WatchEvent", "Star a Repo"), (lambda x: x == "PushEvent", "Commit"),
    ]
    for test, label in rules:
        if test(t):
            return label
    return t


def _staged_pandas(pdf):
    """Survivor per id by sorting in Python: time, then texts with null first, then public."""

    def sort_key(row):
        k = [row.created_at]
        for c in ("type", "payload", "repo", "actor", "org"):
            v = getattr(row, c)
            k.append((v is not None, v.encode("utf-8") if v is not None else b""))
        p = row.public
        k.append(0 if p is None or pd.isna(p) else (1 if not p else 2))
        return k

    best = {}
    for row in pdf.itertuples(index=False):
        ident = None if pd.isna(row.id) else int(row.id)
        if ident not in best or sort_key(row) < sort_key(best[ident]):
            best[ident] = row
    return best


def test_survivor_rule_matches_python(spark, data_root):
    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        events = _events(spark, folder)
        staged = S.stage_events(events)
        got = {r.id: tuple(r[c] for c in EVENT_COLUMNS) for r in staged.collect()}
        pdf = events.toPandas()
        pdf["created_at"] = pd.to_datetime(pdf["created_at"]).dt.tz_localize(None)
        expected = _staged_pandas(pdf.astype(object).where(pdf.notna(), None))
        assert set(got) == set(expected)
        for ident, row in expected.items():
            g = got[ident]
            assert g[2:5] == (row.repo, row.payload, row.actor) and g[6] == row.type and g[0] == row.org


def test_staging_is_idempotent_and_partition_independent(spark, sf001):
    events = _events(spark, sf001)
    once = S.stage_events(events)
    twice = S.stage_events(once.select(*EVENT_COLUMNS))
    shuffled = S.stage_events(events.repartition(5, F.rand(seed=7)))
    base = spark_rows(once)
    assert spark_rows(twice) == base
    assert spark_rows(shuffled) == base
    assert S.check_id_unique(once).count() == 0


def test_daily_total_equals_sum_of_labels(spark, sf001):
    total = {r.creation_date: r["count"] for r in reports.daily_activity_total(spark, sf001).collect()}
    per_label = {}
    for r in reports.activity_counts_per_day(spark, sf001).collect():
        per_label[r.creation_date] = per_label.get(r.creation_date, 0) + r["count"]
    assert total == per_label
    shares = reports.activity_share_by_label(spark, sf001).agg(F.sum(F.col("count"))).first()[0]
    assert shares == sum(total.values())


def _staged_frame(spark, folder):
    pdf = S.stage_events(_events(spark, folder)).toPandas()
    pdf["created_at"] = pd.to_datetime(pdf["created_at"])
    pdf["label"] = pdf["type"].map(lambda t: _label(t) if isinstance(t, str) else None)
    pdf["day"] = pdf["created_at"].dt.date

    def name(text):
        v = json.loads(text).get("name") if text else None
        return v if isinstance(v, str) else None

    pdf["repo_name"] = pdf["repo"].map(name)
    return pdf


def test_monthly_trends_match_pandas(spark, sf001):
    pdf = _staged_frame(spark, sf001)
    pdf["month"] = pdf["created_at"].dt.to_period("M")
    counts = pdf.groupby(["month", "label"], dropna=False).size()
    expected = []
    for (month, label), n in counts.items():
        prev_key = (month - 1, label)
        prev = counts.get(prev_key) if prev_key in counts.index else None
        label = None if pd.isna(label) else label
        if prev is None:
            for (m2, l2), n2 in counts.items():
                if m2 == month - 1 and ((pd.isna(l2) and label is None) or l2 == label):
                    prev = n2
        expected.append((month.start_time.date(), label, int(n), None if prev is None else int(prev),
                         None if prev is None else int(n - prev)))
    assert spark_rows(activity.monthly_activity_trends(spark, sf001)) == as_rows(expected)


def test_weekly_star_growth_matches_pandas(spark, sf001):
    pdf = _staged_frame(spark, sf001)
    stars = pdf[(pdf["type"] == "WatchEvent") & pdf["repo_name"].notna()].copy()
    stars["week"] = (stars["created_at"].dt.tz_localize(None).dt.normalize()
                     - pd.to_timedelta(stars["created_at"].dt.weekday, unit="D")).dt.date
    counts = stars.groupby(["week", "repo_name"]).size().to_dict()
    expected = []
    for (week, repo), n in counts.items():
        prev = counts.get((week - pd.Timedelta(days=7), repo), 0)
        expected.append((week, repo, n, prev, n - prev))
    assert spark_rows(activity.weekly_star_growth(spark, sf001)) == as_rows(expected)


def test_anomaly_days_match_pandas(spark, sf001):
    pdf = _staged_frame(spark, sf001)
    counts = pdf[pdf["label"].notna()].groupby(["day", "label"]).size()
    days = pd.date_range(pdf["day"].min(), pdf["day"].max()).date
    expected = []
    for label in sorted(set(l for _, l in counts.index)):
        series = [int(counts.get((d, label), 0)) for d in days]
        for i, d in enumerate(days):
            base = series[max(0, i - 28):i]
            if len(base) < 14:
                continue
            mean = sum(base) / len(base)
            std = (sum((x - mean) ** 2 for x in base) / len(base)) ** 0.5
            if std > 0 and abs(series[i] - mean) / std >= 3:
                expected.append((d, label, series[i], mean, std, (series[i] - mean) / std))
    assert spark_rows(activity.activity_anomaly_days(spark, sf001)) == as_rows(expected)

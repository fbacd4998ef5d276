"""Weekly commit entries per author against a plain count of all entries."""

from collections import Counter
from datetime import timedelta

from activity_analytics.plans import activity, reports


def test_growth_equals_plain_count(spark, sf0001):
    counts = Counter()
    for r in reports.unnest_commits(spark, sf0001).select("created_at", "commit_author").collect():
        day = r["created_at"].date()
        counts[day - timedelta(days=day.weekday()), r["commit_author"]] += 1
    before = {(week, name): counts.get((week - timedelta(days=7), name), 0) for week, name in counts}
    expected = [(*key, n, before[key], n - before[key]) for key, n in counts.items()]
    got = activity.weekly_commit_author_growth(spark, sf0001)
    assert got.columns == ["week_start", "commit_author", "commits", "prev_commits", "growth"]
    assert any(before.values()) and sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)

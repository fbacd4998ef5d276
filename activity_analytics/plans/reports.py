"""Staging and the dashboard reports, as jobs over the event table.

Each job reads ``activity_events`` from ``tables_dir``, deduplicates it into
staged events and aggregates.  Staging is a full shuffle on ``id``; the
reports after it are partial/final aggregates whose shuffles carry only the
grouped keys and counts.  Counts by date or label stage only the columns they need,
and those by repository or author only the name that they count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activity_analytics.functions.labels import activity_label
from activity_analytics.operators import reports as R
from activity_analytics.operators import staging as S
from activity_analytics.session import prepare_session
from activity_analytics.sources.tables import read_events


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return S.stage_events(read_events(spark, tables_dir))


def staged_columns(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Staged events with ``created_at``, or ``created_at`` and ``type``, only."""
    prepare_session(spark)
    return S.first_of_each_id(read_events(spark, tables_dir), *columns)


def staged_values(spark: SparkSession, tables_dir: str, event_type: str, value: Column) -> DataFrame:
    """Time and one value of the staged events of a type; no JSON text is shuffled."""
    prepare_session(spark)
    return S.staged_values(read_events(spark, tables_dir), event_type, value)


def starred(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.name_counts(staged_values(spark, tables_dir, "WatchEvent", R.repo_name()), "Star a Repo", "repo_starred")


def forked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.name_counts(staged_values(spark, tables_dir, "ForkEvent", R.repo_name()), "Fork a Repo", "repo_forked")


def commits_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    pushes = staged_values(spark, tables_dir, "PushEvent", R.commit_authors())
    return R.name_counts(pushes.select("created_at", F.explode("value").alias("value")), "Commit", "commit_author")


def stage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id (null ids: one row), the eight columns then ``rn``."""
    return staged(spark, tables_dir)


def events_of_type(spark: SparkSession, tables_dir: str, event_type: str = "ForkEvent") -> DataFrame:
    """Rows of one exact, case-sensitive type; the filter reaches the Parquet scan."""
    prepare_session(spark)
    return read_events(spark, tables_dir).filter(F.col("type") == event_type)


def activity_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct type (null included) with its label and row count."""
    prepare_session(spark)
    return (
        read_events(spark, tables_dir)
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select("type", activity_label("type").alias("activity_type"), "events")
    )


def check_id_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return S.check_id_unique(read_events(spark, tables_dir)).select("id", "count")


def check_id_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return S.check_id_not_null(read_events(spark, tables_dir))


def check_type_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return S.check_type_accepted(read_events(spark, tables_dir)).select("type", "count")


def daily_activity_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_total(staged_columns(spark, tables_dir, "created_at"))


def activity_counts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.label_counts(staged_columns(spark, tables_dir, "created_at", "type"))


def activity_counts_top10(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return R.top_overall(activity_counts_per_day(spark, tables_dir), "activity_type", k)


def most_starred_top10(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return R.top_overall(starred(spark, tables_dir), "repo_starred", k)


def most_starred_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return R.top_per_day(starred(spark, tables_dir), "repo_starred", k)


def most_forked_top10(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return R.top_overall(forked(spark, tables_dir), "repo_forked", k)


def most_forked_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return R.top_per_day(forked(spark, tables_dir), "repo_forked", k)


def unnest_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.unnest_commits(staged(spark, tables_dir)).drop("actor")


def top_commit_authors_top10(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return R.top_overall(commits_by_author(spark, tables_dir), "commit_author", k)


def top_commit_authors_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return R.top_per_day(commits_by_author(spark, tables_dir), "commit_author", k)


def top_pushers_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    commits = R.unnest_commits(staged(spark, tables_dir))
    return R.top_per_day(R.pusher_counts(commits), "committer", k)


def top_commit_authors_distinct_commits(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Authors per day ranked by distinct commit shas, so a re-pushed commit counts once."""
    commits = R.unnest_commits(staged(spark, tables_dir)).filter(F.col("sha").isNotNull())
    counts = commits.groupBy(R.creation_date().alias("creation_date"), "commit_author").agg(
        F.countDistinct("sha").alias("commits")
    )
    return R.top_per_day(counts, "commit_author", k, count_col="commits")


def activity_share_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day-and-label count with its share of all staged events (4 places, half up).

    The total is a window over the aggregated groups, whose number is bounded
    by days times labels, not by the number of events.
    """
    counts = activity_counts_per_day(spark, tables_dir)
    total = F.sum("count").over(Window.partitionBy())
    return counts.withColumn("share", F.round(F.col("count") / total, 4))


def build_report_rows(events: DataFrame, per_day: bool, k: int = 10) -> DataFrame:
    """The four dashboard reports in one long table (report, date, label, subject, count)."""
    commits = R.unnest_commits(events)
    parts = [
        ("activity_counts", R.label_counts(events).withColumn("subject", F.col("activity_type"))),
        ("most_starred", R.starred_counts(events).withColumnRenamed("repo_starred", "subject")),
        ("most_forked", R.forked_counts(events).withColumnRenamed("repo_forked", "subject")),
        ("top_commit_authors", R.commit_author_counts(commits).withColumnRenamed("commit_author", "subject")),
    ]
    out = None
    for name, counts in parts:
        ranked = R.top_per_day(counts, "subject", k) if per_day else R.top_overall(counts, "subject", k)
        ranked = ranked.select(
            F.lit(name).alias("report"), "creation_date", "activity_type", "subject", "count"
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out

"""Activity counts and rankings over staged events.

All counts are grouped ``count(*)`` aggregations, planned by Spark as a
partial (map-side) and a final hash aggregate, so a hot repository or label
is pre-aggregated before the shuffle.  Rankings come in two forms:

* ``top_overall`` - the dashboard's global limit: sort by date, count
  descending, then name, and keep the first ``k`` rows (``TakeOrderedAndProject``).
* ``top_per_day`` - the stated goal of ten rows per day: a ``row_number``
  window per date that Spark plans as a partial top-k before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_analytics.functions import json as J
from activity_analytics.functions.labels import activity_label


def creation_date(col: str = "created_at") -> Column:
    """UTC calendar date of an event time (the session zone is UTC)."""
    return F.to_date(F.col(col))


def repo_name() -> Column:
    """The string at ``repo`` $.name; NULL when absent, null or not a string."""
    return J.string_at(J.parse(F.col("repo")), "$.name")


def count_rows() -> Column:
    return F.count(F.lit(1)).alias("count")


def label_counts(staged: DataFrame) -> DataFrame:
    """Events per day and activity label; a null type is one null-label group."""
    return (
        staged.select(creation_date().alias("creation_date"), activity_label("type").alias("activity_type"))
        .groupBy("creation_date", "activity_type")
        .agg(count_rows())
    )


def daily_total(staged: DataFrame) -> DataFrame:
    """All staged events per day, unknown and null types included."""
    return staged.groupBy(creation_date().alias("creation_date")).agg(count_rows())


def name_counts(named: DataFrame, label: str, name_col: str) -> DataFrame:
    """Rows of (created_at, value) per day and value, under one label (null values are one group)."""
    return (
        named.select(creation_date().alias("creation_date"), F.lit(label).alias("activity_type"), F.col("value").alias(name_col))
        .groupBy("creation_date", "activity_type", name_col)
        .agg(count_rows())
    )


def repo_counts(staged: DataFrame, event_type: str, label: str, name_col: str) -> DataFrame:
    """Rows of one event type per day and repository name."""
    named = staged.filter(F.col("type") == event_type).select("created_at", repo_name().alias("value"))
    return name_counts(named, label, name_col)


def starred_counts(staged: DataFrame) -> DataFrame:
    return repo_counts(staged, "WatchEvent", "Star a Repo", "repo_starred")


def forked_counts(staged: DataFrame) -> DataFrame:
    """Fork events count against the source repository, not the new fork."""
    return repo_counts(staged, "ForkEvent", "Fork a Repo", "repo_forked")


def commit_authors() -> Column:
    """Author names listed in a push's ``payload`` $.commits, in array order."""
    commits = J.array_at(J.parse(F.col("payload")), "$.commits")
    return F.transform(commits, lambda commit: J.string_at(commit, "$.author.name"))


def unnest_commits(staged: DataFrame) -> DataFrame:
    """One row per element of a push's ``payload`` $.commits array, in array order.

    An absent, null, non-array or empty list gives no rows (an inner
    ``posexplode``).  Author names are kept exactly as listed.
    """
    pushes = staged.filter(F.col("type") == "PushEvent").select(
        "id",
        "created_at",
        repo_name().alias("repo_name"),
        J.array_at(J.parse(F.col("payload")), "$.commits").alias("_commits"),
        F.col("actor"),
    )
    return pushes.select(
        "id", "created_at", "repo_name", "actor", F.posexplode("_commits").alias("position", "_c")
    ).select(
        "id",
        "created_at",
        "repo_name",
        F.col("position").cast("int").alias("position"),
        J.string_at(F.col("_c"), "$.sha").alias("sha"),
        J.string_at(F.col("_c"), "$.author.name").alias("commit_author"),
        J.bool_at(F.col("_c"), "$.distinct").alias("is_distinct"),
        "actor",
    )


def commit_author_counts(commits: DataFrame) -> DataFrame:
    """Listed commit entries per day and author name, dated by the push."""
    return name_counts(commits.select("created_at", F.col("commit_author").alias("value")), "Commit", "commit_author")


def pusher_counts(commits: DataFrame) -> DataFrame:
    """Listed commit entries per day and pushing account (actor $.display_login)."""
    return (
        commits.select(
            creation_date().alias("creation_date"),
            F.lit("Commit").alias("activity_type"),
            J.string_at(J.parse(F.col("actor")), "$.display_login").alias("committer"),
        )
        .groupBy("creation_date", "activity_type", "committer")
        .agg(count_rows())
    )


def ranking(name_col: str, count_col: str = "count") -> list[Column]:
    return [F.col(count_col).desc(), F.col(name_col).asc_nulls_first()]


def top_overall(counts: DataFrame, name_col: str, k: int = 10, count_col: str = "count") -> DataFrame:
    """First ``k`` rows by date ascending, count descending, then name (null first).

    The limit is global: the earliest dates fill it first.
    """
    return counts.orderBy(F.col("creation_date").asc_nulls_first(), *ranking(name_col, count_col)).limit(k)


def top_per_day(
    counts: DataFrame, name_col: str, k: int = 10, count_col: str = "count", day_col: str = "creation_date"
) -> DataFrame:
    """The ``k`` best groups of each day by count descending, then name (null first)."""
    w = Window.partitionBy(day_col).orderBy(*ranking(name_col, count_col))
    return counts.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")

"""Further activity views over staged events: trends, profiles, and per-type details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activity_analytics.functions import json as J
from activity_analytics.functions.labels import activity_label
from activity_analytics.operators import reports as R
from activity_analytics.plans.reports import commits_by_author, staged


def _count(name: str = "count"):
    return F.count(F.lit(1)).alias(name)


def hourly_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        staged(spark, tables_dir)
        .select(
            F.date_trunc("hour", "created_at").alias("hour_start"),
            activity_label("type").alias("activity_type"),
        )
        .groupBy("hour_start", "activity_type")
        .agg(_count())
    )


def monthly_activity_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per calendar month and label, against the immediately preceding month."""
    counts = (
        staged(spark, tables_dir)
        .select(F.trunc(R.creation_date(), "month").alias("month"), activity_label("type").alias("activity_type"))
        .groupBy("month", "activity_type")
        .agg(_count())
    )
    w = Window.partitionBy("activity_type").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev = F.when(prev_month == F.add_months("month", -1), F.lag("count").over(w))
    return (
        counts.withColumn("prev_count", prev)
        .withColumn("change", F.col("count") - F.col("prev_count"))
        .select("month", "activity_type", "count", "prev_count", "change")
    )


def weekly_star_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stars per repository and Monday-based week, against the week before (0 if none)."""
    stars = (
        staged(spark, tables_dir)
        .filter(F.col("type") == "WatchEvent")
        .select(F.to_date(F.date_trunc("week", "created_at")).alias("week_start"), R.repo_name().alias("repo_name"))
        .filter(F.col("repo_name").isNotNull())
        .groupBy("week_start", "repo_name")
        .agg(_count("stars"))
    )
    w = Window.partitionBy("repo_name").orderBy("week_start")
    prev = F.when(F.lag("week_start").over(w) == F.date_sub("week_start", 7), F.lag("stars").over(w)).otherwise(0)
    return (
        stars.withColumn("prev_stars", prev.cast("bigint"))
        .withColumn("growth", F.col("stars") - F.col("prev_stars"))
        .select("week_start", "repo_name", "stars", "prev_stars", "growth")
    )


def weekly_commit_author_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit entries per author name and Monday-based week, against the week before (0 if none); null names are one author."""
    week = F.to_date(F.date_trunc("week", "creation_date")).alias("week_start")
    commits = commits_by_author(spark, tables_dir).groupBy(week, "commit_author").agg(F.sum("count").alias("commits"))
    w = Window.partitionBy("commit_author").orderBy("week_start")
    prev = F.when(F.lag("week_start").over(w) == F.date_sub("week_start", 7), F.lag("commits").over(w)).otherwise(0)
    return commits.withColumn("prev_commits", prev.cast("bigint")).withColumn("growth", F.col("commits") - F.col("prev_commits"))


def _actor_id():
    return J.exact_number_at(J.parse(F.col("actor")), "$.id")


def distinct_stargazers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        staged(spark, tables_dir)
        .filter(F.col("type") == "WatchEvent")
        .select(R.creation_date().alias("creation_date"), R.repo_name().alias("repo_name"), _actor_id().alias("_actor"))
        .groupBy("creation_date", "repo_name")
        .agg(_count("stars"), F.countDistinct("_actor").alias("stargazers"))
    )


def repo_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    def n(cond):
        return F.count_if(cond)

    t = F.col("type")
    return (
        staged(spark, tables_dir)
        .select(
            R.creation_date().alias("creation_date"),
            R.repo_name().alias("repo_name"),
            "type",
            activity_label("type").alias("_label"),
            _actor_id().alias("_actor"),
        )
        .groupBy("creation_date", "repo_name")
        .agg(
            _count("events"),
            n(t == "PushEvent").alias("pushes"),
            n(t == "WatchEvent").alias("stars"),
            n(t == "ForkEvent").alias("forks"),
            n(t == "PullRequestEvent").alias("pull_requests"),
            n(t == "IssuesEvent").alias("issues"),
            n(F.col("_label") == "Comment").alias("comments"),
            F.countDistinct("_actor").alias("actors"),
        )
    )


def actor_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        staged(spark, tables_dir)
        .select(
            R.creation_date().alias("creation_date"),
            J.string_at(J.parse(F.col("actor")), "$.login").alias("login"),
            R.repo_name().alias("_repo"),
            "created_at",
        )
        .groupBy("creation_date", "login")
        .agg(
            _count("events"),
            F.countDistinct("_repo").alias("repos"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )


def org_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        staged(spark, tables_dir)
        .select(
            R.creation_date().alias("creation_date"),
            J.string_at(J.parse(F.col("org")), "$.login").alias("org_login"),
            R.repo_name().alias("_repo"),
            _actor_id().alias("_actor"),
        )
        .filter(F.col("org_login").isNotNull())
        .groupBy("creation_date", "org_login")
        .agg(_count("events"), F.countDistinct("_repo").alias("repos"), F.countDistinct("_actor").alias("actors"))
    )


def action_counts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per day, type and payload action, for payloads that keep an ``action`` key."""
    p = J.parse(F.col("payload"))
    return (
        staged(spark, tables_dir)
        .select(
            R.creation_date().alias("creation_date"),
            "type",
            J.is_present(p, "$.action").alias("_has"),
            J.string_at(p, "$.action").alias("action"),
        )
        .filter("_has")
        .groupBy("creation_date", "type", "action")
        .agg(_count())
    )


def ref_creation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        staged(spark, tables_dir)
        .filter(F.col("type").isin("CreateEvent", "DeleteEvent"))
        .select(
            R.creation_date().alias("creation_date"),
            "type",
            J.string_at(J.parse(F.col("payload")), "$.ref_type").alias("ref_type"),
        )
        .groupBy("creation_date", "type", "ref_type")
        .agg(_count())
    )


def wiki_page_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = (
        staged(spark, tables_dir)
        .filter(F.col("type") == "GollumEvent")
        .select(R.repo_name().alias("repo_name"), J.array_at(J.parse(F.col("payload")), "$.pages").alias("_pages"))
        .select("repo_name", F.explode("_pages").alias("_p"))
    )
    return (
        pages.select(
            "repo_name",
            J.string_at(F.col("_p"), "$.page_name").alias("page_name"),
            J.string_at(F.col("_p"), "$.action").alias("action"),
        )
        .groupBy("repo_name", "page_name", "action")
        .agg(_count())
    )


def push_commit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pushes per day, their listed and distinct commits, and empty or truncated lists."""
    pushes = (
        staged(spark, tables_dir)
        .filter(F.col("type") == "PushEvent")
        .select(R.creation_date().alias("creation_date"), J.parse(F.col("payload")).alias("_p"))
        .select(
            "creation_date",
            J.array_at(F.col("_p"), "$.commits").alias("_commits"),
            J.number_at(F.col("_p"), "$.size").alias("_size"),
        )
        .withColumn("_listed", F.coalesce(F.size("_commits"), F.lit(0)))
        .withColumn("_listed", F.when(F.col("_listed") < 0, 0).otherwise(F.col("_listed")))
    )
    per_day = pushes.groupBy("creation_date").agg(
        _count("pushes"),
        F.sum("_listed").cast("bigint").alias("listed_commits"),
        F.count_if(F.col("_listed") == 0).alias("empty_pushes"),
        F.count_if(F.col("_size") > F.col("_listed")).alias("truncated_pushes"),
    )
    shas = (
        pushes.select("creation_date", F.explode("_commits").alias("_c"))
        .select("creation_date", J.string_at(F.col("_c"), "$.sha").alias("_sha"))
        .groupBy("creation_date")
        .agg(F.countDistinct("_sha").alias("distinct_commits"))
    )
    return per_day.join(shas, "creation_date", "left").select(
        "creation_date",
        "pushes",
        "listed_commits",
        F.coalesce("distinct_commits", F.lit(0)).alias("distinct_commits"),
        "empty_pushes",
        "truncated_pushes",
    )


def activity_anomaly_days(spark: SparkSession, tables_dir: str, window_days: int = 28,
                          min_days: int = 14, threshold: float = 3.0) -> DataFrame:
    """Day-and-label counts far (|z| >= 3) from the label's previous 28 days.

    Missing dates count 0 between the first and last date of the data.  The
    dense calendar is generated per label from the date range; the baseline
    is a sliding window per label ordered by date.
    """
    counts = R.label_counts(staged(spark, tables_dir))
    bounds = Window.partitionBy()
    labels = (
        counts.select(
            "activity_type",
            F.min("creation_date").over(bounds).alias("_lo"),
            F.max("creation_date").over(bounds).alias("_hi"),
        )
        .filter(F.col("activity_type").isNotNull())
        .groupBy("activity_type")
        .agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    )
    grid = labels.select("activity_type", F.explode(F.sequence("_lo", "_hi")).alias("creation_date"))
    dense = grid.join(counts, ["activity_type", "creation_date"], "left").select(
        "creation_date", "activity_type", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )
    w = Window.partitionBy("activity_type").orderBy("creation_date").rowsBetween(-window_days, -1)
    scored = (
        dense.withColumn("_n", F.count(F.lit(1)).over(w))
        .withColumn("baseline_mean", F.avg(F.col("count").cast("double")).over(w))
        .withColumn("baseline_std", F.stddev_pop(F.col("count").cast("double")).over(w))
        .withColumn("z", (F.col("count") - F.col("baseline_mean")) / F.col("baseline_std"))
    )
    return scored.filter(
        (F.col("_n") >= min_days) & (F.col("baseline_std") > 0) & (F.abs("z") >= threshold)
    ).select("creation_date", "activity_type", "count", "baseline_mean", "baseline_std", "z")


def member_changes_per_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collaborator changes (MemberEvent rows) per organisation, day and payload action.

    Organisation: the string at ``org`` $.login; events without one are left
    out.  Action: the string at ``payload`` $.action, else null.
    """
    return (
        staged(spark, tables_dir)
        .filter(F.col("type") == "MemberEvent")
        .select(
            R.creation_date().alias("creation_date"),
            J.string_at(J.parse(F.col("org")), "$.login").alias("org_login"),
            J.string_at(J.parse(F.col("payload")), "$.action").alias("action"),
        )
        .filter(F.col("org_login").isNotNull())
        .groupBy("creation_date", "org_login", "action")
        .agg(_count("changes"))
    )

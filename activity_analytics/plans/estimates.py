"""Estimates with stated error bounds: distinct counts, heavy hitters and quantiles.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) whose
relative standard deviation is set well inside the stated 5% bound; they
merge map-side, so per-group state is a fixed-size sketch whatever the
group's size.  Quantiles use Spark's ``percentile_approx`` (Greenwald-Khanna)
with an accuracy whose rank error is far below the stated 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.functions import json as J
from activity_analytics.operators import reports as R
from activity_analytics.operators.bots import actor_login
from activity_analytics.plans.reports import staged
from activity_analytics.session import checkpoint_root

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_actors_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        staged(spark, tables_dir)
        .groupBy(R.creation_date().alias("creation_date"))
        .agg(F.approx_count_distinct(actor_login(), rsd=DISTINCT_RSD).cast("double").alias("actors_estimate"))
    )


def approx_distinct_stargazers_per_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    stars = (
        staged(spark, tables_dir)
        .filter(F.col("type") == "WatchEvent")
        .select(R.repo_name().alias("repo_name"), J.exact_number_at(J.parse(F.col("actor")), "$.id").alias("_actor"))
        .filter(F.col("repo_name").isNotNull())
    )
    # most repositories have few stars: distinct pairs are smaller than a sketch for each, and exact
    return stars.distinct().groupBy("repo_name").agg(F.count("_actor").cast("double").alias("stargazers_estimate"))


def approx_heavy_hitter_repos(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Repositories drawing at least ``share`` of all staged events.

    Staged events are counted per repository name once (a partial/final
    aggregate, so a hot repository is pre-aggregated map-side); the counts,
    far smaller than the events, are checkpointed, and the total N is the sum
    over them (the null-name group included), so staging runs once.
    """
    checkpoint_root(spark)
    counts = (
        staged(spark, tables_dir)
        .select(R.repo_name().alias("repo_name"))
        .groupBy("repo_name")
        .agg(F.count(F.lit(1)).alias("_n"))
        .checkpoint(eager=True)
    )
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.filter(F.col("repo_name").isNotNull() & (F.col("_n") >= F.lit(share * total))).select(
        "repo_name", F.col("_n").cast("double").alias("events_estimate")
    )


def approx_commits_per_push_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    listed = (
        staged(spark, tables_dir)
        .filter(F.col("type") == "PushEvent")
        .select(
            R.creation_date().alias("creation_date"),
            F.coalesce(F.size(J.array_at(J.parse(F.col("payload")), "$.commits")), F.lit(0)).alias("_listed"),
        )
        .withColumn("_listed", F.greatest("_listed", F.lit(0)))
    )
    q = F.percentile_approx("_listed", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return listed.groupBy("creation_date").agg(q.alias("_q")).select(
        "creation_date",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )

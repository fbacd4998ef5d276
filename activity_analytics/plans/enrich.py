"""Jobs that bring in other tables: repository languages and account flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.operators import bots as B
from activity_analytics.operators import reports as R
from activity_analytics.operators.forks import fork_edges, fork_networks
from activity_analytics.operators.languages import primary_languages
from activity_analytics.plans.reports import staged
from activity_analytics.schema import EVENT_COLUMNS
from activity_analytics.session import checkpoint_root, prepare_session
from activity_analytics.sources.tables import read_table

TRAINING_CUTOFF = "2025-02-24"


def repo_primary_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return primary_languages(read_table(spark, tables_dir, "repo_languages"))


def top_forked_with_languages(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each day's most forked repositories with their main language and language list."""
    top = R.top_per_day(R.forked_counts(staged(spark, tables_dir)), "repo_forked", k)
    # The top lists hold at most k names per day, so their distinct names are a
    # bounded set: broadcast it to keep only those repositories' language rows.
    names = F.broadcast(top.select(F.col("repo_forked").alias("repo_name")).filter("repo_name is not null").distinct())
    fetched = read_table(spark, tables_dir, "repo_languages").join(names, "repo_name", "left_semi")
    langs = primary_languages(fetched).select("repo_name", "primary_language", "languages")
    return top.join(langs, top["repo_forked"] == langs["repo_name"], "left").select(
        "creation_date", "repo_forked", "count", "primary_language", "languages"
    )


def _flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "account_flags")


def exclude_bot_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged events not made by automated accounts; events without a login are kept."""
    flagged = B.with_bot_flag(staged(spark, tables_dir), _flags(spark, tables_dir))
    return flagged.filter(~F.col("is_bot_event")).select(*EVENT_COLUMNS)


def bot_share_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = B.with_bot_flag(staged(spark, tables_dir), _flags(spark, tables_dir))
    return (
        flagged.groupBy(R.creation_date().alias("creation_date"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_if("is_bot_event").alias("bot_events"))
        .withColumn("bot_share", F.col("bot_events") / F.col("events"))
    )


def bot_account_classifier(spark: SparkSession, tables_dir: str, cutoff: str = TRAINING_CUTOFF) -> DataFrame:
    """Score every active account; trained on account labels flagged before ``cutoff``."""
    events = staged(spark, tables_dir)
    checkpoint_root(spark)
    features = B.account_features(events).checkpoint(eager=True)
    labels = (
        _flags(spark, tables_dir)
        .filter(F.col("flagged_at") < F.lit(cutoff).cast("timestamp"))
        .select("login", F.col("is_bot").cast("double").alias("label"))
    )
    model = B.train_bot_model(features, labels)
    return B.score_accounts(model, features)


def fork_network_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repository in a fork edge with its network's root, its depth and the network size."""
    checkpoint_root(spark)
    edges = fork_edges(staged(spark, tables_dir)).checkpoint(eager=True)
    return fork_networks(edges)


def language_activity_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged events per day and primary language of their repository.

    Events are first counted per (day, repository) - a partial aggregate that
    absorbs hot repositories before any shuffle - and only those counts are
    joined with each repository's primary language (null when the repository
    has no language fetch or no name), then summed per language.
    """
    per_repo = (
        staged(spark, tables_dir)
        .groupBy(R.creation_date().alias("creation_date"), R.repo_name().alias("repo_name"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    langs = primary_languages(read_table(spark, tables_dir, "repo_languages")).select("repo_name", "primary_language")
    return (
        per_repo.join(langs, "repo_name", "left")
        .groupBy("creation_date", "primary_language")
        .agg(F.sum("_n").cast("bigint").alias("events"), F.countDistinct("repo_name").alias("repos"))
    )

"""Review times, related repositories and returning accounts, as jobs over the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from activity_analytics.operators import engagement as E
from activity_analytics.plans.reports import staged, staged_columns


def pull_request_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each pull request waits for its first review and for its closing."""
    return E.pull_request_turnaround(staged_columns(spark, tables_dir, "created_at", "type", "payload"))


def related_repositories(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each starred repository the ``k`` others that most of its stargazers also starred."""
    return E.related_repositories(E.stargazers(staged(spark, tables_dir)), k)


def account_retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which share of the accounts first seen in a week is active again in each later week."""
    return E.account_retention(staged(spark, tables_dir))

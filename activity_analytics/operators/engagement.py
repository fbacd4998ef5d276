"""How accounts and repositories engage over time: review times, shared stargazers, returning accounts.

All functions take staged events, one row per event id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_analytics.functions import json as J
from activity_analytics.operators.reports import repo_name

#: Stars of one account that a task pairs with all its others.
STARS_PER_TASK = 1000


def pull_request_turnaround(staged: DataFrame) -> DataFrame:
    """Per opened pull request, when it was first reviewed and first closed, and after how many seconds.

    Events before the opening don't count. Each pull request's events are read once, in time order: an event is at or after
    the opening exactly if an opening has been seen by its time.
    """
    payload = J.parse(F.col("payload"))
    is_review = F.col("type") == "PullRequestReviewEvent"
    events = staged.filter(F.col("type").isin("PullRequestEvent", "PullRequestReviewEvent")).select(
        F.when(is_review, J.string_at(payload, "$.review.pull_request_url"))
        .otherwise(J.string_at(payload, "$.pull_request.url"))
        .alias("pull_request_url"),
        "created_at",
        F.when(is_review, F.lit("reviewed")).otherwise(J.string_at(payload, "$.action")).alias("action"),
    )
    so_far = Window.partitionBy("pull_request_url").orderBy("created_at").rangeBetween(Window.unboundedPreceding, 0)
    opened = F.min(F.when(F.col("action") == "opened", F.col("created_at"))).over(so_far)
    timed = events.filter(F.col("pull_request_url").isNotNull()).withColumn("opened_at", opened).filter(F.col("opened_at").isNotNull())
    found = timed.groupBy("pull_request_url").agg(
        F.min("opened_at").alias("opened_at"),
        F.min(F.when(F.col("action") == "reviewed", F.col("created_at"))).alias("first_review_at"),
        F.min(F.when(F.col("action").isin("closed", "merged"), F.col("created_at"))).alias("closed_at"),
    )
    return found.select(
        "*",
        F.timestamp_diff("SECOND", "opened_at", "first_review_at").alias("review_seconds"),
        F.timestamp_diff("SECOND", "opened_at", "closed_at").alias("close_seconds"),
    )


def stargazers(staged: DataFrame) -> DataFrame:
    """(account, repo_name): who starred what, each pair once; rows that lack either are skipped."""
    stars = staged.filter(F.col("type") == "WatchEvent").select(
        J.exact_number_at(J.parse(F.col("actor")), "$.id").alias("account"), repo_name().alias("repo_name")
    )
    return stars.dropna().distinct()


def related_repositories(stars: DataFrame, k: int = 10, stars_per_task: int = STARS_PER_TASK) -> DataFrame:
    """Per repository the ``k`` others that share most of its stargazers, from (account, repo_name) pairs.

    An account's stars are cut into parts; each part meets all of its stars in a task of its own, so no account's pairs
    land in one place. Pairs are counted once, in name order, before and after the shuffle, and mirrored last.
    """
    sizes = stars.groupBy("account").agg(F.ceil(F.count(F.lit(1)) / stars_per_task).alias("parts")).filter(F.col("parts") > 0)
    sized = stars.join(sizes, "account")
    part = F.pmod(F.xxhash64("repo_name"), F.col("parts"))
    one = sized.select("account", part.alias("part"), F.col("repo_name").alias("a"))
    other = sized.select("account", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), F.col("repo_name").alias("b"))
    shared = one.join(other, ["account", "part"]).filter(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_stargazers"))

    counts = stars.groupBy("repo_name").agg(F.count(F.lit(1)).alias("n"))
    both = shared.join(counts.toDF("a", "n_a"), "a").join(counts.toDF("b", "n_b"), "b")
    either = F.col("n_a") + F.col("n_b") - F.col("shared_stargazers")
    pairs = both.select("a", "b", "shared_stargazers", (F.col("shared_stargazers") / either).alias("similarity"))
    pairs = pairs.union(pairs.select("b", "a", "shared_stargazers", "similarity")).withColumnsRenamed({"a": "repo_name", "b": "related_repo"})
    w = Window.partitionBy("repo_name").orderBy(F.col("shared_stargazers").desc(), F.col("similarity").desc(), "related_repo")
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("repo_name", "rank", "related_repo", "shared_stargazers", "similarity")
    )


def account_retention(staged: DataFrame) -> DataFrame:
    """Per week of first activity and week after it, the share of accounts that are active again.

    Each account is reduced to the set of weeks it was active in, however many events it has.
    """
    active = staged.select(
        J.exact_number_at(J.parse(F.col("actor")), "$.id").alias("account"), F.to_date(F.date_trunc("week", "created_at")).alias("week")
    ).dropna(subset=["account"])
    accounts = active.groupBy("account").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = (
        accounts.select("cohort_week", F.explode("weeks").alias("week"))
        .groupBy("cohort_week", later.alias("weeks_later"))
        .agg(F.count(F.lit(1)).alias("active_accounts"))
    )
    # from here on there is one row per pair of weeks
    last = F.max(F.date_add("cohort_week", F.col("weeks_later") * 7)).over(Window.partitionBy())
    cohorts = counts.withColumn("last_week", last).filter("weeks_later = 0")
    weeks = F.sequence(F.lit(0), (F.date_diff("last_week", "cohort_week") / 7).cast("int"))
    cohorts = cohorts.select("cohort_week", F.col("active_accounts").alias("cohort_size"), F.explode(weeks).alias("weeks_later"))
    active_accounts = F.coalesce("active_accounts", F.lit(0))
    return cohorts.join(counts, ["cohort_week", "weeks_later"], "left").select(
        "cohort_week", "weeks_later", "cohort_size", active_accounts.alias("active_accounts"), (active_accounts / F.col("cohort_size")).alias("retention")
    )

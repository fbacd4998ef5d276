"""Repository languages: summarise the latest fetch of each repository."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def primary_languages(languages: DataFrame) -> DataFrame:
    """One row per repository: main language, its bytes, total bytes and the ranked list.

    Only rows of a repository's latest ``fetched_at`` count; exact repeats
    count once; null languages are ignored; names are compared ignoring case
    and reported in lower case, and bytes of the same language add up.  The
    list is ordered by bytes descending, then name; the main language is its
    first entry.  Per-repository lists are bounded by the number of
    languages a repository has.
    """
    latest = F.max("fetched_at").over(Window.partitionBy("repo_name"))
    rows = (
        languages.select("repo_name", "language", "byte_count", "fetched_at")
        .withColumn("_latest", latest)
        .filter(F.col("fetched_at") == F.col("_latest"))
        .drop("_latest")
        .dropDuplicates()
    )
    per_lang = (
        rows.filter(F.col("language").isNotNull())
        .groupBy("repo_name", F.lower("language").alias("lang"))
        .agg(F.sum("byte_count").alias("bytes"))
    )
    ranked = per_lang.groupBy("repo_name").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("bytes")).alias("neg"), "lang", "bytes"))).alias("_ranked"),
        F.sum("bytes").alias("total_bytes"),
    )
    repos = rows.select("repo_name").distinct()
    return repos.join(ranked, "repo_name", "left").select(
        "repo_name",
        F.col("_ranked")[0]["lang"].alias("primary_language"),
        F.col("_ranked")[0]["bytes"].cast("bigint").alias("primary_bytes"),
        F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes"),
        F.coalesce(F.transform("_ranked", lambda x: x["lang"]), F.array().cast("array<string>")).alias("languages"),
    )

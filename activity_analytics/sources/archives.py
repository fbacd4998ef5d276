"""Hourly archive files: the manifest of expected files, fetch outcomes, and fetching.

Each archive day is expected to have 24 hourly files per shard.  The fetch
log (``archive_hours``) records one row per download attempt; the lines of
fetched files are in ``archive_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_analytics.functions.names import file_shard, hourly_file_name
from activity_analytics.operators.records import is_blank


def hourly_manifest(hours: DataFrame) -> DataFrame:
    """Every (shard, day, hour 0-23) of the fetch log, with its file name and fetch flag.

    Days and shards are the distinct values found in the log; each shard is
    expected to have every day, so their few names are combined.
    """
    days = hours.select("archive_date").distinct()
    grid = (
        hours.select(file_shard(F.col("file_name")).alias("shard"))
        .distinct()
        .crossJoin(days)
        .select("shard", "archive_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("archive_hour"))
    )
    grid = grid.withColumn("file_name", hourly_file_name(F.col("shard"), F.col("archive_date"), F.col("archive_hour")))
    fetched = hours.filter(F.col("http_status") == 200).select("file_name").distinct().withColumn("present", F.lit(True))
    return grid.join(fetched, "file_name", "left").select(
        "shard",
        "archive_date",
        F.col("archive_hour").cast("int").alias("archive_hour"),
        "file_name",
        F.coalesce("present", F.lit(False)).alias("present"),
    )


def fetch_outcomes(hours: DataFrame) -> DataFrame:
    """Per logged file: distinct attempts and the status and size of its highest attempt."""
    last = F.max_by(F.struct("http_status", "byte_size"), "attempt")
    return hours.groupBy("file_name").agg(
        F.countDistinct("attempt").cast("int").alias("attempts"), last.alias("_last")
    ).select(
        "file_name",
        "attempts",
        F.col("_last.http_status").alias("final_status"),
        F.col("_last.byte_size").alias("byte_size"),
    )


def line_counts(lines: DataFrame) -> DataFrame:
    """Per file: all lines and non-blank lines (a partial aggregate before the shuffle)."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~is_blank(F.col("line"))).alias("_nonblank")
    )


def fetch_status_by_hour(hours: DataFrame, lines: DataFrame) -> DataFrame:
    manifest = hourly_manifest(hours).select("file_name", "shard", "archive_date", "archive_hour")
    out = manifest.join(fetch_outcomes(hours), "file_name", "left").join(line_counts(lines), "file_name", "left")
    fetched = F.coalesce(F.col("final_status") == 200, F.lit(False))
    nonblank = F.coalesce(F.col("_nonblank"), F.lit(0))
    state = F.when(~fetched, F.lit("missing")).when(nonblank == 0, F.lit("empty")).otherwise(F.lit("ok"))
    return out.select(
        "file_name",
        F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"),
        "final_status",
        "byte_size",
        fetched.alias("fetched"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        state.alias("state"),
        "shard",
        "archive_date",
    )


def fetched_files(hours: DataFrame) -> DataFrame:
    """File names with at least one successful (status 200) attempt."""
    return hours.filter(F.col("http_status") == 200).select("file_name").distinct()


def file_parse_audit(hours: DataFrame, records: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per fetched file: records found, non-blank lines left over, and completeness.

    Starts from the list of fetched files so an empty file reports (0, 0, true).
    """
    rec = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
    rej = rejected.groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected_lines"))
    out = fetched_files(hours).join(rec, "file_name", "left").join(rej, "file_name", "left")
    return out.select(
        "file_name",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("rejected_lines", F.lit(0)).cast("bigint").alias("rejected_lines"),
        (F.coalesce("rejected_lines", F.lit(0)) == 0).alias("complete"),
    )


def read_archive_files(spark, paths, name_pattern: str = "*.json.gz") -> DataFrame:
    """Raw hourly archives (gzip text, one JSON event per line) as ``(file_name, line_no, line)``.

    A gzip file cannot be split, so each file is read by one task in line
    order; ``monotonically_increasing_id`` taken directly on the scan is
    increasing within a file and numbers its lines.  ``file_name`` keeps the
    last two path parts (``shard/YYYY-MM-DD-H.json.gz``).  Lines are read
    as text, never through the JSON reader, which would invent rows from
    split records.  Folders are searched at any depth for files whose name
    matches ``name_pattern``; without any the result is empty.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", name_pattern)
    raw = reader.text(paths).select(
        F.col("_metadata.file_path").alias("_path"),
        F.monotonically_increasing_id().alias("_seq"),
        F.regexp_replace(F.col("value"), "\r$", "").alias("line"),
    )
    w = Window.partitionBy("_path").orderBy("_seq")
    return raw.select(
        F.regexp_extract("_path", r"([^/]+/[^/]+)$", 1).alias("file_name"),
        F.row_number().over(w).cast("bigint").alias("line_no"),
        "line",
    )

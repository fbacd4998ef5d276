"""Streaming jobs over the event table, and the fetch job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.session import prepare_session, run_folder
from activity_analytics.sources.fetch import fetch_archives
from activity_analytics.sources.tables import read_archive_hours, table_path
from activity_analytics.streaming.events import dedupe_event_stream, running_star_counts_stream


def stream_dedupe_events(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_dir or run_folder(spark, "stream-dedupe")
    return dedupe_event_stream(spark, table_path(tables_dir, "activity_events"), out)


def stream_running_star_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    out = (output_dir or run_folder(spark, "stream-stars")).rstrip("/")
    # payloads are most of the table, and stars are counted without them
    dedupe_event_stream(spark, table_path(tables_dir, "activity_events"), f"{out}/dedupe", columns=("id", "type", "repo", "created_at"))
    return running_star_counts_stream(spark, f"{out}/dedupe", f"{out}/counts")


def fetch_hourly_archives(spark: SparkSession, tables_dir: str, dest_root: str | None = None,
                          max_attempts: int = 3) -> DataFrame:
    """Download every file the fetch log expects from its source address; returns the new log.

    The expected files are the log's distinct file names with their address.
    ``dest_root`` defaults to a fresh folder under the checkpoint root.  The
    new log is written there once, as ``archive_hours.parquet``, so each run
    needs a folder of its own, which ``daily_ingest`` can load from.
    """
    prepare_session(spark)
    dest = (dest_root or run_folder(spark, "archives")).rstrip("/")
    expected = (
        read_archive_hours(spark, tables_dir)
        .groupBy("file_name")
        .agg(
            F.first("archive_date").alias("archive_date"),
            F.first("archive_hour").alias("archive_hour"),
            F.max("source_uri").alias("source_uri"),
        )
    )
    log = fetch_archives(expected, dest, max_attempts=max_attempts, pause_seconds=0.2, timeout_seconds=5.0)
    log.write.parquet(table_path(dest, "archive_hours"))
    return read_archive_hours(spark, dest)

"""Reading the pipeline's Parquet tables from a folder.

Each table is one Parquet dataset named ``<table>.parquet`` inside the folder.
Reads go through ``spark.read.parquet`` so column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from activity_analytics.schema import EVENT_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded event table, columns in the loader's order."""
    return read_table(spark, tables_dir, "activity_events").select(*EVENT_COLUMNS)


def read_archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_lines").select("file_name", "line_no", "line")


def read_archive_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_hours")

"""Sink jobs: the lake, the event table, the typed load and array-to-NDJSON conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activity_analytics.operators.payloads import trim_push_commits
from activity_analytics.session import prepare_session, run_folder
from activity_analytics.sources import lake as L
from activity_analytics.sources.event_table import read_event_table, replace_event_table
from activity_analytics.sources.json_arrays import line_writer
from activity_analytics.sources.tables import read_events


def write_day_lake(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write the event table to the lake, one folder per UTC day, and read it all back."""
    prepare_session(spark)
    root = lake_root or run_folder(spark, "lake")
    L.write_days(read_events(spark, tables_dir), root)
    return L.read_lake(spark, root)


def replace_events(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Replace the event table with all loaded rows, partitioned by type; read it back."""
    prepare_session(spark)
    path = table_path or run_folder(spark, "event-table")
    replace_event_table(read_events(spark, tables_dir), path)
    return read_event_table(spark, path)


def trim_push_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The optional push rule applied to stored push payloads: first commit url and push id."""
    prepare_session(spark)
    pushes = read_events(spark, tables_dir).filter(F.col("type") == "PushEvent")
    payload, error = trim_push_commits(F.col("payload"))
    return pushes.select("id", payload.alias("payload"), error.alias("error"))


def arrays_to_ndjson(
    spark: SparkSession, array_files: str, output_dir: str, name_col: str | None = "file_name"
) -> DataFrame:
    """Rewrite files that each hold one JSON array as newline-delimited JSON.

    Each file is one task (a JSON array cannot be split), which reads it piece by
    piece and writes one file of lines, an empty one for an empty array.  Elements
    keep their text, only line breaks between tokens become spaces.  An array
    that is cut short or malformed raises an error.  A file is named by the
    value of its ``name_col=`` folder when there is one, else by its base name,
    and its lines lie in the folder ``file_name=<name>`` of ``output_dir``, which
    is replaced.  Both folders are on storage that every executor reaches.
    Returns what was written: ``(file_name, element_no, line)``.
    """
    prepare_session(spark)
    out = output_dir.rstrip("/")
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(array_files)
    path = F.col("path")
    name = F.regexp_extract(path, r"([^/]+)$", 1)
    if name_col:
        folder = F.url_decode(F.url_decode(F.regexp_extract(path, rf"{name_col}=([^/]+)/[^/]*$", 1)))
        name = F.when(folder != "", folder).otherwise(name)
    spark.createDataFrame([], "file_name string, line string").write.mode("overwrite").partitionBy("file_name").text(out)
    raw.select("path", name.alias("file_name")).mapInArrow(line_writer(out), "file_name string, n_elements bigint").agg(
        F.sum("n_elements")
    ).collect()
    return read_ndjson(spark, out)


def read_ndjson(spark: SparkSession, ndjson_dir: str) -> DataFrame:
    """Lines of the files in the ``file_name=<name>`` folders of ``ndjson_dir``, numbered from 1 in each file."""
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.ndjson")
    lines = reader.text(ndjson_dir).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    order = Window.partitionBy("_path").orderBy("_block", "_seq")
    return lines.select(
        F.url_decode(F.url_decode(F.regexp_extract("_path", r"file_name=([^/]+)/[^/]*$", 1))).alias("file_name"),
        F.row_number().over(order).alias("element_no"),
        "line",
    )

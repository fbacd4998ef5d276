"""End-to-end jobs: staged table, report tables, one day end to end, history merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.operators import staging as S
from activity_analytics.plans.ingest import accepted_records, load_day
from activity_analytics.plans.reports import build_report_rows
from activity_analytics.schema import EVENT_COLUMNS, EVENT_DDL
from activity_analytics.session import prepare_session, run_folder
from activity_analytics.sources.catalog import materialize
from activity_analytics.sources.event_table import (
    TYPE_FOLDER,
    by_type,
    history_exists,
    merge_into_history,
    read_by_type,
    read_history,
    write_history,
)
from activity_analytics.sources.tables import read_events

REPORT_TABLES = ("activity_counts", "most_starred", "most_forked", "top_commit_authors")


def write_staged(events: DataFrame, output_dir: str, table_name: str | None = None) -> DataFrame:
    """Write the staged table (partitioned by type, so report filters prune) and its tests.

    Returns the staged table read back; with ``table_name`` it is also
    registered in the catalog under that name.  The three data tests are
    written to ``tests/<name>``; an empty result means the test passed.
    """
    out = output_dir.rstrip("/")
    staged_rows = by_type(S.stage_events(events))
    if table_name:
        materialize(staged_rows, table_name, f"{out}/staged", partition_by=[TYPE_FOLDER])
    else:
        staged_rows.write.mode("overwrite").partitionBy(TYPE_FOLDER).parquet(f"{out}/staged")
    staged = read_by_type(events.sparkSession, f"{out}/staged", f"{EVENT_DDL}, rn bigint")
    tests = {
        "id_unique": S.check_id_unique(staged),
        "id_not_null": S.check_id_not_null(staged),
        "type_accepted": S.check_type_accepted(staged),
    }
    for name, df in tests.items():
        df.write.mode("overwrite").parquet(f"{out}/tests/{name}")
    return staged


def write_reports(
    staged: DataFrame, output_dir: str, per_day: bool, k: int = 10, table_prefix: str | None = None
) -> DataFrame:
    """Write each report as its own table, replaced on every run; return all four read back.

    With ``table_prefix`` each report is also registered in the catalog as
    ``<prefix><report>``, for dashboards that read tables by name.
    """
    out = output_dir.rstrip("/")
    rows = build_report_rows(staged, per_day=per_day, k=k)
    spark = staged.sparkSession
    result = None
    for name in REPORT_TABLES:
        report = rows.filter(F.col("report") == name)
        if table_prefix:
            materialize(report, f"{table_prefix}{name}", f"{out}/reports/{name}")
        else:
            report.write.mode("overwrite").parquet(f"{out}/reports/{name}")
        part = spark.read.parquet(f"{out}/reports/{name}")
        result = part if result is None else result.unionByName(part)
    return result


def stage_events(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the staged table and its three data tests; return the staged table read back."""
    prepare_session(spark)
    out = output_dir or run_folder(spark, "staged")
    return write_staged(read_events(spark, tables_dir), out)


def build_daily_reports(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    table_prefix: str | None = "activity_",
) -> DataFrame:
    """Stage the event table, then rebuild the four reports with ``k`` rows per day.

    The staged table and each report are registered in the catalog
    (``<prefix>staged_events``, ``<prefix><report>``) and replaced on every run.
    """
    prepare_session(spark)
    out = output_dir or run_folder(spark, "daily-reports")
    staged_name = f"{table_prefix}staged_events" if table_prefix else None
    staged = write_staged(read_events(spark, tables_dir), out, table_name=staged_name)
    return write_reports(staged, out, per_day=True, k=k, table_prefix=table_prefix)


def run_day_end_to_end(
    spark: SparkSession, tables_dir: str, day: str = "2025-03-10", output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Ingest one archive day, stage it, and build the reports under the global ``k``-row limit."""
    prepare_session(spark)
    out = output_dir or run_folder(spark, "run-day")
    loaded = load_day(spark, tables_dir, day, out)
    staged = write_staged(loaded["events"], out)
    return write_reports(staged, out, per_day=False, k=k)


def upsert_days_into_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge every archive day's accepted events into the event history keyed by id.

    Without a history in ``output_dir``, one is started from the loaded event
    table (one survivor per id, all null-id rows kept); later calls merge into
    what earlier ones left.  New rows without an id are written to
    ``quarantine/`` instead of being merged.
    """
    prepare_session(spark)
    out = (output_dir or run_folder(spark, "history")).rstrip("/")
    history = f"{out}/events"
    if not history_exists(spark, history):
        events = read_events(spark, tables_dir)
        # rows without an id are no copies of each other, so each of them gets a number of its own
        own = F.when(F.col("id").isNull(), F.monotonically_increasing_id())
        write_history(S.dedupe_events(events.withColumn("own", own), ["id", "own"]), history)
    new_rows = accepted_records(spark, tables_dir).select(*EVENT_COLUMNS)
    no_id = merge_into_history(spark, new_rows, history)
    no_id.write.mode("overwrite").parquet(f"{out}/quarantine")
    return read_history(spark, history)

"""Keep the staged table and its reports up to date day by day, without starting from the whole event table.

The staged table is laid out in blocks of event ids. New events meet only the blocks that may hold earlier copies of them. Whatever
survives there anew tells which dates have changed, and only those dates of the reports are counted again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.operators import staging as S
from activity_analytics.operators.reports import creation_date
from activity_analytics.plans.ingest import accepted_records, archive_days
from activity_analytics.plans.reports import build_report_rows
from activity_analytics.schema import EVENT_COLUMNS
from activity_analytics.session import checkpoint_root, prepare_session, run_folder
from activity_analytics.sources.event_table import HISTORY_BLOCK, history_exists, id_block
from activity_analytics.sources.tables import read_events

REPORTS = ("activity_counts", "most_starred", "most_forked", "top_commit_authors")


def _block() -> Column:
    """The folder of an event; those without an id share one."""
    return F.coalesce(id_block(), F.lit(-1))


def _write_blocks(rows: DataFrame, path: str) -> None:
    """Replace the id blocks that ``rows`` has, and no others."""
    blocks = rows.hint("rebalance", F.col(HISTORY_BLOCK)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    blocks.partitionBy(HISTORY_BLOCK).parquet(path)


def _write_tests(staged: DataFrame, out: str) -> None:
    tests = {"id_unique": S.check_id_unique(staged), "id_not_null": S.check_id_not_null(staged), "type_accepted": S.check_type_accepted(staged)}
    for name, failures in tests.items():
        failures.write.mode("overwrite").parquet(f"{out}/tests/{name}")


def _write_reports(staged: DataFrame, out: str, k: int, dates: list | None = None) -> None:
    """Count the reports, for ``dates`` only if given; rows of other dates stay as they are."""
    spark = staged.sparkSession
    if dates is not None:
        staged = staged.filter(creation_date().isin(dates))
    rows = build_report_rows(staged, per_day=True, k=k)
    for name in REPORTS:
        report, path = rows.filter(F.col("report") == name), f"{out}/reports/{name}"
        if dates is not None:
            kept = spark.read.parquet(path).filter(~F.col("creation_date").isin(dates))
            # reports have a few rows per date; they are read from the table they replace
            report = kept.unionByName(report).checkpoint(eager=True)
        report.write.mode("overwrite").parquet(path)


def start_reports(events: DataFrame, output_dir: str, k: int = 10) -> None:
    """Write the staged table of ``events``, its data tests and its four reports below ``output_dir``."""
    out = output_dir.rstrip("/")
    _write_blocks(S.stage_events(events).withColumn(HISTORY_BLOCK, _block()), f"{out}/staged")
    staged = events.sparkSession.read.parquet(f"{out}/staged")
    _write_tests(staged, out)
    _write_reports(staged, out, k)


def add_events(events: DataFrame, output_dir: str, k: int = 10) -> list:
    """Bring the staged table and the reports below ``output_dir`` up to date with new events; returns the dates that changed.

    Old and new rows of an id compete under the survivor order. An event whose new survivor has another date leaves the counts of its old one.
    Events that are already there change nothing.
    """
    out, spark = output_dir.rstrip("/"), events.sparkSession
    checkpoint_root(spark)
    # the events may come straight from archives, which should be parsed once
    stored = run_folder(spark, "new-events")
    events.select(*EVENT_COLUMNS).write.parquet(stored)
    new = spark.read.parquet(stored).withColumn(HISTORY_BLOCK, _block()).withColumn("_new", F.lit(True))
    touched = new.select(HISTORY_BLOCK).distinct()
    before = spark.read.parquet(f"{out}/staged").drop("rn").join(touched, HISTORY_BLOCK, "left_semi").withColumn("_new", F.lit(False))
    merged = S.dedupe_events(before.unionByName(new), "id", F.col("_new")).checkpoint(eager=True)
    replaced = merged.filter("_new").select("id", creation_date().alias("date"))
    left = before.join(replaced.select(F.col("id").alias("_id")), F.col("id").eqNullSafe(F.col("_id")), "left_semi").select(creation_date().alias("date"))
    dates = [r[0] for r in replaced.select("date").union(left).distinct().collect()]
    if not dates:
        return []
    _write_blocks(merged.drop("_new"), f"{out}/staged")
    staged = spark.read.parquet(f"{out}/staged")
    _write_tests(staged, out)
    _write_reports(staged, out, k, dates)
    return sorted(dates)


def refresh_reports_with_new_days(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 10) -> DataFrame:
    """Add every archive day, oldest first, to the stored staged table and its reports; returns the four reports.

    Without a staged table in ``output_dir``, one is started from the loaded event table. Adding a day again changes nothing.
    """
    prepare_session(spark)
    out = (output_dir or run_folder(spark, "refreshed-reports")).rstrip("/")
    if not history_exists(spark, f"{out}/staged"):
        start_reports(read_events(spark, tables_dir), out, k)
    for day in archive_days(spark, tables_dir):
        add_events(accepted_records(spark, tables_dir, day), out, k)
    return spark.read.parquet(*(f"{out}/reports/{name}" for name in REPORTS))

"""Ingestion jobs over the raw archive lines and the fetch log.

The daily load reads every shard's hourly files of a day, heals split
records, quarantines what it cannot accept, trims payloads, writes the day's
lake folder and replaces the event table.  The other jobs here audit and
report on the same records.  Parsing is one pass per line on the JVM; the
only shuffle of raw text is the per-file window that heals split records.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from activity_analytics.functions import json as J
from activity_analytics.functions.labels import is_known_type
from activity_analytics.functions.names import file_date, file_hour_start, file_shard
from activity_analytics.operators import ingest as I
from activity_analytics.operators import records as REC
from activity_analytics.schema import EVENT_COLUMNS
from activity_analytics.operators.payloads import trim_payload
from activity_analytics.functions.timestamps import parse_event_time
from activity_analytics.session import prepare_session, run_folder
from activity_analytics.sources import archives as A
from activity_analytics.sources import lake as L
from activity_analytics.sources.fetch import fetch_archives
from activity_analytics.sources.event_table import read_event_table, replace_event_table
from activity_analytics.sources.tables import read_archive_hours, read_archive_lines


def day_lines(spark: SparkSession, tables_dir: str, day: str | None = None, archives_dir: str | None = None) -> DataFrame:
    """Archive lines, optionally only those of files named with ``day`` (YYYY-MM-DD).

    They come from the compressed files below ``archives_dir`` if given, else from the table of lines.
    """
    prepare_session(spark)
    if archives_dir is not None:
        return A.read_archive_files(spark, archives_dir, f"{day or '*'}-*.json.gz")
    lines = read_archive_lines(spark, tables_dir)
    if day is not None:
        lines = lines.filter(F.col("file_name").contains(f"{day}-")).filter(
            file_date(F.col("file_name")) == F.lit(day).cast("date")
        )
    return lines


def archive_records(spark: SparkSession, tables_dir: str, day: str | None = None, with_value: bool = False):
    return REC.repair_split_records(day_lines(spark, tables_dir, day), with_value)


def examined_records(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    records, _ = archive_records(spark, tables_dir, day, with_value=True)
    return I.examine_records(records)


def accepted_records(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Events the daily load accepts over all archive days (or one day), repeats included,
    with their source file, first line and raw record."""
    return I.accepted_events(examined_records(spark, tables_dir, day), with_source=True)


# --- line and record views -------------------------------------------------


def parse_archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return REC.parse_archive_lines(day_lines(spark, tables_dir))


def repair_split_records(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rebuild the records of every archive file and list the rejected lines.

    The per-line scan is written once (without parsed values) and both
    outputs are derived from it: ``records/`` and ``rejected_lines/`` (file
    and line number of every non-blank line in no record).  Returns the
    records read back.
    """
    prepare_session(spark)
    out = (output_dir or run_folder(spark, "repair")).rstrip("/")
    scanned = REC.heal_lines(day_lines(spark, tables_dir)).drop("value", "_pair_value")
    scanned.write.mode("overwrite").parquet(f"{out}/scan")
    records, rejected = REC.split_scan(spark.read.parquet(f"{out}/scan"))
    rejected.write.mode("overwrite").parquet(f"{out}/rejected_lines")
    records.write.mode("overwrite").parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records")


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines in no record, with file and line number."""
    _, rejected = archive_records(spark, tables_dir)
    return rejected


def _object_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, _ = archive_records(spark, tables_dir, with_value=True)
    return REC.parsed_records(records.filter("is_object"))


def serialize_json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """actor, repo, org and the raw payload of each object record as JSON text, '{}' if not objects."""
    v = F.col("v")
    return _object_records(spark, tables_dir).select(
        "file_name",
        "first_line",
        *[J.object_text_or_empty(J.member(v, f"$.{f}")).alias(f) for f in ("actor", "repo", "org", "payload")],
    )


def trim_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = _object_records(spark, tables_dir).withColumn("type", J.string_at(F.col("v"), "$.type"))
    payload, error = trim_payload(F.col("v"), F.col("type"))
    return recs.select("file_name", "first_line", "type", payload.alias("payload"), error.alias("error"))


def validate_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = _object_records(spark, tables_dir).withColumn("raw", J.string_at(F.col("v"), "$.created_at"))
    ts = parse_event_time(F.col("raw"))
    return recs.select("file_name", "first_line", "raw", ts.alias("created_at"), ts.isNotNull().alias("valid"))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Every rejected line and record with one reason, written to the rejects table."""
    records, rejected = archive_records(spark, tables_dir, with_value=True)
    bad = I.quarantine(rejected, I.examine_records(records))
    path = rejects_path or run_folder(spark, "rejects")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- fetch and parse audits -------------------------------------------------


def hourly_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return A.hourly_manifest(read_archive_hours(spark, tables_dir))


def fetch_status_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return A.fetch_status_by_hour(read_archive_hours(spark, tables_dir), read_archive_lines(spark, tables_dir)).select(
        "file_name", "attempts", "final_status", "byte_size", "fetched", "lines", "state"
    )


def file_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, rejected = archive_records(spark, tables_dir)
    return A.file_parse_audit(read_archive_hours(spark, tables_dir), records, rejected)


def day_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive day and shard: fetched, empty and incomplete hours, and readiness."""
    hours = read_archive_hours(spark, tables_dir)
    status = A.fetch_status_by_hour(hours, read_archive_lines(spark, tables_dir))
    audit = file_parse_audit(spark, tables_dir)
    joined = status.join(audit.select("file_name", "rejected_lines", "complete"), "file_name", "left")
    fetched = F.col("state") != "missing"
    out = joined.groupBy("archive_date", "shard").agg(
        F.count_if(fetched).cast("int").alias("hours_fetched"),
        F.count_if(F.col("state") == "empty").cast("int").alias("hours_empty"),
        F.count_if(fetched & (F.col("complete") == F.lit(False))).cast("int").alias("hours_incomplete"),
        F.coalesce(F.sum(F.when(fetched, F.col("rejected_lines"))), F.lit(0)).cast("bigint").alias("rejected_lines"),
    )
    return out.withColumn("ready", (F.col("hours_fetched") == 24) & (F.col("hours_incomplete") == 0)).select(
        "archive_date", "shard", "hours_fetched", "hours_empty", "hours_incomplete", "rejected_lines", "ready"
    )


# --- reports on accepted records --------------------------------------------


def new_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types outside the 17 known ones among accepted events, null as its own row."""
    acc = accepted_records(spark, tables_dir)
    return (
        acc.filter(~F.coalesce(is_known_type("type"), F.lit(False)))
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def non_object_field_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.non_object_counts(accepted_records(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: accepted events, those dated before the file's hour or day, and the worst lateness."""
    acc = accepted_records(spark, tables_dir).select(
        "file_name",
        "created_at",
        file_hour_start(F.col("file_name")).alias("_start"),
        file_date(F.col("file_name")).alias("_day"),
    )
    late = F.col("created_at") < F.col("_start")
    lateness = F.unix_seconds("_start") - F.unix_seconds("created_at")
    return acc.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(late).alias("late_events"),
        F.count_if(F.to_date("created_at") < F.col("_day")).alias("previous_day_events"),
        F.max(F.when(late, lateness)).cast("bigint").alias("max_late_seconds"),
    )


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids carried by several accepted records: copies, files, and whether all copies agree.

    Copies agree when their canonical JSON (VARIANT text: sorted keys, no
    spacing) is equal; the digest of that text is what gets shuffled.
    """
    acc = accepted_records(spark, tables_dir).filter(F.col("id").isNotNull())
    canon = F.md5(F.to_json(F.col("v")))
    return (
        acc.select("id", "file_name", canon.alias("_canon"))
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("file_name").alias("files"),
            F.countDistinct("_canon").alias("_forms"),
        )
        .filter(F.col("copies") > 1)
        .select("id", "copies", "files", (F.col("_forms") == 1).alias("identical"))
    )


def cross_day_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    acc = accepted_records(spark, tables_dir).filter(F.col("id").isNotNull())
    return (
        acc.select("id", file_date(F.col("file_name")).alias("_d"))
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("_d").alias("first_date"),
            F.max("_d").alias("last_date"),
        )
        .filter(F.col("first_date") < F.col("last_date"))
    )


# --- the daily load -----------------------------------------------------------


def load_day(
    spark: SparkSession, tables_dir: str, day: str, output_dir: str, archives_dir: str | None = None
) -> dict[str, DataFrame]:
    """Run the daily load for ``day`` and write its outputs under ``output_dir``.

    The day's lines are healed, parsed and judged once, into
    ``records/day=<day>`` (every record and rejected line with its outcome).
    Everything else is derived from that columnar table: ``lake/`` (the
    day's folder replaced), ``rejects/``, ``parse_audit/`` and ``new_types/``
    per day, and ``events/`` (the event table, replaced, partitioned by
    type, loaded from the lake as the typed load).  Returns the written
    tables read back, keyed by name.
    """
    prepare_session(spark)
    out = output_dir.rstrip("/")
    d = F.lit(day).cast("date")
    I.record_outcomes(REC.heal_lines(day_lines(spark, tables_dir, day, archives_dir))).write.mode("overwrite").parquet(f"{out}/records/day={day}")
    outcomes = spark.read.parquet(f"{out}/records/day={day}")

    accepted = outcomes.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS)
    L.write_day(accepted, f"{out}/lake", day)
    outcomes.filter(F.col("reason").isNotNull()).select(
        "file_name", "first_line", "last_line", "reason", "text"
    ).write.mode("overwrite").parquet(f"{out}/rejects/day={day}")

    per_file = outcomes.groupBy("file_name").agg(
        F.count_if(~F.col("reason").eqNullSafe("unparseable")).alias("records"),
        F.count_if(F.col("reason").eqNullSafe("unparseable")).alias("rejected_lines"),
    )
    fetched = A.fetched_files(read_archive_hours(spark, tables_dir).filter(F.col("archive_date") == d))
    fetched.join(per_file, "file_name", "left").select(
        "file_name",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("rejected_lines", F.lit(0)).cast("bigint").alias("rejected_lines"),
        (F.coalesce("rejected_lines", F.lit(0)) == 0).alias("complete"),
    ).write.mode("overwrite").parquet(f"{out}/parse_audit/day={day}")

    day_events = L.read_lake_day(spark, f"{out}/lake", day)
    replace_event_table(day_events, f"{out}/events")
    events = read_event_table(spark, f"{out}/events")
    (
        accepted.filter(~F.coalesce(is_known_type("type"), F.lit(False)))
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("count"))
        .write.mode("overwrite")
        .parquet(f"{out}/new_types/day={day}")
    )
    return {
        "events": events,
        "records": outcomes,
        "rejects": spark.read.parquet(f"{out}/rejects/day={day}"),
        "parse_audit": spark.read.parquet(f"{out}/parse_audit/day={day}"),
        "new_types": spark.read.parquet(f"{out}/new_types/day={day}"),
    }


def daily_ingest(
    spark: SparkSession,
    tables_dir: str,
    day: str = "2025-03-10",
    output_dir: str | None = None,
    archives_dir: str | None = None,
) -> DataFrame:
    """Load one day of raw hourly archives; returns the replaced event table.

    With ``archives_dir`` the lines are read from downloaded files; ``tables_dir`` then needs the fetch log only.
    """
    out = output_dir or run_folder(spark, "daily-ingest")
    return load_day(spark, tables_dir, day, out, archives_dir)["events"]


def load_archive_files(
    spark: SparkSession, expected: DataFrame, output_dir: str, max_attempts: int = 3, pause_seconds: float = 0.5
) -> DataFrame:
    """Fetch all ``expected`` archive files and load what landed; returns the replaced event table.

    ``expected`` has one row per file: file_name, archive_date, archive_hour and source_uri. Below ``output_dir``, which every
    executor must reach, lie the landed files (``archives/``), one row per fetch attempt (``fetch_log/``, kept across
    runs), every record with its outcome (``records/``), what was not accepted and why (``rejects/``), the ``lake/``, in which each expected
    day is replaced, and the event table (``events/``).

    A file appears only once it is whole, under its own name, so repeated transfers and repeated runs add nothing twice. Files that can't
    be fetched are in the log with their last status and don't stop the run; files of earlier runs stay and are loaded again.
    """
    prepare_session(spark)
    out = output_dir.rstrip("/")
    fetch_archives(expected, f"{out}/archives", max_attempts, pause_seconds).write.mode("append").parquet(f"{out}/fetch_log")
    lines = A.read_archive_files(spark, f"{out}/archives", "*.json.gz")
    I.record_outcomes(REC.heal_lines(lines)).write.mode("overwrite").parquet(f"{out}/records")
    outcomes = spark.read.parquet(f"{out}/records")
    rejects = outcomes.filter(F.col("reason").isNotNull()).select("file_name", "first_line", "last_line", "reason", "text")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")

    accepted = outcomes.filter(F.col("reason").isNull())
    # which days have events is noted while they are written, so the records aren't read again for it
    days = Observation()
    dated = accepted.select(*EVENT_COLUMNS, file_date(F.col("file_name")).alias("_day"))
    L.write_days(dated.observe(days, F.collect_set("_day").alias("with_events")), f"{out}/lake", F.col("_day"))
    # a day without events replaces its folder too
    for row in expected.select("archive_date").distinct().collect():
        if row[0] not in days.get["with_events"]:
            L.write_day(accepted.select(*EVENT_COLUMNS).limit(0), f"{out}/lake", row[0].isoformat())
    replace_event_table(accepted, f"{out}/events")
    return read_event_table(spark, f"{out}/events")


def archive_days(spark: SparkSession, tables_dir: str) -> list[str]:
    """The archive days of the fetch log, oldest first (one small aggregate)."""
    days = read_archive_hours(spark, tables_dir).select("archive_date").distinct().orderBy("archive_date").collect()
    return [r[0].isoformat() for r in days]


def day_summary(spark: SparkSession, tables_dir: str, day: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """One row describing what the daily load of ``day`` found and loaded."""
    d = F.lit(day).cast("date")
    hours = read_archive_hours(spark, tables_dir).filter(F.col("archive_date") == d)
    fetch = hours.agg(
        F.countDistinct(file_shard(F.col("file_name"))).alias("shards"),
        F.countDistinct(F.when(F.col("http_status") == 200, F.col("file_name"))).alias("files_fetched"),
    )
    lines = day_lines(spark, tables_dir, day).agg(F.count(F.lit(1)).alias("lines"))
    audit = loaded["records"].agg(
        F.count_if(~F.col("reason").eqNullSafe("unparseable")).alias("records"),
        F.count_if(F.col("reason").eqNullSafe("unparseable")).alias("rejected_lines"),
    )
    events = loaded["events"].agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("id").alias("distinct_ids")
    )
    row = {}
    for part in (fetch, lines, audit, events):
        row.update(part.first().asDict())
    return spark.createDataFrame(
        [(day, row["shards"], 24 * row["shards"], row["files_fetched"], row["lines"], row["records"],
          row["rejected_lines"], row["events"], row["distinct_ids"])],
        "archive_date string, shards bigint, files_expected bigint, files_fetched bigint, lines bigint, "
        "records bigint, rejected_lines bigint, events bigint, distinct_ids bigint",
    ).withColumn("archive_date", F.col("archive_date").cast("date"))


def backfill_days(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the daily load for every archive day, oldest first, resuming after a stop.

    Finished days are recorded in ``progress/``; a rerun skips them, so a
    stopped backfill resumes at the first unfinished day and rerunning a
    finished day changes nothing.
    """
    prepare_session(spark)
    out = (output_dir or run_folder(spark, "backfill")).rstrip("/")
    progress = f"{out}/progress"
    done = set(finished_days(spark, progress))
    for day in archive_days(spark, tables_dir):
        if day in done:
            continue
        loaded = load_day(spark, tables_dir, day, out)
        day_summary(spark, tables_dir, day, loaded).write.mode("append").parquet(progress)
    return spark.read.parquet(progress)


def finished_days(spark: SparkSession, progress_path: str) -> list[str]:
    """Days already recorded in the progress log (none when the log does not exist yet)."""
    try:
        rows = spark.read.parquet(progress_path).select("archive_date").collect()
    except AnalysisException:
        return []
    return [r[0].isoformat() for r in rows]

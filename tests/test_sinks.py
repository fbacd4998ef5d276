"""Lake, event table, history merge, streams and fetching: round trips and rerun laws."""

import gzip
import os
from datetime import datetime

from pyspark.sql import functions as F

from activity_analytics.operators import staging as S
from activity_analytics.plans import pipeline, streams
from activity_analytics.schema import EVENT_COLUMNS
from activity_analytics.session import prepare_session
from activity_analytics.sources.fetch import fetch_archives
from tests.helpers import as_rows, spark_rows


def _events(spark, folder):
    prepare_session(spark)
    return spark.read.parquet(f"{folder}/activity_events.parquet").select(*EVENT_COLUMNS)


def test_stream_dedupe_keeps_first_in_stored_order(spark, sf001, scratch):
    got = streams.stream_dedupe_events(spark, sf001, f"{scratch}/dedupe")
    seen, expected = set(), []
    for row in _events(spark, sf001).collect():
        if row.id is not None:
            if row.id in seen:
                continue
            seen.add(row.id)
        expected.append(tuple(row))
    assert spark_rows(got) == as_rows(expected)
    again = streams.stream_dedupe_events(spark, sf001, f"{scratch}/dedupe")
    assert spark_rows(again) == as_rows(expected)


def test_stream_star_counts_match_batch(spark, sf001, scratch):
    got = streams.stream_running_star_counts(spark, sf001, f"{scratch}/stars")
    from activity_analytics.streaming.events import dedupe_event_stream
    from activity_analytics.functions.json import parse, string_at

    rows = dedupe_event_stream(spark, f"{sf001}/activity_events.parquet", f"{scratch}/stars/dedupe")
    batch = (
        rows.filter(F.col("type") == "WatchEvent")
        .groupBy(F.to_date("created_at").alias("creation_date"), string_at(parse(F.col("repo")), "$.name").alias("repo_name"))
        .agg(F.count(F.lit(1)).alias("stars"))
    )
    assert spark_rows(got) == spark_rows(batch)


def test_fetch_retries_and_logs_each_attempt(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    with gzip.open(f"{src}/a.json.gz", "wt") as fh:
        fh.write('{"id":"1"}\n')
    expected = spark.createDataFrame(
        [
            ("000/2024-04-01-0.json.gz", "2024-04-01", 0, f"file://{src}/a.json.gz"),
            ("000/2024-04-01-1.json.gz", "2024-04-01", 1, f"file://{src}/missing.json.gz"),
        ],
        "file_name string, archive_date string, archive_hour int, source_uri string",
    ).withColumn("archive_date", F.col("archive_date").cast("date"))
    log = fetch_archives(expected, f"{scratch}/dest", max_attempts=2, pause_seconds=0.0).collect()
    by_file = {}
    for r in log:
        by_file.setdefault(r.file_name, []).append((r.attempt, r.http_status))
    assert by_file["000/2024-04-01-0.json.gz"] == [(1, 200)]
    assert [a for a, _ in by_file["000/2024-04-01-1.json.gz"]] == [1, 2]
    with gzip.open(f"{scratch}/dest/000/2024-04-01-0.json.gz", "rt") as fh:
        assert fh.read() == '{"id":"1"}\n'


def test_read_raw_gzip_archives(spark, scratch):
    from activity_analytics.sources.archives import read_archive_files

    folder = f"{scratch}/000"
    os.makedirs(folder)
    # Made-up archive lines, including a record split over two lines and a blank line.
    lines = ['{"id":"1","type":"WatchEvent"}', '{"id":"2",', '"type":"ForkEvent"}', "", '{"id":"3"}']
    with gzip.open(f"{folder}/2024-04-01-0.json.gz", "wt") as fh:
        fh.write("\n".join(lines) + "\n")
    with gzip.open(f"{folder}/2024-04-01-1.json.gz", "wt") as fh:
        fh.write('{"id":"4"}\n')
    got = sorted(tuple(r) for r in read_archive_files(spark, f"{scratch}/000/*.json.gz").collect())
    expected = [("000/2024-04-01-0.json.gz", i + 1, line) for i, line in enumerate(lines)]
    expected.append(("000/2024-04-01-1.json.gz", 1, '{"id":"4"}'))
    assert got == sorted(expected)


def test_reports_are_registered_tables(spark, sf0001, scratch):
    rows = pipeline.build_daily_reports(spark, sf0001, f"{scratch}/reports", table_prefix="t_")
    assert spark.table("t_most_starred").count() == rows.filter(F.col("report") == "most_starred").count()
    assert spark.table("t_staged_events").count() == S.stage_events(_events(spark, sf0001)).count()


def test_stream_ingests_raw_gzip_archives(spark, scratch):
    from activity_analytics.operators.ingest import accepted_events, examine_records
    from activity_analytics.operators.records import repair_split_records
    from activity_analytics.sources.archives import read_archive_files
    from activity_analytics.streaming.archives import ingest_archive_stream

    landing = f"{scratch}/landing/000"
    os.makedirs(landing)
    # Made-up archive lines: events, a split event, junk and a blank line.
    files = {
        "2024-04-01-0.json.gz": [
            '{"id":"1","type":"WatchEvent","actor":{},"repo":{"name":"o/a"},"payload":{},"created_at":"2024-04-01T00:00:01Z"}',
            '{"id":"2","type":"ForkEvent","actor":{},"repo":{"name":"o/a"},',
            '"payload":{"forkee":{"url":"u"}},"created_at":"2024-04-01T00:00:02Z"}',
            "junk",
            "",
        ],
        "2024-04-01-1.json.gz": [
            '{"id":"3","type":"PushEvent","actor":{},"repo":{},"payload":{"commits":[]},"created_at":"2024-04-01T01:00:00Z"}',
        ],
    }
    for name, lines in files.items():
        with gzip.open(f"{landing}/{name}", "wt") as fh:
            fh.write("\n".join(lines) + "\n")
    streamed = ingest_archive_stream(spark, f"{scratch}/landing/*/*.json.gz", f"{scratch}/out", landing_format="text")
    records, _ = repair_split_records(read_archive_files(spark, f"{scratch}/landing/*/*.json.gz"), with_value=True)
    batch = accepted_events(examine_records(records))
    assert spark_rows(streamed.select(*EVENT_COLUMNS)) == spark_rows(batch)
    assert sorted(r.id for r in streamed.collect()) == [1, 2, 3]
    rejects = spark.read.parquet(f"{scratch}/out/rejects").collect()
    assert [(r.file_name, r.first_line, r.reason) for r in rejects] == [("000/2024-04-01-0.json.gz", 4, "unparseable")]


def test_one_large_archive_file_is_parsed_by_several_tasks(spark, tmp_path):
    from activity_analytics.streaming.archives import ingest_archive_stream

    # events made up for the test, with text that hardly shrinks when it's compressed
    text = F.concat(*[F.sha2(F.concat("id", F.lit(f"-{k}")), 512) for k in range(24)])
    line = F.concat(F.lit('{"type": "WatchEvent", "actor": {}, "repo": {}, "created_at": "2025-03-10T00:00:00Z", "payload": {"text": "'), text, F.lit('"}, "id": '), "id", F.lit("}"))
    lines = spark.range(1, 4001).select(F.lit("000/2025-03-10-0.json.gz").alias("file_name"), F.col("id").alias("line_no"), line.alias("line"))
    lines.withColumn("fetched_at", F.current_timestamp()).coalesce(1).write.parquet(str(tmp_path / "landing"))
    events = ingest_archive_stream(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    assert events.agg(F.count("id"), F.count_distinct("id")).first() == (4000, 4000)
    assert len(events.inputFiles()) > 1


def test_stream_reads_landing_files_once(spark, tmp_path, monkeypatch):
    """Made-up archives, whose landing files are gone once their lines are parsed; one archive landed twice, one has no fetch time."""
    from activity_analytics.streaming import archives

    def event(i):
        return f'{{"id": {i}, "type": "WatchEvent", "actor": {{}}, "repo": {{}}, "payload": {{}}, "created_at": "2025-03-10T00:00:00Z"}}'

    def parse_and_lose(lines):
        healed = heal_lines(lines)
        for file in landing.iterdir():
            file.unlink()
        return healed

    heal_lines, landing = archives.heal_lines, tmp_path / "landing"
    a, b, c = (f"000/2025-03-10-{hour}.json.gz" for hour in range(3))
    early, late = datetime(2025, 3, 10, 1), datetime(2025, 3, 10, 2, 0, 0, 7)
    for row in (a, 1, event(1), late), (a, 2, event(2), early), (b, 1, event(3), None), (None, 1, event(4), early), (c, 1, "junk", early):
        spark.createDataFrame([row], archives.LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(str(landing))
    monkeypatch.setattr(archives, "heal_lines", parse_and_lose)
    events = archives.ingest_archive_stream(spark, str(landing), str(tmp_path / "out"))
    assert sorted((r.id, r.file_name, r.fetched_at) for r in events.collect()) == [(1, a, late), (2, a, late), (3, b, None), (4, None, None)]


def test_star_counts_leave_payloads_unread(spark, sf001, scratch):
    streams.stream_running_star_counts(spark, sf001, f"{scratch}/stars")
    assert set(spark.read.parquet(f"{scratch}/stars/dedupe/events").columns) == {"id", "type", "repo", "created_at", "batch"}

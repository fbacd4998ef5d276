"""From hourly archives at an address to the event table, and reports that read few columns; archives are made up for the test."""

import gzip
import io
import urllib.request
from datetime import date
from email.message import Message

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from activity_analytics.operators import reports as R
from activity_analytics.operators import staging as S
from activity_analytics.plans import ingest, reports, streams
from activity_analytics.sources.fetch import _download
from tests.helpers import spark_rows

EVENT = '{"id":"%d","type":"WatchEvent","actor":{},"repo":{"name":"o/a"},"payload":{},"created_at":"2024-04-01T00:00:01Z"}'


def test_fetched_archives_load_into_the_event_table(spark, tmp_path):
    (tmp_path / "origin").mkdir()
    hours = []
    for hour, ids in enumerate([(1, 2), (3,), ()]):
        source = tmp_path / f"origin/{hour}.gz"
        source.write_bytes(gzip.compress("".join(EVENT % i + "\n" for i in ids).encode()))
        hours.append((f"000/2024-04-01-{hour}.json.gz", 1, date(2024, 4, 1), hour, f"file://{source}"))
    log = spark.createDataFrame(hours, "file_name string, attempt int, archive_date date, archive_hour int, source_uri string")
    log.write.parquet(f"{tmp_path}/tables/archive_hours.parquet")

    landing = f"file://{tmp_path}/landing"
    fetched = streams.fetch_hourly_archives(spark, f"{tmp_path}/tables", landing)
    assert [(r.http_status, r.byte_size > 0) for r in fetched.collect()] == [(200, True)] * 3
    events = ingest.daily_ingest(spark, landing, "2024-04-01", f"{tmp_path}/loaded", archives_dir=landing)
    assert sorted(r.id for r in events.collect()) == [1, 2, 3]
    assert ingest.day_lines(spark, landing, "2024-04-02", landing).count() == 0


@pytest.mark.parametrize(("length", "expected"), [("5", (200, 5)), ("9", (0, None)), (None, (200, 5))])
def test_cut_short_answer_is_no_file(tmp_path, monkeypatch, length, expected):
    class Answer(io.BytesIO):
        status = 200
        headers = Message()

    if length:
        Answer.headers["Content-Length"] = length
    monkeypatch.setattr(urllib.request, "urlopen", lambda uri, timeout: Answer(b"12345"))
    assert _download("http://archive.example/a", fs.LocalFileSystem(), f"{tmp_path}/000/a", 1.0) == expected
    assert [p.name for p in (tmp_path / "000").iterdir()] == (["a"] if expected[0] else [])


def test_counts_by_date_and_label_read_few_columns(spark, sf0001, capsys):
    staged = S.stage_events(spark.read.parquet(f"{sf0001}/activity_events.parquet"))
    total = reports.daily_activity_total(spark, sf0001)
    assert spark_rows(total) == spark_rows(R.daily_total(staged))
    assert spark_rows(reports.activity_counts_per_day(spark, sf0001)) == spark_rows(R.label_counts(staged))
    total.explain("formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema")]
    assert scans == ["ReadSchema: struct<created_at:timestamp,id:bigint>"]


def test_first_of_each_id_prefers_missing_values(spark):
    rows = spark.createDataFrame([(1, None, "b"), (1, None, None), (2, "2024-04-01", "a"), (None, None, "x"), (None, None, "y")], "id long, created_at string, type string")
    rows = rows.withColumn("created_at", F.col("created_at").cast("timestamp"))
    assert sorted(str(r.type) for r in S.first_of_each_id(rows, "created_at", "type").collect()) == ["None", "a", "x"]
    with pytest.raises(ValueError):
        S.first_of_each_id(rows, "type")

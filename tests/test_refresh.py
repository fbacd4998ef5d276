"""Reports refreshed day by day against reports built from all events at once; archives are made up for the test."""

import gzip
from datetime import date

from pyspark.sql import functions as F

from activity_analytics.operators import staging as S
from activity_analytics.plans import ingest, refresh
from activity_analytics.plans.reports import build_report_rows
from activity_analytics.schema import EVENT_COLUMNS, EVENT_DDL
from activity_analytics.sources.tables import read_events
from tests.helpers import spark_rows


def event(event_id, stamp, repo="o/a", event_type="WatchEvent"):
    return ("{}", True, f'{{"name": "{repo}"}}', "{}", "{}", stamp, event_type, event_id)


def events_of(spark, rows):
    return spark.createDataFrame(rows, EVENT_DDL.replace("timestamp", "string")).withColumn("created_at", F.col("created_at").cast("timestamp"))


def test_refreshed_reports_equal_rebuilt_ones(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    refreshed = spark_rows(refresh.refresh_reports_with_new_days(spark, sf0001, out))
    every = read_events(spark, sf0001).unionByName(ingest.accepted_records(spark, sf0001).select(*EVENT_COLUMNS))
    assert refreshed == spark_rows(build_report_rows(S.stage_events(every), per_day=True))
    staged = spark.read.parquet(f"{out}/staged")
    assert staged.count() == every.select("id").distinct().count() and spark.read.parquet(f"{out}/tests/id_unique").count() == 0
    assert refresh.add_events(ingest.accepted_records(spark, sf0001, "2025-03-10"), out) == []


def test_an_earlier_copy_moves_its_count(spark, tmp_path):
    out = str(tmp_path / "out")
    refresh.start_reports(events_of(spark, [event(1, "2025-03-02 00:00:05"), event(2, "2025-03-03 01:00:00"), event(None, "2025-03-04 01:00:00")]), out)
    new = [event(1, "2025-03-01 23:59:59"), event(2, "2025-03-03 02:00:00"), event(3, "2025-03-05 00:00:00"), event(None, "2025-03-04 01:00:00")]
    assert refresh.add_events(events_of(spark, new), out) == [date(2025, 3, 1), date(2025, 3, 2), date(2025, 3, 5)]
    rows = spark.read.parquet(f"{out}/reports/most_starred").select("creation_date", "subject", "count").collect()
    assert sorted(tuple(r) for r in rows) == [(date(2025, 3, d), "o/a", 1) for d in (1, 3, 4, 5)]


LINE = '{"id":"%d","type":"WatchEvent","actor":{},"repo":{"name":"o/a"},"payload":{},"public":true,"created_at":"2025-03-0%dT00:00:01Z"}\n'


def test_archives_are_fetched_and_loaded_in_one_run(spark, tmp_path):
    texts = {
        "000/2025-03-01-0.json.gz": gzip.compress((LINE % (1, 1) + LINE % (1, 1) + "junk\n").encode()),
        "001/2025-03-01-0.json.gz": gzip.compress((LINE % (2, 1)).encode()) + gzip.compress((LINE % (3, 1)).encode()),
        "000/2025-03-02-5.json.gz": gzip.compress(b""),
        "000/2025-03-02-6.json.gz": gzip.compress((LINE % (4, 2) * 50).encode())[:-12],
        "000/2025-03-03-0.json.gz": None,
    }
    rows = []
    for i, (name, data) in enumerate(texts.items()):
        if data is not None:
            (tmp_path / str(i)).write_bytes(data)
        rows.append((name, date.fromisoformat(name[4:14]), int(name.split("-")[-1].split(".")[0]), f"file://{tmp_path}/{i}"))
    expected = spark.createDataFrame(rows, "file_name string, archive_date date, archive_hour int, source_uri string")
    out = str(tmp_path / "out")
    for run in (1, 2):
        events = ingest.load_archive_files(spark, expected, out, max_attempts=2, pause_seconds=0)
        assert sorted(r["id"] for r in events.collect()) == [1, 1, 2, 3]
        log = spark.read.parquet(f"{out}/fetch_log")
        assert log.count() == 7 * run and log.filter("http_status != 200").count() == 4 * run
    assert [r["text"] for r in spark.read.parquet(f"{out}/rejects").collect()] == ["junk"]
    assert sorted(p.name for p in (tmp_path / "out/lake").glob("day=*")) == ["day=2025-03-01", "day=2025-03-02", "day=2025-03-03"]


def test_empty_days_are_found_without_reading_records_again(spark, tmp_path, monkeypatch):
    """A day whose archive first has an event and then none; the other day keeps its events."""
    rows = [(f"000/2025-03-0{day}-0.json.gz", date(2025, 3, day), 0, f"file://{tmp_path}/{day}") for day in (1, 2)]
    expected = spark.createDataFrame(rows, "file_name string, archive_date date, archive_hour int, source_uri string")
    out, collected, frame = str(tmp_path / "out"), [], type(expected)
    collect = frame.collect
    for first, second, ids in (LINE % (1, 1), LINE % (2, 2), [1, 2]), (LINE % (1, 1), "junk\n", [1]), ("junk\n", "", []):
        for day, text in enumerate((first, second), 1):
            (tmp_path / str(day)).write_bytes(gzip.compress(text.encode()))
        with monkeypatch.context() as patched:
            patched.setattr(frame, "collect", lambda self: collected.extend(self.inputFiles()) or collect(self))
            events = ingest.load_archive_files(spark, expected, out, pause_seconds=0)
        assert sorted(r.id for r in events.collect()) == ids
        assert sorted(int(r.id) for r in spark.read.schema("id string").json(f"{out}/lake").collect()) == ids
    assert not [file for file in collected if "/records/" in file]


def test_new_events_are_computed_once(spark, tmp_path):
    out, seen = str(tmp_path / "out"), spark.sparkContext.accumulator(0)
    refresh.start_reports(events_of(spark, [event(1, "2025-03-02 00:00:05")]), out)

    @F.udf("string")
    def read(org):
        seen.add(1)
        return org

    new = events_of(spark, [event(n, "2025-03-03 00:00:00") for n in range(2, 7)]).withColumn("org", read("org"))
    assert refresh.add_events(new, out) == [date(2025, 3, 3)]
    assert seen.value == 5

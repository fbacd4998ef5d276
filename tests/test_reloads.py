"""Reloads, empty days and values at the edge of what is accepted, with made-up rows."""

import os

import io
import json
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from activity_analytics.functions.timestamps import parse_event_time
from activity_analytics.operators import reports, staging
from activity_analytics.plans.pipeline import upsert_days_into_history
from activity_analytics.plans.sinks import arrays_to_ndjson
from activity_analytics.schema import EVENT_SCHEMA
from activity_analytics.sources.json_arrays import elements
from activity_analytics.streaming.archives import ARRIVAL_SCHEMA, hourly_type_counts_stream, late_event_audit_stream
from activity_analytics.streaming.events import dedupe_event_stream

ARRIVALS = ARRIVAL_SCHEMA.removesuffix(", batch bigint")


def test_trailing_newline_is_no_timestamp(spark):
    rows = spark.createDataFrame([("2025-03-10T01:02:03Z",), ("2025-03-10T01:02:03Z\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_event_time(F.col("t"))).collect()] == [False, True]


def test_history_starts_with_every_row_without_id(spark, scratch):
    """Made-up events: equal rows without an id all stay, an id that comes twice stays once."""
    rows = [("{}", True, "{}", p, "{}", None, "PushEvent", i) for i, p in [(None, "a"), (None, "a"), (None, None), (7, "b"), (7, "a"), (7, "a")]]
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(f"{scratch}/activity_events.parquet")
    spark.createDataFrame([], "file_name string, line_no bigint, line string").write.parquet(f"{scratch}/archive_lines.parquet")
    for _ in range(2):
        got = upsert_days_into_history(spark, scratch, f"{scratch}/out")
        assert sorted((str(r.id), str(r.payload)) for r in got.collect()) == [("7", "a"), ("None", "None"), ("None", "a"), ("None", "a")]


def test_large_and_pretty_arrays(spark, tmp_path):
    (tmp_path / "in").mkdir()
    many = [{"n": i, "text": "ü\n" * 50} for i in range(25_000)]
    (tmp_path / "in/many.json").write_text(json.dumps(many))
    (tmp_path / "in/pretty.json").write_text(json.dumps([{"a": [1, None]}, 2], indent=2))
    (tmp_path / "in/empty.json").write_text(" [ ] ")
    got = arrays_to_ndjson(spark, str(tmp_path / "in"), str(tmp_path / "out"), name_col=None).collect()
    found = {}
    for r in sorted(got):
        assert "\n" not in r["line"]
        found.setdefault(r["file_name"], []).append(json.loads(r["line"]))
    assert found == {"many.json": many, "pretty.json": [{"a": [1, None]}, 2]}


def test_arrays_are_read_piece_by_piece():
    values = [12.5e-3, -7, "a]\\\"[, ", {"k": [1, {"deep": None}]}, [], True, 123456789]
    text = " " + json.dumps(values, indent=1) + "\n"
    for piece in (1, 2, 3, 7, 1000):
        assert [json.loads(e) for e in elements(io.StringIO(text), piece)] == values
    assert list(elements(io.StringIO("[ ]"), 1)) == []
    for broken in ("", "{}", "[1", "[1,", "[1,]", "[1 2]", '["a', "[1.]"):
        with pytest.raises(ValueError):
            list(elements(io.StringIO(broken), 2))


def test_empty_array_leaves_an_empty_file(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/none at+all.json").write_text("[]")
    arrays_to_ndjson(spark, str(tmp_path / "in"), str(tmp_path / "out"), name_col=None)
    assert [f.stat().st_size for f in tmp_path.glob("out/*/*.ndjson")] == [0]
    (tmp_path / "in/none at+all.json").write_text("[3]")
    got = arrays_to_ndjson(spark, str(tmp_path / "in"), str(tmp_path / "out"), name_col=None).collect()
    assert [tuple(r) for r in got] == [("none at+all.json", 1, "3")]


def test_tied_copies_follow_the_survivor_order(spark):
    """Made-up copies of events that tie on time and type but name different repositories."""
    at = datetime(2025, 3, 1)
    rows = [
        # the smaller payload decides, against the order of the names
        ("{}", True, '{"name": "b"}', '{"a": 1}', "{}", at, "WatchEvent", 1),
        ("{}", True, '{"name": "a"}', '{"a": 2}', "{}", at, "WatchEvent", 1),
        ("{}", True, '{"name": "c"}', "{}", "{}", at, "WatchEvent", 2),
        ("{}", True, '{"name": "c"}', '{"x": 1}', "{}", at, "WatchEvent", 2),
        # an earlier type wins, so the star does not count
        ("{}", True, '{"name": "d"}', "{}", "{}", at, "ForkEvent", 3),
        ("{}", True, '{"name": "d"}', "{}", "{}", at, "WatchEvent", 3),
        ("{}", True, "{}", "{}", "{}", at, "WatchEvent", None),
        # text order: a quotation mark comes before a closing brace
        ("{}", True, '{"name": "e"}', '{"z": 1}', "{}", at, "WatchEvent", None),
    ]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = staging.staged_values(events, "WatchEvent", reports.repo_name()).collect()
    assert sorted(r["value"] for r in got) == ["b", "c", "e"]
    agreed = staging.staged_values(events.filter("id = 2"), "WatchEvent", reports.repo_name()).collect()
    assert [tuple(r) for r in agreed] == [(at, "c")]


def test_late_event_audit_lists_each_file_once(spark, scratch):
    """Made-up arrivals of two files; the second file's events come in two parts, with a restart between them."""
    def arrive(batch, rows):
        events = spark.createDataFrame([("{}", True, "{}", "{}", "{}", t, "PushEvent", i, f, i, t) for i, (f, t) in enumerate(rows)], ARRIVALS)
        events.write.parquet(f"{scratch}/in/events/batch={batch}")

    first, second = "000/2025-03-10-5.json.gz", "000/2025-03-10-6.json.gz"
    arrive(0, [(first, datetime(2025, 3, 10, 5, 1)), (second, datetime(2025, 3, 10, 4))])
    late_event_audit_stream(spark, f"{scratch}/in", f"{scratch}/out")
    arrive(1, [(second, datetime(2025, 3, 10, 3, 59, 59))])
    for _ in range(2):
        got = late_event_audit_stream(spark, f"{scratch}/in", f"{scratch}/out")
        assert sorted(map(tuple, got.collect())) == [(first, 0, 1, 0, None), (second, 1, 2, 1, 7201)]


def test_dedupe_stream_takes_many_files_at_once_and_remembers_ids(spark, scratch):
    """Made-up events in several files; a later file repeats an id that an earlier run has emitted."""

    def add(ids: list) -> None:
        rows = spark.range(1).select(F.explode(F.array(*(F.lit(i).cast("bigint") for i in ids))).alias("id"))
        rows.selectExpr(*("id" if c == "id" else f"cast(null as {t}) as {c}" for c, t in ((f.name, f.dataType.simpleString()) for f in EVENT_SCHEMA))).coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    for ids in [1, 2, 2], [2, 3, None], [None, 1]:
        add(ids)
    got = dedupe_event_stream(spark, f"{scratch}/in", f"{scratch}/out")
    assert sorted(str(r.id) for r in got.collect()) == ["1", "2", "3", "None", "None"]
    assert len([f for f in os.listdir(f"{scratch}/out/_checkpoints/dedupe/commits") if f.isdigit()]) == 1
    add([3, 4, 4])
    got = dedupe_event_stream(spark, f"{scratch}/in", f"{scratch}/out")
    assert sorted(str(r.id) for r in got.collect()) == ["1", "2", "3", "4", "None", "None"]


def test_hourly_counts_take_many_files_at_once(spark, scratch):
    """Made-up arrivals in three files; an event that is three hours old is too late."""
    name = "000/2025-03-10-5.json.gz"
    for batch, at in enumerate([datetime(2025, 3, 10, 5, 1), datetime(2025, 3, 10, 5, 2), datetime(2025, 3, 10, 2)]):
        events = spark.createDataFrame([("{}", True, "{}", "{}", "{}", at, "PushEvent", batch, name, 1, at)], ARRIVALS)
        events.coalesce(1).write.parquet(f"{scratch}/in/events/batch={batch}")
    got = hourly_type_counts_stream(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert [(r["window_start"], r["count"]) for r in got] == [(datetime(2025, 3, 10, 5), 2)]
    assert len([f for f in os.listdir(f"{scratch}/out/_checkpoints/hourly/commits") if f.isdigit()]) == 1

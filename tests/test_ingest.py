"""The daily load: acceptance, trimming and serialisation, fixture vectors and a golden day."""

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from activity_analytics.operators.payloads import trim_payload
from activity_analytics.functions import json as J
from activity_analytics.plans import ingest, pipeline
from activity_analytics.session import prepare_session
from tests.reference_load import canonical, examine
from tests.test_records import scan

JSON_COLS = (0, 2, 3, 4)


def _canon_row(row):
    return tuple(canonical(v) if i in JSON_COLS else v for i, v in enumerate(row))


def _folders(data_root):
    return [f for f in (f"{data_root}/sf0.01", f"{data_root}/odd") if os.path.isdir(f)]


def test_accepted_events_match_reference(spark, data_root):
    for folder in _folders(data_root):
        got = ingest.accepted_records(spark, folder).select(
            "org", "public", "repo", "payload", "actor", "created_at", "type", "id"
        )
        got_rows = sorted((_canon_row(tuple(r)) for r in got.collect()), key=repr)
        records, _ = scan(spark.read.parquet(f"{folder}/archive_lines.parquet").toPandas())
        expected = []
        for rec in records:
            reason, row = examine(rec[3])
            if reason is None:
                expected.append(_canon_row(row))
        assert got_rows == sorted(expected, key=repr)


def test_rejection_reasons_match_reference(spark, data_root):
    for folder in _folders(data_root):
        bad = ingest.quarantine_bad_lines(spark, folder)
        got = sorted((r.file_name, r.first_line, r.reason) for r in bad.collect())
        lines = spark.read.parquet(f"{folder}/archive_lines.parquet").toPandas()
        records, rejected = scan(lines)
        expected = [(f, n, "unparseable") for f, n in rejected]
        for rec in records:
            reason, _ = examine(rec[3])
            if reason is not None:
                expected.append((rec[0], rec[1], reason))
        assert got == sorted(expected)


# Made-up payload trimming vectors: (type, payload JSON or None when absent, expected JSON or "error").
VECTORS = [
    ("CommitCommentEvent", '{"comment":{"url":"u","body":"b"}}', '{"comment":{"url":"u"}}'),
    ("CommitCommentEvent", "{}", '{"comment":{"url":null}}'),
    ("CommitCommentEvent", '{"comment":null}', "error"),
    ("ForkEvent", '{"forkee":{"url":"u","size":3}}', '{"forkee":{"url":"u"}}'),
    ("ForkEvent", None, '{"forkee":{"url":null}}'),
    ("IssueCommentEvent", '{"action":"a","comment":{"url":"u"}}', '{"comment":{"url":"u"}}'),
    ("IssuesEvent", '{"action":"a","issue":{"url":"u"}}', '{"issue":{"url":"u"}}'),
    ("MemberEvent", '{"action":"a","member":{}}', '{"member":{"url":null},"action":"a"}'),
    ("MemberEvent", '{"member":{"url":"u"}}', "error"),
    ("PullRequestEvent", '{"action":null,"pull_request":{"url":"u"}}', '{"pull_request":{"url":"u"},"action":null}'),
    ("PullRequestReviewCommentEvent", '{"action":"a","comment":{"url":"u"}}', '{"comment":{"url":"u"},"action":"a"}'),
    (
        "PullRequestReviewEvent",
        '{"action":"a","review":{"id":7,"submitted_at":null,"html_url":"h","pull_request_url":"p","body":"b"}}',
        '{"review":{"id":7,"submitted_at":null,"html_url":"h","pull_request_url":"p"},"action":"a"}',
    ),
    (
        "PullRequestReviewEvent",
        '{"action":"a","review":{"id":7,"html_url":"h","pull_request_url":"p"}}',
        '{"review":null,"action":"a"}',
    ),
    ("ReleaseEvent", '{"action":"a","release":{"url":"u","name":"n"}}', '{"release":{"url":"u"},"action":"a"}'),
    ("SponsorshipEvent", '{"action":"a"}', "{}"),
    ("GollumEvent", '{"pages":[{"title":"t"}]}', '{"pages":[{"title":"t"}]}'),
    ("DiscussionEvent", '{"x":1}', "{}"),
    ("PushEvent", None, "error"),
    ("PushEvent", "null", "{}"),
    ("PushEvent", "[1]", "{}"),
]


def test_trimming_vectors(spark):
    prepare_session(spark)
    rows = []
    for i, (etype, payload, _) in enumerate(VECTORS):
        body = {"type": etype}
        text = json.dumps(body)[:-1] + ("" if payload is None else f',"payload":{payload}') + "}"
        rows.append((i, text))
    df = spark.createDataFrame(rows, "i int, record string").withColumn("v", J.parse(F.col("record")))
    payload, error = trim_payload(F.col("v"), J.string_at(F.col("v"), "$.type"))
    got = {r.i: (r.p, r.e) for r in df.select("i", payload.alias("p"), error.alias("e")).collect()}
    for i, (etype, raw, expected) in enumerate(VECTORS):
        p, e = got[i]
        if expected == "error":
            assert e and p is None, (etype, raw)
        else:
            assert not e and json.loads(p) == json.loads(expected), (etype, raw, p)


# A made-up golden day: the first line in hour 0, the rest in hour 1, id 1 repeated across files.
GOLDEN = [
    '{"id":"1","type":"PushEvent","actor":{"display_login":"ann"},"repo":{"name":"o/a"},"payload":{"commits":[{"author":{"name":"Ann"}},{"author":{"name":"Ann"}},{"author":{"name":"Bo"}}]},"public":true,"created_at":"2024-04-01T00:59:59Z"}',
    '{"id":"1","type":"PushEvent","actor":{"display_login":"ann"},"repo":{"name":"o/a"},"payload":{"commits":[{"author":{"name":"Ann"}},{"author":{"name":"Ann"}},{"author":{"name":"Bo"}}]},"public":true,"created_at":"2024-04-01T00:59:59Z"}',
    '{"id":"2","type":"PushEvent","actor":{},"repo":{"name":"o/a"},"payload":{"commits":[{"author":{"name":"Bo"}},{"author":{}}]},"public":true,"created_at":"2024-04-01T01:00:02Z","org":{"login":"o"}}',
    '{"id":"3","type":"PushEvent","actor":{},"repo":{"name":"o/a"},"payload":{"commits":[]},"public":true,"created_at":"2024-04-01T01:00:03Z"}',
    '{"id":"4","type":"PushEvent","actor":{},"repo":{"name":"o/a"},"payload":{},"public":true,"created_at":"2024-04-01T01:00:04Z"}',
    '{"id":"5","type":"WatchEvent","actor":{},"repo":{"name":"o/b"},"payload":{},"public":true,"created_at":"2024-04-01T01:00:05Z"}',
    '{"id":"6","type":"WatchEvent","actor":{},"repo":{"name":"o/b"},"payload":{},"public":true,"created_at":"2024-04-01T01:00:06Z"}',
    '{"id":"7","type":"WatchEvent","actor":{},"repo":{"name":"o/a"},"payload":{},"public":true,"created_at":"2024-04-01T01:00:07Z"}',
    '{"id":"8","type":"WatchEvent","actor":{},"repo":null,"payload":{},"public":true,"created_at":"2024-04-01T01:00:08Z"}',
    '{"id":"9","type":"ForkEvent","actor":{},"repo":{"name":"o/a"},"payload":{"forkee":{"url":"u","size":3}},"public":true,"created_at":"2024-04-01T01:00:09Z"}',
    '{"id":"10","type":"IssueCommentEvent","actor":{},"repo":{"name":"o/a"},"payload":{"action":"created","comment":{"url":"u"}},"public":true,"created_at":"2024-04-01T01:00:10Z"}',
    '{"id":"11","type":"PullRequestReviewCommentEvent","actor":{},"repo":{"name":"o/a"},"payload":{"action":"created","comment":{}},"public":true,"created_at":"2024-04-01T01:00:11Z"}',
    '{"id":"12","type":"PullRequestReviewThreadEvent","actor":{},"repo":{"name":"o/a"},"payload":{"action":"resolved"},"public":true,"created_at":"2024-04-01T01:00:12Z"}',
    '{"id":"13","type":"DiscussionEvent","actor":{},"repo":{"name":"o/a"},"payload":{"x":1},"public":true,"created_at":"2024-04-01T01:00:13Z"}',
]


@pytest.fixture()
def golden_tables(spark, scratch):
    rows = [("000/2024-04-01-0.json.gz", 1, GOLDEN[0])] + [
        ("000/2024-04-01-1.json.gz", i, line) for i, line in enumerate(GOLDEN[1:], start=1)
    ]
    pd_lines = pd.DataFrame(rows, columns=["file_name", "line_no", "line"])
    spark.createDataFrame(pd_lines, "file_name string, line_no long, line string").coalesce(1).write.parquet(
        f"{scratch}/archive_lines.parquet"
    )
    hours = [
        (f"000/2024-04-01-{h}.json.gz", 1, "2024-04-01", h, f"file:/none/{h}", 200, 10, "2024-04-01 02:00:00")
        for h in range(24)
    ]
    spark.createDataFrame(
        hours,
        "file_name string, attempt int, archive_date string, archive_hour int, source_uri string, "
        "http_status int, byte_size long, fetched_at string",
    ).select(
        "file_name", "attempt", F.col("archive_date").cast("date").alias("archive_date"), "archive_hour",
        "source_uri", "http_status", "byte_size", F.col("fetched_at").cast("timestamp").alias("fetched_at"),
    ).coalesce(1).write.parquet(f"{scratch}/archive_hours.parquet")
    return scratch


def test_golden_day_reports(spark, golden_tables, scratch):
    out = f"{scratch}/run"
    reports = pipeline.run_day_end_to_end(spark, golden_tables, day="2024-04-01", output_dir=out)
    staged = spark.read.parquet(f"{out}/staged")
    assert staged.count() == 13
    got = {}
    for r in reports.orderBy("report", F.col("count").desc(), F.col("subject").asc_nulls_first()).collect():
        got.setdefault(r.report, []).append((r.subject, r["count"]))
    assert got["activity_counts"] == [
        ("Commit", 4), ("Star a Repo", 4), ("Comment", 2), ("DiscussionEvent", 1),
        ("Fork a Repo", 1), ("Pull Request Review", 1),
    ]
    assert got["most_starred"] == [("o/b", 2), (None, 1), ("o/a", 1)]
    assert got["most_forked"] == [("o/a", 1)]
    assert got["top_commit_authors"] == [("Ann", 2), ("Bo", 2), (None, 1)]
    assert spark.read.parquet(f"{out}/tests/id_unique").count() == 0
    assert spark.read.parquet(f"{out}/tests/id_not_null").count() == 0
    assert [tuple(r) for r in spark.read.parquet(f"{out}/tests/type_accepted").collect()] == [("DiscussionEvent", 1)]
    audit = {r.file_name: (r.records, r.complete) for r in spark.read.parquet(f"{out}/parse_audit").collect()}
    assert len(audit) == 24
    assert audit["000/2024-04-01-0.json.gz"] == (1, True) and audit["000/2024-04-01-1.json.gz"] == (13, True)
    assert all(v == (0, True) for k, v in audit.items() if k.endswith(tuple(f"-{h}.json.gz" for h in range(2, 24))))
    assert [tuple(r) for r in spark.read.parquet(f"{out}/new_types").select("type", "count").collect()] == [
        ("DiscussionEvent", 1)
    ]


def test_golden_day_rerun_is_stable(spark, golden_tables, scratch):
    out = f"{scratch}/run"
    first = sorted(map(tuple, pipeline.run_day_end_to_end(spark, golden_tables, "2024-04-01", out).collect()), key=repr)
    second = sorted(map(tuple, pipeline.run_day_end_to_end(spark, golden_tables, "2024-04-01", out).collect()), key=repr)
    assert first == second
    assert spark.read.parquet(f"{out}/events").count() == 14


def test_timestamp_rules(spark):
    from activity_analytics.functions.timestamps import parse_event_time

    cases = {
        "2024-1-2T3:4:5Z": "2024-01-02 03:04:05",
        "2024-01-02T03:04:05.5Z": None,
        "2024-01-02T03:04:05+00:00": None,
        "2024-02-30T00:00:00Z": None,
        "2024-02-29T23:59:59Z": "2024-02-29 23:59:59",
        "2024-01-02T03:04:60Z": None,
        "2024-01-02T24:00:00Z": None,
    }
    prepare_session(spark)
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: r.t for r in df.select("raw", F.date_format(parse_event_time(F.col("raw")), "yyyy-MM-dd HH:mm:ss").alias("t")).collect()}
    assert got == cases


def test_backfill_counts_and_resume(spark, sf001, scratch):
    out = f"{scratch}/backfill"
    first = {r.archive_date.isoformat(): r.asDict() for r in ingest.backfill_days(spark, sf001, out).collect()}
    lines = spark.read.parquet(f"{sf001}/archive_lines.parquet").toPandas()
    lines["day"] = lines["file_name"].str.extract(r"/(\d{4}-\d{2}-\d{2})-")[0]
    for day, got in first.items():
        records, rejected = scan(lines[lines["day"] == day])
        accepted = [examine(r[3]) for r in records]
        events = [row for reason, row in accepted if reason is None]
        assert got["lines"] == int((lines["day"] == day).sum())
        assert got["records"] == len(records) and got["rejected_lines"] == len(rejected)
        assert got["events"] == len(events)
        assert got["distinct_ids"] == len({row[-1] for row in events if row[-1] is not None})
        assert got["files_expected"] == 24 * got["shards"]
    again = {r.archive_date.isoformat(): r.asDict() for r in ingest.backfill_days(spark, sf001, out).collect()}
    assert again == first

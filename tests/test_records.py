"""Line classification and split-record healing against a plain sequential scan."""

import json
import os
import re

import pandas as pd
import pytest

from activity_analytics.operators.records import heal_lines, parse_archive_lines, repair_split_records

DIGITS = re.compile(r"[0-9]+")


def _reject_constant(name):
    raise ValueError(name)


def strict_value(text):
    """(ok, value) under strict JSON: one value, no NaN/Infinity, last duplicate key wins."""
    try:
        return True, json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return False, None


def fits(n):
    return -(2**63) <= n < 2**63


def event_id(v):
    i = v.get("id")
    if isinstance(i, str) and DIGITS.fullmatch(i) and fits(int(i)):
        return int(i)
    if isinstance(i, int) and not isinstance(i, bool) and fits(i):
        return i
    return None


def is_blank(line):
    return re.fullmatch(r"[ \t\n\x0b\f\r]*", line) is not None


def scan(lines):
    """The greedy per-file scan, written as a loop: records and rejected line numbers."""
    records, rejected = [], []
    for name, group in lines.sort_values(["file_name", "line_no"]).groupby("file_name"):
        rows = [(r.line_no, r.line) for r in group.itertuples() if not is_blank(r.line)]
        i = 0
        while i < len(rows):
            no, text = rows[i]
            ok, value = strict_value(text)
            if ok:
                records.append((name, no, no, text, isinstance(value, dict)))
                i += 1
                continue
            if i + 1 < len(rows):
                joined = text + "\n" + rows[i + 1][1]
                ok, value = strict_value(joined)
                if ok:
                    records.append((name, no, rows[i + 1][0], joined, isinstance(value, dict)))
                    i += 2
                    continue
            rejected.append((name, no))
            i += 1
    return sorted(records), sorted(rejected)


def _folders(data_root):
    return [f for f in (f"{data_root}/sf0.01", f"{data_root}/odd") if os.path.isdir(f)]


def test_classification_matches_strict_json(spark, data_root):
    for folder in _folders(data_root):
        lines = spark.read.parquet(f"{folder}/archive_lines.parquet")
        got = {(r.file_name, r.line_no): (r.kind, r.event_id, r.event_type) for r in parse_archive_lines(lines).collect()}
        for r in lines.toPandas().itertuples():
            if is_blank(r.line):
                expected = ("blank", None, None)
            else:
                ok, v = strict_value(r.line)
                if not ok:
                    expected = ("invalid", None, None)
                elif isinstance(v, dict):
                    t = v.get("type")
                    expected = ("object", event_id(v), t if isinstance(t, str) else None)
                else:
                    expected = ("other", None, None)
            assert got[(r.file_name, r.line_no)] == expected, (r.file_name, r.line_no, r.line[:200])


def test_repair_matches_sequential_scan(spark, data_root):
    for folder in _folders(data_root):
        lines = spark.read.parquet(f"{folder}/archive_lines.parquet")
        records, rejected = repair_split_records(lines)
        exp_records, exp_rejected = scan(lines.toPandas())
        got_records = sorted(tuple(r) for r in records.collect())
        got_rejected = sorted((r.file_name, r.line_no) for r in rejected.collect())
        assert got_records == exp_records
        assert got_rejected == exp_rejected


# Made-up lines for the test: complete events, split events and junk.
E1 = '{"id":"1","type":"WatchEvent"}'
E2A, E2B = '{"id":"2",', '"type":"ForkEvent"}'
E3 = '{"id":"3","type":"PushEvent"}'


@pytest.mark.parametrize(
    "texts,expected_spans,expected_rejected",
    [
        ([E1, E2A, E2B, E3], [(1, 1), (2, 3), (4, 4)], []),
        ([E1, '{"id":"2","type":"Fork', 'Event"}', E3], [(1, 1), (4, 4)], [2, 3]),
        ([E1, "garbage", E3], [(1, 1), (3, 3)], [2]),
        ([E1 + E3, E3], [(2, 2)], [1]),
        ([E1, "", E2A + E2B], [(1, 1), (3, 3)], []),
        ([E1 + ',"end"] junk'], [], [1]),
        (["[1,", "2]", "3"], [(1, 2), (3, 3)], []),
        (["[1,", "2,", "3]"], [], [1, 2, 3]),
        (["{", "{", '"a":1}', "}"], [(2, 3)], [1, 4]),
        (["[", "[", "[", "1]", "]", "]"], [(3, 4)], [1, 2, 5, 6]),
        (["[1,", "2]", "[1,", "2]", "[1,", "2]"], [(1, 2), (3, 4), (5, 6)], []),
        (["{", "", "", '"a":1}', E1], [(1, 4), (5, 5)], []),
        ([E1, "   ", "\t"], [(1, 1)], []),
    ],
)
def test_repair_edge_cases(spark, texts, expected_spans, expected_rejected):
    pdf = pd.DataFrame({"file_name": "x/2024-04-01-0.json.gz", "line_no": range(1, len(texts) + 1), "line": texts})
    lines = spark.createDataFrame(pdf, "file_name string, line_no long, line string")
    records, rejected = repair_split_records(lines)
    assert sorted((r.first_line, r.last_line) for r in records.collect()) == expected_spans
    assert sorted(r.line_no for r in rejected.collect()) == expected_rejected
    exp_records, exp_rejected = scan(pdf)
    assert sorted((r[1], r[2]) for r in exp_records) == expected_spans
    assert sorted(r[1] for r in exp_rejected) == expected_rejected


def test_complete_lines_are_not_shuffled(spark):
    lines = spark.createDataFrame([("a", 1, E1), ("a", 2, E2A), ("a", 3, E2B)], "file_name string, line_no long, line string")
    plan = heal_lines(lines)._jdf.queryExecution().executedPlan().toString()
    whole, broken = plan.split("Union")[1].split("Window", 1)
    assert "Exchange" in broken and "Exchange" not in whole


def test_repair_job_writes_records_and_rejected_lines(spark, data_root, tmp_path):
    from activity_analytics.plans import ingest

    folder = f"{data_root}/sf0.01"
    out = str(tmp_path / "repair")
    records = ingest.repair_split_records(spark, folder, out)
    exp_records, exp_rejected = scan(spark.read.parquet(f"{folder}/archive_lines.parquet").toPandas())
    assert sorted(tuple(r) for r in records.collect()) == exp_records
    got_rejected = sorted((r.file_name, r.line_no) for r in spark.read.parquet(f"{out}/rejected_lines").collect())
    assert got_rejected == exp_rejected

"""Record acceptance: raw JSON records to typed event rows, or to quarantine.

A record becomes an event row when it is a JSON object with ``type``,
``actor`` and ``repo`` keys, an acceptable ``id`` (absent, null, a digit
string or an integer that fits a bigint), a valid ``created_at`` and a
payload the trimming rules can handle.  Anything else is quarantined with
the first reason that applies, so nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_analytics.functions import json as J
from activity_analytics.functions.timestamps import parse_event_time
from activity_analytics.operators.payloads import WHOLE_TYPES, trimming_rules
from activity_analytics.operators.records import event_id_of, parsed_records
from activity_analytics.schema import EVENT_COLUMNS

REASONS = (
    "unparseable",
    "not_object",
    "bad_id",
    "no_type",
    "no_actor_or_repo",
    "bad_timestamp",
    "bad_payload",
)


def _id_missing(v: Column) -> Column:
    m = J.member(v, "$.id")
    return m.isNull() | J.is_json_null(m)


def examine_records(records: DataFrame) -> DataFrame:
    """Records with every field the load needs and the rejection ``reason`` (NULL if accepted).

    Keeps ``file_name``, ``first_line``, ``last_line`` and ``record``; adds
    the eight event columns plus ``raw_payload`` (VARIANT of the untrimmed
    payload) and ``payload_error``.
    """
    r = parsed_records(records)
    v = F.col("v")
    given = [c for c in r.columns if c.startswith("_")]
    # what several rules look at is read into a column of its own first, so that it's read once
    r = r.withColumns({"type": J.string_at(v, "$.type"), "stamp": J.string_at(v, "$.created_at"), "id": event_id_of(v)})
    payload, error = trimming_rules(v, F.col("type"))
    r = r.withColumns({"created_at": parse_event_time(F.col("stamp")), "payload_error": error})
    reason = (
        F.when(~F.col("is_object"), F.lit("not_object"))
        .when(F.col("id").isNull() & ~_id_missing(v), F.lit("bad_id"))
        .when(~J.is_present(v, "$.type"), F.lit("no_type"))
        .when(~J.is_present(v, "$.actor") | ~J.is_present(v, "$.repo"), F.lit("no_actor_or_repo"))
        .when(F.col("created_at").isNull(), F.lit("bad_timestamp"))
        .when(F.col("payload_error"), F.lit("bad_payload"))
    )
    return r.select(
        "file_name",
        "first_line",
        "last_line",
        "record",
        "is_object",
        "v",
        *given,
        J.object_text_at(v, "$.org").alias("org"),
        J.bool_at(v, "$.public").alias("public"),
        J.object_text_at(v, "$.repo").alias("repo"),
        F.when(~F.col("payload_error"), payload).alias("payload"),
        J.object_text_at(v, "$.actor").alias("actor"),
        "created_at",
        "type",
        "id",
        J.member(v, "$.payload").alias("raw_payload"),
        "payload_error",
        reason.alias("reason"),
    )


def accepted_events(examined: DataFrame, with_source: bool = False) -> DataFrame:
    """Event rows of accepted records (repeats kept), columns in the loader's order."""
    cols = list(EVENT_COLUMNS) + (["file_name", "first_line", "record", "v", "raw_payload"] if with_source else [])
    return examined.filter(F.col("reason").isNull()).select(*cols)


def quarantine(rejected_lines: DataFrame, examined: DataFrame) -> DataFrame:
    """Rejected lines and records: file, line span, reason and text."""
    bad_lines = rejected_lines.select(
        "file_name",
        F.col("line_no").alias("first_line"),
        F.col("line_no").alias("last_line"),
        F.lit("unparseable").alias("reason"),
        F.col("line").alias("text"),
    )
    bad_records = examined.filter(F.col("reason").isNotNull()).select(
        "file_name", "first_line", "last_line", "reason", F.col("record").alias("text")
    )
    return bad_lines.unionByName(bad_records)


def non_object_counts(accepted: DataFrame) -> DataFrame:
    """Per field, accepted events whose value was present, not an object and not trivially empty.

    Needs ``v`` (the raw record VARIANT) and ``type``.  The payload counts
    only for the types that keep it whole; trimmed payloads are rebuilt.
    """
    v = F.col("v")

    def flagged(m: Column) -> Column:
        return m.isNotNull() & ~J.is_object(m) & ~J.is_unremarkable(m)

    payload_kept = F.coalesce(F.col("type").isin(*WHOLE_TYPES), F.lit(False))
    counts = accepted.agg(
        F.count_if(flagged(J.member(v, "$.actor"))).alias("actor"),
        F.count_if(flagged(J.member(v, "$.repo"))).alias("repo"),
        F.count_if(payload_kept & flagged(J.member(v, "$.payload"))).alias("payload"),
        F.count_if(flagged(J.member(v, "$.org"))).alias("org"),
    )
    return counts.unpivot([], ["actor", "repo", "payload", "org"], "field", "count")


OUTCOME_COLUMNS = ["file_name", "first_line", "last_line", "text", "reason", *EVENT_COLUMNS]


def record_outcomes(scanned: DataFrame) -> DataFrame:
    """Every record and every rejected line with its outcome, in one table.

    Takes the per-line scan of ``records.heal_lines`` and makes one pass
    over it: a line used up by the pair before it is dropped, a line in no
    record is ``unparseable``, and a record is judged by ``examine_records``.
    Accepted records have ``reason`` NULL and the eight event columns.
    Written once, the table feeds the lake, the rejects table and the
    per-file audit without healing or parsing the lines again.
    """
    pair = F.col("_starts_pair")
    in_record = F.col("alone") | pair
    rows = scanned.filter(~F.col("_used")).select(
        "file_name",
        F.col("line_no").alias("first_line"),
        F.when(pair, F.col("_next_no")).otherwise(F.col("line_no")).alias("last_line"),
        F.when(pair, F.col("_pair_text")).otherwise(F.col("line")).alias("record"),
        F.when(pair, F.col("_pair_value")).otherwise(F.col("value")).alias("v"),
        in_record.alias("_in_record"),
    )
    rows = rows.withColumn("is_object", J.first_char(F.col("record")) == "{")
    examined = examine_records(rows)
    return examined.select(
        "file_name",
        "first_line",
        "last_line",
        F.col("record").alias("text"),
        F.when(~F.col("_in_record"), F.lit("unparseable")).otherwise(F.col("reason")).alias("reason"),
        *EVENT_COLUMNS,
    )

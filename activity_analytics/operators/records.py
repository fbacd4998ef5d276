"""Raw archive lines to JSON records.

An hourly archive holds one JSON event per line, but some events are split
over two lines.  Records are rebuilt per file in line order:

* blank lines are skipped;
* a line that is exactly one JSON value is a record by itself;
* otherwise, if the line joined by a newline to the next non-blank line is
  one JSON value, the pair is a record and the second line is used up;
* otherwise the line is rejected and the next line is considered afresh.

Only lines that are no value by themselves can be in a pair, and both halves of a
pair are such lines with nothing but blank lines between them.  So complete
lines, nearly all of an archive, are parsed where they are read and never
shuffled; only broken and blank lines are brought together by file.  They fall
into stretches of consecutive line numbers, in which the greedy scan is
expressed with window functions: let ``Q(k)`` be "line k pairs with its
successor".  Inside a run of lines with ``Q`` true, pairs start at the run's 1st,
3rd, 5th ... line, so whether a line starts a pair is the parity of its distance
from the run start - a running maximum, not a sequential loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_analytics.functions import json as J
from activity_analytics.session import run_folder

BLANK_PATTERN = r"^\s*$"


def is_blank(line: Column) -> Column:
    return line.rlike(BLANK_PATTERN)


def _kind(valid: Column, text: Column) -> Column:
    return F.when(valid & (J.first_char(text) == "{"), F.lit("object")).when(valid, F.lit("other"))


def event_id_of(v: Column) -> Column:
    """The ``id`` member as bigint: a digit string or an integer that fits; else NULL."""
    s = J.string_at(v, "$.id")
    from_string = F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("bigint"))
    return F.coalesce(from_string, J.long_at(v, "$.id"))


def parse_archive_lines(lines: DataFrame) -> DataFrame:
    """Classify each line as blank, object, other (JSON but not an object) or invalid."""
    parsed = J.with_strict_parse(lines.select("file_name", "line_no", "line"), "line", "_valid", "_v")
    kind = F.when(is_blank(F.col("line")), F.lit("blank")).otherwise(
        F.coalesce(_kind(F.col("_valid"), F.col("line")), F.lit("invalid"))
    )
    out = parsed.select("file_name", "line_no", kind.alias("kind"), "_v")
    is_obj = F.col("kind") == "object"
    return out.select(
        "file_name",
        "line_no",
        "kind",
        F.when(is_obj, event_id_of(F.col("_v"))).alias("event_id"),
        F.when(is_obj, J.string_at(F.col("_v"), "$.type")).alias("event_type"),
    )


def _parsed_once(lines: DataFrame) -> DataFrame:
    """Lines with ``alone`` (the line is one JSON value) and that ``value``, stored so that each is parsed once.

    The two kinds of lines lie in folders of their own, so reading one doesn't touch the other.
    """
    spark = lines.sparkSession
    parsed = J.with_strict_parse(lines.select("file_name", "line_no", "line"), "line", "alone", "value")
    folder = run_folder(spark, "parsed-lines")
    parsed.write.partitionBy("alone").parquet(folder)
    return spark.read.schema(parsed.schema).parquet(folder)


def _paired(broken: DataFrame) -> DataFrame:
    """The pairing decisions for lines that are no value alone; blank lines only tell which of them are neighbours."""
    by_file = Window.partitionBy("file_name").orderBy("line_no")
    # consecutive numbers differ from their rank by the same amount
    near = broken.withColumn("_stretch", F.col("line_no") - F.row_number().over(by_file)).filter(~is_blank(F.col("line")))
    w = Window.partitionBy("file_name", "_stretch").orderBy("line_no")
    near = near.select(
        "*",
        F.lead("line_no").over(w).alias("_next_no"),
        F.concat("line", F.lit("\n"), F.lead("line").over(w)).alias("_pair_text"),
        F.row_number().over(w).alias("_r"),
    )
    near = J.with_strict_parse(near, "_pair_text", "_q", "_pair_value")
    last_break = F.max(F.when(~F.col("_q"), F.col("_r"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    run_place = F.col("_r") - F.coalesce(last_break, F.lit(0)) - 1
    near = near.withColumn("_starts_pair", F.col("_q") & (run_place % 2 == 0))
    return near.withColumn("_used", F.coalesce(F.lag("_starts_pair").over(w), F.lit(False)))


def heal_lines(lines: DataFrame) -> DataFrame:
    """Each non-blank line with its pairing decision (see ``split_scan``).

    ``line_no`` counts the physical lines of a file, without gaps.
    """
    parsed = _parsed_once(lines)
    paired = _paired(parsed.filter(~F.col("alone")).select("file_name", "line_no", "line"))
    columns = ["file_name", "line_no", "line", "alone", "value", "_next_no", "_pair_text", "_pair_value", "_starts_pair", "_used"]
    whole = parsed.filter("alone").select(
        *columns[:5],
        F.lit(None).cast("bigint").alias("_next_no"),
        F.lit(None).cast("string").alias("_pair_text"),
        F.lit(None).cast("variant").alias("_pair_value"),
        F.lit(False).alias("_starts_pair"),
        F.lit(False).alias("_used"),
    )
    healed = paired.withColumn("alone", F.lit(False)).withColumn("value", F.lit(None).cast("variant"))
    return whole.unionByName(healed.select(*columns))


def split_scan(scanned: DataFrame, with_value: bool = False) -> tuple[DataFrame, DataFrame]:
    """Records and rejected lines from the output of ``heal_lines``."""
    single = F.col("alone") & ~F.col("_used")
    pair = F.col("_starts_pair") & ~F.col("_used")
    cols = [
        "file_name",
        F.col("line_no").alias("first_line"),
        F.when(pair, F.col("_next_no")).otherwise(F.col("line_no")).alias("last_line"),
        F.when(pair, F.col("_pair_text")).otherwise(F.col("line")).alias("record"),
    ]
    if with_value:
        cols.append(F.when(pair, F.col("_pair_value")).otherwise(F.col("value")).alias("v"))
    records = scanned.filter(single | pair).select(*cols)
    records = records.withColumn("is_object", J.first_char(F.col("record")) == "{")
    rejected = scanned.filter(~F.col("_used") & ~F.col("alone") & ~F.col("_starts_pair")).select(
        "file_name", "line_no", "line"
    )
    return records, rejected


def repair_split_records(lines: DataFrame, with_value: bool = False) -> tuple[DataFrame, DataFrame]:
    """Rebuild records from ``(file_name, line_no, line)``.

    Returns ``(records, rejected)``: records are ``(file_name, first_line,
    last_line, record, is_object)`` - plus ``v``, the parsed VARIANT, with
    ``with_value`` - and rejected are the non-blank lines in no record,
    ``(file_name, line_no, line)``.
    """
    return split_scan(heal_lines(lines), with_value)


def parsed_records(records: DataFrame) -> DataFrame:
    """Records with their VARIANT value in column ``v`` (records are valid JSON)."""
    if "v" in records.columns:
        return records
    return records.withColumn("v", J.parse(F.col("record")))

"""Deduplication of the event table into the staged table, and its data tests.

Every report reads staged events: one row per event id.  Archives repeat
events (in the same hour, the next hour, or the next day's load), so the
loaded table holds copies; the staged table keeps exactly one survivor per
id, chosen deterministically so reruns and repartitioning agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_analytics.schema import EVENT_COLUMNS, KNOWN_TYPES

# Survivor order within an id: earliest created_at, then the smallest text of
# type, payload, repo, actor and org (null first), then public (null, false, true).
SURVIVOR_ORDER = ("created_at", "type", "payload", "repo", "actor", "org", "public")


def survivor_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in SURVIVOR_ORDER]


def dedupe_events(events: DataFrame, key: str | list[str] = "id", *ties: Column) -> DataFrame:
    """Keep one row per ``key`` (null keys form one group), adding ``rn`` = 1.

    ``ties`` decide between rows that are equal in all columns of the survivor order.

    Planned as a per-partition top-1 before the shuffle on ``key`` and a
    final top-1 after it (``WindowGroupLimit``), so a hot key - including the
    null-id group - is collapsed map-side instead of landing in one task.
    """
    w = Window.partitionBy(key).orderBy(*survivor_order(), *ties)
    ranked = events.withColumn("rn", F.row_number().over(w))
    return ranked.filter(F.col("rn") == 1).withColumn("rn", F.col("rn").cast("bigint"))


def stage_events(events: DataFrame) -> DataFrame:
    """The staged table: the eight event columns unchanged, then ``rn``."""
    return dedupe_events(events.select(*EVENT_COLUMNS)).select(*EVENT_COLUMNS, "rn")


def first_of_each_id(events: DataFrame, *columns: str) -> DataFrame:
    """The first few columns of the survivor order, as the staged table has them, for reports that need no others.

    Only these columns and the id are read and shuffled, after a partial minimum.
    """
    if columns != SURVIVOR_ORDER[: len(columns)]:
        raise ValueError(f"columns must be the first of {SURVIVOR_ORDER}")
    return events.groupBy("id").agg(F.min(F.struct(*columns)).alias("first")).select("first.*")


def staged_values(events: DataFrame, event_type: str, value: Column) -> DataFrame:
    """(created_at, value) of the staged events of one type, without shuffling their JSON text.

    ``value`` is taken from each event where it is read.  An id's copies that
    tie on time and type nearly always agree in it, so any of them will do; only
    the ids whose copies differ go through the whole survivor order.  Their list
    comes from the stored result of the first pass; the event table is read
    again only if there are any.
    """
    value = F.when(F.col("type") == event_type, value)
    seen = events.select("id", "created_at", "type", value.alias("value")).withColumn("hash", F.xxhash64(F.to_json(F.struct("value"))))
    found = (
        seen.groupBy("id")
        .agg(
            F.min(F.struct("created_at", "type", "hash", "value")).alias("low"),
            F.min(F.struct("created_at", "type", F.bitwise_not("hash").alias("hash"))).alias("high"),
        )
        .filter(F.col("low.type") == event_type)
        .select("id", "low.created_at", "low.value", (F.col("low.hash") == F.bitwise_not("high.hash")).alias("agreed"))
        .checkpoint()
    )
    agreed = found.filter("agreed").select("created_at", "value")
    differing = found.filter("not agreed").select(F.col("id").alias("tied_id"))
    n = differing.count()
    if n == 0:
        return agreed
    if n <= 1_000_000:
        differing = F.broadcast(differing)
    tied = dedupe_events(events.join(differing, F.col("id").eqNullSafe(F.col("tied_id")), "left_semi"))
    return agreed.unionAll(tied.select("created_at", value.alias("value")))


def check_id_unique(rows: DataFrame, col: str = "id") -> DataFrame:
    """Ids held by more than one row, nulls ignored; empty means the test passes."""
    return (
        rows.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > 1)
    )


def check_id_not_null(rows: DataFrame, col: str = "id") -> DataFrame:
    """Rows whose id is null; empty means the test passes."""
    return rows.filter(F.col(col).isNull())


def check_type_accepted(rows: DataFrame, col: str = "type", accepted=KNOWN_TYPES) -> DataFrame:
    """Non-null values outside ``accepted`` with their row counts; null passes."""
    return (
        rows.filter(F.col(col).isNotNull() & ~F.col(col).isin(*accepted))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("count"))
    )

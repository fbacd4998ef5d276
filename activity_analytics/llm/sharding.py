"""Spread documents over shards of nearly equal size through a fixed set of virtual slots.

Documents are hashed into slots, which never changes. A small table says which shard holds each slot. It is
written as numbered versions: when shards are added or their sizes drift, a new version moves as few slots as it needs to,
and only the documents of those slots have to be copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activity_analytics.session import run_folder
from activity_analytics.sources.tables import read_table

#: Fixed for the life of a corpus, and so also the bound for the slot table, which is broadcast.
SLOTS = 4096


def slot_of() -> Column:
    """The virtual slot of a document; only fully equal documents (doc_id and text) must share one."""
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long"), "text"), F.lit(SLOTS)).cast("int")


def size_of(text: Column) -> Column:
    """Bytes a document takes: its UTF-8 text and one separator."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def slot_sizes(docs: DataFrame) -> DataFrame:
    """(slot, bytes, rows) for every slot, empty ones included."""
    held = docs.select(slot_of().alias("slot"), size_of(F.col("text")).alias("size"))
    held = held.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    slots = docs.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"))
    return slots.join(held, "slot", "left").fillna(0, ["bytes", "rows"])


def assign_slots(sizes: DataFrame, shards: int, previous: DataFrame | None = None, slack: float = 0.01) -> DataFrame:
    """The next version of the slot table: (version, slot, shard, bytes, rows).

    Slots are placed from the largest to the smallest. A slot stays in the shard that `previous` gives it while
    that shard has room, up to `slack` above an equal share; any other goes to the shard with the fewest bytes so far.
    """
    if previous is None:
        sizes = sizes.withColumn("held_by", F.lit(None).cast("int")).withColumn("version", F.lit(1))
    else:
        held = previous.select("slot", F.col("shard").alias("held_by"), (F.col("version") + 1).alias("version"))
        sizes = sizes.join(held, "slot")
    slot = F.struct((-F.col("bytes")).alias("order"), "slot", "bytes", "rows", "held_by", "version")
    one = sizes.agg(F.array_sort(F.collect_list(slot)).alias("slots"), (F.sum("bytes") / shards * (1 + slack)).alias("room"))
    # a fixed number of slots: one row holds them all
    return one.selectExpr(
        f"""aggregate(
            slots,
            named_struct('loads', array_repeat(0L, {shards}), 'placed', cast(array() as array<int>)),
            (s, x) -> transform(
                array(if(x.held_by < {shards} and s.loads[x.held_by] + x.bytes <= room,
                         x.held_by, cast(array_position(s.loads, array_min(s.loads)) - 1 as int))),
                shard -> named_struct(
                    'loads', transform(s.loads, (load, i) -> if(i = shard, load + x.bytes, load)),
                    'placed', array_append(s.placed, shard)))[0],
            s -> arrays_zip(slots, s.placed)) as placed"""
    ).select(F.explode("placed").alias("p")).select(
        "p.slots.version", "p.slots.slot", F.col("p.placed").alias("shard"), "p.slots.bytes", "p.slots.rows"
    )


def write_slot_table(table: DataFrame, path: str) -> None:
    """Add one version to the stored slot table."""
    table.coalesce(1).write.mode("append").partitionBy("version").parquet(path)


def latest_slot_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest stored version."""
    table = spark.read.parquet(path)
    return table.where(F.col("version") == table.agg(F.max("version")).first()[0])


def with_shards(docs: DataFrame, slot_table: DataFrame) -> DataFrame:
    """`docs` with the columns virtual_slot and shard, found where the rows are read."""
    shards = F.broadcast(slot_table.select(F.col("slot").alias("virtual_slot"), "shard"))
    own = docs.drop("virtual_slot", "shard")
    return own.withColumn("virtual_slot", slot_of()).join(shards, "virtual_slot").select(*own.columns, "virtual_slot", "shard")


def sharded(docs: DataFrame, shards: int = 16, path: str | None = None) -> DataFrame:
    """`docs` with a shard for each row, by a slot table that this call stores as version 1 in `path` (a new folder)."""
    spark = docs.sparkSession
    path = path or run_folder(spark, "slot-table")
    write_slot_table(assign_slots(slot_sizes(docs), shards), path)
    return with_shards(docs, latest_slot_table(spark, path))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 16 nearly equal ones, and its place there.

    `size` is the UTF-8 length plus one (null text: 1), `slot` the row's place in its shard, counted from 0 without gaps.
    `law` names what is kept equal: bytes. `grown_shard` is null, since sizes and not keys decide. Equal rows get
    places of their own.
    """
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    path = run_folder(spark, "slot-table")
    write_slot_table(assign_slots(slot_sizes(docs), 16), path)
    table = latest_slot_table(spark, path)
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    firsts = table.select(
        F.col("slot").alias("virtual_slot"), "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")
    )
    rows = docs.select(
        "doc_id", size_of(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), slot_of().alias("virtual_slot")
    )
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return rows.withColumn("place", place).join(F.broadcast(firsts), "virtual_slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("first") + F.col("place")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )

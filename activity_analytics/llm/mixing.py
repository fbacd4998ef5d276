"""Mix documents of several sources so that each source contributes a chosen share of all words.

Every document gets a hash-random key. Within a source, documents are ordered by that key and taken until
the source's budget is used up; a source whose budget exceeds its words starts over with the next epoch.
The order is found without sorting a source in one place: equal ranges of the key hold about equally many
documents, so each range is summed up by itself and starts where the ranges before it end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activity_analytics.llm.stored import small_side, stored
from activity_analytics.sources.tables import read_table

#: Ranges of the random key per source. A source with a third of 10 ** 11 documents has 8 million rows in each.
KEY_RANGES = 4096
MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)


def word_count(text: Column) -> Column:
    """Runs of bytes other than white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")


def _key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), "text")


def _key_range(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - (KEY_RANGES - 1).bit_length())


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add each source's `target` to (source, source_size).

    Sources in code point order, null last, get the weights in turn, over and over. Targets are proportional
    to the weights and add up to the size of all sources; none exceeds `max_epochs` times its source's size,
    and what that cuts off goes to the others by weight. There is one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(turn, F.lit(len(weights))).cast("int") + 1))
    most = F.col("source_size") * max_epochs
    # sources reach their limit in the order of limit / weight; the first that doesn't fixes the level for the rest
    order = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everywhere = Window.partitionBy()
    level = (F.sum("source_size").over(everywhere) - before) / left
    levels = weighted.withColumn("level", level).withColumn("free", F.col("level") * F.col("weight") <= most)
    common = F.min(F.when(F.col("free"), F.struct(most / F.col("weight"), "level"))).over(everywhere)["level"]
    return levels.select("source", "source_size", F.least(F.coalesce(common * F.col("weight"), most), most).cast("double").alias("target"))


def _placed(docs: DataFrame, weights: tuple[int, ...], max_epochs: int, seed: int) -> DataFrame:
    """Each row's size, where its words start in its source's random order, and what is left after whole epochs."""
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("source").alias("of_source"), word_count(F.col("text")).alias("size"), _key(seed).alias("key")
    ).withColumn("range", _key_range(F.col("key")))
    per_range = rows.groupBy("of_source", "range").agg(F.sum("size").alias("range_size"))
    sizes = per_range.groupBy(F.col("of_source").alias("source")).agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(sizes, weights, max_epochs)
    earlier = Window.partitionBy("of_source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_range.withColumn("before_range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    starts = starts.join(targets, F.col("of_source").eqNullSafe(F.col("source"))).select(
        "source", F.col("range").alias("in_range"), "before_range", "source_size", "target"
    )
    within = Window.partitionBy("of_source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("through", F.sum("size").over(within)).join(
        starts, F.col("of_source").eqNullSafe(F.col("source")) & (F.col("range") == F.col("in_range"))
    )
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1)).cast("long")
    return (
        placed.withColumn("start", F.col("before_range") + F.col("through") - F.col("size"))
        .withColumn("epochs", epochs)
        .withColumn("rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size"))
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 11) -> DataFrame:
    """One row per row of `docs` (doc_id, text, source): doc_id, size, source_size, target and taken.

    `size` counts words and `taken` the words that the mix takes, repeats counted. Each source's budget is used
    up to the word: the last document it reaches is taken in part. Null texts have size 0; rows without a source
    form a source of their own. Repeated rows are taken one by one, and equal input gives equal output.
    """
    part = F.least("size", F.greatest(F.lit(0), F.col("rest") - F.col("start")))
    taken = F.col("epochs") * F.col("size") + part
    return _placed(docs, weights, max_epochs, seed).select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 11) -> DataFrame:
    """The mix itself: rows of `docs` with all their columns, each as often as its source's budget takes it.

    Documents stay whole: the one at which a budget ends is in if that brings its source nearer to the target.
    Each source's cut is one key, so texts are taken or left where they are read, unless there are very many sources. Null texts and
    those without words have size 0 and stay once if their key comes before the cut, or the budget covers their whole source.
    """
    placed = _placed(docs, weights, max_epochs, seed)
    order = F.struct("range", "key")
    last = F.max(F.when(F.col("start") + F.col("size") / 2 < F.col("rest"), order)).alias("last_key")
    cuts = placed.groupBy(F.col("source").alias("cut_source")).agg(last, F.first("epochs").alias("epochs"))
    cuts = small_side(stored(cuts, "source-cuts"))
    own = F.struct(_key_range(_key(seed)).alias("range"), _key(seed).alias("key"))
    extra = F.coalesce(own <= cuts["last_key"], F.lit(False)).cast("int")
    copy = "copy" + "_" * max(map(len, docs.columns))  # longer than any column's name
    return (
        docs.join(cuts, docs["source"].eqNullSafe(cuts["cut_source"]))
        .select(*(docs[c] for c in docs.columns), F.explode(F.array_repeat(F.lit(0), (cuts["epochs"] + extra).cast("int"))).alias(copy))
        .drop(copy)
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document enter a mix in which sources weigh 1, 2, 3 and so on."""
    return mix_sources(read_table(spark, tables_dir, "documents"))

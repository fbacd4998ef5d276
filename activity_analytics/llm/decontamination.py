"""Find benchmark passages in documents by a prefix-filtered join of word windows.

Each benchmark item is cut into windows of consecutive words. A document contains a window only if it contains
every word of it, so one necessary word is enough to find all candidates: the window's rarest. Documents are
read once; each word is looked up among those rare words, and a candidate must fit the document's length and
hold the whole window at the right position. The texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.llm.stored import small_side, stored
from activity_analytics.sources.tables import read_table

WINDOW_WORDS = 13
#: Windows looked up in one pass over the documents; a larger benchmark takes more passes.
WINDOWS_PER_PASS = 500_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_words(text: Column) -> Column:
    """Runs of letters, digits and all characters beyond ASCII, in their original case; empty for null."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def folded(text: Column) -> Column:
    """A-Z as a-z, everything else unchanged."""
    return F.translate(text, _UPPER, _UPPER.lower())


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, length, window, probe, offset): every window with its rarest word and that word's place in it.

    A word's rarity is the number of its uses in all items; longer words go first among equals.
    """
    words = items.select("item_id", split_words(folded(F.col("text"))).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window_words))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    windows = words.select("item_id", length.alias("length"), "words", starts.alias("start")).select(
        "item_id", "length", F.slice("words", F.col("start"), F.col("length")).alias("parts")
    )
    windows = windows.select("item_id", "length", F.array_join("parts", " ").alias("window"), "parts").distinct()
    uses = words.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("uses"))
    placed = windows.select("item_id", "length", "window", F.posexplode("parts").alias("offset", "word")).join(uses, "word")
    first = F.min(F.struct("uses", (-F.length("word")).alias("shorter"), "offset", "word")).alias("rarest")
    rarest = placed.groupBy("item_id", "length", "window").agg(first)
    return rarest.select("item_id", "length", "window", F.lower("rarest.word").alias("probe"), F.col("rarest.offset").alias("offset"))


def _occurrences(docs: DataFrame, windows: DataFrame, ends: bool) -> DataFrame:
    """(doc_id, text_hash, start, end, item_id) of all windows found; with `ends`, also a row per document without an item."""
    end_mark = docs.sparkSession.sql("select cast(null as bigint) item_id, 0 length, '' window, '' probe, 0 offset")
    probes = F.broadcast(windows.union(end_mark) if ends else windows)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.concat(split_words(F.col("text")), F.array(F.lit(""))).alias("words")
    )
    found = texts.select("doc_id", "text_hash", "words", F.posexplode("words").alias("at", "word")).join(
        probes, F.lower("word") == F.col("probe")
    )
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start + F.col("length") < F.size("words"))
    held = F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length")), " ")
    return found.where((F.col("length") == 0) | F.when(fits, folded(held) == F.col("window"))).select(
        "doc_id", "text_hash", start.alias("start"), (start + F.col("length")).alias("end"), "item_id", (F.col("length") == 0).alias("is_end")
    )


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, percent: int = 5) -> DataFrame:
    """One row per row of `docs`: how many of its words lie in windows of `items`, and in those of which items.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the item ids, sorted as text and joined by commas) and
    contaminated: at least `percent` hundredths of the words, and not none, are hit. Null texts have no words. Items without
    an id mark words but are not counted; items without words are ignored. Further columns are ignored.
    """
    windows = stored(item_windows(items.select(F.col("item_id").cast("long"), "text"), window_words), "item-windows")
    passes = windows.count() // WINDOWS_PER_PASS + 1
    found = _occurrences(docs, windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == 0), ends=True)
    for k in range(1, passes):
        found = found.union(_occurrences(docs, windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == k), ends=False))
    per_text = found.groupBy("doc_id", "text_hash").agg(
        F.count_if("is_end").alias("copies"),
        F.max(F.when(F.col("is_end"), F.col("start"))).cast("long").alias("n_words"),
        F.array_sort(F.collect_set(F.when(~F.col("is_end"), F.struct("start", "end")))).alias("hits"),
        F.array_sort(F.transform(F.collect_set("item_id"), lambda x: x.cast("string"))).alias("items"),
    )
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach")),
        lambda done, hit: F.struct(
            (done["words"] + F.greatest(F.lit(0), hit["end"] - F.greatest(hit["start"], done["reach"]))).alias("words"),
            F.greatest(done["reach"], hit["end"]).alias("reach"),
        ),
        lambda done: done["words"].cast("long"),
    )
    return (
        per_text.withColumn("n_hit", covered)
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))).alias("contaminated"),
            "text_hash",
        )
    )


def without_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of `docs` that `contamination` does not reject, with all their columns."""
    bad = contamination(docs, items, **options).where("contaminated").select(F.col("doc_id").alias("bad_id"), "text_hash").distinct()
    bad = small_side(stored(bad, "contaminated"))
    same = docs["doc_id"].cast("long").eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs["text"]) == bad["text_hash"])
    return docs.join(bad, same, "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document repeats of the benchmark, in windows of 13 words."""
    return contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

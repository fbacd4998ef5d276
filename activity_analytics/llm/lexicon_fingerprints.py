"""Fingerprint documents by the words that tell them apart, so that copies and edited copies can be recognised.

Words that almost every document has say nothing about one, and words that hardly any other has are often slips. A lexicon
keeps those in between, by inverse document frequency. A document's distinct lexicon words, sorted and hashed, form the first part of its
fingerprint; any change to them changes it. The other parts hash only those words that lie in random subsets of the lexicon. Small subsets miss
most edits, so the share of equal parts says how much of two texts is the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_analytics.llm.decontamination import split_words
from activity_analytics.llm.stored import stored

#: Share of the lexicon in a subset; long texts are compared by the small ones, short texts by the large ones.
SUBSET_SHARES = (1 / 32, 1 / 64, 1 / 128, 1 / 256)
SUBSETS = 32
#: Words in fewer documents than e ** -4.6 (1%) or more than e ** -0.7 (half) of them are left out.
LEAST_IDF, MOST_IDF = 0.7, 4.6


def _distinct_words(text: Column) -> Column:
    """A text's different words in lower case, and the empty word, which every text has."""
    return F.array_distinct(F.concat(split_words(F.lower(text)), F.array(F.lit(""))))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def lexicon(docs: DataFrame, least_idf: float = LEAST_IDF, most_idf: float = MOST_IDF) -> DataFrame:
    """(word, subsets): words with an inverse document frequency in the band, and the bits of the random subsets that hold them.

    The frequency counts all rows of `docs`, copies included. Each word is in at least a fixed share of all documents, so
    the lexicon has at most as many words as a document has on average, divided by that share, however many documents there are.
    """
    # the empty word counts the documents themselves
    counts = docs.select(F.explode(_distinct_words(F.col("text"))).alias("word")).groupBy("word").count()
    counts = stored(counts, "document-frequencies")
    total = F.broadcast(counts.where("word = ''").select(F.col("count").alias("total")))
    idf = F.log(F.col("total") / F.col("count"))
    bits = [
        F.when(F.pmod(F.xxhash64("word", F.lit(k)), F.lit(1 << 20)) < int(SUBSET_SHARES[k % len(SUBSET_SHARES)] * (1 << 20)), F.lit(1 << k)).otherwise(F.lit(0))
        for k in range(SUBSETS)
    ]
    subsets = sum(bits[1:], bits[0]).cast("long")
    return counts.where("word != ''").join(total).where(idf.between(least_idf, most_idf)).select("word", subsets.alias("subsets"))


def fingerprints(docs: DataFrame, words: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, n_chars (code points), text_sha256 and fingerprint, made with the lexicon `words`.

    Equal texts have equal fingerprints. A text without words of the lexicon is fingerprinted as a whole, so only copies share its
    fingerprint; null texts count as empty. Repeated rows count one by one; further columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    # every row also carries the empty word, which counts equal rows and keeps texts without lexicon words
    end = docs.sparkSession.sql("select '' word, 0L subsets")
    # texts are hashed before their words are listed, so once each
    texts = docs.select(
        F.col("doc_id").cast("long"), F.char_length(text).cast("long").alias("n_chars"), F.sha2(text, 256).alias("text_sha256"), _distinct_words(text).alias("words")
    )
    found = (
        texts.select("doc_id", "n_chars", "text_sha256", F.explode("words").alias("word"))
        .join(F.broadcast(words.union(end)), "word")
        .groupBy("doc_id", "n_chars", "text_sha256")
        .agg(F.count_if(F.col("word") == "").alias("copies"), F.array_sort(F.collect_set(F.when(F.col("word") != "", F.struct("word", "subsets")))).alias("words"))
    )
    whole = F.when(F.size("words") > 0, F.xxhash64(F.col("words.word"))).otherwise(F.xxhash64("text_sha256"))
    chosen = F.filter("words", lambda w: w["subsets"] != 0)

    def part(words: Column, k: Column) -> Column:
        own = F.filter(words, lambda w: F.getbit(w["subsets"], k) == 1)
        return _once(own, lambda own: F.when(F.size(own) > 0, F.lpad(F.hex(F.xxhash64(own["word"]).bitwiseAND(0xFFFF)), 4, "0")).otherwise(""))

    parts = _once(chosen, lambda words: F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda k: part(words, k)))
    return (
        found.withColumn("fingerprint", F.lower(F.concat_ws(",", F.lpad(F.hex(whole), 16, "0"), F.array_join(parts, ","))))
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
        .select("doc_id", "n_chars", "text_sha256", "fingerprint")
    )


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of equal parts among those that hold words of either text."""
    pairs = F.arrays_zip(F.split(one, ",").alias("a"), F.split(other, ",").alias("b"))
    used = F.filter(pairs, lambda p: (p["a"] != "") | (p["b"] != ""))
    return F.size(F.filter(used, lambda p: p["a"] == p["b"])) / F.size(used)

"""Rank documents for query texts by exact whole-number scores, computed as blocked matrix products.

The terms of the queries form a small vocabulary. A document is a vector over it that says how much each term speaks for the
document, a query is a vector of term weights, and a score is their product. Documents are read once and leave only their
counts of those terms; the products then run over tiles of documents, terms and queries, whose sizes bound the memory of a task.

All factors are whole numbers. Products are taken in double precision, and tiles are cut so that no partial sum reaches 2 ** 53, below
which doubles are exact. Of each tile only the best documents of a query are kept, ties decided by doc_id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activity_analytics.llm import ragged
from activity_analytics.llm.stored import stored
from activity_analytics.sources.tables import read_table

#: Bytes of terms: digits, letters and everything beyond ASCII.
IN_TERM = np.ones(256, dtype=bool)
IN_TERM[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = False
#: Bytes of query texts that one pass over the documents answers; more queries take more passes.
QUERY_BYTES = 1 << 21
DOC_TILE, TERM_TILE, QUERY_TILE = 1024, 2048, 1024
#: How much a term that stands alone in a document can speak for it at most.
FULL_IMPACT = 10**6
#: Weights are split into digits below this, so that a whole tile of terms stays below 2 ** 53.
DIGIT = 2**53 // FULL_IMPACT // TERM_TILE
#: Percent of a document's length, against the average one, that lowers its scores.
LENGTH_PERCENT = 75
_UNNAMED = np.iinfo(np.int64).max
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


class Vocabulary(NamedTuple):
    """Terms by ascending hash: their hashes and their bytes."""

    hashes: np.ndarray
    data: np.ndarray
    cuts: np.ndarray

    def find(self, part: ragged.Slice, found: ragged.Words) -> tuple[np.ndarray, np.ndarray]:
        """Which words of a slice are terms, and which terms; equal hashes are confirmed byte by byte."""
        if not len(self.hashes):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        term = np.minimum(np.searchsorted(self.hashes, found.hashes), len(self.hashes) - 1)
        length = found.ends - found.starts
        word = np.flatnonzero((self.hashes[term] == found.hashes) & (np.diff(self.cuts)[term] == length))
        term = term[word]
        theirs, offsets = ragged.gather(self.cuts, term)
        ours = np.arange(len(theirs)) + np.repeat(found.starts[word] - offsets[:-1], length[word])
        wrong = np.concatenate([[0], np.cumsum(_FOLD[part.data[ours]] != self.data[theirs])])
        same = wrong[offsets[1:]] == wrong[offsets[:-1]]
        return word[same], term[same]


def _words(part: ragged.Slice) -> ragged.Words:
    return ragged.words(part, IN_TERM)


def query_terms(texts: list[str]) -> tuple[Vocabulary, pd.DataFrame]:
    """The vocabulary of some texts, and how often (n) each text (query) has each term."""
    rows, hashes, terms = [], [], []
    for part in ragged.slices(pa.array(texts, pa.large_string())):
        found = _words(part)
        rows.append(part.first + np.repeat(np.arange(len(part.offsets) - 1), np.diff(found.offsets)))
        hashes.append(found.hashes)
        data = _FOLD[part.data].tobytes()
        terms += [data[a:b] for a, b in zip(found.starts.tolist(), found.ends.tolist(), strict=True)]
    if not terms:
        return Vocabulary(np.empty(0, np.uint64), np.empty(0, np.uint8), np.zeros(1, np.int64)), pd.DataFrame({"query": [], "term": [], "n": []}, dtype=np.int64)
    known, first, term = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    names = [terms[i] for i in first]
    vocabulary = Vocabulary(known, np.frombuffer(b"".join(names), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in names])]))
    uses = pd.DataFrame({"query": np.concatenate(rows), "term": term}).value_counts().rename("n").reset_index()
    return vocabulary, uses


def _term_counts(part: ragged.Slice, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each text how many terms it has in all, and (text, term, count) of those in the vocabulary, by text."""
    width = max(1, len(vocabulary.hashes))
    length = np.zeros(len(part.offsets) - 1, dtype=np.int64)
    keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for piece in ragged.pieces(part, IN_TERM):
        found = _words(piece)
        length += np.diff(found.offsets)
        word, term = vocabulary.find(piece, found)
        new, n = np.unique((np.searchsorted(found.offsets, word, side="right") - 1) * width + term, return_counts=True)
        keys, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
        counts = np.bincount(at, weights=np.concatenate([counts, n]), minlength=len(keys)).astype(np.int64)
    return length, keys // width, keys % width, counts


def _counted(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, length, terms, counts) of every document with a term, be it in the vocabulary or not."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ragged.slices(batch.column(1)):
                length, text, term, n = _term_counts(part, vocabulary)
                offsets = pa.array(np.searchsorted(text, np.arange(len(length) + 1)).astype(np.int32))
                columns = [
                    batch.column(0).slice(part.first, len(length)),
                    pa.array(length),
                    pa.ListArray.from_arrays(offsets, pa.array(term.astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(n)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "terms", "counts"]).filter(pa.array(length > 0))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<long>")


def term_weights(holders: np.ndarray, n_docs: int) -> np.ndarray:
    """Weight of terms that so many of `n_docs` documents hold: the rarer, the heavier."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)


def impacts(counts: np.ndarray, length: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """How much a term that a document holds `counts` times speaks for it, given the document's length in terms."""
    longer = np.array([LENGTH_PERCENT * n * n_docs // n_terms for n in length.tolist()], dtype=np.int64)
    return 1000 * FULL_IMPACT * counts // (1000 * counts + 8 * (100 - LENGTH_PERCENT + longer))


def tile_scores(impact: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The exact product of two whole-number matrices, documents by terms and terms by queries, as 64-bit integers."""
    high, low = np.divmod(weights, DIGIT)
    out = (impact @ low.astype(np.float64)).astype(np.int64)
    return out + DIGIT * (impact @ high.astype(np.float64)).astype(np.int64) if high.any() else out


class _Best:
    """The best `most` documents so far of every query."""

    def __init__(self, n_queries: int, most: int):
        self.most, self.least = most, np.ones(n_queries, dtype=np.int64)
        self.query, self.score, self.doc = (np.empty(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, docs: np.ndarray, first_query: int) -> None:
        """Take in the scores of a tile, documents by queries. A document that ties with the last one kept may still be better."""
        least = self.least[first_query : first_query + scores.shape[1]]
        if len(docs) > self.most:
            least = np.maximum(least, np.partition(scores, -self.most, axis=0)[-self.most])
        doc, query = np.nonzero(scores >= least)
        if not len(doc):
            return
        self.score = np.concatenate([self.score, scores[doc, query]])
        self.doc = np.concatenate([self.doc, docs[doc]])
        self.query = np.concatenate([self.query, first_query + query])
        order = np.lexsort((self.doc, -self.score, self.query))
        heads = np.searchsorted(self.query[order], self.query[order])
        rank = np.arange(len(order)) - heads
        order, rank = order[rank < self.most], rank[rank < self.most]
        self.query, self.score, self.doc = self.query[order], self.score[order], self.doc[order]
        full = rank == self.most - 1
        self.least[self.query[full]] = self.score[full]


def _best_of(counted: DataFrame, uses: pd.DataFrame, n_queries: int, holders: np.ndarray, n_docs: int, n_terms: int, most: int) -> DataFrame:
    """(query, doc_id, score): the best documents of every query in each task."""
    weight = uses["n"].to_numpy() * term_weights(holders, n_docs)[uses["term"].to_numpy()]
    order = np.lexsort((uses["query"], uses["term"]))
    term, query, weight = uses["term"].to_numpy()[order], uses["query"].to_numpy()[order], weight[order]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(n_queries, most)
        for batch in batches:
            for start in range(0, batch.num_rows, DOC_TILE):
                tile = batch.slice(start, DOC_TILE)
                docs = tile.column(0).fill_null(_UNNAMED).to_numpy()
                offsets = np.diff(tile.column(2).offsets.to_numpy())
                row = np.repeat(np.arange(tile.num_rows), offsets)
                held, n = tile.column(2).flatten().to_numpy(), tile.column(3).flatten().to_numpy()
                impact = impacts(n, tile.column(1).to_numpy()[row], n_docs, n_terms)
                names, column = np.unique(held, return_inverse=True)
                for first_query in range(0, n_queries, QUERY_TILE):
                    scores = np.zeros((tile.num_rows, min(QUERY_TILE, n_queries - first_query)), dtype=np.int64)
                    mine = (query >= first_query) & (query < first_query + QUERY_TILE)
                    for first in range(0, len(names), TERM_TILE):
                        part = names[first : first + TERM_TILE]
                        at = np.minimum(np.searchsorted(part, term), len(part) - 1)
                        fits = mine & (part[at] == term)
                        weights = np.zeros((len(part), scores.shape[1]), dtype=np.int64)
                        weights[at[fits], query[fits] - first_query] = weight[fits]
                        dense = np.zeros((tile.num_rows, len(part)))
                        inside = (column >= first) & (column < first + TERM_TILE)
                        dense[row[inside], column[inside] - first] = impact[inside]
                        scores += tile_scores(dense, weights)
                    best.add(scores, docs, first_query)
        doc = pa.array(best.doc, mask=best.doc == _UNNAMED)
        yield pa.RecordBatch.from_arrays([pa.array(best.query), doc, pa.array(best.score)], ["query", "doc_id", "score"])

    return counted.mapInArrow(score, "query long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): for each item the `most` documents with the highest scores above 0, ranks from 1.

    Terms are runs of digits, letters and characters beyond ASCII; only A-Z are lower-cased. A score adds up, over the item's terms with
    repeats, the term's weight times its impact in the document. Equal scores rank by ascending doc_id, rows without one last.
    Null and empty texts have no terms: such documents count nowhere, and such items have no rows. Repeated documents rank one by one. An item
    whose id repeats is asked once, with the terms of all its different texts. Further columns are ignored.
    """
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).groupBy("item_id")
    asked = stored(items.agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text")), "asked")
    passes = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found = []
    for k in range(passes):
        queries = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).orderBy("item_id").collect()
        vocabulary, uses = query_terms([q["text"] for q in queries])
        counted = stored(_counted(docs, vocabulary), "term-counts")
        n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
        holders = np.zeros(len(vocabulary.hashes), dtype=np.int64)
        holders[held["term"]] = held["count"]
        best = _best_of(counted, uses, len(queries), holders, n_docs, n_terms, most)
        ids = docs.sparkSession.createDataFrame([(i, q["item_id"]) for i, q in enumerate(queries)], f"of long, item_id {dict(asked.dtypes)['item_id']}")
        found.append(best.join(F.broadcast(ids), F.col("query") == F.col("of")).select("item_id", "doc_id", "score"))
    merged = found[0]
    for more in found[1:]:
        merged = merged.union(more)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last()))
    return merged.withColumn("rank", place).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that each benchmark item would find."""
    return ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

"""Align the tokens of two tokenizers over a corpus, and count which tokens of one stand for which of the other.

Both token sequences of a text cover the same bytes. Places where a token of A and one of B end together cut them into groups, and the
two tokens that end there are linked. Most groups are one token each of equal bytes. A table made once says which
B token has the bytes of an A token, so such links are counted in a vector as long as the vocabulary. Only the other, irregular
ones are counted as pairs.

Tokenizers never look across a single space between two words, so each stretch between such spaces is encoded and aligned once a task.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from activity_analytics.llm import ragged
from activity_analytics.llm.stored import stored
from activity_analytics.llm.token_counts import byte_symbols
from activity_analytics.sources.tables import read_table

#: Pairs with more than this share of all links are looked up in a table that every task holds; there are at most as many.
COMMON_PAIRS = 1 << 18
#: Characters of a long text that are encoded at once.
PORTION = 1 << 20
#: Different stretches, or pairs, that a task remembers at once.
_REMEMBERED = 400_000
#: Stretches that are encoded at once, and documents whose links are looked up at once.
_ENCODED, _SCORED = 1 << 14, 512
#: A space between two characters that are surely neither white space nor part of it.
_BETWEEN = re.compile("(?<=[!-~À-߿]) (?=[!-~À-߿])")
_LOW = (1 << 32) - 1


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary."""
    byte = {symbol: i for i, symbol in enumerate(byte_symbols())}
    names = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return [bytes(map(byte.__getitem__, name)) for name in names]


def piece_tokens(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece: U+2581 is a space, and a byte piece is that byte."""
    out = []
    for i in range(pieces.get_piece_size()):
        name = pieces.id_to_piece(i)
        out.append(bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode())
    return out


def same_bytes(a_tokens: list[bytes], b_tokens: list[bytes]) -> np.ndarray:
    """For every A token the B token with its bytes, or -1. Of several the last one counts; the others form pairs."""
    known = {token: i for i, token in enumerate(b_tokens)}
    return np.array([known.get(token, -1) for token in a_tokens], dtype=np.int64)


class Aligned(NamedTuple):
    """Alignment of some texts: (n_a, n_b, n_groups) of each, its groups as text, and its links as pairs a << 32 | b."""

    sizes: np.ndarray
    groups: list[str]
    links: np.ndarray
    offsets: np.ndarray


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens, each different stretch of text once."""

    def __init__(self, a_path: str, b_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        self.a_tokens, self.b_tokens = byte_level_tokens(self.a), piece_tokens(self.b)
        self.a_bytes, self.b_bytes = (np.array([len(t) for t in tokens], dtype=np.int64) for tokens in (self.a_tokens, self.b_tokens))
        self.same = same_bytes(self.a_tokens, self.b_tokens)
        # every token number followed by each separator
        numbers = range(max(len(self.a_tokens), len(self.b_tokens)))
        self.written = np.array([[f"{t}{end}" for t in numbers] for end in ",|;"], dtype=object)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.names: list[str] = []
        self.sizes = np.empty((0, 3), dtype=np.int64)
        self.links, self.cuts = np.empty(0, dtype=np.int64), np.zeros(1, dtype=np.int64)

    def _learn(self, stretches: list[str]) -> None:
        """Encode and align new stretches. One that a tokenizer doesn't give back byte by byte has no groups."""
        a = [e.ids for e in self.a.encode_batch_fast([" " + s for s in stretches], add_special_tokens=False)]
        b = self.b.encode(stretches, num_threads=1)
        whole = [b" " + s.encode() for s in stretches]
        for side, tokens in (a, self.a_tokens), (b, self.b_tokens):
            given = [b"".join(map(tokens.__getitem__, ids)) for ids in side]
            if given != whole:
                for i in (i for i, text in enumerate(whole) if given[i] != text):
                    a[i], b[i] = [], []
        n_a, n_b = (np.array(list(map(len, side)), dtype=np.int64) for side in (a, b))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
        ends_a, ends_b = np.cumsum(self.a_bytes[ids_a]), np.cumsum(self.b_bytes[ids_b])
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.isin(ends_a, shared, assume_unique=True), np.isin(ends_b, shared, assume_unique=True)
        group = np.concatenate([np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)])
        # within a group its A tokens come first
        order = np.argsort(group * 2 + (np.arange(len(group)) >= len(ids_a)), kind="stable")
        after = np.concatenate([last_a * 1, last_b * 2])
        shown = self.written[after, np.concatenate([ids_a, ids_b])][order].tolist()
        cuts = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        self.names += ["".join(shown[i:j])[:-1] for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
        links = np.concatenate([[0], np.cumsum(last_a)])[np.concatenate([[0], np.cumsum(n_a)])]
        self.known.update(zip(stretches, range(len(self.known), len(self.known) + len(stretches)), strict=True))
        self.sizes = np.concatenate([self.sizes, np.stack([n_a, n_b, np.diff(links)], axis=1)])
        self.cuts = np.concatenate([self.cuts, self.cuts[-1] + links[1:]])
        self.links = np.concatenate([self.links, ids_a[last_a] << 32 | ids_b[last_b]])

    def align(self, texts: list[str]) -> Aligned:
        """Align each of some texts; an empty one, and one that a tokenizer doesn't give back byte by byte, has no tokens."""
        if len(self.known) > _REMEMBERED:
            self._forget()
        parts = [_BETWEEN.split(t) if t else [] for t in texts]
        new = list(set().union(*parts).difference(self.known))
        for start in range(0, len(new), _ENCODED):
            self._learn(new[start : start + _ENCODED])
        at = list(map(self.known.__getitem__, chain.from_iterable(parts)))
        flat, sizes = np.array(at, dtype=np.int64), np.array(list(map(len, parts)), dtype=np.int64)
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        unfit = np.concatenate([[0], np.cumsum(self.sizes[flat, 0] == 0)])
        fits = (sizes > 0) & (unfit[cuts[1:]] == unfit[cuts[:-1]])
        shown = list(map(self.names.__getitem__, at))
        groups = [";".join(shown[i:j]) if fit else "" for i, j, fit in zip(cuts[:-1].tolist(), cuts[1:].tolist(), fits.tolist(), strict=True)]
        flat, cuts = flat[np.repeat(fits, sizes)], np.concatenate([[0], np.cumsum(sizes * fits)])
        totals = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(self.sizes[flat], axis=0)])
        places, offsets = ragged.gather(self.cuts, flat)
        return Aligned(np.diff(totals[cuts], axis=0), groups, self.links[places], offsets[cuts])


def _portions(text: str) -> Iterator[str]:
    """A text, or parts of a very long one that can be encoded by themselves."""
    start = 0
    while len(text) - start > 2 * PORTION and (gap := _BETWEEN.search(text, start + PORTION)):
        yield text[start : gap.start()]
        start = gap.end()
    yield text[start:]


def _align_long(aligner: Aligner, text: str) -> tuple[np.ndarray, str, np.ndarray]:
    """Sizes, hash of the groups and links of one text, portion by portion."""
    sizes, digest, links = np.zeros(3, dtype=np.int64), hashlib.sha256(), []
    for portion in _portions(text):
        found = aligner.align([portion])
        if not found.sizes[0, 0]:
            return np.zeros(3, dtype=np.int64), "", np.empty(0, dtype=np.int64)
        digest.update((";" * bool(links) + found.groups[0]).encode())
        sizes += found.sizes[0]
        links.append(found.links)
    return sizes, digest.hexdigest(), np.concatenate(links)


def _in_small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose links take little memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, _SCORED):
            yield batch.slice(start, _SCORED)


def _ragged_column(values: np.ndarray, offsets: np.ndarray, keep: np.ndarray, kind: type) -> pa.Array:
    """A list column of the kept values."""
    kept = np.concatenate([[0], np.cumsum(keep)])
    return pa.ListArray.from_arrays(pa.array(kept[offsets].astype(np.int32)), pa.array(values[keep].astype(kind)))


def _aligned(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per row of `docs` its sizes, the hash of its groups, the A tokens of its exact links and the pairs of the others."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_path, b_path)
        for batch in batches:
            for part in ragged.slices(batch.column(1)):
                n = len(part.offsets) - 1
                texts = batch.column(1).slice(part.first, n).to_pylist()
                if n == 1:
                    sizes, digest, links = _align_long(aligner, texts[0] or "")
                    sizes, digests, offsets = sizes[None], [digest], np.array([0, len(links)])
                else:
                    sizes, groups, links, offsets = aligner.align(texts)
                    digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                exact = aligner.same[links >> 32] == links & _LOW
                columns = [
                    batch.column(0).slice(part.first, n),
                    *(pa.array(column) for column in sizes.T.copy()),
                    pa.array(digests),
                    _ragged_column(links >> 32, offsets, exact, np.int32),
                    _ragged_column(links, offsets, ~exact, np.int64),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "exact", "pairs"])

    aligned = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, exact array<int>, pairs array<long>"
    )
    # stored, each row keeps its number
    return stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")


def _pair_counts(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """(pair, exact, n): how many links of the corpus hold each pair of tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = np.zeros(len(same), dtype=np.int64)
        pairs, n = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in _in_small_batches(batches):
            exact += np.bincount(batch.column(0).flatten(), minlength=len(same))
            new, times = np.unique(batch.column(1).flatten(), return_counts=True)
            pairs, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            n = np.bincount(at, weights=np.concatenate([n, times]), minlength=len(pairs)).astype(np.int64)
            if len(pairs) > _REMEMBERED:
                yield pa.RecordBatch.from_pydict({"pair": pairs, "exact": np.zeros(len(pairs), bool), "n": n})
                pairs, n = pairs[:0], n[:0]
        used = np.flatnonzero(exact)
        yield pa.RecordBatch.from_pydict({"pair": pairs, "exact": np.zeros(len(pairs), bool), "n": n})
        yield pa.RecordBatch.from_pydict({"pair": used << 32 | same[used], "exact": np.ones(len(used), bool), "n": exact[used]})

    counts = aligned.select("exact", "pairs").mapInArrow(count, "pair long, exact boolean, n long")
    return stored(counts.groupBy("pair", "exact").agg(F.sum("n").alias("n")), "pair-counts")


def linked_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """(a_id, b_id, n, exact): how often tokens of A and B end together in `docs`; exact ones have the same bytes."""
    counts = _pair_counts(_aligned(docs, a_path, b_path), Aligner(a_path, b_path).same)
    return counts.select(F.shiftright("pair", 32).alias("a_id"), F.col("pair").bitwiseAND(_LOW).alias("b_id"), "n", "exact")


def aligned_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How well the tokens of A and B match in each document. `a_path` names a byte-level vocabulary, `b_path` a model of pieces.

    A gets a space before each text, as B adds one itself. Returns, per row of `docs`, doc_id; n_a and n_b, the tokens; n_groups and n_links;
    n_best, the links whose pair of tokens is the most frequent one of its B token in all documents, ties included; count_sum, the sum of
    the frequencies of all its links; and groups_sha256, the hash of its groups written as `a1,a2|b1;a3|b2`. Null and empty texts, and those that a
    tokenizer doesn't give back byte by byte, have no tokens: zeros and an empty hash. Repeated rows count one by one; further columns are ignored.
    """
    aligned = _aligned(docs, a_path, b_path)
    counts = _pair_counts(aligned, Aligner(a_path, b_path).same)
    b_token = F.col("pair").bitwiseAND(_LOW)
    most = stored(counts.groupBy(b_token.alias("b")).agg(F.max("n").alias("most")), "most-frequent")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = F.col("exact") | (F.col("n") > total / COMMON_PAIRS)
    known = counts.where(common).select("pair", "n").toPandas().sort_values("pair")
    pairs, times = known["pair"].to_numpy(np.int64), known["n"].to_numpy(np.int64)
    per_b = most.toPandas()
    best = np.zeros(int(per_b["b"].max()) + 1 if len(per_b) else 0, dtype=np.int64)
    best[per_b["b"].to_numpy(np.int64)] = per_b["most"]
    # the place of the exact link of each A token among the known pairs
    exact_at = np.zeros(int(pairs[-1] >> 32) + 1 if len(pairs) else 0, dtype=np.int64)
    exact = counts.where("exact").select("pair").toPandas()["pair"].to_numpy(np.int64)
    exact_at[exact >> 32] = np.searchsorted(pairs, exact)
    at_best = times == best[pairs & _LOW]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_small_batches(batches):
            exact, others = (batch.column(batch.schema.get_field_index(name)) for name in ("exact", "pairs"))
            other = others.flatten().to_numpy()
            place = np.searchsorted(pairs, other)
            place = np.minimum(place, max(0, len(pairs) - 1))
            is_common = pairs[place] == other
            n_best, count_sum = (np.zeros(batch.num_rows, dtype=np.int64) for _ in range(2))
            for column, places, keep in (exact, exact_at[exact.flatten().to_numpy()], None), (others, place, is_common):
                for out, values in (n_best, at_best), (count_sum, times):
                    value = values[places] if keep is None else np.where(keep, values[places], 0)
                    sums = np.concatenate([[0], np.cumsum(value, dtype=np.int64)])
                    offsets = column.offsets.to_numpy()
                    out += np.diff(sums[offsets - offsets[0]])
            offsets = others.offsets.to_numpy()
            rare = _ragged_column(other, offsets - offsets[0], ~is_common, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(n_best), pa.array(count_sum), rare], names)

    names = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_best", "count_sum", "rare"]
    scored = aligned.select(*names[:6], "exact", "pairs").mapInArrow(
        score, "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_best long, count_sum long, rare array<long>"
    )
    scored = stored(scored, "scored-links")
    # what is left has no frequent pair, so no key of this join is hot
    rare = scored.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times"))
    rare = rare.join(counts.where(~common), "pair").join(F.broadcast(most), b_token == F.col("b"))
    rare = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n") == F.col("most"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("n") * F.col("times")).alias("more_sum")
    )
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def aligned_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level vocabulary and the piece vocabulary in the folder that TOKENIZER_DIR names match in all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    return aligned_documents(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))

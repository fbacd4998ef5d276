"""Token counts of documents under a byte-pair vocabulary, merged in step on ragged numpy arrays.

Texts are cut into words (pre-tokens) by character class, all at once. Each different word of a task is encoded only
once: all words lie in one flat array of symbols, and in every step each word applies its own lowest-ranked pair wherever that
occurs. The symbols that are left when no pair can be merged are the word's tokens.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.llm import ragged
from activity_analytics.sources.tables import read_table

TOKEN_LIMIT = 2048
_NONE = np.int64(1 << 40)
#: Words whose counts a task remembers at once.
_REMEMBERED = 2_000_000
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings that are words of their own after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of each code point: white space, letter, number or other."""
    first = {"L": _LETTER, "N": _NUMBER}
    table = np.array([first.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(sys.maxunicode + 1)], dtype=np.uint8)
    table[_WHITE_SPACE] = _SPACE
    return table


def byte_symbols() -> list[str]:
    """The character by which a byte-level vocabulary writes each byte: itself if printable, else one from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordEncoder:
    """Counts the tokens of words that end in the vocabulary's end-of-word mark."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            definition = json.load(file)
        vocabulary, merges = definition["model"]["vocab"], definition["model"]["merges"]
        end = definition["model"]["end_of_word_suffix"] or ""
        self.special = [t["content"] for t in definition["added_tokens"]]
        self.inner = np.array([vocabulary[s] for s in byte_symbols()], dtype=np.int64)
        self.last = np.array([vocabulary[s + end] for s in byte_symbols()], dtype=np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        self.known, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << np.int64(32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE)

    def encode(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each word (none of them empty)."""
        length = np.array([len(w) for w in words], dtype=np.int64)
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        ids = self.inner[data]
        ends = np.cumsum(length) - 1
        ids[ends] = self.last[data[ends]]
        word = np.repeat(np.arange(len(words)), length)
        out = np.zeros(len(words), dtype=np.int64)
        while len(ids):
            rank = np.full(len(ids), _NONE)
            rank[:-1] = np.where(word[1:] == word[:-1], self.ranks_of(ids[:-1], ids[1:]), _NONE)
            heads = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(heads, len(ids)))
            lowest = np.minimum.reduceat(rank, heads)
            done = lowest == _NONE
            out[word[heads[done]]] = sizes[done]
            best = (rank == np.repeat(lowest, sizes)) & (rank != _NONE)
            # in a run of equal symbols pairs overlap: every second one is merged, from the left
            places = np.flatnonzero(best)
            starts = np.concatenate([[True], np.diff(places) != 1])[: len(places)]
            run = np.arange(len(places)) - np.maximum.accumulate(np.where(starts, np.arange(len(places)), 0))
            places = places[run % 2 == 0]
            ids[places] = self.merged[rank[places]]
            stays = np.repeat(~done, sizes)
            stays[places + 1] = False
            ids, word = ids[stays], word[stays]
        return out

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text. Special strings count as one token each, in exactly their own spelling."""
        special = np.zeros(len(texts), dtype=np.int64)
        clean = []
        for i, text in enumerate(texts):
            for s in self.special:
                if s in text:
                    special[i] += text.count(s)
                    text = text.replace(s, " ")
            # capital sigma has one small form here, wherever it stands
            clean.append(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        joined = " ".join(clean) + " "
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        starts, ends = _words(codes)
        prefixes = ragged.prefix_sums(ragged.mix(codes.astype(np.uint64) + np.uint64(1)))
        hashes = ragged.range_hashes(prefixes, starts, ends)
        unique, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, unique), max(0, len(self.known) - 1))
        new = self.known[at] != unique if len(self.known) else np.ones(len(unique), dtype=bool)
        counts = np.zeros(len(unique), dtype=np.int64)
        counts[~new] = self.counts[at[~new]]
        if new.any():
            rows = first[new]
            counts[new] = self.encode([joined[a:b].encode() for a, b in zip(starts[rows].tolist(), ends[rows].tolist(), strict=True)])
            if len(self.known) > _REMEMBERED:
                self.known, self.counts = unique, counts
            else:
                known = np.concatenate([self.known, unique[new]])
                order = np.argsort(known)
                self.known, self.counts = known[order], np.concatenate([self.counts, counts[new]])[order]
        total = np.concatenate([[0], np.cumsum(counts[back])])
        cuts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in clean])])
        return special + np.diff(total[np.searchsorted(starts, cuts)])


def _words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of words: runs of letters, single numbers, runs of other characters, and contractions."""
    kind = character_classes()[codes]
    new = np.concatenate([[True], (kind[1:] != kind[:-1]) | (kind[1:] == _NUMBER)])
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(codes))
    alone = starts[(codes[starts] == ord("'")) & (ends - starts == 1)]
    for ending in _CONTRACTIONS:
        fits = alone[alone + len(ending) < len(codes)]
        for k, letter in enumerate(ending):
            fits = fits[codes[fits + 1 + k] == ord(letter)]
        new[fits + 1] = False
        after = fits + 1 + len(ending)
        after = after[after < len(codes)]
        new[after] = True
        alone = np.setdiff1d(alone, fits)
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(codes))
    keep = kind[starts] != _SPACE
    return starts[keep], ends[keep]


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per row of `docs`: doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens).

    `vocabulary` is the path of a tokenizer definition that every executor can read. Null and empty texts have no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary)
        for batch in batches:
            for part in ragged.slices(batch.column(1)):
                n = len(part.offsets) - 1
                counts = encoder.count([t or "" for t in batch.column(1).slice(part.first, n).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, n),
                        pa.array(np.diff(part.offsets)),
                        pa.array(counts),
                        pa.array(counts > limit),
                    ],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents under the word vocabulary in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, tables_dir, "documents"), path)

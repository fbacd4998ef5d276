"""Words of many texts as flat numpy arrays: UTF-8 bytes, word boundaries and 64-bit word hashes.

Tasks that look at every word of a corpus read Arrow buffers directly, so no Python object is made
per word. All functions work on a slice of texts whose bytes lie in one array.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_rng = np.random.default_rng(20)
#: One random 64-bit value per byte; A-Z share the values of a-z, so hashes ignore ASCII case.
FOLDED_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED_VALUES[65:91] = FOLDED_VALUES[97:123]
PLAIN_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes that belong to words separated by white space (space and 0x09-0x0D).
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False


class Slice(NamedTuple):
    """Some consecutive texts: their first row, their bytes and where each one starts (one more at the end)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges and hashes of all words of a slice; `offsets` cuts them into texts."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of about `size` bytes, at least one text each. Null texts are empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        end = min(end, n)
        cut = offsets[row : end + 1]
        yield Slice(row, data[cut[0] : cut[-1]], cut - cut[0])
        row = end


def pieces(part: Slice, in_word: np.ndarray = NOT_SPACE, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The slice itself or, if it is one text much longer than `size`, parts of that text that are cut beside words."""
    data, start = part.data, 0
    if len(part.offsets) > 2 or len(data) <= 2 * size:
        yield part
        return
    while start < len(data):
        end = start + size
        while end < len(data):
            gaps = np.flatnonzero(~in_word[data[end : end + size]])
            if len(gaps):
                end += int(gaps[0])
                break
            end += size
        end = min(end, len(data))
        yield Slice(part.first, data[start:end], np.array([0, end - start]))
        start = end


def gather(cuts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the elements of some rows of a ragged array, and the offsets that cut these places into rows."""
    n = cuts[rows + 1] - cuts[rows]
    offsets = np.concatenate([[0], np.cumsum(n)])
    return np.arange(offsets[-1]) + np.repeat(cuts[rows] - offsets[:-1], n), offsets


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64, at least n of them."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix of a sequence of 64-bit values; `range_hashes` takes the hash of any range from it."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(_BASE, len(values))[: len(values)], out=out[1:])
    return out


def prefix_hashes(data: np.ndarray, values: np.ndarray = PLAIN_VALUES) -> np.ndarray:
    """The same for bytes, each of which stands for one of 256 random values."""
    return prefix_sums(values[data])


def range_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for each pair; equal bytes give equal hashes wherever they stand."""
    return (prefixes[ends] - prefixes[starts]) * powers(_INVERSE, len(prefixes))[starts]


def words(part: Slice, in_word: np.ndarray = NOT_SPACE, values: np.ndarray = FOLDED_VALUES) -> Words:
    """Maximal runs of bytes with `in_word`, none of which crosses from one text to the next."""
    data, offsets = part.data, part.offsets
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = in_word[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    here, before = inside[1:], inside[:-1]
    starts = np.flatnonzero(here & (~before | edge))
    ends = np.flatnonzero(before & (~here | edge))
    hashes = mix(range_hashes(prefix_hashes(data, values), starts, ends))
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of `size` consecutive words and the offsets that cut them into texts.

    A text with fewer words, but not none, gives one shingle of all its words.
    """
    hashes, offsets = found.hashes, found.offsets
    n_words = np.diff(offsets)
    n = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    cuts = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(cuts[-1]) + np.repeat(offsets[:-1] - cuts[:-1], n)
    length = np.repeat(np.minimum(n_words, size), n)
    out = length.astype(np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        out = out * np.uint64(_BASE) + np.where(k < length, padded[at + k], np.uint64(0))
    return mix(out), cuts


def large_strings(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text column of a batch."""
    return batch.column(batch.schema.get_field_index(name))

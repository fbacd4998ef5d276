"""Remove long byte strings that occur more than once in a corpus, by a hash-compared suffix sort.

Sorting all suffixes of a corpus is out of reach, and most of them repeat nothing. So every window of `length` bytes names one
of its parts, an anchor, by a rule that depends on the window's bytes alone: equal windows name equal anchors.

1. Anchors are counted over the whole corpus. A table of fixed size marks those that occur twice; a chance hit costs time only.
2. Each run of windows around a marked anchor goes, as bytes, to the task that handles the anchor. Runs that are equal repeat as a whole.
   Around very common anchors, such as a footer's, each window goes by the hash of all its bytes instead: equal windows still
   meet, and the others spread over all tasks.
3. The suffixes of all other runs are merge-sorted there. Two suffixes are compared by binary search for their common
   extension on prefix hashes. Neighbours that agree in `length` bytes are verified byte by byte and mark a repeated window.
4. The marked windows of each document are cut out of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.llm import marks, ragged
from activity_analytics.llm.jaccard_join import whole_groups
from activity_analytics.llm.stored import stored
from activity_analytics.sources.tables import read_table

#: Bytes of text that one sort handles, beyond a single anchor's.
_SORT_BYTES = 4 << 20
#: Runs of one anchor beyond which its windows are dealt out one by one.
MOST_RUNS = 10_000
_RUNS = "anchor long, place int, doc_id long, text_hash long, start long, n_windows int, context binary, weight int"
_RUN_TYPES = pa.schema(
    [("anchor", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int64())]
    + [("n_windows", pa.int32()), ("context", pa.binary()), ("weight", pa.int32())]
)


def anchor_runs(part: ragged.Slice, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that name the same anchor: first window, number of windows, place and hash of the anchor.

    A window's anchor is its part of `anchor` bytes with the smallest hash, the leftmost of equal ones.
    """
    prefixes = ragged.prefix_hashes(part.data)
    at = np.arange(max(0, len(part.data) - anchor + 1))
    hashes = ragged.mix(ragged.range_hashes(prefixes, at, at + anchor))
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width, have = length - anchor + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        have += step
    inside = np.zeros(len(least) + 1, dtype=np.int64)
    first, last = part.offsets[:-1], part.offsets[1:] - length
    whole = last >= first
    np.add.at(inside, first[whole], 1)
    np.add.at(inside, last[whole] + 1, -1)
    windows = np.flatnonzero(np.cumsum(inside)[:-1])
    named = (least[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(part.offsets, windows, side="right")
    new = np.flatnonzero(np.concatenate([[True], (named[1:] != named[:-1]) | (text[1:] != text[:-1])])[: len(named)])
    return windows[new], np.diff(np.append(new, len(windows))), named[new], hashes[named[new]]


def _repeated_anchors(docs: DataFrame, length: int, anchor: int, most_runs: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit tables of the anchors that occur at least twice in the corpus, and of those with more than `most_runs` runs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ragged.slices(batch.column(0)):
                found, n = np.unique(anchor_runs(part, length, anchor)[3], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["name", "n"])

    counts = docs.select("text").mapInArrow(count, "name long, n long").groupBy("name").agg(F.sum("n").alias("n")).where("n > 1")
    counts = stored(counts, "anchor-counts")
    return marks.repeated(counts), marks.repeated(counts, most_runs)


def _single_windows(often: np.ndarray, start: np.ndarray, n: np.ndarray, place: np.ndarray, name: np.ndarray, prefixes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The same runs, but those with `often` cut into single windows, which are named by all their bytes."""
    size = np.where(often, n, 1)
    run = np.repeat(np.arange(len(start)), size)
    start = start[run] + np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size)
    own = ragged.mix(name[run] + ragged.range_hashes(prefixes, start, start + length))
    return start, np.where(often, 1, n)[run], place[run], np.where(often[run], own, name[run])


def _common(prefixes: np.ndarray, x: np.ndarray, y: np.ndarray, most: int) -> np.ndarray:
    """Length of the common extension of the suffixes at x and y, up to `most` bytes, by binary search on prefix hashes."""
    low, high = np.zeros(len(x), dtype=np.int64), np.full(len(x), most)
    for _ in range(int(most).bit_length()):
        middle = (low + high + 1) // 2
        equal = ragged.range_hashes(prefixes, x, x + middle) == ragged.range_hashes(prefixes, y, y + middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return low


def sorted_suffixes(data: np.ndarray, prefixes: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Order of `starts` by their first `length` bytes within each group, by a merge sort that merges all runs side by side.

    `groups` is sorted. An element's place in a merged run is its place in its own run plus the number of smaller elements
    in the other, which a binary search finds.
    """
    order = np.arange(len(starts))
    heads = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])[: len(groups)])
    sizes = np.diff(np.append(heads, len(groups)))
    head, size = np.repeat(heads, sizes), np.repeat(sizes, sizes)
    place = np.arange(len(starts)) - head
    run = 1
    while run < sizes.max(initial=0):
        # only groups with a second run take part in this round
        i = np.flatnonzero(size > run)
        right = place[i] // run % 2 == 1
        other = np.where(right, place[i] // run * run - run, place[i] // run * run + run)
        low, high = np.minimum(other, size[i]), np.minimum(other + run, size[i])
        begin = low.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            x, y = starts[order[i[open_]]], starts[order[head[i[open_]] + middle]]
            shared = _common(prefixes, x, y, length)
            same = shared == length
            step = np.minimum(shared, length - 1)
            before = np.where(same, right[open_], data[y + step] < data[x + step])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        base = place[i] // (2 * run) * (2 * run)
        target = head[i] + base + place[i] % run + (low - begin)
        moved = order.copy()
        moved[target] = order[i]
        order = moved
        run *= 2
    return order


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Whether each of `starts` begins `length` bytes that another one of its group begins too."""
    prefixes = ragged.prefix_hashes(data)
    order = sorted_suffixes(data, prefixes, starts, groups, length)
    x, y = order[:-1], order[1:]
    pairs = np.flatnonzero(groups[x] == groups[y])
    pairs = pairs[_common(prefixes, starts[x[pairs]], starts[y[pairs]], length) == length]
    out = np.zeros(len(starts), dtype=bool)
    window = np.arange(length)
    for some in np.array_split(pairs, len(pairs) * length // (1 << 24) + 1):
        equal = (data[starts[x[some]][:, None] + window] == data[starts[y[some]][:, None] + window]).all(axis=1)
        out[x[some[equal]]] = out[y[some[equal]]] = True
    return out


def _seen_again(data: bytes, key: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ranges of `data` have the same key and bytes as another one, and the first range of each key.

    Ranges with an equal key but other bytes than its first one are left to the sort.
    """
    _, first, back, seen = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    equal = np.zeros(len(key), dtype=bool)
    for i in np.flatnonzero(seen[back] > 1).tolist():
        of = first[back[i]]
        equal[i] = data[start[i] : end[i]] == data[start[of] : end[of]]
    return equal & (np.bincount(back, weights=equal, minlength=len(first))[back] > 1), first


def _runs_of(docs: DataFrame, table: np.ndarray, common: np.ndarray, length: int, anchor: int) -> DataFrame:
    """Runs with marked anchors. Runs that a task has seen twice need no sort: they come without context but for one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints = (batch.column(i).to_pandas().to_numpy(dtype=object) for i in (0, 1))
            for part in ragged.slices(batch.column(2)):
                start, n, place, name = anchor_runs(part, length, anchor)
                shared = marks.marked(table, name)
                start, n, place, name = start[shared], n[shared], place[shared], name[shared]
                prefixes = ragged.prefix_hashes(part.data)
                start, n, place, name = _single_windows(marks.marked(common, name), start, n, place, name, prefixes, length)
                whole = ragged.range_hashes(prefixes, start, start + n + length - 1)
                key = ragged.mix(whole + ragged.mix((place - start).astype(np.uint64) << np.uint64(32) | n.astype(np.uint64)))
                again, first = _seen_again(part.data.tobytes(), key, start, start + n + length - 1)
                sent = ~again
                sent[first] = True
                text = np.searchsorted(part.offsets, start, side="right") - 1
                known = _joined(text[again], start[again], start[again] + n[again] + length - 1)
                data = part.data.tobytes()
                yield pa.RecordBatch.from_pandas(
                    pd.DataFrame(
                        {
                            "anchor": np.concatenate([name[sent].view(np.int64), known[1] * 7919]),
                            "place": np.concatenate([(place - start)[sent], np.zeros(len(known[0]))]).astype(np.int32),
                            "doc_id": pd.array(ids[part.first + np.concatenate([text[sent], known[0]])], dtype="Int64"),
                            "text_hash": prints[part.first + np.concatenate([text[sent], known[0]])].astype(np.int64),
                            "start": np.concatenate([start[sent] - part.offsets[text[sent]], known[1] - part.offsets[known[0]]]),
                            "n_windows": np.concatenate([n[sent], known[2] - known[1] - length + 1]).astype(np.int32),
                            "context": [data[a:b] for a, b in zip(start[sent], (start + n + length - 1)[sent], strict=True)] + [None] * len(known[0]),
                            "weight": np.concatenate([(n + length)[sent], np.ones(len(known[0]))]).astype(np.int32),
                        }
                    ),
                    schema=_RUN_TYPES,
                    preserve_index=False,
                )

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text").mapInArrow(cut, _RUNS)


def _joined(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unions of overlapping or touching ranges of the same text; ranges are sorted."""
    if not len(text):
        return text, start, end
    reach = np.maximum.accumulate(end)
    new = np.concatenate([[True], (text[1:] != text[:-1]) | (start[1:] > reach[:-1])])
    heads = np.flatnonzero(new)
    return text[heads], start[heads], reach[np.append(heads[1:] - 1, len(text) - 1)]


def repeated_ranges(docs: DataFrame, length: int = 200, anchor: int = 128, most_runs: int = MOST_RUNS) -> DataFrame:
    """(doc_id, text_hash, start, end): byte ranges of `docs` that strings found more than once cover; they may overlap."""
    table, common = _repeated_anchors(docs, length, anchor, most_runs)

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "anchor", "weight", _SORT_BYTES):
            known = frame["context"].isna().to_numpy()
            yield frame.loc[known, ["doc_id", "text_hash", "start"]].assign(end=frame["start"] + frame["n_windows"] + length - 1)
            frame = frame[~known].reset_index(drop=True)
            key = pd.factorize(pd.MultiIndex.from_frame(frame[["anchor", "place", "context"]]))[0] if len(frame) else np.empty(0, np.int64)
            kinds, first, copies = np.unique(key, return_index=True, return_counts=True)
            one = frame.iloc[first]
            n = one["n_windows"].to_numpy().astype(np.int64)
            data = np.frombuffer(b"".join(one["context"]) + bytes(length), dtype=np.uint8)
            begins = np.concatenate([[0], np.cumsum(n + length - 1)])[:-1]
            run = np.repeat(np.arange(len(kinds)), n)
            step = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
            # equal windows have their anchor at the same distance
            group = ragged.mix(one["anchor"].to_numpy().view(np.uint64)[run] + ragged.mix((one["place"].to_numpy()[run] - step).astype(np.uint64)))
            order = np.argsort(group, kind="stable")
            found = np.zeros(len(run), dtype=bool)
            found[order] = repeated_suffixes(data, (begins[run] + step)[order], group[order], length)
            found |= copies[run] > 1
            hit = np.flatnonzero(found)
            heads = hit[np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(run[hit]) != 0)])[: len(hit)]]
            tails = hit[np.concatenate([(np.diff(hit) > 1) | (np.diff(run[hit]) != 0), [True]])[: len(hit)]]
            spans = pd.DataFrame({"key": kinds[run[heads]], "from": step[heads], "to": step[tails] + length})
            out = frame.assign(key=key)[["key", "doc_id", "text_hash", "start"]].merge(spans, on="key")
            yield pd.DataFrame(
                {"doc_id": out["doc_id"], "text_hash": out["text_hash"], "start": out["start"] + out["from"], "end": out["start"] + out["to"]}
            )

    runs = _runs_of(docs, table, common, length, anchor).repartition("anchor").sortWithinPartitions("anchor")
    return runs.mapInPandas(find, "doc_id long, text_hash long, start long, end long")


def without_repeats(docs: DataFrame, length: int = 200, anchor: int = 128, most_runs: int = MOST_RUNS) -> DataFrame:
    """One row per row of `docs`: what is left after all bytes covered by a string of `length` bytes found elsewhere too are removed.

    Returns doc_id, n_bytes, n_removed, n_spans and kept (binary). The same document counts as elsewhere, overlaps count,
    and all is judged on the texts as given. Null texts are empty; texts shorter than `length` stay whole.
    """
    found = stored(repeated_ranges(docs, length, anchor, most_runs), "repeated-ranges")
    few = found.count() <= 1_000_000
    ranges = found.groupBy(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_text"))
    ranges = ranges.agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    ranges = F.broadcast(ranges) if few else ranges
    same = docs["doc_id"].cast("long").eqNullSafe(ranges["of_id"]) & (F.xxhash64(docs["text"]) == ranges["of_text"])
    joined = docs.join(ranges, same, "left").select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"], "ranges")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data, at, kept, n_spans = (text or "").encode(), 0, [], 0
                for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                    if start > at or not n_spans:
                        kept.append(data[at:start])
                        n_spans += 1
                    at = max(at, end)
                kept = b"".join([*kept, data[at:]])
                rows.append((doc_id, len(data), len(data) - len(kept), n_spans, kept))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document lie in repeated strings of 200 bytes, and a digest of the rest."""
    left = without_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

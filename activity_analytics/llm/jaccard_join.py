"""Documents whose word shingles overlap almost entirely, found by a rare-first prefix join.

A document is the set of its word shingles. If two sets have a Jaccard similarity of at least t, then
the first |x| - ceil(t |x|) + 1 shingles of each, in any order that all documents share, have one in common.
Taking rare shingles first keeps boilerplate out of those prefixes, so few unrelated documents meet:

1. A table of fixed size estimates how common each shingle is. It decides the order, never a result.
2. Texts with equal sets form one class; copies cost nothing from here on.
3. Classes that share a prefix shingle, and that length, place and hash ranges don't rule out, get a common cluster number.
   Each is first compared with a few classes per shingle only; what that has joined already needs no more pairs.
4. Clusters of more than one block are divided: only sets that agree in a whole part of the hash space stay together.
5. Each cluster, in blocks of bounded size, is joined on its prefixes with length, positional and suffix
   filters, and each pair that is left is verified once against the whole sets.
6. Verified links are merged into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.llm import marks, ragged
from activity_analytics.llm.components import components
from activity_analytics.llm.stored import discard, small_side, stored
from activity_analytics.sources.tables import read_table

#: Cells of the table that estimates how common shingles are; its size does not depend on the corpus.
RARITY_CELLS = 1 << 18
#: Shingles that one block of a cluster may hold.
BLOCK_SHINGLES = 1 << 20
#: Random classes per shingle that all others are compared with before pairs are listed.
COMPARED_CLASSES = 4
#: Rows of ids that are sent to every task; with more of them, only the texts that they may name are shuffled.
MOST_SENT = 1_000_000
#: Parts in which more texts than that are compared one after the other, so that the disk holds shuffled texts of one part only.
PASSES = 4
_HASH_BITS = np.uint64(58)


def rarity_levels(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """Per cell, the logarithm of how far its shingle count exceeds what the median cell holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(RARITY_CELLS, dtype=np.int64)
        for batch in batches:
            for part in ragged.slices(batch.column(0)):
                hashes, _ = ragged.shingles(ragged.words(part), shingle_words)
                totals += np.bincount((hashes % np.uint64(RARITY_CELLS)).astype(np.int64), minlength=RARITY_CELLS)
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"cell": cells.astype(np.int32), "n": totals[cells]})

    rows = docs.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(RARITY_CELLS)
    counts[rows["cell"]] = rows["n"]
    usual = np.median(counts)
    excess = np.maximum(0, counts - usual - 4 * np.sqrt(usual) - 8)
    return np.minimum(63, np.ceil(np.log2(1 + excess))).astype(np.uint8)


def ordered_sets(texts: pa.Array, shingle_words: int, levels: np.ndarray) -> Iterator[np.ndarray]:
    """The shingle set of each text as sorted 64-bit keys, rare shingles first."""
    for part in ragged.slices(texts):
        hashes, cuts = ragged.shingles(ragged.words(part), shingle_words)
        level = levels[(hashes % np.uint64(RARITY_CELLS)).astype(np.int64)].astype(np.uint64)
        keys = level << _HASH_BITS | hashes >> np.uint64(6)
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield np.unique(keys[start:end])


def fingerprint(keys: np.ndarray) -> int | None:
    """A signed 64-bit number that equal sets share; none for an empty set."""
    return int(ragged.mix(keys).sum(dtype=np.uint64).view(np.int64)) if len(keys) else None


def range_counts(keys: np.ndarray) -> np.ndarray:
    """How many shingles of a set lie in each of 64 parts of the hash space."""
    return np.bincount((keys & np.uint64(63)).astype(np.int64), minlength=64).astype(np.uint32)


def prefix_length(n: int | np.ndarray, percent: int) -> int | np.ndarray:
    """How many of n ordered shingles must be compared so that no pair of at least `percent` similarity is missed."""
    return n - (percent * n + 99) // 100 + 1


def short_prefix_length(n: int | np.ndarray, percent: int) -> int | np.ndarray:
    """The same for the smaller set of a pair, if the larger one is compared with its whole prefix.

    What the smaller set lacks is at most what two sets of its size may lack, so fewer of its shingles are enough.
    """
    return n - (2 * percent * n + 99 + percent) // (100 + percent) + 1


def part_names(keys: np.ndarray, percent: int) -> np.ndarray:
    """Names of small parts of a set; sets with a similarity of at least `percent` have one of them in common.

    Of n shingles, such sets differ in at most n * (100 - percent) / percent. If the hash space is cut into more parts than that, some
    are equal in both sets, and more parts are equal than have few shingles, so those are left out. Unlike a single
    shingle, a part with several is hardly ever shared by texts that are not alike.
    """
    hashes = np.sort(ragged.mix(keys))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes, dtype=np.uint64)])
    most = len(keys) * (100 - percent) // percent
    names, level = [], len(keys).bit_length()
    while True:
        # the number of parts goes by powers of two, so a set is also cut as the larger ones are that may be similar
        parts = (5 * (100 - percent) << level) // (4 * percent) + 2
        held = np.bincount(((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64), minlength=parts)
        ends = np.cumsum(held)
        least = np.partition(held, parts - most - 1)[parts - most - 1]
        at = np.flatnonzero(held >= least)
        names.append(ragged.mix(ragged.mix(at.astype(np.uint64) + np.uint64(parts << 32)) + sums[ends[at]] - sums[ends[at] - held[at]]))
        if 100 * len(keys) < percent << level:
            return np.concatenate(names)
        level += 1


def _first_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b) for rows sorted by name and class: each other class of a name with its first one."""
    name, first = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        names, classes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        heads = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
        firsts = classes[heads]
        if name is not None and names[0] == name:
            firsts[0] = first
        links = np.stack([classes, np.repeat(firsts, np.diff(np.append(heads, len(names))))], axis=1)
        links = np.unique(links[links[:, 0] != links[:, 1]], axis=0)
        name, first = names[-1], firsts[-1]
        yield pa.RecordBatch.from_pydict({"a": links[:, 0], "b": links[:, 1]})


def _with_texts(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The stored table `rows` with the texts of their doc_id; other texts are hardly ever shuffled."""
    texts = docs.select(F.col("doc_id").cast("long").alias("of_id"), "text")
    if rows.count() > MOST_SENT:
        texts = texts.where(marks.may_be_among(F.xxhash64("of_id"), rows.select(F.xxhash64("doc_id"))))
    return texts.join(small_side(rows, MOST_SENT), texts["of_id"].eqNullSafe(rows["doc_id"])).drop("of_id")


def _divided(members: DataFrame, docs: DataFrame, shingle_words: int, percent: int, levels: np.ndarray) -> DataFrame:
    """`members` with the clusters of more than one block divided into those whose sets have parts in common.

    Long texts share single shingles by chance, and their range counts are too alike to tell them apart. What they'd be joined
    into would be compared block by block, which takes a copy of each text per block.
    """
    large = members.groupBy("cluster").agg(F.sum("n").alias("total")).where(F.col("total") > BLOCK_SHINGLES).select("cluster")
    inside = stored(members.join(large, "cluster"), "large-clusters")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, clusters = (batch.column(i).to_numpy() for i in (0, 1))
            for name, cluster, keys in zip(classes, clusters, ordered_sets(batch.column(2), shingle_words, levels), strict=True):
                if fingerprint(keys) == name:
                    names = ragged.mix(part_names(keys, percent) + cluster.view(np.uint64)).view(np.int64)
                    yield pa.RecordBatch.from_pydict({"name": names, "class": np.full(len(names), name)})

    parts = _with_texts(inside, docs).select("class", "cluster", "text").mapInArrow(cut, "name long, class long")
    links = parts.repartition("name").sortWithinPartitions("name", "class").mapInArrow(_first_holders, "a long, b long")
    found = components(links)
    found = found.union(found.select("component", "component").distinct()).toDF("class", "cluster")
    return members.join(inside.select("class"), "class", "left_anti").unionByName(inside.drop("cluster").join(found, "class"))


def _signatures(docs: DataFrame, shingle_words: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Per document: the size of its set, a fingerprint of the set, and its prefix."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, prefixes, ranges = [], [], [], []
            for keys in ordered_sets(batch.column(2), shingle_words, levels):
                sizes.append(len(keys))
                prints.append(fingerprint(keys))
                prefixes.append(keys[: prefix_length(len(keys), percent)].view(np.int64) if len(keys) else [])
                ranges.append(range_counts(keys).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())), pa.array(ranges)],
                ["doc_id", "text_hash", "n_shingles", "class", "prefix", "ranges"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        sign, "doc_id long, text_hash long, n_shingles long, class long, prefix array<long>, ranges binary"
    )


def _shared_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by their first column, those that share its value with another row."""
    last, before = None, None  # the row that waits for its successor, and the value of the one before it
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        token = rows.column(0).to_numpy()
        same = np.concatenate([[before is not None and token[0] == before], token[1:] == token[:-1]])
        keep = same[:-1] | same[1:]
        yield from rows.slice(0, len(token) - 1).filter(pa.array(keep)).to_batches()
        last = rows.slice(len(token) - 1).to_batches()[0]
        before = token[-2] if len(token) > 1 else before
    if last is not None and before is not None and last.column(0)[0].as_py() == before:
        yield last


def whole_groups(frames: Iterator[pd.DataFrame], key: str, weight: str, limit: int) -> Iterator[pd.DataFrame]:
    """Regroup sorted frames so that each holds whole groups of `key` and, beyond one group, at most `limit` of `weight`."""
    held: pd.DataFrame | None = None
    for frame in frames:
        held = frame if held is None else pd.concat([held, frame], ignore_index=True)
        # the last group may go on in the next frame
        while len(held):
            ends = np.flatnonzero(held[key].to_numpy()[1:] != held[key].to_numpy()[:-1]) + 1
            total = held[weight].cumsum().to_numpy()
            if not len(ends) or total[-1] <= limit:
                break
            fitting = ends[total[ends - 1] <= limit]
            cut = fitting[-1] if len(fitting) else ends[0]
            yield held.iloc[:cut].reset_index(drop=True)
            held = held.iloc[cut:].reset_index(drop=True)
    if held is not None and len(held):
        yield held


def _meeting(token: np.ndarray, row: np.ndarray, place: np.ndarray, sizes: np.ndarray, percent: int, larger: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets that share a prefix shingle and pass the length and positional filters, in parts; the larger set comes first.

    `token`, `row` and `place` say which shingle stands at which place of which set. A pair comes once for each shingle it shares.
    Of the smaller set only the short prefix counts, so pages of one template meet only if their rare shingles do.
    `larger` may limit the pairs to those whose larger set it marks.
    """
    order = np.lexsort((row, sizes[row], token))
    token, row, place = token[order], row[order], place[order]
    heads = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]])[: len(token)])
    rank = np.arange(len(token)) - np.repeat(heads, np.diff(np.append(heads, len(token))))
    later = np.arange(len(token)) if larger is None else np.flatnonzero(larger[row])
    for back in range(1, int(rank[later].max(initial=0)) + 1):
        later = later[rank[later] >= back]
        x, y = row[later], row[later - back]
        need = -(-percent * (sizes[x] + sizes[y]) // (100 + percent))
        most = np.minimum(sizes[x] - place[later], sizes[y] - place[later - back]) + np.minimum(place[later], place[later - back])
        keep = (100 * sizes[y] >= percent * sizes[x]) & (most >= need) & (place[later - back] < short_prefix_length(sizes[y], percent))
        yield x[keep], y[keep]


def _in_bulk(pairs: Iterator[tuple[np.ndarray, np.ndarray]], known: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs in parts of about `limit`, without those of equal numbers in `known`, which may change meanwhile."""
    waiting, held = [(np.empty(0, np.int64),) * 2], 0
    for x, y in pairs:
        apart = known[x] != known[y]
        waiting.append((x[apart], y[apart]))
        held += len(waiting[-1][0])
        if held > limit:
            yield tuple(map(np.concatenate, zip(*waiting, strict=True)))
            waiting, held = waiting[:1], 0
    yield tuple(map(np.concatenate, zip(*waiting, strict=True)))


def connections(pairs: Iterator[tuple[np.ndarray, np.ndarray]], ranges: np.ndarray, groups: np.ndarray, percent: int, limit: int = 200_000) -> np.ndarray:
    """Of pairs that may be similar, those that connect sets of different `groups` not connected before, as rows of two indices.

    There are fewer of them than groups, however many pairs meet.
    """
    _, groups = np.unique(groups, return_inverse=True)
    kept = [np.empty((0, 2), np.int64)]
    for x, y in _in_bulk(pairs, groups, limit):
        apart = groups[x] != groups[y]
        x, y = x[apart], y[apart]
        similar = np.concatenate([np.zeros(0, bool), *(may_be_similar(ranges[x[i : i + limit]], ranges[y[i : i + limit]], percent) for i in range(0, len(x), limit))])
        x, y = x[similar], y[similar]
        _, first = np.unique(groups[x] * len(groups) + groups[y], return_index=True)
        links = np.stack([x[first], y[first]], axis=1)
        used, root = _spanning(len(groups), groups[links])
        kept.append(links[used])
        groups[:] = root[groups]
    return np.concatenate(kept)


def least_shared(x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles the prefix of a set of size x and the short prefix of a similar, smaller one of size y have in common at least.

    All but few shingles of such sets are shared, and a shared one is at most those few places further on in the other set.
    """
    both = -(-percent * (x + y) // (100 + percent))
    return np.maximum(1, both + 1 - np.maximum(-(-percent * x // 100), -(-2 * percent * y // (100 + percent))))


def _cross_meetings(token: np.ndarray, row: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each set, how often one of its shingles stands in an earlier set of another group."""
    earlier = np.zeros(len(token), dtype=np.int64)
    for sign, keys in (1, (row, token)), (-1, (row, group[row], token)):
        order = np.lexsort(keys)
        new = np.zeros(len(token), dtype=bool)
        new[:1] = True
        for key in keys[1:]:
            new[1:] |= key[order][1:] != key[order][:-1]
        heads = np.flatnonzero(new)
        earlier[order] += sign * (np.arange(len(token)) - np.repeat(heads, np.diff(np.append(heads, len(token)))))
    return np.bincount(row, weights=earlier, minlength=len(group)).astype(np.int64)


def connecting_pairs(sets: list[np.ndarray], percent: int, known: np.ndarray | None = None, limit: int = 2_000_000) -> np.ndarray:
    """Pairs of sets (sorted by size) with a Jaccard similarity of at least `percent` that connect all sets such pairs connect.

    They come as rows of two indices and are fewer than the sets. Sets with the same number in `known` are not compared. Sets next to
    each other under a shingle are compared first, which connects most near copies; then all others that meet and are not connected yet,
    for so many sets at once that about `limit` meetings are held.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    known = np.arange(n) if known is None else known
    lengths = prefix_length(sizes, percent)
    token = np.concatenate([s[:k] for s, k in zip(sets, lengths, strict=True)])
    place = np.arange(len(token)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    row = np.repeat(np.arange(n), lengths)
    ranges = np.stack([range_counts(s) for s in sets])
    ids, flat = np.unique(np.concatenate(sets), return_inverse=True)
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(ids), dtype=bool)
    group, kept = np.arange(n), [np.empty((0, 2), np.int64)]

    def met(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs not connected yet as x * n + y, and how many shingles each was met at."""
        found = [np.empty(0, np.int64)]
        for x, y in pairs:
            apart = (group[x] != group[y]) & (known[x] != known[y])
            found.append(x[apart] * n + y[apart])
        return np.unique(np.concatenate(found), return_counts=True)

    def similar(pairs: np.ndarray) -> np.ndarray:
        out = np.zeros(len(pairs), dtype=bool)
        order = np.argsort(pairs // n, kind="stable")
        for same in np.split(order, np.flatnonzero(np.diff(pairs[order] // n)) + 1):
            x = pairs[same[0]] // n
            marked[flat[cuts[x] : cuts[x + 1]]] = True
            for i in same:
                y = pairs[i] % n
                shared = np.count_nonzero(marked[flat[cuts[y] : cuts[y + 1]]])
                out[i] = 100 * shared >= percent * (sizes[x] + sizes[y] - shared)
            marked[flat[cuts[x] : cuts[x + 1]]] = False
        return out

    def connect(pairs: np.ndarray) -> np.ndarray:
        """Compare pairs, the first ones of each set and group first, until all are compared or connected; returns those compared."""
        fits = [may_be_similar(ranges[part // n], ranges[part % n], percent) for part in np.split(pairs, range(100_000, len(pairs), 100_000))]
        pairs, most, compared = pairs[np.concatenate(fits)], 1, [np.empty(0, np.int64)]
        while len(pairs):
            towards = pairs // n * n + group[pairs % n]
            order = np.argsort(towards, kind="stable")
            heads = np.flatnonzero(np.concatenate([[True], np.diff(towards[order]) != 0]))
            nth = np.arange(len(order)) - np.repeat(heads, np.diff(np.append(heads, len(order))))
            now = np.zeros(len(pairs), dtype=bool)
            now[order[nth < most]] = True
            compared.append(pairs[now])
            links = pairs[now][similar(pairs[now])]
            links = np.stack([links // n, links % n], axis=1)
            used, root = _spanning(n, group[links])
            kept.append(links[used])
            group[:] = root[group]
            pairs = pairs[~now & (group[pairs // n] != group[pairs % n])]
            most *= 2
        return np.concatenate(compared)

    compared = connect(met(islice(_meeting(token, row, place, sizes, percent), 2))[0])
    meetings = _cross_meetings(token, row, group)
    left = np.flatnonzero(meetings)
    for some in np.split(left, np.flatnonzero(np.diff(np.cumsum(meetings[left]) // limit)) + 1):
        larger = np.zeros(n, dtype=bool)
        larger[some] = True
        pairs, shared = met(_meeting(token, row, place, sizes, percent, larger))
        enough = (shared >= least_shared(sizes[pairs // n], sizes[pairs % n], percent)) & ~np.isin(pairs, compared)
        connect(pairs[enough][np.argsort(-shared[enough], kind="stable")])
    return np.concatenate(kept)


def _spanning(n: int, links: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Which links connect something not yet connected, and a number for each of n nodes that connected ones share."""
    root = list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    kept = []
    for k, (x, y) in enumerate(links.tolist()):
        if (a := find(x)) != (b := find(y)):
            root[a] = b
            kept.append(k)
    return kept, np.array([find(i) for i in range(n)], dtype=np.int64)


def may_be_similar(x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these range counts can be similar: they can't share more than the smaller count of each range."""
    bound = np.minimum(x, y).sum(axis=1, dtype=np.int64)
    return (100 + percent) * bound >= percent * (x.sum(axis=1, dtype=np.int64) + y.sum(axis=1, dtype=np.int64))


def _linked_with_some(tokens: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """(a, b): classes that may be similar to one of a few random classes that have one of their prefix shingles.

    A group of near copies gives a few rows per member and shingle here, not one per pair of members, and hardly ever falls apart.
    """
    x, y = F.col("n_shingles"), F.col("first.n_shingles")
    smaller = F.least(x, y)
    place = F.when(x <= y, F.col("place")).otherwise(F.col("first.place"))
    own = F.struct("class", "n_shingles", "place")
    some = [F.min(F.struct(F.xxhash64("class", F.lit(k)), own.alias("own")))["own"] for k in range(COMPARED_CLASSES)]
    firsts = tokens.groupBy("token").agg(F.array_distinct(F.array(*some)).alias("firsts")).select("token", F.explode("firsts").alias("first"))
    pairs = (
        tokens.join(firsts, "token")
        .where((F.col("class") != F.col("first.class")) & (100 * smaller >= percent * F.greatest(x, y)))
        .where(place <= smaller - F.ceil(2 * percent * smaller / (100 + percent)))
        .select(F.col("class").alias("a"), F.col("first.class").alias("b"))
        .distinct()
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint32).reshape(-1, 64) for i in (2, 3))
            yield batch.select(["a", "b"]).filter(pa.array(may_be_similar(x, y, percent)))

    both = pairs.join(classes.select(F.col("class").alias("a"), F.col("ranges").alias("of_a")), "a")
    both = both.join(classes.select(F.col("class").alias("b"), F.col("ranges").alias("of_b")), "b")
    return both.select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """One row per row of `docs`: doc_id, text_hash, n_shingles, component_id and group.

    Groups have numbers of their own, since a doc_id that stands for several texts can name several of them.
    """
    levels = rarity_levels(docs, shingle_words)
    signed = stored(_signatures(docs, shingle_words, percent, levels), "signatures")
    classes = signed.where("class is not null").groupBy("class").agg(
        *(F.first(c).alias(c) for c in ("prefix", "ranges", "n_shingles")), F.min("doc_id").alias("doc_id")
    )
    wide = stored(classes, "shingle-classes")
    documents = stored(signed.drop("prefix", "ranges"), "signed-documents")
    discard(signed)
    tokens = wide.select("class", "n_shingles", F.posexplode("prefix").alias("place", "token")).select("token", "class", "place", "n_shingles")
    tokens = stored(tokens.repartition("token").sortWithinPartitions("token").mapInArrow(_shared_tokens, tokens.schema), "shared-shingles")
    classes = stored(wide.drop("prefix"), "classes-without-prefix")
    discard(wide)
    near = small_side(components(_linked_with_some(tokens, classes, percent)).toDF("class", "near"))
    tokens = tokens.join(near, "class", "left").withColumn("near", F.coalesce("near", "class"))
    undecided = tokens.groupBy("token").agg(F.min("near").alias("from"), F.max("near").alias("to")).where("from < to")

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "token", "weight", 200_000):
            names, first, row = np.unique(frame["class"], return_index=True, return_inverse=True)
            sizes = frame["n_shingles"].to_numpy()[first]
            ranges = np.stack([np.frombuffer(r, np.uint32) for r in frame["ranges"].iloc[first]])
            pairs = _meeting(frame["token"].to_numpy(), row, frame["place"].to_numpy(), sizes, percent)
            links = connections(pairs, ranges, frame["near"].to_numpy()[first], percent)
            yield pd.DataFrame({"a": names[links[:, 0]], "b": names[links[:, 1]]})

    met = (
        tokens.join(undecided, "token", "left_semi")
        .join(classes.select("class", "ranges"), "class")
        .withColumn("weight", F.lit(1))
        .repartition("token")
        .sortWithinPartitions("token")
        .mapInPandas(meet, "a long, b long")
        .union(near)
    )
    clusters = stored(components(met).select(F.col("node").alias("class"), F.col("component").alias("cluster")), "clusters")
    clusters = clusters.union(clusters.select("cluster", "cluster").distinct())

    members = stored(classes.select("class", "doc_id", F.col("n_shingles").alias("n")).join(clusters, "class"), "members")
    members = stored(_divided(members, docs, shingle_words, percent, levels), "divided-members")
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    block = F.pmod(F.xxhash64("class"), F.col("blocks"))
    dealt = (
        members.join(blocks, "cluster")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("doc_id", "class", "n", "block", F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")).alias("task"))
    )

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "task", "n", BLOCK_SHINGLES):
            found = zip(frame["class"], ordered_sets(pa.array(frame["text"], pa.large_string()), shingle_words, levels), strict=True)
            # a doc_id may stand for several texts; only the one with this fingerprint counts
            own = {name: keys for name, keys in found if fingerprint(keys) == name}
            names = np.array(sorted(own, key=lambda name: len(own[name])), dtype=np.int64)
            sets = [own[name] for name in names]
            if not sets:
                continue
            # a task of two blocks leaves the pairs within each to the task of that block alone
            block = dict(zip(frame["class"], frame["block"], strict=True))
            two_blocks = frame["task"].nunique() == 1 and len(set(block.values())) == 2
            known = np.array([block[name] for name in names]) if two_blocks else None
            kept = connecting_pairs(sets, percent, known)
            yield pd.DataFrame({"a": names[kept[:, 0]], "b": names[kept[:, 1]]})

    dealt = stored(dealt, "blocks")

    def compared(rows: DataFrame) -> DataFrame:
        dealt_out = _with_texts(rows, docs).select("task", "class", "n", "block", "text").repartition("task")
        return dealt_out.sortWithinPartitions("task").mapInPandas(links, "a long, b long")

    if dealt.count() <= MOST_SENT:
        found = compared(dealt)
    else:
        parts = [dealt.where(F.pmod("task", F.lit(PASSES)) == k) for k in range(PASSES)]
        found = reduce(DataFrame.union, [stored(compared(part), "similar-classes") for part in parts])
    groups = components(found)
    groups = groups.union(groups.select("component", "component").distinct()).toDF("class", "group")
    named = classes.select("class", F.col("doc_id").alias("least")).join(groups, "class", "left")
    named = named.withColumn("group", F.coalesce("group", "class"))
    least = named.groupBy("group").agg(F.min("least").alias("component_id"))
    names = named.join(least, "group").select("class", "group", "component_id")
    return documents.join(names, "class", "left").select(
        "doc_id", "text_hash", "group", "n_shingles", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles and component_id, the smallest doc_id it is linked with.

    Two documents are linked when the Jaccard similarity of their sets of `shingle_words`-word shingles is at
    least `percent` hundredths. Words are runs of other bytes than white space, A-Z lower-cased; a text with fewer words is one
    shingle. Null texts and texts without words have no shingles and no links: component_id is their own doc_id.
    Rows with a null doc_id take part in links but never name a group; repeated rows are linked with each other.
    """
    return _grouped(docs, shingle_words, percent).drop("text_hash", "group")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` without all but one document of each near-duplicate group, with all their columns.

    The one that stays has the group's smallest doc_id; rows that are equal in doc_id and text count as one.
    Documents without words are in no group, so they all stay.
    """
    every = stored(_grouped(docs, shingle_words, percent), "near-duplicates")
    found = every.where("n_shingles > 0")
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = found.groupBy("group").agg(F.min(name).alias("first"))
    rows = found.groupBy("group", "doc_id", "text_hash").count().join(first, "group")
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    cut = stored(rows.where(~stays | (F.col("count") > 1)).select("doc_id", "text_hash", stays.alias("stays")), "dropped")

    def same(names: DataFrame) -> Column:
        return docs["doc_id"].cast("long").eqNullSafe(names["doc_id"]) & (F.xxhash64(docs["text"]) == names["text_hash"])

    named = F.xxhash64(docs["doc_id"].cast("long"), F.xxhash64(docs["text"]))
    names = F.xxhash64("doc_id", "text_hash")
    repeated, some = cut.where("stays"), docs
    if repeated.count() > MOST_SENT:
        some = docs.where(marks.may_be_among(named, repeated.select(names)))
    once = some.join(small_side(repeated, MOST_SENT), same(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    if cut.count() <= MOST_SENT:
        return docs.join(F.broadcast(cut), same(cut), "left_anti").union(once)
    # every row is either cut or not, so only those that both tables may hold have to be looked up
    gone = marks.may_be_among(named, cut.select(names))
    uncut = every.join(cut, every["doc_id"].eqNullSafe(cut["doc_id"]) & (every["text_hash"] == cut["text_hash"]), "left_anti")
    unsure = docs.where(gone & marks.may_be_among(named, uncut.select(names)))
    return docs.where(~gone).union(unsure.join(cut, same(cut), "left_anti")).union(once)


def shingle_similarity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85% alike."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4, percent=85)

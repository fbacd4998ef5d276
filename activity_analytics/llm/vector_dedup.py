"""Near-duplicate embedding vectors by cross-polytope hashing.

A vector is rotated at random (sign flips and fast Hadamard transforms) and hashed to the signed axis it is nearest to.
Several rotations give one bucket number, and several bucket numbers give each pair of similar vectors many chances to meet;
the second nearest axes are probed too. Vectors that meet are compared by 128 random sign bits, and what is left by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.llm.components import components
from activity_analytics.llm.stored import stored
from activity_analytics.sources.tables import read_table

#: Bucket numbers per vector, and rotations that make up each. Pairs of cosine 0.9 meet in 99 of 100 cases.
TABLES, ROTATIONS = 6, 3
#: Sign bits in which vectors of cosine 0.9 differ with a chance of less than 1 in 10 ** 5 (18 are usual, 64 for unrelated ones).
MOST_UNLIKE_BITS = 38


def rotated(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Rows turned by three rounds of random signs and a Hadamard transform; their length is a power of two."""
    n = x.shape[1]
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], n)
        step = 1
        while step < n:
            halves = x.reshape(len(x), -1, 2, step)
            x = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(len(x), n)
            step *= 2
        x /= np.sqrt(n)
    return x


def hashed(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each row (all probes of all tables) and its 128 sign bits as two numbers."""
    size = max(2, 1 << (x.shape[1] - 1).bit_length())
    rng = np.random.default_rng(size)
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    buckets = []
    for table in range(TABLES):
        own = np.full((len(x), 1), table * 1_000_003 + size, dtype=np.int64)
        for _ in range(ROTATIONS):
            turned = rotated(x, rng)
            near = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            axes = 2 * near + (np.take_along_axis(turned, near, axis=1) > 0)
            own = (own[:, :, None] * (2 * size + 1) + axes[:, None, :]).reshape(len(x), -1)
        buckets.append(own)
    signs = x @ rng.normal(size=(size, 128)) > 0
    return np.concatenate(buckets, axis=1), np.packbits(signs, axis=1).view(np.int64)


def _hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column(1)
        lengths = np.asarray(vectors.value_lengths())
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            x = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), n)
            buckets, signs = hashed(x / np.linalg.norm(x, axis=1, keepdims=True))
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * buckets.shape[1], pa.int32()), pa.array(buckets.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), flat, pa.array(signs[:, 0].copy()), pa.array(signs[:, 1].copy())],
                ["class", "buckets", "signs_1", "signs_2"],
            )


def similar_classes(classes: DataFrame, least_cosine: float) -> DataFrame:
    """Pairs (a, b) of rows of `classes` (class, vector) with a cosine of at least `least_cosine`, each once."""
    hashes = classes.select("class", "vector").mapInArrow(_hash_batches, "class long, buckets array<long>, signs_1 long, signs_2 long")
    cells = stored(hashes.select(F.explode("buckets").alias("bucket"), "class", "signs_1", "signs_2"), "buckets")
    a, b = cells.alias("a"), cells.alias("b")
    unlike = F.bit_count(F.col("a.signs_1").bitwiseXOR(F.col("b.signs_1"))) + F.bit_count(F.col("a.signs_2").bitwiseXOR(F.col("b.signs_2")))
    met = a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.class") < F.col("b.class")) & (unlike <= MOST_UNLIKE_BITS))
    met = met.select(F.col("a.class").alias("a"), F.col("b.class").alias("b")).distinct()

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # only vectors of one length share buckets, so both flat columns are cut at the same places
            x, y = (batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in (2, 3))
            starts = np.concatenate([[0], np.cumsum(batch.column(2).value_lengths())[:-1]]).astype(np.int64)
            if not batch.num_rows:
                continue
            dot, xx, yy = (np.add.reduceat(z, starts) for z in (x * y, x * x, y * y))
            cosine = dot / np.sqrt(xx * yy)
            yield batch.select(["a", "b"]).filter(pa.array(cosine >= least_cosine))

    first = classes.select(F.col("class").alias("a"), F.col("vector").alias("x"))
    second = classes.select(F.col("class").alias("b"), F.col("vector").alias("y"))
    both = met.join(first, "a").join(second, "b")
    return both.select("a", "b", "x", "y").mapInArrow(verify, "a long, b long")


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """One row per row of `vectors` (vec_id, embedding): vec_id, n_links, component_id and kept.

    `n_links` counts the other rows with a cosine of at least `least_cosine` that hashing brought together; component_id is the
    smallest vec_id reachable over such links. Null, empty and zero vectors and those with null or non-finite
    components have no links. Equal vectors form one class, so copies cost nothing. Further columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(F.coalesce(usable, F.lit(False)), vector).alias("vector"))
    rows = rows.withColumn("class", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    classes = rows.where("class is not null").groupBy("class").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("least")
    )
    classes = stored(classes, "vector-classes")
    links = stored(similar_classes(classes, least_cosine), "vector-links")
    both = links.union(links.select("b", "a")).toDF("class", "other")
    others = both.join(classes.select(F.col("class").alias("other"), "copies"), "other").groupBy("class").agg(F.sum("copies").alias("linked"))
    groups = components(links)
    groups = groups.union(groups.select("component", "component").distinct()).toDF("class", "group")
    named = classes.drop("vector").join(groups, "class", "left").withColumn("group", F.coalesce("group", "class"))
    named = named.join(others, "class", "left")
    least = named.groupBy("group").agg(F.min("least").alias("component_id"))
    named = named.join(least, "group").select("class", "component_id", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    component = F.when(F.col("class").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.drop("vector").join(named, "class", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))

"""A bit table of fixed size for some hashes of a corpus, such as those that occur more than once.

Tasks use it to pass on only what can have a partner. Unrelated hashes may share a bit, so it saves
work and decides nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_analytics.llm.stored import shuffles_freed

#: 16 MB at every corpus size.
BITS = 1 << 27


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch as one row of bytes, which takes far less memory to collect than a row per word."""
    for batch in batches:
        yield pa.RecordBatch.from_pydict({name: [batch.column(name).to_numpy().tobytes()] for name in ("word", "bits")})


def repeated(counts: DataFrame, more_than: int = 1) -> np.ndarray:
    """The table for the hashes of `counts` (name long, n) whose `n` sum up to more than `more_than`."""
    again = counts.groupBy("name").agg(F.sum("n").alias("n")).where(F.col("n") > more_than).select(F.pmod("name", F.lit(BITS)).alias("bit"))
    words = again.groupBy(F.shiftright("bit", 6).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")
    )
    table = np.zeros(BITS // 64, dtype=np.int64)
    with shuffles_freed(counts.sparkSession):
        for row in words.mapInArrow(_packed, "word binary, bits binary").collect():
            table[np.frombuffer(row["word"], np.int32)] = np.frombuffer(row["bits"], np.int64)
    return table.view(np.uint64)


def marked(table: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Which of `names` (unsigned) have their bit set."""
    bit = names % np.uint64(BITS)
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)) == 1


def may_be_among(name: Column, names: DataFrame) -> Column:
    """Whether the hash `name` has its bit set in the table for the only column of `names`; false means that it is not among them."""
    table = repeated(names.toDF("name").withColumn("n", F.lit(1)), more_than=0)

    @F.pandas_udf("boolean")
    def hit(hashes: pd.Series) -> pd.Series:
        return pd.Series(marked(table, hashes.to_numpy().view(np.uint64)))

    return hit(name)

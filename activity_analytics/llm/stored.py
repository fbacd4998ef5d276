"""Intermediate tables in the shared checkpoint folder, so that lost executors never force a long recomputation."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.session import run_folder

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders that `stored` made, by the table that reads them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries planned and run in here delete their shuffle files when they end, not when the driver next collects its garbage."""
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under the shared folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    with shuffles_freed(spark):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that `stored` returned, once nothing that is still to run reads it."""
    spark = table.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def small_side(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """`df` for the small side of a join with texts, marked for broadcast if it has at most `most_rows` narrow rows.

    With more rows Spark plans the same join by shuffling both sides. `df` should be a stored table, which counts at once.
    """
    return F.broadcast(df) if df.count() <= most_rows else df

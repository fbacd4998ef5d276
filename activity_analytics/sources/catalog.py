"""Materialising results as named tables that later jobs read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def materialize(df: DataFrame, name: str, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` as the table ``name`` (replacing it) and return the table.

    The table is external (its files live at ``path``), so dropping or
    replacing the catalog entry never deletes data written elsewhere.
    """
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)

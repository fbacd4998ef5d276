"""Streams over the event table: exactly-once deduplication and running star counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activity_analytics.functions.json import parse, string_at
from activity_analytics.schema import EVENT_COLUMNS, EVENT_DDL, EVENT_SCHEMA
from activity_analytics.session import prepare_session


def _folder_and_pattern(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads folders: a single file is read as its folder filtered to its name."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return str(hpath.getParent()), hpath.getName()
    return path, None


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def dedupe_event_stream(
    spark: SparkSession, events_path: str, output_dir: str, files_per_batch: int = 100, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Read the event table as a stream and emit each non-null id once, in stored order.

    Within a micro-batch the earliest row of an id (file, then row position in
    the file) is the one emitted, unless an earlier batch emitted the id: the
    ids in the output are the stream's memory.  Rows without an id pass
    unchanged.  Each batch writes a folder of its own, which a replay after a
    failure leaves as it is once it is complete.  ``columns`` (``id`` among
    them) are the ones read and emitted; which rows are emitted doesn't depend on them.
    """
    prepare_session(spark)
    out = output_dir.rstrip("/")
    folder, pattern = _folder_and_pattern(spark, events_path)
    reader = spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    source = (
        reader.parquet(folder)
        .select(*columns, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        session, target = batch.sparkSession, f"{out}/events/batch={batch_id}"
        if _exists(spark, f"{target}/_SUCCESS"):
            return
        place = F.row_number().over(Window.partitionBy("id").orderBy("_file", "_row"))
        new = batch.filter(F.col("id").isNotNull()).withColumn("_place", place).filter("_place = 1").select(*columns)
        if batch_id:
            emitted = session.read.schema("id bigint, batch bigint").parquet(f"{out}/events").filter(F.col("batch") < batch_id)
            new = new.join(emitted.select("id"), "id", "left_anti").select(*columns)
        new.unionByName(batch.filter(F.col("id").isNull()).select(*columns)).write.mode("overwrite").parquet(target)

    query = (
        source.writeStream.foreachBatch(emit)
        .option("checkpointLocation", f"{out}/_checkpoints/dedupe")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(f"{EVENT_DDL}, batch bigint").parquet(f"{out}/events").select(*columns)


def running_star_counts_stream(spark: SparkSession, deduped_dir: str, output_dir: str) -> DataFrame:
    """Running star counts per UTC day and repository over the deduplicated event stream.

    Reads the dedupe stream's output folder as a stream and keeps one count per (day, repository) in the
    state store; each batch publishes the complete table.
    """
    prepare_session(spark)
    out = output_dir.rstrip("/")
    events = spark.readStream.schema(f"{EVENT_DDL}, batch bigint").parquet(f"{deduped_dir.rstrip('/')}/events")
    stars = (
        events.filter(F.col("type") == "WatchEvent")
        .select(
            F.to_date("created_at").alias("creation_date"),
            string_at(parse(F.col("repo")), "$.name").alias("repo_name"),
        )
        .groupBy("creation_date", "repo_name")
        .agg(F.count(F.lit(1)).alias("stars"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/stars")

    query = (
        stars.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{out}/_checkpoints/stars")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(f"{out}/stars")

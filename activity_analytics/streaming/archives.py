"""Continuous ingestion of archive files and the counts that follow it.

Archive files land in a folder as they are fetched; each landing file holds
whole archive files as rows ``(file_name, line_no, line, fetched_at)``.  The
ingest stream takes new landing files in arrival order and, per micro-batch,
runs the same healing, acceptance and trimming as the daily load.  Healing
needs a per-file window, which streaming DataFrames do not offer, so it runs
in ``foreachBatch``; each batch writes its output to its own ``batch=<id>``
folder with overwrite, so a batch replayed after a failure rewrites the same
rows instead of adding them twice.  Downstream streams read the accepted
events folder as a file stream and keep their state in Spark's state store.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from activity_analytics.functions.labels import activity_label, is_known_type
from activity_analytics.functions.names import file_hour_start
from activity_analytics.operators import ingest as I
from activity_analytics.operators.records import heal_lines
from activity_analytics.schema import EVENT_COLUMNS
from activity_analytics.session import prepare_session, run_folder

LANDING_SCHEMA = "file_name string, line_no bigint, line string, fetched_at timestamp"
ARRIVAL_SCHEMA = (
    "org string, public boolean, repo string, payload string, actor string, created_at timestamp, "
    "type string, id bigint, file_name string, first_line bigint, fetched_at timestamp, batch bigint"
)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _gzip_lines(batch: DataFrame) -> DataFrame:
    """Lines of a micro-batch of raw archive files, numbered per file.

    A gzip file is read by one task in line order, so ``monotonically_increasing_id``
    on the batch's scan numbers each file's lines; the file's modification
    time stands for its fetch time.
    """
    raw = batch.select(
        "_path",
        "fetched_at",
        F.monotonically_increasing_id().alias("_seq"),
        F.regexp_replace(F.col("value"), "\r$", "").alias("line"),
    )
    w = Window.partitionBy("_path").orderBy("_seq")
    return raw.select(
        F.regexp_extract("_path", r"([^/]+/[^/]+)$", 1).alias("file_name"),
        F.row_number().over(w).cast("bigint").alias("line_no"),
        "line",
        "fetched_at",
    )


def ingest_archive_stream(
    spark: SparkSession, landing_dir: str, output_dir: str, files_per_batch: int = 100, landing_format: str = "parquet"
) -> DataFrame:
    """Ingest every landing file present, then stop; returns the accepted events so far.

    ``landing_format`` is ``parquet`` for landing files of lines
    ``(file_name, line_no, line, fetched_at)``, or ``text`` for the raw gzip
    archives themselves (``<shard>/<YYYY-MM-DD-H>.json.gz``; a glob such as
    ``landing/*/*.json.gz`` names them).  Accepted events (with their source
    file, first line and fetch time) are appended under ``events/``;
    rejected lines and records under ``rejects/``.  The checkpoint under
    ``_checkpoints/ingest`` makes a restart resume with the first unprocessed
    landing file.
    """
    prepare_session(spark)
    out = output_dir.rstrip("/")
    if landing_format == "text":
        source = (
            spark.readStream.option("maxFilesPerTrigger", files_per_batch)
            .text(landing_dir)
            .select(
                "value",
                F.col("_metadata.file_path").alias("_path"),
                F.col("_metadata.file_modification_time").alias("fetched_at"),
            )
        )
    else:
        source = (
            spark.readStream.schema(LANDING_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir)
        )

    def process(batch: DataFrame, batch_id: int) -> None:
        if landing_format == "text":
            batch = _gzip_lines(batch)
        # the fetch time of each file is noted while its lines are read, so that no archive is unpacked twice
        times = Observation()
        noted = F.collect_set(F.struct("file_name", F.unix_micros("fetched_at").alias("micros")))
        # lines are dealt out one by one, since an archive file may hold most of a batch; their outcome is
        # stored, not cached, since a batch may be far larger than memory
        dealt = batch.observe(times, noted.alias("files")).repartition("file_name", "line_no")
        judged = f"{run_folder(spark, 'judged-records')}/batch={batch_id}"
        rejected_text = F.when(F.col("reason").isNotNull(), F.col("text"))
        I.record_outcomes(heal_lines(dealt)).withColumn("text", rejected_text).write.parquet(judged)
        outcomes = batch.sparkSession.read.parquet(judged)
        files = batch.sparkSession.createDataFrame(times.get["files"], "file_name string, micros bigint")
        fetched = files.groupBy("file_name").agg(F.timestamp_micros(F.max("micros")).alias("fetched_at"))
        accepted = (
            outcomes.filter(F.col("reason").isNull())
            .join(F.broadcast(fetched), "file_name", "left")
            .select(*EVENT_COLUMNS, "file_name", "first_line", "fetched_at")
        )
        accepted.write.mode("overwrite").parquet(f"{out}/events/batch={batch_id}")
        rejects = outcomes.filter(F.col("reason").isNotNull()).select("file_name", "first_line", "last_line", "reason", "text")
        rejects.write.mode("overwrite").parquet(f"{out}/rejects/batch={batch_id}")

    query = (
        source.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{out}/_checkpoints/ingest")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.schema(ARRIVAL_SCHEMA).parquet(f"{out}/events")


def arrivals_stream(spark: SparkSession, ingest_dir: str, files_per_batch: int = 100) -> DataFrame:
    """The accepted events written by the ingest stream, read as a stream."""
    return (
        spark.readStream.schema(ARRIVAL_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{ingest_dir.rstrip('/')}/events")
    )


def hourly_type_counts_stream(
    spark: SparkSession, ingest_dir: str, output_dir: str, lateness_hours: int = 2
) -> DataFrame:
    """Events per event-time hour and activity label, leaving out events that arrived too late.

    An event is too late when its time is more than ``lateness_hours`` before
    the start of its file's hour - a rule on the event and its file, so the
    result does not depend on batch boundaries.  State is one count per
    (hour, label, late) group.  Each batch writes the full result table and
    the number of events dropped as too late.
    """
    prepare_session(spark)
    out = output_dir.rstrip("/")
    events = arrivals_stream(spark, ingest_dir)
    limit = F.timestamp_add("HOUR", F.lit(-lateness_hours), file_hour_start(F.col("file_name")))
    counted = events.select(
        F.date_trunc("hour", "created_at").alias("window_start"),
        activity_label("type").alias("activity_type"),
        (F.col("created_at") < limit).alias("too_late"),
    ).groupBy("window_start", "activity_type", "too_late").agg(F.count(F.lit(1)).alias("count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        batch.filter(~F.col("too_late")).select("window_start", "activity_type", "count").write.mode(
            "overwrite"
        ).parquet(f"{out}/counts")
        batch.agg(F.coalesce(F.sum(F.when(F.col("too_late"), F.col("count"))), F.lit(0)).alias("dropped")).write.mode(
            "overwrite"
        ).parquet(f"{out}/dropped")
        batch.unpersist()

    query = (
        counted.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{out}/_checkpoints/hourly")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(f"{out}/counts")


def new_type_alerts_stream(spark: SparkSession, ingest_dir: str, output_dir: str) -> DataFrame:
    """One alert per unknown event type (null included) when first seen, with running totals.

    The first occurrence is the smallest (fetch time, file, line) - stream
    order - kept in the aggregation state, so it does not depend on how files
    were batched.  Alerts are appended to ``alerts/`` once per type, checked
    against the alerts already written, so a restart does not repeat them.
    """
    prepare_session(spark)
    out = output_dir.rstrip("/")
    unknown = arrivals_stream(spark, ingest_dir).filter(~F.coalesce(is_known_type("type"), F.lit(False)))
    totals = unknown.groupBy("type").agg(
        F.min(F.struct("fetched_at", "file_name", "first_line", "id")).alias("_first"),
        F.count(F.lit(1)).alias("events"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        current = batch.select(
            "type",
            F.col("_first.file_name").alias("first_file"),
            F.col("_first.first_line").alias("first_line"),
            F.col("_first.id").alias("first_id"),
            "events",
        ).persist(StorageLevel.MEMORY_AND_DISK)
        current.write.mode("overwrite").parquet(f"{out}/totals")
        alerts_path = f"{out}/alerts"
        try:
            seen = spark_.read.parquet(alerts_path).select("type")
            fresh = current.join(seen, current["type"].eqNullSafe(seen["type"]), "left_anti")
        except AnalysisException:
            fresh = current
        fresh.withColumn("alerted_batch", F.lit(batch_id)).write.mode("append").parquet(alerts_path)
        current.unpersist()

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{out}/_checkpoints/new-types")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(f"{out}/totals")


AUDIT_SCHEMA = "file_name string, batch bigint, events bigint, too_late_events bigint, max_late_seconds bigint"


def late_event_audit_stream(spark: SparkSession, ingest_dir: str, output_dir: str, lateness_hours: int = 2) -> DataFrame:
    """Per archive file, how many events a lateness limit leaves out, to choose that limit.

    Returns ``file_name``, the ingest stream's micro-batch that finished it, its
    ``events``, those dated more than ``lateness_hours`` before the file's hour, and
    the most seconds by which any event precedes that hour (NULL if none does).
    Each micro-batch of this stream adds its own counts, in a folder that a replay
    of the batch replaces, and the audit adds them up.  So a file is listed once
    however its events are spread over batches, and no batch rewrites earlier ones.
    """
    prepare_session(spark)
    out = output_dir.rstrip("/")
    counts = f"{out}/late-counts"

    def add(batch: DataFrame, batch_id: int) -> None:
        early = F.unix_seconds(file_hour_start(F.col("file_name"))) - F.unix_seconds("created_at")
        batch.groupBy("file_name").agg(
            F.max("batch").alias("batch"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(early > lateness_hours * 3600).alias("too_late_events"),
            F.max(F.when(early > 0, early)).alias("max_late_seconds"),
        ).write.mode("overwrite").parquet(f"{counts}/part={batch_id}")

    # lets an audit without events be read
    spark.createDataFrame([], AUDIT_SCHEMA).write.mode("ignore").parquet(f"{counts}/part=-1")
    query = (
        arrivals_stream(spark, ingest_dir)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{out}/_checkpoints/late-events")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return (
        spark.read.schema(AUDIT_SCHEMA)
        .parquet(counts)
        .groupBy("file_name")
        .agg(
            F.max("batch").alias("batch"),
            F.sum("events").alias("events"),
            F.sum("too_late_events").alias("too_late_events"),
            F.max("max_late_seconds").alias("max_late_seconds"),
        )
    )

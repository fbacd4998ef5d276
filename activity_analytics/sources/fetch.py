"""Downloading hourly archive files, with retries, as a distributed job.

The list of expected files is a DataFrame; it is spread over tasks and each
task downloads its files to shared storage, retrying transient failures
(5xx answers, connection errors) with a growing pause.  Every attempt yields
one row of the fetch log, so the log is itself a DataFrame that Spark
writes.  A 404 is final: the hour is missing.
"""

from __future__ import annotations

import posixpath
import sys
import time
import urllib.error
import urllib.request
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_LOG_SCHEMA = (
    "file_name string, attempt int, archive_date date, archive_hour int, source_uri string, "
    "http_status int, byte_size bigint, fetched_at timestamp"
)
# Status codes worth another attempt.
RETRYABLE = (500, 502, 503, 504)


def _copy_whole(source, out, compressed: bool) -> bool:
    """Copy a stream; False if it is gzip text that ends early. Several gzip members in a row are one text."""
    member = None
    while chunk := source.read(1 << 20):
        out.write(chunk)
        while compressed and chunk:
            member = member or zlib.decompressobj(wbits=31)
            member.decompress(chunk)
            chunk, member = (member.unused_data, None) if member.eof else (b"", member)
    return member is None


def _download(uri: str, store: fs.FileSystem, target: str, timeout: float) -> tuple[int, int | None]:
    """One attempt: (status, bytes written); status 0 when no whole answer was received, by its length or its compressed text.

    The file appears under its name only once it is complete.
    """
    part = f"{target}.{uuid.uuid4().hex}.part"
    try:
        with urllib.request.urlopen(uri, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            length = resp.headers.get("Content-Length")
            store.create_dir(posixpath.dirname(target), recursive=True)
            with store.open_output_stream(part, compression=None) as out:
                whole = _copy_whole(resp, out, target.endswith(".gz"))
        size = store.get_file_info(part).size
        if not whole or (length is not None and size != int(length)):
            store.delete_file(part)
            return 0, None
        try:
            store.move(part, target)
        except OSError:
            # some stores don't replace a file, which an earlier run of this task may have left
            if store.get_file_info(target).size != size:
                raise
            store.delete_file(part)
        return status, size
    except urllib.error.HTTPError as err:
        return err.code, None
    except (urllib.error.URLError, OSError, ValueError, zlib.error):
        return 0, None


def _fetcher(dest_root: str, max_attempts: int, pause: float, timeout: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(dest_root)
        for batch in batches:
            rows = []
            for rec in batch.itertuples(index=False):
                target = posixpath.join(root, rec.file_name)
                for attempt in range(1, max_attempts + 1):
                    status, size = _download(rec.source_uri, store, target, timeout)
                    rows.append(
                        (rec.file_name, attempt, rec.archive_date, rec.archive_hour, rec.source_uri,
                         status, size, datetime.now(timezone.utc).replace(tzinfo=None))
                    )
                    if status == 200 or (status != 0 and status not in RETRYABLE):
                        break
                    if attempt < max_attempts:
                        time.sleep(pause * attempt)
            yield pd.DataFrame(
                rows,
                columns=["file_name", "attempt", "archive_date", "archive_hour", "source_uri",
                         "http_status", "byte_size", "fetched_at"],
            ).astype({"byte_size": "Int64"})
    return fetch


def fetch_archives(
    expected: DataFrame,
    dest_root: str,
    max_attempts: int = 3,
    pause_seconds: float = 0.5,
    timeout_seconds: float = 10.0,
    tasks: int | None = None,
) -> DataFrame:
    """Download ``expected`` files (``file_name, archive_date, archive_hour, source_uri``).

    Returns the fetch log, one row per attempt; every action on it downloads,
    so store it first.  ``dest_root`` is a folder every executor can write: a
    shared mount or an address such as ``hdfs://`` or ``s3://``; files keep
    their ``file_name`` below it.  The list is spread over ``tasks`` partitions
    (default: the session's default parallelism) so downloads run in
    parallel across executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    if dest_root.startswith("file:"):
        dest_root = "/" + dest_root[len("file:"):].lstrip("/")
    n = tasks or expected.sparkSession.sparkContext.defaultParallelism
    work = expected.select("file_name", "archive_date", "archive_hour", "source_uri").repartition(n, "file_name")
    log = work.mapInPandas(_fetcher(dest_root, max_attempts, pause_seconds, timeout_seconds), FETCH_LOG_SCHEMA)
    return log.withColumn("byte_size", F.col("byte_size").cast("bigint"))

"""Hourly archive file names: ``SSS/YYYY-MM-DD-H.json.gz``.

Month and day are zero-padded, the hour is not.  The folder before the slash
is the shard that fetched the file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FILE_PATTERN = r"^(?:(.*)/)?([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\.json\.gz$"


def hourly_file_name(shard: Column, day: Column, hour: Column) -> Column:
    return F.format_string("%s/%s-%d.json.gz", shard, F.date_format(day, "yyyy-MM-dd"), hour)


def file_shard(file_name: Column) -> Column:
    return F.substring_index(file_name, "/", 1)


def file_date(file_name: Column) -> Column:
    return F.to_date(F.regexp_extract(file_name, FILE_PATTERN, 2))


def file_hour(file_name: Column) -> Column:
    return F.regexp_extract(file_name, FILE_PATTERN, 3).try_cast("int")


def file_hour_start(file_name: Column) -> Column:
    """The UTC instant at which the file's hour begins."""
    return F.timestamp_add("HOUR", file_hour(file_name), F.to_timestamp(file_date(file_name)))

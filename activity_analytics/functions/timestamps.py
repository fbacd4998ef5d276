"""Validation of archive event timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, then one- or two-digit month, day, hour, minute, second, literal Z.
STAMP_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})Z\z"


def parse_event_time(raw: Column) -> Column:
    """UTC instant of an archive timestamp, or NULL when it is not accepted.

    Fields may be unpadded; fractions, offsets, other text and impossible
    dates or times (February 30, hour 24, second 60) are rejected.
    """

    def part(i: int) -> Column:
        return F.regexp_extract(raw, STAMP_PATTERN, i).try_cast("int")

    ok = raw.rlike(STAMP_PATTERN) & (part(6) < 60)
    return F.when(
        ok,
        F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), part(6), F.lit("UTC")),
    )

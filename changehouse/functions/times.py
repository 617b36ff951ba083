"""Time conversions of the capture feed.

The session zone is pinned to UTC (``changehouse.session.prepare``), so the
conversions between instants and wall-clock values below are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 0001-01-01 and the last millisecond of 9999-12-31.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def epoch_millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds to a UTC instant, keeping the milliseconds.

    Values outside the years 1 to 9999 give null instead of stopping the job.
    """
    return F.when(millis.between(FIRST_MILLIS, LAST_MILLIS), F.timestamp_millis(millis))


def local_millis_to_ntz(millis: Column) -> Column:
    """A wall-clock time written as epoch milliseconds, as a zone-less timestamp."""
    return epoch_millis_to_timestamp(millis).cast("timestamp_ntz")


def wall_time_to_utc(millis: Column, source_tz: str) -> Column:
    """The UTC instant of a wall-clock time of ``source_tz`` written as epoch milliseconds."""
    local = local_millis_to_ntz(millis)
    return F.convert_timezone(F.lit(source_tz), F.lit("UTC"), local).cast("timestamp")


def epoch_days_to_date(days: Column) -> Column:
    """Days since 1970-01-01 to a date; null stays null."""
    return F.date_from_unix_date(days)


def load_date(landing_day: Column) -> Column:
    """The load date of a landing day: the following day, as ``yyyy-MM-dd`` text."""
    return F.date_format(F.date_add(landing_day, 1), "yyyy-MM-dd")

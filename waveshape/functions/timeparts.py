"""Time bucketing that does not depend on the session time zone.

Days and minutes are computed from microseconds since the epoch, so a job
gives the same UTC buckets whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_minute(ts: Column) -> Column:
    """A timestamp truncated to its minute."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_MINUTE)))


def micros_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in microseconds, as BIGINT."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("long")

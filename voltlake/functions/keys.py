"""Surrogate keys and date helpers.

Keys are lower-case hex MD5 digests of the natural key followed by a date or a
time written in a fixed format, so the same row always gets the same key on
any cluster and in any time zone (the session is pinned to UTC).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FMT = "yyyy-MM-dd"
MICROS_FMT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
MILLIS_FMT = "yyyy-MM-dd HH:mm:ss.SSS"


def md5_key(*parts: Column) -> Column:
    """MD5 of the concatenated parts (null if any part is null)."""
    return F.md5(F.concat(*parts))


def date_text(c: Column) -> Column:
    return F.date_format(c, DATE_FMT)


def event_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(ts)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch of a timestamp."""
    return F.unix_timestamp(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact seconds between two timestamps (microseconds kept)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1000000


def whole_minutes(later: Column, earlier: Column) -> Column:
    """Minutes between two timestamps, truncated toward zero."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return (micros / 60000000).cast("int")


def month_text(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def last_day_of_month(month: Column) -> Column:
    """Last calendar day of a ``yyyy-MM`` month."""
    return F.last_day(F.to_date(F.concat(month, F.lit("-01"))))

"""Calendar keys of timestamps, computed in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp (NULL stays NULL).

    ``year(ts)`` and friends use the session time zone; counting whole days
    since the epoch from the absolute microsecond value does not.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def partition_keys(ts: Column | str) -> dict[str, Column]:
    """``year``, ``month`` (1-12) and ``day`` (1-31) of a timestamp in UTC."""
    d = utc_date(ts)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
    }


def legacy_day_number(d: Column) -> Column:
    """The legacy day key of a date: year, month and day written together unpadded."""
    return F.concat(F.year(d).cast("string"), F.month(d).cast("string"), F.dayofmonth(d).cast("string"))


def legacy_partition_keys(ts: Column | str) -> dict[str, Column]:
    """Day keys as older tables stored them: digits written together, unpadded.

    2018-12-06 gives ``year=2018, month=201812, day=2018126``.  Such keys
    collide (2019-01-11 and 2019-11-01 are both ``2019111``) and do not sort
    by date; they exist only to read and compare tables written that way.
    """
    d = utc_date(ts)
    return {
        "year": F.year(d),
        "month": F.concat(F.year(d).cast("string"), F.month(d).cast("string")).cast("int"),
        "day": legacy_day_number(d).cast("int"),
    }


def key_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The date named by calendar partition keys (NULL when any key is NULL)."""
    return F.make_date(F.col(year), F.col(month), F.col(day))


def utc_timestamp(text: Column) -> Column:
    """A timestamp from text in any form that Spark reads; without a time zone it is in UTC, whatever the session's zone.

    Text that is no timestamp gives NULL.
    """
    day = F.concat(text.try_cast("date").cast("string"), F.lit("T00:00:00Z"))
    zoned = text.rlike(r"([A-Za-z]|[+-]\d\d?(:?\d\d)*)$")
    return F.when(text.rlike(r"^\d+(-\d+)*$"), day).when(zoned, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp")

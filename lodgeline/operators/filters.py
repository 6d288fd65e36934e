"""Row selection by scrape day, date range, look-back window and predicates."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.functions import key_date

ALL_DAYS = "all"


def parse_day(value: str | dt.date) -> dt.date:
    """An ISO ``YYYY-MM-DD`` date (or a ``date``) as a ``date``."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value.strip())


def is_all_days(run_date: str | dt.date | None) -> bool:
    """True for ``None`` or the word ``all`` in any case."""
    return run_date is None or (isinstance(run_date, str) and run_date.strip().lower() == ALL_DAYS)


def _utc_range(ts_column: str, first: dt.date, last: dt.date) -> Column:
    """``first 00:00 UTC <= ts < (last + 1) 00:00 UTC`` -- pushable to the scan."""
    lo = dt.datetime.combine(first, dt.time(), dt.timezone.utc)
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    ts = F.col(ts_column)
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


def filter_day(df: DataFrame, run_date: str | dt.date | None,
               ts_column: str | None = None) -> DataFrame:
    """Rows of one day by their ``year``, ``month``, ``day`` keys, or all rows.

    On a table partitioned by the keys this is partition pruning.  When the
    keys are derived from a timestamp column (``ts_column``), an equivalent
    UTC range on that column is added so that the Parquet scan can skip row
    groups as well.
    """
    if is_all_days(run_date):
        return df
    d = parse_day(run_date)
    cond = (F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day)
    if ts_column:
        cond = _utc_range(ts_column, d, d) & cond
    return df.where(cond)


def filter_date_range(df: DataFrame, from_date: str | dt.date, to_date: str | dt.date,
                      ts_column: str | None = None) -> DataFrame:
    """Rows whose key date lies in ``[from_date, to_date]``, compared as dates.

    NULL days are left out.  ``make_date`` over partition keys still reaches
    the scan as a partition filter.
    """
    a, b = parse_day(from_date), parse_day(to_date)
    cond = key_date().between(F.lit(a), F.lit(b))
    if ts_column:
        cond = _utc_range(ts_column, a, b) & cond
    return df.where(cond)


def filter_lookback(df: DataFrame, as_of: str | dt.date, days: int = 2000,
                    ts_column: str | None = None) -> DataFrame:
    """Training window: key dates from ``as_of - days`` to ``as_of``, both included."""
    end = parse_day(as_of)
    return filter_date_range(df, end - dt.timedelta(days=int(days)), end, ts_column)


def filter_all(df: DataFrame, predicates: list[str] | tuple[str, ...]) -> DataFrame:
    """Keep rows for which every SQL predicate is true; NULL or false drops a row."""
    if not predicates:
        return df
    cond = reduce(and_, [F.expr(f"({p})") for p in predicates])
    return df.where(F.coalesce(cond, F.lit(False)))

"""Row selections over staged listings: one day, a date range, a look-back, predicates.

Staged listings are the raw rows plus ``year``, ``month``, ``day`` of the
scrape date.  Over a partitioned staged table the day filters prune
partitions; over the raw Parquet rows an equivalent UTC range on
``last_scraped`` is pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeline.operators.cleaning import add_partition_keys
from lodgeline.operators.filters import filter_all, filter_date_range, filter_day, filter_lookback
from lodgeline.session import load_table
from lodgeline.spec import LISTINGS

SELECTION_COLUMNS = ["id", "scrape_id", "last_scraped", "price", "availability_30", "year", "month", "day"]


def staged_listings(spark: SparkSession, root: str) -> DataFrame:
    """The listings rows with their UTC day keys, as the ingest job stages them."""
    return add_partition_keys(load_table(spark, root, "listings"))


def select_day(spark: SparkSession, root: str, run_date: str = "2019-03-03") -> DataFrame:
    """Staged rows of one scrape day, or every row for ``all``."""
    df = filter_day(staged_listings(spark, root), run_date, ts_column=LISTINGS.date_column)
    return df.select(*SELECTION_COLUMNS)


def select_date_range(spark: SparkSession, root: str, from_date: str = "2019-02-01",
                      to_date: str = "2019-03-31") -> DataFrame:
    """Staged rows whose scrape day lies in an inclusive range."""
    df = filter_date_range(staged_listings(spark, root), from_date, to_date, ts_column=LISTINGS.date_column)
    return df.select(*SELECTION_COLUMNS)


def select_lookback(spark: SparkSession, root: str, as_of: str = "2019-06-30", days: int = 2000) -> DataFrame:
    """Staged rows from ``days`` before ``as_of`` up to ``as_of``."""
    df = filter_lookback(staged_listings(spark, root), as_of, days, ts_column=LISTINGS.date_column)
    return df.select(*SELECTION_COLUMNS)


DEFAULT_PREDICATES = (
    "room_type = 'Entire home/apt'",
    "accommodates >= 4",
    "bedrooms > 0",
    "price IS NOT NULL",
)


def select_by_predicates(spark: SparkSession, root: str,
                         predicates: tuple[str, ...] | list[str] = DEFAULT_PREDICATES) -> DataFrame:
    """Listings rows for which every SQL predicate holds (NULL drops the row)."""
    df = filter_all(load_table(spark, root, "listings"), list(predicates))
    return df.select("id", "scrape_id", "last_scraped", "room_type", "accommodates", "bedrooms", "price",
                     "availability_30")


_STAGED_SQL = """
WITH staged AS (
  SELECT *, CAST(year(last_scraped AT TIME ZONE 'UTC') AS INTEGER) AS year,
         CAST(month(last_scraped AT TIME ZONE 'UTC') AS INTEGER) AS month,
         CAST(day(last_scraped AT TIME ZONE 'UTC') AS INTEGER) AS day
  FROM listings)
SELECT id, scrape_id, last_scraped, price, availability_30, year, month, day FROM staged
"""

SELECT_DAY_SQL = _STAGED_SQL + "WHERE year = 2019 AND month = 3 AND day = 3"
SELECT_DATE_RANGE_SQL = _STAGED_SQL + "WHERE make_date(year, month, day) BETWEEN DATE '2019-02-01' AND DATE '2019-03-31'"
SELECT_LOOKBACK_SQL = (_STAGED_SQL + "WHERE make_date(year, month, day) "
                       "BETWEEN DATE '2019-06-30' - INTERVAL 2000 DAY AND DATE '2019-06-30'")
SELECT_BY_PREDICATES_SQL = """
SELECT id, scrape_id, last_scraped, room_type, accommodates, bedrooms, price, availability_30
FROM listings
WHERE room_type = 'Entire home/apt' AND accommodates >= 4 AND bedrooms > 0 AND price IS NOT NULL
"""

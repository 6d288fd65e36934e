"""Audits of the raw listings rows: repeats, conflicts, cleaning losses, legacy effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeline.operators import audits
from lodgeline.plans.columns import sql_flag, sql_legacy_list, sql_legacy_money, sql_list, sql_money, sql_percent
from lodgeline.session import load_table
from lodgeline.spec import LISTINGS


def dedup_listing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per scrape run: rows, distinct rows and exact repeats."""
    return audits.duplicate_stats(load_table(spark, root, "listings"), by="scrape_id")


def conflicting_listing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Listings scraped more than once on one day with differing values."""
    return audits.conflicting_rows(load_table(spark, root, "listings"), keys=("id", "last_scraped"))


def cleaning_null_report(spark: SparkSession, root: str) -> DataFrame:
    """Per typed column: raw values present and values the cleaning turned NULL."""
    return audits.cleaning_losses(load_table(spark, root, "listings"))


def legacy_cleaning_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per money and list column: rows whose pre-migration and corrected cleaning differ."""
    return audits.legacy_changes(load_table(spark, root, "listings"))


def legacy_day_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Legacy day keys shared by several scrape dates."""
    return audits.legacy_day_collisions(load_table(spark, root, "listings"))


DEDUP_LISTING_ROWS_SQL = """
SELECT scrape_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct,
       (sum(copies) - count(*))::BIGINT AS n_repeated
FROM (SELECT * , count(*) AS copies FROM listings GROUP BY ALL) GROUP BY scrape_id
"""

CONFLICTING_LISTING_ROWS_SQL = """
SELECT id, last_scraped, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct
FROM (SELECT *, count(*) AS copies FROM listings WHERE last_scraped IS NOT NULL GROUP BY ALL)
GROUP BY id, last_scraped
HAVING count(*) >= 2
"""

LEGACY_DAY_KEY_COLLISIONS_SQL = """
WITH d AS (SELECT DISTINCT CAST(last_scraped AT TIME ZONE 'UTC' AS DATE) AS d
           FROM listings WHERE last_scraped IS NOT NULL)
SELECT CAST(concat(year(d), month(d), day(d)) AS BIGINT) AS legacy_day, count(*) AS n_dates,
       min(d) AS first_date, max(d) AS last_date
FROM d GROUP BY 1 HAVING count(*) >= 2
"""

CLEANING_NULL_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n_present, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {expr} IS NULL) AS n_lost FROM listings"
    for c, expr in (
        [(c, sql_flag(c)) for c in LISTINGS.flag_columns]
        + [(c, sql_money(c)) for c in LISTINGS.money_columns]
        + [(c, sql_percent(c)) for c in LISTINGS.percent_columns]
    )
)

LEGACY_CLEANING_DIFF_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) AS n_rows, "
    f"count(*) FILTER (WHERE ({new}) IS DISTINCT FROM ({old})) AS n_changed FROM listings"
    for c, new, old in (
        [(c, sql_money(c), f"CAST({sql_legacy_money(c)} AS DECIMAL(38,2))") for c in LISTINGS.money_columns]
        + [(c, sql_list(c, "[]", chr(39)), sql_legacy_list(c, "[]" + chr(39))) for c in LISTINGS.bracket_list_columns]
        + [(c, sql_list(c, "{}", chr(34)), sql_legacy_list(c, "{}" + chr(34))) for c in LISTINGS.brace_list_columns]
    )
)

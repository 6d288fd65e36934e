"""Queries that build the cleaned and model tables from a folder of listings tables.

Each query writes its tables under a fresh folder of the session's shared
working folder (``spark.checkpoint.dir``) and returns the rows read back from
what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeline.operators.cleaning import add_partition_keys
from lodgeline.operators.cleaning import clean_listings as clean_rows
from lodgeline.operators.features import build_model_table as model_rows
from lodgeline.operators.features import trainable_report
from lodgeline.operators.filters import filter_day
from lodgeline.plans import jobs
from lodgeline.plans.columns import (
    sql_digits,
    sql_flag,
    sql_legacy_list,
    sql_legacy_money,
    sql_list,
    sql_money,
    sql_percent,
    sql_text,
)
from lodgeline.plans.selections import staged_listings
from lodgeline.session import load_table, workspace
from lodgeline.sources.tables import read_table as read_path
from lodgeline.sources.tables import write_partitioned
from lodgeline.spec import LISTINGS

CLEANED_COLUMNS = [
    "id", "scrape_id", "last_scraped", "host_is_superhost", "instant_bookable", "experiences_offered",
    "host_verifications", "amenities", "jurisdiction_names", "description", "host_about", "price",
    "cleaning_fee", "host_response_rate", "year", "month", "day",
]


def _staged_table(spark: SparkSession, root: str, ws: str) -> str:
    path = f"{ws}/staged"
    jobs.write_staged(load_table(spark, root, "listings"), path)
    return path


def clean_listings(spark: SparkSession, root: str, run_date: str = "all") -> DataFrame:
    """Stage listings, write the cleaned table for ``run_date`` and return its rows."""
    ws = workspace(spark, "clean")
    staged = _staged_table(spark, root, ws)
    return jobs.clean_job(spark, staged, f"{ws}/cleaned", run_date).select(*CLEANED_COLUMNS)


def clean_listings_legacy(spark: SparkSession, root: str, run_date: str = "all") -> DataFrame:
    """The pre-migration cleaning, defects and legacy day keys included, written and read back."""
    ws = workspace(spark, "clean-legacy")
    staged = f"{ws}/staged"
    raw = load_table(spark, root, "listings")
    write_partitioned(add_partition_keys(raw, legacy=True), staged, LISTINGS.partition_columns)
    return jobs.clean_job(spark, staged, f"{ws}/cleaned", run_date, legacy=True).select(*CLEANED_COLUMNS)


def build_model_table(spark: SparkSession, root: str, run_date: str = "all") -> DataFrame:
    """Cleaned listings -> model table for ``run_date``, written and read back."""
    ws = workspace(spark, "model-table")
    cleaned = filter_day(clean_rows(staged_listings(spark, root)), run_date)
    model = model_rows(cleaned)
    write_partitioned(model, f"{ws}/model", LISTINGS.partition_columns)
    return filter_day(read_path(spark, f"{ws}/model", model.schema), run_date)


def trainable_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per scrape day: cleaned rows, rows each training filter removes, rows kept."""
    return trainable_report(clean_rows(staged_listings(spark, root)))


def reprocess_day(spark: SparkSession, root: str, day: str = "2019-03-03") -> DataFrame:
    """Build cleaned and model tables for all days, then re-run one day in place."""
    ws = workspace(spark, "reprocess")
    staged = _staged_table(spark, root, ws)
    jobs.clean_job(spark, staged, f"{ws}/cleaned", "all")
    jobs.features_job(spark, f"{ws}/cleaned", f"{ws}/model", "all")
    return jobs.reprocess_day(spark, staged, f"{ws}/cleaned", f"{ws}/model", day)


# Portable SQL of the staged, cleaned and model rows over a ``listings`` view.
def _cleaned_cte(legacy: bool = False) -> str:
    s = LISTINGS
    if legacy:
        parts = [f"CAST({f}(last_scraped AT TIME ZONE 'UTC') AS VARCHAR)" for f in ("year", "month", "day")]
        keys = ("CAST(year(last_scraped AT TIME ZONE 'UTC') AS INTEGER) AS year, "
                f"CAST({parts[0]} || {parts[1]} AS INTEGER) AS month, "
                f"CAST({parts[0]} || {parts[1]} || {parts[2]} AS INTEGER) AS day")
    else:
        keys = ("CAST(year(last_scraped AT TIME ZONE 'UTC') AS INTEGER) AS year, "
                "CAST(month(last_scraped AT TIME ZONE 'UTC') AS INTEGER) AS month, "
                "CAST(day(last_scraped AT TIME ZONE 'UTC') AS INTEGER) AS day")
    repl = [f"{sql_flag(c)} AS {c}" for c in s.flag_columns]
    repl += [f"nullif({c}, '{s.sentinel}') AS {c}" for c in s.sentinel_columns]
    if legacy:
        repl += [f"{sql_legacy_list(c, '[]' + chr(39))} AS {c}" for c in s.bracket_list_columns]
        repl += [f"{sql_legacy_list(c, '{}' + chr(34))} AS {c}" for c in s.brace_list_columns]
        repl += [f"{sql_text(s.text_columns[-1])} AS {s.text_columns[-1]}"]
        repl += [f"{sql_legacy_money(c)} AS {c}" for c in s.money_columns]
    else:
        repl += [f"{sql_list(c, '[]', chr(39))} AS {c}" for c in s.bracket_list_columns]
        repl += [f"{sql_list(c, '{}', chr(34))} AS {c}" for c in s.brace_list_columns]
        repl += [f"{sql_text(c)} AS {c}" for c in s.text_columns]
        repl += [f"{sql_money(c)} AS {c}" for c in s.money_columns]
    repl += [f"{sql_percent(c)} AS {c}" for c in s.percent_columns]
    return (f"staged AS (SELECT *, {keys} FROM listings), "
            f"cleaned AS (SELECT DISTINCT * REPLACE ({', '.join(repl)}) FROM staged)")


CLEANED_CTE_SQL = _cleaned_cte()

MODEL_CTE_SQL = (
    "model AS (SELECT " + ", ".join(
        "picture_url IS NOT NULL AS has_picture" if c == "has_picture"
        else "coalesce(array_to_string(amenities, ','), '') AS amenities" if c == "amenities"
        else f"{sql_digits('zipcode')} AS zipcode" if c == "zipcode"
        else c
        for c in LISTINGS.model_columns)
    + " FROM cleaned) , fit AS (SELECT * FROM model WHERE "
    + " AND ".join([f"{c} > 0" for c in LISTINGS.positive_columns]
                   + [f"{c} IS NOT NULL" for c in LISTINGS.required_columns])
    + ")"
)

CLEAN_LISTINGS_SQL = f"WITH {CLEANED_CTE_SQL} SELECT {', '.join(CLEANED_COLUMNS)} FROM cleaned"
CLEAN_LISTINGS_LEGACY_SQL = f"WITH {_cleaned_cte(legacy=True)} SELECT {', '.join(CLEANED_COLUMNS)} FROM cleaned"
BUILD_MODEL_TABLE_SQL = f"WITH {CLEANED_CTE_SQL}, {MODEL_CTE_SQL} SELECT * FROM fit"
REPROCESS_DAY_SQL = BUILD_MODEL_TABLE_SQL + " WHERE year = 2019 AND month = 3 AND day = 3"

TRAINABLE_ROWS_REPORT_SQL = (
    f"WITH {CLEANED_CTE_SQL}, {MODEL_CTE_SQL} "
    "SELECT year, month, day, count(*) AS n_rows, "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL OR NOT {c} > 0) AS n_bad_{c}" for c in LISTINGS.positive_columns)
    + ", " + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS n_no_{c}" for c in LISTINGS.required_columns)
    + ", count(*) FILTER (WHERE " + " AND ".join(
        [f"coalesce({c} > 0, FALSE)" for c in LISTINGS.positive_columns]
        + [f"{c} IS NOT NULL" for c in LISTINGS.required_columns])
    + ") AS n_kept FROM model GROUP BY year, month, day"
)

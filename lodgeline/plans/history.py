"""Queries over the price history of listings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lodgeline import functions as lf
from lodgeline.operators import history
from lodgeline.operators.cleaning import clean_listings
from lodgeline.operators.features import build_model_table
from lodgeline.operators.states import STATE, HistoryTable
from lodgeline.plans.columns import sql_flag, sql_money
from lodgeline.plans.selections import staged_listings
from lodgeline.session import load_table, table_path, workspace
from lodgeline.sources.tables import read_table, write_partitioned
from lodgeline.spec import LISTINGS
from lodgeline.streaming.current import clean_rows, keep_current


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every price move of a listing between consecutive snapshots, with the price before it."""
    rows = load_table(spark, root, "listings").select("id", "last_scraped", lf.currency_to_decimal("price").alias("price"))
    return history.price_moves(rows).select("id", "last_scraped", "price", "previous_scraped", "previous_price")


PRICE_HISTORY_SQL = f"""
WITH snapshots AS (SELECT id, last_scraped, min(p) AS price
                   FROM (SELECT id, last_scraped, {sql_money("price")} AS p FROM listings)
                   WHERE last_scraped IS NOT NULL AND p IS NOT NULL GROUP BY ALL),
moves AS (SELECT *, lag(last_scraped) OVER w AS previous_scraped, lag(price) OVER w AS previous_price
          FROM snapshots WINDOW w AS (PARTITION BY id ORDER BY last_scraped))
SELECT * FROM moves WHERE price <> previous_price
"""


def stream_current_listings(spark: SparkSession, root: str, files_per_batch: int = 100) -> DataFrame:
    """The newest snapshot of every listing, after all listings rows have been read as a stream."""
    schema = load_table(spark, root, "listings").schema
    # a stream reads a pattern whether the table is a single file or a folder
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(table_path(root, "listings") + "*")
    query, table = keep_current(stream, workspace(spark, "current"))
    query.awaitTermination()
    return table.read(spark).select("id", "scrape_id", "last_scraped", "price", "availability_30")


STREAM_CURRENT_LISTINGS_SQL = f"""
SELECT id, scrape_id, last_scraped, p AS price, availability_30 FROM (SELECT *, {sql_money("price")} AS p FROM listings)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC NULLS LAST, scrape_id DESC NULLS LAST, p NULLS LAST, availability_30 NULLS LAST) = 1
"""


def build_listing_history(spark: SparkSession, root: str) -> DataFrame:
    """Past states of every listing: price and terms, with the time from when and until when they held."""
    table = HistoryTable(workspace(spark, "listing-history"))
    table.add(clean_rows(load_table(spark, root, "listings")))
    return table.read(spark)


BUILD_LISTING_HISTORY_SQL = f"""
WITH cleaned AS (SELECT * REPLACE ({sql_money("price")} AS price, {sql_flag("instant_bookable")} AS instant_bookable) FROM listings WHERE last_scraped IS NOT NULL),
snapshots AS (SELECT id, last_scraped, struct_pack({", ".join(f"{c} := {c}" for c in STATE)}) AS state FROM cleaned
              QUALIFY row_number() OVER (PARTITION BY id, last_scraped ORDER BY scrape_id DESC, {", ".join(f"{c} NULLS LAST" for c in STATE)}) = 1),
places AS (SELECT *, row_number() OVER w AS place, lag(state) OVER w AS before, count(*) OVER (PARTITION BY id) AS n
           FROM snapshots WINDOW w AS (PARTITION BY id ORDER BY last_scraped)),
starts AS (SELECT * FROM places WHERE place = 1 OR state IS DISTINCT FROM before)
SELECT id, unnest(state), last_scraped AS valid_from, lead(last_scraped) OVER w AS valid_to, coalesce(lead(place) OVER w, n + 1) - place AS n_snapshots
FROM starts WINDOW w AS (PARTITION BY id ORDER BY last_scraped)
"""


def build_history_features(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    """The model table with each listing's previous price and the recent prices of comparable ones.

    Writes the model rows once, since three aggregates read them, then the feature table by day.
    """
    folder = workspace(spark, "history-features")
    columns = tuple(dict.fromkeys((*LISTINGS.model_columns, *history.COMPARABLE_BY)))
    rows = build_model_table(clean_listings(staged_listings(spark, root)), replace(LISTINGS, model_columns=columns))
    rows.write.parquet(f"{folder}/rows")
    features = history.with_price_history(read_table(spark, f"{folder}/rows", rows.schema), days)
    write_partitioned(features, f"{folder}/features", LISTINGS.partition_columns)
    return read_table(spark, f"{folder}/features", features.schema).select(
        "id", "year", "month", "day", "price", "previous_price", "n_comparable", "comparable_price")

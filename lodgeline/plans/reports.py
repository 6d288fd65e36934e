"""Reports over listings and their delivery manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline import functions as lf
from lodgeline.session import load_table

RUN_SPAN_DAYS = 2


def stale_scrape_rows(spark: SparkSession, root: str, span_days: int = RUN_SPAN_DAYS) -> DataFrame:
    """Listings rows dated outside their scrape run's window.

    A run scrapes on its ``scraped_on`` day and up to ``span_days`` days
    after; a row dated earlier or later is stale (or mis-dated) and would land
    in the wrong day partition.  Rows of runs the manifest never announced,
    and rows without a date, are not judged.  The manifest is aggregated to one
    row per run before the join, so adaptive execution can broadcast it.
    """
    runs = (load_table(spark, root, "scrape_runs").groupBy("scrape_id")
            .agg(F.min(lf.utc_date("scraped_on")).alias("scraped_on")))
    rows = load_table(spark, root, "listings").select(
        "id", "scrape_id", "last_scraped", lf.utc_date("last_scraped").alias("_day"))
    j = rows.where(F.col("_day").isNotNull()).join(runs, "scrape_id")
    offset = F.datediff(F.col("_day"), F.col("scraped_on"))
    return (j.where((offset < 0) | (offset > span_days))
            .select("id", "scrape_id", "last_scraped", "scraped_on", offset.alias("days_from_run")))


STALE_SCRAPE_ROWS_SQL = """
WITH runs AS (SELECT scrape_id, min(CAST(scraped_on AT TIME ZONE 'UTC' AS DATE)) AS scraped_on
              FROM scrape_runs GROUP BY scrape_id),
rows AS (SELECT id, scrape_id, last_scraped, CAST(last_scraped AT TIME ZONE 'UTC' AS DATE) AS d
         FROM listings WHERE last_scraped IS NOT NULL)
SELECT r.id, r.scrape_id, r.last_scraped, m.scraped_on, CAST(r.d - m.scraped_on AS INTEGER) AS days_from_run
FROM rows r JOIN runs m ON r.scrape_id = m.scrape_id
WHERE r.d - m.scraped_on < 0 OR r.d - m.scraped_on > 2
"""


def market_monthly_prices(spark: SparkSession, root: str) -> DataFrame:
    """Per market and scrape month: rows, distinct listings and nightly price statistics.

    Prices are parsed from their text; rows without a parseable price count
    in ``n_rows`` only.  The median is approximate (``percentile_approx``),
    everything else is exact.  All aggregates are partial before the shuffle,
    so a market holding a large share of rows does not form one hot task.
    """
    df = load_table(spark, root, "listings")
    d = lf.utc_date("last_scraped")
    price = lf.currency_to_decimal("price")
    return (df.select("market", "id", F.year(d).alias("year"), F.month(d).alias("month"), price.alias("p"))
            .groupBy("market", "year", "month")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("id").alias("n_listings"),
                 F.count("p").alias("n_priced"),
                 F.min("p").alias("min_price"),
                 F.avg("p").cast("decimal(18,2)").alias("avg_price"),
                 F.percentile_approx("p", 0.5, 10000).alias("median_price"),
                 F.max("p").alias("max_price")))

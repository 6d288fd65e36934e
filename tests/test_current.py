"""The table of newest snapshots: any order of arrival, repeats, late rows, restarts and merges give the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lodgeline.plans.history import STREAM_CURRENT_LISTINGS_SQL
from lodgeline.session import load_table
from lodgeline.streaming import current
from tests.conftest import duck, rows_of_duck, rows_of_spark

COLUMNS = ["id", "scrape_id", "last_scraped", "price", "availability_30"]


def run(spark, landing, schema, root):
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    query, table = current.keep_current(stream, root)
    query.awaitTermination()
    return table


@pytest.mark.parametrize("order", ["newest first", "shuffled"])
def test_order_repeats_and_restarts_do_not_matter(spark, odd_dir, scratch, order):
    listings = load_table(spark, odd_dir, "listings")
    place = -F.unix_micros("last_scraped") if order == "newest first" else F.xxhash64("id", "price", "last_scraped")
    parts = listings.withColumn("_part", F.ntile(5).over(Window.orderBy(place))).persist()
    landing, root = f"{scratch}/landing", f"{scratch}/current"
    versions = set()
    for part in (1, 2, 3, 2, 4, 5):  # one part arrives twice
        parts.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(landing)
        table = run(spark, landing, listings.schema, root)
        versions.add(table._newest_version(spark)[0])
    parts.unpersist()
    got = table.read(spark)
    assert rows_of_spark(got.select(COLUMNS)) == rows_of_duck(duck(odd_dir), STREAM_CURRENT_LISTINGS_SQL)
    assert len(versions) > 1 and len(got.columns) == 99
    # every value comes from the newest row itself
    own = current.clean_rows(listings).select(F.xxhash64(*(f"`{c}`" for c in got.columns)).alias("h"))
    assert got.select(F.xxhash64(*(f"`{c}`" for c in got.columns)).alias("h")).join(own, "h", "left_anti").isEmpty()


def test_replayed_batch_changes_nothing(spark, odd_dir, scratch):
    rows = current.clean_rows(load_table(spark, odd_dir, "listings"))
    table = current.CurrentTable(f"{scratch}/current", rows.schema)
    table.create(spark)
    assert table.read(spark).count() == 0
    older, newer = rows.where("last_scraped < '2019-06-01'"), rows.where("last_scraped >= '2019-06-01'")
    table.add(newer, 0)
    table.add(older, 1)
    want = rows_of_spark(table.read(spark).select(COLUMNS))
    for rows_again, batch_id in ((older, 1), (newer, 0), (older.limit(0), 2)):
        table.add(rows_again, batch_id)
        assert rows_of_spark(table.read(spark).select(COLUMNS)) == want
    table.create(spark)
    assert rows_of_spark(table.read(spark).select(COLUMNS)) == want

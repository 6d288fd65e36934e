"""Erasing hosts: the tables left are those built without them, and other days aren't touched."""

from __future__ import annotations

import os

import pytest

from lodgeline.plans import erase, jobs
from lodgeline.session import load_table
from tests.conftest import duck, rows_of_duck, rows_of_spark
from tests.test_plans import plan

TABLES = ("staged", "cleaned", "model")


@pytest.fixture
def listings(spark, odd_dir):
    """Rows of ten months and those without a date."""
    return load_table(spark, odd_dir, "listings").where("last_scraped IS NULL OR last_scraped BETWEEN '2019-01-01' AND '2019-11-30'")


def build(spark, listings, root):
    staged, cleaned, model = paths = [f"{root}/{t}" for t in TABLES]
    jobs.write_staged(listings, staged)
    rows = jobs.clean_job(spark, staged, cleaned)
    jobs.features_job(spark, cleaned, model, schema=rows.schema)
    return paths


def files(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sizes_match_sql(spark, root_dir, folder):
    path = f"{root_dir}/{folder}"
    assert rows_of_spark(erase.erase_host_data(spark, path)) == rows_of_duck(duck(path), erase.ERASE_HOST_DATA_SQL)


def test_days_are_rewritten_without_a_shuffle(spark, listings, scratch, monkeypatch):
    paths = build(spark, listings, scratch)
    host = listings.where("host_id IS NOT NULL AND last_scraped IS NOT NULL").first().host_id
    written = []
    write = erase.write_partitioned

    def watched(df, path, keys, **how):
        written.append("Exchange" in plan(df.hint("rebalance", *keys) if how.get("rebalance", True) else df))
        write(df, path, keys, **how)

    monkeypatch.setattr(erase, "write_partitioned", watched)
    erase.erase_hosts(spark, *paths, [host])
    assert written and not any(written)

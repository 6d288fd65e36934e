"""Physical plans: filters reach the scan, one scan per rule suite, no Python in the hot path."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodgeline.operators.cleaning import clean_days, clean_listings, clean_stored_days
from lodgeline.plans import columns, quality, selections
from lodgeline.plans import jobs
from lodgeline.session import load_table, stored


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_parquet_scan(spark, sf001):
    p = plan(selections.select_day(spark, sf001))
    assert "PushedFilters: [IsNotNull(last_scraped), GreaterThanOrEqual(last_scraped" in p


def test_cleaning_by_day_shuffles_once(spark, sf001):
    staged = jobs.stage(load_table(spark, sf001, "listings"))
    staged = staged.unionByName(staged.limit(50))
    cleaned = clean_days(staged)
    assert plan(clean_days(jobs.stage(load_table(spark, sf001, "listings")))).count("Exchange") == 1
    want = clean_listings(staged)
    assert cleaned.exceptAll(want).isEmpty() and want.exceptAll(cleaned).isEmpty()


def test_rule_suite_scans_once(spark, sf001):
    p = plan(quality.quality_report(spark, sf001))
    assert p.count("FileScan parquet") == 1
    assert "HashAggregate" in p


def test_projection_reads_only_needed_columns(spark, sf001):
    p = plan(columns.parse_money(spark, sf001))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<id:bigint,scrape_id:bigint,price:string" in scan
    assert "description" not in scan


def test_only_rows_with_copies_are_shuffled_for_cleaning(spark, odd_dir):
    staged = jobs.stage(load_table(spark, odd_dir, "listings"))
    # made-up copies: some are equal at once, others only after cleaning
    spaced = staged.limit(30).withColumn("summary", F.concat(F.lit("  "), "summary", F.lit("  ")))
    staged = stored(staged.unionByName(staged.limit(20)).unionByName(spaced), "staged-test")
    want = sorted(map(repr, clean_listings(staged).collect()))
    cleaned = clean_stored_days(staged)
    text = plan(cleaned)
    assert text.count("Exchange") - text.count("BroadcastExchange") == 1
    assert "LeftSemi" in text[text.index("Exchange hashpartitioning"):]  # the shuffle takes only rows that may have a copy
    assert sorted(map(repr, cleaned.collect())) == want
    assert sorted(map(repr, clean_stored_days(staged, most_repeated=0).collect())) == want


def test_large_days_are_cleaned_by_more_tasks(spark, sf001):
    staged = jobs.stage(load_table(spark, sf001, "listings"))
    dealt = clean_days(staged.unionByName(staged), rows_per_task=20)
    tasks = dealt.select("year", "month", "day", F.spark_partition_id().alias("task")).groupBy("year", "month", "day").agg(F.count("*").alias("n"), F.countDistinct("task").alias("tasks")).collect()
    assert max(r.tasks for r in tasks) > 1
    assert sorted(map(repr, dealt.collect())) == sorted(map(repr, clean_days(staged).collect()))

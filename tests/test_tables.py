"""Partitioned table jobs: day-scoped rewrites, idempotent re-runs, dedup semantics."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from lodgeline.operators.cleaning import add_partition_keys, clean_listings, dedup_rows
from lodgeline.operators.features import build_model_table, trainable_report
from lodgeline.operators.quality import QualityGateError
from lodgeline.plans import jobs
from lodgeline.session import load_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_dedup_keeps_conflicting_rows_and_is_idempotent(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, None), (None, None)], "id long, v string")
    once = dedup_rows(df)
    assert rows(once) == rows(spark.createDataFrame([(1, "a"), (1, "b"), (None, None)], "id long, v string"))
    assert rows(dedup_rows(once)) == rows(once)


def test_trainable_report_matches_model_rows(spark, odd_dir):
    cleaned = clean_listings(add_partition_keys(load_table(spark, odd_dir, "listings")))
    report = {(r.year, r.month, r.day): r.n_kept for r in trainable_report(cleaned).collect()}
    model = build_model_table(cleaned).groupBy("year", "month", "day").count().collect()
    kept = {(r.year, r.month, r.day): r["count"] for r in model}
    assert {k: v for k, v in report.items() if v} == kept
    assert sum(r.n_rows for r in trainable_report(cleaned).collect()) == cleaned.count()


def test_model_table_shape(spark, odd_dir):
    model = build_model_table(clean_listings(add_partition_keys(load_table(spark, odd_dir, "listings"))))
    assert len(model.columns) == 27
    types = dict(model.dtypes)
    assert types["price"] == "decimal(18,2)" and types["zipcode"] == "int" and types["amenities"] == "string"
    bad = model.where("NOT (price > 0 AND zipcode > 0 AND bedrooms > 0 AND beds > 0 AND bathrooms > 0 "
                      "AND accommodates > 0 AND property_type IS NOT NULL)").count()
    assert bad == 0
    assert model.where(F.col("amenities").isNull()).count() == 0

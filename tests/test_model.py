"""Feature hashing, the split, frequency labels, training, saving and scoring."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from lodgeline.operators.cleaning import add_partition_keys, clean_listings
from lodgeline.operators.features import build_model_table
from lodgeline.operators.ranking import dense_position, frequency_labels
from lodgeline.session import load_table


@pytest.fixture(scope="module")
def model_rows(spark, root_dir):
    return build_model_table(clean_listings(add_partition_keys(load_table(spark, f"{root_dir}/odd", "listings"))))


def test_dense_position_matches_sorting(spark):
    rnd = random.Random(5)
    data = [(i, rnd.randint(0, 40), f"k{rnd.randint(0, 9)}") for i in range(600)]
    df = spark.createDataFrame(data, "id int, a int, b string").repartition(9)
    got = {r.id: r.pos for r in dense_position(df, [F.col("a").desc(), F.col("b"), F.col("id")], "pos").collect()}
    want = sorted(data, key=lambda t: (-t[1], t[2], t[0]))
    assert got == {t[0]: i for i, t in enumerate(want)}


def test_frequency_labels_break_ties_by_text(spark):
    prices = ["100.00"] * 2 + ["20.00"] * 2 + ["5.50"] * 3 + ["7.00"]
    df = spark.createDataFrame([(p,) for p in prices], "p string").select(F.col("p").cast("decimal(18,2)").alias("price"))
    got = [(str(r.price), r.n_rows, r.label) for r in frequency_labels(df, "price").orderBy("label").collect()]
    assert got == [("5.50", 3, 0.0), ("100.00", 2, 1.0), ("20.00", 2, 2.0), ("7.00", 1, 3.0)]

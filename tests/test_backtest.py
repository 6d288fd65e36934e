"""Monthly backtest: sums per day against a fit on the window's rows, and no look into the future."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgeline.operators import backtest as b
from lodgeline.plans.tables import build_model_table


def rows_by_month(df):
    return {(r.year, r.month): r for r in df.collect()}


def test_months_match_direct_fits(spark, odd_dir):
    table = build_model_table(spark, odd_dir)
    got = rows_by_month(b.backtest(table, days=200))
    rows = table.where("year IS NOT NULL").select("year", "month", "day", F.array(*b.price_terms()).alias("x"), F.col("price").cast("double").alias("price")).collect()
    dates = np.array([dt.date(r.year, r.month, r.day) for r in rows])
    x, price = np.array([r.x for r in rows]), np.array([r.price for r in rows])
    want = 0
    for year, month in {(d.year, d.month) for d in dates}:
        start = dt.date(year, month, 1)
        train = (dates < start) & (dates >= start - dt.timedelta(200))
        test = np.array([(d.year, d.month) == (year, month) for d in dates])
        if not train.any():
            assert (year, month) not in got
            continue
        want += 1
        y = np.log(price[train])
        # ridge regression as least squares on rows with one more for each term
        rounded = (b.RIDGE * train.sum()) ** 0.5 * np.eye(x.shape[1])
        weights = np.linalg.lstsq(np.vstack([x[train], rounded]), np.concatenate([y, np.zeros(x.shape[1])]), rcond=None)[0]
        guess = np.exp(np.clip(x[test] @ weights, y.mean() - b.SPREAD * y.std(), y.mean() + b.SPREAD * y.std()))
        r = got[year, month]
        assert (r.n_train, r.n_test) == (train.sum(), test.sum())
        assert r.naive_mae == pytest.approx(np.abs(price[test] - price[train].mean()).mean())
        assert r.mae == pytest.approx(np.abs(price[test] - guess).mean(), rel=1e-4)
    assert len(got) == want > 2


def test_later_rows_change_nothing(spark, odd_dir):
    table = build_model_table(spark, odd_dir)
    everything, earlier = rows_by_month(b.backtest(table)), rows_by_month(b.backtest(table.where("year * 100 + month <= 201903")))
    assert earlier and all(tuple(everything[m]) == pytest.approx(tuple(r)) for m, r in earlier.items())


def test_equal_prices_and_empty_table(spark, odd_dir):
    table = build_model_table(spark, odd_dir)
    flat = b.backtest(table.withColumn("price", F.lit(50).cast("decimal(18,2)"))).collect()
    assert flat and all(r.r2 is None and r.mae < 1e-4 for r in flat)
    assert b.backtest(table.limit(0)).count() == 0

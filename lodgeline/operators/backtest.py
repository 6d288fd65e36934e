"""Backtest of a price model that is retrained every month, from sums that can be added up.

A linear model on a fixed set of terms needs only the sums of the products of its terms and its target.  These are taken
once per day; adding up the days of a window gives the model that training on the window's rows would give.  One pass
over the rows therefore serves every month, however many months share a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.session import shared_dir

#: How strongly large weights are held down, relative to the number of training rows.
RIDGE = 1e-3
#: Predictions stay within so many standard deviations of the training prices' mean, on the logarithmic scale.
SPREAD = 3.0


def _share(column: str, largest: float) -> Column:
    return F.least(F.coalesce(F.col(column).cast("double"), F.lit(0.0)), F.lit(largest)) / largest


def _log(column: str, scale: float) -> Column:
    return F.log1p(F.greatest(F.coalesce(F.col(column).cast("double"), F.lit(0.0)), F.lit(0.0))) / scale


def _is(condition: Column) -> Column:
    return F.coalesce(condition.cast("double"), F.lit(0.0))


def price_terms() -> list[Column]:
    """The model's terms, numbers of about 0 to 1 from the feature columns of the model table."""
    sizes = [_log(c, 2.0) for c in ("accommodates", "bedrooms", "beds", "bathrooms")] + [_share("accommodates", 16.0), _share("bedrooms", 10.0)]
    kinds = [_is(F.col("room_type") == x) for x in ("Private room", "Shared room", "Hotel room")]
    kinds += [_is(F.col("property_type") == x) for x in ("Apartment", "House", "Villa", "Loft", "Hostel", "Condominium")]
    kinds += [_is(F.col("bed_type") != "Real Bed"), _is(F.col("cancellation_policy").startswith("strict")), _is(F.col("cancellation_policy") == "flexible")]
    host = [_is(F.col("host_is_superhost")), _is(F.col("host_has_profile_pic")), _is(F.col("has_picture")), _log("host_listings_count", 5.0)]
    terms = [_log("cleaning_fee", 5.0), _is(F.col("cleaning_fee").isNull()), _log("minimum_nights", 5.0), _log("maximum_nights", 8.0)]
    use = [_share("availability_30", 30.0), _share("availability_365", 365.0), _share("review_scores_rating", 100.0), _is(F.col("review_scores_rating").isNull())]
    # the leading digits of a zip code tell regions apart; they are dealt out to a few groups
    region = F.substring(F.col("zipcode").cast("string"), 1, 2)
    place = [_is(F.pmod(F.xxhash64(region), F.lit(12)) == i) for i in range(11)]
    amenities = F.least(F.length(F.regexp_replace(F.coalesce("amenities", F.lit("")), "[^,]", "")), F.lit(60)) / 60.0
    return [F.lit(1.0), *sizes, *kinds, *host, *terms, *use, *place, amenities]


def daily_sums(rows: DataFrame) -> DataFrame:
    """``date, sums`` of ``rows(date, values)``: for each day the sums of the products of every two values, as one list."""
    # defined here, so that Spark ships them to its Python workers by value
    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for date, values in batch.groupby("date")["values"]:
                table = np.stack(values.to_numpy())
                sums[date] = sums.get(date, 0.0) + (table.T @ table).ravel()
        if sums:  # an empty column has no type that fits a date
            yield pd.DataFrame({"date": list(sums), "sums": list(sums.values())})

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for date, part in zip(batch["date"], batch["sums"]):
                sums[date] = sums.get(date, 0.0) + part
        if sums:
            yield pd.DataFrame({"date": list(sums), "sums": list(sums.values())})

    schema = "date date, sums array<double>"
    return rows.mapInPandas(multiply, schema).repartition("date").mapInPandas(add_up, schema)


def monthly_models(days: pd.DataFrame, window: int) -> list[tuple]:
    """A model for every month that has rows on days within ``window`` days before it.

    ``days`` has a date and the product sums of terms, log price and price, in this order.  Returns year, month, number
    of training rows, their mean price, the lowest and highest log price to predict, and the terms' weights.
    """
    dates = pd.to_datetime(days["date"]).to_numpy().astype("datetime64[D]")
    sums = np.stack(days["sums"].to_numpy()).reshape(len(days), -1) if len(days) else np.zeros((0, 1))
    side = int(round(sums.shape[1] ** 0.5))
    found = []
    for month in np.unique(dates.astype("datetime64[M]")):
        start = month.astype("datetime64[D]")
        chosen = (dates < start) & (dates >= start - np.timedelta64(window, "D"))
        if not chosen.any():
            continue
        total = sums[chosen].sum(axis=0).reshape(side, side)
        n, k = total[0, 0], side - 2
        weights = np.linalg.solve(total[:k, :k] + RIDGE * n * np.eye(k), total[:k, k])
        mean = total[0, k] / n
        spread = SPREAD * max(total[k, k] / n - mean**2, 0.0) ** 0.5
        year, number = month.astype(int) // 12 + 1970, month.astype(int) % 12 + 1
        found.append((int(year), int(number), int(round(n)), float(total[0, k + 1] / n), float(mean - spread), float(mean + spread), weights.tolist()))
    return found


def backtest(model_table: DataFrame, days: int = 2000) -> DataFrame:
    """Errors of each month's predictions by a model trained on the ``days`` days before that month.

    Columns ``year, month, n_train, n_test, naive_mae, mae, r2``; ``naive_mae`` is the mean absolute error of always predicting
    the mean training price, and ``r2`` is null where all prices of a month are equal.  Rows without a date are left out,
    and so are months without training rows.  The driver receives one row of sums for each day, whatever the number of rows.
    """
    spark = model_table.sparkSession
    shared_dir(spark)
    price = F.col("price").cast("double")
    values = F.array(*price_terms(), F.log(price), price)
    dated = model_table.select("year", "month", F.make_date("year", "month", "day").alias("date"), values.alias("values")).where("date IS NOT NULL").checkpoint()
    daily = daily_sums(dated.select("date", "values")).toPandas().sort_values("date")
    models = spark.createDataFrame(monthly_models(daily, days), "year int, month int, n_train bigint, mean double, low double, high double, weights array<double>")

    n_terms = len(price_terms())
    guess = reduce(add, (F.col("values")[i] * F.col("weights")[i] for i in range(n_terms)))
    rows = dated.join(models, ["year", "month"]).select(
        "year", "month", "n_train", "mean", F.col("values")[n_terms + 1].alias("price"), F.exp(F.greatest("low", F.least("high", guess))).alias("guess"))
    error = F.col("price") - F.col("guess")
    return rows.groupBy("year", "month", "n_train").agg(
        F.count("*").alias("n_test"), F.avg(F.abs(F.col("price") - F.col("mean"))).alias("naive_mae"), F.avg(F.abs(error)).alias("mae"),
        (1 - F.sum(error * error) / F.nullif(F.var_pop("price") * F.count("*"), F.lit(0.0))).alias("r2"))

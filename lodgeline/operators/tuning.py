"""Cross-validation of a linear price model from sums that can be added up.

A linear model with a penalty on large weights needs only the sums of the products of its features and of the price.  They are
taken once for each part of the rows.  The sums of four parts give the model that training on these four would give, for
any penalty.  So two passes over the rows, one for the sums and one for the errors, judge all penalties and parts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeline.operators.model import r2_metrics, vector_entries, with_label
from lodgeline.session import stored
from lodgeline.spec import LISTINGS, ListingsSpec

#: Parts that the training rows are dealt to; all rows of an id go to the same one.
PARTS = 5
#: Slots of the hashed features.  The sums grow with the square of it, whatever the number of rows.
SLOTS = 512


def hashing_stages(rows: DataFrame, columns: Sequence[str], slots: int = SLOTS) -> list:
    """Pipeline stages that hash ``columns`` into ``features``.

    Numbers go in by their logarithm, since a few listings have very large ones.  A zip code is a place, not a quantity, and
    amenities count by their number; every list of them is almost unique.
    """
    terms = []
    for c in columns:
        kind = rows.schema[c].dataType
        if c == "zipcode":
            terms.append(f"substring(CAST({c} AS STRING), 1, 3) AS _{c}")
        elif c == "amenities":
            terms.append(f"ln(1 + size(split({c}, ','))) AS _{c}")
        elif isinstance(kind, (T.NumericType, T.DecimalType)):
            terms.append(f"ln(1 + greatest(CAST({c} AS DOUBLE), 0)) AS _{c}")
        else:
            terms.append(f"{c} AS _{c}")
    return [SQLTransformer(statement=f"SELECT *, {', '.join(terms)} FROM __THIS__"),
            FeatureHasher(inputCols=[f"_{c}" for c in columns], outputCol="features", numFeatures=slots)]


def product_sums(rows: DataFrame) -> DataFrame:
    """``part, i, j, total`` of ``rows(part, entries)``: the sum of the products of every two entries, ``i <= j``."""
    pairs = F.flatten(F.transform("entries", lambda a: F.transform(
        F.filter("entries", lambda b: b["slot"] >= a["slot"]),
        lambda b: F.struct(a["slot"].alias("i"), b["slot"].alias("j"), (a["value"] * b["value"]).alias("product")))))
    return rows.select("part", F.explode(pairs).alias("p")).groupBy("part", "p.i", "p.j").agg(F.sum("p.product").alias("total"))


def ridge_weights(sums: np.ndarray, penalty: float) -> np.ndarray:
    """Weights of all slots, and the constant last, from the product sums of slots, a column of ones and the price.

    Features and price count in standard deviations, so a penalty means the same for any currency and number of rows.
    """
    k = len(sums) - 2
    weights, n = np.zeros(k + 1), sums[k, k]
    if n == 0:
        return weights
    means = sums[k] / n
    spread = sums / n - np.outer(means, means)
    scale = np.sqrt(np.maximum(np.diag(spread), 0.0))
    used = np.flatnonzero(scale[:k] > 1e-9)
    if scale[-1] > 1e-9 and len(used):
        related = spread[np.ix_(used, used)] / np.outer(scale[used], scale[used])
        weights[used] = np.linalg.solve(related + penalty * np.eye(len(used)), spread[used, -1] / scale[used]) / scale[used]
    weights[k] = means[-1] - weights[:k] @ means[:k]
    return weights


@dataclass
class TunedModel:
    """Errors of every penalty, the saved model of the chosen one, and its ``n_train, n_test, r2``; no model without training rows."""

    scores: DataFrame
    model: PipelineModel | None
    metrics: DataFrame | None


def tune(rows: DataFrame, side: Column, path: str, penalties: Sequence[float], spec: ListingsSpec = LISTINGS, slots: int = SLOTS) -> TunedModel:
    """Choose the penalty by cross-validation over the rows whose ``side`` is ``train``, and save a model fitted on all of them.

    ``scores`` has ``penalty, n_rows, mae, chosen``: the mean absolute error over all training rows, each predicted by a model
    that hasn't seen its part.  The lowest error is chosen, the greatest penalty among equals.  The model is saved to ``path``
    with its feature hashing, and its metrics to ``path-metrics``.  Rows of other sides only count for the metrics' ``r2``.
    """
    spark, penalties = rows.sparkSession, sorted({float(p) for p in penalties})
    prepare = Pipeline(stages=hashing_stages(rows, spec.feature_columns, slots)).fit(rows)
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(PARTS)).cast("int")
    hashed = prepare.transform(with_label(rows, spec)).select(side.alias("side"), part.alias("part"), "label", "features")
    hashed = stored(hashed, "hashed")
    train = hashed.where("side = 'train'")

    def entry(slot: int, value: Column) -> Column:
        return F.struct(F.lit(slot).alias("slot"), value.alias("value"))

    entries = F.concat(vector_entries("features"), F.array(entry(slots, F.lit(1.0))))
    known = train.select("part", "label", entries.alias("entries"))
    # at most PARTS * SLOTS**2 / 2 sums
    sums = product_sums(known.select("part", F.concat("entries", F.array(entry(slots + 1, F.col("label")))).alias("entries"))).toPandas()
    by_part = np.zeros((PARTS, slots + 2, slots + 2))
    by_part[sums["part"], sums["i"], sums["j"]] = sums["total"]
    by_part[sums["part"], sums["j"], sums["i"]] = sums["total"]
    total = by_part.sum(axis=0)

    models = [(p, [ridge_weights(total - by_part[p], penalty).tolist() for penalty in penalties]) for p in range(PARTS)]
    models = spark.createDataFrame(models, "part int, models array<array<double>>")
    guesses = F.transform("models", lambda w: F.aggregate("entries", F.lit(0.0), lambda s, e: s + e["value"] * F.get(w, e["slot"])))
    errors = known.join(F.broadcast(models), "part").select(F.posexplode(guesses).alias("at", "guess"), "label")
    errors = {r["at"]: r.mae for r in errors.groupBy("at").agg(F.avg(F.abs(F.col("label") - F.col("guess"))).alias("mae")).collect()}

    n_rows = int(total[slots, slots])
    best = min(range(len(penalties)), key=lambda i: (round(errors[i], 9), -penalties[i])) if n_rows else None
    table = [(penalty, n_rows, errors.get(i), i == best) for i, penalty in enumerate(penalties)]
    scores = spark.createDataFrame(table, "penalty double, n_rows bigint, mae double, chosen boolean")
    if best is None:
        return TunedModel(scores, None, None)

    # Spark divides its penalty by the price's standard deviation
    spread = max(total[-1, -1] / n_rows - (total[slots, -1] / n_rows) ** 2, 0.0) ** 0.5
    fit = LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=penalties[best] * spread, elasticNetParam=0.0).fit(train)
    model = PipelineModel([*prepare.stages, fit])
    model.write().overwrite().save(path)
    r2_metrics(fit.transform(hashed), F.col("side")).write.mode("overwrite").parquet(f"{path}-metrics")
    return TunedModel(scores, model, spark.read.parquet(f"{path}-metrics"))

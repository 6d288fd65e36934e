"""Model-table derivation from cleaned listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline import functions as lf
from lodgeline.operators.filters import filter_all
from lodgeline.spec import LISTINGS, ListingsSpec


def trainable_predicates(spec: ListingsSpec = LISTINGS) -> list[str]:
    """SQL predicates a model row must satisfy (all columns present, counts positive)."""
    preds = [f"{c} IS NOT NULL AND {c} > 0" for c in spec.positive_columns]
    preds += [f"{c} IS NOT NULL" for c in spec.required_columns]
    return preds


def derive_features(cleaned: DataFrame, spec: ListingsSpec = LISTINGS) -> DataFrame:
    """Cleaned rows -> the model columns, in order, before filtering.

    ``has_picture`` marks a picture URL, list columns are joined back to
    comma text and the zip code is read as its digits.
    """
    derived = cleaned.withColumns({
        "has_picture": lf.presence_flag(spec.picture_column),
        "amenities": lf.array_to_text("amenities"),
        spec.zipcode_column: lf.digits_to_int(spec.zipcode_column),
    })
    return derived.select(*spec.model_columns)


def select_features(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Project ``columns`` in the given order."""
    return df.select(*columns)


def filter_trainable(df: DataFrame, spec: ListingsSpec = LISTINGS) -> DataFrame:
    """Keep rows fit to train on (see ``trainable_predicates``)."""
    return filter_all(df, trainable_predicates(spec))


def build_model_table(cleaned: DataFrame, spec: ListingsSpec = LISTINGS) -> DataFrame:
    """Cleaned rows -> model rows (27 columns), repeats kept, unfit rows dropped."""
    return filter_trainable(derive_features(cleaned, spec), spec)


def _bad(c: str) -> Column:
    return F.col(c).isNull() | ~(F.col(c) > 0)


def trainable_report(cleaned: DataFrame, spec: ListingsSpec = LISTINGS) -> DataFrame:
    """Per scrape day: rows, rows failing each training filter, and rows kept."""
    df = cleaned.withColumn(spec.zipcode_column, lf.digits_to_int(spec.zipcode_column))
    kept = F.lit(True)
    for c in spec.positive_columns:
        kept = kept & ~_bad(c)
    for c in spec.required_columns:
        kept = kept & F.col(c).isNotNull()
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n_rows")]
    aggs += [F.count_if(_bad(c)).cast("bigint").alias(f"n_bad_{c}") for c in spec.positive_columns]
    aggs += [F.count_if(F.col(c).isNull()).cast("bigint").alias(f"n_no_{c}") for c in spec.required_columns]
    aggs.append(F.count_if(kept).cast("bigint").alias("n_kept"))
    return df.groupBy(*spec.partition_columns).agg(*aggs)

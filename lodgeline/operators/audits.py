"""Audits of raw listings: duplicates, conflicts, cleaning losses, legacy effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeline import functions as lf
from lodgeline.operators.cleaning import cleaned_columns, legacy_cleaned_columns
from lodgeline.spec import LISTINGS, ListingsSpec


def _distinct_row_counts(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Distinct whole rows with their multiplicity (``_copies``), as ``keys`` and a digest of the row.

    Only keys and digests are shuffled, and copies of one row collapse before.
    """
    values = []
    for f in df.schema.fields:
        value = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            value = F.unix_micros(value)  # JSON text keeps milliseconds only
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            value = value + F.lit(0.0)  # -0.0 equals 0.0
        values.append(value.alias(f.name))
    digest = F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)
    return df.groupBy(*keys, digest.alias("_row")).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_stats(df: DataFrame, by: str = "scrape_id") -> DataFrame:
    """Per ``by`` value: all rows, distinct rows and exact repeats."""
    distinct = _distinct_row_counts(df, (by,))
    return (distinct.groupBy(by)
            .agg(F.sum("_copies").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
            .withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct")))


def conflicting_rows(df: DataFrame, keys: tuple[str, ...] = ("id", "last_scraped")) -> DataFrame:
    """Keys with at least two different rows (exact repeats alone do not count)."""
    distinct = _distinct_row_counts(df.where(F.col(keys[-1]).isNotNull()), keys)
    return (distinct.groupBy(*keys)
            .agg(F.sum("_copies").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
            .where(F.col("n_distinct") >= 2))


def cleaning_losses(df: DataFrame, spec: ListingsSpec = LISTINGS) -> DataFrame:
    """Per typed column: raw values present, and those the cleaner turned NULL."""
    cleaners = cleaned_columns(df, spec)
    names = [c for c in (*spec.flag_columns, *spec.money_columns, *spec.percent_columns) if c in cleaners]
    aggs = []
    for c in names:
        raw = F.col(c)
        aggs.append(F.count(raw).alias(f"{c}__n_present"))
        aggs.append(F.count_if(raw.isNotNull() & cleaners[c].isNull()).alias(f"{c}__n_lost"))
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__n_present").cast("bigint").alias("n_present"),
                        F.col(f"{c}__n_lost").cast("bigint").alias("n_lost")) for c in names]
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def legacy_changes(df: DataFrame, spec: ListingsSpec = LISTINGS) -> DataFrame:
    """Per money and list column: rows whose pre-migration and corrected values differ.

    Money compares as numbers; lists item by item.  A row counts when the
    values differ or exactly one is NULL.
    """
    new = cleaned_columns(df, spec)
    old = legacy_cleaned_columns(df, spec)
    names = [c for c in (*spec.money_columns, *spec.bracket_list_columns, *spec.brace_list_columns)
             if c in new]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in names:
        a, b = new[c], old[c]
        if c in spec.money_columns:
            b = b.cast("decimal(38,2)")
        aggs.append(F.count_if(~F.equal_null(a, b)).alias(f"{c}__n_changed"))
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col("_n").cast("bigint").alias("n_rows"),
                        F.col(f"{c}__n_changed").cast("bigint").alias("n_changed")) for c in names]
    return row.select(F.inline(F.array(*structs)))


def legacy_day_collisions(df: DataFrame, date_column: str = "last_scraped") -> DataFrame:
    """Legacy ``yyyyMd`` day keys shared by two or more distinct scrape dates."""
    dates = (df.select(lf.utc_date(date_column).alias("d")).where(F.col("d").isNotNull()).distinct())
    return (dates.groupBy(lf.legacy_day_number(F.col("d")).cast("bigint").alias("legacy_day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_dates"),
                 F.min("d").alias("first_date"), F.max("d").alias("last_date"))
            .where(F.col("n_dates") >= 2))


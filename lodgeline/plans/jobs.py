"""Batch jobs between the listings tables.

``staged -> cleaned -> model table``, each stage reading one partitioned
Parquet table and replacing only the days it processed in the next one, so a
re-run of a day is idempotent and leaves other days untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeline.operators.cleaning import add_partition_keys, clean_listings_legacy, clean_stored_days
from lodgeline.operators.features import build_model_table
from lodgeline.operators.filters import filter_day, is_all_days, parse_day
from lodgeline.operators.quality import QualityGateError, enforce_gate, load_rules, quality_report, schema_diff
from lodgeline.session import stored
from lodgeline.sources.tables import read_if_present, read_table, write_partition, write_partitioned
from lodgeline.spec import LISTINGS, ListingsSpec


#: Partition column of the staged table that tells deliveries apart: a hash of the file name.
DELIVERY_COLUMN = "delivery"


def stage(raw: DataFrame, spec: ListingsSpec = LISTINGS) -> DataFrame:
    """Raw listings rows plus their UTC ``year``, ``month``, ``day`` keys."""
    return add_partition_keys(raw, spec)


def write_staged(raw: DataFrame, staged_path: str, spec: ListingsSpec = LISTINGS) -> None:
    """Stage raw rows and replace their days in the staged table."""
    write_partitioned(stage(raw, spec), staged_path, spec.partition_columns)


def stage_deliveries(rows: DataFrame, file_column: str, staged_path: str, run_date: str | dt.date | None = "all",
                     spec: ListingsSpec = LISTINGS) -> None:
    """Stage the rows of delivered files; each file replaces only what it staged before.

    ``file_column`` names the file of each row.  With a ``run_date`` only that day is read and replaced.
    Days that a file no longer holds are emptied of its rows.
    """
    spark = rows.sparkSession
    keys = [*spec.partition_columns, DELIVERY_COLUMN]
    delivery = F.concat(F.lit("file-"), F.hex(F.xxhash64(file_column)))
    staged = filter_day(stage(rows.withColumn(DELIVERY_COLUMN, delivery), spec), run_date).drop(file_column)
    files, now = rows.select(delivery.alias(DELIVERY_COLUMN)).distinct(), staged.select(*keys).distinct()
    # A small table beside the staged one lists each delivery's days, so the staged table itself is never searched.
    days_path = f"{staged_path.rstrip('/')}-days"
    known = read_if_present(spark, days_path, now.schema).join(files, DELIVERY_COLUMN, "left_semi").select(*keys)
    stale = filter_day(known, run_date).exceptAll(now).collect()
    days = stored(known.union(now).distinct(), "delivery-days")
    # a file's rows lie together, so each delivery is written where it is read
    write_partitioned(staged, staged_path, keys, rebalance=False)
    for row in stale:
        write_partition(staged.limit(0), staged_path, {k: row[k] for k in keys})
    write_partitioned(days, days_path, [DELIVERY_COLUMN])


def _write_days(df: DataFrame, path: str, run_date: str | dt.date | None, spec: ListingsSpec,
                rebalance: bool = True) -> None:
    """Replace the table's day ``run_date``, or the whole table; days without rows end up empty."""
    if is_all_days(run_date):
        write_partitioned(df, path, spec.partition_columns, replace_partitions_only=False, rebalance=rebalance)
    else:
        day = parse_day(run_date)
        write_partition(df, path, dict(zip(spec.partition_columns, (day.year, day.month, day.day))))


def gated_stage(raw: DataFrame, staged_path: str, schema_table: DataFrame, rules_table: DataFrame,
                spec: ListingsSpec = LISTINGS) -> dict:
    """Check a whole listings table, then stage it; nothing is written when the check fails.

    The table must match the schema contract (every missing, extra or retyped
    column is reported) and no error-level rule may fail; failed warning rules
    are only returned.  Raises ``QualityGateError`` otherwise.  Returns the
    gate's counts and verdict.
    """
    diff = schema_diff(raw.sparkSession, raw.schema, schema_table).where("status <> 'ok'").collect()
    if diff:
        detail = "; ".join(f"{r['column']} {r['status']}" for r in diff)
        raise QualityGateError(f"schema does not match the contract: {detail}")
    gate = enforce_gate(quality_report(raw, load_rules(rules_table, raw.columns, spec.rule_levels)))
    write_staged(raw, staged_path, spec)
    return gate


def clean_job(spark: SparkSession, staged_path: str, cleaned_path: str,
              run_date: str | dt.date | None = "all", spec: ListingsSpec = LISTINGS,
              legacy: bool = False, schema: T.StructType | None = None) -> DataFrame:
    """Staged table -> cleaned table for one day or all days; returns the cleaned rows written.

    Reads only the partitions of ``run_date`` and replaces only those
    partitions of the cleaned table; a day without rows is emptied.  With the
    staged table's ``schema`` an empty table can be read too.
    """
    staged = filter_day(read_table(spark, staged_path, schema).drop(DELIVERY_COLUMN), run_date)
    cleaned = (clean_listings_legacy if legacy else clean_stored_days)(staged, spec)
    if legacy:
        write_partitioned(cleaned, cleaned_path, spec.partition_columns)
    else:
        _write_days(cleaned, cleaned_path, run_date, spec, rebalance=False)
    return filter_day(read_table(spark, cleaned_path, cleaned.schema), run_date)


def features_job(spark: SparkSession, cleaned_path: str, model_path: str,
                 run_date: str | dt.date | None = "all", spec: ListingsSpec = LISTINGS,
                 schema: T.StructType | None = None) -> DataFrame:
    """Cleaned table -> model table for one day or all days; returns the model rows written."""
    cleaned = filter_day(read_table(spark, cleaned_path, schema), run_date)
    model = build_model_table(cleaned, spec)
    _write_days(model, model_path, run_date, spec)
    return filter_day(read_table(spark, model_path, model.schema), run_date)


def reprocess_day(spark: SparkSession, staged_path: str, cleaned_path: str, model_path: str,
                  day: str | dt.date, spec: ListingsSpec = LISTINGS) -> DataFrame:
    """Re-run cleaning and feature derivation for one day; returns that day's model rows."""
    cleaned = clean_job(spark, staged_path, cleaned_path, day, spec)
    return features_job(spark, cleaned_path, model_path, day, spec, cleaned.schema)

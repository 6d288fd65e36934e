"""Staging and cleaning of listings rows (DataFrame -> DataFrame).

Every cleaner of a stage is applied in one ``withColumns`` projection, so the
plan stays a single whole-stage-codegen span over the scan.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline import functions as lf
from lodgeline.session import stored
from lodgeline.spec import LISTINGS, ListingsSpec


#: Rows of one day that a single task cleans and writes.
ROWS_PER_TASK = 200_000
#: Hashes of repeated rows that go to every task; beyond that, all rows are shuffled.
MOST_REPEATED = 1_000_000


def add_partition_keys(df: DataFrame, spec: ListingsSpec = LISTINGS, legacy: bool = False) -> DataFrame:
    """Append ``year``, ``month``, ``day`` of the row's date column (UTC)."""
    keys = lf.legacy_partition_keys if legacy else lf.partition_keys
    return df.withColumns(keys(spec.date_column))


def cleaned_columns(df: DataFrame, spec: ListingsSpec = LISTINGS) -> dict[str, Column]:
    """The corrected cleaner of every typed column of the spec present in ``df``."""
    present = set(df.columns)
    out: dict[str, Column] = {}
    for c in spec.flag_columns:
        out[c] = lf.to_boolean(c, spec.true_token, spec.false_token)
    for c in spec.sentinel_columns:
        out[c] = lf.sentinel_to_null(c, spec.sentinel)
    for c in spec.bracket_list_columns:
        out[c] = lf.bracket_list_to_array(c)
    for c in spec.brace_list_columns:
        out[c] = lf.brace_list_to_array(c)
    for c in spec.text_columns:
        out[c] = lf.normalize_text(c)
    for c in spec.money_columns:
        out[c] = lf.currency_to_decimal(c)
    for c in spec.percent_columns:
        out[c] = lf.percent_to_long(c)
    return {k: v for k, v in out.items() if k in present}


def legacy_cleaned_columns(df: DataFrame, spec: ListingsSpec = LISTINGS) -> dict[str, Column]:
    """The pre-migration cleaners, defects included, to compare with tables written before the migration.

    Only the last free-text column is normalised, lists split on every comma
    without trimming, and money keeps its thousands comma (so such values
    become NULL) and loses its cents.
    """
    present = set(df.columns)
    out: dict[str, Column] = {}
    for c in spec.flag_columns:
        out[c] = lf.to_boolean(c, spec.true_token, spec.false_token)
    for c in spec.sentinel_columns:
        out[c] = lf.sentinel_to_null(c, spec.sentinel)
    for c in spec.bracket_list_columns:
        out[c] = lf.legacy_list_to_array(c, "[]'")
    for c in spec.brace_list_columns:
        out[c] = lf.legacy_list_to_array(c, '{}"')
    out[spec.text_columns[-1]] = lf.normalize_text(spec.text_columns[-1])
    for c in spec.money_columns:
        out[c] = lf.legacy_currency_to_long(c)
    for c in spec.percent_columns:
        out[c] = lf.percent_to_long(c)
    return {k: v for k, v in out.items() if k in present}


def dedup_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct: rows equal in every column (NULL equal to NULL) count once.

    Planned as a partial aggregate before the shuffle, so exact copies of a
    hot row collapse map-side.
    """
    return df.dropDuplicates()


def clean_listings(staged: DataFrame, spec: ListingsSpec = LISTINGS) -> DataFrame:
    """Staged rows -> cleaned rows: typed flags, lists, text, money, percentages.

    Exact duplicate rows (after cleaning) are removed; different rows that
    share an id all stay.
    """
    return dedup_rows(staged.withColumns(cleaned_columns(staged, spec)))


def clean_days(staged: DataFrame, spec: ListingsSpec = LISTINGS, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``clean_listings`` for a table written by day: rows are shuffled once, for both the duplicates and the write.

    Equal rows have the same day and the same hash, so they meet in one of the day's parts.  A day has as many parts
    as its number of rows asks for.
    """
    keys = list(spec.partition_columns)
    day = F.concat_ws("-", *(F.col(k).cast("string") for k in keys))
    # one entry for each day that a single task can't take; only the day keys are read for it
    sizes = staged.groupBy(day.alias("day")).agg(F.ceil(F.count("*") / rows_per_task).alias("parts")).where("parts > 1").collect()
    parts = F.from_json(F.lit(json.dumps({r.day: r.parts for r in sizes})), "map<string,int>")
    cleaned = staged.withColumns(cleaned_columns(staged, spec))
    part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in cleaned.columns]), F.coalesce(F.try_element_at(parts, day), F.lit(1)))
    dealt = cleaned.withColumn("_part", part).repartition(*keys, "_part")
    return dedup_rows(dealt).drop("_part")


def clean_stored_days(staged: DataFrame, spec: ListingsSpec = LISTINGS, most_repeated: int = MOST_REPEATED) -> DataFrame:
    """``clean_days`` for a table in files: only rows that may have a copy are shuffled, others are cleaned where they are read.

    Rows that are equal after cleaning were equal before in all columns that it leaves as they are.  Hashes of these columns
    tell which rows may have a copy.  Where more than ``most_repeated`` hashes come up again, ``clean_days`` takes all rows.
    """
    changed = cleaned_columns(staged, spec)
    mark = F.xxhash64(*[F.col(f"`{c}`") for c in staged.columns if c not in changed])
    repeated = stored(staged.groupBy(mark.alias("_mark")).agg(F.count("*").alias("n")).where("n > 1").select("_mark"), "repeated-rows")
    if repeated.count() > most_repeated:
        return clean_days(staged, spec)
    marked, repeated = staged.withColumn("_mark", mark), F.broadcast(repeated)
    alone = marked.join(repeated, "_mark", "left_anti").select(*staged.columns)
    copies = marked.join(repeated, "_mark", "left_semi").select(*staged.columns)
    return alone.withColumns(changed).union(clean_days(copies, spec))


def clean_listings_legacy(staged: DataFrame, spec: ListingsSpec = LISTINGS) -> DataFrame:
    """The pre-migration cleaning, defects included (see ``legacy_cleaned_columns``)."""
    return dedup_rows(staged.withColumns(legacy_cleaned_columns(staged, spec)))

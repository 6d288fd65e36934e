"""Quality profiles per day that can be merged, and columns whose values drift away from what they were.

A profile holds, for each day and column, counts and two sketches: one of the distinct values and one of the distribution.  Sketches
of several days merge into that of all their rows, so any range of days is described without reading its rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeline.functions import utc_date

#: Accuracy of the distribution's sketch: ranks are off by about 0.4 % of the rows.
QUANTILE_SIZE = 800
#: Change in the share of nulls, and share of earlier values on one side of the median, from which a column has drifted.
NULL_CHANGE, ONE_SIDE = 0.1, 0.75


def _countable(column: T.StructField) -> Column:
    """A column in a type that the sketch of distinct values takes; equal values stay equal."""
    value = F.col(f"`{column.name}`")
    return value if isinstance(column.dataType, (T.StringType, T.LongType, T.IntegerType)) else value.cast("string")


def daily_profile(rows: DataFrame, date_column: str = "last_scraped") -> DataFrame:
    """``day, column, n_rows, n_null, distinct`` and ``spread``, a row for each UTC date and column of ``rows``.

    ``distinct`` and ``spread`` are sketches; the latter is null for columns that aren't numeric.  Rows without a date are left out.
    All columns are profiled in one pass.
    """
    parts = []
    for i, c in enumerate(rows.schema.fields):
        value = F.col(f"`{c.name}`")
        spread = F.kll_sketch_agg_double(value.cast("double"), F.lit(QUANTILE_SIZE)) if isinstance(c.dataType, T.NumericType) else F.lit(None).cast("binary")
        parts += [F.count_if(value.isNull()).alias(f"n{i}"), F.hll_sketch_agg(_countable(c)).alias(f"d{i}"), spread.alias(f"s{i}")]
    wide = rows.withColumn("_day", utc_date(date_column)).where("_day IS NOT NULL").groupBy("_day").agg(F.count("*").alias("n_rows"), *parts)
    columns = [F.struct(F.lit(c.name).alias("column"), "n_rows", F.col(f"n{i}").alias("n_null"), F.col(f"d{i}").alias("distinct"), F.col(f"s{i}").alias("spread"))
               for i, c in enumerate(rows.schema.fields)]
    return wide.select(F.col("_day").alias("day"), F.inline(F.array(*columns)))


def merged_profile(profile: DataFrame, by: list[str]) -> DataFrame:
    """The profile of all days that are equal in ``by``, for each column."""
    return profile.groupBy(*by, "column").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_null").alias("n_null"),
                                              F.hll_union_agg("distinct").alias("distinct"), F.kll_merge_agg_double("spread").alias("spread"))


def median(spread: str) -> Column:
    """The middle of a distribution's sketch, null for one without values."""
    return F.when(F.kll_sketch_get_n_double(spread) > 0, F.kll_sketch_get_quantile_double(spread, F.lit(0.5)))


def quality_drift(profile: DataFrame, days: int = 31, min_rows: int = 100) -> DataFrame:
    """Each day's columns beside the ``days`` days before it, and whether they ``drifted``.

    A column has drifted where its share of nulls changed by over 0.1, or where three quarters of the earlier values lie on
    one side of its median; days and earlier ranges of fewer than ``min_rows`` rows are never judged.
    """
    now = profile.select("day", "column", "n_rows", "n_null", F.hll_sketch_estimate("distinct").alias("n_distinct"), median("spread").alias("median"))
    later = profile.withColumn("day", F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))))
    # only days that have a profile themselves
    later = later.join(profile.select("day").distinct(), "day", "left_semi")
    base = merged_profile(later, ["day"]).select("day", "column", F.col("n_rows").alias("base_rows"), F.col("n_null").alias("base_null"), median("spread").alias("base_median"), "spread")
    both = now.join(base, ["day", "column"], "left")
    low, high = (F.kll_sketch_get_quantile_double("spread", F.lit(q)) for q in (1 - ONE_SIDE, ONE_SIDE))
    moved = F.when(F.col("median").isNotNull() & F.col("base_median").isNotNull(), (high < F.col("median")) | (low > F.col("median")))
    nulls = F.abs(F.col("n_null") / F.col("n_rows") - F.col("base_null") / F.col("base_rows")) > NULL_CHANGE
    enough = (F.col("n_rows") >= min_rows) & (F.coalesce("base_rows", F.lit(0)) >= min_rows)
    drifted = F.when(enough, nulls | F.coalesce(moved, F.lit(False))).otherwise(False)
    return both.select("day", "column", "n_rows", "n_null", "n_distinct", "median", F.coalesce("base_rows", F.lit(0)).alias("base_rows"),
                       F.coalesce("base_null", F.lit(0)).alias("base_null"), "base_median", drifted.alias("drifted"))

"""Distributed dense numbering of rows in a total order.

A global window (``row_number() OVER (ORDER BY ...)``) moves every row into a
single task.  Here the rows are range-partitioned and sorted by Spark, each
row takes its position inside its partition, and a tiny table of per-partition
row counts (one row per partition, so bounded by the partition count) turns
those into global positions.  The sorted rows are checkpointed once so that
both uses see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.session import shared_dir

_PID, _MID = "_rank_pid", "_rank_mid"


def dense_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Append ``name``: 0, 1, 2 ... following ``order``, which must be a total order."""
    shared_dir(df.sparkSession)
    ordered = (df.orderBy(*order)
               .withColumn(_PID, F.spark_partition_id())
               .withColumn(_MID, F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    # monotonically_increasing_id = (partition index << 33) + row index in partition
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    sizes = ordered.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # offsets has one row per partition of `ordered`: its size is bounded by the partition count.
    return (ordered.join(F.broadcast(offsets), _PID)
            .withColumn(name, F.col("_offset") + local)
            .drop(_PID, _MID, "_offset"))


def frequency_labels(df: DataFrame, value: str, label: str = "label") -> DataFrame:
    """Rank distinct values of ``value`` by frequency, commonest first.

    Ties are ordered by the value written as text, ascending (so ``100.00``
    comes before ``20.00``).  Returns ``value, n_rows, label`` with labels
    0, 1, 2 ... as doubles, the label encoding of a frequency-ordered string
    indexer, without collecting the distinct values anywhere.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(value).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")))
    ranked = dense_position(counts, [F.col("n_rows").desc(), F.col(value).cast("string").asc()], "_pos")
    return ranked.select(value, "n_rows", F.col("_pos").cast("double").alias(label))

"""Erase all rows of given hosts from the staged, cleaned and model tables.

Only days on which such a host has rows are written again; files of other days stay as they are.  The job may be stopped
at any point and run again: what is still to be erased is found from the tables themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lodgeline.operators.features import build_model_table
from lodgeline.operators.seen import BATCH
from lodgeline.plans import jobs, tables
from lodgeline.session import load_table, stored, workspace
from lodgeline.sources.tables import in_partitions, read_table, write_partition, write_partitioned
from lodgeline.spec import LISTINGS, ListingsSpec


def _replace(kept: DataFrame, path: str, keys: Sequence[str], touched: list[Row]) -> None:
    """Replace the ``touched`` partitions of a table by ``kept``; those without rows in it are emptied."""
    left = {tuple(r) for r in kept.select(*keys).distinct().collect()}
    # the rows come from files of the same days, so they are written where they are read
    write_partitioned(kept, path, keys, rebalance=False)
    nothing = kept.sparkSession.createDataFrame([], kept.schema)
    for partition in touched:
        if tuple(partition[k] for k in keys) not in left:
            write_partition(nothing, path, {k: partition[k] for k in keys})


def erase_hosts(spark: SparkSession, staged_path: str, cleaned_path: str, model_path: str, host_ids: Sequence[int],
                spec: ListingsSpec = LISTINGS) -> DataFrame:
    """Erase the rows of ``host_ids`` from the three tables; returns each table's rows per day before and after.

    Model rows don't name their host, and a listing may have changed hosts.  So the model rows of a day are derived again from
    the cleaned rows that stay.  They are written before the cleaned rows go, which lets a stopped run find those days again.
    Rows without a host stay, and unknown hosts change nothing.  Columns ``table_name, year, month, day, n_before, n_after``.
    """
    days = list(spec.partition_columns)
    paths = {"staged": staged_path, "cleaned": cleaned_path, "model": model_path}

    def sizes(name: str) -> DataFrame:
        counts = None
        for table, path in paths.items():
            part = read_table(spark, path).groupBy(*days).agg(F.count("*").alias(name)).select(F.lit(table).alias("table_name"), *days, name)
            counts = part if counts is None else counts.union(part)
        return counts

    before = stored(sizes("n_before"), "sizes")
    theirs = F.col("host_id").isin(list(host_ids))
    for table in ("staged", "cleaned"):
        rows = read_table(spark, paths[table])
        # deliveries and batches have folders of their own within a day
        keys = days + [k for k in (jobs.DELIVERY_COLUMN, BATCH) if k in rows.columns]
        touched = rows.where(theirs).select(*keys).distinct().collect()
        if not touched:
            continue
        stay = ~F.coalesce(theirs, F.lit(False))
        if table == "cleaned":
            # days on which none of their rows was fit for the model table stay as they are
            changed = build_model_table(rows.where(theirs), spec).select(*days).distinct().collect()
            if changed:
                _replace(build_model_table(rows.where(in_partitions(changed, days) & stay), spec), model_path, days, changed)
        _replace(rows.where(in_partitions(touched, keys) & stay), paths[table], keys, touched)
    after = sizes("n_after").withColumnsRenamed({k: f"_{k}" for k in ["table_name", *days]})
    same = F.lit(True)
    for key in ["table_name", *days]:
        same &= F.col(key).eqNullSafe(F.col(f"_{key}"))
    return before.join(after, same, "left").select("table_name", *days, "n_before", F.coalesce("n_after", F.lit(0)).alias("n_after"))


def erase_host_data(spark: SparkSession, root: str, host_ids: Sequence[int] = (77001,)) -> DataFrame:
    """Build the three tables from all listings, then erase ``host_ids`` from them."""
    ws = workspace(spark, "erase")
    staged, cleaned, model = f"{ws}/staged", f"{ws}/cleaned", f"{ws}/model"
    jobs.write_staged(load_table(spark, root, "listings"), staged)
    rows = jobs.clean_job(spark, staged, cleaned)
    jobs.features_job(spark, cleaned, model, schema=rows.schema)
    return erase_hosts(spark, staged, cleaned, model, host_ids)


def _sizes_sql(kept: str) -> str:
    cleaned = tables.CLEANED_CTE_SQL.replace("FROM listings", f"FROM listings WHERE {kept}")
    counts = " UNION ALL ".join(f"SELECT '{name}' AS table_name, year, month, day, count(*) AS n FROM {rows} GROUP BY ALL"
                                for name, rows in (("staged", "staged"), ("cleaned", "cleaned"), ("model", "fit")))
    return f"(WITH {cleaned}, {tables.MODEL_CTE_SQL} {counts})"


#: What the tables would hold if they were built without the host.
ERASE_HOST_DATA_SQL = (
    f"SELECT b.table_name, b.year, b.month, b.day, b.n AS n_before, coalesce(a.n, 0) AS n_after FROM {_sizes_sql('TRUE')} b "
    f"LEFT JOIN {_sizes_sql('host_id NOT IN (77001)')} a ON a.table_name = b.table_name "
    "AND a.year IS NOT DISTINCT FROM b.year AND a.month IS NOT DISTINCT FROM b.month AND a.day IS NOT DISTINCT FROM b.day"
)

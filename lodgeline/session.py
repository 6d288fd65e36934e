"""Session-level helpers: the shared working folder and listing of tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: How all Parquet tables are compressed: texts take about two thirds of what Spark's default leaves of them.
COMPRESSION = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and intermediate tables.

    The folder is the context's checkpoint directory, else the
    ``spark.checkpoint.dir`` setting (then also registered as the checkpoint
    directory).  Only when neither is set in a local session, as in tests, a
    fresh folder is created and registered, so later ``checkpoint()`` calls
    land in the same place.  On a cluster that is an error: its machines
    would not see each other's files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all machines of the cluster share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="run-")
        spark.conf.set(CHECKPOINT_KEY, configured)
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def workspace(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/lodgeline/{label}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of a named table (``listings``, ``scrape_runs`` ...) under a root."""
    return os.path.join(root, f"{name}.parquet")


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder by name."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared work folder and read it back.

    This cuts the lineage with files that outlive any executor, computes ``df`` once for all later uses, and
    gives the planner the size of its files.  They are compressed: a join with a table that grows with the input
    still needs a hint, or the planner may broadcast more rows than the driver holds.
    """
    path = workspace(df.sparkSession, label)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)

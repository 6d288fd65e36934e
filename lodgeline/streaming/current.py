"""The newest snapshot of every listing, kept up to date while rows arrive.

The table itself is the state that lasts from one micro-batch to the next.  It consists of a merged part with one row
per listing and of the changes since: each batch adds only the newest row of every listing that it saw.  Once the changes
hold more than ``MERGE_SHARE`` of the merged part's rows, they are merged into a new version of it, so that the cost of
all merges stays in proportion to the rows that arrived.  A version is never changed after it is published, and readers always
see a whole one.

Which of two rows is newer depends on the rows alone.  A batch that is replayed after a crash, a row that arrives late or
twice, and any other order of arrival therefore leave the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lodgeline.operators.cleaning import add_partition_keys, cleaned_columns
from lodgeline.spec import LISTINGS, ListingsSpec

#: Changes, as a share of the merged part's rows, that are kept apart before they are merged.
MERGE_SHARE = 0.25
VERSION = "version bigint, n_rows bigint"


def newness(df: DataFrame) -> Column:
    """Greater for newer rows: later scrape, greater run, then lower price and availability; nulls are oldest.

    Rows equal in all that are told apart by their other values, so that the choice never depends on their order.
    """
    return F.struct("last_scraped", "scrape_id", -F.col("price"), -F.col("availability_30"), F.xxhash64(*(F.col(f"`{c}`") for c in df.columns)))


def newest_rows(cleaned: DataFrame, key: str = "id") -> DataFrame:
    """One whole row per ``key``: the newest.  Older rows are dropped before the shuffle as well."""
    row = F.struct(*(F.col(f"`{c}`") for c in cleaned.columns))
    return cleaned.groupBy(key).agg(F.max_by(row, newness(cleaned)).alias("_row")).select("_row.*")


@dataclass
class CurrentTable:
    """Folder with the newest row of every listing; ``schema`` is that of cleaned rows."""

    root: str
    schema: T.StructType

    def _changes(self, version: int) -> str:
        return f"{self.root}/changes-after/{version}"

    def _publish(self, rows: DataFrame, version: int) -> None:
        """Write a merged part, an empty list of changes since, and last the note that makes both visible."""
        spark = rows.sparkSession
        path = f"{self.root}/merged/{version}"
        rows.write.mode("overwrite").parquet(path)
        n_rows = spark.read.schema(self.schema).parquet(path).count()
        spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(f"{self._changes(version)}/{version}")
        spark.createDataFrame([(version, n_rows)], VERSION).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/versions/{version}")

    def create(self, spark: SparkSession) -> None:
        """Make an empty table; one that has rows already keeps them."""
        self._publish(spark.createDataFrame([], self.schema), -1)

    def _newest_version(self, spark: SparkSession) -> tuple[int, int]:
        return tuple(spark.read.schema(VERSION).option("recursiveFileLookup", "true").parquet(f"{self.root}/versions").orderBy(F.desc("version")).first())

    def _parts(self, spark: SparkSession, version: int) -> tuple[DataFrame, DataFrame]:
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", "true")
        return reader.parquet(f"{self.root}/merged/{version}"), reader.parquet(self._changes(version))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Take in the cleaned rows of a batch; the same batch may be added again."""
        spark = rows.sparkSession
        version, n_merged = self._newest_version(spark)
        newest_rows(rows).write.mode("overwrite").parquet(f"{self._changes(version)}/{batch_id}")
        merged, changes = self._parts(spark, version)
        if changes.count() > MERGE_SHARE * n_merged and batch_id > version:
            self._publish(newest_rows(merged.unionByName(changes)), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest row of every listing, as of the last batch that was added."""
        merged, changes = self._parts(spark, self._newest_version(spark)[0])
        return merged if changes.isEmpty() else newest_rows(merged.unionByName(changes))


def clean_rows(raw: DataFrame, spec: ListingsSpec = LISTINGS) -> DataFrame:
    """Raw rows with day keys and cleaned columns, repeats kept."""
    return add_partition_keys(raw, spec).withColumns(cleaned_columns(raw, spec))


def keep_current(stream: DataFrame, root: str, spec: ListingsSpec = LISTINGS, available_now: bool = True) -> tuple[StreamingQuery, CurrentTable]:
    """Start to take the raw listings rows of ``stream`` into the table of newest rows under ``root``.

    The folder also records what has been taken in, so starting again goes on from there.  With ``available_now`` the
    query ends when no row is left, otherwise it waits for more.
    """
    cleaned = clean_rows(stream, spec)
    table = CurrentTable(root, cleaned.schema)
    table.create(stream.sparkSession)
    writer = cleaned.writeStream.foreachBatch(table.add).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(), table

"""Past states of listings: what was true of a listing, from when until when.

Equal snapshots in a row make up one interval.  Intervals follow from snapshots alone, so the table keeps these too, in a few
small columns: a delivery that arrives late may fall into the middle of an interval and split it.  Both tables are
partitioned by a hash of the id, and a delivery rewrites only the partitions of the listings that it holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeline.sources.tables import write_partitioned

#: The columns that make up a state.
STATE = ("price", "host_id", "room_type", "accommodates", "minimum_nights", "cancellation_policy", "instant_bookable")


def snapshots(rows: DataFrame, state: tuple[str, ...] = STATE) -> DataFrame:
    """``id, last_scraped, scrape_id`` and the state of every snapshot, one row for each id and time.

    Of several rows the one of the greatest scrape run counts, then the first in the order of the state's columns, nulls last.
    Rows without a time are left out.
    """
    last = [x for c in state for x in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))]
    order = F.struct(F.col("scrape_id").isNull().alias("_no_run"), (-F.col("scrape_id")).alias("_run"), *last)
    best = rows.where("last_scraped IS NOT NULL").groupBy("id", "last_scraped").agg(F.min(order).alias("s"))
    return best.select("id", "last_scraped", (-F.col("s._run")).alias("scrape_id"), *(F.col(f"s.{c}").alias(c) for c in state))


def intervals(snaps: DataFrame, state: tuple[str, ...] = STATE) -> DataFrame:
    """One row for each run of equal states: ``id``, the state, ``valid_from``, ``valid_to`` and ``n_snapshots``.

    ``valid_to`` is the start of the listing's next row, null for its last.
    """
    order = Window.partitionBy("id").orderBy("last_scraped")
    now = F.struct(*state)
    places = snaps.withColumns({"_before": F.lag(now).over(order), "_place": F.row_number().over(order), "_all": F.count("*").over(Window.partitionBy("id"))})
    starts = places.where((F.col("_place") == 1) | ~now.eqNullSafe(F.col("_before")))
    following = F.coalesce(F.lead("_place").over(order), F.col("_all") + 1)
    return starts.select("id", *state, F.col("last_scraped").alias("valid_from"), F.lead("last_scraped").over(order).alias("valid_to"),
                         (following - F.col("_place")).cast("bigint").alias("n_snapshots"))


@dataclass
class HistoryTable:
    """Folder with the past states of all listings, dealt out to ``parts`` partitions by id."""

    root: str
    parts: int = 64

    def add(self, cleaned: DataFrame) -> None:
        """Take in the cleaned rows of a delivery, in any order of deliveries; adding one again changes nothing."""
        spark = cleaned.sparkSession
        part = F.pmod(F.xxhash64("id"), F.lit(self.parts)).cast("int")
        new = snapshots(cleaned).withColumn("part", part)
        write_partitioned(new, f"{self.root}/snapshots", ["part"], mode="append")
        # never more than ``parts`` numbers
        touched = [r.part for r in cleaned.where("last_scraped IS NOT NULL").select(part.alias("part")).distinct().collect()]
        known = spark.read.schema(new.schema).parquet(f"{self.root}/snapshots").where(F.col("part").isin(touched))
        write_partitioned(intervals(snapshots(known)).withColumn("part", part), f"{self.root}/history", ["part"])

    def read(self, spark: SparkSession) -> DataFrame:
        """All intervals."""
        return spark.read.parquet(f"{self.root}/history").drop("part")

    def states_on(self, wanted: DataFrame) -> DataFrame:
        """``wanted(id, at)`` with the state of each listing at that time; null where it was not yet known."""
        known = self.read(wanted.sparkSession)
        holds = (wanted["id"] == known["id"]) & (known["valid_from"] <= wanted["at"]) & (known["valid_to"].isNull() | (wanted["at"] < known["valid_to"]))
        return wanted.join(known, holds, "left").select(wanted["id"], wanted["at"], *STATE, "valid_from")

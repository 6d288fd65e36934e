"""What was known of a listing before a given day: earlier prices, its own and those of comparable listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMPARABLE_BY = ("market", "neighbourhood_cleansed", "room_type")


def price_moves(rows: DataFrame) -> DataFrame:
    """Snapshots of ``rows(id, last_scraped, price)`` whose price differs from the listing's snapshot before.

    A snapshot's price is the lowest of its rows.  Rows without a time or a price are left out, so a move across such a gap
    still shows.
    """
    snapshots = (rows.where("last_scraped IS NOT NULL AND price IS NOT NULL")
                 .groupBy("id", "last_scraped").agg(F.min("price").alias("price")))
    order = Window.partitionBy("id").orderBy("last_scraped")
    return (snapshots.withColumns({"previous_scraped": F.lag("last_scraped").over(order), "previous_price": F.lag("price").over(order)})
            .where("price != previous_price"))


def with_price_history(rows: DataFrame, days: int, comparable_by: tuple[str, ...] = COMPARABLE_BY) -> DataFrame:
    """``rows`` with ``previous_price``, ``n_comparable`` and ``comparable_price``, from strictly earlier days only.

    Comparable rows are those of other ids, equal in ``comparable_by`` and dated 1 to ``days`` days earlier.  They are
    counted as all rows of the group less the listing's own, from daily sums: a group costs one row a day in its
    window, however many listings it holds.  Rows without a date or with a NULL in ``comparable_by`` have none.
    """
    group = list(comparable_by)
    date = F.datediff(F.make_date("year", "month", "day"), F.lit("1970-01-01").cast("date"))
    rows = rows.withColumn("_date", date)
    dated = rows.where("_date IS NOT NULL")

    before = Window.partitionBy("id").orderBy("_date")
    previous = (dated.groupBy("id", "_date").agg(F.min("price").alias("_low"))
                .select("id", "_date", F.last("_low", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, -1)).alias("previous_price")))

    def recent(keys: list[str], prefix: str) -> dict:
        window = Window.partitionBy(*keys).orderBy("_date").rangeBetween(-days, -1)
        return {f"{prefix}_n": F.coalesce(F.sum("_n").over(window), F.lit(0)), f"{prefix}_sum": F.coalesce(F.sum("_sum").over(window), F.lit(0))}

    own = dated.dropna(subset=group).groupBy(*group, "id", "_date").agg(F.count("price").alias("_n"), F.sum("price").alias("_sum"))
    everyone = own.groupBy(*group, "_date").agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
    everyone = everyone.withColumns(recent(group, "_all")).drop("_n", "_sum")
    n = F.col("_all_n") - F.col("_own_n")
    price = (F.col("_all_sum") - F.col("_own_sum")).cast("double") / F.nullif(n, F.lit(0))
    comparable = (own.withColumns(recent([*group, "id"], "_own")).join(everyone, [*group, "_date"])
                  .select(*group, "id", "_date", n.alias("n_comparable"), price.alias("comparable_price")))
    return (rows.join(previous, ["id", "_date"], "left").join(comparable, [*group, "id", "_date"], "left")
            .select(*[rows[c] for c in rows.columns if c != "_date"], "previous_price",
                    F.coalesce("n_comparable", F.lit(0)).cast("bigint").alias("n_comparable"), "comparable_price"))

"""Listings near each other: the nearest comparable ones, and homes that are listed more than once.

Places are points on a sphere of radius 1.  A grid of cubes around it has no seams at the poles or the date line: whatever lies
within a cube's width of a point is in one of the 27 cubes around it.

Tables here grow with the listings, and compressed files make them look small to the planner.  Joins therefore ask for a
merge of sorted rows, so that no table is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.operators.components import connected_components
from lodgeline.session import stored

EARTH_M = 6_371_000.0
#: The widest cube holds the whole sphere; each level halves it, down to six metres.
WIDEST, LEVELS = 4.0, 23
#: Columns in which comparable listings are equal.
ALIKE = ("accommodates", "room_type")


def on_sphere(latitude: str = "latitude", longitude: str = "longitude") -> dict[str, Column]:
    """``x``, ``y`` and ``z`` of a place, from 0 to 2."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return {"x": F.cos(lat) * F.cos(lon) + 1, "y": F.cos(lat) * F.sin(lon) + 1, "z": F.sin(lat) + 1}


def cube(width: Column, shift: tuple[int, int, int] = (0, 0, 0)) -> Column:
    """The cube of a point, or the one so many cubes further on."""
    return F.struct(*((F.floor(F.col(c) / width) + by).alias(c) for c, by in zip("xyz", shift)))


def cubes_around(width: Column) -> Column:
    """The 27 cubes in which everything lies that is within ``width`` of a point."""
    steps = (-1, 0, 1)
    return F.array(*(cube(width, (i, j, k)) for i in steps for j in steps for k in steps))


def cubes_within(reach: float, width: float) -> Column:
    """The cubes that hold all places within ``reach`` of a point: up to eight, as ``width`` is more than twice the reach."""
    sides = {c: [F.floor((F.col(c) + by) / width).alias(c) for by in (-reach, reach)] for c in "xyz"}
    return F.array_distinct(F.array(*(F.struct(x, y, z) for x in sides["x"] for y in sides["y"] for z in sides["z"])))


def metres(a: str, b: str) -> Column:
    """Great-circle distance between the places of two structs with ``latitude`` and ``longitude``."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    half = F.sin((lat_b - lat_a) / 2) ** 2 + F.cos(lat_a) * F.cos(lat_b) * F.sin((F.radians(f"{b}.longitude") - F.radians(f"{a}.longitude")) / 2) ** 2
    return 2 * EARTH_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearest(places: DataFrame, k: int, alike: tuple[str, ...] = ALIKE) -> DataFrame:
    """``id, other, distance_m`` and ``price`` of the ``k`` nearest other rows of ``places`` with equal ``alike`` columns.

    ``places`` has distinct ids, latitude, longitude and price.  Distances are in whole metres, and ties go to the smaller id.

    The narrowest cube around a point that holds more than ``k`` candidates bounds how far the ``k``-th one can be, so a grid
    twice as wide finds all that matter in a single join: dense places search narrow cubes and lonely ones wide cubes.
    Of listings at the very same place only the first ``k + 1`` ids can be anyone's nearest, and only they are candidates.
    """
    at = stored(places.select("id", *alike, "latitude", "longitude", "price").withColumns(on_sphere()), "places")
    same_place = Window.partitionBy(*alike, "latitude", "longitude").orderBy("id")
    candidates = at.withColumn("_rank", F.row_number().over(same_place)).where(F.col("_rank") <= k + 1).drop("_rank")
    by_level = candidates.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))).withColumn("width", F.lit(WIDEST) / F.pow(F.lit(2.0), "level"))
    by_level = stored(by_level.withColumn("cube", cube(F.col("width"))), "cubes")
    full = by_level.groupBy(*alike, "level", "cube").agg(F.count("*").alias("n")).where(F.col("n") > k).drop("n")
    own = at.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(LEVELS - 1)))).withColumn("cube", cube(F.lit(WIDEST) / F.pow(F.lit(2.0), "level")))
    deepest = own.join(full.hint("merge"), [*alike, "level", "cube"], "left_semi").groupBy("id").agg((F.max("level") - 1).alias("level"))
    searching = at.join(deepest.hint("merge"), "id", "left").withColumn("level", F.coalesce("level", F.lit(0)))
    searching = searching.withColumn("cube", F.explode(cubes_around(F.lit(WIDEST) / F.pow(F.lit(2.0), "level"))))
    place = F.struct("latitude", "longitude")
    found = (searching.select("id", *alike, "level", "cube", place.alias("here"))
             .join(by_level.select(F.col("id").alias("other"), *alike, "level", "cube", "price", place.alias("there")).hint("merge"), [*alike, "level", "cube"])
             .where("id != other").select("id", "other", "price", F.round(metres("here", "there")).cast("bigint").alias("distance_m")))
    order = Window.partitionBy("id").orderBy("distance_m", "other")
    return found.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).drop("_rank")


def suggest_prices(rows: DataFrame, k: int = 10) -> DataFrame:
    """Each listing's newest usable row, with its comparables and the median of their prices.

    Usable rows have a time, room type, number of guests, price above zero and a place on Earth.  Columns ``id, last_scraped,
    price, comparable_ids`` (nearest first), ``farthest_m`` and ``suggested_price``; the last two are null without comparables.
    """
    usable = rows.where("""last_scraped IS NOT NULL AND room_type IS NOT NULL AND accommodates IS NOT NULL AND price > 0
                           AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180""")
    first = F.struct(-F.unix_micros("last_scraped"), "price", "latitude", "longitude", "accommodates", "room_type")
    newest = usable.groupBy("id").agg(F.min_by(F.struct("last_scraped", "price", "latitude", "longitude", *ALIKE), first).alias("_row")).select("id", "_row.*")
    newest = stored(newest, "newest")
    near = nearest(newest, k).groupBy("id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("distance_m", "other"))), lambda x: x["other"]).alias("comparable_ids"),
        F.max("distance_m").alias("farthest_m"), F.median(F.col("price").cast("double")).alias("suggested_price"))
    nobody = F.array().cast("array<bigint>")
    return newest.join(near.hint("merge"), "id", "left").select("id", "last_scraped", "price", F.coalesce("comparable_ids", nobody).alias("comparable_ids"), "farthest_m", "suggested_price")


def link_homes(rows: DataFrame, radius_m: float = 100.0, min_share: float = 0.5) -> DataFrame:
    """``id, home_id, n_ids``: ids that are one home, by place and name; ``home_id`` is the smallest of them.

    Two rows match within ``radius_m`` metres when ``min_share`` of the different words of both names stand in both, without
    regard to case.  Ids match when any of their rows do, and matches link further ids.  Rows without a name or a place match
    nothing.

    Rows are compared only where they share one of their rarest words in a cube that one lies in and the other reaches: names that have so many words in
    common can't differ in all of the rarest.  A place with very many listings is thereby split by their names.
    """
    words = F.array_sort(F.array_distinct(F.filter(F.split(F.lower("name"), r"[ \t\r\n]+"), lambda w: w != "")))
    named = rows.select("id", "latitude", "longitude", words.alias("words")).where("size(words) > 0 AND latitude IS NOT NULL AND longitude IS NOT NULL")
    named = stored(named.distinct(), "named-places")
    items = stored(named.groupBy("latitude", "longitude", "words").agg(F.min("id").alias("least")), "places")
    same = named.join(items, ["latitude", "longitude", "words"]).where("id != least").select(F.col("id").alias("a"), F.col("least").alias("b"))

    counts = items.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    sets = items.select("words").distinct()
    ranked = (sets.select("words", F.explode("words").alias("word")).join(counts, "word")
              .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked")))
    n_rarest = F.size("words") - F.ceil(F.size("words") * min_share).cast("int") + 1
    keyed = items.join(ranked, "words").select("least", "words", F.struct("latitude", "longitude").alias("place"), *(c.alias(name) for name, c in on_sphere().items()),
                                               F.explode(F.transform(F.slice("ranked", 1, n_rarest), lambda r: r["word"])).alias("word"))
    keyed = stored(keyed, "rare-words")
    reach = 1.000001 * radius_m / EARTH_M
    width = 4 * reach  # most places reach only one or two such cubes
    here = keyed.select("word", F.col("least").alias("a"), F.col("words").alias("words_a"), F.col("place").alias("here"), F.explode(cubes_within(reach, width)).alias("cube"))
    there = keyed.select("word", F.col("least").alias("b"), F.col("words").alias("words_b"), F.col("place").alias("there"), cube(F.lit(width)).alias("cube"))
    alike = F.size(F.array_intersect("words_a", "words_b")) >= min_share * F.size(F.array_union("words_a", "words_b"))
    matches = here.join(there, ["word", "cube"]).where("a < b").where(alike & (metres("here", "there") <= radius_m)).select("a", "b")

    homes = connected_components(same.union(matches))
    found = rows.select("id").distinct().join(homes, F.col("id") == F.col("node"), "left").select("id", F.coalesce("component", "id").alias("home_id"))
    found = stored(found, "homes")
    return found.join(found.groupBy("home_id").agg(F.count("*").alias("n_ids")), "home_id").select("id", "home_id", "n_ids")

"""Mix sources to target weights by capped water-filling.

Every source has a weight.  Targets share out the total in proportion to the weights, but no source gives more than
``max_epochs`` times what it has: such sources are clamped, and their excess goes to the others by weight, until
none is above.  A source with target 2.4 times its size is taken twice as a whole, plus a seeded 0.4 of its documents.

Everything is built from DataFrame functions.  Of a source, only sums per hash bucket meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from lodgeline.llm.common import free_name, stored
from lodgeline.operators.ranking import dense_position

#: Slices of a source among which a fraction of it is chosen.
BUCKETS = 4096


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    words = F.split(F.coalesce(F.col(text), F.lit("")), "[ \t\n\\x0B\f\r]+")
    return F.size(F.array_remove(words, "")).cast("bigint")


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """``source, weight`` for the distinct values of a one-column table, in code point order, null last."""
    order = [F.col("source").isNull(), F.col("source")]
    ranked = dense_position(sources.toDF("source").distinct(), order)
    return ranked.select("source", F.element_at(F.array(*map(F.lit, cycle)), (F.col("position") % len(cycle) + 1).cast("int")).cast("double").alias("weight"))


def fill_targets(sources: DataFrame, max_epochs: int = 3) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size, weight``; the targets' sum is that of the sizes.

    Missing and negative weights count as 0.  If only sources of weight 0 could take more, the sum stays below.
    """
    sources = stored(sources.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))), "sources")
    cap, level, rising = F.col("source_size") * F.lit(float(max_epochs)), 0.0, True
    while rising:
        full = cap <= F.col("weight") * F.lit(level)
        total, used, weight = sources.agg(F.sum("source_size"), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        now = ((total or 0) - (used or 0.0)) / weight if weight else level
        level, rising = max(level, now), now > level * (1 + 1e-12)
    return sources.select("source", "source_size", F.least(cap, F.col("weight") * F.lit(level)).alias("target"))


def _bucket(doc_id: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id)), F.lit(BUCKETS))


def plan_mix(sizes: DataFrame, weights: DataFrame, max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """One row per source: ``source, source_size, target, whole, cut, swapped``.

    ``sizes`` has ``doc_id, source, size``, ``weights`` has ``source, weight``.  Each document is taken ``whole``
    times, and once more if its seeded bucket is below ``cut``; for the bucket ``swapped`` it is the other way round.
    """
    buckets = stored(sizes.groupBy("source", _bucket("doc_id", seed).alias("bucket")).agg(F.sum("size").alias("size")), "buckets")
    named = weights.select(F.col("source").alias("named"), "weight")
    totals = buckets.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = fill_targets(totals.join(named, F.col("source").eqNullSafe(F.col("named")), "left").drop("named"), max_epochs)
    rate = F.col("target") / F.greatest("source_size", F.lit(1))
    targets = stored(targets.withColumn("whole", F.floor(rate + 1e-9)).withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))), "targets")
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    slices = buckets.select(F.col("source").alias("named"), "bucket", "size", upto.alias("upto"))
    dealt = targets.join(slices, F.col("source").eqNullSafe(F.col("named"))).where("size > 0").withColumn("taken", F.col("upto") - F.col("size") / 2 < F.col("rest"))
    cuts = dealt.groupBy("named", "rest").agg(F.max(F.when(F.col("taken"), F.col("bucket"))).alias("cut"), F.coalesce(F.sum(F.when(F.col("taken"), F.col("size"))), F.lit(0)).alias("sum"))
    cuts = cuts.select(F.col("named").alias("of"), "cut", (F.col("rest") - F.col("sum")).alias("gap"))
    # one bucket more or less, where that comes closer: a source of few documents would miss its target otherwise
    off = F.abs(F.col("gap") - F.when(F.col("taken"), -F.col("size")).otherwise(F.col("size")))
    swaps = dealt.join(cuts, F.col("named").eqNullSafe(F.col("of"))).groupBy("of", "cut", "gap").agg(F.min(F.struct(off.alias("off"), "bucket")).alias("best"))
    swaps = swaps.select("of", "cut", F.when(F.col("best.off") < F.abs("gap"), F.col("best.bucket")).alias("swapped"))
    return stored(targets.join(swaps, F.col("source").eqNullSafe(F.col("of")), "left")
                  .select("source", "source_size", "target", "whole", (F.coalesce("cut", F.lit(-1)) + 1).alias("cut"), F.coalesce("swapped", F.lit(-1)).alias("swapped")), "mix")


def _with_copies(docs: DataFrame, plan: DataFrame, doc_id: str, source: str, seed: int) -> tuple[DataFrame, dict[str, str]]:
    names = {c: free_name(docs, f"mix_{c}") for c in [*plan.columns, "copies"]}
    plan = plan.withColumnsRenamed(names)
    bucket = _bucket(doc_id, seed)
    copies = F.col(names["whole"]) + ((bucket < F.col(names["cut"])) != (bucket == F.col(names["swapped"]))).cast("bigint")
    return docs.join(plan, F.col(source).eqNullSafe(F.col(names["source"]))).withColumn(names["copies"], copies), names


def mix_report(docs: DataFrame, cycle: tuple[float, ...], max_epochs: int = 3, doc_id: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0) -> DataFrame:
    """Per row of ``docs``: ``doc_id, size, source_size, target, taken``, sizes in words.

    The weights of ``cycle`` go to the sources in code point order, again and again.  Null texts have size 0, a null
    source is a source.  Rows of one id, and rows without id, are taken together.  Reruns give the same rows.
    """
    sizes = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size")), "sizes")
    plan = plan_mix(sizes, cyclic_weights(sizes.select("source"), cycle), max_epochs, seed)
    rows, names = _with_copies(sizes, plan, "doc_id", "source", seed)
    return rows.select("doc_id", "size", F.col(names["source_size"]).alias("source_size"), F.col(names["target"]).alias("target"), (F.col("size") * F.col(names["copies"])).alias("taken"))


def mix(docs: DataFrame, cycle: tuple[float, ...], max_epochs: int = 3, doc_id: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0) -> DataFrame:
    """The mixed corpus: rows of ``docs`` as often as ``mix_report`` takes them, columns unchanged."""
    sizes = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size")), "sizes")
    plan = plan_mix(sizes, cyclic_weights(sizes.select("source"), cycle), max_epochs, seed)
    rows, names = _with_copies(docs, plan, doc_id, source, seed)
    again = F.explode(F.array_repeat(F.lit(1), F.col(names["copies"]).cast("int"))).alias(free_name(docs, "copy"))
    return rows.select(*docs.columns, again).select(*docs.columns)

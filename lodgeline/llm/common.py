"""Helpers shared by the operators: intermediate tables and column names that cannot clash."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from types import ModuleType

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.session import stored


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def dealt_pairs(keyed: DataFrame, tile: int) -> DataFrame:
    """Rows ``key, item`` such that any two items that share a key in ``keyed(key, item)`` share a key of the result too.

    Keys of a single item are left out.  The items of a key with more than ``tile`` of them are cut into tiles, and every pair of
    tiles gets a key of its own, so that many tasks share the work.
    """
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / tile).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda j: F.struct(F.least("own", j).alias("x"), F.greatest("own", j).alias("y")))
    return (keyed.join(shared.hint("merge"), "key").withColumn("tiles", tiles).withColumn("own", F.pmod(F.xxhash64("item"), "tiles").cast("int"))
            .select("key", "item", F.explode(others).alias("pair")).select(F.xxhash64("key", "pair.x", "pair.y").alias("key"), "item"))


def joined_digests(rows: DataFrame, key: str, order: str, text: str, separator: str) -> DataFrame:
    """``key, digest``: SHA-256 of each key's texts in their ``order``, with ``separator`` between them.

    Texts stream through the digest, so a key with very many of them needs no more memory than others.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, digest = None, None
        for batch in batches:
            done = []
            for name, part in zip(batch[key].tolist(), batch[text]):
                if digest and name == now:
                    digest.update(separator.encode())
                else:
                    if digest:
                        done.append((now, digest.hexdigest()))
                    now, digest = name, hashlib.sha256()
                digest.update(part.encode())
            yield pd.DataFrame(done, columns=["key", "digest"])
        if digest:
            yield pd.DataFrame([(now, digest.hexdigest())], columns=["key", "digest"])

    ordered = rows.select(key, order, text).repartition(key).sortWithinPartitions(key, order).select(key, text)
    return ordered.mapInPandas(digests, f"key {rows.schema[key].dataType.simpleString()}, digest string").withColumnRenamed("key", key)


def worker_state() -> dict:
    """A dictionary that lives as long as the Python process; a worker of Spark runs many tasks one after another."""
    name = "lodgeline_worker_state"
    return vars(sys.modules.setdefault(name, ModuleType(name)))

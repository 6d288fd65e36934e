"""Passages that repeat across documents, found by MinHash of their paragraphs.

A paragraph is a sentence or line, wherever it stands, so that a passage pasted into the middle of other text still shares most of
its paragraphs with other copies.  One of fewer than ``LEAST_WORDS`` words takes in the words after it, so that lists and verse count
too, and are cut alike whatever stands before them.  Equal paragraphs are merged first.  The different ones are
banded by the smallest hashes of their five-word shingles: ``BANDS`` bands of ``ROWS`` hashes find 95 % of the pairs of similarity 0.8
and 99 % of those of 0.9.  Paragraphs that share a band are compared by exact Jaccard similarity, linked ones form components, and
runs of repeated paragraphs that are long enough are reported for removal.

Passages may also start and end within sentences, or have none.  So stretches of as many words as a run needs are compared word for
word too.  Their hashes choose which: the smallest of every ``WITHIN`` neighbours, so that every copy of a passage that is
``WITHIN - 1`` words longer than a stretch has one in common.  Such a run may miss up to ``WITHIN - 1`` words at either end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.llm.common import dealt_pairs, stored
from lodgeline.operators.components import connected_components

LEAST_WORDS, SHINGLE, SIMILARITY = 6, 5, 0.8
BANDS, ROWS = 3, 2
#: Different paragraphs of one band key that a single task compares.
TILE = 5_000
#: Words that a run of repeated paragraphs must have, and words between two paragraphs of a run.
LEAST_RUN, GAP = 34, 12
#: Neighbouring stretches of which at least one is compared.
WITHIN = 18
#: Words after which a sentence is also cut, behind words that their hash chooses, so that copies are cut alike.
LONG = 24
#: What each byte is: 0 part of a word, 1 such a part that ends a sentence, 2 white space, 3 the end of a line.
_KINDS = bytes(3 if c == 10 else 2 if c in b" \t\r\x0b\x0c" else int(c in b".!?") for c in range(256))
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint64)
#: Odd numbers; multiplying by each gives another order of the shingles.
_FACTORS = np.random.default_rng(5).integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def paragraphs(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words of each paragraph, and the 64-bit hashes of all shingles by their first word."""
    raw = (text or "").encode().lower()
    words = raw.split()
    n = len(words)
    if n < LEAST_WORDS:
        return (np.empty(0, np.int64),) * 3
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, n)
    kinds = np.frombuffer((raw + b"\n").translate(_KINDS), np.uint8)
    white = kinds > 1
    last_chars = np.flatnonzero(white[1:] > white[:-1])
    ends = kinds[last_chars] == 1
    marks = np.append([0, 0, 0], ends)
    ends &= marks[:-3] + marks[1:-2] + marks[2:-1] == 0  # where nearly every word ends so, it marks no sentences
    lasts = np.searchsorted(last_chars, np.flatnonzero(kinds == 3)) - 1
    ends[lasts[lasts >= 0]] = True
    since = np.arange(n) - np.maximum.accumulate(np.where(ends, np.arange(n), 0))
    ends |= (since >= LONG) & (hashes % np.uint64(16) == 0)
    stops = np.flatnonzero(ends) + 1
    starts = np.append(0, stops[:-1])  # the text's last word always ends a line
    shingles = sum((hashes[i : n - SHINGLE + 1 + i] + np.uint64(i + 1)) * _MIX[i] for i in range(SHINGLE))
    shingles = (shingles ^ (shingles >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    shingles ^= shingles >> np.uint64(32)
    return np.minimum(starts, n - LEAST_WORDS), np.maximum(stops - starts, LEAST_WORDS), shingles


def _slide(pick: np.ufunc, values: np.ndarray, n: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``n`` neighbours."""
    width = 1
    while 2 * width <= n:
        values, width = pick(values[:-width], values[width:]), 2 * width
    return pick(values[: len(values) - n + width], values[n - width :]) if n > width else values


def stretches(shingles: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the chosen stretches of ``size`` words."""
    n = size - SHINGLE + 1
    if len(shingles) < n + WITHIN - 1:
        return (np.empty(0, np.int64),) * 2
    sums = np.append(np.uint64(0), np.cumsum(shingles))
    hashes = (sums[n:] - sums[:-n]) * _FACTORS[0]
    hashes = (hashes ^ (hashes >> np.uint64(32))).view(np.int64)
    edge = np.full(WITHIN - 1, np.iinfo(np.int64).min)
    least = np.concatenate([edge, _slide(np.minimum, hashes, WITHIN), edge])
    chosen = np.flatnonzero(_slide(np.maximum, least, WITHIN) == hashes)
    return chosen, hashes[chosen]


def signatures(starts: np.ndarray, sizes: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each paragraph's shingles, and its band keys as one row."""
    edges = np.column_stack([starts, starts + sizes - SHINGLE + 1]).ravel()
    padded = np.append(shingles, np.uint64(0))  # the last paragraph may end with the text
    content = np.add.reduceat(padded * padded, edges)[::2]
    least = [np.minimum.reduceat((padded ^ (padded >> np.uint64(31))) * factor, edges)[::2] for factor in _FACTORS]
    keys = [sum(least[band * ROWS + row] * _MIX[row] for row in range(ROWS)) + np.uint64(band) for band in range(BANDS)]
    return content.view(np.int64), np.column_stack(keys).view(np.int64)


def _links(rows: Iterator[tuple[int, int, bytes]]) -> Iterator[tuple[int, int]]:
    """Links that join the similar paragraphs of each key into groups; ``rows`` are sorted by key.

    Each is compared with the members of every earlier group until one is alike, so a large group of copies costs about one
    comparison a member, and no paragraph that is like any other stays outside its group.
    """
    last, groups = None, []
    for key, content, shingles in rows:
        if key != last:
            last, groups = key, []
        own = set(np.frombuffer(shingles, "<u4").tolist())
        home = None
        for group in groups:
            other = next((other for other, known in group if _alike(own, known)), None)
            if other is None:
                continue
            yield content, other
            if home is None:
                home = group
            else:
                home += group
                group.clear()
        if home is None:
            groups.append(home := [])
        home.append((content, own))


def _alike(own: set[int], known: set[int]) -> bool:
    if SIMILARITY * len(own) > len(known) or SIMILARITY * len(known) > len(own):
        return False
    both = len(own & known)
    return both >= SIMILARITY * (len(own) + len(known) - both)


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_run: int = LEAST_RUN) -> DataFrame:
    """``doc_id, first_word, n_words, component_id``: runs of at least ``least_run`` words that other documents have too.

    ``component_id`` names the group of alike paragraphs that the run starts with, short ones aside; that of
    a run without paragraphs names its stretch of smallest hash.  Words stand between ASCII white space, from 0.
    Null and empty texts give no rows.  Rows equal in id count as one document, rows without id are left out.
    """
    bands = [f"band{i}" for i in range(BANDS)]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 500):
                out = []
                for name, body in zip(rows["doc_id"].iloc[at : at + 500], rows["text"].iloc[at : at + 500]):
                    starts, sizes, shingles = paragraphs(body)
                    if len(starts):
                        content, keys = signatures(starts, sizes, shingles)
                        low = shingles.astype("<u4").tobytes()
                        parts = [low[4 * a : 4 * b] for a, b in zip(starts.tolist(), (starts + sizes - SHINGLE + 1).tolist())]
                        out.append(pd.DataFrame({"doc_id": name, "first_word": starts, "n_words": sizes, "content": content, "verbatim": False} | dict(zip(bands, keys.T)) | {"shingles": parts}))
                        starts, content = stretches(shingles, max(SHINGLE, least_run))
                        if len(starts):
                            out.append(pd.DataFrame({"doc_id": name, "first_word": starts, "n_words": max(SHINGLE, least_run), "content": content, "verbatim": True} | dict.fromkeys(bands, 0) | {"shingles": None}))
                if out:
                    yield pd.concat(out)

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    numbers = ["doc_id", "first_word", "n_words", "content", *bands]
    found = stored(rows.mapInPandas(find, ", ".join(f"{name} bigint" for name in numbers) + ", shingles binary, verbatim boolean"), "paragraphs")
    different = found.where("NOT verbatim").groupBy("content").agg(*(F.max(band).alias(band) for band in bands))
    pairs = stored(dealt_pairs(different.select(F.explode(F.array(*bands)).alias("key"), F.col("content").alias("item")), TILE), "candidates")
    wanted = found.join(pairs.select(F.col("item").alias("content")).distinct(), "content", "left_semi").groupBy("content").agg(F.first("shingles").alias("shingles"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links = _links(row for batch in batches for row in zip(batch["key"], batch["item"], batch["shingles"]))
        while some := list(islice(links, 10_000)):
            yield pd.DataFrame(some, columns=["a", "b"])

    alike = pairs.join(wanted, F.col("item") == F.col("content")).select("key", "item", "shingles").repartition("key").sortWithinPartitions("key", "item")
    groups = connected_components(alike.mapInPandas(compare, "a bigint, b bigint"))
    spread = found.groupBy("content").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    named = spread.join(groups, F.col("content") == F.col("node"), "left").where("low < high OR node IS NOT NULL").select("content", "low", "high", F.coalesce("component", "content").alias("component_id"))
    shared = named.groupBy("component_id").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high").select("component_id")
    repeated = stored(named.join(shared, "component_id").select("content", "component_id").distinct(), "repeated")
    first = F.struct("verbatim", F.col("n_words") == LEAST_WORDS, F.when(F.col("verbatim"), F.col("content")).otherwise(F.col("first_word")))  # short pieces at the run's edge may hold words around it
    along = Window.partitionBy("doc_id").orderBy("first_word", "n_words", "content")
    apart = F.col("first_word") - F.max(F.col("first_word") + F.col("n_words")).over(along.rowsBetween(Window.unboundedPreceding, -1)) > GAP
    runs = (found.select("doc_id", "first_word", "n_words", "content", "verbatim").join(repeated, "content").distinct()
            .withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("run", F.sum("apart").over(along)))
    return (runs.groupBy("doc_id", "run")
            .agg(F.min("first_word").alias("first_word"), F.max(F.col("first_word") + F.col("n_words")).alias("end"), F.min_by("component_id", first).alias("component_id"))
            .select("doc_id", "first_word", (F.col("end") - F.col("first_word")).alias("n_words"), "component_id").where(F.col("n_words") >= least_run))

"""Near-duplicate documents by SimHash: fingerprints that differ in few bits belong together.

Pairs are found in three steps.  Fingerprints are cut into blocks, and any two within ``max_bits`` agree on all
but ``max_bits`` blocks, so equal blocks propose pairs without comparing everything with everything.  A table of
Hamming distances from each fingerprint to a set of reference fingerprints (pivots) then discards proposals: two
fingerprints within ``max_bits`` of each other differ by no more than that in their distance to any pivot.  The
few that survive are compared bit by bit.

Within a block key only links that join two groups are given out, so a large group of near copies costs as many
rows as it has members.  Keys shared by more than ``TILE`` fingerprints are dealt out as pairs of tiles to many
tasks; all pairs are still judged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.common import dealt_pairs, free_name, stored
from lodgeline.operators.components import connected_components

BITS = 64
#: Fingerprints of one key that a single task compares with each other.
TILE = 20_000
#: Proposals that a fingerprint may expect from unrelated ones before a finer cut into blocks is chosen.
CHANCE = 4
#: Reference fingerprints of the distance table, in unsigned form.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 12, dtype=np.uint64)
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_AT = (np.arange(8) * 256).astype(np.int64)


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """Signed 64-bit SimHash of a text: words between ASCII white space, A-Z lower-cased, shingles with repeats.

    A text of fewer words than a shingle has one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    k = min(words_per_shingle, len(words))
    line, sizes = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    spans = map(slice, (ends - sizes)[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    hashes = b"".join(map(xxhash.xxh64_digest, map(line.__getitem__, spans), repeat(42)))
    # digests are big-endian: count each byte value per place, then add up the bits of the values
    each = np.frombuffer(hashes, np.uint8).reshape(-1, 8) + _BYTE_AT
    ones = np.einsum("pv,vb->pb", np.bincount(each.ravel(), minlength=2048).reshape(8, 256), _BYTE_BITS)
    return int(np.packbits(2 * ones.ravel() > len(each)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, text: str, name: str, words_per_shingle: int = 5) -> DataFrame:
    """``docs`` with the SimHash of column ``text`` in a new bigint column ``name``."""
    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return docs.withColumn(name, simhash(F.col(text)))


def _blocks(n: int, max_bits: int) -> list[int]:
    """Bit masks such that fingerprints within ``max_bits`` agree under at least one; finer cuts for larger ``n``."""
    for cut in range(max_bits + 1, BITS + 1):
        edges = [BITS * i // cut for i in range(cut + 1)]
        blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
        masks = [sum(chosen) for chosen in combinations(blocks, cut - max_bits)]
        if sum(n / 2.0 ** mask.bit_count() for mask in masks) <= CHANCE or len(masks) > 400:
            break
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _joining_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints under each key into groups; ``keys`` is sorted.

    Rows are compared with the next row of their key, then the one after it and so on; rows that a link has
    already joined are not compared again.
    """
    table = [np.bitwise_count(prints ^ pivot).astype(np.int16) for pivot in PIVOTS]
    group = np.arange(len(prints))
    found, here, step = [], np.arange(len(prints)), 0
    while len(here):
        step += 1
        here = here[here + step < len(prints)]
        here = here[keys[here] == keys[here + step]]
        left = here[group[here] != group[here + step]]
        for distances in table:
            left = left[np.abs(distances[left] - distances[left + step]) <= max_bits]
        left = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= max_bits]
        for i in left.tolist():
            a, b = i, i + step
            while group[a] != a:
                a = group[a]
            while group[b] != b:
                b = group[b]
            if a != b:
                group[max(a, b)] = min(a, b)
                found.append((i, i + step))
        if len(left):
            while (up := group[group]).tobytes() != group.tobytes():
                group = up
    i, j = np.array(found, np.int64).reshape(-1, 2).T
    return prints[i], prints[j]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``max_bits`` of each other, directly or through others.

    ``prints`` has one bigint column of distinct fingerprints.
    """
    value = prints.columns[0]
    masks = _blocks(prints.count(), max_bits)
    pairs = F.explode(F.array(*(F.struct(F.lit(i).alias("cut"), F.col(value).bitwiseAND(F.lit(mask)).alias("bits")) for i, mask in enumerate(masks))))
    keyed = prints.select(F.col(value).alias("item"), pairs.alias("key")).select("item", F.xxhash64("key.cut", "key.bits").alias("key"))
    dealt = dealt_pairs(keyed, TILE).select("key", F.col("item").alias("print"))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            rows = pd.concat(parts).sort_values(["key", "print"], kind="stable").drop_duplicates()
            a, b = _joining_links(rows["key"].to_numpy(), rows["print"].to_numpy().view(np.uint64), max_bits)
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.repartition("key").mapInPandas(links, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 5, max_bits: int = 4) -> DataFrame:
    """Fingerprint and group of every row of ``docs``: columns ``doc_id, fingerprint, component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; ``component_id`` is the smallest
    id that links lead to, the row's own included.  Null and empty texts have fingerprint 0 and are linked like
    any other.  Repeated rows each give a row.  Null ids never name a group, unless it has no other.
    """
    ids = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = stored(with_fingerprint(ids, "text", "fingerprint", words_per_shingle).drop("text"), "fingerprints")
    return rows.join(_groups(rows, max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def _groups(rows: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint, component_id`` for every distinct fingerprint of ``rows(doc_id, fingerprint)``."""
    least = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "fingerprints")
    linked = stored(connected_components(fingerprint_links(least.select("fingerprint"), max_bits)), "components")
    named = least.join(linked, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component"))
    names = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return named.join(names, "component").select("fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 5, max_bits: int = 4) -> DataFrame:
    """Rows of ``docs`` without those that repeat another document: of each group the smallest id stays.

    All columns are kept as they are.  Repeated rows of the document that stays all stay.  Rows without an id stay.
    """
    found = near_duplicates(docs, doc_id, text, words_per_shingle, max_bits)
    name = free_name(docs, "dropped_id")
    dropped = stored(found.where("doc_id != component_id").select(F.col("doc_id").alias(name)).distinct(), "dropped")
    return docs.join(dropped, docs[doc_id] == dropped[name], "left_anti")

"""Near-duplicate documents by MinHash: documents whose sets of word shingles are alike belong together.

Every set gets a signature of ``POSITIONS`` values with ``VALUE_BITS`` bits each; two sets agree at a position with a
probability equal to their Jaccard similarity.  Signatures are joined by the pigeonhole principle: cut into chunks
of ``CHUNK`` positions, two signatures that differ at ``MAX_APART`` positions or fewer have a chunk with one
difference at most.  Every signature therefore enumerates its chunks with each single position left out, and equal
keys bring together all pairs within that distance.

At a similarity of 0.8 the expected distance is 6.4, and one pair in 7,000 lies beyond ``MAX_APART``; alike pairs lie
closer.  What the signatures join is only a proposal: inside each proposed group the full sets decide.  No step gives
out all pairs of a group, only links that join its members, and large groups are dealt out to many tasks.  Joins merge
sorted rows: tables of hashes look small to the planner, but many rows of them don't fit the driver, as a broadcast asks.
Only the ids of proposed groups are sent to all tasks, while there are ``MOST_SENT`` or fewer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.common import dealt_pairs, stored
from lodgeline.operators.components import connected_components

POSITIONS, VALUE_BITS, CHUNK = 32, 16, 4
#: Every pair of signatures that differ at so many positions or fewer is compared.
MAX_APART = 2 * POSITIONS // CHUNK - 1
#: Signatures, and full sets, of one group that a single task compares with each other.
SIGNATURE_TILE, SET_TILE = 20_000, 1_000
#: Ids of documents that are sent to every task; a table of more is merged with the sorted documents.
MOST_SENT = 1_000_000
#: Shingles hashed at once, which bounds the memory for a very long text.
BLOCK = 1 << 14

_MULTIPLIERS, _MASKS = np.random.default_rng(3).integers(0, 2**64, (2, POSITIONS, 1), dtype=np.uint64)
_MULTIPLIERS |= np.uint64(1)
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def shingle_set(text: str | None, words_per_shingle: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text: words between ASCII white space, A-Z lower-cased.

    A text of fewer words than a shingle has its whole sequence as one; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    k = min(words_per_shingle, len(words))
    joined = np.full(max(len(words) - k + 1, 0) if k else 0, k, np.uint64)
    for i in range(k):
        joined = joined * _STEP + hashes[i : len(words) - k + 1 + i]
    joined ^= joined >> np.uint64(32)
    return np.unique(joined * _MIX)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low bits of each position's least hash over a set that isn't empty."""
    least = np.full(POSITIONS, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), BLOCK):
        np.minimum(least, ((shingles[start : start + BLOCK] ^ _MASKS) * _MULTIPLIERS).min(axis=1), out=least)
    return least.astype(np.uint16)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """For every signature, its chunks with one position left out, each as a number that also names chunk and position."""
    chunks = signatures.astype(np.int64).reshape(len(signatures), -1, CHUNK)
    keys = []
    for left_out in range(CHUNK):
        key = np.arange(chunks.shape[1]) * CHUNK + left_out
        for at in set(range(CHUNK)) - {left_out}:
            key = key << VALUE_BITS | chunks[:, :, at]
        keys.append(key)
    return np.concatenate(keys, axis=1)


def joining_links(keys: np.ndarray, signatures: np.ndarray, alike: Callable[[int, int], bool] | None = None) -> list[tuple[int, int]]:
    """Pairs of rows that join all rows of a key within ``MAX_APART`` of each other, directly or through others.

    ``keys`` is sorted.  With ``alike`` it has the last word on each pair.  Every pair of a key is judged, except where
    earlier links have joined its rows already.
    """
    group = np.arange(len(keys))
    links, here, step = [], np.arange(len(keys)), 0

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    while len(here):
        step += 1
        here = here[here + step < len(keys)]
        here = here[keys[here] == keys[here + step]]
        apart = here[group[here] != group[here + step]]
        apart = apart[np.count_nonzero(signatures[apart] != signatures[apart + step], axis=1) <= MAX_APART]
        for i in apart.tolist():
            a, b = root(i), root(i + step)
            if a != b and (alike is None or alike(i, i + step)):
                group[max(a, b)] = min(a, b)
                links.append((i, i + step))
        while len(apart) and (group[group] != group).any():
            group = group[group]
    return links


def whole_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, sorted by ``key``, in frames that hold all rows of their keys."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        last = batch["key"].to_numpy() == batch["key"].iloc[-1] if len(batch) else np.zeros(0, bool)
        if kept and len(batch) and batch["key"].iloc[0] != kept[-1]["key"].iloc[-1] or not last.all():
            yield pd.concat([*kept, batch[~last]])
            kept = []
        if last.any():
            kept.append(batch[last])
    if kept:
        yield pd.concat(kept)


def _signed(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """``doc_id, n_shingles, digest, signature`` of ``docs(doc_id, text)``; equal sets have equal digests."""
    @F.pandas_udf("n_shingles bigint, digest binary, signature binary")
    def sign(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(text, words_per_shingle) for text in texts]
        return pd.DataFrame({"n_shingles": [len(s) for s in sets], "digest": [xxhash.xxh128_digest(s) for s in sets],
                             "signature": [signature(s).tobytes() if len(s) else None for s in sets]})

    return docs.withColumn("signed", sign("text")).select("doc_id", "signed.*")


def _proposed(distinct: DataFrame) -> DataFrame:
    """Links ``a, b`` between the items of ``distinct(item, signature)`` whose signatures lie within ``MAX_APART``."""
    @F.pandas_udf("array<bigint>")
    def keys_of(signatures: pd.Series) -> pd.Series:
        return pd.Series(list(chunk_keys(np.frombuffer(b"".join(signatures), np.uint16).reshape(-1, POSITIONS))))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_keys(batches):
            signatures = np.frombuffer(b"".join(rows["signature"]), np.uint16).reshape(-1, POSITIONS)
            found = np.array(joining_links(rows["key"].to_numpy(), signatures), np.int64).reshape(-1, 2)
            items = rows["item"].to_numpy()
            yield pd.DataFrame({"a": items[found[:, 0]], "b": items[found[:, 1]]})

    dealt = dealt_pairs(distinct.select("item", F.explode(keys_of("signature")).alias("key")), SIGNATURE_TILE)
    return (dealt.join(distinct.hint("merge"), "item").select("key", "item", "signature").repartition("key").sortWithinPartitions("key", "item")
            .mapInPandas(links, "a bigint, b bigint"))


def _confirmed(docs: DataFrame, groups: DataFrame, words_per_shingle: int, min_percent: int) -> DataFrame:
    """Links ``a, b`` that join what is truly alike within the proposed ``groups(node, component)`` of ``docs(doc_id, text)``."""
    @F.pandas_udf("array<bigint>")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(text, words_per_shingle).view(np.int64) for text in texts])

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_keys(batches):
            sets = [np.asarray(s).view(np.uint64) for s in rows["shingles"]]

            def alike(i: int, j: int) -> bool:
                few, many = sorted((sets[i], sets[j]), key=len)
                if 100 * len(few) < min_percent * len(many):
                    return False
                at = np.searchsorted(many, few)
                shared = np.count_nonzero(many[np.minimum(at, len(many) - 1)] == few)
                return 100 * shared >= min_percent * (len(few) + len(many) - shared)

            signatures = np.stack([signature(s) for s in sets])
            found = np.array(joining_links(rows["key"].to_numpy(), signatures, alike), np.int64).reshape(-1, 2)
            items = rows["item"].to_numpy()
            yield pd.DataFrame({"a": items[found[:, 0]], "b": items[found[:, 1]]})

    # few ids go to all tasks, which then shuffle only the texts of these documents
    how = "broadcast" if groups.count() <= MOST_SENT else "merge"
    texts = docs.join(groups.select(F.col("node").alias("doc_id")).hint(how), "doc_id", "left_semi").distinct()
    sets = texts.select(F.col("doc_id").alias("item"), hashes("text").alias("shingles")).where("size(shingles) > 0")
    dealt = dealt_pairs(groups.select(F.col("component").alias("key"), F.col("node").alias("item")), SET_TILE)
    return (dealt.join(sets.hint("merge"), "item").select("key", "item", "shingles").repartition("key").sortWithinPartitions("key", "item")
            .mapInPandas(links, "a bigint, b bigint"))


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 5, min_percent: int = 80) -> DataFrame:
    """Group of every row of ``docs``: columns ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when the shingles that both have make up ``min_percent`` % or more of those that either has, which
    should be 80 or more (see above).  ``component_id`` is the smallest id that links lead to, the row's own included;
    ``kept`` marks the rows of that id.

    Null, empty and blank texts have no shingles and are linked with nothing.  Repeated rows each give a row.  Ids name
    documents: texts that share an id may end up in one group.  Rows without an id have neither a group nor a verdict.
    No rows for an empty table.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    signed = stored(_signed(rows, words_per_shingle), "signatures")
    # of equal sets only one is compared; its id stands for all
    equal = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("item"), F.any_value("signature").alias("signature"))
    distinct = stored(equal.where("item IS NOT NULL"), "signatures")
    proposed = stored(connected_components(_proposed(distinct.select("item", "signature").dropDuplicates(["item"]))), "proposed")
    named = stored(connected_components(_confirmed(rows, proposed, words_per_shingle, min_percent)), "components")
    groups = distinct.join(named.hint("merge"), F.col("item") == F.col("node"), "left").select("digest", F.coalesce("component", "item").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    found = signed.join(groups.hint("merge"), "digest", "left").select("doc_id", "n_shingles", component)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))

"""Remove byte strings of a fixed length that occur more than once in a corpus, exactly and anywhere.

Every window of ``length`` bytes has an anchor: of the ``PIECE``-byte strings in it, the first with the smallest hash.  Equal windows
have equal anchors, so only places with the same anchor need comparing, and there are few of them: about two for every
``length - PIECE`` bytes.  All windows of one anchor together are its context.

Anchors that occur once rule out their windows.  Where all contexts of an anchor are equal, all its windows are repeated.  Only for
the rest, at the edges of repeated passages, are the contexts' bytes brought together, and their windows compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.common import stored, worker_state

PIECE = 64
#: Bytes that are hashed at once; longer texts are read in overlapping parts.
PART = 1 << 22
_BYTE = np.random.default_rng(3).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to ``n``; kept between tasks."""
    known = worker_state().get("powers")
    if known is None or len(known[0]) < n:
        size = 1 << max(16, int(n).bit_length())
        known = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            known.append(np.multiply.accumulate(steps))
        worker_state()["powers"] = known
    return known[0], known[1]


class _Hashes:
    """Hashes of any substring of some bytes, from sums over its start."""

    def __init__(self, data: bytes):
        up, self.down = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[np.frombuffer(data, np.uint8)] * up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.down[: len(self.sums)][starts])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, context hash, start and end of every context in ``data``."""
    found = []
    for offset in range(0, max(1, len(data) - length + 1), PART):
        part = data[offset : offset + PART + length - 1]
        n = len(part) - length + 1
        if n < 1:
            continue
        hashes, width = _Hashes(part), length - PIECE + 1
        pieces = hashes.of(slice(0, len(part) - PIECE + 1), slice(PIECE, len(part) + 1))
        place = np.uint64(2 * PART - 1)  # low bits hold the position, so that the first of equal hashes is taken
        keys = np.full(-(-len(pieces) // width) * width, np.uint64(2**64 - 1))
        keys[: len(pieces)] = pieces & ~place | np.arange(len(pieces), dtype=np.uint64)
        blocks = keys.reshape(-1, width)
        upto = np.minimum.accumulate(blocks, axis=1).ravel()
        onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        at = (np.minimum(onward[:n], upto[width - 1 : width - 1 + n]) & place).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        last = np.append(first[1:], n) - 1 + length
        found.append((pieces[at[first]].view(np.int64), hashes.of(first, last).view(np.int64), first + offset, last + offset))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 4


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that overlap or touch, joined."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > ends[:-1]) if len(starts) else np.empty(0, bool)
    return starts[new], ends[np.append(new[1:], True)] if len(starts) else ends


def _each_text(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    for rows in batches:
        for row in rows.itertuples(index=False):
            yield row, (row.text or "").encode()


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``text_key, starts, ends``: byte spans of ``texts(text_key, text)`` that windows found elsewhere cover."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["text_key", "anchor", "context", "n", "starts", "ends"]
        for batch in batches:
            for at in range(0, len(batch), 1000):
                out: list[list] = [[np.empty(0, np.int64)] for _ in names[:4]] + [[], []]
                for row, data in _each_text([batch.iloc[at : at + 1000]]):
                    anchor, context, start, end = anchors(data, length)
                    if len(anchor):
                        # a row for each different context of the text, with all its places
                        order = np.lexsort((start, context, anchor))
                        anchor, context, start, end = (x[order] for x in (anchor, context, start, end))
                        new = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(context) != 0)))
                        several = np.diff(np.append(new, len(anchor)))
                        for column, values in zip(out, (np.full(len(new), row.text_key), anchor[new], context[new], several)):
                            column.append(values)
                        for column, values in zip(out[4:], (start, end)):
                            column.extend(np.split(values, new[1:]) if len(new) < len(values) else values[:, None])
                if out[4]:
                    yield pd.DataFrame(dict(zip(names, [*map(np.concatenate, out[:4]), *out[4:]])))

    places = stored(texts.mapInPandas(find, "text_key bigint, anchor bigint, context bigint, n bigint, starts array<bigint>, ends array<bigint>"), "anchors")
    shared = places.groupBy("anchor").agg(F.sum("n").alias("all"), (F.min("context") == F.max("context")).alias("same")).where("all > 1")
    places = stored(places.join(shared, "anchor").drop("all"), "shared-anchors")
    open_places = places.where("NOT same")
    wanted = open_places.groupBy("text_key").agg(F.collect_set(F.struct("anchor", "context", "n", F.get("starts", F.lit(0)).alias("start"), F.get("ends", F.lit(0)).alias("end"))).alias("places"))

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                out = [(p["anchor"], p["context"], p["n"], data[p["start"] : p["end"]]) for row, data in _each_text([batch.iloc[at : at + 1000]]) for p in row.places]
                yield pd.DataFrame(out, columns=["anchor", "context", "n", "bytes"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # equal windows have equal anchors and so lie in one partition
        rows = [batch.assign(bytes=[_Hashes(data).of(slice(0, len(data) - length + 1), slice(length, len(data) + 1)) for data in batch["bytes"]]) for batch in batches]
        if not rows:
            return
        known = pd.concat(rows)
        sizes = known["bytes"].map(len).to_numpy()
        _, back, often = np.unique(np.concatenate(known["bytes"].tolist()), return_inverse=True, return_counts=True)
        twice = np.split((often[back] > 1) | np.repeat(known["n"].to_numpy() > 1, sizes), np.cumsum(sizes)[:-1])
        edges = [np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]]))) for flags in twice]
        yield known[["anchor", "context"]].assign(first=[e[::2] for e in edges], last=[e[1::2] - 1 + length for e in edges])

    opened = texts.join(wanted, "text_key").mapInPandas(contexts, "anchor bigint, context bigint, n bigint, bytes binary")
    # a context that many texts share is compared once
    opened = opened.groupBy("anchor", "context").agg(F.sum("n").alias("n"), F.first("bytes").alias("bytes"))
    compared = opened.repartition("anchor").mapInPandas(compare, "anchor bigint, context bigint, first array<bigint>, last array<bigint>").where(F.size("first") > 0)
    moved = lambda by: F.flatten(F.transform("starts", lambda start: F.transform(by, lambda x: start + x)))
    compared = open_places.join(compared, ["anchor", "context"]).select("text_key", moved("first").alias("starts"), moved("last").alias("ends"))
    return stored(places.where("same").select("text_key", "starts", "ends").union(compared), "spans")


def drop_repeats(docs: DataFrame, length: int = 400, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of every text without repeated strings of ``length`` bytes (more than ``PIECE``).

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``; ``kept`` is binary, since a cut may fall inside a character.  All places
    of a repeated string are removed, the first one too, judged on the input.  Null texts count as empty.  Rows may repeat:
    equal texts repeat each other whole.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    # equal texts have equal spans, so they share a key; that they are repeated is added here
    keyed = rows.withColumn("text_key", F.xxhash64("text"))
    spans = repeated_spans(keyed.select("text_key", "text"), length)
    spans = spans.groupBy("text_key").agg(F.collect_set(F.struct("starts", "ends")).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                data = (row.text or "").encode()
                found = [] if row.spans is None else row.spans
                starts, ends = _merged(*(np.concatenate([[], *(s[side] for s in found)]).astype(np.int64) for side in ("starts", "ends")))
                kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)]))
                out.append((row.doc_id, len(data), len(data) - len(kept), len(starts), kept))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = dict(rows.dtypes)["doc_id"]
    return keyed.join(spans, "text_key", "left").select("doc_id", "text", "spans").mapInPandas(cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")

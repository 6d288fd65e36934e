"""Find benchmark items inside training documents.

The items are cut into pieces and indexed by word: every word lists the pieces that hold it with the BM25 score it adds,
as a share of the score that the piece reaches when searched with itself.  Each document is cut into overlapping
passages, and every passage is a query.  As in block-max WAND, upper bounds rule out work before anything is scored:
the commonest words of a piece, which together add ``COMMON`` at most, get no list entry and count as present; then
the most that a passage's words can add to any piece, and the most that they can add within each block of pieces, must
reach the threshold.  Passages above the threshold name candidate items.  These count only if the item's five-word shingles,
in both its question and its answer part, are really there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.common import free_name

#: Words in a piece of an item, and half the words of a passage: each run of so many words lies within one passage.
PIECE = 64
#: Pieces that share an upper bound.
BLOCK = 64
#: Share of a piece's own score from which a passage is looked at.
LEAST_SCORE = 0.5
#: Share of a piece's score that its words without a list entry may add.
COMMON = 0.2
SHINGLE = 5
#: Share of an item's shingles, and of those in its question and in its answer, that must be found.
LEAST_OVERLAP, LEAST_PART = 0.8, 0.5
#: Characters of benchmark text that one index holds; a larger benchmark is searched in several blocks.
INDEX_CHARS = 20_000_000
FOUND = "item_id bigint, score double, overlap double, question_overlap double, answer_overlap double"
_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters, digits and underscores."""
    return _WORD.findall((text or "").lower())


def _shingles(words: list[str], k: int) -> list[tuple[str, ...]]:
    return list(zip(*(words[i:] for i in range(k))))


def _spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs given by start and length: the row each element belongs to, and the element's index."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts, counts)


class Index:
    """Inverted index of benchmark items with BM25 weights and their maxima per block of pieces."""

    def __init__(self, items: list[tuple[int, str]], k1: float = 1.2, b: float = 0.75):
        self.items = [(item_id, words) for item_id, text in items if (words := words_of(text))]
        pieces = [(i, words[a : a + PIECE]) for i, (_, words) in enumerate(self.items) for a in range(0, max(1, len(words) - PIECE // 2), PIECE)]
        self.item_of = np.array([i for i, _ in pieces], np.int64)
        counts = [Counter(words) for _, words in pieces]
        holding = Counter(w for c in counts for w in c)
        rare = {w: np.log(1 + (len(pieces) - n + 0.5) / (n + 0.5)) for w, n in holding.items()}
        mean = sum(len(words) for _, words in pieces) / max(1, len(pieces))
        self.adds, lists = [], []
        for piece, count in enumerate(counts):
            length = k1 * (1 - b + b * sum(count.values()) / mean)
            adds = {w: rare[w] * n * (k1 + 1) / (n + length) for w, n in count.items()}
            own = sum(adds.values())
            self.adds.append({w: x / own for w, x in adds.items()})
            left = 0.0
            for word, share in sorted(self.adds[-1].items(), key=lambda a: (a[1], a[0])):
                left += share
                if left > COMMON:
                    lists.append((word, piece, share))
        self.terms = {w: t for t, w in enumerate(dict.fromkeys(w for w, _, _ in lists))}
        postings = [(self.terms[w], piece, share) for w, piece, share in lists]
        term, piece, weight = (np.array(x) for x in zip(*sorted(postings))) if postings else (np.empty(0, np.int64),) * 3
        self.piece, self.weight = piece, weight
        # entries of a term and a block, each with its maximum and its run of postings
        n_blocks = len(pieces) // BLOCK + 1
        entry, self.first, self.size = np.unique(term * n_blocks + piece // BLOCK, return_index=True, return_counts=True)
        self.block, self.peak = entry % n_blocks, np.maximum.reduceat(weight, self.first) if len(entry) else weight
        at = np.searchsorted(entry // n_blocks, np.arange(len(self.terms) + 1))
        self.entry, self.entries = at[:-1], np.diff(at)
        self.most = np.maximum.reduceat(self.peak, self.entry) if len(entry) else weight

    @classmethod
    def of_parts(cls, parts: dict) -> Index:
        """The index with the given attributes, which a task gets as plain data."""
        index = cls.__new__(cls)
        vars(index).update(parts)
        return index

    def passages(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, first word, piece of every passage that may reach ``LEAST_SCORE`` for the piece."""
        sizes = np.array([len(t) for t in texts])
        terms = np.fromiter(map(self.terms.get, chain.from_iterable(texts), repeat(-1)), np.int64, sizes.sum())
        halves = sizes // PIECE + 2  # one stays empty, so that no passage spans two texts
        begin = np.cumsum(halves) - halves
        text, word = _spread(np.zeros(len(sizes), np.int64), sizes)
        half = (begin[text] + 1 + word // PIECE)[terms >= 0]
        n, least = len(self.terms) + 1, LEAST_SCORE - COMMON - 1e-9
        pairs = np.unique(half * n + terms[terms >= 0])
        pairs = np.unique(np.concatenate([pairs, pairs - n]))  # passage p holds halves p and p + 1
        passage, term = pairs // n, pairs % n
        good = np.bincount(passage, self.most[term], halves.sum() + 1) >= least
        passage, term = passage[good[passage]], term[good[passage]]
        row, entry = _spread(self.entry[term], self.entries[term])
        keys, back = np.unique(passage[row] * (len(self.item_of) // BLOCK + 1) + self.block[entry], return_inverse=True)
        good = np.bincount(back, self.peak[entry], len(keys))[back] >= least
        row, entry = row[good], entry[good]
        again, posting = _spread(self.first[entry], self.size[entry])
        keys, back = np.unique(passage[row[again]] * len(self.item_of) + self.piece[posting], return_inverse=True)
        keys = keys[np.bincount(back, self.weight[posting], len(keys)) >= least]
        passage, piece = keys // max(1, len(self.item_of)), keys % max(1, len(self.item_of))
        text = np.searchsorted(begin, passage, "right") - 1
        return text, (passage - begin[text] - 1) * PIECE, piece

    def search(self, texts: list[str | None]) -> list[list[tuple]]:
        """Items found in each text, as rows of ``FOUND``."""
        split = [words_of(t) for t in texts]
        found: list[dict[int, tuple]] = [{} for _ in texts]
        for text, start, piece in zip(*(x.tolist() for x in self.passages(split))):
            adds, item = self.adds[piece], int(self.item_of[piece])
            score = sum(map(adds.get, adds.keys() & set(split[text][max(0, start) : start + 2 * PIECE])))
            if score < LEAST_SCORE:
                continue
            item_id, words = self.items[item]
            near = split[text][max(0, start - len(words)) : start + 2 * PIECE + len(words)]
            k = min(SHINGLE, len(words))
            there = set(_shingles(near, k))
            has = [s in there for s in _shingles(words, k)]
            middle = (len(has) + 1) // 2
            question, answer = sum(has[:middle]) / middle, sum(has[middle:]) / max(1, len(has) - middle) if has[middle:] else 1.0
            if sum(has) >= LEAST_OVERLAP * len(has) and min(question, answer) >= LEAST_PART:
                row = (item_id, score, sum(has) / len(has), question, answer)
                found[text][item] = max(found[text].get(item, row), row, key=lambda r: (r[2], r[1]))
        return [list(rows.values()) for rows in found]


def _indexes(items: DataFrame, item_id: str, text: str) -> Iterator[Index]:
    """One index for each block of the benchmark; only one block at a time is in the driver's memory."""
    items = items.select(F.col(item_id).cast("bigint").alias("item_id"), F.col(text).alias("text")).where("text is not null")
    n = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // INDEX_CHARS + 1)
    for block in range(n):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block)
        yield Index([tuple(row) for row in part.orderBy("item_id", "text").collect()])


def _search(shared: Broadcast) -> Callable[[Column], Column]:
    """A function of a text column that searches it with the broadcast index."""
    names = [c.split()[0] for c in FOUND.split(", ")]

    @F.pandas_udf(f"array<struct<{FOUND}>>")
    def search(texts: pd.Series) -> pd.Series:
        index = Index.of_parts(shared.value)
        rows = [r for start in range(0, len(texts), 500) for r in index.search(texts.iloc[start : start + 500].tolist())]
        return pd.Series([[dict(zip(names, r)) for r in found] for found in rows], dtype=object)

    return search


def with_leaks(docs: DataFrame, items: DataFrame, text: str = "text", name: str = "leaks", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with an array column ``name`` of the benchmark items that each row's text holds.

    Null and empty texts hold none; null and empty items are never found; equal items are all found.  Every row is
    judged by itself, so ids may repeat or be missing.
    """
    columns = docs.columns
    found = []
    for i, index in enumerate(_indexes(items, item_id, item_text)):
        found.append(free_name(docs, f"{name}{i}_"))
        docs = docs.withColumn(found[-1], _search(docs.sparkSession.sparkContext.broadcast(vars(index)))(F.col(text)))
    leaks = F.concat(*found) if len(found) > 1 else F.col(found[0])
    return docs.select(*columns, leaks.alias(name))


def benchmark_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for each document and benchmark item in it: ``doc_id`` and the columns of ``FOUND``."""
    rows = with_leaks(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), items)
    return rows.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def drop_leaks(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Rows of ``docs`` that hold no benchmark item, with their columns unchanged."""
    name = free_name(docs, "leaks")
    return with_leaks(docs, items, text, name).where(F.size(name) == 0).select(*docs.columns)

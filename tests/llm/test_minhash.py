"""MinHash near-duplicates against all pairs over small texts."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from lodgeline.llm import minhash
from lodgeline.llm.common import dealt_pairs
from lodgeline.operators import components

SCHEMA = "doc_id bigint, text string, signature int, key int"


def plain_groups(texts, size, percent):
    """Smallest id that links lead to, from all pairs of plain shingle sets."""
    sets = {}
    for i, text in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        k = min(size, len(words))
        sets[i] = {tuple(words[j : j + k]) for j in range(len(words) - k + 1)} if words else set()
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def edited_texts():
    """Copies edited step by step, so that the first and last of a chain differ, exact copies, and texts of a few words."""
    rng = random.Random(2)
    texts = {}
    for start in range(0, 160, 20):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([12, 60, 300]))]
        for i in range(start, start + 20):
            texts[i] = " ".join(words)
            if rng.random() < 0.7:
                words[rng.randrange(len(words))] = f"w{rng.randrange(500)}"
    return texts | {200: None, 201: "", 202: " \n", 203: "One", 204: "one", 205: "one two", 206: "É", 207: "é"}


def test_groups_match_all_pairs(spark, monkeypatch):
    texts = edited_texts()
    for tile in (20_000, 3):
        monkeypatch.setattr(minhash, "SIGNATURE_TILE", tile)
        monkeypatch.setattr(minhash, "SET_TILE", tile)
        rows = spark.createDataFrame([(i, t, 1, 2) for i, t in texts.items()], SCHEMA).repartition(5)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_copies(rows, words_per_shingle=2).collect()}
        assert got == plain_groups(texts, 2, 80)


def test_odd_tables(spark):
    rows = spark.createDataFrame([(7, "a b c d e f", 1, 1)] * 3 + [(None, "a b c d e f", 1, 1), (3, "A b  c d e f", 1, 1)], SCHEMA)
    got = sorted(map(tuple, minhash.near_copies(rows).collect()), key=repr)
    assert got == [(3, 2, 3, True), (7, 2, 3, False), (7, 2, 3, False), (7, 2, 3, False), (None, 2, None, None)]
    assert minhash.near_copies(rows.limit(0)).count() == 0


def test_every_pair_within_the_distance_shares_a_key():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 2**16, (500, minhash.POSITIONS), dtype=np.uint16)
    other = one.copy()
    for row in other:
        row[rng.permutation(minhash.POSITIONS)[: minhash.MAX_APART]] += 1
    assert (minhash.chunk_keys(one) == minhash.chunk_keys(other)).any(axis=1).all()


def test_whole_keys_over_batches():
    keys = [1, 1, 2, 3, 3, 3, 3, 3, 4, 5, 5]
    for size in range(1, 12):
        batches = [pd.DataFrame({"key": keys[i : i + size]}) for i in range(0, len(keys), size)]
        frames = [f["key"].tolist() for f in minhash.whole_keys(iter([pd.DataFrame({"key": []}), *batches]))]
        assert sum(frames, []) == keys
        assert all(not set(a) & set(b) for a, b in zip(frames, frames[1:]))


def test_no_table_of_documents_is_broadcast(spark):
    docs = spark.createDataFrame([(i, f"one two three four five six seven {i % 3}") for i in range(9)], "doc_id bigint, text string")
    keyed = spark.range(9).selectExpr("id % 3 AS key", "id AS item")
    for found in (minhash.near_copies(docs), dealt_pairs(keyed, 2), components._large_star(keyed.toDF("a", "b")), components._small_star(keyed.toDF("a", "b"))):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_groups_do_not_depend_on_how_ids_reach_the_texts(spark, monkeypatch):
    words = [f"word{i}" for i in range(40)]
    texts = [" ".join(words), " ".join([*words[:-1], "other"]), "something else entirely with other words", " ".join(words)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    want = [(0, 0), (1, 0), (2, 2), (3, 0)]
    for most in (0, minhash.MOST_SENT):
        monkeypatch.setattr(minhash, "MOST_SENT", most)
        assert sorted((r.doc_id, r.component_id) for r in minhash.near_copies(docs, words_per_shingle=2).collect()) == want

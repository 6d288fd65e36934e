"""Conversation trie and conversation repair against plain versions over small made-up chats."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from lodgeline.llm import repair, tries
from lodgeline.llm.common import joined_digests

SCHEMA = "conv_id bigint, turn int, role string, text string, node string"


def frame(spark, rows):
    """Rows ``(conv_id, turn, role, text)`` with one more column, whose name the operators use too."""
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)


def shared_chats():
    """Made-up chats that open alike, some of them copies, some the start of others."""
    rng = random.Random(5)
    pool = [("system", "be  brief"), ("user", "hello there"), ("assistant", ""), ("user", "a\tb\nc"), (None, None)]
    chats = {}
    for conv_id in range(60):
        opening = chats[rng.randrange(conv_id)] if conv_id and rng.random() < 0.7 else []
        chats[conv_id] = opening[: rng.randrange(6)] + [rng.choice(pool) for _ in range(rng.randrange(4))]
    return chats


def plain_trie(chats):
    chats = {c: [(r or "", t or "") for r, t in turns] for c, turns in chats.items()}
    members = {}
    for conv_id, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = {}
    for key, convs in members.items():
        below = [k for k in members if k[: len(key)] == key]
        leaves = [k for k in below if not any(o[:-1] == k and o for o in below)]
        saved = sum((len(members[k]) - 1) * len(k[-1][1].split()) for k in below if k)
        ends = [c for c in sorted(convs) if len(chats[c]) == len(key)]
        found[min(convs), len(key)] = (min(members[key[:-1]]) if key else None, len(convs), sum(len(k) == len(key) + 1 for k in below), len(leaves), saved, ends)
    return found


@pytest.mark.parametrize("turns_per_shard", [10**6, 12, 1])
def test_trie_matches_plain_version(spark, monkeypatch, turns_per_shard):
    monkeypatch.setattr(tries, "TURNS_PER_SHARD", turns_per_shard)
    chats = shared_chats()
    rows = [(c, None if i == 0 else i, r, t) for c, turns in chats.items() for i, (r, t) in enumerate(turns)] + [(None, 1, "user", "lost")]
    random.Random(1).shuffle(rows)
    nodes, endings = tries.prefix_trie(frame(spark, rows), spark.createDataFrame([(c,) for c in chats], "conv_id bigint"))
    digests = {r.ending: r.digest for r in tries.digest_members(endings, block=3).collect()}
    want = {k: (*v[:-1], hashlib.sha256(",".join(map(str, v[-1])).encode()).hexdigest() if v[-1] else None) for k, v in plain_trie(chats).items()}
    got = nodes.collect()
    assert len(got) == len(want)
    assert {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, digests.get(r.ending)) for r in got} == want


def test_trie_of_nothing(spark):
    nodes, endings = tries.prefix_trie(frame(spark, []))
    assert nodes.count() == 0 and endings.count() == 0


def plain_repair(rows):
    """Cheapest edits by a search over costs and audits; ``rows`` are in order."""
    faults, seen = [], set()
    for role, text in rows:
        tail = text.strip(repair.SPACE)[-1:]
        faults.append("blank" if not tail else "duplicate" if (role, text) in seen else "truncated" if tail not in ".!?" else "")
        seen.add((role, text))
    names = {"u": "user", "a": "assistant"}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, written = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return faults, cost, audit, list(written)
        if (at, last) in done:
            continue
        done.add((at, last))
        then = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, audit + "I", at, then, (*written, (names[then], ""))))
        if at == len(rows):
            continue
        role, text = rows[at]
        heapq.heappush(heap, (cost + 2, audit + "D", at + 1, last, written))
        if faults[at] not in ("blank", "duplicate"):
            more = 5 * (faults[at] == "truncated")
            heapq.heappush(heap, (cost + more + 1, audit + "R", at + 1, then, (*written, (names[then], text))))
            if role[:1] == then or role[:1] == "s" and not last:
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, role[:1], (*written, (role, text))))


def test_repair_matches_plain_search(spark):
    # made-up damaged chats: every role in any order, blank, repeated and cut-off turns, gaps in the numbers
    rng = random.Random(11)
    chats = {c: [(rng.choice(["user", "user", "assistant", "assistant", "system", "tool", ""]), f"{rng.randrange(9)}" + rng.choice([".", "!", "? \n", "", "."])
                  if rng.random() < 0.9 else " \t") for _ in range(rng.choice([1, 2, 3, 5, 9, 40]))] for c in range(120)}
    numbers = {c: sorted(rng.sample(range(60), len(turns))) for c, turns in chats.items()}
    rows = [(c, n, r, t) for c, turns in chats.items() for n, (r, t) in zip(numbers[c], turns)]
    rng.shuffle(rows)
    turns = frame(spark, rows)
    repairs = repair.find_repairs(turns)
    texts = {}
    for r in repair.repaired_turns(turns, repairs).collect():
        texts.setdefault(r.conv_id, {})[r.turn] = (r.role, r.text)
    for r in repairs.collect():
        faults, cost, audit, written = plain_repair(chats[r.conv_id])
        order = "".join(role[:1] or "-" for role, _ in chats[r.conv_id])
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(order, order[1:]))
        gaps = numbers[r.conv_id][-1] - numbers[r.conv_id][0] + 1 - len(numbers[r.conv_id])
        assert tuple(r)[1:] == (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit)
        assert [texts.get(r.conv_id, {}).get(i) for i in range(len(written))] == written and len(texts.get(r.conv_id, {})) == len(written)
    assert repairs.count() == len(chats)


def test_repair_of_odd_rows(spark):
    # made-up chat: nulls in every column, and two turns of the same number
    rows = [(1, None, None, None), (1, 2, "user", "Hi."), (1, 2, "assistant", "Yes?"), (None, 1, "user", "Hi."), (2, None, "user", None)]
    got = {r.conv_id: tuple(r)[1:] for r in repair.find_repairs(frame(spark, rows)).collect()}
    assert got == {1: (0, 1, 0, 0, 1, 4, "DRR"), 2: (0, 1, 0, 0, 0, 2, "D")}
    assert repair.find_repairs(frame(spark, [])).count() == 0


def test_long_conversation_among_short_ones():
    turns = [4 * repair.USER, 4 * repair.ASSISTANT] * 1500
    costs, audits = repair.cheapest_audits([turns, turns[:1], [], turns[:4]])
    assert costs.tolist() == [0, 2, 0, 0] and audits == ["K" * 3000, "D", "", "KKKK"]


def test_joined_digests_stream_over_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        rows = spark.createDataFrame([(k, i, f"{k}{i}") for k in ("a", "b", "c") for i in range(5)], "k string, i int, t string")
        got = {r.k: r.digest for r in joined_digests(rows.repartition(4), "k", "i", "t", "-").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {k: hashlib.sha256("-".join(f"{k}{i}" for i in range(5)).encode()).hexdigest() for k in "abc"}

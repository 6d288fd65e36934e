"""Repair of conversations whose turns are lost, repeated, blank, cut off or in the wrong order of roles.

A repaired conversation has no turns, or an optional system turn and then pairs of user and assistant.  The repair is a
list of edits with the least total cost; its initials are the conversation's audit, and among equally cheap audits the
least in ASCII order counts.

The places between turns, together with the role that was written last, are the nodes of a graph whose arcs are edits.
Costs are found from the end to the start, for many conversations at once.  Every arc on a cheapest path is optimal, and
an edit leads from a node to exactly one other, so the least letter picks a node's arc.  Prefix doubling then ranks the nodes
by their first letter, first 2, 4, 8 and so on, while pointers to the node after as many letters double too.  Starts of equal
rank have equal audits, and each audit is read off once, through the doubled pointers.

Texts take no part in this.  A task needs a byte for each turn of a conversation, and streams the texts afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, RECAST, CUT_OFF = 2, 5, 1, 5
LETTERS = np.frombuffer(b" DIKR", np.uint8)
#: What was written last: nothing, a system turn, a user's, an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: What may be written next where that is not a system turn.
FOLLOWS = np.array([USER, USER, ASSISTANT, USER])
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
SPACE = " \t\n\x0b\f\r"
NEVER = 1 << 40


def _arcs(codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cost to the end, letter and next node of every node's least optimal arc.

    ``codes`` has a row for each conversation and ends at the right.  Node numbers count conversations, places and roles.
    """
    n, width = codes.shape
    cost = np.zeros((n, width + 1, 4), np.int64)
    letter = np.zeros((n, width + 1, 4), np.int64)
    node = np.arange(cost.size).reshape(cost.shape)
    target = node.copy()
    all_roles = np.arange(4)
    for at in range(width, -1, -1):
        edits = np.full((4, n, 4), NEVER)  # delete, insert, keep, recast
        if at < width:
            after, role, fault = cost[:, at + 1], codes[:, at] // 4, codes[:, at] % 4
            edits[0] = after + DELETE
            kept = np.where((fault == BLANK) | (fault == DUPLICATE), NEVER, CUT_OFF * (fault == TRUNCATED))[:, None]
            fits = (role[:, None] == FOLLOWS) | (role[:, None] == SYSTEM) & (all_roles == NOTHING)
            edits[2] = np.where(fits, kept + np.take_along_axis(after, role[:, None], 1), NEVER)
            edits[3] = kept + RECAST + after[:, FOLLOWS]
        else:
            edits[0][:, [NOTHING, ASSISTANT]] = 0
        best = edits.min(axis=0)
        for into in (USER, ASSISTANT, USER):
            best[:, FOLLOWS == into] = np.minimum(best[:, FOLLOWS == into], best[:, [into]] + INSERT)
        edits[1] = best[:, FOLLOWS] + INSERT
        cost[:, at] = best
        chosen = (edits == best).argmax(axis=0)
        letter[:, at] = chosen + 1
        if at < width:
            beyond = node[:, at + 1]
            onward = np.stack([beyond, node[:, at][:, FOLLOWS], np.repeat(np.take_along_axis(beyond, role[:, None], 1), 4, 1), beyond[:, FOLLOWS]])
            target[:, at] = np.take_along_axis(onward, chosen[None], 0)[0]
        else:
            done = chosen == 0
            letter[:, at][done] = 0
            target[:, at] = np.where(done, node[:, at], node[:, at][:, FOLLOWS])
    starts = np.arange(n) * (width + 1) * 4 + (width - lengths) * 4
    return cost.ravel()[starts], letter.ravel(), target.ravel(), starts


def _least_audits(letter: np.ndarray, target: np.ndarray, starts: np.ndarray) -> list[str]:
    """The letters along the arcs from each start."""
    rank, pointers = letter, [target]
    while letter[pointers[-1][starts]].any():
        onward = pointers[-1]
        rank = np.unique(rank * (rank.max() + 1) + rank[onward], return_inverse=True)[1]
        pointers.append(onward[onward])
    _, first, same = np.unique(rank[starts], return_index=True, return_inverse=True)
    path = starts[first][:, None]
    for pointer in reversed(pointers):
        path = np.stack([path, pointer[path]], axis=-1).reshape(len(path), -1)
    audits = [row.tobytes().decode().rstrip() for row in LETTERS[letter[path]]]
    return [audits[i] for i in same]


def cheapest_audits(codes: list[np.ndarray]) -> tuple[np.ndarray, list[str]]:
    """Cost and audit of each conversation; a turn's code is four times its role (0: none that may stay) plus its fault."""
    lengths = np.array([len(c) for c in codes], np.int64)
    costs, audits = np.zeros(len(codes), np.int64), [""] * len(codes)
    # conversations of like length are solved together, so that a long one doesn't widen the table of the others
    classes = np.ceil(np.log2(np.maximum(lengths, 1)))
    for size in np.unique(classes[lengths > 0]):
        chosen = np.flatnonzero((classes == size) & (lengths > 0))
        width = lengths[chosen].max()
        table = np.full((len(chosen), width), BLANK, np.int64)
        for row, i in zip(table, chosen):
            row[width - lengths[i] :] = codes[i]
        costs[chosen], letter, target, starts = _arcs(table, lengths[chosen])
        for i, audit in zip(chosen, _least_audits(letter, target, starts)):
            audits[i] = audit
    return costs, audits


def _with_order(turns: DataFrame) -> DataFrame:
    """``turns`` with nulls as empty text and a digest that orders rows of the same turn and role."""
    clean = turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("bigint").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return clean.withColumn("digest", F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)))


def find_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with every conversation of ``turns(conv_id, turn, role, text)``, and the cheapest repair.

    Columns, all but the last bigint: ``conv_id``; ``gaps``, missing numbers between the smallest and greatest turn; ``blank``,
    ``duplicate`` (same role and text as an earlier turn) and ``truncated`` turns (not ended by ``.``, ``!`` or ``?``), each turn by its
    first fault; ``illegal``, neighbours whose roles may not follow each other; ``cost``; and ``audit``, the edits' initials:
    keep (free), recast as user or assistant (1), delete (2; the only choice for blank and duplicate turns) or insert an empty
    turn (5).  A truncated turn that stays costs 5 more.

    Turns are taken by number, nulls first; those of one number by role and then in a fixed order.  Null roles and texts count as
    empty.  Rows without a conv_id are left out.  Other columns are ignored.  No rows for an empty table.
    """
    tail = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NOTHING)
    # only digests and marks are shuffled; equal rows have equal digests
    marked = _with_order(turns).select("conv_id", "turn", "role", "digest", role.alias("kind"), (tail == "").alias("is_blank"),
                                       F.substring(tail, -1, 1).isin(".", "!", "?").alias("ended")).repartition("conv_id")
    earlier = F.expr("row_number() OVER (PARTITION BY conv_id, digest ORDER BY turn) > 1")
    fault = F.when(F.col("is_blank"), BLANK).when(earlier, DUPLICATE).when(~F.col("ended"), TRUNCATED).otherwise(SOUND)
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "digest", (F.col("kind") * 4 + F.col("fault")).alias("code"))))
    per_conversation = marked.withColumn("fault", fault).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("bigint").alias("gaps"),
        *(F.count_if(F.col("fault") == kind).alias(name) for name, kind in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))),
        ordered.alias("turns"))

    @F.pandas_udf("illegal bigint, cost bigint, audit string")
    def solve(codes: pd.Series) -> pd.DataFrame:
        tables = [np.asarray(c, np.int64) for c in codes]
        costs, audits = cheapest_audits(tables)
        legal = np.zeros((4, 4), bool)
        legal[SYSTEM, USER] = legal[USER, ASSISTANT] = legal[ASSISTANT, USER] = True
        return pd.DataFrame({"illegal": [np.count_nonzero(~legal[c[:-1] // 4, c[1:] // 4]) for c in tables], "cost": costs, "audit": audits})

    found = per_conversation.withColumn("repair", solve("turns.code"))
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "repair.*")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The conversations as ``repairs`` leaves them: ``conv_id, turn, role, text`` with turns numbered from 0.

    Kept turns keep their role and text, recast ones their text.  Conversations that lose all turns have no rows.
    """
    texts = _with_order(turns).withColumn("audit", F.lit(None).cast("string"))
    audits = repairs.select("conv_id", *(F.lit(None).cast(texts.schema[c].dataType).alias(c) for c in ("turn", "role", "text", "digest")), "audit")

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Every conversation's audit comes first, then its turns in order."""
        audit, step, n, last = "", 0, 0, ""
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                written = []
                if row.audit is not None:
                    audit, step, n, last = row.audit, 0, 0, ""
                else:
                    edit, step = audit[step], step + 1
                    if edit != "D":
                        written.append((row.role if edit == "K" else None, row.text))
                while audit[step : step + 1] == "I":
                    written.append((None, ""))
                    step += 1
                for role, text in written:
                    role = role or ("assistant" if last == "u" else "user")
                    done.append((row.conv_id, n, role, text))
                    n, last = n + 1, role[0]
            yield pd.DataFrame(done, columns=["conv_id", "turn", "role", "text"])

    order = ["conv_id", F.col("audit").isNull(), "turn", "role", "digest"]
    return (audits.union(texts.select(audits.columns)).repartition("conv_id").sortWithinPartitions(*order)
            .mapInPandas(apply, "conv_id bigint, turn bigint, role string, text string"))

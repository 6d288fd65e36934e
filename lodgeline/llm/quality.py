"""Quality rules whose thresholds follow the corpus instead of fixed cutoffs.

Every document gets a few rates that grow as text gets worse.  KLL sketches gather the distribution of each rate
per language and source.  The sketches are mergeable, so those of small groups are filled up with their language's
and then with the whole corpus, without another pass over the documents.  A document is rejected where a rate lies far
above the upper quartile of its own group, measured in the group's own spread.  Rejection therefore doesn't take a
fixed share: a clean source loses nothing.  No group's limit may lie far above what is usual in the corpus, so that a source
that is mostly bad isn't its own yardstick.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.common import free_name, stored

#: Columns that ``text_stats`` returns.
STATS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, symbol_rate double, capital_rate double, repeat_rate double, line_rate double"
#: Each rate with the least distance above the upper quartile that counts as far, for groups without any spread.
RATES = {"symbol_rate": 0.1, "capital_rate": 0.2, "repeat_rate": 0.45, "line_rate": 0.4}
#: Interquartile ranges above the upper quartile that count as far.
FENCE = 6.0
#: Times the corpus' usual limit that a group's limit may reach.
TOLERANCE = 2.0
#: Documents that a group needs for thresholds of its own.
LEAST_GROUP = 200
_CAPITALS, _LETTERS = bytes(range(65, 91)), bytes([*range(65, 91), *range(97, 123)])


def text_stats(text: str | None) -> tuple:
    """The values of ``STATS`` for one text; words stand between ASCII white space, null is the empty text."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    n = len(words)
    if not n:
        return 0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        often, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if often[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    symbols, same = without(b"#*$%&|<>"), len(lines) - len(set(lines))
    return (n, len(text) - len(raw) + sum(map(len, words)), symbols, same, repeated,
            symbols / n, without(_CAPITALS) / max(1, without(_LETTERS)), repeated / n, same / len(lines))


def _stats(text: str) -> Column:
    names = [c.split()[0] for c in STATS.split(", ")]

    @F.pandas_udf(STATS)
    def stats(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_stats(t) for t in texts], columns=names)

    return stats(F.col(text))


def thresholds(stats: DataFrame, group: list[str], least_group: int = LEAST_GROUP) -> DataFrame:
    """Upper limit of each rate per group, as columns named like the rates.

    ``stats`` has the columns of ``group``, from the broadest to the narrowest, and those of ``RATES``.  Groups
    of fewer than ``least_group`` documents use the sketches of the next broader group, at last of all documents.
    No limit is more than ``TOLERANCE`` times the usual one: that of the median group or that of all documents, whichever is lower.
    """
    merged = stats.groupBy(*group).agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in RATES))
    merged = stored(merged, "sketches")
    limits = lambda df, level: df.select(*group[:level], F.when(F.col("n") >= least_group, F.struct(*(_limit(r).alias(r) for r in RATES))).alias(f"_{level}") if level else F.struct(*(_limit(r).alias(r) for r in RATES)).alias("_0"))
    found = limits(merged, len(group))
    for level in range(len(group) - 1, -1, -1):
        broader = merged.groupBy(*group[:level]).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(r).alias(r) for r in RATES)).where("n > 0")
        on = F.lit(True)
        broader = limits(broader, level).withColumnsRenamed({c: f"_{level}{c}" for c in group[:level]})
        for c in group[:level]:
            on &= F.col(c).eqNullSafe(F.col(f"_{level}{c}"))
        found = found.join(broader, on, "left")
    chosen = F.coalesce(*(F.col(f"_{level}") for level in range(len(group), -1, -1)))
    # groups count once each, so that a single huge one doesn't decide what is usual
    usual = merged.agg(F.sum("n").alias("n"), *(F.percentile_approx(F.when(F.col("n") >= least_group, _usual_limit(r)), 0.5).alias(f"{r}_group") for r in RATES),
                       *(F.kll_merge_agg_double(r).alias(r) for r in RATES)).where("n > 0")
    usual = usual.select(*(F.least(f"{r}_group", _usual_limit(r)).alias(f"{r}_usual") for r in RATES))
    return found.crossJoin(F.broadcast(usual)).select(*group, *(F.least(chosen[r], TOLERANCE * F.col(f"{r}_usual")).alias(r) for r in RATES))


def _limit(rate: str) -> Column:
    low, high = (F.kll_sketch_get_quantile_double(rate, F.lit(q)) for q in (0.25, 0.75))
    return high + F.greatest(F.lit(RATES[rate]), FENCE * (high - low))


def _usual_limit(rate: str) -> Column:
    """A limit from the better half of the documents, which holds while fewer than half are bad."""
    low, middle = (F.kll_sketch_get_quantile_double(rate, F.lit(q)) for q in (0.25, 0.5))
    return middle + F.greatest(F.lit(RATES[rate]), 2 * FENCE * (middle - low))


def judge(docs: DataFrame, text: str = "text", group: tuple[str, ...] = ("lang", "source"), name: str = "quality", least_group: int = LEAST_GROUP, carry: list[str] | None = None) -> DataFrame:
    """``docs`` (or only its columns ``carry``) with a struct column ``name``: the counts of ``STATS``, ``base_failed`` and ``kept``.

    ``base_failed`` holds for fewer than 50 words and for texts of which over half the words stand in repeated
    three-word windows.  ``kept`` is false for these, and where a rate is above its group's limit.  Base failures
    don't take part in the limits.  Null texts count as empty; null languages and sources are groups of their own.
    """
    keys = [free_name(docs, f"group{i}") for i in range(len(group))]
    stats = free_name(docs, "stats")
    carry = docs.columns if carry is None else carry
    judged = docs.select(*carry, _stats(text).alias(stats), *(F.col(g).alias(k) for k, g in zip(keys, group)))
    judged = stored(judged, "judged")
    failed = (F.col(f"{stats}.n_words") < 50) | (100 * F.col(f"{stats}.n_repeat_words") > 50 * F.col(f"{stats}.n_words"))
    limits = thresholds(judged.where(~failed).select(*keys, *(F.col(f"{stats}.{r}").alias(r) for r in RATES)), keys, least_group)
    limits = stored(limits.select(*(F.col(k).alias(f"{k}_limit") for k in keys), F.struct(*RATES).alias(f"{stats}_limit")), "limits")
    on = F.lit(True)
    for k in keys:
        on &= F.col(k).eqNullSafe(F.col(f"{k}_limit"))
    within = F.lit(True)
    for r in RATES:
        within &= F.col(f"{stats}.{r}") <= F.col(f"{stats}_limit.{r}")
    verdict = F.struct(f"{stats}.*", failed.alias("base_failed"), (~failed & F.coalesce(within, F.lit(True))).alias("kept"))
    return judged.join(limits, on, "left").select(*carry, verdict.alias(free_name(docs, name)))


def keep_good(docs: DataFrame, text: str = "text", group: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Rows of ``docs`` that ``judge`` keeps, with their columns unchanged."""
    name = free_name(docs, "quality")
    return judge(docs, text, group, name).where(F.col(f"{name}.kept")).select(*docs.columns)

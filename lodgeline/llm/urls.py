"""Judge urls by rules and by a list of keys packed into a cascade of Bloom filters.

A single Bloom filter of the listed keys also lets some others through.  Since all keys of the corpus are known, these can be
found and put into a second filter, the listed keys that this one catches by mistake into a third, and so on until
nothing is caught by mistake.  The first filter that misses a key then tells exactly whether it is listed, and urls are
judged row by row, without a join.

Only DataFrame functions are used.  Filters are arrays of 64-bit words, built by ``bit_or`` over the keys' bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.common import stored

#: Bits of a filter for each key in it, and bits that a key sets.
BITS_PER_KEY, HASHES = 10, 5
#: Keys that a cascade may hold (20 MB for the first filter); a longer list is joined instead.
MOST_KEYS = 16_000_000
#: Parts of host names that put a host on the list.
LISTED_WORDS = ("adult", "ads", "bets", "casino", "pills", "spam", "track")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(key: str, n_bits: int, level: int) -> list[Column]:
    """Positions of the key's bits in the filter of the given level."""
    one, two = F.xxhash64(F.lit(2 * level), key), F.xxhash64(F.lit(2 * level + 1), key)
    return [F.pmod(F.pmod(one, F.lit(n_bits)) + i * F.pmod(two, F.lit(n_bits)), F.lit(n_bits)) for i in range(HASHES)]


class Cascade:
    """Exact membership among the keys of ``universe``, as a column expression without joins."""

    def __init__(self, universe: DataFrame, listed: DataFrame):
        """Both tables have one column with distinct keys; listed keys outside of ``universe`` don't matter."""
        key = universe.columns[0]
        universe = universe.toDF("key").join(listed.toDF("other"), F.col("key") == F.col("other"), "left")
        keys = stored(universe.select("key", F.col("other").isNotNull().alias("listed")), "keys")
        self.levels: list[tuple[DataFrame, int]] = []
        inside, rest = keys.where("listed"), keys.where("NOT listed")
        while n := inside.count():
            words = n * BITS_PER_KEY // 64 + 1
            self.levels.append((self._filter(inside, words, len(self.levels)), words))
            caught = stored(rest.where(self._holds("key", len(self.levels) - 1)), "caught")
            inside, rest = caught, inside
        self.key = key

    @staticmethod
    def _filter(keys: DataFrame, words: int, level: int) -> DataFrame:
        """One row with the array of the filter's words."""
        bits = keys.select(F.explode(F.array(*_bits("key", 64 * words, level))).alias("bit"))
        some = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 AS int)))").alias("bits"))
        every = keys.sparkSession.range(words).toDF("word").withColumn("bits", F.lit(0).cast("bigint")).unionByName(some)
        packed = every.groupBy("word").agg(F.expr("bit_or(bits)").alias("bits"))
        return stored(packed.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda w: w["bits"]).alias("words")), "filter")

    def _holds(self, key: str, level: int) -> Column:
        """Whether the filter of a level has all bits of the key."""
        found, (packed, words) = F.lit(True), self.levels[level]
        for bit in _bits(key, 64 * words, level):
            found &= F.getbit(F.get(packed.scalar(), F.shiftright(bit, 6).cast("int")), (bit % 64).cast("int")) == 1
        return found

    def holds(self, key: str) -> Column:
        """Whether a key of the universe is listed: the first level that misses it decides."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in range(len(self.levels) - 1, -1, -1):
            answer = F.when(self._holds(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def rule_for(host: str, path: str, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null.

    A rule is a host and the start of a path, such as ``example.net/en/``; it fits the host and its subdomains.
    """
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((F.col(host) == name) | F.col(host).endswith(f".{name}")) & F.col(path).startswith(f"/{start}")
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def judge_urls(pages: DataFrame, rules: dict[str, str], listed_words: tuple[str, ...] = LISTED_WORDS, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` maps rules to ``allow`` or ``block``.  Where none fits, a host is blocked if it is on the list: the
    hosts of the corpus that have one of ``listed_words`` as a part of their name, between dots and hyphens.  Null urls and those
    without ``://`` have an empty host and path and are allowed.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    hosts = stored(rows.select("host").distinct(), "hosts")
    listed = hosts.where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, listed_words))))
    if listed.count() <= MOST_KEYS:
        rows = rows.withColumn("listed", Cascade(hosts, listed).holds("host"))
    else:
        rows = rows.join(listed.withColumn("listed", F.lit(True)), "host", "left")
    rule = rule_for("host", "path", rules)
    verdict = F.when(F.col("listed"), "block").otherwise("allow")
    for name, said in rules.items():
        verdict = F.when(F.col("rule") == name, said).otherwise(verdict)
    return rows.withColumn("rule", rule).select("page_id", "host", "path", "rule", verdict.alias("verdict"))

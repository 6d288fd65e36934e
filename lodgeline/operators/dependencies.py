"""Columns that determine others, such as a zip code its city, with the rows that break each dependency.

Sets of columns are tried from small to large.  A set is left out for a column that a part of it determines already, so few of the
larger sets are ever counted.  Each round counts all its candidates in one job, over combinations of values instead of rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.session import stored

RESULT = "determinant string, dependent string, n_exceptions bigint"


def find_dependencies(rows: DataFrame, columns: tuple[str, ...], max_size: int = 2, max_share: float = 0.01) -> DataFrame:
    """``determinant, dependent, n_exceptions`` of the smallest sets of ``columns`` that determine another of them.

    A set determines a column when at most ``max_share`` of all rows must be left out for rows that agree on the set to agree on
    the column; ``n_exceptions`` is the least number of such rows.  Null equals null, and text compares exactly.  The determinant
    names its columns in alphabetical order, joined by commas; it is empty for a column that hardly varies.
    """
    columns = tuple(sorted(columns))
    counted = stored(rows.groupBy(*(F.col(f"`{c}`").cast("string").alias(c) for c in columns)).agg(F.count("*").alias("n")), "combinations")
    allowed = 1e-9 + max_share * (counted.agg(F.sum("n")).first()[0] or 0)
    found: list[tuple[str, str, int]] = []
    known: dict[str, list[set[str]]] = {c: [] for c in columns}
    for size in range(max_size + 1):
        wanted = [(s, c) for s in combinations(columns, size) for c in columns if c not in s and not any(k <= set(s) for k in known[c])]
        if not wanted:
            break
        nothing = F.array().cast("array<string>")
        entries = F.array(*(F.struct(F.lit(i).alias("pair"), (F.array(*s) if s else nothing).alias("given"), F.col(c).alias("value")) for i, (s, c) in enumerate(wanted)))
        values = counted.select("n", F.inline(entries)).groupBy("pair", "given", "value").agg(F.sum("n").alias("n"))
        # one number for each candidate
        broken = values.groupBy("pair", "given").agg((F.sum("n") - F.max("n")).alias("n")).groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") <= allowed)
        for pair, n in sorted(map(tuple, broken.collect())):
            determinant, dependent = wanted[pair]
            known[dependent].append(set(determinant))
            found.append((",".join(determinant), dependent, n))
    return rows.sparkSession.createDataFrame(found, RESULT)

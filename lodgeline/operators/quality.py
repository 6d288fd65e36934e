"""Data-quality contract: schema check, declarative rules, report and gate.

Rules are configuration rows ``(rule_id, field, rule, extra)``.  A rule set is
small and fixed, so it is read once and compiled into Spark expressions; the
data itself is only ever scanned by Spark.  All rules of a suite run as one
aggregate over a single scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeline.spec import DEFAULT_RULE_LEVELS

RULE_KINDS = tuple(DEFAULT_RULE_LEVELS)

REPORT_SCHEMA = "column string, rule string, level string, n_rows bigint, n_violations bigint, status string"


class QualityGateError(RuntimeError):
    """Raised by a job when the gate's verdict is ``error``."""


@dataclass(frozen=True)
class Rule:
    """One valid quality rule."""

    field: str
    rule: str
    extra: str
    level: str

    @property
    def allowed(self) -> list[str]:
        return self.extra.split(",") if self.extra else []

    def violation(self) -> Column:
        """True where a row breaks the rule (NULL passes all but Complete)."""
        c = F.col(f"`{self.field}`")
        if self.rule == "Complete":
            return c.isNull()
        if self.rule == "NonNegative":
            return c.isNotNull() & (c < F.lit(0))
        return c.isNotNull() & ~c.isin(self.allowed)


def level_of(rule: Column, levels: dict[str, str] | None = None) -> Column:
    """Severity of a rule kind column: error, warning, or NULL when unknown."""
    levels = levels or DEFAULT_RULE_LEVELS
    out = F.lit(None).cast("string")
    for kind, level in levels.items():
        out = F.when(rule == F.lit(kind), F.lit(level)).otherwise(out)
    return out


def validate_rule_config(rules: DataFrame, schema_fields: DataFrame,
                         levels: dict[str, str] | None = None) -> DataFrame:
    """Status of every rule: unknown_rule, unknown_field, duplicate, no_values or ok.

    ``schema_fields`` has one column ``field`` naming the expected columns.
    The first status that applies wins.  A rule is a duplicate when a smaller
    ``rule_id`` has the same field, rule and extra.
    """
    known = schema_fields.select(F.col("field").alias("_known")).distinct()
    first = Window.partitionBy("field", "rule", "extra")
    r = (rules
         .withColumn("_first_id", F.min("rule_id").over(first))
         .join(known, F.col("field") == F.col("_known"), "left"))
    status = (F.when(~F.col("rule").isin(*RULE_KINDS), "unknown_rule")
              .when(F.col("_known").isNull(), "unknown_field")
              .when(F.col("rule_id") > F.col("_first_id"), "duplicate")
              .when((F.col("rule") == "ContainedIn") & (F.coalesce(F.col("extra"), F.lit("")) == ""),
                    "no_values")
              .otherwise("ok"))
    return r.select(
        F.col("rule_id").cast("int").alias("rule_id"),
        "field",
        "rule",
        level_of(F.col("rule"), levels).alias("level"),
        status.alias("status"),
    )


def load_rules(rules: DataFrame, columns: list[str],
               levels: dict[str, str] | None = None) -> list[Rule]:
    """The valid rules of a rule table for a table with ``columns``.

    Valid: a known rule kind (exact spelling) on an existing column; repeated
    (field, rule, extra) triples count once.  The rule table is configuration
    of bounded size; it is read to compile expressions, never the data.
    """
    levels = levels or DEFAULT_RULE_LEVELS
    present = set(columns)
    rows = (rules.where(F.col("rule").isin(*RULE_KINDS))
            .select("field", "rule", F.coalesce(F.col("extra"), F.lit("")).alias("extra"))
            .distinct()
            .orderBy("field", "rule", "extra")
            .collect())
    return [Rule(r.field, r.rule, r.extra, levels[r.rule]) for r in rows if r.field in present]


def _rule_struct(rule: Rule, n_rows: Column, n_violations: Column) -> Column:
    return F.struct(
        F.lit(rule.field).alias("column"),
        F.lit(rule.rule).alias("rule"),
        F.lit(rule.level).alias("level"),
        n_rows.cast("bigint").alias("n_rows"),
        n_violations.cast("bigint").alias("n_violations"),
        F.when(n_violations == 0, "pass").otherwise("fail").alias("status"),
    )


def quality_report(df: DataFrame, rules: list[Rule], by: list[str] | None = None) -> DataFrame:
    """Run every rule in one aggregate and return one row per rule (per group).

    With ``by``, the same suite runs per group (for example per scrape day or
    per delivered file); partial aggregation keeps a hot group cheap.
    """
    by = by or []
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(r.violation()).alias(f"_v{i}") for i, r in enumerate(rules)]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    if not rules:
        empty = F.array().cast(T.ArrayType(T.StructType.fromDDL(REPORT_SCHEMA)))
        return grouped.select(*by, F.inline(empty))
    structs = [_rule_struct(r, F.col("_n"), F.coalesce(F.col(f"_v{i}"), F.lit(0)))
               for i, r in enumerate(rules)]
    return grouped.select(*by, F.inline(F.array(*structs)))


def quality_gate(report: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``n_errors``, ``n_warnings`` (failed rules per level) and the verdict."""
    by = by or []
    failed = F.col("status") == "fail"
    aggs = [
        F.count_if(failed & (F.col("level") == "error")).cast("bigint").alias("n_errors"),
        F.count_if(failed & (F.col("level") == "warning")).cast("bigint").alias("n_warnings"),
    ]
    g = report.groupBy(*by).agg(*aggs) if by else report.agg(*aggs)
    verdict = (F.when(F.col("n_errors") > 0, "error")
               .when(F.col("n_warnings") > 0, "warning")
               .otherwise("pass"))
    return g.withColumn("verdict", verdict)


def enforce_gate(report: DataFrame) -> dict:
    """Raise ``QualityGateError`` listing every failed error rule, else return the verdict."""
    gate = quality_gate(report).first()
    if gate["verdict"] == "error":
        failed = (report.where((F.col("status") == "fail") & (F.col("level") == "error"))
                  .select("column", "rule", "n_violations").collect())
        detail = "; ".join(f"{r['column']} {r['rule']}: {r['n_violations']} rows" for r in failed)
        raise QualityGateError(f"quality gate failed: {detail}")
    return gate.asDict()


def rule_violations(df: DataFrame, rules: list[Rule], keep: list[str]) -> DataFrame:
    """One row per (input row, rule it breaks), with the ``keep`` columns.

    A narrow transformation: each row expands to the array of its failed rules.
    """
    if not rules:
        return df.select(*keep, F.lit(None).cast("string").alias("column"),
                         F.lit(None).cast("string").alias("rule"),
                         F.lit(None).cast("string").alias("level")).where(F.lit(False))
    hits = F.array_compact(F.array(*[
        F.when(r.violation(), F.struct(F.lit(r.field).alias("column"), F.lit(r.rule).alias("rule"),
                                       F.lit(r.level).alias("level")))
        for r in rules
    ]))
    return df.select(*keep, F.explode(hits).alias("_hit")).select(*keep, "_hit.*")


def spark_type_name(dtype: T.DataType) -> str:
    """``LongType``, ``StringType`` ... as the schema contract spells types."""
    return type(dtype).__name__


def schema_diff(spark: SparkSession, schema: T.StructType, expected: DataFrame) -> DataFrame:
    """Compare a schema with an expected ``(field, field_type)`` table.

    One row per column name in either: ``missing`` (only expected), ``extra``
    (only actual), ``retyped`` or ``ok``.  Names match exactly; order and
    nullability are ignored.  The actual side is the schema's metadata, one
    row per column.
    """
    actual = spark.createDataFrame(
        [(f.name, spark_type_name(f.dataType)) for f in schema.fields],
        "a_name string, actual_type string",
    )
    exp = expected.select(F.col("field").alias("e_name"), F.col("field_type").alias("expected_type"))
    j = exp.join(actual, F.col("e_name") == F.col("a_name"), "full_outer")
    status = (F.when(F.col("a_name").isNull(), "missing")
              .when(F.col("e_name").isNull(), "extra")
              .when(F.col("expected_type") != F.col("actual_type"), "retyped")
              .otherwise("ok"))
    return j.select(F.coalesce("e_name", "a_name").alias("column"), "expected_type", "actual_type",
                    status.alias("status"))


def reconcile_counts(actual: DataFrame, manifest: DataFrame, key: str = "scrape_id") -> DataFrame:
    """Announced record counts against loaded rows, one row per key in either.

    ``actual`` holds the loaded rows; ``manifest`` has ``key`` and
    ``expected_rows`` and may repeat a delivery (copies count once).  Status:
    unannounced, unchecked (no expected count), match or mismatch.
    """
    loaded = actual.groupBy(key).agg(F.count(F.lit(1)).alias("actual_rows"))
    announced = (manifest.groupBy(key)
                 .agg(F.max("expected_rows").cast("int").alias("expected_rows"),
                      F.lit(True).alias("_announced")))
    j = announced.join(loaded, key, "full_outer")
    actual_rows = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("_announced").isNull(), "unannounced")
              .when(F.col("expected_rows").isNull(), "unchecked")
              .when(F.col("expected_rows") == actual_rows, "match")
              .otherwise("mismatch"))
    return j.select(key, "expected_rows", actual_rows.alias("actual_rows"), status.alias("status"))


def draft_rules(df: DataFrame, max_values: int = 50) -> DataFrame:
    """``field, rule, field_type, extra``: rules that every row of ``df`` keeps; none for a table without rows.

    A column without NULL is complete, a numeric one without negative values non-negative, and a text column with at most
    ``max_values`` different values, none of them empty or with a comma, is contained in these.

    One pass judges all columns.  It sorts text values into a bounded number of hash buckets: more filled buckets than
    ``max_values`` prove more values.  Only the columns left are then listed value by value.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    texts = [c for c, t in types.items() if isinstance(t, T.StringType)]
    numbers = [c for c, t in types.items() if isinstance(t, T.NumericType)]
    found = {c: F.col(f"`{c}`") for c in types}
    aggs = [F.count(F.lit(1)).alias("n")] + [F.count(v).alias(f"present {c}") for c, v in found.items()]
    aggs += [F.count_if(found[c] < 0).alias(f"negative {c}") for c in numbers]
    aggs += [F.count_if((found[c] == "") | found[c].contains(",")).alias(f"unlisted {c}") for c in texts]
    aggs += [F.size(F.collect_set(F.pmod(F.xxhash64(found[c]), F.lit(16 * max_values)) + F.when(found[c].isNotNull(), 0))).alias(f"buckets {c}")
             for c in texts]
    seen = df.agg(*aggs).first().asDict()
    rules = [(c, "Complete", spark_type_name(types[c]), "") for c in types if seen["n"] and seen[f"present {c}"] == seen["n"]]
    rules += [(c, "NonNegative", spark_type_name(types[c]), "") for c in numbers if seen[f"present {c}"] and not seen[f"negative {c}"]]
    drafted = df.sparkSession.createDataFrame(rules, "field string, rule string, field_type string, extra string")
    few = [c for c in texts if seen[f"present {c}"] and not seen[f"unlisted {c}"] and seen[f"buckets {c}"] <= max_values]
    if not few:
        return drafted
    values = df.select(F.explode(F.array(*(F.struct(F.lit(c).alias("field"), found[c].alias("value")) for c in few))).alias("e"))
    listed = (values.select("e.*").where("value IS NOT NULL").distinct().groupBy("field").agg(F.array_sort(F.collect_list("value")).alias("values"))
              .where(F.size("values") <= max_values))
    return drafted.unionByName(listed.select("field", F.lit("ContainedIn").alias("rule"), F.lit("StringType").alias("field_type"),
                                             F.array_join("values", ",").alias("extra")))

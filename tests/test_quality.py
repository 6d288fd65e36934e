"""The rule suite, gate and schema check on small tables built here."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from lodgeline.operators import quality as q

RULES_DDL = "rule_id int, field string, rule string, field_type string, extra string"


def rules_table(spark, rows):
    return spark.createDataFrame(rows, RULES_DDL)


@pytest.fixture
def table(spark):
    rows = [(1, "Apartment", -1, None), (2, "House", 3, "a"), (3, None, None, "b"), (3, "Igloo", 0, None)]
    return spark.createDataFrame(rows, "id long, kind string, beds int, note string")


@pytest.fixture
def rules(spark):
    return rules_table(spark, [
        (1, "beds", "NonNegative", "IntegerType", ""),
        (2, "kind", "ContainedIn", "StringType", "Apartment,House"),
        (3, "note", "Complete", "StringType", ""),
        (4, "id", "Unique", "LongType", ""),          # unknown kind
        (5, "missing_col", "Complete", "StringType", ""),
        (6, "note", "Complete", "StringType", ""),    # same rule again
        (7, "kind", "ContainedIn", "StringType", ""),  # empty allowed list
    ])


def test_load_rules_keeps_valid_once(table, rules):
    got = q.load_rules(rules, table.columns)
    assert [(r.field, r.rule, r.level) for r in got] == [
        ("beds", "NonNegative", "error"), ("kind", "ContainedIn", "warning"), ("kind", "ContainedIn", "warning"),
        ("note", "Complete", "warning")]


def test_report_counts_violations(table, rules):
    got = {(r.column, r.rule, r.extra if hasattr(r, "extra") else None): r
           for r in q.quality_report(table, q.load_rules(rules, table.columns)).collect()}
    beds = [r for k, r in got.items() if k[0] == "beds"][0]
    assert (beds.n_rows, beds.n_violations, beds.status, beds.level) == (4, 1, "fail", "error")
    note = [r for k, r in got.items() if k[0] == "note"][0]
    assert (note.n_violations, note.status) == (2, "fail")


def test_contained_in_ignores_null_and_is_exact(spark):
    df = spark.createDataFrame([("Apartment",), (None,), ("apartment",), ("Apartment ",)], "kind string")
    rule = q.Rule("kind", "ContainedIn", "Apartment,House", "warning")
    row = q.quality_report(df, [rule]).first()
    assert row.n_violations == 2


def test_empty_table_has_no_violations(spark, rules):
    empty = spark.createDataFrame([], "id long, kind string, beds int, note string")
    rows = q.quality_report(empty, q.load_rules(rules, empty.columns)).collect()
    assert rows and all(r.n_violations == 0 and r.status == "pass" and r.n_rows == 0 for r in rows)


def test_gate_verdicts_and_enforcement(spark, table, rules):
    report = q.quality_report(table, q.load_rules(rules, table.columns))
    gate = q.quality_gate(report).first()
    assert (gate.n_errors, gate.verdict) == (1, "error")
    with pytest.raises(q.QualityGateError, match="beds NonNegative: 1 rows"):
        q.enforce_gate(report)
    clean = table.where("beds >= 0 OR beds IS NULL")
    assert q.quality_gate(q.quality_report(clean, q.load_rules(rules, table.columns))).first().verdict == "warning"


def test_rule_violations_match_report(table, rules):
    valid = q.load_rules(rules, table.columns)
    listed = q.rule_violations(table, valid, ["id"]).groupBy("column", "rule").count().collect()
    report = q.quality_report(table, valid).collect()
    want = {}
    for r in report:
        want[(r.column, r.rule)] = want.get((r.column, r.rule), 0) + r.n_violations
    assert {(r.column, r.rule): r["count"] for r in listed} == {k: v for k, v in want.items() if v}


def test_validate_rule_config(spark, rules):
    schema = spark.createDataFrame([("id",), ("kind",), ("beds",), ("note",)], "field string")
    got = {r.rule_id: (r.level, r.status) for r in q.validate_rule_config(rules, schema).collect()}
    assert got == {1: ("error", "ok"), 2: ("warning", "ok"), 3: ("warning", "ok"), 4: (None, "unknown_rule"),
                   5: ("warning", "unknown_field"), 6: ("warning", "duplicate"), 7: ("warning", "no_values")}


def test_schema_diff(spark):
    expected = spark.createDataFrame([("id", "LongType"), ("name", "StringType"), ("beds", "IntegerType")],
                                     "field string, field_type string")
    schema = T.StructType([T.StructField("beds", T.LongType()), T.StructField("id", T.LongType()),
                           T.StructField("extra", T.StringType())])
    got = {r.column: (r.expected_type, r.actual_type, r.status) for r in q.schema_diff(spark, schema, expected).collect()}
    assert got == {"id": ("LongType", "LongType", "ok"), "name": ("StringType", None, "missing"),
                   "beds": ("IntegerType", "LongType", "retyped"), "extra": (None, "StringType", "extra")}


def test_reconcile_counts(spark):
    loaded = spark.createDataFrame([(1,), (1,), (2,), (4,)], "scrape_id long")
    manifest = spark.createDataFrame([(1, 2), (1, 2), (2, 5), (3, None)], "scrape_id long, expected_rows int")
    got = {r.scrape_id: (r.expected_rows, r.actual_rows, r.status)
           for r in q.reconcile_counts(loaded, manifest).collect()}
    assert got == {1: (2, 2, "match"), 2: (5, 1, "mismatch"), 3: (None, 0, "unchecked"), 4: (None, 1, "unannounced")}

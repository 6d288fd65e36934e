"""Exact values of the column cleaners, including odd inputs, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodgeline import functions as lf


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy-cast"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def apply(spark, fn, values, ddl="v string"):
    return [r[0] for r in one_column(spark, values, ddl).select(fn(F.col("v"))).collect()]


def test_flags_ignore_case(session):
    values = ["t", "T", "f", "F", None, "true", "yes", "0", " t", "fff"]
    assert apply(session, lf.to_boolean, values) == [True, True, False, False, None, None, None, None, None, None]


def test_trim_blank_removes_blanks_at_both_ends_only(session):
    values = [" \t\r\n a \t b\r\n", "a", " \n\t", "", None, "a \u2028", "\u00a0a ", "a \u0085"]
    assert apply(session, lf.trim_blank, values) == ["a \t b", "a", None, None, None, "a \u2028", "\u00a0a", "a \u0085"]


def test_flags_exact(session):
    values = ["t", "T", "f", "F", None, "true"]
    got = apply(session, lambda c: lf.to_boolean(c, case_sensitive=True), values)
    assert got == [True, None, False, None, None, None]


def test_sentinel(session):
    assert apply(session, lf.sentinel_to_null, ["none", "None", None, "family", " none"]) == [
        None, "None", None, "family", " none"]


def test_bracket_lists(session):
    values = ["['email', 'phone']", "[]", "None", None, "['a, b', c]", "[ 'x' ,, 'y' ]"]
    assert apply(session, lf.bracket_list_to_array, values) == [
        ["email", "phone"], [], ["None"], None, ["a, b", "c"], ["x", "y"]]


def test_brace_lists(session):
    values = ['{TV,"Bed, extra"}', "{}", None, '{Wifi,"Hot water", Kids’ books}', '{a,a}', '{"",b}']
    assert apply(session, lf.brace_list_to_array, values) == [
        ["TV", "Bed, extra"], [], None, ["Wifi", "Hot water", "Kids’ books"], ["a", "a"], ["b"]]


def test_legacy_lists(session):
    assert apply(session, lambda c: lf.legacy_list_to_array(c, "[]'"), ["['email', 'phone']", "[]"]) == [
        ["email", " phone"], [""]]
    assert apply(session, lambda c: lf.legacy_list_to_array(c, '{}"'), ['{TV,"Bed, extra"}']) == [
        ["TV", "Bed", " extra"]]


def test_normalize_text_examples(session):
    values = ["  a   b\r\nc\td ", "a \n", None, "", "é  ü\t😀", "\n x"]
    assert apply(session, lf.normalize_text, values) == [
        "a b[NewLine][NewLine]c[Tab]d", "a [NewLine]", None, "", "é ü[Tab]😀", "[NewLine] x"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=" \t\r\nab😀é", max_size=12), min_size=1, max_size=8))
def test_normalize_text_is_idempotent(spark, values):
    once = apply(spark, lf.normalize_text, values)
    twice = apply(spark, lf.normalize_text, once)
    assert once == twice
    for v in once:
        assert "\n" not in v and "\r" not in v and "\t" not in v and "  " not in v
        assert v == v.strip(" ")


def test_money(session):
    values = ["$59.99", "$1,200.00", "85", "$0.00", None, "N/A", "", "$84.99"]
    assert apply(session, lf.currency_to_decimal, values) == [
        Decimal("59.99"), Decimal("1200.00"), Decimal("85.00"), Decimal("0.00"), None, None, None, Decimal("84.99")]


def test_legacy_money(session):
    values = ["$59.99", "$1,200.00", "85", "$0.00", None]
    assert apply(session, lf.legacy_currency_to_long, values) == [59, None, 85, 0, None]


def test_percent(session):
    assert apply(session, lf.percent_to_long, ["95%", "N/A", None, "100%", "99.9%", "abc"]) == [
        95, None, None, 100, 99, None]


def test_presence_and_join(session):
    assert apply(session, lf.presence_flag, ["x", "", None]) == [True, True, False]
    df = session.createDataFrame([(["a", None, "b"],), (None,), ([],)], "v array<string>")
    assert [r[0] for r in df.select(lf.array_to_text("v")).collect()] == ["a,b", "", ""]


def test_digits(session):
    values = ["1012 AB", "02134", "94103-1234", "abc", "12345678901", None, "unknown", " 10234 "]
    assert apply(session, lf.digits_to_int, values) == [1012, 2134, 941031234, None, None, None, None, 10234]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_partition_keys_are_utc(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(dt.datetime(2018, 12, 6, 0, 0),), (dt.datetime(2019, 1, 11, 23, 59, 59),),
                                (dt.datetime(2019, 11, 1, 0, 0),), (None,)], "ts timestamp").cache()
    df.count()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        keys = lf.partition_keys("ts")
        got = [tuple(r) for r in df.select(keys["year"], keys["month"], keys["day"]).collect()]
        legacy = lf.legacy_partition_keys("ts")
        old = [tuple(r) for r in df.select(legacy["year"], legacy["month"], legacy["day"]).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
        df.unpersist()
    assert got == [(2018, 12, 6), (2019, 1, 11), (2019, 11, 1), (None, None, None)]
    assert old == [(2018, 201812, 2018126), (2019, 20191, 2019111), (2019, 201911, 2019111), (None, None, None)]


def scan_list(text, opening, closing, quote):
    """Reference parser: drop bracket characters, split on commas outside quotes left to right."""
    if text is None:
        return None
    body = "".join(ch for ch in text if ch not in (opening, closing))
    items, current, quoted = [], [], False
    for ch in body:
        if ch == quote:
            quoted = not quoted
        elif ch == "," and not quoted:
            items.append("".join(current))
            current = []
        else:
            current.append(ch)
    items.append("".join(current))
    return [i.strip(" ") for i in items if i.strip(" ")]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet='ab ,"{}\'’é\t', max_size=14)), min_size=1, max_size=10))
def test_list_parsing_matches_a_scanner(spark, values):
    assert apply(spark, lf.brace_list_to_array, values) == [scan_list(v, "{", "}", '"') for v in values]
    assert apply(spark, lf.bracket_list_to_array, values) == [scan_list(v, "[", "]", "'") for v in values]

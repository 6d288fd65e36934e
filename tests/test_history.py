"""Price history, drafted rules and re-coded vectors against direct computations."""

from __future__ import annotations

import datetime as dt
import random

from lodgeline.operators import history
from lodgeline.operators import quality as q
from lodgeline.plans import history as plans
from lodgeline.plans import tables
from lodgeline.session import load_table

SCHEMA = "id int, year int, month int, day int, price decimal(18,2), market string, neighbourhood_cleansed string, room_type string"


def test_history_features_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(150):
        day = dt.date(2019, 1, 20) + dt.timedelta(days=rng.randrange(40))
        rows.append((rng.randrange(12), day.year, day.month, day.day, rng.randrange(20, 90), rng.choice(["a", "b", None]), "n", rng.choice("xy")))
    rows += [rows[0], (1, None, None, None, 50, "a", "n", "x")]

    def date(r):
        return dt.date(*r[1:4]) if r[1] else None

    want = []
    for r in rows:
        own = [(date(o), -o[4]) for o in rows if date(r) and date(o) and o[0] == r[0] and date(o) < date(r)]
        near = [o[4] for o in rows if date(r) and date(o) and o[0] != r[0] and o[5:] == r[5:] and r[5] and 1 <= (date(r) - date(o)).days <= 10]
        want.append((*r, -max(own)[1] if own else None, len(near), round(sum(near) / len(near), 6) if near else None))
    frame = spark.createDataFrame(rows, SCHEMA.replace("decimal(18,2)", "int"))
    got = [(*r[:-1], None if r[-1] is None else round(r[-1], 6)) for r in history.with_price_history(frame, 10).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_history_features_keep_the_model_rows(spark, odd_dir):
    columns = ["id", "year", "month", "day", "price"]
    got = plans.build_history_features(spark, odd_dir).select(*columns)
    want = tables.build_model_table(spark, odd_dir).select(*columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_drafted_rules(spark):
    rows = [(1, -1, "b", "x,y", "", None), (2, 3, "a ", "z", "k", None), (2, None, None, "z", "k", None)]
    frame = spark.createDataFrame(rows, "n int, `m.x` long, few string, comma string, blank string, none string")
    got = {tuple(r) for r in q.draft_rules(frame, 2).collect()}
    assert got == {("n", "Complete", "IntegerType", ""), ("comma", "Complete", "StringType", ""), ("blank", "Complete", "StringType", ""),
                   ("n", "NonNegative", "IntegerType", ""), ("few", "ContainedIn", "StringType", "a ,b")}
    assert not any(r.rule == "ContainedIn" for r in q.draft_rules(frame, 1).collect())
    assert q.draft_rules(frame.limit(0)).count() == 0


def test_drafted_rules_hold_for_their_table(spark, odd_dir):
    listings = load_table(spark, odd_dir, "listings")
    drafted = q.draft_rules(listings).selectExpr("row_number() OVER (ORDER BY field, rule) AS rule_id", "*")
    report = q.quality_report(listings, q.load_rules(drafted, listings.columns)).collect()
    assert len(report) == drafted.count() and all(r.n_violations == 0 for r in report)

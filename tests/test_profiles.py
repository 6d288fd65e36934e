"""Past states, daily profiles, column dependencies and JSON configuration."""

from __future__ import annotations

import datetime as dt
import statistics
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lodgeline.operators import dependencies, profile, states
from lodgeline.operators.quality import quality_report
from lodgeline.plans.history import BUILD_LISTING_HISTORY_SQL
from lodgeline.session import load_table
from lodgeline.streaming.current import clean_rows
from tests.conftest import duck, rows_of_duck, rows_of_spark


def test_history_does_not_depend_on_the_order_of_deliveries(spark, odd_dir, scratch):
    rows = clean_rows(load_table(spark, odd_dir, "listings")).withColumn("_part", F.pmod(F.xxhash64("id", "last_scraped", "price"), F.lit(3))).persist()
    table = states.HistoryTable(f"{scratch}/history", parts=4)
    for part in (2, 0, 2, 1):  # late ones among them, and one twice
        table.add(rows.where(F.col("_part") == part).drop("_part"))
    rows.unpersist()
    assert rows_of_spark(table.read(spark)) == rows_of_duck(duck(odd_dir), BUILD_LISTING_HISTORY_SQL)


def test_state_on_a_date(spark, scratch):
    state = "CAST(NULL AS BIGINT) AS host_id, 'a' AS room_type, 2 AS accommodates, 1 AS minimum_nights, 'x' AS cancellation_policy, true AS instant_bookable"
    rows = spark.createDataFrame([(1, "2019-01-01", 5), (1, "2019-02-01", 5), (1, "2019-03-01", 7), (2, "2019-02-01", 9)], "id bigint, at string, price int")
    table = states.HistoryTable(f"{scratch}/history")
    table.add(rows.selectExpr("id", "timestamp(at) AS last_scraped", "1 AS scrape_id", "price", *state.split(", ")))
    wanted = [(1, "2018-12-31"), (1, "2019-02-28"), (1, "2019-03-01"), (2, "2030-01-01"), (3, "2019-01-01")]
    got = table.states_on(spark.createDataFrame(wanted, "id bigint, at string").selectExpr("id", "timestamp(at) AS at")).collect()
    assert {(r.id, str(r.at.date())): r.price for r in got} == dict(zip(wanted, [None, 5, 7, 9, None]))


def test_drift_matches_direct_computation(spark):
    rows = []
    for day in range(40):
        for i in range(30 if day % 2 else 50):
            beds = i % 5 + (20 if day >= 35 else 0)
            rows.append((dt.datetime(2019, 1, 1) + dt.timedelta(days=day), None if day == 20 and i % 3 else beds, f"n{i % 7}", None if day >= 38 else True))
    rows += [(None, 1, "x", True)]
    frame = spark.createDataFrame(rows, "last_scraped timestamp, beds int, name string, flag boolean")
    got = {(r.day, r.column): r for r in profile.quality_drift(profile.daily_profile(frame), days=10, min_rows=30).collect()}
    assert len(got) == 160
    for at in range(40):
        day = dt.date(2019, 1, 1) + dt.timedelta(days=at)
        own = [r for r in rows if r[0] and r[0].date() == day]
        base = [r for r in rows if r[0] and 1 <= (day - r[0].date()).days <= 10]
        for i, column in enumerate(("beds", "name", "flag"), 1):
            r, values, earlier = got[day, column], [x[i] for x in own if x[i] is not None], [x[i] for x in base if x[i] is not None]
            assert (r.n_rows, r.n_null, r.base_rows, r.base_null) == (len(own), len(own) - len(values), len(base), len(base) - len(earlier))
            assert r.n_distinct == len(set(values))
            drifted = bool(base) and abs(r.n_null / r.n_rows - r.base_null / r.base_rows) > 0.1
            if column == "beds":
                assert r.median == statistics.median_low(values) and r.base_median == (statistics.median_low(earlier) if earlier else None)
                below, above = (sum(f(x) for x in earlier) / max(1, len(earlier)) for f in (lambda x: x < r.median, lambda x: x > r.median))
                drifted |= bool(base) and max(below, above) >= 0.75
            assert r.drifted == drifted, (day, column)
    assert {c for (d, c), r in got.items() if r.drifted} == {"beds", "flag"}


def test_merged_profile_equals_that_of_all_rows(spark, odd_dir):
    rows = load_table(spark, odd_dir, "listings").select("last_scraped", "id", "beds", "latitude")
    merged = profile.merged_profile(profile.daily_profile(rows), []).select("column", "n_rows", "n_null", F.hll_sketch_estimate("distinct").alias("n"), profile.median("spread").alias("m"))
    got = {r.column: r for r in merged.collect()}
    dated = rows.where("last_scraped IS NOT NULL")
    for c in ("id", "beds", "latitude"):
        want = dated.agg(F.count("*"), F.count_if(F.col(c).isNull()), F.countDistinct(c)).first()
        assert (got[c].n_rows, got[c].n_null) == tuple(want)[:2] and got[c].n == pytest.approx(want[2], rel=0.05)
        n, below, above = dated.where(F.col(c).isNotNull()).agg(F.count("*"), F.count_if(F.col(c) < got[c].m), F.count_if(F.col(c) > got[c].m)).first()
        assert max(below, above) <= 0.51 * n


@pytest.mark.parametrize("share", [0.0, 0.01, 0.2])
def test_dependencies_match_brute_force(spark, share):
    rows = [(f"z{i % 12}", f"c{i % 12 // 3}" if i % 50 else None, f"s{i % 2}", "one" if i % 97 else "two", f"{i % 12 // 3}{i % 2}") for i in range(300)]
    columns = ("zip", "city", "side", "land", "both")
    want, known = set(), {c: [] for c in columns}
    for size in range(3):
        for given in combinations(sorted(columns), size):
            for c in set(columns) - set(given):
                groups = {}
                for r in rows:
                    groups.setdefault(tuple(r[columns.index(g)] for g in given), []).append(r[columns.index(c)])
                broken = sum(len(v) - max(map(v.count, v)) for v in groups.values())
                if broken <= share * len(rows) and not any(k < set(given) for k in known[c]):
                    known[c].append(set(given))
                    want.add((",".join(given), c, broken))
    frame = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    assert {tuple(r) for r in dependencies.find_dependencies(frame, columns, 2, share).collect()} == want
    assert dependencies.find_dependencies(frame.limit(0), columns).count() == 0

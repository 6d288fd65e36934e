"""Nearest comparable listings and linked homes against all pairs, on places made up for the tests."""

from __future__ import annotations

import math
import random
import statistics

from pyspark.sql import functions as F

from lodgeline.operators import nearby


def metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = ((math.radians(x) for x in p) for p in (a, b))
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * nearby.EARTH_M * math.asin(min(1.0, half) ** 0.5)


def test_suggested_prices_match_all_pairs(spark):
    rng = random.Random(4)
    centres = [(52.5, 13.4), (52.5, 13.4), (0.0, 179.999), (0.0, -179.999), (89.999, 10.0), (-33.9, 151.2)]
    rows = []
    for i in range(240):
        lat, lon = rng.choice(centres)
        lat, lon = min(90.0, lat + rng.choice([0, 0, 1e-5, 0.01, 0.5]) * rng.random()), lon + rng.choice([0, 0.001]) * rng.random()
        rows.append((i, "2019-03-03", rng.choice("ab"), rng.choice([2, 2, 2, 3]), float(rng.randrange(1, 90)), lat, lon))
    rows += [(900, "2019-03-03", "lonely", 1, 5.0, 1.0, 1.0), (0, "2018-01-01", "a", 2, 1.0, 0.0, 0.0), (901, "2019-03-03", "a", 2, 0.0, 52.5, 13.4),
             (902, "2019-03-03", "a", 2, 9.0, 91.0, 13.4), (903, None, "a", 2, 9.0, 52.5, 13.4), rows[3]]
    frame = spark.createDataFrame(rows, "id bigint, at string, room_type string, accommodates int, price double, latitude double, longitude double")
    frame = frame.selectExpr("*", "to_timestamp(at) AS last_scraped")
    newest = {r[0]: r for r in rows if r[0] < 901 and r[1] == "2019-03-03"}
    for k in (1, 4):
        got = {r.id: r for r in nearby.suggest_prices(frame, k).collect()}
        assert set(got) == set(newest)
        for i, r in newest.items():
            near = sorted((round(metres(r[5:], o[5:])), j) for j, o in newest.items() if j != i and o[2:4] == r[2:4])[:k]
            assert got[i].comparable_ids == [j for _, j in near]
            assert got[i].farthest_m == (near[-1][0] if near else None)
            assert got[i].suggested_price == (statistics.median(newest[j][4] for _, j in near) if near else None)


def test_linked_homes_match_all_pairs(spark):
    rng = random.Random(8)
    names = ["Sunny flat by the park", "sunny FLAT by park", "Quiet room", "Quiet  room\tnorth", "Loft", "", None]
    rows = [(rng.randrange(60), rng.choice(names), 48.0 + rng.randrange(12) * 0.0006, 11.0 + rng.randrange(3) * 0.0009) for _ in range(140)]
    rows += [(70, "Loft", None, 11.0), (71, "Loft", 89.9999, 0.0), (72, "loft", 89.9999, 180.0), rows[0]]
    group = {r[0]: r[0] for r in rows}
    words = [frozenset((r[1] or "").lower().split()) for r in rows]
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            near = None not in (a[2], b[2]) and metres(a[2:], b[2:]) <= 100
            if near and words[i] and 2 * len(words[i] & words[j]) >= len(words[i] | words[j]):
                old, new = max(group[a[0]], group[b[0]]), min(group[a[0]], group[b[0]])
                group = {k: new if g == old else g for k, g in group.items()}
    frame = spark.createDataFrame(rows, "id bigint, name string, latitude double, longitude double")
    got = {r.id: (r.home_id, r.n_ids) for r in nearby.link_homes(frame).collect()}
    assert got == {i: (g, list(group.values()).count(g)) for i, g in group.items()}
    assert len(set(group.values())) < len(group) and got[72] == (71, 2)


def test_no_listings_are_broadcast(spark):
    rows = [(i, "a", 2, 5.0, 48.0 + i / 1000, 11.0) for i in range(20)]
    frame = spark.createDataFrame(rows, "id bigint, room_type string, accommodates int, price double, latitude double, longitude double")
    frame = frame.selectExpr("*", "timestamp'2019-03-03' AS last_scraped")
    assert "Broadcast" not in nearby.suggest_prices(frame, 3)._jdf.queryExecution().executedPlan().toString()


def test_cubes_within_reach_are_few_and_leave_nothing_out(spark):
    rng, reach, width = random.Random(5), 1.0, 4.0
    near = [[rng.uniform(0, 40) for _ in "xyz"] for _ in range(400)]
    rows = [(*p, *(v + rng.uniform(-1, 1) for v in p)) for p in near]
    places = spark.createDataFrame(rows, "x double, y double, z double, x2 double, y2 double, z2 double")
    there = F.struct(*(F.floor(F.col(f"{c}2") / width).alias(c) for c in "xyz"))
    found = places.select(F.size(nearby.cubes_within(reach, width)).alias("n"), F.array_contains(nearby.cubes_within(reach, width), there).alias("found")).collect()
    assert all(r.found for r in found)
    assert max(r.n for r in found) <= 8 and sum(r.n for r in found) < 5 * len(found)

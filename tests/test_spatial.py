"""Nearest places and nearby contacts against comparisons of everything with everything."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from tessera.jobs import social as jobs
from tessera.operators import spatial
from tessera.plans import social
from tessera.session import run_dir


def metres(a, b) -> int:
    (lat_a, lon_a), (lat_b, lon_b) = np.radians(a), np.radians(b)
    h = math.sin((lat_a - lat_b) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(min(h, 1))) + 0.5)


@pytest.mark.parametrize("spread", [0.01, 3, 180])
def test_nearest_place_anywhere_on_earth(spark, spread):
    """Made-up places: crowded in one town, scattered around it, or all over the earth with its poles and date line."""
    rng = np.random.default_rng(int(spread))
    centre = (0, 0) if spread == 180 else (51, 179.99)
    draw = lambda n: [(max(-90.0, min(90.0, centre[0] + x * spread / 2)), (centre[1] + y * spread + 180) % 360 - 180) for x, y in rng.uniform(-1, 1, (n, 2)).tolist()]
    places = [(i, *map(float, at)) for i, at in enumerate([*draw(1500), (90, 0), (90, 120), (-90, 5), (0, 180), (0, -180), (51, 10), (51, 10)])]
    points = [(i, *map(float, at)) for i, at in enumerate([*draw(300), (90, 77), (-89.9999, 100), (0, 179.9999), (0, -179.9999), (51, 10.0001)])]
    index = spatial.index_places(spark.createDataFrame([*places, (-1, None, 1.0), (-2, 999.0, 999.0)], "place_id long, lat double, lon double"), run_dir(spark, "places"))
    found = spatial.nearest_place(spark.createDataFrame([*points, (-1, 999.0, 1.0)], "id long, lat double, lon double"), "id", index).collect()
    best = {i: min((metres(at, place), number) for number, *place in places) for i, *at in points}
    assert {r["id"]: (r["distance_m"], r["place_id"]) for r in found} == best


def test_no_places_or_points(spark):
    empty = spark.createDataFrame([], "place_id long, lat double, lon double")
    index = spatial.index_places(empty, run_dir(spark, "places"))
    assert spatial.nearest_place(spark.createDataFrame([(1, 1.0, 1.0)], "id long, lat double, lon double"), "id", index).count() == 0


def test_large_cubes_are_compared_without_sorting_points(spark):
    # Made-up places, few enough for the search to end with the largest cubes.
    places = spark.createDataFrame([(i, 10.0 * i, 20.0 * i) for i in range(8)], "place_id long, lat double, lon double")
    found = spatial.nearest_place(places.withColumnRenamed("place_id", "id"), "id",
                                  spatial.index_places(places, run_dir(spark, "places")))
    assert all(r["id"] == r["place_id"] for r in found.collect())
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_points_of_an_area_are_searched_together(spark):
    """Made-up places, many of them in one town; points repeat, and some lack a position or other values."""
    rng = np.random.default_rng(2)
    places = [(i, 50 + float(x), 30 + float(y)) for i, (x, y) in enumerate([*rng.normal(0, 0.01, (1500, 2)), *rng.normal(0, 3, (500, 2))])]
    points = [(i, None if i % 7 == 0 else "a", 50 + float(x), 30 + float(y)) for i, (x, y) in enumerate([*rng.normal(0, 0.01, (100, 2)), *rng.normal(0, 2, (100, 2))])]
    index = spatial.index_places(spark.createDataFrame(places, "place_id long, lat double, lon double"), run_dir(spark, "places"))
    found = spatial.nearest_place(spark.createDataFrame([*points, *points, (-1, "a", None, 30.0)], "id long, kind string, lat double, lon double"), "id", index)
    best = sorted((*point, *reversed(min((metres(point[2:], place), number) for number, *place in places))) for point in points)
    assert sorted(tuple(r) for r in found.collect()) == best
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_places_of_actions_are_searched_once(spark, sf0001):
    assert all("located-actions" in path for path in jobs.user_places(spark, sf0001).inputFiles())


def test_few_cubes_hold_all_that_is_near(spark):
    """Made-up points all over the earth, each with another one up to a quarter of an edge away."""
    rng, edge = np.random.default_rng(3), 4000
    at = rng.normal(size=(500, 3))
    at *= spatial.RADIUS_M / np.linalg.norm(at, axis=1, keepdims=True)
    by = rng.normal(size=(500, 3))
    by *= rng.uniform(0, edge / 4, (500, 1)) / np.linalg.norm(by, axis=1, keepdims=True)
    pairs = spark.createDataFrame(np.hstack([at, at + by]).tolist(), "x double, y double, z double, px double, py double, pz double")
    found = pairs.select(spatial.cube_numbers_around(*[pairs[c] for c in "xyz"], edge), spatial.cube(*[pairs[f"p{c}"] for c in "xyz"], edge)).collect()
    assert all(number in around and len(around) == len(set(around)) <= 8 for around, number in found)
    assert sum(len(around) for around, _ in found) < 4 * len(found)


@pytest.mark.parametrize("crowd", [200, 3])
def test_contacts_in_a_crowd(spark, monkeypatch, crowd):
    """Made-up users, a third of them at one position; small crowds make the search begin at a short distance."""
    monkeypatch.setattr(social, "CROWD", crowd)
    rng, day = np.random.default_rng(1), dt.datetime(2022, 1, 1)
    at = {u: (50.0, 30.0) if u % 3 == 0 else (50 + float(rng.normal(0, 0.004)), 30 + float(rng.normal(0, 0.006))) for u in range(240)}
    of = {u: {int(c) for c in rng.integers(0, 6, 2)} for u in at}
    rows = [(u, "message", day, None, *at[u]) for u in at] + [(u, "join", day, c, None, None) for u in at for c in of[u]]
    rows += [(0, "join", day, 7, None, None), (0, "leave", day + dt.timedelta(1), 7, None, None), (1, "join", day, 7, None, None)]
    rows += [(None, "join", day, 0, 50.0, 30.0), (0, "join", day, None, None, None), (1, "message", day + dt.timedelta(1), None, 999.0, 30.0)]  # these change nothing
    actions = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)] + [(i, *r) for i, r in enumerate(rows[:300])], "action_id long, user_id long, action_type string, action_ts timestamp_ntz, community_id long, lat double, lon double")
    got = {(r["user_id"], r["rank"]): (r["distance_m"], r["contact_id"], r["shared_communities"]) for r in social.nearby_contacts(actions).collect()}
    expected = {}
    for u in at:
        near = sorted((metres(at[u], at[v]), v, len(of[u] & of[v])) for v in at if u != v and of[u] & of[v] and metres(at[u], at[v]) <= 1000)
        expected |= {(u, rank): contact for rank, contact in enumerate(near[:10], 1)}
    assert got == expected


def test_lake_replaces_only_the_dates_loaded(spark, tmp_path):
    # Made-up actions with awkward types; the second load has one date again, without one of its types.
    types = ["message", "Message", " spaced ", "", "a/b=c", "0012", "2022-01-01", None]
    day, schema = dt.datetime(2022, 1, 1), "action_id long, action_type string, action_ts timestamp_ntz, user_id long, lat double, lon double"
    rows = [(10 * d + i, t, day + dt.timedelta(days=d), 1, 1.0, 999.0) for d in range(3) for i, t in enumerate(types)]
    lake = str(tmp_path / "lake")
    assert {tuple(r) for r in jobs.store_actions(spark.createDataFrame(rows + rows[:5], schema), lake).collect()} == set(rows)
    again = [(99, "join", day + dt.timedelta(days=1), 2, None, None)]
    left = {tuple(r) for r in jobs.store_actions(spark.createDataFrame(again, schema), lake).collect()}
    assert left == {r for r in rows if r[2] != again[0][2]} | set(again)
    second = jobs.read_actions_of(spark, lake, dt.date(2022, 1, 2))
    assert [tuple(r) for r in second.collect()] == again and len(second.inputFiles()) == 1

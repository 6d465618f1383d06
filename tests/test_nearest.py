"""The grid search for nearest sites against brute force on made-up sites."""

from __future__ import annotations

import math
import random

from almanac.plans.sites import nearest_neighbours


def _haversine(a, b):
    (la1, lo1), (la2, lo2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_grid_search_equals_brute_force(spark):
    rng = random.Random(11)
    # made-up sites: a dense cluster, shared coordinates, both sides of the
    # antimeridian, points near the poles and a few isolated ones
    points = [(59.3 + rng.random() * 0.05, 18.0 + rng.random() * 0.05) for _ in range(30)]
    points += [(60.0, 15.0)] * 6
    points += [(10.0, 179.99), (10.0, -179.99), (10.01, 179.98), (89.95, 0.0), (89.95, 180.0), (-89.9, 45.0)]
    points += [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(20)]
    sites = [(1000 + i, lat, lon) for i, (lat, lon) in enumerate(points)]
    df = spark.createDataFrame(sites, "site_id bigint, latitude double, longitude double")
    got = {(r["site_id"], r["rank"]): (r["neighbour_id"], r["distance_km"]) for r in nearest_neighbours(df, 3).collect()}
    expected = {}
    for sid, lat, lon in sites:
        others = sorted(
            ((_haversine((lat, lon), (la, lo)), oid) for oid, la, lo in sites if oid != sid), key=lambda t: (t[0], t[1])
        )
        for rank, (dist, oid) in enumerate(others[:3], start=1):
            expected[(sid, rank)] = (oid, dist)
    assert set(got) == set(expected)
    for key, (oid, dist) in expected.items():
        assert got[key][0] == oid, key
        assert math.isclose(got[key][1], dist, rel_tol=1e-9, abs_tol=1e-9)


def test_fewer_neighbours_when_fewer_sites(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 1.0)], "site_id bigint, latitude double, longitude double")
    rows = nearest_neighbours(df, 3).collect()
    assert sorted((r["site_id"], r["rank"], r["neighbour_id"]) for r in rows) == [(1, 1, 2), (2, 1, 1)]

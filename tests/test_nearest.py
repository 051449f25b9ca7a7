"""Nearest addresses and catchments against comparing every position with every address."""

import numpy as np
import pandas as pd
import pytest

from terraloom.functions.geodesy import vincenty_np
from terraloom.operators import nearest
from terraloom.plans import requests

NAN = float("nan")


@pytest.fixture(scope="module")
def tables(spark):
    rng = np.random.default_rng(3)
    # a dense town, scattered farms, points on both sides of the date line and near a pole
    x = np.concatenate([rng.normal(151, .03, 900), rng.uniform(115, 153, 80), [179.999, -179.98, 10, -170]])
    y = np.concatenate([rng.normal(-33, .03, 900), rng.uniform(-40, -12, 80), [-17, -17.01, 89.9, 89.8]])
    addresses = [(f"A{k:04}", float(a), float(b)) for k, (a, b) in enumerate(zip(x, y))]
    addresses += [("A0000X", *addresses[0][1:]), ("0FIRST", *addresses[5][1:])]
    asked = [(float(a), float(b)) for a, b in zip(rng.normal(151, .06, 60), rng.normal(-33, .06, 60))]
    asked += [(0.0, 0.0), (-0.0, 0.0), (-180.0, -17.0), (180.0, -17.0), (100.0, 90.0), (135.0, -25.0)]
    asked += [addresses[5][1:], addresses[5][1:], (150.0, -33.0)]
    bad = [(None, -33.0), (151.0, None), (NAN, -33.0), (151.0, NAN), (-33.0, 151.0), (181.0, 0.0)]
    rows = [(k, *p) for k, p in enumerate(asked + bad)]
    return (addresses, rows, len(asked), spark.createDataFrame(addresses, "address_pid string, x double, y double"),
            spark.createDataFrame(rows, "request_id long, longitude double, latitude double"))


def distances(addresses, position):
    x, y = (np.array([a[k] for a in addresses]) for k in (1, 2))
    return vincenty_np(np.full(len(x), position[0]), np.full(len(x), position[1]), x, y)


def test_nearest_address_of_all(tables):
    addresses, rows, valid, address_table, request_table = tables
    found = {r.request_id: r for r in requests.nearest_of(request_table, address_table).collect()}
    assert len(found) == len(rows)
    for k, *position in rows[:valid]:
        all_ways = distances(addresses, position)
        assert found[k].distance_m == pytest.approx(all_ways.min(), abs=1e-4)
        assert found[k].address_pid == min(a[0] for a, d in zip(addresses, all_ways) if d <= all_ways.min() + 1e-4)
    assert all(found[k].address_pid is None and found[k].distance_m is None for k in range(valid, len(rows)))


@pytest.mark.parametrize("radius", [300.0, 5000.0, 400_000.0])
def test_addresses_within_a_distance(tables, radius):
    addresses, rows, valid, address_table, request_table = tables
    found = dict(map(tuple, requests.counts_around(request_table, address_table, radius).collect()))
    assert found == {k: int((distances(addresses, p) <= radius).sum()) if k < valid else None for k, *p in rows}


def test_without_addresses(tables):
    _, rows, valid, address_table, request_table = tables
    none = address_table.limit(0)
    assert {r.address_pid for r in requests.nearest_of(request_table, none).collect()} == {None}
    counts = dict(map(tuple, requests.counts_around(request_table, none).collect()))
    assert counts == {k: 0 if k < valid else None for k, *_ in rows}


def test_nearest_address_across_many_tiles(tables, monkeypatch):
    monkeypatch.setattr(nearest, "PLACES_PER_TILE", 40)
    monkeypatch.setattr(nearest, "POSITIONS_PER_TASK", 1)
    test_nearest_address_of_all(tables)


@pytest.mark.parametrize("radius", [5000.0, 400_000.0])
def test_addresses_within_a_distance_across_many_tiles(tables, radius, monkeypatch):
    monkeypatch.setattr(nearest, "PLACES_PER_TILE", 40)
    monkeypatch.setattr(nearest, "POSITIONS_PER_TASK", 1)
    test_addresses_within_a_distance(tables, radius)


def test_positions_of_one_town_share_their_search(monkeypatch):
    rng = np.random.default_rng(8)
    town, asked = (pd.DataFrame({"x": rng.normal(151, .04, k), "y": rng.normal(-33, .04, k)}) for k in (4000, 600))
    town["n"] = rng.integers(1, 4, len(town))
    asked["n"] = 7
    walked, leaves_within = [], nearest.leaves_within

    def counted(levels, p, *rest):
        walked.append(len(p))
        return leaves_within(levels, p, *rest)

    monkeypatch.setattr(nearest, "leaves_within", counted)
    found = nearest._counts_in(nearest.Search.of(town), asked, 5000.0)
    want = [7 + town.n[vincenty_np(np.full(len(town), x), np.full(len(town), y), town.x, town.y) <= 5000].sum()
            for x, y in zip(found.x, found.y)]
    assert found.n.tolist() == want and len(found) == len(asked)
    assert sum(walked) <= len(asked) / 16


def test_places_at_the_edge_are_measured_along_the_ellipsoid():
    rng = np.random.default_rng(9)
    places = pd.DataFrame({"x": rng.normal(151, .04, 300), "y": rng.normal(-33, .04, 300), "n": 1})
    search = nearest.Search.of(places)
    # a radius that ends exactly at one of the places
    for k in range(0, 300, 30):
        ways = vincenty_np(np.full(300, 151.0), np.full(300, -33.0), search.rows.x, search.rows.y)
        found = nearest._counts_in(search, pd.DataFrame({"x": [151.0], "y": [-33.0], "n": [0]}), float(ways[k]))
        assert found.n.tolist() == [(ways <= ways[k]).sum()]

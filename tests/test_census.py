"""Allocation laws: exact quotas per block, points inside blocks, fixed by the seed."""

import numpy as np
from pyspark.sql import functions as F

from terraloom.functions import geometry as G
from terraloom.functions import shapes
from terraloom.plans import census


def test_reconciled_allocation_has_no_differences(spark, small):
    r = census.reconcile_allocation(spark, small)
    bad = r.filter((F.col("dwelling_diff") != 0) | (F.col("person_diff") != 0)).count()
    assert r.count() > 0 and bad == 0


def test_scattered_points_lie_in_their_block_and_repeat_with_the_seed(spark, small):
    pts = census.scatter_points(spark, small, seed=7)
    blocks = {r.mb_2021_code: r.geom_wkb for r in spark.read.parquet(f"{small}/mesh_blocks.parquet")
              .select("mb_2021_code", "geom_wkb").collect()}
    rows = pts.collect()
    assert len({r.point_id for r in rows}) == len(rows)
    by_block = {}
    for r in rows:
        by_block.setdefault(r.mb_2021_code, []).append((r.longitude, r.latitude))
    for code, xy in list(by_block.items())[:200]:
        edges = shapes.ring_edges(G.parse_wkb(bytes(blocks[code])))
        a = np.array(xy)
        assert shapes.contains_strict(edges, a[:, 0], a[:, 1]).all()
    again = {(r.point_id, r.longitude) for r in census.scatter_points(spark, small, seed=7).collect()}
    assert again == {(r.point_id, r.longitude) for r in rows}


def test_quota_allocation_repeats_evenly(spark):
    cands = spark.createDataFrame([("B", f"a{i}", 0, float(i), 0.0) for i in range(3)] +
                                  [("C", f"c{i}", 0, float(i), 1.0) for i in range(10)],
                                  "mb_2021_code string, cand_id string, slot int, x double, y double")
    quotas = spark.createDataFrame([("B", 8, 3), ("C", 4, 10)], "mb_2021_code string, quota int, n int")
    rows = census.allocate_to_quota(cands, quotas, seed=1).collect()
    b = [r.cand_id for r in rows if r.mb_2021_code == "B"]
    c = [r.cand_id for r in rows if r.mb_2021_code == "C"]
    assert len(b) == 8 and sorted(b.count(x) for x in set(b)) == [2, 3, 3]
    assert len(c) == 4 and len(set(c)) == 4


def test_tiles_and_rule_give_the_same_elevation(spark, small):
    from terraloom.plans import points
    tiles = points.tile_elevation(spark, small)
    via_tiles = {r.address_pid: r.elevation for r in points.address_elevation(spark, small, tiles).collect()}
    direct = {r.address_pid: r.elevation for r in points.address_elevation(spark, small).collect()}
    assert via_tiles == direct and len(direct) > 0

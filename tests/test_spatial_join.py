"""The grid-cell point-in-polygon join against a brute-force even-odd test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from terraloom.functions import shapes
from terraloom.operators import spatial_join as SJ


def square(x0, y0, x1, y1):
    return [x0, y0, x1, y0, x1, y1, x0, y1, x0, y0]


# Hand-made polygons: a square with a hole, a neighbour sharing an edge, a
# concave "C" shape and a thin sliver.
POLYS = [
    (1, [[square(0.0, 0.0, 1.0, 1.0), square(0.3, 0.3, 0.6, 0.6)]]),
    (2, [[square(1.0, 0.0, 2.0, 1.0)]]),
    (3, [[[2.2, 0.0, 3.0, 0.0, 3.0, 1.0, 2.2, 1.0, 2.2, 0.8, 2.8, 0.8, 2.8, 0.2, 2.2, 0.2, 2.2, 0.0]]]),
    (4, [[square(0.0, 1.2, 3.0, 1.2005)]]),
]


def brute(points, mode):
    out = set()
    for gid, parts in POLYS:
        edges = shapes.ring_edges([[np.array(r) for r in part] for part in parts])
        px, py = np.array([p[1] for p in points]), np.array([p[2] for p in points])
        strict = shapes.contains_strict(edges, px, py, tol=1e-10)
        near = ~shapes.contains_strict(edges, px, py, tol=0) & ~strict
        inside_any = shapes.contains_strict(edges, px, py, tol=0)
        for i, (pid, _, _) in enumerate(points):
            if mode == "within" and strict[i]:
                out.add((pid, gid))
            if mode == "intersects" and (strict[i] or inside_any[i] or on_edge(edges, px[i], py[i])):
                out.add((pid, gid))
    return out


def on_edge(edges, x, y, tol=1e-10):
    for ax, ay, bx, by in edges:
        dx, dy = bx - ax, by - ay
        ll = dx * dx + dy * dy
        t = min(1, max(0, ((x - ax) * dx + (y - ay) * dy) / ll)) if ll else 0
        if (x - ax - t * dx) ** 2 + (y - ay - t * dy) ** 2 <= tol * tol:
            return True
    return False


@pytest.mark.parametrize("cell", [0.05, 0.37, 2.0])
@pytest.mark.parametrize("mode", ["within", "intersects"])
def test_cell_join_equals_brute_force(spark, cell, mode):
    rng = np.random.default_rng(11)
    pts = [(i, float(x), float(y)) for i, (x, y) in enumerate(zip(np.round(rng.uniform(-0.2, 3.2, 600), 8),
                                                                   np.round(rng.uniform(-0.2, 1.4, 600), 8)))]
    # Odd points: on a shared edge, on a hole edge, on a vertex, in the hole.
    pts += [(1000, 1.0, 0.5), (1001, 0.3, 0.45), (1002, 0.0, 0.0), (1003, 0.45, 0.45), (1004, 2.5, 0.5)]
    polys = spark.createDataFrame([(g, p) for g, p in POLYS], "gid int, poly array<array<array<double>>>")
    index = SJ.build_cell_index(polys, "gid", [], cell)
    df = spark.createDataFrame(pts, "pid int, x double, y double")
    got = {(r.pid, r.m.gid) for r in SJ.attach_cells(df, index, cell)
           .select("pid", F.explode(SJ.match_entries(mode)).alias("m")).collect()}
    assert got == brute(pts, mode)

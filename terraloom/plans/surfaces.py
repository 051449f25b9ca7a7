"""Weather surfaces: linear and radial basis interpolation, Voronoi cells.

There is one site per listed weather station, however many readings arrive,
so each surface is fitted once on the driver from the site table.  Evaluation
runs on Spark over the large side: the address grid for linear interpolation
(located in triangles by the same grid-cell join used for boundaries), or a
generated grid for the radial basis surface.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terraloom.functions import geometry as G
from terraloom.operators import spatial_join as SJ
from terraloom.plans import points, weather
from terraloom.sources.tables import Release

# Temperature falls by about one degree per 150 m of height.
LAPSE_METRES_PER_DEGREE = 150.0
RBF_EPSILON = 0.05
RBF_GRID = (138.0, -38.0, 0.05, 245, 161)  # west, south, step, columns, rows
VORONOI_BOX = (138.0, -38.0, 150.2, -30.0)


def collect_sites(sites: DataFrame, value_cols: list[str]) -> pd.DataFrame:
    """Bring the (small) site table to the driver, one row per position."""
    once = (sites.groupBy("longitude", "latitude")
            .agg(F.min_by(F.struct("wmo", *value_cols), "wmo").alias("s"))
            .select("longitude", "latitude", "s.*"))
    return once.toPandas().sort_values("wmo").reset_index(drop=True)


# --------------------------------------------------------------- triangulation

HULL = -1  # the corner at infinity that triangles beyond the hull's edges share


def _cross(p: list, q: list):
    return p[0] * q[1] - p[1] * q[0]


def _signs(exact, *corners: np.ndarray) -> np.ndarray:
    """Signs of a determinant over rows of points, relative to the last of them.

    `exact` gives the determinant and the sum of its terms' sizes. Values within rounding error
    of zero are computed again with fractions.
    """
    columns = [list(c.T) for c in corners]
    value, size = exact(*[[x - y for x, y in zip(c, columns[-1])] for c in columns[:-1]])
    signs = np.sign(value)
    for k in np.flatnonzero(np.abs(value) <= 4e-15 * size):
        point = [[Fraction(float(x[k])) for x in c] for c in columns]
        value, _ = exact(*[[x - y for x, y in zip(c, point[-1])] for c in point[:-1]])
        signs[k] = (value > 0) - (value < 0)
    return signs


def _turn(a: list, b: list):
    """Positive where the last point lies to the left of the line from a to b."""
    return _cross(a, b), abs(a[0] * b[1]) + abs(a[1] * b[0])


def _circle(a: list, b: list, c: list):
    """Positive where the last point lies inside the circle through a, b and c."""
    value = size = 0
    for p, q, r in ((a, b, c), (b, c, a), (c, a, b)):
        lift = p[0] * p[0] + p[1] * p[1]
        value = value + lift * _cross(q, r)
        size = size + lift * _turn(q, r)[1]
    return value, size


def _reached(pts: np.ndarray, tris: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Triangles whose circle holds p; beyond the hull the circle is the outer half-plane."""
    a, b, c = (pts[tris[:, k]] for k in range(3))
    point = np.broadcast_to(p, a.shape)
    outer = tris[:, 2] == HULL
    hit = np.empty(len(tris), bool)
    hit[~outer] = _signs(_circle, a[~outer], b[~outer], c[~outer], point[~outer]) > 0
    side = _signs(_turn, a[outer], b[outer], point[outer])
    between = ((a[outer] - p) * (b[outer] - p)).sum(axis=1) < 0
    hit[outer] = (side > 0) | ((side == 0) & between)
    return hit


def delaunay(pts: np.ndarray) -> list[tuple[int, int, int]]:
    """Delaunay triangles (counter-clockwise index triples) that fill the points' convex hull.

    Points go in one by one: the triangles whose circle holds the new point make way for
    triangles from their outline to it. Points in one line have no triangles.
    """
    n = len(pts)
    apart = np.flatnonzero((pts != pts[:1]).any(axis=1))
    if not len(apart):
        return []
    second = apart[0]
    sides = _signs(_turn, *(np.broadcast_to(pts[k], pts.shape) for k in (0, second)), pts)
    if not sides.any():
        return []
    third = np.flatnonzero(sides)[0]
    a, b, c = (0, second, third) if sides[third] > 0 else (second, 0, third)
    tris = np.array([(a, b, c), (b, a, HULL), (c, b, HULL), (a, c, HULL)])
    for i in range(n):
        if i in (a, b, c):
            continue
        hit = _reached(pts, tris, pts[i])
        old = tris[hit]
        edges = np.concatenate([old[:, [0, 1]], old[:, [1, 2]], old[:, [2, 0]]])
        inner = np.isin(edges @ [n + 1, 1], edges @ [1, n + 1])
        new = [(v, i, HULL) if u == HULL else (i, u, HULL) if v == HULL else (u, v, i)
               for u, v in edges[~inner].tolist()]
        tris = np.concatenate([tris[~hit], np.array(new, int).reshape(-1, 3)])
    return [tuple(t) for t in tris[tris[:, 2] != HULL].tolist()]


def interpolate_linear(spark: SparkSession, targets: DataFrame, sites: pd.DataFrame,
                       measures: list[str]) -> DataFrame:
    """Barycentric blend of site values on the Delaunay triangle holding each target.

    targets has x, y (doubles); sites has longitude, latitude and measures.
    Targets outside the sites' hull get NULL measures.
    """
    xy = sites[["longitude", "latitude"]].to_numpy(float)
    tris = delaunay(xy)
    rows = []
    for k, (a, b, c) in enumerate(tris):
        ring = [float(v) for v in (xy[a, 0], xy[a, 1], xy[b, 0], xy[b, 1], xy[c, 0], xy[c, 1], xy[a, 0], xy[a, 1])]
        vals = []
        for m in measures:
            for v in (sites[m].iloc[a], sites[m].iloc[b], sites[m].iloc[c]):
                vals.append(None if pd.isna(v) else float(v))
        rows.append((k, [[ring]], *[float(v) for v in ring[:6]], *vals))
    cols = ["tri int", "poly array<array<array<double>>>", "x1 double", "y1 double", "x2 double",
            "y2 double", "x3 double", "y3 double"]
    for m in measures:
        cols += [f"{m}_1 double", f"{m}_2 double", f"{m}_3 double"]
    tri_df = spark.createDataFrame(rows, ", ".join(cols))
    attrs = [c.split(" ")[0] for c in cols if not c.startswith("poly")]
    size = SJ.choose_cell_size(tri_df)
    index = SJ.build_cell_index(tri_df, "tri", attrs, size)
    joined = SJ.attach_cells(targets, index, size, how="left")
    hit = F.array_min(F.coalesce(SJ.match_entries("intersects"), F.array()))
    located = joined.withColumn("t", hit).drop("cell_key", "x0", "y0", "entries")
    t = F.col("t")
    det = (t["y2"] - t["y3"]) * (t["x1"] - t["x3"]) + (t["x3"] - t["x2"]) * (t["y1"] - t["y3"])
    w1 = ((t["y2"] - t["y3"]) * (F.col("x") - t["x3"]) + (t["x3"] - t["x2"]) * (F.col("y") - t["y3"])) / det
    w2 = ((t["y3"] - t["y1"]) * (F.col("x") - t["x3"]) + (t["x1"] - t["x3"]) * (F.col("y") - t["y3"])) / det
    w3 = F.lit(1.0) - w1 - w2
    out = located
    for m in measures:
        out = out.withColumn(m, w1 * t[f"{m}_1"] + w2 * t[f"{m}_2"] + w3 * t[f"{m}_3"])
    return out.drop("t")


def fresh_sites(files: DataFrame) -> DataFrame:
    return weather.latest_readings(files)


def interpolated_grid(rel: Release) -> DataFrame:
    spark = rel.spark
    sites = collect_sites(fresh_sites(rel.weather_files).filter(F.col("air_temp").isNotNull()),
                          ["air_temp", "rain", "altitude"])
    grid = points.grid_counts(points.points(rel)).select(
        "longitude", "latitude", "address_count",
        F.col("longitude").cast("double").alias("x"), F.col("latitude").cast("double").alias("y"))
    return interpolate_linear(spark, grid, sites, ["air_temp", "rain", "altitude"])


def interpolate_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Fresh station temperature, rain and altitude interpolated onto the address grid."""
    g = interpolated_grid(Release(spark, root))
    return g.select("longitude", "latitude", "air_temp", "rain", "altitude")


def adjusted_grid(rel: Release) -> DataFrame:
    g = interpolated_grid(rel)
    i, j = points.cell_index(F.col("longitude"), F.col("latitude"))
    # Grid points off the raster keep their row with no ground value.
    g = g.withColumn("ground", F.when(points.on_raster(i, j), points.raster_value(i, j)))
    return g.withColumn("air_temp_adjusted",
                        F.col("air_temp") + (F.col("altitude") - F.col("ground")) / LAPSE_METRES_PER_DEGREE)


def adjust_for_elevation(spark: SparkSession, root: str) -> DataFrame:
    """Interpolated temperatures corrected for station altitude against ground elevation."""
    g = adjusted_grid(Release(spark, root))
    return g.select("longitude", "latitude", "air_temp", "ground", "air_temp_adjusted")


def weather_to_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Elevation-adjusted temperature and rain on the address grid, with address counts."""
    g = adjusted_grid(Release(spark, root))
    return g.select("longitude", "latitude", "address_count", "ground", "air_temp", "air_temp_adjusted", "rain")


# ------------------------------------------------------------- radial basis

def rbf_kernel(r: np.ndarray, epsilon: float = RBF_EPSILON) -> np.ndarray:
    return 1.0 / np.sqrt((r / epsilon) ** 2 + 1)


def rain_surface_rbf(spark: SparkSession, root: str, epsilon: float = RBF_EPSILON) -> DataFrame:
    """Rain on a regular grid from a radial basis fit through fresh station readings."""
    rel = Release(spark, root)
    sites = collect_sites(fresh_sites(rel.weather_files).filter(F.col("rain").isNotNull()), ["rain"])
    xy = sites[["longitude", "latitude"]].to_numpy(float)
    r = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1))
    w = np.linalg.solve(rbf_kernel(r, epsilon), sites["rain"].to_numpy(float)) if len(xy) else np.zeros(0)
    west, south, step, ncols, nrows = RBF_GRID
    site_arr = F.array(*[F.struct(F.lit(float(x)).alias("x"), F.lit(float(y)).alias("y"),
                                  F.lit(float(wt)).alias("w")) for (x, y), wt in zip(xy, w)])
    grid = (spark.range(ncols * nrows)
            .select((F.lit(west) + (F.col("id") % ncols) * step).alias("longitude"),
                    (F.lit(south) + F.floor(F.col("id") / ncols) * step).alias("latitude")))
    value = F.aggregate(site_arr, F.lit(0.0), lambda acc, s: acc + s["w"] / F.sqrt(
        (F.pow(F.col("longitude") - s["x"], 2) + F.pow(F.col("latitude") - s["y"], 2)) / (epsilon * epsilon) + 1))
    return grid.select("longitude", "latitude", value.alias("rain"))


# ------------------------------------------------------------------ Voronoi

def clip_half_plane(poly: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Part of a convex polygon (open ring, (k, 2)) nearer to a than to b (ties kept)."""
    if len(poly) == 0:
        return poly
    n = b - a
    c = (b @ b - a @ a) / 2
    s = poly @ n - c  # <= 0 on a's side
    out = []
    k = len(poly)
    for i in range(k):
        p, q = poly[i], poly[(i + 1) % k]
        sp, sq = s[i], s[(i + 1) % k]
        if sp <= 0:
            out.append(p)
        if (sp < 0 < sq) or (sq < 0 < sp):
            t = sp / (sp - sq)
            out.append(p + t * (q - p))
    return np.array(out).reshape(-1, 2)


def voronoi_cells(spark: SparkSession, root: str, box: tuple[float, float, float, float] = VORONOI_BOX) -> DataFrame:
    """Voronoi cells of fresh stations within a fixed box, clipped to the box."""
    rel = Release(spark, root)
    sites = collect_sites(fresh_sites(rel.weather_files), [])
    xy = sites[["longitude", "latitude"]].to_numpy(float)
    x0, y0, x1, y1 = box
    rect = np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1]])
    rows = []
    for i, (wmo, p) in enumerate(zip(sites["wmo"], xy)):
        if not (x0 <= p[0] <= x1 and y0 <= p[1] <= y1):
            continue
        cell = rect
        for j, q in enumerate(xy):
            if j != i:
                cell = clip_half_plane(cell, p, q)
        if len(cell) < 3:
            continue
        ring = np.vstack([cell, cell[:1]]).ravel()
        area = float(abs(np.dot(cell[:, 0], np.roll(cell[:, 1], -1)) - np.dot(np.roll(cell[:, 0], -1), cell[:, 1])) / 2)
        rows.append((int(wmo), G.build_wkb([[ring]], multi=False), area))
    return spark.createDataFrame(rows, "wmo int, geom_wkb binary, area double")

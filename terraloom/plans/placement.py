"""Which locality an address lies in, and which localities lie next to each other.

All three jobs look up grid cells: a point finds the polygon edges near it in its own cell, and two
localities meet where their edges share a cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from terraloom.functions import geometry as G
from terraloom.operators import spatial_join as SJ
from terraloom.plans import flatten, layers, staging
from terraloom.sources.tables import Release

# Degrees from a locality's boundary within which each further step still takes a point.
STEPS = (0.0001, 0.0002, 0.0003)
# Degrees between two localities that count as neighbours.
NEIGHBOUR_DISTANCE = 0.001
# Rounding error allowed on a distance between coordinates of eight decimals.
ROUNDING = 1e-12


def nearest_shape(points: DataFrame, polys: DataFrame, steps: tuple[float, ...] = STEPS) -> DataFrame:
    """Add the shape that holds each point, or the nearest one in the first step that reaches any.

    `polys` has gid, bdy_pid and poly; a shape may span several rows. `points` has x and y. Adds
    bdy_pid, step (0: strictly inside) and distance in degrees, all NULL where no step reaches one.
    """
    size = SJ.choose_cell_size(polys)
    index = SJ.build_cell_index(polys, "gid", ["bdy_pid"], size, reach=steps[-1] + ROUNDING)
    inside = f"{SJ.inside_sql('e', 'x', 'y')} AND NOT {SJ.on_edge_sql('e', 'x', 'y')}"
    near = F.expr(f"""transform(entries, e -> named_struct(
        'bdy_pid', e.bdy_pid,
        'distance', CASE WHEN {inside} THEN -1.0D ELSE {SJ.distance_sql('e', 'x', 'y')} END))""")
    step = "CASE WHEN n.distance < 0 THEN 0 " + " ".join(
        f"WHEN n.distance <= {reach + ROUNDING!r}D THEN {i}" for i, reach in enumerate(steps, 1)) + " END"
    best = F.expr(f"""array_min(filter(transform(near, n -> named_struct(
        'step', {step}, 'distance', greatest(n.distance, 0.0D), 'bdy_pid', n.bdy_pid)),
        n -> n.step IS NOT NULL))""")
    return (SJ.attach_cells(points, index, size, how="left")
            .withColumn("near", near).withColumn("best", best)
            .select(*points.columns, "best.bdy_pid", "best.step", "best.distance"))


def locality_shapes(rel: Release) -> DataFrame:
    return SJ.layer_polygons(layers.layer(rel, "locality")).select("gid", "bdy_pid", "poly")


def assign_with_tolerance(spark: SparkSession, root: str) -> DataFrame:
    """The locality of every live address with a point, also when the point lies just outside it."""
    rel = Release(spark, root)
    points = (staging.live(staging.latest_rows(rel.address_detail)).select("address_detail_pid")
              .join(staging.default_points(rel.address_default_geocode), "address_detail_pid")
              .select(F.col("address_detail_pid").alias("address_pid"),
                      F.col("longitude").cast("double").alias("x"),
                      F.col("latitude").cast("double").alias("y")))
    return nearest_shape(points, locality_shapes(rel)).select(
        "address_pid", F.col("bdy_pid").alias("locality_pid"), "step", "distance")


def rehomed(addresses: DataFrame, polys: DataFrame) -> DataFrame:
    """Addresses whose locality has no polygon, with the locality whose polygon holds their point.

    An address in no polygon keeps its locality. `addresses` has address_pid, locality_pid,
    longitude and latitude.
    """
    known = polys.select(F.col("bdy_pid").alias("locality_pid")).distinct()
    homeless = (addresses.join(known, "locality_pid", "left_anti")
                .select("address_pid", F.col("locality_pid").alias("old_locality_pid"),
                        F.col("longitude").cast("double").alias("x"),
                        F.col("latitude").cast("double").alias("y")))
    size = SJ.choose_cell_size(polys)
    index = SJ.build_cell_index(polys, "gid", ["bdy_pid"], size)
    found = F.array_min(F.transform(SJ.match_entries("within"), lambda e: e["bdy_pid"]))
    return (SJ.attach_cells(homeless, index, size, how="left")
            .select("address_pid", "old_locality_pid",
                    F.coalesce(found, "old_locality_pid").alias("new_locality_pid"))
            .withColumn("moved", ~F.col("new_locality_pid").eqNullSafe(F.col("old_locality_pid"))))


def rehome_addresses(spark: SparkSession, root: str) -> DataFrame:
    """New localities for the addresses of localities without a polygon."""
    rel = Release(spark, root)
    return rehomed(flatten.build_addresses(spark, root), locality_shapes(rel))


def _side(p: str, q: str, r: str) -> str:
    """Sign of the turn p -> q -> r, each given as 'x, y' column names."""
    (px, py), (qx, qy), (rx, ry) = (s.split(", ") for s in (p, q, r))
    return f"sign(({qx} - {px}) * ({ry} - {py}) - ({qy} - {py}) * ({rx} - {px}))"


def close_shapes(polys: DataFrame, distance: float = NEIGHBOUR_DISTANCE) -> DataFrame:
    """Ordered pairs (bdy_pid, other_pid) of different shapes at most `distance` apart.

    Edges meet in the grid cells of the one and the widened cells of the other, so only edges near
    each other are compared. A shape wholly inside another has no edge near it; the first vertex of
    each of its parts finds the shape around it.
    """
    reach = distance + ROUNDING
    size = SJ.choose_cell_size(polys, per_side=16)
    edges = (polys.select("bdy_pid", F.explode(G.edges("poly")).alias("e"))
             .select("bdy_pid", "e.ax", "e.ay", "e.bx", "e.by"))
    a = SJ.edge_cells(edges, size, 1e-9)
    b = SJ.edge_cells(edges, size, reach + 1e-9).select(
        "cx", "cy", F.col("bdy_pid").alias("other_pid"), F.col("ax").alias("cx0"), F.col("ay").alias("cy0"),
        F.col("bx").alias("dx0"), F.col("by").alias("dy0"))
    ends = [F.struct(F.col(x).alias("x"), F.col(y).alias("y"))
            for x, y in (("ax", "ay"), ("bx", "by"), ("cx0", "cy0"), ("dx0", "dy0"))]
    first = F.struct("ax", "ay", "bx", "by")
    second = F.struct(F.col("cx0").alias("ax"), F.col("cy0").alias("ay"),
                      F.col("dx0").alias("bx"), F.col("dy0").alias("by"))
    crossing = (f"{_side('ax, ay', 'bx, by', 'cx0, cy0')} * {_side('ax, ay', 'bx, by', 'dx0, dy0')} < 0 AND "
                f"{_side('cx0, cy0', 'dx0, dy0', 'ax, ay')} * {_side('cx0, cy0', 'dx0, dy0', 'bx, by')} < 0")
    gap = " OR ".join(f"{SJ.segment_distance2_sql(seg, f'{end}.x', f'{end}.y')} <= {reach * reach!r}D"
                      for seg, end in (("s2", "p1"), ("s2", "p2"), ("s1", "p3"), ("s1", "p4")))
    boxes = (f"least(ax, bx) <= greatest(cx0, dx0) + {reach!r}D AND least(cx0, dx0) <= greatest(ax, bx) + {reach!r}D "
             f"AND least(ay, by) <= greatest(cy0, dy0) + {reach!r}D AND least(cy0, dy0) <= greatest(ay, by) + {reach!r}D")
    met = (a.join(b, ["cx", "cy"]).where("bdy_pid < other_pid").where(boxes)
           .withColumns({"s1": first, "s2": second, **{f"p{i}": e for i, e in enumerate(ends, 1)}})
           .where(f"({crossing}) OR {gap}").select("bdy_pid", "other_pid"))

    cell = SJ.choose_cell_size(polys)
    index = SJ.build_cell_index(polys.withColumnRenamed("bdy_pid", "holder"), "gid", ["holder"], cell)
    corners = (polys.select("bdy_pid", F.explode("poly").alias("part"))
               .select("bdy_pid", F.expr("part[0][0]").alias("x"), F.expr("part[0][1]").alias("y")))
    held = (SJ.attach_cells(corners, index, cell)
            .select("bdy_pid", F.explode(SJ.match_entries("within")).alias("e"))
            .select("bdy_pid", F.col("e.holder").alias("other_pid")).where("bdy_pid != other_pid"))

    pairs = met.union(held).distinct()
    return pairs.union(pairs.select("other_pid", "bdy_pid")).distinct()


def adjacent_localities(spark: SparkSession, root: str) -> DataFrame:
    """Localities whose polygons touch, overlap or lie within about 100 metres of each other."""
    return close_shapes(locality_shapes(Release(spark, root))).select(
        F.col("bdy_pid").alias("locality_pid"), F.col("other_pid").alias("neighbour_locality_pid"))

"""Point-in-polygon joins as one equi-join on a grid cell.

Catalyst has no spatial index, so a bare containment predicate would plan as
a nested loop.  Instead the polygon side is indexed on a regular grid:

* every edge is listed in each cell it meets (optionally widened by a reach,
  for distance tests);
* for every cell of a polygon's box the even-odd parity of the cell's
  south-west corner is computed once, from the crossings of the cell row's
  bottom line (a window over the row);
* cells that no edge meets and whose corner is outside are dropped, cells
  fully inside keep an empty edge list.

A point then looks up exactly one cell (its own), so no pair is produced
twice, and its parity is the corner parity flipped by every edge crossing
the short path point -> west cell side -> south-west corner.  That test is
a `filter` over the cell's edges: JVM-side, no Python on the point side.

Grid lines sit 0.37e-8 degrees off the 1e-8 lattice that stored coordinates
use, so no stored vertex or point ever lies on a grid line.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terraloom.functions import geometry as G

GRID_OFFSET = 0.37e-8
ORIGIN_X = -180.0 - GRID_OFFSET
ORIGIN_Y = -90.0 - GRID_OFFSET
ROW_BITS = 22  # cell key = column << 22 | row
ON_EDGE = 1e-10  # degrees: a point this close to an edge lies on it
MIN_CELL = 1e-4
MAX_CELL = 2.0
BROADCAST_BYTES = 64 * 1024 * 1024


def choose_cell_size(polys: DataFrame, poly_col: str = "poly", per_side: int = 4) -> float:
    """A cell size from the polygons' typical box: median side / per_side.

    Only three numbers come back to the driver.  The size is a multiple of
    1e-6, so grid lines stay off the coordinate lattice.
    """
    stats = (polys.select(G.bbox(poly_col).alias("b"))
             .select(F.greatest(F.col("b.max_x") - F.col("b.min_x"),
                                F.col("b.max_y") - F.col("b.min_y")).alias("side"))
             .agg(F.percentile_approx("side", 0.5).alias("median")).first())
    median = stats["median"] if stats and stats["median"] else 1.0
    size = min(max(median / per_side, MIN_CELL), MAX_CELL)
    return round(size, 6)


def cell_columns(x: Column, y: Column, cell_size: float) -> tuple[Column, Column]:
    cx = F.floor((x - F.lit(ORIGIN_X)) / F.lit(cell_size))
    cy = F.floor((y - F.lit(ORIGIN_Y)) / F.lit(cell_size))
    return cx, cy


def cell_key(cx: Column, cy: Column) -> Column:
    return F.shiftleft(cx.cast("long"), ROW_BITS) + cy.cast("long")


def edge_cells(edges: DataFrame, cell_size: float, pad: float) -> DataFrame:
    """Repeat each edge (ax, ay, bx, by) for every cell (cx, cy) within `pad` of it.

    Goes column by column, then over the rows of the edge's span inside that column.
    """
    s = float(cell_size)
    col_lo = F.floor((F.least("ax", "bx") - pad - F.lit(ORIGIN_X)) / s)
    col_hi = F.floor((F.greatest("ax", "bx") + pad - F.lit(ORIGIN_X)) / s)
    columns = edges.withColumn("cx", F.explode(F.sequence(col_lo, col_hi)))
    xl = F.greatest(F.least("ax", "bx"), F.lit(ORIGIN_X) + F.col("cx") * s - pad)
    xr = F.least(F.greatest("ax", "bx"), F.lit(ORIGIN_X) + (F.col("cx") + 1) * s + pad)

    def slope_y(xv: Column) -> Column:
        return F.when(F.col("ax") == F.col("bx"), F.col("ay")).otherwise(
            F.col("ay") + (xv - F.col("ax")) * (F.col("by") - F.col("ay")) / (F.col("bx") - F.col("ax")))

    upright = F.col("ax") == F.col("bx")
    ylo = F.when(upright, F.least("ay", "by")).otherwise(F.least(slope_y(xl), slope_y(xr)))
    yhi = F.when(upright, F.greatest("ay", "by")).otherwise(F.greatest(slope_y(xl), slope_y(xr)))
    return columns.withColumn("cy", F.explode(F.sequence(
        F.floor((ylo - pad - F.lit(ORIGIN_Y)) / s), F.floor((yhi + pad - F.lit(ORIGIN_Y)) / s))))


def build_cell_index(polys: DataFrame, id_col: str, attrs: list[str], cell_size: float,
                     poly_col: str = "poly", reach: float = 0.0) -> DataFrame:
    """Index polygons on a grid.

    `polys` holds one polygon per row, unique in `id_col`, with `attrs`
    carried into the index.  `reach` widens each edge's cells so that every
    edge within that distance of a point is in the point's cell.

    Returns one row per cell: cell_key, x0, y0 (its south-west corner) and
    `entries`, an array of struct(attrs..., parity, edges).
    """
    s = float(cell_size)
    pad = reach + 1e-9
    keep = [id_col] + [a for a in attrs if a != id_col]
    base = polys.select(*keep, poly_col)

    edges = (base.select(id_col, F.explode(G.edges(poly_col)).alias("e"))
             .select(id_col, "e.ax", "e.ay", "e.bx", "e.by")
             .filter("not (ax = bx and ay = by)"))

    ec = (edge_cells(edges, s, pad).groupBy(id_col, "cx", "cy")
          .agg(F.collect_list(F.struct("ax", "ay", "bx", "by")).alias("edges")))

    # Corner parity: crossings of each row's bottom line, counted from the east.
    cross = (edges
             .withColumn("cy", F.explode(F.sequence(
                 F.floor((F.least("ay", "by") - F.lit(ORIGIN_Y)) / s),
                 F.floor((F.greatest("ay", "by") - F.lit(ORIGIN_Y)) / s) + 1)))
             .withColumn("yl", F.lit(ORIGIN_Y) + F.col("cy") * s)
             .filter((F.col("ay") > F.col("yl")) != (F.col("by") > F.col("yl")))
             .select(id_col, "cy",
                     (F.col("ax") + (F.col("yl") - F.col("ay")) * (F.col("bx") - F.col("ax"))
                      / (F.col("by") - F.col("ay"))).alias("x"),
                     F.lit(None).cast("long").alias("cx")))
    box = base.select(id_col, G.bbox(poly_col).alias("b"))
    corners = (box
               .withColumn("cx", F.explode(F.sequence(
                   F.floor((F.col("b.min_x") - pad - F.lit(ORIGIN_X)) / s),
                   F.floor((F.col("b.max_x") + pad - F.lit(ORIGIN_X)) / s))))
               .withColumn("cy", F.explode(F.sequence(
                   F.floor((F.col("b.min_y") - pad - F.lit(ORIGIN_Y)) / s),
                   F.floor((F.col("b.max_y") + pad - F.lit(ORIGIN_Y)) / s))))
               .select(id_col, "cy", (F.lit(ORIGIN_X) + F.col("cx") * s).alias("x"), "cx"))
    w = (Window.partitionBy(id_col, "cy")
         .orderBy(F.col("x").desc(), F.col("cx").isNull().asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    parity = (corners.unionByName(cross)
              .withColumn("n", F.sum(F.when(F.col("cx").isNull(), 1).otherwise(0)).over(w))
              .filter(F.col("cx").isNotNull())
              .select(id_col, "cx", "cy", (F.col("n") % 2).cast("int").alias("parity")))

    cells = (parity.join(ec, [id_col, "cx", "cy"], "left")
             .filter(F.col("edges").isNotNull() | (F.col("parity") == 1))
             .withColumn("edges", F.coalesce("edges", F.array().cast(
                 "array<struct<ax:double,ay:double,bx:double,by:double>>"))))
    attr_df = base.select(*keep)
    entries = cells.join(attr_df, id_col)
    # The index is bounded by the polygon layers (fixed-size inputs) and is
    # read twice, to measure it and to join it, so it is kept once built.
    return (entries.groupBy("cx", "cy")
            .agg(F.collect_list(F.struct(*keep, "parity", "edges")).alias("entries"))
            .select(cell_key(F.col("cx"), F.col("cy")).alias("cell_key"),
                    (F.lit(ORIGIN_X) + F.col("cx") * s).alias("x0"),
                    (F.lit(ORIGIN_Y) + F.col("cy") * s).alias("y0"),
                    "entries")
            .persist(StorageLevel.MEMORY_AND_DISK))


# ------------------------------------------------------------ point tests

def _xint(g: str, py: str) -> str:
    return f"({g}.ax + ({py} - {g}.ay) * ({g}.bx - {g}.ax) / ({g}.by - {g}.ay))"


def _yint(g: str, x0: str) -> str:
    return f"({g}.ay + ({x0} - {g}.ax) * ({g}.by - {g}.ay) / ({g}.bx - {g}.ax))"


def segment_distance2_sql(g: str, px: str, py: str) -> str:
    """Squared distance from (px, py) to the segment g."""
    dx = f"({g}.bx - {g}.ax)"
    dy = f"({g}.by - {g}.ay)"
    t = (f"greatest(0.0D, least(1.0D, CASE WHEN {dx} * {dx} + {dy} * {dy} = 0 THEN 0.0D ELSE "
         f"(({px} - {g}.ax) * {dx} + ({py} - {g}.ay) * {dy}) / ({dx} * {dx} + {dy} * {dy}) END))")
    return (f"(pow({px} - {g}.ax - {t} * {dx}, 2) + pow({py} - {g}.ay - {t} * {dy}, 2))")


def inside_sql(entry: str, px: str, py: str, x0: str = "x0", y0: str = "y0") -> str:
    """Even-odd containment of (px, py) in the polygon of an index entry."""
    h = (f"size(filter({entry}.edges, g -> CASE WHEN (g.ay > {py}) != (g.by > {py}) THEN "
         f"{_xint('g', py)} > {x0} AND {_xint('g', py)} < {px} ELSE false END))")
    v = (f"size(filter({entry}.edges, g -> CASE WHEN (g.ax > {x0}) != (g.bx > {x0}) THEN "
         f"{_yint('g', x0)} > {y0} AND {_yint('g', x0)} <= {py} ELSE false END))")
    return f"(({entry}.parity + {h} + {v}) % 2 = 1)"


def on_edge_sql(entry: str, px: str, py: str, tol: float = ON_EDGE) -> str:
    return f"exists({entry}.edges, g -> {segment_distance2_sql('g', px, py)} <= {tol * tol}D)"


def distance_sql(entry: str, px: str, py: str) -> str:
    """Distance to the nearest listed edge (NULL when the cell lists none)."""
    return f"sqrt(array_min(transform({entry}.edges, g -> {segment_distance2_sql('g', px, py)})))"


def index_bytes(index: DataFrame) -> int:
    """Approximate size of an index, from its rows and listed edges."""
    row = index.select(
        F.count("*").alias("cells"),
        F.sum(F.aggregate("entries", F.lit(0).cast("long"),
                          lambda acc, e: acc + F.size(e["edges"]) + 1)).alias("items")).first()
    return int((row["cells"] or 0) * 64 + (row["items"] or 0) * 48)


def attach_cells(points: DataFrame, index: DataFrame, cell_size: float, x: str = "x", y: str = "y",
                 how: str = "inner", broadcast_limit: int = BROADCAST_BYTES) -> DataFrame:
    """Join points to their cell's index row (one row per point at most).

    The index is broadcast only when its measured size is under the limit;
    otherwise both sides shuffle on the cell key and adaptive execution
    splits hot cells.
    """
    cx, cy = cell_columns(F.col(x), F.col(y), cell_size)
    keyed = points.withColumn("cell_key", cell_key(cx, cy))
    side = F.broadcast(index) if index_bytes(index) <= broadcast_limit else index
    return keyed.join(side, "cell_key", how)


def match_entries(mode: str = "within", px: str = "x", py: str = "y") -> Column:
    """Entries of the joined cell whose polygon holds the point.

    mode 'within': strictly inside (edge points are outside);
    'intersects': inside or on an edge.
    """
    if mode == "within":
        cond = f"{inside_sql('e', px, py)} AND NOT {on_edge_sql('e', px, py)}"
    elif mode == "intersects":
        cond = f"{inside_sql('e', px, py)} OR {on_edge_sql('e', px, py)}"
    else:
        raise ValueError(mode)
    return F.expr(f"filter(entries, e -> {cond})")


def layer_polygons(boundary: DataFrame, layers: list[str] | None = None) -> DataFrame:
    """Boundary rows with their geometry decoded to the nested-array form."""
    df = boundary if layers is None else boundary.filter(F.col("layer").isin(layers))
    # Decoded once and kept: the layer is read for cell sizing and indexing.
    return df.withColumn("poly", G.wkb_to_poly("geom_wkb")).persist(StorageLevel.MEMORY_AND_DISK)

"""Jobs over address points: grids, longitude cuts, geohash order, elevation.

"Points" are live principal addresses with the point of their default
geocode (see `staging.principal_points`).  Every job here is a projection,
a map-side combined aggregate, or a join keyed on a computed cell, so none
gathers address-sized data in one task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from terraloom.functions import geometry as G
from terraloom.functions import geodesy
from terraloom.functions.codes import code_list
from terraloom.functions import names as N
from terraloom.operators import ranking
from terraloom.plans import flatten, staging
from terraloom.sources.tables import Release

# Latitude span of the stripes: the country's southern- and northernmost
# address latitudes, fixed so stripes are comparable between releases.
STRIPE_MIN_LAT = -43.58311104
STRIPE_MAX_LAT = -9.22990371
# End cuts sit this far beyond the extreme longitudes, so every point falls
# inside a stripe with an open upper edge.
CUT_MARGIN = 0.0001
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def points(rel: Release) -> DataFrame:
    return staging.principal_points(rel.address_detail, rel.address_default_geocode)


# ----------------------------------------------------------------- grid, cuts

def grid_counts(pts: DataFrame, decimals: int = 3, weight: Column | None = None) -> DataFrame:
    """Points per grid cell, rounding (halves away from zero) to `decimals`."""
    w = F.lit(1) if weight is None else weight
    lon = F.round("longitude", decimals).cast(f"decimal({3 + decimals},{decimals})")
    lat = F.round("latitude", decimals).cast(f"decimal({2 + decimals},{decimals})")
    return (pts.groupBy(lon.alias("longitude"), lat.alias("latitude"))
            .agg(F.sum(w).cast("long").alias("address_count")))


def address_grid_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live principal addresses per cell of a grid of about 100 metres."""
    return grid_counts(points(Release(spark, root)))


def longitude_cut_rows(spark: SparkSession, pts: DataFrame,
                       rows_per_bucket: int = ranking.ROWS_PER_BUCKET) -> list[tuple[int, float, float]]:
    """(partition_id, percentile, longitude) for cuts 0..100; none without points."""
    shares = [k / 100 for k in range(101)]
    cuts = ranking.exact_quantiles(pts, "x", shares, rows_per_bucket)
    if cuts[0] is None:
        return []
    cuts[0] -= CUT_MARGIN
    cuts[100] += CUT_MARGIN
    return list(zip(range(101), shares, cuts))


def longitude_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Exact longitude percentiles 1..99 of address points, plus end cuts."""
    rows = longitude_cut_rows(spark, points(Release(spark, root)).select("x"))
    return spark.createDataFrame(rows, "partition_id int, percentile double, longitude double")


@pandas_udf(BinaryType())
def rectangle_wkb(x0: pd.Series, y0: pd.Series, x1: pd.Series, y1: pd.Series) -> pd.Series:
    """Counter-clockwise rectangle polygon as WKB."""
    return pd.Series([G.build_wkb([[np.array([a, b, c, b, c, d, a, d, a, b])]], multi=False)
                      for a, b, c, d in zip(x0, y0, x1, y1)])


def stripes_from_cuts(cuts: DataFrame) -> DataFrame:
    """Pair each cut with the next into a rectangle spanning the country."""
    # 101 cut rows: a fixed-size table, so one ordered window is bounded.
    w = Window.orderBy("partition_id")
    s = (cuts.select("partition_id", F.col("longitude").alias("min_longitude"),
                     F.lead("longitude").over(w).alias("max_longitude"))
         .filter(F.col("max_longitude").isNotNull())
         .select("partition_id", "min_longitude", "max_longitude",
                 F.lit(STRIPE_MIN_LAT).alias("min_latitude"), F.lit(STRIPE_MAX_LAT).alias("max_latitude")))
    return s.withColumn("geom_wkb", rectangle_wkb("min_longitude", "min_latitude",
                                                  "max_longitude", "max_latitude"))


def longitude_stripes(spark: SparkSession, root: str) -> DataFrame:
    """100 rectangles of equal address counts covering all address points."""
    return stripes_from_cuts(longitude_cuts(spark, root))


def approx_longitude_cuts(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate longitude percentiles 1..99 from one mergeable sketch.

    `percentile_approx` keeps a bounded summary per task and merges them, so
    it costs one pass and no shuffle of the points; the rank error is at
    most n / accuracy.
    """
    pts = points(Release(spark, root))
    probs = F.array(*[F.lit(k / 100) for k in range(1, 100)])
    return (pts.agg(F.percentile_approx("x", probs, accuracy).alias("q"))
            .select(F.posexplode("q").alias("i", "longitude"))
            .select((F.col("i") + 1).cast("int").alias("pct"), "longitude"))


# -------------------------------------------------------------- address lists

def dot_density_points(spark: SparkSession, root: str) -> DataFrame:
    """Live principal addresses with a property-level geocode, block and point."""
    rel = Release(spark, root)
    addr = staging.live(staging.latest_rows(rel.address_detail), "P").select("address_detail_pid")
    pts = staging.default_points(rel.address_default_geocode)
    gtype = code_list(rel.authority_codes, "geocode_type_aut").select(
        F.col("code").alias("geocode_type_code"), F.col("name").alias("type_name"))
    mb = flatten.mesh_block_codes(rel)
    return (addr.join(pts, "address_detail_pid")
            .join(gtype, "geocode_type_code", "left")
            .filter(N.geocode_grade(F.col("type_name")) < 4)
            .join(mb, "address_detail_pid", "left")
            .select(F.col("address_detail_pid").alias("address_pid"), "mb_2021_code",
                    "longitude", "latitude"))


def number_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Dense 1-based row ids for the principal addresses, in address_pid order."""
    p = flatten.principals(Release(spark, root)).select("address_pid")
    return ranking.with_global_rank(p, "address_pid", "gid").select("gid", "address_pid")


def geohash(lon: Column, lat: Column, precision: int = 5) -> Column:
    """Standard base-32 geohash, bits alternating from longitude.

    Each bit halves the longitude or latitude range; a value on the
    midpoint goes to the upper half.  The halving runs as an `aggregate`
    over the bit positions, so it stays a JVM expression.
    """
    bits = 5 * precision
    init = F.struct(F.lit(-180.0).alias("x0"), F.lit(180.0).alias("x1"), F.lit(-90.0).alias("y0"),
                    F.lit(90.0).alias("y1"), F.lit(0).cast("long").alias("code"))

    def step(acc: Column, i: Column) -> Column:
        is_lon = i % 2 == 0
        xm = (acc["x0"] + acc["x1"]) / 2
        ym = (acc["y0"] + acc["y1"]) / 2
        up = F.when(is_lon, lon >= xm).otherwise(lat >= ym)
        return F.struct(
            F.when(is_lon & up, xm).otherwise(acc["x0"]).alias("x0"),
            F.when(is_lon & ~up, xm).otherwise(acc["x1"]).alias("x1"),
            F.when(~is_lon & up, ym).otherwise(acc["y0"]).alias("y0"),
            F.when(~is_lon & ~up, ym).otherwise(acc["y1"]).alias("y1"),
            (acc["code"] * 2 + F.when(up, 1).otherwise(0)).alias("code"))

    code = F.aggregate(F.sequence(F.lit(0), F.lit(bits - 1)), init, step)["code"]
    chars = [F.substring(F.lit(GEOHASH_ALPHABET),
                         (F.shiftright(code, 5 * (precision - 1 - k)).bitwiseAND(31) + 1).cast("int"), F.lit(1))
             for k in range(precision)]
    return F.concat(*chars)


def geohash_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Principal addresses labelled with a precision-5 geohash, in geohash order."""
    p = flatten.principals(Release(spark, root)).select(
        "address_pid", geohash(F.col("longitude").cast("double"), F.col("latitude").cast("double"))
        .alias("geohash"))
    # Geohashes have a fixed width, so ordering by geohash || pid orders by
    # (geohash, pid).
    keyed = p.withColumn("__k", F.concat("geohash", "address_pid"))
    return (ranking.with_global_rank(keyed, "__k", "list_order")
            .select("address_pid", "geohash", "list_order"))


def spot_check(df: DataFrame, key: list[str], n: int = 5, seed: int = 42) -> DataFrame:
    """n distinct rows picked by the smallest seeded hash of their key.

    The hash depends only on the seed and the row, so the pick is the same
    whatever the partitioning; `orderBy().limit()` plans as a per-task
    top-n, so only n rows per task move.
    """
    return (df.distinct().withColumn("__h", F.xxhash64(F.lit(seed), *[F.col(k) for k in key]))
            .orderBy("__h", *key).limit(n).drop("__h"))


def random_spot_check(spark: SparkSession, root: str, n: int = 5, seed: int = 42) -> DataFrame:
    """A seeded sample of five address-to-LGA matches, for eyeballing."""
    from terraloom.plans import tagging
    return spot_check(tagging.address_lga_intersects(spark, root), ["address_pid", "lga_pid"], n, seed)


# ------------------------------------------------------------ release compare

OLD_BUILD_DATE = dt.date(2025, 11, 15)
NEW_BUILD_DATE = dt.date(2026, 11, 15)


def build_points(geocodes: DataFrame, as_of: dt.date, check_created: bool) -> DataFrame:
    """Per address, the point of its smallest-pid geocode standing on `as_of`."""
    d = F.lit(as_of)
    cond = F.col("date_retired").isNull() | (F.col("date_retired") > d)
    if check_created:
        cond = cond & (F.col("date_created") <= d)
    return (geocodes.filter(cond).groupBy("address_detail_pid")
            .agg(F.min(F.struct("address_default_geocode_pid", "longitude", "latitude")).alias("g"))
            .select("address_detail_pid", F.col("g.longitude").alias("longitude"),
                    F.col("g.latitude").alias("latitude")))


def moved_points(spark: SparkSession, root: str) -> DataFrame:
    """Principal addresses whose point differs between two builds."""
    rel = Release(spark, root)
    geo = rel.address_default_geocode
    old = build_points(geo, OLD_BUILD_DATE, True).select(
        "address_detail_pid", F.col("longitude").alias("old_longitude"), F.col("latitude").alias("old_latitude"))
    new = build_points(geo, NEW_BUILD_DATE, False).select(
        "address_detail_pid", F.col("longitude").alias("new_longitude"), F.col("latitude").alias("new_latitude"))
    addr = staging.live(staging.latest_rows(rel.address_detail), "P").select("address_detail_pid")
    moved = ~(F.col("old_longitude").eqNullSafe(F.col("new_longitude"))
              & F.col("old_latitude").eqNullSafe(F.col("new_latitude")))
    return (addr.join(old, "address_detail_pid").join(new, "address_detail_pid").filter(moved)
            .select(F.col("address_detail_pid").alias("address_pid"), "old_longitude", "old_latitude",
                    "new_longitude", "new_latitude"))


def alias_displacement(spark: SparkSession, root: str) -> DataFrame:
    """Aliases placed away from their principal, with the distance in metres."""
    rel = Release(spark, root)
    staged = flatten.addresses(rel)
    links = flatten.alias_links(rel, staged)
    pt = staged.select("address_pid", "longitude", "latitude")
    p = pt.select(F.col("address_pid").alias("principal_pid"), F.col("longitude").alias("plon"),
                  F.col("latitude").alias("plat"))
    a = pt.select(F.col("address_pid").alias("alias_pid"), F.col("longitude").alias("alon"),
                  F.col("latitude").alias("alat"))
    pairs = (links.select("principal_pid", "alias_pid").distinct()
             .join(p, "principal_pid").join(a, "alias_pid")
             .filter((F.col("plon") != F.col("alon")) | (F.col("plat") != F.col("alat"))))
    dist = geodesy.vincenty_m(F.col("plon").cast("double"), F.col("plat").cast("double"),
                              F.col("alon").cast("double"), F.col("alat").cast("double"))
    return (pairs.select("principal_pid", "alias_pid", dist.alias("distance_m"))
            .orderBy(F.col("distance_m").desc(), F.col("alias_pid")))


# ------------------------------------------------------------------ elevation

# The stand-in terrain raster: 1/1200 degree cells over this box, stored in
# square tiles.  Its values follow a fixed rule so results can be checked.
RASTER_WEST, RASTER_EAST = 138.0, 150.2
RASTER_SOUTH, RASTER_NORTH = -38.0, -30.0
CELLS_PER_DEGREE = 1200
TILE = 128
# Tasks that build tiles: their keys are tiny, so that all would else be built by one task.
TILE_TASKS = 64
RASTER_COLS = round((RASTER_EAST - RASTER_WEST) * CELLS_PER_DEGREE)
RASTER_ROWS = round((RASTER_NORTH - RASTER_SOUTH) * CELLS_PER_DEGREE)


def raster_value(i: Column, j: Column) -> Column:
    """Value of the stand-in terrain cell in column i, row j."""
    return (F.lit(200) + F.pmod(3 * i + 2 * j, F.lit(700))).cast("int")


def cell_index(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Raster column and row of a point; west and south edges belong to the cell.

    Decimal arithmetic keeps points on an edge exact.
    """
    def cells(place: Column, edge: float) -> Column:
        return F.floor((place.cast("decimal(11,8)") - F.lit(Decimal(str(edge)))) * CELLS_PER_DEGREE)

    return cells(lon, RASTER_WEST).cast("long"), cells(lat, RASTER_SOUTH).cast("long")


def on_raster(i: Column, j: Column) -> Column:
    return (i >= 0) & (i < RASTER_COLS) & (j >= 0) & (j < RASTER_ROWS)


@pandas_udf(ArrayType(IntegerType()))
def tile_values(tx: pd.Series, ty: pd.Series, width: pd.Series, height: pd.Series) -> pd.Series:
    """Cell values of whole tiles, generated with NumPy one tile at a time."""
    out = []
    for x, y, w, h in zip(tx, ty, width, height):
        i = x * TILE + np.arange(w)
        j = y * TILE + h - 1 - np.arange(h)  # north row first
        out.append((200 + (3 * i[None, :] + 2 * j[:, None]) % 700).astype(np.int32).ravel())
    return pd.Series(out)


def build_tiles(tile_keys: DataFrame) -> DataFrame:
    """Tiles of the stand-in raster for the given (tile_x, tile_y) keys.

    Cell values are listed row by row from the north edge down, west to
    east; edge tiles are narrower or shorter.
    """
    t = tile_keys.select("tile_x", "tile_y").distinct().repartition(TILE_TASKS, "tile_x", "tile_y")
    width = F.least(F.lit(TILE), F.lit(RASTER_COLS) - F.col("tile_x") * TILE)
    height = F.least(F.lit(TILE), F.lit(RASTER_ROWS) - F.col("tile_y") * TILE)
    t = t.select("tile_x", "tile_y", width.cast("int").alias("width"), height.cast("int").alias("height"))
    values = tile_values("tile_x", "tile_y", "width", "height")
    return t.select(
        "tile_x", "tile_y",
        (F.lit(RASTER_WEST) + F.col("tile_x") * TILE / CELLS_PER_DEGREE).alias("origin_lon"),
        (F.lit(RASTER_SOUTH) + (F.col("tile_y") * TILE + F.col("height")) / CELLS_PER_DEGREE).alias("origin_lat"),
        F.lit(1.0 / CELLS_PER_DEGREE).alias("cell_size"), "width", "height",
        values.alias("cell_values"))


def point_tiles(pts: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Points with raster column, row and tile key; points off the raster drop."""
    i, j = cell_index(F.col(lon), F.col(lat))
    return (pts.withColumn("__i", i).withColumn("__j", j).filter(on_raster(F.col("__i"), F.col("__j")))
            .withColumn("tile_x", F.floor(F.col("__i") / TILE).cast("int"))
            .withColumn("tile_y", F.floor(F.col("__j") / TILE).cast("int")))


def sample_raster(pts: DataFrame, tiles: DataFrame, lon: str = "longitude", lat: str = "latitude",
                  out: str = "elevation") -> DataFrame:
    """Value of the raster cell under each point (equi-join on the tile key)."""
    keyed = point_tiles(pts, lon, lat)
    idx = ((F.col("height") - 1 - (F.col("__j") - F.col("tile_y") * TILE)) * F.col("width")
           + (F.col("__i") - F.col("tile_x") * TILE) + 1)
    # Tiles hold 16k cells each and Spark cannot size UDF-built arrays, so
    # the join shuffles both sides on the tile key rather than broadcasting.
    return (keyed.join(tiles.hint("shuffle_merge"), ["tile_x", "tile_y"])
            .withColumn(out, F.element_at("cell_values", idx.cast("int")))
            .drop("__i", "__j", "tile_x", "tile_y", "origin_lon", "origin_lat", "cell_size",
                  "width", "height", "cell_values"))


def tile_elevation(spark: SparkSession, root: str) -> DataFrame:
    """Tiles of the stand-in terrain raster under any default geocode point."""
    geo = Release(spark, root).address_default_geocode.filter(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    return build_tiles(point_tiles(geo))


def stand_in_elevation(pts: DataFrame, lon: str = "longitude", lat: str = "latitude",
                       out: str = "elevation") -> DataFrame:
    """Value of the stand-in raster cell under each point; points off the raster drop.

    The stand-in raster is defined cell by cell, so its value is computed
    from the cell index directly; this equals the value `sample_raster`
    reads from the stored tiles, without building or shuffling them.
    """
    i, j = cell_index(F.col(lon), F.col(lat))
    return (pts.withColumn("__i", i).withColumn("__j", j).filter(on_raster(F.col("__i"), F.col("__j")))
            .withColumn(out, raster_value(F.col("__i"), F.col("__j"))).drop("__i", "__j"))


def address_elevation(spark: SparkSession, root: str, tiles: DataFrame | None = None) -> DataFrame:
    """Ground elevation under each live principal address.

    With `tiles` (a stored tile table shaped like `tile_elevation`'s) the
    value is read from the tile under each point by an equi-join on the
    tile key; without, the stand-in raster is evaluated per cell.
    """
    pts = points(Release(spark, root)).select("address_pid", "longitude", "latitude")
    found = sample_raster(pts, tiles) if tiles is not None else stand_in_elevation(pts)
    return found.select("address_pid", "longitude", "latitude", "elevation")

"""Boundary layers: attribute joins, effective dates and per-row geometry work.

Boundary layers are fixed-size inputs (thousands of rows nationally), but
their geometry can be heavy, so per-row geometry work is either a Spark SQL
expression over the nested-array polygon form or an Arrow-batched codec,
and never gathers a layer into one task.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType

from terraloom.functions import geometry as G
from terraloom.functions.codes import code_list
from terraloom.sources.tables import Release

RELEASE_DATE = dt.date(2026, 11, 15)
# Lower houses count an electorate as started when it starts within this many
# months of the release; both houses keep electorates ending after it.
LOWER_START_LEAD_MONTHS = 3
END_LEAD_MONTHS = 3
UPPER_HOUSE_CLASS = "3"
# States whose upper house has no electorates (the whole state votes).
NO_UPPER_ELECTORATES = ["1", "4"]
LAYER_CRS = "EPSG:7844"


def states(rel: Release) -> DataFrame:
    return code_list(rel.authority_codes, "state").select(
        F.col("code").alias("state_pid"), F.col("name").alias("state"),
        F.col("description").alias("state_name"))


def layer(rel: Release, name: str) -> DataFrame:
    return rel.boundary_layers.filter(F.col("layer") == name)


# ------------------------------------------------------------------ builders

def build_state_layer(spark: SparkSession, root: str) -> DataFrame:
    """State polygons with the state's name and abbreviation."""
    rel = Release(spark, root)
    return (layer(rel, "state").join(states(rel), "state_pid")
            .select("gid", "state_pid", "state_name", F.col("state").alias("st_abbrev"), "geom_wkb"))


def build_federal_electorates(spark: SparkSession, root: str) -> DataFrame:
    """Federal electorates with gazettal date, redistribution year and state."""
    rel = Release(spark, root)
    return (layer(rel, "ce").join(states(rel), "state_pid")
            .select("gid", F.col("bdy_pid").alias("ce_pid"), "name", "dt_gazetd", "redist_year",
                    "state", "geom_wkb"))


def electorates_in_effect(rel: Release, as_of: dt.date = RELEASE_DATE) -> DataFrame:
    """State electorate rows of both houses in effect on `as_of`.

    A row is in effect when it ends after as_of plus three months, or has
    no end and has started: by as_of plus three months for lower houses,
    by as_of itself for upper houses.  A NULL start never starts.
    """
    d = F.lit(as_of)
    se = layer(rel, "se")
    upper = (F.col("class_code") == UPPER_HOUSE_CLASS) & ~F.col("state_pid").isin(NO_UPPER_ELECTORATES)
    lower = ~F.coalesce(F.col("class_code") == UPPER_HOUSE_CLASS, F.lit(False))
    ends_late = F.col("eff_end") > F.add_months(d, END_LEAD_MONTHS)

    def started(lead: int) -> Column:
        return F.col("eff_end").isNull() & (F.col("eff_start") <= F.add_months(d, lead))

    lo = se.filter(lower & (ends_late | started(LOWER_START_LEAD_MONTHS))).withColumn("house", F.lit("lower"))
    up = se.filter(upper & (ends_late | started(0))).withColumn("house", F.lit("upper"))
    return lo.unionByName(up)


def state_electorates_in_effect(spark: SparkSession, root: str) -> DataFrame:
    """Lower and upper house state electorates in effect on the release date."""
    return electorates_in_effect(Release(spark, root)).select(
        "gid", "bdy_pid", "name", "house", "state_pid", "dt_gazetd", "eff_start", "eff_end", "geom_wkb")


# Census levels, finest first: (level, code column, name column, parent code column).
CENSUS_LEVELS = [
    ("mb", "mb_2021_code", "mb_category", "sa1_code"),
    ("sa1", "sa1_code", None, "sa2_code"),
    ("sa2", "sa2_code", "sa2_name", "sa3_code"),
    ("sa3", "sa3_code", "sa3_name", "sa4_code"),
    ("sa4", "sa4_code", "sa4_name", "gcc_code"),
    ("gcc", "gcc_code", "gcc_name", None),
]


def census_areas(rel: Release) -> DataFrame:
    """The census area hierarchy rolled up from the mesh block table.

    The block table is expanded once into one row per (level, block) and
    aggregated in a single pass, so the six levels share one scan and one
    shuffle.
    """
    st = states(rel).select("state_pid", "state")
    blocks = rel.mesh_blocks.join(st, "state_pid", "left")
    per_level = F.array(*[
        F.struct(F.lit(lvl).alias("area_level"), F.col(code).alias("code"),
                 (F.col(name) if name else F.lit(None).cast("string")).alias("name"),
                 (F.col(parent) if parent else F.lit(None).cast("string")).alias("parent_code"))
        for lvl, code, name, parent in CENSUS_LEVELS])
    rows = blocks.select(F.explode(per_level).alias("a"), "state", "area_sqm", "dwellings", "persons")
    return (rows.groupBy(F.col("a.area_level").alias("area_level"), F.col("a.code").alias("code"))
            .agg(F.min("a.name").alias("name"), F.min("a.parent_code").alias("parent_code"),
                 F.min("state").alias("state"), F.count("*").alias("block_count"),
                 F.sum("area_sqm").alias("area_sqm"), F.sum("dwellings").cast("long").alias("dwellings"),
                 F.sum("persons").cast("long").alias("persons")))


def build_census_layers(spark: SparkSession, root: str) -> DataFrame:
    """Mesh block, SA1 to SA4 and capital city areas with summed counts."""
    return census_areas(Release(spark, root))


# ---------------------------------------------------------- geometry per row

def with_poly(df: DataFrame) -> DataFrame:
    return df.withColumn("poly", G.wkb_to_poly("geom_wkb"))


def bounds_columns(poly: str = "poly") -> list[Column]:
    b = G.bbox(poly)
    return [b["min_x"].alias("min_lon"), b["min_y"].alias("min_lat"),
            b["max_x"].alias("max_lon"), b["max_y"].alias("max_lat")]


WINDOW = (144.0, -36.0, 146.0, -34.0)


def features_in_window(spark: SparkSession, root: str, window: tuple[float, float, float, float] = WINDOW,
                       layer_name: str | None = None) -> DataFrame:
    """Boundary rows whose vertex bounding box meets a map window (edges count)."""
    rel = Release(spark, root)
    df = rel.boundary_layers if layer_name is None else layer(rel, layer_name)
    x0, y0, x1, y1 = window
    boxed = with_poly(df).select("gid", "layer", "bdy_pid", *bounds_columns())
    return boxed.filter((F.col("min_lon") <= x1) & (F.col("max_lon") >= x0)
                        & (F.col("min_lat") <= y1) & (F.col("max_lat") >= y0))


@pandas_udf(StringType())
def wkb_type_name(wkb: pd.Series) -> pd.Series:
    """Geometry type name of each WKB value."""
    names = {1: "Point", 2: "LineString", 3: "Polygon", 4: "MultiPoint", 5: "MultiLineString",
             6: "MultiPolygon", 7: "GeometryCollection"}

    def one(b):
        if b is None:
            return None
        b = bytes(b)
        t = int.from_bytes(b[1:5], "little" if b[0] == 1 else "big")
        return names.get((t & 0x0FFFFFFF) % 1000)
    return pd.Series([one(b) for b in wkb])


def round_half_away(c: Column, digits: int) -> Column:
    """Round a double half away from zero (on its exact binary value)."""
    return F.round(c, digits)


def profile_layers(spark: SparkSession, root: str) -> DataFrame:
    """Per layer: rows, distinct ids, geometry types, CRS and rounded total bounds."""
    rel = Release(spark, root)
    boxed = with_poly(rel.boundary_layers).select(
        "layer", "bdy_pid", wkb_type_name("geom_wkb").alias("gtype"), *bounds_columns())
    return (boxed.groupBy("layer")
            .agg(F.count("*").alias("row_count"), F.countDistinct("bdy_pid").alias("distinct_ids"),
                 F.array_join(F.array_sort(F.collect_set("gtype")), ",").alias("geometry_type"),
                 F.min("min_lon").alias("a"), F.min("min_lat").alias("b"),
                 F.max("max_lon").alias("c"), F.max("max_lat").alias("d"))
            .select("layer", "row_count", "distinct_ids", "geometry_type", F.lit(LAYER_CRS).alias("crs"),
                    round_half_away(F.col("a"), 4).alias("min_lon"), round_half_away(F.col("b"), 4).alias("min_lat"),
                    round_half_away(F.col("c"), 4).alias("max_lon"), round_half_away(F.col("d"), 4).alias("max_lat")))


@pandas_udf(StringType())
def wkb_to_wkt(wkb: pd.Series) -> pd.Series:
    """WKB (multi)polygons to MULTIPOLYGON WKT with shortest round-trip numbers."""
    def num(v: float) -> str:
        r = repr(float(v))
        if "e" in r or "E" in r:
            r = np.format_float_positional(float(v), unique=True, trim="-")
        return r[:-2] if r.endswith(".0") else r

    def one(b):
        if b is None:
            return None
        parts = G.parse_wkb(bytes(b))
        return "MULTIPOLYGON (" + ", ".join(
            "(" + ", ".join("(" + ", ".join(f"{num(ring[k])} {num(ring[k + 1])}" for k in range(0, len(ring), 2))
                            + ")" for ring in part) + ")" for part in parts) + ")"
    return pd.Series([one(b) for b in wkb])


def convert_to_wkt(spark: SparkSession, root: str) -> DataFrame:
    """Each boundary row's geometry as MULTIPOLYGON well-known text."""
    return Release(spark, root).boundary_layers.select("gid", wkb_to_wkt("geom_wkb").alias("wkt"))


SUPPORTED_SRIDS = {7844, 4326}


def reproject(df: DataFrame, source: int, target: int) -> DataFrame:
    """Express geometry in `target`.  7844 to 4326 is the identity."""
    if source not in SUPPORTED_SRIDS or target not in SUPPORTED_SRIDS:
        raise ValueError(f"unsupported datum shift {source} -> {target}")
    return df.withColumn("srid", F.lit(target))


def reproject_layer(spark: SparkSession, root: str, target: int = 4326) -> DataFrame:
    """Boundary geometry expressed in WGS84 for export."""
    rel = Release(spark, root)
    return reproject(rel.boundary_layers, 7844, target).select("gid", "srid", "geom_wkb")


def exploded_parts(df: DataFrame) -> DataFrame:
    """One row per polygon part: gid, part_index, part (nested array), counts and area."""
    p = (with_poly(df).select("gid", F.posexplode("poly").alias("part_index", "part"))
         .withColumn("one", F.array("part")))
    return p.select("gid", F.col("part_index").cast("int").alias("part_index"), "part",
                    F.size("part").alias("ring_count"),
                    G.vertex_count("one").alias("vertex_count"),
                    G.poly_area("one").alias("area"))


def explode_parts(spark: SparkSession, root: str) -> DataFrame:
    """Split multipolygons into one row per polygon part."""
    parts = exploded_parts(Release(spark, root).boundary_layers)
    return parts.select("gid", "part_index",
                        G.poly_to_wkb_polygon(F.array(F.col("part"))).alias("geom_wkb"),
                        "ring_count", "vertex_count", "area")


SLIVER_AREA = 1e-6


def ring_area_np(ring: np.ndarray) -> float:
    """Absolute shoelace area of a flat xy ring, relative to its first vertex."""
    x = ring[0::2] - ring[0]
    y = ring[1::2] - ring[1]
    return abs(float(np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1]))) / 2


def part_area_np(rings: list[np.ndarray]) -> float:
    """Shell area minus hole areas, rings taken as given."""
    return ring_area_np(rings[0]) - sum(ring_area_np(r) for r in rings[1:])


@pandas_udf(StructType([StructField("geom_wkb", BinaryType()), StructField("part_count", IntegerType()),
                         StructField("dropped_count", IntegerType())]))
def keep_large_parts(wkb: pd.Series, min_area: pd.Series) -> pd.DataFrame:
    """Drop polygon parts of at most `min_area`; WKB of the rest and counts."""
    out_wkb, kept_n, dropped_n = [], [], []
    for b, m in zip(wkb, min_area):
        parts = G.parse_wkb(bytes(b))
        kept = [p for p in parts if part_area_np(p) > m]
        out_wkb.append(G.build_wkb(kept) if kept else None)
        kept_n.append(len(kept))
        dropped_n.append(len(parts) - len(kept))
    return pd.DataFrame({"geom_wkb": out_wkb, "part_count": kept_n, "dropped_count": dropped_n})


def drop_slivers(spark: SparkSession, root: str, min_area: float = SLIVER_AREA) -> DataFrame:
    """Remove polygon parts of at most `min_area` square degrees.

    Parts are filtered within each row, so no regrouping shuffle is needed;
    a row left with no part disappears.
    """
    rel = Release(spark, root)
    out = rel.boundary_layers.select("gid", keep_large_parts("geom_wkb", F.lit(min_area)).alias("r"))
    return out.select("gid", "r.*").filter(F.col("part_count") > 0)

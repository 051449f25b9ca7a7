"""Census jobs: block correspondences, projections and population allocation.

Mesh blocks are the smallest census areas.  Allocation places one point per
census dwelling or person: it samples the block's addresses when there are
enough, repeats them when there are too few, and scatters random points in
the block when there are none.  Sampling ranks rows by a seeded hash, so
the choice is fixed by the seed whatever the partitioning, and it runs as a
two-level top-k (per block and salt, then per block over the survivors) so
that one block holding a large share of the addresses never sorts in a
single task.
"""

from __future__ import annotations

import datetime as dt
import zlib

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from terraloom.functions import geometry as G
from terraloom.functions import shapes
from terraloom.operators import spatial_join as SJ
from terraloom.plans import flatten, layers, staging
from terraloom.sources.tables import Release

SEED = 20211
SALT_BUCKETS = 16
CENSUS_DATE = dt.date(2021, 8, 10)
RESIDENTIAL = ["Residential", "Primary Production", "Other"]
CORRESPONDENCE_LAYERS = ["ce", "lga", "ward", "locality"]

POINT = StructType([StructField("k", IntegerType()), StructField("x", DoubleType()),
                    StructField("y", DoubleType())])


def _block_seed(seed: int, code: str) -> list[int]:
    return [int(seed) & 0xFFFFFFFF, zlib.crc32(str(code).encode())]


@pandas_udf(ArrayType(POINT))
def scatter_udf(wkb: pd.Series, code: pd.Series, n: pd.Series, seed: pd.Series) -> pd.Series:
    """n seeded random points strictly inside each polygon, numbered 1..n."""
    out = []
    for b, c, m, s in zip(wkb, code, n, seed):
        rng = np.random.default_rng(_block_seed(s, c))
        pts = shapes.random_points_inside(G.parse_wkb(bytes(b)), int(m), rng)
        out.append([{"k": i + 1, "x": float(x), "y": float(y)} for i, (x, y) in enumerate(pts)])
    return pd.Series(out)


def scatter(blocks: DataFrame, count: str, seed: int) -> DataFrame:
    """`count` points inside each block's polygon: mb_2021_code, k, x, y.

    The points of one block come from a generator seeded by (seed, block
    code), so they do not depend on partitioning.
    """
    b = blocks.filter(F.col(count) > 0)
    return (b.select("mb_2021_code", F.explode(scatter_udf("geom_wkb", "mb_2021_code", F.col(count),
                                                           F.lit(seed))).alias("p"))
            .select("mb_2021_code", "p.k", "p.x", "p.y"))


def scatter_points(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Seeded random points inside each mesh block, one per census dwelling."""
    pts = scatter(Release(spark, root).mesh_blocks, "dwellings", seed)
    return pts.select(F.concat(F.lit("MB"), "mb_2021_code", F.lit("_"), F.col("k").cast("string")).alias("point_id"),
                      "mb_2021_code", F.col("x").alias("longitude"), F.col("y").alias("latitude"))


@pandas_udf(StructType([StructField("x", DoubleType()), StructField("y", DoubleType())]))
def interior_point_udf(wkb: pd.Series) -> pd.DataFrame:
    xs, ys = [], []
    for b in wkb:
        p = shapes.interior_point(G.parse_wkb(bytes(b))) if b is not None else None
        xs.append(None if p is None else p[0])
        ys.append(None if p is None else p[1])
    return pd.DataFrame({"x": xs, "y": ys})


@pandas_udf(StructType([StructField("x", DoubleType()), StructField("y", DoubleType())]))
def block_point_udf(wkb: pd.Series) -> pd.DataFrame:
    """Box centre when strictly inside, else a scan-line interior point."""
    xs, ys = [], []
    for b in wkb:
        parts = G.parse_wkb(bytes(b))
        edges = shapes.ring_edges(parts)
        cx = (min(edges[:, 0].min(), edges[:, 2].min()) + max(edges[:, 0].max(), edges[:, 2].max())) / 2
        cy = (min(edges[:, 1].min(), edges[:, 3].min()) + max(edges[:, 1].max(), edges[:, 3].max())) / 2
        if shapes.contains_strict(edges, np.array([cx]), np.array([cy]))[0]:
            p = (cx, cy)
        else:
            p = shapes.interior_point(parts)
        xs.append(None if p is None else p[0])
        ys.append(None if p is None else p[1])
    return pd.DataFrame({"x": xs, "y": ys})


def interior_points(spark: SparkSession, root: str) -> DataFrame:
    """A point strictly inside every boundary row and mesh block."""
    rel = Release(spark, root)
    b = rel.boundary_layers.select(F.lit("boundary").alias("origin"), F.col("gid").cast("string").alias("id"),
                                   interior_point_udf("geom_wkb").alias("p"))
    m = rel.mesh_blocks.select(F.lit("mesh_block").alias("origin"), F.col("mb_2021_pid").alias("id"),
                               interior_point_udf("geom_wkb").alias("p"))
    return b.unionByName(m).select("origin", "id", F.col("p.x").alias("longitude"),
                                   F.col("p.y").alias("latitude"))


def correspondence_polygons(rel: Release) -> DataFrame:
    bl = rel.boundary_layers
    base = bl.filter(F.col("layer").isin(CORRESPONDENCE_LAYERS)).select(
        "gid", F.col("layer").alias("tag_layer"), "bdy_pid", "geom_wkb")
    se = layers.electorates_in_effect(rel).select(
        "gid", F.concat(F.lit("se_"), F.col("house")).alias("tag_layer"), "bdy_pid", "geom_wkb")
    u = base.unionByName(se).withColumn("key", F.concat_ws("|", F.col("gid").cast("string"), "tag_layer"))
    # Decoded once and kept: the polygons are read for cell sizing and indexing.
    return u.withColumn("poly", G.wkb_to_poly("geom_wkb")).drop("geom_wkb").persist(StorageLevel.MEMORY_AND_DISK)


def block_correspondence(rel: Release) -> DataFrame:
    """(mb_2021_code, layer, bdy_pid) for polygons meeting each block's interior point."""
    polys = correspondence_polygons(rel)
    size = SJ.choose_cell_size(polys)
    index = SJ.build_cell_index(polys, "key", ["tag_layer", "bdy_pid"], size)
    pts = rel.mesh_blocks.select("mb_2021_code", block_point_udf("geom_wkb").alias("p")).select(
        "mb_2021_code", F.col("p.x").alias("x"), F.col("p.y").alias("y")).filter(F.col("x").isNotNull())
    joined = SJ.attach_cells(pts, index, size)
    return (joined.select("mb_2021_code", F.explode(SJ.match_entries("intersects")).alias("m"))
            .select("mb_2021_code", F.col("m.tag_layer").alias("layer"), F.col("m.bdy_pid").alias("bdy_pid"))
            .distinct())


def mesh_block_correspondence(spark: SparkSession, root: str) -> DataFrame:
    """Boundary polygons of other layers that meet each mesh block's interior point."""
    return block_correspondence(Release(spark, root))


def attach_census(rel: Release, staged: DataFrame | None = None) -> DataFrame:
    """Principal addresses with their block's census areas, LGA and electorates."""
    staged = flatten.addresses(rel) if staged is None else staged
    corr = block_correspondence(rel)
    per_block = (corr.groupBy("mb_2021_code")
                 .agg(F.min(F.when(F.col("layer") == "lga", F.col("bdy_pid"))).alias("lga_pid"),
                      F.min(F.when(F.col("layer") == "ce", F.col("bdy_pid"))).alias("ce_pid"),
                      F.min(F.when(F.col("layer") == "se_lower", F.col("bdy_pid"))).alias("se_lower_pid")))
    blocks = (rel.mesh_blocks.select("mb_2021_code", "mb_category", "sa1_code", "sa2_code", "sa2_name",
                                     "sa3_code", "sa3_name", "sa4_code", "sa4_name", "gcc_code", "gcc_name")
              .join(per_block, "mb_2021_code")
              .filter(F.col("lga_pid").isNotNull() & F.col("ce_pid").isNotNull())
              .withColumn("__code", F.col("mb_2021_code").cast("bigint")))
    # The block dimension is joined out first and is a fixed-size table (one
    # row per mesh block), so the address side is never shuffled for it.
    princ = staged.filter((F.col("alias_principal") == "P") & F.col("mb_2021_code").isNotNull())
    return (princ.select("address_pid", F.col("mb_2021_code").alias("__code"))
            .join(blocks, "__code")
            .select("address_pid", "mb_2021_code", "mb_category", "sa1_code", "sa2_code", "sa2_name",
                    "sa3_code", "sa3_name", "sa4_code", "sa4_name", "gcc_code", "gcc_name", "lga_pid",
                    "ce_pid", "se_lower_pid"))


def attach_census_areas(spark: SparkSession, root: str) -> DataFrame:
    """Census areas, LGA and electorates of each principal address, by its mesh block."""
    return attach_census(Release(spark, root))


# ------------------------------------------------------------- projections

def block_of_addresses(rel: Release, as_of: dt.date | None) -> DataFrame:
    """Live principals with the smallest code of their standing mesh links.

    With `as_of`, only addresses and links created by then and not retired
    by then count; without it, all addresses and all unretired links.
    """
    addr = staging.live(staging.latest_rows(rel.address_detail), "P")
    links = rel.address_mesh_block
    if as_of is not None:
        d = F.lit(as_of)
        standing = (F.col("date_created") <= d) & (F.col("date_retired").isNull() | (F.col("date_retired") > d))
        addr = addr.filter(standing)
        links = links.filter(standing)
    else:
        links = links.filter(F.col("date_retired").isNull())
    blocks = rel.mesh_blocks.select("mb_2021_pid", F.col("mb_2021_code").cast("bigint").alias("code"))
    per = (links.join(blocks, "mb_2021_pid").groupBy("address_detail_pid").agg(F.min("code").alias("code")))
    return addr.select("address_detail_pid").join(per, "address_detail_pid")


def growth_by_area(rel: Release, area: str, base_date: dt.date = CENSUS_DATE) -> DataFrame:
    """Per area: address and residential address counts at the census and now."""
    cat = rel.mesh_blocks.select(F.col("mb_2021_code").cast("bigint").alias("code"), area,
                                             F.col("mb_category").isin(RESIDENTIAL).alias("res"))
    now = block_of_addresses(rel, None).join(cat, "code")
    base = block_of_addresses(rel, base_date).join(cat, "code")
    cnt_now = now.groupBy(area).agg(F.count("*").alias("address_count_now"),
                                    F.count_if("res").alias("residential_now"))
    cnt_base = base.groupBy(area).agg(F.count("*").alias("address_count_base"),
                                      F.count_if("res").alias("residential_base"))
    census = rel.mesh_blocks.groupBy(area).agg(F.sum("dwellings").cast("long").alias("dwellings_base"),
                                               F.sum("persons").cast("long").alias("persons_base"))
    out = census.join(cnt_base, area, "left").join(cnt_now, area, "left")
    for c in ["address_count_base", "address_count_now", "residential_base", "residential_now"]:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    return out


def scaled(value: Column, now: Column, base: Column) -> Column:
    """ceil(value * now / base); NULL when base is 0."""
    return F.when(base != 0, F.ceil((value * now).cast("double") / base)).cast("long")


def dwelling_projections(spark: SparkSession, root: str, base_date: dt.date = CENSUS_DATE) -> DataFrame:
    """Census dwellings and persons per SA4 projected by residential address growth."""
    g = growth_by_area(Release(spark, root), "sa4_code", base_date)
    return g.select(
        "sa4_code", "address_count_base", "address_count_now",
        (F.col("address_count_now") - F.col("address_count_base")).alias("address_diff"),
        "residential_base", "residential_now",
        (F.col("residential_now") - F.col("residential_base")).alias("residential_diff"),
        "dwellings_base", "persons_base",
        scaled(F.col("dwellings_base"), F.col("residential_now"), F.col("residential_base")).alias("dwellings_now"),
        scaled(F.col("persons_base"), F.col("residential_now"), F.col("residential_base")).alias("persons_now"))


def residential_growth(rel: Release, base_date: dt.date = CENSUS_DATE) -> DataFrame:
    """Residential addresses at the census and now, per SA2, SA3, SA4 and LGA.

    Addresses are counted per block before a block's count is repeated for each of its areas.
    """
    blocks = rel.mesh_blocks.where(F.col("mb_category").isin(RESIDENTIAL))
    areas = blocks.select("mb_2021_code", F.inline(F.array(*[
        F.struct(F.lit(level).alias("area_level"), F.col(f"{level.lower()}_code").alias("area_code"))
        for level in ("SA2", "SA3", "SA4")])))
    lga = (block_correspondence(rel).where("layer = 'lga'").join(blocks.select("mb_2021_code"), "mb_2021_code")
           .select("mb_2021_code", F.lit("LGA").alias("area_level"), F.col("bdy_pid").alias("area_code")))
    counts = (block_of_addresses(rel, base_date).select("code", F.lit(1).alias("base"), F.lit(0).alias("now"))
              .union(block_of_addresses(rel, None).select("code", F.lit(0), F.lit(1)))
              .groupBy("code").agg(F.sum("base").alias("base"), F.sum("now").alias("now")))
    return (areas.union(lga).withColumn("code", F.col("mb_2021_code").cast("bigint")).join(counts, "code")
            .groupBy("area_level", "area_code")
            .agg(F.sum("base").alias("residential_base"), F.sum("now").alias("residential_now")))


def measures(counts: DataFrame, growth: DataFrame) -> DataFrame:
    """Dwellings, vehicles, household size and persons of each area, at the census and now.

    Dwellings with four or more vehicles count four and a half. The figures of today grow with the
    area's residential addresses; they are NULL where it had none at the census.
    """
    vehicles = (F.col("dwellings_1_vehicle") + 2 * F.col("dwellings_2_vehicles")
                + 3 * F.col("dwellings_3_vehicles") + 4.5 * F.col("dwellings_4_or_more_vehicles"))
    out = counts.select(
        "area_level", "area_code", F.col("dwellings").cast("long").alias("dwellings"),
        (F.col("dwellings") - F.col("dwellings_no_vehicle")).cast("long").alias("dwellings_with_vehicle"),
        F.round(vehicles).cast("long").alias("vehicles"), "average_household_size",
        F.col("persons").cast("long").alias("persons"),
        (F.col("persons") - F.col("persons_0_to_4") - F.col("persons_5_to_9") - F.col("persons_10_to_14")
         - F.col("persons_aged_15")).cast("long").alias("persons_over_15"))
    out = out.join(growth, ["area_level", "area_code"], "left").fillna(
        0, ["residential_base", "residential_now"])
    return out.withColumns({
        f"{name}_now": scaled(F.col(name), F.col("residential_now"), F.col("residential_base"))
        for name in ("dwellings", "dwellings_with_vehicle", "vehicles", "persons", "persons_over_15")})


def census_measures(spark: SparkSession, root: str, base_date: dt.date = CENSUS_DATE) -> DataFrame:
    """Census vehicle, household and age measures per area, scaled by its growth since the census."""
    rel = Release(spark, root)
    return measures(rel.census_counts, residential_growth(rel, base_date))


# -------------------------------------------------------------- allocation

def allocate_to_quota(cands: DataFrame, quotas: DataFrame, seed: int, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Exactly `quota` rows per block drawn from its candidates.

    cands: (mb_2021_code, cand_id, slot, x, y), slot telling apart repeated
    ids; quotas: (mb_2021_code, quota) with quota > 0 and a candidate count
    n.  With n >= quota, the quota candidates of smallest seeded hash; with
    n < quota, every candidate floor(quota / n) times and the rem = quota
    mod n of smallest hash once more.  Returns mb_2021_code, cand_id, x, y,
    many (n >= quota) and copy numbers.

    Ranking runs per (block, salt) first and keeps at most `quota` rows per
    salt bucket, then per block over those survivors, so a block's sort is
    bounded by quota * salt_buckets rows whatever its address count.
    """
    h = F.xxhash64(F.lit(seed), F.col("mb_2021_code"), F.col("cand_id"), F.col("slot"))
    c = (cands.join(quotas, "mb_2021_code")
         .withColumn("__h", h)
         .withColumn("__salt", F.pmod(F.col("__h"), F.lit(salt_buckets))))
    w1 = Window.partitionBy("mb_2021_code", "__salt").orderBy("__h", "cand_id", "slot")
    survivors = c.withColumn("__r1", F.row_number().over(w1)).filter(F.col("__r1") <= F.col("quota"))
    w2 = Window.partitionBy("mb_2021_code").orderBy("__h", "cand_id", "slot")
    ranked = survivors.withColumn("__r", F.row_number().over(w2))
    many = F.col("n") >= F.col("quota")
    reps = (F.floor(F.col("quota") / F.col("n")) + F.when(F.col("__r") <= F.col("quota") % F.col("n"), 1)
            .otherwise(0)).cast("int")
    out = (ranked.filter(~many | (F.col("__r") <= F.col("quota")))
           .withColumn("copies", F.when(many, F.lit(1)).otherwise(reps))
           .filter(F.col("copies") > 0))
    return out.select("mb_2021_code", "cand_id", "x", "y", many.alias("many"),
                      F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))


def block_table(rel: Release) -> DataFrame:
    return rel.mesh_blocks.select("mb_2021_code", F.col("mb_2021_code").cast("bigint").alias("code"),
                                  "dwellings", "persons", "geom_wkb")


def principal_candidates(rel: Release, staged: DataFrame) -> DataFrame:
    """Principal addresses with a block code, as allocation candidates."""
    return (staged.filter((F.col("alias_principal") == "P") & F.col("mb_2021_code").isNotNull())
            .select(F.col("mb_2021_code").alias("code"), F.col("address_pid").alias("cand_id"),
                    F.lit(0).alias("slot"), F.col("longitude").cast("double").alias("x"),
                    F.col("latitude").cast("double").alias("y")))


def allocate(cands: DataFrame, blocks: DataFrame, quota: str, seed: int,
             many_label: str, few_label: str) -> DataFrame:
    """Allocate `quota` rows per block from candidates, scattering where there are none.

    cands: (code, cand_id, slot, x, y); blocks: block_table rows.
    Returns code, cand_id (NULL for scattered), point_id, type, x, y.
    """
    counts = cands.groupBy("code").agg(F.count("*").alias("n"))
    q = (blocks.filter(F.col(quota) > 0).join(counts, "code", "left")
         .select("code", "mb_2021_code", "geom_wkb", F.col(quota).alias("quota"),
                 F.coalesce("n", F.lit(0)).alias("n")))
    with_cands = q.filter(F.col("n") > 0).select(F.col("code").alias("mb_2021_code"), "quota", "n")
    picked = allocate_to_quota(cands.withColumnRenamed("code", "mb_2021_code"), with_cands, seed)
    from_cands = picked.select(
        F.col("mb_2021_code").alias("code"), "cand_id", F.col("cand_id").alias("point_id"),
        F.when(F.col("many"), F.lit(many_label)).otherwise(F.lit(few_label)).alias("type"), "x", "y")
    empty = q.filter(F.col("n") == 0).select("code", "mb_2021_code", "geom_wkb", "quota")
    scattered = scatter(empty, "quota", seed).join(empty.select("mb_2021_code", "code"), "mb_2021_code")
    from_scatter = scattered.select(
        "code", F.lit(None).cast("string").alias("cand_id"),
        F.concat(F.lit("MB"), "mb_2021_code", F.lit("_"), F.col("k").cast("string")).alias("point_id"),
        F.lit("no addresses").alias("type"), "x", "y")
    return from_cands.unionByName(from_scatter)


def dwellings_table(rel: Release, staged: DataFrame | None = None, seed: int = SEED) -> DataFrame:
    staged = flatten.addresses(rel) if staged is None else staged
    blocks = block_table(rel)
    d = allocate(principal_candidates(rel, staged), blocks, "dwellings", seed,
                 "too many addresses", "too few addresses")
    return d.select(F.col("point_id").alias("dwelling_id"), F.col("cand_id").alias("address_pid"),
                    F.col("code").alias("mb_2021_code"), F.col("type").alias("dwelling_count_type"),
                    F.col("x").alias("longitude"), F.col("y").alias("latitude"))


def allocate_dwellings(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """One point per census dwelling, drawn from the block's addresses or scattered."""
    return dwellings_table(Release(spark, root), seed=seed)


def persons_table(rel: Release, staged: DataFrame | None = None, seed: int = SEED) -> DataFrame:
    staged = flatten.addresses(rel) if staged is None else staged
    blocks = block_table(rel)
    dw = dwellings_table(rel, staged, seed)
    # Each allocated dwelling row is its own candidate: number the rows of a
    # block so repeated dwelling ids stay distinct.
    w = Window.partitionBy("mb_2021_code").orderBy("dwelling_id", "longitude", "latitude")
    dw_cands = dw.select(F.col("mb_2021_code").alias("code"), F.col("dwelling_id").alias("cand_id"),
                         F.row_number().over(w).alias("slot"), F.col("longitude").alias("x"),
                         F.col("latitude").alias("y"))
    with_d = blocks.filter(F.col("dwellings") > 0)
    without_d = blocks.filter(F.col("dwellings") == 0)
    p1 = allocate(dw_cands, with_d, "persons", seed + 1, "too many dwellings", "too few dwellings")
    addr = principal_candidates(rel, staged).join(without_d.select("code"), "code", "left_semi")
    p2 = allocate(addr, without_d, "persons", seed + 1, "too many addresses", "too few addresses")
    return p1.unionByName(p2).select(
        F.col("point_id").alias("person_id"), F.col("code").alias("mb_2021_code"),
        F.col("type").alias("person_count_type"), F.col("x").alias("longitude"), F.col("y").alias("latitude"))


def allocate_persons(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """One point per census person, from allocated dwellings, addresses or scattered."""
    return persons_table(Release(spark, root), seed=seed)


def reconcile_allocation(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Allocated dwellings and persons per block against the census counts."""
    rel = Release(spark, root)
    staged = flatten.addresses(rel)
    dw = dwellings_table(rel, staged, seed).groupBy("mb_2021_code").agg(F.count("*").alias("allocated_dwellings"))
    ps = persons_table(rel, staged, seed).groupBy("mb_2021_code").agg(F.count("*").alias("allocated_persons"))
    b = (rel.mesh_blocks.filter((F.col("dwellings") > 0) | (F.col("persons") > 0))
         .select("mb_2021_code", F.col("mb_2021_code").cast("bigint").alias("code"), "dwellings", "persons"))
    out = (b.join(dw.withColumnRenamed("mb_2021_code", "code"), "code", "left")
           .join(ps.withColumnRenamed("mb_2021_code", "code"), "code", "left"))
    ad = F.coalesce("allocated_dwellings", F.lit(0)).cast("long")
    ap = F.coalesce("allocated_persons", F.lit(0)).cast("long")
    return out.select("mb_2021_code", "dwellings", ad.alias("allocated_dwellings"),
                      (ad - F.col("dwellings")).alias("dwelling_diff"), "persons",
                      ap.alias("allocated_persons"), (ap - F.col("persons")).alias("person_diff"))

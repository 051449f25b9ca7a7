"""Tagging addresses with the boundaries that contain them.

One grid-cell index is built over the union of all tagged layers, and each
address point joins exactly one cell row holding every polygon of every
layer near it.  Per-layer matches are then array filters on that row, so a
principal is tagged by one equi-join with no regrouping shuffle, and
aliases copy their principal's tags by an equi-join on the alias links.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terraloom.operators import spatial_join as SJ
from terraloom.plans import flatten, layers, staging
from terraloom.sources.tables import Release

OT_STATE_PID = "9"
OT_STATE = "OT"
# Tag layers in output order.
TAG_LAYERS = ["ce", "lga", "ward", "se_lower", "se_upper"]


def address_state_points(rel: Release) -> DataFrame:
    """Live principal points with their locality's state_pid."""
    pts = staging.principal_points(rel.address_detail, rel.address_default_geocode)
    loc = rel.locality.select("locality_pid", F.col("state_pid").alias("address_state_pid"))
    return pts.join(loc, "locality_pid", "left")


def lga_matches(rel: Release, mode: str) -> DataFrame:
    """(point, matched LGA row) pairs for live principal points."""
    lga = SJ.layer_polygons(rel.boundary_layers, ["lga"]).select(
        "gid", "bdy_pid", "name", "state_pid", "poly")
    size = SJ.choose_cell_size(lga)
    index = SJ.build_cell_index(lga, "gid", ["bdy_pid", "name", "state_pid"], size)
    pts = address_state_points(rel)
    joined = SJ.attach_cells(pts, index, size)
    return (joined.select("address_pid", "address_state_pid",
                          F.explode(SJ.match_entries(mode)).alias("m"))
            .select("address_pid", "address_state_pid", "m.bdy_pid", "m.name", "m.state_pid"))


def lga_address_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live principal addresses strictly inside each LGA, zero included.

    A match counts when the address's state equals the LGA's state, or the
    address is in the other territories.  An address inside two LGAs counts
    in both; an id with several rows counts an address once.
    """
    rel = Release(spark, root)
    m = (lga_matches(rel, "within")
         .filter((F.col("address_state_pid") == F.col("state_pid"))
                 | (F.col("address_state_pid") == OT_STATE_PID))
         .select("address_pid", F.col("bdy_pid").alias("lga_pid")).distinct()
         .groupBy("lga_pid").agg(F.count("*").alias("address_count")))
    lgas = (layers.layer(rel, "lga")
            .groupBy(F.col("bdy_pid").alias("lga_pid"))
            .agg(F.min("name").alias("lga_name"), F.min("state_pid").alias("state_pid")))
    return (lgas.join(m, "lga_pid", "left")
            .select("lga_pid", "lga_name", "state_pid",
                    F.coalesce("address_count", F.lit(0)).cast("long").alias("address_count")))


def address_lga_intersects(spark: SparkSession, root: str) -> DataFrame:
    """(address, LGA) pairs where the point is inside or on the LGA's boundary."""
    rel = Release(spark, root)
    return (lga_matches(rel, "intersects")
            .groupBy("address_pid", F.col("bdy_pid").alias("lga_pid"))
            .agg(F.min("name").alias("lga_name")))


# ------------------------------------------------------------ full tag table

def tag_polygons(rel: Release) -> DataFrame:
    """All tagged boundary rows as one polygon table with a `tag_layer` label."""
    bl = rel.boundary_layers
    base = bl.filter(F.col("layer").isin("ce", "lga", "ward")).select(
        "gid", F.col("layer").alias("tag_layer"), "bdy_pid", "name", "state_pid", "geom_wkb")
    se = layers.electorates_in_effect(rel).select(
        "gid", F.concat(F.lit("se_"), F.col("house")).alias("tag_layer"), "bdy_pid", "name",
        "state_pid", "geom_wkb")
    # A state electorate in effect for both houses would repeat its gid;
    # the index key is (gid, tag_layer).
    u = base.unionByName(se).withColumn("key", F.concat_ws("|", F.col("gid").cast("string"), "tag_layer"))
    # Decoded once and kept: the polygons are read for cell sizing and indexing.
    return u.withColumn("poly", SJ.G.wkb_to_poly("geom_wkb")).drop("geom_wkb").persist(StorageLevel.MEMORY_AND_DISK)


def point_tags(rel: Release, addresses: DataFrame) -> DataFrame:
    """Every address with one row per combination of its point's per-layer matches.

    `addresses` holds address_pid, alias_principal, locality_pid, locality_name,
    postcode, state and longitude/latitude.  A match needs the point strictly inside
    a boundary row whose state equals the address's locality state, unless
    the address is in the other territories.
    """
    polys = tag_polygons(rel)
    size = SJ.choose_cell_size(polys)
    index = SJ.build_cell_index(polys, "key", ["tag_layer", "bdy_pid", "name", "state_pid"], size)
    loc_state = rel.locality.select("locality_pid", F.col("state_pid").alias("address_state_pid"))
    pts = (addresses.join(loc_state, "locality_pid", "left")
           .withColumn("x", F.col("longitude").cast("double"))
           .withColumn("y", F.col("latitude").cast("double")))
    joined = SJ.attach_cells(pts, index, size, how="left")
    state_ok = f"(e.state_pid = address_state_pid OR address_state_pid = '{OT_STATE_PID}')"
    inside = f"{SJ.inside_sql('e', 'x', 'y')} AND NOT {SJ.on_edge_sql('e', 'x', 'y')}"
    out = joined
    for lyr in TAG_LAYERS:
        # Distinct (id, name) per layer: an id spanning several rows that all
        # hold the point is one match.
        arr = F.expr(f"array_distinct(transform(filter(coalesce(entries, array()), e -> "
                     f"e.tag_layer = '{lyr}' AND {state_ok} AND {inside}), "
                     f"e -> named_struct('pid', e.bdy_pid, 'name', e.name)))")
        out = out.withColumn(f"__{lyr}", arr)
    for lyr in TAG_LAYERS:
        out = out.withColumn(f"__{lyr}", F.explode_outer(f"__{lyr}"))
    cols = ["address_pid", "alias_principal", "locality_pid", "locality_name",
            "postcode", "state"]
    for lyr in TAG_LAYERS:
        cols += [F.col(f"__{lyr}.pid").alias(f"{lyr}_pid"), F.col(f"__{lyr}.name").alias(f"{lyr}_name")]
    return out.select(*cols)


TAG_COLUMNS = ["address_pid", "alias_principal", "locality_pid", "locality_name", "postcode", "state",
               "ce_pid", "ce_name", "lga_pid", "lga_name", "ward_pid", "ward_name",
               "se_lower_pid", "se_lower_name", "se_upper_pid", "se_upper_name"]


def tags(rel: Release, staged: DataFrame | None = None) -> DataFrame:
    """Tag rows of principals, and of aliases as if they were their principal."""
    staged = flatten.addresses(rel) if staged is None else staged
    princ = staged.filter(F.col("alias_principal") == "P").select(
        "address_pid", "alias_principal", "locality_pid", "locality_name", "postcode", "state", "longitude", "latitude")
    links = flatten.alias_links(rel, staged).select("principal_pid", "alias_pid").distinct()
    # Aliases join before the polygons do, so that each principal is looked up once and not again for its aliases.
    aliases = (princ.join(links, princ.address_pid == links.principal_pid)
               .withColumns({"address_pid": F.col("alias_pid"), "alias_principal": F.lit("A")})
               .select(*princ.columns))
    return point_tags(rel, princ.unionByName(aliases)).select(*TAG_COLUMNS)


def tag_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Boundary tags of every principal address and its aliases."""
    return tags(Release(spark, root))


def duplicate_tags(spark: SparkSession, root: str) -> DataFrame:
    """Principals with more than one tag row, from overlapping boundaries."""
    t = tags(Release(spark, root)).filter(F.col("alias_principal") == "P")
    return (t.groupBy("address_pid").agg(F.count("*").alias("tag_rows"))
            .filter(F.col("tag_rows") > 1))


def untagged_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Principals outside the ACT without an LGA, counted per locality, worst first."""
    t = (tags(Release(spark, root))
         .filter((F.col("alias_principal") == "P") & F.col("lga_pid").isNull()
                 & ~F.coalesce(F.col("state") == "ACT", F.lit(False))))
    per = (t.groupBy("locality_pid")
           .agg(F.countDistinct("address_pid").alias("untagged"),
                F.min("locality_name").alias("locality_name"), F.min("state").alias("state")))
    # One row per locality: a bounded table, so a single ordered window is fine.
    w = Window.orderBy(F.col("untagged").desc(), F.col("locality_pid"))
    return per.select(F.row_number().over(w).cast("long").alias("list_order"), "locality_pid",
                      "locality_name", "state", "untagged")


def dominant_electorate_by_postcode(spark: SparkSession, root: str) -> DataFrame:
    """Per (state, postcode), the federal electorate holding most principal addresses."""
    t = (tags(Release(spark, root))
         .filter((F.col("alias_principal") == "P") & F.col("ce_pid").isNotNull() & F.col("postcode").isNotNull()))
    counts = t.groupBy("state", "postcode", "ce_pid").agg(
        F.count("*").alias("n"), F.min("ce_name").alias("ce_name"))
    return (counts.groupBy("state", "postcode")
            .agg(F.min(F.struct((-F.col("n")).alias("k"), "ce_pid", "ce_name", "n")).alias("b"),
                 F.sum("n").alias("total_count"))
            .select("state", "postcode", F.col("b.ce_pid").alias("ce_pid"), F.col("b.ce_name").alias("ce_name"),
                    F.col("b.n").alias("address_count"), F.col("total_count").cast("long").alias("total_count")))


# Manual fixes applied after tagging.  Rule tables are parameters: the
# defaults fill one locality's missing LGA and force two electorates' state.
FILL_RULES = [("LCVIC0159", "LGA_FIX_1", "Manual Area")]
STATE_RULES = [("CE0001", "NSW"), ("CE0002", "VIC")]


def with_overrides(tag_rows: DataFrame, fill_rules: DataFrame, state_rules: DataFrame) -> DataFrame:
    """Fill missing LGAs by locality rule and force states by electorate rule.

    Rule tables are small, hand-kept lists and are broadcast; rows without
    a rule pass unchanged and the row count never changes.
    """
    fr = F.broadcast(fill_rules.select("locality_pid", F.col("lga_pid").alias("__lga"),
                                       F.col("lga_name").alias("__lga_name")))
    sr = F.broadcast(state_rules.select("ce_pid", F.col("state").alias("__state")))
    t = tag_rows.join(fr, "locality_pid", "left").join(sr, "ce_pid", "left")
    fill = F.col("lga_pid").isNull() & F.col("__lga").isNotNull()
    return t.select(
        "address_pid", "locality_pid",
        F.when(F.col("__state").isNotNull(), F.col("__state")).otherwise(F.col("state")).alias("state"),
        "ce_pid",
        F.when(fill, F.col("__lga")).otherwise(F.col("lga_pid")).alias("lga_pid"),
        F.when(fill, F.col("__lga_name")).otherwise(F.col("lga_name")).alias("lga_name"))


def apply_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Tag rows after the default manual fixes."""
    fr = spark.createDataFrame(FILL_RULES, "locality_pid string, lga_pid string, lga_name string")
    sr = spark.createDataFrame(STATE_RULES, "ce_pid string, state string")
    return with_overrides(tags(Release(spark, root)), fr, sr)


STATE_ABBREVS = ["act", "nsw", "nt", "ot", "qld", "sa", "tas", "vic", "wa"]


def state_counts(name: str, df: DataFrame) -> DataFrame:
    """One QA row: total rows and rows per state (NULL columns without a state)."""
    aggs = [F.count("*").alias("aus")]
    for s in STATE_ABBREVS:
        aggs.append(F.count_if(F.col("state") == s.upper()).alias(s) if "state" in df.columns
                    else F.lit(None).cast("long").alias(s))
    return df.agg(*aggs).select(F.lit(name).alias("table_name"), "aus", *STATE_ABBREVS)


def release_state_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per final table, in total and per state."""
    rel = Release(spark, root)
    staged = flatten.addresses(rel)
    t = tags(rel, staged)
    tables = [
        ("localities", flatten.localities(rel)),
        ("streets", flatten.streets(rel)),
        ("address_principals", staged.filter(F.col("alias_principal") == "P")),
        ("address_aliases", staged.filter(F.col("alias_principal") == "A")),
        ("address_alias_lookup", flatten.alias_links(rel, staged)),
        ("address_principal_admin_boundaries", t.filter(F.col("alias_principal") == "P")),
        ("address_alias_admin_boundaries", t.filter(F.col("alias_principal") == "A")),
    ]
    return reduce(DataFrame.unionByName, [state_counts(n, d) for n, d in tables])

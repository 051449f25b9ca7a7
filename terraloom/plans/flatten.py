"""Flat address, street and locality tables from a raw release.

The raw release is normalised: addresses point at streets, streets at
localities, and every coded column at a code list.  These jobs join it out
into the flat tables users query.  Localities and code lists are small,
fixed-size dimensions and are broadcast; address-sized tables are only ever
joined on their own keys, so each big join is one hash shuffle that adaptive
execution can split when a locality or street is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terraloom.functions import names as N
from terraloom.functions.codes import code_list
from terraloom.plans import places, staging
from terraloom.sources.tables import Release

PLACEHOLDER_POSTCODES = ["9999", "9998"]


# ------------------------------------------------------------------ localities

def localities(rel: Release) -> DataFrame:
    """Flat localities with state, class, standard name and uniqueness flag.

    Localities whose state or class code is unknown drop.  The uniqueness
    window partitions a fixed-size dimension (a few tens of thousands of
    rows nationally), so it stays one small stage.
    """
    states = code_list(rel.authority_codes, "state").select(
        F.col("code").alias("state_pid"), F.col("name").alias("state"))
    classes = code_list(rel.authority_codes, "locality_class_aut").select(
        F.col("code").alias("locality_class_code"), F.col("name").alias("locality_class"))
    loc = (rel.locality.join(states, "state_pid").join(classes, "locality_class_code")
           .select("locality_pid", "locality_name", F.col("primary_postcode").alias("postcode"),
                   "state", N.std_name(F.col("locality_name")).alias("std_locality_name"),
                   "locality_class", F.col("reliability_code").cast("smallint").alias("reliability")))
    w = Window.partitionBy("std_locality_name", "state")
    return loc.withColumn("unique_locality_state",
                          F.when(F.count("*").over(w) == 1, "Y").otherwise("N"))


def build_localities(spark: SparkSession, root: str) -> DataFrame:
    """The flat locality table of a release."""
    return localities(Release(spark, root))


def locality_gazetteer(spark: SparkSession, root: str) -> DataFrame:
    """Localities in gazetteer order: state, name, postcode, NULLs last."""
    loc = localities(Release(spark, root))
    w = Window.orderBy(F.col("state").asc_nulls_last(), F.col("locality_name").asc_nulls_last(),
                       F.col("postcode").asc_nulls_last(), F.col("locality_pid"))
    # One global window over a fixed-size dimension (localities never grow
    # with the address tables), so a single ordered partition is bounded.
    return loc.select(F.row_number().over(w).cast("long").alias("list_order"),
                      "locality_pid", "state", "locality_name", "postcode")


def alias_types(rel: Release, record_type: str) -> DataFrame:
    """Code and name of the alias types of one list, each code once."""
    return (places.current_records(rel, record_type).groupBy("alias_type_code")
            .agg(F.min("name").alias("alias_type")))


def build_locality_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Distinct locality aliases that differ from the locality's own name.

    An alias sent several times keeps the first of its known types by name, or NULL where none is
    known. Names get the same standard form and uniqueness flag per state as localities.
    """
    rel = Release(spark, root)
    loc = localities(rel).select("locality_pid", "locality_name", "postcode", "state")
    out = (places.current_records(rel, "locality_alias")
           .select("locality_pid", F.col("name").alias("locality_alias_name"), "alias_type_code")
           .join(alias_types(rel, "locality_alias_type_aut"), "alias_type_code", "left")
           .groupBy("locality_pid", "locality_alias_name").agg(F.min("alias_type").alias("alias_type"))
           .join(loc, "locality_pid").where("locality_alias_name != locality_name")
           .withColumn("std_alias_name", N.std_name(F.col("locality_alias_name"))))
    w = Window.partitionBy("std_alias_name", "state")
    return out.select("locality_pid", "locality_name", "postcode", "state", "locality_alias_name",
                      "std_alias_name", "alias_type",
                      F.when(F.count("*").over(w) == 1, "Y").otherwise("N").alias("unique_alias_state"))


# --------------------------------------------------------------------- streets

def streets(rel: Release) -> DataFrame:
    """Flat streets; every lookup is optional, so no street drops."""
    codes = rel.authority_codes
    st_type = code_list(codes, "street_type_aut").select(
        F.col("code").alias("street_type_code"), F.col("name").alias("street_type_abbrev"))
    suffix = code_list(codes, "street_suffix_aut").select(
        F.col("code").alias("street_suffix_code"), F.col("name").alias("street_suffix"))
    st_class = code_list(codes, "street_class_aut").select(
        F.col("code").alias("street_class_code"), F.col("name").alias("street_class"))
    loc = localities(rel).select("locality_pid", "locality_name", "postcode", "state")
    s = (rel.street_locality
         .join(st_type, "street_type_code", "left")
         .join(suffix, "street_suffix_code", "left")
         .join(st_class, "street_class_code", "left")
         .join(loc, "locality_pid", "left"))
    return s.select(
        "street_locality_pid", "locality_pid", "street_name",
        F.col("street_type_code").alias("street_type"), "street_suffix",
        N.street_label(F.col("street_name"), F.col("street_type_code"), F.col("street_suffix"))
        .alias("full_street_name"),
        "locality_name", "postcode", "state", "street_type_abbrev",
        F.col("street_suffix_code").alias("street_suffix_abbrev"), "street_class",
        F.lit(4).cast("smallint").alias("reliability"))


def build_streets(spark: SparkSession, root: str) -> DataFrame:
    """The flat street table of a release."""
    return streets(Release(spark, root))


def build_street_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Distinct street aliases of a known alias type, with their street labels.

    An alias sent with several types keeps the first of them by name.
    """
    rel = Release(spark, root)
    suffix = code_list(rel.authority_codes, "street_suffix_aut").select(
        F.col("code").alias("street_suffix_code"), F.col("name").alias("alias_street_suffix"))
    return (places.current_records(rel, "street_locality_alias")
            .join(alias_types(rel, "street_locality_alias_type_aut"), "alias_type_code")
            .join(suffix, "street_suffix_code", "left")
            .groupBy("street_locality_pid", F.col("street_name").alias("alias_street_name"),
                     F.col("street_type_code").alias("alias_street_type"), "alias_street_suffix")
            .agg(F.min("alias_type").alias("alias_type"))
            .withColumn("full_alias_street_name", N.street_label(
                F.col("alias_street_name"), F.col("alias_street_type"), F.col("alias_street_suffix"))))


# ------------------------------------------------------------------- geocodes

def backfilled_geocodes(rel: Release) -> DataFrame:
    """Default geocodes with missing coordinates mended from the site's PAPS point.

    An address needs mending when any of its default geocodes lacks a
    coordinate.  All its geocode rows then take both coordinates of its
    site's PAPS geocode with the smallest pid (retired or not), when such a
    row exists.  Only the addresses needing repair are joined to the
    detail and site tables, so the work scales with the defects, not the
    release.
    """
    geo = rel.address_default_geocode
    needing = (geo.filter(F.col("latitude").isNull() | F.col("longitude").isNull())
               .select("address_detail_pid").distinct())
    sites = (rel.address_detail.select("address_detail_pid", "address_site_pid")
             .join(needing, "address_detail_pid", "left_semi")
             .groupBy("address_detail_pid").agg(F.min("address_site_pid").alias("address_site_pid")))
    paps = (rel.address_site_geocode.filter(F.col("geocode_type_code") == "PAPS")
            .groupBy("address_site_pid")
            .agg(F.min(F.struct("address_site_geocode_pid", "longitude", "latitude")).alias("p"))
            .select("address_site_pid", F.col("p.longitude").alias("new_lon"),
                    F.col("p.latitude").alias("new_lat")))
    mend = sites.join(paps, "address_site_pid").select("address_detail_pid", "new_lon", "new_lat")
    hit = F.col("__m").isNotNull()
    out = geo.join(mend.withColumn("__m", F.lit(True)), "address_detail_pid", "left")
    return out.select(
        "address_default_geocode_pid", "date_created", "date_retired", "address_detail_pid",
        "geocode_type_code",
        F.when(hit, F.col("new_lon")).otherwise(F.col("longitude")).alias("longitude"),
        F.when(hit, F.col("new_lat")).otherwise(F.col("latitude")).alias("latitude"),
        F.coalesce(F.col("__m"), F.lit(False)).alias("backfilled"))


def backfill_geocodes(spark: SparkSession, root: str) -> DataFrame:
    """Default geocodes after mending missing coordinates, with a repair flag."""
    g = backfilled_geocodes(Release(spark, root))
    return g.select("address_default_geocode_pid", "address_detail_pid", "geocode_type_code",
                    "date_retired", "longitude", "latitude", "backfilled")


def mesh_block_codes(rel: Release, require_block: bool = True) -> DataFrame:
    """Per address, the smallest 2021 mesh block code of its unretired links, as bigint."""
    links = rel.address_mesh_block.filter(F.col("date_retired").isNull())
    blocks = rel.mesh_blocks.select("mb_2021_pid", "mb_2021_code")
    return (links.join(blocks, "mb_2021_pid", "inner" if require_block else "left")
            .groupBy("address_detail_pid")
            .agg(F.min(F.col("mb_2021_code").cast("bigint")).alias("mb_2021_code")))


# ------------------------------------------------------------------- addresses

def addresses(rel: Release) -> DataFrame:
    """The flat address table, principals and aliases together.

    Address rows are first settled to one per id; live ones with a street,
    a known locality and a (mended) point are kept.  Numbers are composed,
    the one-line address built, and the geocode graded.
    """
    codes = rel.authority_codes
    detail = staging.live(staging.latest_rows(rel.address_detail)).filter(
        F.col("alias_principal").isin("P", "A"))
    flat_t = code_list(codes, "flat_type_aut").select(
        F.col("code").alias("flat_type_code"), F.col("name").alias("flat_type_name"))
    level_t = code_list(codes, "level_type_aut").select(
        F.col("code").alias("level_type_code"), F.col("name").alias("level_type_name"))
    gtype = code_list(codes, "geocode_type_aut").select(
        F.col("code").alias("geocode_type_code"), F.col("name").alias("geocode_type"))
    loc = localities(rel).select(
        "locality_pid", "locality_name", "state", F.col("postcode").alias("locality_postcode"),
        F.col("reliability").alias("locality_reliability"))
    st = streets(rel).select("street_locality_pid", "street_name", "street_type", "street_suffix",
                             "full_street_name")
    pts = staging.default_points(backfilled_geocodes(rel), coordinates_first=False)
    mb = mesh_block_codes(rel)

    a = (detail.join(pts, "address_detail_pid")
         .join(mb, "address_detail_pid", "left")
         .join(st, "street_locality_pid")
         .join(loc, "locality_pid")
         .join(flat_t, "flat_type_code", "left")
         .join(level_t, "level_type_code", "left")
         .join(gtype, "geocode_type_code", "left"))
    lot = N.compose(F.col("lot_number_prefix"), F.col("lot_number"), F.col("lot_number_suffix"))
    flat = N.compose(F.col("flat_number_prefix"), F.col("flat_number"), F.col("flat_number_suffix"),
                     F.col("flat_type_name"))
    level = N.compose(F.col("level_number_prefix"), F.col("level_number"),
                      F.col("level_number_suffix"), F.col("level_type_name"))
    first = N.compose(F.col("number_first_prefix"), F.col("number_first"), F.col("number_first_suffix"))
    last = N.compose(F.col("number_last_prefix"), F.col("number_last"), F.col("number_last_suffix"))
    a = a.select("*", lot.alias("lot"), flat.alias("flat"), level.alias("level"),
                 first.alias("first"), last.alias("last"))
    return a.select(
        F.col("address_detail_pid").alias("address_pid"), "alias_principal", "street_locality_pid",
        "locality_pid", "primary_secondary", "building_name",
        F.col("lot").alias("lot_number"), F.col("flat").alias("flat_number"),
        F.col("level").alias("level_number"), F.col("first").alias("number_first"),
        F.col("last").alias("number_last"), "street_name", "street_type", "street_suffix",
        N.address_label(F.col("flat"), F.col("level"), F.col("first"), F.col("last"), F.col("lot"),
                        F.col("full_street_name")).alias("address"),
        "locality_name", "postcode", "state", "locality_postcode",
        F.col("confidence").cast("smallint").alias("confidence"), "legal_parcel_id", "mb_2021_code",
        "latitude", "longitude", "geocode_type",
        F.when(F.col("geocode_type") == "LOCALITY", F.col("locality_reliability"))
        .otherwise(N.geocode_grade(F.col("geocode_type"))).cast("smallint").alias("reliability"))


def build_addresses(spark: SparkSession, root: str) -> DataFrame:
    """The flat address table (principals and aliases) of a release."""
    return addresses(Release(spark, root))


def principals(rel: Release) -> DataFrame:
    return addresses(rel).filter(F.col("alias_principal") == "P")


def aliases(rel: Release) -> DataFrame:
    return addresses(rel).filter(F.col("alias_principal") == "A")


# --------------------------------------------------------------------- lookups

def alias_links(rel: Release, staged: DataFrame | None = None) -> DataFrame:
    """Principal-to-alias links whose two ends are staged, live addresses."""
    staged = addresses(rel) if staged is None else staged
    ends = staged.select(F.col("address_pid"), "alias_principal")
    types = code_list(rel.authority_codes, "address_alias_type_aut").select(
        F.col("code").alias("alias_type_code"), F.col("name").alias("alias_type"))
    princ = ends.filter(F.col("alias_principal") == "P").select(F.col("address_pid").alias("principal_pid"))
    alias_end = ends.select(F.col("address_pid").alias("alias_pid"))
    return (rel.address_alias.select("principal_pid", "alias_pid", "alias_type_code")
            .join(types, "alias_type_code")
            .join(princ, "principal_pid", "left_semi")
            .join(alias_end, "alias_pid", "left_semi")
            .select("principal_pid", "alias_pid", "alias_type").distinct())


def alias_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Valid principal-to-alias address links of a release."""
    return alias_links(Release(spark, root))


def secondary_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Building-to-unit links, dropping those with a retired end."""
    rel = Release(spark, root)
    types = code_list(rel.authority_codes, "ps_join_type_aut").select(
        F.col("code").alias("__code"), F.col("name").alias("join_type"))
    retired = (rel.address_detail.filter(F.col("confidence") == -1)
               .select("address_detail_pid").distinct())
    links = rel.primary_secondary
    return (links.join(types, links.ps_join_type_code.cast("string") == F.col("__code"))
            .join(retired.withColumnRenamed("address_detail_pid", "primary_pid"), "primary_pid", "left_anti")
            .join(retired.withColumnRenamed("address_detail_pid", "secondary_pid"), "secondary_pid", "left_anti")
            .select("primary_secondary_pid", "primary_pid", "secondary_pid", "join_type"))


# ------------------------------------------------------------ locality updates

def postcode_votes(rel: Release, staged: DataFrame | None = None) -> DataFrame:
    """Per locality, the modal postcode of its well-geocoded addresses.

    Votes are addresses (principal or alias) whose geocode grade is under 4,
    counted per (locality, postcode), NULL a postcode of its own.  The
    count is a map-side combined aggregate, so a city locality holding a
    tenth of all addresses costs no more than one row per postcode after
    the partial step.
    """
    staged = addresses(rel) if staged is None else staged
    counts = (staged.filter(N.geocode_grade(F.col("geocode_type")) < 4)
              .groupBy("locality_pid", "postcode").count())
    best = (counts.groupBy("locality_pid")
            .agg(F.min(F.struct(-F.col("count"), F.col("postcode").isNull(), F.col("postcode"))).alias("b"))
            .select("locality_pid", F.col("b.postcode").alias("voted")))
    return best


def locality_postcodes_table(rel: Release, staged: DataFrame | None = None) -> DataFrame:
    loc = localities(rel).select("locality_pid", F.col("postcode").alias("old_postcode"))
    votes = postcode_votes(rel, staged)
    placeholder = F.col("old_postcode").isNull() | F.col("old_postcode").isin(PLACEHOLDER_POSTCODES)
    out = loc.join(votes.withColumn("__has", F.lit(True)), "locality_pid", "left")
    new = F.when(placeholder & F.col("__has").isNotNull(), F.col("voted")).otherwise(F.col("old_postcode"))
    return out.select("locality_pid", "old_postcode", new.alias("postcode"),
                      (~F.col("old_postcode").eqNullSafe(new)).alias("replaced"))


def locality_postcodes(spark: SparkSession, root: str) -> DataFrame:
    """Locality postcodes, placeholders replaced by their addresses' modal postcode."""
    return locality_postcodes_table(Release(spark, root))


def child_counts(rel: Release, staged: DataFrame | None = None) -> DataFrame:
    """Addresses and streets per locality, and addresses per street."""
    staged = addresses(rel) if staged is None else staged
    loc = localities(rel).select("locality_pid")
    st = streets(rel).select("street_locality_pid", "locality_pid")
    by_loc = staged.groupBy("locality_pid").agg(F.count("*").alias("address_count"))
    by_street = staged.groupBy("street_locality_pid").agg(F.count("*").alias("address_count"))
    streets_per = st.groupBy("locality_pid").agg(F.count("*").alias("street_count"))
    loc_rows = (loc.join(by_loc, "locality_pid", "left").join(streets_per, "locality_pid", "left")
                .select(F.lit("locality").alias("kind"), F.col("locality_pid").alias("id"),
                        F.coalesce("address_count", F.lit(0)).cast("long").alias("address_count"),
                        F.coalesce("street_count", F.lit(0)).cast("long").alias("street_count")))
    st_rows = (st.join(by_street, "street_locality_pid", "left")
               .select(F.lit("street").alias("kind"), F.col("street_locality_pid").alias("id"),
                       F.coalesce("address_count", F.lit(0)).cast("long").alias("address_count"),
                       F.lit(None).cast("long").alias("street_count")))
    return loc_rows.unionByName(st_rows)


def locality_child_counts(spark: SparkSession, root: str) -> DataFrame:
    """Address and street counts per locality, address counts per street."""
    return child_counts(Release(spark, root))

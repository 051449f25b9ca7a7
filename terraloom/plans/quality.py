"""Data-quality checks of a release: keys, references, columns, counts.

Each check returns a DataFrame of findings instead of stopping at the first
problem, so one run reports everything.  All are aggregations; nothing of
table size reaches the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terraloom.functions import names as N
from terraloom.plans import staging
from terraloom.sources.tables import RAW_TABLES, TABLE_KEYS, Release

# Code-list conflicts in these lists stop a build: boundary layers are keyed
# on them.
BOUNDARY_CODE_LISTS = ["state", "locality_class_aut"]

# Raw tables compared between releases, each dated by date_created / date_retired.
DATED_TABLES = ["address_detail", "address_default_geocode", "address_site_geocode",
                "address_alias", "primary_secondary", "address_mesh_block",
                "street_locality", "locality"]


# Rows of one task when keys are counted: keys that are all different are held at once.
KEYS_PER_TASK = 250_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_keys(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, plus one row counting NULL keys.

    Keys hardly repeat, so combining them before the shuffle saves nothing. The number of tasks grows with the
    table instead, which keeps each one's memory the same.
    """
    key = (F.concat_ws("|", *[F.col(k) for k in keys]) if len(keys) > 1 else F.col(keys[0]).cast("string"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counted = (df.select(F.when(any_null, F.lit(None)).otherwise(key).alias("key_value"),
                         any_null.alias("is_null"))
               .repartition(df.count() // KEYS_PER_TASK + 1, "key_value", "is_null")
               .groupBy("key_value", "is_null").agg(F.count("*").alias("row_count")))
    return (counted.filter(F.col("is_null") | (F.col("row_count") > 1))
            .select(F.lit(table).alias("table_name"), "key_value", "row_count"))


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or NULL key values in every raw table."""
    rel = Release(spark, root)
    return _union([duplicate_keys(rel[t], t, TABLE_KEYS[t]) for t in RAW_TABLES])


def _codes(rel: Release, aut_table: str) -> DataFrame:
    return (rel.authority_codes.filter(F.col("aut_table") == aut_table)
            .select(F.col("code").alias("__parent")).distinct())


def missing_references(child: DataFrame, column: str, parent: DataFrame, name: str) -> DataFrame:
    """Non-NULL values of child.column absent from parent.__parent, with counts."""
    vals = (child.select(F.col(column).cast("string").alias("__v")).filter(F.col("__v").isNotNull())
            .groupBy("__v").agg(F.count("*").alias("row_count")))
    return (vals.join(parent, vals.__v == parent.__parent, "left_anti")
            .select(F.lit(name).alias("reference"), F.col("__v").alias("missing_value"), "row_count"))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """References in the raw tables that point at nothing."""
    rel = Release(spark, root)
    detail_ids = rel.address_detail.select(F.col("address_detail_pid").alias("__parent")).distinct()
    site_ids = rel.address_detail.select(F.col("address_site_pid").alias("__parent")).distinct()
    streets = rel.street_locality.select(F.col("street_locality_pid").alias("__parent")).distinct()
    locs = rel.locality.select(F.col("locality_pid").alias("__parent")).distinct()
    blocks = rel.mesh_blocks.select(F.col("mb_2021_pid").alias("__parent")).distinct()
    checks = [
        ("address_default_geocode", "address_detail_pid", detail_ids),
        ("address_mesh_block", "address_detail_pid", detail_ids),
        ("address_alias", "principal_pid", detail_ids),
        ("address_alias", "alias_pid", detail_ids),
        ("primary_secondary", "primary_pid", detail_ids),
        ("primary_secondary", "secondary_pid", detail_ids),
        ("address_site_geocode", "address_site_pid", site_ids),
        ("address_detail", "street_locality_pid", streets),
        ("address_detail", "locality_pid", locs),
        ("street_locality", "locality_pid", locs),
        ("address_mesh_block", "mb_2021_pid", blocks),
        ("locality", "state_pid", _codes(rel, "state")),
    ]
    code_columns = {
        "flat_type_code": "flat_type_aut", "level_type_code": "level_type_aut",
        "geocode_type_code": "geocode_type_aut", "alias_type_code": "address_alias_type_aut",
        "street_type_code": "street_type_aut", "street_suffix_code": "street_suffix_aut",
    }
    for table in RAW_TABLES:
        cols = rel[table].columns
        for column, aut in code_columns.items():
            if column in cols:
                checks.append((table, column, _codes(rel, aut)))
    return _union([missing_references(rel[t], c, p, f"{t}.{c}") for t, c, p in checks])


# Required columns and string widths of the raw address table.
REQUIRED_COLUMNS = ["address_detail_pid", "date_created", "locality_pid", "address_site_pid",
                    "level_geocoded_code"]
COLUMN_WIDTHS = {
    "address_detail_pid": 15, "street_locality_pid": 15, "locality_pid": 15,
    "address_site_pid": 15, "property_pid": 15, "building_name": 100, "lot_number": 5,
    "flat_type_code": 7, "level_type_code": 4, "location_description": 45,
    "alias_principal": 1, "primary_secondary": 1, "postcode": 4, "private_street": 75,
    "legal_parcel_id": 20,
    "lot_number_prefix": 2, "flat_number_prefix": 2, "level_number_prefix": 2,
    "number_first_prefix": 3, "number_last_prefix": 3,
    "lot_number_suffix": 2, "flat_number_suffix": 2, "level_number_suffix": 2,
    "number_first_suffix": 2, "number_last_suffix": 2,
}


def column_findings(df: DataFrame, required: list[str], widths: dict[str, int]) -> DataFrame:
    """One pass over the table: NULL counts and over-wide counts per column."""
    checked = list(dict.fromkeys(required + list(widths)))
    aggs = []
    for c in checked:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}") if c in required
                    else F.lit(None).cast("long").alias(f"n__{c}"))
        aggs.append(F.count_if(F.char_length(F.col(c)) > widths[c]).alias(f"w__{c}") if c in widths
                    else F.lit(None).cast("long").alias(f"w__{c}"))
    row = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `n__{c}`, `w__{c}`" for c in checked)
    return row.selectExpr(f"stack({len(checked)}, {stack}) as (column_name, nulls, too_wide)")


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    """Required columns and string widths of the raw address table."""
    return column_findings(Release(spark, root).address_detail, REQUIRED_COLUMNS, COLUMN_WIDTHS)


def deduped_codes(codes: DataFrame) -> DataFrame:
    """Distinct code rows, flagging codes that keep two different entries."""
    distinct = codes.select("aut_table", "code", "name", "description").distinct()
    # Code lists are fixed-size reference data, so a window per code is small.
    per_code = F.count("*").over(Window.partitionBy("aut_table", "code"))
    return distinct.select("aut_table", "code", "name", "description", (per_code > 1).alias("conflict"))


def dedupe_code_lists(spark: SparkSession, root: str) -> DataFrame:
    """Code lists without exact repeats, conflicting codes flagged."""
    return deduped_codes(Release(spark, root).authority_codes)


def dedupe_report(codes: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicated code lists and the number of repeats removed.

    Raises when a boundary code list still holds a code with two entries,
    since boundary layers would then join ambiguously.
    """
    out = deduped_codes(codes)
    stats = out.agg(F.count("*").alias("n"),
                    F.count_if(F.col("conflict") & F.col("aut_table").isin(BOUNDARY_CODE_LISTS))
                    .alias("bad")).first()
    removed = codes.count() - stats["n"]
    if stats["bad"]:
        raise ValueError(f"{stats['bad']} conflicting rows in boundary code lists")
    return out, removed


def audit_missing_geocodes(spark: SparkSession, root: str) -> DataFrame:
    """Default geocodes lacking a coordinate, and whether the site could mend them."""
    rel = Release(spark, root)
    geo = rel.address_default_geocode.filter(F.col("latitude").isNull() | F.col("longitude").isNull())
    sites = (rel.address_detail.join(geo.select("address_detail_pid").distinct(), "address_detail_pid",
                                     "left_semi")
             .groupBy("address_detail_pid").agg(F.min("address_site_pid").alias("address_site_pid")))
    paps = (rel.address_site_geocode.filter(F.col("geocode_type_code") == "PAPS")
            .groupBy("address_site_pid")
            .agg(F.count("*").alias("paps_rows"),
                 F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                 .alias("paps_with_coordinates")))
    missing = (F.when(F.col("latitude").isNull() & F.col("longitude").isNull(), "both")
               .when(F.col("latitude").isNull(), "latitude").otherwise("longitude"))
    return (geo.join(sites, "address_detail_pid", "left").join(paps, "address_site_pid", "left")
            .select("address_default_geocode_pid", "address_detail_pid", missing.alias("missing"),
                    "address_site_pid",
                    F.coalesce("paps_rows", F.lit(0)).cast("long").alias("paps_rows"),
                    F.coalesce("paps_with_coordinates", F.lit(0)).cast("long")
                    .alias("paps_with_coordinates")))


def in_release(as_of: dt.date):
    """Predicate: a dated row stood in the release of `as_of`."""
    d = F.lit(as_of)
    return (F.col("date_created") <= d) & (F.col("date_retired").isNull() | (F.col("date_retired") > d))


PREVIOUS_RELEASE_DATE = dt.date(2026, 8, 15)


def compare_releases(spark: SparkSession, root: str,
                     previous_date: dt.date = PREVIOUS_RELEASE_DATE) -> DataFrame:
    """Row counts of each raw table against the release before.

    The previous release is rebuilt from the current one by its dates: rows
    created by the previous release date and not yet retired then.  Both
    counts come from one scan of each table.
    """
    rel = Release(spark, root)
    rows = [rel[t].agg(F.count("*").alias("new_count"),
                       F.count_if(in_release(previous_date)).alias("old_count"))
            .select(F.lit(t).alias("table_name"), "new_count", "old_count")
            for t in DATED_TABLES]
    return _union(rows).select("table_name", (F.col("new_count") - F.col("old_count")).alias("difference"),
                               "new_count", "old_count")


def addresses_by_release(spark: SparkSession, root: str) -> DataFrame:
    """Addresses counted by the quarterly release in which they first appeared."""
    rows = staging.latest_rows(Release(spark, root).address_detail)
    return (rows.groupBy(N.release_version(F.col("date_created")).alias("release_version"),
                         N.previous_release(F.col("date_created")).alias("previous_release"))
            .agg(F.count("*").alias("addresses")))

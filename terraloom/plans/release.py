"""The whole flat release in one ordered run, each table written once and read by the later steps.

The address table costs most to build, so it is written before anything counts, tags or links it.
Every run writes to a new folder and replaces nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from terraloom.plans import flatten, layers, placement, places, tagging
from terraloom.sources.sinks import scratch_folder
from terraloom.sources.tables import Release

LOCALITY_COLUMNS = ["locality_name", "state", "locality_postcode"]


def written(df: DataFrame, folder: str, name: str, *partitions: str) -> DataFrame:
    """Write a table of the release and read it back, with its columns in the same order."""
    path = f"{folder}/{name}"
    df.write.partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def with_new_home(rows: DataFrame, moves: DataFrame, key: str) -> DataFrame:
    """Rows with the locality that `moves` (address_pid, new_locality_pid) gives them, if any."""
    homes = moves.where("moved").select(F.col("address_pid").alias(key), "new_locality_pid")
    return (rows.join(homes, key, "left")
            .withColumn("locality_pid", F.coalesce("new_locality_pid", "locality_pid"))
            .select(*rows.columns))


def street_points(rel: Release) -> DataFrame:
    """The first point by record id of each street that has both coordinates."""
    return (places.current_records(rel, "street_locality_point")
            .where("longitude IS NOT NULL AND latitude IS NOT NULL").groupBy("street_locality_pid")
            .agg(F.min(F.struct("record_pid", "longitude", "latitude")).alias("p"))
            .select("street_locality_pid", "p.longitude", "p.latitude"))


def finish(rel: Release, folder: str) -> dict[str, DataFrame]:
    """Write the final localities, streets, addresses and locality polygons.

    In order: localities learn whether they have a polygon; addresses and streets of those without
    one move to the locality around their point; addresses and streets are counted; missing
    postcodes are taken from addresses; streets, addresses and polygons take over their locality's
    final columns.
    """
    shapes = placement.locality_shapes(rel)
    staged = written(flatten.addresses(rel), folder, "staged_addresses")
    moves = written(placement.rehomed(staged, shapes), folder, "moved_addresses")
    placed = with_new_home(staged, moves, "address_pid")

    streets = flatten.streets(rel)
    located = streets.join(street_points(rel), "street_locality_pid").select(
        F.col("street_locality_pid").alias("address_pid"), "locality_pid", "longitude", "latitude")
    streets = with_new_home(streets, placement.rehomed(located, shapes), "street_locality_pid")
    streets = (streets.join(placed.groupBy("street_locality_pid").agg(F.count("*").alias("address_count")),
                            "street_locality_pid", "left").fillna(0, ["address_count"])
               .drop("locality_name", "postcode", "state"))
    streets = written(streets, folder, "placed_streets")

    has_shape = shapes.select(F.col("bdy_pid").alias("locality_pid")).distinct().withColumn(
        "has_boundary", F.lit("Y"))
    localities = (flatten.localities(rel).drop("postcode")
                  .join(flatten.locality_postcodes_table(rel, placed).select("locality_pid", "postcode"),
                        "locality_pid")
                  .join(has_shape, "locality_pid", "left")
                  .join(placed.groupBy("locality_pid").agg(F.count("*").alias("address_count")),
                        "locality_pid", "left")
                  .join(streets.groupBy("locality_pid").agg(F.count("*").alias("street_count")),
                        "locality_pid", "left")
                  .fillna({"has_boundary": "N", "address_count": 0, "street_count": 0}))
    localities = written(localities, folder, "localities")

    names = localities.select("locality_pid", "locality_name", "postcode", "state")
    streets = written(streets.join(names, "locality_pid", "left"), folder, "streets")

    final = localities.select("locality_pid", "locality_name", "state",
                              F.col("postcode").alias("locality_postcode"),
                              F.col("reliability").alias("locality_reliability"))
    # An address that is only known by its locality is as reliable as the one it now lies in.
    by_locality = F.col("geocode_type") == "LOCALITY"
    addresses = (placed.drop(*LOCALITY_COLUMNS).join(final, "locality_pid", "left")
                 .withColumn("reliability", F.when(by_locality, F.col("locality_reliability"))
                             .otherwise(F.col("reliability")))
                 .select(*staged.columns))
    # principals and aliases lie in folders of their own; the table reads as both together
    addresses = written(addresses, folder, "addresses", "alias_principal")

    polygons = (layers.layer(rel, "locality").select("gid", F.col("bdy_pid").alias("locality_pid"), "name", "geom_wkb")
                .join(localities.select("locality_pid", "postcode", "state", "address_count", "street_count"),
                      "locality_pid", "left"))
    return {"localities": localities, "streets": streets, "addresses": addresses,
            "locality_boundaries": written(polygons, folder, "locality_boundaries")}


def finalise_localities(spark: SparkSession, root: str) -> DataFrame:
    """Localities with boundary flag, final postcode and the counts of their addresses and streets."""
    return finish(Release(spark, root), scratch_folder(spark, "localities"))["localities"]


def build(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write every table of the release under a new folder; returns table_name and row_count."""
    rel = Release(spark, root)
    tables = finish(rel, folder)
    addresses = tables["addresses"]
    rest = {
        "locality_aliases": flatten.build_locality_aliases(spark, root),
        "street_aliases": flatten.build_street_aliases(spark, root),
        "locality_neighbours": places.neighbour_pairs(spark, root),
        "address_aliases": flatten.alias_links(rel, addresses),
        "address_secondaries": flatten.secondary_lookup(spark, root),
        "address_boundary_tags": tagging.tags(rel, addresses),
        "state_boundaries": layers.build_state_layer(spark, root),
        "federal_electorates": layers.build_federal_electorates(spark, root),
        "state_electorates": layers.state_electorates_in_effect(spark, root),
        "census_areas": layers.build_census_layers(spark, root),
    }
    tables |= {name: written(df, folder, name) for name, df in rest.items()}
    counts = [df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
              for name, df in tables.items()]
    return written(reduce(DataFrame.union, counts), folder, "manifest")


def build_release(spark: SparkSession, root: str) -> DataFrame:
    """Build the whole release in a new folder and list its tables with their row counts."""
    return build(spark, root, scratch_folder(spark, "release"))

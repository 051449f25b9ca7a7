"""Jobs over the supplied neighbours and points of localities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from terraloom.sources.tables import Release


def current_records(rel: Release, record_type: str) -> DataFrame:
    """Unretired place records of one type."""
    return rel.place_records.where((F.col("record_type") == record_type)
                                   & F.col("date_retired").isNull())


def neighbour_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pairs of a locality and a neighbour, as supplied, without pairs of one locality.

    A pair given in one direction only stays that way.
    """
    return (current_records(Release(spark, root), "locality_neighbour")
            .select("locality_pid", "neighbour_locality_pid").dropna()
            .where("locality_pid != neighbour_locality_pid").distinct())


def locality_mean_points(spark: SparkSession, root: str) -> DataFrame:
    """Mean longitude and latitude of each locality's points that have both coordinates."""
    return (current_records(Release(spark, root), "locality_point")
            .select("locality_pid", "longitude", "latitude").dropna().groupBy("locality_pid")
            .agg(F.avg("longitude").cast("double").alias("longitude"),
                 F.avg("latitude").cast("double").alias("latitude"),
                 F.count("*").alias("n_points")))

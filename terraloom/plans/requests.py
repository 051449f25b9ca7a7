"""Jobs for the positions that customers' devices reported with their requests.

Positions can be missing, repeated, or not on the earth. Each request gets its row; those without a
valid position get NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terraloom.operators import nearest
from terraloom.plans import points
from terraloom.sources.tables import Release

CATCHMENT_M = 5000.0


def _for_each(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """`requests` with the columns of `answers`, which has one row for each distinct position (x, y)."""
    return requests.join(answers, (F.col("longitude") + F.lit(0.0) == F.col("x"))
                         & (F.col("latitude") + F.lit(0.0) == F.col("y")), "left")


def nearest_of(requests: DataFrame, addresses: DataFrame) -> DataFrame:
    """The address (address_pid, x, y) nearest to each request (request_id, longitude, latitude)."""
    found = nearest.nearest_places(nearest.valid_positions(requests), nearest.places(addresses, "address_pid"))
    return _for_each(requests, found).select("request_id", F.col("pid").alias("address_pid"), "distance_m")


def nearest_addresses(spark: SparkSession, root: str) -> DataFrame:
    """The live principal address nearest to each reported position, however far, with its distance."""
    rel = Release(spark, root)
    return nearest_of(rel.address_requests, points.points(rel))


def counts_around(requests: DataFrame, addresses: DataFrame, radius_m: float = CATCHMENT_M) -> DataFrame:
    """How many addresses lie within a distance of each request; 0 where there are none."""
    positions = nearest.valid_positions(requests)
    counts = nearest.counts_within(positions, nearest.places(addresses, "address_pid"), radius_m)
    counts = positions.join(counts, ["x", "y"], "left").select(
        "x", "y", F.coalesce("n", F.lit(0)).cast("long").alias("address_count"))
    return _for_each(requests, counts).select("request_id", "address_count")


def catchment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live principal addresses within 5 km of each reported position."""
    rel = Release(spark, root)
    return counts_around(rel.address_requests, points.points(rel))

"""Shared staging steps over the raw address tables.

Raw tables arrive dirty: an address id can be sent twice with a changed
confidence, rows repeat exactly, and an address can hold several default
geocodes.  These steps settle each address to one row and one point so that
every job downstream agrees on what "the address" and "its point" are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(address_detail: DataFrame) -> DataFrame:
    """One row per address_detail_pid: the latest date_last_modified wins.

    A NULL modification date counts as the oldest; exact repeats collapse.
    Remaining ties are broken on the row's other dates and confidence so the
    choice is deterministic whatever the partitioning.
    """
    w = Window.partitionBy("address_detail_pid").orderBy(
        F.col("date_last_modified").desc_nulls_last(),
        F.col("date_created").desc_nulls_last(),
        F.col("confidence").desc_nulls_last(),
        F.col("alias_principal").asc_nulls_last(),
        F.col("street_locality_pid").asc_nulls_last(),
        F.col("locality_pid").asc_nulls_last(),
    )
    return (address_detail.withColumn("__rn", F.row_number().over(w))
            .filter("__rn = 1").drop("__rn"))


def live(addresses: DataFrame, kind: str | None = None) -> DataFrame:
    """Keep confidence > -1 (NULL drops); optionally only 'P' or 'A' rows."""
    out = addresses.filter(F.col("confidence") > -1)
    if kind is not None:
        out = out.filter(F.col("alias_principal") == kind)
    return out


def default_points(geocodes: DataFrame, coordinates_first: bool = True) -> DataFrame:
    """Per address, its unretired default geocode with the smallest pid.

    Returns address_detail_pid, geocode_pid, geocode_type_code, longitude,
    latitude. Rows lacking a coordinate are passed over; without
    `coordinates_first`, an address whose smallest pid lacks one has no point.
    """
    placed = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    if coordinates_first:
        geocodes = geocodes.filter(placed)
    best = (geocodes.filter(F.col("date_retired").isNull())
            .groupBy("address_detail_pid")
            .agg(F.min(F.struct(
                F.col("address_default_geocode_pid").alias("geocode_pid"),
                "geocode_type_code", "longitude", "latitude")).alias("g"))
            .select("address_detail_pid", "g.*"))
    return best.filter(placed)


def principal_points(address_detail: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Live principal addresses with a point.

    Columns: address_pid, locality_pid, longitude, latitude (decimals) and
    x, y (the same point as doubles for geometry work).
    """
    addr = live(latest_rows(address_detail), "P").select(
        F.col("address_detail_pid").alias("address_pid"), "locality_pid")
    pts = default_points(geocodes)
    return (addr.join(pts, addr.address_pid == pts.address_detail_pid)
            .select("address_pid", "locality_pid", "longitude", "latitude",
                    F.col("longitude").cast("double").alias("x"),
                    F.col("latitude").cast("double").alias("y")))

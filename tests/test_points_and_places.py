"""Points on raster edges, the choice of a geocode, thin shapes, text exports and localities."""

import datetime as dt
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from terraloom.functions import shapes
from terraloom.plans import places, points, staging


def test_points_on_cell_edges_belong_to_the_cell_east_and_north(spark):
    # cell 341 starts at 138 + 341 / 1200, which a decimal with eight places only reaches from above
    rows = [("edge", Decimal("138.25000000"), Decimal("-37.75000000")),
            ("below", Decimal("138.24999999"), Decimal("-37.75000001")),
            ("corner", Decimal("138.00000000"), Decimal("-38.00000000")),
            ("odd", Decimal("149.11000000"), Decimal("-35.11000000")),
            ("outside", Decimal("150.20000000"), Decimal("-35.00000000"))]
    pts = spark.createDataFrame(rows, "k string, longitude decimal(11,8), latitude decimal(10,8)")
    tiles = points.build_tiles(points.point_tiles(pts))
    found = {r.k: r.elevation for r in points.sample_raster(pts, tiles).collect()}
    assert found == {r.k: r.elevation for r in points.stand_in_elevation(pts).collect()}
    # values by hand: 200 + (3 * column + 2 * row) mod 700
    assert found == {"edge": 200 + (3 * 300 + 2 * 300) % 700, "below": 200 + (3 * 299 + 2 * 299) % 700,
                     "corner": 200, "odd": 200 + (3 * 13332 + 2 * 3468) % 700}


def test_geocode_without_coordinates_is_passed_over(spark):
    day = dt.date(2026, 1, 1)
    rows = [("g1", "a", None, Decimal("1")), ("g2", "a", Decimal("2"), Decimal("3")),
            ("g3", "a", Decimal("4"), Decimal("5"))]
    rows = [(pid, None, address, "X", lon, lat) for pid, address, lon, lat in rows]
    rows.append(("g0", day, "a", "X", Decimal("9"), Decimal("9")))
    geocodes = spark.createDataFrame(
        rows, "address_default_geocode_pid string, date_retired date, address_detail_pid string, "
              "geocode_type_code string, longitude decimal(11,8), latitude decimal(10,8)")
    assert [r.geocode_pid for r in staging.default_points(geocodes).collect()] == ["g2"]
    assert staging.default_points(geocodes, coordinates_first=False).count() == 0


def test_thin_shapes_get_points_without_a_limit_on_draws():
    sliver = [[np.array([(0, 0), (1000, 1000), (1000, 1000.001), (0, 0.001), (0, 0)], float)]]
    found = shapes.random_points_inside(sliver, 500, np.random.default_rng(1))
    above = found[:, 1] - found[:, 0]
    assert len(found) == 500 and (above >= -1e-9).all() and (above <= 0.001 + 1e-9).all()
    assert found[:, 0].min() < 50 and found[:, 0].max() > 950
    # a comb whose middle heights are all but closed still has an inside
    assert shapes.interior_point(sliver) is not None


def test_neighbours_and_mean_points(spark, tmp_path):
    day = dt.date(2026, 1, 1)
    records = [("locality_neighbour", None, "a", "b", None, None), ("locality_neighbour", None, "a", "b", None, None),
               ("locality_neighbour", None, "a", "a", None, None), ("locality_neighbour", day, "b", "a", None, None),
               ("locality_point", None, "a", None, Decimal("1"), Decimal("10")),
               ("locality_point", None, "a", None, Decimal("2"), Decimal("20")),
               ("locality_point", None, "a", None, Decimal("99"), None)]
    spark.createDataFrame(
        records, "record_type string, date_retired date, locality_pid string, "
                 "neighbour_locality_pid string, longitude decimal(11,8), latitude decimal(10,8)"
    ).write.parquet(str(tmp_path / "place_records.parquet"))
    assert [tuple(r) for r in places.neighbour_pairs(spark, str(tmp_path)).collect()] == [("a", "b")]
    assert [tuple(r) for r in places.locality_mean_points(spark, str(tmp_path)).collect()] == [
        ("a", 1.5, 15.0, 2)]


def test_tiles_are_built_by_many_tasks_with_the_north_row_first(spark):
    # the last tile to the east is 48 cells wide
    keys = spark.createDataFrame([(x, 3) for x in range(100, 115)], "tile_x int, tile_y int")
    tiles = points.build_tiles(keys)
    assert tiles.select(F.spark_partition_id()).distinct().count() > 5
    last = tiles.where("tile_x = 114").first()
    assert (last.width, last.height) == (48, 128)
    assert last.cell_values == [200 + (3 * (114 * 128 + i) + 2 * (3 * 128 + j)) % 700
                                for j in range(127, -1, -1) for i in range(48)]

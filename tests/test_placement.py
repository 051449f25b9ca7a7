"""Localities of points, neighbours of localities, aliases and census measures, on made-up rows."""


from terraloom.plans import census, placement


def square(x0, y0, x1, y1):
    return [x0, y0, x1, y0, x1, y1, x0, y1, x0, y0]


# A square with an enclave in its hole, a neighbour 0.0009 degrees away, one 0.0011 beyond that, and
# one drawn wholly inside the last.
SHAPES = [
    (1, "ring", [[square(0.0, 0.0, 1.0, 1.0), square(0.4, 0.4, 0.6, 0.6)]]),
    (2, "enclave", [[square(0.4, 0.4, 0.6, 0.6)]]),
    (3, "near", [[square(1.0009, 0.0, 2.0, 1.0)]]),
    (4, "far", [[square(2.0011, 0.0, 3.0, 1.0)]]),
    (5, "inner", [[square(2.4, 0.4, 2.6, 0.6)]]),
]


def shapes(spark):
    return spark.createDataFrame(SHAPES, "gid long, bdy_pid string, poly array<array<array<double>>>")


def test_points_take_the_shape_around_them_or_the_nearest_step(spark):
    points = [("inside", 0.2, 0.2), ("hole", 0.5, 0.5), ("edge", 0.0, 0.5), ("step 1", -0.00005, 0.5),
              ("step 2", -0.00015, 0.5), ("step 3", 0.5, 1.00025), ("none", 0.5, 1.0004), ("away", 50.0, 50.0)]
    found = placement.nearest_shape(spark.createDataFrame(points, "k string, x double, y double"), shapes(spark))
    rows = {r.k: (r.bdy_pid, r.step, r.distance and round(r.distance, 9)) for r in found.collect()}
    assert rows == {"inside": ("ring", 0, 0.0), "hole": ("enclave", 0, 0.0), "edge": ("ring", 1, 0.0),
                    "step 1": ("ring", 1, 0.00005),
                    "step 2": ("ring", 2, 0.00015), "step 3": ("ring", 3, 0.00025),
                    "none": (None, None, None), "away": (None, None, None)}


def test_addresses_move_only_from_localities_without_a_shape(spark):
    rows = [("a", "ring", 0.5, 0.5), ("b", "lost", 0.5, 0.5), ("c", "lost", 9.0, 9.0), ("d", None, 1.5, 0.5),
            ("e", "lost", 0.0, 0.5)]
    addresses = spark.createDataFrame(rows, "address_pid string, locality_pid string, longitude double, latitude double")
    found = {tuple(r) for r in placement.rehomed(addresses, shapes(spark)).collect()}
    assert found == {("b", "lost", "enclave", True), ("c", "lost", "lost", False), ("d", None, "near", True),
                     ("e", "lost", "lost", False)}


def test_neighbours_touch_hold_or_nearly_meet(spark):
    found = {tuple(r) for r in placement.close_shapes(shapes(spark)).collect()}
    one_way = {("ring", "enclave"), ("ring", "near"), ("far", "inner")}
    assert found == one_way | {(b, a) for a, b in one_way}


def test_census_measures_grow_with_residential_addresses(spark):
    counts = spark.createDataFrame(
        [("SA2", "1", 100, 10, 40, 30, 10, 3, 7, 2.5, 250, 10, 20, 30, 5), ("SA2", "2", 5, 1, 4, 0, 0, 0, 0, 2.0, 9, 0, 0, 0, 0)],
        "area_level string, area_code string, dwellings int, dwellings_no_vehicle int, dwellings_1_vehicle int, "
        "dwellings_2_vehicles int, dwellings_3_vehicles int, dwellings_4_or_more_vehicles int, "
        "dwellings_vehicles_not_stated int, average_household_size double, persons int, persons_0_to_4 int, "
        "persons_5_to_9 int, persons_10_to_14 int, persons_aged_15 int")
    growth = spark.createDataFrame([("SA2", "1", 10, 11)], "area_level string, area_code string, "
                                   "residential_base long, residential_now long")
    rows = {r.area_code: r for r in census.measures(counts, growth).collect()}
    # vehicles: 40 + 60 + 30 + 13.5 = 143.5, rounded up
    assert (rows["1"].dwellings_with_vehicle, rows["1"].vehicles, rows["1"].persons_over_15) == (90, 144, 185)
    assert (rows["1"].dwellings_now, rows["1"].persons_now, rows["1"].vehicles_now) == (110, 275, 159)
    assert rows["2"].dwellings_now is None and rows["2"].residential_base == 0

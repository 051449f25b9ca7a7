"""Jobs over a small made-up release whose results are worked out by hand.

Two localities side by side: ST IVES (L1) from 0 to 1 degree east, MILL CITY (L2) from 1 to 2.
"""

import datetime as dt
from decimal import Decimal

import pytest

from terraloom.functions.geometry import build_wkb
from terraloom.plans import census, flatten, layers, points, quality, tagging
from terraloom.sources.tables import RAW_TABLES, SCHEMAS

DAY = dt.date(2026, 1, 5)
GONE = dt.date(2026, 6, 1)


def box(x0, x1):
    return build_wkb([[[x0, 0.0, x1, 0.0, x1, 1.0, x0, 1.0, x0, 0.0]]])


def address(pid, kind, street, locality, postcode, confidence=1, **more):
    return dict(address_detail_pid=pid, alias_principal=kind, street_locality_pid=street,
                locality_pid=locality, postcode=postcode, confidence=confidence, date_created=DAY,
                address_site_pid=f"s-{pid}", level_geocoded_code=7, **more)


def geocode(pid, address_pid, x, y, kind="PAPS"):
    return dict(address_default_geocode_pid=pid, address_detail_pid=address_pid, date_created=DAY,
                geocode_type_code=kind, longitude=x and Decimal(x), latitude=y and Decimal(y))


def boundary(gid, layer, pid, x0, x1, **more):
    return dict(gid=gid, layer=layer, bdy_pid=pid, name=f"{pid} NAME", state_pid="1",
                eff_start=dt.date(2020, 1, 1), geom_wkb=box(x0, x1), **more)


def block(pid, code, x0, x1):
    return dict(mb_2021_pid=pid, mb_2021_code=code, mb_category="Residential", sa1_code="s1", sa2_code="s2",
                sa3_code="s3", sa4_code="s4", gcc_code="g", state_pid="1", dwellings=1, persons=2,
                geom_wkb=box(x0, x1))


CODES = [("state", "1", "NSW"), ("state", "1", "NSW"), ("locality_class_aut", "G", "GAZETTED LOCALITY"),
         ("street_type_aut", "ROAD", "RD"), ("street_suffix_aut", "N", "NORTH"),
         ("street_class_aut", "C", "CONFIRMED"), ("street_class_aut", "C", "SURE"),
         ("flat_type_aut", "UNIT", "UNIT"), ("geocode_type_aut", "PAPS", "PROPERTY ACCESS POINT SETBACK"),
         ("geocode_type_aut", "LOC", "LOCALITY"), ("address_alias_type_aut", "SYN", "SYNONYM"),
         ("ps_join_type_aut", "1", "AUTO")]

ROWS = {
    "authority_codes": [dict(aut_table=t, code=c, name=n) for t, c, n in CODES],
    "locality": [dict(locality_pid=pid, locality_name=name, primary_postcode=code, date_created=DAY,
                      locality_class_code=kind, state_pid="1", reliability_code=5)
                 for pid, name, code, kind in (("L1", "ST IVES", "2075", "G"), ("L2", "MILL CITY", "9999", "G"),
                                               ("L3", "OF NO KNOWN CLASS", "2000", "X"))],
    "street_locality": [
        dict(street_locality_pid="S1", street_name="MAIN", street_type_code="ROAD", street_suffix_code="N",
             street_class_code="C", locality_pid="L1", date_created=DAY, reliability_code=4),
        dict(street_locality_pid="S2", street_name="HILL", street_class_code="C", locality_pid="L2",
             date_created=DAY, reliability_code=4)],
    "address_detail": [
        address("a1", "P", "S1", "L1", "2075", 2, flat_type_code="UNIT", flat_number=3, number_first=12,
                number_first_suffix="A", number_last=14),
        address("a2", "P", "S2", "L2", "2000", lot_number="7", building_name="B" * 101),
        address("a3", "A", "S1", "L1", "2075", 0, number_first=5),
        address("a4", "P", "S1", "L1", "2075", -1, number_first=6),
        address("a5", "P", "S1", "L1", "2075", 1, date_last_modified=DAY),
        address("a5", "P", "S1", "L1", "2075", -1, date_last_modified=GONE),
        address("a6", "P", "S2", "L2", "2000", number_first=9)],
    "address_default_geocode": [
        geocode("g1", "a1", "0.5", "0.5"), geocode("g2", "a2", "1.25", "0.5"), geocode("g3", "a3", "0.5", "0.6"),
        geocode("g4", "a4", "0.5", "0.7"), geocode("g5", "a5", "0.5", "0.8"), geocode("g6", "a6", "1.7", None)],
    "address_site_geocode": [
        dict(address_site_geocode_pid="p6", address_site_pid="s-a6", geocode_type_code="PAPS", date_created=DAY,
             reliability_code=2, longitude=Decimal("1.75"), latitude=Decimal("0.4"))],
    "address_alias": [
        dict(address_alias_pid=pid, principal_pid=a, alias_pid=b, alias_type_code="SYN", date_created=DAY)
        for pid, a, b in (("x1", "a1", "a3"), ("x1", "a1", "a3"), ("x2", "a4", "a3"), ("x3", "a3", "a1"),
                          ("x4", "unknown", "a3"))],
    "primary_secondary": [
        dict(primary_secondary_pid=pid, primary_pid=a, secondary_pid=b, ps_join_type_code=1, date_created=DAY)
        for pid, a, b in (("y1", "a2", "a1"), ("y2", "a4", "a1"), ("y3", "a2", "a4"))],
    "address_mesh_block": [
        dict(address_mesh_block_2021_pid=pid, address_detail_pid=a, mb_2021_pid=b, mb_match_code="1",
             date_created=DAY, date_retired=end)
        for pid, a, b, end in (("m1", "a1", "B2", None), ("m2", "a1", "B1", GONE), ("m3", "a2", "B3", None))],
    "mesh_blocks": [block("B1", "10", 0.0, 0.4), block("B2", "20", 0.4, 1.0), block("B3", "30", 1.0, 2.0)],
    "boundary_layers": [
        boundary(1, "state", "ST1", 0.0, 2.0), boundary(2, "lga", "G1", 0.0, 1.0),
        boundary(3, "lga", "G2", 1.0, 1.5), boundary(4, "ward", "W1", 0.0, 1.0, parent_pid="G1"),
        boundary(5, "ce", "C1", 0.0, 2.0), boundary(6, "ce", "C2", 0.25, 0.75)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("release")
    for name in RAW_TABLES:
        columns = [c.split()[0] for c in SCHEMAS[name].split(", ")]
        assert all(set(row) <= set(columns) for row in ROWS[name])
        rows = [tuple(row.get(c) for c in columns) for row in ROWS[name]]
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def found(df, *columns):
    """Rows as sorted tuples, of some columns or all."""
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_localities_and_streets(spark, folder):
    assert found(flatten.build_localities(spark, folder), "locality_pid", "state", "std_locality_name",
                 "unique_locality_state") == [("L1", "NSW", "SAINT IVES", "Y"), ("L2", "NSW", "MILL", "Y")]
    assert found(flatten.build_streets(spark, folder), "street_locality_pid", "full_street_name",
                 "street_type_abbrev", "street_class", "locality_name") == [
        ("S1", "MAIN ROAD NORTH", "RD", "CONFIRMED", "ST IVES"), ("S2", "HILL", None, "CONFIRMED", "MILL CITY")]
    assert found(flatten.locality_gazetteer(spark, folder), "list_order", "locality_pid") == [(1, "L2"), (2, "L1")]


def test_addresses(spark, folder):
    rows = found(flatten.build_addresses(spark, folder), "address_pid", "address", "mb_2021_code",
                 "longitude", "latitude", "reliability")
    assert rows == [
        ("a1", "UNIT 3, 12A-14 MAIN ROAD NORTH", 20, Decimal("0.5"), Decimal("0.5"), 2),
        ("a2", "LOT 7 HILL", 30, Decimal("1.25"), Decimal("0.5"), 2),
        ("a3", "5 MAIN ROAD NORTH", None, Decimal("0.5"), Decimal("0.6"), 2),
        ("a6", "9 HILL", None, Decimal("1.75"), Decimal("0.4"), 2)]


def test_geocodes_are_mended_from_the_site(spark, folder):
    rows = found(flatten.backfill_geocodes(spark, folder).where("backfilled"), "address_default_geocode_pid",
                 "longitude", "latitude")
    assert rows == [("g6", Decimal("1.75"), Decimal("0.4"))]
    assert flatten.backfill_geocodes(spark, folder).count() == 6
    assert found(quality.audit_missing_geocodes(spark, folder)) == [("g6", "a6", "latitude", "s-a6", 1, 1)]


def test_links_need_two_live_ends(spark, folder):
    assert found(flatten.alias_lookup(spark, folder)) == [("a1", "a3", "SYNONYM")]
    assert found(flatten.secondary_lookup(spark, folder)) == [("y1", "a2", "a1", "AUTO")]
    rows = found(points.alias_displacement(spark, folder))
    # a tenth of a degree of latitude near the equator
    assert [r[:2] for r in rows] == [("a1", "a3")] and abs(rows[0][2] - 11057.4) < 1


def test_postcodes_and_counts_of_localities(spark, folder):
    assert found(flatten.locality_postcodes(spark, folder)) == [
        ("L1", "2075", "2075", False), ("L2", "9999", "2000", True)]
    assert found(flatten.locality_child_counts(spark, folder)) == [
        ("locality", "L1", 2, 1), ("locality", "L2", 2, 1), ("street", "S1", 2, None), ("street", "S2", 2, None)]


def test_checks_of_keys_references_and_columns(spark, folder):
    assert found(quality.check_keys(spark, folder)) == [
        ("address_alias", "x1", 2), ("address_detail", "a5", 2), ("authority_codes", "state|1", 2),
        ("authority_codes", "street_class_aut|C", 2)]
    assert found(quality.check_references(spark, folder)) == [("address_alias.principal_pid", "unknown", 1)]
    columns = {r.column_name: (r.nulls, r.too_wide) for r in quality.check_columns(spark, folder).collect()}
    assert columns["building_name"] == (None, 1) and columns["locality_pid"] == (0, 0)
    assert sum(wide or 0 for _, wide in columns.values()) == 1


def test_code_lists_lose_repeats_and_report_conflicts(spark, folder):
    codes = quality.dedupe_code_lists(spark, folder)
    assert codes.count() == len(CODES) - 1
    assert found(codes.where("conflict"), "code", "name") == [("C", "CONFIRMED"), ("C", "SURE")]
    table = spark.read.parquet(f"{folder}/authority_codes.parquet")
    assert quality.dedupe_report(table)[1] == 1
    other = spark.createDataFrame([("state", "1", "VIC", None)], SCHEMAS["authority_codes"])
    with pytest.raises(ValueError):
        quality.dedupe_report(table.union(other))


def test_addresses_are_counted_by_first_release(spark, folder):
    assert found(quality.addresses_by_release(spark, folder)) == [("202511", "202508", 6)]


def test_boundary_tags(spark, folder):
    tags = tagging.tag_boundaries(spark, folder)
    assert found(tags, "address_pid", "alias_principal", "ce_pid", "lga_pid", "ward_pid") == sorted([
        ("a1", "P", "C1", "G1", "W1"), ("a1", "P", "C2", "G1", "W1"), ("a2", "P", "C1", "G2", None),
        ("a3", "A", "C1", "G1", "W1"), ("a3", "A", "C2", "G1", "W1"), ("a6", "P", "C1", None, None)], key=repr)
    assert found(tagging.duplicate_tags(spark, folder)) == [("a1", 2)]
    assert found(tagging.untagged_addresses(spark, folder)) == [(1, "L2", "MILL CITY", "NSW", 1)]
    assert found(tagging.dominant_electorate_by_postcode(spark, folder)) == [
        ("NSW", "2000", "C1", "C1 NAME", 2, 2), ("NSW", "2075", "C1", "C1 NAME", 1, 2)]


def test_points_meet_the_polygons_once_for_principals_and_aliases(spark, folder):
    plan = tagging.tag_boundaries(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Join" in line and "cell_key" in line for line in plan.splitlines()) == 1


def test_manual_fixes_fill_gaps_and_force_states(spark, folder):
    areas = spark.createDataFrame([("L1", "G9", "NINE"), ("L2", "G8", "EIGHT")],
                                  "locality_pid string, lga_pid string, lga_name string")
    states = spark.createDataFrame([("C2", "VIC")], "ce_pid string, state string")
    rows = found(tagging.with_overrides(tagging.tag_boundaries(spark, folder), areas, states)
                 .where("address_pid != 'a3'"), "address_pid", "ce_pid", "state", "lga_pid")
    assert rows == [("a1", "C1", "NSW", "G1"), ("a1", "C2", "VIC", "G1"), ("a2", "C1", "NSW", "G2"),
                    ("a6", "C1", "NSW", "G8")]


def test_addresses_per_area(spark, folder):
    # the points of this job come from the supplied geocodes, so a6 has none
    assert found(tagging.lga_address_counts(spark, folder)) == [("G1", "G1 NAME", "1", 1), ("G2", "G2 NAME", "1", 1)]
    assert found(tagging.address_lga_intersects(spark, folder)) == [("a1", "G1", "G1 NAME"), ("a2", "G2", "G2 NAME")]


def test_rows_per_state(spark, folder):
    assert found(tagging.release_state_counts(spark, folder), "table_name", "aus", "nsw", "vic") == [
        ("address_alias_admin_boundaries", 2, 2, 0), ("address_alias_lookup", 1, None, None),
        ("address_aliases", 1, 1, 0), ("address_principal_admin_boundaries", 4, 4, 0),
        ("address_principals", 3, 3, 0), ("localities", 2, 2, 0), ("streets", 2, 2, 0)]


def test_census_areas_follow_the_mesh_block(spark, folder):
    pairs = found(census.mesh_block_correspondence(spark, folder).where("layer IN ('lga', 'ce')"),
                  "mb_2021_code", "bdy_pid")
    # the inner points lie at 0.2, 0.7 and 1.5 degrees east, the last on the edge of G2
    assert pairs == [("10", "C1"), ("10", "G1"), ("20", "C1"), ("20", "C2"), ("20", "G1"), ("30", "C1"), ("30", "G2")]
    assert found(census.attach_census_areas(spark, folder), "address_pid", "mb_2021_code", "lga_pid", "ce_pid") == [
        ("a1", "20", "G1", "C1"), ("a2", "30", "G2", "C1")]


def test_boundary_layers(spark, folder):
    assert found(layers.build_federal_electorates(spark, folder), "ce_pid", "state") == [("C1", "NSW"), ("C2", "NSW")]
    assert found(layers.build_state_layer(spark, folder), "gid", "st_abbrev") == [(1, "NSW")]
    # touching edges count
    assert found(layers.features_in_window(spark, folder, (1.5, 0.2, 3.0, 0.4)), "bdy_pid") == [
        ("C1",), ("G2",), ("ST1",)]
    assert found(layers.convert_to_wkt(spark, folder).where("gid = 3")) == [
        (3, "MULTIPOLYGON (((1 0, 1.5 0, 1.5 1, 1 1, 1 0)))")]


def test_longitude_cuts(spark, folder):
    # the points with coordinates lie at 0.5 and 1.25 degrees east, and the cuts divide the way between
    rows = {r.partition_id: r.longitude for r in points.longitude_cuts(spark, folder).collect()}
    assert len(rows) == 101 and rows[0] == 0.5 - points.CUT_MARGIN and rows[100] == 1.25 + points.CUT_MARGIN
    assert rows[20] == pytest.approx(0.65) and rows[50] == pytest.approx(0.875)

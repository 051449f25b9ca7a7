"""Declared schemas of the raw release tables and a reader for them.

A release is a folder holding one Parquet table per raw table.  Tables are
read with their declared column types, so a file whose columns drift fails
loudly instead of silently changing meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "address_detail": (
        "address_detail_pid string, date_created date, date_last_modified date, "
        "date_retired date, building_name string, lot_number_prefix string, "
        "lot_number string, lot_number_suffix string, flat_type_code string, "
        "flat_number_prefix string, flat_number int, flat_number_suffix string, "
        "level_type_code string, level_number_prefix string, level_number int, "
        "level_number_suffix string, number_first_prefix string, number_first int, "
        "number_first_suffix string, number_last_prefix string, number_last int, "
        "number_last_suffix string, street_locality_pid string, "
        "location_description string, locality_pid string, alias_principal string, "
        "postcode string, private_street string, legal_parcel_id string, "
        "confidence int, address_site_pid string, level_geocoded_code int, "
        "property_pid string, primary_secondary string"),
    "address_default_geocode": (
        "address_default_geocode_pid string, date_created date, date_retired date, "
        "address_detail_pid string, geocode_type_code string, "
        "longitude decimal(11,8), latitude decimal(10,8)"),
    "address_site_geocode": (
        "address_site_geocode_pid string, date_created date, date_retired date, "
        "address_site_pid string, geocode_site_name string, "
        "geocode_site_description string, geocode_type_code string, "
        "reliability_code int, boundary_extent int, planimetric_accuracy bigint, "
        "elevation int, longitude decimal(11,8), latitude decimal(10,8)"),
    "address_alias": (
        "address_alias_pid string, date_created date, date_retired date, "
        "principal_pid string, alias_pid string, alias_type_code string, "
        "alias_comment string"),
    "primary_secondary": (
        "primary_secondary_pid string, primary_pid string, secondary_pid string, "
        "date_created date, date_retired date, ps_join_type_code int, "
        "ps_join_comment string"),
    "address_mesh_block": (
        "address_mesh_block_2021_pid string, date_created date, date_retired date, "
        "address_detail_pid string, mb_match_code string, mb_2021_pid string"),
    "street_locality": (
        "street_locality_pid string, date_created date, date_retired date, "
        "street_class_code string, street_name string, street_type_code string, "
        "street_suffix_code string, locality_pid string, street_confidence int, "
        "reliability_code int"),
    "locality": (
        "locality_pid string, date_created date, date_retired date, "
        "locality_name string, primary_postcode string, locality_class_code string, "
        "state_pid string, reliability_code int"),
    "authority_codes": "aut_table string, code string, name string, description string",
    "boundary_layers": (
        "gid bigint, layer string, bdy_pid string, name string, state_pid string, "
        "class_code string, parent_pid string, dt_gazetd date, eff_start date, "
        "eff_end date, redist_year int, geom_wkb binary"),
    "mesh_blocks": (
        "mb_2021_pid string, mb_2021_code string, mb_category string, sa1_code string, "
        "sa2_code string, sa2_name string, sa3_code string, sa3_name string, "
        "sa4_code string, sa4_name string, gcc_code string, gcc_name string, "
        "state_pid string, area_sqm double, dwellings int, persons int, "
        "geom_wkb binary"),
    "place_records": (
        "record_pid string, record_type string, date_created date, date_retired date, "
        "locality_pid string, neighbour_locality_pid string, street_locality_pid string, "
        "name string, description string, street_name string, street_type_code string, "
        "street_suffix_code string, alias_type_code string, postcode string, state_pid string, "
        "boundary_extent int, planimetric_accuracy bigint, longitude decimal(11,8), "
        "latitude decimal(10,8)"),
    "census_counts": (
        "area_code string, area_level string, dwellings int, dwellings_no_vehicle int, "
        "dwellings_1_vehicle int, dwellings_2_vehicles int, dwellings_3_vehicles int, "
        "dwellings_4_or_more_vehicles int, dwellings_vehicles_not_stated int, "
        "average_household_size double, persons int, persons_0_to_4 int, persons_5_to_9 int, "
        "persons_10_to_14 int, persons_aged_15 int"),
    "weather_files": "file_id bigint, path string, fetched_at timestamp, body string",
    "address_requests": (
        "request_id bigint, received_at timestamp, address string, locality string, state string, "
        "postcode string, longitude double, latitude double"),
    "pages": "page_id bigint, url string, html string",
}

# The eleven raw tables of a release, in load order.
RAW_TABLES = [
    "address_detail", "address_default_geocode", "address_site_geocode",
    "address_alias", "primary_secondary", "address_mesh_block",
    "street_locality", "locality", "authority_codes", "boundary_layers",
    "mesh_blocks",
]

# Key column(s) of each raw table: the first column, except the code lists.
TABLE_KEYS: dict[str, list[str]] = {
    name: ["aut_table", "code"] if name == "authority_codes"
    else [SCHEMAS[name].split(" ", 1)[0]]
    for name in SCHEMAS
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a release folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Release:
    """Lazy access to the tables of one release folder.

    Each table is read once per instance and reused, so a job that needs the
    same table several times shares one scan in its plan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)

"""Spark jobs against plain SQL statements of their results, run in DuckDB."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from terraloom.plans import census, flatten, layers, oracles, points, quality

JOBS = {
    "address_grid_counts": points.address_grid_counts,
    "compare_releases": quality.compare_releases,
    "secondary_lookup": flatten.secondary_lookup,
    "build_census_layers": layers.build_census_layers,
    "state_electorates_in_effect": layers.state_electorates_in_effect,
    "dwelling_projections": census.dwelling_projections,
}

TABLES = ["address_detail", "address_default_geocode", "address_site_geocode", "address_alias",
          "primary_secondary", "address_mesh_block", "street_locality", "locality", "authority_codes",
          "boundary_layers", "mesh_blocks", "weather_files"]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(oracles.statements()))
def test_job_matches_sql(spark, small, name):
    assert name in JOBS, f"no job registered for {name}.sql"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small, t)}.parquet')")
    want = con.execute(oracles.statements()[name]).fetchall()
    df = JOBS[name](spark, small)
    got = df.collect()
    assert rows_of(got) == rows_of(want)

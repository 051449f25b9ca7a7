"""GeoParquet: Parquet files whose footer describes their geometry column."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

ROW_GROUP = 10_000


def geo_footer(column: str, kind: str, bounds: list[float]) -> bytes:
    """The `geo` entry of a footer: WKB in WGS84 (longitude, latitude) within `bounds`."""
    crs = {"$schema": "https://proj.org/schemas/v0.7/projjson.schema.json", "type": "GeographicCRS",
           "name": "WGS 84", "id": {"authority": "EPSG", "code": 4326}}
    about = {"encoding": "WKB", "geometry_types": [kind], "crs": crs, "bbox": bounds}
    return json.dumps({"version": "1.1.0", "primary_column": column, "columns": {column: about}}).encode()


def write_geoparquet(df: DataFrame, path: str, bounds: list[float], column: str = "geom_wkb",
                     kind: str = "Polygon") -> int:
    """Write `df` as one GeoParquet file for each partition, in the order of its rows; returns the rows.

    `bounds` holds the smallest and largest longitude and latitude of all rows (west, south, east, north).
    Tasks write their files themselves, as Spark's writer takes no footer entries. A file gets its final
    name only when it is complete, so a task that runs again replaces its own file and nothing else.
    """
    schema = to_arrow_schema(df.schema).with_metadata({b"geo": geo_footer(column, kind, bounds)})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, folder = (pyarrow.fs.FileSystem.from_uri(path) if ":" in path
                         else (pyarrow.fs.LocalFileSystem(), os.path.abspath(path)))
        store.create_dir(folder, recursive=True)
        # readers skip names that begin with an underscore
        draft = f"{folder}/_{task.taskAttemptId()}.parquet"
        rows = 0
        with pq.ParquetWriter(draft, schema, filesystem=store, compression="zstd") as out:
            for batch in batches:
                out.write_table(pa.Table.from_batches([batch]).cast(schema), row_group_size=ROW_GROUP)
                rows += batch.num_rows
        store.move(draft, f"{folder}/part-{task.partitionId():05}.parquet")
        yield pa.RecordBatch.from_pydict({"rows": [rows]})

    return df.mapInArrow(write, "rows long").agg({"rows": "sum"}).first()[0] or 0

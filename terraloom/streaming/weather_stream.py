"""Streaming ingestion of the weather landing folder.

Files arrive in a landing folder as rows of (file_id, path, fetched_at,
body), late and out of order, sometimes repeated, empty or broken.  Two
stream jobs run over it:

* readings: every data entry of every readable observation file is parsed
  and appended, batch by batch, under its batch id; unreadable files are
  recorded beside them.  Writing a batch replaces only that batch's folder,
  so a batch replayed after a stop is written once, and the checkpoint
  makes the stream resume where it ended.  The table of distinct readings
  keeps, per (wmo, observed_at), the values of the latest-fetched file.
* latest: a current-state table keeps each station's greatest reading
  (observed_at, then fetched_at, then file_id), so a late file with an
  older reading never replaces a newer one.  Each batch is merged into the
  table's last version and written as a new one.  The table is all the state
  that the stream has: a batch replayed after a stop starts from the version
  before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terraloom.plans.weather import OBS_PREFIX, READING, rain_value

ALL_READINGS = f"struct<observations: struct<data: array<struct<{READING}>>>>"
FILE_SCHEMA = "file_id bigint, path string, fetched_at timestamp, body string"
READING_COLUMNS = ["wmo", "observed_at", "name", "air_temp", "rain", "lat", "lon", "file_id"]
# Files of one version of the current-state table, which has a row per station.
VERSION_FILES = 8


def parse_readings(files: DataFrame) -> DataFrame:
    """Every data entry of every readable observation file, with its file."""
    obs = files.filter(F.col("path").startswith(OBS_PREFIX) & F.try_parse_json("body").isNotNull())
    doc = F.from_json("body", ALL_READINGS)
    return (obs.select("file_id", "fetched_at", F.explode(doc["observations"]["data"]).alias("r"))
            .select(F.col("r.wmo").alias("wmo"),
                    F.try_to_timestamp(F.col("r.aifstime_utc"), F.lit("yyyyMMddHHmmss")).alias("observed_at"),
                    F.col("r.name").alias("name"), F.col("r.air_temp").alias("air_temp"),
                    rain_value(F.col("r.rain_trace")).alias("rain"),
                    F.col("r.lat").alias("lat"), F.col("r.lon").alias("lon"), "file_id", "fetched_at")
            .filter(F.col("wmo").isNotNull() & F.col("observed_at").isNotNull()))


def unreadable_files(files: DataFrame) -> DataFrame:
    """Observation files whose body is not JSON."""
    return (files.filter(F.col("path").startswith(OBS_PREFIX) & F.try_parse_json("body").isNull())
            .select("file_id", "path"))


def best_per_reading(readings: DataFrame) -> DataFrame:
    """One row per (wmo, observed_at): the latest-fetched file's values."""
    return (readings.groupBy("wmo", "observed_at")
            .agg(F.max_by(F.struct(*[c for c in READING_COLUMNS if c not in ("wmo", "observed_at")]),
                          F.struct("fetched_at", "file_id")).alias("r"))
            .select("wmo", "observed_at", "r.*"))


def start_readings_stream(files: DataFrame, out_dir: str, checkpoint: str,
                          once: bool = True) -> StreamingQuery:
    """Append parsed readings and unreadable-file records per micro-batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        parse_readings(batch).write.mode("overwrite").parquet(os.path.join(out_dir, "readings", f"batch={batch_id}"))
        unreadable_files(batch).write.mode("overwrite").parquet(os.path.join(out_dir, "errors", f"batch={batch_id}"))
        batch.unpersist()

    w = files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")
    return w.start()


def distinct_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The readings table: one row per (wmo, observed_at) over all batches written."""
    readings = spark.read.parquet(os.path.join(out_dir, "readings"))
    return best_per_reading(readings).select(*READING_COLUMNS)


def latest_per_station(readings: DataFrame) -> DataFrame:
    """One row per wmo: the latest observed reading, from the latest-fetched file that has it."""
    return (readings.groupBy("wmo")
            .agg(F.max(F.struct("observed_at", "fetched_at", "file_id", "name", "air_temp", "rain",
                                "lat", "lon")).alias("r"))
            .select("wmo", "r.*"))


def start_latest_stream(files: DataFrame, out_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep each station's latest reading as a current-state table, upserted per batch."""
    table = os.path.join(out_dir, "latest")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        readings = parse_readings(batch)
        previous = latest_version(spark, table, before=batch_id)
        if previous is not None:
            readings = readings.unionByName(spark.read.schema(readings.schema).parquet(previous))
        (latest_per_station(readings).coalesce(VERSION_FILES)
         .write.mode("overwrite").parquet(os.path.join(table, f"v={batch_id:012d}")))

    w = files.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")
    return w.start()


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """Path of the newest complete version of a versioned table (before a batch id)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    versions = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            v = int(name[2:])
            if before is None or v < before:
                versions.append(v)
    return os.path.join(table, f"v={max(versions):012d}") if versions else None


def current_latest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current-state table of each station's latest reading."""
    path = latest_version(spark, os.path.join(out_dir, "latest"))
    return spark.read.parquet(path).select(*READING_COLUMNS)

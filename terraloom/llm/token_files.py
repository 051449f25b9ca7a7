"""Token ids of a corpus in Parquet files made for selective reads.

Each document is one row: its id, how many ids it has, where they start in the stream of all ids,
and the ids themselves as a list column. Token ids come from a bounded vocabulary, so they are
stored as bit-packed indexes into a dictionary; row groups and pages are small and sorted by
document id, so that a reader of a few documents, or of the counts alone, skips the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from terraloom.llm.storage import shared_folder
from terraloom.llm.textarrays import slices
from terraloom.llm.tokens import encoder, tokenizer_path

END_ID = 2

# Row groups of 32 MB with pages of 256 KB: one document's ids cost a page or two to read, and
# the column index holds each page's smallest and largest document id.
WRITER = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.writer.version": "PARQUET_2_0",
}

SCHEMA = "doc_id long, n_tokens long, part int, start_in_part long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None,
                      end_id: int = END_ID) -> None:
    """Encode every whole text of `docs` (doc_id, text) and write the ids in doc_id order.

    `end_id` closes each document. NULL and empty texts hold that id alone. Rows without a
    doc_id come first, rows that share one are all kept and ordered by their text. Other columns
    are ignored.
    """
    tokenizer = tokenizer or tokenizer_path()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for begin, end in slices(texts):
                ids, bounds = encoder(tokenizer).encode(texts[begin:end])
                ids = np.insert(ids, bounds[1:], end_id).astype(np.int32)
                bounds = bounds + np.arange(len(bounds))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(begin, end - begin).cast(pa.int64()),
                    pa.array(np.diff(bounds)), pa.array(np.full(end - begin, part, np.int32)),
                    pa.array(before + bounds[:-1]),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)),
                ], ["doc_id", "n_tokens", "part", "start_in_part", "ids"])
                before += int(bounds[-1])

    # Ranges are cut by id alone: a sample of the sort keys goes to the driver.
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text")
    ordered.mapInArrow(encode, SCHEMA).write.options(**WRITER).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files with `start`, the number of ids of all documents before each.

    Filters on doc_id and the choice of columns reach the files: without `ids`, only the small
    columns are read.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    # One row per written part, which is small however large the parts are: a window over these
    # rows gives each part its offset, and all tasks get them.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.selectExpr("part", "sum(n) OVER (ORDER BY part) - n AS before")
    return files.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def ids_checksum(ids: pa.ListArray) -> pa.Array:
    """Unsigned crc32 of each list's ids as little-endian unsigned 32-bit integers."""
    bounds = ids.offsets.to_numpy()
    flat = ids.values.to_numpy(zero_copy_only=False).astype("<u4")
    data = memoryview(flat).cast("B")
    return pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(bounds[:-1], bounds[1:])],
                    pa.int64())


def token_digests(files: DataFrame) -> DataFrame:
    """Replace the ids of each document by their checksum."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), ids_checksum(batch.column(3))],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to files, read them back and describe each document."""
    path = shared_folder(spark)
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return token_digests(read_token_files(spark, path))

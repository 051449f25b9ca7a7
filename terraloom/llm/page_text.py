"""Main text of web pages, found by the wrapper of each page's host."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from terraloom.llm.wrappers import extract, infer, main_part

# Pages of each host that its wrapper is inferred from.
PAGES_PER_HOST = 6


def host_wrappers(pages: DataFrame) -> DataFrame:
    """Label of the article element for each host of `pages` (page_id, host, html).

    The pages of a host are drawn by hash while rows are aggregated, so a host with a large
    share of all pages costs no more than others.
    """
    drawn = pages.groupBy("host").agg(*(
        F.min_by("html", F.xxhash64("page_id", F.lit(k))).alias(f"page_{k}")
        for k in range(PAGES_PER_HOST)))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            samples = zip(*(column.to_pylist() for column in batch.columns[1:]))
            labels = [main_part(infer([page or "" for page in sample])) for sample in samples]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(labels, pa.string())],
                                             ["host", "main"])

    return drawn.mapInArrow(label, "host string, main string")


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of each row of `pages` (page_id, url, html), from its whole html.

    NULL and empty html, and pages without text, give an empty string. Pages without a host in
    their url share one wrapper. Every row gives one row, so repeated ids stay; other columns are
    ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(page, main) if page else "" for page, main in zip(
                batch.column("html").to_pylist(), batch.column("main").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id").cast(pa.int64()), batch.column("url"),
                 pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return (pages.join(host_wrappers(pages), "host").select("page_id", "url", "html", "main")
            .mapInArrow(read, "page_id long, url string, text string, n_chars long"))


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages of a folder."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))

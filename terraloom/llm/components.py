"""Connected components of a graph that only exists as a distributed table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from terraloom.llm.storage import written


# Links that one task solves alone, in some 100 MB; larger graphs are solved by rounds of joins.
FEW = 1_000_000


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of the links of one partition, each led by its smallest node."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (parent := above.setdefault(node, node)) != node:
            above[node] = node = above[parent]
        return node

    for batch in batches:
        for a, b in zip(*(column.to_pylist() for column in batch.columns)):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    nodes = sorted(above)
    yield pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()), pa.array([top(n) for n in nodes], pa.int64())],
        ["node", "component"])


def connected_components(links: DataFrame, few: int = FEW) -> DataFrame:
    """Smallest node of each linked node's component, as columns node and component.

    `links` has the integer columns a and b. Every round ties the larger neighbours of each node,
    then the smaller ones, to the smallest of them, which halves long chains each time. Rounds end
    when the links no longer change, so any graph is solved whole. Up to `few` links are not worth the
    rounds and go to one task, with the same result.
    """
    links = written(_ordered(links))
    if links.count() <= few:
        return written(links.coalesce(1).mapInArrow(_solved, "node long, component long"))
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b"))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = written(_ordered(links.join(least, "a").select("b", "least").union(least)))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node as a, without loops."""
    a, b = links.columns
    return links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        "a > b").distinct()

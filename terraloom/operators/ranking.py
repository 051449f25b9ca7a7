"""Global ranks and exact quantiles without a single-partition window.

`Window.orderBy(...)` with no partition moves every row into one task.  Here
rows are cut into ordered buckets at sampled boundaries, each bucket is
ranked on its own, and bucket offsets (one number per bucket, a bounded
table) turn local ranks into global ones.  Only the sample (about
`SAMPLE_PER_BUCKET` keys per bucket) and the per-bucket counts reach the
driver.
"""

from __future__ import annotations

import bisect
import math
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 8192
SAMPLE_PER_BUCKET = 64


def bucket_of(key: Column, bounds: list) -> Column:
    """Number of boundaries <= key, by binary search in a literal array."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    steps = max(1, math.ceil(math.log2(len(bounds) + 1)))
    # acc = (lo, hi): the answer lies in [lo, hi]; each step halves the span.
    init = F.struct(F.lit(0).alias("lo"), F.lit(len(bounds)).alias("hi"))

    def step(acc: Column, _i: Column) -> Column:
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        le = F.coalesce(F.try_element_at(arr, mid + 1) <= key, F.lit(False))
        go_right = (acc["lo"] < acc["hi"]) & le
        go_left = (acc["lo"] < acc["hi"]) & ~le
        return F.struct(
            F.when(go_right, F.greatest(mid + 1, acc["lo"] + 1)).otherwise(acc["lo"]).alias("lo"),
            F.when(go_left, mid).otherwise(acc["hi"]).alias("hi"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps + 1)), init, step)["lo"]


def with_global_rank(df: DataFrame, key: str, out: str = "rank", seed: int = 17,
                     rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add `out`, the 1-based position of each row in ascending `key` order."""
    return ranked_with_count(df, key, out, seed, rows_per_bucket)[0]


def ranked_with_count(df: DataFrame, key: str, out: str = "rank", seed: int = 17,
                      rows_per_bucket: int = ROWS_PER_BUCKET,
                      weight: str | None = None) -> tuple[DataFrame, int]:
    """Add `out`, the 1-based position of each row in ascending `key` order; also count the rows.

    With `weight`, a row stands for that many equal rows and gets the position of the last.

    Ties in `key` are broken by the remaining row content through the
    bucket's sort, so ranks are a permutation of 1..n.  The input is
    persisted while its boundaries and counts are measured.
    """
    base = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = base.count()
    if n == 0:
        return base.withColumn(out, F.lit(None).cast("long")), 0
    buckets = min(MAX_BUCKETS, max(1, math.ceil(n / rows_per_bucket)))
    bounds: list = []
    if buckets > 1:
        fraction = min(1.0, buckets * SAMPLE_PER_BUCKET / n)
        sample = sorted(r[0] for r in base.select(key).sample(fraction=fraction, seed=seed)
                        .filter(F.col(key).isNotNull()).collect())
        if sample:
            bounds = sorted(set(sample[len(sample) * k // buckets] for k in range(1, buckets)))
    keyed = base.withColumn("__bucket", bucket_of(F.col(key), bounds) if bounds else F.lit(0))
    rows = F.sum(weight) if weight else F.count("*")
    counts = sorted(tuple(r) for r in keyed.groupBy("__bucket").agg(rows).collect())
    offsets, running = [], 0
    for b, c in counts:
        offsets.append((b, running))
        running += c
    spark = df.sparkSession
    off = spark.createDataFrame(offsets, "__bucket int, __offset long")
    w = Window.partitionBy("__bucket").orderBy(F.col(key).asc_nulls_first(), *[
        F.col(c) for c in df.columns if c != key])
    # The offsets table has one row per bucket (at most MAX_BUCKETS): a
    # proven bound, so broadcasting it is safe at any data size.
    place = (F.sum(weight).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) if weight
             else F.row_number().over(w))
    ranked = (keyed.join(F.broadcast(off), "__bucket")
              .withColumn(out, place + F.col("__offset"))
              .drop("__bucket", "__offset"))
    return ranked, running


def exact_quantiles(values: DataFrame, column: str, probs: list[float],
                    rows_per_bucket: int = ROWS_PER_BUCKET) -> list[float | None]:
    """Interpolated quantiles over all rows: v[floor h] + frac(h) * (v[floor h + 1] - v[floor h]).

    h = (n - 1) * p over the ascending values v0..v(n-1).  Equal values are
    counted first and ranked as one row, so a value that many rows share
    costs no more than any other.  Only the values at the needed ranks (two
    per quantile) come back to the driver.
    """
    counts = (values.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
              .groupBy("v").agg(F.count("*").alias("rows")))
    ranked, n = ranked_with_count(counts, "v", "last", rows_per_bucket=rows_per_bucket, weight="rows")
    if n == 0:
        return [None for _ in probs]
    hs = [(n - 1) * Fraction(p).limit_denominator(10**9) for p in probs]
    need = sorted({min(math.floor(h) + k, n) for h in hs for k in (1, 2)})
    holds = bucket_of(F.col("last"), need) > bucket_of(F.col("last") - F.col("rows"), need)
    found = sorted((r["last"], r["v"]) for r in ranked.filter(holds).collect())
    lasts = [last for last, _ in found]

    def at(rank: int) -> float:
        return found[bisect.bisect_left(lasts, min(rank, n))][1]

    out = []
    for h in hs:
        low = math.floor(h)
        a = at(low + 1)
        out.append(a + float(h - low) * (at(low + 2) - a))
    return out

"""Hard negatives for contrastive training: wrong rows that score almost as high as right ones.

A bounded share of the rows are anchors. Their vectors are compared with all rows in tiles of integer
matrix products, a first time among rows of the anchor's label for its positives, then among all
others for rows that score within a window below each positive. Every tile keeps only the best few
rows of an anchor, and the best of several tiles are found by merging those short lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from terraloom.llm.storage import keep
from terraloom.llm.strassen import product

# Rows of a tile: 64 MB of scores at most.
ANCHORS, CANDIDATES = 2048, 4096
SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A negative scores at least and at most this share of the positive, in hundredths.
WINDOW = (50, 95)

_COLUMNS = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
_POSITIVE, _NEGATIVE = (", ".join(f"{name} long" for name in _COLUMNS[:n]) for n in (3, 5))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Scaled vectors as integer rows; shorter ones are filled up with zeros."""
    flat = vectors.combine_chunks()
    sizes = flat.value_lengths().to_numpy(zero_copy_only=False)
    scaled = np.floor(flat.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    if scaled.size and np.abs(scaled).max() ** 2 * width >= 2.0 ** 63:
        raise OverflowError("vectors are too long for scores of 64 bits")
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = scaled
    return out


def _scores(anchors: pa.Table, rows: pa.Table) -> np.ndarray:
    width = max(int(t["vector"].combine_chunks().value_lengths().to_numpy(
        zero_copy_only=False).max()) for t in (anchors, rows))
    return product(_matrix(anchors["vector"], width), _matrix(rows["vector"], width).T.copy())


def _best(scores: np.ndarray, fits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest fitting scores of each row; the first column wins a tie."""
    least = np.iinfo(np.int64).min
    scores = np.where(fits, scores, least)
    found = []
    for _ in range(min(k, scores.shape[1])):
        best = scores.argmax(axis=1)
        some = np.flatnonzero(scores[np.arange(len(scores)), best] > least)
        found.append((some, best[some]))
        scores[some, best[some]] = least
    return tuple(np.concatenate(side) for side in zip(*found))


def _tile_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """The best other rows of each anchor's label; all rows of a tile have one label."""
    if not anchors.num_rows or not rows.num_rows:
        return _arrow(3).empty_table()
    rows = rows.sort_by("vec_id")
    ids, own = rows["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
    scores = _scores(anchors, rows)
    at, which = _best(scores, ids[None, :] != own[:, None], POSITIVES)
    return pa.table([own[at], ids[which], scores[at, which]], schema=_arrow(3))


def _tile_negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """The best rows of other labels in the window below each positive of each anchor."""
    out = [np.zeros((5, 0), np.int64)]
    if anchors.num_rows and rows.num_rows:
        rows = rows.sort_by("vec_id")
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        own = anchors["vec_id"].to_numpy()
        scores = _scores(anchors, rows)
        other = labels[None, :] != anchors["label"].to_numpy()[:, None]
        positives = anchors["positives"].combine_chunks()
        owner = np.repeat(np.arange(len(own)), positives.value_lengths().to_numpy(
            zero_copy_only=False))
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        positive_ids, positive_scores = (c.to_numpy() for c in positives.flatten().flatten())
        for k in range(POSITIVES):
            some = np.flatnonzero(place == k)
            mine, score = owner[some], positive_scores[some, None]
            # whole scores s with low * p <= 100 * s <= high * p
            low, high = -(-WINDOW[0] * score // 100), WINDOW[1] * score // 100
            fits = other[mine] & (scores[mine] >= low) & (scores[mine] <= high)
            at, which = _best(scores[mine], fits, NEGATIVES) if len(some) else (some, some)
            out.append(np.stack([own[mine[at]], positive_ids[some[at]], positive_scores[some[at]],
                                 ids[which], scores[mine[at], which]]))
    return pa.table(list(np.concatenate(out, axis=1)), schema=_arrow(5))


def _arrow(columns: int) -> pa.Schema:
    return pa.schema([(name, pa.int64()) for name in _COLUMNS[:columns]])


def _tiled(anchors: DataFrame, rows: DataFrame, keys: list[str], counts: tuple[int, int],
           work, schema: str) -> DataFrame:
    """Apply `work` to each block of anchors with each block of rows that share the other keys."""
    anchor_blocks, row_blocks = (-(-n // size) for n, size in zip(counts, (ANCHORS, CANDIDATES)))

    def blocks(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.withColumn(own, F.expr(f"pmod(xxhash64(vec_id), {max(1, n_own)})")).withColumn(
            other, F.expr(f"explode(sequence(0L, {max(1, n_other) - 1}L))"))

    left = blocks(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)
    right = blocks(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)
    by = [*keys, "anchor_block", "row_block"]
    return left.groupBy(*by).cogroup(right.groupBy(*by)).applyInArrow(work, schema)


def _first(df: DataFrame, by: str, score: str, row: str, k: int) -> DataFrame:
    """Merge the short lists of all tiles: the first k rows of each group, with their rank."""
    return df.selectExpr("*", f"row_number() OVER (PARTITION BY {by} ORDER BY {score} DESC, {row}) "
                              "AS rank").where(f"rank <= {k}")


def hard_negatives(vectors: DataFrame, anchor: str) -> DataFrame:
    """The hardest negatives of every positive of every anchor of `vectors` (vec_id, label, vector).

    `anchor` is an SQL condition on vec_id that picks the anchors. Rows without a vec_id, label or
    vector and rows with a component that is NULL or not finite take no part. Rows that share a
    vec_id count once, by their smallest label and vector; empty vectors score 0 with all others.
    Scores are inner products of the components, scaled and rounded down; equal scores are ordered by vec_id.
    An anchor without positives, or a positive without rows in its window, gives no rows.
    """
    fit = ("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> "
           "x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    rows = keep(vectors.select("vec_id", "label", "vector").where(fit).groupBy("vec_id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))
    anchors = rows.where(anchor)
    counts = anchors.count(), rows.count()
    if not counts[0]:
        return _first(vectors.sparkSession.createDataFrame([], _NEGATIVE),
                      "anchor_id", "negative_score", "negative_id", 0)
    near = _tiled(anchors, rows, ["label"], counts, _tile_positives, _POSITIVE)
    positives = _first(near, "anchor_id", "positive_score", "positive_id", POSITIVES).groupBy(
        F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(
            F.struct("positive_id", "positive_score"))).alias("positives"))
    # At most POSITIVES rows are gathered for each anchor.
    anchors = keep(anchors.join(positives, "vec_id"))
    found = _tiled(anchors, rows, [], counts, _tile_negatives, _NEGATIVE)
    return _first(found, "anchor_id, positive_id", "negative_score", "negative_id", NEGATIVES)

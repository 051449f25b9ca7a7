"""Union and difference of many polygons, cut into grid cells so that no task gets a whole layer.

Each task makes its rows valid, cuts them into the cells of a grid and unites what falls into one cell
before anything is shuffled. What remains of a shape in a cell then meets once more, and only boundaries
come together for a whole shape, where the seams between cells are taken out again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from terraloom.functions import geometry as G, overlay as O

# Width of a cell in degrees.
CELL = 1.0
_PIECE = "shape string, x int, y int, edges array<double>"
_SHAPE = "shape string, geom_wkb binary, area double, part_count int, hole_count int"


def _united(pieces) -> np.ndarray:
    """The union of pieces given as flat edges. Equal pieces count once."""
    distinct = {np.asarray(p).tobytes(): p for p in pieces}.values()
    edges = [np.asarray(p, float).reshape(-1, 4) for p in distinct]
    return edges[0] if len(edges) == 1 else O.union(np.vstack(edges))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found: dict[tuple, list[np.ndarray]] = {}
        for shape, wkb in zip(batch["shape"], batch["geom_wkb"]):
            if wkb is not None:
                parts, _ = O.repair(G.parse_wkb(bytes(wkb)))
                for x, y, edges in O.split_to_cells(O.oriented(parts), CELL):
                    found.setdefault((shape, x, y), []).append(edges.ravel())
        yield pd.DataFrame([(*key, _united(pieces).ravel()) for key, pieces in found.items()],
                           columns=["shape", "x", "y", "edges"])


def _unite(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame([(*key, _united(rows["edges"]).ravel())], columns=["shape", "x", "y", "edges"])


def in_cells(shapes: DataFrame) -> DataFrame:
    """One row for each cell that a shape (shape, geom_wkb) covers, with its edges there."""
    return shapes.mapInPandas(_cut, _PIECE).groupBy("shape", "x", "y").applyInPandas(_unite, _PIECE)


@pandas_udf(ArrayType(DoubleType()))
def without(edges: pd.Series, cutter: pd.Series) -> pd.Series:
    """Edges of each shape less the cutter's area; a missing cutter takes nothing."""
    def one(own, other):
        if other is None:
            return own
        both = [np.asarray(e, float).reshape(-1, 4) for e in (own, other)]
        return O.combine(np.vstack(both), lambda cover: (cover[:, 0] > 0) & (cover[:, 1] == 0),
                         np.repeat([0, 1], [len(e) for e in both])).ravel()
    return pd.Series([one(a, b) for a, b in zip(edges, cutter)])


def polygon_union(rows: DataFrame, keys: list[str], cutters: DataFrame | None = None,
                  slit: float = 0.0, thinnest: float = 0.0) -> DataFrame:
    """Unite the polygons (geom_wkb) of each key, less those of `cutters`.

    Returns the keys, geom_wkb (a valid multipolygon), area, part_count and hole_count. Rows are made
    valid first; NULL keys are a group and rows without a geometry add nothing. Gaps narrower than `slit`
    degrees are closed, and parts that are narrower than `thinnest` left out. A key without area gives
    no row.
    """
    key = F.to_json(F.struct(*keys)).alias("shape")
    pieces = in_cells(rows.select(key, "geom_wkb"))
    if cutters is not None:
        holes = in_cells(cutters.select(F.lit("").alias("shape"), "geom_wkb"))
        pieces = pieces.join(holes.select("x", "y", F.col("edges").alias("cutter")), ["x", "y"], "left")
        pieces = pieces.select("shape", "x", "y", without("edges", "cutter").alias("edges"))

    def assemble(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        edges = O.join_cells(np.concatenate([np.asarray(e) for e in rows["edges"]]).reshape(-1, 4))
        if slit:
            edges = O.close_slits(edges, slit)
        parts = [p for p in O.to_parts(edges) if not thinnest or O.width(p) > thinnest]
        found = [(*key, G.build_wkb(parts), O.parts_area(parts), len(parts), sum(map(len, parts)) - len(parts))]
        return pd.DataFrame(found[:bool(parts)],
                            columns=["shape", "geom_wkb", "area", "part_count", "hole_count"])

    types = rows.select(*keys).schema
    return (pieces.groupBy("shape").applyInPandas(assemble, _SHAPE)
            .select(F.from_json("shape", types).alias("shape"), "geom_wkb", "area", "part_count", "hole_count")
            .select("shape.*", "geom_wkb", "area", "part_count", "hole_count"))

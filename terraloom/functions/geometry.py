"""Geometry columns for boundary layers.

Files carry polygons as WKB.  Inside jobs a polygon is held as the Spark type
`array<array<array<double>>>`: parts, then rings, then the ring's vertices
flattened as x0, y0, x1, y1, ... with the closing vertex repeated.  In that
form edges, boxes, areas and point tests are plain Spark SQL expressions and
stay in the JVM; only the byte codec runs in Python, on the (small) polygon
side, batched through Arrow.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BinaryType, DoubleType

POLY_TYPE = ArrayType(ArrayType(ArrayType(DoubleType())))


def parse_wkb(data: bytes) -> list[list[np.ndarray]]:
    """Decode a WKB Polygon or MultiPolygon to parts of flat xy rings.

    Z and M ordinates are dropped, so every ring is two-dimensional.
    """
    buf = memoryview(data)
    parts: list[list[np.ndarray]] = []

    def header(off: int) -> tuple[str, int, int, int]:
        order = "<" if buf[off] == 1 else ">"
        gtype = struct.unpack_from(order + "I", buf, off + 1)[0]
        off += 5
        dims = 2
        if gtype & 0x20000000:  # EWKB SRID flag
            off += 4
        if gtype & 0x80000000 or gtype & 0x40000000:  # EWKB Z / M flags
            dims += (1 if gtype & 0x80000000 else 0) + (1 if gtype & 0x40000000 else 0)
        base = gtype & 0x0FFFFFFF
        if base >= 1000:
            dims = 3 if base // 1000 in (1, 2) else 4
            base %= 1000
        return order, base, dims, off

    def polygon(off: int, order: str, dims: int) -> tuple[list[np.ndarray], int]:
        nrings = struct.unpack_from(order + "I", buf, off)[0]
        off += 4
        rings = []
        for _ in range(nrings):
            npts = struct.unpack_from(order + "I", buf, off)[0]
            off += 4
            arr = np.frombuffer(buf, dtype=np.dtype("f8").newbyteorder(order),
                                count=npts * dims, offset=off).reshape(npts, dims)
            off += 8 * npts * dims
            rings.append(np.ascontiguousarray(arr[:, :2], dtype="<f8").ravel())
        return rings, off

    order, base, dims, off = header(0)
    if base == 3:
        rings, _ = polygon(off, order, dims)
        parts.append(rings)
    elif base == 6:
        n = struct.unpack_from(order + "I", buf, off)[0]
        off += 4
        for _ in range(n):
            porder, pbase, pdims, off = header(off)
            rings, off = polygon(off, porder, pdims)
            parts.append(rings)
    else:
        raise ValueError(f"unsupported WKB geometry type {base}")
    return parts


def build_wkb(parts, multi: bool = True) -> bytes:
    """Encode parts of flat xy rings as little-endian WKB."""
    chunks = []
    if multi:
        chunks.append(struct.pack("<BII", 1, 6, len(parts)))
    for rings in parts:
        chunks.append(struct.pack("<BII", 1, 3, len(rings)))
        for ring in rings:
            arr = np.asarray(ring, dtype="<f8")
            chunks.append(struct.pack("<I", len(arr) // 2))
            chunks.append(arr.tobytes())
    return b"".join(chunks)


@pandas_udf(POLY_TYPE)
def wkb_to_poly(wkb: pd.Series) -> pd.Series:
    """WKB column to the nested-array polygon form."""
    return pd.Series([None if b is None else [[r.tolist() for r in p] for p in parse_wkb(bytes(b))]
                      for b in wkb])


@pandas_udf(BinaryType())
def poly_to_wkb(poly: pd.Series) -> pd.Series:
    """Nested-array polygon to WKB MultiPolygon."""
    return pd.Series([None if p is None else build_wkb([[np.asarray(r) for r in part] for part in p])
                      for p in poly])


@pandas_udf(BinaryType())
def poly_to_wkb_polygon(poly: pd.Series) -> pd.Series:
    """Single-part nested-array polygon to WKB Polygon."""
    return pd.Series([None if p is None else build_wkb([[np.asarray(r) for r in p[0]]], multi=False)
                      for p in poly])


# ---------------------------------------------------------------- SQL helpers
# These build Spark SQL expressions over the nested-array form.

def edges(poly: str) -> Column:
    """All ring edges of a polygon column as array<struct<part,ring,ax,ay,bx,by>>."""
    return F.expr(f"""
      flatten(transform({poly}, (part, pi) -> flatten(transform(part, (ring, ri) ->
        transform(sequence(0, cast(size(ring) / 2 as int) - 2), i -> named_struct(
          'part', pi, 'ring', ri,
          'ax', ring[2 * i], 'ay', ring[2 * i + 1],
          'bx', ring[2 * i + 2], 'by', ring[2 * i + 3]))))))""")


def xs(poly: str) -> str:
    return (f"flatten(transform(flatten({poly}), r -> "
            f"transform(sequence(0, cast(size(r) / 2 as int) - 1), i -> r[2 * i])))")


def ys(poly: str) -> str:
    return (f"flatten(transform(flatten({poly}), r -> "
            f"transform(sequence(0, cast(size(r) / 2 as int) - 1), i -> r[2 * i + 1])))")


def bbox(poly: str) -> Column:
    """Bounding box of every vertex: struct<min_x,min_y,max_x,max_y>."""
    return F.expr(f"""named_struct(
        'min_x', array_min({xs(poly)}), 'min_y', array_min({ys(poly)}),
        'max_x', array_max({xs(poly)}), 'max_y', array_max({ys(poly)}))""")


def ring_signed_area_sql(ring: str) -> str:
    """Shoelace signed area of one flat ring (counter-clockwise positive)."""
    # Coordinates are taken relative to the first vertex, which keeps the
    # products small and the sum accurate for rings far from the origin.
    x = f"({ring}[2 * i] - {ring}[0])"
    y = f"({ring}[2 * i + 1] - {ring}[1])"
    x1 = f"({ring}[2 * i + 2] - {ring}[0])"
    y1 = f"({ring}[2 * i + 3] - {ring}[1])"
    return (f"aggregate(sequence(0, cast(size({ring}) / 2 as int) - 2), cast(0.0 as double), "
            f"(acc, i) -> acc + ({x} * {y1} - {x1} * {y})) / 2")


def part_area_sql(part: str) -> str:
    """Area of one part: |shell| minus |holes|, rings taken as given."""
    return (f"(abs({ring_signed_area_sql(f'{part}[0]')}) - "
            f"aggregate(slice({part}, 2, greatest(size({part}) - 1, 0)), cast(0.0 as double), "
            f"(acc, h) -> acc + abs({ring_signed_area_sql('h')})))")


def poly_area(poly: str) -> Column:
    """Planar area of a polygon column in square degrees (holes subtracted)."""
    return F.expr(f"aggregate({poly}, cast(0.0 as double), (acc, p) -> acc + {part_area_sql('p')})")


def vertex_count(poly: str) -> Column:
    """Vertices of all rings, closing points included."""
    return F.expr(f"aggregate(flatten({poly}), 0, (acc, r) -> acc + cast(size(r) / 2 as int))")

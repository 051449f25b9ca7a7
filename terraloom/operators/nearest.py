"""Nearest points and counts within a distance, exact on the WGS84 ellipsoid.

Points are placed in space (metres from the earth's centre), where straight lines know neither poles nor a
date line and order distances as the ellipsoid does up to a small margin. The points are dealt into tiles of
about equal numbers, each with the box around its own points. A position goes only to tiles that can matter
to it: a sample of the points gives it a first distance, which no nearest point exceeds. Each tile is searched
by halving, so that no position meets all points of a tile.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terraloom.functions.geodesy import WGS84_A, WGS84_F, vincenty_np
from terraloom.functions.halving import Level, halved, leaf_near, leaves_within, length, members, tree
from terraloom.sources.sinks import scratch_folder

PLACES_PER_TILE = 100_000
# Tiles that more positions go to are searched by several tasks.
POSITIONS_PER_TASK = 200_000
# Points that say where tiles lie and how far a position's nearest point is at most. Every point is searched.
SAMPLED = 100_000
LEAF = 12
# Positions that are counted for together.
TOGETHER = 32
# Pairs of a position and a leaf or place that are looked at together.
PAIRS = 200_000
SMALLEST_RADIUS = WGS84_A * (1 - WGS84_F) ** 2
LARGEST_RADIUS = WGS84_A / (1 - WGS84_F)


def in_space(x: pd.Series, y: pd.Series) -> np.ndarray:
    """Metres from the earth's centre along three axes of points with longitude x and latitude y."""
    squeeze = (1 - WGS84_F) ** 2
    lon, lat = np.radians(x.to_numpy(float)), np.radians(y.to_numpy(float))
    normal = WGS84_A / np.sqrt(1 - (1 - squeeze) * np.sin(lat) ** 2)
    return np.stack([normal * np.cos(lat) * np.cos(lon), normal * np.cos(lat) * np.sin(lon),
                     normal * squeeze * np.sin(lat)], -1)


def reach(straight: np.ndarray) -> np.ndarray:
    """How far on a straight line a point can be that is as near along the ellipsoid as one `straight` away.

    Ways along the ellipsoid bend at least as much as a circle of the largest radius of curvature and at
    most as one of the smallest. A centimetre more is for rounding.
    """
    way = 2 * SMALLEST_RADIUS * np.arcsin(np.minimum(straight / (2 * SMALLEST_RADIUS), 1))
    far = 2 * LARGEST_RADIUS * np.sin(way / (2 * LARGEST_RADIUS)) + 0.01
    return np.where(straight > 1.99 * SMALLEST_RADIUS, np.inf, far)


def valid_positions(rows: DataFrame) -> DataFrame:
    """Distinct positions (x, y) of `rows` (longitude, latitude) that lie on the earth."""
    on_earth = "longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"
    return rows.where(on_earth).selectExpr("longitude + 0D AS x", "latitude + 0D AS y").distinct()


def places(points: DataFrame, pid: str) -> DataFrame:
    """Distinct points (x, y) with their smallest `pid` and number of rows."""
    return points.groupBy("x", "y").agg(F.min(pid).alias("pid"), F.count("*").alias("n"))


class Search(NamedTuple):
    """Places of one tile or of the sample, in the order of their tree."""
    rows: pd.DataFrame
    at: np.ndarray
    ends: np.ndarray
    levels: list[Level]

    @classmethod
    def of(cls, rows: pd.DataFrame) -> Search:
        at = in_space(rows.x, rows.y)
        order, ends, levels = halved(at, rows.n.to_numpy(), LEAF)
        return cls(rows.iloc[order].reset_index(drop=True), at[order], ends, levels)

    def first_distance(self, p: np.ndarray) -> np.ndarray:
        """Straight distance from each position to one of the places near to it."""
        row, place = members(np.arange(len(p)), leaf_near(self.levels, p), self.ends)
        best = np.full(len(p), np.inf)
        np.minimum.at(best, row, length(p[row] - self.at[place]))
        return best

    def way(self, asked: pd.DataFrame, row: np.ndarray, place: np.ndarray) -> np.ndarray:
        return vincenty_np(asked.x.to_numpy()[row], asked.y.to_numpy()[row],
                           self.rows.x.to_numpy()[place], self.rows.y.to_numpy()[place])


def _in_parts(search: Callable, asked: pd.DataFrame, p: np.ndarray, limit: np.ndarray,
              levels: list[Level]) -> Iterator[pd.DataFrame]:
    """Search for some positions at a time, so that few pairs are held at once."""
    for s in range(0, len(p), 2000):
        todo = [(s, min(s + 2000, len(p)))]
        while todo:
            a, b = todo.pop()
            row, leaf, _ = leaves_within(levels, p[a:b], limit[a:b])
            if len(row) > PAIRS and b - a > 1:
                todo += [(a, (a + b) // 2), ((a + b) // 2, b)]
            else:
                yield search(asked.iloc[a:b], p[a:b], row, leaf)


def _nearest_in(found: Search, asked: pd.DataFrame) -> pd.DataFrame:
    """The nearest place of a tile to each position (x, y)."""
    def search(asked, p, row, leaf):
        row, place = members(row, leaf, found.ends)
        straight = length(p[row] - found.at[place])
        best = np.full(len(p), np.inf)
        np.minimum.at(best, row, straight)
        near = straight <= reach(best)[row]
        row, place = row[near], place[near]
        rows = pd.DataFrame({"row": row, "distance_m": found.way(asked, row, place),
                             "pid": found.rows.pid.to_numpy()[place]})
        rows = rows.sort_values(["row", "distance_m", "pid"]).drop_duplicates("row")
        at = asked.iloc[rows.row.to_numpy()]
        return pd.DataFrame({"x": at.x.to_numpy(), "y": at.y.to_numpy(), "pid": rows.pid.to_numpy(),
                             "distance_m": rows.distance_m.to_numpy()})

    p = in_space(asked.x, asked.y)
    return pd.concat(_in_parts(search, asked, p, reach(found.first_distance(p)), found.levels)).astype({"pid": object})


def _inside(radius_m: float) -> float:
    """Places at most this far on a straight line are within the radius, whatever the direction."""
    return 2 * SMALLEST_RADIUS * math.sin(radius_m / (2 * SMALLEST_RADIUS)) - 0.001


def _counts_in(found: Search, asked: pd.DataFrame, radius_m: float) -> pd.DataFrame:
    """Add the rows of a tile's places within a distance of each position (x, y, n) to its n.

    Positions that lie together go through the tree as one box, and then meet the places near the circles' edges.
    """
    weights, inside, outside = found.rows.n.to_numpy(float), _inside(radius_m), radius_m + 0.001
    p = in_space(asked.x, asked.y)
    order, ends, levels = halved(p, np.ones(len(p), int), TOGETHER)
    asked, p, boxes = asked.iloc[order], p[order], levels[-1]
    half = (boxes.high - boxes.low) / 2
    middle = boxes.low + half
    n, room = np.zeros(len(p)), np.empty(PAIRS)

    def count(a: int, b: int, place: np.ndarray, centre: np.ndarray) -> None:
        """Count some places for the positions from a to b; squares of distances come from one product."""
        at, to = p[a:b] - centre, found.at[place] - centre
        own, other = (at * at).sum(1)[:, None], (to * to).sum(1)
        square = room[:len(at) * len(to)].reshape(len(at), len(to))
        np.matmul(np.c_[-2 * at, np.ones(len(at))], np.c_[to, other].T, out=square)
        # what rounding may do to a square
        blur = 1e-14 * (own.max() + other.max())
        counted = square <= inside * abs(inside) - blur - own
        doubtful = square <= outside ** 2 + blur - own
        # only places within the curvature's effect of the edge are measured along the ellipsoid
        if np.count_nonzero(doubtful) > np.count_nonzero(counted):
            row, k = np.nonzero(doubtful != counted)
            counted[row, k] = found.way(asked, a + row, place[k]) <= radius_m
        n[a:b] += counted @ weights[place]

    for s in range(0, len(middle), 100):
        some = slice(s, s + 100)
        box, leaf, whole = leaves_within(found.levels, middle[some], np.full(len(middle[some]), outside), inside,
                                         half[some])
        first = np.searchsorted(box, np.arange(len(whole) + 1))
        for k, rows in enumerate(whole):
            a, b = ends[s + k], ends[s + k + 1]
            n[a:b] += rows
            _, place = members(box[first[k]:first[k + 1]], leaf[first[k]:first[k + 1]], found.ends)
            step = PAIRS // (b - a)
            for t in range(0, len(place), step):
                count(a, b, place[t:t + step], middle[s + k])
    return asked[["x", "y"]].assign(n=asked.n + n.astype("int64"))


def _by_tile(positions: DataFrame, found: DataFrame, answer: Callable, columns: str,
             radius_m: float | None = None) -> DataFrame | None:
    """`answer(search, positions)` for each tile and the positions that it can matter to; None without places."""
    spark = found.sparkSession
    path = scratch_folder(spark, "places")
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    total = found.count()
    if not total:
        return None
    sample = found.select("x", "y", "n").sample(min(1.0, SAMPLED / total), 7).toPandas()
    guide = Search.of(sample)
    depth = min(len(guide.levels) - 1, (total // PLACES_PER_TILE).bit_length())
    areas = guide.levels[:depth + 1]

    def placed(batches):
        for rows in batches:
            at = in_space(rows.x, rows.y)
            yield pd.DataFrame({"tile": leaf_near(areas, at), "n": rows.n, "px": at[:, 0], "py": at[:, 1], "pz": at[:, 2]})

    axes = ("px", "py", "pz")
    boxes = found.select("x", "y", "n").mapInPandas(placed, "tile long, n long, px double, py double, pz double").groupBy(
        "tile").agg(F.sum("n").alias("n"), *(F.min(a).alias(f"low_{a}") for a in axes),
                    *(F.max(a).alias(f"high_{a}") for a in axes)).toPandas().set_index("tile").reindex(range(2 ** depth))
    tiles = tree(Level(boxes[[f"low_{a}" for a in axes]].fillna(np.inf).to_numpy(),
                       boxes[[f"high_{a}" for a in axes]].fillna(-np.inf).to_numpy(), boxes.n.fillna(0).to_numpy()))

    def sent(batches):
        """Positions by tile; rows of tiles that lie wholly within the radius count at once."""
        for rows in batches:
            p = in_space(rows.x, rows.y)
            if radius_m is None:
                row, tile, whole = leaves_within(tiles, p, reach(guide.first_distance(p)))
            else:
                row, tile, whole = leaves_within(tiles, p, np.full(len(p), radius_m + 0.001), _inside(radius_m))
            out = pd.DataFrame({"tile": tile, "x": rows.x.to_numpy()[row], "y": rows.y.to_numpy()[row], "n": 0})
            if radius_m is not None:
                known = pd.DataFrame({"tile": -1, "x": rows.x, "y": rows.y, "n": whole.astype("int64")})
                out = pd.concat([out, known[whole > 0]])
            yield out

    schema = "tile long, x double, y double, n long"
    some = positions.sample(0.01, 7).mapInPandas(sent, schema).where("tile >= 0").groupBy("tile").count().toPandas()
    parts = np.ones(2 ** depth, int)
    parts[some.tile] += some["count"].to_numpy() * 100 // POSITIONS_PER_TASK
    first = np.cumsum(parts) - parts

    def dealt(batches):
        for rows in batches:
            tile = leaf_near(areas, in_space(rows.x, rows.y))
            row, part = members(np.arange(len(rows)), tile, np.append(first, parts.sum()))
            yield rows.iloc[row].assign(part=part).astype({c: object for c in rows if c == "pid"})

    def spread(batches):
        for rows in sent(batches):
            tile = rows.tile.to_numpy()
            yield rows.assign(tile=np.where(tile < 0, -1, first[tile] + np.arange(len(rows)) % parts[tile]))

    def both(places_of, asked):
        if not len(asked) or not len(places_of):
            return pd.DataFrame(columns=[c.split()[0] for c in columns.split(", ")], dtype=object)
        return answer(Search.of(places_of), asked)

    asked = positions.mapInPandas(spread, schema)
    fields = ", ".join(f"{name} {kind}" for name, kind in found.dtypes)
    answers = found.mapInPandas(dealt, f"{fields}, part long").groupBy("part").cogroup(
        asked.where("tile >= 0").groupBy("tile")).applyInPandas(both, columns)
    return answers if radius_m is None else answers.union(asked.where("tile < 0").select("x", "y", "n"))


def nearest_places(positions: DataFrame, found: DataFrame) -> DataFrame:
    """For each of the distinct `positions` (x, y) the nearest of `found` places: x, y, pid, distance_m.

    Equal distances go to the smallest pid. Without places there are no rows. Within half a degree of
    the point opposite to a place, where shortest ways run in all directions, distance_m is approximate.
    """
    columns = "x double, y double, pid string, distance_m double"
    rows = _by_tile(positions, found, _nearest_in, columns)
    if rows is None:
        return positions.sparkSession.createDataFrame([], columns)
    return rows.groupBy("x", "y").agg(F.min(F.struct("distance_m", "pid")).alias("best")).select(
        "x", "y", "best.pid", "best.distance_m")


def counts_within(positions: DataFrame, found: DataFrame, radius_m: float) -> DataFrame:
    """For each of the distinct `positions` (x, y) the rows of `found` places within a distance: x, y, n.

    Positions without any may have no row. Tiles and parts of tiles that lie wholly inside count at once.
    `radius_m` is at most 1,000 km.
    """
    columns = "x double, y double, n long"
    rows = _by_tile(positions, found.select("x", "y", "n"), lambda search, asked: _counts_in(search, asked, radius_m),
                    columns, radius_m)
    if rows is None:
        return positions.sparkSession.createDataFrame([], columns)
    return rows.groupBy("x", "y").agg(F.sum("n").alias("n"))

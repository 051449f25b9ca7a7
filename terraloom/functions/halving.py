"""Points in space, halved again and again, for searches among the points of one task.

A tree is a list of levels. Level k has 2**k nodes, each with the low and high ends of its box and its
number of rows; node j holds the nodes 2j and 2j + 1 of the next level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Level(NamedTuple):
    low: np.ndarray
    high: np.ndarray
    n: np.ndarray


def halved(points: np.ndarray, n: np.ndarray, leaf: int) -> tuple[np.ndarray, np.ndarray, list[Level]]:
    """Order of the points by leaf, the leaves' ends in that order, and the tree; `leaf` points or a few more each."""
    size, order = len(points), np.arange(len(points))
    depth = max(0, (size // leaf).bit_length() - 1)
    for level in range(depth):
        ends = np.arange(2 ** level + 1) * size >> level
        p = points[order]
        width = np.maximum.reduceat(p, ends[:-1]) - np.minimum.reduceat(p, ends[:-1])
        node = np.repeat(np.arange(2 ** level), np.diff(ends))
        order = order[np.lexsort((p[np.arange(size), width.argmax(1)[node]], node))]
    ends = np.arange(2 ** depth + 1) * size >> depth
    p = points[order]
    return order, ends, tree(Level(np.minimum.reduceat(p, ends[:-1]), np.maximum.reduceat(p, ends[:-1]),
                                   np.add.reduceat(n[order], ends[:-1])))


def tree(leaves: Level) -> list[Level]:
    """The levels above a level, and itself."""
    levels = [leaves]
    while len(levels[0].n) > 1:
        low, high, n = levels[0]
        levels.insert(0, Level(np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]), n[::2] + n[1::2]))
    return levels


def length(parts: np.ndarray) -> np.ndarray:
    return np.sqrt((parts * parts).sum(-1))


def _to_box(p: np.ndarray, level: Level, node: np.ndarray, half: np.ndarray | float = 0.0) -> np.ndarray:
    """Straight distance from positions to a node's box; 0 inside, infinite for a node without points.

    Positions may be the middles of boxes that reach `half` to each side.
    """
    return length(np.maximum(np.maximum(level.low[node] - p, p - level.high[node]) - half, 0))


def leaf_near(levels: list[Level], p: np.ndarray) -> np.ndarray:
    """A leaf near to each position, found by always taking the nearer half."""
    node = np.zeros(len(p), int)
    for level in levels[1:]:
        node = 2 * node
        node += _to_box(p, level, node + 1) < _to_box(p, level, node)
    return node


def leaves_within(levels: list[Level], p: np.ndarray, reach: np.ndarray, inside: float = -1.0,
                  half: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (position, leaf) at most `reach` apart, and each position's rows in nodes that lie wholly `inside`.

    Leaves in those nodes are not among the pairs, which are in the positions' order. With `half`, positions are
    the middles of boxes that reach so far to each side, and `inside` holds for all points of the box.
    """
    row, node, whole = np.arange(len(p)), np.zeros(len(p), int), np.zeros(len(p))
    for k, level in enumerate(levels):
        if k:
            row, node = np.repeat(row, 2), np.repeat(2 * node, 2)
            node[1::2] += 1
        near = _to_box(p[row], level, node, 0.0 if half is None else half[row]) <= reach[row]
        row, node = row[near], node[near]
        if inside >= 0:
            q = p[row]
            far = np.maximum(q - level.low[node], level.high[node] - q)
            full = length(far if half is None else far + half[row]) <= inside
            whole += np.bincount(row[full], level.n[node[full]], len(p))
            row, node = row[~full], node[~full]
    return row, node, whole


def members(row: np.ndarray, node: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (position, place in the tree's order) of pairs (position, leaf)."""
    size = ends[node + 1] - ends[node]
    first = np.repeat(ends[node] - (np.cumsum(size) - size), size)
    return np.repeat(row, size), first + np.arange(len(first))

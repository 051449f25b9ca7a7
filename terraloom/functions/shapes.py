"""Small per-polygon kernels used inside Arrow-batched UDFs.

Each works on one polygon in the parts / rings / flat-xy form of
`geometry.parse_wkb` and is vectorised over points with NumPy.
"""

from __future__ import annotations

import numpy as np

EDGE_TOL = 1e-10


def ring_edges(parts: list[list[np.ndarray]]) -> np.ndarray:
    """All ring edges as an (m, 4) array of ax, ay, bx, by."""
    segs = []
    for rings in parts:
        for r in rings:
            xy = r.reshape(-1, 2)
            segs.append(np.hstack([xy[:-1], xy[1:]]))
    return np.vstack(segs) if segs else np.zeros((0, 4))


def contains_strict(edges: np.ndarray, px: np.ndarray, py: np.ndarray, tol: float = EDGE_TOL) -> np.ndarray:
    """Even-odd containment of points, excluding points within `tol` of an edge."""
    inside = np.zeros(px.shape, dtype=bool)
    near = np.zeros(px.shape, dtype=bool)
    for ax, ay, bx, by in edges:
        crosses = (ay > py) != (by > py)
        with np.errstate(divide="ignore", invalid="ignore"):
            xi = ax + (py - ay) * (bx - ax) / (by - ay)
        inside ^= crosses & (xi > px)
        dx, dy = bx - ax, by - ay
        ll = dx * dx + dy * dy
        t = np.clip(((px - ax) * dx + (py - ay) * dy) / ll, 0, 1) if ll > 0 else 0.0
        near |= (px - ax - t * dx) ** 2 + (py - ay - t * dy) ** 2 <= tol * tol
    return inside & ~near


# Rounds of draws from the box without a hit after which a shape counts as thin.
THIN_AFTER = 20


def interior_point(parts: list[list[np.ndarray]]) -> tuple[float, float] | None:
    """A point strictly inside the even-odd interior, or None when there is no area.

    A horizontal scan line is laid through the middle of the box, moved off
    any vertex height; the widest inside span along it gives the point (its
    midpoint).  Other scan heights are tried when the middle one misses.
    """
    edges = ring_edges(parts)
    if len(edges) == 0:
        return None
    ys = np.unique(np.concatenate([edges[:, 1], edges[:, 3]]))
    y0, y1 = ys.min(), ys.max()
    if y1 <= y0:
        return None
    # Candidate heights: midpoints between consecutive distinct vertex
    # heights, ordered by closeness to the middle of the box.
    mids = (ys[:-1] + ys[1:]) / 2
    order = np.argsort(np.abs(mids - (y0 + y1) / 2))
    for y in mids[order]:
        ax, ay, bx, by = edges.T
        crosses = (ay > y) != (by > y)
        if not crosses.any():
            continue
        xs = np.sort(ax[crosses] + (y - ay[crosses]) * (bx[crosses] - ax[crosses]) / (by[crosses] - ay[crosses]))
        starts, ends = xs[0::2], xs[1::2]
        widths = ends - starts
        k = int(np.argmax(widths))
        if widths[k] <= 0:
            continue
        x = (starts[k] + ends[k]) / 2
        px, py = np.array([x]), np.array([y])
        if contains_strict(edges, px, py)[0]:
            return float(x), float(y)
    return None


def random_points_inside(parts: list[list[np.ndarray]], n: int, rng: np.random.Generator,
                         batch: int = 256) -> np.ndarray:
    """n uniform random points strictly inside, by rejection within the box."""
    edges = ring_edges(parts)
    xs = np.concatenate([edges[:, 0], edges[:, 2]])
    ys = np.concatenate([edges[:, 1], edges[:, 3]])
    x0, x1, y0, y1 = xs.min(), xs.max(), ys.min(), ys.max()
    out = np.zeros((0, 2))
    tries = 0
    while len(out) < n:
        if tries == THIN_AFTER and len(out) == 0:
            return points_in_slabs(edges, n, rng)
        m = max(batch, 2 * (n - len(out)))
        px = rng.uniform(x0, x1, m)
        py = rng.uniform(y0, y1, m)
        ok = contains_strict(edges, px, py)
        out = np.vstack([out, np.column_stack([px[ok], py[ok]])])
        tries += 1
    return out[:n]


def points_in_slabs(edges: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """n uniform random points inside a shape that fills next to nothing of its box.

    Between two neighbouring vertex heights the inside is a row of trapezoids. One is drawn by
    its area and then a point in it, so no draw is ever rejected.
    """
    heights = np.unique(np.concatenate([edges[:, 1], edges[:, 3]]))
    shapes = []
    ax, ay, bx, by = edges.T
    for low, high in zip(heights[:-1], heights[1:]):
        across = (np.minimum(ay, by) <= low) & (np.maximum(ay, by) >= high)
        slope = (bx[across] - ax[across]) / (by[across] - ay[across])
        bottom = ax[across] + (low - ay[across]) * slope
        top = ax[across] + (high - ay[across]) * slope
        order = np.argsort(bottom + top)
        for left, right in zip(order[0::2], order[1::2]):
            shapes.append((low, high, bottom[left], bottom[right], top[left], top[right]))
    shapes = np.array(shapes).reshape(-1, 6)
    lower, upper = shapes[:, 3] - shapes[:, 2], shapes[:, 5] - shapes[:, 4]
    area = (shapes[:, 1] - shapes[:, 0]) * (lower + upper)
    if not area.sum() > 0:
        raise ValueError("a shape without area holds no points")
    pick = rng.choice(len(shapes), n, p=area / area.sum())
    low, high, b0, b1, t0, t1 = shapes[pick].T
    u, v, first, last = rng.uniform(size=n), rng.uniform(size=n), b1 - b0, t1 - t0
    # height by the inverse of the area below it, which grows with the square for unequal sides
    change = last - first
    flat = np.abs(change) <= 1e-12 * (first + last)
    share = np.where(flat, u, (np.sqrt(first ** 2 + u * (last ** 2 - first ** 2)) - first)
                     / np.where(flat, 1, change))
    x0, x1 = b0 + share * (t0 - b0), b1 + share * (t1 - b1)
    return np.column_stack([x0 + v * (x1 - x0), low + share * (high - low)])

"""Triangulation of station sites, on made-up points."""

from fractions import Fraction

import numpy as np
import pytest

from terraloom.plans.surfaces import delaunay


def twice_area(pts, tri):
    (ax, ay), (bx, by), (cx, cy) = ([Fraction(float(v)) for v in pts[k]] for k in tri)
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def twice_hull_area(pts):
    """Area of the convex hull by a chain below and a chain above the points."""
    points = sorted({tuple(map(float, p)) for p in pts})
    hull = []
    for run in (points, points[::-1]):
        chain = []
        for p in run:
            while len(chain) > 1 and twice_area([*chain[-2:], p], (0, 1, 2)) <= 0:
                chain.pop()
            chain.append(p)
        hull += chain[:-1]
    return sum(twice_area([hull[0], hull[k], hull[k + 1]], (0, 1, 2)) for k in range(1, len(hull) - 1))


GRID = np.array([(x, y) for x in range(5) for y in range(4)], float)
ALMOST_IN_LINE = np.array([(0, 0), (1, 1e-7), (2, 1.5e-7), (3, 1e-7), (4, 0), (2, 3)])


@pytest.mark.parametrize("pts", [
    GRID, ALMOST_IN_LINE, *[np.random.default_rng(k).uniform(138, 150, (60, 2)).round(2) for k in range(8)]])
def test_triangles_fill_the_hull_and_their_circles_are_empty(pts):
    tris = delaunay(pts)
    areas = [twice_area(pts, t) for t in tris]
    assert min(areas) > 0 and sum(areas) == twice_hull_area(pts)
    for t in tris:
        a, b, c = pts[list(t)]
        middle = np.linalg.solve(2 * np.array([b - a, c - a]), [b @ b - a @ a, c @ c - a @ a])
        radius = np.hypot(*(a - middle))
        assert (np.hypot(*(pts - middle).T) >= radius * (1 - 1e-6)).all()


def test_points_without_area_have_no_triangles():
    for pts in (np.zeros((0, 2)), np.ones((3, 2)), np.array([(0.0, 0.0), (1, 1), (2, 2), (5, 5)])):
        assert delaunay(pts) == []
    # a repeated point changes nothing
    assert delaunay(np.array([(0.0, 0.0), (1, 0), (0, 1), (1, 0)])) == [(0, 1, 2)]

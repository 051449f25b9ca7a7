"""Exact integer matrix products by Strassen's recursion."""

from __future__ import annotations

import numpy as np

# Sides at which blocks are multiplied directly.
LEAF = 16


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The int64 product of two int64 matrices.

    Seven products of half-sized blocks take the place of eight; odd sides are padded with zeros.
    Sums that leave 64 bits on the way wrap around and back, so the result is exact whenever it fits.
    """
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return _direct(a, b)
    if rows % 2 or inner % 2 or columns % 2:
        a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
        b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
        return product(a, b)[:rows, :columns]
    m, k, n = rows // 2, inner // 2, columns // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    out = np.empty((rows, columns), np.int64)
    c11, c12, c21, c22 = out[:m, :n], out[:m, n:], out[m:, :n], out[m:, n:]
    p = product(a11 + a22, b11 + b22)
    c11[:], c22[:] = p, p
    p = product(a21 + a22, b11)
    c21[:] = p
    c22 -= p
    p = product(a11, b12 - b22)
    c12[:] = p
    c22 += p
    p = product(a22, b21 - b11)
    c11 += p
    c21 += p
    p = product(a11 + a12, b22)
    c11 -= p
    c12 += p
    c22 += product(a21 - a11, b11 + b12)
    c11 += product(a12 - a22, b21 + b22)
    return out


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Floating-point products are far faster, and exact while no sum can reach 2 ** 53."""
    if not a.size or not b.size:
        return np.zeros((a.shape[0], b.shape[1]), np.int64)
    largest = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
    if largest < 2 ** 53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b

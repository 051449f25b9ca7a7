"""Distances on the WGS84 ellipsoid."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# WGS84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)


def vincenty_np(lon1, lat1, lon2, lat2, iterations: int = 200, tol: float = 1e-12) -> np.ndarray:
    """Vincenty's inverse formula, vectorised: geodesic distance in metres."""
    a, b, f = WGS84_A, WGS84_B, WGS84_F
    L = np.radians(np.asarray(lon2, float) - np.asarray(lon1, float))
    U1 = np.arctan((1 - f) * np.tan(np.radians(np.asarray(lat1, float))))
    U2 = np.arctan((1 - f) * np.tan(np.radians(np.asarray(lat2, float))))
    sinU1, cosU1, sinU2, cosU2 = np.sin(U1), np.cos(U1), np.sin(U2), np.cos(U2)
    lam = L.copy()
    sin_sigma = cos_sigma = sigma = cos2_alpha = cos_2sm = np.zeros_like(L)
    active = np.ones_like(L, dtype=bool)
    for _ in range(iterations):
        sin_lam, cos_lam = np.sin(lam), np.cos(lam)
        sin_sigma = np.sqrt((cosU2 * sin_lam) ** 2 + (cosU1 * sinU2 - sinU1 * cosU2 * cos_lam) ** 2)
        cos_sigma = sinU1 * sinU2 + cosU1 * cosU2 * cos_lam
        sigma = np.arctan2(sin_sigma, cos_sigma)
        with np.errstate(invalid="ignore", divide="ignore"):
            sin_alpha = np.where(sin_sigma == 0, 0.0, cosU1 * cosU2 * sin_lam / sin_sigma)
            cos2_alpha = 1 - sin_alpha ** 2
            cos_2sm = np.where(cos2_alpha == 0, 0.0, cos_sigma - 2 * sinU1 * sinU2 / cos2_alpha)
        C = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
        new = L + (1 - C) * f * sin_alpha * (
            sigma + C * sin_sigma * (cos_2sm + C * cos_sigma * (-1 + 2 * cos_2sm ** 2)))
        done = np.abs(new - lam) < tol
        lam = np.where(active, new, lam)
        active &= ~done
        if not active.any():
            break
    u2 = cos2_alpha * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    d_sigma = B * sin_sigma * (cos_2sm + B / 4 * (
        cos_sigma * (-1 + 2 * cos_2sm ** 2) - B / 6 * cos_2sm * (-3 + 4 * sin_sigma ** 2) * (-3 + 4 * cos_2sm ** 2)))
    return np.where(sin_sigma == 0, 0.0, b * A * (sigma - d_sigma))


@pandas_udf(DoubleType())
def _vincenty_udf(lon1: pd.Series, lat1: pd.Series, lon2: pd.Series, lat2: pd.Series) -> pd.Series:
    return pd.Series(vincenty_np(lon1.to_numpy(), lat1.to_numpy(), lon2.to_numpy(), lat2.to_numpy()))


def vincenty_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Geodesic distance in metres between two lon/lat points (Arrow-batched)."""
    return _vincenty_udf(lon1, lat1, lon2, lat2)

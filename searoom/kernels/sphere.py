"""Spherical Earth model used for all distance calculations."""

from __future__ import annotations

import numpy as np

# Mean radius of the Earth, and the length of a nautical mile.
EARTH_RADIUS_KM = 6371.0088
KM_PER_NAUTICAL_MILE = 1.852


def distance_km(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    """Return the great-circle (haversine) distances between positions given in degrees."""
    lat_term = np.sin(np.radians(lat2 - lat1) / 2) ** 2
    lon_term = (
        np.cos(np.radians(lat1))
        * np.cos(np.radians(lat2))
        * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    )
    return (
        2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(lat_term + lon_term, 1.0)))
    )


def speed_in_knots(km: np.ndarray, seconds: np.ndarray) -> np.ndarray:
    """Return speeds in knots, with NaN where ``seconds`` is not positive."""
    return km / (np.where(seconds > 0, seconds, np.nan) / 3600) / KM_PER_NAUTICAL_MILE


def wrap_degrees(degrees: np.ndarray) -> np.ndarray:
    """Wrap longitudes or longitude differences to [-180, 180)."""
    return degrees - 360 * np.floor((degrees + 180) / 360)

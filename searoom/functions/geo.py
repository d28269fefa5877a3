"""Column expressions for distances, directions and projections.

A ``SqlOperand`` argument is a column name, a SQL expression or a number. Angles are in degrees.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from searoom.config import Area
from searoom.kernels.sphere import EARTH_RADIUS_KM, KM_PER_NAUTICAL_MILE

# Scale of the local projection: one degree of latitude, and one degree of longitude at the equator.
KM_PER_DEGREE_NORTH = 110.574
KM_PER_DEGREE_EAST = 111.320

EARTH_RADIUS_M = EARTH_RADIUS_KM * 1000
METRES_PER_ARC_DEGREE = math.radians(EARTH_RADIUS_M)
METRES_PER_NAUTICAL_MILE = 1852.0
KNOT_IN_METRES_PER_SECOND = METRES_PER_NAUTICAL_MILE / 3600

SqlOperand = str | float


def is_valid_position(
    lat: SqlOperand = "latitude", lon: SqlOperand = "longitude"
) -> Column:
    """Return whether the coordinates are within the valid range. Null and NaN never pass."""
    return F.expr(f"({lat}) BETWEEN -90 AND 90 AND ({lon}) BETWEEN -180 AND 180")


def distance_km(
    lat1: SqlOperand, lon1: SqlOperand, lat2: SqlOperand, lon2: SqlOperand
) -> Column:
    """Return the great-circle (haversine) distance between two positions, or null if any coordinate is null."""
    lat_term = f"pow(sin(radians(({lat2}) - ({lat1})) / 2), 2)"
    lon_term = f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2)"
    # For antipodal points, rounding error can push the square root above 1, where asin is undefined.
    return F.expr(
        f"{2 * EARTH_RADIUS_KM}D * nanvl(asin(sqrt({lat_term} + {lon_term})), pi() / 2)"
    )


def distance_m(
    lat1: SqlOperand, lon1: SqlOperand, lat2: SqlOperand, lon2: SqlOperand
) -> Column:
    """Return :func:`distance_km` in metres."""
    return distance_km(lat1, lon1, lat2, lon2) * 1000


def distance_km_from(point_col: str) -> Column:
    """Return the distance between the row's position and the position in the struct column ``point_col``."""
    return distance_km(
        f"{point_col}.latitude", f"{point_col}.longitude", "latitude", "longitude"
    )


def round_to_millimetre(metres: Column) -> Column:
    """Round metres to three decimals, so that floating-point error does not break ties when comparing distances."""
    return F.floor(metres * 1000 + 0.5) / 1000


def speed_in_knots(km: Column, seconds: Column) -> Column:
    """Return the speed in knots for ``km`` travelled in ``seconds``, or null unless ``seconds`` is positive."""
    return F.when(seconds > 0, km / (seconds / 3600) / KM_PER_NAUTICAL_MILE)


def km_per_degree_east(area: Area) -> float:
    """Return the length of one degree of longitude at the centre of ``area``."""
    return KM_PER_DEGREE_EAST * math.cos(math.radians(area.latitude))


def east_km(area: Area, lon: SqlOperand = "longitude") -> Column:
    """Project a longitude to kilometres east of the area's centre."""
    return F.expr(
        f"(({lon}) - {area.longitude}D) * {KM_PER_DEGREE_EAST}D * {math.cos(math.radians(area.latitude))}D"
    )


def north_km(area: Area, lat: SqlOperand = "latitude") -> Column:
    """Project a latitude to kilometres north of the area's centre."""
    return F.expr(f"(({lat}) - {area.latitude}D) * {KM_PER_DEGREE_NORTH}D")


def grid_cell_columns(
    area: Area,
    size_km: float,
    lat: SqlOperand = "latitude",
    lon: SqlOperand = "longitude",
) -> dict[str, Column]:
    """Return ``cell_x`` and ``cell_y``, the grid cell indices of a position in the local projection."""
    return {
        "cell_x": F.floor(east_km(area, lon) / size_km),
        "cell_y": F.floor(north_km(area, lat) / size_km),
    }


def cartesian_m(lat: SqlOperand, lon: SqlOperand) -> list[Column]:
    """Return Earth-centred x, y and z in metres, which are continuous across the antimeridian and at the poles."""
    return [
        F.expr(f"{EARTH_RADIUS_M}D * cos(radians({lat})) * cos(radians({lon}))"),
        F.expr(f"{EARTH_RADIUS_M}D * cos(radians({lat})) * sin(radians({lon}))"),
        F.expr(f"{EARTH_RADIUS_M}D * sin(radians({lat}))"),
    ]


def wrap_degrees(degrees: Column) -> Column:
    """Wrap a longitude or angle difference to [-180, 180). Values already in range are unchanged."""
    return degrees - F.floor((degrees + 180) / 360) * 360


def middle_longitude(lon1: SqlOperand, lon2: SqlOperand) -> Column:
    """Return the midpoint of two longitudes along the shorter arc."""
    return wrap_degrees(
        F.expr(
            f"(({lon1}) + ({lon2})) / 2 + if(abs(({lon1}) - ({lon2})) > 180, 180, 0)"
        )
    )


def interpolate_position(
    start_col: str, end_col: str, ts_col: str
) -> tuple[Column, Column]:
    """Linearly interpolate latitude and longitude at ``ts_col`` between two ``ts, latitude, longitude`` structs."""
    start_s = f"unix_seconds({start_col}.ts)"
    fraction = f"try_divide(unix_seconds({ts_col}) - {start_s}, unix_seconds({end_col}.ts) - {start_s})"
    delta_lon = wrap_degrees(F.expr(f"{end_col}.longitude - {start_col}.longitude"))
    return (
        F.expr(
            f"{start_col}.latitude + ({end_col}.latitude - {start_col}.latitude) * {fraction}"
        ),
        wrap_degrees(F.col(f"{start_col}.longitude") + delta_lon * F.expr(fraction)),
    )


def valid_direction_or_null(direction: SqlOperand) -> Column:
    """Return a course or heading if it is in [0, 360), otherwise null. Transponders send 360 and 511 for "unknown"."""
    return F.expr(f"if(({direction}) >= 0 AND ({direction}) < 360, {direction}, NULL)")


def angle_between(first: Column, second: Column) -> Column:
    """Return the smaller angle, from 0 to 180, between two directions in [0, 360)."""
    difference = F.abs(first - second)
    return F.least(difference, 360 - difference)


def velocity_components(speed: SqlOperand, course: SqlOperand) -> tuple[Column, Column]:
    """Return the east and north components of ``speed`` along ``course``, in the same unit as ``speed``."""
    return F.expr(f"({speed}) * sin(radians({course}))"), F.expr(
        f"({speed}) * cos(radians({course}))"
    )

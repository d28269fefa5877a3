"""Short-range displacements (m) and velocities (m/s), as structs with ``east`` and ``north`` fields.

A point is identified by its column prefix: ``"prev."`` for a struct, ``""`` for top-level columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from searoom.config import Cleaning
from searoom.functions.geo import (
    KNOT_IN_METRES_PER_SECOND,
    METRES_PER_ARC_DEGREE,
    wrap_degrees,
)


def _offset_sql(start_prefix: str, end_prefix: str) -> tuple[str, str]:
    delta_lon = (
        f"(pmod({end_prefix}longitude - {start_prefix}longitude + 180, 360) - 180)"
    )
    return (
        f"{delta_lon} * {METRES_PER_ARC_DEGREE}D * cos(radians({start_prefix}latitude))",
        f"({end_prefix}latitude - {start_prefix}latitude) * {METRES_PER_ARC_DEGREE}D",
    )


def zero_velocity() -> Column:
    """Return a zero velocity vector."""
    return F.expr("struct(0D AS east, 0D AS north)")


def offset_m(start_prefix: str, end_prefix: str) -> Column:
    """Return the displacement from the start point to the end point."""
    return F.expr(
        "struct({} AS east, {} AS north)".format(*_offset_sql(start_prefix, end_prefix))
    )


def velocity_between(start_prefix: str, end_prefix: str) -> Column:
    """Return the average velocity between two points, or null if either is missing or both are in the same second."""
    east, north = _offset_sql(start_prefix, end_prefix)
    elapsed_s = f"(unix_seconds({end_prefix}ts) - unix_seconds({start_prefix}ts))"
    return F.expr(
        f"if({elapsed_s} != 0, struct({east} / {elapsed_s} AS east, {north} / {elapsed_s} AS north), NULL)"
    )


def reported_velocity(rules: Cleaning) -> Column:
    """Return the velocity derived from ``sog`` and ``cog``, or null unless both are within the valid range."""
    speed = f"sog * {KNOT_IN_METRES_PER_SECOND}D"
    return F.expr(
        f"""if(sog BETWEEN 0 AND {rules.max_reported_knots} AND cog >= 0 AND cog < 360,
               struct({speed} * sin(radians(cog)) AS east, {speed} * cos(radians(cog)) AS north), NULL)"""
    )


def vector_norm(vector: str) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.expr(f"hypot({vector}.east, {vector}.north)")


def vector_distance(first: str, second: str) -> Column:
    """Return the Euclidean distance between two vectors."""
    return F.expr(
        f"hypot({first}.east - {second}.east, {first}.north - {second}.north)"
    )


def offset_position(
    east_m: Column, north_m: Column, prefix: str = ""
) -> tuple[Column, Column]:
    """Apply an offset to a point and return its latitude (clamped) and longitude (wrapped) in the valid range."""
    latitude = F.col(f"{prefix}latitude") + north_m / METRES_PER_ARC_DEGREE
    metres_per_degree_east = F.expr(
        f"{METRES_PER_ARC_DEGREE}D * greatest(cos(radians({prefix}latitude)), 1e-6)"
    )
    longitude = F.col(f"{prefix}longitude") + east_m / metres_per_degree_east
    return F.least(F.greatest(latitude, F.lit(-90.0)), F.lit(90.0)), wrap_degrees(
        longitude
    )

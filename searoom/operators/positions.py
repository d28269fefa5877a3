"""Filter reports for a search by time period, position validity and area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.config import Area, Period, Search
from searoom.functions.clock import is_in_period
from searoom.functions.geo import (
    KM_PER_DEGREE_NORTH,
    distance_km,
    km_per_degree_east,
    is_valid_position,
)

REPORT_SCHEMA = """ts TIMESTAMP, mmsi BIGINT, latitude DOUBLE, longitude DOUBLE, nav_status STRING, sog DOUBLE,
    cog DOUBLE, heading DOUBLE, vessel_name STRING, ship_type STRING"""
REPORT_COLUMNS = tuple(field.split()[0] for field in REPORT_SCHEMA.split(","))
POINT_COLUMNS = ("ts", "latitude", "longitude")
POSITION_KEY = ("mmsi", *POINT_COLUMNS)
# Tiebreak columns, in priority order, for conflicting reports of the same position.
TIEBREAK_ORDER = ("sog", "nav_status", "vessel_name", "cog", "heading", "ship_type")


def get_tiebreak_columns(reports: DataFrame) -> list[str]:
    """Return the ``TIEBREAK_ORDER`` columns present in ``reports``."""
    available_columns = reports.columns
    return [column for column in TIEBREAK_ORDER if column in available_columns]


def prune_report_columns(reports: DataFrame, *required_columns: str) -> DataFrame:
    """Drop tiebreak columns that are neither in ``required_columns`` nor needed to break ties between their values.

    Spark cannot prune them automatically because they appear in the deduplication sort order.
    """
    prefix_length = max(
        (
            TIEBREAK_ORDER.index(column) + 1
            for column in required_columns
            if column in TIEBREAK_ORDER
        ),
        default=0,
    )
    return reports.drop(*TIEBREAK_ORDER[prefix_length:])


def has_valid_position() -> Column:
    """Return a predicate for reports with a non-null MMSI and valid coordinates."""
    return F.isnotnull("mmsi") & is_valid_position()


def in_bounding_box(area: Area) -> Column:
    """Return a predicate for positions in the area's bounding box. It is pushed down to the Parquet scan."""
    lat_delta = area.radius_km / KM_PER_DEGREE_NORTH
    lon_delta = area.radius_km / km_per_degree_east(area)
    west_edge = area.longitude - lon_delta
    east_edge = area.longitude + lon_delta
    longitude = F.col("longitude")
    in_longitude_range = longitude.between(west_edge, east_edge)
    if west_edge < -180 or east_edge > 180:
        in_longitude_range |= (longitude >= west_edge + 360) | (
            longitude <= east_edge - 360
        )
    return (
        F.col("latitude").between(area.latitude - lat_delta, area.latitude + lat_delta)
        & in_longitude_range
    )


def km_from_centre(area: Area) -> Column:
    """Return the great-circle distance between a row's position and the centre of ``area``."""
    return distance_km("latitude", "longitude", area.latitude, area.longitude)


def in_area(area: Area) -> Column:
    """Return a predicate for positions in both the circle and its box, which slightly clips it east and west."""
    return in_bounding_box(area) & (km_from_centre(area) <= area.radius_km)


def valid_positions(reports: DataFrame, period: Period) -> DataFrame:
    """Return reports in ``period`` with a non-null MMSI and valid coordinates. Does not deduplicate."""
    return reports.where(is_in_period(period) & has_valid_position())


def filter_to_area(positions: DataFrame, area: Area) -> DataFrame:
    """Filter positions to ``area`` and add ``distance_to_center_km``. Does not deduplicate."""
    return positions.where(in_area(area)).withColumn(
        "distance_to_center_km", km_from_centre(area)
    )


def filter_search_positions(reports: DataFrame, search: Search) -> DataFrame:
    """Return valid reports within the period and area of ``search``."""
    return valid_positions(reports, search.period).where(in_area(search.area))

"""Compute hull-to-hull clearance, since a reported position only gives the location of the antenna."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.config import Area
from searoom.functions.geo import (
    east_km,
    north_km,
    round_to_millimetre,
    valid_direction_or_null,
)
from searoom.functions.projection import with_columns_once
from searoom.operators.encounters import ENCOUNTER_KEY
from searoom.operators.pairing import SIDES, with_side_suffix, unpivot_pairs
from searoom.operators.ranking import first_per_group
from searoom.operators.timeline import as_of_join
from searoom.workspace import materialize

# Axes of a vessel's body frame: towards the bow and to starboard.
_HULL_AXES = ("ahead", "abeam")


def extract_valid_hulls(static_reports: DataFrame) -> DataFrame:
    """Return ``mmsi, ts, hull`` from the latest message with complete, valid dimensions per vessel and second."""
    valid_reports = static_reports.where(
        """mmsi IS NOT NULL AND ts IS NOT NULL
           AND hull.to_bow >= 0 AND hull.to_stern >= 0 AND greatest(hull.to_bow, hull.to_stern) > 0
           AND hull.to_port >= 0 AND hull.to_starboard >= 0 AND greatest(hull.to_port, hull.to_starboard) > 0"""
    )
    return first_per_group(
        valid_reports, ["mmsi", "ts"], [F.desc("message_id")]
    ).select("mmsi", "ts", "hull")


def _build_hull_rectangles(
    points: DataFrame, static_reports: DataFrame, area: Area
) -> DataFrame:
    """Model each point's hull as a rectangle on the local plane, with a centre, bow direction and half-extents."""
    return (
        as_of_join(points, extract_valid_hulls(static_reports), "ts", "sent")
        .select(
            "mmsi",
            "ts",
            "sent.hull.*",
            (east_km(area, "lon") * 1000).alias("east"),
            (north_km(area, "lat") * 1000).alias("north"),
            F.radians(
                F.coalesce(
                    valid_direction_or_null("heading"), valid_direction_or_null("cog")
                )
            ).alias("bow"),
        )
        .selectExpr(
            "*",
            "(to_bow - to_stern) / 2 AS ahead",
            "(to_starboard - to_port) / 2 AS abeam",
        )
        .selectExpr(
            "mmsi",
            "ts",
            "try_add(to_bow, to_stern) AS length",
            "east + ahead * sin(bow) + abeam * cos(bow) AS east",
            "north + ahead * cos(bow) - abeam * sin(bow) AS north",
            "bow",
            "to_bow / 2 + to_stern / 2 AS half_ahead",
            "to_port / 2 + to_starboard / 2 AS half_abeam",
        )
    )


def _to_hull_frame(own: str, other: str) -> dict[str, Column]:
    """Transform the ``other`` hull into the body frame of the ``own`` hull.

    ``middle`` is the vector to its centre; ``end`` and ``side`` are its half-length and half-width vectors.
    """
    delta_east = f"(east_{other} - east_{own})"
    delta_north = f"(north_{other} - north_{own})"
    heading = f"bow_{own}"
    relative_heading = f"bow_{other} - bow_{own}"
    components = {
        "middle_ahead": f"{delta_east} * sin({heading}) + {delta_north} * cos({heading})",
        "middle_abeam": f"{delta_east} * cos({heading}) - {delta_north} * sin({heading})",
        "end_ahead": f"half_ahead_{other} * cos({relative_heading})",
        "end_abeam": f"half_ahead_{other} * sin({relative_heading})",
        "side_ahead": f"-half_abeam_{other} * sin({relative_heading})",
        "side_abeam": f"half_abeam_{other} * cos({relative_heading})",
    }
    return {name: F.expr(sql) for name, sql in components.items()}


def _compute_hull_distances(own: str) -> dict[str, Column]:
    """Compute the largest gap to the other hull along the ``own`` axes, and the distance to its nearest corner."""
    axis_gaps = (
        f"abs(middle_{axis}) - abs(end_{axis}) - abs(side_{axis}) - half_{axis}_{own}"
        for axis in _HULL_AXES
    )
    corner_gap_template = "greatest(0, abs(middle_{way} {end} end_{way} {side} side_{way}) - half_{way}_{own})"
    corner_distances = (
        f"hypot({', '.join(corner_gap_template.format(way=axis, end=end_sign, side=side_sign, own=own) for axis in _HULL_AXES)})"
        for end_sign, side_sign in product("+-", repeat=2)
    )
    return {
        f"gap_{own}": F.greatest(*map(F.expr, axis_gaps)),
        f"corner_{own}": F.least(*map(F.expr, corner_distances)),
    }


def compute_hull_clearance(
    pairs: DataFrame, static_reports: DataFrame, area: Area
) -> DataFrame:
    """Compute both vessel lengths and the minimum hull-to-hull distance on the local plane for each encounter.

    Each hull is a rectangle with the dimensions last reported before the point, oriented by heading with course as
    the fallback. The clearance is null if either vessel's dimensions or direction are unknown.
    """
    pairs = materialize(pairs)
    point_columns = ("ts", "lat", "lon", "heading", "cog")
    points = materialize(
        unpivot_pairs(pairs, *point_columns).select("mmsi", *point_columns).distinct()
    )
    rectangles = materialize(_build_hull_rectangles(points, static_reports, area))
    pairs = pairs.select(*ENCOUNTER_KEY)
    for side in SIDES:
        pairs = pairs.join(
            with_side_suffix(rectangles, side), [f"mmsi_{side}", f"ts_{side}"]
        )
    for own, other in (SIDES, SIDES[::-1]):
        pairs = with_columns_once(
            pairs.withColumns(_to_hull_frame(own, other)), _compute_hull_distances(own)
        )
    # Separating axis theorem: two rectangles are disjoint if and only if there is a gap along one of their axes.
    # The minimum distance is then at a corner.
    clearance = F.expr("least(corner_a, corner_b) * int(greatest(gap_a, gap_b) > 0)")
    lengths = (F.col(f"length_{side}").alias(f"length_{side}_m") for side in SIDES)
    return pairs.select(
        *ENCOUNTER_KEY, *lengths, round_to_millimetre(clearance).alias("clearance_m")
    )

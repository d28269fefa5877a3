"""Render an SVG map of each encounter on the executors, using Spark string functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searoom.functions.clock import format_utc_timestamp
from searoom.functions.geo import METRES_PER_ARC_DEGREE, wrap_degrees
from searoom.operators.trajectories import track_label

# The map is a 720-pixel square centred on the event, with north up and the same scale on both axes.
_CENTRE_X, _CENTRE_Y, _REACH_PX = 400, 440, 320
_MIN_EXTENT_M = 50.0
_TRACK_TEMPLATE = (
    '<g stroke="%1$s" fill="%1$s"><polyline points="%2$s" fill="none" stroke-width="2"/>%3$s'
    '<g stroke="none"><text x="40" y="%4$d">%5$s</text>%6$s%7$s</g></g>'
)
_DOT_TEMPLATE = '<circle cx="%.1f" cy="%.1f" r="1.5"/>'
_TIME_LABEL_TEMPLATE = (
    '<text x="%.1f" y="%.1f" dy="-7" text-anchor="middle">%+.0f min</text>'
)
_CHART_TEMPLATE = (
    '<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 800 860" font-family="sans-serif" font-size="13">'
    '<rect width="800" height="860" fill="white"/><rect x="40" y="80" width="720" height="720" fill="#f4f8fb"/>'
    '<text x="40" y="36" font-size="20">%s UTC: %.2f m and %d s apart</text>'
    '<text x="40" y="62">Closest encounter, marked with a cross, at latitude %.6f, longitude %.6f</text>%s'
    '<path d="M392 432l16 16m0-16l-16 16" stroke="black" stroke-width="2"/>'
    '<path d="M600 820h160" stroke="black"/><text x="680" y="840" text-anchor="middle">%.0f m</text></svg>'
)


def _escape_xml_text(text: Column) -> Column:
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return F.regexp_replace(text, r"\p{Cntrl}", " ")


def render_trajectory_charts(
    candidates: DataFrame, trajectories: DataFrame
) -> DataFrame:
    """Render one ``svg`` per candidate, showing both labelled tracks, their start and end minutes, and the event.

    A chart contains at most two points per second of the trajectory window.
    """
    event_columns = [
        "candidate_id",
        "event_timestamp",
        "event_latitude",
        "event_longitude",
        "separation_m",
        "time_gap_seconds",
    ]
    east_m = wrap_degrees(F.expr("longitude - event_longitude")) * F.expr(
        "cos(radians(event_latitude))"
    )
    east_m = east_m * METRES_PER_ARC_DEGREE
    north_m = F.expr("latitude - event_latitude") * METRES_PER_ARC_DEGREE
    extent_m = F.max(F.greatest(F.abs(east_m), F.abs(north_m), F.lit(_MIN_EXTENT_M)))
    pixel_point = F.struct(
        "offset_seconds",
        (_CENTRE_X + east_m * _REACH_PX / F.col("reach_m")).alias("x"),
        (_CENTRE_Y - north_m * _REACH_PX / F.col("reach_m")).alias("y"),
    )
    tracks = (
        trajectories.join(candidates.select(*event_columns), "candidate_id")
        .withColumn("reach_m", extent_m.over(Window.partitionBy("candidate_id")))
        .groupBy(*event_columns, "reach_m", "side")
        .agg(
            F.sort_array(F.collect_list(pixel_point)).alias("dots"),
            F.min_by(
                track_label(), F.struct(F.abs("offset_seconds"), "offset_seconds")
            ).alias("label"),
        )
    )

    def format_points(template: str, separator: str) -> Column:
        return F.array_join(
            F.transform(
                "dots", lambda point: F.format_string(template, point.x, point.y)
            ),
            separator,
        )

    def format_time_label(point: Column) -> Column:
        return F.format_string(
            _TIME_LABEL_TEMPLATE, point.x, point.y, point.offset_seconds / 60
        )

    track_svg = F.format_string(
        _TRACK_TEMPLATE,
        F.expr("if(side = 'a', '#0b6bb8', '#c2560c')"),
        format_points("%.1f,%.1f", " "),
        format_points(_DOT_TEMPLATE, ""),
        F.expr("if(side = 'a', 822, 842)"),
        _escape_xml_text(F.col("label")),
        format_time_label(F.element_at("dots", 1)),
        format_time_label(F.element_at("dots", -1)),
    )
    svg = F.format_string(
        _CHART_TEMPLATE,
        format_utc_timestamp("event_timestamp"),
        "separation_m",
        "time_gap_seconds",
        "event_latitude",
        "event_longitude",
        F.array_join(F.sort_array(F.collect_list(track_svg)), ""),
        F.col("reach_m") / 2,
    )
    charts = tracks.groupBy(*event_columns, "reach_m").agg(
        F.sum(F.size("dots")).alias("n_points"), svg.alias("svg")
    )
    return charts.select("candidate_id", "n_points", "svg")

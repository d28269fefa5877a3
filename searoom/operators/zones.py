"""Charted zones: point-in-polygon joins, vessel visits and traffic flows between harbours.

A position is inside a zone if it lies within its polygon or on the boundary. Edges are straight lines in latitude
and longitude. Polygons are indexed by narrow latitude strips, so a position is tested only against the few edges
that cross its strip, regardless of the polygon's vertex count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.functions.clock import HOUR_S, MINUTE_S, seconds_between
from searoom.operators.joins import lookup_join
from searoom.operators.timeline import Timeline
from searoom.operators.tracks import aggregate_consecutive_runs
from searoom.workspace import materialize

STRIP_DEGREES = 1 / 512
SECTOR_DEGREES = 16
MAX_TRIP_S = 12 * HOUR_S

# Each edge ``e`` runs south to north. This cross product is positive for a position west of its line and zero on it.
_WEST_OF_EDGE_SQL = (
    "(e.lon2 - e.lon1) * (latitude - e.lat1) - (e.lat2 - e.lat1) * (longitude - e.lon1)"
)
# Ray casting: count the edges crossed by an eastward ray from the position. Null if the position lies on an edge.
_RAY_CROSSINGS_SQL = f"""aggregate(_edges, 0, (crossings, e) -> CASE
    WHEN longitude > e.east OR latitude < e.lat1 OR latitude > e.lat2 THEN crossings
    WHEN longitude < e.west OR {_WEST_OF_EDGE_SQL} > 0 THEN if(latitude < e.lat2, crossings + 1, crossings)
    WHEN {_WEST_OF_EDGE_SQL} < 0 THEN crossings END)"""


def _explode_bucket_range(low: Column, high: Column, bucket_size: float) -> Column:
    return F.explode(
        F.sequence(F.floor(low / bucket_size), F.floor(high / bucket_size))
    )


def _build_strip_index(zones: DataFrame) -> DataFrame:
    """Group polygon edges by zone and latitude strip, replicating each group for every longitude sector it spans."""
    endpoints_sql = "transform(outline, (corner, i) -> sort_array(array(corner, outline[(i + 1) % size(outline)])))"
    edge_sql = """struct(
        ends[0].latitude AS lat1, ends[0].longitude AS lon1, ends[1].latitude AS lat2, ends[1].longitude AS lon2,
        array_min(ends.longitude) AS west, array_max(ends.longitude) AS east)"""
    return (
        zones.selectExpr("zone_id", "zone_kind", f"explode({endpoints_sql}) AS ends")
        .withColumn("edge", F.expr(edge_sql))
        .withColumn(
            "_strip",
            _explode_bucket_range(
                F.col("edge.lat1"), F.col("edge.lat2"), STRIP_DEGREES
            ),
        )
        .groupBy("zone_id", "zone_kind", "_strip")
        .agg(
            *map(
                F.expr,
                (
                    "collect_list(edge) AS _edges",
                    "min(edge.west) AS _west",
                    "max(edge.east) AS _east",
                ),
            )
        )
        .withColumn(
            "_sector",
            _explode_bucket_range(F.col("_west"), F.col("_east"), SECTOR_DEGREES),
        )
    )


def _join_zones(positions: DataFrame, zones: DataFrame, how: str) -> DataFrame:
    is_inside = F.expr(
        f"longitude >= _west AND longitude <= _east AND coalesce({_RAY_CROSSINGS_SQL} % 2 = 1, true)"
    )
    join_keys = {
        "_strip": F.floor(F.col("latitude") / STRIP_DEGREES),
        "_sector": F.floor(F.col("longitude") / SECTOR_DEGREES),
    }
    joined = lookup_join(
        positions.withColumns(join_keys),
        _build_strip_index(zones),
        list(join_keys),
        is_inside,
        how,
    )
    return joined.drop(*join_keys, "_edges", "_west", "_east")


def join_containing_zones(positions: DataFrame, zones: DataFrame) -> DataFrame:
    """Join each position to every zone that contains it, adding ``zone_id`` and ``zone_kind``."""
    return _join_zones(positions, zones, "inner")


def filter_outside_zones(positions: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the positions that fall outside every zone."""
    return _join_zones(positions, zones, "left_anti")


def filter_zones_by_kind(zones: DataFrame, *kinds: str) -> DataFrame:
    """Return the zones whose ``zone_kind`` is one of ``kinds``."""
    return zones.where(F.col("zone_kind").isin(*kinds))


def zone_visits(segmented_fixes: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per visit: a run of consecutive fixes from one segment inside a zone."""
    measures = {
        "entered_ts": (F.min, F.col("ts")),
        "left_ts": (F.max, F.col("ts")),
        "n_fixes": (F.sum, F.lit(1)),
    }
    return aggregate_consecutive_runs(
        join_containing_zones(segmented_fixes, zones),
        measures,
        by=["zone_id", "zone_kind"],
    ).drop("segment_start")


def compute_zone_flows(visits: DataFrame, max_trip_s: int = MAX_TRIP_S) -> DataFrame:
    """Aggregate trips between each vessel's consecutive zone visits by origin and destination zone.

    The median stores one count per distinct duration, so its state is bounded by ``max_trip_s`` entries.
    """
    trips = (
        Timeline(order=("entered_ts", "zone_id"))
        .with_neighbours(materialize(visits), ["zone_id", "left_ts"])
        .withColumn("trip_s", seconds_between("prev.left_ts", "entered_ts"))
        .where(f"prev.zone_id != zone_id AND trip_s > 0 AND trip_s <= {max_trip_s}")
    )
    return trips.groupBy(
        F.col("prev.zone_id").alias("from_zone_id"),
        F.col("zone_id").alias("to_zone_id"),
    ).agg(
        F.count("*").alias("n_trips"),
        F.count_distinct("mmsi").alias("n_vessels"),
        (F.median("trip_s") / MINUTE_S).alias("median_minutes"),
    )

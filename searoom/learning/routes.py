"""Find an area's main traffic routes by clustering track segments on their endpoints."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.config import Area
from searoom.functions.geo import east_km, north_km
from searoom.operators.positions import in_area
from searoom.operators.tracks import SEGMENT_KEY, track_segments
from searoom.workspace import materialize, get_metric


def cluster_routes(
    segmented_fixes: DataFrame,
    area: Area,
    n_routes: int = 20,
    min_length_km: float = 5.0,
) -> DataFrame:
    """Cluster segments of at least ``min_length_km`` that lie entirely within ``area``, using k-means.

    Returns each segment's key, its endpoints projected onto the area's plane, and a 1-based ``route_id``.
    """
    endpoints = {
        "start_x_km": east_km(area, "first.longitude"),
        "start_y_km": north_km(area, "first.latitude"),
        "end_x_km": east_km(area, "last.longitude"),
        "end_y_km": north_km(area, "last.latitude"),
    }
    segments = materialize(
        track_segments(segmented_fixes, F.bool_and(in_area(area)).alias("stays_inside"))
        .where(f"stays_inside AND distance_km >= {min_length_km}")
        .withColumns(endpoints)
        .select(*SEGMENT_KEY, *endpoints)
    )
    if not get_metric(segments, "rows"):
        return segments.withColumn("route_id", F.lit(1))
    features_df = segments.withColumn("features", array_to_vector(F.array(*endpoints)))
    model = KMeans(k=n_routes, maxIter=100, tol=0.01, seed=17).fit(features_df)
    return model.transform(features_df).select(
        *segments.columns, (F.col("prediction") + 1).alias("route_id")
    )

"""Brute-force Python reference implementations of algorithms that cannot be expressed in SQL."""

import math
from itertools import combinations, groupby

import numpy as np


def haversine_m(a, b):
    lat_a, lon_a, lat_b, lon_b = (
        math.radians(point[name])
        for point in (a, b)
        for name in ("latitude", "longitude")
    )
    half_chord = math.hypot(
        math.sin((lat_b - lat_a) / 2),
        math.sqrt(math.cos(lat_a) * math.cos(lat_b)) * math.sin((lon_b - lon_a) / 2),
    )
    return 2 * 6371008.8 * math.asin(min(half_chord, 1.0))


def elapsed_seconds(start, end):
    return (end["ts"] - start["ts"]).total_seconds()


def speed_knots(start, end):
    return haversine_m(start, end) / elapsed_seconds(start, end) * 3600 / 1852


def point_key(row):
    return row["mmsi"], row["ts"], row["latitude"], row["longitude"]


def group_tracks(reports, by=lambda row: row["mmsi"]):
    """Deduplicate and sort the points, then group them into tracks."""
    points = sorted({point_key(row): row for row in reports}.values(), key=point_key)
    return [list(track) for _, track in groupby(points, by)]


def classify_by_anchor(reports):
    """Return each point's anchor timestamp and whether the point is accepted."""
    results = {}
    for anchor, *remaining in group_tracks(reports):
        results[point_key(anchor)] = (None, True)
        for point in remaining:
            gap_s = elapsed_seconds(anchor, point)
            accepted = gap_s > 1800 or (gap_s > 0 and speed_knots(anchor, point) <= 75)
            results[point_key(point)] = (anchor["ts"], accepted)
            anchor = point if accepted else anchor
    return results


def strands(track):
    """Assign each point to the nearest reachable strand (sub-track) or a new one, and return its ID and size."""
    subtracks = []
    for point in track:
        reachable = [
            strand
            for strand in subtracks
            if 1 <= elapsed_seconds(strand[-1], point) <= 1800
            and speed_knots(strand[-1], point) <= 75
        ]
        if reachable:
            min(
                reachable, key=lambda strand: round(haversine_m(strand[-1], point), 3)
            ).append(point)
        else:
            subtracks.append([point])
    return {
        point_key(point): (strand_id, len(strand))
        for strand_id, strand in enumerate(subtracks, start=1)
        for point in strand
    }


def components(edges):
    """Return the graph's connected components as sets of nodes."""
    groups = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            frozenset(edge.union(*overlapping))
        ]
    return set(groups)


def dbscan(points, radius_m, min_neighbours):
    """Return each point's DBSCAN type and cluster ID. Clusters are numbered in order of their first core point."""
    distances = [[round(haversine_m(a, b), 3) for b in points] for a in points]
    cores = [
        i
        for i, row in enumerate(distances)
        if sum(d <= radius_m for d in row) >= min_neighbours
    ]
    edges = [(i,) for i in cores] + [
        (a, b) for a, b in combinations(cores, 2) if distances[a][b] <= radius_m
    ]
    labels = {
        i: label
        for label, group in enumerate(sorted(components(edges), key=min), start=1)
        for i in group
    }

    def classify_point(i):
        if i in labels:
            return "core", labels[i]
        nearby_cores = [
            (distances[i][core], labels[core])
            for core in cores
            if distances[i][core] <= radius_m
        ]
        return ("border", min(nearby_cores)[1]) if nearby_cores else ("noise", None)

    return [classify_point(i) for i in range(len(points))]


def smoothing_spline(times, values, penalty):
    """Fit a cubic smoothing spline by solving Reinsch's equations with dense matrices."""
    steps = np.diff(times)
    second_difference = np.diff(
        np.diff(np.eye(len(times)), axis=0) / steps[:, None], axis=0
    )
    gram = (
        np.diag((steps[:-1] + steps[1:]) / 3)
        + np.diag(steps[1:-1] / 6, 1)
        + np.diag(steps[1:-1] / 6, -1)
    )
    curvature = np.linalg.solve(
        gram + penalty * second_difference @ second_difference.T,
        second_difference @ values,
    )
    return values - penalty * second_difference.T @ curvature


def interpolation_error_m(start, point, end):
    fraction = elapsed_seconds(start, point) / elapsed_seconds(start, end)
    delta_lon = (end["longitude"] - start["longitude"] + 180) % 360 - 180
    latitude = start["latitude"] + fraction * (end["latitude"] - start["latitude"])
    return haversine_m(
        point,
        {"latitude": latitude, "longitude": start["longitude"] + fraction * delta_lon},
    )


def simplify_track(track, tolerance_m):
    """Simplify a track with the recursive Douglas-Peucker algorithm."""
    errors = [
        interpolation_error_m(track[0], point, track[-1]) for point in track[1:-1]
    ]
    if max(errors, default=0) <= tolerance_m:
        return track[:1] + track[1:][-1:]
    split_idx = errors.index(max(errors)) + 1
    return (
        simplify_track(track[: split_idx + 1], tolerance_m)
        + simplify_track(track[split_idx:], tolerance_m)[1:]
    )


def area_under_roc(rows, label_col, score_col):
    positives, negatives = (
        np.array([row[score_col] for row in rows if row[label_col] is value])
        for value in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2

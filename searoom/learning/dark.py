"""Find probable encounters with dark (non-transmitting) vessels.

During a transmission gap, velocity is modelled as a random walk. The expected path matches the position and velocity
of the fixes at both ends of the gap, and uncertainty peaks in between. The process noise (``wander``) is estimated
from the observed tracks. The expected path is compared with other vessels' fixes wherever its uncertainty is low
enough: throughout a short gap, and at both ends of a long one. Encounters already visible in the reports are
excluded, as are echo MMSIs, which only duplicate another vessel's track.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.config import Search
from searoom.functions import motion
from searoom.functions.clock import MINUTE_S, seconds_between, time_bucket
from searoom.functions.geo import KNOT_IN_METRES_PER_SECOND, cartesian_m
from searoom.functions.projection import with_columns_once
from searoom.operators.echoes import detect_echo_mmsis
from searoom.operators.episodes import EPISODE_GAP_S
from searoom.operators.grid import within_metres
from searoom.operators.joins import (
    apply_bloom_filter,
    fits_broadcast,
    lookup_join,
    spread_out,
)
from searoom.operators.pairing import find_nearby_pairs
from searoom.operators.positions import POINT_COLUMNS, POSITION_KEY
from searoom.operators.range_joins import Axis, overlap_join
from searoom.operators.ranking import first_per_group
from searoom.operators.timeline import Timeline
from searoom.operators.tracks import is_same_segment
from searoom.workspace import propagate_size_bound, materialize

MIN_LIKELIHOOD = 0.02
# Measurement error of a fix, window length for estimating process noise, and the fallback noise if there is no data.
FIX_ERROR_M = 10.0
CALIBRATION_GAP_S = 1200
DEFAULT_PROCESS_NOISE = 0.02
# Minutes of an expected path that are aggregated into one row for the shuffle.
LEG_MINUTES = 15

_GAP_KEY = ("dark_mmsi", "t0")
_COMPONENTS = ("east", "north")
# Parameters of an expected path: start position, displacement to the end, and start and end velocities.
_CURVE_COLUMNS = {f"from_{name}": name for name in ("latitude", "longitude")} | {
    f"{name}_{component}": f"{vector}.{component}"
    for name, vector in {
        "way": "way",
        "leaving": "velocity",
        "arriving": "next_velocity",
    }.items()
    for component in _COMPONENTS
}
_AXES = ("x", "y", "z")
_HEARD = ("latitude", "longitude")
_DARK = ("dark.latitude", "dark.longitude")
# With this scale factor, the logistic function approximates the normal CDF to within 0.01.
_LOGISTIC_SCALE = 1.702


def learn_wander(fixes: DataFrame) -> float:
    """Estimate the process noise ``w``, such that the dead reckoning error after t seconds is ``w * t ** 1.5`` metres.

    The error is one standard deviation per axis. Errors are heavy-tailed, so the scale is fitted at their upper quartile.
    """
    endpoint = F.struct(*POINT_COLUMNS, "velocity")
    samples = (
        fixes.groupBy("mmsi", time_bucket("ts", CALIBRATION_GAP_S))
        .agg(F.min(endpoint).alias("first"), F.max(endpoint).alias("last"))
        .withColumn("seconds", seconds_between("first.ts", "last.ts"))
        .where(F.col("seconds") >= CALIBRATION_GAP_S / 2)
        .withColumn("made", motion.velocity_between("first.", "last."))
    )
    scaled_error = motion.vector_distance("made", "first.velocity") / F.sqrt("seconds")
    (upper_quartile,) = samples.agg(F.percentile_approx(scaled_error, 0.75)).first()
    if upper_quartile is None:
        return DEFAULT_PROCESS_NOISE
    # Two significant digits are enough, and keep the result independent of the approximate percentile's merge order.
    return float(f"{max(upper_quartile / math.sqrt(-2 * math.log(0.25)), 0.001):.2g}")


def _gap_bounds(search: Search) -> tuple[Column, Column]:
    """Return the Unix times of a fix and of the ``next`` fix, falling back to the end of the period."""
    return F.unix_seconds("ts"), F.unix_seconds(
        F.coalesce("next.ts", F.lit(search.period.end))
    )


def _find_gaps(fixes: DataFrame, search: Search) -> DataFrame:
    """Return the fixes that precede a transmission gap, with its bounds ``t0`` and ``t1`` in Unix seconds."""
    gaps = fixes.where("silence IS NOT NULL").select(
        *POSITION_KEY, "velocity", "silence.*"
    )
    return gaps.withColumns(dict(zip(("t0", "t1"), _gap_bounds(search))))


def _explode_gap_minutes(
    silences: DataFrame, wander: float, max_error_m: float
) -> DataFrame:
    """Explode each gap into one row per whole minute, with the curve parameters of the expected path."""
    curve_exprs = (f"{source} AS {name}" for name, source in _CURVE_COLUMNS.items())
    gaps = silences.withColumn("way", motion.offset_m("", "next.")).selectExpr(
        "mmsi AS dark_mmsi", "t0", "t1", *curve_exprs
    )
    # Beyond this horizon from both ends of a gap the error exceeds the limit, so those minutes are never generated.
    horizon_s = math.ceil(2 * (max_error_m / wander) ** (2 / 3))
    minute_ranges = (
        f"sequence(floor({start} / {MINUTE_S}), floor({end} / {MINUTE_S}))"
        for start, end in (
            ("t0", f"least(t1, t0 + {horizon_s})"),
            (f"greatest(t0, t1 - {horizon_s})", "t1"),
        )
    )
    gap_minutes = spread_out(gaps, *_GAP_KEY).selectExpr(
        "*", "explode(array_union({}, {})) AS minute".format(*minute_ranges)
    )
    return gap_minutes.where(f"minute * {MINUTE_S} > t0 AND minute * {MINUTE_S} < t1")


def _with_expected_positions(
    moments: DataFrame, search: Search, wander: float, max_error_m: float
) -> DataFrame:
    """Add a dark vessel's expected position ``dark``, its ``dark_velocity`` and ``error_m`` at each ``minute``.

    Drops minutes where the error exceeds ``max_error_m`` or the path implies an implausible speed.
    """
    # Cubic Hermite interpolation. If there is no next fix, u stays 0 and this reduces to dead reckoning.
    offset_template = """leaving_{0} * t * pow(1 - u, 2)
        + coalesce(way_{0} * u * u * (3 - 2 * u) - arriving_{0} * t * u * (1 - u), 0)"""
    velocity_template = """leaving_{0} * (1 - u) * (1 - 3 * u)
        + coalesce(way_{0} * 6 * u * (1 - u) / (t1 - t0) - arriving_{0} * u * (2 - 3 * u), 0) AS {0}"""
    with_elapsed = moments.selectExpr("*", f"minute * {MINUTE_S} - t0 AS t")
    with_elapsed = with_elapsed.selectExpr(
        "*", "if(way_north IS NULL, 0, t / (t1 - t0)) AS u"
    )
    estimate_columns = {
        **{
            component: F.expr(offset_template.format(component))
            for component in _COMPONENTS
        },
        "dark_velocity": F.struct(
            *(F.expr(velocity_template.format(component)) for component in _COMPONENTS)
        ),
        "error_m": F.expr(f"hypot({FIX_ERROR_M}, {wander} * pow(t * (1 - u), 1.5))"),
    }
    latitude, longitude = motion.offset_position(F.col("east"), F.col("north"), "from_")
    max_speed = search.cleaning.max_implied_knots * KNOT_IN_METRES_PER_SECOND
    is_reliable = (F.col("error_m") <= max_error_m) & (
        motion.vector_norm("dark_velocity") <= max_speed
    )
    dark_position = F.struct(latitude.alias("latitude"), longitude.alias("longitude"))
    paths = with_columns_once(
        with_columns_once(with_elapsed, estimate_columns).where(is_reliable),
        {"dark": dark_position},
    )
    return paths.drop("t", "u", *_COMPONENTS)


def _probability_within(radius_m: float, expected_m: Column, error_m: Column) -> Column:
    """Return the probability that a normally distributed passing distance is below ``radius_m`` (logistic approximation)."""
    upper, lower = (
        F.tanh(_LOGISTIC_SCALE / 2 * (expected_m + bound) / error_m)
        for bound in (radius_m, -radius_m)
    )
    return (upper - lower) / 2


def _max_expected_distance_m(radius_m: float, min_likelihood: float) -> Column:
    """Return an expected passing distance beyond which :func:`_probability_within` is below ``min_likelihood``."""
    scale_m = F.col("error_m") / _LOGISTIC_SCALE
    bound = F.sinh(radius_m / scale_m) / min_likelihood - F.cosh(radius_m / scale_m)
    # Add a margin to the exact inverse, since passing distances are planar but the proximity filter is spherical.
    inverse_m = 1.1 * scale_m * F.acosh(F.greatest(bound, F.lit(1.0)))
    return F.least(inverse_m, scale_m * -math.log(min_likelihood)) + radius_m


def _nearest_minute(ts_column: str) -> Column:
    return F.expr(f"floor(unix_seconds({ts_column}) / {MINUTE_S} + 0.5D)")


def _with_velocities(fixes: DataFrame, search: Search) -> DataFrame:
    """Return each fix with its velocity: the reported one, else one derived from adjacent fixes, else zero.

    For a fix that precedes a gap, the ``silence`` struct holds the ``next`` fix and its velocity. ``is_sighting``
    flags a vessel's first fix per minute, with timestamps rounded to the nearest minute.
    """
    rules, (t0, t1) = search.cleaning, _gap_bounds(search)

    def resolve_velocity(prefix: str, *steps: tuple[str, str]) -> Column:
        derived_velocities = (
            F.when(is_same_segment(*step, rules), motion.velocity_between(*step))
            for step in steps
        )
        return F.coalesce(
            f"{prefix}reported", *derived_velocities, motion.zero_velocity()
        )

    with_reported = fixes.withColumn("reported", motion.reported_velocity(rules))
    fixes = Timeline().with_neighbours(
        with_reported, [*POINT_COLUMNS, "reported"], reach=2
    )
    fixes = with_columns_once(
        fixes, {"velocity": resolve_velocity("", ("prev.", ""), ("", "next."))}
    )
    fixes = with_columns_once(
        fixes, {"next_velocity": resolve_velocity("next.", ("next.", "next2."))}
    )
    gap_end = F.struct(
        F.col("next").dropFields("reported").alias("next"), "next_velocity"
    )
    return fixes.select(
        *POSITION_KEY,
        "velocity",
        F.when(t1 - t0 > rules.max_gap_s, gap_end).alias("silence"),
        (~_nearest_minute("ts").eqNullSafe(_nearest_minute("prev.ts"))).alias(
            "is_sighting"
        ),
    )


def _drop_echo_vessels(fixes: DataFrame) -> DataFrame:
    """Materialize the fixes and drop echo MMSIs. The result is materialized again only if the anti join shuffles."""
    fixes = materialize(fixes)
    echo_mmsis = materialize(detect_echo_mmsis(fixes).select("mmsi"))
    filtered_fixes = lookup_join(fixes, echo_mmsis, ["mmsi"], how="left_anti")
    return (
        propagate_size_bound(filtered_fixes, fixes, 1)
        if fits_broadcast(echo_mmsis)
        else materialize(filtered_fixes)
    )


def _aggregate_legs(paths: DataFrame, search_radius_m: Column) -> DataFrame:
    """Aggregate each path to one row per ``leg``, with its curve, ``n_minutes`` and the search area's bounding box."""
    paths = with_columns_once(
        paths, {"reach_m": search_radius_m, **dict(zip(_AXES, cartesian_m(*_DARK)))}
    )
    return paths.groupBy(
        *_GAP_KEY,
        "t1",
        *_CURVE_COLUMNS,
        F.floor(F.col("minute") / LEG_MINUTES).alias("leg"),
    ).agg(
        *map(
            F.expr,
            (
                "count(*) AS n_minutes",
                "min(minute) AS first_minute",
                "max(minute) AS last_minute",
            ),
        ),
        *(F.expr(f"floor(min({axis} - reach_m)) AS low_{axis}") for axis in _AXES),
        *(F.expr(f"ceil(max({axis} + reach_m)) AS high_{axis}") for axis in _AXES),
    )


def _join_nearby_fixes(legs: DataFrame, fixes: DataFrame, cell_m: float) -> DataFrame:
    """Join each leg's curve to the sampled fixes of other vessels within a minute's travel of its bounding box."""
    sampled_fixes = fixes.where("is_sighting").select(*POSITION_KEY, "velocity")
    minute = _nearest_minute("ts")
    buffer_m = motion.vector_norm("velocity") * 1.5 * MINUTE_S
    axes = [
        Axis(
            cell_m,
            (coord - buffer_m, coord + buffer_m),
            (F.col(f"low_{axis}"), F.col(f"high_{axis}")),
        )
        for coord, axis in zip(cartesian_m(*_HEARD), _AXES)
    ]
    join_condition = minute.between(
        F.col("first_minute"), F.col("last_minute")
    ) & F.expr("mmsi != dark_mmsi")
    # Check the polar (z) axis first, as it is the cheapest to compute.
    for axis in reversed(axes):
        join_condition &= (axis.left[0] <= axis.right[1]) & (
            axis.right[0] <= axis.left[1]
        )
    joined = overlap_join(
        sampled_fixes.withColumn("leg", F.floor(minute / LEG_MINUTES)),
        legs,
        axes,
        join_condition,
        ["leg"],
    )
    return joined.select(
        *sampled_fixes.columns,
        *_GAP_KEY,
        "t1",
        *_CURVE_COLUMNS,
        minute.alias("minute"),
        buffer_m.alias("reach_m"),
    )


def _with_closest_approach(candidates: DataFrame) -> DataFrame:
    """Add the time offset ``wait_s`` and distance ``expected_distance_m`` of the closest point of approach (CPA).

    The offset is rounded to whole seconds and clamped to lie inside the gap and within a minute of ``minute``.
    """
    lead_s = f"(minute * {MINUTE_S} - unix_seconds(ts))"
    relative_motion = {
        component: F.expr(f"apart.{component} + velocity.{component} * {lead_s}")
        for component in _COMPONENTS
    }
    relative_motion |= {
        f"d_{component}": F.expr(f"velocity.{component} - dark_velocity.{component}")
        for component in _COMPONENTS
    }
    time_to_cpa_s = "-(east * d_east + north * d_north) / (d_east * d_east + d_north * d_north + 1e-9)"
    min_offset_s = f"greatest(-{MINUTE_S}, t0 + 1 - minute * {MINUTE_S})"
    max_offset_s = f"least({MINUTE_S}, t1 - 1 - minute * {MINUTE_S})"
    return (
        with_columns_once(
            candidates.withColumn("apart", motion.offset_m("dark.", "")),
            relative_motion,
        )
        .withColumn(
            "wait_s",
            F.expr(
                f"greatest({min_offset_s}, least({max_offset_s}, floor({time_to_cpa_s} + 0.5)))"
            ),
        )
        .withColumn(
            "expected_distance_m",
            F.expr("hypot(east + d_east * wait_s, north + d_north * wait_s)"),
        )
    )


def _filter_unobserved_passes(
    passes: DataFrame, fixes: DataFrame, search: Search
) -> DataFrame:
    """Drop passes that would only extend an episode already observed in the two vessels' fixes."""
    bucket_template = f"floor({{}} / {EPISODE_GAP_S})"
    join_keys = ["dark_mmsi", "other_mmsi", "slot"]
    points = propagate_size_bound(fixes.select(*POSITION_KEY), fixes, 1)
    observed_pairs = materialize(
        find_nearby_pairs(
            points, search.thresholds.radius_m, search.thresholds.tolerance_s
        )
        .withColumn("seen", F.unix_seconds(F.least("ts_a", "ts_b")))
        .selectExpr(
            "seen",
            "stack(2, mmsi_a, mmsi_b, mmsi_b, mmsi_a) AS (dark_mmsi, other_mmsi)",
        )
        .selectExpr(
            "*",
            "explode(sequence({0} - 1, {0} + 1)) AS slot".format(
                bucket_template.format("seen")
            ),
        )
        .distinct()
    )
    within_episode_gap = F.abs(F.col("second") - F.col("seen")) <= EPISODE_GAP_S
    bucketed = materialize(
        passes.withColumn("slot", F.expr(bucket_template.format("second")))
    )
    if fits_broadcast(observed_pairs):
        return lookup_join(
            bucketed, observed_pairs, join_keys, within_episode_gap, "left_anti"
        )
    candidates, unmatched = (
        apply_bloom_filter(bucketed, observed_pairs, join_keys, how)
        for how in ("left_semi", "left_anti")
    )
    return lookup_join(
        candidates, observed_pairs, join_keys, within_episode_gap, "left_anti"
    ).unionByName(unmatched)


def find_dark_encounters(
    fixes: DataFrame, search: Search, min_likelihood: float = MIN_LIKELIHOOD
) -> DataFrame:
    """Return the ``likelihood``, time and position of a pass within the encounter radius, per gap and other vessel.

    The position is the dark vessel's at ``likely_ts``. A gap in which no vessel reaches ``min_likelihood`` yields one
    row with a null ``other_mmsi``. ``unexamined_minutes`` counts the minutes of the gap that could not be evaluated:
    the path is too uncertain for even a vessel exactly on it to reach that likelihood, or its speed is implausible.
    """
    radius_m = search.thresholds.radius_m
    fixes = _drop_echo_vessels(_with_velocities(fixes, search))
    gaps = _find_gaps(fixes, search)
    max_error_m = _LOGISTIC_SCALE / 2 * radius_m / min_likelihood
    process_noise = learn_wander(fixes)
    interpolate = partial(
        _with_expected_positions,
        search=search,
        wander=process_noise,
        max_error_m=max_error_m,
    )
    search_radius_m = motion.vector_norm(
        "dark_velocity"
    ) * MINUTE_S + _max_expected_distance_m(radius_m, min_likelihood)

    # Shuffle each path as a few legs, then recompute positions only for the minutes with another vessel nearby.
    legs = materialize(
        _aggregate_legs(
            interpolate(_explode_gap_minutes(gaps, process_noise, max_error_m)),
            search_radius_m,
        )
    )
    candidates = interpolate(
        _join_nearby_fixes(legs, fixes, cell_m=6 * max(max_error_m, 1000.0))
    )
    passes = _with_closest_approach(
        candidates.where(
            within_metres(_HEARD, _DARK, F.col("reach_m") + search_radius_m)
        )
    )
    likelihood = _probability_within(
        radius_m, F.col("expected_distance_m"), F.col("error_m")
    )
    estimate_columns = ("expected_distance_m", "error_m", "likelihood")
    latitude, longitude = motion.offset_position(
        *(F.expr(f"dark_velocity.{component} * wait_s") for component in _COMPONENTS)
    )
    likely_passes = (
        with_columns_once(passes, {"likelihood": likelihood})
        .where(F.col("likelihood") >= min_likelihood)
        .selectExpr(
            *_GAP_KEY,
            "mmsi AS other_mmsi",
            "minute",
            "wait_s",
            "dark.*",
            "dark_velocity",
            *estimate_columns,
        )
        .withColumns(
            {
                "second": F.expr(f"minute * {MINUTE_S} + wait_s"),
                "latitude": latitude,
                "longitude": longitude,
            }
        )
    )
    sort_order = [F.desc("likelihood"), "second", "minute"]
    top_passes = first_per_group(
        _filter_unobserved_passes(likely_passes, fixes, search),
        [*_GAP_KEY, "other_mmsi"],
        sort_order,
    )
    return (
        gaps.selectExpr(
            "mmsi AS dark_mmsi", "t0", "t1", "ts AS gap_start", "next.ts AS gap_end"
        )
        .join(
            legs.groupBy(*_GAP_KEY).agg(F.sum("n_minutes").alias("count")),
            list(_GAP_KEY),
            "left",
        )
        .join(top_passes, list(_GAP_KEY), "left")
        .selectExpr(
            "dark_mmsi",
            "gap_start",
            "gap_end",
            "other_mmsi",
            "timestamp_seconds(second) AS likely_ts",
            "latitude",
            "longitude",
            *estimate_columns,
            f"ceil(t1 / {MINUTE_S}) - floor(t0 / {MINUTE_S}) - 1 - coalesce(count, 0) AS unexamined_minutes",
        )
    )

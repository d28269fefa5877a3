"""Jobs that analyze all encounters, not just the closest: episodes, their context and encounter networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searoom.config import DEFAULT_SEARCH, Search
from searoom.operators import (
    approach,
    cleaning,
    density,
    evidence,
    hulls,
    neighbours,
    networks,
    shortlists,
    support,
    tracks,
    zones,
)
from searoom.operators.encounters import ENCOUNTER_KEY, RANKING_TIEBREAKERS
from searoom.operators.episodes import EPISODE_COLUMNS, EPISODE_KEY
from searoom.operators.positions import POSITION_KEY
from searoom.plans.stages import PipelineStages


def _get_encounters_with_support(stages: PipelineStages) -> DataFrame:
    points = stages.stored_moving("sog")
    pairs = stages.pairs(points).select("separation_m", *RANKING_TIEBREAKERS)
    return support.encounter_support(pairs, points, stages.search.thresholds)


def supported_encounters(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return all encounters with enough track support for both vessels, not just the ranked candidates."""
    supported = _get_encounters_with_support(
        PipelineStages(spark, data_dir, search)
    ).where("supported")
    return supported.select(
        *ENCOUNTER_KEY,
        "event_timestamp",
        "time_gap_seconds",
        "separation_m",
        *support.SUPPORT_COLUMNS,
    )


def daily_closest_events(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return the closest supported encounter per UTC day, with daily totals."""
    return shortlists.daily_closest_events(
        _get_encounters_with_support(PipelineStages(spark, data_dir, search))
    )


def closest_vessel_pairs(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Rank the closest vessel pairs, deduplicated by pair so that one long episode cannot dominate the ranking."""
    supported = _get_encounters_with_support(
        PipelineStages(spark, data_dir, search)
    ).where("supported")
    return shortlists.closest_vessel_pairs(supported, search.thresholds.max_candidates)


def worldwide_encounters(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Find encounters without an area filter, including across the antimeridian and near the poles."""
    stages = PipelineStages(spark, data_dir, search)
    points = cleaning.extract_moving_points(
        stages.valid(*cleaning.RULE_INPUT_COLUMNS), search.cleaning
    ).select(*POSITION_KEY)
    return stages.pairs(points).select(
        *ENCOUNTER_KEY,
        "time_gap_seconds",
        "separation_m",
        "event_latitude",
        "event_longitude",
    )


def encounter_episodes(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return one row per episode between two vessels, with its duration and closest encounter."""
    return PipelineStages(spark, data_dir, search).episodes().select(*EPISODE_COLUMNS)


def open_water_encounters(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Rank episodes, excluding those in harbours or anchorages and those involving service craft."""
    stages = PipelineStages(spark, data_dir, search)
    points = stages.stored_moving("sog")
    return shortlists.open_water_encounters(
        stages.episodes(points),
        points,
        stages.directory(),
        stages.table("sea_zones"),
        search.thresholds,
    )


def closest_approach(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Compute the closest point of approach (CPA) of vessels, including passes that occur between reports."""
    return approach.closest_approach(
        PipelineStages(spark, data_dir, search).moving(), search.thresholds.radius_m
    )


def collision_course_warnings(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """For each minute, find nearby vessels projected to have an encounter within ten minutes if neither gives way."""
    points = PipelineStages(spark, data_dir, search).moving("sog", "cog")
    return approach.collision_course_warnings(
        points, search.area, search.thresholds.radius_m
    )


def nearest_vessel(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Find the nearest other vessel within 500 m of each moving point, as a baseline for passing distances."""
    return neighbours.nearest_vessel(
        PipelineStages(spark, data_dir, search).moving(), search.thresholds.tolerance_s
    )


def hull_clearance(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Compute the hull-to-hull distance for each encounter, using vessel dimensions as of the encounter time."""
    stages = PipelineStages(spark, data_dir, search)
    pairs = stages.pairs(stages.moving("cog", "heading"))
    return hulls.compute_hull_clearance(
        pairs, stages.table("static_reports"), search.area
    )


def encounter_geometry(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Classify each episode as head-on, crossing or same-direction, and compute the relative speed."""
    episodes = PipelineStages(spark, data_dir, search).episodes_with_motion()
    return evidence.with_geometry(episodes).select(
        *EPISODE_KEY, "course_diff_deg", "situation", "relative_speed_kn"
    )


def give_way_roles(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Identify each episode's give-way vessel under the steering rules, as a starting point for investigation."""
    return evidence.assign_give_way_roles(
        PipelineStages(spark, data_dir, search).episodes_with_motion()
    )


def encounter_reactions(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Check whether each vessel slowed or turned after an episode, which may indicate impact or evasive action."""
    stages = PipelineStages(spark, data_dir, search)
    return evidence.encounter_reactions(
        stages.episodes(),
        stages.fixes("sog", "cog"),
        search.cleaning,
        search.thresholds.window_s,
    )


def silence_after_encounter(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Find reporting gaps right after an episode, which may indicate collisions the support check would reject."""
    stages = PipelineStages(spark, data_dir, search)
    return evidence.silence_after_encounter(stages.episodes(), stages.gaps())


def encounter_witnesses(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Find the three other vessels nearest to each episode, as potential witnesses or responders."""
    stages = PipelineStages(spark, data_dir, search)
    return neighbours.encounter_witnesses(stages.episodes(), stages.fixes())


def incident_corroboration(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Match reported collisions and near misses to episodes. Unmatched incidents show what the search missed."""
    stages = PipelineStages(spark, data_dir, search)
    return evidence.incident_corroboration(
        stages.table("incident_reports"), stages.episodes()
    )


def open_water_rendezvous(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Find vessels that stopped together outside harbours, which the moving-vessel search cannot detect."""
    stages = PipelineStages(spark, data_dir, search)
    stops = tracks.vessel_stops(stages.segmented("sog"), search.cleaning)
    return neighbours.find_rendezvous(
        zones.filter_outside_zones(
            stops, zones.filter_zones_by_kind(stages.table("sea_zones"), "harbour")
        )
    )


def encounter_groups(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Find connected components of the vessel encounter graph, such as fleets and craft that work together."""
    stages = PipelineStages(spark, data_dir, search)
    return networks.find_encounter_groups(stages.pairs(stages.moving()))


def multi_vessel_situations(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Group concurrent episodes that share vessels into situations involving three or more vessels."""
    return networks.find_multi_vessel_situations(
        encounter_episodes(spark, data_dir, search)
    )


def hotspot_clusters(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Cluster episode locations by density to find hotspots of arbitrary shape."""
    locations = encounter_episodes(spark, data_dir, search).select(
        *EPISODE_KEY, "latitude", "longitude"
    )
    clustered = density.with_density_clusters(
        locations, ["start_ts", "mmsi_a", "mmsi_b"], radius_m=1000.0, min_neighbours=5
    )
    return clustered.select(*EPISODE_KEY, "member_kind", "cluster_id")

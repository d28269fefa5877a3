"""Find and rank encounters: pairs of points from two different vessels that are close in both space and time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.config import Thresholds
from searoom.functions.geo import middle_longitude, round_to_millimetre
from searoom.operators.pairing import VESSEL_PAIR_KEY, find_nearby_pairs
from searoom.operators.ranking import top_n

ENCOUNTER_KEY = (*VESSEL_PAIR_KEY, "ts_a", "ts_b")
ENCOUNTER_SCHEMA = """mmsi_a BIGINT, name_a STRING, mmsi_b BIGINT, name_b STRING, event_timestamp TIMESTAMP,
    event_latitude DOUBLE, event_longitude DOUBLE, ts_a TIMESTAMP, ts_b TIMESTAMP, time_gap_seconds BIGINT,
    separation_m DOUBLE, lat_a DOUBLE, lon_a DOUBLE, lat_b DOUBLE, lon_b DOUBLE, sog_a DOUBLE, sog_b DOUBLE,
    cog_a DOUBLE, cog_b DOUBLE"""
ENCOUNTER_COLUMNS = tuple(field.split()[0] for field in ENCOUNTER_SCHEMA.split(","))
# Non-key point columns needed to build ``ENCOUNTER_COLUMNS``.
ENCOUNTER_DETAILS = ("vessel_name", "sog", "cog")
# Columns that identify an encounter in a report.
SUMMARY_COLUMNS = (
    *VESSEL_PAIR_KEY,
    "event_timestamp",
    "time_gap_seconds",
    "separation_m",
)
# Tiebreakers for encounters with equal separation. Together they are unique per encounter.
RANKING_TIEBREAKERS = ("time_gap_seconds", "event_timestamp", *ENCOUNTER_KEY)


def encounter_pairs(
    points: DataFrame, thresholds: Thresholds, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per encounter, with the event at the midpoint of the two points and the earlier timestamp.

    All input columns are retained under their side-suffixed names.
    """
    return find_nearby_pairs(
        points, thresholds.radius_m, thresholds.tolerance_s, by
    ).withColumns(
        {
            "event_timestamp": F.least("ts_a", "ts_b"),
            "event_latitude": F.expr("(lat_a + lat_b) / 2"),
            "event_longitude": middle_longitude("lon_a", "lon_b"),
        }
    )


def ranking_order() -> list[Column | str]:
    """Return the sort keys for ranking: ascending separation rounded to the millimetre, then the tiebreakers."""
    return [round_to_millimetre(F.col("separation_m")), *RANKING_TIEBREAKERS]


def ranking_struct(*columns: str) -> Column:
    """Build a struct that sorts in ranking order, so ``min`` selects the top-ranked encounter in a group.

    The struct includes the fields in ``RANKING_TIEBREAKERS`` and ``columns``.
    """
    separation, *tiebreakers = ranking_order()
    return F.struct(
        separation.alias("closeness"),
        *tiebreakers,
        *(column for column in columns if column not in RANKING_TIEBREAKERS),
    )


def rank_encounters(pairs: DataFrame, limit: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``limit`` encounters (the candidates), with their rank as ``candidate_id``."""
    return top_n(pairs, limit, ranking_order(), "candidate_id", by)

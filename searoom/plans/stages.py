"""Shared pipeline stages that build intermediate DataFrames from the input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from searoom.config import Search
from searoom.operators import cleaning, encounters, episodes, positions, tracks, vessels
from searoom.operators.evidence import MOTION_COLUMNS
from searoom.operators.joins import lookup_join
from searoom.operators.positions import POSITION_KEY, REPORT_COLUMNS
from searoom.operators.timeline import BLOCK_COLUMN
from searoom.sources.tables import read_table
from searoom.workspace import materialize


@dataclass(frozen=True)
class PipelineStages:
    """Stages that transform the raw feed into episodes and tracks.

    ``columns`` lists the columns a job needs in addition to MMSI, timestamp and position. All other columns are
    pruned, so they are neither read nor shuffled.
    """

    spark: SparkSession
    data_dir: str
    search: Search

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_table(self.spark, self.data_dir, name)

    def reports(self, *columns: str) -> DataFrame:
        """Read the raw AIS reports."""
        return positions.prune_report_columns(
            self.table("ais_reports").select(*REPORT_COLUMNS), *columns
        )

    def valid(self, *columns: str) -> DataFrame:
        """Return the period's reports with an MMSI and valid coordinates, without area filtering."""
        return positions.valid_positions(self.reports(*columns), self.search.period)

    def in_area(self, *columns: str) -> DataFrame:
        """Return the valid reports inside the search area."""
        return positions.filter_search_positions(self.reports(*columns), self.search)

    def diagnosed(self, *columns: str) -> DataFrame:
        """Return the area's deduplicated points, with diagnostics relative to the vessel's previous point."""
        return cleaning.track_diagnostics(self.in_area(*columns))

    def moving(self, *columns: str) -> DataFrame:
        """Return the moving points that pass the cleaning rules."""
        points = cleaning.extract_moving_points(
            self.in_area(*cleaning.RULE_INPUT_COLUMNS, *columns), self.search.cleaning
        )
        return points.select(*dict.fromkeys((*POSITION_KEY, *columns)))

    def stored_moving(self, *columns: str) -> DataFrame:
        """Materialize the moving points for jobs that read them more than once."""
        return materialize(self.moving(*columns))

    def pairs(self, points: DataFrame) -> DataFrame:
        """Find all encounter pairs in ``points``."""
        return encounters.encounter_pairs(points, self.search.thresholds)

    def candidates(self, points: DataFrame) -> DataFrame:
        """Return the top-ranked encounters in ``points``."""
        return encounters.rank_encounters(
            self.pairs(points), self.search.thresholds.max_candidates
        )

    def episodes(self, points: DataFrame | None = None) -> DataFrame:
        """Build encounter episodes from ``points``, which defaults to the moving points."""
        return episodes.encounter_episodes(
            self.pairs(self.moving() if points is None else points)
        )

    def episodes_with_motion(self) -> DataFrame:
        """Build episodes that include both vessels' speed and course at the closest encounter."""
        return episodes.encounter_episodes(
            self.pairs(self.moving("sog", "cog")), MOTION_COLUMNS
        )

    def fixes(self, *columns: str, of: DataFrame | None = None) -> DataFrame:
        """Return track fixes for all vessels, or only for the MMSIs in ``of`` if given.

        The result includes ``BLOCK_COLUMN`` so that downstream window functions over the track avoid a shuffle.
        """
        valid_reports = self.valid(*columns)
        if of is not None:
            valid_reports = lookup_join(
                valid_reports, of.select("mmsi").distinct(), ["mmsi"], how="left_semi"
            )
        return tracks.track_fixes(valid_reports, self.search.cleaning).select(
            *POSITION_KEY, *columns, BLOCK_COLUMN
        )

    def segmented(self, *columns: str) -> DataFrame:
        """Return the fixes labelled with their track segment."""
        return tracks.with_segments(self.fixes(*columns), self.search.cleaning)

    def gaps(self) -> DataFrame:
        """Return the reporting gaps of all vessels."""
        return tracks.reporting_gaps(
            self.valid(), self.search.period, self.search.cleaning.max_gap_s
        )

    def directory(self) -> DataFrame:
        """Build a lookup table with one name and type per vessel."""
        return vessels.vessel_directory(self.valid("vessel_name", "ship_type"))

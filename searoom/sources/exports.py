"""Export search results to files. Each export overwrites the output of any previous run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from searoom.operators.encounters import ENCOUNTER_COLUMNS
from searoom.operators.support import summarize_events
from searoom.operators.trajectories import TRAJECTORY_COLUMNS
from searoom.sources.folders import Folder
from searoom.workspace import materialize, get_metric

log = logging.getLogger(__name__)

# Subfolders of the output folder.
STAGE_COUNTS = "stage_counts"
CANDIDATES = "candidates"
CANDIDATE_TRAJECTORIES = "candidate_trajectories"
EVENT_SUMMARY = "event_summary"
EVENT_TRAJECTORY = "event_trajectory"
EVENT_CHART = "event_chart"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class EmptyTrajectoryError(RuntimeError):
    """Raised when the selected event has no track points."""


def write_csv(df: DataFrame, output_dir: str, name: str) -> None:
    """Write a CSV folder with a header and one file per partition of ``df``."""
    path = Folder(df.sparkSession, output_dir) / name
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    log.info("wrote %s", path)


def write_candidates(candidates: DataFrame, output_dir: str) -> None:
    """Write the ranked candidates, best first, to a single file."""
    sorted_df = materialize(candidates).coalesce(1).sortWithinPartitions("candidate_id")
    write_csv(sorted_df.select(*ENCOUNTER_COLUMNS), output_dir, CANDIDATES)


class EventExports:
    """Writes the outputs for the selected event, given as a DataFrame with at most one row.

    If there is no event, no new outputs are created and existing ones are overwritten with empty results.
    """

    def __init__(self, event: DataFrame, output_dir: str) -> None:
        self._event = materialize(event)
        self._output = Folder(event.sparkSession, output_dir)
        self.found = get_metric(self._event, "rows") > 0
        if not self.found:
            log.warning(
                "no candidate has enough track support, so no event is selected"
            )

    def _is_due(self, name: str) -> bool:
        return self.found or self._output.exists(name)

    def write_summary(self) -> None:
        """Write the event as one line of JSON."""
        if self._is_due(EVENT_SUMMARY):
            summarize_events(self._event).coalesce(1).write.mode("overwrite").json(
                self._output / EVENT_SUMMARY
            )

    def write_trajectory(self, trajectory: DataFrame) -> None:
        """Write both vessels' tracks to a single file. The output has at most two points per second of the window."""
        trajectory = materialize(trajectory)
        if self.found and not get_metric(trajectory, "rows"):
            raise EmptyTrajectoryError(
                "the selected event has no track points around it"
            )
        if self._is_due(EVENT_TRAJECTORY):
            sorted_df = (
                trajectory.select(*TRAJECTORY_COLUMNS)
                .coalesce(1)
                .sortWithinPartitions("mmsi", "ts")
            )
            write_csv(sorted_df, self._output.path, EVENT_TRAJECTORY)

    def write_chart(self, chart: DataFrame) -> None:
        """Write the ``svg`` column of the event's chart as ``chart.svg``."""
        if self._is_due(EVENT_CHART):
            chart.select("svg").repartition(1).write.mode("overwrite").text(
                self._output / EVENT_CHART, "none"
            )
        if self.found:
            (part_file,) = (
                name
                for name in self._output.names(EVENT_CHART)
                if name.startswith("part-")
            )
            self._output.move_in(
                self._output / f"{EVENT_CHART}/{part_file}", f"{EVENT_CHART}/chart.svg"
            )

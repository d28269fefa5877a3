"""History of each vessel's name and dimensions, maintained from its AIS static reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searoom.functions.clock import DAY_S, to_utc_date
from searoom.functions.text import clean_name
from searoom.operators.joins import lookup_join
from searoom.operators.ranking import first_per_group
from searoom.operators.timeline import Timeline
from searoom.stores.segments import SegmentedTable
from searoom.stores.table import PartitionedTable, partition_by_day
from searoom.workspace import materialize, get_metric

TRACKED_ATTRIBUTES = ("vessel_name", "length_m", "width_m")
_TRACKED_ATTRIBUTES_SCHEMA = "vessel_name STRING, length_m INT, width_m INT"


def _hull_dimension_m(offset_field: str, opposite_offset_field: str) -> Column:
    dimension_m = F.try_add(f"hull.{offset_field}", f"hull.{opposite_offset_field}")
    return F.when(dimension_m > 0, dimension_m)


def _deduplicate_per_second(reports: DataFrame) -> DataFrame:
    return first_per_group(reports, ["mmsi", "ts"], [F.desc("message_id")])


def clean_static_reports(static_reports: DataFrame) -> DataFrame:
    """Deduplicate static reports per vessel and second, clean vessel names and derive hull dimensions."""
    return _deduplicate_per_second(static_reports.dropna(subset=["mmsi", "ts"])).select(
        "message_id",
        "mmsi",
        "ts",
        clean_name("vessel_name").alias("vessel_name"),
        _hull_dimension_m("to_bow", "to_stern").alias("length_m"),
        _hull_dimension_m("to_port", "to_starboard").alias("width_m"),
    )


def build_scd_versions(reports: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row for each period in which a vessel's tracked attributes are unchanged."""
    timeline = Timeline(block_s=DAY_S)
    changes = (
        timeline.with_neighbours(_deduplicate_per_second(reports), TRACKED_ATTRIBUTES)
        .where(~F.col("prev").eqNullSafe(F.struct(*TRACKED_ATTRIBUTES)))
        .select("mmsi", "ts", *TRACKED_ATTRIBUTES)
    )
    return timeline.with_neighbours(materialize(changes), ["ts"]).selectExpr(
        "mmsi", "ts AS valid_from", "next.ts AS valid_to", *TRACKED_ATTRIBUTES
    )


def _filter_latest_segment(history: DataFrame) -> DataFrame:
    segment_rank = F.rank().over(Window.partitionBy("mmsi").orderBy(F.desc("segment")))
    return history.withColumn("_age", segment_rank).where("_age = 1").drop("_age")


class VesselHistory:
    """A Type 2 slowly changing dimension under ``path``: versions in ``history``, source reports in ``statements``.

    The source reports are retained because a late-arriving report can split a version, and the second half then
    starts at a report that no longer appears in the history.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        report_schema = f"message_id BIGINT, mmsi BIGINT, ts TIMESTAMP, {_TRACKED_ATTRIBUTES_SCHEMA}"
        version_schema = f"mmsi BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP, {_TRACKED_ATTRIBUTES_SCHEMA}"
        self._statements = PartitionedTable(
            spark, f"{path}/statements", report_schema, partition_by_day()
        )
        self._history = SegmentedTable(
            spark, f"{path}/history", version_schema, _filter_latest_segment
        )

    def read(self) -> DataFrame:
        """Read the stored versions."""
        return self._history.read()

    def merge(self, static_reports: DataFrame) -> None:
        """Append new reports and rebuild the version history of the vessels in this batch.

        Only source reports on or after the batch's earliest day are read. Earlier history cannot have changed, so
        each earlier version is used in place of its source reports.
        """
        batch = materialize(
            clean_static_reports(static_reports), first_second="min(unix_seconds(ts))"
        )
        if not get_metric(batch, "rows"):
            return
        start_day = F.date_from_unix_date(
            F.lit(get_metric(batch, "first_second") // DAY_S)
        )
        self._statements.append(
            batch.join(
                self._statements.since(start_day),
                ["message_id", "mmsi", "ts"],
                "left_anti",
            )
        )
        prior_versions = (
            self.read()
            .where(to_utc_date("valid_from") < start_day)
            .selectExpr("mmsi", "valid_from AS ts", *TRACKED_ATTRIBUTES)
        )
        combined = self._statements.since(start_day).unionByName(
            prior_versions, allowMissingColumns=True
        )
        self._history.add(
            build_scd_versions(
                lookup_join(
                    combined, batch.select("mmsi").distinct(), ["mmsi"], how="left_semi"
                )
            )
        )

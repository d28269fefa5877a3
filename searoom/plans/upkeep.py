"""Jobs that incrementally update stored tables, processing the input tables in batches by arrival time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searoom.config import DEFAULT_SEARCH, Search, utc_midnight
from searoom.functions.clock import seconds_between
from searoom.operators.encounters import ENCOUNTER_KEY
from searoom.operators.positions import valid_positions
from searoom.sources.tables import read_table
from searoom.stores.encounters import EncounterStore
from searoom.stores.positions import PositionStore
from searoom.stores.vessel_history import VesselHistory
from searoom.streaming.feed import MAX_DELAY_S
from searoom.workspace import new_output_folder

# Each cutoff is the arrival time at which a new batch starts.
POSITION_BATCH_CUTOFFS = tuple(utc_midnight(2021, 12, day) for day in (8, 15, 22, 29))
STATIC_BATCH_CUTOFFS = tuple(utc_midnight(2021, 12, day) for day in (11, 21))


def iter_arrival_batches(
    rows: DataFrame, cuts: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Yield batches in arrival order, splitting ``rows`` on ``received_at`` at each cutoff in ``cuts``."""
    for cutoff in sorted(cuts):
        yield rows.where(F.col("received_at") < F.lit(cutoff))
        rows = rows.where(F.col("received_at") >= F.lit(cutoff))
    yield rows


def late_report_merge(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = POSITION_BATCH_CUTOFFS,
) -> DataFrame:
    """Merge valid reports, including late arrivals and duplicates, into a deduplicated table and return it."""
    store = PositionStore(
        spark, f"{output_dir or new_output_folder(spark, 'upkeep')}/positions"
    )
    for batch in iter_arrival_batches(
        valid_positions(read_table(spark, data_dir, "ais_reports"), search.period), cuts
    ):
        store.merge(batch)
    return store.read()


def encounter_refresh(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Store encounters from on-time reports, update them with late-arriving reports, and return the changes."""
    reports = read_table(spark, data_dir, "ais_reports")
    is_late = seconds_between("ts", "received_at") > MAX_DELAY_S
    store = EncounterStore(
        spark, f"{output_dir or new_output_folder(spark, 'upkeep')}/encounters", search
    )
    store.fill(reports.where(~is_late))
    changes = store.changes(reports, reports.where(is_late))
    store.apply(changes)
    return changes.selectExpr(
        *ENCOUNTER_KEY,
        "change_kind",
        "before.separation_m AS separation_before_m",
        "after.separation_m AS separation_after_m",
    )


def vessel_history_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = STATIC_BATCH_CUTOFFS,
) -> DataFrame:
    """Merge static reports into a history table of vessel names and dimensions and return it."""
    history = VesselHistory(spark, output_dir or new_output_folder(spark, "upkeep"))
    for batch in iter_arrival_batches(
        read_table(spark, data_dir, "static_reports"), cuts
    ):
        history.merge(batch)
    return history.read()

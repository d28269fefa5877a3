"""Input tables, stored as Parquet files or folders named ``<table>.parquet`` in a single data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # AIS position feed, one row per received message.
    "ais_reports": """
        mmsi BIGINT, ts TIMESTAMP, latitude DOUBLE, longitude DOUBLE, nav_status STRING, sog DOUBLE, cog DOUBLE,
        heading DOUBLE, vessel_name STRING, ship_type STRING, received_at TIMESTAMP""",
    # A CSV archive packed into two tables: file metadata and data lines.
    "ais_files": "file_id BIGINT, file_path STRING, header_line STRING, delivered_at TIMESTAMP",
    "ais_lines": "line_id BIGINT, file_id BIGINT, line_text STRING",
    # AIS static data: self-reported vessel names and hull dimensions.
    "static_reports": """
        message_id BIGINT, mmsi BIGINT, ts TIMESTAMP, vessel_name STRING,
        hull STRUCT<to_bow: INT, to_stern: INT, to_port: INT, to_starboard: INT>, received_at TIMESTAMP""",
    # Incident reports from external sources.
    "incident_reports": """
        incident_id BIGINT, occurred_at TIMESTAMP, mmsi_1 BIGINT, mmsi_2 BIGINT, latitude DOUBLE, longitude DOUBLE,
        incident_kind STRING""",
    # Analyst labels for individual position fixes.
    "fix_reviews": "review_id BIGINT, mmsi BIGINT, ts TIMESTAMP, latitude DOUBLE, longitude DOUBLE, is_faulty BOOLEAN",
    # Investigator requests for a vessel's track in a time window around an event.
    "track_requests": "request_id BIGINT, mmsi BIGINT, event_ts TIMESTAMP, window_minutes INT",
    # Circular search areas and their time ranges.
    "search_areas": """
        area_id BIGINT, center_lat DOUBLE, center_lon DOUBLE, radius_nm DOUBLE, start_ts TIMESTAMP, end_ts TIMESTAMP""",
    # Sets of thresholds to compare.
    "search_settings": """
        setting_id BIGINT, radius_m DOUBLE, tolerance_s INT, max_candidates INT, window_minutes INT, min_points INT,
        min_before INT, min_after INT""",
    # Charted zones and their polygon vertices.
    "sea_zones": "zone_id BIGINT, zone_kind STRING, outline ARRAY<STRUCT<latitude: DOUBLE, longitude: DOUBLE>>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` with only the columns that the jobs use."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")

"""Builders for small synthetic AIS datasets. Positions are offsets in metres from the centre of the default area."""

import math
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searoom.config import utc_midnight
from searoom.sources.tables import SCHEMAS

# Second 0 falls on midnight, so it is also a block, slot and day boundary.
MIDNIGHT = utc_midnight(2021, 12, 10)
CENTRE = (55.225, 14.245)
METRES_PER_DEGREE = math.radians(6371008.8)
KNOT = 1852 / 3600
NAN = float("nan")


def timestamp_at(second):
    return MIDNIGHT + timedelta(seconds=second)


def seconds_since_midnight(timestamp):
    return round((timestamp - MIDNIGHT).total_seconds())


def offset_position(east=0.0, north=0.0, origin=CENTRE):
    latitude = origin[0] + north / METRES_PER_DEGREE
    longitude = origin[1] + east / METRES_PER_DEGREE / math.cos(math.radians(origin[0]))
    return {"latitude": latitude, "longitude": (longitude + 180) % 360 - 180}


def make_report(mmsi, second, east=0.0, north=0.0, origin=CENTRE, delay=1, **fields):
    """Build an AIS report for a vessel under way."""
    defaults = {
        "mmsi": mmsi,
        "ts": timestamp_at(second),
        "received_at": timestamp_at(second + delay),
        "sog": 10.0,
        "cog": 90.0,
    }
    return (
        defaults
        | {"nav_status": "Under way using engine"}
        | offset_position(east, north, origin)
        | fields
    )


def make_straight_track(
    mmsi, seconds, waypoint=(0.0, 0.0), velocity=(5.0, 0.0), when=0, **fields
):
    """Build reports for a vessel that passes ``waypoint`` at second ``when`` with constant ``velocity`` (m/s)."""
    report_fields = {
        "sog": math.hypot(*velocity) / KNOT,
        "cog": math.degrees(math.atan2(*velocity)) % 360,
    } | fields
    return [
        make_report(
            mmsi,
            second,
            *(
                start + speed * (second - when)
                for start, speed in zip(waypoint, velocity)
            ),
            **report_fields,
        )
        for second in seconds
    ]


def make_random_track(
    mmsi, count, seed, origin=CENTRE, start=0, steps=(1, 2, 10, 30), noise_m=3.0
):
    """Build reports for a vessel with random course changes and Gaussian position noise."""
    rng = random.Random(seed)
    second = start
    east = 0.0
    north = 0.0
    course = rng.uniform(0, math.tau)
    reports = []
    for _ in range(count):
        reports.append(
            make_report(
                mmsi,
                second,
                east + rng.gauss(0, noise_m),
                north + rng.gauss(0, noise_m),
                origin,
            )
        )
        step = rng.choice(steps)
        course += rng.gauss(0, 0.2)
        second = second + step
        east = east + 4 * step * math.sin(course)
        north = north + 4 * step * math.cos(course)
    return reports


def to_arrow_table(rows, schema):
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def create_df(spark, rows, schema=SCHEMAS["ais_reports"]):
    """Create a DataFrame from dicts or tuples. Missing fields become null."""
    names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        to_arrow_table(
            [r if isinstance(r, dict) else dict(zip(names, r)) for r in rows], schema
        )
    )


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that increments on every row read."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_read():
        read_counter.add(1)
        return True

    return df.where(F.udf(count_read, "boolean").asNondeterministic()()), read_counter


def collect_rows(df):
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def write_tables(data_dir, **tables):
    """Write all tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_tables(data_dir):
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def inject_dirty_data(tables):
    """Return the tables with nulls, duplicate rows, conflicting keys and extreme values injected."""
    rng = random.Random(5)

    def inject_nulls(rows, *columns):
        return [
            row | {rng.choice(columns): None} if rng.random() < 0.05 else row
            for row in rows
        ]

    reports = tables["ais_reports"]
    reports = inject_nulls(
        reports, *(column for column in reports[0] if column != "received_at")
    )
    reports += rng.sample(reports, 300)
    reports += [
        row | {"sog": rng.choice([NAN, None, 0.0, 3.0])}
        for row in rng.sample(reports, 300)
    ]
    # Keep this sample small so these uncorroborated zero-distance encounters don't displace the real candidates.
    reports += [row | {"mmsi": 0} for row in rng.sample(reports, 40)]
    for mmsi, north in ((-(2**63), 0), (2**63 - 1, 30), (-1, 60)):
        reports += make_straight_track(
            mmsi, range(-300, 300, 20), (0, north), vessel_name=' straße "7", <Å>@@'
        )
    max_window_request = {
        "request_id": -1,
        "mmsi": -1,
        "event_ts": utc_midnight(1990, 1, 1),
        "window_minutes": 2**31 - 1,
    }
    negative_window_request = {
        "request_id": -2,
        "mmsi": -1,
        "event_ts": timestamp_at(0),
        "window_minutes": -5,
    }
    zero_settings = dict.fromkeys(tables["search_settings"][0], 0) | {"setting_id": -1}
    permissive_settings = tables["search_settings"][0] | {
        "setting_id": -2,
        "max_candidates": 1200,
        "window_minutes": 2**31 - 1,
    }
    return tables | {
        "ais_reports": reports,
        "incident_reports": inject_nulls(
            tables["incident_reports"], "occurred_at", "mmsi_1", "mmsi_2", "latitude"
        ),
        "track_requests": [
            *tables["track_requests"],
            max_window_request,
            negative_window_request,
        ],
        "search_settings": [
            *tables["search_settings"],
            zero_settings,
            permissive_settings,
        ],
    }

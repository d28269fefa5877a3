"""Timestamp arithmetic in UTC, independent of the session and system time zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from searoom.config import Period

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400


def is_in_period(period: Period, ts_col: str = "ts") -> Column:
    """Return whether ``ts_col`` falls within ``period``."""
    return (F.col(ts_col) >= F.lit(period.start)) & (F.col(ts_col) < F.lit(period.end))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the whole seconds from ``start_col`` to ``end_col``; negative if the end precedes the start."""
    return F.expr(f"unix_seconds({end_col}) - unix_seconds({start_col})")


def add_seconds(ts_col: str, seconds: int) -> Column:
    """Return the timestamp ``seconds`` after ``ts_col``."""
    return F.expr(f"timestamp_seconds(unix_seconds({ts_col}) + {seconds})")


def time_bucket(ts_col: str, bucket_size_s: int) -> Column:
    """Return the index of the ``bucket_size_s``-second bucket containing ``ts_col``, counted from the Unix epoch."""
    return F.expr(f"floor(unix_seconds({ts_col}) / {bucket_size_s})")


def to_utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(ts_col, DAY_S).cast("int"))


def format_utc_timestamp(ts_col: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    utc_ntz_sql = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds({ts_col}))"
    return F.expr(f"CAST({utc_ntz_sql} AS STRING)")

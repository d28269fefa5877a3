"""Parse CSV string fields into typed values. Malformed values become null, even in ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Archive timestamp formats: day-first, or ISO 8601 with a space or T between the date and time.
DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm:ss"
DAY_FIRST_PATTERN = r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d"
ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
ISO_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(\.\d+)?"
ISO_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"

# Stricter than Spark's cast, which also accepts "12d", "0x1p3" and "Infinity" as numbers.
DECIMAL_PATTERN = r"^\s*([+-]?(\d+\.?\d*|\.\d+)|NaN)\s*$"


def parse_time(text: Column) -> Column:
    """Parse a timestamp, assuming UTC unless the text includes an offset."""
    utc_text = F.concat(text, F.lit("Z"))
    offset = F.regexp_extract(utc_text, f"^.{{16}}{ISO_OFFSET_PATTERN}", 1)
    padded_text = F.concat(F.left(text, F.lit(16)), F.lit(":00"), offset)
    return (
        F.when(
            text.rlike(f"^{DAY_FIRST_PATTERN}$"),
            F.try_to_timestamp(utc_text, F.lit(DAY_FIRST_FORMAT + "X")),
        )
        .when(
            text.rlike(f"^{ISO_DATE_PATTERN}{ISO_TIME_PATTERN}$"),
            utc_text.try_cast("timestamp"),
        )
        .when(
            text.rlike(f"^{ISO_DATE_PATTERN}{ISO_TIME_PATTERN}{ISO_OFFSET_PATTERN}$"),
            text.try_cast("timestamp"),
        )
        .when(
            text.rlike(rf"^{ISO_DATE_PATTERN}T\d\d:\d\d{ISO_OFFSET_PATTERN}?$"),
            padded_text.try_cast("timestamp"),
        )
        .when(
            text.rlike(f"^{ISO_DATE_PATTERN}$"),
            F.concat(text, F.lit("T00:00:00Z")).try_cast("timestamp"),
        )
    )


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a sign, leading zeros and surrounding whitespace."""
    return text.try_cast("bigint")


def parse_number(text: Column) -> Column:
    """Parse a decimal number or NaN as a double, allowing a sign, leading zeros and surrounding whitespace."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))

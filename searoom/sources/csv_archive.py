"""Read position reports from a folder of CSV files with varying headers and timestamp formats.

Spark's CSV reader applies one header to all input files. Lines are therefore split into fields by position, and
a small lookup table maps each file's columns to field indices. A single piece of generated code parses all lines,
regardless of the number of header variants, and large files are still split across tasks.

A CSV file is any path ending in ``.csv``: either a plain file or a Spark-style folder of part files.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searoom.config import Period
from searoom.functions.clock import is_in_period
from searoom.functions.parsing import parse_number, parse_time, parse_whole_number
from searoom.functions.projection import with_columns_once
from searoom.sources.folders import Folder, escape_glob_path

# Accepted header names for each report column. The first alias with a non-empty value takes precedence.
HEADER_ALIASES = {
    "ts": ("# Timestamp", "Timestamp"),
    "mmsi": ("MMSI",),
    "latitude": ("Latitude",),
    "longitude": ("Longitude",),
    "nav_status": ("Navigational status",),
    "sog": ("SOG",),
    "cog": ("COG",),
    "heading": ("Heading",),
    "vessel_name": ("Name",),
    "ship_type": ("Ship type",),
}
PARSERS = {
    "ts": parse_time,
    "mmsi": parse_whole_number,
    **dict.fromkeys(("latitude", "longitude", "sog", "cog", "heading"), parse_number),
}
# Matches the trailing part file name in a path whose parent folder ends in .csv.
PART_SUFFIX_PATTERN = r"(?<=\.csv)/part-\d+[^/]*\.csv$"

_ALL_HEADER_ALIASES = [
    alias for aliases in HEADER_ALIASES.values() for alias in aliases
]
_CSV_PARSE_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
# Read each line as a single field by disabling quoting and using a separator that cannot occur within a line.
_RAW_LINE_OPTIONS = {"quote": "", "sep": "\r"}
_HEADER_READERS = 16
# Limits the size of the header layout table that each scan broadcasts.
FILES_PER_SCAN = 10_000

# Maps each file's path, relative to the archive folder, to its header line.
Headers = dict[str, str]


def list_csv_files(folder: Folder) -> list[str]:
    """List CSV files recursively, including hidden ones."""
    if not folder.exists():
        raise FileNotFoundError(f"there is no folder {folder.path}")
    return sorted(name for name in folder.walk() if name.endswith(".csv"))


def read_headers(folder: Folder, names: Sequence[str] | None = None) -> Headers:
    """Read only the header line of each given file, defaulting to all CSV files in the folder."""
    names = list_csv_files(folder) if names is None else names
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        return dict(zip(names, pool.map(folder.first_line, names)))


def field_names(header: str) -> list[str]:
    """Parse a header line into an ordered list of field names."""
    return next(csv.reader([header]))


def file_path_of(name: str) -> str:
    """Return the logical CSV path: the parent folder for a part file, otherwise ``name`` unchanged."""
    return re.sub(PART_SUFFIX_PATTERN, "", name)


def _build_header_layouts(
    spark: SparkSession, headers: Headers, uris: Sequence[str]
) -> DataFrame:
    """Build a per-file lookup of field indices (``places``) for ``_ALL_HEADER_ALIASES``, null for missing fields."""
    field_indices = [
        [
            names.index(alias) if alias in names else None
            for alias in _ALL_HEADER_ALIASES
        ]
        for names in map(field_names, headers.values())
    ]
    layouts = {
        "uri": pa.array(uris, pa.string()),
        "file_path": pa.array(map(file_path_of, headers), pa.string()),
        "places": pa.array(field_indices, pa.list_(pa.int32())),
    }
    return spark.createDataFrame(pa.table(layouts))


def _read_data_lines(
    reader: DataFrameReader, headers: Headers, paths: Sequence[str]
) -> DataFrame:
    """Read each non-blank data line as ``line_text``, along with the ``uri`` of its source file."""
    paths_by_header = defaultdict(list)
    for header, path in zip(headers.values(), paths):
        paths_by_header[header].append(escape_glob_path(path))

    def read_header_group(header: str, paths: list[str]) -> DataFrame:
        # Name the single column after the full header line, or Spark logs a mismatch warning for every file.
        lines = reader.csv(
            paths, StructType().add(header, "string"), header=True, **_RAW_LINE_OPTIONS
        )
        return lines.selectExpr("*", "_metadata.file_path").toDF("line_text", "uri")

    return reduce(
        DataFrame.union,
        starmap(read_header_group, paths_by_header.items() or [("none", [])]),
    )


def _field_text_sql(aliases: Sequence[str]) -> str:
    field_exprs = (
        f"nullif(get(fields, places[{_ALL_HEADER_ALIASES.index(alias)}]), '')"
        for alias in aliases
    )
    return f"coalesce({', '.join(field_exprs)})"


def _scan_csv_files(spark: SparkSession, folder: Folder, headers: Headers) -> DataFrame:
    max_fields = max(
        [1, *(len(field_names(header)) for header in set(headers.values()))]
    )
    fields = [f"field{index}" for index in range(max_fields)]
    # Only lines with quotes need the CSV parser. Splitting the rest on commas is much faster.
    parsed = F.from_csv(
        "line_text",
        ", ".join(f"{field} STRING" for field in fields),
        _CSV_PARSE_OPTIONS,
    )
    array_sql = f"if(parsed IS NULL, split(line_text, ','), array({', '.join(f'parsed.{field}' for field in fields)}))"
    column_exprs = (
        f"{_field_text_sql(aliases)} AS {column}"
        for column, aliases in HEADER_ALIASES.items()
    )
    path_aliases, mount_options = folder.aliases(headers)
    paths = [path_aliases.get(name) or folder / name for name in headers]
    uris = [path_aliases.get(name) or folder.uri(name) for name in headers]
    return (
        _read_data_lines(spark.read.options(**mount_options), headers, paths)
        .join(F.broadcast(_build_header_layouts(spark, headers, uris)), "uri", "left")
        .withColumn(
            "places",
            F.coalesce(
                "places",
                F.raise_error(F.concat(F.lit("no header was read for "), "uri")),
            ),
        )
        .withColumn("parsed", F.when(F.col("line_text").contains('"'), parsed))
        .withColumn("fields", F.expr(array_sql))
        .selectExpr("file_path", "line_text", *column_exprs)
    )


def read_raw_fields(spark: SparkSession, folder: Folder, headers: Headers) -> DataFrame:
    """Return ``file_path``, ``line_text`` and the ten report columns as strings for each non-blank data line.

    Missing or empty fields are null.
    """
    files = list(headers.items())
    batches = (
        dict(files[start : start + FILES_PER_SCAN])
        for start in range(0, len(files) or 1, FILES_PER_SCAN)
    )
    return reduce(
        DataFrame.union, (_scan_csv_files(spark, folder, batch) for batch in batches)
    )


def parse_column(column: str) -> Column:
    """Parse a raw string report column into its target type."""
    return PARSERS[column](F.col(column)) if column in PARSERS else F.col(column)


def parse_fields(raw_df: DataFrame) -> DataFrame:
    """Replace the raw strings in the report columns with typed values."""
    return with_columns_once(
        raw_df, {column: parse_column(column) for column in HEADER_ALIASES}
    )


def load_period(spark: SparkSession, archive_dir: str, period: Period) -> DataFrame:
    """Load typed reports for ``period`` from an archive, retaining duplicates and invalid positions."""
    folder = Folder(spark, archive_dir)
    return parse_fields(
        read_raw_fields(spark, folder, read_headers(folder)).select(*HEADER_ALIASES)
    ).where(is_in_period(period))

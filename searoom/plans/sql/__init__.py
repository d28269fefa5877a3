"""Reference queries in plain DuckDB SQL that define the jobs' expected output for the default search.

The queries use no spatial grid, blocks or state, so tests can use them to validate the Spark jobs. A query
references input tables and other queries by name, and may call ``great_circle_km`` with four column names or
unsigned numeric literals.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_GREAT_CIRCLE_PATTERN = re.compile(
    r"great_circle_km\(([\w.]+), ([\w.]+), ([\w.]+), ([\w.]+)\)"
)
_GREAT_CIRCLE_SQL = (
    r"(2 * 6371.0088 * asin(sqrt(pow(sin(radians(\3 - \1) / 2), 2)"
    r" + cos(radians(\1)) * cos(radians(\3)) * pow(sin(radians(\4 - \2) / 2), 2))))"
)


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _load_sql(name: str) -> str:
    """Load a query's SQL and expand its macros. ``{other}`` inlines another query along with its dependencies."""
    sql = _GREAT_CIRCLE_PATTERN.sub(
        _GREAT_CIRCLE_SQL, (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(r"\{(\w+)\}", lambda match: build_query(match[1]), sql)


def _resolve_dependencies(name: str) -> list[str]:
    """Return a query's direct and transitive dependencies in topological order."""
    table_refs = re.findall(
        r"(?:FROM|JOIN) (\w+)", (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    )
    return list(
        dict.fromkeys(
            dep
            for ref in table_refs
            if ref in names()
            for dep in (*_resolve_dependencies(ref), ref)
        )
    )


def build_query(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies as materialized CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql(cte_name)})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

"""Normalise and match the free-text fields of AIS messages: names, types and statuses."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_NAME = "UNKNOWN"
UNKNOWN_TYPE = "unknown"


def name_or_unknown(name: str) -> Column:
    """Return the name unchanged, or a placeholder if it is null or empty."""
    return F.expr(f"coalesce(nullif({name}, ''), '{UNKNOWN_NAME}')")


def clean_name(name: str) -> Column:
    """Uppercase a name and strip transponder padding (spaces and ``@``). Return null if the result is empty."""
    return F.expr(f"nullif(btrim(upper({name}), ' @'), '')")


def clean_ship_type(ship_type: str) -> Column:
    """Lowercase and trim a ship type. Return null if the result is empty or ``undefined``."""
    return F.expr(f"nullif(nullif(trim(lower({ship_type})), ''), 'undefined')")


def contains_any(text: str, substrings: Iterable[str]) -> Column:
    """Return whether the lowercased text contains any of ``substrings``."""
    lowered = F.lower(text)
    return reduce(
        operator.or_,
        (lowered.contains(substring) for substring in substrings),
        F.lit(False),
    )

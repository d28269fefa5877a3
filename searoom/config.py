"""Search configuration: time period, area, cleaning rules and encounter thresholds.

The default search covers December 2021, within 50 nautical miles of 55.225 N, 14.245 E.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from searoom.kernels.sphere import KM_PER_NAUTICAL_MILE


def utc_midnight(year: int, month: int, day: int) -> datetime:
    """Return 00:00 UTC on the given date."""
    return datetime(year, month, day, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Period:
    """A time range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime = utc_midnight(2021, 12, 1)
    end: datetime = utc_midnight(2022, 1, 1)

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("the ends of a period need a time zone")
        if self.end < self.start:
            raise ValueError(f"the period ends before it starts: {self}")


@dataclass(frozen=True)
class Area:
    """A circular geographic area. Its centre is also the origin of the local planar projection, in kilometres."""

    latitude: float = 55.225
    longitude: float = 14.245
    radius_nm: float = 50.0

    def __post_init__(self) -> None:
        if not (
            abs(self.latitude) <= 90
            and abs(self.longitude) <= 180
            and 0 < self.radius_nm < math.inf
        ):
            raise ValueError(
                f"an area needs a centre on the globe and a positive radius: {self}"
            )

    @property
    def radius_km(self) -> float:
        return self.radius_nm * KM_PER_NAUTICAL_MILE


@dataclass(frozen=True)
class Cleaning:
    """Rules for filtering out implausible positions and stationary vessels."""

    min_moving_knots: float = 0.6
    max_reported_knots: float = 75.0
    max_implied_knots: float = 75.0
    max_gap_s: int = 1800
    min_step_km: float = 0.04
    # Substrings of the lowercased navigational status that mark a vessel as not under way.
    stationary_statuses: tuple[str, ...] = (
        "anchor",
        "moored",
        "aground",
        "not defined",
    )


@dataclass(frozen=True)
class Thresholds:
    """Distance and time thresholds for an encounter, and the minimum track support needed to confirm it."""

    radius_m: float = 80.0
    tolerance_s: int = 45
    max_candidates: int = 100
    window_minutes: int = 10
    min_points: int = 4
    min_before: int = 1
    min_after: int = 1

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if not 0 <= value < math.inf:
                raise ValueError(
                    f"{name} must be finite and not negative, but is {value}"
                )

    @property
    def window_s(self) -> int:
        return self.window_minutes * 60


@dataclass(frozen=True)
class Search:
    """The complete configuration of a search."""

    period: Period = Period()
    area: Area = Area()
    cleaning: Cleaning = Cleaning()
    thresholds: Thresholds = Thresholds()


DEFAULT_SEARCH = Search()

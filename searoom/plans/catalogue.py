"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from searoom.plans import (
    archive,
    encounters,
    live,
    models,
    search,
    tracks,
    traffic,
    upkeep,
    vessels,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    search,
    archive,
    encounters,
    tracks,
    vessels,
    traffic,
    upkeep,
    live,
    models,
)


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions that take ``spark`` and ``data_dir`` first, in definition order."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }

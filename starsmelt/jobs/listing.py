"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsmelt.jobs import (
    cleaning,
    deltas,
    ingestion,
    predictions,
    profiling,
    quality,
    reports,
    star,
    steps,
    streams,
    upkeep,
)

Job = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingestion,
    cleaning,
    star,
    upkeep,
    deltas,
    quality,
    profiling,
    reports,
    streams,
    predictions,
    steps,
)


def all_jobs() -> dict[str, Job]:
    """Return every public function defined in a job module, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

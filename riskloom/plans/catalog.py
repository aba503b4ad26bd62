"""Job discovery for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from riskloom.plans import (
    auditing,
    cleaning,
    collecting,
    linking,
    models,
    publishing,
    scoring,
    searching,
    streams,
    trends,
    updating,
)

_JOB_MODULES = (
    publishing,
    collecting,
    cleaning,
    scoring,
    searching,
    auditing,
    trends,
    updating,
    streams,
    linking,
    models,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }

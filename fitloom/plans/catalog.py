"""Registry for looking up jobs and their SQL equivalents by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from fitloom import plans

JobFunction = Callable[..., DataFrame]

_jobs: dict[str, JobFunction] = {}


def job(function: JobFunction) -> JobFunction:
    """Register a function that takes (spark, data_dir) as a CLI job under its own name."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, JobFunction]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))


def sql_equivalents() -> dict[str, str]:
    """Return the equivalent DuckDB query for each job that has one. Queries expect views named after the tables."""
    files = (resources.files(plans) / "sql").iterdir()
    return dict(
        sorted(
            (file.name.removesuffix(".sql"), file.read_text("utf-8")) for file in files
        )
    )

"""Jobs for the school records warehouse.

A job is a function that takes a Spark session as its first argument and returns a DataFrame. Most
read input tables from `data_dir`. Jobs that write tables also take `lake_dir`, which defaults to a
new directory in the shared workspace. A `.sql` file named after a job contains the equivalent
DuckDB query, which the tests use to verify the job's output.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in this package, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_candidate = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_candidate and list(inspect.signature(function).parameters)[:1] == [
                "spark"
            ]:
                jobs[name] = function
    return jobs


def get_equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None

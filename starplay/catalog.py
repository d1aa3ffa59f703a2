"""Job discovery and lookup by name.

A job is a public function that takes ``(spark, data_dir, ...)`` and returns a DataFrame. If it can
be expressed in SQL, ``sql/<job>.sql`` next to its module holds the equivalent DuckDB query, and
the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

PACKAGES = ("plans", "quality", "reports", "models", "streaming")


def _is_job_function(function: Callable, module_name: str) -> bool:
    parameters = list(inspect.signature(function).parameters)
    is_public_in_module = (
        function.__module__ == module_name and not function.__name__.startswith("_")
    )
    return is_public_in_module and parameters[:2] == ["spark", "data_dir"]


def jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs_by_name = {}
    for package_name in PACKAGES:
        package = importlib.import_module(f"starplay.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs_by_name |= {
                name: member
                for name, member in members
                if _is_job_function(member, module_info.name)
            }
    return jobs_by_name


def get_default_options(job: Job) -> dict[str, object]:
    """Return a mapping of the job's option names to their default values."""
    options = list(inspect.signature(job).parameters.values())[2:]
    return {option.name: option.default for option in options}


def get_result_sql(job: Job, suffix: str = "") -> str | None:
    """Return the job's reference SQL, if any. ``suffix`` selects a query for part of the result."""
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{job.__name__}{suffix}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None

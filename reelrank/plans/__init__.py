"""Jobs, grouped by area. Each reads its tables from ``data_dir`` and returns a DataFrame.

Jobs that write output take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. If a job's result can be expressed in plain SQL, a ``<job>.sql`` file next
to it holds the reference query in DuckDB's dialect, and the tests compare the job against it.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs by name: the public functions of each subpackage's ``jobs`` module."""
    packages = pkgutil.iter_modules(__path__)
    return collect_jobs(
        *[import_module(f"{__name__}.{package.name}.jobs") for package in packages]
    )


def collect_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and inspect.getmodule(job) is module
        and not name.startswith("_")
    }


def expected_sql(job: Job) -> str | None:
    """Return the reference SQL for a job with default parameters, or None if it has none."""
    query_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    if not query_file.is_file():
        return None
    views_file = resources.files(__name__) / "shared_views.sql"
    return f"WITH\n{views_file.read_text()}SELECT * FROM (\n{query_file.read_text()})"

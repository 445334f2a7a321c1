"""Discover jobs by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from matchprint import plans

Job = Callable[..., DataFrame]


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    in_plans_package = member.__module__.startswith(plans.__name__)
    return (
        in_plans_package and has_job_params and signature.return_annotation is DataFrame
    )


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in this package, keyed by function name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return dict(
        job
        for name in module_names
        for job in inspect.getmembers(import_module(name), _is_job)
    )


def get_job_sql(job: Job) -> str | None:
    """Return the job's DuckDB reference query, or None if it has none."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)

"""Predefined jobs that run on a directory of input tables.

A job is a function ``job(spark, data_dir)`` that returns a DataFrame; ``sources.tables`` lists the
input tables. Jobs that persist data take an output ``folder``, which defaults to a new path under
the shared directory. If a job can be expressed in SQL, the adjacent ``<JOB>_SQL`` constant holds a
DuckDB reference query, which the tests compare the job's output against.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs in this package, keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    modules = [importlib.import_module(info.name) for info in module_infos]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the reference SQL for ``job`` with its default arguments, or None if it has none."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)

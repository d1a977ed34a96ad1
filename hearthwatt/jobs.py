"""Registry of runnable jobs.

A job is a function that takes ``(spark, source)`` and returns a DataFrame. ``source`` is the location of
the input tables. Jobs that write data also take ``target``, the warehouse root. If it is omitted,
they write to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
JobT = TypeVar("JobT", bound=Job)

_JOB_PACKAGES = ("hearthwatt.plans", "hearthwatt.streaming", "hearthwatt.learning")
_JOBS: dict[str, Job] = {}


def job(function: JobT) -> JobT:
    """Register ``function`` as a CLI job under its own name and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import the job modules and return all registered jobs, keyed by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            if not module.name.endswith("_sql"):
                importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))

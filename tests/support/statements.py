"""Look up the reference SQL that defines each job's expected result."""

from __future__ import annotations

import importlib
import importlib.util

from hearthwatt.jobs import Job, get_all_jobs


def get_reference_sql(job: Job) -> str | None:
    """Return the constant named after the job in its sibling ``*_sql`` module, or None if it is missing."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS_WITH_SQL = [job for job in get_all_jobs().values() if get_reference_sql(job)]

"""Job registry.

A job is a function that takes a session and a data directory and returns a DataFrame. Its keyword-only
parameters become command-line options, and the first line of its docstring becomes the help text.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("footfall.plans", "footfall.streaming")
_SHARED_SQL_DIR = Path(__file__).parent / "plans" / "sql"
_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job under its own name and return it unchanged."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))


def get_reference_sql(function: Job) -> str | None:
    """Return the DuckDB query equivalent to a job with default options, or None if the job has no SQL equivalent.

    The query is read from ``sql/<job>.sql`` next to the job's module. Each ``${name}`` placeholder expands
    to the shared subquery in ``plans/sql/<name>.sql``.
    """
    path = Path(inspect.getfile(function)).parent / "sql" / f"{function.__name__}.sql"
    return _expand_sql_includes(path) if path.exists() else None


def _expand_sql_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{_expand_sql_includes(_SHARED_SQL_DIR / (match[1] + '.sql'))})",
        sql,
    )

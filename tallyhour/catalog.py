"""Registry of jobs by name, and the reference SQL that defines each job's expected output."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tallyhour.plans import (
    backtest,
    books,
    calls,
    depositors,
    diagnosis,
    estimates,
    holders,
    hourly,
    loading,
    method,
    models,
    network,
    outlook,
    partners,
    quality,
    reports,
    settlement,
    stages,
    warehouse,
)
from tallyhour.streaming import aggregates, balances, editions, logs

MODULES = (
    reports,
    hourly,
    backtest,
    diagnosis,
    method,
    quality,
    calls,
    partners,
    depositors,
    holders,
    network,
    estimates,
    models,
    outlook,
    loading,
    books,
    settlement,
    warehouse,
    aggregates,
    editions,
    balances,
    logs,
    stages,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in MODULES for name in module.__all__
}

_SQL_DEFINITION_PATHS = {
    path.stem: path for path in Path(__file__).parent.glob("*/sql/*/*.sql")
}


def get_job_summary(name: str) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(JOBS[name]).partition("\n")[0]


def has_reference_sql(name: str) -> bool:
    return name in _SQL_DEFINITION_PATHS


def get_reference_sql(name: str) -> str:
    """Return DuckDB SQL for a job's output with default options, over views named after the input tables.

    The reference queries favour clarity over speed, and the tests check the jobs against
    them. In the SQL files, ``${other}`` expands to another reference query as a subquery.
    """
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{get_reference_sql(match[1])})",
        _SQL_DEFINITION_PATHS[name].read_text(),
    )

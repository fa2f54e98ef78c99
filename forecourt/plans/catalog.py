"""Look up predefined queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans import cleaning, crawl, history, jobs, marts, models, streams

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (crawl, cleaning, history, marts, models, jobs, streams)


def all_plans() -> dict[str, Plan]:
    """Return all predefined queries, keyed by name."""
    return {
        name: plan
        for module in _PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_files = (
        entry
        for module in _PLAN_MODULES
        for entry in files(module).iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }


def get_sql(name: str) -> str:
    """Return the DuckDB statement `name`, with the dependencies on its "-- uses:" line inlined as CTEs."""
    statement = _load_sql_statements()[name]
    uses_match = re.search(r"^-- uses: (.*)$", statement, re.MULTILINE)
    if not uses_match:
        return statement
    ctes = ",\n".join(
        f"{dependency} AS (\n{get_sql(dependency)})"
        for dependency in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"


def all_sql() -> dict[str, str]:
    """Return the reference SQL for every query that has an exact SQL equivalent."""
    return {
        name: get_sql(name) for name in all_plans() if name in _load_sql_statements()
    }

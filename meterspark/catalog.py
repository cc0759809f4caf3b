"""Look up jobs and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

TOPICS = (
    "plans.ingest",
    "plans.weather",
    "plans.datasets",
    "plans.quality",
    "plans.profiling",
    "plans.features",
    "plans.forecasting",
    "plans.corrections",
    "streaming",
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. Jobs are the public functions of each topic's ``queries`` module."""
    modules = [import_module(f"meterspark.{topic}.queries") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_sql_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by file stem."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_duckdb_sql(name: str) -> str:
    """Build a single DuckDB statement for the named query, over views named after the input tables.

    A SQL file declares its dependencies in a ``-- uses: a, b`` line; they are included as CTEs.
    """
    sql_files = get_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"

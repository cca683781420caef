"""Look up the predefined queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from cohortline.queries import (
    curation,
    features,
    ingest,
    live,
    scoring,
    training,
    validation,
)

_SQL_DIR = files(__package__) / "sql"
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (ingest, curation, features, validation, training, scoring, live)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for the given query or shared CTE."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_sql(name: str) -> str:
    """Build a single DuckDB statement for a query, including its dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}

    def load_with_dependencies(query_name: str) -> None:
        sql = (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if dependency not in sql_by_name and has_sql(dependency):
                load_with_dependencies(dependency)
        sql_by_name[query_name] = sql

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

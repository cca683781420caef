"""Equivalent DuckDB statements for the corpus queries that can be expressed in SQL."""

from importlib.resources import files


def get_statement(query_name: str) -> str:
    """Return the SQL statement for the named query function."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )

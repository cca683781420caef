"""Helpers for building small DataFrames and comparing results with DuckDB reference queries."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortline.queries.catalog import build_sql
from cohortline.sources.tables import create_report_table

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort .*\n(.*Shuffle.*\n)*.*SinglePartition"
)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    names = StructType.fromDDL(schema).names
    return create_report_table(
        spark, [dict(zip(names, row, strict=True)) for row in rows], schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(build_sql(name)))


def assert_same_rows(
    actual: Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert _is_close(found, wanted), f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_reference_query(result: DataFrame, name: str, data_dir: str) -> None:
    actual = result.toArrow()
    expected = run_reference_query(name, data_dir)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert_same_rows(
        *(
            zip(*table.select(actual.column_names).to_pydict().values())
            for table in (actual, expected)
        )
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by exactly comparable values first, so that floating-point error cannot misalign rows."""
    exact = [
        (type(value).__name__, value)
        for value in row
        if not isinstance(value, float | list | dict | None)
    ]
    doubles = [value + 0.0 for value in row if isinstance(value, float)]
    return (
        exact,
        [value is None for value in row],
        [f"{value:.6g}" for value in doubles],
        doubles,
    )


def _is_close(found: Any, wanted: Any) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float | int):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted

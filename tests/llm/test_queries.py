"""Tests for the built-in corpus queries against their reference SQL."""

import duckdb
import pytest

from cohortline.llm import queries
from cohortline.llm.statements import get_statement
from cohortline.sources.tables import table_path
from tests.llm.samples import assert_rows


@pytest.mark.parametrize(
    "name",
    ["boilerplate_lines", "repeated_passages", "nearest_vectors", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, small_data, name):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(table_path(small_data, table)).create_view(table)
        assert_rows(
            getattr(queries, name)(spark, small_data),
            conn.sql(get_statement(name)).fetchall(),
        )

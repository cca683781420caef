"""Tests that checkpointed DataFrames stay cheap to plan and join."""

import pytest

from cohortline.execution import input_bytes
from cohortline.llm import exchange
from cohortline.llm.exchange import bloom_filter_join, checkpoint
from tests.helpers import get_physical_plan
from tests.llm.samples import assert_rows


def test_size_estimates_do_not_compound_across_iterative_joins(spark, no_broadcasts):
    df = checkpoint(spark.range(100))
    for _ in range(6):
        df = checkpoint(df.join(df.selectExpr("99 - id AS id"), "id"))
    assert int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) < 2**63
    assert 0 < input_bytes(df) < 1 << 20
    assert_rows(df, [(i,) for i in range(100)])


@pytest.mark.parametrize("filtered", [True, False])
def test_join_is_exact_with_or_without_bloom_filter(
    spark, no_broadcasts, monkeypatch, filtered
):
    monkeypatch.setattr(exchange, "MAX_FILTER_WORDS", 1000 if filtered else 10)
    rows = [(i // 2, i % 2) for i in range(-2000, 2000)] + [(None, 0), (10, 0)]
    right_keys = {(key, 0) for key in range(-1500, 1500, 10)}
    left_df, right_df = (
        spark.createDataFrame(list(data), "id LONG, variant LONG")
        for data in (rows, right_keys)
    )
    for anti in (False, True):
        joined_df = bloom_filter_join(
            left_df, checkpoint(right_df), ["id", "variant"], anti
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == filtered
        assert_rows(joined_df, [row for row in rows if (row in right_keys) != anti])

"""Tests for exact and approximate column statistics."""

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cohortline.operators.batches import aggregate_batches
from cohortline.operators.summaries import BIN_BUDGET, ColumnSummary, summarize_columns
from cohortline.queries import features
from tests.helpers import create_df


def test_tree_aggregation_merges_batch_summaries(spark):
    assert (
        aggregate_batches(
            spark.range(0, 15, 1, 20),
            lambda batch: sum(batch["id"].to_pylist()),
            np.add,
            fan_in=3,
        )
        == 105
    )


def test_median_averages_middle_values_for_even_count(spark):
    df = create_df(
        spark,
        "a DOUBLE, b DOUBLE",
        [(value, None) for value in (1, 2, 3, 10, None, float("nan"), float("inf"))],
    )
    assert summarize_columns(df, ["a", "b"]) == [
        [ColumnSummary(4, 1, 10, 4, 50, 2.5), ColumnSummary()]
    ]


@pytest.mark.parametrize("bin_budget", [BIN_BUDGET, 100])
def test_weighted_medians_of_every_training_set_are_exact(spark, bin_budget):
    rng, n_rows = np.random.default_rng(3), 2000
    columns = {
        "spread": rng.normal(size=n_rows),
        "crowded": 1e9 + rng.random(n_rows),
        "tied": np.where(
            rng.random(n_rows) < 1 / 3,
            19.0,
            np.nextafter(19.0, rng.choice([0.0, 99.0], n_rows)),
        ),
        "extreme": rng.choice([-1, 1], n_rows) * 10 ** rng.uniform(-320, 308, n_rows),
    }
    folds = rng.integers(0, 3, n_rows)
    weights = rng.integers(1, 9, n_rows)
    schema = f"fold INT, weight INT, {', '.join(f'{name} DOUBLE' for name in columns)}"
    df = create_df(spark, schema, zip(folds, weights, *columns.values()))
    actual = summarize_columns(df, list(columns), 3, "weight", [0, 0.9], bin_budget)
    for held_out_fold, summaries in enumerate(actual):
        train_weights = weights * (folds != held_out_fold)
        medians = [(summary.count, summary.median) for summary in summaries]
        assert medians == [
            (train_weights.sum(), np.median(values.repeat(train_weights)))
            for values in columns.values()
        ]
    for summary, values in zip(actual[-1], columns.values()):
        assert summary.quantiles == tuple(
            np.sort(values.repeat(weights))[[0, int(0.9 * weights.sum())]]
        )


def test_approx_distinct_counts_are_within_five_percent(spark, sample_data):
    for (
        table_name,
        column,
        n_rows,
        n_non_null,
        estimate,
    ) in features.approx_column_profile(spark, sample_data).collect():
        values = pq.read_table(f"{sample_data}/{table_name}.parquet", columns=[column])[
            column
        ]
        exact = pc.count_distinct(values).as_py()
        assert (n_rows, n_non_null, estimate == 0) == (
            len(values),
            len(values) - values.null_count,
            exact == 0,
        )
        assert abs(estimate - exact) <= max(2, 0.05 * exact)

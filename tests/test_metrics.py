"""Test metrics on hand-computed cases and on scores concentrated in a narrow range."""

import numpy as np
import pytest

from cohortline.operators.metrics import (
    select_best_boosting_rounds,
    compute_binary_metrics,
    compute_downsampled_roc,
    compute_roc_points,
)
from cohortline.operators.ranking import BUCKET, with_cut_buckets, with_range_buckets
from cohortline.queries import validation
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    collect_sorted_rows,
    run_reference_query,
    create_df,
)

SCORES_SCHEMA = "run STRING, y INT, y_pred DOUBLE"


def test_binary_metrics_match_hand_computed_values(spark):
    runs = {
        "plain": zip([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8]),
        "tied": zip(
            [0, 0, 1, 1, None, 2, 1, 1, 1], [0.5] * 6 + [None, float("nan"), -1.0]
        ),
        "no deaths": zip([0, 0], [0.0, 1.0]),
        None: zip([0, 1], [0.0, -0.0]),
    }
    df = create_df(
        spark,
        SCORES_SCHEMA,
        [(run, *pair) for run, pairs in runs.items() for pair in pairs],
    )
    expected = [
        ("plain", 4, 2, 0.75, 5 / 6, 0.158125),
        ("tied", 4, 2, 0.5, 0.5, 0.25),
        ("no deaths", 2, 0, None, None, 0.5),
        (None, 2, 1, 0.5, 0.5, 0.5),
    ]
    assert_same_rows(compute_binary_metrics(df, ["run"]).collect(), expected)


@pytest.mark.parametrize("max_cuts", [5, 65_535])
def test_bucket_index_counts_cut_points_at_or_below_value(spark, max_cuts):
    bucketed_df = with_cut_buckets(
        spark.range(11), "id", "array(1, 3, 3, 7, 9)", max_cuts
    )
    assert collect_sorted_rows(bucketed_df) == [
        (value, sum(cut <= value for cut in (1, 3, 3, 7, 9))) for value in range(11)
    ]


def test_range_buckets_stay_balanced_for_skewed_scores(spark):
    scores = spark.range(20_000).selectExpr("IF(id = 0, 1D, id * 1e-12) AS score")
    bucket_sizes = [
        size
        for _, size in with_range_buckets(scores, "score", like=scores)
        .groupBy(BUCKET)
        .count()
        .collect()
    ]
    assert max(bucket_sizes) < 20_000 / 8


def test_downsampled_roc_is_subset_of_exact_roc_points(spark):
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 2, 6000)
    scores = np.where(rng.random(6000) < 1 / 3, 2e-9, 1e-9 * rng.gamma(2 + labels))
    df = create_df(
        spark,
        SCORES_SCHEMA,
        [("crowded", *pair) for pair in zip(labels, scores)]
        + [("alive", 0, 0.5), ("dead", 1, 0.5)],
    )
    curves = {row.run: row for row in compute_downsampled_roc(df, ["run"]).collect()}
    assert (curves["alive"][1:], curves["dead"][1:]) == (
        (0, 1, None, None, None),
        (1, 0, None, None, None),
    )
    curve = curves["crowded"]
    points = list(zip(curve.fpr, curve.tpr))
    assert (
        (points[0], points[-1]) == ((0, 0), (1, 1))
        and points == sorted(points)
        and len(points) <= 1001
    )
    assert set(points) <= set(
        collect_sorted_rows(
            compute_roc_points(df.filter("run = 'crowded'")), "fpr", "tpr"
        )
    )
    assert curve.auc_estimate == pytest.approx(np.trapezoid(curve.tpr, curve.fpr))
    assert curve.auc_estimate == pytest.approx(
        brute_force.auc(labels, scores), abs=0.0012
    )


def test_approx_auc_is_close_to_exact_auc_for_each_run(spark, sample_data):
    exact_metrics = run_reference_query("holdout_metrics", sample_data).to_pylist()
    expected = {
        row["run_name"]: row["auc"] for row in exact_metrics if row["horizon"] == "all"
    }
    assert dict(
        collect_sorted_rows(
            validation.approx_roc_auc(spark, sample_data), "run_name", "auc_estimate"
        )
    ) == pytest.approx(expected, abs=0.002)


@pytest.mark.parametrize(
    ("best", "final"),
    [([800, 200, 400, 400, 200], 400), ([400, 1200, 800, 1600], 1000)],
)
def test_final_boosting_rounds_equal_median_of_best_rounds_per_fold(spark, best, final):
    trials = [
        (fold, rounds, y, 0.5 + (0.1 * y if rounds >= best_rounds else 0))
        for fold, best_rounds in enumerate(best)
        for rounds in (200, 400, 800, 1200, 1600)
        for y in (0, 1)
    ]
    result_df = select_best_boosting_rounds(
        create_df(spark, "fold INT, rounds INT, y INT, y_pred DOUBLE", trials)
    )
    assert collect_sorted_rows(result_df) == [
        (fold, best_rounds, 1.0, final) for fold, best_rounds in enumerate(best)
    ]

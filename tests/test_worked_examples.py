"""Small test cases with hand-calculated expected results. All records and requests are synthetic."""

import math

import pytest

from cohortline.models.linear import MAX_TERMS, LinearModel, Term
from cohortline.operators.categories import active_indicators, fit_vocabulary
from cohortline.operators.columns import impute_features
from cohortline.operators.metrics import summarize_cross_validation
from cohortline.operators.profiling import audit_join
from cohortline.operators.rollups import rollup_nested
from cohortline.plans.cohort import compute_feature_medians
from cohortline.plans.curated import build_wide_patient_table
from cohortline.plans.evaluation import compute_auc_by_label, compute_calibration
from cohortline.queries import inputs
from cohortline.sources.requests import parse_curve_requests
from cohortline.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows, collect_sorted_rows, create_df

# The odds of death in each six-month interval are 3 ** age, so ages -1, 0 and 1 give hazards of 1/4, 1/2 and 3/4.
TRIPLE_ODDS_MODEL = LinearModel((Term("age", weight=math.log(3)),), horizons=(6, 12))


@pytest.fixture
def patients(spark):
    schema = "line_no LONG, patient_identifier LONG, age_diagnosis INT, days_to_death_from_gk INT, total_fu_time INT"
    records = [
        (1, 1, 1, 100, 100),
        (2, 2, 1, None, 400),
        (3, 3, -1, 300, 300),
        (4, 4, -1, None, 200),
    ]
    return build_wide_patient_table(create_df(spark, schema, records))


def test_auc_by_label(patients):
    expected = [("label_os_180d", 6, 2.5 / 3, 4), ("label_os_365d", 12, 0.5, 4)]
    assert_same_rows(
        compute_auc_by_label(patients, None, TRIPLE_ODDS_MODEL).collect(), expected
    )


def test_calibration_excludes_censored_patients(patients):
    expected_6m = [(6, 2, 2, 0, 0.0, 1 / 4, 1 / 16), (6, 7, 2, 1, 0.5, 3 / 4, 5 / 16)]
    expected_12m = [
        (12, 4, 1, 1, 1.0, 7 / 16, 81 / 256),
        (12, 9, 2, 1, 0.5, 15 / 16, 113 / 256),
    ]
    assert_same_rows(
        compute_calibration(patients, None, TRIPLE_ODDS_MODEL).collect(),
        expected_6m + expected_12m,
    )


def test_cross_validation_summary_skips_undefined_metrics(spark):
    scores = [
        (0, 1, 0.8),
        (0, 0, 0.2),
        (1, 1, 0.4),
        (1, 0, 0.6),
        (2, 0, 0.5),
        (2, None, 0.5),
    ]
    summary_df = summarize_cross_validation(
        create_df(spark, "fold INT, y INT, y_pred DOUBLE", scores)
    )
    assert_same_rows(
        summary_df.collect(), [(5, 3, 0.5, 0.5, 0.75, (0.04 + 0.36 + 0.25) / 3)]
    )


def test_audit_join_handles_null_duplicate_and_unmatched_keys(spark):
    left_df, right_df = (
        create_df(spark, "id INT", zip(ids))
        for ids in ([1, 1, 2, 3, None], [1, 1, 1, 2, 4, None])
    )
    assert collect_sorted_rows(audit_join(left_df, right_df, "id")) == [(5, 1, 1, 2, 9)]


@pytest.mark.parametrize("n_values", [51, 5000])
def test_one_hot_encoding_handles_high_cardinality(spark, n_values):
    df = spark.range(n_values).selectExpr("id", "id % 2 AS sex", "10000 + id AS site")
    columns = ["sex", "site"]
    expected = [(row_id, row_id % 2, f"sex={row_id % 2}") for row_id in range(n_values)]
    expected += [
        (row_id, 2 + row_id, f"site={10000 + row_id}") for row_id in range(n_values)
    ]
    assert_same_rows(
        active_indicators(df, fit_vocabulary(df, columns), columns, ["id"]).collect(),
        expected,
    )


def test_imputation_with_and_without_medians(spark):
    df = create_df(
        spark,
        "id INT, a DOUBLE, b DOUBLE",
        [(1, None, None), (2, math.inf, -math.inf), (3, math.nan, 4.0)],
    )
    assert collect_sorted_rows(
        impute_features(df, ["a", "b"], {"a": 7.0, "b": None})
    ) == [(1, 7, None), (2, 0, 0), (3, 7, 4)]
    assert collect_sorted_rows(impute_features(df, ["a", "b"])) == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 4),
    ]


def test_feature_medians_include_infinite_values(spark):
    cohort_df = create_df(
        spark, "a DOUBLE, b DOUBLE", [(1.0, -math.inf), (2.0, 5.0), (math.inf, None)]
    )
    medians = compute_feature_medians(cohort_df, LinearModel((Term("a"), Term("b"))))
    assert [(summary.count, summary.median) for summary in medians.values()] == [
        (24, 2),
        (16, -math.inf),
    ]


def test_requests_with_duplicate_keys_or_numeric_overflow_are_valid(spark):
    payloads = [
        '{"plans": [{"a": {"k": 1, "k": 2}, "b": 1}]}',
        '{"plans": [{"a": 1, "a": 3}]}',
    ]
    payloads.append(f'{{"age": {"9" * 1001}}}')
    parsed_df = rollup_nested(
        parse_curve_requests(
            create_df(spark, "request_id INT, payload STRING", enumerate(payloads))
        )
    )
    assert collect_sorted_rows(
        parsed_df, "request_id", "valid", "age", "plan_features"
    ) == [
        (0, True, None, {"b_mean": 1, "b_max": 1}),
        (1, True, None, {"a_mean": 3, "a_max": 3}),
        (2, True, math.inf, {}),
    ]


def test_load_survival_model_ignores_unrelated_oversized_model(spark, tmp_path):
    terms = [
        (n, "huge" if n else "os_dts", f"x{n}", None, 0.0, 0.0, 1.0, 1.0)
        for n in range(MAX_TERMS + 2)
    ]
    create_df(spark, SCHEMAS["model_terms"], terms).write.parquet(
        f"{tmp_path}/model_terms.parquet"
    )
    assert inputs.load_survival_model(spark, str(tmp_path)).features == ["x0"]

"""Test logistic model scoring and the conversion of hazards to survival curves."""

import json
import math
import shutil

import pytest

from cohortline.execution import wide_table_settings
from cohortline.models.linear import INTERCEPT, LinearModel, Term
from cohortline.operators.curves import (
    compute_archived_survival,
    explode_curves,
    with_survival,
)
from cohortline.operators.subjects import look_up
from cohortline.plans import scoring
from cohortline.queries import scoring as scoring_queries
from cohortline.session import WIDE_TABLE_SETTINGS
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    create_df,
)

MODEL = LinearModel(
    (
        Term(INTERCEPT, fill_value=1.0, weight=-2.0),
        Term("age", fill_value=64.0, center=60.0, spread=10.0, weight=0.4),
        Term("margin_dose_mean", fill_value=19.0, center=19.0, spread=0.0, weight=-0.1),
        Term("num_targets_sum", fill_value=2.0, center=2.0, spread=0.01, weight=0.001),
        Term("interval_months", center=12.0, spread=6.0, weight=0.2),
    ),
    horizons=(6, 12),
)
PATIENTS_SCHEMA = "line_no BIGINT, patient_identifier BIGINT, age DOUBLE"
PLANS_SCHEMA = "patient_identifier BIGINT, margin_dose DOUBLE, num_targets DOUBLE"


def expected_hazards(log_odds: float) -> list[float]:
    return [1 / (1 + math.exp(-log_odds - offset)) for offset in (-0.2, 0.0)]


def score_request_hazards(spark, model: LinearModel, payload: str) -> list[float]:
    return (
        scoring.request_curves(
            create_df(spark, "request_id INT, payload STRING", [(1, payload)]), model
        )
        .first()
        .hazard
    )


def test_cohort_and_request_scoring_produce_same_curve(spark):
    patients = create_df(spark, PATIENTS_SCHEMA, [(2, 7, 99.0), (1, 7, 70.0)])
    plans = create_df(spark, PLANS_SCHEMA, [(7, 18.0, 1.0), (7, 22.0, 2.0)])
    (curve,) = scoring.cohort_curves(patients, plans, MODEL).collect()
    hazard_6m, hazard_12m = expected_hazards(-2 + 0.4 - 0.1 + 0.1)
    assert (curve.months, curve.hazard) == (
        [6, 12],
        pytest.approx([hazard_6m, hazard_12m]),
    )
    assert curve.survival == pytest.approx(
        [1 - hazard_6m, (1 - hazard_6m) * (1 - hazard_12m)]
    )
    payload = {
        "age": 70,
        "plans": [
            {"margin_dose": 18, "num_targets": 1},
            {"margin_dose": 22, "num_targets": 2},
        ],
    }
    assert score_request_hazards(spark, MODEL, json.dumps(payload)) == curve.hazard


def test_imputation_prefers_cohort_median_over_model_fill_value(spark):
    serving_model, _ = scoring.prepare_serving_model(
        MODEL,
        create_df(spark, PATIENTS_SCHEMA, [(1, 1, 70.0), (2, 2, 90.0), (3, 3, None)]),
        None,
    )
    assert score_request_hazards(
        spark, serving_model, '{"plans": []}'
    ) == pytest.approx(expected_hazards(-2 + 0.8))
    assert score_request_hazards(
        spark, serving_model, '{"age": 1e999}'
    ) == pytest.approx(expected_hazards(-2 - 2.4))


def test_extreme_feature_values_produce_valid_probabilities(spark):
    patients = create_df(spark, PATIENTS_SCHEMA, [(1, 1, -1e308)])
    plans = create_df(spark, PLANS_SCHEMA, [(1, 1.7e308, 1.7e308)] * 2)
    (curve,) = scoring.cohort_curves(patients, plans, MODEL).collect()
    assert all(
        0 <= value <= 1 for value in curve.hazard + curve.survival + curve.cum_mortality
    )


def test_model_save_load_round_trip(spark, tmp_path):
    MODEL.save(spark, str(tmp_path))
    assert LinearModel.load(spark, str(tmp_path)) == MODEL
    with pytest.raises(FileNotFoundError):
        LinearModel.load(spark, f"{tmp_path}/absent")


def test_missing_model_raises_for_tables_and_sets_status_for_requests(spark):
    with pytest.raises(ValueError, match="os_180d is not deployed"):
        scoring.score_records(
            create_df(spark, PATIENTS_SCHEMA, []), {}, {"os_180d": "risk"}, ["line_no"]
        )
    requests = create_df(
        spark,
        "model_name STRING, payload STRING",
        [("os_180d", "{}"), ("os_365d", "{")],
    )
    assert collect_sorted_rows(scoring.answer_risk_requests(requests, {})) == [
        ("os_180d", "no_model", None),
        ("os_365d", "invalid", None),
    ]


def test_lists_patients_even_when_none_are_scorable(spark):
    patients = create_df(
        spark,
        PATIENTS_SCHEMA,
        [(1, 10, 70.0), (2, 9, None), (3, None, 1.0), (4, 11, 1.0)],
    )
    invalid_model = LinearModel((Term("age", weight=math.nan),))
    for model, scorable in ((MODEL, True), (invalid_model, False), (None, False)):
        assert collect_sorted_rows(
            scoring.list_scorable_patients(patients, None, model, limit=2)
        ) == [
            (1, "9", scorable),
            (2, "10", scorable),
        ]


def test_survival_matches_cumulative_product_to_full_precision(spark):
    # Reference curve: one (hazard, expected survival) pair per month.
    reference_curve = [
        (0.31133372489214145, 0.6886662751078585),
        (0.4016665654017048, 0.41205205767729935),
        (0.4992099087784443, 0.20635158755224448),
        (0.5968134292791756, 0.0831981889479874),
        (0.6873094641887391, 0.02601528628067271),
        (0.7654753222145901, 0.006101226632469961),
        (0.8289638582339871, 0.0010435302632577058),
        (0.8780044589301842, 0.00012730603908885115),
    ]
    hazards, expected_survival = map(list, zip(*reference_curve))
    curve = with_survival(
        create_df(spark, "hazard ARRAY<DOUBLE>", [(hazards,)])
    ).first()
    assert curve.survival == pytest.approx(expected_survival, rel=1e-15)


def test_cohort_scoring_rejects_plan_level_model(spark):
    with pytest.raises(ValueError, match="single plan rows"):
        scoring.cohort_curves(
            create_df(spark, PATIENTS_SCHEMA, []),
            None,
            LinearModel(MODEL.terms, details={"by_plan": True}),
        )


def test_archived_survival_handles_ragged_arrays(spark):
    curves = [
        (1, [6, None, 3, 6], [0.5, 0.9, 0.2, 1.0, 0.3]),
        (2, [3, 6, 9], [0.5, math.nan, 0.5]),
        (3, [3], None),
    ]
    archive_df = create_df(
        spark,
        "curve_id INT, months ARRAY<INT>, hazard ARRAY<DOUBLE>",
        [*curves, (4, None, [0.1]), (5, [], [])],
    )
    expected = [
        (1, 3, 0.8),
        (1, 1, 0.4),
        (1, 4, 0.0),
        (2, 1, 0.5),
        (2, 2, None),
        (2, 3, None),
        (3, 1, None),
    ]
    assert_same_rows(
        collect_sorted_rows(
            compute_archived_survival(archive_df), "curve_id", "entry_no", "survival"
        ),
        expected,
    )


def test_lookups_join_once_to_single_score_per_patient(spark, small_data, monkeypatch):
    joined_dtypes = []

    def look_up_spy(lookups, patients):
        joined_dtypes.append(
            [dtype for _, dtype in patients.drop("patient_identifier").dtypes]
        )
        return look_up(lookups, patients)

    monkeypatch.setattr(scoring, "look_up", look_up_spy)
    physical_plan = get_physical_plan(
        scoring_queries.score_lookup_curves(spark, small_data)
    )
    assert joined_dtypes == [["double"]]
    assert "Exchange" not in physical_plan and "Join" not in physical_plan


def test_lookups_handle_duplicate_unknown_and_null_ids_with_missing_features(
    spark, tmp_path
):
    patients = create_df(
        spark,
        PATIENTS_SCHEMA,
        [(1, 1, 70.0), (2, 2, 90.0), (3, 3, None), (4, 1, 20.0), (5, None, 30.0)],
    )
    matched_rows = [(1, "1"), (2, "1"), (3, "3"), (None, "2")]
    unmatched_rows = [(4, "01"), (5, ""), (6, None)]
    lookups = create_df(
        spark,
        "lookup_id BIGINT, patient_id STRING",
        2 * (matched_rows + unmatched_rows),
    )
    curves = scoring.answer_lookups(lookups, MODEL, patients, None, str(tmp_path))
    imputed_rows = [
        (*lookup, age) for lookup, age in zip(matched_rows, (70.0, 70.0, 80.0, 90.0))
    ]
    imputed_df = create_df(
        spark, "lookup_id BIGINT, patient_id STRING, age DOUBLE", imputed_rows
    )
    assert collect_sorted_rows(curves) == collect_sorted_rows(
        scoring.predict_survival_curves(imputed_df, MODEL, lookups.columns)
    )
    assert (
        sorted(collect_sorted_rows(spark.read.parquet(f"{tmp_path}/not_found.parquet")))
        == unmatched_rows
    )
    assert scoring.answer_lookups(
        lookups.limit(0), MODEL, patients, None, f"{tmp_path}/empty"
    ).isEmpty()


def test_curve_log_odds_are_computed_once_in_whole_stage_codegen(spark):
    curves = scoring.predict_survival_curves(
        spark.range(3).selectExpr("id", "sqrt(id) AS age"), MODEL, ["id"]
    )
    (plan_node,) = [
        line for line in get_physical_plan(curves).splitlines() if "SQRT" in line
    ]
    assert "*(1) Project" in plan_node and plan_node.count("SQRT") == 1


def test_wide_table_settings_revert_on_exit_and_preserve_explicit_config(spark):
    session, (unset_key, explicit_key) = spark.newSession(), WIDE_TABLE_SETTINGS
    session.conf.unset(unset_key)
    session.conf.set(explicit_key, "123")
    with wide_table_settings(session):
        assert (session.conf.get(unset_key), session.conf.get(explicit_key)) == (
            WIDE_TABLE_SETTINGS[unset_key],
            "123",
        )
    assert (session.conf.get(unset_key, None), session.conf.get(explicit_key)) == (
        None,
        "123",
    )

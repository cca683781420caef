"""Test boundary cases for mortality labels, necrosis labels and visit selection."""

import pytest

from cohortline.functions.labels import (
    at_risk_outcomes,
    censored_label,
    month_label,
    uncensored_label,
)
from cohortline.operators.labels import choose_label
from cohortline.operators.visits import (
    baseline_order_expr,
    nearest_order_expr,
    compute_necrosis_labels,
    select_top_visit,
)
from tests.helpers import collect_sorted_rows, create_df

OUTCOME_SCHEMA = "days_to_death_from_gk DOUBLE, total_fu_time DOUBLE"
VISIT_SCHEMA_TEMPLATE = (
    "line_no BIGINT, patient_identifier BIGINT, time_from_gk_days DOUBLE, {} DOUBLE"
)


def create_visits_df(spark, measure_col, histories):
    rows = [
        (patient_id, *visit)
        for patient_id, history in enumerate(histories)
        for visit in history
    ]
    return create_df(
        spark,
        VISIT_SCHEMA_TEMPLATE.format(measure_col),
        [(line_no, *visit) for line_no, visit in enumerate(rows)],
    ).repartition(3)


def test_mortality_labels_differ_on_censoring_and_negative_days(spark):
    expected = {
        (180, 180): (1, 1, 1, 1, 1),
        (181, 181): (0, 1, 0, 1, 1),
        (0, 0): (1, 1, 1, 0, 1),
        (-5, 400): (0, 1, 1, 0, 1),
        (400, None): (None, 1, 0, 1, None),
        (None, 100): (None, 0, 0, 0, None),
        (None, 180): (0, 0, 0, 0, None),
        (None, 183): (0, 0, 0, 0, 0),
        (None, None): (None, None, 0, 0, None),
    }
    label_exprs = (
        censored_label(180),
        censored_label(None),
        uncensored_label(180),
        uncensored_label(None),
        month_label(6),
    )
    assert {
        row[:2]: row[2:]
        for row in create_df(spark, OUTCOME_SCHEMA, expected)
        .selectExpr("*", *label_exprs)
        .collect()
    } == expected


def test_patient_is_at_risk_through_death_interval(spark):
    expected = {
        (100, 100): [0, 1, None],
        (-3, 500): [1, None, None],
        (None, 200): [0, 0, None],
        (200, 50): [None, None, 1],
    }
    actual_rows = (
        create_df(spark, OUTCOME_SCHEMA, expected)
        .selectExpr("*", at_risk_outcomes([3, 6, 9]))
        .collect()
    )
    assert {row[:2]: row[2] for row in actual_rows} == expected


def test_selects_baseline_and_nearest_visits(spark):
    cases = [
        ([(-30, 90), (1, 70)], 90, 70),
        ([(5, 70), (-5, 90)], 90, 90),
        ([(40, 60), (10, 80)], 80, 80),
        ([(-5, 90), (-1, None), (2, 70)], None, None),
        ([(None, 50), (7, 80)], 80, 80),
        ([(0, 10), (-0.0, 20), (0, 30)], 30, 10),
        ([(4, 10), (4, 20)], 10, 10),
        ([(None, 50)], None, None),
    ]
    histories, *expected = zip(*cases)
    for order_expr, expected_scores in zip(
        (baseline_order_expr(), nearest_order_expr()), expected
    ):
        selected_df = select_top_visit(
            create_visits_df(spark, "kps", histories),
            ["patient_identifier"],
            order_expr,
            {"score": "kps"},
        )
        assert collect_sorted_rows(selected_df) == list(enumerate(expected_scores))


def test_necrosis_window_bounds_are_inclusive(spark):
    cases = [
        ([(180, 2)], (1, 1, 1)),
        ([(30, 1), (181, 3)], (0, 1, 1)),
        ([(-1, 3)], (None, None, 1)),
        ([(30, None), (400, 0)], (None, None, 0)),
        ([(30, None)], (None, None, None)),
        ([(None, 2)], (None, None, 1)),
    ]
    labels_df = compute_necrosis_labels(
        create_visits_df(spark, "ctcae_cns_necrosis", [history for history, _ in cases])
    )
    assert collect_sorted_rows(labels_df) == [
        (patient_id, *labels) for patient_id, (_, labels) in enumerate(cases)
    ]


def test_necrosis_labels_ignore_windows_when_source_has_no_visit_days(spark):
    events = create_visits_df(
        spark, "ctcae_cns_necrosis", [[(None, 2)], [(None, 0), (5, None)]]
    )
    assert collect_sorted_rows(
        compute_necrosis_labels(events.filter("patient_identifier = 0"))
    ) == [(0, 1, 1, 1)]
    labels_by_site = compute_necrosis_labels(
        events.selectExpr("*", "patient_identifier AS site"), ["site"]
    )
    assert collect_sorted_rows(labels_by_site) == [
        (0, 0, 1, 1, 1),
        (1, 1, None, None, 0),
    ]


@pytest.mark.parametrize(
    ("labels", "choice"),
    [
        ([(1, 1), (0, 1), (0, 0)], [("b", False)]),
        ([(1, 1), (1, 1), (0, 0)], [("a", False)]),
        ([(0, 1), (0, None), (None, 0)], [("b", True)]),
        ([(1, 0), (1, 0), (1, None)], []),
    ],
)
def test_selects_first_label_with_two_positive_patients(spark, labels, choice):
    df = create_df(
        spark,
        "patient_identifier BIGINT, a INT, b INT",
        [(patient_id, *values) for patient_id, values in enumerate(labels)] * 2,
    )
    assert (
        collect_sorted_rows(
            choose_label(df, ["a", "b"]).filter("chosen OR leak_warning"),
            "label_name",
            "leak_warning",
        )
        == choice
    )

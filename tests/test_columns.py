"""Test header normalization, alias resolution, leakage screening, column quality rules and rollups."""

import pytest

from cohortline.operators.columns import (
    align_features,
    normalize_headers,
    select_canonical_columns,
    resolve_aliases,
)
from cohortline.operators.profiling import classify_columns, screen_columns
from cohortline.operators.rollups import rollup_by_list, rollup_by_name
from cohortline.presets import COLUMN_QUALITY_RULES, LEAKAGE_PROFILES
from cohortline.queries import features
from tests.helpers import collect_sorted_rows, create_df


@pytest.mark.parametrize(
    ("form", "kept"),
    [
        ("trimmed", {"Max  Dose": 0, "max dose": 1, "MAX_DOSE": 2}),
        ("snake_each", {"max__dose": 0, "max_dose": 1}),
        ("snake_runs", {"max_dose": 0}),
    ],
)
def test_normalize_headers_keeps_first_duplicate(spark, form, kept):
    df = (
        spark.range(1)
        .selectExpr("0", "1", "2")
        .toDF(" Max  Dose ", "max dose", "MAX_DOSE")
    )
    assert normalize_headers(df, form).first().asDict() == kept


def test_resolve_aliases_prefers_earlier_aliases_and_exact_matches():
    headers = ["kps_at_gks", "my v12 total", " KPS ", "kps"]
    aliases = {
        "kps": ("kps", "kps_at_gks"),
        "v12_cc": ("v12",),
    }
    assert resolve_aliases(headers, aliases) == {"kps": 2, "v12_cc": None}
    assert resolve_aliases(headers, aliases, fuzzy=True) == {"kps": 2, "v12_cc": 1}


def test_projection_handles_duplicate_and_dotted_headers(spark):
    df = (
        spark.range(1)
        .selectExpr("'007'", "'18 Gy'", "'20'")
        .toDF("M.R`N", "dose", "dose")
    )
    aliases = {
        "id": ("m.r`n",),
        "dose": ("dose",),
        "age": ("age",),
        "volume": ("volume",),
    }
    assert select_canonical_columns(
        df, aliases, verbatim=["id"], always=["age"]
    ).first().asDict() == {
        "id": "007",
        "dose": 18,
        "age": None,
    }


def test_column_quality_thresholds(spark):
    sparse_exprs = [
        f"IF(id < {count}, double(id), NULL) AS filled_{count}"
        for count in (0, 5, 6, 49, 50)
    ]
    df = spark.range(1000).selectExpr(
        *sparse_exprs, "IF(id < 500, 7D, double('nan')) AS uniform", "'same' AS text"
    )
    results = {
        name: screen_columns(df, df.columns, rule)
        for name, rule in COLUMN_QUALITY_RULES.items()
    }
    assert results["survival"][0] == ["filled_50", "text"]
    assert results["extended"][1] == {
        "all_missing": ["filled_0"],
        "high_missing": ["filled_5"],
        "low_variance_num": ["uniform"],
    }
    assert results["necrosis"][0] == df.columns[1:]


def test_string_columns_are_categorical_up_to_fifty_distinct_values(spark):
    df = spark.range(200).selectExpr(
        "string(id % 50) AS few", "string(id % 51) AS many", "id AS age", "id AS mrn"
    )
    roles = classify_columns(df, {"baseline": LEAKAGE_PROFILES["baseline"]})
    assert dict(collect_sorted_rows(roles, "column_name", "role")) == {
        "few": "category",
        "many": "unused",
        "age": "number",
        "mrn": "leak",
    }


def test_rollups_sum_all_null_values_to_zero_and_skip_id_columns(spark):
    schema = (
        "patient_identifier BIGINT, gk_id BIGINT, num_targets DOUBLE, counter DOUBLE"
    )
    plans = create_df(
        spark, schema, [(1, 7, None, 2.0), (1, 8, None, 4.0), (None, 9, 1.0, 1.0)]
    )
    expected = {"patient_identifier": 1, "num_targets_sum": 0, "num_targets_max": None}
    assert [row.asDict() for row in rollup_by_list(plans).collect()] == [expected]
    assert rollup_by_name(plans).first().asDict() == {
        **expected,
        "counter_mean": 3,
        "counter_max": 4,
    }
    assert rollup_by_name(plans, "substring").first().asDict() == {
        **expected,
        "counter_sum": 6,
        "counter_max": 4,
    }
    assert collect_sorted_rows(rollup_by_list(plans.drop("num_targets"))) == [(1,)]

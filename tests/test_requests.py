"""Test JSON request validation. All malformed payloads are synthetic."""

import math

from cohortline.operators.rollups import rollup_nested
from cohortline.sources.requests import parse_curve_requests, parse_risk_requests
from tests.helpers import create_df

INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    "[{}]",
    "{",
    "{'age': 1}",
    '{"age": 1,}',
    '{"age": NaN}',
    "{} x",
    "{},{}",
    "{}]",
]
INVALID_PAYLOADS += [
    '{"age": [1,]}',
    '{"age": "6\n1"}',
    '{"age": 01}',
    '{"age": 1} // note',
    "{}]}",
    " ",
]


def create_request_log(spark, payloads, model_name="os_365d"):
    return create_df(
        spark,
        "sent STRING, model_name STRING, payload STRING",
        [(payload, model_name, payload) for payload in payloads],
    )


def test_numeric_fields_accept_numbers_and_numeric_strings(spark):
    valid_ages = {
        "61": 61,
        '"61.5"': 61.5,
        '"-6e1"': -60,
        "null": None,
        "1e999": math.inf,
        "0.1234567890123456789": 0.12345678901234568,
    }
    invalid_ages = [
        '"61 y"',
        '""',
        '" 61"',
        '"1d"',
        '"NaN"',
        "true",
        "[61]",
        '{"value": 61}',
    ]
    expected = {
        f'{{"age": {raw_age}}}': (True, age) for raw_age, age in valid_ages.items()
    }
    expected |= {
        payload: (False, None)
        for payload in [
            *(f'{{"age": {raw_age}}}' for raw_age in invalid_ages),
            *INVALID_PAYLOADS,
        ]
    }
    expected['{"age": "old", "age": 2}'] = (True, 2)
    expected |= {
        " {\n} ": (True, None),
        '{"AGE": "old", "v12_cc": []}': (True, None),
        '{"age": 1, "sex": 2}': (False, None),
    }
    assert {
        row.sent: (row.valid, row.age)
        for row in parse_risk_requests(create_request_log(spark, expected)).collect()
    } == expected


def test_model_name_determines_parsed_fields(spark):
    payload = '{"age": "old", "sex": "male", "margin_dose": 18}'
    row = parse_risk_requests(create_request_log(spark, [payload], "rn_180d")).first()
    assert (row.valid, row.margin_dose, row.age, row.sex) == (True, 18, None, None)


def test_curve_requests_apply_defaults_only_to_missing_fields(spark):
    wrong_type_payloads = [
        '{"patient_identifier": null}',
        '{"patient_identifier": 7}',
        '{"plans": null}',
        '{"plans": {}}',
    ]
    wrong_type_payloads += [
        '{"plans": [{}, null]}',
        '{"plans": [18]}',
        '{"plans": [[]]}',
        '{"plans": "[]"}',
        '{"plans": ""}',
        '{"plans": ["{}"]}',
    ]
    expected = dict.fromkeys(
        [*wrong_type_payloads, *INVALID_PAYLOADS], (False, None, None)
    )
    expected |= {
        "{}": (True, "new_patient", 0),
        '{"patient_identifier": "", "plans": [{}, {}]}': (True, "", 2),
    }
    parsed_df = parse_curve_requests(create_request_log(spark, expected)).selectExpr(
        "sent", "valid", "patient_id", "array_size(plans)"
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_nested_rollup_aggregates_only_numeric_plan_fields(spark):
    payload = """{"plans": [{"Num_X": 1, "dose": 18, "text": 1, "flag": 1, "none": null, "a.b": 2, "shot_COUNT": 2},
                         {"Num_X": 2.5, "dose": null, "text": "18", "flag": true, "num_x": 4, "x_count\\n": 3},
                         {"dose": 21}]}"""
    parsed_df = parse_curve_requests(create_request_log(spark, [payload]))
    sum_features = {
        "Num_X_sum": 3.5,
        "Num_X_max": 2.5,
        "num_x_sum": 4,
        "num_x_max": 4,
        "shot_COUNT_sum": 2,
        "shot_COUNT_max": 2,
    }
    mean_features = {
        "dose_mean": 19.5,
        "dose_max": 21,
        "a.b_mean": 2,
        "a.b_max": 2,
        "x_count\n_mean": 3,
        "x_count\n_max": 3,
    }
    assert (
        rollup_nested(parsed_df).first().plan_features == sum_features | mean_features
    )
    assert rollup_nested(parsed_df, ["age", "dose_max"]).first().plan_features == {
        "dose_mean": 19.5,
        "dose_max": 21,
    }
    assert rollup_nested(parsed_df, ["age"]).first().plan_features == {}

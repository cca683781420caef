"""Test parsing of dirty values and escaping of SQL literals. All malformed inputs are synthetic."""

import math
from random import Random

from cohortline.functions.cleaning import clean_number, finite, strict_number, yes_or_no
from cohortline.functions.sql import literal
from tests import brute_force
from tests.helpers import create_df


def apply_rule(spark, rule, values, data_type="STRING"):
    return dict(
        create_df(spark, f"given {data_type}", [(value,) for value in values])
        .selectExpr("given", rule("given"))
        .collect()
    )


def test_lenient_parsing_strips_units_and_separators(spark):
    valid_cases = {
        "18 Gy": 18,
        "1,234.5": 1234.5,
        "18,5": 185,
        "<0.1": 0.1,
        ".5": 0.5,
        "5.": 5,
        "3/4": 34,
        "1e3": 1000,
    }
    valid_cases |= {
        "80%": 80,
        "G2": 2,
        "12d": 12,
        "3.650E+02": 365,
        "\N{MINUS SIGN}7": 7,
        " -7 ": -7,
    }
    invalid_values = [
        "70-80",
        "Grade 2",
        "65 years",
        "NaN",
        "",
        ".",
        "-",
        "1e999",
        "-1e999",
        "1.2.3",
        "٣",
        "Infinity",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_values)
    assert apply_rule(spark, clean_number, expected) == expected


def test_lenient_parsing_matches_python_reference_on_random_text(spark):
    rng = Random(1)
    texts = {
        "".join(rng.choices("0123456789eE+-. ,xé", k=rng.randint(0, 6)))
        for _ in range(3000)
    }
    assert apply_rule(spark, clean_number, texts) == {
        text: brute_force.clean(text) for text in texts
    }


def test_strict_parsing_allows_only_surrounding_whitespace(spark):
    expected = dict.fromkeys([" 12 ", "+12", "1.2E+01", "\t12\n", "12."], 12)
    expected |= dict.fromkeys(
        [
            "12d",
            "12f",
            "1,234",
            "65 y",
            "inf",
            "NaN",
            "1e999",
            "",
            "1 2",
            "\xa012",
            "0x1p3",
            None,
        ]
    )
    assert apply_rule(spark, strict_number, expected) == expected


def test_finite_nulls_only_non_finite_values(spark):
    finite_values = [0.1, -3.0, 5e-324, 1.7e308]
    assert apply_rule(spark, finite, finite_values, "DOUBLE") == {
        value: value for value in finite_values
    }
    assert set(
        apply_rule(
            spark, finite, [math.nan, math.inf, -math.inf, None], "DOUBLE"
        ).values()
    ) == {None}


def test_boolean_parsing_ignores_case_but_not_whitespace(spark):
    expected = dict.fromkeys(["true", "TRUE", "1", "Yes"], True) | dict.fromkeys(
        ["False", "0", "NO"], False
    )
    expected |= dict.fromkeys(["", "y", "n", "1.0", " yes", None])
    assert apply_rule(spark, yes_or_no, expected) == expected


def test_sql_literals_round_trip_special_characters_and_numbers(spark):
    values = [
        "it's",
        "a\\",
        "\\'",
        "${env:HOME}",
        "mélanome",
        "two\nlines",
        "",
        "`",
        -0.1,
        1e300,
        math.inf,
        7,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values

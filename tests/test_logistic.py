"""Test feature preprocessing and logistic regression against a reference solver and Spark ML."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from cohortline.models.logistic import fit_logistic_models, out_of_fold_probabilities
from cohortline.models.preparation import (
    Design,
    impute_and_scale,
    fit_terms,
    prepare,
    with_balanced_weights,
)
from cohortline.operators.batches import aggregate_packed, as_matrix, pack_batches
from tests import brute_force
from tests.helpers import create_df

NUMERIC_FEATURES = ["age", "copy", "offset", "uniform", "only_fold_0", "empty"]
DESIGN = Design(NUMERIC_FEATURES, ["site"])


@pytest.fixture(scope="module")
def records() -> pd.DataFrame:
    rng, n_rows = np.random.default_rng(11), 400
    age = rng.normal(60, 10, n_rows)
    fold = np.arange(n_rows) % 3
    site = rng.choice(
        np.array(["lung", "Lung", "", "it's", "é", None], dtype=object), n_rows
    )
    site[0] = "seen once"
    return pd.DataFrame(
        {
            "fold": fold,
            "label": (
                rng.logistic(size=n_rows) < (age - 68) / 8 + (site == "lung")
            ).astype(int),
            "age": np.where(rng.random(n_rows) < 0.2, np.nan, age),
            "copy": age,
            "offset": 1e9 + rng.integers(0, 3, n_rows),
            "uniform": 0.1,
            "only_fold_0": np.where(fold == 0, rng.random(n_rows), np.nan),
            "empty": np.nan,
            "site": site,
        }
    )


def test_fold_and_final_models_match_reference_solver(spark, records):
    df = spark.createDataFrame(records)
    models = fit_logistic_models(df, DESIGN, n_folds=3)
    scored_df = df.withColumn("held_out", out_of_fold_probabilities(models, DESIGN)[0])
    actual_pdf = scored_df.selectExpr(
        "held_out", f"{models[-1].probability(df)} AS final"
    ).toPandas()
    np.testing.assert_allclose(
        actual_pdf.held_out,
        brute_force.held_out_probabilities(records, NUMERIC_FEATURES, ["site"]),
        atol=1e-6,
    )
    np.testing.assert_allclose(
        actual_pdf.final,
        brute_force.logistic_probabilities(
            records, records, NUMERIC_FEATURES, ["site"]
        ),
        atol=1e-6,
    )
    assert "empty" not in models[-1].features


def test_coefficients_match_spark_ml(spark, records):
    df = spark.createDataFrame(records)
    numeric_cols = ["age", "offset"]
    (model,) = fit_logistic_models(df, Design(numeric_cols), c=0.1)
    scaled_df = impute_and_scale(
        with_balanced_weights(df), model.terms, numeric_cols, ["label", "weight"]
    )
    assembled_df = VectorAssembler(
        inputCols=[f"{name}_scaled" for name in numeric_cols], outputCol="features"
    ).transform(scaled_df)
    estimator = LogisticRegression(
        regParam=1 / (0.1 * len(records)),
        standardization=False,
        weightCol="weight",
        tol=1e-12,
    )
    spark_model = estimator.fit(assembled_df)
    assert [term.weight for term in model.terms] == pytest.approx(
        [*spark_model.coefficients, spark_model.intercept], abs=1e-5
    )


def test_converges_on_separable_data_with_extreme_outlier(spark):
    records = pd.DataFrame(
        {"x": [*range(300), 1e7], "z": [0] * 299 + [1, 0], "label": [0] * 299 + [1, 0]}
    )
    (model,) = fit_logistic_models(spark.createDataFrame(records), Design(["x", "z"]))
    expected = brute_force.fit_logistic_regression(
        brute_force.build_feature_matrix(records, records, ["x", "z"], []),
        records.label,
    )
    assert [term.weight for term in model.terms] == pytest.approx(expected, abs=1e-6)


def test_skips_single_class_folds_and_rejects_invalid_labels(spark):
    df = create_df(
        spark, "fold INT, label INT, x DOUBLE", [(0, 1, 1.0), (0, 0, 2.0), (1, 0, 3.0)]
    )
    models = fit_logistic_models(df, Design(["x"]), n_folds=2)
    assert [model is None for model in models] == [True, False, False]
    assert [
        row[0] is None
        for row in df.select(
            out_of_fold_probabilities(models, Design(["x"]))[0]
        ).collect()
    ] == [True, True, False]
    with pytest.raises(ValueError, match="fewer than two classes"):
        fit_logistic_models(df.where("label = 0"), Design(["x"]))
    with pytest.raises(ValueError, match="0 or 1"):
        fit_logistic_models(df.selectExpr("label + 1 AS label", "x"), Design(["x"]))


def test_fits_intercept_only_model_without_features(spark):
    (model,) = fit_logistic_models(
        spark.range(4).selectExpr("int(id = 0) AS label"), Design([]), balanced=False
    )
    assert [(term.feature, term.weight) for term in model.terms] == [
        ("(intercept)", pytest.approx(np.log(1 / 3)))
    ]


def test_categorical_terms_impute_smallest_mode_and_skip_high_cardinality_columns(
    spark,
):
    df = spark.range(102).selectExpr(
        "IF(id % 2 = 0, 'b', 'a') AS tied",
        "string(id % 51) AS many",
        "string(NULL) AS none",
    )
    (terms,) = fit_terms(df, Design([], ["many", "tied", "none"]))
    assert [(term.name, term.fill_value) for term in terms] == [
        ("tied=a", 1),
        ("tied=b", 0),
    ]


def test_newton_iterations_share_single_source_scan(spark, records):
    rows_read = spark.sparkContext.accumulator(0)
    source_df = spark.createDataFrame(records).coalesce(1)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = source_df.mapInArrow(count_rows, source_df.schema)
    design = Design(["age"])
    prepare(df, design)
    rows_read_by_prepare = rows_read.value
    fit_logistic_models(df, design)
    assert rows_read.value - 2 * rows_read_by_prepare == len(records)


def test_packed_batches_contain_each_row_exactly_once(spark):
    df = spark.range(0, 5000, 1, 1).selectExpr(
        "array_repeat(IF(id % 2 = 0, double(id), NULL), 100) AS entries"
    )
    packed_batches = pack_batches(df)
    totals = aggregate_packed(
        packed_batches,
        lambda batch: np.nansum(as_matrix(batch["entries"]), axis=0),
        np.add,
    )
    assert packed_batches.count() > 1 and list(totals) == [sum(range(0, 5000, 2))] * 100

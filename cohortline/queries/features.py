"""Queries for feature selection, profiling and preprocessing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortline.execution import run_concurrently, materialize
from cohortline.models.linear import require_model
from cohortline.models.preparation import (
    Design,
    feature_slots,
    impute_and_scale,
    fit_terms,
    with_balanced_weights,
)
from cohortline.operators import categories, columns, profiling, sketches
from cohortline.plans import design
from cohortline.plans.curated import build_patient_records
from cohortline.presets import (
    BASELINE_KPS,
    DEATH_DAY,
    DEFAULT_LABEL,
    EXPORTED_AT,
    FOLLOW_UP,
    COLUMN_QUALITY_RULES,
    LEAKAGE_PROFILES,
    LINE_NO,
    PATIENT_ID,
)
from cohortline.queries import curation, inputs
from cohortline.session import new_output_dir
from cohortline.sources.filesystem import write_json_document


def filter_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient records usable for training: those with a non-null 365-day death label."""
    patients_df = build_patient_records(inputs.individual(spark, data_dir))
    return columns.filter_labelled_rows(patients_df, DEFAULT_LABEL).select(
        LINE_NO, PATIENT_ID, "age", "label"
    )


def drop_leaky_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop identifier, outcome and follow-up columns from the standard patient table to prevent data leakage."""
    return columns.drop_leakage_columns(
        inputs.patients(spark, data_dir), LEAKAGE_PROFILES["baseline"], keep=[LINE_NO]
    )


def split_feature_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each column of the standard patient table as numeric, categorical, unused or leakage."""
    column_roles_df = profiling.classify_columns(
        inputs.patients(spark, data_dir).drop(LINE_NO),
        {"baseline": LEAKAGE_PROFILES["baseline"]},
    )
    return column_roles_df.drop("profile")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each column of the patient extract under each model's leakage profile."""
    raw_df = inputs.individual(spark, data_dir).drop(LINE_NO, EXPORTED_AT)
    typed_df = columns.clean_columns(
        raw_df, ["age_diagnosis", "kps_at_gks", FOLLOW_UP, DEATH_DAY]
    )
    leakage_profiles = {
        name: LEAKAGE_PROFILES[name] for name in ("baseline", "necrosis", "survival")
    }
    return profiling.classify_columns(
        typed_df, leakage_profiles, numbers_only=["survival"]
    )


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the wide plan table to the deployed necrosis model's feature set and column order."""
    model = require_model(inputs.models(spark, data_dir, ["rn_180d"]), "rn_180d")
    return columns.align_features(
        curation.build_plans_wide(spark, data_dir), model.features, keep=[LINE_NO]
    )


def design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the extended death models' design matrix in long format and write a report of the dropped columns."""
    training_table = inputs.load_extended_training_table(spark, data_dir)
    write_json_document(
        spark,
        f"{output_dir or new_output_dir(spark, 'design')}/dropped_columns.json",
        training_table.dropped,
    )
    return design.long_matrix(training_table)


def column_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag empty, sparse or constant measures in the wide plan table under each model's column quality rule."""
    plans_df = curation.build_plans_wide(spark, data_dir)
    profile_df = profiling.profile_columns(
        plans_df, [name for name, dtype in plans_df.dtypes if dtype == "double"]
    )
    drop_reason_exprs = [
        f"{profiling.drop_reason_expr(rule)} AS {name}_verdict"
        for name, rule in COLUMN_QUALITY_RULES.items()
    ]
    return profile_df.selectExpr(
        "column_name", "n_rows", "n_filled", *drop_reason_exprs
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts and approximate distinct counts for every column of the three extracts."""
    extracts = inputs.load_extracts(spark, data_dir)._asdict()
    profiles = {
        f"raw_{extract_name}": sketches.approximate_profile(df)
        for extract_name, df in extracts.items()
    }
    return columns.union_with_source(profiles, "table_name")


def approx_cohort_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median of every patient-level plan aggregate in a single pass."""
    return sketches.approximate_medians(
        curation.rollup_by_name(spark, data_dir).drop(PATIENT_ID)
    )


def _preprocess_numeric_features(df: DataFrame, numbers: Sequence[str]) -> DataFrame:
    training_df = materialize(df.select(LINE_NO, *numbers))
    (terms,) = fit_terms(training_df, Design(numbers))
    return impute_and_scale(training_df, terms, numbers, [LINE_NO])


def impute_and_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in four plan measures with the median, then standardize them."""
    measures = ["margin_dose", "beam_on_time", "volume_12gy", "pci"]
    return _preprocess_numeric_features(
        columns.clean_columns(inputs.gkdetails(spark, data_dir), measures), measures
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing age and baseline KPS in each patient record with the exact median."""
    preprocessed_df = _preprocess_numeric_features(
        inputs.patients(spark, data_dir), ["age", BASELINE_KPS]
    )
    return preprocessed_df.select(LINE_NO, "age_filled", f"{BASELINE_KPS}_filled")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute age and baseline KPS in each patient record, then scale them to zero mean and unit variance."""
    preprocessed_df = _preprocess_numeric_features(
        inputs.patients(spark, data_dir), ["age", BASELINE_KPS]
    )
    return preprocessed_df.select(LINE_NO, "age_scaled", f"{BASELINE_KPS}_scaled")


_CATEGORY_COLUMNS = ("sex", "primary_cancer", "extracranial_disease_status")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values in all patient records with the mode of the labelled records."""
    vocabulary = categories.fit_vocabulary(
        inputs.load_labelled_records(spark, data_dir), _CATEGORY_COLUMNS
    )
    return categories.impute_categories(
        inputs.individual(spark, data_dir), vocabulary, _CATEGORY_COLUMNS, [LINE_NO]
    ).drop("width")


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and index the categorical columns of all patient records using a vocabulary fitted on labelled records."""
    vocabulary = categories.fit_vocabulary(
        inputs.load_labelled_records(spark, data_dir), _CATEGORY_COLUMNS
    )
    return categories.encode_categories(
        inputs.individual(spark, data_dir), vocabulary, _CATEGORY_COLUMNS, [LINE_NO]
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active one-hot indicators per patient record; categories unseen in labelled records produce none."""
    vocabulary = categories.fit_vocabulary(
        inputs.load_labelled_records(spark, data_dir), _CATEGORY_COLUMNS
    )
    return categories.active_indicators(
        inputs.individual(spark, data_dir), vocabulary, _CATEGORY_COLUMNS, [LINE_NO]
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights for the labelled records so that both classes have the same total weight."""
    return with_balanced_weights(
        inputs.load_labelled_records(spark, data_dir).select(LINE_NO, "label")
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the baseline model's sparse feature vectors (scaled numeric, then one-hot) with balanced weights."""
    training_table = design.baseline_table(
        columns.filter_labelled_rows(inputs.patients(spark, data_dir), DEFAULT_LABEL)
    )
    (terms,), weighted_df = run_concurrently(
        spark,
        lambda: fit_terms(training_table.rows, training_table.design),
        lambda: with_balanced_weights(training_table.rows),
    )
    return feature_slots(weighted_df, terms, [LINE_NO, "label", "weight"]).select(
        LINE_NO, "slot", "feature", "value", "label", "weight"
    )

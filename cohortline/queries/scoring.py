"""Queries for scoring with deployed models and processing stored survival curves."""

from pyspark.sql import DataFrame, SparkSession

from cohortline.execution import run_concurrently, materialize
from cohortline.functions.survival import is_probability
from cohortline.models.linear import LinearModel, require_model
from cohortline.operators import curves, subjects
from cohortline.operators.columns import align_features, impute_features
from cohortline.operators.labels import expand_horizons
from cohortline.plans import cohort, scoring
from cohortline.plans.curated import (
    build_standard_tables,
    build_wide_patient_table,
    build_wide_plan_table,
)
from cohortline.plans.etl import ExtractPaths
from cohortline.presets import (
    DEATH_MODELS,
    LINE_NO,
    NECROSIS_MODELS,
    PATIENT_ID,
    SESSION_ID,
    SURVIVAL_MODEL,
)
from cohortline.queries import inputs
from cohortline.session import new_output_dir
from cohortline.sources.requests import REQUEST_ID, deduplicate_requests
from cohortline.sources.sinks import write_json_lines
from cohortline.sources.tables import read_optional, read_table, create_report_table


def _load_cohort(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame | None]:
    """Load the wide patient and plan tables. Plans are optional for scoring and may be None."""
    paths = ExtractPaths.in_folder(data_dir)
    patients, gkdetails, timeseries = run_concurrently(
        spark,
        lambda: build_wide_patient_table(inputs.individual(spark, data_dir)),
        lambda: read_optional(spark, paths.gkdetails),
        lambda: read_optional(spark, paths.timeseries),
    )
    return patients, (
        None
        if gkdetails is None or timeseries is None
        else build_wide_plan_table(gkdetails, timeseries)
    )


def _load_survival_model_or_empty(spark: SparkSession, data_dir: str) -> LinearModel:
    return inputs.models(spark, data_dir, [SURVIVAL_MODEL]).get(
        SURVIVAL_MODEL, LinearModel(())
    )


def score_fixed_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a necrosis or death probability, or a failure reason, for each distinct logged request."""
    log = read_table(spark, data_dir, "risk_requests").select(
        REQUEST_ID, "model_name", "payload"
    )
    return scoring.answer_risk_requests(
        deduplicate_requests(log), inputs.load_requested_models(spark, data_dir)
    )


def score_patient_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of death within 180 and 365 days for each stored patient record."""
    records = inputs.patients(spark, data_dir)
    models = inputs.models(spark, data_dir, DEATH_MODELS)
    return scoring.score_records(records, models, DEATH_MODELS, [LINE_NO, PATIENT_ID])


def model_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload the deployed death models, then score every patient record with the reloaded models."""
    folder = output_dir or new_output_dir(spark, "exported-models")
    deployed = inputs.models(spark, data_dir, DEATH_MODELS)
    for name in DEATH_MODELS:
        require_model(deployed, name).save(spark, f"{folder}/{name}")
    reloaded = {
        name: LinearModel.load(spark, f"{folder}/{name}") for name in DEATH_MODELS
    }
    return scoring.score_records(
        inputs.patients(spark, data_dir), reloaded, DEATH_MODELS, [LINE_NO, PATIENT_ID]
    )


def score_plan_necrosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of necrosis within 180 days for each stored plan row."""
    _, plans = build_standard_tables(inputs.load_extracts(spark, data_dir))
    models = inputs.models(spark, data_dir, NECROSIS_MODELS)
    return scoring.score_records(
        plans, models, NECROSIS_MODELS, [LINE_NO, PATIENT_ID, SESSION_ID]
    )


def score_survival_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict survival at 3 to 24 months for each stored patient and write one JSON curve per patient."""
    model = inputs.load_survival_model(spark, data_dir)
    folder = output_dir or new_output_dir(spark, "cohort-curves")
    return curves.explode_curves(
        scoring.write_cohort_curves(model, *_load_cohort(spark, data_dir), folder)
    )


def score_lookup_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a curve for each stored patient lookup, imputing with cohort medians and quarantining unknown IDs."""
    lookups = read_table(spark, data_dir, "curve_lookups")
    model = inputs.load_survival_model(spark, data_dir)
    folder = output_dir or new_output_dir(spark, "lookups")
    return curves.explode_curves(
        scoring.answer_lookups(lookups, model, *_load_cohort(spark, data_dir), folder)
    )


def score_request_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a curve for each request describing a new patient and their plans, quarantining invalid requests."""
    log = read_table(spark, data_dir, "curve_requests")
    model = inputs.load_survival_model(spark, data_dir)
    folder = output_dir or new_output_dir(spark, "request-curves")
    return curves.explode_curves(
        scoring.answer_curve_requests(
            log, model, *_load_cohort(spark, data_dir), folder
        )
    )


def expand_scoring_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deployed survival model's input: one row per patient and horizon, with features in model order."""
    model = inputs.load_survival_model(spark, data_dir)
    grid = expand_horizons(
        cohort.build_scoring_features(*_load_cohort(spark, data_dir), model),
        model.horizons,
    )
    return align_features(grid, model.features, [PATIENT_ID])


def cohort_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cohort median of each feature of the deployed survival model."""
    model = _load_survival_model_or_empty(spark, data_dir)
    medians = cohort.compute_feature_medians(
        materialize(
            cohort.build_scoring_features(*_load_cohort(spark, data_dir), model)
        ),
        model,
    )
    rows = [
        {"feature": name, "n_filled": summary.count, "median": summary.median}
        for name, summary in medians.items()
    ]
    return create_report_table(
        spark, rows, "feature STRING, n_filled BIGINT, median DOUBLE"
    )


def fill_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each patient's survival model features, replacing missing values with cohort medians and infinities with 0."""
    model = inputs.load_survival_model(spark, data_dir)
    features = materialize(
        cohort.build_scoring_features(*_load_cohort(spark, data_dir), model)
    )
    medians = {
        name: summary.median
        for name, summary in cohort.compute_feature_medians(features, model).items()
    }
    return impute_features(features, features.drop(PATIENT_ID).columns, medians)


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of whether the cohort and the deployed survival model are ready for scoring."""
    return cohort.summarize_readiness(
        *_load_cohort(spark, data_dir), _load_survival_model_or_empty(spark, data_dir)
    )


def list_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of patient IDs for a UI picker."""
    return subjects.list_subjects(
        cohort.deduplicate_patients(inputs.individual(spark, data_dir)),
        scoring.PATIENT_LIST_LIMIT,
    )


def list_scorable_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of patients the deployed survival model can score, or of all patients if none qualify."""
    return scoring.list_scorable_patients(
        *_load_cohort(spark, data_dir),
        inputs.models(spark, data_dir, [SURVIVAL_MODEL]).get(SURVIVAL_MODEL),
    )


def lookup_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct lookup to the patient's first record, flagging unknown patient IDs."""
    lookups = (
        read_table(spark, data_dir, "curve_lookups")
        .select("lookup_id", "patient_id")
        .distinct()
    )
    patients = build_wide_patient_table(inputs.individual(spark, data_dir))
    return subjects.look_up(
        lookups, patients.select(PATIENT_ID, LINE_NO, "age", "primary_histology")
    )


def survival_from_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival and cumulative mortality by month for each archived list of hazards."""
    return curves.compute_archived_survival(
        read_table(spark, data_dir, "hazard_archive")
    )


def unpack_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each patient's latest archived curve into one row per month for plotting."""
    return curves.explode_latest_curves(read_table(spark, data_dir, "hazard_archive"))


def pack_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate per-horizon predictions into one curve per run and patient, write them as JSON and read them back."""
    scores = read_table(spark, data_dir, "holdout_scores").filter(
        f"{PATIENT_ID} IS NOT NULL AND {is_probability('y_pred')}"
    )
    hazards = scores.selectExpr(
        "run_name",
        f"string({PATIENT_ID}) AS patient_id",
        "horizon_m AS month",
        "y_pred AS hazard",
    )
    folder = output_dir or new_output_dir(spark, "packed-curves")
    return write_json_lines(
        curves.collect_curves(hazards, ["run_name", "patient_id"]),
        f"{folder}/{scoring.CURVES}",
    )

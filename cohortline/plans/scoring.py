"""Scoring of stored patients, stored plans and request logs with logistic models."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from cohortline.execution import run_concurrently, materialize, wide_table_settings
from cohortline.functions.cleaning import zero_if_infinite
from cohortline.functions.sql import literal, literals, quoted
from cohortline.functions.survival import is_probability, logistic
from cohortline.models.boosting import boosted_probability, load_boosted_model
from cohortline.models.linear import MODEL_FILE, LinearModel, require_model
from cohortline.operators.columns import drop_leakage_columns
from cohortline.operators.curves import CURVE_ARRAY_COLUMNS, with_survival
from cohortline.operators.rollups import rollup_nested
from cohortline.operators.subjects import list_subjects, look_up
from cohortline.plans.cohort import (
    compute_feature_medians,
    deduplicate_patients,
    build_scoring_features,
)
from cohortline.plans.design import with_plan_aggregates
from cohortline.presets import (
    BASELINE_KPS,
    CURVE_REQUEST_NUMERIC_FIELDS,
    INTERVAL,
    LEAKAGE_PROFILES,
    PATIENT_ID,
)
from cohortline.sources.filesystem import read_json_document
from cohortline.sources.requests import (
    REQUEST_ID,
    deduplicate_requests,
    parse_curve_requests,
    parse_risk_requests,
)
from cohortline.sources.sinks import write_json_lines, write_parquet
from cohortline.sources.tables import table_path

CURVES = "curves"
REJECTS = "rejects"
NOT_FOUND = "not_found"
CURVE_SCHEMA = "patient_id STRING, months ARRAY<INT>, hazard ARRAY<DOUBLE>, survival ARRAY<DOUBLE>, cum_mortality ARRAY<DOUBLE>"
PATIENT_LIST_LIMIT = 200


def score_records(
    records: DataFrame,
    models: Mapping[str, LinearModel],
    outputs: Mapping[str, str],
    keep: Sequence[str],
) -> DataFrame:
    """Select ``keep`` and one probability per ``outputs`` entry (model name: column). Raises if a model is missing."""
    features = drop_leakage_columns(records, LEAKAGE_PROFILES["scoring"])
    score_exprs = [
        f"{require_model(models, name).probability(features)} AS {column}"
        for name, column in outputs.items()
    ]
    return records.selectExpr(*keep, *score_exprs)


def score_with_saved_model(
    records: DataFrame, model_dir: str, plans: DataFrame | None = None
) -> DataFrame:
    """Add a ``probability`` column from a saved fixed-horizon model, either logistic or boosted.

    Models that use treatment aggregates require the standard ``plans`` table as well as the patient records.
    """
    spark = records.sparkSession
    features = records if plans is None else with_plan_aggregates(records, plans)[0]
    if read_json_document(spark, f"{model_dir}/{MODEL_FILE}")["kind"] == "logistic":
        probability = expr(LinearModel.load(spark, model_dir).probability(features))
    else:
        model = load_boosted_model(spark, model_dir)
        features = features.selectExpr(
            "*",
            *(
                f"NULL AS {quoted(name)}"
                for name in model.features
                if name not in features.columns
            ),
        )
        probability = boosted_probability(model)
    return features.select(
        *map(quoted, records.columns), probability.alias("probability")
    )


def answer_risk_requests(
    request_log: DataFrame, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Replace each ``payload`` with a ``status`` ("ok", "invalid" or "no_model") and, if ok, a ``probability``."""
    metadata_cols = [name for name in request_log.columns if name != "payload"]
    requests = parse_risk_requests(request_log).selectExpr(
        "*", f"baseline_kps AS {BASELINE_KPS}"
    )
    features = requests.drop(*metadata_cols, "valid")
    status_cases = " ".join(
        f"WHEN model_name = {literal(name)} THEN 'ok'" for name in models
    )
    score_cases = " ".join(
        f"WHEN model_name = {literal(name)} THEN {model.probability(features)}"
        for name, model in models.items()
    )
    return requests.selectExpr(
        *metadata_cols,
        f"CASE WHEN NOT valid THEN 'invalid' {status_cases} ELSE 'no_model' END AS status",
        f"CASE WHEN NOT valid THEN double(NULL) {score_cases} END AS probability",
    )


def time_invariant_log_odds_expr(features: DataFrame, model: LinearModel) -> str:
    """Return a SQL expression over ``features`` for the part of the log-odds that is constant across horizons."""
    return LinearModel(
        tuple(term for term in model.terms if term.feature != INTERVAL)
    ).log_odds(features)


def predict_survival_curves(
    df: DataFrame, model: LinearModel, keep: Sequence[str], timeless: str | None = None
) -> DataFrame:
    """Return the ``keep`` columns and the four curve arrays, treating all other input columns as features.

    Only the ``interval_months`` terms vary by horizon, so the others are evaluated once per row. If ``timeless``
    names a column precomputed with ``time_invariant_log_odds_expr``, no feature columns are needed.
    """
    horizon_offsets = [
        sum(
            (
                term.contribution(month)
                for term in model.terms
                if term.feature == INTERVAL
            ),
            0.0,
        )
        for month in model.horizons
    ]
    # Keep the long sum out of higher-order functions, where it would be interpreted instead of using codegen.
    log_odds_df = df.selectExpr(
        *keep,
        f"{timeless or time_invariant_log_odds_expr(df.drop(*keep), model)} AS _own",
    )
    hazard_expr = f"array({', '.join(logistic(f'_own + {literal(offset)}') for offset in horizon_offsets)})"
    return with_survival(
        log_odds_df.selectExpr(
            *keep,
            f"array({literals(model.horizons)}) AS months",
            f"{hazard_expr} AS hazard",
        )
    )


def cohort_curves(
    patients: DataFrame,
    plans: DataFrame | None,
    model: LinearModel,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Predict a survival curve for every stored patient, passing through the ``keep`` columns."""
    return predict_survival_curves(
        build_scoring_features(patients, plans, model, keep), model, [PATIENT_ID, *keep]
    )


def predict_patient_curve(
    patient_id: str, model: LinearModel, patients: DataFrame, plans: DataFrame | None
) -> dict[str, Any]:
    """Return one stored patient's curve as a dict. Raises ``LookupError`` if the id is unknown."""

    def filter_to_patient(df: DataFrame) -> DataFrame:
        # The typed comparison is pushed down to the scan; the string comparison distinguishes '7' from '007'.
        typed_id = lit(patient_id).try_cast(df.schema[PATIENT_ID].dataType)
        return df.filter(
            (col(PATIENT_ID) == typed_id)
            & (col(PATIENT_ID).cast("string") == patient_id)
        )

    curve = (
        cohort_curves(
            filter_to_patient(patients),
            None if plans is None else filter_to_patient(plans),
            model,
        )
        .drop(PATIENT_ID)
        .first()
    )
    if curve is None:
        raise LookupError(f"there is no patient {patient_id!r}")
    return {"patient_id": patient_id, **curve.asDict()}


def write_cohort_curves(
    model: LinearModel, patients: DataFrame, plans: DataFrame | None, output_dir: str
) -> DataFrame:
    """Overwrite the stored curves with one JSON document per patient, and return the curves."""
    with wide_table_settings(patients.sparkSession):
        curves = materialize(cohort_curves(patients, plans, model))
    write_json_lines(
        curves.selectExpr(f"string({PATIENT_ID}) AS patient_id", *CURVE_ARRAY_COLUMNS),
        f"{output_dir}/{CURVES}",
    )
    return curves


def read_curves(
    spark: SparkSession, output_dir: str, id_type: str = "STRING"
) -> DataFrame:
    """Read the curves written by ``write_cohort_curves``, casting patient ids back to ``id_type``."""
    documents = spark.read.schema(CURVE_SCHEMA).json(
        f"{output_dir}/{CURVES}", mode="FAILFAST"
    )
    return documents.selectExpr(
        f"CAST(patient_id AS {id_type}) AS {PATIENT_ID}", *CURVE_ARRAY_COLUMNS
    )


def prepare_serving_model(
    model: LinearModel, patients: DataFrame, plans: DataFrame | None
) -> tuple[LinearModel, DataFrame]:
    """Return the model with cohort medians as its imputation values, and the materialized cohort features."""
    if not model.features:
        raise ValueError("the model has no feature list")
    cohort = materialize(build_scoring_features(patients, plans, model))
    medians = compute_feature_medians(cohort, model)
    return (
        model.with_fill_values(
            {name: summary.median for name, summary in medians.items()}
        ),
        cohort,
    )


def answer_lookups(
    lookups: DataFrame,
    model: LinearModel,
    patients: DataFrame,
    plans: DataFrame | None,
    output_dir: str,
) -> DataFrame:
    """Return a curve for each distinct lookup of a stored patient. Write unmatched lookups to the not-found table."""
    serving_model, cohort = prepare_serving_model(model, patients, plans)
    # Score before joining to shuffle one value per patient instead of all features. One join feeds both outputs.
    patient_log_odds = cohort.selectExpr(
        PATIENT_ID,
        f"{time_invariant_log_odds_expr(cohort.drop(PATIENT_ID), serving_model)} AS _timeless",
    )
    lookup_results = materialize(
        look_up(lookups.dropDuplicates(["lookup_id"]), patient_log_odds)
    )
    write_parquet(
        lookup_results.filter("NOT found").select(lookups.columns),
        table_path(output_dir, NOT_FOUND),
    )
    return predict_survival_curves(
        lookup_results.filter("found"),
        serving_model,
        ["lookup_id", "patient_id"],
        timeless="_timeless",
    )


def request_curves(request_log: DataFrame, serving_model: LinearModel) -> DataFrame:
    """Add ``valid``, ``patient_id`` and a curve to each logged request. The curve is only meaningful if ``valid``.

    Each request is scored as a new patient, using only its own fields and plans. Infinite values are replaced with 0.
    """
    parsed_requests = parse_curve_requests(
        request_log.selectExpr("*", "payload AS body")
    )
    passthrough_cols = [
        *(name for name in request_log.columns if name != "payload"),
        "body",
        "valid",
        "patient_id",
    ]
    derived_cols = [
        name
        for name in serving_model.features
        if name not in (INTERVAL, *passthrough_cols, *CURVE_REQUEST_NUMERIC_FIELDS)
    ]
    plan_values_expr = f"transform(CAST(array({literals(derived_cols)}) AS ARRAY<STRING>), _name -> plan_features[_name])"
    feature_array_expr = f"transform(array({', '.join(CURVE_REQUEST_NUMERIC_FIELDS)}) || {plan_values_expr}, _x -> {zero_if_infinite('_x')})"
    feature_exprs = [
        f"_sent[{index}] AS {quoted(name)}"
        for index, name in enumerate([*CURVE_REQUEST_NUMERIC_FIELDS, *derived_cols])
    ]
    rolled_up = rollup_nested(parsed_requests, derived_cols, serving_model.rollup_rule)
    features = rolled_up.selectExpr(
        *passthrough_cols, f"{feature_array_expr} AS _sent"
    ).selectExpr(*passthrough_cols, *feature_exprs)
    return predict_survival_curves(
        features, serving_model, passthrough_cols
    ).selectExpr("* EXCEPT (body)", "IF(valid, NULL, body) AS payload")


def split_curves_and_rejects(scored_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``request_curves`` into valid curves and invalid requests as originally logged."""
    curves = scored_requests.filter("valid").select(
        REQUEST_ID, "patient_id", *CURVE_ARRAY_COLUMNS
    )
    return curves, scored_requests.filter("NOT valid").drop(
        "valid", "patient_id", *CURVE_ARRAY_COLUMNS
    )


def answer_curve_requests(
    request_log: DataFrame,
    model: LinearModel,
    patients: DataFrame,
    plans: DataFrame | None,
    output_dir: str,
) -> DataFrame:
    """Write a JSON curve per distinct valid request and return the curves; invalid requests go to the rejects table."""
    serving_model, _ = prepare_serving_model(model, patients, plans)
    curves, rejects = split_curves_and_rejects(
        materialize(request_curves(deduplicate_requests(request_log), serving_model))
    )
    run_concurrently(
        request_log.sparkSession,
        lambda: write_json_lines(curves, f"{output_dir}/{CURVES}"),
        lambda: write_parquet(rejects, table_path(output_dir, REJECTS)),
    )
    return curves


def list_scorable_patients(
    patients: DataFrame,
    plans: DataFrame | None,
    model: LinearModel | None,
    limit: int = PATIENT_LIST_LIMIT,
) -> DataFrame:
    """List the first ``limit`` patients with a finite first hazard, or the first ``limit`` overall if none qualify."""
    if model is None:
        flagged_patients = deduplicate_patients(patients).selectExpr(
            PATIENT_ID, "false AS scorable"
        )
    else:
        serving_model, cohort = prepare_serving_model(model, patients, plans)
        curves = predict_survival_curves(cohort, serving_model, [PATIENT_ID])
        flagged_patients = curves.selectExpr(
            PATIENT_ID, f"{is_probability('hazard[0]')} AS scorable"
        )
    return list_subjects(flagged_patients, limit, preferred="scorable")

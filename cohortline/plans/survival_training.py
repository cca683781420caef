"""Train discrete-time survival models as a single logistic regression over all (patient, horizon) pairs.

By default, labels are cumulative (death by each horizon) and class weights are balanced. This ranks patients well,
but the survival curve compounds the predictions as if they were hazards, which overestimates mortality.
``train_hazard_model`` fits true interval hazards instead.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortline.execution import materialize, rebalance, wide_table_settings
from cohortline.functions.labels import at_risk_outcomes, cumulative_outcomes
from cohortline.functions.sql import literals, quoted
from cohortline.models.linear import LinearModel
from cohortline.models.logistic import fit_logistic_models, out_of_fold_probabilities
from cohortline.models.preparation import Design
from cohortline.operators.columns import require_columns
from cohortline.operators.folds import Folds, grouped_folds
from cohortline.operators.metrics import compute_auc_from_roc, compute_roc_points
from cohortline.operators.profiling import screen_columns
from cohortline.plans.cohort import (
    PLAN_LINE_NO,
    get_feature_columns,
    build_patient_features,
    join_patients_to_plans,
)
from cohortline.plans.design import TrainingResult
from cohortline.presets import (
    BASELINE_FEATURES,
    DEATH_DAY,
    DEFAULT_ROLLUP_RULE,
    FOLLOW_UP,
    HORIZONS,
    COLUMN_QUALITY_RULES,
    INTERVAL,
    LEAKAGE_PROFILES,
    MAX_FOLDS,
    PATIENT_ID,
    SEED,
)
from cohortline.sources.filesystem import write_json_document
from cohortline.sources.sinks import write_parquet
from cohortline.sources.tables import table_path

HELD_OUT, ROC_POINTS = "held_out", "roc_points"
METRICS_FILE = "metrics.json"
MANIFEST_FILE = "features.json"
REEVALUATION_FILE = "reevaluation.json"


def train_survival_model(
    patients: DataFrame,
    plans: DataFrame,
    model_dir: str,
    report_dir: str,
    by_plan: bool = False,
    min_filled_share: float = COLUMN_QUALITY_RULES["survival"].min_filled_share,
    n_folds: int = MAX_FOLDS,
    horizons: Sequence[int] = HORIZONS,
    rollup_rule: str = DEFAULT_ROLLUP_RULE,
) -> TrainingResult:
    """Run patient-grouped cross-validation, then save the model refitted on all rows.

    Plans are aggregated per patient using ``rollup_rule``, which is saved with the model. If ``by_plan`` is set,
    each plan row is a separate training row instead. The out-of-fold predictions, pooled ROC points, metrics and
    feature manifest are written to ``report_dir``.
    """
    spark = patients.sparkSession
    key_columns = [PATIENT_ID, PLAN_LINE_NO] if by_plan else [PATIENT_ID]
    features_df = (
        _build_plan_rows(patients, plans)
        if by_plan
        else build_patient_features(patients, plans, rule=rollup_rule)
    )
    candidate_features = sorted(_get_candidate_features(features_df))
    with wide_table_settings(spark):
        folds = _assign_patient_folds(
            features_df, [*key_columns, *candidate_features], horizons, n_folds
        )
        # Every row has the same horizons, so screening these rows is equivalent to screening the person-period table.
        quality_rule = replace(
            COLUMN_QUALITY_RULES["survival"], min_filled_share=min_filled_share
        )
        features, dropped_columns = screen_columns(
            folds.rows, candidate_features, quality_rule
        )

        model, predictions_df = _cross_validate(
            folds, key_columns, Design(features, horizons=horizons)
        )
        held_out_df = write_parquet(predictions_df, table_path(report_dir, HELD_OUT))
    auc = _write_pooled_roc(held_out_df, report_dir)

    common_fields = {"intervals": list(horizons), "dropped_columns": dropped_columns}
    metrics = {
        "auc_oof": auc,
        "n_rows": model.details["n_rows"],
        "n_features": len(model.features),
        **common_fields,
    }
    write_json_document(spark, f"{report_dir}/{METRICS_FILE}", metrics)
    write_json_document(
        spark,
        f"{report_dir}/{MANIFEST_FILE}",
        {"feature_names": sorted(model.features), **common_fields},
    )
    details = {
        **model.details,
        "dropped_columns": dropped_columns,
        "auc_oof": auc,
        "seed": SEED,
        "by_plan": by_plan,
    }
    replace(model, details={**details, "rollup_rule": rollup_rule}).save(
        spark, model_dir
    )
    return TrainingResult(held_out_df, metrics)


def fit_survival_model(
    patients: DataFrame,
    plans: DataFrame,
    model_dir: str,
    rollup_rule: str = DEFAULT_ROLLUP_RULE,
) -> LinearModel:
    """Fit, save and reload the same final model as ``train_survival_model``, skipping cross-validation."""
    features_df = build_patient_features(patients, plans, rule=rollup_rule)
    candidate_features = sorted(_get_candidate_features(features_df))
    training_df = materialize(
        _with_outcomes(features_df, candidate_features, cumulative_outcomes(HORIZONS))
    )
    features, dropped_columns = screen_columns(
        training_df, candidate_features, COLUMN_QUALITY_RULES["survival"]
    )
    design = Design(features, horizons=HORIZONS)
    (model,) = fit_logistic_models(
        training_df.filter(f"{design.observations} > 0"), design
    )
    details = {
        **model.details,
        "dropped_columns": dropped_columns,
        "rollup_rule": rollup_rule,
    }
    replace(model, details=details).save(patients.sparkSession, model_dir)
    return LinearModel.load(patients.sparkSession, model_dir)


def reevaluate_survival_model(
    model: LinearModel,
    patients: DataFrame,
    plans: DataFrame | None,
    report_dir: str,
    n_folds: int = MAX_FOLDS,
) -> dict[str, Any]:
    """Run patient-grouped cross-validation on current data using a saved model's features and settings.

    Write the pooled ROC points and a pooled AUC report, and return the report. The saved model is not modified.
    """
    if not model.features:
        raise ValueError("the model has no feature list")
    by_plan = model.details.get("by_plan") and plans is not None
    model_features = model.features
    rollup_rule = model.rollup_rule
    features_df = (
        _build_plan_rows(patients, plans)
        if by_plan
        else build_patient_features(patients, plans, model_features, rollup_rule)
    )
    available_features = set(get_feature_columns(features_df))
    numeric_features = [name for name in model.features if name in available_features]
    design = Design(
        numeric_features,
        horizons=model.horizons,
        sees_interval=INTERVAL in model.features,
    )
    folds = _assign_patient_folds(
        features_df, [PATIENT_ID, *design.numbers], model.horizons, n_folds
    )
    n_patients = (
        folds.rows.filter(f"{design.observations} > 0")
        .select(PATIENT_ID)
        .distinct()
        .count()
    )
    if n_patients < n_folds:
        raise ValueError(
            f"{n_folds} folds need as many labelled patients, found {n_patients}"
        )

    fit_params = {
        name: model.details[name] for name in ("balanced", "c") if name in model.details
    }
    refitted_model, predictions_df = _cross_validate(
        folds, [PATIENT_ID], design, **fit_params
    )
    report = {
        "auc_oof": _write_pooled_roc(
            materialize(predictions_df.select("y", "y_pred")), report_dir
        ),
        "n_rows": refitted_model.details["n_rows"],
        "n_patients": n_patients,
        "n_features": len(model.features),
        "intervals": list(model.horizons),
    }
    write_json_document(
        patients.sparkSession, f"{report_dir}/{REEVALUATION_FILE}", report
    )
    return report


def train_hazard_model(
    patients: DataFrame,
    model_dir: str,
    plans: DataFrame | None = None,
    horizons: Sequence[int] = HORIZONS,
) -> LinearModel:
    """Fit, save and reload an unweighted model of death in each interval, conditional on survival to its start.

    This is the discrete-time hazard model of Singer and Willett (1993); the resulting survival curve is calibrated.
    """
    features_df = build_patient_features(patients, plans)
    design = Design(_get_candidate_features(features_df), horizons=horizons)
    training_df = _with_outcomes(
        features_df, design.numbers, at_risk_outcomes(horizons)
    )
    (model,) = fit_logistic_models(
        materialize(training_df).filter(f"{design.observations} > 0"),
        design,
        balanced=False,
    )
    model.save(patients.sparkSession, model_dir)
    return LinearModel.load(patients.sparkSession, model_dir)


def _build_plan_rows(patients: DataFrame, plans: DataFrame) -> DataFrame:
    return rebalance(join_patients_to_plans(patients, plans))


def _get_candidate_features(df: DataFrame) -> list[str]:
    """Return the numeric baseline features and any other numeric features not flagged as leakage by name."""
    leakage_profile = LEAKAGE_PROFILES["survival"]
    return [
        name
        for name in get_feature_columns(df)
        if name in BASELINE_FEATURES or not leakage_profile.leaks(name)
    ]


def _with_outcomes(
    df: DataFrame, columns: Sequence[str], outcomes_expr: str
) -> DataFrame:
    require_columns(df, [DEATH_DAY, FOLLOW_UP], "patient")
    return df.selectExpr(*map(quoted, columns), f"{outcomes_expr} AS label")


def _assign_patient_folds(
    df: DataFrame, columns: Sequence[str], horizons: Sequence[int], n_folds: int
) -> Folds:
    """Add per-horizon labels, materialize the rows and assign patients to folds balanced by non-null label count."""
    labelled_df = materialize(
        _with_outcomes(df, columns, cumulative_outcomes(horizons))
    )
    return grouped_folds(
        labelled_df,
        weight=Design([], horizons=horizons).observations,
        max_folds=n_folds,
    )


def _cross_validate(
    folds: Folds, key_columns: Sequence[str], design: Design, **fit_params: Any
) -> tuple[LinearModel, DataFrame]:
    """Return the model fitted on all labelled rows and an out-of-fold prediction per labelled (row, horizon) pair."""
    labelled_df = folds.rows.filter(f"{design.observations} > 0")
    models = fit_logistic_models(labelled_df, design, folds.count, **fit_params)
    if None in models:
        raise ValueError(
            f"the training set of fold {models.index(None)} has fewer than two classes"
        )
    explode_horizons_expr = f"inline(arrays_zip(array({literals(design.horizons)}), label, _held_out)) AS (horizon_m, y, y_pred)"
    scored_df = labelled_df.select(
        *key_columns,
        "fold",
        "label",
        out_of_fold_probabilities(models, design).alias("_held_out"),
    )
    predictions_df = scored_df.select(
        *key_columns, "fold", expr(explode_horizons_expr)
    ).filter("y IS NOT NULL")
    return models[-1], predictions_df.select(
        *key_columns, "horizon_m", "y", "fold", "y_pred"
    )


def _write_pooled_roc(held_out_df: DataFrame, report_dir: str) -> float:
    """Write the pooled ROC points and return the AUC."""
    return (
        compute_auc_from_roc(
            write_parquet(
                compute_roc_points(held_out_df), table_path(report_dir, ROC_POINTS)
            )
        )
        .first()
        .auc
    )

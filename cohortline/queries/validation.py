"""Queries for cross-validation fold assignment and holdout evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cohortline.execution import materialize
from cohortline.operators import metrics
from cohortline.operators.columns import filter_labelled_rows
from cohortline.operators.folds import (
    group_stratified_folds,
    grouped_folds,
    stratified_folds,
)
from cohortline.operators.joins import lookup_join
from cohortline.operators.visits import compute_necrosis_labels
from cohortline.plans import evaluation
from cohortline.plans.curated import build_wide_tables
from cohortline.plans.etl import PATIENTS, PLANS
from cohortline.plans.site_etl import run_site_etl
from cohortline.presets import (
    DEATH_MODELS,
    LINE_NO,
    NECROSIS_MODELS,
    PATIENT_ID,
    SESSION_MEASURES,
)
from cohortline.queries import inputs
from cohortline.session import new_output_dir
from cohortline.sources.sinks import write_csv, write_json_lines
from cohortline.sources.tables import read_table


def folds_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled patient records to stratified folds using a fixed seed."""
    folds = stratified_folds(
        inputs.load_labelled_records(spark, data_dir).select(LINE_NO, "label"),
        [LINE_NO],
    )
    return folds.rows.select(
        LINE_NO, "label", lit(folds.count).alias("n_folds"), "fold"
    )


def folds_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each treated patient to a fold, roughly balancing plan row counts across folds."""
    plans = inputs.gkdetails(spark, data_dir).dropna(subset=[PATIENT_ID])
    folds = grouped_folds(
        plans.groupBy(PATIENT_ID).agg(expr("count(*) AS n_rows")), weight="n_rows"
    )
    return folds.rows.select(
        PATIENT_ID, "n_rows", lit(folds.count).alias("n_folds"), "fold"
    )


def folds_group_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign plan rows to patient-grouped folds stratified on the rare necrosis label, flagging any row-level fallback."""
    plans = inputs.gkdetails(spark, data_dir).select(LINE_NO, PATIENT_ID)
    labels = compute_necrosis_labels(inputs.load_events(spark, data_dir)).select(
        PATIENT_ID, "label_rn_180d"
    )
    folds = group_stratified_folds(
        materialize(
            filter_labelled_rows(
                lookup_join(plans, labels, [PATIENT_ID], LINE_NO), "label_rn_180d"
            )
        ),
        [LINE_NO],
    )
    cv_metadata = {
        "cv_kind": folds.kind,
        "leak_warning": folds.leak_warning,
        "n_folds": folds.count,
    }
    return folds.rows.select(
        LINE_NO,
        PATIENT_ID,
        "label",
        *(lit(value).alias(name) for name, value in cv_metadata.items()),
        "fold",
    )


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve from each run's pooled holdout predictions."""
    return metrics.compute_roc_points(
        _read_holdout_scores(spark, data_dir), ["run_name"]
    ).drop("pos", "neg")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's downsampled ROC curve for plotting, along with that curve's AUC."""
    return metrics.compute_downsampled_roc(
        _read_holdout_scores(spark, data_dir), ["run_name"]
    )


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact AUC, average precision and Brier score, pooled ("all") and per horizon."""
    scores = _read_holdout_scores(spark, data_dir).selectExpr(
        "*", "explode(array(string(horizon_m), 'all')) AS horizon"
    )
    return metrics.compute_binary_metrics(scores, ["run_name", "horizon"])


def _compute_fold_metric(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return metrics.compute_binary_metrics(
        _read_holdout_scores(spark, data_dir), ["run_name", "fold"]
    ).select("run_name", "fold", metric)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC per run and fold."""
    return _compute_fold_metric(spark, data_dir, "auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average precision per run and fold."""
    return _compute_fold_metric(spark, data_dir, "average_precision")


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score per run and fold."""
    fold_metrics = metrics.compute_calibration_bins(
        _read_holdout_scores(spark, data_dir), ["run_name", "fold"], bands=1
    )
    return fold_metrics.select("run_name", "fold", "brier")


def cv_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the mean and spread of each run's per-fold metrics and write one JSON report per run."""
    summary = metrics.summarize_cross_validation(
        _read_holdout_scores(spark, data_dir), ["run_name"]
    )
    return write_json_lines(
        summary, f"{output_dir or new_output_dir(spark, 'cross-validation')}/reports"
    )


def tune_boosting_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best number of boosting rounds from stored trials, per fold and for each label's final fit."""
    return metrics.select_best_boosting_rounds(
        read_table(spark, data_dir, "boosting_trials"), ["label_name"]
    )


def auc_by_horizon(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the deployed survival model's AUC for each death label and write the results as CSV."""
    patients, plans = build_wide_tables(inputs.load_extracts(spark, data_dir))
    auc_by_label = materialize(
        evaluation.compute_auc_by_label(
            patients, plans, inputs.load_survival_model(spark, data_dir)
        )
    )
    write_csv(
        auc_by_label,
        f"{output_dir or new_output_dir(spark, 'evaluation')}/auc_by_horizon",
    )
    return auc_by_label


def calibration_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed survival model's predicted mortality with observed deaths, by horizon and risk bin."""
    return evaluation.compute_calibration(
        *build_wide_tables(inputs.load_extracts(spark, data_dir)),
        inputs.load_survival_model(spark, data_dir),
    )


def validate_on_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the deployed risk models' AUC, average precision and Brier score per batch of external site uploads."""
    uploads = read_table(spark, data_dir, "site_uploads")
    folder = output_dir or new_output_dir(spark, "site-etl")
    tables = run_site_etl(uploads, folder, SESSION_MEASURES)
    models = inputs.models(spark, data_dir, DEATH_MODELS | NECROSIS_MODELS)
    return evaluation.validate_by_batch(tables[PATIENTS], tables[PLANS], models)

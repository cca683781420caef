"""Model evaluation against observed outcomes in the stored cohort or in other hospitals' cohorts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortline.execution import materialize
from cohortline.functions.labels import cumulative_outcomes
from cohortline.functions.sql import literal
from cohortline.models.linear import LinearModel
from cohortline.operators.columns import union_with_source
from cohortline.operators.metrics import (
    compute_binary_metrics,
    compute_calibration_bins,
)
from cohortline.plans.scoring import cohort_curves, score_records
from cohortline.presets import (
    DEATH_DAY,
    DEATH_MODELS,
    FOLLOW_UP,
    LABEL_MONTHS,
    NECROSIS_MODELS,
)

# Round mortality so that patients with identical features tie, regardless of the summation order of their plans.
_DECIMALS = 9


def compute_auc_by_label(
    patients: DataFrame, plans: DataFrame | None, model: LinearModel
) -> DataFrame:
    """Compute the AUC for each death label, using cumulative mortality at the label's horizon as the score."""
    label_months = {
        label: month for label, month in LABEL_MONTHS.items() if month in model.horizons
    }
    stack_args = ", ".join(
        f"{literal(label)}, {label}, round(cum_mortality[{model.horizons.index(month)}], {_DECIMALS})"
        for label, month in label_months.items()
    )
    curves = cohort_curves(patients, plans, model, keep=list(label_months))
    metrics = compute_binary_metrics(
        materialize(
            curves.selectExpr(
                f"stack({len(label_months)}, {stack_args}) AS (label, y, y_pred)"
            )
        ),
        ["label"],
    )
    # A second, global aggregation guarantees one row per label, even when the cohort is empty.
    label_structs = ", ".join(
        f"struct({literal(label)} AS label, {month} AS months, "
        f"max(auc) FILTER (WHERE label = {literal(label)}) AS auc, "
        f"nvl(max(n_rows) FILTER (WHERE label = {literal(label)}), 0) AS n)"
        for label, month in label_months.items()
    )
    return metrics.selectExpr(f"array({label_structs}) AS labels").selectExpr(
        "inline_outer(labels)"
    )


def compute_calibration(
    patients: DataFrame, plans: DataFrame | None, model: LinearModel
) -> DataFrame:
    """Compare predicted and observed mortality per horizon and risk bin, excluding censored observations."""
    curves = cohort_curves(patients, plans, model, keep=[DEATH_DAY, FOLLOW_UP])
    explode_expr = f"inline(arrays_zip(months, {cumulative_outcomes(model.horizons)}, cum_mortality)) AS (horizon_m, y, p)"
    predictions = curves.selectExpr(explode_expr).selectExpr(
        "horizon_m", "y", f"round(p, {_DECIMALS}) AS y_pred"
    )
    return compute_calibration_bins(predictions, ["horizon_m"])


def validate_by_batch(
    patients: DataFrame, plans: DataFrame, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Evaluate the risk models on curated uploads, per ``batch`` and pooled as "all". Raises if a model is missing."""
    tables_by_model = dict.fromkeys(DEATH_MODELS, patients) | dict.fromkeys(
        NECROSIS_MODELS, plans
    )
    scores_by_model = {
        name: score_records(df, models, {name: "p"}, ["batch_id", f"label_{name} AS y"])
        for name, df in tables_by_model.items()
    }
    scores = materialize(union_with_source(scores_by_model, "model_name")).selectExpr(
        "model_name",
        "explode(array(string(batch_id), 'all')) AS batch",
        "y",
        f"round(p, {_DECIMALS}) AS y_pred",
    )
    group_cols = ["model_name", "batch"]
    count_exprs = [
        "count(*) AS n_scored",
        "count(y) AS n_labelled",
        "count_if(y = 1) AS n_pos",
    ]
    metrics = compute_binary_metrics(scores, group_cols).drop("n_rows", "n_pos")
    return (
        scores.groupBy(group_cols)
        .agg(*map(expr, count_exprs))
        .join(metrics, group_cols, "left")
    )

"""Build survival model inputs from the stored cohort: one row of numeric features per patient."""

import math
import sys
from collections.abc import Collection
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cohortline.functions.cleaning import finite
from cohortline.functions.sql import literal, literals, quoted
from cohortline.models.linear import LinearModel
from cohortline.operators.columns import (
    align_features,
    numeric_columns,
    require_columns,
)
from cohortline.operators.joins import fanout_join
from cohortline.operators.rollups import rollup_by_name
from cohortline.operators.subjects import first_row_per_key
from cohortline.operators.summaries import ColumnSummary, summarize_columns
from cohortline.presets import (
    DEFAULT_ROLLUP_RULE,
    INTERVAL,
    LEAKAGE_PROFILES,
    LINE_NO,
    PATIENT_ID,
)

PLAN_LINE_NO = "plan_line_no"


def deduplicate_patients(patients: DataFrame) -> DataFrame:
    """Keep the first record for each non-null patient id."""
    require_columns(patients, [LINE_NO, PATIENT_ID], "patient")
    return first_row_per_key(patients.filter(f"{PATIENT_ID} IS NOT NULL"), [PATIENT_ID])


def build_patient_features(
    patients: DataFrame,
    plans: DataFrame | None,
    features: Collection[str] | None = None,
    rule: str = DEFAULT_ROLLUP_RULE,
) -> DataFrame:
    """Left-join each patient's first record to their plan aggregates, optionally limited to those in ``features``."""
    deduped_df = deduplicate_patients(patients)
    return (
        deduped_df
        if plans is None
        else deduped_df.join(rollup_by_name(plans, rule, features), PATIENT_ID, "left")
    )


def join_patients_to_plans(patients: DataFrame, plans: DataFrame) -> DataFrame:
    """Left-join deduplicated patients to their plan rows; a patient without plans appears once."""
    return fanout_join(
        deduplicate_patients(patients),
        plans.withColumnRenamed(LINE_NO, PLAN_LINE_NO),
        [PATIENT_ID],
        PLAN_LINE_NO,
        "_plan",
    )


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the numeric columns a survival model may use, excluding id, outcome and follow-up columns."""
    return [
        name
        for name in numeric_columns(df)
        if not LEAKAGE_PROFILES["scoring"].leaks(name)
    ]


def build_scoring_features(
    patients: DataFrame,
    plans: DataFrame | None,
    model: LinearModel,
    passthrough_cols: Collection[str] = (),
) -> DataFrame:
    """Return each patient's id, ``passthrough_cols`` and features in model order; missing features are null."""
    if model.details.get("by_plan"):
        raise ValueError(
            "a model trained on single plan rows cannot score whole patients"
        )
    features = [
        name
        for name in model.features
        if name not in (INTERVAL, PATIENT_ID, *passthrough_cols)
    ]
    features_df = build_patient_features(patients, plans, features, model.rollup_rule)
    selected_df = features_df.selectExpr(
        *map(quoted, [PATIENT_ID, *passthrough_cols, *get_feature_columns(features_df)])
    )
    return align_features(selected_df, features, [PATIENT_ID, *passthrough_cols])


def compute_feature_medians(
    cohort: DataFrame, model: LinearModel
) -> dict[str, ColumnSummary]:
    """Compute the count and exact median of each model feature, counting each patient once per horizon.

    ``cohort`` must be the materialized output of ``build_scoring_features``.
    """
    # Use the median horizon as a constant interval column, which yields both the patient count and the right median.
    features_df = cohort.drop(PATIENT_ID).withColumn(
        INTERVAL, lit(float(median(model.horizons)))
    )
    # Clamp infinities to the finite range so that overflowed aggregates still count towards the median.
    max_float = sys.float_info.max
    clamp_exprs = [
        f"IF(abs({name}) = double('inf'), signum({name}) * {literal(max_float)}, {name}) AS {name}"
        for name in map(quoted, model.features)
    ]
    (summaries,) = summarize_columns(
        align_features(features_df, model.features).selectExpr(*clamp_exprs),
        model.features,
    )

    def restore_infinity(value: float | None) -> float | None:
        return (
            math.copysign(math.inf, value)
            if value and abs(value) >= max_float / 2
            else value
        )

    return {
        name: ColumnSummary(
            summary.count * len(model.horizons), median=restore_infinity(summary.median)
        )
        for name, summary in zip(model.features, summaries)
    }


def summarize_readiness(
    patients: DataFrame, plans: DataFrame | None, model: LinearModel
) -> DataFrame:
    """Return a one-row scoring readiness summary with counts of patients, features and features that have a median."""
    cohort = build_scoring_features(patients, plans, model).withColumn(
        INTERVAL, lit(1.0)
    )
    available_features = [
        name for name in model.features if name in cohort.columns and name != PATIENT_ID
    ]
    has_median = [
        f"int(count({finite(quoted(name))}) > 0)" for name in available_features
    ]
    counts_df = cohort.selectExpr(
        "count(*) AS n_patients", f"{' + '.join(has_median) or '0'} AS medians_nonnull"
    )
    return counts_df.select(
        "n_patients",
        lit(len(model.features)).alias("n_features"),
        expr(f"array({literals(model.horizons)}) AS intervals"),
        lit(plans is not None and not plans.isEmpty()).alias("has_plans"),
        "medians_nonnull",
    )

"""Per-patient visit aggregations: the baseline visit, the visit nearest to treatment, and necrosis labels.

Each aggregate has fixed-size state, so it is partially aggregated before the shuffle and tolerates skew: a patient
id with a third of all visits costs no more than any other. The streaming job uses the same expressions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortline.functions.sql import quoted
from cohortline.operators.joins import lookup_join
from cohortline.presets import (
    BASELINE_KPS,
    GRADE,
    LINE_NO,
    NECROSIS_LABELS,
    PATIENT_ID,
    SEVERE_GRADE,
    VISIT_DAY,
)


def baseline_order_expr(line_col: str = LINE_NO) -> str:
    """Build a sort key that prefers the latest visit on or before day 0, then the earliest after. Null if undated."""
    sort_key = f"struct({VISIT_DAY} > 0 AS later, abs({VISIT_DAY}) AS gap, IF({VISIT_DAY} > 0, {line_col}, ~{line_col}) AS tie)"
    return f"IF({VISIT_DAY} IS NULL, NULL, {sort_key})"


def nearest_order_expr(line_col: str = LINE_NO) -> str:
    """Build a sort key that orders visits by distance from day 0, then day, then line number. Null if undated."""
    return f"IF({VISIT_DAY} IS NULL, NULL, struct(abs({VISIT_DAY}) AS gap, {VISIT_DAY} > 0 AS later, {line_col} AS tie))"


def select_top_visit(
    visits: DataFrame, keys: Sequence[str], order_expr: str, columns: Mapping[str, str]
) -> DataFrame:
    """Select ``columns`` (alias: source column) from the top-ranked visit for each key, preserving null values."""
    agg_exprs = [
        expr(f"min_by({quoted(source)}, _rank) AS {quoted(alias)}")
        for alias, source in columns.items()
    ]
    return (
        visits.selectExpr("*", f"{order_expr} AS _rank").groupBy(*keys).agg(*agg_exprs)
    )


def get_baseline_scores(
    events: DataFrame, keys: Sequence[str] = (PATIENT_ID,), line_col: str = LINE_NO
) -> DataFrame:
    """Return each patient's performance score as of treatment day."""
    return select_top_visit(
        events, keys, baseline_order_expr(line_col), {BASELINE_KPS: "kps"}
    )


def necrosis_agg_exprs() -> list[str]:
    """Build one aggregate per label: 1 if any grade in its window is severe, 0 if all are milder, null if none exist."""
    is_severe = f"int({GRADE} >= {SEVERE_GRADE})"
    return [
        f"max({is_severe if days is None else f'IF({VISIT_DAY} BETWEEN 0 AND {days}, {is_severe}, NULL)'}) AS {label}"
        for label, days in NECROSIS_LABELS.items()
    ]


def compute_necrosis_labels(
    events: DataFrame, source_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the three necrosis labels for each non-null patient id.

    If a source has no dated visits, the time windows cannot be applied and all its labels fall back to the any-time
    label. ``source_keys`` distinguishes sources with unrelated patient ids; by default the table is a single source.
    """
    labels_df = (
        events.dropna(subset=[PATIENT_ID])
        .groupBy(*source_keys, PATIENT_ID)
        .agg(*map(expr, necrosis_agg_exprs()))
    )
    dated_df = events.filter(f"{VISIT_DAY} IS NOT NULL")
    if source_keys:
        labels_df = lookup_join(
            labels_df,
            dated_df.selectExpr(*source_keys, "true AS _dated").distinct(),
            source_keys,
            PATIENT_ID,
        )
    else:
        labels_df = labels_df.withColumn("_dated", dated_df.exists())
    return labels_df.selectExpr(
        *source_keys,
        PATIENT_ID,
        *(f"IF(_dated, {label}, label_rn_any) AS {label}" for label in NECROSIS_LABELS),
    )

"""Survival curves in two formats: one row per curve with parallel arrays, or one row per month.

Cumulative survival is computed within each row, so converting hazards to survival needs no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from cohortline.functions.survival import (
    complements,
    is_probability,
    cumulative_survival,
)
from cohortline.presets import PATIENT_ID

CURVE_ARRAY_COLUMNS = ("months", "hazard", "survival", "cum_mortality")


def with_survival(curves_df: DataFrame) -> DataFrame:
    """Add ``survival`` and ``cum_mortality`` array columns. The ``hazard`` array must be ordered by month."""
    survival_df = curves_df.selectExpr(
        "*", f"{cumulative_survival('hazard')} AS survival"
    )
    return survival_df.selectExpr("*", f"{complements('survival')} AS cum_mortality")


def explode_curves(curves_df: DataFrame) -> DataFrame:
    """Explode each curve into one row per month. Curves must be non-empty."""
    array_cols = ", ".join(CURVE_ARRAY_COLUMNS)
    # With plain inline, Spark would infer a filter on the array size and recompute each curve inside it.
    points_expr = f"inline_outer(arrays_zip({array_cols})) AS (month, hazard, survival, cum_mortality)"
    return curves_df.selectExpr(f"* EXCEPT ({array_cols})", points_expr)


def collect_curves(hazards_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect ``month`` and ``hazard`` rows into one curve per key, averaging the hazards within each month."""
    monthly_df = hazards_df.groupBy(*keys, "month").agg(avg("hazard").alias("hazard"))
    points_df = monthly_df.groupBy(*keys).agg(
        expr("sort_array(collect_list(struct(month, hazard))) AS points")
    )
    return with_survival(
        points_df.selectExpr(*keys, "points.month AS months", "points.hazard AS hazard")
    )


def compute_archived_survival(archive_df: DataFrame) -> DataFrame:
    """Compute survival at each non-null month of stored ``months`` and ``hazard`` arrays.

    The arrays may be unsorted and differ in length. A missing or invalid hazard becomes null, as does survival from
    that entry onwards.
    """
    hazard = "get(hazard, _place)"
    entry = f"struct(_month AS month, _place + 1 AS entry_no, IF({is_probability(hazard)}, {hazard}, NULL) AS hazard)"
    dated_entries = f"filter(transform(months, (_month, _place) -> {entry}), _entry -> _entry.month IS NOT NULL)"
    curves_df = (
        archive_df.filter("exists(months, _month -> _month IS NOT NULL)")
        .selectExpr("curve_id", f"sort_array({dated_entries}) AS entries")
        .selectExpr("*", f"{cumulative_survival('entries.hazard')} AS survival")
    )
    return curves_df.selectExpr(
        "curve_id", "inline_outer(arrays_zip(entries, survival)) AS (entry, survival)"
    ).selectExpr(
        "curve_id",
        "entry.entry_no",
        "entry.month",
        "entry.hazard",
        "survival",
        "1 - survival AS cum_mortality",
    )


def explode_latest_curves(archive_df: DataFrame) -> DataFrame:
    """Explode each patient's latest saved curve into one row per ``months`` entry, numbered in stored order."""
    latest_df = archive_df.groupBy(PATIENT_ID).agg(
        expr(
            "max_by(struct(curve_id, months, hazard), struct(saved_at, curve_id)) AS curve"
        )
    )
    return latest_df.selectExpr(
        PATIENT_ID, "curve", "posexplode(curve.months) AS (place, month)"
    ).selectExpr(
        PATIENT_ID,
        "place + 1 AS entry_no",
        "curve.curve_id",
        "month",
        "nanvl(get(curve.hazard, place), NULL) AS hazard",
    )

"""DataFrame operators for adding outcome labels, comparing label definitions and selecting a training label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cohortline.functions.labels import (
    censored_label,
    cumulative_outcomes,
    month_label,
    uncensored_label,
)
from cohortline.functions.sql import literal, literals, quoted
from cohortline.presets import (
    DEATH_LABELS,
    HORIZONS,
    INTERVAL,
    LABEL_MONTHS,
    PATIENT_ID,
)

UNKNOWN_LABEL = -1


def with_censored_labels(df: DataFrame) -> DataFrame:
    """Add the three death labels, null where follow-up ended too early to determine the outcome."""
    return df.selectExpr(
        "*",
        *(f"{censored_label(days)} AS {label}" for label, days in DEATH_LABELS.items()),
    )


def with_uncensored_labels(df: DataFrame) -> DataFrame:
    """Add the three death labels, treating patients without a recorded death as alive."""
    return df.selectExpr(
        "*",
        *(
            f"{uncensored_label(days)} AS {label}"
            for label, days in DEATH_LABELS.items()
        ),
    )


def with_month_labels(df: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Add a ``y_<month>m`` column with the outcome at each horizon: dead, alive or unknown."""
    return df.selectExpr(
        "*", *(f"{month_label(month)} AS y_{month}m" for month in horizons)
    )


def expand_horizons(df: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Explode each row into one row per horizon, adding the horizon as the ``interval_months`` feature."""
    return df.selectExpr(
        "*", f"explode(array({literals(map(float, horizons))})) AS {INTERVAL}"
    )


def expand_person_periods(
    df: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Explode each row by ``horizon_m``, adding ``interval_months`` and the outcome ``y``: dead, alive or unknown."""
    periods = f"inline(arrays_zip(array({literals(horizons)}), {cumulative_outcomes(horizons)})) AS (horizon_m, y)"
    return df.selectExpr("*", periods).selectExpr(
        "*", f"double(horizon_m) AS {INTERVAL}"
    )


def compare_death_labels(df: DataFrame) -> DataFrame:
    """Count rows per horizon and combination of the three label definitions, encoding unknown as -1."""
    label_structs = [
        f"struct({literal(label.rpartition('_')[2])} AS horizon, "
        f"nvl({censored_label(days)}, {UNKNOWN_LABEL}) AS standard_label, "
        f"{uncensored_label(days)} AS wide_label, "
        f"{UNKNOWN_LABEL if days is None else f'nvl({month_label(LABEL_MONTHS[label])}, {UNKNOWN_LABEL})'} AS grid_label)"
        for label, days in DEATH_LABELS.items()
    ]
    labels_df = df.selectExpr(f"inline(array({', '.join(label_structs)}))")
    return labels_df.groupBy(labels_df.columns).agg(expr("count(*) AS n_rows"))


def choose_label(
    df: DataFrame, labels: Sequence[str], id_col: str = PATIENT_ID
) -> DataFrame:
    """Return one row per label, in priority order, with its patient counts by class and whether it is chosen.

    A patient is positive if any of their rows is. A label is usable if both classes are present. The first usable
    label with at least two positive patients is chosen, since grouping folds by patient requires that many.
    Otherwise, the first usable label is chosen with a leakage warning.
    """
    patients_df = (
        df.dropna(subset=[id_col])
        .groupBy(id_col)
        .agg(*(F.max(quoted(name)).alias(name) for name in labels))
    )
    count_exprs = [
        f"struct({literal(name)} AS label_name, "
        f"count_if({quoted(name)} = 1) AS pos, count_if({quoted(name)} = 0) AS neg)"
        for name in labels
    ]
    leakage_safe, usable = (
        f"filter(counts, _label -> _label.pos >= {min_pos} AND _label.neg > 0)"
        for min_pos in (2, 1)
    )
    return (
        patients_df.selectExpr(f"array({', '.join(count_exprs)}) AS counts")
        .selectExpr(
            f"get({leakage_safe} || {usable}, 0).label_name AS choice", "inline(counts)"
        )
        .selectExpr(
            "label_name",
            "pos AS pos_patients",
            "neg AS neg_patients",
            "pos > 0 AND neg > 0 AS usable",
            "label_name <=> choice AS chosen",
            "label_name <=> choice AND pos < 2 AS leak_warning",
        )
    )

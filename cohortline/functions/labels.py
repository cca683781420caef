"""Three mortality label definitions, which differ in how they handle censoring, negative days and month length."""

from collections.abc import Sequence

from cohortline.functions.sql import literal
from cohortline.presets import DAYS_PER_MONTH, DEATH_DAY, FOLLOW_UP


def censored_label(
    days: int | None, death_day: str = DEATH_DAY, follow_up: str = FOLLOW_UP
) -> str:
    """Return 1 for a death from day 0 to ``days``, else 0 if follow-up reaches ``days``, else null (censored).

    If ``days`` is None, return 1 for any recorded death, else 0 for any recorded follow-up.
    """
    if days is None:
        return f"CASE WHEN {death_day} IS NOT NULL THEN 1 WHEN {follow_up} IS NOT NULL THEN 0 END"
    return f"CASE WHEN {death_day} BETWEEN 0 AND {days} THEN 1 WHEN {follow_up} >= {days} THEN 0 END"


def uncensored_label(days: int | None, death_day: str = DEATH_DAY) -> str:
    """Return 1 for a death up to ``days`` (if None, any death after day 0), else 0 regardless of follow-up."""
    return (
        f"IF({death_day} > 0, 1, 0)"
        if days is None
        else f"IF({death_day} <= {days}, 1, 0)"
    )


def month_label(
    month: int, death_day: str = DEATH_DAY, follow_up: str = FOLLOW_UP
) -> str:
    """Return 1 for a death by the end of ``month`` (including negative days), 0 if followed until then, else null."""
    cutoff_day = literal(month * DAYS_PER_MONTH)
    return f"CASE WHEN {death_day} <= {cutoff_day} THEN 1 WHEN {follow_up} >= {cutoff_day} THEN 0 END"


def cumulative_outcomes(
    horizons: Sequence[int], death_day: str = DEATH_DAY, follow_up: str = FOLLOW_UP
) -> str:
    """Return an array with the ``month_label`` for each horizon. After a death, all later horizons are also 1."""
    return f"array({', '.join(month_label(month, death_day, follow_up) for month in horizons)})"


def at_risk_outcomes(
    horizons: Sequence[int], death_day: str = DEATH_DAY, follow_up: str = FOLLOW_UP
) -> str:
    """Like ``cumulative_outcomes`` for ascending horizons, but null after the interval in which the patient died."""
    later_labels = [
        f"IF({death_day} <= {literal(prev_month * DAYS_PER_MONTH)}, NULL, {month_label(month, death_day, follow_up)})"
        for prev_month, month in zip(horizons, horizons[1:])
    ]
    return f"array({', '.join([month_label(horizons[0], death_day, follow_up), *later_labels])})"

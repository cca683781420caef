"""Transformations that build the curated tables from raw extracts.

The three extracts are ``individual`` (baseline and outcome), ``timeseries`` (visits) and ``gkdetails`` (treated
targets, called plans). Each needs a unique ``line_no``, which ``read_extract`` adds where it is missing.

The *standard* tables resolve headers by alias, keep duplicate records, and include censoring-aware labels.
The *wide* tables expect the home hospital's headers and keep every measure.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortline.operators.columns import select_canonical_columns, require_columns
from cohortline.operators.joins import Salt, fanout_join, left_join, lookup_join
from cohortline.operators.labels import with_censored_labels, with_uncensored_labels
from cohortline.operators.subjects import first_row_per_key
from cohortline.operators.visits import (
    get_baseline_scores,
    nearest_order_expr,
    compute_necrosis_labels,
    select_top_visit,
)
from cohortline.presets import (
    BASELINE_KPS,
    DEATH_DAY,
    DEATH_LABELS,
    EVENT_ALIASES,
    INDIVIDUAL_ALIASES,
    LINE_NO,
    NECROSIS_LABELS,
    PATIENT_ID,
    PATIENT_ALIASES,
    PLAN_ALIASES,
    SESSION_ID,
    SESSION_ALIASES,
    SESSION_MEASURES,
    SESSION_NO,
    STANDARD_PASSTHROUGH_COLUMNS,
    VISIT_DAY,
    WIDE_PATIENT_COLUMNS,
    WIDE_PLAN_COLUMNS,
    WIDE_SESSION_COLUMNS,
    WIDE_PASSTHROUGH_COLUMNS,
)

VISIT_SUFFIX = "_ts"

_LINE_ALIASES = {LINE_NO: (LINE_NO,)}
_SESSION_NO_ALIASES = {SESSION_NO: (SESSION_NO,)}


class Extracts(NamedTuple):
    """The three raw extracts of one hospital."""

    individual: DataFrame
    timeseries: DataFrame
    gkdetails: DataFrame


def build_event_table(timeseries: DataFrame) -> DataFrame:
    """Return one row per visit, with its day, necrosis grade and performance score as numeric columns."""
    return select_canonical_columns(
        timeseries,
        {**_LINE_ALIASES, **EVENT_ALIASES},
        STANDARD_PASSTHROUGH_COLUMNS,
        always=EVENT_ALIASES,
    )


def build_patient_records(
    individual: DataFrame, keep: Sequence[str] = (LINE_NO,)
) -> DataFrame:
    """Return one row per patient record, with the ``keep``, baseline, outcome and death label columns."""
    aliases = {**{name: (name,) for name in keep}, **INDIVIDUAL_ALIASES}
    return with_censored_labels(
        select_canonical_columns(
            individual,
            aliases,
            (*keep, *STANDARD_PASSTHROUGH_COLUMNS),
            always=INDIVIDUAL_ALIASES,
        )
    )


def build_patient_table(individual: DataFrame, events: DataFrame) -> DataFrame:
    """Build the patient records and join the performance score as of treatment day."""
    return lookup_join(
        build_patient_records(individual),
        get_baseline_scores(events),
        [PATIENT_ID],
        LINE_NO,
    )


def select_visit_measures(
    timeseries: DataFrame, measures: Mapping[str, Sequence[str]] = SESSION_MEASURES
) -> DataFrame:
    """Select each visit's session measures and any available keys for joining it to a plan."""
    key_aliases = {
        **_LINE_ALIASES,
        **PATIENT_ALIASES,
        **SESSION_ALIASES,
        **_SESSION_NO_ALIASES,
        VISIT_DAY: EVENT_ALIASES[VISIT_DAY],
    }
    return select_canonical_columns(
        timeseries,
        {**key_aliases, **measures},
        STANDARD_PASSTHROUGH_COLUMNS,
        form="snake_each",
    )


def build_plan_records(gkdetails: DataFrame) -> DataFrame:
    """Return one row per treated target, with its keys and the standard plan measures present in the extract."""
    return select_canonical_columns(
        gkdetails,
        {**_LINE_ALIASES, **PLAN_ALIASES, **_SESSION_NO_ALIASES},
        STANDARD_PASSTHROUGH_COLUMNS,
        always=[PATIENT_ID],
    )


def with_session_measures(plans: DataFrame, visits: DataFrame) -> DataFrame:
    """Join visit measures to plan records on the best join key available in both.

    Prefers the session id, then patient id and session number, then the patient's visit nearest to treatment day.
    Duplicate visit keys fan out the plan row. If there is no usable key, the plans are returned unchanged.
    """
    measure_cols = [name for name in visits.columns if name in SESSION_MEASURES]
    common_cols = set(plans.columns) & set(visits.columns) if measure_cols else set()
    for join_keys in ([SESSION_ID], [PATIENT_ID, SESSION_NO]):
        if common_cols.issuperset(join_keys):
            return _join_many_to_many(
                plans, visits.select(LINE_NO, *join_keys, *measure_cols), join_keys
            )
    if PATIENT_ID in common_cols and VISIT_DAY in visits.columns:
        nearest_visits = select_top_visit(
            visits,
            [PATIENT_ID],
            nearest_order_expr(),
            {name: name for name in measure_cols},
        )
        return lookup_join(plans, nearest_visits, [PATIENT_ID], LINE_NO, VISIT_SUFFIX)
    return plans


def with_patient_labels(
    plans: DataFrame,
    events: DataFrame,
    patients: DataFrame,
    scope_keys: Sequence[str] = (),
    row_id_col: str = LINE_NO,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Join per-patient necrosis labels, then each patient record's death labels, baseline score and ``extra_cols``."""
    salt = Salt.of(plans, [*scope_keys, PATIENT_ID])
    salted_labels = salt.copy_unique(compute_necrosis_labels(events, scope_keys))
    labelled_plans = left_join(
        salt.deal(plans, row_id_col), salted_labels, salt.join_keys, row_id=row_id_col
    )
    salted_patients = salt.copy(
        patients.select(
            row_id_col, *salt.keys, *DEATH_LABELS, BASELINE_KPS, *extra_cols
        )
    )
    return _join_many_to_many(
        labelled_plans, salted_patients, salt.join_keys, row_id_col
    ).drop(salt.column)


def build_plan_table(
    gkdetails: DataFrame, timeseries: DataFrame, events: DataFrame, patients: DataFrame
) -> DataFrame:
    """Enrich each treated target with session measures and patient labels. Duplicate join keys fan out rows."""
    # Join the many session measure columns last to avoid shuffling them once per target.
    labelled_plans = with_patient_labels(
        build_plan_records(gkdetails), events, patients
    )
    label_cols_sql = ", ".join([*NECROSIS_LABELS, *DEATH_LABELS, BASELINE_KPS])
    enriched_plans = with_session_measures(
        labelled_plans, select_visit_measures(timeseries)
    ).drop(SESSION_NO)
    return enriched_plans.selectExpr(
        f"* EXCEPT ({label_cols_sql})", *NECROSIS_LABELS, *DEATH_LABELS, BASELINE_KPS
    )


def build_standard_tables(extracts: Extracts) -> tuple[DataFrame, DataFrame]:
    """Build the standard patient and plan tables."""
    events = build_event_table(extracts.timeseries)
    patients = build_patient_table(extracts.individual, events)
    return patients, build_plan_table(
        extracts.gkdetails, extracts.timeseries, events, patients
    )


def build_wide_plan_records(gkdetails: DataFrame) -> DataFrame:
    """Return one row per treated target, with every measure present in the extract."""
    plans = select_canonical_columns(
        gkdetails, {**_LINE_ALIASES, **WIDE_PLAN_COLUMNS}, WIDE_PASSTHROUGH_COLUMNS
    )
    require_columns(plans, [PATIENT_ID, SESSION_ID], "gkdetails")
    return plans


def build_wide_plan_table(gkdetails: DataFrame, timeseries: DataFrame) -> DataFrame:
    """Join all target measures to all session measures on session id, without adding labels."""
    sessions = select_canonical_columns(
        timeseries, {**_LINE_ALIASES, **WIDE_SESSION_COLUMNS}, WIDE_PASSTHROUGH_COLUMNS
    )
    require_columns(sessions, [SESSION_ID], "timeseries")
    return _join_many_to_many(
        build_wide_plan_records(gkdetails), sessions, [SESSION_ID]
    )


def build_wide_patient_table(individual: DataFrame) -> DataFrame:
    """Keep each patient's first record. If death days were exported, add labels treating censored patients as alive."""
    records = select_canonical_columns(
        individual, {**_LINE_ALIASES, **WIDE_PATIENT_COLUMNS}, WIDE_PASSTHROUGH_COLUMNS
    )
    require_columns(records, [PATIENT_ID], "individual")
    patients = first_row_per_key(records, [PATIENT_ID])
    return (
        with_uncensored_labels(patients) if DEATH_DAY in patients.columns else patients
    )


def build_wide_tables(extracts: Extracts) -> tuple[DataFrame, DataFrame]:
    """Build the wide patient and plan tables."""
    return build_wide_patient_table(extracts.individual), build_wide_plan_table(
        extracts.gkdetails, extracts.timeseries
    )


def _join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    row_id_col: str = LINE_NO,
) -> DataFrame:
    """Join two tables, salting skewed keys on either side by ``row_id_col``, which both must contain."""
    return fanout_join(
        left,
        right.withColumnRenamed(row_id_col, "_line"),
        join_keys,
        "_line",
        VISIT_SUFFIX,
        row_id_col,
    ).drop("_line")

"""Rolling treatment plans up to patients.

A burden measure, such as a tumour count, gives ``_sum`` and ``_max``; any other gives ``_mean`` and ``_max``.
Nulls are skipped, and a sum over nothing but nulls is 0.
"""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortline.functions.json_values import as_number, is_missing
from cohortline.functions.sql import literal, literals, quoted
from cohortline.operators.columns import numeric_columns
from cohortline.presets import (
    BURDEN_MEASURES,
    DEFAULT_ROLLUP_RULE,
    INTENSITY_MEASURES,
    LEAKAGE_PROFILES,
    PATIENT_ID,
    PLAN_DAY,
    ROLLUP_RULES,
)

_AGG_TEMPLATES = {"sum": "nvl(sum({}), 0D)", "mean": "avg({})", "max": "max({})"}


def _build_agg_exprs(
    measures: Sequence[str], burden: Collection[str]
) -> dict[str, str]:
    """Feature names and the aggregates that compute them."""
    return {
        f"{measure}_{statistic}": _AGG_TEMPLATES[statistic].format(
            f"double({quoted(measure)})"
        )
        for measure in measures
        for statistic in ("sum" if measure in burden else "mean", "max")
    }


def _aggregate_by_patient(plans: DataFrame, aggregates: dict[str, str]) -> DataFrame:
    identified = plans.filter(f"{PATIENT_ID} IS NOT NULL")
    if not aggregates:
        return identified.select(PATIENT_ID).distinct()
    return identified.groupBy(PATIENT_ID).agg(
        *(expr(f"{value} AS {quoted(name)}") for name, value in aggregates.items())
    )


def rollup_by_list(plans: DataFrame) -> DataFrame:
    """Aggregate those of the listed burden and intensity measures that the plan table has."""
    present = set(numeric_columns(plans))
    measures = [
        name for name in (*BURDEN_MEASURES, *INTENSITY_MEASURES) if name in present
    ]
    return _aggregate_by_patient(plans, _build_agg_exprs(measures, BURDEN_MEASURES))


def classify_burden_measures(plans: DataFrame, rule: str) -> dict[str, bool]:
    """For every numeric column but ids and outcomes, whether that one of the ``ROLLUP_RULES`` makes it a burden."""
    measures = [
        name
        for name in numeric_columns(plans)
        if not LEAKAGE_PROFILES["scoring"].leaks(name)
    ]
    return {name: bool(re.search(ROLLUP_RULES[rule], name)) for name in measures}


def rollup_by_name(
    plans: DataFrame,
    rule: str = DEFAULT_ROLLUP_RULE,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Aggregate every measure, telling burden measures by their names. ``wanted`` narrows it to some features."""
    summed = classify_burden_measures(plans, rule)
    aggregates = _build_agg_exprs(
        list(summed), [name for name in summed if summed[name]]
    )
    return _aggregate_by_patient(
        plans,
        {
            name: value
            for name, value in aggregates.items()
            if wanted is None or name in wanted
        },
    )


def rollup_first_treatment(plans: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Aggregate only the plans known on treatment day, so that later treatments cannot leak into a baseline.

    Also counts each patient's first, later and undated plans. Without a first plan, all aggregates are null.
    """
    first_only = [
        f"IF({PLAN_DAY} <= 0, {quoted(name)}, NULL) AS {quoted(name)}"
        for name in measures
    ]
    counts = {
        "n_first": f"count_if({PLAN_DAY} <= 0)",
        "n_later": f"count_if({PLAN_DAY} > 0)",
        "n_undated": f"count_if({PLAN_DAY} IS NULL)",
    }
    aggregates = {
        name: f"IF({counts['n_first']} > 0, {value}, NULL)"
        for name, value in _build_agg_exprs(measures, BURDEN_MEASURES).items()
    }
    return _aggregate_by_patient(
        plans.selectExpr(PATIENT_ID, PLAN_DAY, *first_only), {**counts, **aggregates}
    )


def rollup_nested(
    requests: DataFrame,
    wanted: Collection[str] | None = None,
    rule: str = DEFAULT_ROLLUP_RULE,
) -> DataFrame:
    """Replace each request's free-form ``plans`` by ``plan_features``, a map of their aggregates. Needs no shuffle.

    A field counts if it holds at least one JSON number and is otherwise only null or absent. ``wanted`` narrows
    the work to the fields behind the features of one model. Where a plan has a field twice, the last one counts.
    """
    counts = f"NOT {is_missing('_field.value')}"
    if wanted is not None:
        stems = sorted({name.rpartition("_")[0] for name in wanted})
        counts += f" AND _field.key IN ({literals(stems) or 'NULL'})"
    is_last = (
        "NOT array_contains(slice(map_keys(_plan), _at + 2, size(_plan)), _field.key)"
    )
    sent = f"flatten(transform(plans, _plan -> filter(map_entries(_plan), (_field, _at) -> {counts} AND {is_last})))"
    entries = f"sort_array(transform({sent}, _field -> struct(_field.key AS name, {as_number('_field.value')} AS x)))"
    # Sorted, each field's values form a run, which begins with a null if any of them is not a number.
    starts = "transform(_entries, (_entry, _at) -> IF(_entry.name <=> get(_entries, _at - 1).name, NULL, _at))"
    run = "slice(_entries, _start + 1, nvl(get(_starts, _at + 1), size(_entries)) - _start)"
    runs = f"filter(transform(_starts, (_start, _at) -> {run}), _run -> _run[0].x IS NOT NULL)"
    name = "_run[0].name"
    total = "aggregate(_run, 0D, (_total, _entry) -> _total + _entry.x)"
    summed, averaged, greatest = (
        f"struct({name} || '_{statistic}' AS feature, {value} AS value)"
        for statistic, value in (
            ("sum", total),
            ("mean", f"{total} / size(_run)"),
            ("max", "element_at(_run, -1).x"),
        )
    )
    features = f"array(IF({name} RLIKE {literal(ROLLUP_RULES[rule])}, {summed}, {averaged}), {greatest})"
    by_name = f"map_from_entries(flatten(transform({runs}, _run -> {features})))"
    return (
        requests.selectExpr("* EXCEPT (plans)", f"{entries} AS _entries").selectExpr(
            "*", f"array_compact({starts}) AS _starts"
        )
        # A generator keeps the map from being inlined into a later lambda function, and rebuilt for every lookup.
        .selectExpr(
            "* EXCEPT (_entries, _starts)",
            f"explode(array({by_name})) AS plan_features",
        )
    )

"""Fit the parameters for feature imputation, scaling and encoding.

A *training set* is either all rows outside one fold or, as the last element of every list, the full dataset.
Statistics are computed per fold and merged, so preparing all training sets takes no more passes than preparing one,
and held-out rows never leak into the preprocessing used to score them.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cohortline.execution import run_concurrently
from cohortline.functions.cleaning import finite
from cohortline.functions.sql import literal, literals, lookup, quoted
from cohortline.models.linear import Term
from cohortline.operators.categories import unpivot_categories
from cohortline.operators.summaries import ColumnSummary, summarize_columns
from cohortline.presets import INTERVAL, MAX_CATEGORIES


class TooFewClassesError(ValueError):
    """Raised when a model cannot be fitted because the label has fewer than two classes."""


@dataclass(frozen=True)
class Design:
    """The feature columns and label layout used to train a model.

    Without ``horizons``, each row is one observation with an integer ``label``. With them, ``label`` is an array and
    each row represents one observation per horizon with a non-null label; ``interval_months`` is an additional
    feature if ``sees_interval`` is set. This avoids building the person-period table.
    """

    numbers: Sequence[str]
    categories: Sequence[str] = ()
    horizons: Sequence[int] = ()
    sees_interval: bool = True

    @property
    def outcomes(self) -> str:
        """SQL expression for a row's labels as an array."""
        return "label" if self.horizons else "array(label)"

    @property
    def observations(self) -> str:
        """SQL expression for the number of observations a row represents."""
        return (
            " + ".join(
                f"int(label[{period}] IS NOT NULL)"
                for period in range(len(self.horizons))
            )
            or "1"
        )


class Preparation(NamedTuple):
    """A training set's unweighted terms and its observation counts for labels 0 and 1."""

    terms: list[Term]
    class_sizes: np.ndarray


def prepare(df: DataFrame, design: Design, n_folds: int = 0) -> list[Preparation]:
    """Run ``fit_terms`` and count classes per training set, appending an ``interval_months`` term if applicable."""
    terms, counts = run_concurrently(
        df.sparkSession,
        lambda: fit_terms(df, design, n_folds),
        lambda: _label_counts(df, design, n_folds),
    )
    return [
        Preparation(
            [*fold_terms, *_fit_interval_term(design, period_counts.sum(axis=1))],
            period_counts.sum(axis=0),
        )
        for fold_terms, period_counts in zip(terms, counts)
    ]


def fit_terms(df: DataFrame, design: Design, n_folds: int = 0) -> list[list[Term]]:
    """Fit the same sequence of unweighted terms on each training set: numeric features, then one-hot indicators.

    Numeric features are imputed with the median, then centred and scaled by the population standard deviation.
    Categorical features are imputed with the mode. Features with no values or too many categories are skipped.
    """
    numeric_terms, indicator_terms = run_concurrently(
        df.sparkSession,
        lambda: _fit_numeric_terms(df, design, n_folds),
        lambda: _fit_indicator_terms(df, design, n_folds),
    )
    return [
        [*scaled, *encoded] for scaled, encoded in zip(numeric_terms, indicator_terms)
    ]


def class_sizes(df: DataFrame, n_folds: int = 0) -> np.ndarray:
    """Count the rows with ``label`` 0 and ``label`` 1 in each training set."""
    return _label_counts(df, Design(numbers=()), n_folds)[:, 0]


def balanced_weights(class_counts: np.ndarray) -> np.ndarray:
    """Convert ``class_sizes`` output to class weights that give both classes the same total weight."""
    return class_counts.sum(axis=-1, keepdims=True) / (
        2.0 * np.maximum(class_counts, 1)
    )


def with_balanced_weights(df: DataFrame) -> DataFrame:
    """Add a ``weight`` column that balances the two ``label`` classes."""
    (weights,) = balanced_weights(class_sizes(df))
    return df.selectExpr("*", f"array({literals(weights)})[label] AS weight")


def impute_and_scale(
    df: DataFrame, terms: Sequence[Term], features: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Select ``keep``, then ``<feature>_filled`` and ``<feature>_scaled``; both are null if the feature has no term."""
    by_feature = {term.feature: term for term in terms}
    exprs = []
    for name in features:
        imputed, scaled = (
            _impute_and_scale_exprs(by_feature[name])
            if name in by_feature
            else ("double(NULL)",) * 2
        )
        exprs += [
            f"{imputed} AS {quoted(name + '_filled')}",
            f"{scaled} AS {quoted(name + '_scaled')}",
        ]
    return df.selectExpr(*keep, *exprs)


def feature_slots(
    df: DataFrame, terms: Sequence[Term], keep: Sequence[str]
) -> DataFrame:
    """Explode rows into sparse ``slot``, ``feature``, ``value`` entries for numeric features and active indicators."""
    entries = []
    for feature, indexed_terms in groupby(
        enumerate(terms), key=lambda entry: entry[1].feature
    ):
        slots, feature_terms = zip(*indexed_terms)
        if feature_terms[0].category is None:
            slot, name, value = (
                slots[0],
                literal(feature),
                _impute_and_scale_exprs(feature_terms[0])[1],
            )
        else:
            mode = next(term.category for term in feature_terms if term.fill_value)
            category_expr = f"nvl(string({quoted(feature)}), {literal(mode)})"
            slot = lookup(
                {term.category: slot for term, slot in zip(feature_terms, slots)},
                category_expr,
            )
            name = f"{literal(feature + '=')} || {category_expr}"
            value = "1D"
        entries.append(f"struct({slot} AS slot, {name} AS feature, {value} AS value)")
    vector = f"CAST(array({', '.join(entries)}) AS ARRAY<STRUCT<slot: INT, feature: STRING, value: DOUBLE>>)"
    return df.selectExpr(*keep, f"inline({vector})").filter("slot IS NOT NULL")


def _impute_and_scale_exprs(term: Term) -> tuple[str, str]:
    imputed = f"nvl({finite(quoted(term.feature))}, {literal(term.fill_value)})"
    return imputed, f"({imputed} - {literal(term.center)}) / {literal(term.spread)}"


def _fold_expr(n_folds: int) -> str:
    return "fold" if n_folds else "0"


def _label_counts(df: DataFrame, design: Design, n_folds: int) -> np.ndarray:
    """Count observations by training set, horizon and label."""
    labels = [f"label[{period}]" for period in range(len(design.horizons))] or ["label"]
    aggs = ", ".join(
        f"array(count_if({y} = 0), count_if({y} = 1), count_if({y} NOT IN (0, 1)))"
        for y in labels
    )
    counts = np.zeros((n_folds + 1, len(labels), 3), dtype=np.int64)
    for fold, fold_counts in (
        df.groupBy(expr(f"int({_fold_expr(n_folds)})"))
        .agg(expr(f"array({aggs})"))
        .collect()
    ):
        counts[
            [*(other for other in range(n_folds) if other != fold), n_folds]
        ] += fold_counts
    if counts[..., 2].any():
        raise ValueError("labels must be 0 or 1")
    return counts[..., :2]


def _fit_numeric_terms(df: DataFrame, design: Design, n_folds: int) -> list[list[Term]]:
    if not design.numbers:
        return [[]] * (n_folds + 1)
    # Append a constant column whose count gives the total number of observations.
    with_ones_df = df.withColumn("_one", lit(1.0))
    summaries = summarize_columns(
        with_ones_df, [*design.numbers, "_one"], n_folds, design.observations
    )
    non_empty = [i for i in range(len(design.numbers)) if summaries[-1][i].count]
    return [
        [_scaled_term(design.numbers[i], stats[i], stats[-1].count) for i in non_empty]
        for stats in summaries
    ]


def _fit_interval_term(design: Design, counts: np.ndarray) -> list[Term]:
    if not design.horizons:
        return []
    if not design.sees_interval:
        # An infinite spread scales every horizon to zero.
        return [Term(INTERVAL, spread=math.inf)]
    summary = reduce(
        ColumnSummary.merge,
        (
            ColumnSummary.repeating(float(month), int(count))
            for month, count in zip(design.horizons, counts)
        ),
    )
    # A horizon is never missing, so its fill value does not matter.
    return [
        _scaled_term(INTERVAL, summary._replace(median=summary.mean), summary.count)
    ]


def _scaled_term(name: str, summary: ColumnSummary, n_observations: int) -> Term:
    """Build a numeric term from the summary of its non-missing values, accounting for median imputation."""
    if not summary.count:
        return Term(name)
    if summary.low == summary.high:
        return Term(name, fill_value=summary.low, center=summary.low)
    imputed = summary.merge(
        ColumnSummary.repeating(summary.median, n_observations - summary.count)
    )
    if not 0 < imputed.squares < math.inf:
        # The sum of squares overflowed or underflowed a double, so fall back to scaling by half the value range.
        return Term(
            name,
            fill_value=summary.median,
            center=summary.median,
            spread=summary.high / 2 - summary.low / 2,
        )
    return Term(
        name,
        fill_value=summary.median,
        center=imputed.mean,
        spread=math.sqrt(imputed.squares / imputed.count),
    )


def _fit_indicator_terms(
    df: DataFrame, design: Design, n_folds: int
) -> list[list[Term]]:
    terms: list[list[Term]] = [[] for _ in range(n_folds + 1)]
    if not design.categories:
        return terms
    keep = [f"{_fold_expr(n_folds)} AS fold", f"{design.observations} AS weight"]
    count_exprs = [
        *(f"sum(IF(fold = {fold}, 0, weight))" for fold in range(n_folds)),
        "sum(weight)",
    ]
    vocab_df = (
        unpivot_categories(df, design.categories, keep)
        .filter("category IS NOT NULL")
        .groupBy("column_name", "category")
        .agg(expr(f"array({', '.join(count_exprs)}) AS sizes"))
        # One extra category is enough to detect a column over the limit. Spark applies this limit before the shuffle.
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY column_name ORDER BY category) AS place",
        )
        .filter(f"place <= {MAX_CATEGORIES + 1}")
    )
    vocabulary = defaultdict(list)
    for row in sorted(vocab_df.collect(), key=lambda row: row.place):
        vocabulary[row.column_name].append(row)
    for name in design.categories:
        if 0 < len(vocabulary[name]) <= MAX_CATEGORIES:
            for training_set, fold_terms in enumerate(terms):
                mode = max(vocabulary[name], key=lambda row: row.sizes[training_set])
                has_values = mode.sizes[training_set] > 0
                fold_terms += [
                    Term(name, row.category, float(has_values and row is mode))
                    for row in vocabulary[name]
                ]
    return terms

"""Exact medians, quantiles and moments of many columns, for all rows and every cross-validation training set at once.

Spark's built-in ``median`` collects all distinct values of a column in a single task. This module instead builds
bounded-size histograms in each pass, without shuffling rows. The first pass bins values by magnitude; later passes
subdivide only the bins that contain a target rank. Small tables need two passes, and each additional pass supports
about a thousand times as many rows.
"""

from __future__ import annotations

import statistics
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortline.functions.sql import quoted
from cohortline.operators.batches import (
    aggregate_batches,
    as_matrix,
    double_array,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

# Maximum number of bins across all columns in each pass after the first.
BIN_BUDGET = 1 << 17

# Use one bin per distinct value when a range's value count is at most this multiple of its bin budget. Each
# value is then emitted by only one task, whereas every task may emit every coarser bin.
_SINGLE_VALUE_ALLOWANCE = 16

# Dropping this many of a double's 64 bits leaves sixteen bins per power of two.
_MAGNITUDE_SHIFT = 48


class ColumnSummary(NamedTuple):
    """Count, min, max, mean, sum of squared deviations, median and quantiles of a column's finite values."""

    count: int = 0
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    squares: float | None = None
    median: float | None = None
    quantiles: tuple[float, ...] = ()

    @classmethod
    def repeating(cls, value: float, count: int) -> ColumnSummary:
        """Return the summary of ``value`` repeated ``count`` times."""
        return cls(count, value, value, value, 0.0, value)

    def merge(self, other: ColumnSummary) -> ColumnSummary:
        """Merge the moments of two summaries (Chan, Golub and LeVeque, 1979). Medians and quantiles do not merge."""
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        sum_squares = (
            self.squares
            + other.squares
            + delta * delta * (self.count * other.count / count)
        )
        mean = self.mean + delta * (other.count / count)
        return ColumnSummary(
            count,
            min(self.low, other.low),
            max(self.high, other.high),
            mean,
            sum_squares,
        )


class _TargetRank(NamedTuple):
    """An order statistic to find: a 0-based position among a column's ascending values in the given folds."""

    column: int
    folds: tuple[int, ...]
    place: int


class _ValueRange(NamedTuple):
    """A range of one column's values and its total row weight, which is None before the first pass."""

    column: int
    low: float
    high: float
    weight: int | None

    def shift(self, bins: int) -> int:
        """Return the number of low-order bits to drop to split the range into roughly ``bins`` bins."""
        if self.weight is None:
            return _MAGNITUDE_SHIFT
        if self.weight <= bins * _SINGLE_VALUE_ALLOWANCE:
            return 0
        return (
            int(np.ptp(_to_sortable_ints(np.array([self.low, self.high])))) // bins
        ).bit_length()


class _Histogram(NamedTuple):
    """Bins in ascending order, each with its min value, max value and per-fold weights."""

    bins: np.ndarray
    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray

    def merge(self, other: _Histogram) -> _Histogram:
        bins, low, high, weights = (
            np.concatenate(arrays) for arrays in zip(self, other)
        )
        order = np.argsort(bins, kind="stable")
        bins, starts = np.unique(bins[order], return_index=True)
        reductions = zip((np.minimum, np.maximum, np.add), (low, high, weights))
        return _Histogram(
            bins, *(ufunc.reduceat(array[order], starts) for ufunc, array in reductions)
        )

    def locate(self, rank: _TargetRank, position: int) -> tuple[_ValueRange, int]:
        """Return the range of the bin containing the value at ``position``, and that value's offset within the bin."""
        weights = self.weights[:, rank.folds].sum(axis=1)
        index = np.searchsorted(weights.cumsum(), position, side="right")
        span = _ValueRange(
            rank.column,
            float(self.low[index]),
            float(self.high[index]),
            int(self.weights[index].sum()),
        )
        return span, position - int(weights[:index].sum())


class _RangeStats(NamedTuple):
    """Statistics for one value range: its histogram and, in the first pass only, per-fold moments."""

    histogram: _Histogram
    moments: list[ColumnSummary]

    def merge(self, other: _RangeStats) -> _RangeStats:
        return _RangeStats(
            self.histogram.merge(other.histogram),
            list(map(ColumnSummary.merge, self.moments, other.moments)),
        )


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    n_folds: int = 0,
    weight_expr: str = "1",
    probabilities: Sequence[float] = (),
    bin_budget: int = BIN_BUDGET,
) -> list[list[ColumnSummary]]:
    """Summarize the columns of a materialized ``df``: one list per ``fold``'s training set, then one for all rows.

    ``weight_expr`` gives each row's frequency weight and must be a positive integer. The last list also includes
    the quantiles at ``probabilities``, each of which must be in [0, 1).
    """
    matrix_df = df.selectExpr(
        f"{double_array([quoted(name) for name in columns])} AS entries",
        f"int({'fold' if n_folds else 0}) AS fold",
        f"double({weight_expr}) AS weight",
    )
    n_splits = max(n_folds, 1)
    max_float = np.finfo(float).max
    fold_sets = [
        tuple(fold for fold in range(n_splits) if fold != held_out)
        for held_out in (*range(n_folds), None)
    ]
    full_ranges = [
        _ValueRange(column, -max_float, max_float, None)
        for column in range(len(columns))
    ]
    range_stats = (
        _scan_ranges(matrix_df, full_ranges, n_splits, bin_budget) if columns else None
    )
    if not range_stats:
        return [[ColumnSummary()] * len(columns) for _ in fold_sets]

    def merge_moments(column: int, folds: tuple[int, ...]) -> ColumnSummary:
        return reduce(
            ColumnSummary.merge, (range_stats[column].moments[fold] for fold in folds)
        )

    def get_target_ranks(column: int, folds: tuple[int, ...]) -> list[_TargetRank]:
        """Return the two median ranks, followed by the ranks of any requested quantiles."""
        count = merge_moments(column, folds).count
        positions = [
            (count - 1) // 2,
            count // 2,
            *(int(p * count) for p in probabilities if folds == fold_sets[-1]),
        ]
        return (
            [_TargetRank(column, folds, position) for position in positions]
            if count
            else []
        )

    def build_summary(column: int, folds: tuple[int, ...]) -> ColumnSummary:
        order_stats = [values_by_rank[rank] for rank in get_target_ranks(column, folds)]
        median = statistics.mean(order_stats[:2]) if order_stats else None
        return merge_moments(column, folds)._replace(
            median=median, quantiles=tuple(order_stats[2:])
        )

    targets = [
        rank
        for folds in fold_sets
        for column in range(len(columns))
        for rank in get_target_ranks(column, folds)
    ]
    values_by_rank = _resolve_ranks(
        matrix_df,
        {rank: range_stats[rank.column].histogram for rank in targets},
        n_splits,
        bin_budget,
    )
    return [
        [build_summary(column, folds) for column in range(len(columns))]
        for folds in fold_sets
    ]


def _resolve_ranks(
    matrix_df: DataFrame,
    histograms: Mapping[_TargetRank, _Histogram],
    n_folds: int,
    bin_budget: int,
) -> dict[_TargetRank, float]:
    """Find the value at each rank by refining its column's histogram until the rank's bin has one distinct value."""
    locations = {
        rank: histogram.locate(rank, rank.place)
        for rank, histogram in histograms.items()
    }
    while unresolved := sorted(
        {span for span, _ in locations.values() if span.low < span.high}
    ):
        range_stats = dict(
            zip(unresolved, _scan_ranges(matrix_df, unresolved, n_folds, bin_budget))
        )
        for rank, (span, position) in locations.items():
            if span in range_stats:
                locations[rank] = range_stats[span].histogram.locate(rank, position)
    return {rank: span.low for rank, (span, _) in locations.items()}


def _scan_ranges(
    matrix_df: DataFrame, spans: Sequence[_ValueRange], n_folds: int, bin_budget: int
) -> list[_RangeStats] | None:
    compute_stats = partial(
        _compute_batch_stats, spans, max(4, bin_budget // len(spans)), n_folds
    )
    return aggregate_batches(
        matrix_df,
        compute_stats,
        lambda left, right: list(map(_RangeStats.merge, left, right)),
    )


def _compute_batch_stats(
    spans: Sequence[_ValueRange], bins: int, n_folds: int, batch: pa.RecordBatch
) -> list[_RangeStats]:
    entries = as_matrix(batch["entries"])
    all_folds = batch["fold"].to_numpy()
    all_weights = batch["weight"].to_numpy()
    # Adding zero normalizes -0.0 to 0.0.
    values_by_column = np.ascontiguousarray(entries.T) + 0.0
    range_stats = []
    for span in spans:
        column = values_by_column[span.column]
        in_range_indices = np.flatnonzero((column >= span.low) & (column <= span.high))
        sorted_indices = in_range_indices[np.argsort(column[in_range_indices])]
        values, folds, weights = (
            column[sorted_indices],
            all_folds[sorted_indices],
            all_weights[sorted_indices],
        )
        fold_indices = [
            np.flatnonzero(folds == fold)
            for fold in range(n_folds)
            if span.weight is None
        ]
        histogram = _build_histogram(values, folds, weights, span.shift(bins), n_folds)
        range_stats.append(
            _RangeStats(
                histogram,
                [_compute_moments(values[idx], weights[idx]) for idx in fold_indices],
            )
        )
    return range_stats


def _build_histogram(
    sorted_values: np.ndarray,
    folds: np.ndarray,
    weights: np.ndarray,
    shift: int,
    n_folds: int,
) -> _Histogram:
    bins = _to_sortable_ints(sorted_values) >> shift
    is_boundary = np.ones(len(bins) + 1, dtype=bool)
    is_boundary[1:-1] = bins[1:] != bins[:-1]
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    bin_weights = np.bincount(
        (is_first.cumsum() - 1) * n_folds + folds, weights, is_first.sum() * n_folds
    )
    return _Histogram(
        bins[is_first],
        sorted_values[is_first],
        sorted_values[is_last],
        bin_weights.astype(np.int64).reshape(-1, n_folds),
    )


def _compute_moments(sorted_values: np.ndarray, weights: np.ndarray) -> ColumnSummary:
    if not len(sorted_values):
        return ColumnSummary()
    count = weights.sum()
    mean = sorted_values @ (weights / count)
    return ColumnSummary(
        int(count),
        *map(
            float,
            (
                sorted_values[0],
                sorted_values[-1],
                mean,
                (sorted_values - mean) ** 2 @ weights,
            ),
        ),
    )


def _to_sortable_ints(values: np.ndarray) -> np.ndarray:
    """Map doubles to int64 values with the same sort order."""
    bits = values.view(np.int64)
    return bits ^ ((bits >> 63) & ((1 << 63) - 1))

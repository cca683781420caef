"""L2-regularised logistic regression, fitted for all cross-validation training sets in shared passes over the data.

Each pass is one Spark job in which every task sums the loss, gradient and Hessian over its partition; the driver
then takes a Newton step. Clinical features are few but strongly correlated. Newton's method still reaches the exact
optimum in about six passes, whereas a gradient-based solver needs over a hundred for each fold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from cohortline.execution import cached
from cohortline.models.linear import FEATURE_LIMIT, INTERCEPT, LinearModel, Term
from cohortline.models.preparation import (
    Design,
    TooFewClassesError,
    balanced_weights,
    prepare,
)
from cohortline.operators.batches import (
    aggregate_packed,
    as_lists,
    as_matrix,
    double_array,
    pack_batches,
    register_pickle_by_value,
    sigmoid,
)
from cohortline.presets import HORIZONS

register_pickle_by_value(__name__)

MAX_ITERATIONS = 100

# Convergence is quadratic: the error after a Newton step is about the square of the step size.
STEP_TOLERANCE = 1e-4

# Process rows in chunks small enough to stay in the CPU cache across all training sets.
_CELLS_PER_CHUNK = 40_000


@dataclass(frozen=True)
class _PreprocessingArrays:
    """A training set's imputation and scaling parameters, plus its per-horizon interval and intercept values."""

    fill: np.ndarray
    center: np.ndarray
    spread: np.ndarray
    periods: np.ndarray

    @classmethod
    def of(cls, terms: Sequence[Term], horizons: Sequence[int]) -> _PreprocessingArrays:
        row_terms = terms[:-1] if horizons else terms
        periods = [
            [(month - terms[-1].center) / terms[-1].spread, 1.0] for month in horizons
        ] or [[1.0]]
        fill, center, spread = (
            np.array([(t.fill_value, t.center, t.spread) for t in row_terms])
            .reshape(-1, 3)
            .T
        )
        return cls(fill, center, spread, np.array(periods))

    def scaled(self, raw: np.ndarray) -> np.ndarray:
        scaled = np.where(np.isfinite(raw), raw, self.fill)
        scaled -= self.center
        scaled /= self.spread
        return scaled

    def log_odds(self, scaled: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        """Return the log-odds as a matrix with one row per input row and one column per horizon."""
        feature_coefs, period_coefs = np.split(coefficients, [len(self.fill)])
        return (scaled @ feature_coefs)[:, None] + self.periods @ period_coefs


@dataclass
class _OptimizerState:
    """Newton solver state for one training set."""

    training_set: int
    inputs: _PreprocessingArrays
    class_weights: np.ndarray
    coefficients: np.ndarray
    step: np.ndarray | None = None
    loss: float = math.inf
    converged: bool = False

    def advance(self, stats: np.ndarray, penalty: float) -> None:
        """Take a Newton step from the aggregated statistics, or backtrack half the last step if the loss increased."""
        ridge = np.append(np.full(len(self.coefficients) - 1, penalty), 0.0)
        loss = stats[-1, -1] + ridge @ self.coefficients**2 / 2
        if loss <= self.loss * (1 + 1e-12):
            gradient = stats[-1, :-1] + ridge * self.coefficients
            hessian = stats[:-1, :-1] + np.diag(ridge)
            self.loss, self.step = loss, -np.linalg.solve(hessian, gradient)
            self.coefficients = self.coefficients + self.step
            self.converged = np.abs(self.step).max() < STEP_TOLERANCE
        else:
            self.step = self.step / 2
            self.coefficients = self.coefficients - self.step


def fit_logistic_models(
    df: DataFrame,
    design: Design,
    n_folds: int = 0,
    balanced: bool = True,
    c: float = 1.0,
) -> list[LinearModel | None]:
    """Fit one model per ``fold`` with that fold held out, followed by a final model on all rows.

    Each minimises the sum of squared coefficients divided by 2 ``c``, plus the total logistic loss, which is
    class-weighted if ``balanced``. A fold whose training set has a single class yields None; a single class overall
    raises ``TooFewClassesError``. ``df`` is scanned several times, so it should be materialized.
    """
    terms, class_counts = zip(*prepare(df, design, n_folds))
    if not class_counts[-1].all():
        raise TooFewClassesError("the label has fewer than two classes")
    weights = (
        balanced_weights(np.array(class_counts))
        if balanced
        else np.ones((len(class_counts), 2))
    )
    states = [
        _OptimizerState(
            i,
            _PreprocessingArrays.of(fold_terms, design.horizons),
            weights[i],
            np.zeros(len(fold_terms) + 1),
        )
        for i, fold_terms in enumerate(terms)
        if class_counts[i].all()
    ]
    training_df = df.selectExpr(
        f"{_raw_features(terms[-1], design)} AS raw",
        f"CAST({design.outcomes} AS ARRAY<DOUBLE>) AS outcomes",
        f"{'fold' if n_folds else -1} AS fold",
    )
    packed_df = pack_batches(training_df)
    with cached(packed_df):
        for _ in range(MAX_ITERATIONS):
            active = [state for state in states if not state.converged]
            if not active:
                break
            for state, stats in zip(
                active,
                aggregate_packed(
                    packed_df, partial(_compute_batch_statistics, active), np.add
                ),
            ):
                state.advance(stats, 1 / c)
        else:
            raise RuntimeError(
                f"logistic regression did not converge in {MAX_ITERATIONS} passes"
            )

    models: list[LinearModel | None] = [None] * (n_folds + 1)
    for state in states:
        unweighted = [*terms[state.training_set], Term(INTERCEPT, fill_value=1.0)]
        fitted = (
            term._replace(weight=float(weight))
            for term, weight in zip(unweighted, state.coefficients)
        )
        n_neg, n_pos = map(int, class_counts[state.training_set])
        metadata = {
            "c": c,
            "balanced": balanced,
            "n_rows": n_neg + n_pos,
            "n_pos": n_pos,
        }
        models[state.training_set] = LinearModel(
            tuple(fitted), tuple(design.horizons or HORIZONS), metadata
        )
    return models


def out_of_fold_probabilities(
    models: Sequence[LinearModel | None], design: Design
) -> Column:
    """Score each row with the model from ``fit_logistic_models`` that held out its fold.

    Returns an array column with one probability per horizon, or a single one if there are no horizons. Elements are
    null for folds without a model.
    """
    params_by_fold = {
        fold: (
            _PreprocessingArrays.of(model.terms[:-1], design.horizons),
            np.array([term.weight for term in model.terms]),
        )
        for fold, model in enumerate(models[:-1])
        if model
    }
    n_outputs = len(design.horizons) or 1

    @arrow_udf("ARRAY<DOUBLE>")
    def predict(raw: pa.Array, folds: pa.Array) -> pa.Array:
        features = as_matrix(raw)
        probabilities = np.full((len(raw), n_outputs), np.nan)
        for fold, (preprocessing, coefficients) in params_by_fold.items():
            held_out = folds.to_numpy() == fold
            scaled = np.clip(
                preprocessing.scaled(features[held_out]), -FEATURE_LIMIT, FEATURE_LIMIT
            )
            probabilities[held_out] = sigmoid(
                preprocessing.log_odds(scaled, coefficients)
            )
        return as_lists(probabilities)

    return predict(expr(_raw_features(models[-1].terms[:-1], design)), "fold")


def _raw_features(terms: Sequence[Term], design: Design) -> str:
    return double_array(
        [term.raw_value() for term in (terms[:-1] if design.horizons else terms)]
    )


def _compute_batch_statistics(
    searches: Sequence[_OptimizerState], batch: pa.RecordBatch
) -> np.ndarray:
    """Return a square matrix per optimizer state: the Hessian, plus a last row holding the gradient and the loss."""
    raw = as_matrix(batch["raw"])
    outcomes = as_matrix(batch["outcomes"])
    folds = batch["fold"].to_numpy()
    size = len(searches[0].coefficients) + 1
    batch_stats = np.zeros((len(searches), size, size))
    for chunk in np.array_split(np.arange(len(raw)), 1 + raw.size // _CELLS_PER_CHUNK):
        for state, stats in zip(searches, batch_stats):
            train_indices = chunk[folds[chunk] != state.training_set]
            _accumulate_rows(
                stats,
                state,
                state.inputs.scaled(raw[train_indices]),
                outcomes[train_indices],
            )
    return batch_stats


def _accumulate_rows(
    stats: np.ndarray, state: _OptimizerState, scaled: np.ndarray, outcomes: np.ndarray
) -> None:
    periods = state.inputs.periods
    is_positive = outcomes == 1
    weight = (
        state.class_weights[0] * (outcomes == 0) + state.class_weights[1] * is_positive
    )
    log_odds = state.inputs.log_odds(scaled, state.coefficients)
    probability = sigmoid(log_odds)
    residual = weight * (probability - is_positive)
    variance = weight * probability * (1 - probability)
    weighted = scaled * np.sqrt(variance.sum(axis=1))[:, None]
    cross = scaled.T @ (variance @ periods)
    stats[:-1, :-1] += np.block(
        [
            [weighted.T @ weighted, cross],
            [cross.T, (periods.T * variance.sum(axis=0)) @ periods],
        ]
    )
    stats[-1, :-1] += np.concatenate(
        [residual.sum(axis=1) @ scaled, residual.sum(axis=0) @ periods]
    )
    losses = (
        np.maximum(log_odds, 0)
        - log_odds * is_positive
        - np.log(np.maximum(probability, 1 - probability))
    )
    stats[-1, -1] += np.vdot(weight, losses)

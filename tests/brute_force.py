"""Naive reference implementations for library results that cannot be expressed in SQL."""

import csv
import io
import math
import re
from collections.abc import Sequence

import numpy as np
import pandas as pd

NULL_TOKENS = {"", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None"}


def clean(text: str | None) -> float | None:
    try:
        number = float(re.sub(r"[^0-9eE+.-]", "", text or ""))
    except ValueError:
        return None
    return number if math.isfinite(number) else None


def read_csv_bytes(content: bytes) -> tuple[str, list[str], list[list[str | None]]]:
    """Parse CSV bytes and return the encoding, header and records."""
    try:
        encoding, text = "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "latin-1", content.decode("latin-1")
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    padded = [(record + [""] * len(header))[: len(header)] for record in records]
    return (
        encoding,
        header,
        [
            [None if cell in NULL_TOKENS else cell for cell in record]
            for record in padded
        ],
    )


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def log_loss(labels: Sequence[int], probabilities: Sequence[float]) -> float:
    return float(
        -np.log(
            np.where(
                np.asarray(labels) == 1, probabilities, 1 - np.asarray(probabilities)
            )
        ).mean()
    )


def build_feature_matrix(
    train_df: pd.DataFrame,
    df: pd.DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> np.ndarray:
    """Build the feature matrix for ``df`` with preprocessing fitted on ``train_df``; the intercept column is last."""
    columns = []
    for name in numeric_cols:
        if train_df[name].notna().any():
            median = train_df[name].median()
            imputed = train_df[name].astype(float).fillna(median)
            std = imputed.std(ddof=0) if imputed.nunique() > 1 else 1
            columns.append(
                (df[name].astype(float).fillna(median) - imputed.mean()) / std
            )
    for name in categorical_cols:
        for value in sorted(train_df[name].dropna().unique()):
            columns.append(df[name].fillna(min(train_df[name].mode())) == value)
    return np.column_stack([*columns, np.ones(len(df))]).astype(float)


def fit_logistic_regression(
    matrix: np.ndarray, labels: Sequence[int], balanced: bool = True, c: float = 1.0
) -> np.ndarray:
    """Fit L2-regularized logistic regression with Newton's method and return the coefficients, intercept last."""
    labels = np.asarray(labels, dtype=int)
    weights = (
        len(labels) / (2 * np.bincount(labels)[labels])
        if balanced
        else np.ones(len(labels))
    )
    penalty = np.diag([1 / c] * (matrix.shape[1] - 1) + [0])
    coefficients = np.zeros(matrix.shape[1])
    for _ in range(500):
        probabilities = 0.5 + 0.5 * np.tanh(matrix @ coefficients / 2)
        gradient = (
            matrix.T @ (weights * (probabilities - labels)) + penalty @ coefficients
        )
        if np.abs(gradient).max() < 1e-8:
            return coefficients
        step = np.linalg.solve(
            (matrix.T * (weights * probabilities * (1 - probabilities))) @ matrix
            + penalty,
            gradient,
        )
        coefficients -= step / max(1, np.abs(step).max() * 4)
    raise AssertionError("no optimum found")


def logistic_probabilities(
    train_df: pd.DataFrame,
    df: pd.DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    label: str = "label",
    balanced: bool = True,
) -> np.ndarray:
    coefficients = fit_logistic_regression(
        build_feature_matrix(train_df, train_df, numeric_cols, categorical_cols),
        train_df[label],
        balanced,
    )
    return 0.5 + 0.5 * np.tanh(
        build_feature_matrix(train_df, df, numeric_cols, categorical_cols)
        @ coefficients
        / 2
    )


def held_out_probabilities(
    df: pd.DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    label: str = "label",
) -> np.ndarray:
    probabilities = np.full(len(df), np.nan)
    for fold in df.fold.unique():
        test_mask = (df.fold == fold).to_numpy()
        if df[label][~test_mask].nunique() == 2:
            probabilities[test_mask] = logistic_probabilities(
                df[~test_mask], df[test_mask], numeric_cols, categorical_cols, label
            )
    return probabilities


def boosted_probabilities(
    matrix: np.ndarray,
    labels: np.ndarray,
    rounds: int,
    seed: int,
    subsample: float = 0.9,
) -> np.ndarray:
    """Return in-sample probabilities from Friedman's gradient boosting, with 32 bins and the library's defaults."""
    rng = np.random.default_rng(seed)
    signs = 2.0 * labels - 1
    margins = np.zeros(len(labels))
    split_masks = (
        matrix[:, :, None] <= np.quantile(matrix, np.arange(1, 32) / 32, axis=0).T
    )

    def grow_tree(rows: np.ndarray, depth: int) -> None:
        in_bag = rows[sample_mask[rows]]
        features = rng.permutation(matrix.shape[1])[: math.ceil(0.8 * matrix.shape[1])]
        left_masks = split_masks[in_bag][:, features].reshape(len(in_bag), -1)
        n_left = left_masks.sum(axis=0)
        left_sum = (targets[in_bag] - targets[in_bag].mean()) @ left_masks
        gains = (
            (np.minimum(n_left, len(in_bag) - n_left) >= 8)
            * left_sum**2
            / (n_left * (len(in_bag) - n_left) + 1e-9)
        )
        if depth == 4 or gains.max() <= 0:
            margins[rows] += learning_rate * targets[in_bag].mean()
            return
        goes_left = split_masks[rows][:, features].reshape(len(rows), -1)[
            :, gains.argmax()
        ]
        grow_tree(rows[goes_left], depth + 1)
        grow_tree(rows[~goes_left], depth + 1)

    for round_no in range(rounds):
        learning_rate, targets = (
            (0.03, 4 * signs / (1 + np.exp(2 * signs * margins)))
            if round_no
            else (1.0, signs)
        )
        sample_mask = rng.random(len(labels)) < subsample
        grow_tree(np.arange(len(labels)), 0)
    return 0.5 + 0.5 * np.tanh(margins)

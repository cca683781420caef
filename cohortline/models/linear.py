"""Logistic regression models represented as lists of terms, whether trained here or imported.

Each term includes its preprocessing parameters (imputation, centering and scaling), so models are self-contained
and scoring is a single native Spark expression with no join, shuffle or Python UDF.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortline.functions.sql import literal, lookup, quoted
from cohortline.functions.survival import logistic
from cohortline.operators.columns import numeric_columns
from cohortline.presets import DEFAULT_ROLLUP_RULE, HORIZONS
from cohortline.sources.filesystem import (
    glob_paths,
    read_json_document,
    write_json_document,
)
from cohortline.sources.tables import is_parquet

INTERCEPT = "(intercept)"
MODEL_FILE = "model.json"

# Maximum number of terms compiled into one query, across all the models it uses.
MAX_TERMS = 10_000

# Features are clipped to this magnitude so that opposite-signed extremes cannot sum to NaN.
FEATURE_LIMIT = 1e300


class Term(NamedTuple):
    """A model term that adds ``weight * (x - center) / spread`` to the log-odds. A zero spread is treated as 1.

    x is the numeric feature value or, if ``category`` is set, a 0/1 indicator for that category. If the feature is
    null or missing, x is imputed with ``fill_value``.
    """

    feature: str
    category: str | None = None
    fill_value: float = 0.0
    center: float = 0.0
    spread: float = 1.0
    weight: float = 0.0

    @property
    def name(self) -> str:
        return (
            self.feature if self.category is None else f"{self.feature}={self.category}"
        )

    def raw_value(self) -> str:
        """Return the SQL expression for x before imputation."""
        if self.category is None:
            return f"double({quoted(self.feature)})"
        return f"double(string({quoted(self.feature)}) = {literal(self.category)})"

    def contribution(self, x: float) -> float:
        return self.weight * (x - self.center) / (self.spread or 1.0)


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model, with curve ``horizons`` in months and training metadata in ``details``."""

    terms: tuple[Term, ...]
    horizons: tuple[int, ...] = HORIZONS
    details: Mapping[str, Any] = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        """The distinct feature names, in term order."""
        return list(
            dict.fromkeys(
                term.feature for term in self.terms if term.feature != INTERCEPT
            )
        )

    @property
    def rollup_rule(self) -> str:
        """The rule used to aggregate (sum or average) plans for training. Scoring must use the same rule."""
        return self.details.get("rollup_rule", DEFAULT_ROLLUP_RULE)

    def with_fill_values(
        self, fill_values: Mapping[str, float | None]
    ) -> "LinearModel":
        """Return a copy with new fill values for numeric features. None keeps a feature's existing fill value."""
        overrides = {
            feature: value
            for feature, value in fill_values.items()
            if value is not None
        }
        terms = (
            (
                term._replace(fill_value=overrides.get(term.feature, term.fill_value))
                if term.category is None
                else term
            )
            for term in self.terms
        )
        return replace(self, terms=tuple(terms))

    def log_odds(self, df: DataFrame) -> str:
        """Return the log-odds SQL expression for ``df``. Columns of the wrong type for a term count as missing."""
        numeric_cols = set(numeric_columns(df))
        categorical_cols = set(df.columns) - numeric_cols
        constant = 0.0
        numeric_exprs = []
        indicators = defaultdict(list)
        for term in self.terms:
            if term.feature not in (
                numeric_cols if term.category is None else categorical_cols
            ):
                constant += term.contribution(term.fill_value)
            elif term.category is None:
                numeric_exprs.append(_numeric_term_expr(term))
            else:
                indicators[term.feature].append(term)
        return _balanced_sum(
            [
                literal(constant),
                *numeric_exprs,
                *map(_categorical_terms_expr, indicators.values()),
            ]
        )

    def probability(self, df: DataFrame) -> str:
        """Return a SQL expression over ``df`` for the probability of label 1."""
        return logistic(self.log_odds(df))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model, including its preprocessing parameters and feature order, as one JSON document."""
        document = {
            "kind": "logistic",
            "feature_names": self.features,
            "intervals": self.horizons,
            "details": dict(self.details),
            "terms": [term._asdict() for term in self.terms],
        }
        write_json_document(spark, f"{model_dir}/{MODEL_FILE}", document)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LinearModel":
        """Read a model written by ``save``."""
        document = read_json_document(spark, f"{model_dir}/{MODEL_FILE}")
        if document.get("kind") != "logistic":
            raise ValueError(f"{model_dir} holds no logistic model")
        terms = tuple(Term(**term) for term in document["terms"])
        return cls(
            terms,
            tuple(document.get("intervals") or HORIZONS),
            document.get("details", {}),
        )


def models_from_terms(model_terms: DataFrame) -> dict[str, LinearModel]:
    """Build models, keyed by ``model_name``, from a table with one row per term."""
    rows = (
        model_terms.select("model_name", "term_id", *Term._fields)
        .limit(MAX_TERMS + 1)
        .collect()
    )
    if len(rows) > MAX_TERMS:
        raise ValueError(
            f"the term table has more than {MAX_TERMS} terms; pass only the models to score with"
        )
    terms_by_model = defaultdict(list)
    for name, _, *values in sorted(rows, key=lambda row: row.term_id):
        terms_by_model[name].append(Term(*values))
    return {name: LinearModel(tuple(terms)) for name, terms in terms_by_model.items()}


def require_model(models: Mapping[str, LinearModel], name: str) -> LinearModel:
    """Return the named model, or raise ``ValueError`` if it is missing."""
    if name not in models:
        raise ValueError(f"the model {name} is not deployed")
    return models[name]


def load_model(spark: SparkSession, path: str, name: str) -> LinearModel:
    """Load a model from its directory or, if ``path`` ends in ``.parquet``, by ``name`` from that term table."""
    if is_parquet(path):
        return require_model(
            models_from_terms(
                spark.read.parquet(path).filter(f"model_name = {literal(name)}")
            ),
            name,
        )
    return LinearModel.load(spark, path)


def load_models(spark: SparkSession, path: str) -> dict[str, LinearModel]:
    """Load all models from a term table, or the logistic models under ``path``, keyed by subdirectory name."""
    if is_parquet(path):
        return models_from_terms(spark.read.parquet(path))
    files = glob_paths(spark, f"{path}/*/{MODEL_FILE}")
    model_dirs = [
        file.rpartition("/")[0]
        for file in files
        if read_json_document(spark, file).get("kind") == "logistic"
    ]
    return {
        model_dir.rpartition("/")[2]: LinearModel.load(spark, model_dir)
        for model_dir in model_dirs
    }


def _numeric_term_expr(term: Term) -> str:
    imputed = f"coalesce(nanvl({term.raw_value()}, NULL), {literal(term.fill_value)})"
    clipped = f"least(greatest({imputed}, {literal(-FEATURE_LIMIT)}), {literal(FEATURE_LIMIT)})"
    return f"{literal(term.weight / (term.spread or 1.0))} * ({clipped} - {literal(term.center)})"


def _categorical_terms_expr(terms: Sequence[Term]) -> str:
    """Build a single category lookup expression for the total contribution of one feature's indicator terms."""

    def sum_contributions(category: str | None) -> float:
        return sum(
            term.contribution(float(term.category == category)) for term in terms
        )

    category_expr = f"string({quoted(terms[0].feature)})"
    lookup_expr = lookup(
        {term.category: sum_contributions(term.category) for term in terms},
        category_expr,
    )
    null_contribution = sum(term.contribution(term.fill_value) for term in terms)
    return f"IF({category_expr} IS NULL, {literal(null_contribution)}, nvl({lookup_expr}, {literal(sum_contributions(None))}))"


def _balanced_sum(exprs: Sequence[str]) -> str:
    """Sum SQL expressions as a balanced binary tree to keep the expression depth logarithmic."""
    if len(exprs) == 1:
        return exprs[0]
    mid = len(exprs) // 2
    return f"({_balanced_sum(exprs[:mid])} + {_balanced_sum(exprs[mid:])})"

"""Quality filtering: fixed rules on per-text statistics, then an isolation forest over the same statistics."""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, ceil, col, lit, xxhash64

from cohortline.llm.arrays import (
    WHITESPACE,
    Words,
    duplicate_mask,
    mix64,
    run_start_mask,
    rolling_hashes,
)
from cohortline.llm.corpus import Corpus
from cohortline.llm.exchange import checkpoint
from cohortline.llm.isolation_forest import IsolationForest
from cohortline.llm.tasks import Columns, make_text_udf
from cohortline.operators.batches import as_matrix, register_pickle_by_value
from cohortline.sources.filesystem import read_json_document, write_json_document

register_pickle_by_value(__name__)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

# The byte values that each statistic counts. A code point is counted by its leading byte.
_COUNTED_BYTES = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if byte not in WHITESPACE and not 0x80 <= byte < 0xC0
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_punctuation": string.punctuation.encode(),
}
STATISTICS = ("n_words", *_COUNTED_BYTES, "n_lines", "n_dup_lines", "n_repeat_words")

# Model features as (numerator, denominator) pairs. Ratios keep length alone from making a text an outlier.
FEATURES = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
)
_SCORE_STEPS = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for fitting and calibrating the isolation forest.

    The trees are fitted on at most ``max_training_rows`` labelled texts, sampled by hash. The threshold is calibrated
    on all labelled texts, where rejecting a good text costs ``false_rejection_cost`` times as much as keeping a bad one.
    """

    n_trees: int = 200
    rows_per_tree: int = 32
    max_training_rows: int = 20_000
    false_rejection_cost: float = 2.0
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """Rejects the texts that fail the fixed rules or whose anomaly score exceeds the threshold."""

    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "QualityModel":
        """Fit on ``rule_statistics`` output and a table of ``doc_id`` and ``quality`` (1 for good, 0 for bad).

        Texts that fail the fixed rules are excluded. Other label values and null ids are ignored, and conflicting
        labels resolve to good. Unless both classes are present, the forest rejects nothing.
        """
        valid_labels = labels.select(
            col("doc_id").cast("long"), col("quality").cast("int")
        ).filter("quality IN (0, 1)")
        deduped_labels = valid_labels.groupBy("doc_id").agg(
            F.max("quality").alias("good")
        )
        counts = array(*STATISTICS).alias("counts")
        failed = _fails_rules(statistics).alias("failed")
        doc_stats = statistics.select("doc_id", counts, failed)
        labelled = checkpoint(doc_stats.join(deduped_labels, "doc_id")).filter(
            "NOT failed"
        )
        sampled = labelled.orderBy(
            xxhash64("doc_id", lit(config.seed)), "counts"
        ).limit(config.max_training_rows)
        training_table = sampled.select("counts", "good").toArrow()
        features = _compute_features(as_matrix(training_table["counts"]))
        weights = _compute_split_weights(
            features, training_table["good"].to_numpy() == 1
        )
        forest = IsolationForest.fit(
            features, weights, config.n_trees, config.rows_per_tree, config.seed
        )

        score_bin = ceil(_anomaly_score(forest, col("counts")) * _SCORE_STEPS).alias(
            "step"
        )
        histogram = np.zeros((2, _SCORE_STEPS + 1))
        for label, bin_idx, count in (
            labelled.select("good", score_bin).groupBy("good", "step").count().collect()
        ):
            histogram[label, bin_idx] = count
        return cls(
            forest,
            _select_threshold_step(*histogram, config.false_rejection_cost)
            / _SCORE_STEPS,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        document = read_json_document(spark, path)
        if tuple(map(tuple, document.get("features", ()))) != FEATURES:
            raise ValueError(f"{path} holds no quality model of these features")
        return cls(
            IsolationForest.from_lists(**document["forest"]), document["threshold"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON document, so later crawls can be scored consistently without labels."""
        document = {
            "features": FEATURES,
            "threshold": self.threshold,
            "forest": self.forest.to_lists(),
        }
        write_json_document(spark, path, document, indent=None)

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``anomaly_score`` and ``kept`` to ``rule_statistics`` output, without a shuffle."""
        score = _anomaly_score(self.forest, array(*STATISTICS))
        scored = statistics.withColumns(
            {"base_failed": _fails_rules(statistics), "anomaly_score": score}
        )
        return scored.withColumn(
            "kept", ~col("base_failed") & (col("anomaly_score") <= self.threshold)
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the documents that ``judge`` would keep, without a shuffle."""
        corpus = Corpus(docs)
        keep_udf = make_text_udf(
            partial(_compute_keep_mask, forest=self.forest, threshold=self.threshold),
            "kept BOOLEAN",
        )
        return corpus.result(corpus.rows.filter(keep_udf(corpus.body)["kept"]))


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, computed over each whole text. All are 0 for a null or empty text.

    Words are separated by ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines`` counts non-blank
    lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by a
    5-gram that occurs more than once in the text.
    """
    corpus = Corpus(docs)
    stats_struct = make_text_udf(
        _compute_statistics, ", ".join(f"{name} LONG" for name in STATISTICS)
    )(corpus.body)
    return corpus.result(
        corpus.rows, **{name: stats_struct[name] for name in STATISTICS}
    )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Fit a ``QualityModel`` on a corpus and return each row's ``doc_id``, statistics and prediction.

    Predictions depend only on the text, so duplicate rows and null ids get no special handling. A null or empty
    text fails the fixed rules.
    """
    statistics = checkpoint(rule_statistics(docs).select("doc_id", *STATISTICS))
    return QualityModel.fit(statistics, labels, config).judge(statistics)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, with all columns. Texts are read twice but never shuffled."""
    return QualityModel.fit(rule_statistics(docs), labels, config).filter(docs)


def _compute_keep_mask(
    bodies: Sequence[bytes], forest: IsolationForest, threshold: float
) -> Columns:
    counts = np.array(_compute_statistics(bodies))
    return [
        (forest.scores(_compute_features(counts.T)) <= threshold)
        & ~_fails_rules(dict(zip(STATISTICS, counts)))
    ]


def _fails_rules(
    statistics: DataFrame | Mapping[str, np.ndarray],
) -> Column | np.ndarray:
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def _compute_features(counts: np.ndarray) -> np.ndarray:
    """Convert a matrix of ``STATISTICS`` to a matrix of ``FEATURES``."""
    stats = dict(zip(STATISTICS, counts.reshape(-1, len(STATISTICS)).T))
    return np.column_stack(
        [
            stats[numerator] / np.maximum(stats[denominator], 1)
            for numerator, denominator in FEATURES
        ]
    )


def _anomaly_score(forest: IsolationForest, counts: Column) -> Column:
    return arrow_udf(
        lambda batch: pa.array(forest.scores(_compute_features(as_matrix(batch)))),
        "double",
    )(counts)


def _compute_split_weights(features: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Weight each feature by the Kolmogorov-Smirnov distance between good and bad texts.

    With equal weights, a good text with one rare but harmless trait is isolated sooner than typical low-quality text.
    """

    def compute_ecdf(values: np.ndarray, sample: np.ndarray) -> np.ndarray:
        return np.searchsorted(np.sort(sample), values, side="right") / max(
            len(sample), 1
        )

    cdf_diffs = [
        compute_ecdf(values, values[is_good]) - compute_ecdf(values, values[~is_good])
        for values in features.T
    ]
    return np.abs(cdf_diffs).max(axis=1, initial=0) ** 4 + 0.01


def _select_threshold_step(
    bad_counts: np.ndarray, good_counts: np.ndarray, false_rejection_cost: float
) -> int:
    """Return the highest score bin to keep, minimising cost. Ties resolve to the middle bin for the widest margin."""
    if not bad_counts.any() or not good_counts.any():
        return _SCORE_STEPS
    costs = np.cumsum(bad_counts) + false_rejection_cost * (
        good_counts.sum() - np.cumsum(good_counts)
    )
    best_bins = np.flatnonzero(costs == costs.min())
    return int(best_bins[len(best_bins) // 2])


def _compute_statistics(bodies: Sequence[bytes]) -> Columns:
    words = Words.of(bodies)
    histograms = np.stack(
        [np.bincount(np.frombuffer(body, np.uint8), minlength=256) for body in bodies]
    )
    byte_counts = [
        histograms[:, list(byte_values)].sum(axis=1)
        for byte_values in _COUNTED_BYTES.values()
    ]
    lines_per_text = [
        [line for line in body.split(b"\n") if line.strip()] for body in bodies
    ]
    n_dup_lines = [len(lines) - len(set(lines)) for lines in lines_per_text]
    return (
        words.counts,
        *byte_counts,
        [len(lines) for lines in lines_per_text],
        n_dup_lines,
        _count_repeated_words(words),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    text_idx, window_starts = words.windows(REPEAT_WINDOW)
    keys = rolling_hashes(words.hashes(), REPEAT_WINDOW)[window_starts] + mix64(
        text_idx.astype(np.uint64)
    )
    order = np.argsort(keys)
    duplicate_idx = np.sort(order[duplicate_mask(run_start_mask(keys[order]))])
    newly_covered = np.minimum(
        np.diff(window_starts[duplicate_idx], prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return np.bincount(
        text_idx[duplicate_idx], newly_covered, len(words.counts)
    ).astype(np.int64)

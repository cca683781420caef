"""Tests for rule statistics against a pure-Python reference, and for the isolation forest on held-out texts."""

from collections import Counter
from random import Random

import numpy as np

from cohortline.llm.isolation_forest import IsolationForest
from cohortline.llm.quality import drop_low_quality, evaluate_quality, rule_statistics
from tests.llm.samples import assert_rows, body, documents, generate_text

LABELS_SCHEMA = "doc_id LONG, quality INT"


def brute_force_statistics(text):
    words = body(text).split()
    lines = [line for line in body(text).split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def passes_quality_rules(text):
    n_words, *_, n_repeated = brute_force_statistics(text)
    return n_words >= 10 and 5 * n_repeated <= n_words


def test_edge_case_statistics_match_brute_force(docs, rows):
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    stats_df = rule_statistics(docs).select(*columns)
    assert_rows(
        stats_df, [(doc_id, *brute_force_statistics(text)) for doc_id, text in rows]
    )


def test_outliers_have_higher_anomaly_scores():
    points = np.random.default_rng(0).normal(size=(1000, 3))
    forest = IsolationForest.fit(points, np.ones(3), 100, 256, 0)
    center_score, edge_score, outlier_score = forest.scores(
        np.array([[0, 0, 0], [1.5, 1.5, 0], [6, -6, 6]])
    )
    assert (
        center_score < 0.45
        and center_score < edge_score < outlier_score
        and outlier_score > 0.7
    )


def test_calibrated_forest_classifies_unlabeled_texts(spark):
    rng = Random(6)
    texts = [generate_text(rng, rng.randint(30, 300)) for _ in range(1000)]
    # Turn every tenth text into a synthetic low-quality text that still passes the fixed rules.
    texts[::10] = [
        text.replace(" ", rng.choice([" | ", "### ", "$$ <"])) for text in texts[::10]
    ]
    labels = [(doc_id, int(doc_id % 10 > 0)) for doc_id in range(500)] + [
        (None, 0),
        (1, None),
        (2, 0),
        (3, 7),
    ]
    evaluated_df = evaluate_quality(
        documents(spark, list(enumerate(texts))),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    assert (
        evaluated_df.filter("doc_id >= 500 AND kept != (doc_id % 10 > 0)").count() <= 3
    )


def test_applies_only_fixed_rules_without_labels(spark, docs, rows):
    filtered_df = drop_low_quality(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in rows if passes_quality_rules(row[1])],
    )


def test_empty_input_returns_no_rows(spark, docs):
    assert (
        evaluate_quality(
            docs.filter("doc_id = -1"), spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )

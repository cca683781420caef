"""Tests for the LSH forest, and for Jaccard join clusters and edge counts against an all-pairs comparison."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortline.llm import jaccard_join
from cohortline.llm.components import connected_components
from cohortline.llm.jaccard_join import drop_near_duplicates, near_duplicate_classes
from cohortline.llm.lsh_forest import LSHForest, Shingles
from cohortline.llm.tasks import clustered
from tests.helpers import get_physical_plan
from tests.llm.samples import (
    assert_rows,
    body,
    documents,
    apply_random_edits,
    generate_text,
)


def brute_force_clusters(rows):
    word_lists = [body(text).split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
        for words in word_lists
    ]
    neighbors = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 9 * len(a & b) >= 4 * (len(a) + len(b))
        }
        for i, a in enumerate(shingle_sets)
    ]
    for node, (doc_id, _) in enumerate(rows):
        members, frontier = set(), {node}
        while frontier:
            members |= frontier
            frontier = (
                set().union(*(neighbors[member] for member in frontier)) - members
            )
        cluster_id = min({rows[member][0] for member in members} - {None}, default=None)
        yield doc_id, cluster_id, len(neighbors[node]), len(members)


@pytest.fixture
def visits(monkeypatch):
    """Set the block size to 16 texts and record how many texts each pass shuffles to tiles."""
    counts = []

    def clustered_spy(df, *args):
        counts.append(df.count())
        return clustered(df, *args)

    monkeypatch.setattr(jaccard_join, "TEXTS_PER_BLOCK", 16)
    monkeypatch.setattr(jaccard_join, "clustered", clustered_spy)
    return counts


def generate_near_duplicates(count):
    rng = Random(8)
    original = generate_text(rng, 150)
    return [(doc_id, apply_random_edits(rng, original, 1)) for doc_id in range(count)]


def test_selects_longest_prefix_that_meets_target_recall():
    assert [
        LSHForest().prefix_for(0.8, recall) for recall in (0.99, 0.9999, 0.99999)
    ] == [8, 6, 5]
    assert LSHForest().prefix_for(0.5, 0.99) == 2
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(n_trees=2).prefix_for(0.5, 0.99)


def test_label_collision_rate_matches_recall_model():
    word_lists = [[f"w{pair}.{i}" for i in range(100)] for pair in range(1000)]
    texts = [
        " ".join(part).encode()
        for words in word_lists
        for part in (words[:90], words[10:])
    ]
    labels = LSHForest().labels(Shingles.of(texts, 1))
    collision_counts = (
        (labels[::2, :, :5] == labels[1::2, :, :5]).all(axis=2).sum(axis=1)
    )
    assert collision_counts.mean() == pytest.approx(32 * 0.8**5, rel=0.03)
    assert collision_counts.var() == pytest.approx(32 * 0.8**5 * (1 - 0.8**5), rel=0.2)


@pytest.mark.parametrize("prefix", [1, 3, 5])
def test_candidates_are_exactly_pairs_with_common_prefix(prefix):
    labels = np.random.default_rng(0).integers(0, 3, (70, 4, 5)).astype(np.uint32)
    expected = (
        (labels[:, None, :, :prefix] == labels[None, :, :, :prefix])
        .all(axis=3)
        .any(axis=2)
    )
    assert np.array_equal(LSHForest(4, 5).candidates(labels, prefix), expected)


def test_long_texts_are_compared_without_truncation():
    words = [f"w{i}" for i in range(100_000)]
    shingles = Shingles.of(
        [" ".join(part).encode() for part in (words[:90_000] * 2, words[10_000:])], 1
    )
    assert jaccard_join.jaccard(shingles, np.array([0]), np.array([1])).tolist() == [
        0.8
    ]


@given(
    st.lists(st.sets(st.integers(0, 39), max_size=8), min_size=1, max_size=12),
    st.sampled_from([0.5, 0.8, 1.0]),
)
def test_all_core_pairs_meet_similarity_threshold(edit_sets, threshold):
    texts = [set(range(30)) ^ edits for edits in edit_sets]
    _, core_mask = jaccard_join.core(
        Shingles.of([" ".join(map(str, text)).encode() for text in texts], 1), threshold
    )
    members = [text for text, in_core in zip(texts, core_mask) if in_core]
    assert all(len(a & b) / len(a | b) >= threshold for a in members for b in members)


def test_edge_cases_match_brute_force(docs, rows):
    assert_rows(near_duplicate_classes(docs), brute_force_clusters(rows))


def test_large_group_split_across_blocks_preserves_all_edges(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TEXTS_PER_BLOCK", 16)
    rng = Random(5)
    chain = [generate_text(rng, 120)]
    original = generate_text(rng, 150)
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = chain + [
        apply_random_edits(rng, original, rng.randrange(5)) for _ in range(150)
    ]
    rows = list(enumerate(texts + [generate_text(rng, 40) for _ in range(50)]))
    assert_rows(
        near_duplicate_classes(documents(spark, rows)), brute_force_clusters(rows)
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(docs, rows):
    deduped_df = drop_near_duplicates(docs)
    assignments = list(brute_force_clusters(rows))
    singleton_ids = [doc_id for doc_id, _, _, size in assignments if size == 1]
    representative_ids = {
        cluster_id for _, cluster_id, _, size in assignments if size > 1
    }
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [*singleton_ids, *representative_ids]
    )


def test_skewed_group_preserves_outliers_and_sparse_edges(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TEXTS_PER_BLOCK", 8)
    rng = Random(6)
    original = generate_text(rng, 150)
    near_duplicates = [apply_random_edits(rng, original, 1) for _ in range(150)]
    # After three more edits a text rarely matches anything but its source; after six it matches nothing.
    outliers = [
        apply_random_edits(rng, text, n_edits)
        for text in near_duplicates[:20]
        for n_edits in (3, 6)
    ]
    rows = list(
        enumerate(
            outliers + near_duplicates + [generate_text(rng, 40) for _ in range(20)]
        )
    )
    representative_ids = {
        cluster_id for _, cluster_id, _, _ in brute_force_clusters(rows)
    }
    assert sorted(
        row.doc_id for row in drop_near_duplicates(documents(spark, rows)).collect()
    ) == sorted(representative_ids)


def test_skewed_group_shuffles_texts_at_most_three_times(spark, visits):
    assert [
        row.doc_id
        for row in drop_near_duplicates(
            documents(spark, generate_near_duplicates(800))
        ).collect()
    ] == [0]
    assert sum(visits) <= 3 * 800


def test_counting_near_duplicate_edges_shuffles_texts_at_most_once(spark, visits):
    rows = generate_near_duplicates(800) + generate_near_duplicates(30)
    assert_rows(
        near_duplicate_classes(documents(spark, rows)),
        [(doc_id, 0, 829, 830) for doc_id, _ in rows],
    )
    assert sum(visits) <= 800


def test_heavily_duplicated_row_is_pruned_before_shuffle(spark):
    rng = Random(9)
    rows = [(doc_id, generate_text(rng, 30)) for doc_id in range(20)]
    deduped_df = drop_near_duplicates(documents(spark, rows + rows[:1] * 500))
    assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(deduped_df))
    assert_rows(deduped_df, rows)


def test_connected_components_handles_long_chains(spark):
    edges = spark.range(300).filter("id != 150").selectExpr("id AS a", "id + 1 AS b")
    max_nodes = connected_components(edges).groupBy("component").agg({"node": "max"})
    assert sorted(row[1] for row in max_nodes.collect()) == [150, 300]


def test_empty_input_returns_no_rows(docs):
    assert drop_near_duplicates(docs.filter("doc_id = -1")).collect() == []

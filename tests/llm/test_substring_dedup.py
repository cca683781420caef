"""Tests for word n-gram deduplication against a brute-force reference."""

import math
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from cohortline.llm import substring_dedup
from cohortline.llm.arrays import Words, rolling_hashes
from cohortline.llm.substring_dedup import dedup_substrings
from tests.llm.samples import assert_rows, body, documents


def brute_force_substring_dedup(rows, window):
    def extract_ngrams(doc_id, words):
        rank = math.inf if doc_id is None else doc_id
        return [
            (tuple(words[start : start + window]), (rank, start))
            for start in range(len(words) - window + 1)
        ]

    first_occurrence = {}
    for doc_id, text in rows:
        for ngram, location in extract_ngrams(doc_id, body(text).split()):
            first_occurrence[ngram] = min(
                location, first_occurrence.get(ngram, location)
            )
    for doc_id, text in rows:
        words = body(text).split()
        duplicate_starts = [
            location[1]
            for ngram, location in extract_ngrams(doc_id, words)
            if location > first_occurrence[ngram]
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        kept_bytes = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, text and kept_bytes.decode(), len(words), len(removed_positions)


@given(
    st.lists(st.text("ab\0é \n", max_size=60), min_size=1, max_size=5),
    st.integers(1, 3),
)
def test_rolling_hashes_are_equal_iff_ngrams_are_equal(texts, width):
    words = Words.of([text.encode() for text in texts])
    expected_words = [word for text in texts for word in text.encode().split()]
    ngrams = [
        tuple(expected_words[start : start + width])
        for start in words.windows(width)[1]
    ]
    hashes = rolling_hashes(words.hashes(), width)[words.windows(width)[1]].tolist()
    assert np.array_equal(words.counts, [len(text.encode().split()) for text in texts])
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_edge_cases_match_brute_force(docs, rows):
    deduped_df = dedup_substrings(docs, single_spaces=True)
    assert_rows(
        deduped_df.select("doc_id", "text", "n_words", "n_removed"),
        brute_force_substring_dedup(rows, 20),
    )


def test_small_blocks_and_buckets_do_not_affect_results(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "HASHING_BLOCK_BYTES", 200)
    monkeypatch.setattr(substring_dedup, "TEXT_BYTES_PER_BUCKET", 1500)
    rng = Random(2)
    rows = [
        (doc_id, " ".join(rng.choices("abcdef", k=80)))
        for doc_id in rng.sample(range(10**12), 200)
    ]
    deduped_df = dedup_substrings(documents(spark, rows), 5, single_spaces=True)
    assert_rows(deduped_df.drop("removed"), brute_force_substring_dedup(rows, 5))


def test_merges_adjacent_spans_and_preserves_whitespace(spark):
    rows = [(1, "a b c x d e f"), (2, "Title\n\na b c d e f\nand  more\n")]
    first, second = (
        dedup_substrings(documents(spark, rows), 3).orderBy("doc_id").collect()
    )
    assert (first.text, first.removed) == (rows[0][1], [])
    assert (second.text, second.removed) == ("Title\n\nand  more\n", [(1, 7)])


def test_empty_input_returns_no_rows(docs):
    assert dedup_substrings(docs.filter("doc_id = -1")).collect() == []

"""Tests for Burrows-Wheeler transform merging and suffix deduplication against brute-force references."""

from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from cohortline.llm import suffix_dedup
from cohortline.llm.bwt import merge, encode_symbols, transform
from cohortline.llm.suffix_dedup import dedup_suffixes
from tests.llm.samples import assert_rows, body, documents

SUMMARY_COLUMNS = "doc_id", "n_bytes", "n_removed", "size(removed)", "kept_bytes"
STRINGS = st.text("ab\0", max_size=30).map(str.encode)
SHARDS = st.lists(st.lists(STRINGS, min_size=1, max_size=3), min_size=1, max_size=4)


def brute_force_suffix_dedup(rows, length):
    def extract_windows(data):
        return [data[start : start + length] for start in range(len(data) - length + 1)]

    counts = Counter(
        window for _, text in rows for window in extract_windows(body(text))
    )
    for doc_id, text in rows:
        data, removed_mask = body(text), np.zeros(len(body(text)), int)
        for start, window in enumerate(extract_windows(data)):
            if counts[window] > 1:
                removed_mask[start : start + length] = 1
        kept_bytes = np.frombuffer(data, np.uint8)[removed_mask == 0].tobytes()
        yield doc_id, len(data), removed_mask.sum(), (
            np.diff(removed_mask, prepend=0) == 1
        ).sum(), kept_bytes


@given(SHARDS, st.integers(1, 40))
def test_merge_sorts_suffixes_and_computes_common_prefix_lengths(shards, depth):
    texts = [encode_symbols(strings) for strings in shards]
    transforms, rotations, shard_ids = [transform(text) for text in texts], [], []
    for shard_id, (text, shard) in enumerate(zip(texts, transforms)):
        assert shard.positions.tolist() == sorted(
            range(len(text)), key=lambda start: text[start:].tolist()
        )
        rotations += [
            np.resize(np.roll(text, -start), depth).tolist()
            for start in shard.positions
        ]
        shard_ids += [shard_id] * len(text)

    merged = merge([shard.preceding for shard in transforms], depth)
    ordered = [rotations[row] for row in merged.interleave]
    assert ordered == sorted(rotations)
    assert sorted(merged.interleave, key=shard_ids.__getitem__) == list(
        range(len(shard_ids))
    )
    lcp = merged.common_prefixes(merged.interleave[:-1], merged.interleave[1:])
    assert np.minimum(lcp, depth).tolist() == [
        len(commonprefix(pair)) for pair in zip(ordered, ordered[1:])
    ]


def test_edge_cases_match_brute_force(docs, rows):
    assert_rows(
        dedup_suffixes(docs).selectExpr(*SUMMARY_COLUMNS),
        brute_force_suffix_dedup(rows, 400),
    )


def test_splits_skewed_anchors_without_missing_duplicates(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "MAX_ANCHOR_BYTES", 1000)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 500)
    rng = Random(4)

    def generate_string(size):
        return "".join(rng.choices("ab", k=size))

    passages = [generate_string(size) for size in (20, 40, 47, 48, 70)]
    rows = [
        (
            doc_id,
            generate_string(30)
            + rng.choice(passages)
            + generate_string(rng.randrange(40)),
        )
        for doc_id in range(300)
    ]
    rows += [
        (300 + period, (generate_string(period) * 99)[: 48 + period])
        for period in range(1, 50)
    ]
    assert_rows(
        dedup_suffixes(documents(spark, rows), 48).selectExpr(*SUMMARY_COLUMNS),
        brute_force_suffix_dedup(rows, 48),
    )


def test_splitting_multibyte_character_leaves_valid_utf8(spark):
    first, _ = (
        dedup_suffixes(documents(spark, [(1, "1 shared é!"), (2, "2 shared è?")]), 6)
        .orderBy("doc_id")
        .collect()
    )
    assert (first.text, first.kept_bytes, first.removed) == ("1!", b"1\xa9!", [(1, 10)])


def test_empty_input_returns_no_rows(docs):
    assert dedup_suffixes(docs.filter("doc_id = -1")).collect() == []

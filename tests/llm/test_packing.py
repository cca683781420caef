"""Tests for bucket boundaries against exhaustive search, and for batch invariants."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from cohortline.llm.packing import (
    PackingConfig,
    optimal_boundaries,
    pack_texts,
    pack_tokens,
)
from tests.helpers import get_physical_plan, settings
from tests.llm.samples import body

SMALL_PACKING_CONFIG = PackingConfig(max_length=128, n_buckets=4, token_budget=512)


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    lengths, counts = np.array(sorted(histogram.items())).T

    def compute_padded_size(boundaries):
        return np.array(boundaries)[np.searchsorted(boundaries, lengths)] @ counts

    optimal = optimal_boundaries(lengths, counts, n_buckets)
    candidates = (
        inner for size in range(n_buckets) for inner in combinations(lengths[:-1], size)
    )
    assert len(optimal) <= n_buckets and compute_padded_size(optimal) == min(
        compute_padded_size([*inner, lengths[-1]]) for inner in candidates
    )


def test_packs_edge_case_rows_losslessly_into_full_batches(spark, docs, rows):
    packed_rows = sorted(
        pack_texts(docs, SMALL_PACKING_CONFIG).collect(), key=lambda row: row.part
    )
    assert sum(row.n_tokens for row in packed_rows) == sum(
        len(body(text).split()) for _, text in rows
    )
    assert Counter(row.doc_id for row in packed_rows if row.part == 0) == Counter(
        doc_id for doc_id, _ in rows
    )
    for doc_id, text in rows[:-6]:
        assert "".join(row.text for row in packed_rows if row.doc_id == doc_id) == (
            text or ""
        )

    batches = defaultdict(list)
    for row in packed_rows:
        assert row.n_tokens == len(body(row.text).split()) and (
            row.batch_id is None
        ) == (row.n_tokens == 0)
        batches[row.batch_id].append(row)
    del batches[None]
    assert sorted(batches) == list(range(len(batches)))
    boundaries = sorted({batch[0].padded_length for batch in batches.values()})
    for batch_id, batch in batches.items():
        (bucket,) = {row.bucket for row in batch} | {
            np.searchsorted(boundaries, row.n_tokens) for row in batch
        }
        is_last = (
            batch_id + 1 not in batches or batches[batch_id + 1][0].bucket != bucket
        )
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert (
            len(batch) <= 512 // boundaries[bucket]
            if is_last
            else len(batch) == 512 // boundaries[bucket]
        )

    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert Counter(
            pack_texts(docs.repartition(5), SMALL_PACKING_CONFIG).collect()
        ) == Counter(packed_rows)


def test_pack_texts_uses_single_scan_and_shuffle(docs):
    plan = get_physical_plan(pack_texts(docs, SMALL_PACKING_CONFIG))
    assert (
        plan.count("FileScan parquet") == plan.count("Exchange hashpartitioning") == 1
    )


def test_token_batches_are_padded_matrices(spark):
    rows = [(1, [1, 2, 3, 4, 5]), (2, [6, 7, 8]), (3, [9]), (4, []), (5, None)]
    encoded_df = spark.createDataFrame(rows, "doc_id LONG, token_ids ARRAY<INT>")
    short_batch, long_batch = (
        pack_tokens(encoded_df, 0, PackingConfig(4, 2, 8)).orderBy("batch_id").collect()
    )
    assert sorted(
        zip(short_batch.doc_ids, short_batch.parts, short_batch.input_ids)
    ) == [(1, 1, [5]), (3, 0, [9])]
    assert sorted(zip(long_batch.lengths, long_batch.input_ids)) == [
        (3, [6, 7, 8, 0]),
        (4, [1, 2, 3, 4]),
    ]


def test_input_without_tokens_produces_no_batches(docs):
    assert pack_texts(docs.filter("doc_id = -1")).collect() == []
    assert [
        row.batch_id for row in pack_texts(docs.filter("text IS NULL")).collect()
    ] == [None, None]

"""Tests for the cuckoo filter, and for line deduplication against a brute-force reference."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from cohortline.llm import line_dedup
from cohortline.llm.cuckoo import CuckooFilter
from cohortline.llm.line_dedup import LineIndex, LineRules, dedup_lines
from tests.llm.samples import assert_rows, body, documents, generate_text


def brute_force_line_dedup(rows, indexed_rows, min_docs=5):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in indexed_rows:
        for line in body(text).split(b"\n"):
            doc_ids_by_line[line.strip().lower()].add(doc_id)

    def should_keep(doc_id, key):
        canonical_doc_id = max(doc_ids_by_line[key] - {None}, default=None)
        return (
            len(key.decode()) < 40
            or len(doc_ids_by_line[key]) < min_docs
            or doc_id == canonical_doc_id
        )

    for doc_id, text in rows:
        lines = body(text).split(b"\n")
        kept_lines = [
            line for line in lines if should_keep(doc_id, line.strip().lower())
        ]
        yield doc_id, text and b"\n".join(kept_lines).decode(), len(lines), len(
            lines
        ) - len(kept_lines)


def test_cuckoo_filter_removes_only_deleted_keys():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 220_000)
    deleted_keys = keys[:10_000]
    remaining_keys = keys[10_000:20_000]
    absent_keys = keys[20_000:]
    cuckoo = CuckooFilter.from_bytes(CuckooFilter.holding(keys[:20_000]).to_bytes())
    cuckoo.delete(deleted_keys)
    assert cuckoo.contains(remaining_keys).all()
    assert (
        cuckoo.contains(deleted_keys).sum() < 5
        and cuckoo.contains(absent_keys).mean() < 1e-4
    )


def test_cuckoo_filter_stores_colliding_fingerprints_separately():
    colliding_keys = np.array([5 << 48 | 3, 5 << 48 | 1 << 40 | 3])
    cuckoo = CuckooFilter.holding(colliding_keys)
    cuckoo.delete(colliding_keys[:1])
    assert cuckoo.contains(colliding_keys[1:]).all()
    with pytest.raises(KeyError):
        cuckoo.delete(colliding_keys)


def test_cuckoo_filter_reaches_90_percent_load_before_overflow():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 4200)
    cuckoo = CuckooFilter(np.zeros(4096, "<u2"))
    assert cuckoo.insert(keys[:3700]) and cuckoo.contains(keys[:3700]).all()
    assert not cuckoo.insert(keys[3700:])


def test_edge_cases_match_brute_force(docs, rows):
    deduped_df = dedup_lines(docs)
    assert deduped_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped"),
        brute_force_line_dedup(rows, rows),
    )


def test_deduplicates_skewed_line_when_filters_exceed_broadcast_limit(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(line_dedup, "PROBES_PER_GROUP", 40)
    rng = Random(0)
    rows = [
        (doc_id, f"{'é' * 39}\n{'é' * 40}\n{generate_text(rng, 12)}")
        for doc_id in range(2500)
    ]
    assert_rows(dedup_lines(documents(spark, rows)), brute_force_line_dedup(rows, rows))


def test_incremental_upserts_and_deletes_match_full_rebuild(spark, tmp_path):
    rng = Random(1)
    line_pool = [generate_text(rng, 14) for _ in range(400)]
    rows = [(doc_id, "\n".join(rng.sample(line_pool, 30))) for doc_id in range(40)]
    initial_index = LineIndex.empty(spark, LineRules(min_docs=2, shards=2)).insert(
        documents(spark, rows[:4])
    )
    # This upsert overflows both filters, reinserts one document unchanged, and replaces another.
    rows[2] = 2, "\n".join(line_pool[:30])
    updated_index = initial_index.insert(documents(spark, rows[2:]))
    assert_rows(
        updated_index.clean(documents(spark, rows)),
        brute_force_line_dedup(rows, rows, 2),
    )

    updated_index.delete(spark.range(25, 99).toDF("doc_id")).save(str(tmp_path))
    loaded_index = LineIndex.load(spark, str(tmp_path))
    assert_rows(
        loaded_index.clean(documents(spark, rows)),
        brute_force_line_dedup(rows, rows[:25], 2),
    )
    n_fingerprints = sum(
        np.count_nonzero(np.frombuffer(row.slots, "<u2"))
        for row in loaded_index.filters.collect()
    )
    assert n_fingerprints == loaded_index.line_counts().filter("n_docs >= 2").count()


def test_empty_input_returns_no_rows(docs):
    assert dedup_lines(docs.filter("doc_id = -1")).collect() == []

"""Tests that each pipeline stage handles the defects injected for it and leaves other documents unchanged."""

from random import Random

import corpus_pipeline
from tests.llm.samples import documents, apply_random_edits, generate_text

LABELS_SCHEMA = "doc_id LONG, quality INT"


def test_removes_injected_defects_and_preserves_clean_texts(spark, tmp_path):
    rng = Random(7)
    clean_texts = {doc_id: generate_text(rng, 150) for doc_id in range(200)}
    footer = generate_text(rng, 12)
    passage = generate_text(rng, 51)
    texts = clean_texts | {
        doc_id: f"{clean_texts[doc_id]}\n{footer}" for doc_id in range(5)
    }
    texts |= {10: f"{clean_texts[10]}.{passage}", 11: f"{clean_texts[11]}!{passage}"}
    texts |= {300: clean_texts[20], 301: apply_random_edits(rng, clean_texts[21], 1)}
    # Synthetic low-quality texts: symbols that only the isolation forest rejects, then texts that fail the fixed rules.
    texts |= {
        doc_id: generate_text(rng, 80).replace(" ", "### ")
        for doc_id in range(400, 420)
    }
    texts |= {500: None, 501: "", 502: "buy now " * 50}
    labels = [(doc_id, int(doc_id < 400)) for doc_id in texts if doc_id % 2]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    docs = documents(
        spark, [*texts.items(), (30, clean_texts[30]), (None, generate_text(rng, 60))]
    )
    docs = docs.selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    docs = docs.selectExpr("*", "7 AS n_lines", "8 AS removed")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        assert spark.read.parquet(str(tmp_path / name)).dtypes == docs.dtypes
        docs = spark.read.parquet(str(tmp_path / name))

    output_rows = docs.collect()
    expected = clean_texts | {
        4: texts[4],
        10: f"{clean_texts[10]}.",
        11: f"{clean_texts[11]}!",
    }
    assert sorted(
        (row.doc_id, row.text) for row in output_rows if row.doc_id is not None
    ) == sorted(expected.items())
    assert len(output_rows) == 201 and all(
        (row.n_chars, row.n_lines, row.removed) == (len(row.text), 7, 8)
        for row in output_rows
    )
    packed_df = corpus_pipeline.pack_batches(spark, docs, str(tmp_path)).filter(
        "batch_id IS NOT NULL"
    )
    assert sorted(row.text for row in packed_df.collect()) == sorted(
        row.text for row in output_rows
    )


def test_low_quality_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, [(1, None), (2, "too short")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

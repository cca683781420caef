"""End-to-end tests for the corpus CLI, with models and indexes passed between jobs as files."""

import base64
from itertools import count
from random import Random

import pytest

from cohortline.llm import license_scan
from cohortline.llm.cli import main
from tests.llm.samples import assert_rows, documents, generate_text


@pytest.fixture
def run(tmp_path):
    """Provide a function that runs a job and returns its output path.

    DataFrame options are written to Parquet first and passed as paths.
    """
    paths = (str(tmp_path / f"step-{step}") for step in count())

    def run_job(name, **options):
        options = {"output": next(paths), **options}
        for option, value in options.items():
            if hasattr(value, "write"):
                options[option] = next(paths)
                value.write.parquet(options[option])
        main(
            [
                name,
                *(
                    f"--{option.replace('_', '-')}={value}"
                    for option, value in options.items()
                ),
            ]
        )
        return options["output"]

    return run_job


def test_saved_quality_model_filters_unseen_documents(spark, run):
    rng = Random(1)
    # Insert symbols into every tenth text to simulate low-quality documents.
    rows = [
        (doc_id, generate_text(rng, 150).replace(" ", " " if doc_id % 10 else "### "))
        for doc_id in range(240)
    ]
    labels = spark.range(200).selectExpr("id AS doc_id", "int(id % 10 > 0) AS quality")
    model_path = run(
        "fit-quality", documents=documents(spark, rows[:200]), labels=labels
    )
    filtered_path = run(
        "filter-quality", documents=documents(spark, rows[200:]), model=model_path
    )
    assert_rows(
        spark.read.parquet(filtered_path), [row for row in rows[200:] if row[0] % 10]
    )


def test_delete_from_saved_index_reassigns_line_to_next_document(spark, run):
    docs = documents(
        spark, [(doc_id, f"{doc_id}\nshared footer") for doc_id in range(3)]
    )
    index_path = run("index-lines", insert=docs, min_chars=10, min_docs=2, shards=2)
    updated_index_path = run(
        "index-lines", index=index_path, delete=docs.filter("doc_id = 2")
    )
    deduped_path = run(
        "dedup-lines", documents=docs.filter("doc_id < 2"), index=updated_index_path
    )
    assert_rows(
        spark.read.parquet(deduped_path).select("doc_id", "text"),
        [(0, "0"), (1, "1\nshared footer")],
    )


@pytest.mark.parametrize(
    ("job", "options", "column", "expected"),
    [
        ("dedup-substrings", {"window": 3}, "text", ["a b c d", "e"]),
        ("dedup-suffixes", {"min_length": 6}, "text", ["d", "e"]),
        ("dedup-copies", {"threshold": 0.6, "shingle_words": 1}, "text", ["a b c d"]),
        ("find-copies", {"threshold": 0.7, "shingle_words": 1}, "class_id", [1, 2]),
        ("scan-licenses", {}, "labels", [[], []]),
    ],
)
def test_cli_options_are_passed_to_operator(spark, run, job, options, column, expected):
    output_path = run(
        job, documents=documents(spark, [(1, "a b c d"), (2, "a b c e")]), **options
    )
    assert [
        row[column] for row in sorted(spark.read.parquet(output_path).collect())
    ] == expected


def test_loads_custom_license_templates_from_table(spark, run, monkeypatch):
    # Fictional license terms.
    terms = (
        "You may copy this recipe on any weekday, provided that the cook is thanked."
    )
    rows = [
        ("kitchen", terms),
        ("kitchen", terms),
        (None, terms),
        ("blank", "..."),
        ("absent", None),
    ]
    templates = spark.createDataFrame(rows, "label STRING, text STRING").coalesce(1)
    docs = documents(
        spark, [(1, f"# {terms.upper()}"), (2, "MIT License"), (3, "soup")]
    ).coalesce(1)
    scanned_df = spark.read.parquet(
        run("scan-licenses", documents=docs, templates=templates)
    )
    assert [row.labels for row in sorted(scanned_df.collect())] == [
        ["kitchen"],
        ["mit"],
        [],
    ]
    monkeypatch.setattr(license_scan, "MAX_TEMPLATE_BYTES", 50)
    with pytest.raises(ValueError, match="at most 50 bytes"):
        license_scan.LicenseScanner.including(templates)


def test_tokenized_documents_can_be_packed_and_detokenized(spark, run, tmp_path):
    ranks_path = tmp_path / "bytes.tiktoken"
    ranks_path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(bytes([byte])), byte) for byte in range(256)
        )
    )
    encoded_path = run(
        "tokenize", documents=documents(spark, [(1, "abc"), (2, "d")]), ranks=ranks_path
    )
    (batch,) = spark.read.parquet(
        run("pack", documents=encoded_path, pad_id=256, buckets=1)
    ).collect()
    assert sorted(batch.input_ids) == [[97, 98, 99], [100, 256, 256]]
    decoded_df = spark.read.parquet(
        run("detokenize", documents=encoded_path, ranks=ranks_path)
    )
    assert_rows(decoded_df.select("doc_id", "decoded"), [(1, "abc"), (2, "d")])


def test_search_accepts_separate_query_table(spark, run):
    schema = "vec_id LONG, embedding ARRAY<FLOAT>"
    embeddings = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], schema)
    hits_path = run(
        "search",
        embeddings=embeddings,
        queries=spark.createDataFrame([(2, [0.25, 0.5])], schema),
        top=1,
    )
    assert_rows(spark.read.parquet(hits_path), [(2, 1, 2, 128 * 256)])


def test_archived_pages_are_indexed_by_url_and_extracted(spark, run):
    rows = [(1, "https://b.example/", "<p>"), (2, "https://a.example/", "<p>")]
    archives_path = run(
        "archive",
        pages=spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING"),
    )
    index_path = run("index-archives", archives=archives_path)
    captures = spark.read.parquet(index_path).select(
        "position", "page_id", "record_type"
    )
    assert_rows(captures, [(0, 2, "response"), (1, 1, "revisit")])
    histories = spark.read.parquet(run("list-histories", index=index_path))
    assert_rows(
        histories.select("url_key", "n_captures"),
        [("example,a)/", 1), ("example,b)/", 1)],
    )
    extracted_df = spark.read.parquet(run("extract", archives=archives_path))
    assert_rows(extracted_df.select("page_id", "payload"), [(1, b"<p>"), (2, b"<p>")])


def test_rejects_existing_output_path_before_reading_input(
    spark, run, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        run("dedup-lines", documents=tmp_path / "absent", output=tmp_path)
    assert "already exists" in capsys.readouterr().err

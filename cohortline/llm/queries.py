"""Predefined corpus queries. Each runs one operator over a whole table and summarises its output.

The data directory holds ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``embeddings`` (vec_id, embedding)
and ``pages`` (page_id, url, html), each as ``<name>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, lit, sha2, size

from cohortline.llm.capture_index import index_captures
from cohortline.llm.exchange import repartition_if_small
from cohortline.llm.impact_search import build_index, quantize, search
from cohortline.llm.jaccard_join import near_duplicate_classes
from cohortline.llm.license_scan import scan_licenses
from cohortline.llm.line_dedup import dedup_lines
from cohortline.llm.packing import pack_texts
from cohortline.llm.quality import evaluate_quality
from cohortline.llm.substring_dedup import dedup_substrings
from cohortline.llm.suffix_dedup import dedup_suffixes
from cohortline.llm.tokenization import encode, load_vocabulary
from cohortline.llm.warc import read_archives, write_archives
from cohortline.session import new_output_dir
from cohortline.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
QUERY_ID_STEP = 50


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines of 40 or more characters shared by at least five documents, and summarise each document."""
    cleaned = dedup_lines(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 20-word window that occurred earlier in the corpus, and summarise each document."""
    cleaned = dedup_substrings(_read_documents(spark, data_dir), single_spaces=True)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a common licence, and which licence texts and notices it contains."""
    return scan_licenses(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.start) AS first_word",
        "array_max(mentions.start) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, and whether it passes the rules and the calibrated isolation forest."""
    scored = evaluate_quality(
        _read_documents(spark, data_dir),
        spark.read.parquet(table_path(data_dir, "labels")),
    )
    stat_columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select(
        "doc_id", *stat_columns, "base_failed", "kept", "anomaly_score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every embedding whose id is a multiple of 50, return the top five other embeddings by inner product."""
    vectors = quantize(spark.read.parquet(table_path(data_dir, "embeddings")))
    return search(
        build_index(vectors),
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0),
        exclude_own_id=True,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return each page's entry in the merged capture index."""
    archive_dir = new_output_dir(spark, "archives")
    write_archives(
        repartition_if_small(
            spark.read.parquet(table_path(data_dir, "pages")), "page_id"
        ),
        archive_dir,
    )
    index = index_captures(read_archives(spark, archive_dir, with_payloads=False))
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index.select(*record_columns, "url_key", "position", "capture_no")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """BPE-encode and decode each document. The local vocabulary directory defaults to ``$TOKENIZER_DIR``."""
    rank_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE).resolve()
    encoded = encode(
        _read_documents(spark, data_dir),
        load_vocabulary(spark, f"file://{rank_file}"),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of every duplicated 400-byte substring, and summarise each document."""
    return dedup_suffixes(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, at Jaccard 0.8 over five-word shingles."""
    return near_duplicate_classes(_read_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into sequences of up to 2,048 words, batched by token budget in 16 optimal length buckets."""
    return pack_texts(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"),
        "doc_id",
    )


def _sha256(text: Column | str) -> Column:
    return sha2(coalesce(text, lit("")), 256)

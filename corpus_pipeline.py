"""Build training batches from raw documents: filter, deduplicate by line, document and passage, and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, including extra ones, and empty input produces empty output. Run as a script with a
data directory and an output path.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, length, lit

from cohortline.llm.exchange import repartition_if_small
from cohortline.llm.jaccard_join import drop_near_duplicates
from cohortline.llm.line_dedup import dedup_lines
from cohortline.llm.packing import pack_texts
from cohortline.llm.quality import drop_low_quality
from cohortline.llm.suffix_dedup import dedup_suffixes
from cohortline.session import build_session, new_output_dir
from cohortline.sources.tables import table_path

# A 50-word passage reaches this many bytes even if its words are short.
REPEATED_PASSAGE_BYTES = 200


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or by the forest model calibrated on the ``labels`` table.

    Null and empty texts are dropped. Each full text is evaluated independently, even for duplicate rows and null ids.
    """
    return drop_low_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by at least five documents from all but the document with the largest id.

    Documents that are null, empty or left without words are dropped. Rows with the same id count as one document,
    and null ids sort first.
    """
    return _apply_text_operator(docs, dedup_lines)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of exact or near duplicates, and one copy of identical rows.

    Null ids sort last, and a hash of the text breaks ties between equal ids. All null and empty texts are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of any remaining duplicate passage, regardless of position or document id.

    Documents left without words are dropped: null or empty ones, and all copies of a row at least a passage long.
    """
    return _apply_text_operator(
        docs, lambda df: dedup_suffixes(df, REPEATED_PASSAGE_BYTES)
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence, with its text, length bucket, batch and slot.

    Long texts are split into several sequences, and texts that are null or have no words are not batched. Duplicate
    rows and null ids are packed like any other row.
    """
    return pack_texts(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", keep_one_per_class),
    ("suffix_dedup", cut_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to the shared directory as Parquet."""
    output_dir = new_output_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, repartition_if_small(docs, "doc_id"), sf_dir).write.parquet(
            table_path(output_dir, name)
        )
        docs = spark.read.parquet(table_path(output_dir, name))
    return docs


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text operator, drop blank documents and recompute ``n_chars``, returning only the input columns."""
    lower_cols = [name.lower() for name in docs.columns]
    temp_cols = [
        name if name in ("doc_id", "text", "n_chars") else f"_{i}"
        for i, name in enumerate(lower_cols)
    ]
    non_blank = operator(docs.toDF(*temp_cols)).filter(
        btrim("text", lit(" \t\n\v\f\r")) != ""
    )
    return (
        non_blank.withColumn("n_chars", length("text").cast("long"))
        .select(temp_cols)
        .toDF(*docs.columns)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into training batches."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where to write the packed sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)

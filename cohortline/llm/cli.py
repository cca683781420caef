"""Run the corpus operators as Spark jobs. Tables are Parquet, and the output path must not already exist."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortline.llm.capture_index import capture_histories, index_captures
from cohortline.llm.impact_search import build_index, quantize, search
from cohortline.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_classes,
)
from cohortline.llm.license_scan import LicenseScanner, scan_licenses
from cohortline.llm.line_dedup import LineIndex, LineRules, dedup_lines
from cohortline.llm.packing import PackingConfig, pack_tokens
from cohortline.llm.quality import QualityModel, TrainingConfig, rule_statistics
from cohortline.llm.substring_dedup import DEFAULT_WINDOW, dedup_substrings
from cohortline.llm.suffix_dedup import DEFAULT_MIN_LENGTH, dedup_suffixes
from cohortline.llm.tokenization import decode, encode, load_vocabulary
from cohortline.llm.warc import read_archives, resolve_revisits, write_archives
from cohortline.session import build_session
from cohortline.sources.filesystem import exists

# A job returns the DataFrame to write, or None if it writes its own output.
Job = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _fit_quality(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and calibrate the quality model on labelled documents, and save it as a JSON file."""
    config = TrainingConfig(
        max_training_rows=args.max_training_rows,
        false_rejection_cost=args.false_rejection_cost,
    )
    statistics = rule_statistics(spark.read.parquet(args.documents))
    QualityModel.fit(statistics, spark.read.parquet(args.labels), config).save(
        spark, args.output
    )


def _filter_quality(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Filter documents with a saved quality model."""
    return QualityModel.load(spark, args.model).filter(
        spark.read.parquet(args.documents)
    )


def _index_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply inserts, then deletes, to a line index and save it. An existing index keeps its original rules."""
    rules = LineRules(args.min_chars, args.min_docs, args.shards)
    index = (
        LineIndex.load(spark, args.index)
        if args.index
        else LineIndex.empty(spark, rules)
    )
    if args.insert:
        index = index.insert(spark.read.parquet(args.insert))
    if args.delete:
        index = index.delete(spark.read.parquet(args.delete))
    index.save(args.output)


def _dedup_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop boilerplate lines, identified from a saved index if given, otherwise from the input documents."""
    docs = spark.read.parquet(args.documents)
    return (
        LineIndex.load(spark, args.index).clean(docs)
        if args.index
        else dedup_lines(docs)
    )


def _find_duplicates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Label each document with its near-duplicate cluster and its link count."""
    return near_duplicate_classes(
        spark.read.parquet(args.documents),
        Similarity(args.threshold, args.shingle_words),
    )


def _dedup_documents(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep one document per cluster of exact or near duplicates."""
    return drop_near_duplicates(
        spark.read.parquet(args.documents),
        Similarity(args.threshold, args.shingle_words),
    )


def _dedup_substrings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Remove duplicate word sequences, keeping the first occurrence."""
    return dedup_substrings(spark.read.parquet(args.documents), args.window)


def _dedup_suffixes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Remove all occurrences of long byte strings that appear more than once."""
    return dedup_suffixes(spark.read.parquet(args.documents), args.min_length).drop(
        "kept_bytes"
    )


def _scan_licenses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the licences each document names or quotes. Extra templates can be given as a table of label and text."""
    scanner = (
        LicenseScanner.including(spark.read.parquet(args.templates))
        if args.templates
        else None
    )
    return scan_licenses(spark.read.parquet(args.documents), scanner)


def _tokenize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add each document's token ids using a .tiktoken rank file."""
    return encode(
        spark.read.parquet(args.documents), load_vocabulary(spark, args.ranks)
    )


def _detokenize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the text decoded from each row's token ids using a .tiktoken rank file."""
    return decode(
        spark.read.parquet(args.documents), load_vocabulary(spark, args.ranks)
    )


def _pack(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Pack tokenized documents into padded batches."""
    config = PackingConfig(args.max_length, args.buckets, args.token_budget)
    return pack_tokens(spark.read.parquet(args.documents), args.pad_id, config)


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find the embeddings with the highest inner products for each query."""
    index = build_index(quantize(spark.read.parquet(args.embeddings)))
    return search(
        index, quantize(spark.read.parquet(args.queries)), args.top, args.exclude_own_id
    )


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write pages as WARC archives, with revisit records for duplicate payloads."""
    write_archives(spark.read.parquet(args.pages), args.output)


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read all captures and their payloads from WARC archives, resolving revisit records."""
    return resolve_revisits(read_archives(spark, args.archives))


def _index_archives(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Index the captures in WARC archives by URL key and capture time."""
    return index_captures(read_archives(spark, args.archives, with_payloads=False))


def _list_histories(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Aggregate a capture index to one row per URL, with capture count, version count and latest payload digest."""
    return capture_histories(spark.read.parquet(args.index))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="cohortline.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        job: Job,
        required: Sequence[str],
        optional: Sequence[str] = (),
        **defaults: float,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in (*required, *optional, "output"):
            subparser.add_argument(
                f"--{option}", required=option not in optional, metavar="PATH"
            )
        for setting, default in defaults.items():
            option = setting.replace("_", "-")
            subparser.add_argument(
                f"--{option}",
                type=type(default),
                default=default,
                help=f"default: {default}",
            )
        return subparser

    training_defaults = {
        "max_training_rows": TrainingConfig.max_training_rows,
        "false_rejection_cost": TrainingConfig.false_rejection_cost,
    }
    line_defaults = {
        "min_chars": LineRules.min_chars,
        "min_docs": LineRules.min_docs,
        "shards": LineRules.shards,
    }
    similarity_defaults = {
        "threshold": Similarity.threshold,
        "shingle_words": Similarity.shingle_words,
    }
    packing_defaults = {
        "max_length": PackingConfig.max_length,
        "buckets": PackingConfig.n_buckets,
        "token_budget": PackingConfig.token_budget,
    }

    add_command(
        "fit-quality", _fit_quality, ["documents", "labels"], **training_defaults
    )
    add_command("filter-quality", _filter_quality, ["documents", "model"])
    add_command(
        "index-lines", _index_lines, [], ["index", "insert", "delete"], **line_defaults
    )
    add_command("dedup-lines", _dedup_lines, ["documents"], ["index"])
    add_command("find-copies", _find_duplicates, ["documents"], **similarity_defaults)
    add_command("dedup-copies", _dedup_documents, ["documents"], **similarity_defaults)
    add_command(
        "dedup-substrings", _dedup_substrings, ["documents"], window=DEFAULT_WINDOW
    )
    add_command(
        "dedup-suffixes", _dedup_suffixes, ["documents"], min_length=DEFAULT_MIN_LENGTH
    )
    add_command("scan-licenses", _scan_licenses, ["documents"], ["templates"])
    add_command("tokenize", _tokenize, ["documents", "ranks"])
    add_command("detokenize", _detokenize, ["documents", "ranks"])
    add_command("pack", _pack, ["documents"], **packing_defaults).add_argument(
        "--pad-id", type=int, required=True
    )
    add_command("search", _search, ["embeddings", "queries"], top=5).add_argument(
        "--exclude-own-id", action="store_true"
    )
    add_command("archive", _archive, ["pages"])
    add_command("extract", _extract, ["archives"])
    add_command("index-archives", _index_archives, ["archives"])
    add_command("list-histories", _list_histories, ["index"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, failing fast if the output path already exists."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    if exists(spark, args.output):
        parser.error(f"{args.output} already exists")
    result_df = args.job(spark, args)
    if result_df is not None:
        result_df.write.parquet(args.output)

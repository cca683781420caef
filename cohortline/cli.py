"""Command-line interface with one subcommand per job, each taking its inputs and outputs as paths."""

import argparse
import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortline.models.boosting import TreeSettings
from cohortline.models.linear import LinearModel, load_model, load_models
from cohortline.plans import etl, risk_training, scoring, survival_training
from cohortline.plans.end_to_end import run_extracts_to_answers, run_extracts_to_curves
from cohortline.plans.site_etl import run_site_etl
from cohortline.presets import (
    CANDIDATE_ROUNDS,
    DEFAULT_LABEL,
    DEFAULT_ROLLUP_RULE,
    COLUMN_QUALITY_RULES,
    MAX_FOLDS,
    ROLLUP_RULES,
    SESSION_MEASURES,
    SURVIVAL_MODEL,
    UPLOADED_SESSION_MEASURES,
)
from cohortline.queries.catalog import all_queries
from cohortline.session import build_session
from cohortline.sources.requests import deduplicate_requests
from cohortline.sources.sinks import write_parquet
from cohortline.sources.tables import read_extract, read_optional, table_path

Report = Mapping[str, Any] | None
Job = Callable[[SparkSession, argparse.Namespace], Report]

_EXTRACTS = ("individual", "timeseries", "gkdetails")


def _get_extract_paths(args: argparse.Namespace) -> etl.ExtractPaths:
    return etl.ExtractPaths(args.individual, args.timeseries, args.gkdetails)


def _read_training_tables(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return read_extract(spark, args.patients), read_extract(spark, args.plans)


def _load_scoring_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[LinearModel, DataFrame, DataFrame | None]:
    return (
        load_model(spark, args.model, SURVIVAL_MODEL),
        read_extract(spark, args.patients),
        read_optional(spark, args.plans),
    )


def _run_etl(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Curate the events, patients and plans_enriched tables from three extracts."""
    return {
        name: df.count()
        for name, df in etl.run_standard_etl(
            spark, _get_extract_paths(args), args.output
        ).items()
    }


def _run_etl_wide(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Curate the wide patients and plans_enriched tables from three extracts."""
    return etl.run_wide_etl(spark, _get_extract_paths(args), args.output)


def _run_etl_uploads(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Curate the shared tables from a table of uploaded CSV files."""
    measures = SESSION_MEASURES if args.all_measures else UPLOADED_SESSION_MEASURES
    tables = run_site_etl(spark.read.parquet(args.uploads), args.output, measures)
    return {name: df.count() for name, df in tables.items()}


def _train_baseline(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Train the logistic mortality model on patient features only."""
    return risk_training.train_baseline_model(
        read_extract(spark, args.patients), args.output, args.label
    ).report


def _train_extended(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Train the logistic mortality model with treatment aggregates."""
    return risk_training.train_extended_model(
        *_read_training_tables(spark, args), args.output, args.label
    ).report


def _train_boosted(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Tune and train the boosted mortality model with monotonic constraints."""
    tuning_args = (
        args.label,
        args.rounds,
        TreeSettings(max_training_rows=args.max_training_rows),
    )
    return risk_training.train_boosted_model(
        *_read_training_tables(spark, args), args.output, *tuning_args
    ).report


def _train_necrosis(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Train the plan-level logistic necrosis model."""
    return risk_training.train_necrosis_model(
        read_extract(spark, args.plans), args.output, args.label
    ).report


def _train_survival(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Train the discrete-time survival model."""
    settings = {
        "by_plan": args.by_plan,
        "min_filled_share": args.min_filled_share,
        "n_folds": args.folds,
    }
    settings["rollup_rule"] = args.rollup_rule
    output_dirs = args.output, args.reports or args.output
    return survival_training.train_survival_model(
        *_read_training_tables(spark, args), *output_dirs, **settings
    ).report


def _train_hazard(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Train the per-interval conditional hazard model."""
    patients = read_extract(spark, args.patients)
    plans = read_optional(spark, args.plans)
    return survival_training.train_hazard_model(patients, args.output, plans).details


def _reevaluate(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Refit a saved survival model's features on current data, and report the pooled AUC."""
    return survival_training.reevaluate_survival_model(
        *_load_scoring_inputs(spark, args), args.output
    )


def _score_records(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Add a saved fixed-horizon model's probability to every row of a table."""
    records = read_extract(spark, args.records)
    plans = read_optional(spark, args.plans)
    write_parquet(
        scoring.score_with_saved_model(records, args.model, plans),
        table_path(args.output, "scores"),
    )


def _score_curves(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Write a survival curve for every stored patient."""
    scoring.write_cohort_curves(*_load_scoring_inputs(spark, args), args.output)


def _show_curve(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Print the survival curve of one stored patient."""
    return scoring.predict_patient_curve(
        args.patient_id, *_load_scoring_inputs(spark, args)
    )


def _score_risk_requests(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Score a log of necrosis and mortality risk requests."""
    requests = deduplicate_requests(spark.read.parquet(args.requests))
    responses = scoring.answer_risk_requests(requests, load_models(spark, args.models))
    write_parquet(responses, table_path(args.output, "answers"))


def _score_curve_requests(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Write a survival curve for every valid request in a log."""
    scoring.answer_curve_requests(
        spark.read.parquet(args.requests),
        *_load_scoring_inputs(spark, args),
        args.output,
    )


def _run_survival_pipeline(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Run ETL, training and scoring as one resumable pipeline."""
    run_extracts_to_curves(spark, _get_extract_paths(args), args.output)


def _run_risk_pipeline(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Run ETL, train the three risk models and score a request log in one pipeline."""
    responses = run_extracts_to_answers(
        spark, _get_extract_paths(args), spark.read.parquet(args.requests), args.output
    )
    return dict(responses.groupBy("status").count().collect())


def _run_query(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Run a predefined query on a data directory, and show its first rows or write it as Parquet."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        write_parquet(result, table_path(args.output, args.name))
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="cohortline", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Job, required: Sequence[str], optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        subparser.set_defaults(job=job)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, metavar="PATH"
            )
        return subparser

    add_command("etl", _run_etl, [*_EXTRACTS, "output"])
    add_command("etl-wide", _run_etl_wide, [*_EXTRACTS, "output"])
    uploads = add_command("etl-uploads", _run_etl_uploads, ["uploads", "output"])
    uploads.add_argument(
        "--all-measures",
        action="store_true",
        help="keep all 22 session measures, not the usual two",
    )
    baseline = add_command("train-baseline", _train_baseline, ["patients", "output"])
    extended = add_command(
        "train-extended", _train_extended, ["patients", "plans", "output"]
    )
    boosted = add_command(
        "train-boosted", _train_boosted, ["patients", "plans", "output"]
    )
    for train_parser in (baseline, extended, boosted):
        train_parser.add_argument("--label", default=DEFAULT_LABEL)
    boosted.add_argument(
        "--rounds",
        type=int,
        nargs="+",
        default=CANDIDATE_ROUNDS,
        help="round counts to compare",
    )
    boosted.add_argument(
        "--max-training-rows",
        type=int,
        help="fit each model on a sample of about so many rows",
    )
    add_command("train-necrosis", _train_necrosis, ["plans", "output"]).add_argument(
        "--label", help="force this label"
    )
    survival = add_command(
        "train-survival", _train_survival, ["patients", "plans", "output"], ["reports"]
    )
    survival.add_argument(
        "--by-plan",
        action="store_true",
        help="train on single plan rows, not their aggregates",
    )
    survival.add_argument(
        "--min-filled-share",
        type=float,
        default=COLUMN_QUALITY_RULES["survival"].min_filled_share,
    )
    survival.add_argument("--folds", type=int, default=MAX_FOLDS)
    survival.add_argument(
        "--rollup-rule", choices=ROLLUP_RULES, default=DEFAULT_ROLLUP_RULE
    )
    add_command("train-hazard", _train_hazard, ["patients", "output"], ["plans"])
    add_command("reevaluate", _reevaluate, ["model", "patients", "output"], ["plans"])
    add_command(
        "score-records", _score_records, ["model", "records", "output"], ["plans"]
    )
    add_command(
        "score-curves", _score_curves, ["model", "patients", "output"], ["plans"]
    )
    add_command(
        "show-curve", _show_curve, ["model", "patients"], ["plans"]
    ).add_argument("patient_id")
    add_command(
        "score-risk-requests", _score_risk_requests, ["models", "requests", "output"]
    )
    add_command(
        "score-curve-requests",
        _score_curve_requests,
        ["model", "requests", "patients", "output"],
        ["plans"],
    )
    add_command("extracts-to-curves", _run_survival_pipeline, [*_EXTRACTS, "output"])
    add_command(
        "extracts-to-answers", _run_risk_pipeline, [*_EXTRACTS, "requests", "output"]
    )
    query = add_command("query", _run_query, ["data"], ["output"])
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of the queries below"
    )
    query.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in all_queries().items()
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, and print its report if it has one."""
    args = build_parser().parse_args(argv)
    report = args.job(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if report is not None:
        print(json.dumps(report, indent=2))

"""End-to-end pipelines from raw extracts to per-patient survival curves or risk request responses."""

import json
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortline.execution import run_concurrently
from cohortline.models.linear import LinearModel
from cohortline.models.preparation import TooFewClassesError
from cohortline.plans.etl import (
    PATIENTS,
    PLANS,
    ExtractPaths,
    run_standard_etl,
    run_wide_etl,
)
from cohortline.plans.risk_training import train_baseline_model, train_necrosis_model
from cohortline.plans.scoring import (
    answer_risk_requests,
    read_curves,
    write_cohort_curves,
)
from cohortline.plans.survival_training import train_survival_model
from cohortline.presets import DEATH_MODELS, NECROSIS_MODELS, PATIENT_ID
from cohortline.sources.filesystem import read_json_document, write_json_document
from cohortline.sources.requests import deduplicate_requests
from cohortline.sources.sinks import write_parquet
from cohortline.sources.tables import read_table, table_path

PROGRESS_FILE = "progress.json"


def run_extracts_to_curves(
    spark: SparkSession, paths: ExtractPaths, output_dir: str
) -> DataFrame:
    """Run the wide ETL, train the survival model, score the cohort with the reloaded model, and return the curves.

    Completed stages are recorded in ``progress.json``. A rerun with the same output directory skips them unless
    the extracts have changed.
    """
    curated_dir = f"{output_dir}/curated"
    model_dir = f"{output_dir}/model"

    def read_curated_tables() -> tuple[DataFrame, DataFrame]:
        return read_table(spark, curated_dir, PATIENTS), read_table(
            spark, curated_dir, PLANS
        )

    stages = {
        "etl": lambda: run_wide_etl(spark, paths, curated_dir),
        "training": lambda: train_survival_model(
            *read_curated_tables(), model_dir, f"{output_dir}/evaluation"
        ),
        "scoring": lambda: write_cohort_curves(
            LinearModel.load(spark, model_dir), *read_curated_tables(), output_dir
        ),
    }
    progress_path = f"{output_dir}/{PROGRESS_FILE}"
    progress = {"extracts": _fingerprint_extracts(spark, paths), "finished": []}
    saved_progress = _load_progress(spark, progress_path)
    if saved_progress.get("extracts") == progress["extracts"]:
        progress = saved_progress
    write_json_document(spark, progress_path, progress)
    for name, run_stage in stages.items():
        if name not in progress["finished"]:
            run_stage()
            progress["finished"].append(name)
            write_json_document(spark, progress_path, progress)
    return read_curves(
        spark,
        output_dir,
        dict(read_table(spark, curated_dir, PATIENTS).dtypes)[PATIENT_ID],
    )


def run_extracts_to_answers(
    spark: SparkSession, paths: ExtractPaths, request_log: DataFrame, output_dir: str
) -> DataFrame:
    """Run the standard ETL, train the three served risk models, and score a request log with the reloaded models.

    A model whose label has too few classes is not saved, and its requests get the status "no_model".
    """
    tables = run_standard_etl(spark, paths, f"{output_dir}/curated")
    trainers = {
        name: partial(train_baseline_model, tables[PATIENTS], label=f"label_{name}")
        for name in DEATH_MODELS
    }
    trainers |= dict.fromkeys(
        NECROSIS_MODELS, partial(train_necrosis_model, tables[PLANS])
    )

    def train_and_load(
        train_fn: Callable[[str], Any], model_dir: str
    ) -> LinearModel | None:
        try:
            train_fn(model_dir)
        except TooFewClassesError:
            return None
        return LinearModel.load(spark, model_dir)

    jobs = (
        partial(train_and_load, train_fn, f"{output_dir}/models/{name}")
        for name, train_fn in trainers.items()
    )
    models = {
        name: model
        for name, model in zip(trainers, run_concurrently(spark, *jobs))
        if model
    }
    return write_parquet(
        answer_risk_requests(deduplicate_requests(request_log), models),
        table_path(output_dir, "answers"),
    )


def _fingerprint_extracts(spark: SparkSession, paths: ExtractPaths) -> dict[str, Any]:
    """Hash file metadata to detect added, removed or rewritten extract files without reading their contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    (digest,) = files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return {**paths._asdict(), "digest": digest}


def _load_progress(spark: SparkSession, path: str) -> dict[str, Any]:
    try:
        return read_json_document(spark, path)
    except (FileNotFoundError, json.JSONDecodeError):
        return {}

"""Input loaders shared across queries."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from cohortline.functions.labels import censored_label
from cohortline.functions.sql import literals
from cohortline.models.linear import LinearModel, models_from_terms, require_model
from cohortline.operators.columns import clean_columns, filter_labelled_rows
from cohortline.plans.curated import (
    Extracts,
    build_event_table,
    build_patient_table,
    build_standard_tables,
)
from cohortline.plans.design import TrainingTable, extended_table
from cohortline.plans.etl import ExtractPaths
from cohortline.presets import DEATH_DAY, DEFAULT_LABEL, FOLLOW_UP, SURVIVAL_MODEL
from cohortline.sources.tables import read_extract, read_table


def load_extracts(spark: SparkSession, data_dir: str) -> Extracts:
    """Read all three raw extracts."""
    return ExtractPaths.in_folder(data_dir).read(spark)


def individual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw patient extract."""
    return read_extract(spark, ExtractPaths.in_folder(data_dir).individual)


def timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw visit extract."""
    return read_extract(spark, ExtractPaths.in_folder(data_dir).timeseries)


def gkdetails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw plan extract."""
    return read_extract(spark, ExtractPaths.in_folder(data_dir).gkdetails)


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard events table."""
    return build_event_table(timeseries(spark, data_dir))


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard patient table."""
    return build_patient_table(
        individual(spark, data_dir), load_events(spark, data_dir)
    )


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw patient records and clean the death day and follow-up columns."""
    return clean_columns(individual(spark, data_dir), [DEATH_DAY, FOLLOW_UP])


def load_labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw patient records with 365-day mortality as ``label``, dropping those with an unknown outcome."""
    return (
        outcomes(spark, data_dir)
        .selectExpr("*", f"{censored_label(365)} AS label")
        .filter("label IS NOT NULL")
    )


def load_extended_training_table(spark: SparkSession, data_dir: str) -> TrainingTable:
    """Load the training records and features for the extended 365-day mortality models."""
    records, plans = build_standard_tables(load_extracts(spark, data_dir))
    return extended_table(filter_labelled_rows(records, DEFAULT_LABEL), plans)


def models(
    spark: SparkSession, data_dir: str, names: Collection[str]
) -> dict[str, LinearModel]:
    """Load the named models, skipping any that are not deployed."""
    return models_from_terms(
        read_table(spark, data_dir, "model_terms").filter(
            f"model_name IN ({literals(names)})"
        )
    )


def load_requested_models(spark: SparkSession, data_dir: str) -> dict[str, LinearModel]:
    """Load the deployed models referenced by at least one risk request."""
    requested_names = (
        read_table(spark, data_dir, "risk_requests").select("model_name").distinct()
    )
    return models_from_terms(
        read_table(spark, data_dir, "model_terms").join(
            requested_names, "model_name", "left_semi"
        )
    )


def load_survival_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Load the deployed survival model, raising an error if it is missing."""
    return require_model(models(spark, data_dir, [SURVIVAL_MODEL]), SURVIVAL_MODEL)

"""Ingestion and export queries for extracts, uploads and request logs, including header and value cleaning."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortline.execution import run_concurrently
from cohortline.functions.cleaning import clean_number, strict_number, yes_or_no
from cohortline.operators import columns
from cohortline.plans.cohort import deduplicate_patients
from cohortline.plans.curated import build_wide_patient_table, build_wide_plan_records
from cohortline.plans.etl import ExtractPaths
from cohortline.presets import (
    DEATH_DAY,
    FOLLOW_UP,
    LINE_NO,
    PATIENT_ID,
    PLAN_DAY,
    WIDE_PLAN_COLUMNS,
)
from cohortline.queries import inputs
from cohortline.session import new_output_dir
from cohortline.sources import uploads
from cohortline.sources.requests import (
    REQUEST_ID,
    deduplicate_requests,
    parse_curve_requests,
    parse_risk_requests,
)
from cohortline.sources.sinks import write_csv, write_json_lines, write_parquet
from cohortline.sources.tables import read_extract, read_optional, read_table


def _read_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.decode_files(read_table(spark, data_dir, "site_uploads"))


def scan_csv_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of each uploaded CSV file as UTF-8, falling back to Latin-1 for the whole file."""
    records = uploads.read_records(
        _read_uploaded_files(spark, data_dir), ["file_id", "encoding"]
    )
    return records.select("file_id", "record_no", "encoding", "cells")


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three normalized forms of each uploaded header, flagging which of a file's duplicate columns is kept."""
    return uploads.header_forms(_read_uploaded_files(spark, data_dir))


def project_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each canonical column in each uploaded file and count its populated cells."""
    return uploads.count_populated_cells(_read_uploaded_files(spark, data_dir))


def project_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each canonical column to the best header in each uploaded file, falling back to substring matches."""
    return uploads.build_fuzzy_column_mapping(_read_uploaded_files(spark, data_dir))


def scan_by_extension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the patient extract as Parquet and CSV, then read both back, inferring the format from the extension."""
    folder = output_dir or new_output_dir(spark, "export")
    records = inputs.individual(spark, data_dir)
    paths = {
        "parquet": f"{folder}/individual.parquet",
        "csv": f"{folder}/individual.csv",
    }
    run_concurrently(
        spark,
        partial(write_parquet, records, paths["parquet"]),
        partial(write_csv, records, paths["csv"]),
    )
    output_cols = [
        LINE_NO,
        PATIENT_ID,
        "age_diagnosis",
        "primary_cancer",
        "comorbidity",
    ]
    dtypes = dict(records.select(output_cols).dtypes)
    dfs_by_format = {
        name: read_extract(spark, path, dtypes).select(output_cols)
        for name, path in paths.items()
    }
    return columns.union_with_source(dfs_by_format, "source_format")


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plan rows per stored patient. All counts are 0 if the optional plan table is missing."""
    patients = deduplicate_patients(inputs.individual(spark, data_dir)).select(
        PATIENT_ID
    )
    plans = read_optional(spark, ExtractPaths.in_folder(data_dir).gkdetails)
    counts = (patients.limit(0) if plans is None else plans).groupBy(PATIENT_ID).count()
    return patients.join(counts, PATIENT_ID, "left").selectExpr(
        PATIENT_ID, "nvl(count, 0) AS n_plans"
    )


def sink_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the Parquet events table and read it back."""
    return write_parquet(
        inputs.load_events(spark, data_dir),
        f"{output_dir or new_output_dir(spark, 'export')}/events.parquet",
    )


def sink_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the wide patient table as JSON Lines, one record per patient, and read it back."""
    patients = build_wide_patient_table(inputs.individual(spark, data_dir))
    return write_json_lines(
        patients, f"{output_dir or new_output_dir(spark, 'export')}/patients"
    )


def scan_risk_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and validate necrosis and death risk requests, parsing them into typed columns."""
    log = read_table(spark, data_dir, "risk_requests").select(
        REQUEST_ID, "model_name", "payload"
    )
    return parse_risk_requests(deduplicate_requests(log))


def scan_curve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and validate curve requests, parsing them into typed columns with defaults applied."""
    log = read_table(spark, data_dir, "curve_requests").select(REQUEST_ID, "payload")
    return parse_curve_requests(deduplicate_requests(log)).selectExpr(
        "* EXCEPT (plans)", "array_size(plans) AS n_plans"
    )


def scan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct valid and invalid requests in each log."""
    logs = {
        "risk": scan_risk_requests(spark, data_dir),
        "curve": scan_curve_requests(spark, data_dir),
    }
    count_exprs = ("count_if(valid) AS n_valid", "count_if(NOT valid) AS n_invalid")
    return columns.union_with_source(
        {kind: requests.selectExpr(*count_exprs) for kind, requests in logs.items()},
        "request_kind",
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the plan extract's known columns and rename them to the names that models use."""
    return build_wide_plan_records(inputs.gkdetails(spark, data_dir))


def drop_duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan row's isodose volume from the leftmost of two columns mapped to ``piv_cc``, even if null."""
    source_cols = WIDE_PLAN_COLUMNS["piv_cc"]
    volumes = inputs.gkdetails(spark, data_dir).selectExpr(
        LINE_NO, *(f"{source} AS piv_cc" for source in source_cols)
    )
    return columns.clean_columns(columns.drop_duplicate_columns(volumes), ["piv_cc"])


def clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse manually entered plan measures as numbers, using the lenient rule shared by all ETL jobs."""
    measures = [
        PLAN_DAY,
        "target_volume",
        "margin_dose",
        "percent_isodose",
        "max_dose",
        "beam_on_time",
        "volume_12gy",
    ]
    return columns.clean_columns(
        inputs.gkdetails(spark, data_dir).select(LINE_NO, *measures), measures
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse age, follow-up and death day, flagging records with values that only parse leniently."""
    numeric_cols = ["age_diagnosis", FOLLOW_UP, DEATH_DAY]
    parsed = inputs.individual(spark, data_dir).selectExpr(
        "*", *(f"{strict_number(name)} AS _{name}" for name in numeric_cols)
    )
    differs_expr = " OR ".join(
        f"(_{name} IS NULL AND {clean_number(name)} IS NOT NULL)"
        for name in numeric_cols
    )
    return parsed.selectExpr(
        LINE_NO,
        *(f"_{name} AS {name}" for name in numeric_cols),
        f"{differs_expr} AS differs",
    )


def coerce_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each patient record's therapy flags to booleans."""
    flags = ["chemotherapy", "immunotherapy", "subseq_wbrt"]
    return inputs.individual(spark, data_dir).selectExpr(
        LINE_NO, *(f"{yes_or_no(flag)} AS {flag}" for flag in flags)
    )

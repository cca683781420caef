"""The standard and wide ETL jobs, which load a hospital's extract files into curated Parquet tables.

Each table is fully overwritten, so reruns are idempotent, even after an interrupted run.
"""

from collections.abc import Mapping
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohortline.execution import run_concurrently
from cohortline.functions.sql import literals
from cohortline.operators.columns import resolve_aliases, union_with_source
from cohortline.operators.profiling import compute_value_ranges
from cohortline.plans.curated import (
    Extracts,
    build_event_table,
    build_patient_table,
    build_plan_table,
    build_wide_tables,
)
from cohortline.presets import ALIASES_BY_KIND, SESSION_MEASURES
from cohortline.sources.filesystem import write_json_document
from cohortline.sources.sinks import write_parquet
from cohortline.sources.tables import read_extract, table_path

EVENTS = "events"
PATIENTS = "patients"
PLANS = "plans_enriched"
MAPPING_REPORT = "column_mapping.json"
WIDE_REPORT = "etl_wide_report.json"
REPORTED_COLUMNS = 120


class ExtractPaths(NamedTuple):
    """Paths to the three extracts: Parquet if the path ends in ``.parquet``, otherwise CSV with a header row."""

    individual: str
    timeseries: str
    gkdetails: str

    @classmethod
    def in_folder(cls, data_dir: str) -> "ExtractPaths":
        """Return the paths of ``raw_individual``, ``raw_timeseries`` and ``raw_gkdetails`` under ``data_dir``."""
        return cls(*(table_path(data_dir, f"raw_{kind}") for kind in cls._fields))

    def read(self, spark: SparkSession) -> Extracts:
        return Extracts(
            *run_concurrently(
                spark, *(partial(read_extract, spark, path) for path in self)
            )
        )


def run_standard_etl(
    spark: SparkSession, paths: ExtractPaths, output_dir: str
) -> dict[str, DataFrame]:
    """Write the events, patients and plans_enriched tables and the column mapping; return the tables as stored."""
    extracts = paths.read(spark)
    write_json_document(
        spark, f"{output_dir}/{MAPPING_REPORT}", resolve_source_columns(extracts)
    )
    events = write_parquet(
        build_event_table(extracts.timeseries), table_path(output_dir, EVENTS)
    )
    patients = write_parquet(
        build_patient_table(extracts.individual, events),
        table_path(output_dir, PATIENTS),
    )
    plans = build_plan_table(extracts.gkdetails, extracts.timeseries, events, patients)
    return {
        EVENTS: events,
        PATIENTS: patients,
        PLANS: write_parquet(plans, table_path(output_dir, PLANS)),
    }


def run_wide_etl(
    spark: SparkSession, paths: ExtractPaths, output_dir: str
) -> dict[str, Any]:
    """Write the wide patients and plans_enriched tables, then write and return a report of their shapes."""
    patients, plans = build_wide_tables(paths.read(spark))
    stored_tables = run_concurrently(
        spark,
        lambda: write_parquet(patients, table_path(output_dir, PATIENTS)),
        lambda: write_parquet(plans, table_path(output_dir, PLANS)),
    )
    report = build_shape_report(*stored_tables).first().asDict()
    write_json_document(spark, f"{output_dir}/{WIDE_REPORT}", report)
    return report


def resolve_source_columns(extracts: Extracts) -> dict[str, dict[str, str | None]]:
    """For each extract, map the standard tables' canonical columns to their source headers, or None if unmatched."""
    mapping = {}
    for kind, extract in extracts._asdict().items():
        positions = resolve_aliases(extract.columns, ALIASES_BY_KIND[kind])
        if kind == "timeseries":
            positions |= resolve_aliases(
                extract.columns, SESSION_MEASURES, "snake_each"
            )
        mapping[kind] = {
            name: None if index is None else extract.columns[index]
            for name, index in positions.items()
        }
    return mapping


def build_shape_report(patients: DataFrame, plans: DataFrame) -> DataFrame:
    """Return a single row with each table's row count and first ``REPORTED_COLUMNS`` column names."""
    return plans.selectExpr("count(*) AS n_plans").select(
        "n_plans",
        patients.selectExpr("count(*)").scalar().alias("n_patients"),
        expr(f"array({literals(plans.columns[:REPORTED_COLUMNS])}) AS plans_cols"),
        expr(
            f"array({literals(patients.columns[:REPORTED_COLUMNS])}) AS patients_cols"
        ),
    )


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the value range of every column in the given tables, tagged by ``table_name``."""
    return union_with_source(
        {name: compute_value_ranges(table) for name, table in tables.items()},
        "table_name",
    )

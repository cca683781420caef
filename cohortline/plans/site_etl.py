"""The standard ETL for batches of files uploaded by other hospitals.

A batch has at most one file of each kind, and ids are scoped to their batch. All batches run as one job, with
``batch_id`` as part of every key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortline.execution import run_concurrently, materialize
from cohortline.operators.joins import fanout_join, left_join, lookup_join
from cohortline.operators.labels import with_censored_labels
from cohortline.operators.visits import (
    get_baseline_scores,
    nearest_order_expr,
    select_top_visit,
)
from cohortline.plans.curated import VISIT_SUFFIX, with_patient_labels
from cohortline.plans.etl import EVENTS, PATIENTS, PLANS
from cohortline.presets import (
    ALIASES_BY_KIND,
    EVENT_ALIASES,
    PATIENT_ID,
    SESSION_ID,
    SESSION_NO,
    UPLOADED_SESSION_MEASURES,
    VISIT_DAY,
)
from cohortline.sources.sinks import write_json_lines, write_parquet
from cohortline.sources.tables import table_path
from cohortline.sources.uploads import (
    Aliases,
    to_canonical_records,
    build_column_mapping,
    decode_files,
    filter_headerless_files,
    resolve_column_positions,
)

BATCH = "batch_id"
RECORD = "record_no"
PATIENT_RECORD = "patient_record_no"

_SESSION_NO_ALIASES = {SESSION_NO: (SESSION_NO,)}


def resolve_file_columns(
    uploads: DataFrame, kind: str, snake_aliases: Aliases | None = None
) -> DataFrame:
    """Decode the files of one extract kind and add each file's canonical column positions as ``places``."""
    files = decode_files(uploads.filter(col("extract_kind") == kind))
    return resolve_column_positions(files, ALIASES_BY_KIND[kind], snake_aliases)


def select_best_join_keys(
    plan_files: DataFrame, visit_files: DataFrame, measures: Aliases
) -> DataFrame:
    """Select the best available ``join_key`` for each batch, based on its plan and visit file headers."""

    def present_in_both_expr(column: str) -> str:
        return f"plan.{column} IS NOT NULL AND visit.{column} IS NOT NULL"

    no_measures_expr = " AND ".join(f"visit.{name} IS NULL" for name in measures)
    files = plan_files.selectExpr(BATCH, "places AS plan").unionByName(
        visit_files.selectExpr(BATCH, "places AS visit"), allowMissingColumns=True
    )
    headers = files.groupBy(BATCH).agg(
        F.max("plan").alias("plan"), F.max("visit").alias("visit")
    )
    return headers.selectExpr(
        BATCH,
        f"""CASE WHEN {no_measures_expr} THEN 'none'
                 WHEN {present_in_both_expr(SESSION_ID)} THEN '{SESSION_ID}'
                 WHEN {present_in_both_expr(PATIENT_ID)} AND {present_in_both_expr(SESSION_NO)} THEN '{SESSION_NO}'
                 WHEN {present_in_both_expr(PATIENT_ID)} AND visit.{VISIT_DAY} IS NOT NULL THEN 'nearest'
                 ELSE 'none' END AS join_key""",
    )


def join_by_best_key(
    plans: DataFrame, visits: DataFrame, measures: Aliases
) -> DataFrame:
    """Join visit measures to each plan record using its batch's ``join_key``.

    Each batch's key is copied into the same two columns, so a single join handles all batches.
    """
    join_keys = [BATCH, "_id", "_session_no"]

    def with_join_keys(records: DataFrame) -> DataFrame:
        return records.selectExpr(
            "*",
            f"CASE join_key WHEN 'none' THEN NULL WHEN '{SESSION_ID}' THEN {SESSION_ID} ELSE {PATIENT_ID} END AS _id",
            f"IF(join_key = '{SESSION_NO}', {SESSION_NO}, '') AS _session_no",
        )

    visit_cols = ["visit_record_no", *measures]
    candidates = with_join_keys(visits).withColumn("visit_record_no", col(RECORD))
    visits_by_session = candidates.filter(
        col("join_key").isin(SESSION_ID, SESSION_NO)
    ).select(*join_keys, *visit_cols)
    visits_by_day = candidates.filter("join_key = 'nearest'")
    nearest_visits = select_top_visit(
        visits_by_day,
        join_keys,
        nearest_order_expr(RECORD),
        {name: name for name in visit_cols},
    )
    joined = fanout_join(
        with_join_keys(plans),
        visits_by_session.unionByName(nearest_visits),
        join_keys,
        "visit_record_no",
        VISIT_SUFFIX,
        RECORD,
    )
    return joined.drop("_id", "_session_no", SESSION_NO)


def enrich_uploaded_plans(
    uploads: DataFrame, measures: Aliases = UPLOADED_SESSION_MEASURES
) -> DataFrame:
    """Return the plan records of all batches, enriched with their session measures."""
    return _build_visits_and_plans(uploads, measures)[1]


def run_site_etl(
    uploads: DataFrame, output_dir: str, measures: Aliases = UPLOADED_SESSION_MEASURES
) -> dict[str, DataFrame]:
    """Overwrite the shared events, patients and plans_enriched tables, and return them as stored.

    Plans are enriched with the given session ``measures``; pass ``SESSION_MEASURES`` for all 22. Also writes reports
    of each file's column mapping and of any headerless files.
    """
    spark = uploads.sparkSession
    files = decode_files(uploads)
    (visits, enriched_plans), *_ = run_concurrently(
        spark,
        lambda: _build_visits_and_plans(uploads, measures),
        lambda: write_json_lines(
            build_column_mapping(files), f"{output_dir}/column_mapping"
        ),
        lambda: write_json_lines(
            filter_headerless_files(files), f"{output_dir}/headerless_files"
        ),
    )
    events = visits.select(BATCH, RECORD, *EVENT_ALIASES)
    patient_records = with_censored_labels(
        to_canonical_records(resolve_file_columns(uploads, "individual"), [BATCH])
    )
    patients_with_baseline = lookup_join(
        patient_records,
        get_baseline_scores(events, [BATCH, PATIENT_ID], RECORD),
        [BATCH, PATIENT_ID],
        RECORD,
    )
    stored_events, patients = run_concurrently(
        spark,
        lambda: write_parquet(events, table_path(output_dir, EVENTS)),
        lambda: write_parquet(patients_with_baseline, table_path(output_dir, PATIENTS)),
    )
    numbered_patients = patients.withColumn(PATIENT_RECORD, col(RECORD))
    plans = with_patient_labels(
        enriched_plans,
        stored_events,
        numbered_patients,
        [BATCH],
        RECORD,
        [PATIENT_RECORD],
    )
    return {
        EVENTS: stored_events,
        PATIENTS: patients,
        PLANS: write_parquet(plans, table_path(output_dir, PLANS)),
    }


def _build_visits_and_plans(
    uploads: DataFrame, measures: Aliases
) -> tuple[DataFrame, DataFrame]:
    """Return the visit records, parsed once and materialized for reuse, and the plan records joined to them.

    Each batch's join key is added to its files before they are split into records, which avoids a record-level join
    on ``batch_id`` alone.
    """
    plan_files = resolve_file_columns(uploads, "gkdetails", _SESSION_NO_ALIASES)
    visit_files = resolve_file_columns(
        uploads, "timeseries", {**_SESSION_NO_ALIASES, **measures}
    )
    batch_join_keys = materialize(
        select_best_join_keys(plan_files, visit_files, measures)
    )

    def parse_records(files: DataFrame) -> DataFrame:
        return materialize(
            to_canonical_records(
                left_join(files, batch_join_keys, [BATCH]), [BATCH, "join_key"]
            )
        )

    plans, visits = run_concurrently(
        uploads.sparkSession,
        lambda: parse_records(plan_files),
        lambda: parse_records(visit_files),
    )
    return visits, join_by_best_key(plans, visits, measures)

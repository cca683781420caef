"""Streaming and incremental jobs that backfill from stored tables and return their output once caught up."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortline.execution import run_concurrently
from cohortline.operators.curves import explode_curves
from cohortline.plans import incremental
from cohortline.plans.curated import build_wide_tables
from cohortline.plans.scoring import prepare_serving_model
from cohortline.presets import EVENT_ALIASES, LINE_NO, PATIENT_ID, SESSION_ID
from cohortline.queries import inputs
from cohortline.session import new_output_dir
from cohortline.sources.tables import table_path
from cohortline.streaming import extracts, requests
from cohortline.streaming.replay import replay_as_stream

BACKFILL_LOADS = 3


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    folder: str,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    return replay_as_stream(
        spark, table_path(data_dir, table), f"{folder}/replay/{table}", columns
    )


def stream_risk_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score a stream of necrosis and death risk requests with exactly-once semantics."""
    folder = output_dir or new_output_dir(spark, "risk-stream")
    request_stream = _replay_table(spark, data_dir, "risk_requests", folder)
    responses = requests.serve_risk_requests(
        request_stream, inputs.load_requested_models(spark, data_dir), folder
    ).drain()
    return responses.select(
        "request_id", "model_name", "received_at", "status", "probability"
    )


def stream_request_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score a stream of curve requests for new patients against one snapshot of the model and cohort medians."""
    folder = output_dir or new_output_dir(spark, "curve-stream")
    request_stream, (serving_model, _) = run_concurrently(
        spark,
        lambda: _replay_table(spark, data_dir, "curve_requests", folder),
        lambda: prepare_serving_model(
            inputs.load_survival_model(spark, data_dir),
            *build_wide_tables(inputs.load_extracts(spark, data_dir)),
        ),
    )
    return requests.serve_curve_requests(request_stream, serving_model, folder).drain()


def stream_risk_by_hour(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate request volume, errors and predicted risk by event-time hour and model, including late requests."""
    folder = output_dir or new_output_dir(spark, "hourly-risk")
    request_stream = _replay_table(spark, data_dir, "risk_requests", folder)
    return requests.monitor_hourly_risk(
        request_stream, inputs.load_requested_models(spark, data_dir), folder
    ).drain()


def stream_visit_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each patient's necrosis labels and baseline score as visits arrive, even if late or out of order."""
    folder = output_dir or new_output_dir(spark, "visit-labels")
    visits = _replay_table(
        spark, data_dir, "raw_timeseries", folder, [LINE_NO, *EVENT_ALIASES]
    )
    return extracts.track_visit_labels(visits, folder).drain()


def stream_plan_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the plan and visit streams by session to add visit measures to plan rows, regardless of arrival order."""
    folder = output_dir or new_output_dir(spark, "plan-enrichment")
    measures = ["num_gk_targets", "v12_cc_largest"]
    plans, visits = run_concurrently(
        spark,
        lambda: _replay_table(
            spark,
            data_dir,
            "raw_gkdetails",
            folder,
            [LINE_NO, PATIENT_ID, SESSION_ID, "margin_dose"],
        ),
        lambda: _replay_table(
            spark,
            data_dir,
            "raw_timeseries",
            folder,
            [LINE_NO, SESSION_ID, "num_gk_targets", "volume_12gy_largest"],
        ),
    )
    enriched = extracts.enrich_plans(plans, visits, folder, measures).drain()
    return enriched.select(
        LINE_NO,
        PATIENT_ID,
        SESSION_ID,
        "margin_dose",
        extracts.VISIT_LINE_COLUMN,
        *measures,
    )


def stream_site_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest other hospitals' visit files into one events table as they are uploaded, each file exactly once."""
    folder = output_dir or new_output_dir(spark, "upload-stream")
    return extracts.ingest_visit_files(
        _replay_table(spark, data_dir, "site_uploads", folder), folder
    ).drain()


def merge_patient_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the patient exports in batches so that newer follow-up and death data replace older records."""
    folder = output_dir or new_output_dir(spark, "merged-patients")
    for batch in incremental.split_by_export(
        inputs.individual(spark, data_dir), BACKFILL_LOADS
    ):
        table = incremental.upsert_patient_load(batch, folder)
    return table.read().selectExpr(PATIENT_ID, f"* EXCEPT ({PATIENT_ID})")


def refresh_survival_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize curves from earlier exports, then rescore and upsert only patients affected by the latest export."""
    table_dir = f"{output_dir or new_output_dir(spark, 'refreshed-curves')}/curves"
    raw_extracts = inputs.load_extracts(spark, data_dir)
    model = inputs.load_survival_model(spark, data_dir)
    latest_export_time = incremental.get_latest_export_time(raw_extracts)
    incremental.initialize_curves(
        raw_extracts, model, table_dir, before=latest_export_time
    )
    stored_curves = incremental.refresh_curves(
        raw_extracts, model, table_dir, since=latest_export_time
    ).read()
    return explode_curves(stored_curves).selectExpr(
        f"* EXCEPT ({incremental.AS_OF})",
        f"{incremental.AS_OF} IS NOT NULL AS refreshed",
    )

"""Queries for the curated tables and the labels, joins and rollups used to build them."""

from pyspark.sql import DataFrame, SparkSession

from cohortline.operators import labels, rollups, subjects
from cohortline.operators.columns import union_with_source
from cohortline.operators.joins import lookup_join
from cohortline.operators.profiling import audit_join
from cohortline.operators.visits import (
    baseline_order_expr,
    nearest_order_expr,
    compute_necrosis_labels,
    select_top_visit,
)
from cohortline.plans import curated, etl, site_etl
from cohortline.plans.cohort import (
    PLAN_LINE_NO,
    deduplicate_patients,
    build_patient_features,
    join_patients_to_plans,
)
from cohortline.presets import (
    BASELINE_KPS,
    DEATH_LABELS,
    INTERVAL,
    LINE_NO,
    NECROSIS_LABELS,
    PATIENT_ID,
    SESSION_ID,
    SESSION_MEASURES,
    VISIT_DAY,
)
from cohortline.queries import inputs
from cohortline.session import new_output_dir
from cohortline.sources.requests import (
    REQUEST_ID,
    deduplicate_requests,
    parse_curve_requests,
)
from cohortline.sources.tables import read_table, create_report_table

_SELECTED_VISIT_COLUMNS = {"visit_line_no": LINE_NO, "visit_day": VISIT_DAY}


def etl_standard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the standard ETL and audit every column of the three output tables as written."""
    paths = etl.ExtractPaths.in_folder(data_dir)
    return etl.audit_tables(
        etl.run_standard_etl(
            spark, paths, output_dir or new_output_dir(spark, "standard-etl")
        )
    )


def etl_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the wide ETL and return its report with the column names sorted."""
    report = etl.run_wide_etl(
        spark,
        etl.ExtractPaths.in_folder(data_dir),
        output_dir or new_output_dir(spark, "wide-etl"),
    )
    row = {
        name: sorted(value) if isinstance(value, list) else value
        for name, value in report.items()
    }
    return create_report_table(
        spark,
        [row],
        "n_plans BIGINT, n_patients BIGINT, plans_cols ARRAY<STRING>, patients_cols ARRAY<STRING>",
    )


def etl_site_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the standard ETL on every upload batch and return the combined patients table."""
    uploads_df = read_table(spark, data_dir, "site_uploads")
    return site_etl.run_site_etl(
        uploads_df, output_dir or new_output_dir(spark, "site-etl")
    )[etl.PATIENTS]


def build_site_plans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the full plan table from the upload batches, with plan measures, all 22 session measures and labels."""
    uploads_df = read_table(spark, data_dir, "site_uploads")
    target_dir = output_dir or new_output_dir(spark, "site-etl")
    plans_df = site_etl.run_site_etl(uploads_df, target_dir, SESSION_MEASURES)[
        etl.PLANS
    ]
    lineage_columns = (
        site_etl.BATCH,
        site_etl.RECORD,
        "join_key",
        "visit_record_no",
        site_etl.PATIENT_RECORD,
    )
    return plans_df.select(*lineage_columns, *plans_df.drop(*lineage_columns).columns)


def etl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and column names for the standard patient and plan tables without writing them."""
    return etl.build_shape_report(
        *curated.build_standard_tables(inputs.load_extracts(spark, data_dir))
    )


def build_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the events table: one row per visit with a numeric day, necrosis grade and performance score."""
    return inputs.load_events(spark, data_dir)


def build_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard patient table with baseline values, censoring-aware death labels and KPS at treatment."""
    return inputs.patients(spark, data_dir)


def build_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard plan table: treated targets joined to their session measures and patient labels."""
    return curated.build_standard_tables(inputs.load_extracts(spark, data_dir))[1]


def build_plans_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide plan table with all target-level and session-level measures."""
    return curated.build_wide_plan_table(
        inputs.gkdetails(spark, data_dir), inputs.timeseries(spark, data_dir)
    )


def build_patients_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide patient table from each patient's first record, with death labels that ignore censoring."""
    return curated.build_wide_patient_table(inputs.individual(spark, data_dir))


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate plan rows by treatment session, keeping the first row."""
    plans_df = inputs.gkdetails(spark, data_dir).select(
        SESSION_ID, LINE_NO, PATIENT_ID, "target_working_label"
    )
    return subjects.first_row_per_key(plans_df, [SESSION_ID])


def label_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 180-day and 365-day death labels per patient record, null where follow-up is too short."""
    return labels.with_censored_labels(inputs.outcomes(spark, data_dir)).select(
        LINE_NO, "label_os_180d", "label_os_365d"
    )


def label_ever(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label for death at any time per patient record, null where there is no follow-up."""
    return labels.with_censored_labels(inputs.outcomes(spark, data_dir)).select(
        LINE_NO, "label_os_any"
    )


def label_uncensored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three death labels per patient record, treating censored patients as alive."""
    return labels.with_uncensored_labels(inputs.outcomes(spark, data_dir)).select(
        LINE_NO, *DEATH_LABELS
    )


def label_horizon_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each patient record as dead, alive or censored at each of the eight horizons."""
    outcomes_df = inputs.outcomes(spark, data_dir)
    return labels.with_month_labels(outcomes_df).drop(
        *outcomes_df.drop(LINE_NO).columns
    )


def label_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each patient for necrosis of grade 2 or higher within 180 days, within 365 days and at any time."""
    return compute_necrosis_labels(inputs.load_events(spark, data_dir))


def compare_death_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count agreements and disagreements between the three death label definitions."""
    return labels.compare_death_labels(inputs.outcomes(spark, data_dir))


def choose_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count treated patients by class for each necrosis label and select one that supports leakage-free validation."""
    treated_patients_df = (
        inputs.gkdetails(spark, data_dir).select(PATIENT_ID).distinct()
    )
    return labels.choose_label(
        label_event_windows(spark, data_dir).join(treated_patients_df, PATIENT_ID),
        list(NECROSIS_LABELS),
    )


def group_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative patients per death label; a patient with any positive record is positive."""
    counts_df = labels.choose_label(
        curated.build_patient_records(inputs.individual(spark, data_dir)),
        list(DEATH_LABELS),
    )
    return counts_df.select("label_name", "pos_patients", "neg_patients")


def expand_person_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each patient into eight person-period rows, one per horizon, labelled dead, alive or censored."""
    person_periods_df = labels.expand_person_periods(
        build_patients_wide(spark, data_dir).dropna(subset=[PATIENT_ID])
    )
    return person_periods_df.select(
        PATIENT_ID,
        "horizon_m",
        INTERVAL,
        "y",
        "age",
        "extracranial_disease",
        BASELINE_KPS,
    )


def join_asof_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join patients to their baseline visit and KPS: the latest visit as of treatment day, else the first after it."""
    baseline_visits_df = select_top_visit(
        inputs.load_events(spark, data_dir),
        [PATIENT_ID],
        baseline_order_expr(),
        {**_SELECTED_VISIT_COLUMNS, BASELINE_KPS: "kps"},
    )
    return (
        deduplicate_patients(inputs.individual(spark, data_dir))
        .select(PATIENT_ID)
        .join(baseline_visits_df, PATIENT_ID, "left")
    )


def join_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each plan row to the measures from the patient's visit nearest to treatment day."""
    measures = {
        name: name
        for name in (
            "num_gk_targets",
            "margin_dose_largest",
            "largest_target_volume_cc",
        )
    }
    visits_df = curated.select_visit_measures(inputs.timeseries(spark, data_dir))
    nearest_visits_df = select_top_visit(
        visits_df,
        [PATIENT_ID],
        nearest_order_expr(),
        {**_SELECTED_VISIT_COLUMNS, **measures},
    )
    return lookup_join(
        inputs.gkdetails(spark, data_dir).select(LINE_NO, PATIENT_ID),
        nearest_visits_df,
        [PATIENT_ID],
        LINE_NO,
    )


def join_best_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join uploaded plan records to visit measures, using the best join key present in both files of each batch."""
    return site_etl.enrich_uploaded_plans(
        read_table(spark, data_dir, "site_uploads")
    ).select(
        "batch_id",
        "record_no",
        "join_key",
        "visit_record_no",
        "margin_dose",
        "largest_target_volume_cc",
        "num_gk_targets",
        "largest_target_volume_cc_ts",
    )


def join_with_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total target volume from each plan row and from its session's visit (suffixed ``_ts``)."""
    return build_plans_wide(spark, data_dir).select(
        LINE_NO, SESSION_ID, "total_vol_all_targets", "total_vol_all_targets_ts"
    )


def join_labels_to_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each plan row to the death labels and baseline KPS of every matching patient record."""
    plans_df = inputs.gkdetails(spark, data_dir).select(LINE_NO, PATIENT_ID)
    labelled_df = curated.with_patient_labels(
        plans_df, inputs.load_events(spark, data_dir), inputs.patients(spark, data_dir)
    )
    return labelled_df.drop(*NECROSIS_LABELS)


def join_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each patient's first record to all their plan aggregates, which are null for patients without plans."""
    return build_patient_features(
        *curated.build_wide_tables(inputs.load_extracts(spark, data_dir))
    )


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each patient's baseline features to their plan rows; patients without plans appear once."""
    patient_plans_df = join_patients_to_plans(
        *curated.build_wide_tables(inputs.load_extracts(spark, data_dir))
    )
    return patient_plans_df.select(
        PATIENT_ID,
        "age",
        BASELINE_KPS,
        PLAN_LINE_NO,
        "margin_dose",
        "v12_cc",
        "num_gk_targets",
    )


def audit_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, orphaned and duplicate keys, and the fan-out, for each join between the extracts."""
    individual_df, timeseries_df, gkdetails_df = inputs.load_extracts(spark, data_dir)
    join_audits = {
        "plans_to_visits": audit_join(gkdetails_df, timeseries_df, SESSION_ID),
        "plans_to_patients": audit_join(gkdetails_df, individual_df, PATIENT_ID),
        "visits_to_patients": audit_join(timeseries_df, individual_df, PATIENT_ID),
    }
    return union_with_source(join_audits, "link")


def rollup_by_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the standard plan table per patient: sum and max of tumour counts, mean and max of doses and sizes."""
    return rollups.rollup_by_list(build_plans(spark, data_dir))


def rollup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate every measure in the wide plan table per patient, choosing sum or mean by column name."""
    return rollups.rollup_by_name(build_plans_wide(spark, data_dir))


def rollup_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the nested free-form plans in each valid curve request into (feature, value) rows."""
    requests_df = read_table(spark, data_dir, "curve_requests").select(
        REQUEST_ID, "payload"
    )
    aggregated_df = rollups.rollup_nested(
        parse_curve_requests(deduplicate_requests(requests_df)).filter("valid")
    )
    return aggregated_df.selectExpr(
        REQUEST_ID, "explode_outer(plan_features) AS (feature, value)"
    ).filter("feature IS NOT NULL")


def rollup_first_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate only the plans known on treatment day, and count the initial, subsequent and undated plans."""
    plans_df = curated.build_wide_plan_records(inputs.gkdetails(spark, data_dir))
    return rollups.rollup_first_treatment(
        plans_df, ["total_vol_all_targets", "margin_dose", "v12_cc", "beam_on_time_min"]
    )

"""Incremental updates to stored tables, rescoring and writing only the rows affected by each new export."""

from datetime import UTC, datetime, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohortline.execution import run_concurrently, materialize
from cohortline.functions.sql import literals
from cohortline.models.linear import LinearModel
from cohortline.operators.joins import semi_join
from cohortline.operators.subjects import last_row_per_key
from cohortline.plans.curated import Extracts, build_patient_records, build_wide_tables
from cohortline.plans.scoring import cohort_curves
from cohortline.presets import EXPORTED_AT, LINE_NO, PATIENT_ID, SESSION_ID
from cohortline.sources.stored import UpsertTable

AS_OF = "as_of"

# Maximum number of keys to push down to a scan as an IN list.
MAX_PUSHDOWN_KEYS = 1000


def split_by_export(df: DataFrame, n_loads: int) -> list[DataFrame]:
    """Split rows into up to ``n_loads`` consecutive loads with roughly equal numbers of distinct export times."""
    quantiles = literals(i / n_loads for i in range(1, n_loads))
    export_times = df.selectExpr(f"unix_micros({EXPORTED_AT}) AS time").distinct()
    (cutoffs,) = export_times.selectExpr(
        f"array_distinct(percentile_approx(time, array({quantiles})))"
    ).first()
    predicates = [
        "true",
        *(f"{EXPORTED_AT} > timestamp_micros({cutoff})" for cutoff in cutoffs or ()),
        "false",
    ]
    return [
        df.filter(f"{after_start} AND NOT ({after_end})")
        for after_start, after_end in pairwise(predicates)
    ]


def get_latest_export_time(extracts: Extracts) -> datetime:
    """Return the latest export time across the extracts, or the Unix epoch if they are all empty."""
    export_times = reduce(
        DataFrame.union, (extract.select(EXPORTED_AT) for extract in extracts)
    )
    (latest_micros,) = export_times.selectExpr(
        f"nvl(unix_micros(max({EXPORTED_AT})), 0)"
    ).first()
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=latest_micros)


def upsert_patient_load(individual: DataFrame, output_dir: str) -> UpsertTable:
    """Upsert one load of patient records into the ``patients`` table and return the table.

    The record with the highest line number replaces the patient's entire row, so loads are idempotent and may
    arrive in any order. Records with a null patient id go to the ``rejects`` table.
    """
    spark = individual.sparkSession
    records = build_patient_records(individual, keep=(LINE_NO, EXPORTED_AT))
    table = UpsertTable(spark, f"{output_dir}/patients", records.schema, [PATIENT_ID])
    rejects = UpsertTable(spark, f"{output_dir}/rejects", records.schema, [LINE_NO])
    latest_records = last_row_per_key(
        records.filter(f"{PATIENT_ID} IS NOT NULL"), [PATIENT_ID]
    )
    stored_versions = table.read().selectExpr(PATIENT_ID, f"{LINE_NO} AS _stored_line")
    upserts = latest_records.join(stored_versions, PATIENT_ID, "left").filter(
        f"_stored_line IS NULL OR {LINE_NO} > _stored_line"
    )
    run_concurrently(
        spark,
        lambda: table.write(upserts),
        lambda: rejects.write(records.filter(f"{PATIENT_ID} IS NULL")),
    )
    return table


def initialize_curves(
    extracts: Extracts, model: LinearModel, table_dir: str, before: datetime
) -> UpsertTable:
    """Backfill the curve table from rows exported earlier than ``before``, unless the table already exists."""
    historical_extracts = Extracts(
        *(extract.filter(col(EXPORTED_AT) < before) for extract in extracts)
    )
    table, curves = _prepare_curve_upsert(
        historical_extracts, model, table_dir, as_of=None
    )
    if not table.loads():
        table.write(curves)
    return table


def find_affected_patients(extracts: Extracts, since: datetime) -> DataFrame:
    """Return the ids of patients whose curve may depend on a row exported at or after ``since``."""
    individual, timeseries, gkdetails = (
        extract.filter(col(EXPORTED_AT) >= since) for extract in extracts
    )
    plans_with_new_visits = _semi_join_with_pushdown(
        extracts.gkdetails, timeseries, SESSION_ID
    )
    patient_ids = (
        individual.select(PATIENT_ID)
        .union(gkdetails.select(PATIENT_ID))
        .union(plans_with_new_visits.select(PATIENT_ID))
    )
    return patient_ids.dropna().distinct()


def refresh_curves(
    extracts: Extracts, model: LinearModel, table_dir: str, since: datetime
) -> UpsertTable:
    """Rescore only the patients affected by exports at or after ``since``, using their full history."""
    affected_ids = materialize(find_affected_patients(extracts, since))
    individual = _semi_join_with_pushdown(extracts.individual, affected_ids, PATIENT_ID)
    gkdetails = materialize(
        _semi_join_with_pushdown(extracts.gkdetails, affected_ids, PATIENT_ID)
    )
    affected_extracts = Extracts(
        individual,
        _semi_join_with_pushdown(extracts.timeseries, gkdetails, SESSION_ID),
        gkdetails,
    )
    table, curves = _prepare_curve_upsert(
        affected_extracts, model, table_dir, as_of=since
    )
    table.write(curves)
    return table


def _semi_join_with_pushdown(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Semi-join with predicate pushdown to skip files and row groups: an IN list for few keys, otherwise a range."""
    distinct_keys = right.select(key).dropna().distinct()
    key_values = [
        value for (value,) in distinct_keys.limit(MAX_PUSHDOWN_KEYS + 1).collect()
    ]
    if len(key_values) <= MAX_PUSHDOWN_KEYS:
        return left.filter(f"{key} IN ({literals(key_values) or 'NULL'})")
    return semi_join(
        left.filter(
            col(key).between(*distinct_keys.agg(F.min(key), F.max(key)).first())
        ),
        distinct_keys,
        [key],
    )


def _prepare_curve_upsert(
    extracts: Extracts, model: LinearModel, table_dir: str, as_of: datetime | None
) -> tuple[UpsertTable, DataFrame]:
    """Return the target curve table and the curves for the patients in ``extracts``, timestamped with ``as_of``."""
    curves = cohort_curves(*build_wide_tables(extracts), model).withColumn(
        AS_OF, lit(as_of).cast("timestamp")
    )
    return (
        UpsertTable(curves.sparkSession, table_dir, curves.schema, [PATIENT_ID]),
        curves,
    )

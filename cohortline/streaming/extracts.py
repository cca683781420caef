"""Streaming jobs that update curated tables from visits, plan rows and uploaded files.

Records can arrive years late and must still be processed, so none of these jobs uses a watermark.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortline.execution import run_concurrently
from cohortline.operators.visits import baseline_order_expr, necrosis_agg_exprs
from cohortline.plans.curated import (
    VISIT_SUFFIX,
    build_event_table,
    build_plan_records,
    select_visit_measures,
)
from cohortline.presets import (
    BASELINE_KPS,
    EVENT_ALIASES,
    LINE_NO,
    PATIENT_ID,
    SESSION_ID,
    SESSION_MEASURES,
    SESSION_NO,
)
from cohortline.sources.stored import AppendTable, UpsertTable
from cohortline.sources.uploads import (
    to_canonical_records,
    decode_files,
    filter_headerless_files,
    resolve_column_positions,
)
from cohortline.streaming.jobs import StreamingJob, start_stream

VISIT_LINE_COLUMN = "visit_line_no"


def track_visit_labels(
    timeseries: DataFrame,
    output_dir: str,
    interval: str | None = None,
    deduplicate: bool = False,
) -> StreamingJob:
    """Maintain the ``patients`` table of visit counts, necrosis labels and baseline scores.

    State is a few numbers per patient, and each micro-batch upserts only the affected patients. For at-least-once
    sources, ``deduplicate`` drops redelivered lines, at the cost of keeping every line number in state.
    """
    events = build_event_table(timeseries).dropna(subset=[PATIENT_ID])
    if deduplicate:
        events = events.dropDuplicates([LINE_NO])
    aggregates = [
        "count(*) AS n_visits",
        *necrosis_agg_exprs(),
        f"min_by(kps, {baseline_order_expr()}) AS {BASELINE_KPS}",
    ]
    patients = events.groupBy(PATIENT_ID).agg(*map(expr, aggregates))
    table = UpsertTable(
        timeseries.sparkSession, f"{output_dir}/patients", patients.schema, [PATIENT_ID]
    )
    writer = patients.writeStream.outputMode("update").foreachBatch(table.write)
    return StreamingJob(start_stream(writer, output_dir, interval), table.read)


def enrich_plans(
    gkdetails: DataFrame,
    timeseries: DataFrame,
    output_dir: str,
    measures: Sequence[str] = tuple(SESSION_MEASURES),
    interval: str | None = None,
    num_salts: int = 4,
) -> StreamingJob:
    """Maintain the ``plans_enriched`` table: each plan row joined to the ``measures`` of every visit in its session.

    A plan row is visible immediately and is replaced when a matching visit arrives. A stream-stream outer join
    can do neither without a watermark. Instead, each plan row is appended once unenriched, and again for every
    match of a stateful inner join on session; reads filter out the unenriched row once a plan has matches. Each
    batch thus reads only its own rows. To reduce skew, plans are salted and visits replicated ``num_salts`` times.
    """
    plans = build_plan_records(gkdetails).drop(SESSION_NO)
    measures_df = select_visit_measures(timeseries).withColumnRenamed(
        LINE_NO, VISIT_LINE_COLUMN
    )
    renames = {
        name: name + VISIT_SUFFIX * (name in plans.columns)
        for name in measures
        if name in measures_df.columns
    }
    visits = measures_df.select(
        SESSION_ID, VISIT_LINE_COLUMN, *renames
    ).withColumnsRenamed(renames)
    salted_plans = plans.selectExpr(
        "*", f"pmod(xxhash64({LINE_NO}), {num_salts}) AS _lane"
    )
    matches = salted_plans.join(
        visits.selectExpr("*", f"explode(sequence(0L, {num_salts - 1}L)) AS _lane"),
        [SESSION_ID, "_lane"],
    )
    output_df = plans.unionByName(matches.drop("_lane"), allowMissingColumns=True)
    table = AppendTable(
        gkdetails.sparkSession, f"{output_dir}/plans_enriched", output_df.schema
    )

    def read_enriched() -> DataFrame:
        stored = table.read()
        matched = stored.filter(f"{VISIT_LINE_COLUMN} IS NOT NULL")
        return matched.unionByName(
            stored.filter(f"{VISIT_LINE_COLUMN} IS NULL").join(
                matched.select(LINE_NO), LINE_NO, "left_anti"
            )
        )

    return StreamingJob(
        start_stream(
            output_df.writeStream.foreachBatch(table.write), output_dir, interval
        ),
        read_enriched,
    )


def ingest_visit_files(
    uploads: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingJob:
    """Append each uploaded visit file to the ``events`` table once, and record empty files in ``headerless_files``."""
    spark = uploads.sparkSession
    visit_files = uploads.filter("extract_kind = 'timeseries'")

    def build_outputs(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        files = decode_files(batch_df)
        return to_canonical_records(
            resolve_column_positions(files, EVENT_ALIASES), ["file_id"]
        ), filter_headerless_files(files)

    tables = [
        AppendTable(spark, f"{output_dir}/{name}", df.schema)
        for name, df in zip(("events", "headerless_files"), build_outputs(visit_files))
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            *(
                partial(table.write, df, batch_id)
                for table, df in zip(tables, build_outputs(batch_df))
            ),
        )

    return StreamingJob(
        start_stream(
            visit_files.writeStream.foreachBatch(write_batch), output_dir, interval
        ),
        tables[0].read,
    )

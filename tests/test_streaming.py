"""Streaming and incremental jobs match the batch result regardless of input batching, replays or interruptions."""

import pyarrow.parquet as pq
import pytest

from cohortline.plans import incremental
from cohortline.queries import inputs
from cohortline.sources.stored import AppendTable, UpsertTable
from cohortline.sources.tables import read_table
from cohortline.streaming import extracts, requests
from cohortline.streaming.replay import replay_as_stream
from tests.helpers import assert_matches_reference_query, get_physical_plan, settings


class LandingZone:
    """A streaming source directory that receives slices of a table as separate Parquet files."""

    def __init__(self, spark, data_dir, name, tmp_path):
        self.rows = pq.read_table(f"{data_dir}/{name}.parquet")
        self.folder = tmp_path / name
        self.folder.mkdir()
        self.stream = spark.readStream.schema(
            read_table(spark, data_dir, name).schema
        ).parquet(str(self.folder))

    def deliver(self, start: float, end: float) -> None:
        chunk = self.rows[int(start * len(self.rows)) : int(end * len(self.rows))]
        pq.write_table(chunk, self.folder / f"{start}-{end}.parquet")


def test_replay_splits_table_into_micro_batches(spark, small_data, tmp_path):
    job = extracts.track_visit_labels(
        replay_as_stream(
            spark, f"{small_data}/raw_timeseries.parquet", f"{tmp_path}/copy"
        ),
        str(tmp_path),
    )
    job.drain()
    batch_sizes = [progress.numInputRows for progress in job.query.recentProgress]
    assert (
        len(batch_sizes) >= 3
        and sum(batch_sizes)
        == pq.read_metadata(f"{small_data}/raw_timeseries.parquet").num_rows
    )


def test_split_by_export_handles_skewed_timestamps(spark):
    df = spark.range(100).selectExpr("timestamp_seconds(least(id, 2)) AS exported_at")
    assert [load.count() for load in incremental.split_by_export(df, 3)] == [1, 1, 98]


def test_export_range_filter_is_pushed_down(spark, small_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            incremental.split_by_export(inputs.individual(spark, small_data), 3)[1]
        )
    assert "GreaterThan(exported_at" in plan and "LessThanOrEqual(exported_at" in plan


def test_enrichment_does_not_reread_earlier_batches(
    spark, small_data, tmp_path, monkeypatch
):
    plans_df, visits_df = (
        replay_as_stream(
            spark, f"{small_data}/{name}.parquet", f"{tmp_path}/{name}", batches=20
        )
        for name in ("raw_gkdetails", "raw_timeseries")
    )
    monkeypatch.delattr(AppendTable, "read_loads")
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        query = extracts.enrich_plans(
            plans_df, visits_df, str(tmp_path), ["num_gk_targets"]
        ).query
        query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) >= 20 and max(batch_sizes) < 1.2 * batch_sizes[0]


def test_patient_upserts_are_idempotent_and_order_independent(
    spark, awkward_data, tmp_path
):
    patients_df = inputs.individual(spark, awkward_data)
    loads = incremental.split_by_export(patients_df, 3)
    assert [load.isEmpty() for load in loads] == [False] * 3
    for index in (2, 0, 2, 1):
        table = incremental.upsert_patient_load(loads[index], str(tmp_path))
    assert_matches_reference_query(table.read(), "merge_patient_extracts", awkward_data)
    rejected_df = UpsertTable(
        spark, f"{tmp_path}/rejects", table.schema, ["line_no"]
    ).read()
    assert (
        rejected_df.count()
        == patients_df.filter("patient_identifier IS NULL").count()
        > 0
    )

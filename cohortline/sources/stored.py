"""Incrementally loaded Parquet tables.

Each load is written to its own numbered partition directory and becomes visible only after Spark commits it. A
partial load is therefore ignored and safe to retry, and write cost scales with the changes, not the table size.
Each table supports only one writer at a time.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cohortline.execution import materialize
from cohortline.operators.joins import left_join
from cohortline.sources.filesystem import exists, glob_paths

LOAD_NO = "load_no"

# Spark's commit marker file, and the option that ensures it is written.
_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table: the union of all committed loads."""

    spark: SparkSession
    path: str
    schema: StructType

    def loads(self) -> list[int]:
        """Return the committed load numbers in ascending order."""
        markers = glob_paths(self.spark, f"{self.path}/{LOAD_NO}=*/{_SUCCESS_MARKER}")
        return sorted(
            int(re.search(rf"(\d+)/{_SUCCESS_MARKER}$", marker)[1])
            for marker in markers
        )

    def write(self, df: DataFrame, load_no: int | None = None) -> None:
        """Write the next load. Skip a ``load_no`` that is already committed, such as a replayed micro-batch."""
        if load_no is None:
            load_no = max(self.loads(), default=-1) + 1
        load_dir = f"{self.path}/{LOAD_NO}={load_no}"
        if exists(self.spark, f"{load_dir}/{_SUCCESS_MARKER}"):
            # A stateful stream updates its state only if the whole batch is computed.
            df.write.format("noop").mode("append").save()
        else:
            output_df = self._content(df.select(self.schema.names), load_no)
            output_df.write.mode("overwrite").option(
                _SUCCESS_MARKER_SETTING, True
            ).parquet(load_dir)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written yet."""
        return self.read_loads(self.loads()).drop(LOAD_NO)

    def read_loads(self, loads: Sequence[int]) -> DataFrame:
        """Return the rows written by the given loads, including the ``load_no`` column."""
        schema = StructType([*self.schema.fields, StructField(LOAD_NO, LongType())])
        if not loads:
            return self.spark.read.schema(schema).parquet().limit(0)
        load_dirs = [f"{self.path}/{LOAD_NO}={load_no}" for load_no in loads]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*load_dirs)
        )

    def _content(self, df: DataFrame, load_no: int) -> DataFrame:
        return df


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A table that upserts each load, replacing all earlier rows with the same non-null ``key``.

    Every ``snapshot_every``-th load is a full snapshot, so a read merges one snapshot with a few small deltas.
    Partitions older than the latest snapshot are no longer read and may be expired by a storage retention policy.
    """

    key: Sequence[str]
    snapshot_every: int = 16

    def read(self) -> DataFrame:
        committed = self.loads()
        latest_snapshot = max(
            (load_no for load_no in committed if load_no % self.snapshot_every == 0),
            default=0,
        )
        active_loads = [load_no for load_no in committed if load_no >= latest_snapshot]
        df = self.read_loads(active_loads)
        if len(active_loads) > 1:
            latest_by_key = (
                self.read_loads(active_loads[1:])
                .groupBy(*self.key)
                .agg(F.max(LOAD_NO).alias("_latest"))
            )
            df = left_join(df, latest_by_key, self.key).filter(
                f"_latest IS NULL OR {LOAD_NO} = _latest"
            )
        return df.select(self.schema.names)

    def _content(self, df: DataFrame, load_no: int) -> DataFrame:
        if load_no % self.snapshot_every or not self.loads():
            return df
        changes = materialize(df)
        return changes.unionByName(
            self.read().join(changes, list(self.key), "left_anti")
        )

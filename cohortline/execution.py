"""Execution utilities: checkpointing, caching, repartitioning, size estimation and concurrent actions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from cohortline.session import WIDE_TABLE_SETTINGS, get_shared_dir
from cohortline.sources.filesystem import get_dir_size

_MIN_BYTES_PER_CORE = 16 << 20

# A partition is skewed if it exceeds both this row count and this multiple of the balanced partition size.
_SKEW_MIN_ROWS = 25_000
_SKEW_FACTOR = 3


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory to avoid recomputation and survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def rebalance(rows: DataFrame, if_skewed: bool = False) -> DataFrame:
    """Repartition a frequently read DataFrame evenly, so that a hot key does not cause stragglers in every pass.

    With ``if_skewed`` (intended for materialized input), count rows per partition first and skip the shuffle
    if there is no skew.
    """
    if if_skewed and not _is_skewed(rows):
        return rows
    spark = rows.sparkSession
    # The REBALANCE hint does not work here: AQE uses a local shuffle read, which preserves the skew.
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    )


def _is_skewed(rows: DataFrame) -> bool:
    partition_sizes = [
        size for _, size in rows.groupBy(spark_partition_id()).count().collect()
    ]
    balanced_size = sum(partition_sizes) / max(
        len(partition_sizes), rows.sparkSession.sparkContext.defaultParallelism
    )
    return max(partition_sizes, default=0) > max(
        _SKEW_MIN_ROWS, _SKEW_FACTOR * balanced_size
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` within the context and unpersist it on exit."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


@contextmanager
def wide_table_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the codegen settings for wide tables, without overriding values set on the session."""
    unset_keys = [
        key for key in WIDE_TABLE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, WIDE_TABLE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the files and checkpoints that ``rows`` reads, without triggering a Spark job."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _source_bytes(rows.sparkSession, sources.apply(i))
        for i in range(sources.size())
    )


def _source_bytes(spark: SparkSession, source: Any) -> int:
    # Checkpoint statistics are only estimates from the original plan, and joins inflate them.
    if (
        source.nodeName() == "LogicalRDD"
        and source.rdd().getCheckpointFile().isDefined()
    ):
        return get_dir_size(spark, source.rdd().getCheckpointFile().get())
    return int(source.stats().sizeInBytes())


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the input scan is too small to use every core. Call before expensive per-row work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = not rows.isStreaming and input_bytes(rows) < cores * _MIN_BYTES_PER_CORE
    return rows.repartition(cores, key) if is_small else rows


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]

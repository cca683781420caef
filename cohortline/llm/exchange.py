"""Helpers for checkpointing, partitioning and skew-aware joins of intermediate DataFrames."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, desc, expr, least, lit

from cohortline.execution import input_bytes, materialize, get_shuffle_partitions
from cohortline.operators.joins import MAX_SALTED_KEYS, Salt

ROWS_PER_SLICE = 1000
# This many keys per 64-bit word gives the Bloom filter a false positive rate of about 3%. It is capped at 16 MB.
KEYS_PER_FILTER_WORD = 8
MAX_FILTER_WORDS = 1 << 21

_MIN_BYTES_PER_CORE = 4 << 20
_UNKNOWN_SIZE = 2**63 - 1


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files."""
    materialized_df = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return _with_bounded_estimate(materialized_df)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's files fit within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return input_bytes(df) <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size is small enough, since Spark only estimates a checkpoint's size."""
    return broadcast(df) if is_broadcastable(df) else df


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    count: str | None = None,
) -> DataFrame:
    """Join ``df`` to a materialized lookup table, salting skewed keys unless the table can be broadcast.

    Rows with hot keys are assigned to salt buckets by ``row_id``. ``count`` optionally names a column of
    ``lookup_df`` with precomputed row counts per key, which avoids an aggregation.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    counts = (
        lookup_df.select(*keys, col(count).alias("count"))
        if count
        else df.groupBy(*keys).count()
    )
    hot_keys = (
        counts.filter(col("count") > ROWS_PER_SLICE)
        .orderBy(desc("count"), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    n_salts = least(
        ceil(col("count") / ROWS_PER_SLICE),
        lit(4 * get_shuffle_partitions(df.sparkSession)),
    )
    salt = Salt(
        keys, "_slice", materialize(hot_keys.select(*keys, n_salts.alias("_slices")))
    )
    return (
        salt.deal(df, row_id)
        .join(salt.copy(lookup_df), salt.join_keys, how)
        .drop(salt.column)
    )


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], anti: bool = False
) -> DataFrame:
    """Inner or anti join wide rows to a materialized lookup table that matches few of them.

    If the table is too large to broadcast, broadcast a Bloom filter on its first join key and shuffle only the rows
    that might match. If the filter would also be too large, fall back to shuffling all rows.
    """
    how = "left_anti" if anti else "inner"
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    n_words = lookup_df.count() // KEYS_PER_FILTER_WORD + 1
    if n_words > MAX_FILTER_WORDS:
        return df.join(lookup_df, list(keys), how)

    key_hash = f"xxhash64({keys[0]})"
    word_idx = f"shiftrightunsigned({key_hash}, 24) % {n_words}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in range(0, 24, 6)
    )
    bloom_df = broadcast(
        lookup_df.groupBy(expr(f"{word_idx} AS _word")).agg(
            expr(f"bit_or({bitmask}) AS _bits")
        )
    )
    might_match = expr(f"{word_idx} = _word AND (({bitmask}) & ~_bits) = 0")
    joined_df = df.join(bloom_df, might_match, "left_semi").join(
        lookup_df, list(keys), how
    )
    return (
        joined_df.unionByName(df.join(bloom_df, might_match, "left_anti"))
        if anti
        else joined_df
    )


def choose_num_partitions(
    df: DataFrame, total_size: float, partition_size: float
) -> int:
    """Return enough partitions to meet the target partition size, with at least one per core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_size / partition_size),
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the input files are too small for the scan to use every core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, key)
        if input_bytes(df) < cores * _MIN_BYTES_PER_CORE
        else df
    )


def _with_bounded_estimate(df: DataFrame) -> DataFrame:
    """Reset a checkpoint's size estimate to unknown if it exceeds ``Long.MaxValue``.

    A checkpoint inherits its plan's estimate, and a join multiplies the estimates of its inputs. In a loop the
    number of digits grows exponentially, until planning an iteration takes longer than running it.
    """
    spark = df.sparkSession
    plan = df._jdf.queryExecution().analyzed()
    if int(plan.stats().sizeInBytes()) <= _UNKNOWN_SIZE:
        return df
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )

"""Distributed running totals that avoid sorting an entire group in a single task.

Rows are range-bucketed by sort key. Each bucket's totals are aggregated, a window over those few totals gives each
bucket's starting offset, and the row-level window then runs within each bucket.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cohortline.execution import get_shuffle_partitions
from cohortline.functions.sql import quoted

BUCKET = "_bucket"
BUCKETS_PER_PARTITION = 8
MAX_BUCKETS = 1 << 16


def get_bucket_count(df: DataFrame) -> int:
    """Return a bucket count large enough to use all shuffle partitions, capped at ``MAX_BUCKETS``."""
    return min(
        MAX_BUCKETS, BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )


def with_range_buckets(df: DataFrame, column: str, like: DataFrame) -> DataFrame:
    """Add a bucket number that is non-decreasing in ``column``, with roughly equal row counts per bucket.

    ``df`` must have one row per distinct row of ``like``. Cut points come from a fixed-size, hash-based sample of
    those rows, so they adapt to skewed data and are deterministic across stage retries.
    """
    n_cuts = get_bucket_count(df) - 1
    cuts_df = (
        like.selectExpr(f"{quoted(column)} AS _value", "xxhash64(*) AS _hash")
        .groupBy(expr(f"pmod(_hash, {n_cuts})"))
        .agg(expr("min_by(_value, _hash) AS _cut"))
        .selectExpr("sort_array(collect_set(_cut))")
    )
    return with_cut_buckets(
        df.withColumn("_cuts", cuts_df.scalar()), quoted(column), "_cuts", n_cuts
    ).drop("_cuts")


def with_cut_buckets(
    df: DataFrame, value_expr: str, cuts_expr: str, max_cuts: int
) -> DataFrame:
    """Add a bucket number: the count of entries in the ascending array ``cuts_expr`` that are <= ``value_expr``.

    The binary search is unrolled because a lambda function would fall outside Spark's code generation.
    """
    n_bits = max_cuts.bit_length()
    step_exprs = [
        f"IF(get({cuts_expr}, _passed_{bit + 1} + {(1 << bit) - 1}) <= {value_expr}, {1 << bit}, 0) "
        f"+ _passed_{bit + 1} AS _passed_{bit}"
        for bit in reversed(range(n_bits))
    ]
    search_df = df.selectExpr("*", f"0 AS _passed_{n_bits}", *step_exprs)
    return search_df.selectExpr(*map(quoted, df.columns), f"_passed_0 AS {BUCKET}")


def window_partition_expr(group_cols: Sequence[str], int_col: str) -> str:
    """Build the PARTITION BY expression for a window with a bounded number of rows per group.

    Without grouping columns, returns an expression that is always 0 to avoid Spark's unpartitioned window warning.
    """
    return ", ".join(map(quoted, group_cols)) or f"pmod({int_col}, 1)"


def with_running_totals(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<col>`` and group total ``total_<col>`` for each of ``sum_cols``.

    Within each group, rows are ordered by bucket, then by ``order_cols``.
    """
    partition_expr = window_partition_expr(group_cols, BUCKET)
    totals_df = bucketed_df.groupBy(*map(quoted, group_cols), BUCKET).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offset_window = f"PARTITION BY {partition_expr} ORDER BY {BUCKET} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = totals_df.selectExpr(
        *map(quoted, group_cols),
        BUCKET,
        "true AS _carried",
        *(f"nvl(sum({name}) OVER ({offset_window}), 0) AS {name}" for name in sum_cols),
        *(
            f"sum({name}) OVER (PARTITION BY {partition_expr}) AS total_{name}"
            for name in sum_cols
        ),
    )
    # Union the offsets in as the first row of each bucket, which avoids a join and handles null group keys.
    running_window = (
        f"PARTITION BY {partition_expr}, {BUCKET} ORDER BY _carried NULLS LAST, {', '.join(map(quoted, order_cols))} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    cumulative_df = bucketed_df.unionByName(
        offsets_df, allowMissingColumns=True
    ).selectExpr(
        *(quoted(name) for name in bucketed_df.columns if name != BUCKET),
        "_carried",
        *(
            f"sum({name}) OVER ({running_window}) AS running_{name}"
            for name in sum_cols
        ),
        *(
            f"max(total_{name}) OVER ({running_window}) AS total_{name}"
            for name in sum_cols
        ),
    )
    return cumulative_df.filter("_carried IS NULL").drop("_carried")

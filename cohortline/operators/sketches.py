"""Single-pass approximate distinct counts, medians and quantiles using mergeable sketches.

Each task produces a partial sketch. These are merged by salt key first, so no single task has to merge them all.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortline.functions.sql import literals, quoted
from cohortline.operators.profiling import explode_to_cells, aggregate_by_column

_SALT_EXPR = "pmod(spark_partition_id(), 256) AS _lane"

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%, and are nearly exact at low cardinality.
_HLL_LG_CONFIG_K = 14

# The KLL sketch is exact for up to this many values; beyond that, the rank error is about 0.02%.
_KLL_SKETCH_K = 16_384


def approximate_profile(df: DataFrame) -> DataFrame:
    """Compute exact row and non-null counts and an approximate distinct count for each column."""
    hashed_df = df.selectExpr(
        *(
            f"nvl2({name}, xxhash64({name}), NULL) AS {name}"
            for name in map(quoted, df.columns)
        )
    )
    sketches_df = _sketch_columns(
        hashed_df,
        lambda value: f"hll_sketch_agg({value}, {_HLL_LG_CONFIG_K})",
        "hll_union_agg",
    )
    return sketches_df.selectExpr(
        "column_name",
        "n_rows",
        "n_filled",
        "hll_sketch_estimate(sketch) AS distinct_estimate",
    )


def approximate_medians(df: DataFrame) -> DataFrame:
    """Compute the exact non-null count and approximate median of each column (``feature``)."""
    return _sketch_columns(
        df, _quantile_sketch_expr, "kll_merge_agg_double"
    ).selectExpr(
        "column_name AS feature",
        "n_filled",
        "IF(n_filled > 0, kll_sketch_get_quantile_double(sketch, 0.5D), NULL) AS median_estimate",
    )


def approximate_cuts(
    df: DataFrame, group_cols: Sequence[str], column: str, n_cuts: int
) -> DataFrame:
    """Compute ``cuts`` per group: up to ``n_cuts`` ascending, evenly spaced approximate quantiles of a non-null column."""
    salted_groups = df.selectExpr("*", _SALT_EXPR).groupBy(*group_cols, "_lane")
    sketches_df = salted_groups.agg(
        expr(f"{_quantile_sketch_expr(quoted(column))} AS sketch")
    )
    probabilities = literals((i + 1) / (n_cuts + 1) for i in range(n_cuts))
    quantiles_expr = f"kll_sketch_get_quantile_double(kll_merge_agg_double(sketch), array({probabilities}))"
    return sketches_df.groupBy(*group_cols).agg(
        expr(f"array_distinct({quantiles_expr}) AS cuts")
    )


def _quantile_sketch_expr(value: str) -> str:
    return f"kll_sketch_agg_double(double({value}), {_KLL_SKETCH_K})"


def _sketch_columns(
    df: DataFrame, sketch_expr: Callable[[str], str], merge_func: str
) -> DataFrame:
    """Return one row per column with its counts and merged ``sketch``."""
    partial_aggs = ", ".join(
        f"struct(count({name}) AS filled, {sketch_expr(name)} AS sketch)"
        for name in map(quoted, df.columns)
    )
    salted_groups = df.selectExpr("*", _SALT_EXPR).groupBy("_lane")
    cells_df = explode_to_cells(
        salted_groups.agg(
            expr("count(*) AS n_rows"), expr(f"array({partial_aggs}) AS entries")
        ).drop("_lane"),
        len(df.columns),
    )
    return aggregate_by_column(
        cells_df,
        df.columns,
        [
            "nvl(sum(value.filled), 0) AS n_filled",
            f"{merge_func}(value.sketch) AS sketch",
        ],
    )

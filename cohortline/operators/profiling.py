"""Column profiling for feature selection, and join key auditing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.sql import literal, literals, quoted
from cohortline.operators.columns import numeric_columns
from cohortline.presets import MAX_CATEGORIES, ColumnQualityRule, LeakageProfile

KEPT = "kept"
DROP_REASONS = ("all_missing", "high_missing", "low_variance_num")


def explode_to_cells(df: DataFrame, n_columns: int) -> DataFrame:
    """Explode the ``entries`` array into rows of column index (``place``), ``value`` and weight (``n_rows``).

    Aggregating in long format keeps the generated code small regardless of table width. A zero-weight placeholder
    row ensures that every column appears in the output, even for an empty table.
    """
    placeholder_df = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"array_repeat(NULL, {n_columns}) AS entries", "0L AS n_rows"
    )
    return df.unionByName(placeholder_df).selectExpr(
        "posexplode_outer(entries) AS (place, value)", "n_rows"
    )


def aggregate_by_column(
    cells_df: DataFrame, columns: Sequence[str], agg_exprs: Sequence[str]
) -> DataFrame:
    """Return one row per ``column_name``, with ``n_rows`` and ``agg_exprs`` computed over its cells' ``value``."""
    stats_df = cells_df.groupBy("place").agg(
        F.expr("sum(n_rows) AS n_rows"), *map(F.expr, agg_exprs)
    )
    return stats_df.selectExpr(
        f"array({literals(columns)})[place] AS column_name", "* EXCEPT (place)"
    )


def _unpivot_values(df: DataFrame, exprs: Sequence[str]) -> DataFrame:
    return explode_to_cells(
        df.selectExpr(f"array({', '.join(exprs)}) AS entries", "1L AS n_rows"),
        len(exprs),
    )


def _presence_expr(column: str) -> str:
    return f"IF({quoted(column)} IS NULL, NULL, 0D)"


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``n_filled`` and a numeric ``constant`` flag per column. NaN and infinity count as missing."""
    numeric_cols = set(numeric_columns(df))
    exprs = [
        f"double({quoted(name)})" if name in numeric_cols else _presence_expr(name)
        for name in columns
    ]
    cells_df = _unpivot_values(df, exprs).withColumn(
        "value", F.expr("IF(abs(value) < double('inf'), value, NULL)")
    )
    is_constant = f"array({literals(name in numeric_cols for name in columns)})[place] AND min(value) <=> max(value)"
    return aggregate_by_column(
        cells_df, columns, ["count(value) AS n_filled", f"{is_constant} AS constant"]
    )


def compute_value_ranges(df: DataFrame) -> DataFrame:
    """Compute row and non-null counts per column, plus min, max and mean for measures and labels (not ids or text)."""
    is_measure = {name: dtype in ("int", "double") for name, dtype in df.dtypes}
    exprs = [
        f"double({quoted(name)})" if is_measure[name] else _presence_expr(name)
        for name in is_measure
    ]
    range_exprs = [
        f"IF(array({literals(is_measure.values())})[place], {agg_func}(value), NULL) AS {name}_value"
        for name, agg_func in (("min", "min"), ("max", "max"), ("mean", "avg"))
    ]
    return aggregate_by_column(
        _unpivot_values(df, exprs),
        df.columns,
        ["count(value) AS n_filled", *range_exprs],
    )


def drop_reason_expr(rule: ColumnQualityRule) -> str:
    """Build a SQL expression over ``profile_columns`` output that returns the first matching drop reason, or "kept"."""
    is_sparse = (
        f"n_filled / n_rows < {literal(float(rule.min_filled_share))} "
        f"OR (n_rows - n_filled) / n_rows >= {literal(float(rule.sparse_from_null_share))}"
    )
    conditions = (
        "n_filled = 0",
        is_sparse,
        "constant" if rule.drop_constant else "false",
    )
    cases = " ".join(
        f"WHEN {condition} THEN {literal(reason)}"
        for condition, reason in zip(conditions, DROP_REASONS)
    )
    return f"CASE {cases} ELSE {literal(KEPT)} END"


def screen_columns(
    df: DataFrame, columns: Sequence[str], rule: ColumnQualityRule
) -> tuple[list[str], dict[str, list[str]]]:
    """Return the columns that pass the quality rule, and the dropped columns grouped by reason."""
    statuses = {}
    if columns:
        statuses = dict(
            profile_columns(df, columns)
            .selectExpr("column_name", drop_reason_expr(rule))
            .collect()
        )
    cols_by_status = {
        status: [name for name in columns if statuses[name] == status]
        for status in (KEPT, *DROP_REASONS)
    }
    return cols_by_status.pop(KEPT), cols_by_status


def count_distinct_values(df: DataFrame) -> DataFrame:
    """Return the exact number of distinct non-null values in each column."""
    numeric_cols = set(numeric_columns(df))
    # Adding zero normalizes -0.0 to 0.0 before the cast to string.
    string_exprs = [
        f"string({quoted(name)}{' + 0' if name in numeric_cols else ''})"
        for name in df.columns
    ]
    distinct_df = _unpivot_values(df, string_exprs).distinct()
    return aggregate_by_column(
        distinct_df, df.columns, ["count(value) AS n_distinct"]
    ).drop("n_rows")


def classify_columns(
    df: DataFrame,
    profiles: Mapping[str, LeakageProfile],
    numbers_only: Sequence[str] = (),
) -> DataFrame:
    """Assign each column a ``role`` per leakage profile: "leak", "number", "category" or "unused".

    Low-cardinality text columns are categorical, except under the profiles named in ``numbers_only``.
    """
    numeric_cols = set(numeric_columns(df))

    def role_expr(profile: str, column: str) -> str:
        if profiles[profile].leaks(column):
            return "'leak'"
        if column in numeric_cols:
            return "'number'"
        return (
            "'unused'"
            if profile in numbers_only
            else f"IF(n_distinct <= {MAX_CATEGORIES}, 'category', 'unused')"
        )

    profile_exprs = [
        f"struct({literal(profile)} AS profile, CASE column_name "
        f"{' '.join(f'WHEN {literal(column)} THEN {role_expr(profile, column)}' for column in df.columns)} END AS role)"
        for profile in profiles
    ]
    roles_df = count_distinct_values(df).selectExpr(
        "*", f"inline(array({', '.join(profile_exprs)}))"
    )
    return roles_df.select("profile", "column_name", "n_distinct", "role")


def audit_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Report a left join's null keys, unmatched rows, fan-out and output size from key counts, without running it."""
    keys_df = left.selectExpr(
        f"{quoted(join_key)} AS key", "1L AS n", "0L AS matches"
    ).unionByName(
        right.selectExpr(
            f"{quoted(join_key)} AS key", "0L AS n", "1L AS matches"
        ).filter("key IS NOT NULL")
    )
    key_counts_df = keys_df.groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("matches").alias("matches")
    )
    metric_exprs = {
        "n_rows": "n",
        "n_null_key": "IF(key IS NULL, n, 0)",
        "n_unmatched": "IF(key IS NOT NULL AND matches = 0, n, 0)",
        "n_multiplied": "IF(matches > 1, n, 0)",
        "n_result": "n * greatest(matches, 1)",
    }
    return key_counts_df.selectExpr(
        *(f"nvl(sum({expr}), 0) AS {name}" for name, expr in metric_exprs.items())
    )

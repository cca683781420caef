"""Patient record deduplication and lookup by user-entered id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortline.functions.sql import quoted
from cohortline.operators.joins import lookup_join
from cohortline.presets import LINE_NO, PATIENT_ID


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str = LINE_NO
) -> DataFrame:
    """Keep the row with the lowest ``order_col`` (which must be unique) for each key. Null keys form one group."""
    return _row_per_key(df, keys, order_col, "min_by")


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str = LINE_NO
) -> DataFrame:
    """Keep the row with the highest ``order_col`` (which must be unique) for each key. Null keys form one group."""
    return _row_per_key(df, keys, order_col, "max_by")


def _row_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, agg_func: str
) -> DataFrame:
    # Aggregate each column separately rather than as a struct, so Spark can prune unused columns.
    agg_exprs = [
        f"{agg_func}({quoted(name)}, {quoted(order_col)}) AS {quoted(name)}"
        for name in df.columns
        if name not in keys
    ]
    return (
        df.groupBy(*keys)
        .agg(*map(expr, agg_exprs))
        .selectExpr(*map(quoted, df.columns))
    )


def look_up(
    lookups: DataFrame, patients: DataFrame, row_id_col: str = "lookup_id"
) -> DataFrame:
    """Join ``patients`` (one row per patient) to ``lookups`` on the user-entered ``patient_id``, adding ``found``.

    Ids are compared as exact strings, so '0123', '+123' and '123.0' do not match patient 123.
    """
    keyed_df = patients.selectExpr(
        f"string({PATIENT_ID}) AS patient_id",
        "true AS found",
        f"* EXCEPT ({PATIENT_ID})",
    )
    return lookup_join(lookups, keyed_df, ["patient_id"], row_id_col).fillna(
        {"found": False}
    )


def list_subjects(
    patients: DataFrame, limit: int, preferred: str | None = None
) -> DataFrame:
    """Return the ``limit`` lowest ids in ``patients`` (one row per patient) as strings, with a 1-based rank ``place``.

    If the boolean column ``preferred`` is true for any patient, only those patients are listed.
    """
    not_preferred = f"NOT {quoted(preferred)}" if preferred else "false"
    candidates_df = patients.dropna(subset=[PATIENT_ID]).selectExpr(
        f"{not_preferred} AS passed_over", f"{PATIENT_ID} AS id"
    )
    page_df = (
        candidates_df.orderBy("passed_over", "id")
        .limit(limit)
        .selectExpr("sort_array(collect_list(struct(*))) AS page")
    )
    selected_df = page_df.selectExpr(
        "posexplode(filter(page, _entry -> _entry.passed_over = page[0].passed_over))"
    )
    flag_exprs = [f"NOT col.passed_over AS {quoted(preferred)}"] if preferred else []
    return selected_df.selectExpr(
        "pos + 1 AS place", "string(col.id) AS patient_id", *flag_exprs
    )

"""Join-based one-hot encoding for vocabularies of any size. Strings match exactly and sort by code point."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from cohortline.execution import materialize
from cohortline.functions.sql import literal, lookup, quoted
from cohortline.operators.joins import lookup_join
from cohortline.operators.ranking import with_running_totals, with_range_buckets


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns to long format: the ``keep`` expressions, ``column_name`` and ``category``."""
    stack_args = ", ".join(
        f"{literal(name)}, string({quoted(name)})" for name in columns
    )
    return df.selectExpr(
        *keep, f"stack({len(columns)}, {stack_args}) AS (column_name, category)"
    )


def fit_vocabulary(training_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each non-null ``category`` per column in the training data."""
    non_null_df = unpivot_categories(training_df, columns).filter(
        "category IS NOT NULL"
    )
    return materialize(non_null_df.groupBy("column_name", "category").count())


def impute_categories(
    df: DataFrame, vocab_df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Apply ``unpivot_categories`` and impute nulls with the training mode, breaking ties by smallest value.

    ``width`` is the column's cardinality in the training data.
    """
    modes_df = vocab_df.groupBy("column_name").agg(
        expr("min_by(category, struct(-count, category)) AS mode"),
        expr("int(count(*)) AS width"),
    )
    # Safe to broadcast: there is one mode per column regardless of the row count.
    joined_df = unpivot_categories(df, columns, keep).join(
        broadcast(modes_df), "column_name", "left"
    )
    return joined_df.selectExpr(
        *keep,
        "column_name",
        "nvl(category, mode) AS category",
        "nvl(width, 0) AS width",
    )


def encode_categories(
    df: DataFrame, vocab_df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Apply ``impute_categories`` and add ``hot_index``: the 0-based index in the sorted vocabulary, null if unseen.

    The first ``keep`` column is the row ID, used to salt the join against skew from frequent categories.
    """
    bucketed_df = with_range_buckets(
        vocab_df.withColumn("entries", lit(1)), "category", like=vocab_df
    )
    ranked_df = with_running_totals(
        bucketed_df, ["column_name"], ["category"], ["entries"]
    )
    index_df = ranked_df.selectExpr(
        "column_name", "category", "int(running_entries - 1) AS hot_index"
    )
    imputed_df = impute_categories(df, vocab_df, columns, keep)
    encoded_df = lookup_join(imputed_df, index_df, ["column_name", "category"], keep[0])
    return encoded_df.select(*keep, "column_name", "category", "hot_index", "width")


def active_indicators(
    df: DataFrame, vocab_df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return the ``slot`` and ``feature`` name of each non-zero entry in the concatenated one-hot vectors."""
    cardinalities = dict(vocab_df.groupBy("column_name").count().collect())
    offsets = dict(
        zip(
            columns,
            accumulate((cardinalities.get(name, 0) for name in columns), initial=0),
        )
    )
    active_df = encode_categories(df, vocab_df, columns, keep).filter(
        "hot_index IS NOT NULL"
    )
    slot_expr = f"{lookup(offsets, 'column_name')} + hot_index"
    return active_df.selectExpr(
        *keep, f"{slot_expr} AS slot", "column_name || '=' || category AS feature"
    )

"""Joins that handle key skew on either side. Null keys never match.

Hot keys are salted where they are cheap to detect. By default, joins are also planned so that adaptive query
execution (AQE) can split any remaining skewed partitions on the left side.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr, lit

from cohortline.execution import run_concurrently, input_bytes, materialize
from cohortline.functions.sql import quoted

# Inputs smaller than this cannot overload a task, regardless of key skew.
SALTING_FROM_BYTES = 64 << 20
ROWS_PER_SLICE = 25_000
MAX_SALTED_KEYS = 10_000


@dataclass(frozen=True)
class Salt:
    """A table's hot keys and the number of salt buckets for each. Salting is a no-op if there are no hot keys."""

    keys: Sequence[str]
    column: str
    slices: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], salt_col: str = "_slice") -> "Salt":
        """Detect hot keys in a large table. Any key outside the top ``MAX_SALTED_KEYS`` has under 0.01% of the rows."""
        if input_bytes(df) < SALTING_FROM_BYTES:
            return cls(keys, salt_col)
        hot_keys_df = (
            df.dropna(subset=list(keys))
            .groupBy(*keys)
            .count()
            .filter(f"count > {ROWS_PER_SLICE}")
        )
        top_df = hot_keys_df.orderBy(desc("count"), *keys).limit(MAX_SALTED_KEYS)
        buckets_df = materialize(
            top_df.selectExpr(
                *map(quoted, keys), f"ceil(count / {ROWS_PER_SLICE}) AS _slices"
            )
        )
        return cls(keys, salt_col, None if buckets_df.isEmpty() else buckets_df)

    @property
    def join_keys(self) -> list[str]:
        """The keys for joining the salted side (``deal``) to the replicated side (``copy``)."""
        return [*self.keys] if self.slices is None else [*self.keys, self.column]

    def deal(self, df: DataFrame, row_id: str) -> DataFrame:
        """Hash each hot key's rows into salt buckets numbered from 1. All other rows go to bucket 0."""
        return self._with_slice(
            df, f"nvl(pmod(xxhash64({quoted(row_id)}), _slices) + 1, 0)"
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's rows across all of its salt buckets."""
        return self._with_slice(df, "explode(nvl(sequence(1L, _slices), array(0L)))")

    def copy_unique(self, df: DataFrame) -> DataFrame:
        """Apply ``copy`` to a table with unique keys. Grouping proves uniqueness, so Spark can prune an unused join."""
        if self.slices is None:
            return df
        aggs = [
            expr(f"max({quoted(name)}) AS {quoted(name)}")
            for name in df.columns
            if name not in self.keys
        ]
        return self.copy(df).groupBy(self.join_keys).agg(*aggs)

    def _with_slice(self, df: DataFrame, salt_expr: str) -> DataFrame:
        if self.slices is None:
            return df
        joined_df = df.join(broadcast(self.slices), list(self.keys), "left")
        return joined_df.selectExpr(
            *map(quoted, df.columns), f"{salt_expr} AS {self.column}"
        )


def left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffix: str = "_right",
    row_id: str | None = None,
    prepartitioned: bool = False,
) -> DataFrame:
    """Left join on ``keys``, appending ``suffix`` to conflicting right column names.

    Left rows with a null key are distributed across partitions by ``row_id``. With ``prepartitioned``, a right side
    that was just aggregated by ``keys`` is not reshuffled, but a hot key on the left can no longer be split.
    """
    output_names = {
        name: name + suffix if name in left.columns else name
        for name in right.columns
        if name not in keys
    }
    alias_exprs = [
        f"{quoted(name)} AS {quoted(new_name)}"
        for name, new_name in output_names.items()
    ]
    join_fn = _join_prepartitioned if prepartitioned else _splittable_join
    joined_df = join_fn(
        left, right.selectExpr(*map(quoted, keys), *alias_exprs), keys, "left", row_id
    )
    return joined_df.selectExpr(*map(quoted, [*left.columns, *output_names.values()]))


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    row_id: str,
    suffix: str = "_right",
    grouped: bool = False,
) -> DataFrame:
    """Run ``left_join`` against a lookup table with unique keys, salting the left side's hot keys by ``row_id``.

    Set ``grouped`` if the right side was just aggregated by ``keys``; its partitioning is reused unless salting applies.
    """
    salt = Salt.of(left, keys)
    prepartitioned = grouped and salt.slices is None
    joined_df = left_join(
        salt.deal(left, row_id),
        salt.copy_unique(right),
        salt.join_keys,
        suffix,
        row_id,
        prepartitioned,
    )
    return joined_df.drop(salt.column)


def fanout_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    row_id: str,
    suffix: str = "_right",
    left_id: str | None = None,
) -> DataFrame:
    """Run ``left_join``, salting the right side's hot keys by its ``row_id`` because AQE cannot split them.

    If ``left_id`` is given, the left side's hot and null keys are salted as well.
    """
    right_salt, left_salt = run_concurrently(
        left.sparkSession,
        lambda: Salt.of(right, keys, "_right_slice"),
        lambda: (
            Salt.of(left, keys, "_left_slice") if left_id else Salt(keys, "_left_slice")
        ),
    )
    left, right = left_salt.deal(left, left_id) if left_id else left, left_salt.copy(
        right
    )
    if right_salt.slices is None:
        return left_join(left, right, left_salt.join_keys, suffix, left_id).drop(
            left_salt.column
        )
    salted_df = right_salt.deal(right, row_id).withColumn("_matched", lit(True))
    joined_df = left_join(
        right_salt.copy(left),
        salted_df,
        [*left_salt.join_keys, right_salt.column],
        suffix,
        left_id,
    )
    # A hot key always matches in some bucket, so drop replicas in empty buckets rather than treat them as unmatched.
    return joined_df.filter(f"_matched OR {right_salt.column} = 0").drop(
        right_salt.column, left_salt.column, "_matched"
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the left rows that have a match, handling key skew on either side."""
    right_keys_df = right.selectExpr(*map(quoted, keys)).distinct()
    return _splittable_join(left, right_keys_df, keys, "left_semi").selectExpr(
        *map(quoted, left.columns)
    )


def _join_prepartitioned(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    row_id: str | None = None,
) -> DataFrame:
    """Join on the unmodified right keys to reuse that side's existing partitioning.

    Left rows with a null key are shuffled by a placeholder key, and the join condition prevents them from matching.
    """
    row_hash = F.hash(quoted(row_id)) if row_id else lit(None)
    right_keys = {key: f"_key{index}" for index, key in enumerate(keys)}
    conditions = []
    for key, right_key in right_keys.items():
        left_key = col(quoted(key))
        placeholder = row_hash.cast("string").try_cast(left.schema[key].dataType)
        conditions += [
            coalesce(left_key, placeholder) == col(right_key),
            left_key.isNotNull(),
        ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how)


def _splittable_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    row_id: str | None = None,
) -> DataFrame:
    """Build a join whose skewed partitions AQE can split.

    AQE does so only if both sides come directly from a shuffle and no downstream operator relies on the join's
    partitioning. These conditions fail when the right side was just aggregated by the same keys, or the result is
    aggregated by them next. Adding a derived join key forces dedicated shuffles for the join.
    """
    has_null_key = " OR ".join(f"{quoted(key)} IS NULL" for key in keys)
    null_key_salt = f"xxhash64({quoted(row_id)})" if row_id else "1L"
    left = left.selectExpr("*", f"IF({has_null_key}, {null_key_salt}, 0L) AS _keyless")
    # The right-side value is always zero, but the optimizer cannot constant-fold it, so it remains a join key.
    return left.join(
        right.selectExpr("*", f"xxhash64({quoted(keys[0])}) & 0 AS _keyless"),
        [*keys, "_keyless"],
        how,
    )

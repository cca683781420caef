"""Column operators: header normalization, alias resolution, cleaning, leakage filtering and feature alignment.

Names are resolved against the schema while the plan is built, so each operator is a single projection.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType

from cohortline.functions.cleaning import clean_number, finite, zero_if_infinite
from cohortline.functions.sql import literal, quoted
from cohortline.presets import LeakageProfile

HEADER_FORMS: dict[str, Callable[[str], str]] = {
    "trimmed": str.strip,
    "lowered": lambda header: header.strip().lower(),
    "snake_each": lambda header: header.strip().lower().replace(" ", "_"),
    "snake_runs": lambda header: "_".join(header.lower().split()),
}


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Fail fast with a ``ValueError`` listing any required columns missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"the {table_name} table has no column {', '.join(missing)}")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def normalize_headers(df: DataFrame, form: str) -> DataFrame:
    """Normalize column names using one of ``HEADER_FORMS``, keeping the leftmost column on a name collision."""
    names = [HEADER_FORMS[form](header) for header in df.columns]
    return drop_duplicate_columns(df if names == df.columns else df.toDF(*names))


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Deduplicate columns by name, keeping the leftmost. Values are not coalesced across duplicates."""
    names = df.columns
    first_index_by_name = {name: names.index(name) for name in names}
    if len(first_index_by_name) == len(names):
        return df
    positional_df = df.toDF(*(f"_c{index}" for index in range(len(names))))
    return positional_df.selectExpr(
        *(f"_c{index}" for index in first_index_by_name.values())
    ).toDF(*first_index_by_name)


def resolve_aliases(
    headers: Sequence[str],
    aliases: Mapping[str, Sequence[str]],
    form: str = "lowered",
    fuzzy: bool = False,
) -> dict[str, int | None]:
    """Map each canonical column to the index of its source header, or None if there is no match.

    Alias order takes precedence over column order. With ``fuzzy``, fall back to headers that contain an alias.
    """
    names = [HEADER_FORMS[form](header) for header in headers]

    def find_best_match(candidates: Sequence[str]) -> int | None:
        matches = [
            (alias != name, priority, index)
            for priority, alias in enumerate(candidates)
            for index, name in enumerate(names)
            if alias == name or (fuzzy and alias in name)
        ]
        return min(matches)[-1] if matches else None

    return {
        canonical: find_best_match(candidates)
        for canonical, candidates in aliases.items()
    }


def select_canonical_columns(
    df: DataFrame,
    aliases: Mapping[str, Sequence[str]],
    verbatim: Collection[str],
    form: str = "lowered",
    fuzzy: bool = False,
    always: Collection[str] = (),
) -> DataFrame:
    """Select the canonical columns, cleaning and converting those not in ``verbatim`` to doubles.

    A column with no matching header is omitted, or filled with nulls if it is listed in ``always``.
    """
    fields = df.schema.fields
    exprs = []
    for canonical, index in resolve_aliases(df.columns, aliases, form, fuzzy).items():
        if index is not None:
            expr = (
                f"_c{index}"
                if canonical in verbatim
                else _as_number(f"_c{index}", fields[index].dataType)
            )
        elif canonical in always:
            expr = "string(NULL)" if canonical in verbatim else "double(NULL)"
        else:
            continue
        exprs.append(f"{expr} AS {quoted(canonical)}")
    return df.toDF(*(f"_c{index}" for index in range(len(fields)))).selectExpr(*exprs)


def clean_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Convert ``columns`` to finite doubles or nulls, whether they hold raw strings or numeric values."""
    return df.selectExpr(
        *(
            (
                f"{_as_number(quoted(field.name), field.dataType)} AS {quoted(field.name)}"
                if field.name in columns
                else quoted(field.name)
            )
            for field in df.schema
        )
    )


def _as_number(expr: str, data_type: DataType) -> str:
    return (
        finite(expr)
        if isinstance(data_type, NumericType)
        else clean_number(f"string({expr})")
    )


def leakage_safe_columns(df: DataFrame, profile: LeakageProfile) -> list[str]:
    """Return the columns not flagged by the leakage profile, in schema order."""
    return [name for name in df.columns if not profile.leaks(name)]


def drop_leakage_columns(
    df: DataFrame, profile: LeakageProfile, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, followed by those not flagged by the leakage profile."""
    return df.selectExpr(
        *map(quoted, dict.fromkeys([*keep, *leakage_safe_columns(df, profile)]))
    )


def align_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep``, then ``features`` in order as doubles. Missing or non-numeric features are null."""
    numeric_cols = set(numeric_columns(df))
    exprs = [
        f"double({quoted(name) if name in numeric_cols else 'NULL'}) AS {quoted(name)}"
        for name in features
    ]
    return df.selectExpr(*map(quoted, keep), *exprs)


def impute_features(
    df: DataFrame,
    features: Sequence[str],
    medians: Mapping[str, float | None] | None = None,
) -> DataFrame:
    """Impute ``features`` with their medians, or with 0 if ``medians`` is None, then replace infinities with 0.

    A feature without a median keeps its nulls, so that the model's own fill value applies.
    """
    imputed_exprs = {}
    for name in features:
        fill_value = 0.0 if medians is None else medians.get(name)
        expr = f"nanvl(double({quoted(name)}), NULL)"
        imputed_exprs[name] = zero_if_infinite(
            expr if fill_value is None else f"nvl({expr}, {literal(fill_value)})"
        )
    return df.selectExpr(
        *(
            f"{imputed_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def filter_labelled_rows(df: DataFrame, label: str) -> DataFrame:
    """Cast the given label column to an integer named ``label``, and drop rows where the result is null."""
    require_columns(df, [label], "training")
    other_cols = [quoted(name) for name in df.columns if name not in (label, "label")]
    return df.selectExpr(
        *other_cols, f"try_cast({quoted(label)} AS INT) AS label"
    ).filter("label IS NOT NULL")


def union_with_source(sources: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union ``sources`` by column name, prepending a ``source_col`` column with each row's source name."""
    tagged_dfs = (
        df.selectExpr(f"{literal(name)} AS {quoted(source_col)}", "*")
        for name, df in sources.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)

"""Parsing of CSV files uploaded by other hospitals, stored as bytes in a table with one row per file.

Each file has its own encoding and header, so both are detected per row, and a single Spark plan handles any
number of file layouts. All functions also support streaming DataFrames.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cohortline.execution import repartition_if_small
from cohortline.functions import csv_text, headers
from cohortline.functions.cleaning import clean_number, null_if_missing
from cohortline.functions.sql import literal, literals
from cohortline.presets import (
    ALIASES_BY_KIND,
    PATIENT_ALIASES,
    STANDARD_PASSTHROUGH_COLUMNS,
)

Aliases = Mapping[str, Sequence[str]]


def decode_files(uploads: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with ``encoding``, ``text`` and the ``header`` array, which is null for an empty file."""
    decoded = repartition_if_small(uploads, "file_id").selectExpr(
        "* EXCEPT (file_bytes)",
        f"IF({csv_text.is_utf8('file_bytes')}, 'utf-8', 'latin-1') AS encoding",
        f"{csv_text.decoded('file_bytes')} AS text",
    )
    # The generator blocks predicate pushdown, which would decode the file again for each downstream filter.
    with_header = decoded.selectExpr(
        "*", f"explode(array({csv_text.first_record('text')})) AS _record"
    )
    return with_header.selectExpr(
        "* EXCEPT (_record)",
        f"IF(_record = '', NULL, {csv_text.split_cells('_record')}) AS header",
    )


def filter_headerless_files(files: DataFrame) -> DataFrame:
    """Return the decoded files that contain no records, not even a header."""
    return files.filter("header IS NULL").select(
        "file_id", "batch_id", "extract_kind", "file_name"
    )


def read_records(files: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per data record: ``keep_cols``, a 1-based ``record_no``, and ``cells`` sized to the header."""
    records = files.selectExpr(
        *keep_cols,
        "size(header) AS _width",
        f"posexplode({csv_text.records('text')}) AS (record_no, _record)",
    ).filter("record_no > 0")
    padded = f"slice(concat({csv_text.split_cells('_record')}, array_repeat('', _width)), 1, _width)"
    return records.selectExpr(
        *keep_cols,
        "bigint(record_no) AS record_no",
        f"transform({padded}, _text -> {null_if_missing('_text')}) AS cells",
    )


def resolve_column_positions(
    files: DataFrame, aliases: Aliases, snake_aliases: Aliases | None = None
) -> DataFrame:
    """Add a ``places`` struct with each canonical column's 1-based position in the header, or null if absent.

    ``aliases`` are matched case-insensitively against trimmed headers. For ``snake_aliases``, spaces are also
    treated as underscores.
    """
    normalized = files.selectExpr(
        "*",
        f"transform(header, _cell -> {headers.lowered('_cell')}) AS _lowered",
        f"transform(header, _cell -> {headers.snake_each('_cell')}) AS _snake",
    )
    position_exprs = [
        f"{headers.find_alias_position(header_col, f'array({literals(accepted)})')} AS {canonical}"
        for header_col, alias_map in (
            ("_lowered", aliases),
            ("_snake", snake_aliases or {}),
        )
        for canonical, accepted in alias_map.items()
    ]
    return normalized.selectExpr(
        "* EXCEPT (_lowered, _snake)", f"struct({', '.join(position_exprs)}) AS places"
    )


def to_canonical_records(
    resolved_files: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Map records to canonical columns using ``places``. Measures are cleaned and unresolved columns are null."""
    columns = []
    for name in resolved_files.schema["places"].dataType.names:
        cell = f"try_element_at(cells, places.{name})"
        columns.append(
            f"{cell if name in STANDARD_PASSTHROUGH_COLUMNS else clean_number(cell)} AS {name}"
        )
    return read_records(resolved_files, [*keep_cols, "places"]).selectExpr(
        *keep_cols, "record_no", *columns
    )


def header_forms(files: DataFrame) -> DataFrame:
    """Return the three normalized forms of each header cell; ``kept`` flags the first occurrence of each name."""
    cells = files.selectExpr(
        "file_id",
        f"transform(header, _cell -> {headers.snake_runs('_cell')}) AS _names",
        "header AS _cells",
    ).selectExpr(
        "file_id",
        "inline(transform(_names, (_name, _place) -> struct("
        "_place + 1 AS column_no, _cells[_place] AS header, _name AS snake_runs, "
        "array_position(_names, _name) = _place + 1 AS kept)))",
    )
    return cells.selectExpr(
        "file_id",
        "column_no",
        "header",
        f"{headers.trim_header('header')} AS trimmed",
        f"{headers.snake_each('header')} AS snake_each",
        "snake_runs",
        "kept",
    )


def build_column_mapping(files: DataFrame) -> DataFrame:
    """For each file with a header, map the canonical columns of its kind to source headers, or null if unmatched."""
    matches = _explode_matches(
        _match_aliases_by_kind(files, headers.lowered, fuzzy=False),
        ["file_id", "batch_id", "header"],
    )
    return matches.selectExpr(
        "file_id",
        "batch_id",
        "canonical",
        "exact AS column_no",
        "try_element_at(header, exact) AS header",
    )


def count_populated_cells(files: DataFrame) -> DataFrame:
    """Return the position and non-missing value count of each canonical column present in each file."""
    # Keep the header as record 0 so that a header-only file still reports its columns.
    records = _match_aliases_by_kind(files, headers.lowered, fuzzy=False).selectExpr(
        "file_id",
        "matches",
        f"posexplode({csv_text.records('text')}) AS (record_no, _record)",
    )
    cells = records.selectExpr(
        "file_id",
        "matches",
        f"IF(record_no > 0, {csv_text.split_cells('_record')}, NULL) AS cells",
    )
    return (
        _explode_matches(cells, ["file_id", "cells"])
        .filter("exact IS NOT NULL")
        .groupBy("file_id", "canonical", col("exact").alias("column_no"))
        .agg(
            expr(
                f"count({null_if_missing('try_element_at(cells, exact)')}) AS n_filled"
            )
        )
    )


def build_fuzzy_column_mapping(files: DataFrame) -> DataFrame:
    """Like ``build_column_mapping``, but fall back to a header containing an alias if there is no exact match."""
    return _explode_matches(
        _match_aliases_by_kind(files, headers.snake_runs, fuzzy=True),
        ["file_id", "names"],
    ).selectExpr(
        "file_id",
        "canonical",
        "nvl2(exact, 'exact', nvl2(partial, 'substring', 'none')) AS match_kind",
        "nvl(exact, partial) AS column_no",
        "try_element_at(names, nvl(exact, partial)) AS header",
    )


def _match_aliases_by_kind(
    files: DataFrame, normalize: Callable[[str], str], fuzzy: bool
) -> DataFrame:
    """Add the normalized header ``names``, and ``matches`` with one entry per canonical column of the file's kind."""
    when_clauses = " ".join(
        f"WHEN {literal(kind)} THEN {_to_sql_array(aliases)}"
        for kind, aliases in ALIASES_BY_KIND.items()
    )
    alias_lists = (
        f"CASE extract_kind {when_clauses} ELSE {_to_sql_array(PATIENT_ALIASES)} END"
    )
    fields = [
        "_list.canonical AS canonical",
        f"{headers.find_alias_position('names', '_list.aliases')} AS exact",
    ]
    if fuzzy:
        fields.append(
            f"{headers.find_substring_position('names', '_list.aliases')} AS partial"
        )
    return (
        files.filter("header IS NOT NULL")
        .selectExpr("*", f"transform(header, _cell -> {normalize('_cell')}) AS names")
        .selectExpr(
            "*",
            f"transform({alias_lists}, _list -> struct({', '.join(fields)})) AS matches",
        )
    )


def _to_sql_array(aliases: Aliases) -> str:
    entries = (
        f"struct({literal(name)} AS canonical, array({literals(aliases[name])}) AS aliases)"
        for name in aliases
    )
    return f"array({', '.join(entries)})"


def _explode_matches(matched: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    # With a non-outer inline, Spark would infer a filter on the array size that repeats all the header matching.
    return matched.selectExpr(*keep_cols, "inline_outer(matches)").filter(
        "canonical IS NOT NULL"
    )

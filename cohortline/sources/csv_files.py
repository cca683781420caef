"""Reader for CSV files with header rows, where encoding, columns and quoting may vary by file."""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from cohortline.functions import csv_text
from cohortline.functions.cleaning import null_if_missing
from cohortline.sources.filesystem import read_bytes

_INITIAL_READ_BYTES = 1 << 14

# Characters that Spark treats as glob syntax in a path unless escaped.
_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")
_HEADER_FIELD_PATTERN = re.compile(
    r'(?:"((?:[^"]++|"")*+)"?+)?+([^,\r\n]*+)(.?)', re.DOTALL
)


def read_csv(
    spark: SparkSession, path: str, extra_exprs: Sequence[str] = ()
) -> DataFrame:
    """Read a CSV file or directory with header rows as string columns, converting missing-value tokens to null.

    Each file is decoded as UTF-8 if fully valid, and otherwise entirely as Latin-1. Header names are preserved,
    including duplicates, and files are unioned by column name with missing columns set to null. A file is splittable
    unless a field contains a line break. ``extra_exprs`` are additional SQL expressions and may use ``_metadata``.
    """
    files_by_layout = _group_files_by_layout(spark, path)
    columns = list(
        dict.fromkeys(column for header, _, _ in files_by_layout for column in header)
    )
    dfs = []
    for (header, encoding, multiline), files in files_by_layout.items():
        raw_names = {column: f"_c{index}" for index, column in enumerate(header)}
        schema = ", ".join(f"{raw_name} STRING" for raw_name in raw_names.values())
        options = {
            "header": True,
            "escape": '"',
            "maxColumns": max(2 * len(header), 20_480),
        }
        column_exprs = [
            (
                null_if_missing(raw_names[column])
                if column in raw_names
                else "string(NULL)"
            )
            for column in columns
        ]
        df = spark.read.csv(
            files, schema, encoding=encoding, multiLine=multiline, **options
        )
        dfs.append(df.selectExpr(*column_exprs, *extra_exprs))
    df = reduce(
        DataFrame.union,
        dfs or [spark.read.text(path).selectExpr(*extra_exprs).limit(0)],
    )
    return df.toDF(*(name for name, _ in columns), *df.columns[len(columns) :])


def _group_files_by_layout(spark: SparkSession, path: str) -> dict[tuple, list[str]]:
    """Group file paths by (header, encoding, multiline), skipping files with no header."""
    lines = spark.read.text(path)
    line_flags = lines.selectExpr(
        "NOT is_valid_utf8(value) AS latin1",
        f"{csv_text.ends_in_quotes('value')} AS multiline",
    )
    flagged_files = (
        line_flags.filter("latin1 OR multiline")
        .groupBy(input_file_name())
        .agg(F.max("latin1"), F.max("multiline"))
    )
    flags_by_uri = {uri: flags for uri, *flags in flagged_files.collect()}
    files_by_layout = defaultdict(list)
    for uri in sorted(lines.inputFiles()):
        latin1, multiline = flags_by_uri.get(uri, (False, False))
        file_path = unquote(uri)
        encoding = "ISO-8859-1" if latin1 else "UTF-8"
        if header := _read_header(spark, file_path, encoding):
            files_by_layout[header, encoding, multiline].append(
                _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", file_path)
            )
    return files_by_layout


def _read_header(
    spark: SparkSession,
    file_path: str,
    encoding: str,
    n_bytes: int = _INITIAL_READ_BYTES,
) -> tuple:
    """Parse a file's header into (column name, occurrence number) pairs.

    Spark's CSV reader would rename duplicate columns and keep the byte order mark.
    """
    leading_bytes = read_bytes(spark, file_path, n_bytes)
    text = (
        leading_bytes.decode(encoding, "ignore")
        .removeprefix("\N{BYTE ORDER MARK}")
        .lstrip("\r\n")
    )
    header, name_counts = [], Counter()
    for field_match in _HEADER_FIELD_PATTERN.finditer(text):
        name = (field_match[1] or "").replace('""', '"') + field_match[2]
        name_counts[name] += 1
        header.append((name, name_counts[name]))
        if field_match[3] != ",":
            break
    if not field_match[3] and len(leading_bytes) == n_bytes:
        return _read_header(spark, file_path, encoding, 8 * n_bytes)
    return tuple(header) if text else ()

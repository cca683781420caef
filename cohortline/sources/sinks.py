"""Idempotent table writers. Each overwrites existing output, so an interrupted job can safely be rerun."""

from pyspark.sql import DataFrame


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet and read it back so that downstream steps don't recompute the input."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_json_lines(rows: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines, including null fields, and read the result back."""
    rows.write.mode("overwrite").json(path, ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path, mode="FAILFAST")


def write_csv(rows: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header row, preserving whitespace, quotes and line breaks within fields."""
    rows.write.mode("overwrite").csv(
        path,
        header=True,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )

"""Readers for extracts and stored tables."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortline.execution import materialize
from cohortline.operators.ranking import window_partition_expr
from cohortline.presets import LINE_NO
from cohortline.sources.csv_files import read_csv
from cohortline.sources.filesystem import exists

# System-written tables have fixed schemas. The three extracts vary by hospital, so their schemas come from the files.
SCHEMAS = {
    "site_uploads": (
        "file_id BIGINT, batch_id BIGINT, extract_kind STRING, file_name STRING, uploaded_at TIMESTAMP, "
        "file_bytes BINARY"
    ),
    "risk_requests": "request_id BIGINT, received_at TIMESTAMP, sent_at TIMESTAMP, model_name STRING, payload STRING",
    "curve_requests": "request_id BIGINT, received_at TIMESTAMP, sent_at TIMESTAMP, payload STRING",
    "curve_lookups": "lookup_id BIGINT, received_at TIMESTAMP, sent_at TIMESTAMP, patient_id STRING",
    "model_terms": (
        "term_id BIGINT, model_name STRING, feature STRING, category STRING, "
        "fill_value DOUBLE, center DOUBLE, spread DOUBLE, weight DOUBLE"
    ),
    "holdout_scores": "patient_identifier BIGINT, run_name STRING, fold INT, horizon_m INT, y INT, y_pred DOUBLE",
    "boosting_trials": "patient_identifier BIGINT, label_name STRING, fold INT, rounds INT, y INT, y_pred DOUBLE",
    "hazard_archive": (
        "curve_id BIGINT, patient_identifier BIGINT, model_name STRING, saved_at TIMESTAMP, "
        "months ARRAY<INT>, hazard ARRAY<DOUBLE>"
    ),
}

_ROW_POSITION_EXPRS = (
    "_metadata.file_path AS _file",
    "_metadata.file_block_start AS _split",
    "monotonically_increasing_id() AS _row",
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a data directory, using its fixed schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def create_report_table(
    spark: SparkSession, reports: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame with the given DDL ``schema`` from a small list of report rows."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(reports), to_arrow_schema(struct_type)), struct_type
    )


def is_parquet(path: str) -> bool:
    """Return whether the file or directory path has a ``.parquet`` extension."""
    return path.rstrip("/").endswith(".parquet")


def read_extract(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read an extract as Parquet if its path ends in ``.parquet``, otherwise as CSV with a header.

    CSV columns are strings unless ``types`` specifies a type. ``line_no`` is always the tiebreaker between
    records, so if the column is missing it is generated by numbering the records in file path order.
    """
    if is_parquet(path):
        df = spark.read.parquet(path)
        df = (
            df
            if LINE_NO in df.columns
            else _add_line_numbers(df.selectExpr("*", *_ROW_POSITION_EXPRS))
        )
    else:
        df = read_csv(spark, path, _ROW_POSITION_EXPRS)
        df = (
            df.drop(*df.columns[-len(_ROW_POSITION_EXPRS) :])
            if LINE_NO in df.columns
            else _add_line_numbers(df)
        )
    dtypes = dict(df.dtypes)
    target_types = {LINE_NO: "bigint", **(types or {})}
    casts = {
        name: col(name).cast(dtype)
        for name, dtype in target_types.items()
        if dtypes.get(name, dtype) != dtype
    }
    return df.withColumns(casts) if casts else df


def read_optional(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Like ``read_extract``, but return None if the path is not given or does not exist."""
    return read_extract(spark, path) if path and exists(spark, path) else None


def _add_line_numbers(df: DataFrame) -> DataFrame:
    """Replace the ``_ROW_POSITION_EXPRS`` columns with a 0-based line number, ordered by file path and position.

    Spark's row ids are consecutive within a file split. The rows are materialized to keep these ids stable.
    """
    columns = df.columns[: -len(_ROW_POSITION_EXPRS)]
    temp_cols = [f"_{i}" for i in range(len(columns))]
    materialized = materialize(df.toDF(*temp_cols, "file", "split", "row_id"))
    splits = materialized.groupBy("file", "split").agg(
        F.min("row_id").alias("first_id"), count("*").alias("n_rows")
    )
    running_total = f"sum(n_rows) OVER (PARTITION BY {window_partition_expr((), 'split')} ORDER BY file, split)"
    offsets = splits.selectExpr(
        "file", "split", f"{running_total} - n_rows - first_id AS shift"
    )
    # Safe to broadcast: there is one offset per input split, and the scan plan already holds a list of those splits.
    return (
        materialized.join(broadcast(offsets), ["file", "split"])
        .selectExpr("row_id + shift", *temp_cols)
        .toDF(LINE_NO, *columns)
    )

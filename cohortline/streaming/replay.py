"""Backfilling a streaming job from a stored table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortline.sources.filesystem import exists

REPLAY_BATCHES = 3


def replay_as_stream(
    spark: SparkSession,
    path: str,
    staging_dir: str,
    columns: Sequence[str] = ("*",),
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the selected ``columns`` of a Parquet table in approximately ``batches`` micro-batches.

    The file source reads whole files, so a table with too few is first split into smaller files in ``staging_dir``.
    An existing committed copy is reused, which lets an interrupted backfill resume.
    """
    df = spark.read.parquet(path).select(*columns)
    if len(df.inputFiles()) < batches:
        if not exists(spark, f"{staging_dir}/_SUCCESS"):
            rows_per_file = math.ceil(df.count() / batches)
            df.write.mode("overwrite").option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(staging_dir)
        path = staging_dir
    files_per_batch = max(
        1, len(spark.read.schema(df.schema).parquet(path).inputFiles()) // batches
    )
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )

"""Spark session setup and shared scratch directory helpers."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Mapping
from urllib.parse import urlparse

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

WIDE_TABLE_SETTINGS = {
    # The JVM does not JIT-compile methods above this size, which generated code for very wide tables can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Whole-stage codegen is disabled above this field count. Aggregating the wide plans exceeds the default of 100.
    "spark.sql.codegen.maxFields": "200",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **WIDE_TABLE_SETTINGS,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("cohortline").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only local sessions may omit the setting; they fall back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="cohortline-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if urlparse(shared_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_output_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for one run's output."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"

"""Materialize intermediate results on shared storage so that they survive executor loss.

All data goes into one per-application directory under ``spark.checkpoint.dir``, and only that
directory is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.filesystem import Folder

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Falls back to a temporary directory in local mode only."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    with _lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if cache_key not in _application_folders:
            _application_folders[cache_key] = Folder(
                spark, checkpoint_dir
            ).create_temporary("starloom")
    return f"{_application_folders[cache_key]}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet and read it back.

    This truncates the lineage and gives downstream joins actual size statistics instead of estimates.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)

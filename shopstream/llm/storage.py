"""Cutting lineage in storage that every executor can read."""

from __future__ import annotations

import tempfile
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _ensure_folder(spark: SparkSession) -> None:
    """Use the folder named by spark.checkpoint.dir; only a local session may go without it."""
    context = spark.sparkContext
    if context._jsc.sc().getCheckpointDir().isDefined():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="shopstream-")
    context.setCheckpointDir(folder)


@contextmanager
def short_shuffles(spark: SparkSession):
    """Within the block, a finished job's shuffle files go at once instead of when the driver collects garbage."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def settle(frame: DataFrame) -> DataFrame:
    """Compute `frame` once into the shared checkpoint folder and return a frame that reads it.

    A lost executor then costs a re-read, not a recomputation. Spark removes the files once
    the frame is unused if spark.cleaner.referenceTracking.cleanCheckpoints is on.
    """
    spark = frame.sparkSession
    _ensure_folder(spark)
    with short_shuffles(spark):
        return frame.select("*").checkpoint(eager=True)

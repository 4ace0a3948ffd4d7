"""Session settings the jobs are tuned for, and the shared scratch location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins at runtime
# (runtime broadcast only when a side is measured small, skew splitting for hot
# keys such as one very busy device), and all time arithmetic is done on
# explicit zones, so the session zone only affects how timestamps print.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "shopstream",
                  extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings.

    On a cluster pass no master and let spark-submit decide; set
    ``spark.checkpoint.dir`` to a shared folder there.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``; intermediate tables go below it.

    Only a local session may go without the setting; it gets a new folder of its own. On a
    cluster a machine-local folder would be lost with its executor, so there it is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if not path:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(tempfile.mkdtemp(prefix="shopstream-"))
        path = context.getCheckpointDir()
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Cuts lineage and lets several branches of a plan share one computation. Spark would take the size of the
    packed files for that of the rows and broadcast tables that take hundreds of megabytes in the driver's
    memory, so joins with the result are sort-merge joins.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).hint("merge")

"""Continuous log intake: stamp, archive, route and quarantine posts as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import DEFAULT_ZONE
from shopstream.operators.intake import split_intake, stamp_posts
from shopstream.sinks.tables import batch_path, write_archive, write_batch, write_topics
from shopstream.streaming.common import LOG_WATERMARK, event_time, start


def start_log_intake(posts: DataFrame, out: str, checkpoint: str, zone: str = DEFAULT_ZONE,
                     watermark: str = LOG_WATERMARK, trigger_seconds: float | None = 3.0,
                     substring_rule: bool = False):
    """Stream raw posts into ``out``: accepted/ (table), archive/ (text by day),
    topics/ (startup and event streams) and quarantine/.

    Redelivered rows are dropped by a de-duplication on log_offset bounded by
    the watermark, so its state stays bounded.
    """
    deduped = (posts.withColumn("event_time", event_time(F.col("received_ms")))
               .withWatermark("event_time", watermark)
               .dropDuplicatesWithinWatermark(["log_offset"])
               .drop("event_time"))

    def batch(df: DataFrame, batch_id: int) -> None:
        stamped = stamp_posts(df, zone, substring_rule).persist()
        ok, bad = split_intake(stamped)
        write_batch(ok, f"{out}/accepted", batch_id, "dt")
        write_archive(ok, batch_path(f"{out}/archive", batch_id))
        write_topics(ok.select(F.col("stamped").alias("value"), "topic"),
                     batch_path(f"{out}/topics", batch_id))
        write_batch(bad, f"{out}/quarantine", batch_id)
        stamped.unpersist()

    return start(deduped, batch, checkpoint, trigger_seconds, "log_intake")


def read_intake(spark: SparkSession, out: str) -> DataFrame:
    """Accepted posts, each log_offset once."""
    rows = spark.read.parquet(f"{out}/accepted")
    return (rows.dropDuplicates(["log_offset"])
            .select("log_offset", "topic", "stamped", F.col("dt").cast("string").alias("dt")))


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/quarantine").dropDuplicates(["log_offset"]).drop("batch_id")

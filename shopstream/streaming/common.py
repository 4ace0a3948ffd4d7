"""Stream sources, triggers and event-time helpers shared by the streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.sources.tables import APP_LOG_SCHEMA, DB_CHANGES_SCHEMA

LOG_WATERMARK = "7 hours"
FEED_WATERMARK = "2 hours"


def read_landing(spark: SparkSession, landing: str, schema, max_files: int | None = None) -> DataFrame:
    """Parquet files dropped into ``landing`` (sub-folders allowed), as a stream."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(int(max_files)))
    return r.option("recursiveFileLookup", "true").parquet(landing)


def log_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    return read_landing(spark, landing, APP_LOG_SCHEMA, max_files)


def change_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    return read_landing(spark, landing, DB_CHANGES_SCHEMA, max_files)


def event_time(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def start(df: DataFrame, batch_fn, checkpoint: str, trigger_seconds: float | None,
          name: str, output_mode: str = "append") -> StreamingQuery:
    """Start ``df`` into ``batch_fn(batch_df, batch_id)``.

    ``trigger_seconds`` None processes what is available and stops (a catch-up
    run); otherwise a micro-batch starts every that many seconds.
    """
    w = (df.writeStream.queryName(name).outputMode(output_mode)
         .option("checkpointLocation", checkpoint).foreachBatch(batch_fn))
    w = w.trigger(availableNow=True) if trigger_seconds is None else w.trigger(
        processingTime=f"{trigger_seconds} seconds")
    return w.start()

"""Continuous daily active devices.

A streaming aggregation keeps, per day window and device, the earliest startup
seen so far (``min`` over the ordering struct) and emits changed rows every
trigger (update mode). A later-arriving earlier startup simply produces a new,
smaller row. State of a day is dropped once the watermark passes the end of
the day, so state stays proportional to the devices active within the delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import DEFAULT_ZONE
from shopstream.operators.dau import DAU_COLUMNS, compact_dau_rows, earliest_key
from shopstream.operators.logs import startups
from shopstream.sinks.catalog import KeyedTable
from shopstream.streaming.common import LOG_WATERMARK, event_time, start


def first_startups_stream(posts: DataFrame, zone: str = DEFAULT_ZONE,
                          watermark: str = LOG_WATERMARK) -> DataFrame:
    """Streaming DAU rows (update mode)."""
    st = (startups(posts, zone).withColumn("event_time", event_time(F.col("ts")))
          .withWatermark("event_time", watermark))
    best = st.groupBy(F.window("event_time", "1 day"), "logDate", "mid").agg(
        F.min(earliest_key()).alias("b"))
    return best.select(*[F.col(c) if c in ("logDate", "mid") else F.col(f"b.{c}").alias(c)
                         for c in DAU_COLUMNS])


# DAU rows as stored, the day last because it partitions the table.
DAU_TABLE_COLUMNS = (", ".join(f"{c} {'bigint' if c == 'ts' else 'string'}" for c in DAU_COLUMNS if c != "logDate")
                     + ", logDate string")


def dau_table(name: str, fold_every: int = 50) -> KeyedTable:
    """The DAU table, keyed by day and device and partitioned by day."""
    return KeyedTable(name, DAU_TABLE_COLUMNS, compact_dau_rows, "logDate", fold_every)


def start_dau(posts: DataFrame, table: KeyedTable, checkpoint: str, zone: str = DEFAULT_ZONE,
              watermark: str = LOG_WATERMARK, trigger_seconds: float | None = 3.0):
    """Upsert first startups into the DAU table every trigger."""
    rows = first_startups_stream(posts, zone, watermark)
    return start(rows, table.merge, checkpoint, trigger_seconds, "dau", "update")


def compact_dau_table(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """Leave one clean row per day and device in the table's own files, day by day.

    Readers find the same rows before, meanwhile and after; a compacted table stays as it is.
    """
    table.fold(spark)
    return table.read(spark)

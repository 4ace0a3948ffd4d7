"""Continuous coupon alerts.

Each micro-batch adds its decoded events to an event table and advances the
watermark (the largest receive time seen minus the delay; each batch notes it
for the next one, so restarts resume it). Minutes whose windows the watermark has
now closed are evaluated with the batch operator over the events of those
minutes plus the five minutes before, and their alerts are merged into the alert
index. A late click inside the delay therefore still prevents an alert, and every
minute is evaluated exactly once. Days of events that no open window can reach
leave the event table, so a batch lists and reads no more as time goes on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions import json_text as J
from shopstream.functions.clock import day_of
from shopstream.operators.alerts import (
    ALERT_COLUMNS, ALERT_SLIDE_MS, MINUTE_MS, WINDOW_MS, coupon_alerts_from_events,
)
from shopstream.operators.logs import decode_posts
from shopstream.sinks.catalog import KeyedTable, create_table, drop_partitions, partitions_of, replace_partitions
from shopstream.streaming.common import start

LOG_DELAY_MS = 7 * 3600 * 1000


EVENT_COLUMNS = "log_offset bigint, mid string, uid string, eventId string, itemId string, ts bigint"
INDEX_COLUMNS = "id string, mid string, uids array<string>, itemIds array<string>, events array<string>, ts bigint"


def alert_index(database: str) -> KeyedTable:
    """The alert index, one row per device and minute."""
    return KeyedTable(f"{database}.coupon_alerts", INDEX_COLUMNS, lambda rows: rows.dropDuplicates(["id"]))


def _events(posts: DataFrame, batch: str) -> DataFrame:
    ev = decode_posts(posts, ("mid", "uid", "eventId", "itemId"), log_types=("event",)).where(J.present(F.col("mid")))
    return ev.select("log_offset", "mid", "uid", "eventId", "itemId", "ts", day_of(F.col("ts"), "UTC").alias("day"),
                     F.lit(batch).alias("batch"))


def start_coupon_alerts(posts: DataFrame, database: str, checkpoint: str, delay_ms: int = LOG_DELAY_MS,
                        slide_ms: int = ALERT_SLIDE_MS, trigger_seconds: float | None = 3.0):
    """Merge alerts (id = device and minute) into the alert index of ``database``."""
    spark, index = posts.sparkSession, alert_index(database)
    events, marks = f"{database}.alert_events", f"{database}.alert_marks"
    last_end = MINUTE_MS - slide_ms
    create_table(spark, events, f"{EVENT_COLUMNS}, day string, batch string", ["day", "batch"])
    create_table(spark, marks, "high bigint, batch string", ["batch"])

    def batch(df: DataFrame, batch_id: int) -> None:
        own, before = f"{batch_id:012}", f"{batch_id - 1:012}"
        replace_partitions(_events(df, own), events, ["day", "batch"], lambda values: values[1] == own)
        prior = spark.table(marks).where(F.col("batch") == before).agg(F.max("high")).first()[0]
        found = spark.table(events).where(F.col("batch") == own).agg(F.max("ts")).first()[0]
        high = max((h for h in (prior, found) if h is not None), default=None)
        # A replay of this batch needs the mark before it; older ones have no reader.
        replace_partitions(spark.createDataFrame([(high, own)], "high bigint, batch string"), marks, ["batch"],
                           lambda values: values[0] < before)
        if high is None:
            return
        m_hi = (high - delay_ms - last_end) // MINUTE_MS
        m_lo = None if prior is None else (prior - delay_ms - last_end) // MINUTE_MS + 1
        if m_lo is not None and m_lo > m_hi:
            return
        open_events = spark.table(events).where(F.col("ts") < (m_hi + 1) * MINUTE_MS)
        minute = F.floor(F.col("ts") / MINUTE_MS)
        closed = minute <= m_hi
        if m_lo is not None:
            first = m_lo * MINUTE_MS - WINDOW_MS
            day = _day(first)
            open_events = open_events.where((F.col("ts") >= first) & (F.col("day") >= day))
            closed &= minute >= m_lo
            drop_partitions(spark, events, ["day", "batch"], [v for v in partitions_of(spark, events) if v[0] < day])
        alerts = coupon_alerts_from_events(open_events.drop("day", "batch").dropDuplicates(["log_offset"]), slide_ms)
        index.merge(alerts.where(closed), batch_id)

    return start(posts, batch, checkpoint, trigger_seconds, "coupon_alerts")


def _day(ms: int) -> str:
    """The UTC day of epoch ms."""
    return (dt.date(1970, 1, 1) + dt.timedelta(milliseconds=ms)).isoformat()


def read_alerts(spark: SparkSession, database: str) -> DataFrame:
    """The alert index: one row per id."""
    return alert_index(database).read(spark).select(*ALERT_COLUMNS)

"""Decoding client log posts.

Redelivered rows repeat a whole row, so any row with a given ``log_offset``
stands for all of them. Client retries carry a new offset and count again.
The server receive time is the only trusted clock: any ``ts`` in a body is
ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream import DEFAULT_ZONE
from shopstream.functions import json_text as J
from shopstream.functions.clock import day_of, hour_of

STARTUP_FIELDS = ("mid", "uid", "appId", "area", "os", "channel", "logType", "version")
EVENT_FIELDS = ("mid", "uid", "appId", "area", "os", "logType", "eventId", "pageId",
                "nextPageId", "itemId")
LOG_TYPES = ("startup", "event")


def parse_posts(app_log: DataFrame) -> DataFrame:
    """Add ``v`` (the parsed body) and ``is_obj`` to raw posts.

    The body is parsed exactly once per row. The parse sits behind a one-row
    generator: otherwise Catalyst pushes each later predicate (logType, mid,
    ...) below the projection and repeats the parse inside every predicate,
    which costs several times the parse itself.
    """
    once = F.inline(F.array(F.struct(J.parse(F.col("body")).alias("v"))))
    return (app_log.select(*app_log.columns, once)
            .withColumn("is_obj", J.is_object(F.col("body"), F.col("v"))))


def decode_posts(app_log: DataFrame, fields, zone: str = DEFAULT_ZONE,
                 log_types=LOG_TYPES) -> DataFrame:
    """Object posts whose logType is one of ``log_types``, with ``fields`` as text.

    Adds ``ts`` (= received_ms), ``logDate`` and ``logHour`` in ``zone``.
    Duplicates are kept; callers drop them where counts depend on it.
    """
    parsed = parse_posts(app_log)
    log_type = J.text(F.col("v"), "logType")
    cols = [F.col("log_offset")]
    cols += [J.text(F.col("v"), f).alias(f) for f in fields]
    cols += [F.col("received_ms").alias("ts"),
             day_of(F.col("received_ms"), zone).alias("logDate"),
             hour_of(F.col("received_ms"), zone).alias("logHour")]
    return (parsed.where(F.col("is_obj") & log_type.isin(*log_types))
            .select(*cols))


def one_each(posts: DataFrame) -> DataFrame:
    """One row for each ``log_offset``.

    Few rows are copies, so they are dealt by offset at once: looking for copies in each input file first would
    sort nearly all rows twice, and the first time in tasks as large as the files.
    """
    return posts.repartition("log_offset").dropDuplicates(["log_offset"])


def startup_log_table(app_log: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every startup post, one row per log_offset, typed, with day and hour."""
    return one_each(decode_posts(app_log, STARTUP_FIELDS, zone, ("startup",)))


def event_log_table(app_log: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every event post, one row per log_offset, typed, with day and hour."""
    return one_each(decode_posts(app_log, EVENT_FIELDS, zone, ("event",)))


def device_logs(app_log: DataFrame, fields=("mid", "uid", "eventId"),
                zone: str = DEFAULT_ZONE) -> DataFrame:
    """Startup and event posts with a non-empty device id (duplicates kept)."""
    return (decode_posts(app_log, fields, zone, LOG_TYPES)
            .where(J.present(F.col("mid"))))


def startups(app_log: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Startup posts with a non-empty device id (duplicates kept)."""
    return (decode_posts(app_log, STARTUP_FIELDS, zone, ("startup",))
            .where(J.present(F.col("mid"))))


def events(app_log: DataFrame, zone: str = DEFAULT_ZONE, fields=EVENT_FIELDS) -> DataFrame:
    """Event posts with a non-empty device id, one row per log_offset."""
    return one_each(decode_posts(app_log, fields, zone, ("event",)).where(J.present(F.col("mid"))))

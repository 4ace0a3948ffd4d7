"""Daily active devices: each device's first startup of each day.

The earliest startup per (logDate, mid) is a plain aggregate: ``min`` over a
struct whose leading fields are the ordering (ts, then uid with nulls last, then
log_offset). Copies of a row are identical, so no separate de-duplication pass
is needed, and partial aggregation collapses a busy device's rows on the map
side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream import DEFAULT_ZONE
from shopstream.functions.clock import day_start, ms_bounds
from shopstream.operators.logs import startups

DAU_COLUMNS = ("logDate", "mid", "uid", "appId", "area", "os", "channel", "logType",
               "version", "ts", "logHour")
_CARRIED = ("appId", "area", "os", "channel", "logType", "version", "logHour", "logDate")


def earliest_key(prefix_cols=()) -> F.Column:
    """Struct ordering startups: smallest ts, then uid (nulls last), then log_offset."""
    return F.struct(*prefix_cols, F.col("ts"), F.col("uid").isNull().alias("uid_null"),
                    F.col("uid"), F.col("log_offset"),
                    *[F.col(c) for c in _CARRIED if c not in prefix_cols])


def first_startups(starts: DataFrame, keys=("logDate", "mid")) -> DataFrame:
    """One row per ``keys``: the earliest startup, in DAU table columns."""
    best = starts.groupBy(*keys).agg(F.min(earliest_key()).alias("b"))
    cols = []
    for c in DAU_COLUMNS:
        cols.append(F.col(c) if c in keys else F.col(f"b.{c}").alias(c))
    return best.select(*cols)


def daily_active_devices(app_log: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """First startup of each device on each day."""
    return first_startups(startups(app_log, zone))


def restrict_to_days(app_log: DataFrame, first_day: str, last_day: str, zone: str) -> DataFrame:
    """Raw posts received on days first..last in ``zone`` (prunes row groups by time)."""
    lo, hi = ms_bounds(first_day, last_day, zone)
    return app_log.where((F.col("received_ms") >= lo) & (F.col("received_ms") < hi))


def dau_for_days(app_log: DataFrame, first_day: str, last_day: str,
                 zone: str = DEFAULT_ZONE) -> DataFrame:
    """DAU rows with logDate from first_day to last_day, from the whole log.

    A day's rows only depend on posts received that day, so the scan is limited
    to that receive-time range before anything is parsed. The range holds
    exactly the posts whose logDate in ``zone`` lies from first_day to last_day,
    so no further day filter is needed.
    """
    return daily_active_devices(restrict_to_days(app_log, first_day, last_day, zone), zone)


def unseen_first_startups(app_log: DataFrame, cut_ms: int, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Incremental load: first startups at or after ``cut_ms`` of devices not yet
    counted that day by startups before it.

    Those are the day's first startups that lie at or after the cut, so the log is
    read once, from the start of the cut's day.
    """
    since = app_log.where(F.col("received_ms") >= day_start(cut_ms, zone))
    return daily_active_devices(since, zone).where(F.col("ts") >= cut_ms)


def first_ever_startups(app_log: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each device's earliest startup over the whole log."""
    return first_startups(startups(app_log, zone), keys=("mid",))


def compact_dau_rows(rows: DataFrame) -> DataFrame:
    """One row per (logDate, mid) from DAU rows written batch by batch.

    Replays and superseded rows collapse to the earliest startup.
    """
    ordered = F.struct(F.col("ts"), F.col("uid").isNull().alias("uid_null"), F.col("uid"),
                       *[F.col(c) for c in DAU_COLUMNS if c not in ("ts", "uid", "logDate", "mid")])
    best = rows.groupBy("logDate", "mid").agg(F.min(ordered).alias("b"))
    return best.select(*[F.col(c) if c in ("logDate", "mid") else F.col(f"b.{c}").alias(c)
                         for c in DAU_COLUMNS])

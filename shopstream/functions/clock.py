"""Day and hour of epoch milliseconds in a chosen zone."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_time(ms: Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` of an epoch-millisecond column, as TIMESTAMP_NTZ.

    Counted from the epoch in UTC, so the session's zone never enters.
    """
    seconds = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), ms.cast("decimal(18,0)") / 1000)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), epoch + seconds)


def day_of(ms: Column, zone: str) -> Column:
    """``yyyy-MM-dd`` of epoch ms in ``zone``."""
    return F.substring(local_time(ms, zone).cast("string"), 1, 10)


def hour_of(ms: Column, zone: str) -> Column:
    """Two-digit hour of epoch ms in ``zone``."""
    return F.substring(local_time(ms, zone).cast("string"), 12, 2)


def previous_day(day: str) -> str:
    """The calendar day before a ``yyyy-MM-dd`` day (2020-03-01 gives 2020-02-29)."""
    return (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()


def ms_bounds(first_day: str, last_day: str, zone: str) -> tuple[int, int]:
    """Epoch-ms half-open range [lo, hi) covering days first..last in ``zone``.

    Used as an extra predicate on the raw time column so Parquet row-group
    statistics can skip data outside the days a report asks for.
    """
    tz = ZoneInfo(zone)
    lo = dt.datetime.combine(dt.date.fromisoformat(first_day), dt.time(), tz)
    hi = dt.datetime.combine(dt.date.fromisoformat(last_day) + dt.timedelta(days=1), dt.time(), tz)
    return int(lo.timestamp() * 1000), int(hi.timestamp() * 1000)


def day_start(ms: int, zone: str) -> int:
    """Epoch ms at which the day of ``ms`` began in ``zone``."""
    day = dt.datetime.fromtimestamp(ms / 1000, ZoneInfo(zone)).date().isoformat()
    return ms_bounds(day, day, zone)[0]


def text_to_ms(text: Column) -> Column:
    """Epoch ms of ``yyyy-MM-dd HH:mm:ss`` text in UTC, NULL for other text; the session's zone never enters."""
    shape = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    since = F.when(shape, text).try_cast("timestamp_ntz") - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return since.cast("interval second").cast("bigint") * 1000

"""Activity reports over decoded logs and the daily active device table.

Distinct counts are left to Spark's two-phase distinct aggregation, which
shuffles on (group, value) rather than on the group alone, so one very busy
device does not land in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream import DEFAULT_ZONE
from shopstream.functions import json_text as J
from shopstream.operators.dau import first_ever_startups
from shopstream.operators.logs import device_logs, event_log_table, one_each

ATTRIBUTES = ("os", "area", "channel", "version")


def hourly_active_devices(app_log: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct devices that sent any startup or event in each hour."""
    logs = device_logs(app_log, ("mid",), zone)
    return (logs.groupBy("logDate", "logHour")
            .agg(F.count_distinct("mid").alias("devices")))


def approx_hourly_active_devices(app_log: DataFrame, zone: str = DEFAULT_ZONE,
                                 rsd: float = 0.01) -> DataFrame:
    """Hourly distinct devices from a HyperLogLog++ sketch (one pass, fixed memory)."""
    logs = device_logs(app_log, ("mid",), zone)
    return (logs.groupBy("logDate", "logHour")
            .agg(F.greatest(F.approx_count_distinct("mid", rsd), F.lit(1)).cast("long")
                 .alias("devices")))


def approx_dau(app_log: DataFrame, zone: str = DEFAULT_ZONE, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct starting devices per day."""
    from shopstream.operators.logs import startups
    return (startups(app_log, zone).groupBy("logDate")
            .agg(F.approx_count_distinct("mid", rsd).cast("long").alias("devices")))


def device_accounts_daily(app_log: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per device and day: accounts seen, logs sent, coupons taken and coupon accounts.

    Logs are first counted for each account, so that no account has to be told from others log by log.
    """
    logs = one_each(device_logs(app_log, ("mid", "uid", "eventId"), zone).select(
        "log_offset", "logDate", "mid", F.when(J.present(F.col("uid")), F.col("uid")).alias("account"),
        F.coalesce(F.col("eventId") == F.lit("coupon"), F.lit(False)).alias("coupon")))
    accounts = logs.groupBy("logDate", "mid", "account").agg(
        F.count(F.lit(1)).alias("logs"), F.count_if("coupon").alias("coupons"))
    return (accounts.groupBy("logDate", "mid")
            .agg(F.count("account").alias("accounts"),
                 F.sum("logs").alias("logs"),
                 F.sum("coupons").alias("coupon_events"),
                 F.count_if(F.col("account").isNotNull() & (F.col("coupons") > 0)).alias("coupon_accounts")))


def event_counts_hourly(app_log: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Events and distinct devices per day, hour and exact event type."""
    ev = event_log_table(app_log, zone)
    return (ev.groupBy("logDate", "logHour", "eventId")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("mid").alias("devices")))


def page_transitions(app_log: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Moves from page to next page per day, with distinct devices."""
    ev = event_log_table(app_log, zone)
    return (ev.where(F.col("pageId").isNotNull() & F.col("nextPageId").isNotNull())
            .groupBy("logDate", "pageId", "nextPageId")
            .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("mid").alias("devices")))


def _clicks(app_log: DataFrame, zone: str) -> DataFrame:
    ev = event_log_table(app_log, zone)
    return ev.where((F.col("eventId") == F.lit("clickItem")) & F.col("itemId").isNotNull())


def top_clicked_items(app_log: DataFrame, k: int = 10, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The ``k`` most clicked items of each day, ties by item id text.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so only k candidates per day and partition move.
    """
    counts = _clicks(app_log, zone).groupBy("logDate", "itemId").agg(
        F.count(F.lit(1)).alias("clicks"))
    w = Window.partitionBy("logDate").orderBy(F.col("clicks").desc(), F.col("itemId").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("logDate", F.col("rank").cast("int").alias("rank"), "itemId", "clicks"))


def approx_top_clicked_items(app_log: DataFrame, k: int = 10, zone: str = DEFAULT_ZONE,
                             max_tracked: int = 10_000) -> DataFrame:
    """Most clicked items per day from a frequent-items sketch.

    One pass over the clicks with memory bounded by ``max_tracked`` per day and
    partition; sketches merge across partitions.
    """
    clicks = _clicks(app_log, zone)
    top = clicks.groupBy("logDate").agg(
        F.expr(f"approx_top_k(itemId, {int(k)}, {int(max_tracked)})").alias("top"))
    return (top.select("logDate", F.posexplode("top").alias("pos", "item"))
            .select("logDate", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("item.item").alias("itemId"),
                    F.col("item.count").cast("long").alias("clicks")))


def dau_by_attribute(dau: DataFrame, attribute: str) -> DataFrame:
    """DAU rows per day and one attribute of the first startup."""
    if attribute not in ATTRIBUTES:
        raise ValueError(f"attribute must be one of {ATTRIBUTES}")
    return (dau.groupBy("logDate", F.col(attribute).alias("value"))
            .agg(F.count(F.lit(1)).alias("devices")))


def new_devices_by_channel(app_log: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """First-ever devices per day and the channel of their first startup."""
    first = first_ever_startups(app_log, zone)
    return (first.groupBy(F.col("logDate").alias("day"), "channel")
            .agg(F.count(F.lit(1)).alias("new_devices")))


def new_device_retention(dau: DataFrame, last_day: str, max_offset: int = 7) -> DataFrame:
    """For each cohort day, devices new that day and how many return k days later.

    ``last_day`` is the last logDate in the data; offsets past it are not reported.
    """
    keys = dau.select("logDate", "mid")
    cohort = keys.groupBy("mid").agg(F.min("logDate").alias("cohort_day"))
    sizes = cohort.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    back = (keys.join(cohort, "mid")
            .withColumn("day_offset", F.datediff(F.col("logDate"), F.col("cohort_day")))
            .where(F.col("day_offset").between(1, max_offset))
            .groupBy("cohort_day", "day_offset").agg(F.count(F.lit(1)).alias("retained")))
    grid = (sizes.withColumn("day_offset", F.explode(F.sequence(F.lit(1), F.lit(max_offset))))
            .where(F.date_add(F.col("cohort_day").cast("date"), F.col("day_offset"))
                   <= F.lit(last_day).cast("date")))
    return (grid.join(back, ["cohort_day", "day_offset"], "left")
            .select("cohort_day", F.col("day_offset").cast("int").alias("day_offset"),
                    "cohort_size", F.coalesce(F.col("retained"), F.lit(0)).cast("long")
                    .alias("retained")))

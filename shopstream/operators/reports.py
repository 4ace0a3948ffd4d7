"""Dashboard reports: daily totals, and hourly maps of a day against the day before.

Every report is a handful of aggregates; when several come from one table they
share one scan and one shuffle (conditional aggregates rather than one query
per figure).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.clock import previous_day

# Dashboard rows: id and display name of each total, in display order.
TOTALS = (
    (1, "dau", "新增日活"),
    (2, "new_mid", "新增设备"),
    (3, "order_amount", "新增交易额"),
)

MONEY = "decimal(18,2)"


def _money_text(c):
    """Plain decimal text with two digits after the point."""
    return F.coalesce(c, F.lit(0)).cast("decimal(38,2)").cast("string")


def dashboard_totals(dau: DataFrame, orders: DataFrame, day: str) -> DataFrame:
    """Three rows (pos, id, name, value) for ``day``: active devices, first-ever
    devices and order revenue, as text. Always three rows.

    ``dau`` is the daily active device table over the whole history (first-ever
    needs every earlier day); ``orders`` the accepted orders.
    """
    per_device = dau.groupBy("mid").agg(
        F.min("logDate").alias("first_day"),
        F.max(F.col("logDate") == F.lit(day)).alias("active"))
    devices = per_device.agg(
        F.count_if(F.col("active")).alias("dau"),
        F.count_if(F.col("first_day") == F.lit(day)).alias("new_mid"))
    revenue = (orders.where(F.col("create_date") == F.lit(day))
               .agg(F.sum("total_amount").alias("amount")))
    (p1, id1, n1), (p2, id2, n2), (p3, id3, n3) = TOTALS

    def row(pos, key, name, value):
        return F.struct(F.lit(pos).alias("pos"), F.lit(key).alias("id"), F.lit(name).alias("name"),
                        value.alias("value"))

    # Both device figures leave one aggregate as two rows, so the devices are read once.
    counted = devices.select(F.inline(F.array(row(p1, id1, n1, F.col("dau").cast("string")),
                                              row(p2, id2, n2, F.col("new_mid").cast("string")))))
    money = revenue.select(F.inline(F.array(row(p3, id3, n3, _money_text(F.col("amount"))))))
    return counted.unionByName(money)


def _hour_maps(rows: DataFrame, day_col: str, hour_col: str, value, day: str,
               value_type: str) -> DataFrame:
    """One row: maps hour -> value for ``day`` (today) and the day before."""
    yesterday = previous_day(day)
    per_hour = (rows.where(F.col(day_col).isin(day, yesterday))
                .groupBy(hour_col)
                .agg(F.sum(F.when(F.col(day_col) == day, value)).alias("t"),
                     F.sum(F.when(F.col(day_col) == yesterday, value)).alias("y")))

    def as_map(c):
        entries = F.collect_list(F.when(F.col(c).isNotNull(),
                                        F.struct(F.col(hour_col), F.col(c).cast(value_type))))
        return F.map_from_entries(F.array_sort(entries))

    return per_hour.agg(as_map("t").alias("today"), as_map("y").alias("yesterday"))


def dau_vs_yesterday(dau: DataFrame, day: str) -> DataFrame:
    """First startups per hour on ``day`` and on the day before."""
    return _hour_maps(dau, "logDate", "logHour", F.lit(1), day, "bigint")


def revenue_vs_yesterday(orders: DataFrame, day: str) -> DataFrame:
    """Order revenue per creation hour on ``day`` and on the day before."""
    return _hour_maps(orders, "create_date", "create_hour", F.col("total_amount"), day, "double")


def daily_totals(dau: DataFrame, orders: DataFrame) -> DataFrame:
    """The three dashboard totals for every day with startups or accepted orders.

    Each device's days are listed once; the first of them is the day it was new.
    """
    days = dau.groupBy("mid").agg(F.array_sort(F.collect_set("logDate")).alias("days"))
    active = (days.select(F.posexplode("days").alias("nth", "day"))
              .groupBy("day").agg(F.count(F.lit(1)).alias("dau"),
                                  F.count_if(F.col("nth") == 0).alias("new_devices")))
    money = orders.groupBy(F.col("create_date").alias("day")).agg(
        F.sum("total_amount").alias("order_amount"))
    zero = F.lit(0).cast("bigint")
    parts = (active.select("day", "dau", "new_devices", F.lit(None).cast(MONEY).alias("order_amount"))
             .unionByName(money.select("day", zero.alias("dau"), zero.alias("new_devices"),
                                       F.col("order_amount").cast(MONEY))))
    return (parts.groupBy("day")
            .agg(F.sum("dau").cast("bigint").alias("dau"),
                 F.sum("new_devices").cast("bigint").alias("new_devices"),
                 F.coalesce(F.sum("order_amount"), F.lit(0)).cast(MONEY).alias("order_amount")))


def revenue_by_province(orders: DataFrame) -> DataFrame:
    """Accepted orders and revenue per creation day and province."""
    return (orders.groupBy("create_date", "province_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_amount").cast(MONEY).alias("amount")))


def user_order_summary(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Per buying account: orders, spend, first and last order, level and gender."""
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast(MONEY).alias("amount"),
        F.min("create_time").alias("first_order"),
        F.max("create_time").alias("last_order"))
    u = users.select(F.col("id").cast("string").alias("u_id"), "user_level", "gender")
    return (per_user.join(u, per_user["user_id"] == u["u_id"], "left")
            .select("user_id", "orders", "amount", "first_order", "last_order",
                    "user_level", "gender"))


def order_amount_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per day.

    One sketch per day serves all three quantiles, so they are ordered.
    """
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy("create_date")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("create_date", "orders", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))

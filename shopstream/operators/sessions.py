"""App sessions, and the startups that orders are credited to.

Both look back in time along an account's or a device's logs: an event belongs to the last startup before it, an
order to the buyer's. One device may send a tenth of all logs, so no task sorts all rows of a key. Rows are sorted
within blocks of time; each block leaves one summary, and the few summaries of a key carry over what the
earlier blocks ended with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream import DEFAULT_ZONE
from shopstream.functions import json_text as J
from shopstream.functions.clock import day_of, text_to_ms
from shopstream.operators.logs import decode_posts, one_each, startup_log_table
from shopstream.session import materialize

IDLE_MS = 1_800_000
BLOCK_MS = 6 * 3_600_000

SESSION_COLUMNS = ("session_id", "mid", "uid", "logDate", "start_ms", "end_ms", "length_ms", "events", "event_counts")
STARTUP_COLUMNS = ("mid", "channel", "area", "os", "version")


def _carried(rows: DataFrame, keys: list[str], summary: Column, block: str = "blk") -> DataFrame:
    """Per key and block, the last non-null ``summary`` of the key's earlier blocks, as ``carried``."""
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("carried", F.last(summary, ignorenulls=True).over(before))


def session_logs(app_log: DataFrame, idle_ms: int = IDLE_MS, block_ms: int = BLOCK_MS) -> DataFrame:
    """Startups and events of non-empty devices with ``session_id``, the log_offset of their session's startup.

    A startup opens a session of its device and account. Events follow it until the next startup, or until one
    comes more than ``idle_ms`` after the log before it; from that one on they belong to no session.
    """
    logs = (one_each(decode_posts(app_log, ("mid", "uid", "logType", "eventId", "channel")).where(J.present(F.col("mid"))))
            .select("log_offset", "mid", F.coalesce("uid", F.lit("")).alias("uid"), "logType", "eventId", "channel", "ts",
                    F.floor(F.col("ts") / block_ms).alias("blk")))
    keys = ["mid", "uid"]
    order = Window.partitionBy(*keys, "blk").orderBy("ts", "log_offset")
    idle = F.col("ts") - F.lag("ts").over(order) > idle_ms
    # A mark says which session goes on from here: a startup's, or none.
    mark = (F.when(F.col("logType") == "startup", F.struct(F.col("log_offset").alias("session")))
            .when(idle, F.struct(F.lit(None).cast("long").alias("session"))))
    within = F.last("mark", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = logs.withColumn("mark", mark).withColumns({"within": within, "closes": F.lead("ts").over(order).isNull()})
    # Both the blocks and their rows are read from here, so that logs are decoded and sorted once.
    marked = materialize(marked.select(
        "log_offset", *keys, "blk", "ts", "logType", "eventId", "channel", "closes",
        F.col("within").isNull().alias("heads"), F.col("within.session").alias("session")), "session-logs")
    blocks = marked.groupBy(*keys, "blk").agg(
        F.min("ts").alias("begin"), F.max("ts").alias("end"), F.bool_or("heads").alias("headed"),
        F.bool_or(F.col("closes") & ~F.col("heads")).alias("marks"), F.max(F.when(F.col("closes"), F.col("session"))).alias("last"))
    blocks = blocks.withColumn("left", F.when(F.col("marks"), F.struct(F.col("last").alias("session"))))
    by_key = Window.partitionBy(*keys).orderBy("blk")
    late = F.col("headed") & (F.col("begin") - F.lag("end").over(by_key) > idle_ms)
    nothing = F.struct(F.lit(None).cast("long").alias("session"))
    blocks = blocks.withColumn("late", F.coalesce(late, F.lit(False)))
    carried = _carried(blocks, keys, F.coalesce("left", F.when(F.col("late"), nothing)))
    going_on = (carried.where(F.col("headed") & ~F.col("late") & F.col("carried.session").isNotNull())
                .select(*keys, "blk", F.col("carried.session").alias("session")))
    found = marked.where(F.col("session").isNotNull()).unionByName(
        marked.where("heads").drop("session").join(going_on, [*keys, "blk"]))
    return (found.withColumnRenamed("session", "session_id")
            .select("session_id", "log_offset", "mid", F.nullif("uid", F.lit("")).alias("uid"), "logType", "eventId",
                    "channel", "ts"))


def device_sessions(app_log: DataFrame, zone: str = DEFAULT_ZONE, idle_ms: int = IDLE_MS,
                    block_ms: int = BLOCK_MS) -> DataFrame:
    """One row per startup: its session's start, end, length and events, counted by type."""
    counted = session_logs(app_log, idle_ms, block_ms).groupBy("session_id", "eventId").agg(
        F.first("mid").alias("mid"), F.first("uid").alias("uid"), F.min("ts").alias("begin"), F.max("ts").alias("end"),
        F.count_if(F.col("logType") == "event").alias("n"))
    types = F.collect_list(F.when(F.col("eventId").isNotNull() & (F.col("n") > 0), F.struct("eventId", "n")))
    return (counted.groupBy("session_id")
            .agg(F.first("mid").alias("mid"), F.first("uid").alias("uid"), F.min("begin").alias("start_ms"),
                 F.max("end").alias("end_ms"), F.sum("n").alias("events"), F.map_from_entries(types).alias("event_counts"))
            .withColumns({"logDate": day_of(F.col("start_ms"), zone), "length_ms": F.col("end_ms") - F.col("start_ms")})
            .select(*SESSION_COLUMNS))


def order_attribution(orders: DataFrame, app_log: DataFrame, block_ms: int = BLOCK_MS) -> DataFrame:
    """Each accepted order with the buyer's last startup up to its creation (ties: the largest log_offset).

    Orders without such a startup keep their row.
    """
    starts = (startup_log_table(app_log).where(J.present(F.col("uid")))
              .select(F.col("uid").alias("account"), F.col("ts").alias("at"),
                      F.struct(F.col("ts").alias("startup_ms"), F.col("log_offset").alias("startup_offset"),
                               *STARTUP_COLUMNS).alias("startup")))
    starts = materialize(starts, "account-startups")
    bought = orders.select(F.col("user_id").alias("account"), text_to_ms(F.col("create_time")).alias("at"),
                           F.struct(F.col("id").alias("order_id"), "user_id", "create_time", "total_amount").alias("order"))
    rows = starts.unionByName(bought, allowMissingColumns=True).withColumn("blk", F.floor(F.col("at") / block_ms))
    # At the same time, startups come first, so an order still meets the latest of them.
    order = Window.partitionBy("account", "blk").orderBy("at", F.col("order").isNotNull(), "startup.startup_offset")
    rows = rows.withColumn("met", F.last("startup", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    blocks = rows.groupBy("account", "blk").agg(F.max("startup").alias("left"))
    earlier = _carried(blocks, ["account"], F.col("left")).select("account", "blk", "carried")
    found = (rows.where(F.col("order").isNotNull()).join(earlier, ["account", "blk"], "left")
             .withColumn("startup", F.coalesce("met", "carried")))
    return found.select("order.*", "startup.startup_offset", "startup.startup_ms",
                        *[f"startup.{c}" for c in STARTUP_COLUMNS])


def conversion_funnel(app_log: DataFrame, orders: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per day and install channel, the sessions that click an item, then fill the cart, then order."""
    steps = (F.col("logType") == "startup") | F.col("eventId").isin("clickItem", "addCart")
    logs = materialize(session_logs(app_log).where(steps).select(
        "session_id", "ts", "log_offset", "eventId", F.when(F.col("logType") == "startup", F.col("channel")).alias("channel")),
        "session-steps")
    at = F.struct("ts", "log_offset")
    sessions = logs.groupBy("session_id").agg(
        F.min("ts").alias("start_ms"), F.max("channel").alias("channel"),
        F.min(F.when(F.col("eventId") == "clickItem", at)).alias("click"))
    carts = logs.where(F.col("eventId") == "addCart").select("session_id", at.alias("cart"))
    filled = (carts.join(sessions.select("session_id", "click"), "session_id").where(F.col("cart") > F.col("click"))
              .groupBy("session_id").agg(F.min("cart.ts").alias("cart_ms")))
    credited = (order_attribution(orders, app_log).where(F.col("startup_offset").isNotNull())
                .groupBy(F.col("startup_offset").alias("session_id"))
                .agg(F.max(text_to_ms(F.col("create_time"))).alias("order_ms")))
    steps = sessions.join(filled, "session_id", "left").join(credited, "session_id", "left")
    bought = F.floor(F.col("order_ms") / 1000) >= F.floor(F.col("cart_ms") / 1000)
    return (steps.groupBy(day_of(F.col("start_ms"), zone).alias("logDate"), "channel")
            .agg(F.count(F.lit(1)).alias("sessions"), F.count("click").alias("clicked"), F.count("cart_ms").alias("carted"),
                 F.count_if(bought).alias("ordered")))

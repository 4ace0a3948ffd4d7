"""Continuous sale detail: a stream-stream interval join of orders and lines.

Both sides come from the change feed. An order waits for its lines, and a line
for its order, up to 30 minutes of arrival time each way plus the watermark
delay; Spark's join state drops rows once the watermark makes a match
impossible. Each micro-batch of joined pairs is joined to the user table as it
is at that moment (re-read per batch) and appended to the sale table.

An order or line may be inserted again, later than any pair can form. A second,
narrow stream therefore notes every version of both, and a stored pair counts
only while it joins the latest version of its order with that of its line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.orders import amount, reject_reason
from shopstream.functions.people import age_in_years
from shopstream.operators.cdc import row_changes
from shopstream.operators.sales import JOIN_BOUND_MS, SALE_COLUMNS
from shopstream.sinks.tables import read_table, write_batch
from shopstream.streaming.common import FEED_WATERMARK, event_time, start


def paired_lines_stream(changes: DataFrame, watermark: str = FEED_WATERMARK,
                        bound_ms: int = JOIN_BOUND_MS) -> DataFrame:
    rows = row_changes(changes, ["order_info", "order_detail"], ("INSERT",))
    orders = (rows.where(F.col("table_name") == "order_info")
              .select(F.col("m")["id"].alias("o_id"), F.col("change_id").alias("o_change"),
                      F.col("pos").cast("int").alias("o_pos"),
                      event_time(F.col("exec_ms")).alias("o_arrival"),
                      F.col("m")["order_status"].alias("order_status"),
                      F.col("m")["create_time"].alias("create_time"),
                      F.col("m")["user_id"].alias("user_id"),
                      F.substring(F.col("m")["create_time"], 1, 10).alias("create_date"),
                      reject_reason(F.col("m")).alias("reason"))
              .withWatermark("o_arrival", watermark)
              .dropDuplicatesWithinWatermark(["o_change", "o_pos"]))
    lines = (rows.where(F.col("table_name") == "order_detail")
             .select(F.col("m")["id"].alias("order_detail_id"), F.col("m")["order_id"].alias("order_id"),
                     F.col("m")["sku_id"].alias("sku_id"), F.col("m")["sku_name"].alias("sku_name"),
                     F.col("m")["order_price"].alias("order_price"),
                     F.col("change_id").alias("d_change"), F.col("pos").cast("int").alias("d_pos"),
                     event_time(F.col("exec_ms")).alias("d_arrival"))
             .where(F.col("order_detail_id").isNotNull() & (F.col("order_detail_id") != ""))
             .withWatermark("d_arrival", watermark)
             .dropDuplicatesWithinWatermark(["d_change", "d_pos"]))
    bound = F.expr(f"INTERVAL {bound_ms // 1000} SECONDS")
    cond = ((lines["order_id"] == orders["o_id"])
            & (lines["d_arrival"] >= orders["o_arrival"] - bound)
            & (lines["d_arrival"] <= orders["o_arrival"] + bound))
    return lines.join(orders, cond, "inner")


# Sale rows as stored, with the feed positions of the joined line and order.
SALE_SCHEMA = """order_detail_id string, order_id string, order_status string, create_time string,
    user_id string, sku_id string, user_gender string, user_age int, user_level string,
    sku_price decimal(16,2), sku_name string, reason string, d_change bigint, d_pos int,
    o_change bigint, o_pos int, dt string"""
VERSION_SCHEMA = "table_name string, id string, change_id bigint, pos int"


def versions(changes: DataFrame) -> DataFrame:
    """Which feed position inserted which order or line."""
    rows = row_changes(changes, ["order_info", "order_detail"], ("INSERT",))
    return rows.select("table_name", F.col("m")["id"].alias("id"), "change_id", F.col("pos").cast("int"))


def start_sale_detail(changes: DataFrame, load_users, out: str, checkpoint: str,
                      watermark: str = FEED_WATERMARK, trigger_seconds: float | None = 5.0):
    """Append sale rows and versions below ``out``; returns both queries.

    ``load_users()`` returns the current user table.
    """
    pairs = paired_lines_stream(changes, watermark)

    def batch(df: DataFrame, batch_id: int) -> None:
        users = load_users().select(F.col("id").cast("string").alias("u_id"),
                                    F.col("gender").alias("user_gender"), "user_level", "birthday")
        j = df.join(users, df["user_id"] == users["u_id"], "inner")
        rows = j.select(
            "order_detail_id", F.col("o_id").alias("order_id"), "order_status", "create_time",
            "user_id", "sku_id", "user_gender",
            # Rejected orders are dropped by the reader; their dates may be malformed.
            age_in_years(F.col("birthday"), F.col("create_date").try_cast("date")).alias("user_age"),
            "user_level", amount(F.col("order_price")).alias("sku_price"), "sku_name",
            F.col("create_date").alias("dt"), "reason", "d_change", "d_pos", "o_change", "o_pos")
        write_batch(rows, f"{out}/sales", batch_id, "dt")

    def note(df: DataFrame, batch_id: int) -> None:
        write_batch(versions(df), f"{out}/versions", batch_id)

    return (start(pairs, batch, f"{checkpoint}/sales", trigger_seconds, "sale_detail"),
            start(changes, note, f"{checkpoint}/versions", trigger_seconds, "sale_versions"))


def read_sales(spark: SparkSession, out: str) -> DataFrame:
    """Sale rows whose line and order are the latest versions, when the order passed the checks."""
    noted = read_table(spark, f"{out}/versions", VERSION_SCHEMA)
    latest = noted.groupBy("table_name", "id").agg(F.max(F.struct("change_id", "pos")).alias("at"))

    def latest_of(table: str, key: str, prefix: str) -> DataFrame:
        return latest.where(F.col("table_name") == table).select(
            F.col("id").alias(key), F.col("at.change_id").alias(f"{prefix}_change"),
            F.col("at.pos").alias(f"{prefix}_pos"))

    rows = read_table(spark, f"{out}/sales", SALE_SCHEMA).where(F.col("reason").isNull())
    return (rows.join(latest_of("order_detail", "order_detail_id", "d"),
                      ["order_detail_id", "d_change", "d_pos"], "left_semi")
            .join(latest_of("order_info", "order_id", "o"), ["order_id", "o_change", "o_pos"], "left_semi")
            .dropDuplicates(["order_detail_id"]).select(*SALE_COLUMNS))

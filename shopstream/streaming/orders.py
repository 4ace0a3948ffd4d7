"""Continuous change capture and order ingestion from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions import json_text as J
from shopstream.functions.orders import mask_name, mask_phone, reject_reason
from shopstream.operators.cdc import (
    DEFAULT_TOPICS, ORDER_FIELDS, SOURCE_DB, accepted_from_kept, mask_orders, order_capture,
    row_changes,
)
from shopstream.sinks.tables import read_table, write_batch
from shopstream.streaming.common import FEED_WATERMARK, event_time, start


def dedup_entries(changes: DataFrame, watermark: str = FEED_WATERMARK) -> DataFrame:
    """Drop redelivered feed entries (same change_id) within the watermark."""
    return (changes.withColumn("event_time", event_time(F.col("exec_ms")))
            .withWatermark("event_time", watermark)
            .dropDuplicatesWithinWatermark(["change_id"]))


def start_order_capture(changes: DataFrame, out: str, checkpoint: str, topics: dict | None = None,
                        watermark: str = FEED_WATERMARK, trigger_seconds: float | None = 3.0):
    """Publish each inserted order and order line once, by topic."""
    topics = topics or DEFAULT_TOPICS

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(order_capture(df, topics), out, batch_id, "topic")

    return start(dedup_entries(changes, watermark), batch, checkpoint, trigger_seconds,
                 "order_capture")


def read_capture(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.parquet(out)
    return (rows.dropDuplicates(["change_id", "pos"])
            .select("change_id", "pos", "topic", "exec_ms", "value"))


# Versions of orders as stored: text columns, names and phones masked.
VERSION_SCHEMA = (", ".join(f"{f} string" for f in ORDER_FIELDS)
                  + ", change_id bigint, pos int, exec_ms bigint, reason string")
REJECT_SCHEMA = "change_id bigint, pos int, id string, reason string, value string"


def order_insert_rows(df: DataFrame, db_name: str = SOURCE_DB) -> DataFrame:
    """Each inserted order map with its check result and position in the feed."""
    rows = row_changes(df, ["order_info"], ("INSERT",), db_name)
    return rows.select(*[F.col("m")[f].alias(f) for f in ORDER_FIELDS], "change_id",
                       F.col("pos").cast("int"), "exec_ms", reject_reason(F.col("m")).alias("reason"),
                       F.to_json("m").alias("value"))


def start_order_ingest(changes: DataFrame, out: str, checkpoint: str,
                       watermark: str = FEED_WATERMARK, trigger_seconds: float | None = 3.0):
    """Stream checked order inserts; :func:`read_orders` and :func:`read_rejects` read them.

    ``out/orders`` holds every version of every order with name and phone masked, by creation
    day; a rejected version stays there because it replaces an earlier valid one. Only
    ``out/rejects``, the quarantine, holds rows as they came, so it needs tighter access.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = order_insert_rows(df)
        masked = rows.withColumns({"consignee": mask_name(F.col("consignee")),
                                   "consignee_tel": mask_phone(F.col("consignee_tel")),
                                   "day": F.when(F.col("reason").isNull(), F.substring("create_time", 1, 10))})
        write_batch(masked.drop("value"), f"{out}/orders", batch_id, "day")
        rejects = rows.where(F.col("reason").isNotNull())
        write_batch(rejects.select("change_id", "pos", "id", "reason", "value"), f"{out}/rejects", batch_id)

    return start(dedup_entries(changes, watermark), batch, checkpoint, trigger_seconds,
                 "order_ingest")


def _latest(spark: SparkSession, out: str) -> DataFrame:
    """The latest version of each order that has an id."""
    rows = read_table(spark, f"{out}/orders", VERSION_SCHEMA).drop("batch_id", "day")
    keyed = rows.where(J.present(F.col("id")))
    best = keyed.groupBy("id").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "id"]),
                                            F.struct("change_id", "pos")).alias("b"))
    return best.select("id", "b.*")


def read_orders(spark: SparkSession, out: str) -> DataFrame:
    """The order table (masked): per id the greatest change, when it passes the checks."""
    return mask_orders(accepted_from_kept(_latest(spark, out).where(F.col("reason").isNull())))


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    """The quarantine: rejected latest inserts and inserts without an id."""
    rows = (read_table(spark, f"{out}/rejects", REJECT_SCHEMA).drop("batch_id")
            .dropDuplicates(["change_id", "pos"]))
    current = _latest(spark, out).where(F.col("reason").isNotNull()).select("id", "change_id", "pos")
    return (rows.where(J.present(F.col("id"))).join(current, ["id", "change_id", "pos"], "left_semi")
            .unionByName(rows.where(~J.present(F.col("id"))))
            .select("change_id", "pos", "id", "reason", "value"))

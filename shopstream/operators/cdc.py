"""The database change feed: capture, order validation and order state.

A feed entry carries one column->text map per changed row. Redelivered entries
repeat the whole row, so (change_id, position in row_data) identifies a row
change; the per-key "greatest change wins" aggregates below are unaffected by
copies, which spares a separate de-duplication shuffle of the wide entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import json_text as J
from shopstream.functions.orders import amount, mask_name, mask_phone, reject_reason

SOURCE_DB = "shopdb"

# Default mapping of captured tables to stream topics.
DEFAULT_TOPICS = {"order_info": "order", "order_detail": "order_detail"}

# Columns of an order row, in table order.
ORDER_FIELDS = ("id", "province_id", "consignee", "order_comment", "consignee_tel",
                "order_status", "payment_way", "user_id", "img_url", "total_amount",
                "expire_time", "delivery_address", "create_time", "operate_time",
                "tracking_no", "parent_order_id", "out_trade_no", "trade_body")

# Columns of an order line.
LINE_FIELDS = ("id", "order_id", "sku_name", "sku_id", "order_price", "img_url", "sku_num")

# Columns kept in the merged order state.
STATE_FIELDS = ("id", "user_id", "order_status", "payment_way", "total_amount",
                "create_time", "operate_time", "tracking_no")


def row_changes(db_changes: DataFrame, tables, event_types=("INSERT",),
                db_name: str = SOURCE_DB) -> DataFrame:
    """One row per changed row: change_id, exec_ms, table_name, event_type,
    pos (0-based in row_data) and the map ``m``. Copies are kept."""
    entries = db_changes.where(
        (F.col("db_name") == db_name) & (F.col("entry_type") == "ROWDATA")
        & F.col("table_name").isin(*tables) & F.col("event_type").isin(*event_types)
        & (F.size("row_data") > 0))
    return entries.select("change_id", "exec_ms", "table_name", "event_type",
                          F.posexplode("row_data").alias("pos", "m"))


def order_capture(db_changes: DataFrame, topics: dict | None = None,
                  db_name: str = SOURCE_DB) -> DataFrame:
    """One JSON message per inserted row of the captured tables, with its topic."""
    topics = topics or DEFAULT_TOPICS
    rows = row_changes(db_changes, list(topics), ("INSERT",), db_name)
    topic = None
    for table, name in topics.items():
        cond = F.col("table_name") == table
        topic = F.when(cond, F.lit(name)) if topic is None else topic.when(cond, F.lit(name))
    return (rows.select("change_id", F.col("pos").cast("int").alias("pos"), topic.alias("topic"),
                        "exec_ms", F.to_json("m").alias("value"))
            .dropDuplicates(["change_id", "pos"]))


def latest_inserts(db_changes: DataFrame, table: str, fields,
                   db_name: str = SOURCE_DB) -> DataFrame:
    """Inserted rows of ``table`` with a non-empty id, one per id, the one with the
    greatest (change_id, pos). Columns: fields as text, change_id, pos, exec_ms, m."""
    rows = row_changes(db_changes, [table], ("INSERT",), db_name)
    keyed = rows.where(J.present(F.col("m")["id"]))
    order = F.struct("change_id", "pos")
    best = keyed.groupBy(F.col("m")["id"].alias("kid")).agg(
        F.max_by(F.struct("change_id", "pos", "exec_ms", "m"), order).alias("b"))
    return best.select(*[F.col("b.m")[f].alias(f) for f in fields],
                       F.col("b.change_id").alias("change_id"), F.col("b.pos").alias("pos"),
                       F.col("b.exec_ms").alias("exec_ms"), F.col("b.m").alias("m"))


def checked_orders(db_changes: DataFrame, db_name: str = SOURCE_DB) -> DataFrame:
    """Kept order inserts with ``reason`` (NULL when the order is valid)."""
    return latest_inserts(db_changes, "order_info", ORDER_FIELDS, db_name).withColumn(
        "reason", reject_reason(F.col("m")))


def accepted_orders(db_changes: DataFrame, db_name: str = SOURCE_DB) -> DataFrame:
    """Valid orders, unmasked, with decimal total_amount, create_date, create_hour
    and the arrival time ``exec_ms`` of their entry."""
    ok = checked_orders(db_changes, db_name).where(F.col("reason").isNull())
    return accepted_from_kept(ok)


def accepted_from_kept(ok: DataFrame) -> DataFrame:
    """Typed order rows from kept, valid order inserts (text columns)."""
    return ok.select(*[F.col(f) for f in ORDER_FIELDS if f != "total_amount"],
                     amount(F.col("total_amount")).alias("total_amount"),
                     F.substring("create_time", 1, 10).alias("create_date"),
                     F.substring("create_time", 12, 2).alias("create_hour"),
                     "change_id", "exec_ms")


def mask_orders(orders: DataFrame) -> DataFrame:
    """Orders with name and phone masked, in order-table column order."""
    masked = orders.withColumns({"consignee": mask_name(F.col("consignee")),
                                 "consignee_tel": mask_phone(F.col("consignee_tel"))})
    return masked.select(*ORDER_FIELDS, "create_date", "create_hour")


def order_ingest(db_changes: DataFrame, db_name: str = SOURCE_DB) -> DataFrame:
    """The order table: accepted, masked orders keyed by id."""
    return mask_orders(accepted_orders(db_changes, db_name))


def order_rejects(db_changes: DataFrame, db_name: str = SOURCE_DB) -> DataFrame:
    """Quarantine: every kept order insert failing a check, and every insert without
    an id, located by (change_id, pos), with the first failing reason."""
    kept = (checked_orders(db_changes, db_name).where(F.col("reason").isNotNull())
            .select("change_id", "pos", "id", "reason", F.to_json("m").alias("value")))
    rows = row_changes(db_changes, ["order_info"], ("INSERT",), db_name)
    no_id = (rows.where(~J.present(F.col("m")["id"]))
             .select("change_id", "pos", F.col("m")["id"].alias("id"),
                     F.lit("missing_id").alias("reason"), F.to_json("m").alias("value"))
             .dropDuplicates(["change_id", "pos"]))
    return kept.unionByName(no_id).withColumn("pos", F.col("pos").cast("int"))


def state_changes(db_changes: DataFrame, table: str = "order_info", fields=STATE_FIELDS,
                  db_name: str = SOURCE_DB) -> DataFrame:
    """Every insert, update and delete of a row with an id: its fields as text, ``last_change_id``,
    ``last_pos``, ``last_exec_ms`` and ``deleted``."""
    rows = row_changes(db_changes, [table], ("INSERT", "UPDATE", "DELETE"), db_name)
    return (rows.where(J.present(F.col("m")["id"]))
            .select(*[F.col("m")[f].alias(f) for f in fields], F.col("change_id").alias("last_change_id"),
                    F.col("pos").cast("int").alias("last_pos"), F.col("exec_ms").alias("last_exec_ms"),
                    (F.col("event_type") == "DELETE").alias("deleted")))


def latest_state(changes: DataFrame) -> DataFrame:
    """The greatest change (last_change_id, last_pos) of each id, deletes included.

    Deletes stay as tombstones, so that an older change that arrives later revives nothing. Applying this to
    parts of the changes first, in any order, gives the same rows.
    """
    best = changes.groupBy(F.col("id").alias("kid")).agg(
        F.max_by(F.struct(*changes.columns), F.struct("last_change_id", "last_pos")).alias("b"))
    return best.select("b.*")


def present_state(latest: DataFrame) -> DataFrame:
    """The rows that are not deleted."""
    return latest.where(~F.col("deleted")).drop("deleted", "last_pos")


def order_state(db_changes: DataFrame, db_name: str = SOURCE_DB) -> DataFrame:
    """Current state of each order after every insert, update and delete.

    The change with the greatest (change_id, pos) per id decides; a delete
    leaves no row. The result does not depend on read order and is unchanged by
    applying the same entries again.
    """
    return present_state(latest_state(state_changes(db_changes, db_name=db_name)))


def order_status_daily(state: DataFrame) -> DataFrame:
    """Orders per creation day and current status."""
    return (state.groupBy(F.substring("create_time", 1, 10).alias("create_date"), "order_status")
            .agg(F.count(F.lit(1)).alias("orders")))


def order_status_history(db_changes: DataFrame, db_name: str = SOURCE_DB) -> DataFrame:
    """The periods in which each order kept one status, numbered per order.

    A delete ends a period; the order may come back with a new one. ``to_ms`` is null for the period that lasts.
    """
    changes = state_changes(db_changes, fields=("id", "order_status"), db_name=db_name)
    order = Window.partitionBy("id").orderBy("last_change_id", "last_pos")
    at = F.struct("last_change_id", "last_pos")
    # A redelivered entry repeats its place in the feed.
    once = changes.withColumn("again", F.lag(at).over(order).eqNullSafe(at)).where(~F.col("again"))
    changed = (F.lag("deleted", 1, True).over(order)
               | ~F.lag("order_status").over(order).eqNullSafe(F.col("order_status")))
    borders = once.withColumn("begins", ~F.col("deleted") & changed).where(F.col("begins") | F.col("deleted"))
    periods = borders.withColumns({
        "seq": F.count_if("begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"),
        "to_ms": F.lead("last_exec_ms").over(order), "ended": F.lead("deleted", 1, False).over(order)})
    return periods.where("begins").select("id", "seq", "order_status", F.col("last_exec_ms").alias("from_ms"), "to_ms",
                                          F.col("ended").alias("deleted"))


def order_funnel_daily(state: DataFrame) -> DataFrame:
    """Orders per creation day, and how many of them are paid, shipped or cancelled now."""
    status = F.col("order_status")
    return (state.groupBy(F.substring("create_time", 1, 10).alias("create_date"))
            .agg(F.count(F.lit(1)).alias("created"), F.count_if(status.isin("1002", "1004")).alias("paid"),
                 F.count_if(status == "1004").alias("shipped"), F.count_if(status == "1003").alias("cancelled")))


def order_lines(db_changes: DataFrame, db_name: str = SOURCE_DB) -> DataFrame:
    """Inserted order lines, one per line id (greatest change kept), with arrival."""
    return latest_inserts(db_changes, "order_detail", LINE_FIELDS, db_name).drop("m")

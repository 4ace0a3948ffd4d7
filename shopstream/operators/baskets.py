"""Products bought together, carts left behind, and payments against orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions import json_text as J
from shopstream.functions.clock import text_to_ms
from shopstream.functions.orders import AMOUNT_PATTERN, amount

#: Baskets of more products are paired in parts of so many.
PART = 500

CART_FIELDS = ("id", "user_id", "sku_id", "sku_name", "cart_price", "sku_num", "create_time")
PAYMENT_FIELDS = ("id", "order_id", "total_amount")


def _order_products(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each accepted order with each of its products, once."""
    o = orders.select(F.col("id").alias("order_id"), "user_id", "create_time")
    return lines.where(J.present(F.col("sku_id"))).select("order_id", "sku_id").distinct().join(o, "order_id")


def bought_together(orders: DataFrame, lines: DataFrame, part: int = PART) -> DataFrame:
    """Pairs of products that share a basket: baskets with both, with each, and how much more often than chance.

    A very large basket is cut into parts, and each two parts are paired by a task of their own.
    """
    items = _order_products(orders, lines).select("order_id", "sku_id")
    parts = items.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts"))
    dealt = items.join(parts, "order_id").withColumn("own", F.pmod(F.xxhash64("sku_id"), "parts").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = dealt.select("order_id", F.col("sku_id").alias("sku_a"), F.col("own").alias("i"), others.alias("j"))
    right = dealt.select("order_id", F.col("sku_id").alias("sku_b"), F.col("own").alias("j"), others.alias("i"))
    pairs = (left.join(right, ["order_id", "i", "j"]).where("sku_a < sku_b")
             .groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders")))
    single = items.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    baskets = items.agg(F.count_distinct("order_id").alias("baskets"))
    named = (pairs.join(single.select(F.col("sku_id").alias("sku_a"), F.col("n").alias("orders_a")), "sku_a")
             .join(single.select(F.col("sku_id").alias("sku_b"), F.col("n").alias("orders_b")), "sku_b")
             .crossJoin(baskets))  # one row
    lift = F.col("orders").cast("double") * F.col("baskets") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return named.select("sku_a", "sku_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def abandoned_carts(carts: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Cart entries whose user has not ordered the product since.

    ``carts`` is the current state of the cart table. An entry without a valid time counts as bought by any order.
    """
    latest = (_order_products(orders, lines).groupBy("user_id", "sku_id")
              .agg(F.max(text_to_ms(F.col("create_time"))).alias("ordered_ms")))
    entered = F.coalesce(text_to_ms(F.col("create_time")), F.lit(-(1 << 62)))
    left = carts.join(latest, ["user_id", "sku_id"], "left").where(
        F.col("ordered_ms").isNull() | ~J.present(F.col("user_id")) | (F.col("ordered_ms") < entered))
    return left.select(F.col("id").alias("cart_id"), *CART_FIELDS[1:])


def payment_reconciliation(state: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order and every order id that payments name, with what is wrong between them.

    ``state`` and ``payments`` are the current states of both tables.
    """
    def money(text):
        return F.when(text.rlike(AMOUNT_PATTERN), amount(text))

    paid = payments.groupBy(F.nullif("order_id", F.lit("")).alias("paid_id")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.when(F.every(money(F.col("total_amount")).isNotNull()), F.sum(money(F.col("total_amount"))))
        .cast("decimal(26,2)").alias("paid_amount"))
    orders = state.select("id", "order_status", money(F.col("total_amount")).alias("order_amount"))
    both = orders.join(paid, orders["id"] == paid["paid_id"], "full_outer")
    settled = F.coalesce(F.col("order_status").isin("1002", "1004"), F.lit(False))
    count = F.coalesce("payments", F.lit(0))
    result = (F.when(F.col("id").isNull(), "no_order")
              .when((count == 0) & settled, "missing_payment").when(count == 0, "open")
              .when(count > 1, "repeated_payment").when(~settled, "not_paid")
              .when(F.coalesce(F.col("order_amount") == F.col("paid_amount"), F.lit(False)), "settled")
              .otherwise("wrong_amount"))
    return both.select(F.coalesce("id", "paid_id").alias("order_id"), "order_status", "order_amount",
                       count.alias("payments"), "paid_amount", result.alias("result"))

"""Sale detail: order lines joined to their order and the ordering user.

Order lines carry no time of their own; the join bound runs between the
arrival times (feed ``exec_ms``) of the line and of its order. The joins are
plain equi-joins with a range condition, left to Spark's planner: adaptive
execution turns the user join into a broadcast only when the user side is
measured small at runtime, and splits hot keys (one account places a large
share of orders) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.orders import NUMBER_PATTERN, WHOLE_NUMBER_PATTERN, amount, number_or_null
from shopstream.functions.people import age_in_years

JOIN_BOUND_MS = 1_800_000

SALE_COLUMNS = ("order_detail_id", "order_id", "order_status", "create_time", "user_id",
                "sku_id", "user_gender", "user_age", "user_level", "sku_price", "sku_name", "dt")


def user_dimension(users: DataFrame, as_of: str | None = None) -> DataFrame:
    """User rows as stored, with age in whole 365-day periods on ``as_of``."""
    cols = [F.col("id"), F.col("login_name"), F.col("user_level"), F.col("birthday"),
            F.col("gender")]
    if as_of is not None:
        cols.append(age_in_years(F.col("birthday"), F.lit(as_of).cast("date")).alias("user_age"))
    return users.select(*cols)


def pair_lines(orders: DataFrame, lines: DataFrame, bound_ms: int = JOIN_BOUND_MS) -> DataFrame:
    """Lines with the order of that id whose arrival is within ``bound_ms``."""
    o = orders.select(F.col("id").alias("o_id"), "order_status", "create_time", "user_id",
                      "create_date", F.col("exec_ms").alias("o_arrival"))
    d = lines.select(F.col("id").alias("order_detail_id"), F.col("order_id"), "sku_id",
                     "sku_name", "order_price", F.col("exec_ms").alias("d_arrival"))
    cond = ((d["order_id"] == o["o_id"])
            & (d["d_arrival"] >= o["o_arrival"] - F.lit(bound_ms))
            & (d["d_arrival"] <= o["o_arrival"] + F.lit(bound_ms)))
    return d.join(o, cond, "inner")


def sale_detail(orders: DataFrame, lines: DataFrame, users: DataFrame,
                bound_ms: int = JOIN_BOUND_MS) -> DataFrame:
    """One wide sale row per line paired with its order and a known user.

    ``orders`` are accepted, unmasked orders with ``exec_ms``; ``lines`` are order
    lines with ``exec_ms``; ``users`` the user table. Age runs to the order's
    creation day; sku_num is not used.
    """
    paired = pair_lines(orders, lines, bound_ms)
    u = users.select(F.col("id").cast("string").alias("u_id"), F.col("gender").alias("user_gender"),
                     "user_level", "birthday")
    joined = paired.join(u, paired["user_id"] == u["u_id"], "inner")
    return joined.select(
        "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
        "user_gender",
        age_in_years(F.col("birthday"), F.col("create_date").cast("date")).alias("user_age"),
        "user_level", amount(F.col("order_price")).alias("sku_price"), "sku_name",
        F.col("create_date").alias("dt"))


def order_detail_match(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each line as matched or line-only by order id, plus each order without lines."""
    o = orders.select(F.col("id").alias("o_id"))
    d = lines.select(F.col("id").alias("order_detail_id"), "order_id")
    j = d.join(o, d["order_id"] == o["o_id"], "full_outer")
    status = (F.when(F.col("order_detail_id").isNull() & F.col("order_id").isNull()
                     & F.col("o_id").isNotNull(), F.lit("order_only"))
              .when(F.col("o_id").isNotNull(), F.lit("matched"))
              .otherwise(F.lit("line_only")))
    return j.select(F.coalesce(F.col("order_id"), F.col("o_id")).alias("order_id"),
                    "order_detail_id", status.alias("status"))


def matched_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines joined to their accepted order by id, whatever the arrival times."""
    o = orders.select(F.col("id").alias("o_id"), "create_date",
                      F.col("exec_ms").alias("o_arrival"))
    d = lines.select(F.col("id").alias("order_detail_id"), "order_id", "sku_id", "order_price",
                     "sku_num", F.col("exec_ms").alias("d_arrival"))
    return d.join(o, d["order_id"] == o["o_id"], "inner")


def line_arrival_gaps(orders: DataFrame, lines: DataFrame,
                      bound_ms: int = JOIN_BOUND_MS) -> DataFrame:
    """Matched lines per minute of arrival gap (line minus order), with those
    inside the join bound."""
    m = matched_lines(orders, lines).withColumn("gap", F.col("d_arrival") - F.col("o_arrival"))
    return (m.groupBy(F.floor(F.col("gap") / F.lit(60_000)).cast("long").alias("gap_minute"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.abs(F.col("gap")) <= bound_ms).alias("within_bound")))


def sku_daily_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, units and value per order creation day and product."""
    m = matched_lines(orders, lines)
    units = number_or_null(F.col("sku_num"), WHOLE_NUMBER_PATTERN, "bigint")
    price = number_or_null(F.col("order_price"), NUMBER_PATTERN, "decimal(16,2)")
    return (m.groupBy("create_date", "sku_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum(units), F.lit(0)).cast("long").alias("units"),
                 F.coalesce(F.sum(price * units), F.lit(0)).cast("decimal(20,2)").alias("amount")))


def sales_by(sales: DataFrame, column: str) -> DataFrame:
    """Sale lines and their value per day and one buyer attribute."""
    return (sales.groupBy("dt", column)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("sku_price"), F.lit(0)).cast("decimal(18,2)").alias("amount")))


def search_sales(sales: DataFrame, day: str, keyword: str) -> DataFrame:
    """Sale rows of ``day`` whose product name contains ``keyword``, ignoring case."""
    if not keyword:
        raise ValueError("keyword must be non-empty")
    return sales.where((F.col("dt") == day)
                       & F.lower(F.col("sku_name")).contains(F.lower(F.lit(keyword))))

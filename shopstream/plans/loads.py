"""Jobs that store their results: the four serving tables, backfills of some of their days, and reports on what is stored.

Tables are named in Spark's catalog. Loading the same input again leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import DEFAULT_ZONE
from shopstream.functions.clock import day_of
from shopstream.operators import alerts, cdc, dau, sales
from shopstream.plans.jobs import DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY
from shopstream.sinks.catalog import columns_of, create_table, new_database, replace_partitions
from shopstream.sources import read_app_log, read_db_changes, read_user_dimension

# The serving tables and the day that partitions each.
DAYS = {"daily_active_devices": "logDate", "orders": "create_date", "coupon_alerts": "day", "sale_detail": "dt"}
REJECTS = "order_rejects"


def store(rows: DataFrame, database: str, table: str, first_day: str = "", last_day: str = "~") -> None:
    """Put ``rows`` in place of the table's rows of the given days (all days by default).

    A day without new rows is emptied; days outside the range stay as they are.
    """
    day = DAYS.get(table, "reason")
    rows = rows.select(*[c for c in rows.columns if c != day], day)
    create_table(rows.sparkSession, f"{database}.{table}", columns_of(rows), [day])
    replace_partitions(rows, f"{database}.{table}", [day], lambda values: first_day <= values[0] <= last_day)


def _dated_alerts(found: DataFrame, zone: str) -> DataFrame:
    return found.withColumn("day", day_of(F.col("ts"), zone))


def load_tables(spark: SparkSession, base_dir: str, database: str, zone: str = DEFAULT_ZONE) -> None:
    """Store daily active devices, orders, coupon alerts, sale details and rejected orders from the raw inputs."""
    log, changes = read_app_log(spark, base_dir), read_db_changes(spark, base_dir)
    store(dau.daily_active_devices(log, zone), database, "daily_active_devices")
    store(cdc.order_ingest(changes), database, "orders")
    store(cdc.order_rejects(changes), database, REJECTS)
    store(_dated_alerts(alerts.coupon_alerts(log, zone), zone), database, "coupon_alerts")
    store(sales.sale_detail(cdc.accepted_orders(changes), cdc.order_lines(changes), read_user_dimension(spark, base_dir)),
          database, "sale_detail")


def serving_report(spark: SparkSession, database: str) -> DataFrame:
    """Per day, the rows of each serving table and the value of the day's orders, as stored."""
    counts = {"daily_active_devices": "active_devices", "orders": "orders", "coupon_alerts": "alerts",
              "sale_detail": "sale_rows"}
    parts = None
    for table, column in counts.items():
        amount = F.col("total_amount") if table == "orders" else F.lit(None)
        # Each table is counted by itself before the few daily rows meet.
        part = (spark.table(f"{database}.{table}").groupBy(F.col(DAYS[table]).alias("day"))
                .agg(*[F.count(F.lit(1) if table == name else F.lit(None)).alias(c) for name, c in counts.items()],
                     F.sum(amount.cast("decimal(26,2)")).alias("order_amount")))
        parts = part if parts is None else parts.unionByName(part)
    return (parts.groupBy("day")
            .agg(*[F.sum(c).cast("long").alias(c) for c in counts.values()],
                 F.coalesce(F.sum("order_amount"), F.lit(0)).cast("decimal(26,2)").alias("order_amount"))
            .select("day", "active_devices", "orders", "order_amount", "alerts", "sale_rows"))


def preview(spark: SparkSession, database: str, rows: int = 10) -> None:
    """Print the first startups and the first alerts."""
    spark.table(f"{database}.daily_active_devices").orderBy("ts", "mid").show(rows, truncate=False)
    spark.table(f"{database}.coupon_alerts").orderBy("ts", "mid").select("id", "mid", "uids", "itemIds", "ts").show(rows)


def serving_tables_load(spark: SparkSession, base_dir: str, database: str | None = None,
                        zone: str = DEFAULT_ZONE) -> DataFrame:
    """Store the serving tables in ``database`` (a new one by default), print a preview and report on them."""
    database = database or new_database(spark, "serving")
    load_tables(spark, base_dir, database, zone)
    preview(spark, database)
    return serving_report(spark, database)


def _stored(spark: SparkSession, database: str, table: str, columns, first_day: str, last_day: str) -> DataFrame:
    return spark.table(f"{database}.{table}").where(F.col(DAYS[table]).between(first_day, last_day)).select(*columns)


def dau_backfill(spark: SparkSession, base_dir: str, first_day: str = DEFAULT_FIRST_DAY,
                 last_day: str = DEFAULT_LAST_DAY, zone: str = DEFAULT_ZONE, database: str | None = None) -> DataFrame:
    """Recompute the daily active devices of some days from the whole log, replace those days and return them."""
    database = database or new_database(spark, "backfill")
    rows = dau.dau_for_days(read_app_log(spark, base_dir), first_day, last_day, zone)
    store(rows, database, "daily_active_devices", first_day, last_day)
    return _stored(spark, database, "daily_active_devices", rows.columns, first_day, last_day)


def alert_backfill(spark: SparkSession, base_dir: str, first_day: str = DEFAULT_FIRST_DAY,
                   last_day: str = DEFAULT_LAST_DAY, zone: str = DEFAULT_ZONE, database: str | None = None) -> DataFrame:
    """Recompute the coupon alerts of some days from the whole log, replace those days and return them."""
    database = database or new_database(spark, "backfill")
    rows = alerts.alerts_for_days(read_app_log(spark, base_dir), first_day, last_day, zone)
    store(_dated_alerts(rows, zone), database, "coupon_alerts", first_day, last_day)
    return _stored(spark, database, "coupon_alerts", rows.columns, first_day, last_day)


def sale_detail_backfill(spark: SparkSession, base_dir: str, first_day: str = DEFAULT_FIRST_DAY,
                         last_day: str = DEFAULT_LAST_DAY, database: str | None = None) -> DataFrame:
    """Rebuild the sale details of some days from the whole change feed, replace those days and return them."""
    database = database or new_database(spark, "backfill")
    changes = read_db_changes(spark, base_dir)
    orders = cdc.accepted_orders(changes).where(F.col("create_date").between(first_day, last_day))
    rows = sales.sale_detail(orders, cdc.order_lines(changes), read_user_dimension(spark, base_dir))
    store(rows, database, "sale_detail", first_day, last_day)
    return _stored(spark, database, "sale_detail", rows.columns, first_day, last_day)

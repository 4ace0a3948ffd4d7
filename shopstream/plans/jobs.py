"""One job per report or table of the shop's analytics.

Defaults: zone UTC; report day 2024-03-17 and backfill range 2024-03-04 to
2024-03-17 (the span of the bundled sample tables); keyword 'earbuds'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import DEFAULT_ZONE
from shopstream.operators import (
    activity, alerts, baskets, cdc, dau, intake, logs, recommend, reports, rings, sales, sessions,
)
from shopstream.sources import read_app_log, read_db_changes, read_user_dimension

DEFAULT_DAY = "2024-03-17"
DEFAULT_FIRST_DAY = "2024-03-04"
DEFAULT_LAST_DAY = "2024-03-17"
DEFAULT_CUT_MS = 1_710_115_200_000  # 2024-03-11 00:00:00 UTC
DEFAULT_KEYWORD = "earbuds"
DEFAULT_LEARN_UNTIL_MS = 1_710_633_600_000  # 2024-03-17 00:00:00 UTC


# ---- log intake and decoding -------------------------------------------------

def log_intake(spark: SparkSession, base_dir: str, zone: str = DEFAULT_ZONE,
               substring_rule: bool = False) -> DataFrame:
    """Stamped, routed posts with their receive day (quarantine: :func:`log_quarantine`)."""
    return intake.log_intake(read_app_log(spark, base_dir), zone, substring_rule)


def log_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts that are not JSON objects, with a reason."""
    return intake.quarantine(read_app_log(spark, base_dir))


def log_quality_report(spark: SparkSession, base_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return intake.log_quality_report(read_app_log(spark, base_dir), zone)


def late_log_rows(spark: SparkSession, base_dir: str, threshold_ms: int = 300_000,
                  zone: str = DEFAULT_ZONE) -> DataFrame:
    return intake.late_log_rows(read_app_log(spark, base_dir), threshold_ms, zone)


def startup_log_table(spark: SparkSession, base_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return logs.startup_log_table(read_app_log(spark, base_dir), zone)


def event_log_table(spark: SparkSession, base_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return logs.event_log_table(read_app_log(spark, base_dir), zone)


# ---- daily active devices ----------------------------------------------------

def daily_active_devices(spark: SparkSession, base_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return dau.daily_active_devices(read_app_log(spark, base_dir), zone)


def dau_backfill(spark: SparkSession, base_dir: str, first_day: str = DEFAULT_FIRST_DAY,
                 last_day: str = DEFAULT_LAST_DAY, zone: str = DEFAULT_ZONE) -> DataFrame:
    return dau.dau_for_days(read_app_log(spark, base_dir), first_day, last_day, zone)


def dau_unseen(spark: SparkSession, base_dir: str, cut_ms: int = DEFAULT_CUT_MS,
               zone: str = DEFAULT_ZONE) -> DataFrame:
    return dau.unseen_first_startups(read_app_log(spark, base_dir), cut_ms, zone)


def dau_by_attribute(spark: SparkSession, base_dir: str, attribute: str = "os",
                     zone: str = DEFAULT_ZONE) -> DataFrame:
    return activity.dau_by_attribute(daily_active_devices(spark, base_dir, zone), attribute)


def new_devices_by_channel(spark: SparkSession, base_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return activity.new_devices_by_channel(read_app_log(spark, base_dir), zone)


def new_device_retention(spark: SparkSession, base_dir: str, zone: str = DEFAULT_ZONE,
                         max_offset: int = 7) -> DataFrame:
    table = daily_active_devices(spark, base_dir, zone)
    last = table.agg(F.max("logDate")).first()[0]
    if last is None:
        return activity.new_device_retention(table, "0001-01-01", max_offset)
    return activity.new_device_retention(table, last, max_offset)


def approx_dau(spark: SparkSession, base_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return activity.approx_dau(read_app_log(spark, base_dir), zone)


# ---- device activity ---------------------------------------------------------

def hourly_active_devices(spark: SparkSession, base_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return activity.hourly_active_devices(read_app_log(spark, base_dir), zone)


def approx_hourly_active_devices(spark: SparkSession, base_dir: str,
                                 zone: str = DEFAULT_ZONE) -> DataFrame:
    return activity.approx_hourly_active_devices(read_app_log(spark, base_dir), zone)


def device_accounts_daily(spark: SparkSession, base_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return activity.device_accounts_daily(read_app_log(spark, base_dir), zone)


def event_counts_hourly(spark: SparkSession, base_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return activity.event_counts_hourly(read_app_log(spark, base_dir), zone)


def page_transitions(spark: SparkSession, base_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return activity.page_transitions(read_app_log(spark, base_dir), zone)


def top_clicked_items(spark: SparkSession, base_dir: str, k: int = 10,
                      zone: str = DEFAULT_ZONE) -> DataFrame:
    return activity.top_clicked_items(read_app_log(spark, base_dir), k, zone)


def approx_top_clicked_items(spark: SparkSession, base_dir: str, k: int = 10,
                             zone: str = DEFAULT_ZONE) -> DataFrame:
    return activity.approx_top_clicked_items(read_app_log(spark, base_dir), k, zone)


# ---- coupon alerts -------------------------------------------------------------

def coupon_alerts(spark: SparkSession, base_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return alerts.coupon_alerts(read_app_log(spark, base_dir), zone)


def coupon_alert_windows(spark: SparkSession, base_dir: str, slide_ms: int = alerts.ALERT_SLIDE_MS,
                         zone: str = DEFAULT_ZONE) -> DataFrame:
    return alerts.coupon_alert_windows(read_app_log(spark, base_dir), zone, slide_ms)


def device_window_profile(spark: SparkSession, base_dir: str,
                          slide_ms: int = alerts.PROFILE_SLIDE_MS,
                          zone: str = DEFAULT_ZONE) -> DataFrame:
    return alerts.device_window_profile(read_app_log(spark, base_dir), zone, slide_ms)


def alert_backfill(spark: SparkSession, base_dir: str, first_day: str = DEFAULT_FIRST_DAY,
                   last_day: str = DEFAULT_LAST_DAY, zone: str = DEFAULT_ZONE) -> DataFrame:
    return alerts.alerts_for_days(read_app_log(spark, base_dir), first_day, last_day, zone)


def alerts_daily_summary(spark: SparkSession, base_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return alerts.alerts_daily_summary(coupon_alerts(spark, base_dir, zone), zone)


def account_device_rings(spark: SparkSession, base_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return rings.account_device_rings(read_app_log(spark, base_dir), zone)


# ---- change capture and orders ---------------------------------------------------

def order_capture(spark: SparkSession, base_dir: str, topics: dict | None = None) -> DataFrame:
    return cdc.order_capture(read_db_changes(spark, base_dir), topics)


def order_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.order_ingest(read_db_changes(spark, base_dir))


def order_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.order_rejects(read_db_changes(spark, base_dir))


def order_state_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.order_state(read_db_changes(spark, base_dir))


def order_status_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.order_status_daily(order_state_merge(spark, base_dir))


def revenue_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_by_province(cdc.accepted_orders(read_db_changes(spark, base_dir)))


def order_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.order_amount_quantiles(cdc.accepted_orders(read_db_changes(spark, base_dir)))


def user_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.user_order_summary(cdc.accepted_orders(read_db_changes(spark, base_dir)),
                                      read_user_dimension(spark, base_dir))


# ---- sale detail -------------------------------------------------------------

def user_dimension_scan(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_DAY,
                        jdbc_options: dict | None = None) -> DataFrame:
    users = read_user_dimension(spark, base_dir, jdbc_options)
    return sales.user_dimension(users, as_of)


def sale_detail(spark: SparkSession, base_dir: str, jdbc_options: dict | None = None) -> DataFrame:
    changes = read_db_changes(spark, base_dir)
    return sales.sale_detail(cdc.accepted_orders(changes), cdc.order_lines(changes),
                             read_user_dimension(spark, base_dir, jdbc_options))


def sale_detail_backfill(spark: SparkSession, base_dir: str, first_day: str = DEFAULT_FIRST_DAY,
                         last_day: str = DEFAULT_LAST_DAY) -> DataFrame:
    return sale_detail(spark, base_dir).where(F.col("dt").between(first_day, last_day))


def sale_detail_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.sales_by(sale_detail(spark, base_dir), "user_age")


def sale_detail_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.sales_by(sale_detail(spark, base_dir), "user_gender")


def sale_detail_search(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY,
                       keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    return sales.search_sales(sale_detail(spark, base_dir), day, keyword)


def order_detail_match(spark: SparkSession, base_dir: str) -> DataFrame:
    changes = read_db_changes(spark, base_dir)
    return sales.order_detail_match(cdc.accepted_orders(changes), cdc.order_lines(changes))


def line_arrival_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    changes = read_db_changes(spark, base_dir)
    return sales.line_arrival_gaps(cdc.accepted_orders(changes), cdc.order_lines(changes))


def sku_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    changes = read_db_changes(spark, base_dir)
    return sales.sku_daily_sales(cdc.accepted_orders(changes), cdc.order_lines(changes))


# ---- dashboard ---------------------------------------------------------------------

def dashboard_totals(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY,
                     zone: str = DEFAULT_ZONE) -> DataFrame:
    return reports.dashboard_totals(daily_active_devices(spark, base_dir, zone),
                                    cdc.accepted_orders(read_db_changes(spark, base_dir)), day)


def dau_vs_yesterday(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY,
                     zone: str = DEFAULT_ZONE) -> DataFrame:
    from shopstream.functions.clock import previous_day
    table = dau.dau_for_days(read_app_log(spark, base_dir), previous_day(day), day, zone)
    return reports.dau_vs_yesterday(table, day)


def revenue_vs_yesterday(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return reports.revenue_vs_yesterday(cdc.accepted_orders(read_db_changes(spark, base_dir)), day)


def daily_totals(spark: SparkSession, base_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return reports.daily_totals(daily_active_devices(spark, base_dir, zone),
                                cdc.accepted_orders(read_db_changes(spark, base_dir)))


# ---- sessions, attribution and baskets ------------------------------------------------

def device_sessions(spark: SparkSession, base_dir: str, zone: str = DEFAULT_ZONE,
                    idle_ms: int = sessions.IDLE_MS) -> DataFrame:
    return sessions.device_sessions(read_app_log(spark, base_dir), zone, idle_ms)


def order_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions.order_attribution(cdc.accepted_orders(read_db_changes(spark, base_dir)), read_app_log(spark, base_dir))


def conversion_funnel(spark: SparkSession, base_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return sessions.conversion_funnel(read_app_log(spark, base_dir),
                                      cdc.accepted_orders(read_db_changes(spark, base_dir)), zone)


def order_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.order_status_history(read_db_changes(spark, base_dir))


def order_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.order_funnel_daily(order_state_merge(spark, base_dir))


def coupon_ring_alerts(spark: SparkSession, base_dir: str, min_accounts: int = 3, zone: str = DEFAULT_ZONE) -> DataFrame:
    return rings.coupon_ring_alerts(read_app_log(spark, base_dir), coupon_alerts(spark, base_dir, zone), min_accounts, zone)


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    changes = read_db_changes(spark, base_dir)
    return baskets.bought_together(cdc.accepted_orders(changes), cdc.order_lines(changes))


def abandoned_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    changes = read_db_changes(spark, base_dir)
    carts = cdc.present_state(cdc.latest_state(cdc.state_changes(changes, "cart_info", baskets.CART_FIELDS)))
    return baskets.abandoned_carts(carts, cdc.accepted_orders(changes), cdc.order_lines(changes))


def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    changes = read_db_changes(spark, base_dir)
    payments = cdc.present_state(cdc.latest_state(cdc.state_changes(changes, "payment_info", baskets.PAYMENT_FIELDS)))
    return baskets.payment_reconciliation(cdc.order_state(changes), payments)


def item_recommendations(spark: SparkSession, base_dir: str, k: int = 10,
                         until_ms: int = DEFAULT_LEARN_UNTIL_MS) -> DataFrame:
    """Items that each account has not used yet, learned from the uses before ``until_ms``."""
    return recommend.recommend(recommend.item_uses(read_app_log(spark, base_dir), until_ms), k)

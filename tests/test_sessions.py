"""Sessions, attribution, baskets and rings give the same rows however the work is split."""

import os

import pytest
from pyspark.sql import functions as F

from shopstream.operators import baskets, cdc, sessions
from shopstream.plans import jobs
from shopstream.sources import read_app_log, read_db_changes
from tests.compare import canon, spark_rows
from tests.conftest import data_root

BODY = '{"logType":"%s","mid":"m","uid":"%s","eventId":"%s"}'


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


def same(a, b):
    return canon(spark_rows(a, a.columns)) == canon(spark_rows(b, a.columns))


@pytest.mark.parametrize("block_ms", [1000, 600_000])
def test_blocks_of_time_leave_sessions_unchanged(spark, base, block_ms):
    log = read_app_log(spark, base)
    assert same(sessions.device_sessions(log, block_ms=block_ms), sessions.device_sessions(log))
    orders = cdc.accepted_orders(read_db_changes(spark, base))
    assert same(sessions.order_attribution(orders, log, block_ms), sessions.order_attribution(orders, log))


def test_one_account_with_most_startups(spark):
    """Made-up log: every order finds the account's last startup, however many lie before it."""
    log = spark.range(20_000).select(
        F.col("id").alias("log_offset"), (F.col("id") * 60_000).alias("received_ms"),
        F.lit(BODY % ("startup", "7", "")).alias("body"))
    orders = spark.createDataFrame(
        [("a", "7", "1970-01-01 00:00:59", None), ("b", "7", "1970-01-01 00:01:00", None),
         ("c", "7", "1970-03-01 00:00:00", None), ("d", "8", "1970-01-02 00:00:00", None), ("e", None, "1970-01-02 00:00:00", None)],
        "id string, user_id string, create_time string, total_amount decimal(16,2)")
    got = {row.order_id: row.startup_offset for row in sessions.order_attribution(orders, log).collect()}
    assert got == {"a": 0, "b": 1, "c": 19_999, "d": None, "e": None}


def test_a_pause_ends_a_session_across_blocks(spark):
    """Made-up log: startup, event after 30 minutes, event after one more ms than that, event right after."""
    times = [(0, "startup"), (1_800_000, "event"), (3_600_001, "event"), (3_600_002, "event"), (3_700_000, "startup")]
    rows = [(k, ms, BODY % (kind, "", "coupon" if kind == "event" else "")) for k, (ms, kind) in enumerate(times)]
    log = spark.createDataFrame(rows, "log_offset long, received_ms long, body string")
    for block_ms in (1, 1000, 10**9):
        got = {row.session_id: (row.events, row.end_ms) for row in sessions.device_sessions(log, block_ms=block_ms).collect()}
        assert got == {0: (1, 1_800_000), 4: (0, 3_700_000)}


def test_parts_of_baskets_leave_pairs_unchanged(spark, base):
    changes = read_db_changes(spark, base)
    orders, lines = cdc.accepted_orders(changes), cdc.order_lines(changes)
    whole = baskets.bought_together(orders, lines)
    assert same(baskets.bought_together(orders, lines, part=2), whole)
    sizes = lines.join(orders.select(F.col("id").alias("order_id")), "order_id").where("sku_id <> ''").groupBy("order_id")
    pairs = sizes.agg(F.count_distinct("sku_id").alias("n")).selectExpr("sum(n * (n - 1) div 2)").first()[0]
    assert whole.agg(F.sum("orders")).first()[0] == pairs > 0


def test_ring_alerts(spark, base):
    """Every alert belongs to one ring, which has its device and its accounts."""
    found, alerts = jobs.coupon_ring_alerts(spark, base).collect(), jobs.coupon_alerts(spark, base).collect()
    ring = {row.node: row.component for row in jobs.account_device_rings(spark, base).where("node_type = 'device'").collect()}
    assert sum(row.alerts for row in found) == len(alerts) > 0
    for row in found:
        own = [alert for alert in alerts if ring[alert.mid] == row.component]
        assert (row.alerts, row.alert_devices) == (len(own), len({alert.mid for alert in own}))
        assert row.alert_accounts == len({uid for alert in own for uid in alert.uids}) <= row.accounts
        assert row.first_alert == min((alert.ts for alert in own), default=None)
        assert row["rank"] == 1 + sum(other.alerts > row.alerts for other in found)

"""What a job reads, sorts and holds must not grow faster than its input."""

import re

from pyspark.sql import functions as F

from shopstream.operators import activity, alerts, sessions
from shopstream.session import materialize

POST = '{"logType":"%s","mid":"m%d","uid":"u%d","eventId":"%s","channel":"c"}'


def posts(spark):
    """Made-up posts of five devices, each of them sent twice."""
    rows = [(k, 1_709_600_000_000 + 1000 * k, POST % (("startup", k % 5, k % 3, "") if k < 15 else ("event", k % 5, k % 3, "coupon")))
            for k in range(60)]
    return spark.createDataFrame(rows * 2, "log_offset long, received_ms long, body string")


def plan(frame, capsys):
    capsys.readouterr()
    frame.explain()
    return capsys.readouterr().out


def test_stored_tables_are_not_broadcast(spark, capsys):
    keys = spark.range(200_000).select((F.col("id") % 3).alias("key"))
    stored = materialize(keys, "test")
    found = plan(stored.join(keys, "key"), capsys)
    assert "SortMergeJoin" in found and "BroadcastHashJoin" not in found


def test_the_funnel_decodes_no_log_again(spark, capsys):
    orders = spark.createDataFrame([], "id string, user_id string, create_time string, total_amount string")
    # Sessions and startups are decoded and stored before the plan begins.
    assert plan(sessions.conversion_funnel(posts(spark), orders), capsys).count("Generate inline") == 0


def test_device_accounts_do_not_multiply_logs(spark, capsys):
    found = activity.device_accounts_daily(posts(spark))
    assert "Expand" not in plan(found, capsys)
    assert {(row.mid, row.accounts, row.logs, row.coupon_events, row.coupon_accounts) for row in found.collect()} == {
        (f"m{k}", 3, 12, 9, 3) for k in range(5)}


def test_windows_that_alert_come_from_one_scan(spark, capsys):
    # Made-up events: on both devices a, b and c take coupons; on the second one, an item is clicked, too.
    # Coupons without an account, events without a type and copies change nothing.
    coupons = [("coupon", uid) for uid in ("a", "b", "c", None, "")]
    rows = [(device, uid, kind, 3000 * k) for device, more in (("m1", (None, "d")), ("m2", ("clickItem", "a")))
            for k, (kind, uid) in enumerate([*coupons, more])]
    events = spark.createDataFrame(rows * 2, "mid string, uid string, eventId string, ts long")
    found = alerts.qualifying_stretches(events)
    assert sorted(found.collect()) == [("m1", 3, 100), ("m2", 3, 5)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows what is computed once
    try:
        assert plan(alerts.qualifying_stretches(events), capsys).count("Scan ") == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_the_window_profile_groups_no_copies_of_events(spark, capsys):
    found = plan(alerts.device_window_profile(posts(spark)), capsys)
    # Events are grouped by the slot they lie in, once each, and not by every window (k) that holds them.
    assert re.search(r"Aggregate\(keys=\[mid#\d+, blk#\d+L?, s#", found)
    assert not re.search(r"Aggregate\(keys=\[mid#\d+, k#", found)

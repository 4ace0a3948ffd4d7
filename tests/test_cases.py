"""Hand-built cases for boundaries and rules. All inputs are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from shopstream.functions.clock import day_of, hour_of, previous_day
from shopstream.functions.orders import mask_name, mask_phone
from shopstream.functions.people import age_in_years
from shopstream.operators import alerts, cdc, dau, intake, reports, rings, sales
from shopstream.sources.tables import APP_LOG_SCHEMA, DB_CHANGES_SCHEMA

BASE_MS = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC


def posts(spark, rows):
    """rows: (seconds after BASE_MS, body dict or text)."""
    data = [(i, BASE_MS + int(sec * 1000), b if isinstance(b, str) else json.dumps(b))
            for i, (sec, b) in enumerate(rows)]
    return spark.createDataFrame(data, APP_LOG_SCHEMA)


def ev(uid, event="coupon", mid="d1", item=1):
    body = {"logType": "event", "mid": mid, "eventId": event, "itemId": item}
    if uid is not None:
        body["uid"] = uid
    return body


def alert_seconds(spark, rows):
    out = alerts.coupon_alerts(posts(spark, rows)).collect()
    return sorted((r["ts"] - BASE_MS) / 1000 for r in out)


BASE_COUPONS = [(0, ev("1")), (10, ev("2")), (20, ev("3"))]


@pytest.mark.parametrize("rows, expected", [
    (BASE_COUPONS, [57, 117, 177, 237, 297, 300]),
    ([(0, ev("1")), (10, ev("2")), (20, ev("2")), (25, ev("3", "addCart"))], []),
    (BASE_COUPONS + [(5, ev("9", "clickItem"))], []),
    (BASE_COUPONS + [(70, ev("9", "clickItem"))], [57, 69]),
    (BASE_COUPONS + [(-100, ev("9", "clickItem"))], [237, 297, 300]),
    ([(0, ev("1")), (10, ev("2")), (299, ev("3"))], [300]),
    ([(0, ev("1")), (10, ev("2")), (300, ev("3"))], []),
    ([(0, ev("1")), (10, ev("2")), (20, ev(None)), (25, ev(""))], []),
], ids=["plain", "too_few", "click_inside", "click_after", "click_ages_out", "just_inside",
        "just_outside", "null_accounts"])
def test_alert_cases(spark, rows, expected):
    assert alert_seconds(spark, rows) == expected


def test_alert_arrays_and_id(spark):
    rows = BASE_COUPONS + [(5, ev("2", "addFavor", item=7))]
    first = sorted(alerts.coupon_alerts(posts(spark, rows)).collect(), key=lambda r: r["ts"])[0]
    assert first["id"] == f"d1_{(BASE_MS + 57000) // 60000}"
    assert first["uids"] == ["1", "2", "3"] and first["itemIds"] == ["1"]
    assert first["events"] == ["coupon", "addFavor", "coupon", "coupon"]


def test_windows_throttle_to_alerts(spark):
    """Keeping the latest qualifying window per device and minute gives the alerts."""
    rows = BASE_COUPONS + [(130, ev("4")), (200, ev("9", "clickItem")), (400, ev("5"))]
    p = posts(spark, rows)
    windows = alerts.coupon_alert_windows(p).collect()
    best = {}
    for w in windows:
        key = (w["mid"], w["window_end"] // 60000)
        best[key] = max(best.get(key, 0), w["window_end"])
    got = {(r["mid"], r["ts"] // 60000): r["ts"] for r in alerts.coupon_alerts(p).collect()}
    assert got == best


def test_profile_lists_every_window_with_events(spark):
    rows = [(0, ev("1")), (61, ev("2", "clickItem"))]
    prof = alerts.device_window_profile(posts(spark, rows)).collect()
    ends = sorted((r["window_end"] - BASE_MS) // 1000 for r in prof)
    assert ends == [60, 120, 180, 240, 300, 360]
    clicked = {(r["window_end"] - BASE_MS) // 1000: r["clicked"] for r in prof}
    assert clicked[60] is False and clicked[120] is True


@pytest.mark.parametrize("slide_ms", [3_000, 20_000, 60_000])
def test_profile_equals_a_direct_count(spark, slide_ms):
    # Events near full hours and far from each other, with missing accounts, items and types; some posts come twice.
    kinds = [("1", "coupon", 3), ("", "coupon", 4), (None, "coupon", None), ("2", None, 5), ("2", "clickItem", 5), ("2", "coupon", 3)]
    seconds = [0, 1, 59, 60, 3300, 3301, 3420, 3599, 3600, 3601, 3719, 3900, 7199, 7200, 7500, 90_000]
    rows = [(sec, ev(*kinds[(i * 5 + d) % 6][:2], mid=f"d{d}", item=kinds[(i * 5 + d) % 6][2]))
            for d in range(3) for i, sec in enumerate(seconds)]
    log = posts(spark, rows)
    windows = {}
    for i, (sec, body) in enumerate(rows):
        ts = BASE_MS + sec * 1000
        for end in range((ts // slide_ms + 1) * slide_ms, ts + 300_001, slide_ms):
            windows.setdefault((body["mid"], end), []).append((ts, i, body))
    expected = {}
    for key, found in windows.items():
        taken = [body for _, _, body in sorted(found, key=lambda x: x[:2]) if body["eventId"] == "coupon"]
        uids = sorted({body["uid"] for body in taken if body.get("uid")})
        events = [body["eventId"] for _, _, body in sorted(found, key=lambda x: x[:2])]
        expected[key] = (uids, sorted({str(body["itemId"]) for body in taken if body["itemId"]}), events, len(uids), "clickItem" in events)
    profile = alerts.device_window_profile(log.union(log.where("log_offset % 3 = 0")), slide_ms=slide_ms).collect()
    assert len(profile) == len(expected) and {tuple(row[:2]): tuple(row[2:]) for row in profile} == expected


def test_day_and_hour_in_zones(spark):
    df = spark.createDataFrame([(1581425421646,)], "ms bigint")
    r = df.select(day_of(F.col("ms"), "Asia/Shanghai").alias("d"),
                  hour_of(F.col("ms"), "Asia/Shanghai").alias("h"),
                  hour_of(F.col("ms"), "UTC").alias("u")).first()
    assert (r["d"], r["h"], r["u"]) == ("2020-02-11", "20", "12")
    assert previous_day("2020-03-01") == "2020-02-29"


def test_masks_are_idempotent(spark):
    df = spark.createDataFrame([("张三丰", "13800001234"), ("李", "1380000123499")], "n string, t string")
    once = df.select(mask_name(F.col("n")).alias("n"), mask_phone(F.col("t")).alias("t"))
    twice = once.select(mask_name(F.col("n")).alias("n"), mask_phone(F.col("t")).alias("t"))
    assert [tuple(r) for r in once.collect()] == [("张**", "138****1234"), ("李**", "138****1234")]
    assert once.collect() == twice.collect()


def test_age_uses_365_day_years(spark):
    df = spark.createDataFrame([("2000-02-16",), ("2021-01-01",), (None,)], "b string")
    ages = [r[0] for r in df.select(age_in_years(F.col("b").cast("date"),
                                                 F.lit("2020-02-11").cast("date"))).collect()]
    assert ages == [20, 0, None]


def _entry(cid, table, event, rows, db="shopdb", entry="ROWDATA", ms=0):
    return (cid, db, table, entry, event, ms, rows)


ORDER = {"id": "1", "consignee": "张三丰", "consignee_tel": "13800001234", "total_amount": "12.50",
         "create_time": "2024-01-01 10:00:00", "user_id": "7", "order_status": "1001",
         "province_id": "3"}


def changes(spark, entries):
    return spark.createDataFrame(entries, DB_CHANGES_SCHEMA)


def test_capture_keeps_only_inserts(spark):
    second = dict(ORDER, id="2")
    feed = changes(spark, [
        _entry(1, "order_info", "INSERT", [ORDER, second]),
        _entry(2, "order_info", "UPDATE", [dict(ORDER, order_status="1002")]),
        _entry(3, "order_info", "DELETE", [ORDER]),
        _entry(4, None, None, [], entry="TRANSACTIONEND"),
        _entry(5, "cart_info", "INSERT", [{"id": "9"}]),
        _entry(1, "order_info", "INSERT", [ORDER, second]),
    ])
    out = cdc.order_capture(feed).collect()
    assert sorted((r["change_id"], r["pos"], r["topic"]) for r in out) == [(1, 0, "order"), (1, 1, "order")]
    assert json.loads(out[0]["value"])["consignee"] == "张三丰"


def test_rejects_carry_the_first_failing_reason(spark):
    feed = changes(spark, [
        _entry(1, "order_info", "INSERT", [dict(ORDER, id="10", consignee="")]),
        _entry(2, "order_info", "INSERT", [dict(ORDER, id="11", consignee_tel="12345")]),
        _entry(3, "order_info", "INSERT", [dict(ORDER, id="12", total_amount="abc")]),
        _entry(4, "order_info", "INSERT", [dict(ORDER, id="13", create_time="{oops")]),
        _entry(5, "order_info", "INSERT", [dict(ORDER, id="")]),
        _entry(6, "order_info", "INSERT", [dict(ORDER, id="14")]),
    ])
    got = sorted((r["id"], r["reason"]) for r in cdc.order_rejects(feed).collect())
    assert got == [("", "missing_id"), ("10", "empty_consignee"), ("11", "short_phone"),
                   ("12", "bad_amount"), ("13", "bad_create_time")]
    ok = cdc.order_ingest(feed).collect()
    assert [(r["id"], r["consignee"], r["consignee_tel"], str(r["total_amount"])) for r in ok] == [
        ("14", "张**", "138****1234", "12.50")]


def test_greater_change_wins_for_a_reinserted_id(spark):
    feed = changes(spark, [
        _entry(1, "order_info", "INSERT", [ORDER]),
        _entry(2, "order_info", "INSERT", [dict(ORDER, total_amount="bad")]),
    ])
    assert cdc.order_ingest(feed).count() == 0
    assert [r["reason"] for r in cdc.order_rejects(feed).collect()] == ["bad_amount"]


def test_order_state_applies_deletes(spark):
    feed = changes(spark, [
        _entry(1, "order_info", "INSERT", [ORDER, dict(ORDER, id="2")]),
        _entry(2, "order_info", "UPDATE", [dict(ORDER, order_status="1002")]),
        _entry(3, "order_info", "DELETE", [dict(ORDER, id="2")]),
    ])
    state = cdc.order_state(feed).collect()
    assert [(r["id"], r["order_status"], r["last_change_id"]) for r in state] == [("1", "1002", 2)]


def test_join_bound_is_inclusive(spark):
    order_ms = 10_000_000
    lines = [dict(id=str(i), order_id="1", sku_id="5", sku_name="x", order_price="1.00", sku_num="1")
             for i in range(6)]
    offsets = [-1801, -1800, -1000, 0, 1800, 1801]
    feed = changes(spark, [_entry(1, "order_info", "INSERT", [ORDER], ms=order_ms)] + [
        _entry(10 + i, "order_detail", "INSERT", [line], ms=order_ms + off * 1000)
        for i, (line, off) in enumerate(zip(lines, offsets))])
    users = spark.createDataFrame([(7, "F", "2", "2000-02-16")], "id bigint, gender string, user_level string, birthday string") \
        .withColumn("birthday", F.col("birthday").cast("date"))
    out = sales.sale_detail(cdc.accepted_orders(feed), cdc.order_lines(feed), users).collect()
    assert sorted(r["order_detail_id"] for r in out) == ["1", "2", "3", "4"]
    assert {r["user_age"] for r in out} == {23} and {r["dt"] for r in out} == {"2024-01-01"}
    no_user = sales.sale_detail(cdc.accepted_orders(feed), cdc.order_lines(feed), users.limit(0))
    assert no_user.count() == 0


def test_stamp_replaces_client_time(spark):
    p = spark.createDataFrame([(1, 5, '{"p":7,"ts":1,"o":{"x":1}}'), (2, 6, '{"a":null}'),
                               (3, 7, '{ }'), (4, 8, '[1]'), (5, 9, '{"a":')], APP_LOG_SCHEMA)
    out = {r["log_offset"]: json.loads(r["stamped"]) for r in intake.log_intake(p).collect()}
    assert out == {1: {"o": {"x": 1}, "p": 7, "ts": 5}, 2: {"a": None, "ts": 6}, 3: {"ts": 7}}
    assert sorted(r["log_offset"] for r in intake.quarantine(p).collect()) == [4, 5]


def test_route_on_type_or_substring(spark):
    p = posts(spark, [(0, {"logType": "event", "mid": "a", "pageId": "startup"})])
    assert intake.log_intake(p).first()["topic"] == "event"
    assert intake.log_intake(p, substring_rule=True).first()["topic"] == "startup"


def startup(mid, uid="u"):
    return {"logType": "startup", "mid": mid, "uid": uid, "channel": "c"}


def test_first_startup_per_day(spark):
    p = posts(spark, [(86399, startup("a")), (86401, startup("a")), (3000, startup("b", "2")),
                      (3000, startup("b", "1")), (2000, startup("b ", None))])
    rows = sorted((r["logDate"], r["mid"], r["uid"]) for r in dau.daily_active_devices(p).collect())
    assert rows == [("2024-01-01", "a", "u"), ("2024-01-01", "b", "1"), ("2024-01-01", "b ", None),
                    ("2024-01-02", "a", "u")]


def test_hourly_maps_and_empty_day(spark):
    p = posts(spark, [(9 * 3600 + 600, startup("a")), (15 * 3600, startup("a"))])
    table = dau.daily_active_devices(p)
    r = reports.dau_vs_yesterday(table, "2024-01-01").first()
    assert r["today"] == {"09": 1} and r["yesterday"] == {}
    no_orders = cdc.accepted_orders(changes(spark, [_entry(1, "x", "INSERT", [])]))
    totals = reports.dashboard_totals(table, no_orders, "2024-02-01").collect()
    assert [(r["pos"], r["id"], r["value"]) for r in sorted(totals)] == [
        (1, "dau", "0"), (2, "new_mid", "0"), (3, "order_amount", "0.00")]


def test_rings_match_union_find(spark):
    edges = [("d1", "1"), ("d2", "1"), ("d2", "2"), ("d3", "3"), ("d4", "3"), ("d5", "4"),
             ("d3", "5"), ("d6", "5")]
    p = posts(spark, [(i, ev(u, mid=m)) for i, (m, u) in enumerate(edges)])
    got = {(r["node_type"], r["node"]): (r["component"], r["devices"], r["accounts"])
           for r in rings.account_device_rings(p).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for m, u in edges:
        parent[find(("device", m))] = find(("account", u))
    groups = {}
    for m, u in edges:
        for n in (("device", m), ("account", u)):
            groups.setdefault(find(n), set()).add(n)
    want = {}
    for members in groups.values():
        comp = min(n[1] for n in members if n[0] == "device")
        dev = sum(1 for n in members if n[0] == "device")
        for n in members:
            want[n] = (comp, dev, len(members) - dev)
    assert got == want


def test_day_range_scan_equals_full_table(spark):
    """Limiting the scan to the receive-time range of some days loses no row."""
    import os

    from shopstream.sources import read_app_log
    log = read_app_log(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    zone = "Asia/Shanghai"
    full = dau.daily_active_devices(log, zone).where(F.col("logDate").between("2024-03-06", "2024-03-08"))
    part = dau.dau_for_days(log, "2024-03-06", "2024-03-08", zone)
    assert sorted(full.collect()) == sorted(part.collect())
    lo = alerts.alerts_for_days(log, "2024-03-06", "2024-03-08", zone).collect()
    whole = alerts.coupon_alerts(log, zone).where(
        day_of(F.col("ts"), zone).between("2024-03-06", "2024-03-08")).collect()
    assert sorted(lo) == sorted(whole)

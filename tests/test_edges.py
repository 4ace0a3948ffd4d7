"""Clock changes, line breaks in amounts and long chains of devices, on rows made up for the test."""

from pyspark.sql import functions as F

from shopstream.functions.clock import day_of, hour_of
from shopstream.functions.orders import reject_reason
from shopstream.operators.rings import components


def test_day_and_hour_ignore_the_session_zone(spark):
    # 02:30 UTC on the day New York's clocks go forward, 06:30 UTC on the day they go back.
    frame = spark.createDataFrame([(1710037800000,), (1730615400000,)], "ms long")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = frame.select(day_of(F.col("ms"), "UTC"), hour_of(F.col("ms"), "UTC")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(row) for row in rows] == [("2024-03-10", "02"), ("2024-11-03", "06")]


def test_amount_with_a_line_break_is_rejected(spark):
    order = {"id": "1", "consignee": "a", "consignee_tel": "13800000000", "create_time": "2024-03-04 00:00:00"}
    rows = [(order | {"total_amount": text},) for text in ("12.50", "12.50\n")]
    frame = spark.createDataFrame(rows, "m map<string,string>")
    assert [row[0] for row in frame.select(reject_reason(F.col("m"))).collect()] == [None, "bad_amount"]


def test_a_chain_of_devices_is_one_ring(spark):
    links = [(f"m{k:03}", f"u{j:03}") for k in range(500) for j in (k, k + 1)]
    devices, accounts = components(spark.createDataFrame(links, "mid string, uid string"))
    assert {row.label for row in devices.union(accounts).collect()} == {"m000"}

"""Stored tables that batches are merged into, on rows made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from shopstream.operators import cdc
from shopstream.sinks.catalog import columns_of, create_table, new_database, replace_partitions
from shopstream.sources.tables import DB_CHANGES_SCHEMA
from shopstream.streaming.state import read_order_state, state_table


def entry(change, kind, rows):
    return (change, "shopdb", "order_info", "ROWDATA", kind, 1000 * change, rows)


@pytest.fixture
def feed():
    """Orders inserted, changed, deleted and inserted again; entries in any order, some of them twice."""
    rng = random.Random(3)
    made = [entry(k, rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]),
                  [{"id": str(rng.randrange(12)), "order_status": str(k)} for _ in range(rng.randint(1, 3))])
            for k in range(80)]
    made += rng.sample(made, 10) + [entry(99, "INSERT", [{"id": "", "order_status": "x"}])]
    rng.shuffle(made)
    return made


@pytest.mark.parametrize("fold_every", [2, 100])
def test_state_equals_the_batch_job_after_every_batch(spark, feed, fold_every):
    table = state_table(f"{new_database(spark, 'state')}.orders", fold_every)
    assert read_order_state(spark, table).count() == 0
    for batch in range(5):
        lot = spark.createDataFrame(feed[18 * batch:18 * batch + 18], DB_CHANGES_SCHEMA)
        for _ in range(1 + batch % 2):  # every second batch is replayed
            table.merge(cdc.state_changes(lot), batch)
        so_far = spark.createDataFrame(feed[:18 * batch + 18], DB_CHANGES_SCHEMA)
        expected = cdc.order_state(so_far)
        got = read_order_state(spark, table).select(expected.columns)
        assert sorted(got.collect()) == sorted(expected.collect())
    parts = spark.sql(f"SHOW PARTITIONS {table.name}").count()
    assert parts == (2 if fold_every == 2 else 5)
    before = sorted(read_order_state(spark, table).collect())
    for _ in range(2):
        table.fold(spark)
        assert spark.sql(f"SHOW PARTITIONS {table.name}").count() == 1
        assert sorted(read_order_state(spark, table).collect()) == before


def test_replacing_days_leaves_the_others_alone(spark):
    name = f"{new_database(spark, 'days')}.t"
    first = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02"), (3, "2024-01-03"), (4, "2024-01-04")], "n int, day string")
    create_table(spark, name, columns_of(first), ["day"])
    replace_partitions(first, name, ["day"])
    reader = spark.table(name)
    assert reader.count() == 4
    # The second day gets other rows, the third has none left.
    again = spark.createDataFrame([(20, "2024-01-02"), (21, "2024-01-02")], "n int, day string")
    replace_partitions(again, name, ["day"], lambda day: "2024-01-02" <= day[0] <= "2024-01-03")
    assert sorted(row.n for row in spark.table(name).collect()) == [1, 4, 20, 21]
    replace_partitions(again.where(F.lit(False)), name, ["day"], lambda day: True)
    assert spark.table(name).count() == 0


def test_alert_stream_reads_only_open_days(spark, tmp_path):
    """Made-up log of ten days, one batch a day: alerts equal the batch job's, and old days leave the event table."""
    from shopstream.operators.alerts import coupon_alerts
    from shopstream.streaming import alerts as stream
    from shopstream.streaming import common

    day = 86_400_000
    body = '{"logType":"event","mid":"m%d","uid":"%d","eventId":"%s"}'
    rows = [(1000 * d + k, d * day + 50_000_000 + k * 7_000, body % (k % 2, k % 5, "clickItem" if k % 90 == 89 else "coupon"))
            for d in range(10) for k in range(200)]
    rows.append((99_999, 400 * day, body % (9, 9, "flush")))
    for d in range(11):
        lot = [row for row in rows if row[0] // 1000 == d] or rows[-1:]
        frame = spark.createDataFrame(lot, "log_offset bigint, received_ms bigint, body string").coalesce(1)
        frame.write.parquet(f"{tmp_path}/landing/{d:02}")
    database = new_database(spark, "alerts")
    assert stream.read_alerts(spark, database).count() == 0
    stream.start_coupon_alerts(common.log_stream(spark, f"{tmp_path}/landing", 1), database, f"{tmp_path}/cp",
                               trigger_seconds=None).awaitTermination()
    log = spark.createDataFrame(rows, "log_offset bigint, received_ms bigint, body string")
    expected, got = coupon_alerts(log), stream.read_alerts(spark, database)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.select(got.columns).collect())) != []
    assert spark.sql(f"SHOW PARTITIONS {database}.alert_events").count() <= 2
    assert spark.sql(f"SHOW PARTITIONS {database}.alert_marks").count() <= 2

"""Totals kept by differences. All posts and orders are made up for the tests."""

import uuid

import pytest

from shopstream.operators import cdc, dau, reports
from shopstream.sinks.catalog import new_database, partitions_of
from shopstream.sources.tables import APP_LOG_SCHEMA
from shopstream.streaming import common, totals
from tests.test_streams import entries, order

DAY = 86_400_000
START = '{"logType":"startup","mid":"%s"}'


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/{uuid.uuid4().hex[:8]}"


def test_totals_follow_late_startups_and_replaced_orders(spark, folder):
    """After every batch the totals equal those of all rows so far."""
    posts = [[(2, "a"), (2, "b"), (2, "a")], [(1, "a"), (3, "b")], [(1, "b"), (1, "a"), (0, "c")], []]
    feeds = [[(0, order()), (1, order("2"))], [(2, order(total_amount="7.25", create_time="2024-01-02 00:00:00"))],
             [(3, order("2", total_amount="abc")), (4, order(""))], [(5, order("3", total_amount="-1"))]]
    database, seen, offset = new_database(spark, "totals"), None, 0
    changes = entries(spark, [row for feed in feeds for row in feed])
    for n, (some, feed) in enumerate(zip(posts, feeds, strict=True)):
        rows = [(offset + i, day * DAY + 1, START % mid) for i, (day, mid) in enumerate(some)]
        log = spark.createDataFrame(rows, APP_LOG_SCHEMA)
        offset += len(rows)
        seen = log if seen is None else seen.unionByName(log)
        log.write.parquet(f"{folder}/log/{n}")
        start = sum(map(len, feeds[:n]))
        changes.where(f"change_id >= {start} and change_id < {start + len(feed)}").write.parquet(f"{folder}/feed/{n}")
        for query in totals.start_daily_totals(
                common.log_stream(spark, f"{folder}/log"), common.change_stream(spark, f"{folder}/feed"), database,
                f"{folder}/cp", log_watermark="10 days", trigger_seconds=None):
            query.awaitTermination()
        devices = dau.daily_active_devices(seen)
        orders = cdc.accepted_orders(changes.where(f"change_id < {start + len(feed)}"))
        assert sorted(totals.read_totals(spark, database).collect()) == sorted(reports.daily_totals(devices, orders).collect())


def test_a_batch_writes_only_the_days_it_touches_and_once(spark):
    database = new_database(spark, "totals")
    table = totals.figures_table(f"{database}.figures", totals.DEVICE_FIGURES, fold_every=3)
    batches = [[("d1", 2, 2), ("d2", 1, 0)], [("d2", 1, 1), ("d2", 1, 0)], [("d1", 0, -1), ("d0", 1, 1)]]
    for batch_id, rows in enumerate(batches):
        changes = spark.createDataFrame(rows, "day string, dau long, new_devices long")
        for _ in range(2):  # the second time is a replay
            totals.add_differences(table, totals.DEVICE_FIGURES, changes, batch_id)
        if batch_id == 1:
            assert spark.table(table.name).where("batch = '000000000001'").select("day").collect() == [("d2",)]
    assert sorted(table.read(spark).drop("version").collect()) == [("d0", 1, 1), ("d1", 2, 1), ("d2", 3, 1)]
    assert len(partitions_of(spark, table.name)) == 1


def test_orders_share_state_in_groups(spark, folder, monkeypatch):
    """A call for each order would cost far more than its work."""
    monkeypatch.setattr(totals, "GROUPS", 4, raising=False)
    entries(spark, [(n, order(str(n))) for n in range(60)]).write.parquet(f"{folder}/feed")
    sums = []
    query = common.start(totals.order_differences(common.change_stream(spark, f"{folder}/feed")),
                         lambda rows, _: sums.extend(rows.groupBy().sum("orders").collect()), f"{folder}/cp", None, "groups")
    query.awaitTermination()
    assert sum(row[0] or 0 for row in sums) == 60
    assert max(progress.stateOperators[0].numRowsTotal for progress in query.recentProgress) <= 4

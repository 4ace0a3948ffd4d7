"""Approximate reports stay within their error bounds of the exact ones."""

import math
import os
from collections import defaultdict

import pytest

from shopstream.operators import cdc
from shopstream.plans import jobs
from shopstream.sources import read_db_changes
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(data_root(), request.param)


def test_active_devices(spark, base):
    exact = {row.logDate: row["count"] for row in jobs.daily_active_devices(spark, base).groupBy("logDate").count().collect()}
    found = {row.logDate: row.devices for row in jobs.approx_dau(spark, base).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[day] - exact[day]) <= 0.05 * exact[day] for day in exact)


def test_hourly_active_devices(spark, base):
    exact = {row[:2]: row.devices for row in jobs.hourly_active_devices(spark, base).select("logDate", "logHour", "devices").collect()}
    found = {row[:2]: row.devices
             for row in jobs.approx_hourly_active_devices(spark, base).select("logDate", "logHour", "devices").collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[hour] - exact[hour]) <= 0.05 * exact[hour] for hour in exact)


def test_top_clicked_items(spark, base):
    """Counts within 0.1 % of the day's clicks; no item listed or left out that differs by more than twice that."""
    k = 10
    exact, found = defaultdict(dict), defaultdict(list)
    for row in jobs.top_clicked_items(spark, base, k=1 << 30).collect():
        exact[row.logDate][row.itemId] = row.clicks
    for row in sorted(jobs.approx_top_clicked_items(spark, base, k=k).collect(), key=lambda row: row["rank"]):
        found[row.logDate].append((row["rank"], row.itemId, row.clicks))
    assert found.keys() == exact.keys()
    for day, rows in found.items():
        clicks, total = exact[day], sum(exact[day].values())
        kth = sorted(clicks.values(), reverse=True)[:k][-1]
        assert [rank for rank, _, _ in rows] == list(range(1, min(k, len(clicks)) + 1))
        assert [n for _, _, n in rows] == sorted((n for _, _, n in rows), reverse=True)
        assert all(abs(n - clicks[item]) <= 0.001 * total and clicks[item] >= kth - 0.002 * total for _, item, n in rows)
        assert {item for item, n in clicks.items() if n > kth + 0.002 * total} <= {item for _, item, _ in rows}


def test_order_amount_quantiles(spark, base):
    """Each quantile is an amount of the day whose rank is within 1 % of the exact one."""
    amounts = defaultdict(list)
    for row in cdc.accepted_orders(read_db_changes(spark, base)).select("create_date", "total_amount").collect():
        amounts[row.create_date].append(float(row.total_amount))
    found = {row.create_date: row for row in jobs.order_amount_quantiles(spark, base).collect()}
    assert found.keys() == amounts.keys()
    for day, values in amounts.items():
        row, values = found[day], sorted(values)
        assert row.orders == len(values) and row.p50 <= row.p90 <= row.p99
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            assert min(abs(rank - math.ceil(q * len(values))) for rank in ranks) <= 0.01 * len(values)

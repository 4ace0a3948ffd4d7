"""Loading the serving tables and replacing some of their days."""

import os

import pytest
from pyspark.sql import functions as F

from shopstream.plans import jobs, loads
from shopstream.sinks.catalog import new_database
from tests.conftest import data_root

TABLES = {"daily_active_devices": jobs.daily_active_devices, "orders": jobs.order_ingest,
          "coupon_alerts": jobs.coupon_alerts, "sale_detail": jobs.sale_detail, "order_rejects": jobs.order_rejects}


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def database(spark, base):
    name = new_database(spark, "loads")
    loads.serving_tables_load(spark, base, name)
    return name


def rows(frame, columns):
    return sorted(map(repr, frame.select(*columns).collect()))


@pytest.mark.parametrize("table", TABLES)
def test_tables_hold_what_their_jobs_return(spark, base, database, table):
    expected = TABLES[table](spark, base)
    assert rows(spark.table(f"{database}.{table}"), expected.columns) == rows(expected, expected.columns)


def test_report_and_second_load(spark, base, database):
    report = loads.serving_report(spark, database)
    first = rows(report, report.columns)
    totals = {row.day: row for row in jobs.daily_totals(spark, base).collect()}
    for row in report.collect():
        if row.day in totals:
            assert (row.active_devices, row.order_amount) == (totals[row.day].dau, totals[row.day].order_amount)
    again = loads.serving_tables_load(spark, base, database)
    assert rows(again, report.columns) == first and len(first) > 10


@pytest.mark.parametrize("table, backfill", [("daily_active_devices", loads.dau_backfill),
                                             ("coupon_alerts", loads.alert_backfill),
                                             ("sale_detail", loads.sale_detail_backfill)])
def test_backfill_replaces_only_its_days(spark, base, table, backfill):
    """Rows that a table should not hold go within the days, and only there."""
    name, day = new_database(spark, "backfills"), loads.DAYS[table]
    backfill(spark, base, database=name)
    good = spark.table(f"{name}.{table}")
    columns = good.columns
    expected = rows(good, columns)
    wrong = good.limit(1).drop(day).crossJoin(spark.createDataFrame([("2024-03-05",), ("2024-03-09",)], f"{day} string"))
    wrong = spark.createDataFrame(wrong.collect(), wrong.schema)
    loads.store(wrong, name, table, "2024-03-05", "2024-03-09")
    backfill(spark, base, "2024-03-05", "2024-03-08", database=name)
    left = spark.table(f"{name}.{table}")
    outside = left.where(F.col(day) != "2024-03-09")
    assert rows(outside, columns) == [row for row in expected if f"{day}='2024-03-09'" not in row]
    assert left.where(F.col(day) == "2024-03-09").count() == 1

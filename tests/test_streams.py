"""Streams over a few feed entries. All orders, names and phones are made up for the tests."""

import uuid

import pytest
from pyspark.sql import functions as F

from shopstream.operators import cdc, sales
from shopstream.sinks.tables import write_archive
from shopstream.sources.tables import DB_CHANGES_SCHEMA
from shopstream.streaming import common
from shopstream.streaming import orders as order_stream
from shopstream.streaming import sales as sale_stream

BASE_MS = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC
MINUTE = 60_000


def order(oid="1", user="7", **other):
    return {"id": oid, "consignee": "Testperson", "consignee_tel": "13812345678", "total_amount": "12.50",
            "create_time": "2024-01-01 00:00:00", "user_id": user, "order_status": "1001"} | other


def line(lid="1", oid="1"):
    return {"id": lid, "order_id": oid, "sku_id": "5", "sku_name": "cup", "order_price": "3.10"}


def entries(spark, rows):
    """rows: (minutes after BASE_MS, row map); maps with an order_id are lines."""
    data = [(i, "shopdb", "order_detail" if "order_id" in m else "order_info", "ROWDATA", "INSERT",
             BASE_MS + minute * MINUTE, [m]) for i, (minute, m) in enumerate(rows)]
    return spark.createDataFrame(data, DB_CHANGES_SCHEMA)


def landed(spark, folder, changes):
    changes.write.parquet(f"{folder}/landing/all")
    return common.change_stream(spark, f"{folder}/landing")


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/{uuid.uuid4().hex[:8]}"


def test_stored_orders_hold_no_full_name_or_phone(spark, folder):
    changes = entries(spark, [(0, order()), (1, order("2", total_amount="1" * 15)), (2, order("3")),
                              (3, order("3", total_amount="abc")), (4, order(""))])
    order_stream.start_order_ingest(landed(spark, folder, changes), f"{folder}/out", f"{folder}/cp",
                                    trigger_seconds=None).awaitTermination()
    stored = spark.read.parquet(f"{folder}/out/orders")
    text = " ".join(map(str, stored.collect()))
    assert stored.count() == 5 and "Testperson" not in text and "13812345678" not in text
    kept = order_stream.read_orders(spark, f"{folder}/out")
    assert kept.collect() == cdc.order_ingest(changes).collect()
    assert [r.id for r in kept.collect()] == ["1"]
    rejected = order_stream.read_rejects(spark, f"{folder}/out")
    found = sorted((r.change_id, r.reason) for r in rejected.collect())
    assert found == [(1, "bad_amount"), (3, "bad_amount"), (4, "missing_id")]
    assert sorted(rejected.collect()) == sorted(cdc.order_rejects(changes).collect())


@pytest.mark.parametrize("rows, lines", [
    ([(0, order()), (1, line())], ["1"]),
    ([(0, order()), (1, line()), (61, order())], []),  # inserted again, too late for its line
    ([(0, order()), (1, line()), (2, order(user="404"))], []),  # now of an unknown user
    ([(0, order()), (1, line()), (2, order(total_amount="abc"))], []),  # now rejected
    ([(0, order()), (1, line()), (2, line(oid="9"))], []),  # moved to an order that doesn't exist
    ([(0, order()), (1, line()), (2, order())], ["1"]),
    ([(0, order())], []),
])
def test_streamed_sales_equal_the_batch_job(spark, folder, rows, lines):
    changes = entries(spark, rows)
    users = spark.createDataFrame([(7, "F", "1", None)], "id long, gender string, user_level string, birthday date")
    for query in sale_stream.start_sale_detail(landed(spark, folder, changes), lambda: users, f"{folder}/out",
                                               f"{folder}/cp", trigger_seconds=None):
        query.awaitTermination()
    found = sale_stream.read_sales(spark, f"{folder}/out")
    batch = sales.sale_detail(cdc.accepted_orders(changes), cdc.order_lines(changes), users)
    assert [r.order_detail_id for r in found.collect()] == lines
    assert found.select(F.struct(*batch.columns)).collect() == batch.select(F.struct(*batch.columns)).collect()


def test_a_post_with_line_breaks_stays_one_archive_line(spark, folder):
    posts = spark.createDataFrame([('{"a":1,\r\n"b":2}', "2024-01-01")], "stamped string, dt string")
    write_archive(posts, folder)
    assert [r.value for r in spark.read.text(folder).collect()] == ['{"a":1,  "b":2}']

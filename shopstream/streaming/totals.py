"""Per-day dashboard totals kept up to date from the log and the change feed.

State remembers what each device and each order adds to the totals, so a micro-batch yields only differences: a
device active on one more day, the day on which it was new moving back, an order replaced by a later insert. A
batch thus costs what it changes and the state of the groups of devices and orders that it touches. State lasts as long
as the devices and orders; for large shops keep it on disk with Spark's RocksDB state store.
"""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shopstream import DEFAULT_ZONE
from shopstream.functions import json_text as J
from shopstream.functions.orders import amount
from shopstream.operators.logs import startups
from shopstream.operators.reports import MONEY
from shopstream.sinks.catalog import KeyedTable
from shopstream.streaming.common import LOG_WATERMARK, event_time, start
from shopstream.streaming.orders import order_insert_rows

DEVICE_FIGURES = ("dau", "new_devices")
ORDER_FIGURES = ("orders", "cents")
#: Devices, and orders, share their state in so many groups: a call for each of them would cost far more than its work.
#: A running stream must keep the number.
GROUPS = 1 << 14


def _figures_schema(figures: tuple[str, ...]) -> str:
    return "day string, " + ", ".join(f"{f} bigint" for f in figures)


def _grouped(rows: DataFrame, key: str) -> GroupedData:
    return rows.withColumn("group", F.pmod(F.xxhash64(key), F.lit(GROUPS))).groupBy("group")


class Changes:
    """Differences summed by day."""

    def __init__(self) -> None:
        self.days: dict[str, tuple[int, int]] = {}

    def add(self, day: str | None, one: int, other: int) -> None:
        if day is not None:
            before = self.days.get(day, (0, 0))
            self.days[day] = (before[0] + one, before[1] + other)

    def rows(self, figures: tuple[str, ...]) -> pd.DataFrame:
        found = [(day, *sums) for day, sums in self.days.items() if any(sums)]
        return pd.DataFrame(found, columns=["day", *figures]).astype({figure: "int64" for figure in figures})


def device_differences(posts: DataFrame, zone: str = DEFAULT_ZONE, watermark: str = LOG_WATERMARK) -> DataFrame:
    """What each device's startups change in the days' active and new devices."""

    def differences(key, batches, state):
        known, changes = json.loads(state.get[0]) if state.exists else {}, Changes()
        # No startup of a day comes once the watermark is past the day in every zone.
        passed = dt.datetime.fromtimestamp(max(state.getCurrentWatermarkMs(), 0) / 1000, dt.UTC) - dt.timedelta(days=2)
        passed = passed.strftime("%Y-%m-%d")
        for rows in batches:
            for mid, day in zip(rows["mid"], rows["logDate"], strict=True):
                first, days = known.get(mid, (None, []))
                if day in days:
                    continue
                changes.add(day, 1, 0)
                if first is None or day < first:
                    changes.add(day, 0, 1)
                    changes.add(first, 0, -1)
                    first = day
                known[mid] = (first, [*(d for d in days if d >= passed), day])
        state.update((json.dumps(known),))
        yield changes.rows(DEVICE_FIGURES)

    # Only a device's first startup of a day goes on, so a busy device is no large group.
    daily = (startups(posts, zone).select("mid", "logDate", event_time(F.col("ts")).alias("event_time"))
             .withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(["mid", "logDate"]))
    return _grouped(daily, "mid").applyInPandasWithState(
        differences, _figures_schema(DEVICE_FIGURES), "known string", "append", "NoTimeout")


def order_differences(changes: DataFrame) -> DataFrame:
    """What inserted orders change in the days' accepted orders and revenue.

    The latest insert of an id counts, however late it arrives; while that one is rejected, the order adds nothing.
    """

    def differences(key, batches, state):
        known, changes = json.loads(state.get[0]) if state.exists else {}, Changes()
        for rows in batches:
            columns = [rows[name].tolist() for name in ("id", "change_id", "pos", "day", "cents")]
            for order, change_id, pos, day, cents in zip(*columns, strict=True):
                last_id, last_pos, old_day, old_cents = known.get(order, (-1, -1, None, 0))
                if (change_id, pos) > (last_id, last_pos):
                    day = day if isinstance(day, str) else None
                    changes.add(old_day, -1, -old_cents)
                    changes.add(day, 1, cents)
                    known[order] = (change_id, pos, day, cents)
        state.update((json.dumps(known),))
        yield changes.rows(ORDER_FIGURES)

    rows = order_insert_rows(changes).where(J.present(F.col("id")))
    accepted = F.col("reason").isNull()
    # Cents of a rejected order are never read; 0 keeps the column whole numbers in pandas.
    cents = F.when(accepted, (amount(F.col("total_amount")) * 100).cast("bigint")).otherwise(0)
    rows = rows.select("id", "change_id", "pos", F.when(accepted, F.substring("create_time", 1, 10)).alias("day"),
                       cents.alias("cents"))
    return _grouped(rows, "id").applyInPandasWithState(
        differences, _figures_schema(ORDER_FIGURES), "known string", "append", "NoTimeout")


def figures_table(name: str, figures: tuple[str, ...], fold_every: int = 50) -> KeyedTable:
    """Figures per day, each day as the latest batch that changed it left it."""
    def latest(rows: DataFrame) -> DataFrame:
        best = rows.groupBy("day").agg(F.max_by(F.struct(*figures, "version"), "version").alias("b"))
        return best.select("day", "b.*")

    return KeyedTable(name, f"{_figures_schema(figures)}, version bigint", latest, fold_every=fold_every)


def add_differences(table: KeyedTable, figures: tuple[str, ...], rows: DataFrame, batch_id: int) -> None:
    """Add a batch's differences to the days that they touch; a replayed batch changes nothing."""
    # The write also completes the batch's state where nothing is left to add.
    known = table.read(rows.sparkSession)
    if not known.where(F.col("version") >= batch_id).isEmpty():
        rows.write.format("noop").mode("overwrite").save()
        return
    sums = rows.groupBy("day").agg(*[F.sum(f).alias(f"more_{f}") for f in figures])
    added = sums.join(known, "day", "left").select(
        "day", *[(F.coalesce(f, F.lit(0)) + F.col(f"more_{f}")).alias(f) for f in figures],
        F.lit(batch_id).cast("bigint").alias("version"))
    table.merge(added, batch_id)


def totals_tables(database: str) -> tuple[KeyedTable, KeyedTable]:
    """The stored figures of devices and of orders."""
    return (figures_table(f"{database}.device_totals", DEVICE_FIGURES),
            figures_table(f"{database}.order_totals", ORDER_FIGURES))


def start_daily_totals(posts: DataFrame, changes: DataFrame, database: str, checkpoint: str,
                       zone: str = DEFAULT_ZONE, log_watermark: str = LOG_WATERMARK,
                       trigger_seconds: float | None = 3.0):
    """Keep the totals in two tables of the catalog's ``database``; returns both queries."""
    devices, orders = totals_tables(database)
    return (start(device_differences(posts, zone, log_watermark),
                  lambda rows, batch_id: add_differences(devices, DEVICE_FIGURES, rows, batch_id),
                  f"{checkpoint}/devices", trigger_seconds, "device_totals"),
            start(order_differences(changes),
                  lambda rows, batch_id: add_differences(orders, ORDER_FIGURES, rows, batch_id),
                  f"{checkpoint}/orders", trigger_seconds, "order_totals"))


def read_totals(spark: SparkSession, database: str) -> DataFrame:
    """The totals of every day that has active devices or accepted orders."""
    devices, orders = (table.read(spark).drop("version") for table in totals_tables(database))
    both = devices.join(orders.where("orders > 0"), "day", "full_outer")
    return both.select("day", F.coalesce("dau", F.lit(0)).alias("dau"),
                       F.coalesce("new_devices", F.lit(0)).alias("new_devices"),
                       (F.coalesce("cents", F.lit(0)).cast("decimal(20,0)") / 100).cast(MONEY).alias("order_amount"))

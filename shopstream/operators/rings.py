"""Coupon rings: connected groups of accounts and devices linked by coupon use.

Coupon farms spread over many devices and many accounts. Linking each account
to every device it took a coupon on and taking connected components exposes
the whole farm. Components are found by label propagation on the edge list:
every device starts labelled with its own id; an account takes the smallest
label of its devices, a device the smallest label of its accounts, until no
label changes. Each round also follows labels one step on, so that long chains
need few rounds. Labels only decrease, so the loop ends with each component
labelled by its smallest device id. Each round is a pair of distributed joins
and aggregates; only a changed-label flag returns to the driver, and the labels
are written as a table in the shared folder every round so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream import DEFAULT_ZONE
from shopstream.functions import json_text as J
from shopstream.operators.logs import decode_posts
from shopstream.session import materialize


def coupon_edges(app_log: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct (mid, uid) pairs of coupon events with a device and an account."""
    ev = decode_posts(app_log, ("mid", "uid", "eventId"), zone, ("event",))
    return (ev.where((F.col("eventId") == "coupon") & J.present(F.col("mid"))
                     & J.present(F.col("uid")))
            .select("mid", "uid").distinct())


def components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(device labels (mid, label), account labels (uid, label)) of a bipartite edge list."""
    edges = materialize(edges, "ring-edges")
    devices = edges.select("mid").distinct().withColumn("label", F.col("mid"))
    while True:
        accounts = (edges.join(devices, "mid").groupBy("uid")
                    .agg(F.min("label").alias("label")))
        nearest = (edges.join(accounts, "uid").groupBy("mid")
                   .agg(F.min("label").alias("label")))
        # A label names a device; taking over that device's label shortens long chains quickly.
        named = devices.select(F.col("mid").alias("label"), F.col("label").alias("beyond"))
        updated = nearest.join(named, "label").select("mid", F.least("label", "beyond").alias("label"))
        updated = materialize(updated, "ring-labels")
        moved = (updated.join(devices.withColumnRenamed("label", "old"), "mid")
                 .where(F.col("label") != F.col("old")))
        devices = updated
        if moved.isEmpty():
            # Device labels did not move, so the account labels of this round are final.
            return devices, accounts


def account_device_rings(app_log: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One row per device or account node: its component (smallest device id in
    it) and the component's device and account counts."""
    devices, accounts = components(coupon_edges(app_log, zone))
    nodes = (devices.select(F.lit("device").alias("node_type"), F.col("mid").alias("node"),
                            F.col("label").alias("component"))
             .unionByName(accounts.select(F.lit("account").alias("node_type"),
                                          F.col("uid").alias("node"),
                                          F.col("label").alias("component"))))
    sizes = nodes.groupBy("component").agg(
        F.count_if(F.col("node_type") == "device").alias("devices"),
        F.count_if(F.col("node_type") == "account").alias("accounts"))
    return nodes.join(sizes, "component").select("node_type", "node", "component",
                                                  "devices", "accounts")


def coupon_ring_alerts(app_log: DataFrame, alerts: DataFrame, min_accounts: int = 3,
                       zone: str = DEFAULT_ZONE) -> DataFrame:
    """Rings of at least ``min_accounts`` accounts with the alerts of their devices, most alerts first."""
    nodes = account_device_rings(app_log, zone).where(F.col("accounts") >= min_accounts)
    devices = nodes.where(F.col("node_type") == "device").select("component", "devices", "accounts", F.col("node").alias("mid"))
    raised = alerts.select("mid", "id", "ts", "uids")
    found = devices.join(raised, "mid", "left")
    counted = found.groupBy("component").agg(
        F.first("devices").alias("devices"), F.first("accounts").alias("accounts"), F.count("id").alias("alerts"),
        F.count_distinct(F.when(F.col("id").isNotNull(), F.col("mid"))).alias("alert_devices"),
        F.min("ts").alias("first_alert"), F.max("ts").alias("last_alert"))
    people = (found.select("component", F.explode("uids").alias("uid")).groupBy("component")
              .agg(F.count_distinct("uid").alias("alert_accounts")))
    # Few counts differ, so ranks come from a table of these.
    sizes = counted.groupBy("alerts").agg(F.count(F.lit(1)).alias("rings"))
    above = F.sum("rings").over(Window.orderBy(F.desc("alerts")).rowsBetween(Window.unboundedPreceding, -1))
    ranks = sizes.select("alerts", (F.coalesce(above, F.lit(0)) + 1).alias("rank"))
    return (counted.join(people, "component", "left").join(ranks, "alerts")
            .select("component", "devices", "accounts", "alerts", "alert_devices",
                    F.coalesce("alert_accounts", F.lit(0)).alias("alert_accounts"), "first_alert", "last_alert", "rank"))

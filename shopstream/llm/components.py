"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import settle


def smallest_reachable(links: DataFrame) -> DataFrame:
    """`id` and `component`, the smallest id reachable, for every id in the links (`a`, `b`).

    Each round takes the least label among neighbours and then the label of that label, which shortens
    long chains by half; it ends when no label changes.
    """
    both = settle(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels = settle(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")))
    while True:
        named = labels.select(F.col("id").alias("b"), "component")
        near = both.join(named, "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select(
            "id", F.least("component", "near").alias("component"), F.col("component").alias("before")
        )
        next_of = labels.select(F.col("id").alias("component"), F.col("component").alias("beyond"))
        moved = lower.join(next_of, "component").select("id", F.least("component", "beyond").alias("component"), "before")
        moved = settle(moved)
        labels = moved.select("id", "component")
        if moved.where(F.col("component") != F.col("before")).isEmpty():
            return labels

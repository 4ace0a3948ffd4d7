"""Replay-safe table writes on plain Parquet folders.

Parquet has no upsert. Keyed tables (DAU, orders, alerts) are written one
batch at a time into ``batch_id=<n>/<part col>=<value>/`` folders; writing batch
n again replaces exactly what batch n wrote, so a replayed batch changes
nothing. Readers keep one row per key with an
aggregate (earliest or latest wins), and a compaction job folds the batches
into one clean copy. Backfills overwrite only the day partitions they cover.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite_partitions(df: DataFrame, path: str, partition_cols, fmt: str = "parquet") -> None:
    """Replace the partitions present in ``df``; leave all others as they are."""
    (df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).save(path))


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_col: str | None = None) -> None:
    """Write one batch of a table below ``root/batch_id=<n>/``.

    The batch folder is replaced as a whole, so writing the same batch again
    (a replay after a failure) leaves the table as one write would.
    """
    w = df.write.mode("overwrite")
    if partition_col:
        w = w.partitionBy(partition_col)
    w.parquet(batch_path(root, batch_id))


def read_table(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All rows of a table written with :func:`write_batch` (batch_id included)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def one_line(json: Column) -> Column:
    """JSON text without line breaks, which are mere white space there but would end a text record."""
    return F.regexp_replace(json, r"[\r\n]", " ")


def write_archive(stamped: DataFrame, path: str) -> None:
    """Stamped log lines as text files, one folder per receive day."""
    (stamped.select(one_line(F.col("stamped")).alias("value"), "dt").write.mode("overwrite")
     .partitionBy("dt").text(path))


def write_topics(messages: DataFrame, path: str, value_col: str = "value") -> None:
    """Messages as text, one folder per topic (a file-based stand-in for a broker).

    With a Kafka connector on the classpath, write the same ``topic`` and
    ``value`` columns with ``format('kafka')`` instead.
    """
    (messages.select(one_line(F.col(value_col)).alias("value"), "topic").write.mode("overwrite")
     .partitionBy("topic").text(path))

"""Stored tables in Spark's catalog, whose partitions are replaced by pointing them at new files.

New rows are first written in full to a folder of their own. A partition then changes over with one call to the
catalog, so readers find either its old files or its new ones. A catalog that outlives the session
(a Hive metastore) keeps the tables for other sessions; files that no partition points at any more can be removed when
no reader is left on them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.session import new_work_dir

BATCH = "batch"


def new_database(spark: SparkSession, purpose: str) -> str:
    """A new, empty database in the shared folder."""
    name = f"{purpose}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{new_work_dir(spark, purpose)}'")
    return name


def create_table(spark: SparkSession, name: str, columns: str, partitions: list[str]) -> None:
    """Create the table if it does not exist yet; ``columns`` include those that partition it.

    It names its location, which makes it external: dropping a partition leaves the files to readers that still use them.
    """
    database, table = name.split(".")
    folder = spark.sql(f"DESCRIBE DATABASE {database}").where("info_name = 'Location'").first()["info_value"]
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY ({', '.join(partitions)}) "
              f"LOCATION '{folder}/{table}'")


def columns_of(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)


def partitions_of(spark: SparkSession, name: str) -> set[tuple[str, ...]]:
    """The values of every partition, in the order of the partition columns."""
    listed = spark.sql(f"SHOW PARTITIONS {name}").collect()
    return {tuple(part.split("=", 1)[1] for part in row[0].split("/")) for row in listed}


def _spec(columns: list[str], values: tuple[str, ...]) -> str:
    return "PARTITION (" + ", ".join(f"{c} = '{v}'" for c, v in zip(columns, values, strict=True)) + ")"


def replace_partitions(rows: DataFrame, name: str, columns: list[str],
                       stale: Callable[[tuple[str, ...]], bool] = lambda values: False) -> None:
    """Give each partition found in ``rows`` these rows alone; drop the other partitions that are ``stale``.

    Partition values must be plain text, such as days. All other partitions stay as they are.
    """
    spark = rows.sparkSession
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    folder = f"{location}/{uuid.uuid4().hex}"
    rows.write.partitionBy(*columns).parquet(folder)
    written = (spark.read.schema(rows.schema).parquet(folder).groupBy(*columns)
               .agg(F.min("_metadata.file_path").alias("file")).collect())
    before = partitions_of(spark, name)
    found = {tuple(row[c] for c in columns): row["file"].rsplit("/", 1)[0] for row in written}
    added = [f"{_spec(columns, values)} LOCATION '{path}'" for values, path in found.items() if values not in before]
    if added:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(added)}")
    for values in before & set(found):
        spark.sql(f"ALTER TABLE {name} {_spec(columns, values)} SET LOCATION '{found[values]}'")
    drop_partitions(spark, name, columns, [values for values in before - set(found) if stale(values)])


def drop_partitions(spark: SparkSession, name: str, columns: list[str], values: list[tuple[str, ...]]) -> None:
    if values:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(_spec(columns, v) for v in values)}")


@dataclass(frozen=True)
class KeyedTable:
    """A table that a stream merges its batches into, one row per key.

    ``best`` keeps one row per key of any rows; it may be applied to parts first and then to what is left of them.
    Each batch adds its own rows, which is all that a trigger writes; a replay puts the same rows in the same
    place. After every ``fold_every`` batches the parts of each day (or other value of ``by``) are folded into one,
    so that reading costs no more as the table ages. While that happens, readers find the old parts, the
    folded part or both, and ``best`` makes the same rows of all three.
    """

    name: str
    columns: str
    best: Callable[[DataFrame], DataFrame]
    by: str | None = None
    fold_every: int = 50

    @property
    def partitions(self) -> list[str]:
        return [*([self.by] if self.by else []), BATCH]

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch's rows, or put them in place of what the same batch wrote before."""
        spark, batch = rows.sparkSession, f"{batch_id:012}"
        create_table(spark, self.name, f"{self.columns}, {BATCH} string", self.partitions)
        names = [f"`{name}`" for name in spark.table(self.name).columns if name != BATCH]
        own = self.best(rows).select(*names, F.lit(batch).alias(BATCH))
        replace_partitions(own, self.name, self.partitions, lambda values: values[-1] == batch)
        if (batch_id + 1) % self.fold_every == 0:
            self.fold(spark)

    def fold(self, spark: SparkSession) -> None:
        """Fold the parts of each day into one; days that are one part already stay untouched."""
        parts = partitions_of(spark, self.name)
        count: dict[tuple, int] = {}
        for values in parts:
            count[values[:-1]] = count.get(values[:-1], 0) + 1
        old = [values for values in parts if count[values[:-1]] > 1]
        if not old:
            return
        rows = spark.table(self.name)
        if self.by:
            rows = rows.where(F.col(self.by).isin(sorted({values[0] for values in old})))
        # A replayed batch gets its own part back beside the folded one, never in its place.
        batch = f"{max(values[-1] for values in old)[:12]}-{uuid.uuid4().hex[:8]}"
        folded = self.best(rows.drop(BATCH)).withColumn(BATCH, F.lit(batch))
        replace_partitions(folded.select(rows.columns), self.name, self.partitions)
        drop_partitions(spark, self.name, self.partitions, old)

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per key."""
        create_table(spark, self.name, f"{self.columns}, {BATCH} string", self.partitions)
        return self.best(spark.table(self.name).drop(BATCH))

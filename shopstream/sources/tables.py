"""Raw inputs: client log posts, the database change feed and the user table.

Schemas are declared, never inferred, so a changed file fails loudly instead of
silently retyping a column. Readers only select; Catalyst pushes the callers'
filters and projections into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per received post: intake position, server receive time (epoch ms,
# the only trusted clock) and the posted JSON text.
APP_LOG_SCHEMA = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("received_ms", T.LongType()),
    T.StructField("body", T.StringType()),
])

# One row per change-feed entry; row_data holds one column->text map per row.
DB_CHANGES_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("db_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("exec_ms", T.LongType()),
    T.StructField("row_data", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
])

# The user table as the database holds it now.
USER_INFO_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("login_name", T.StringType()),
    T.StructField("nick_name", T.StringType()),
    T.StructField("phone_num", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("user_level", T.StringType()),
    T.StructField("birthday", T.DateType()),
    T.StructField("gender", T.StringType()),
    T.StructField("create_time", T.TimestampType()),
    T.StructField("operate_time", T.TimestampType()),
])


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_app_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(APP_LOG_SCHEMA).parquet(table_path(base_dir, "app_log"))


def read_db_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(DB_CHANGES_SCHEMA).parquet(table_path(base_dir, "db_changes"))


def read_user_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(USER_INFO_SCHEMA).parquet(table_path(base_dir, "user_info"))


def read_user_dimension(spark: SparkSession, base_dir: str | None = None,
                        jdbc_options: dict | None = None,
                        num_partitions: int = 64) -> DataFrame:
    """The whole user table, from the database or from a Parquet copy.

    With ``jdbc_options`` (url, dbtable, user, password, driver, ...) the table is
    read over JDBC in ``num_partitions`` parallel range scans on ``id``; the
    caller supplies ``lowerBound``/``upperBound`` (or they default to the id
    range the database reports). Without it, ``user_info`` under ``base_dir``.
    """
    if jdbc_options:
        opts = dict(jdbc_options)
        opts.setdefault("partitionColumn", "id")
        opts.setdefault("numPartitions", str(num_partitions))
        if "lowerBound" not in opts or "upperBound" not in opts:
            bounds = (spark.read.format("jdbc")
                      .options(**{k: v for k, v in opts.items()
                                  if k not in ("partitionColumn", "numPartitions", "dbtable")})
                      .option("query", f"select min(id) lo, max(id) hi from {opts['dbtable']}")
                      .load().first())
            opts["lowerBound"] = str(bounds["lo"] if bounds["lo"] is not None else 0)
            opts["upperBound"] = str(bounds["hi"] if bounds["hi"] is not None else 0)
        df = spark.read.format("jdbc").options(**opts).load()
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in USER_INFO_SCHEMA])
    if base_dir is None:
        raise ValueError("give base_dir or jdbc_options")
    return read_user_info(spark, base_dir)

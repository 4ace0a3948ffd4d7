"""Log intake: stamp, route and quarantine raw posts; measure their quality.

The intake edge receives whatever apps send. Each post is stamped with the
server receive time (replacing the device clock), filed under its receive day,
and routed to the startup or event stream. Posts that are not JSON objects go
to a quarantine with a reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream import DEFAULT_ZONE
from shopstream.functions import json_text as J
from shopstream.functions.clock import day_of
from shopstream.operators.logs import parse_posts


def route(body, parsed, substring_rule: bool = False):
    """'startup' or 'event'. By default on the logType field; under the
    substring rule whenever the raw text mentions startup."""
    if substring_rule:
        return F.when(body.contains("startup"), F.lit("startup")).otherwise(F.lit("event"))
    return (F.when(J.text(parsed, "logType") == F.lit("startup"), F.lit("startup"))
            .otherwise(F.lit("event")))


def stamp_posts(app_log: DataFrame, zone: str = DEFAULT_ZONE,
                substring_rule: bool = False) -> DataFrame:
    """Parsed posts, one per log_offset, with ``stamped``, ``topic``, ``dt`` and
    ``is_obj``. Both the accepted stream and the quarantine derive from this."""
    parsed = parse_posts(app_log.dropDuplicates(["log_offset"]))
    return parsed.select(
        "log_offset", "body", "is_obj",
        route(F.col("body"), F.col("v"), substring_rule).alias("topic"),
        J.with_number_field(F.col("body"), F.col("v"), "ts", F.col("received_ms")).alias("stamped"),
        day_of(F.col("received_ms"), zone).alias("dt"),
    )


def log_intake(app_log: DataFrame, zone: str = DEFAULT_ZONE,
               substring_rule: bool = False) -> DataFrame:
    """Accepted posts: log_offset, topic, stamped JSON and receive day."""
    return (stamp_posts(app_log, zone, substring_rule).where(F.col("is_obj"))
            .select("log_offset", "topic", "stamped", "dt"))


def quarantine(app_log: DataFrame) -> DataFrame:
    """Posts that are not JSON objects, with reason 'bad_json'."""
    parsed = parse_posts(app_log.dropDuplicates(["log_offset"]))
    return (parsed.where(~F.col("is_obj"))
            .select("log_offset", "body", F.lit("bad_json").alias("reason")))


def split_intake(stamped: DataFrame):
    """(accepted, quarantined) from the output of :func:`stamp_posts`."""
    ok = stamped.where(F.col("is_obj")).select("log_offset", "topic", "stamped", "dt")
    bad = (stamped.where(~F.col("is_obj"))
           .select("log_offset", "body", F.lit("bad_json").alias("reason")))
    return ok, bad


def quality_status(app_log: DataFrame) -> DataFrame:
    """Each post (one per log_offset) with its first failing check or 'ok'."""
    parsed = parse_posts(app_log.dropDuplicates(["log_offset"]))
    v = F.col("v")
    log_type = J.text(v, "logType")
    status = (F.when(~F.col("is_obj"), F.lit("bad_json"))
              .when(~F.coalesce(log_type.isin("startup", "event"), F.lit(False)), F.lit("bad_type"))
              .when(~J.present(J.text(v, "mid")), F.lit("no_mid"))
              .when(J.has_field(v, "ts"), F.lit("client_ts"))
              .otherwise(F.lit("ok")))
    return parsed.select("log_offset", "received_ms", status.alias("status"))


def log_quality_report(app_log: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Posts per receive day and validation outcome."""
    return (quality_status(app_log)
            .groupBy(day_of(F.col("received_ms"), zone).alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("posts")))


def late_log_rows(app_log: DataFrame, threshold_ms: int = 300_000, zone: str = DEFAULT_ZONE,
                  block_size: int = 1 << 20) -> DataFrame:
    """Per receive day: posts, posts more than ``threshold_ms`` behind the
    stream's receive-time high mark, and the largest such lag.

    The high mark before each row is a running max in log_offset order. It is
    computed in two levels so no task holds the whole stream: rows are cut into
    blocks of ``block_size`` offsets; the max of all earlier blocks comes from a
    small per-block table, and the running max inside a block from a window
    partitioned by block.
    """
    rows = (app_log.select("log_offset", "received_ms").dropDuplicates(["log_offset"])
            .withColumn("blk", F.floor(F.col("log_offset") / F.lit(block_size))))
    blocks = (rows.groupBy("blk").agg(F.max("received_ms").alias("blk_max"))
              .withColumn("carry", F.max("blk_max").over(
                  Window.orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)))
              .select("blk", "carry"))
    inside = Window.partitionBy("blk").orderBy("log_offset").rowsBetween(Window.unboundedPreceding, -1)
    lagged = (rows.join(blocks, "blk")
              .withColumn("mark", F.greatest(F.max("received_ms").over(inside), F.col("carry")))
              .withColumn("lag", F.greatest(F.coalesce(F.col("mark") - F.col("received_ms"), F.lit(0)),
                                            F.lit(0))))
    return (lagged.groupBy(day_of(F.col("received_ms"), zone).alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_if(F.col("lag") > threshold_ms).alias("late_posts"),
                 F.max("lag").cast("long").alias("max_lag_ms")))

"""Coupon-abuse alerts over sliding five-minute device windows.

Rule: a window [E - length, E) of one device alerts when at least
``min_accounts`` distinct accounts took a coupon in it and no event in it was
an item click. Window ends E are multiples of the slide. At most one alert per
device and minute is kept, the one with the largest E.

A direct sliding window copies every event into length/slide windows (100 at
a 3 s slide) and collects each window's events. Instead:

1. Events are cut into slide-sized slots. An event in slot s lies in the
   windows numbered s+1 .. s+n (n = length/slide), so each (device, account)
   with coupons covers runs of window numbers, and so do a device's clicks. Runs
   are cut where the next slot takes over, which a block of slots can tell by itself.
2. The runs become +1/-1 change points; a running sum over window numbers
   gives, for every stretch of windows, the distinct coupon accounts and the
   clicks covering it. The running sum is taken in two levels (per block of
   window numbers, plus a carry from earlier blocks) so a very busy device is
   spread over many tasks.
3. Qualifying stretches give the alerting windows directly; the arrays of
   accounts, items and event types are then built only for those windows, which
   are listed under each minute they cover and meet each event in its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream import DEFAULT_ZONE
from shopstream.functions import json_text as J
from shopstream.functions.clock import day_of, ms_bounds
from shopstream.operators.logs import events as decode_events
from shopstream.session import materialize

WINDOW_MS = 300_000
ALERT_SLIDE_MS = 3_000
PROFILE_SLIDE_MS = 60_000
MINUTE_MS = 60_000
MIN_ACCOUNTS = 3
COUPON = "coupon"
CLICK = "clickItem"
# Window numbers per block of the two-level running sum (one hour at a 3 s slide).
BLOCK_WINDOWS = 1_200
# Time in which the window profile sorts a device's slots together.
PROFILE_BLOCK_MS = 3_600_000

ALERT_COLUMNS = ("id", "mid", "uids", "itemIds", "events", "ts")


def _check_slide(slide_ms: int, length_ms: int) -> tuple[int, int]:
    if slide_ms <= 0 or MINUTE_MS % slide_ms or length_ms % slide_ms:
        raise ValueError("the slide must divide a minute and the window length")
    return length_ms // slide_ms, MINUTE_MS // slide_ms


def alert_events(app_log: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Events of non-empty devices, one per log_offset, with the columns alerts use."""
    return decode_events(app_log, zone, ("mid", "uid", "eventId", "itemId")).select(
        "log_offset", "mid", "uid", "eventId", "itemId", "ts")


def _covered(points: DataFrame, keys, n: int, block: int) -> DataFrame:
    """Window numbers [k0, k1] that each slot covers up to its key's next slot, so that no number is covered twice.

    Each block of slots is sorted by itself. A slot near the start of its block is shown to the block before, too,
    where the last slot may have to end at it.
    """
    blk = F.floor(F.col("s") / block)
    near = F.when(F.col("s") % block < n, F.struct((blk - 1).alias("blk"), F.lit(False).alias("own")))
    seen = points.select("*", F.inline(F.array_compact(F.array(F.struct(blk.alias("blk"), F.lit(True).alias("own")), near))))
    following = F.lead("s").over(Window.partitionBy(*keys, "blk").orderBy("s"))
    ends = seen.withColumn("k1", F.least(F.col("s") + n, following))
    return ends.where("own").select(*keys, (F.col("s") + 1).alias("k0"), "k1")


def qualifying_stretches(ev: DataFrame, slide_ms: int = ALERT_SLIDE_MS,
                         length_ms: int = WINDOW_MS, min_accounts: int = MIN_ACCOUNTS,
                         block: int = BLOCK_WINDOWS) -> DataFrame:
    """(mid, k, k_end): maximal stretches of window numbers k..k_end (window end
    = number * slide) whose windows meet the rule."""
    n, _ = _check_slide(slide_ms, length_ms)
    slotted = ev.withColumn("s", F.floor(F.col("ts") / F.lit(slide_ms)))
    takes = (F.col("eventId") == COUPON) & J.present(F.col("uid"))
    # Clicks cover windows as coupons do; they go along as those of no account.
    points = (slotted.where(takes | (F.col("eventId") == CLICK))
              .select("mid", F.when(takes, F.col("uid")).alias("uid"), "s").distinct())
    block = max(block, n)
    runs = _covered(points, ("mid", "uid"), n, block)
    du, dc = F.col("uid").isNotNull().cast("int"), F.col("uid").isNull().cast("int")
    # Both ends of a run in one pass: +1 where it starts, -1 after it ends.
    ends = F.array(F.struct(F.col("k0").alias("k"), du.alias("du"), dc.alias("dc")),
                   F.struct((F.col("k1") + 1).alias("k"), (-du).alias("du"), (-dc).alias("dc")))
    # The join below asks for a block on one side only; asked for here, both sides share one computation.
    changes = (runs.select("mid", F.inline(ends))
               .groupBy("mid", "k").agg(F.sum("du").alias("du"), F.sum("dc").alias("dc"))
               .where("du <> 0 OR dc <> 0")
               .withColumn("blk", F.floor(F.col("k") / F.lit(block))).where(F.col("blk").isNotNull()))
    wb = Window.partitionBy("mid").orderBy("blk")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    blocks = (changes.groupBy("mid", "blk")
              .agg(F.sum("du").alias("bu"), F.sum("dc").alias("bc"), F.min("k").alias("bk"))
              .select("mid", "blk",
                      F.coalesce(F.sum("bu").over(before), F.lit(0)).alias("cu"),
                      F.coalesce(F.sum("bc").over(before), F.lit(0)).alias("cc"),
                      F.lead("bk").over(wb).alias("next_k")))
    wk = Window.partitionBy("mid", "blk").orderBy("k")
    upto = wk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (changes.join(blocks, ["mid", "blk"])
               .select("mid", "k",
                       (F.col("cu") + F.sum("du").over(upto)).alias("accounts"),
                       (F.col("cc") + F.sum("dc").over(upto)).alias("clicks"),
                       (F.coalesce(F.lead("k").over(wk), F.col("next_k")) - 1).alias("k_end")))
    return (counted.where((F.col("accounts") >= min_accounts) & (F.col("clicks") == 0))
            .select("mid", "k", "k_end"))


def _window_arrays(windows: DataFrame, ev: DataFrame, slide_ms: int, n: int, p: int) -> DataFrame:
    """Arrays for given windows (mid, k): coupon accounts, coupon items, event types."""
    # The few windows are repeated for each minute they cover; the many events stay single.
    w = windows.withColumn("m", F.explode(F.sequence(F.floor((F.col("k") - n) / p),
                                                     F.floor((F.col("k") - 1) / p))))
    slotted = (ev.withColumn("s", F.floor(F.col("ts") / F.lit(slide_ms)))
               .withColumn("m", F.floor(F.col("s") / p)))
    j = (w.join(slotted, ["mid", "m"])
         .where((F.col("k") >= F.col("s") + 1) & (F.col("k") <= F.col("s") + n)))
    return _collect(j, ("mid", "k"))


def _collect(rows: DataFrame, keys) -> DataFrame:
    coupon = F.col("eventId") == COUPON
    counted_uid = F.when(coupon & J.present(F.col("uid")), F.col("uid"))
    return rows.groupBy(*keys).agg(
        F.array_sort(F.collect_set(counted_uid)).alias("uids"),
        F.array_sort(F.collect_set(F.when(coupon, F.col("itemId")))).alias("itemIds"),
        F.sort_array(F.collect_list(F.struct("ts", "log_offset", "eventId"))).alias("evs"),
        F.max(F.coalesce(F.col("eventId") == CLICK, F.lit(False))).alias("clicked"))


def coupon_alerts_from_events(ev: DataFrame, slide_ms: int = ALERT_SLIDE_MS,
                              length_ms: int = WINDOW_MS,
                              min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Throttled alerts: per device and minute the qualifying window with the
    largest end, with id ``mid_minute``."""
    n, p = _check_slide(slide_ms, length_ms)
    stretches = qualifying_stretches(ev, slide_ms, length_ms, min_accounts)
    per_minute = (stretches
                  .withColumn("m", F.explode(F.sequence(F.floor(F.col("k") / p),
                                                        F.floor(F.col("k_end") / p))))
                  .withColumn("e", F.least(F.col("k_end"), F.col("m") * p + (p - 1)))
                  .groupBy("mid", "m").agg(F.max("e").alias("k")))
    arrays = _window_arrays(per_minute.select("mid", "k"), ev, slide_ms, n, p)
    end = (F.col("k") * slide_ms).cast("long")
    return arrays.select(
        F.concat(F.col("mid"), F.lit("_"), F.floor(end / MINUTE_MS).cast("string")).alias("id"),
        "mid", "uids", "itemIds", F.transform("evs", lambda x: x["eventId"]).alias("events"),
        end.alias("ts"))


def materialized_events(app_log: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Alert events written once as a table in the shared folder.

    The alert plans read the events in several branches (coupon runs, click
    runs, window arrays); reading a narrow checkpointed copy is far cheaper than
    parsing the raw JSON in each branch, and it cuts the lineage.
    """
    return materialize(alert_events(app_log, zone), "alert-events")


def coupon_alerts(app_log: DataFrame, zone: str = DEFAULT_ZONE, slide_ms: int = ALERT_SLIDE_MS,
                  length_ms: int = WINDOW_MS, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Alerts from raw posts."""
    return coupon_alerts_from_events(materialized_events(app_log, zone), slide_ms, length_ms,
                                     min_accounts)


def coupon_alert_windows(app_log: DataFrame, zone: str = DEFAULT_ZONE,
                         slide_ms: int = ALERT_SLIDE_MS, length_ms: int = WINDOW_MS,
                         min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Every window meeting the rule, before the one-per-minute throttle."""
    n, p = _check_slide(slide_ms, length_ms)
    ev = materialized_events(app_log, zone)
    stretches = qualifying_stretches(ev, slide_ms, length_ms, min_accounts)
    windows = stretches.select("mid", F.explode(F.sequence("k", "k_end")).alias("k"))
    arrays = _window_arrays(windows, ev, slide_ms, n, p)
    return arrays.select("mid", (F.col("k") * slide_ms).cast("long").alias("window_end"),
                         "uids", "itemIds",
                         F.transform("evs", lambda x: x["eventId"]).alias("events"))


def device_window_profile(app_log: DataFrame, zone: str = DEFAULT_ZONE,
                          slide_ms: int = PROFILE_SLIDE_MS,
                          length_ms: int = WINDOW_MS) -> DataFrame:
    """Every device window holding at least one event, with its coupon accounts
    and items, all event types, and whether an item was clicked.

    Events are gathered once per slot. A window then belongs to its last slot, which puts together
    the slots before it, so that no event is copied into several windows before the result is made.
    Slots are sorted by device and block of time, and each block is shown the slots within a window's
    length of it, so a busy device is spread over many tasks.
    """
    n, _ = _check_slide(slide_ms, length_ms)
    block = max(PROFILE_BLOCK_MS // slide_ms, n)
    s, k = F.col("s"), F.col("k")
    dealt = (alert_events(app_log, zone).withColumn("s", F.floor(F.col("ts") / F.lit(slide_ms)))
             .withColumn("blk", F.explode(F.sequence(F.floor((s - n) / block), F.floor((s + n) / block))))
             .repartition("mid", "blk"))
    slots = (_collect(dealt, ("mid", "blk", "s"))
             .withColumn("events", F.transform("evs", lambda x: x["eventId"])))
    in_order = Window.partitionBy("mid", "blk").orderBy("s")
    ends = slots.select(
        "mid", "blk", "s", F.lead("s").over(in_order).alias("following"),
        F.collect_list(F.struct("s", "uids", "itemIds", "events", "clicked"))
        .over(in_order.rangeBetween(1 - n, Window.currentRow)).alias("slots"))
    windows = (ends.where(F.col("blk") == F.floor(s / block))
               .select("mid", "slots", F.explode(F.sequence(s + 1, F.least(s + n, F.col("following")))).alias("k"))
               .withColumn("slots", F.filter("slots", lambda slot: slot["s"] >= k - n)))

    def distinct(field):
        return F.array_sort(F.array_distinct(F.flatten(F.col(f"slots.{field}"))))

    return (windows.select("mid", (k * slide_ms).cast("long").alias("window_end"),
                           distinct("uids").alias("uids"), distinct("itemIds").alias("itemIds"),
                           F.flatten("slots.events").alias("events"),
                           F.exists("slots", lambda slot: slot["clicked"]).alias("clicked"))
            .select("mid", "window_end", "uids", "itemIds", "events", F.size("uids").alias("coupon_accounts"), "clicked"))


def alerts_for_days(app_log: DataFrame, first_day: str, last_day: str,
                    zone: str = DEFAULT_ZONE, length_ms: int = WINDOW_MS) -> DataFrame:
    """Alerts whose window end falls on days first..last in ``zone``.

    Only posts from one window length before the first day to the end of the
    last day can matter, so the scan is limited to that receive-time range.
    """
    lo, hi = ms_bounds(first_day, last_day, zone)
    part = app_log.where((F.col("received_ms") >= lo - length_ms) & (F.col("received_ms") < hi))
    alerts = coupon_alerts(part, zone, length_ms=length_ms)
    return alerts.where(day_of(F.col("ts"), zone).between(first_day, last_day))


def alerts_daily_summary(alerts: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per day: alerts fired, devices alerted and distinct accounts involved."""
    per = alerts.select(day_of(F.col("ts"), zone).alias("day"), "id", "mid",
                        F.explode_outer("uids").alias("uid"))
    return (per.groupBy("day")
            .agg(F.count_distinct("id").alias("alerts"), F.count_distinct("mid").alias("devices"),
                 F.count_distinct("uid").alias("accounts")))

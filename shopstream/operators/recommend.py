"""Items recommended to accounts, from what accounts of similar taste use.

Each account gets a short vector: random signs stand for items, and two rounds of averages, over the accounts of an
item and then over the items of an account, bring those together that share items directly or through others.
Clusters of these vectors are the tastes, narrow and broad. Every taste has its own list of items, best first; after
the narrow and the broad taste come the connected group (accounts and items linked by use) and the whole shop. An account
with n items finds k unused ones among the first n + k of a list, so the work grows with the uses alone: no
pairs of items or of accounts are formed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import json_text as J
from shopstream.operators.logs import decode_posts
from shopstream.operators.rings import components
from shopstream.session import materialize

USE_EVENTS = ("clickItem", "addCart", "addFavor")
DIMENSIONS = 16
#: Numbers of narrow and of broad tastes.
TASTES = (20, 4)
#: A taste's own shares count as much as its group's once it has this many accounts.
PRIOR_ACCOUNTS = 100
#: Items whose scores differ by less than this ratio may trade places in long lists.
STEP = 1.01
#: Parts in which items of like score are ordered.
PARTS = 32


def item_uses(app_log: DataFrame, before_ms: int) -> DataFrame:
    """Each account with each item that it clicked, favoured or put in the cart before ``before_ms``, once."""
    events = decode_posts(app_log, ("uid", "eventId", "itemId"), log_types=("event",))
    return (events.where((F.col("ts") < before_ms) & F.col("eventId").isin(*USE_EVENTS)
                         & J.present(F.col("uid")) & J.present(F.col("itemId")))
            .select("uid", "itemId").distinct())


def account_tastes(uses: DataFrame, tastes: tuple[int, int] = TASTES) -> DataFrame:
    """The narrow and the broad taste (cluster numbers) of every account."""
    names = [f"v{d}" for d in range(DIMENSIONS)]
    # Everybody's items tell little of a taste.
    rarity = uses.groupBy("itemId").agg((1 / F.sqrt(F.count(F.lit(1)))).alias("rarity"))
    bits = F.xxhash64("itemId")
    signs = [(F.shiftright(bits, d).bitwiseAND(F.lit(1)) * 2 - 1).cast("double").alias(n) for d, n in enumerate(names)]

    def accounts(items: DataFrame) -> DataFrame:
        weighed = [(F.sum(F.col(n) * F.col("rarity")) / F.sum("rarity")).alias(n) for n in names]
        return uses.join(items, "itemId").groupBy("uid").agg(*weighed)

    first = accounts(rarity.select("itemId", "rarity", *signs))
    nearby = uses.join(first, "uid").groupBy("itemId").agg(*[F.avg(n).alias(n) for n in names])
    vectors = accounts(nearby.join(rarity, "itemId"))
    middle = vectors.agg(*[F.avg(n).alias(f"m{n}") for n in names])  # one row
    centred = vectors.crossJoin(middle).select("uid", *[(F.col(n) - F.col(f"m{n}")).alias(n) for n in names])
    # An account in the very middle has no direction; the normalizer leaves its zeros as they are.
    points = Normalizer(inputCol="raw", outputCol="features").transform(
        VectorAssembler(inputCols=names, outputCol="raw").transform(materialize(centred, "taste-vectors")))
    for name, k in zip(("narrow", "broad"), tastes, strict=True):
        # The block solver fails where there are fewer different vectors than clusters.
        points = KMeans(k=k, seed=7, predictionCol=name, solver="row").fit(points).transform(points)
    return points.select("uid", "narrow", "broad")


def _placed(scores: DataFrame, by: list[str]) -> DataFrame:
    """Number the items of each list from 1, best first, without sorting any list in one task."""
    step = F.floor(F.log(F.col("score")) / F.log(F.lit(STEP)))
    parted = scores.select("*", step.alias("step"), F.pmod(F.xxhash64("itemId"), F.lit(PARTS)).alias("part"))
    before = (Window.partitionBy(*by).orderBy(F.desc("step"), "part")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (parted.groupBy(*by, "step", "part").agg(F.count(F.lit(1)).alias("size"))
              .withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0))).drop("size"))
    inside = Window.partitionBy(*by, "step", "part").orderBy(F.desc("score"), "itemId")
    return (parted.withColumn("nth", F.row_number().over(inside)).join(starts, [*by, "step", "part"])
            .select(*by, "itemId", (F.col("start") + F.col("nth")).alias("place")))


def recommend(uses: DataFrame, k: int = 10, tastes: tuple[int, int] = TASTES) -> DataFrame:
    """``k`` items for each account that it has not used, best first; all of them where there are fewer.

    ``uses`` holds each (uid, itemId) once.
    """
    uses = materialize(uses, "item-uses")
    if uses.isEmpty():
        return uses.select("uid", F.lit(1).alias("rank"), "itemId")
    _, groups = components(uses.withColumnRenamed("itemId", "mid"))
    accounts = materialize(
        uses.groupBy("uid").agg(F.count(F.lit(1)).alias("own")).join(groups.withColumnRenamed("label", "group"), "uid")
        .join(account_tastes(uses, tastes), "uid").withColumn("shop", F.lit(0)), "account-tastes")
    known = uses.join(accounts, "uid")

    def users(*by: str) -> DataFrame:
        return known.groupBy(*by, "itemId").agg(F.count(F.lit(1)).alias("score"))

    sizes = accounts.groupBy("group").agg(F.count(F.lit(1)).alias("accounts"))
    usual = users("group").join(sizes, "group").select("group", "itemId", (F.col("score") / F.col("accounts")).alias("share"))
    score = (F.col("score") + PRIOR_ACCOUNTS * F.col("share")).alias("score")
    levels = [(["group", taste], users("group", taste).join(usual, ["group", "itemId"]).select("group", taste, "itemId", score))
              for taste in ("narrow", "broad")]
    levels += [(["group"], users("group")), (["shop"], users("shop"))]

    def offers(level: int, by: list[str], scores: DataFrame) -> DataFrame:
        wanted = accounts.select("uid", *by, F.explode(F.sequence(F.lit(1).cast("long"), F.col("own") + k)).alias("place"))
        return (wanted.join(_placed(scores, by), [*by, "place"])
                .select("uid", "itemId", F.struct(F.lit(level).alias("level"), "place").alias("at")))

    found = reduce(DataFrame.unionByName, [offers(level, *lists) for level, lists in enumerate(levels)])
    new = found.join(uses, ["uid", "itemId"], "left_anti").groupBy("uid", "itemId").agg(F.min("at").alias("at"))
    ranked = new.withColumn("rank", F.row_number().over(Window.partitionBy("uid").orderBy("at")))
    return ranked.where(F.col("rank") <= k).select("uid", "rank", "itemId")

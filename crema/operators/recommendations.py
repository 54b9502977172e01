"""Goods a member has not bought yet and most likely will."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crema.operators.common import bounded_broadcast
from crema.operators.profiles import order_features
from crema.operators.schemas import COMMODITY_GROUPS

# Members with one and the same set of goods are spread over this many tasks.
SPREAD = 32


def commodity_recommendations(orders: DataFrame, items: DataFrame, per_member: int = 3) -> DataFrame:
    """Per buying member, the ``per_member`` goods of the catalog that they lack and most likely buy next.

    A good scores by the share of buyers of each good the member has who also
    bought it, plus its share of all buyers, which decides for members of whom
    no goods are known. Returns member_id, rank (from 1), commodity_id and
    score; a member who has nearly everything gets fewer rows. Equal scores
    go to the smaller commodity_id.

    Members who bought the same goods get the same answer, so everything is
    worked out once per distinct set of goods, of which there are far fewer
    than members.
    """
    sold = reduce(or_, [F.col("commodity_id").between(low, high) for _, low, high in COMMODITY_GROUPS])
    buyers = order_features(orders, items.where(sold)).select("member_id", F.col("fav_goods").alias("goods"))
    sets = buyers.groupBy("goods").agg(F.count(F.lit(1)).alias("buyers"))

    # NULL stands for "any buyer", a good that everybody has.
    anybody = F.array(F.lit(None).cast("bigint"))
    known = sets.select("goods", "buyers", F.explode(F.concat(anybody, "goods")).alias("given"))
    with_given = known.groupBy("given").agg(F.sum("buyers").alias("of"))
    with_both = (
        known.select("given", "buyers", F.explode("goods").alias("commodity_id"))
        .groupBy("given", "commodity_id")
        .agg(F.sum("buyers").alias("both"))
    )
    same = lambda a, b: F.col(f"{a}.given").eqNullSafe(F.col(f"{b}.given"))
    shares = (
        with_both.alias("b")
        .join(bounded_broadcast(with_given).alias("g"), same("b", "g"))
        .select("b.given", "commodity_id", (F.col("both") / F.col("of")).alias("share"))
    )
    best_first = Window.partitionBy("goods").orderBy(F.desc("score"), "commodity_id")
    ranked = (
        known.alias("k")
        .join(bounded_broadcast(shares).alias("s"), same("k", "s"))
        .where(~F.array_contains("goods", F.col("commodity_id")))
        .groupBy("goods", "commodity_id")
        .agg(F.round(F.sum("share"), 9).alias("score"))
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= per_member)
    )
    spread = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    return (
        buyers.withColumn("part", F.pmod(F.xxhash64("member_id"), F.lit(SPREAD)).cast("int"))
        .join(ranked.select("*", spread), ["goods", "part"])
        .select("member_id", "rank", "commodity_id", "score")
    )

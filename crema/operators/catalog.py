"""The preset tag catalog and operators that evaluate all of it at once.

The catalog is the dashboard's tag picker: 77 tags in 16 groups. Relative
dates are offsets from the report day ``as_of``. Each operator evaluates every
tag in a single scan of the profiles.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crema.functions.tags import Tag
from crema.operators.schemas import COMMODITY_GROUPS, DEFAULT_AS_OF, RULES, as_date

# Spend and recharge bands of the picker, both ends inclusive.
MONEY_BANDS = ((10, 50), (50, 100), (100, 200), (200, 500), (500, 1000))
# Slow-delivery thresholds in seconds (15, 30, 45 and 60 minutes).
SLOW_DELIVERY_SECONDS = (900, 1800, 2700, 3600)
# Days since a coupon expired that the coupon-expiry group offers.
COUPON_EXPIRED_DAYS = (1, 3, 5, 7)


@dataclass(frozen=True)
class PresetTag:
    group: str
    tag: str
    rule: Tag
    holds_when_not_matched: bool = False

    def predicate(self, schema: T.StructType) -> Column:
        """Two-valued predicate of this preset on a profile frame."""
        p = self.rule.holds(schema)
        return ~p if self.holds_when_not_matched else p


def preset_catalog(as_of=DEFAULT_AS_OF) -> list[PresetTag]:
    """The 77 preset tags as (group, tag, rule), dates relative to ``as_of``."""
    as_of = as_date(as_of)
    life = RULES.coupon_life_days
    out: list[PresetTag] = []

    def add(group, tag, name, value, kind, negate=False):
        out.append(PresetTag(group, str(tag), Tag(name, value, kind), negate))

    def days_before(n: int) -> str:
        return (as_of - dt.timedelta(days=n)).isoformat()

    for v in (1, 2, -1):
        add("sex", v, "sex", v, "match")
    for v in range(1, 6):
        add("channel", v, "channel", v, "match")
    add("engagement", "registered", "regTime", "", "exists")
    add("engagement", "incomplete", "address", RULES.incomplete_address, "match")
    add("engagement", "free_coupon", "freeCouponTime", "", "exists")
    add("engagement", "one_order", "orderCount", 1, "match")
    add("engagement", "repeat", "orderCount", 2, "rangeGte")
    add("following", "yes", "subOpenId", RULES.absent_text, "match", negate=True)
    add("following", "no", "subOpenId", RULES.absent_text, "match")
    for n in range(1, 8):
        add("registered_within", n, "regTime", days_before(n), "rangeGte")
    for n in range(1, 8):
        add("ordered_within", n, "orderTime", days_before(n), "rangeGte")
    for n in range(1, 8):
        add("free_coupon_expired", n, "freeCouponTime", days_before(life + n), "match")
    for n in COUPON_EXPIRED_DAYS:
        add("coupon_expired", n, "couponTimes", days_before(life + n), "match")
    for lo, hi in MONEY_BANDS:
        add("recharge_band", f"{lo}-{hi}", "chargeMoney", (lo, hi), "rangeBoth")
    for lo, hi in MONEY_BANDS:
        add("spend_band", f"{lo}-{hi}", "orderMoney", (lo, hi), "rangeBoth")
    for group, lo, hi in COMMODITY_GROUPS:
        for v in range(lo, hi + 1):
            add(group, v, "favGoods", v, "match")
    for s in SLOW_DELIVERY_SECONDS:
        add("slow_delivery", s, "overTime", s, "rangeGte")
    for v in range(1, 5):
        add("feedback", v, "feedBack", v, "match")
    return out


def assign_tags(profiles: DataFrame, catalog: list[PresetTag]) -> DataFrame:
    """``(member_id, tag_group, tag)`` for every preset tag a member holds.

    One scan: each profile row yields an array of the tags it holds, which is
    exploded; a member emits at most one row per tag.
    """
    schema = profiles.schema
    held = [
        F.when(
            t.predicate(schema),
            F.struct(F.lit(t.group).alias("tag_group"), F.lit(t.tag).alias("tag")),
        )
        for t in catalog
    ]
    return profiles.select(
        "member_id", F.explode(F.array_compact(F.array(*held))).alias("t")
    ).select("member_id", "t.tag_group", "t.tag")


def tag_changes(
    now: DataFrame, now_catalog: list[PresetTag], before: DataFrame, before_catalog: list[PresetTag]
) -> DataFrame:
    """``(member_id, tag_group, tag, change)`` for every tag held in only one of two profile tables.

    ``change`` is ``gained`` for tags held in ``now`` and ``lost`` for tags held
    in ``before``. Both catalogs list the same tags. Each profile becomes the
    list of its tags' numbers, so one row per member and table is shuffled,
    never one per tag, and the two lists are compared as arrays.
    """

    def held(profiles: DataFrame, catalog: list[PresetTag], is_now: bool) -> DataFrame:
        schema = profiles.schema
        numbers = F.array_compact(
            F.array(*[F.when(t.predicate(schema), F.lit(i)) for i, t in enumerate(catalog, 1)])
        )
        return profiles.select("member_id", F.lit(is_now).alias("is_now"), numbers.alias("tags"))

    sides = held(now, now_catalog, True).unionByName(held(before, before_catalog, False))
    of = lambda side: F.flatten(F.collect_list(F.when(side, F.col("tags"))))
    changes = lambda some, others, change: F.transform(
        F.array_except(some, others), lambda i: F.struct(i.alias("i"), F.lit(change).alias("change"))
    )
    labels = F.array(*[F.struct(F.lit(t.group).alias("tag_group"), F.lit(t.tag).alias("tag")) for t in now_catalog])
    return (
        sides.groupBy("member_id")
        .agg(of(F.col("is_now")).alias("now"), of(~F.col("is_now")).alias("before"))
        .select(
            "member_id",
            F.explode(
                F.concat(
                    changes(F.col("now"), F.col("before"), "gained"), changes(F.col("before"), F.col("now"), "lost")
                )
            ).alias("c"),
        )
        .select("member_id", F.element_at(labels, F.col("c.i")).alias("label"), "c.change")
        .select("member_id", "label.tag_group", "label.tag", "change")
    )


def _stack(df: DataFrame, labels: list[tuple], value_cols: list[str], names: list[str]) -> DataFrame:
    args = []
    for label, col in zip(labels, value_cols):
        args += [F.lit(x) for x in label] + [F.col(col)]
    return df.select(F.stack(F.lit(len(value_cols)), *args).alias(*names))


def tag_coverage(profiles: DataFrame, catalog: list[PresetTag]) -> DataFrame:
    """Members holding each preset tag, zeros included: one global aggregate."""
    schema = profiles.schema
    counts = profiles.agg(
        *[F.count_if(t.predicate(schema)).alias(f"c{i}") for i, t in enumerate(catalog)]
    )
    return _stack(
        counts,
        [(t.group, t.tag) for t in catalog],
        [f"c{i}" for i in range(len(catalog))],
        ["tag_group", "tag", "members"],
    ).select("tag_group", "tag", F.col("members").cast("bigint"))


def tag_overlap(
    spark: SparkSession, profiles: DataFrame, catalog: list[PresetTag]
) -> DataFrame:
    """Members holding both tags, for every unordered pair of preset tags.

    Computed as the co-occurrence (Gram) matrix of the member-by-tag 0/1
    matrix: each member row is exploded once per tag it holds (never into
    pairs), carrying its full 0/1 vector, and the vectors are summed per held
    tag. The explode and the partial sums happen in the scan's tasks, so each
    task sends at most one row per tag through the single shuffle, whatever
    the number of members. Pairs are ordered so that
    (group, tag) of the first sorts before the second.
    """
    n = len(catalog)
    schema = profiles.schema
    flags = profiles.select(
        *[t.predicate(schema).cast("int").alias(f"t{i}") for i, t in enumerate(catalog)]
    )
    exploded = flags.select(
        F.explode(
            F.array_compact(F.array(*[F.when(F.col(f"t{i}") == 1, F.lit(i)) for i in range(n)]))
        ).alias("i"),
        *[F.col(f"t{j}") for j in range(n)],
    )
    gram = exploded.groupBy("i").agg(*[F.sum(f"t{j}").alias(f"t{j}") for j in range(n)])
    pairs = []
    for i, a in enumerate(catalog):
        for j, b in enumerate(catalog):
            if (a.group, a.tag) < (b.group, b.tag):
                pairs.append((i, j, a.group, a.tag, b.group, b.tag))
    pair_schema = "i int, j int, tag_group_a string, tag_a string, tag_group_b string, tag_b string"
    pair_frame = spark.createDataFrame(pairs, pair_schema)
    cells = gram.select(
        F.col("i").cast("int").alias("i"),
        F.posexplode(F.array(*[F.col(f"t{j}") for j in range(n)])).alias("j", "members"),
    )
    return (
        pair_frame.join(F.broadcast(cells), ["i", "j"], "left")
        .select(
            "tag_group_a",
            "tag_a",
            "tag_group_b",
            "tag_b",
            F.coalesce(F.col("members"), F.lit(0)).cast("bigint").alias("members"),
        )
    )

"""Member profile: one row per member, folded from seven tables.

Every feature ends in ``groupBy("member_id")``, so all feature frames come out
hash-partitioned on the same key; the profile is then the member attributes
left-joined to each of them, which needs one shuffle of the members table and
none of the (already aggregated) features. The three grant features come from
one pass over the grants. Aggregation happens before every
join, and each aggregate here supports partial (map-side) aggregation, so a
member holding a large share of the rows is combined on the map side first.

``as_written=True`` variants reproduce the legacy report numbers, which count
an order once per line and multiply profile rows, for reconciling old figures.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crema.operators.common import bounded_broadcast, day_start, latest_first_key, seconds_between
from crema.operators.schemas import PROFILE_SCHEMA, RECHARGE, RULES, SPEND, Rules


def member_attributes(members: DataFrame) -> DataFrame:
    """Members' own columns under profile names; sign-up time becomes a day."""
    return members.select(
        F.col("id").alias("member_id"),
        F.col("phone"),
        F.col("sex"),
        F.col("member_channel").alias("channel"),
        F.col("mp_open_id").alias("sub_open_id"),
        F.col("address_default_id").alias("address"),
        F.to_date("create_time").alias("reg_time"),
    )


def order_lines_per_order(items: DataFrame) -> DataFrame:
    """Per order: number of line rows and the set of its non-NULL commodities."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.collect_set("commodity_id").alias("goods"),
    )


def order_features(
    orders: DataFrame, items: DataFrame, *, as_written: bool = False
) -> DataFrame:
    """Per member of ``orders``: order count, last order day, money paid, goods bought.

    Orders of any status count, each once. ``fav_goods`` holds the distinct
    commodities of the member's orders, ascending, and is empty when none of
    them has a line. With ``as_written`` an order counts and pays once per line
    row (at least once), as the legacy reports did.

    The order statistics and the goods are separate aggregates joined on
    member_id (both already partitioned by it). A query that does not use
    ``fav_goods`` therefore never reads the order lines: the optimizer drops
    the goods join.
    """
    if as_written:
        return _order_features_per_line(orders, items)
    stats = orders.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.to_date(F.max("create_time")).alias("order_time"),
        F.sum("pay_price").cast(SPEND).alias("order_money"),
    )
    return stats.join(order_goods(orders, items), "member_id", "left").select(
        "member_id",
        "order_count",
        "order_time",
        "order_money",
        F.coalesce(F.col("goods"), F.array().cast("array<bigint>")).alias("fav_goods"),
    )


def order_goods(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per member with at least one known commodity: the distinct commodities, ascending.

    Lines meet their order on order_id (lines of unknown orders drop out);
    the per-member set is combined map-side, so a member with very many
    lines sends at most one small set per task through the shuffle.
    """
    lines = items.where(F.col("commodity_id").isNotNull()).select("order_id", "commodity_id")
    return (
        lines.join(orders.select("order_id", "member_id"), "order_id", "inner")
        .groupBy("member_id")
        .agg(F.array_sort(F.collect_set("commodity_id")).alias("goods"))
    )


def _order_features_per_line(orders: DataFrame, items: DataFrame) -> DataFrame:
    per_order = order_lines_per_order(items)
    joined = orders.select("order_id", "member_id", "create_time", "pay_price").join(
        per_order, "order_id", "left"
    )
    rows = joined.select(
        "member_id",
        "create_time",
        "pay_price",
        F.greatest(F.coalesce(F.col("lines"), F.lit(0)), F.lit(1)).alias("weight"),
        F.posexplode_outer("goods").alias("pos", "commodity_id"),
    )
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return rows.groupBy("member_id").agg(
        F.sum(F.when(first, F.col("weight"))).cast("bigint").alias("order_count"),
        F.to_date(F.max("create_time")).alias("order_time"),
        F.sum(F.when(first, F.col("pay_price") * F.col("weight"))).cast(SPEND).alias("order_money"),
        F.array_sort(F.collect_set("commodity_id")).alias("fav_goods"),
    )


def free_coupon_dates(grants: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Per member: distinct days on which the free coupon was granted, any channel."""
    return (
        grants.where(
            (F.col("coupon_id") == rules.free_coupon_id) & F.col("create_time").isNotNull()
        )
        .groupBy("member_id")
        .agg(F.array_sort(F.collect_set(F.to_date("create_time"))).alias("free_coupon_time"))
    )


def coupon_dates(grants: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Per member: the grant day of every other coupon, one entry per grant row.

    Grants are first counted per (member, day), so the shuffle carries at most
    one row per member and day; the per-day counts are expanded back with
    ``array_repeat`` at the end.
    """
    per_day = (
        grants.where(
            (F.col("coupon_id") != rules.free_coupon_id) & F.col("create_time").isNotNull()
        )
        .groupBy("member_id", F.to_date("create_time").alias("day"))
        .agg(F.count(F.lit(1)).cast("int").alias("n"))
    )
    return per_day.groupBy("member_id").agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct("day", "n"))),
                lambda x: F.array_repeat(x["day"], x["n"]),
            )
        ).alias("coupon_times")
    )


def recharge_amount(
    grants: DataFrame, coupons: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Per member with a recharge grant: half the price of each such grant's coupon.

    NULL when no grant has a known price. The coupon table is a small dimension
    and is broadcast after a row-count check.
    """
    prices = coupons.where(F.col("coupon_price").isNotNull()).select(
        F.col("id").alias("coupon_id"), "coupon_price"
    )
    recharged = grants.where(F.col("coupon_channel") == rules.recharge_channel).select(
        "member_id", "coupon_id"
    )
    return (
        recharged.join(bounded_broadcast(prices), "coupon_id", "left")
        .groupBy("member_id")
        .agg(
            F.sum(F.col("coupon_price") * F.lit(Decimal("0.5")))
            .cast(RECHARGE)
            .alias("charge_money")
        )
    )


def grant_features(grants: DataFrame, coupons: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Free-coupon days, other grant days and recharge money in one pass over the grants.

    Same results as ``free_coupon_dates``, ``coupon_dates`` and
    ``recharge_amount`` (a member without recharge grants and one whose
    recharge coupons have no known price both get NULL money), from one scan
    and two small shuffles: grants are first combined per (member, day), then
    per member.
    """
    prices = coupons.where(F.col("coupon_price").isNotNull()).select(
        F.col("id").alias("coupon_id"), "coupon_price"
    )
    priced = grants.join(bounded_broadcast(prices), "coupon_id", "left")
    is_free = F.col("coupon_id") == rules.free_coupon_id
    per_day = priced.groupBy("member_id", F.to_date("create_time").alias("day")).agg(
        F.bool_or(is_free).alias("free"),
        F.count_if(~is_free).cast("int").alias("n"),
        F.sum(
            F.when(
                F.col("coupon_channel") == rules.recharge_channel,
                F.col("coupon_price") * F.lit(Decimal("0.5")),
            )
        ).alias("recharge"),
    )
    dated = F.col("day").isNotNull()
    out = per_day.groupBy("member_id").agg(
        F.array_sort(F.collect_list(F.when(dated & F.col("free"), F.col("day")))).alias("free_days"),
        F.array_sort(
            F.collect_list(F.when(dated & (F.col("n") > 0), F.struct("day", "n")))
        ).alias("other_days"),
        F.sum("recharge").cast(RECHARGE).alias("charge_money"),
    )
    return out.select(
        "member_id",
        F.when(F.size("free_days") > 0, F.col("free_days")).alias("free_coupon_time"),
        F.when(
            F.size("other_days") > 0,
            F.flatten(F.transform("other_days", lambda x: F.array_repeat(x["day"], x["n"]))),
        ).alias("coupon_times"),
        "charge_money",
    )


def delivery_duration(deliveries: DataFrame, *, as_written: bool = False) -> DataFrame:
    """Per member: seconds from pick-up to arrival of the latest completed delivery.

    The latest is the one with the greatest arrival, then pick-up. With
    ``as_written``: latest arrival minus latest pick-up over all the member's
    rows, which may mix two deliveries and is negative while one is under way.
    """
    if as_written:
        return deliveries.groupBy("member_id").agg(
            seconds_between(F.max("pick_time"), F.max("arrive_time")).alias("over_time")
        )
    done = deliveries.where(F.col("pick_time").isNotNull() & F.col("arrive_time").isNotNull())
    return done.groupBy("member_id").agg(
        F.max_by(
            seconds_between(F.col("pick_time"), F.col("arrive_time")),
            latest_first_key(F.col("arrive_time"), F.col("pick_time")),
        ).alias("over_time")
    )


def latest_feedback(feedback: DataFrame) -> DataFrame:
    """Per member: type of the feedback item with the highest id, as stored."""
    return feedback.groupBy("member_id").agg(
        F.max_by("feedback_type", "id").alias("feedback")
    )


def _profile_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PROFILE_SCHEMA.fields])


# When a row of each table came about. Order lines have no time: they go with their order.
ROW_TIMES = {
    "members": "create_time",
    "member_orders": "create_time",
    "coupon_grants": "create_time",
    "deliveries": "arrive_time",
    "feedback": "create_time",
}


def tables_on(tables, day: dt.date) -> dict:
    """The profile's source tables as they stood at the end of ``day``.

    Rows dated later are left out, rows without a date stay.
    """
    end = day_start(day, 1)
    kept = {name: tables[name].where(F.col(at).isNull() | (F.col(at) < end)) for name, at in ROW_TIMES.items()}
    return kept | {name: tables[name] for name in ("order_items", "coupons")}


def build_profiles(tables, rules: Rules = RULES) -> DataFrame:
    """One profile row per member; features a member lacks stay NULL.

    ``tables`` maps table names to DataFrames (a ``crema.sources.Tables`` or a dict).
    """
    profile = member_attributes(tables["members"])
    features = [
        order_features(tables["member_orders"], tables["order_items"]),
        grant_features(tables["coupon_grants"], tables["coupons"], rules),
        delivery_duration(tables["deliveries"]),
        latest_feedback(tables["feedback"]),
    ]
    for feature in features:
        profile = profile.join(feature, "member_id", "left")
    return _profile_columns(profile)


def build_profiles_as_written(tables, rules: Rules = RULES) -> DataFrame:
    """The legacy profile, for reconciling old numbers.

    Orders count once per line; a member gets one row per free-coupon grant
    times one row per feedback item; delivery time is latest arrival minus
    latest pick-up. ``free_coupon_time`` is a single day.
    """
    grants = tables["coupon_grants"]
    free_rows = grants.where(F.col("coupon_id") == rules.free_coupon_id).select(
        "member_id", F.to_date("create_time").alias("free_coupon_time")
    )
    feedback_rows = tables["feedback"].select(
        "member_id", F.col("feedback_type").alias("feedback")
    )
    profile = member_attributes(tables["members"])
    for feature in [
        order_features(tables["member_orders"], tables["order_items"], as_written=True),
        free_rows,
        coupon_dates(grants, rules),
        recharge_amount(grants, tables["coupons"], rules),
        delivery_duration(tables["deliveries"], as_written=True),
        feedback_rows,
    ]:
        profile = profile.join(feature, "member_id", "left")
    cols = []
    for f in PROFILE_SCHEMA.fields:
        dtype = f.dataType.elementType if f.name == "free_coupon_time" else f.dataType
        cols.append(F.col(f.name).cast(dtype).alias(f.name))
    return profile.select(*cols)

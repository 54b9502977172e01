"""What members do after an event in their life: a coupon grant, or signing up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crema.operators.common import bounded_broadcast, date_lit, day_start
from crema.operators.schemas import DEFAULT_AS_OF, RULES, SPEND, Rules, as_date


def coupon_conversion(
    grants: DataFrame, coupons: DataFrame, orders: DataFrame, as_of=DEFAULT_AS_OF, rules: Rules = RULES
) -> DataFrame:
    """Per coupon: members granted, members who completed an order before it expired, those orders and their money.

    Only grants that had expired by ``as_of`` count. No table ties an order to
    a coupon, so an order follows every coupon the member held at that time,
    and it counts once per coupon, however many grants were alive.

    A grant is spread over the days it lives, and grants of one coupon to one
    member are merged per day to the earliest moment held. Orders then meet them by
    member and day, so a member with very many grants and orders never has them
    all paired.
    """
    as_of = as_date(as_of)
    life = rules.coupon_life_days
    expired = grants.where(F.col("create_time") < day_start(as_of, 1 - life))
    first_day = F.to_date("create_time")
    held = (
        expired.select(
            "coupon_id",
            "member_id",
            "create_time",
            F.explode(F.sequence(first_day, F.date_add(first_day, life - 1))).alias("day"),
        )
        .groupBy("coupon_id", "member_id", "day")
        .agg(F.min("create_time").alias("held_from"))
    )
    completed = orders.where(
        (F.col("order_status") == rules.completed_status) & (F.col("create_time") < day_start(as_of))
    ).select("member_id", F.to_date("create_time").alias("day"), "create_time", "pay_price")
    following = completed.join(held, ["member_id", "day"]).where(F.col("create_time") >= F.col("held_from"))
    per_member = (
        expired.select("coupon_id", "member_id", F.lit(0).alias("orders"), F.lit(None).cast("decimal(18,2)").alias("paid"))
        .unionByName(following.select("coupon_id", "member_id", F.lit(1).alias("orders"), F.col("pay_price").alias("paid")))
        .groupBy("coupon_id", "member_id")
        .agg(F.sum("orders").alias("orders"), F.sum("paid").alias("paid"))
    )
    names = coupons.select(F.col("id").alias("coupon_id"), "coupon_name")
    return (
        per_member.groupBy("coupon_id")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count_if(F.col("orders") > 0).alias("buyers"),
            F.sum("orders").alias("orders"),
            F.coalesce(F.sum("paid"), F.lit(0)).cast(SPEND).alias("paid"),
        )
        .join(bounded_broadcast(names), "coupon_id", "left")
        .select("coupon_id", "coupon_name", "members", "buyers", "orders", "paid")
    )


def _month_number(at) -> F.Column:
    return F.year(at) * 12 + F.month(at)


def signup_cohort_retention(members: DataFrame, orders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per sign-up month and month since: members of the cohort, and those who ordered in that month.

    Every month up to that of ``as_of`` has a row, also without orders. Each
    member's orders shrink to the set of their months before anything is
    joined, and the full grid is laid out only over the counted cohorts.
    """
    as_of = as_date(as_of)
    end = day_start(as_of, 1)
    last_month = as_of.year * 12 + as_of.month
    ordered = (
        orders.where(F.col("create_time") < end)
        .groupBy(F.col("member_id").alias("id"))
        .agg(F.collect_set(_month_number(F.col("create_time"))).alias("months"))
    )
    signed_up = members.where(F.col("create_time") < end).select(
        "id",
        F.trunc(F.to_date("create_time"), "month").alias("cohort"),
        _month_number(F.col("create_time")).alias("first_month"),
    )
    # Month number -1 stands for the member, whether they ordered or not.
    since = F.filter(F.transform("months", lambda m: m - F.col("first_month")), lambda m: m >= 0)
    cells = (
        signed_up.join(ordered, "id", "left")
        .select("cohort", "first_month", F.explode(F.concat(F.array(F.lit(-1)), F.coalesce(since, F.array().cast("array<int>")))).alias("month_no"))
        .groupBy("cohort", "first_month", "month_no")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = cells.groupBy("cohort", "first_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month_no", "n"))).alias("n")
    )
    return counts.select(
        "cohort", "n", F.explode(F.sequence(F.lit(0), F.lit(last_month) - F.col("first_month"))).alias("month_no")
    ).select(
        "cohort",
        "month_no",
        F.element_at("n", F.lit(-1)).alias("members"),
        F.coalesce(F.try_element_at("n", F.col("month_no")), F.lit(0)).cast("bigint").alias("active"),
    )

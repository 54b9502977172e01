"""Dashboard reports: distributions, funnels, daily series, reminders, growth.

Each report is one lazy DataFrame. Daily series filter the raw timestamp with
midnight literals (so the filter reaches the Parquet scan) and group by the
calendar day. Unpartitioned windows appear only after aggregation, over at most
one row per day, code or stage, so their input does not grow with the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crema.functions.dates import trimmed
from crema.operators.common import date_lit, day_start, ntz_lit, seconds_between
from crema.operators.schemas import (
    CHANNEL_LABELS,
    COMMODITY_GROUPS,
    DEFAULT_AS_OF,
    RULES,
    SEX_LABELS,
    SPEND,
    Rules,
    as_date,
)

# ---------------------------------------------------------------- distributions


def sex_distribution(members: DataFrame) -> DataFrame:
    """Members per sex code; NULL is its own group."""
    return members.groupBy("sex").agg(F.count(F.lit(1)).alias("members"))


def channel_distribution(members: DataFrame) -> DataFrame:
    """Members per sign-up channel code; NULL is its own group."""
    return members.groupBy("member_channel").agg(F.count(F.lit(1)).alias("members"))


def subscription_counts(members: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Followers (``mp_open_id`` set and not the absent text) and non-followers.

    A NULL ``mp_open_id`` is in neither count.
    """
    return members.agg(
        F.count_if(F.col("mp_open_id") != rules.absent_text).alias("subscribed"),
        F.count_if(F.col("mp_open_id") == rules.absent_text).alias("unsubscribed"),
    )


def member_heat(
    members: DataFrame, orders: DataFrame, grants: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """One row of five overlapping counts.

    registered: phone is the absent text; completed: phone set and not absent;
    ordered_once / ordered_again: member ids in orders with one / two or more
    orders; with_coupon: distinct member ids holding any grant.
    """
    phones = members.agg(
        F.count_if(F.col("phone") == rules.absent_text).alias("registered"),
        F.count_if(F.col("phone") != rules.absent_text).alias("completed"),
    )
    per_member = orders.groupBy("member_id").agg(F.count(F.lit(1)).alias("n"))
    buyers = per_member.agg(
        F.count_if(F.col("n") == 1).alias("ordered_once"),
        F.count_if(F.col("n") >= 2).alias("ordered_again"),
    )
    holders = (
        grants.groupBy("member_id").agg(F.lit(1).alias("x")).agg(F.count(F.lit(1)).alias("with_coupon"))
    )
    return combine_rows(phones, buyers, holders)


def combine_rows(*parts: DataFrame) -> DataFrame:
    """Put one-row frames with distinct columns side by side.

    Each part is padded with NULL columns, the parts are unioned and one
    global aggregate keeps each column's only value: no join is needed.
    """
    columns = [(c, df.schema[c].dataType) for df in parts for c in df.columns]
    padded = [
        df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in columns])
        for df in parts
    ]
    out = padded[0]
    for p in padded[1:]:
        out = out.unionByName(p)
    return out.agg(*[F.max(c).alias(c) for c, _ in columns])


def member_overview(
    members: DataFrame, orders: DataFrame, grants: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Sex and channel distributions, subscription counts and member heat as one row.

    Distributions become arrays of structs ordered by code, NULL first; they
    hold one element per distinct code.
    """
    sex = sex_distribution(members).agg(
        F.sort_array(F.collect_list(F.struct("sex", "members"))).alias("sex_counts")
    )
    channel = channel_distribution(members).agg(
        F.sort_array(F.collect_list(F.struct("member_channel", "members"))).alias(
            "channel_counts"
        )
    )
    return combine_rows(
        sex, channel, subscription_counts(members, rules), member_heat(members, orders, grants, rules)
    )


def _label(code: Column, labels: dict) -> Column:
    expr = None
    for k, v in labels.items():
        expr = F.when(code == k, F.lit(v)) if expr is None else expr.when(code == k, F.lit(v))
    return expr


def with_share(report: DataFrame, value: str, code: str, labels: dict) -> DataFrame:
    """Adds a readable label and the percent of the total to a distribution.

    The total is a window over the whole (already aggregated) report.
    """
    total = F.sum(value).over(Window.partitionBy())
    return report.select(
        F.col(code).alias("code"),
        _label(F.col(code), labels).alias("label"),
        F.col(value).alias(value),
        F.try_divide(F.col(value) * F.lit(100.0), total).alias("share_pct"),
    )


def subscription_shares(members: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Followers and non-followers of the official account with their share of the
    two, as the subscription pie shows them (NULL ``mp_open_id`` is in neither)."""
    counts = subscription_counts(members, rules)
    rows = counts.select(
        F.stack(
            F.lit(2), F.lit("following"), F.col("subscribed"), F.lit("not_following"), F.col("unsubscribed")
        ).alias("status", "members")
    )
    total = F.sum("members").over(Window.partitionBy())
    return rows.select(
        "status", "members", F.try_divide(F.col("members") * F.lit(100.0), total).alias("share_pct")
    )


# Member heat categories in dashboard order.
HEAT_CATEGORIES = ("registered", "completed", "ordered_once", "ordered_again", "with_coupon")


def member_heat_shares(
    members: DataFrame, orders: DataFrame, grants: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """The member heat counts as (category, members, share_pct), as the heat pie shows them.

    The categories overlap, so shares are of their sum, as the chart draws them.
    """
    heat = member_heat(members, orders, grants, rules)
    args = []
    for c in HEAT_CATEGORIES:
        args += [F.lit(c), F.col(c)]
    rows = heat.select(F.stack(F.lit(len(HEAT_CATEGORIES)), *args).alias("category", "members"))
    total = F.sum("members").over(Window.partitionBy())
    return rows.select(
        "category", "members", F.try_divide(F.col("members") * F.lit(100.0), total).alias("share_pct")
    )


def distribution_shares(members: DataFrame) -> DataFrame:
    """Sex and channel distributions with labels and share of all members."""
    sex = with_share(sex_distribution(members), "members", "sex", SEX_LABELS)
    channel = with_share(channel_distribution(members), "members", "member_channel", CHANNEL_LABELS)
    return sex.select(F.lit("sex").alias("dimension"), "*").unionByName(
        channel.select(F.lit("channel").alias("dimension"), "*")
    )


# ---------------------------------------------------------------- funnels


def _order_counts(orders: DataFrame, rules: Rules) -> DataFrame:
    return (
        orders.where(F.col("order_status") == rules.completed_status)
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _rechargers(grants: DataFrame, rules: Rules) -> DataFrame:
    return (
        grants.where(F.col("coupon_channel") == rules.recharge_channel)
        .groupBy("member_id")
        .agg(F.lit(True).alias("recharger"))
    )


def purchase_funnel(orders: DataFrame, grants: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Members with a completed order, with more than one, and of those with a recharge.

    Both inputs are aggregated per member before the join, so the join
    reads two frames already partitioned on member_id.
    """
    per = _order_counts(orders, rules).join(_rechargers(grants, rules), "member_id", "left")
    again = F.col("n") > 1
    return per.agg(
        F.count(F.lit(1)).alias("ordered"),
        F.count_if(again).alias("ordered_again"),
        F.count_if(again & F.coalesce(F.col("recharger"), F.lit(False))).alias("recharged"),
    )


def funnel_by_channel(
    members: DataFrame, orders: DataFrame, grants: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """The purchase funnel per sign-up channel of known members, zeros included."""
    per = (
        members.select(F.col("id").alias("member_id"), "member_channel")
        .join(_order_counts(orders, rules), "member_id", "left")
        .join(_rechargers(grants, rules), "member_id", "left")
    )
    n = F.coalesce(F.col("n"), F.lit(0))
    return per.groupBy("member_channel").agg(
        F.count_if(n >= 1).alias("ordered"),
        F.count_if(n > 1).alias("ordered_again"),
        F.count_if((n > 1) & F.coalesce(F.col("recharger"), F.lit(False))).alias("recharged"),
    )


# Dashboard funnel stages before an order that the app does not measure; the
# chart shows them as fixed numbers.
FIXED_UPPER_STAGES = (("impression", 1000), ("click", 800), ("add_cart", 600))


def funnel_rates(stages: DataFrame) -> DataFrame:
    """Adds each stage as a percent of stage 1 (NULL when stage 1 is 0 or absent)."""
    first = F.first(
        F.when(F.col("stage_no") == 1, F.col("members")), ignorenulls=True
    ).over(Window.partitionBy())
    return stages.withColumn(
        "pct_of_first", F.try_divide(F.col("members") * F.lit(100.0), first)
    )


def purchase_funnel_stages(orders: DataFrame, grants: DataFrame, rules: Rules = RULES) -> DataFrame:
    """The dashboard's six-stage funnel: three fixed upper stages, then the purchase funnel."""
    f = purchase_funnel(orders, grants, rules)
    args = []
    for i, (name, value) in enumerate(FIXED_UPPER_STAGES, start=1):
        args += [F.lit(i), F.lit(name), F.lit(value).cast("bigint")]
    k = len(FIXED_UPPER_STAGES)
    for i, (name, col) in enumerate(
        (("order", "ordered"), ("order_again", "ordered_again"), ("recharge", "recharged")),
        start=k + 1,
    ):
        args += [F.lit(i), F.lit(name), F.col(col)]
    stages = f.select(F.stack(F.lit(k + 3), *args).alias("stage_no", "stage", "members"))
    return funnel_rates(stages)


# App funnel stages, in order.
APP_FUNNEL_STAGES = ("impression", "click", "add_cart", "order", "recharge")


def normalized_event_type(col: str = "event_type") -> Column:
    """Event type with surrounding white space removed, lower case."""
    return F.lower(trimmed(col))


def stage_flags(events: DataFrame, keys: list, stages=APP_FUNNEL_STAGES) -> DataFrame:
    """Per key: whether each stage occurred (``bool_or``, combined map-side)."""
    t = normalized_event_type()
    return (
        events.where(F.col("member_id").isNotNull())
        .select(*keys, t.alias("t"))
        .where(F.col("t").isin(*stages))
        .groupBy(*keys)
        .agg(*[F.bool_or(F.col("t") == s).alias(f"f{i}") for i, s in enumerate(stages, 1)])
    )


def reached_columns(n: int) -> list[Column]:
    """``r_k``: stages 1..k all occurred."""
    out, acc = [], None
    for k in range(1, n + 1):
        acc = F.col(f"f{k}") if acc is None else acc & F.col(f"f{k}")
        out.append(acc.alias(f"r{k}"))
    return out


def event_funnel(events: DataFrame, start, end, stages=APP_FUNNEL_STAGES) -> DataFrame:
    """Members reaching each stage and all earlier ones in ``[start, end)``, any order.

    Five rows, zeros included. Repeated deliveries change nothing since only
    the presence of a stage counts.
    """
    window = events.where(
        (F.col("event_time") >= ntz_lit(start)) & (F.col("event_time") < ntz_lit(end))
    )
    flags = stage_flags(window, ["member_id"], stages).select(*reached_columns(len(stages)))
    counts = flags.agg(*[F.count_if(F.col(f"r{k}")).alias(f"c{k}") for k in range(1, len(stages) + 1)])
    args = []
    for k, s in enumerate(stages, 1):
        args += [F.lit(k), F.lit(s), F.col(f"c{k}")]
    return counts.select(F.stack(F.lit(len(stages)), *args).alias("stage_no", "stage", "members"))


# ---------------------------------------------------------------- daily series


def _daily_count(df: DataFrame, ts: str, lo, hi, name: str) -> DataFrame:
    cond = F.col(ts) >= lo
    if hi is not None:
        cond = cond & (F.col(ts) < hi)
    return (
        df.where(cond)
        .groupBy(F.to_date(ts).alias("day"))
        .agg(F.count(F.lit(1)).alias(name))
    )


def daily_registrations(members: DataFrame, as_of=DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Sign-ups per day in ``[as_of - days, as_of)``; days without any are absent."""
    as_of = as_date(as_of)
    return _daily_count(
        members, "create_time", day_start(as_of, -days), day_start(as_of), "registrations"
    )


def daily_orders(orders: DataFrame, as_of=DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Orders of any status per day in ``[as_of - days, as_of)``."""
    as_of = as_date(as_of)
    return _daily_count(orders, "create_time", day_start(as_of, -days), day_start(as_of), "orders")


def week_over_week(daily: DataFrame, value: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """For each of the last ``days`` days: its count and the count a week before.

    A spine of days is joined to the (at most 2 x ``days`` rows) daily counts;
    missing days count 0.
    """
    as_of = as_date(as_of)
    spine = daily.sparkSession.range(1, days + 1).select(
        F.date_sub(date_lit(as_of), F.col("id").cast("int")).alias("day")
    )
    counts = daily.select("day", F.col(value).alias("n"))
    prev = counts.select(F.date_add("day", 7).alias("day"), F.col("n").alias("p"))
    return (
        spine.join(F.broadcast(counts), "day", "left")
        .join(F.broadcast(prev), "day", "left")
        .select(
            "day",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("current"),
            F.coalesce("p", F.lit(0)).cast("bigint").alias("previous"),
        )
    )


def week_over_week_report(members: DataFrame, orders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Registrations and orders of the last seven days beside a week earlier: 14 rows."""
    regs = week_over_week(daily_registrations(members, as_of), "registrations", as_of)
    ords = week_over_week(daily_orders(orders, as_of), "orders", as_of)
    return regs.select(F.lit("registrations").alias("metric"), "*").unionByName(
        ords.select(F.lit("orders").alias("metric"), "*")
    )


# ---------------------------------------------------------------- coupon reminders


def free_coupon_reminders(
    grants: DataFrame, as_of=DEFAULT_AS_OF, until=None, days: int = 7, rules: Rules = RULES
) -> DataFrame:
    """Free coupons given as gifts per grant day since ``as_of - days`` (still valid).

    Counts grant rows, not members. Open-ended unless ``until`` is given.
    """
    as_of = as_date(as_of)
    g = grants.where(
        (F.col("coupon_id") == rules.free_coupon_id)
        & (F.col("coupon_channel") == rules.gift_channel)
    )
    hi = day_start(as_date(until)) if until is not None else None
    return _daily_count(g, "create_time", day_start(as_of, -days), hi, "grants")


def coupon_reminders(
    grants: DataFrame, as_of=DEFAULT_AS_OF, until=None, days: int = 7, rules: Rules = RULES
) -> DataFrame:
    """Other coupons, any channel, per grant day since ``as_of - days``."""
    as_of = as_date(as_of)
    g = grants.where(F.col("coupon_id") != rules.free_coupon_id)
    hi = day_start(as_date(until)) if until is not None else None
    return _daily_count(g, "create_time", day_start(as_of, -days), hi, "grants")


def coupon_reminder_lists(grants: DataFrame, as_of=DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Both reminder lists with kind and days left until the coupon expires."""
    as_of = as_date(as_of)
    free = free_coupon_reminders(grants, as_of, rules=rules).select(F.lit("free").alias("kind"), "*")
    other = coupon_reminders(grants, as_of, rules=rules).select(F.lit("other").alias("kind"), "*")
    return free.unionByName(other).withColumn(
        "days_left",
        F.datediff(F.date_add("day", rules.coupon_life_days), date_lit(as_of)).cast("int"),
    )


def coupon_expiry_buckets(grants: DataFrame, as_of=DEFAULT_AS_OF, rules: Rules = RULES) -> DataFrame:
    """Still-valid grants by kind and days left."""
    return (
        coupon_reminder_lists(grants, as_of, rules)
        .groupBy("kind", "days_left")
        .agg(F.sum("grants").cast("bigint").alias("grants"))
    )


def expired_free_coupon_members(
    members: DataFrame, grants: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7, rules: Rules = RULES
) -> DataFrame:
    """Members whose free coupon expired exactly 1..``days`` days ago, with phone.

    Grants are narrowed to the grant days concerned and made distinct per
    (member, day) before the join to members.
    """
    as_of = as_date(as_of)
    life = rules.coupon_life_days
    lo, hi = day_start(as_of, -(life + days)), day_start(as_of, -life)
    hits = (
        grants.where(
            (F.col("coupon_id") == rules.free_coupon_id)
            & (F.col("create_time") >= lo)
            & (F.col("create_time") < hi)
        )
        .select(
            "member_id",
            (F.datediff(date_lit(as_of), F.to_date("create_time")) - life).cast("int").alias(
                "days_ago"
            ),
        )
        .distinct()
    )
    return hits.join(
        members.select(F.col("id").alias("member_id"), "phone"), "member_id", "inner"
    ).select("member_id", "days_ago", "phone")


# ---------------------------------------------------------------- growth


def daily_member_growth(members: DataFrame, as_of=DEFAULT_AS_OF, days: int = 8, until=None) -> DataFrame:
    """Sign-ups per day since ``as_of - days`` and the highest member id of the day."""
    as_of = as_date(as_of)
    cond = F.col("create_time") >= day_start(as_of, -days)
    if until is not None:
        cond = cond & (F.col("create_time") < day_start(as_date(until)))
    return (
        members.where(cond)
        .groupBy(F.to_date("create_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("new_members"), F.max("id").alias("max_member_id"))
    )


def daily_gmv(orders: DataFrame, as_of=DEFAULT_AS_OF, days: int = 8, until=None) -> DataFrame:
    """Gross merchandise value (sum of list prices) per day and highest order id."""
    as_of = as_date(as_of)
    cond = F.col("create_time") >= day_start(as_of, -days)
    if until is not None:
        cond = cond & (F.col("create_time") < day_start(as_date(until)))
    return (
        orders.where(cond)
        .groupBy(F.to_date("create_time").alias("day"))
        .agg(F.sum("origin_price").cast(SPEND).alias("gmv"), F.max("order_id").alias("max_order_id"))
    )


def opening_gmv(orders: DataFrame, as_of=DEFAULT_AS_OF, days: int = 8) -> DataFrame:
    """GMV of all orders before ``as_of - days``; 0.00 when there is none."""
    as_of = as_date(as_of)
    return orders.where(F.col("create_time") < day_start(as_of, -days)).agg(
        F.coalesce(F.sum("origin_price"), F.lit(0)).cast(SPEND).alias("gmv")
    )


def _bucketed(df: DataFrame, first: dt.date, last: dt.date, aggs: list[Column]) -> DataFrame:
    """Rows up to the end of ``last`` grouped by day, everything before ``first``
    folded into the day before ``first``: at most (days + 1) groups."""
    ts = F.col("create_time")
    bucket = F.when(ts < day_start(first), date_lit(first, -1)).otherwise(F.to_date(ts))
    return df.where(ts < day_start(last, 1)).groupBy(bucket.alias("day")).agg(*aggs)


def growth_series(members: DataFrame, orders: DataFrame, as_of=DEFAULT_AS_OF, days: int = 8) -> DataFrame:
    """Per day from ``as_of - days`` to ``as_of``: new members, member total,
    order total and running GMV.

    One aggregate per table folds all history before the first day into an
    opening row, so each table is scanned once and reduced to at most
    ``days + 2`` rows; running totals are then a window over those rows.
    """
    as_of = as_date(as_of)
    first = as_of - dt.timedelta(days=days)
    m = _bucketed(members, first, as_of, [F.count(F.lit(1)).alias("m")])
    o = _bucketed(
        orders,
        first,
        as_of,
        [F.count(F.lit(1)).alias("o"), F.coalesce(F.sum("origin_price"), F.lit(0)).alias("g")],
    )
    spine = members.sparkSession.range(-1, days + 1).select(
        F.date_add(date_lit(first), F.col("id").cast("int")).alias("day")
    )
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = (
        spine.join(F.broadcast(m), "day", "left")
        .join(F.broadcast(o), "day", "left")
        .select(
            "day",
            F.coalesce("m", F.lit(0)).alias("m"),
            F.coalesce("o", F.lit(0)).alias("o"),
            F.coalesce("g", F.lit(0)).alias("g"),
        )
        .select(
            "day",
            F.col("m").cast("bigint").alias("new_members"),
            F.sum("m").over(upto).cast("bigint").alias("total_members"),
            F.sum("o").over(upto).cast("bigint").alias("total_orders"),
            F.sum("g").over(upto).cast(SPEND).alias("gmv_running"),
        )
    )
    return series.where(F.col("day") >= date_lit(first))


def growth_series_as_written(
    members: DataFrame, orders: DataFrame, as_of=DEFAULT_AS_OF, days: int = 8
) -> DataFrame:
    """The legacy growth series: only days with both sign-ups and
    orders, highest ids as totals, and GMV running over the kept days only."""
    as_of = as_date(as_of)
    growth = daily_member_growth(members, as_of, days)
    gmv = daily_gmv(orders, as_of, days)
    kept = growth.join(gmv, "day", "inner").select(
        "day",
        "new_members",
        F.col("max_member_id").alias("total_members"),
        F.col("max_order_id").alias("total_orders"),
        F.coalesce("gmv", F.lit(0)).cast(SPEND).alias("gmv"),
        F.lit(False).alias("opening"),
    )
    # The opening GMV enters the running sum as one extra row dated before
    # every kept day, and is dropped afterwards.
    opening = opening_gmv(orders, as_of, days).select(
        date_lit(as_of, -days - 1).alias("day"),
        F.lit(None).cast("bigint").alias("new_members"),
        F.lit(None).cast("bigint").alias("total_members"),
        F.lit(None).cast("bigint").alias("total_orders"),
        F.col("gmv"),
        F.lit(True).alias("opening"),
    )
    upto = Window.orderBy("opening_first", "day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        kept.unionByName(opening)
        .withColumn("opening_first", F.when(F.col("opening"), F.lit(0)).otherwise(F.lit(1)))
        .select(
            "day",
            "new_members",
            "total_members",
            "total_orders",
            F.sum("gmv").over(upto).cast(SPEND).alias("gmv_running"),
            "opening",
        )
        .where(~F.col("opening"))
        .drop("opening")
    )


# ---------------------------------------------------------------- sales and deliveries


def commodity_group(col: Column) -> Column:
    """Commodity group name of an id; ids outside the catalog are 'other'."""
    expr = None
    for name, lo, hi in COMMODITY_GROUPS:
        cond = col.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("other"))


def commodity_group_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Lines and distinct orders per order day and commodity group.

    Lines are joined to orders on order_id; the per-order step groups by keys
    that include order_id, so it reuses the join's partitioning, and only one
    row per (day, group, order) is shuffled to the final aggregate.
    """
    lines = items.where(F.col("commodity_id").isNotNull()).select(
        "order_id", commodity_group(F.col("commodity_id")).alias("commodity_group")
    )
    joined = lines.join(orders.select("order_id", "create_time"), "order_id", "inner")
    per_order = joined.groupBy(
        F.to_date("create_time").alias("day"), "commodity_group", "order_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_order.groupBy("day", "commodity_group").agg(
        F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("orders")
    )


# Slow-delivery thresholds of the report, in seconds.
SLOW_THRESHOLDS = (900, 1800, 2700, 3600)


def slow_delivery_daily(deliveries: DataFrame) -> DataFrame:
    """Completed deliveries per pick-up day and how many took at least 15/30/45/60 minutes."""
    done = deliveries.where(F.col("pick_time").isNotNull() & F.col("arrive_time").isNotNull())
    secs = seconds_between(F.col("pick_time"), F.col("arrive_time"))
    return done.groupBy(F.to_date("pick_time").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        *[F.count_if(secs >= s).alias(f"over_{s}") for s in SLOW_THRESHOLDS],
    )


# ---------------------------------------------------------------- audiences and events


def audience_event_activity(
    audience_ids: DataFrame, events: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Per audience member and event type: distinct events in ``[as_of - days, as_of)``.

    Events are counted first, with Spark's two-phase distinct aggregation:
    rows are spread over (member, type, event id), so a member with a large
    share of all events is split across tasks, and only one row per member and
    type reaches the join with the audience. That join is then between two
    small frames; adaptive execution broadcasts the audience when it measures
    it small.
    """
    as_of = as_date(as_of)
    window = events.where(
        (F.col("event_time") >= day_start(as_of, -days))
        & (F.col("event_time") < day_start(as_of))
        & F.col("member_id").isNotNull()
    ).select("member_id", normalized_event_type().alias("event_type"), "event_id")
    counts = window.groupBy("member_id", "event_type").agg(
        F.count_distinct("event_id").alias("events")
    )
    ids = audience_ids.select("member_id").distinct()
    return counts.join(ids, "member_id", "left_semi")


def coupon_expiry_tag_members(
    members: DataFrame, grants: DataFrame, as_of=DEFAULT_AS_OF, rules: Rules = RULES
) -> DataFrame:
    """Members with phone for each coupon-expiry tag: a coupon ended n days before ``as_of``.

    Tags are those the picker offers: one to seven days for the free coupon,
    and every other day for the rest. One row per tag and member.
    """
    as_of, life = as_date(as_of), rules.coupon_life_days
    days = F.datediff(F.lit(as_of), F.to_date("create_time")) - life
    free = F.col("coupon_id") == rules.free_coupon_id
    held = (
        grants.where((F.col("create_time") >= day_start(as_of, -life - 7)) & (F.col("create_time") < day_start(as_of, -life)))
        .where(free | (days % 2 == 1))
        .where("coupon_id is not null")
        .select(
            F.when(free, "free_coupon_expired").otherwise("coupon_expired").alias("tag_group"),
            days.cast("string").alias("tag"),
            "member_id",
        )
        .distinct()
    )
    return held.join(members.select(F.col("id").alias("member_id"), "phone"), "member_id").select(
        "tag_group", "tag", "member_id", "phone"
    )

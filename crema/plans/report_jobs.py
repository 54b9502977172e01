"""Dashboard report jobs.

Each job reads the raw tables it needs and returns the report as a DataFrame;
the dashboard's JSON feeds are also written as JSON lines (NULL fields left
out) under the job's output folder, replacing earlier output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crema.operators import reports as R
from crema.operators.audit import audit_tables
from crema.operators.schemas import DEFAULT_AS_OF
from crema.sources.sinks import job_folder, write_json_lines
from crema.sources.tables import load_tables

# Default window of the app funnel.
FUNNEL_START = dt.datetime(2019, 11, 28)
FUNNEL_END = dt.datetime(2019, 11, 30)


def _written(spark: SparkSession, df: DataFrame, job: str, source: str, out: str | None) -> DataFrame:
    target = job_folder(spark, job, source, out)
    write_json_lines(df, target)
    return spark.read.schema(df.schema).json(target)


def sex_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Members per sex code."""
    return R.sex_distribution(load_tables(spark, source).members)


def channel_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Members per sign-up channel code."""
    return R.channel_distribution(load_tables(spark, source).members)


def subscription_counts(spark: SparkSession, source: str) -> DataFrame:
    """Followers and non-followers of the official account."""
    return R.subscription_counts(load_tables(spark, source).members)


def member_heat(spark: SparkSession, source: str) -> DataFrame:
    """Five overlapping member counts in one row."""
    t = load_tables(spark, source)
    return R.member_heat(t.members, t.member_orders, t.coupon_grants)


def member_overview_report(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Distributions, subscription counts and member heat as one JSON record."""
    t = load_tables(spark, source)
    return _written(
        spark, R.member_overview(t.members, t.member_orders, t.coupon_grants), "member_overview", source, out
    )


def subscription_shares(spark: SparkSession, source: str) -> DataFrame:
    """Followers and non-followers with their share, for the subscription pie chart."""
    return R.subscription_shares(load_tables(spark, source).members)


def member_heat_shares(spark: SparkSession, source: str) -> DataFrame:
    """Member heat categories with their share, for the heat pie chart."""
    t = load_tables(spark, source)
    return R.member_heat_shares(t.members, t.member_orders, t.coupon_grants)


def distribution_shares(spark: SparkSession, source: str) -> DataFrame:
    """Sex and channel distributions with labels and percent of all members."""
    return R.distribution_shares(load_tables(spark, source).members)


def purchase_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Members who completed an order, more than one, and of those recharged."""
    t = load_tables(spark, source)
    return R.purchase_funnel(t.member_orders, t.coupon_grants)


def purchase_funnel_report(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """The six-stage dashboard funnel with percent of the first stage, as JSON lines."""
    t = load_tables(spark, source)
    return _written(
        spark, R.purchase_funnel_stages(t.member_orders, t.coupon_grants), "purchase_funnel", source, out
    )


def funnel_by_channel(spark: SparkSession, source: str) -> DataFrame:
    """The purchase funnel per sign-up channel of known members."""
    t = load_tables(spark, source)
    return R.funnel_by_channel(t.members, t.member_orders, t.coupon_grants)


def event_funnel(spark: SparkSession, source: str, start=FUNNEL_START, end=FUNNEL_END) -> DataFrame:
    """App funnel: members reaching each stage and all earlier ones in a window."""
    return R.event_funnel(load_tables(spark, source).app_events, start, end)


def event_funnel_rates(spark: SparkSession, source: str, start=FUNNEL_START, end=FUNNEL_END) -> DataFrame:
    """The app funnel with each stage as a percent of the first."""
    return R.funnel_rates(event_funnel(spark, source, start, end))


def daily_registrations(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sign-ups per day over the two weeks before ``as_of``."""
    return R.daily_registrations(load_tables(spark, source).members, as_of)


def daily_orders(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders per day over the two weeks before ``as_of``."""
    return R.daily_orders(load_tables(spark, source).member_orders, as_of)


def week_over_week_report(
    spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Last seven days of sign-ups and orders beside a week earlier, as JSON lines."""
    t = load_tables(spark, source)
    return _written(
        spark, R.week_over_week_report(t.members, t.member_orders, as_of), "week_over_week", source, out
    )


def free_coupon_reminders(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Free coupons given per day in the last week (still valid)."""
    return R.free_coupon_reminders(load_tables(spark, source).coupon_grants, as_of)


def coupon_reminders(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Other coupons granted per day in the last week (still valid)."""
    return R.coupon_reminders(load_tables(spark, source).coupon_grants, as_of)


def coupon_expiry_buckets(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Still-valid coupons by kind and days left."""
    return R.coupon_expiry_buckets(load_tables(spark, source).coupon_grants, as_of)


def coupon_reminder_report(
    spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Both coupon reminder lists with days left, as JSON lines."""
    lists = R.coupon_reminder_lists(load_tables(spark, source).coupon_grants, as_of)
    return _written(spark, lists.select("kind", "day", "grants", "days_left"), "coupon_reminders", source, out)


def daily_member_growth(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sign-ups per day from eight days before ``as_of`` and the day's highest id."""
    return R.daily_member_growth(load_tables(spark, source).members, as_of)


def daily_gmv(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """GMV per day from eight days before ``as_of`` and the day's highest order id."""
    return R.daily_gmv(load_tables(spark, source).member_orders, as_of)


def opening_gmv(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """GMV of all orders before the growth chart's first day."""
    return R.opening_gmv(load_tables(spark, source).member_orders, as_of)


def growth_series_report(
    spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """The growth line chart over nine days, as JSON lines."""
    t = load_tables(spark, source)
    return _written(spark, R.growth_series(t.members, t.member_orders, as_of), "growth_series", source, out)


def growth_series_as_written(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The legacy growth series: only days with both sign-ups and orders."""
    t = load_tables(spark, source)
    return R.growth_series_as_written(t.members, t.member_orders, as_of)


def commodity_group_sales(spark: SparkSession, source: str) -> DataFrame:
    """Order lines and orders per day and commodity group."""
    t = load_tables(spark, source)
    return R.commodity_group_sales(t.member_orders, t.order_items)


def slow_delivery_daily(spark: SparkSession, source: str) -> DataFrame:
    """Completed deliveries per day and how many were slow."""
    return R.slow_delivery_daily(load_tables(spark, source).deliveries)


def source_table_audit(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Row counts, repeated rows and dangling references of the raw tables, as JSON lines.

    Every table is read with its declared schema, so a missing or retyped
    column fails the job.
    """
    return _written(spark, audit_tables(load_tables(spark, source)), "source_audit", source, out)



# ------------------------------------------------------------------ reference SQL
# Dates below follow from the default report day 2019-11-30.

SEX_DISTRIBUTION_SQL = "SELECT sex, count(*) AS members FROM members GROUP BY sex"

CHANNEL_DISTRIBUTION_SQL = (
    "SELECT member_channel, count(*) AS members FROM members GROUP BY member_channel"
)

SUBSCRIPTION_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE mp_open_id <> 'null') AS subscribed,
       count(*) FILTER (WHERE mp_open_id = 'null') AS unsubscribed
FROM members
"""

MEMBER_HEAT_SQL = """
SELECT (SELECT count(*) FROM members WHERE phone = 'null') AS registered,
       (SELECT count(*) FROM members WHERE phone <> 'null') AS completed,
       (SELECT count(*) FROM (SELECT member_id FROM member_orders GROUP BY member_id
                              HAVING count(*) = 1)) AS ordered_once,
       (SELECT count(*) FROM (SELECT member_id FROM member_orders GROUP BY member_id
                              HAVING count(*) >= 2)) AS ordered_again,
       (SELECT count(DISTINCT member_id) FROM coupon_grants) AS with_coupon
"""

MEMBER_OVERVIEW_REPORT_SQL = f"""
SELECT (SELECT list({{'sex': sex, 'members': members}} ORDER BY sex NULLS FIRST)
        FROM ({SEX_DISTRIBUTION_SQL})) AS sex_counts,
       (SELECT list({{'member_channel': member_channel, 'members': members}}
                    ORDER BY member_channel NULLS FIRST)
        FROM ({CHANNEL_DISTRIBUTION_SQL})) AS channel_counts,
       s.subscribed, s.unsubscribed,
       h.registered, h.completed, h.ordered_once, h.ordered_again, h.with_coupon
FROM ({SUBSCRIPTION_COUNTS_SQL}) s, ({MEMBER_HEAT_SQL}) h
"""

SUBSCRIPTION_SHARES_SQL = f"""
WITH s AS ({SUBSCRIPTION_COUNTS_SQL}),
c AS (SELECT 'following' AS status, subscribed AS members FROM s
      UNION ALL SELECT 'not_following', unsubscribed FROM s)
SELECT status, members, 100.0 * members / nullif(sum(members) OVER (), 0) AS share_pct FROM c
"""

MEMBER_HEAT_SHARES_SQL = f"""
WITH h AS ({MEMBER_HEAT_SQL}),
c AS (SELECT 'registered' AS category, registered AS members FROM h
      UNION ALL SELECT 'completed', completed FROM h
      UNION ALL SELECT 'ordered_once', ordered_once FROM h
      UNION ALL SELECT 'ordered_again', ordered_again FROM h
      UNION ALL SELECT 'with_coupon', with_coupon FROM h)
SELECT category, members, 100.0 * members / nullif(sum(members) OVER (), 0) AS share_pct FROM c
"""

DISTRIBUTION_SHARES_SQL = """
SELECT 'sex' AS dimension, sex AS code,
       CASE sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' WHEN -1 THEN 'unknown' END AS label,
       count(*) AS members, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM members GROUP BY sex
UNION ALL
SELECT 'channel', member_channel,
       CASE member_channel WHEN 1 THEN 'iOS' WHEN 2 THEN 'Android' WHEN 3 THEN 'mini program'
            WHEN 4 THEN 'official account' WHEN 5 THEN 'H5' END,
       count(*), 100.0 * count(*) / sum(count(*)) OVER ()
FROM members GROUP BY member_channel
"""

_FUNNEL_PARTS = """
per AS (SELECT member_id, count(*) AS n FROM member_orders WHERE order_status = 2 GROUP BY member_id),
r AS (SELECT DISTINCT member_id FROM coupon_grants WHERE coupon_channel = 1)
"""

PURCHASE_FUNNEL_SQL = f"""
WITH {_FUNNEL_PARTS}
SELECT count(*) AS ordered,
       count(*) FILTER (WHERE n > 1) AS ordered_again,
       count(*) FILTER (WHERE n > 1 AND member_id IN (SELECT member_id FROM r)) AS recharged
FROM per
"""

PURCHASE_FUNNEL_REPORT_SQL = f"""
WITH f AS ({PURCHASE_FUNNEL_SQL}),
s AS (SELECT 1 AS stage_no, 'impression' AS stage, CAST(1000 AS BIGINT) AS members
      UNION ALL SELECT 2, 'click', 800
      UNION ALL SELECT 3, 'add_cart', 600
      UNION ALL SELECT 4, 'order', ordered FROM f
      UNION ALL SELECT 5, 'order_again', ordered_again FROM f
      UNION ALL SELECT 6, 'recharge', recharged FROM f)
SELECT stage_no, stage, members, 100.0 * members / 1000 AS pct_of_first FROM s
"""

FUNNEL_BY_CHANNEL_SQL = f"""
WITH {_FUNNEL_PARTS}
SELECT m.member_channel,
       count(*) FILTER (WHERE per.n >= 1) AS ordered,
       count(*) FILTER (WHERE per.n > 1) AS ordered_again,
       count(*) FILTER (WHERE per.n > 1 AND r.member_id IS NOT NULL) AS recharged
FROM members m LEFT JOIN per ON m.id = per.member_id LEFT JOIN r ON m.id = r.member_id
GROUP BY m.member_channel
"""

EVENT_FUNNEL_SQL = """
WITH e AS (SELECT member_id, lower(trim(event_type)) AS t FROM app_events
           WHERE event_time >= TIMESTAMP '2019-11-28 00:00:00'
             AND event_time < TIMESTAMP '2019-11-30 00:00:00' AND member_id IS NOT NULL),
f AS (SELECT member_id, bool_or(t = 'impression') AS f1, bool_or(t = 'click') AS f2,
             bool_or(t = 'add_cart') AS f3, bool_or(t = 'order') AS f4, bool_or(t = 'recharge') AS f5
      FROM e GROUP BY member_id)
SELECT 1 AS stage_no, 'impression' AS stage, count(*) FILTER (WHERE f1) AS members FROM f
UNION ALL SELECT 2, 'click', count(*) FILTER (WHERE f1 AND f2) FROM f
UNION ALL SELECT 3, 'add_cart', count(*) FILTER (WHERE f1 AND f2 AND f3) FROM f
UNION ALL SELECT 4, 'order', count(*) FILTER (WHERE f1 AND f2 AND f3 AND f4) FROM f
UNION ALL SELECT 5, 'recharge', count(*) FILTER (WHERE f1 AND f2 AND f3 AND f4 AND f5) FROM f
"""

EVENT_FUNNEL_RATES_SQL = f"""
WITH s AS ({EVENT_FUNNEL_SQL})
SELECT stage_no, stage, members,
       100.0 * members / nullif((SELECT members FROM s WHERE stage_no = 1), 0) AS pct_of_first
FROM s
"""

DAILY_REGISTRATIONS_SQL = """
SELECT CAST(create_time AS DATE) AS day, count(*) AS registrations FROM members
WHERE create_time >= TIMESTAMP '2019-11-16 00:00:00' AND create_time < TIMESTAMP '2019-11-30 00:00:00'
GROUP BY 1
"""

DAILY_ORDERS_SQL = """
SELECT CAST(create_time AS DATE) AS day, count(*) AS orders FROM member_orders
WHERE create_time >= TIMESTAMP '2019-11-16 00:00:00' AND create_time < TIMESTAMP '2019-11-30 00:00:00'
GROUP BY 1
"""

WEEK_OVER_WEEK_REPORT_SQL = f"""
WITH days AS (SELECT CAST(DATE '2019-11-30' - CAST(d AS INTEGER) AS DATE) AS day FROM range(1, 8) t(d)),
r AS ({DAILY_REGISTRATIONS_SQL}), o AS ({DAILY_ORDERS_SQL})
SELECT 'registrations' AS metric, days.day, coalesce(a.registrations, 0) AS current,
       coalesce(b.registrations, 0) AS previous
FROM days LEFT JOIN r a ON a.day = days.day LEFT JOIN r b ON b.day = days.day - 7
UNION ALL
SELECT 'orders', days.day, coalesce(a.orders, 0), coalesce(b.orders, 0)
FROM days LEFT JOIN o a ON a.day = days.day LEFT JOIN o b ON b.day = days.day - 7
"""

FREE_COUPON_REMINDERS_SQL = """
SELECT CAST(create_time AS DATE) AS day, count(*) AS grants FROM coupon_grants
WHERE coupon_id = 1 AND coupon_channel = 2 AND create_time >= TIMESTAMP '2019-11-23 00:00:00'
GROUP BY 1
"""

COUPON_REMINDERS_SQL = """
SELECT CAST(create_time AS DATE) AS day, count(*) AS grants FROM coupon_grants
WHERE coupon_id <> 1 AND create_time >= TIMESTAMP '2019-11-23 00:00:00'
GROUP BY 1
"""

COUPON_REMINDER_REPORT_SQL = f"""
SELECT 'free' AS kind, day, grants, CAST(day + 8 - DATE '2019-11-30' AS INTEGER) AS days_left
FROM ({FREE_COUPON_REMINDERS_SQL})
UNION ALL
SELECT 'other', day, grants, CAST(day + 8 - DATE '2019-11-30' AS INTEGER)
FROM ({COUPON_REMINDERS_SQL})
"""

COUPON_EXPIRY_BUCKETS_SQL = f"""
SELECT kind, days_left, CAST(sum(grants) AS BIGINT) AS grants
FROM ({COUPON_REMINDER_REPORT_SQL}) GROUP BY kind, days_left
"""

DAILY_MEMBER_GROWTH_SQL = """
SELECT CAST(create_time AS DATE) AS day, count(*) AS new_members, max(id) AS max_member_id
FROM members WHERE create_time >= TIMESTAMP '2019-11-22 00:00:00' GROUP BY 1
"""

DAILY_GMV_SQL = """
SELECT CAST(create_time AS DATE) AS day, CAST(sum(origin_price) AS DECIMAL(28,2)) AS gmv,
       max(order_id) AS max_order_id
FROM member_orders WHERE create_time >= TIMESTAMP '2019-11-22 00:00:00' GROUP BY 1
"""

OPENING_GMV_SQL = """
SELECT CAST(coalesce(sum(origin_price), 0) AS DECIMAL(28,2)) AS gmv
FROM member_orders WHERE create_time < TIMESTAMP '2019-11-22 00:00:00'
"""

GROWTH_SERIES_REPORT_SQL = """
WITH days AS (SELECT CAST(DATE '2019-11-22' + CAST(d AS INTEGER) AS DATE) AS day FROM range(0, 9) t(d))
SELECT day,
  (SELECT count(*) FROM members WHERE CAST(create_time AS DATE) = days.day) AS new_members,
  (SELECT count(*) FROM members WHERE create_time < CAST(days.day + 1 AS TIMESTAMP)) AS total_members,
  (SELECT count(*) FROM member_orders WHERE create_time < CAST(days.day + 1 AS TIMESTAMP)) AS total_orders,
  CAST(coalesce((SELECT sum(origin_price) FROM member_orders
                 WHERE create_time < CAST(days.day + 1 AS TIMESTAMP)), 0) AS DECIMAL(28,2)) AS gmv_running
FROM days
"""

GROWTH_SERIES_AS_WRITTEN_SQL = f"""
WITH g AS ({DAILY_MEMBER_GROWTH_SQL}), v AS ({DAILY_GMV_SQL}), o AS ({OPENING_GMV_SQL})
SELECT g.day, g.new_members, g.max_member_id AS total_members, v.max_order_id AS total_orders,
       CAST((SELECT gmv FROM o) + sum(coalesce(v.gmv, 0)) OVER (
            ORDER BY g.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2))
         AS gmv_running
FROM g JOIN v ON g.day = v.day
"""

COMMODITY_GROUP_SALES_SQL = """
SELECT CAST(o.create_time AS DATE) AS day,
       CASE WHEN i.commodity_id BETWEEN 1 AND 4 THEN 'coffee'
            WHEN i.commodity_id BETWEEN 5 AND 9 THEN 'juice'
            WHEN i.commodity_id BETWEEN 10 AND 14 THEN 'snacks'
            WHEN i.commodity_id BETWEEN 15 AND 19 THEN 'merchandise'
            ELSE 'other' END AS commodity_group,
       count(*) AS lines, count(DISTINCT i.order_id) AS orders
FROM order_items i JOIN member_orders o ON i.order_id = o.order_id
WHERE i.commodity_id IS NOT NULL
GROUP BY 1, 2
"""

SLOW_DELIVERY_DAILY_SQL = """
SELECT CAST(pick_time AS DATE) AS day, count(*) AS deliveries,
       count(*) FILTER (WHERE date_diff('second', pick_time, arrive_time) >= 900) AS over_900,
       count(*) FILTER (WHERE date_diff('second', pick_time, arrive_time) >= 1800) AS over_1800,
       count(*) FILTER (WHERE date_diff('second', pick_time, arrive_time) >= 2700) AS over_2700,
       count(*) FILTER (WHERE date_diff('second', pick_time, arrive_time) >= 3600) AS over_3600
FROM deliveries WHERE pick_time IS NOT NULL AND arrive_time IS NOT NULL
GROUP BY 1
"""


def _audit_sql() -> str:
    tables = ["members", "member_orders", "order_items", "coupons", "coupon_grants",
              "deliveries", "feedback", "app_events", "store_signups"]
    parts = []
    for t in tables:
        parts.append(f"SELECT '{t}' AS table_name, 'rows' AS check, count(*) AS rows FROM {t}")
        parts.append(
            f"SELECT '{t}', 'repeated_rows', (SELECT count(*) FROM {t}) - "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))"
        )
    for t in ["member_orders", "coupon_grants", "deliveries", "feedback", "app_events", "store_signups"]:
        parts.append(
            f"SELECT '{t}', 'unknown_member', count(*) FROM {t} "
            f"WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT id FROM members)"
        )
    parts.append(
        "SELECT 'order_items', 'unknown_order', count(*) FROM order_items "
        "WHERE order_id NOT IN (SELECT order_id FROM member_orders)"
    )
    parts.append(
        "SELECT 'coupon_grants', 'unknown_coupon', count(*) FROM coupon_grants "
        "WHERE coupon_id NOT IN (SELECT id FROM coupons)"
    )
    return "\nUNION ALL ".join(parts)


SOURCE_TABLE_AUDIT_SQL = _audit_sql()

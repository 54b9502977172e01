"""Jobs on what members do over time: deliveries and their orders, app visits,
orders after coupons, orders after signing up, and goods to recommend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crema.operators import deliveries as D
from crema.operators import recommendations as G
from crema.operators import retention as R
from crema.operators import visits as V
from crema.operators.schemas import DEFAULT_AS_OF
from crema.sources.tables import load_tables


def delivery_order_times(spark: SparkSession, source: str) -> DataFrame:
    """Each delivery with the order it served and the wait from ordering to arrival."""
    t = load_tables(spark, source)
    return D.delivery_order_times(t.deliveries, t.member_orders)


def deliveries_under_way(spark: SparkSession, source: str) -> DataFrame:
    """Per hour: the most deliveries under way at one moment, to plan couriers."""
    return D.deliveries_under_way(load_tables(spark, source).deliveries)


def app_visits(spark: SparkSession, source: str, gap: dt.timedelta = V.VISIT_GAP) -> DataFrame:
    """The app event log as visits, each with the funnel stage it reached."""
    return V.app_visits(load_tables(spark, source).app_events, gap)


def coupon_conversion(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per coupon kind: members who got it, and who ordered before it expired."""
    t = load_tables(spark, source)
    return R.coupon_conversion(t.coupon_grants, t.coupons, t.member_orders, as_of)


def signup_cohort_retention(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per sign-up month: how many of its members ordered in each month since."""
    t = load_tables(spark, source)
    return R.signup_cohort_retention(t.members, t.member_orders, as_of)


def commodity_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """The three goods each buying member lacks and most likely buys next."""
    t = load_tables(spark, source)
    return G.commodity_recommendations(t.member_orders, t.order_items)


# ------------------------------------------------------------------ reference SQL

DELIVERY_ORDER_TIMES_SQL = """
WITH d AS (SELECT DISTINCT member_id, pick_time, arrive_time FROM deliveries WHERE pick_time IS NOT NULL),
o AS (SELECT member_id, create_time, max(order_id) AS order_id FROM member_orders
      WHERE order_status IS NULL OR order_status NOT IN (1, 3) GROUP BY member_id, create_time)
SELECT d.member_id, d.pick_time, d.arrive_time, o.order_id, o.create_time AS ordered_at,
       date_diff('second', o.create_time, d.arrive_time) AS wait_seconds
FROM d ASOF LEFT JOIN o ON d.member_id = o.member_id AND d.pick_time >= o.create_time
"""

# The stage reached is found by taking, stage after stage, the earliest event that is not before the last one taken.
APP_VISITS_SQL = """
WITH e AS (SELECT DISTINCT event_id, member_id, event_time, lower(trim(event_type)) AS t
           FROM app_events WHERE member_id IS NOT NULL),
c AS (SELECT *, coalesce(event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE, true) AS cut
      FROM e WINDOW w AS (PARTITION BY member_id ORDER BY event_time)),
v AS (SELECT *, sum(CAST(cut AS INTEGER)) OVER (PARTITION BY member_id ORDER BY event_time) AS visit FROM c),
s1 AS (SELECT *, min(event_time) FILTER (WHERE t = 'impression') OVER p AS a1 FROM v WINDOW p AS (PARTITION BY member_id, visit)),
s2 AS (SELECT *, min(event_time) FILTER (WHERE t = 'click' AND event_time >= a1) OVER p AS a2 FROM s1 WINDOW p AS (PARTITION BY member_id, visit)),
s3 AS (SELECT *, min(event_time) FILTER (WHERE t = 'add_cart' AND event_time >= a2) OVER p AS a3 FROM s2 WINDOW p AS (PARTITION BY member_id, visit)),
s4 AS (SELECT *, min(event_time) FILTER (WHERE t = 'order' AND event_time >= a3) OVER p AS a4 FROM s3 WINDOW p AS (PARTITION BY member_id, visit)),
s5 AS (SELECT *, min(event_time) FILTER (WHERE t = 'recharge' AND event_time >= a4) OVER p AS a5 FROM s4 WINDOW p AS (PARTITION BY member_id, visit))
SELECT member_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS events,
       CASE WHEN max(a5) IS NOT NULL THEN 5 WHEN max(a4) IS NOT NULL THEN 4 WHEN max(a3) IS NOT NULL THEN 3
            WHEN max(a2) IS NOT NULL THEN 2 WHEN max(a1) IS NOT NULL THEN 1 ELSE 0 END AS stage_reached
FROM s5 GROUP BY member_id, visit
"""

COUPON_CONVERSION_SQL = """
WITH g AS (SELECT DISTINCT coupon_id, member_id, create_time, CAST(create_time AS DATE) + 8 AS ends
           FROM coupon_grants WHERE CAST(create_time AS DATE) + 8 <= DATE '2019-11-30'),
f AS (SELECT DISTINCT g.coupon_id, o.member_id, o.order_id, o.pay_price FROM g JOIN member_orders o
      ON o.member_id = g.member_id AND o.order_status = 2 AND o.create_time >= g.create_time AND o.create_time < g.ends)
SELECT m.coupon_id, c.coupon_name, m.members, coalesce(b.buyers, 0) AS buyers, coalesce(b.orders, 0) AS orders,
       CAST(coalesce(b.paid, 0) AS DECIMAL(28,2)) AS paid
FROM (SELECT coupon_id, count(DISTINCT member_id) AS members FROM g GROUP BY coupon_id) m
LEFT JOIN (SELECT coupon_id, count(DISTINCT member_id) AS buyers, count(*) AS orders, sum(pay_price) AS paid
           FROM f GROUP BY coupon_id) b ON m.coupon_id = b.coupon_id
LEFT JOIN coupons c ON c.id = m.coupon_id
"""

SIGNUP_COHORT_RETENTION_SQL = """
WITH m AS (SELECT id, CAST(date_trunc('month', create_time) AS DATE) AS cohort FROM members
           WHERE create_time < TIMESTAMP '2019-12-01'),
o AS (SELECT DISTINCT member_id, CAST(date_trunc('month', create_time) AS DATE) AS month FROM member_orders
      WHERE create_time < TIMESTAMP '2019-12-01'),
size AS (SELECT cohort, count(*) AS members FROM m GROUP BY cohort),
grid AS (SELECT cohort, members,
                unnest(generate_series(0, date_diff('month', cohort, DATE '2019-11-01'))) AS month_no FROM size),
active AS (SELECT m.cohort, date_diff('month', m.cohort, o.month) AS month_no, count(*) AS active
           FROM m JOIN o ON o.member_id = m.id WHERE o.month >= m.cohort GROUP BY 1, 2)
SELECT g.cohort, CAST(g.month_no AS INTEGER) AS month_no, g.members, coalesce(a.active, 0) AS active
FROM grid g LEFT JOIN active a ON a.cohort = g.cohort AND a.month_no = g.month_no
"""

DELIVERIES_UNDER_WAY_SQL = """
WITH d AS (SELECT DISTINCT member_id, pick_time, arrive_time FROM deliveries WHERE arrive_time > pick_time),
h AS (SELECT *, unnest(generate_series(date_trunc('hour', pick_time), arrive_time - INTERVAL 1 MICROSECOND,
                                       INTERVAL 1 HOUR)) AS hour FROM d),
p AS (SELECT hour, pick_time >= hour AS picked, greatest(pick_time, hour) AS a,
             least(arrive_time, hour + INTERVAL 1 HOUR) AS b FROM h),
peaks AS (SELECT hour, max(n) AS peak FROM (SELECT x.hour, x.a, count(*) / count(DISTINCT x.id) AS n
          FROM (SELECT *, row_number() OVER () AS id FROM p) x JOIN p y ON x.hour = y.hour AND y.a <= x.a AND x.a < y.b
          GROUP BY x.hour, x.a) GROUP BY hour)
SELECT p.hour, count(*) FILTER (WHERE picked) AS picked, CAST(any_value(peak) AS BIGINT) AS peak,
       sum(epoch_us(b) - epoch_us(a)) / 3600e6 AS average
FROM p JOIN peaks ON p.hour = peaks.hour GROUP BY p.hour
"""

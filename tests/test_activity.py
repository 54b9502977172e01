"""Visits, waits for deliveries and orders after coupons, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import frame, money, ts
from crema.operators.deliveries import deliveries_under_way, delivery_order_times
from crema.operators.recommendations import commodity_recommendations
from crema.operators.reports import coupon_expiry_tag_members
from crema.operators.retention import coupon_conversion, signup_cohort_retention
from crema.operators.visits import app_visits
from crema.sources.tables import load_tables


def events(spark, rows):
    """Made-up events (member, time, type); the id is the position unless given."""
    return frame(spark, "app_events", [
        dict(event_id=r[3] if len(r) > 3 else i, member_id=r[0], event_time=ts(r[1]), event_type=r[2], page="p", recv_time=ts(r[1]))
        for i, r in enumerate(rows)
    ])


def test_visits_cross_hours_and_midnight(spark):
    rows = [
        (1, "2019-11-01 23:20:00", " Impression"), (1, "2019-11-01 23:50:00", "CLICK"),
        (1, "2019-11-02 00:20:00", "add_cart"), (1, "2019-11-02 00:50:01", "order"),
        (None, "2019-11-01 23:30:00", "click"),
    ]
    got = sorted(app_visits(events(spark, rows)).collect())
    assert [tuple(r) for r in got] == [
        (1, ts("2019-11-01 23:20:00"), ts("2019-11-02 00:20:00"), 3, 3),
        (1, ts("2019-11-02 00:50:01"), ts("2019-11-02 00:50:01"), 1, 0),
    ]


def test_stages_count_in_order_of_time(spark):
    rows = [
        # the click comes first, so the impression leads nowhere
        (1, "2019-11-01 10:00:00", "click"), (1, "2019-11-01 10:01:00", "impression"), (1, "2019-11-01 10:02:00", "order"),
        # one moment may be taken in any order; the copy of event 77 counts once
        (2, "2019-11-01 10:00:00", "click"), (2, "2019-11-01 10:00:00", "impression"),
        (2, "2019-11-01 10:00:00", "search", 77), (2, "2019-11-01 10:00:00", "search", 77),
        # the stages lie in two hours, and the second hour starts with an early stage again
        (3, "2019-11-01 10:40:00", "impression"), (3, "2019-11-01 10:50:00", "click"),
        (3, "2019-11-01 11:00:00", "impression"), (3, "2019-11-01 11:01:00", "add_cart"), (3, "2019-11-01 11:02:00", "order"),
    ]
    got = {r.member_id: (r.events, r.stage_reached) for r in app_visits(events(spark, rows)).collect()}
    assert got == {1: (3, 1), 2: (3, 2), 3: (5, 4)}


def test_pause_is_a_parameter(spark):
    rows = [(1, f"2019-11-01 10:0{i}:00", "search") for i in range(5)]
    assert app_visits(events(spark, rows), gap=dt.timedelta(seconds=59)).count() == 5
    assert app_visits(events(spark, rows), gap=dt.timedelta(seconds=60)).count() == 1
    assert app_visits(events(spark, [])).count() == 0


def test_delivery_takes_latest_order_before_pick_up(spark):
    order = lambda i, at, status=2, member=1: dict(order_id=i, member_id=member, order_status=status, create_time=ts(at))
    orders = frame(spark, "member_orders", [
        order(5, "2019-11-01 10:00:00"), order(9, "2019-11-01 10:00:00"), order(7, "2019-11-01 10:00:00", None),
        order(10, "2019-11-01 10:30:00", 3), order(11, "2019-11-01 10:30:00", 1), order(12, "2019-11-02 00:00:00"),
    ])
    delivery = lambda member, pick, arrive: dict(member_id=member, pick_time=ts(pick), arrive_time=ts(arrive))
    deliveries = frame(spark, "deliveries", [
        delivery(1, "2019-11-01 10:40:00", "2019-11-01 11:00:00"), delivery(1, "2019-11-01 10:40:00", "2019-11-01 11:00:00"),
        delivery(1, "2019-11-01 09:59:59", "2019-11-01 10:20:00"), delivery(1, "2019-11-02 00:00:00", None),
        # days after the last order, and a member without orders
        delivery(1, "2019-11-09 08:00:00", "2019-11-01 23:59:00"), delivery(2, "2019-11-09 08:00:00", "2019-11-09 09:00:00"),
        delivery(1, None, "2019-11-09 09:00:00"),
    ])
    got = {(r.member_id, str(r.pick_time)): (r.order_id, r.wait_seconds) for r in delivery_order_times(deliveries, orders).collect()}
    assert got == {
        (1, "2019-11-01 10:40:00"): (9, 3600), (1, "2019-11-01 09:59:59"): (None, None), (1, "2019-11-02 00:00:00"): (12, None),
        (1, "2019-11-09 08:00:00"): (12, -60), (2, "2019-11-09 08:00:00"): (None, None),
    }


def test_deliveries_under_way_per_hour(spark):
    times = [("09:30:00", "10:30:00"), ("10:00:00", "10:15:00"), ("10:15:00", "10:30:00"), ("10:15:00", "10:30:00"),
             ("11:00:00", "12:00:00"), ("13:00:00", "13:00:00"), ("14:00:00", None)]
    rows = [dict(member_id=1, pick_time=ts(f"2019-11-01 {a}"), arrive_time=ts(b and f"2019-11-01 {b}")) for a, b in times]
    got = sorted((str(r.hour)[11:13], r.picked, r.peak, r.average) for r in deliveries_under_way(frame(spark, "deliveries", rows)).collect())
    assert got == [("09", 1, 1, 0.5), ("10", 2, 2, 1.0), ("11", 1, 1, 1.0)]


def test_order_follows_each_coupon_once(spark):
    grant = lambda member, coupon, at: dict(member_id=member, coupon_id=coupon, coupon_channel=2, create_time=ts(at))
    grants = frame(spark, "coupon_grants", [
        grant(1, 2, "2019-11-01 12:00:00"), grant(1, 2, "2019-11-03 12:00:00"), grant(1, 2, "2019-11-03 12:00:00"),
        grant(2, 2, "2019-11-01 12:00:00"), grant(1, 99, "2019-11-05 00:00:00"), grant(1, 2, None),
        grant(3, 2, "2019-11-23 00:00:00"),  # still alive on the report day
    ])
    order = lambda i, at, paid="10.00", status=2: dict(order_id=i, member_id=1, order_status=status, pay_price=money(paid), create_time=ts(at))
    orders = frame(spark, "member_orders", [
        order(1, "2019-11-01 11:59:59"), order(2, "2019-11-01 12:00:00"), order(3, "2019-11-04 09:00:00", None),
        order(4, "2019-11-10 23:59:59"), order(5, "2019-11-11 00:00:00"), order(6, "2019-11-04 10:00:00", status=1),
    ])
    coupons = frame(spark, "coupons", [dict(id=2, coupon_price=money("1.00"), coupon_name="c2")])
    got = {r.coupon_id: tuple(r)[1:] for r in coupon_conversion(grants, coupons, orders).collect()}
    assert got == {2: ("c2", 2, 1, 3, money("20.00")), 99: (None, 1, 1, 2, money("20.00"))}


def test_expiry_tags_take_the_day_as_text(spark):
    members = frame(spark, "members", [dict(id=1, phone="1")])
    grants = frame(spark, "coupon_grants", [dict(member_id=1, coupon_id=c, create_time=ts("2019-11-20 10:00:00")) for c in (1, 2)])
    assert [tuple(r) for r in coupon_expiry_tag_members(members, grants, "2019-11-30").collect()] == [("free_coupon_expired", "2", 1, "1")]


def test_cohorts_have_every_month(spark):
    member = lambda i, at: dict(id=i, create_time=ts(at))
    members = frame(spark, "members", [member(1, "2019-09-30 23:59:59"), member(2, "2019-09-01 00:00:00"), member(3, "2019-11-30 23:00:00"),
                                       member(4, None), member(5, "2019-12-01 00:00:00")])
    order = lambda i, m, at: dict(order_id=i, member_id=m, create_time=ts(at))
    orders = frame(spark, "member_orders", [order(1, 1, "2019-11-02 00:00:00"), order(2, 1, "2019-11-03 00:00:00"), order(3, 2, "2019-08-31 00:00:00"),
                                            order(4, 9, "2019-09-05 00:00:00"), order(5, 3, "2019-12-01 00:00:00")])
    got = sorted((str(r.cohort), r.month_no, r.members, r.active) for r in signup_cohort_retention(members, orders).collect())
    assert got == [("2019-09-01", 0, 2, 0), ("2019-09-01", 1, 2, 0), ("2019-09-01", 2, 2, 1), ("2019-11-01", 0, 1, 0)]


def bought(spark, baskets: dict):
    """Made-up orders, one per member, with the given goods."""
    orders = frame(spark, "member_orders", [dict(order_id=m, member_id=m, create_time=ts("2019-11-01 10:00:00")) for m in baskets])
    return orders, frame(spark, "order_items", [dict(order_id=m, commodity_id=c) for m, goods in baskets.items() for c in goods])


def test_recommended_goods_go_with_those_bought(spark):
    pairs = {m: [1, 5] for m in range(1, 9)} | {m: [2, 10] for m in range(11, 21)}
    everything = list(range(1, 20))
    baskets = pairs | {50: [1], 51: [2, 2, 24, None], 52: [], 53: everything[:-2], 54: everything}
    rows = commodity_recommendations(*bought(spark, baskets)).collect()
    got = {m: [r.commodity_id for r in sorted(rows, key=lambda r: r["rank"]) if r.member_id == m] for m in baskets}
    assert got[50][0] == 5 and got[51][0] == 10
    assert got[52] == [2, 10, 1]  # nothing known: the goods most members have
    assert got[53] == [18, 19] and got[54] == []
    assert all(len(got[m]) == 3 and not set(got[m]) & set(baskets[m]) for m in (*pairs, 50, 51, 52))


def test_recommendations_foresee_later_purchases(spark, sf001):
    """Held-out orders: no worse than always naming the most bought goods that a member lacks."""
    t = load_tables(spark, sf001)
    early = F.col("create_time") < ts("2019-11-01 00:00:00")
    goods = lambda orders: orders.join(t.order_items, "order_id").where("commodity_id between 1 and 19").select("member_id", "commodity_id").distinct()
    had = goods(t.member_orders.where(early)).toPandas()
    later = set(map(tuple, goods(t.member_orders.where(~early)).toPandas().to_numpy().tolist())) - set(map(tuple, had.to_numpy().tolist()))
    returning = {m for m, _ in later}
    named = commodity_recommendations(t.member_orders.where(early), t.order_items).toPandas()
    named = named[named.member_id.isin(returning)]
    hits = sum(pair in later for pair in zip(named.member_id, named.commodity_id)) / len(named)
    popular = had.commodity_id.value_counts().index.tolist()
    owned = had.groupby("member_id").commodity_id.agg(set).to_dict()
    plain = [(m, c) for m in named.member_id.unique() for c in [c for c in popular if c not in owned.get(m, ())][:3]]
    assert hits >= 0.95 * sum(pair in later for pair in plain) / len(plain) > 0.2

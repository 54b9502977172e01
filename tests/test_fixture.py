"""Operators on the small hand-made shop, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from conftest import fixture_tables
from crema.operators import audience as A
from crema.operators import profiles as P
from crema.operators import reports as R

D = dt.date


@pytest.fixture(scope="module")
def shop(spark):
    return fixture_tables(spark)


@pytest.fixture(scope="module")
def profiles(shop):
    return {r.member_id: r for r in P.build_profiles(shop).collect()}


def test_profile_features(profiles):
    m1 = profiles[1]
    assert (m1.order_count, m1.order_time, m1.order_money) == (2, D(2019, 11, 22), Decimal("50.00"))
    assert m1.fav_goods == [1, 2]
    assert m1.free_coupon_time == [D(2019, 11, 10), D(2019, 11, 23)]
    assert m1.coupon_times == [D(2019, 11, 23), D(2019, 11, 23)]
    assert m1.charge_money == Decimal("70.000")
    assert (m1.over_time, m1.feedback) == (1800, 4)
    m3 = profiles[3]
    assert (m3.order_count, m3.order_time, m3.order_money) == (2, D(2019, 11, 25), Decimal("60.00"))
    assert m3.fav_goods == [5]
    assert m3.free_coupon_time == [D(2019, 11, 25)]
    assert m3.coupon_times == [D(2019, 11, 22)]
    assert m3.charge_money == Decimal("0.000")
    assert (m3.over_time, m3.feedback) == (900, 1)
    m6 = profiles[6]
    assert (m6.order_count, m6.order_money, m6.fav_goods) == (1, Decimal("100.00"), [])
    assert m6.free_coupon_time is None and m6.coupon_times == [D(2019, 11, 29)]
    assert m6.charge_money is None and m6.over_time is None
    for mid in (2, 4, 7):
        p = profiles[mid]
        assert p.order_count is None and p.fav_goods is None and p.coupon_times is None
        assert p.charge_money is None and p.over_time is None and p.feedback is None
    assert sorted(profiles) == [1, 2, 3, 4, 6, 7]


def test_profile_as_written(shop):
    rows = P.build_profiles_as_written(shop).collect()
    assert len(rows) == 9
    m1 = [r for r in rows if r.member_id == 1]
    assert len(m1) == 4
    assert {(r.order_count, r.order_money) for r in m1} == {(3, Decimal("80.00"))}
    assert {(r.free_coupon_time, r.feedback) for r in m1} == {
        (D(2019, 11, 10), 2), (D(2019, 11, 10), 4), (D(2019, 11, 23), 2), (D(2019, 11, 23), 4)
    }
    (m3,) = [r for r in rows if r.member_id == 3]
    assert m3.over_time == -171900


@pytest.mark.parametrize(
    "tags, expected",
    [
        ([], [1, 2, 3, 4, 6, 7]),
        ([("sex", "1", "match"), ("channel", "3", "match")], [1, 3, 4, 6]),
        ([("subOpenId", "null", "notMatch")], [1, 3, 4, 7]),
        ([("sex", "1", "match"), ("subOpenId", "null", "notMatch")], [1]),
        ([("orderMoney", "50-100", "rangeBoth")], [1, 3, 6]),
        ([("orderMoney", "50", "rangeLte")], [1]),
        ([("overTime", "900", "rangeGte")], [1, 3]),
        ([("favGoods", "5", "match")], [3]),
        ([("favGoods", "", "exists")], [1, 3]),
        ([("freeCouponTime", "2019-11-10", "match")], [1]),
        ([("free_coupon_time", ("2019-11-24", "2019-11-30"), "rangeBoth")], [3]),
        ([("couponTimes", "2019-11-22-2019-11-23", "rangeBoth")], [1, 3]),
        ({"selectedTags": [{"name": "sex", "value": "2", "type": "match", "label": "x"}]}, [2, 3]),
    ],
)
def test_audiences(shop, tags, expected):
    profiles = P.build_profiles(shop)
    got = sorted(r.member_id for r in A.select_audience(profiles, tags).collect())
    assert got == expected


def test_unknown_tags_fail(shop):
    from crema.functions.tags import UnknownTag

    profiles = P.build_profiles(shop)
    with pytest.raises(UnknownTag):
        A.select_audience(profiles, [("shoeSize", "1", "match")])
    with pytest.raises(UnknownTag):
        A.select_audience(profiles, [("sex", "1", "fuzzy")])


def test_distributions(shop):
    m = shop["members"]
    assert {r.sex: r.members for r in R.sex_distribution(m).collect()} == {1: 2, 2: 2, -1: 1, None: 1}
    assert {r.member_channel: r.members for r in R.channel_distribution(m).collect()} == {1: 2, 2: 1, 3: 2, 5: 1}
    assert R.subscription_counts(m).first().asDict() == {"subscribed": 3, "unsubscribed": 2}


def test_member_heat_and_funnel(shop):
    heat = R.member_heat(shop["members"], shop["member_orders"], shop["coupon_grants"]).first()
    assert heat.asDict() == {"registered": 1, "completed": 4, "ordered_once": 1, "ordered_again": 2, "with_coupon": 3}
    funnel = R.purchase_funnel(shop["member_orders"], shop["coupon_grants"]).first()
    assert funnel.asDict() == {"ordered": 3, "ordered_again": 1, "recharged": 1}


def test_daily_series(shop):
    regs = {r.day: r.registrations for r in R.daily_registrations(shop["members"], "2019-11-30").collect()}
    assert regs == {D(2019, 11, 16): 1, D(2019, 11, 22): 1, D(2019, 11, 23): 1, D(2019, 11, 29): 1}
    orders = {r.day: r.orders for r in R.daily_orders(shop["member_orders"], "2019-11-30").collect()}
    assert orders == {D(2019, 11, 16): 1, D(2019, 11, 22): 1, D(2019, 11, 23): 1, D(2019, 11, 25): 1}
    wow = {r.day: (r.current, r.previous) for r in R.week_over_week(R.daily_orders(shop["member_orders"]), "orders").collect()}
    assert wow[D(2019, 11, 23)] == (1, 1)
    assert wow[D(2019, 11, 25)] == (1, 0)
    assert wow[D(2019, 11, 29)] == (0, 1)
    assert sum(1 for v in wow.values() if v == (0, 0)) == 4


def test_coupon_reminders(shop):
    g = shop["coupon_grants"]
    assert {r.day: r.grants for r in R.free_coupon_reminders(g).collect()} == {D(2019, 11, 23): 1}
    assert {r.day: r.grants for r in R.coupon_reminders(g).collect()} == {D(2019, 11, 23): 2, D(2019, 11, 29): 1}
    buckets = {(r.kind, r.days_left): r.grants for r in R.coupon_expiry_buckets(g).collect()}
    assert buckets == {("free", 1): 1, ("other", 1): 2, ("other", 7): 1}


def test_growth(shop):
    m, o = shop["members"], shop["member_orders"]
    assert R.opening_gmv(o).first().gmv == Decimal("40.00")
    series = {r.day: r for r in R.growth_series(m, o).collect()}
    assert len(series) == 9
    def row(d):
        r = series[d]
        return (r.new_members, r.total_members, r.total_orders, r.gmv_running)
    assert row(D(2019, 11, 22)) == (1, 3, 2, Decimal("65.00"))
    assert row(D(2019, 11, 23)) == (1, 4, 3, Decimal("125.00"))
    assert row(D(2019, 11, 25)) == (0, 4, 4, Decimal("135.00"))
    assert row(D(2019, 11, 30)) == (1, 6, 5, Decimal("255.00"))
    written = {r.day: (r.new_members, r.total_members, r.total_orders, r.gmv_running)
               for r in R.growth_series_as_written(m, o).collect()}
    assert written == {
        D(2019, 11, 22): (1, 3, 2, Decimal("65.00")),
        D(2019, 11, 23): (1, 4, 3, Decimal("125.00")),
        D(2019, 11, 30): (1, 7, 6, Decimal("245.00")),
    }


def test_empty_inputs(spark, shop):
    empty = {k: v.limit(0) for k, v in shop.items()}
    assert P.build_profiles(empty).count() == 0
    funnel = R.purchase_funnel(empty["member_orders"], empty["coupon_grants"]).first()
    assert funnel.asDict() == {"ordered": 0, "ordered_again": 0, "recharged": 0}
    series = R.growth_series(empty["members"], empty["member_orders"]).collect()
    assert len(series) == 9 and all(r.gmv_running == Decimal("0.00") for r in series)
    assert R.opening_gmv(empty["member_orders"]).first().gmv == Decimal("0.00")


@pytest.mark.parametrize(
    "offset, limit, expected",
    [(0, 2, [1, 2]), (2, 2, [3, 4]), (2, None, [3, 4, 6, 7]), (5, 10, [7]), (9, 3, [])],
)
def test_audience_page(shop, offset, limit, expected):
    audience = A.select_audience(P.build_profiles(shop), [])
    page = A.audience_page(audience, offset=offset, limit=limit)
    assert page.columns == ["member_id", "phone"]
    assert [r.member_id for r in page.collect()] == expected


def test_audience_sizes_in_one_pass(shop):
    sizes = {
        r.selection: r.members
        for r in A.audience_sizes(
            P.build_profiles(shop),
            {"all": [], "it's quoted": [("sex", "1", "match")], "none": [("favGoods", "99", "match")]},
        ).collect()
    }
    assert sizes == {"all": 6, "it's quoted": 2, "none": 0}


def test_latest_delivery_breaks_ties_on_pick_up(spark):
    from conftest import frame, ts

    rows = [
        dict(member_id=1, pick_time=ts("2019-11-01 10:00:00"), arrive_time=ts("2019-11-01 10:30:00")),
        dict(member_id=1, pick_time=ts("2019-11-01 10:10:00"), arrive_time=ts("2019-11-01 10:30:00")),
        dict(member_id=1, pick_time=ts("2019-11-01 10:20:00.5"), arrive_time=ts("2019-11-01 10:29:59.999999")),
        dict(member_id=2, pick_time=ts("1969-12-31 23:00:00"), arrive_time=ts("1970-01-01 00:10:00")),
        dict(member_id=2, pick_time=ts("1969-12-31 23:59:00"), arrive_time=ts("1969-12-31 23:59:30")),
        dict(member_id=3, pick_time=ts("2019-11-02 10:00:00"), arrive_time=ts("2019-11-02 09:59:00")),
        dict(member_id=4, pick_time=None, arrive_time=ts("2019-11-02 09:59:00")),
    ]
    got = {r.member_id: r.over_time for r in P.delivery_duration(frame(spark, "deliveries", rows)).collect()}
    assert got == {1: 1200, 2: 4200, 3: -60}


def test_everything_after_an_offset_keeps_rows_that_share_an_id(spark):
    rows = spark.createDataFrame([(None, "a"), (3, "b"), (1, "c"), (3, "d"), (5, "e")], "member_id long, phone string")
    ids = lambda offset: [r.member_id for r in A.audience_page(rows, offset=offset, limit=None).collect()]
    assert [ids(n) for n in range(1, 6)] == [[1, 3, 3, 5], [3, 3, 5], [3, 5], [5], []]


def test_rows_that_differ_in_where_a_null_stands_are_not_repeated(spark):
    from crema.operators.audit import row_checks

    rows = spark.createDataFrame([(1, None), (None, 1), (1, 1), (1, 1)], "a int, b int")
    assert {r.check: r.rows for r in row_checks(rows, "t").collect()} == {"rows": 4, "repeated_rows": 1}


def test_repurchase_features_come_from_before_the_cutoff(shop):
    from crema.operators.analytics import propensity_features

    (row,) = propensity_features(shop, "2019-11-23").collect()
    assert (row.member_id, row.orders, row.lines, row.deliveries_30d, row.grants, row.label) == (1, 2, 3, 2, 1, 0)

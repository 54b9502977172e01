"""Properties that must hold whatever the data: checked on the test tables and
on small generated profiles against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import fixture_tables
from crema.functions.tags import Tag
from crema.operators import audience as A
from crema.operators import profiles as P
from crema.operators import reports as R
from crema.operators.schemas import PROFILE_SCHEMA
from crema.sources.tables import load_tables


def test_one_profile_per_member(spark, sf001, odd_dir):
    for source in (sf001, odd_dir):
        t = load_tables(spark, source)
        prof = P.build_profiles(t)
        n = prof.count()
        assert n == prof.select("member_id").distinct().count() == t.members.count()


def test_repeated_order_line_changes_neither_count_nor_spend(spark):
    shop = fixture_tables(spark)
    before = {r.member_id: r for r in P.order_features(shop["member_orders"], shop["order_items"]).collect()}
    doubled = shop["order_items"].unionByName(shop["order_items"].limit(2))
    after = {r.member_id: r for r in P.order_features(shop["member_orders"], doubled).collect()}
    assert before == after


def test_match_and_not_match_split_the_members(spark, sf001):
    prof = P.build_profiles(load_tables(spark, sf001)).cache()
    everyone = {r.member_id for r in prof.select("member_id").collect()}
    for name, value in [("sex", "1"), ("subOpenId", "null"), ("favGoods", "5"), ("regTime", "2019-11-29")]:
        yes = {r.member_id for r in A.select_audience(prof, [(name, value, "match")]).collect()}
        no = {r.member_id for r in A.select_audience(prof, [(name, value, "notMatch")]).collect()}
        assert yes.isdisjoint(no) and yes | no == everyone
    prof.unpersist()


def test_funnel_stages_never_grow(spark, sf001):
    events = load_tables(spark, sf001).app_events
    stages = [r.members for r in R.event_funnel(events, "2019-06-01", "2019-12-02").orderBy("stage_no").collect()]
    assert len(stages) == 5 and stages == sorted(stages, reverse=True) and stages[0] > 0


def test_last_running_gmv_is_the_total_so_far(spark, sf001):
    t = load_tables(spark, sf001)
    last = R.growth_series(t.members, t.member_orders).orderBy(F.col("day").desc()).first()
    total = t.member_orders.where(F.col("create_time") < F.lit("2019-12-01 00:00:00").cast("timestamp_ntz")).agg(
        F.sum("origin_price")
    ).first()[0]
    assert last.gmv_running == total
    assert last.total_orders == t.member_orders.where(F.col("create_time") < F.lit("2019-12-01").cast("timestamp_ntz")).count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    t = load_tables(spark, sf001)
    baseline = sorted(P.build_profiles(t).collect())
    shuffled = {name: t[name].repartition(13) for name in
                ("members", "member_orders", "order_items", "coupons", "coupon_grants", "deliveries", "feedback")}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert sorted(P.build_profiles(shuffled).collect()) == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


# ---------------------------------------------------------------- tag rules against plain Python

DAYS = [dt.date(2019, 11, d) for d in (20, 22, 25)]
# Made-up profile rows for the test, mixing NULLs, empty arrays and look-alike texts.
profile_rows = st.lists(
    st.fixed_dictionaries(
        {
            "sex": st.sampled_from([1, 2, -1, None]),
            "sub_open_id": st.sampled_from(["oid", "null", "NULL", " null", None]),
            "order_money": st.sampled_from([None, Decimal("0.00"), Decimal("49.99"), Decimal("50.00"), Decimal("100.00"), Decimal("-5.00")]),
            "fav_goods": st.sampled_from([None, [], [5], [1, 5], [2]]),
            "coupon_times": st.sampled_from([None, [], [DAYS[0]], [DAYS[1], DAYS[1]], DAYS]),
        }
    ),
    min_size=0,
    max_size=12,
)
tag_lists = st.lists(
    st.sampled_from(
        [
            Tag("sex", "1", "match"),
            Tag("sex", "2", "notMatch"),
            Tag("subOpenId", "null", "notMatch"),
            Tag("sub_open_id", "null", "match"),
            Tag("orderMoney", "50-100", "rangeBoth"),
            Tag("orderMoney", "50", "rangeLte"),
            Tag("orderMoney", "0", "rangeGte"),
            Tag("favGoods", "5", "match"),
            Tag("favGoods", "5", "notMatch"),
            Tag("favGoods", "", "exists"),
            Tag("couponTimes", ("2019-11-21", "2019-11-24"), "rangeBoth"),
            Tag("couponTimes", "2019-11-25", "rangeGte"),
        ]
    ),
    max_size=4,
)

COLUMN = {"sex": "sex", "subOpenId": "sub_open_id", "sub_open_id": "sub_open_id", "orderMoney": "order_money",
          "favGoods": "fav_goods", "couponTimes": "coupon_times"}


def python_holds(tag: Tag, row: dict) -> bool:
    v = row[COLUMN[tag.name]]
    if v is None:
        return False
    values = v if isinstance(v, list) else [v]

    def conv(x):
        if isinstance(values[0] if values else None, dt.date):
            return dt.date.fromisoformat(x)
        if isinstance(values[0] if values else None, Decimal):
            return Decimal(x)
        if isinstance(values[0] if values else None, int):
            return int(x)
        return x

    kind = "match" if tag.type == "notMatch" else tag.type
    if kind == "exists":
        return bool(values) if isinstance(v, list) else True
    if not values:
        return False
    if kind == "match":
        return any(x == conv(tag.value) for x in values)
    if kind == "rangeBoth":
        lo, hi = tag.value if isinstance(tag.value, tuple) else tag.value.split("-")
        return any(conv(lo) <= x <= conv(hi) for x in values)
    if kind == "rangeGte":
        return any(x >= conv(tag.value) for x in values)
    return any(x <= conv(tag.value) for x in values)


def python_select(rows: list[dict], tags: list[Tag]) -> list[int]:
    positives = [t for t in tags if t.type != "notMatch"]
    negatives = [t for t in tags if t.type == "notMatch"]
    out = []
    for r in rows:
        pos = not positives or any(python_holds(t, r) for t in positives)
        neg = any(python_holds(t, r) for t in negatives)
        if pos and not neg:
            out.append(r["member_id"])
    return out


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=profile_rows, tags=tag_lists)
def test_selection_matches_plain_python(spark, rows, tags):
    for i, r in enumerate(rows):
        r["member_id"] = i
    data = [tuple(r.get(f.name) for f in PROFILE_SCHEMA.fields) for r in rows]
    profiles = spark.createDataFrame(data, PROFILE_SCHEMA)
    got = sorted(r.member_id for r in A.select_audience(profiles, tags).collect())
    assert got == sorted(python_select(rows, tags))

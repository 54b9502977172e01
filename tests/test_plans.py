"""Physical plans: filters reach the scan, unused inputs are not read, no Python
runs in the plans, and the profile build shuffles each input once."""

from __future__ import annotations

import re

import pytest

from crema.operators import profiles as P
from crema.plans import audience_jobs as AJ
from crema.plans import date_jobs as DJ
from crema.plans import report_jobs as RJ
from crema.sources.tables import load_tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned(text: str) -> list[str]:
    return re.findall(r"Location: InMemoryFileIndex\(1 paths\)\[file:[^\]]*/(\w+)\.parquet\]", text)


@pytest.fixture()
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_time_window_reaches_the_scan(spark, sf001):
    text = plan(RJ.daily_orders(spark, sf001))
    pushed = text[text.index("PushedFilters:"):]
    assert "GreaterThanOrEqual(create_time" in pushed and "LessThan(create_time" in pushed
    assert "ReadSchema: struct<create_time:timestamp_ntz>" in text


def test_member_only_selection_reads_only_members(spark, sf001, static_plans):
    text = plan(AJ.audience_selection(spark, sf001))
    assert scanned(text) == ["members"]
    assert "Exchange" not in text


def test_order_count_selection_skips_order_lines(spark, sf001, static_plans):
    assert sorted(set(scanned(plan(AJ.follower_repeat_buyers(spark, sf001))))) == ["member_orders", "members"]


def test_profile_build_shuffles_each_input_once(spark, sf001, static_plans):
    text = plan(P.build_profiles(load_tables(spark, sf001)))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
    # members once; orders and lines for the goods join; one per feature aggregate;
    # grants twice (per member and day, then per member)
    assert len(exchanges) <= 9, exchanges
    assert sorted(set(scanned(text))) == [
        "coupon_grants", "coupons", "deliveries", "feedback", "member_orders", "members", "order_items",
    ]
    assert scanned(text).count("coupon_grants") == 1


@pytest.mark.parametrize(
    "job",
    [
        AJ.tag_coverage, AJ.audience_sizes, AJ.audience_event_activity, RJ.growth_series_as_written,
        RJ.commodity_group_sales, DJ.shift_time_texts, DJ.time_text_validity, RJ.event_funnel_rates,
    ],
)
def test_no_python_in_plans(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "Python" not in text and "ArrowEval" not in text

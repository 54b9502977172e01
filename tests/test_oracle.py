"""Every job with reference SQL agrees with that SQL, run in DuckDB over the same
tables: the regular test tables and the odd ones (NULLs, repeated rows and keys)."""

from __future__ import annotations

import os

import pytest

from crema.plans import activity_jobs as BJ
from crema.plans import audience_jobs as AJ
from crema.plans import date_jobs as DJ
from crema.plans import profile_jobs as PJ
from crema.plans import report_jobs as RJ
from crema.streaming import jobs as SJ
from oracle import assert_same

CASES = {
    "member_attributes": (PJ.member_attributes, PJ.MEMBER_ATTRIBUTES_SQL),
    "member_order_features": (PJ.member_order_features, PJ.ORDER_FEATURES_SQL),
    "member_order_features_as_written": (PJ.member_order_features_as_written, PJ.ORDER_FEATURES_AS_WRITTEN_SQL),
    "free_coupon_days": (PJ.free_coupon_days, PJ.FREE_COUPON_DAYS_SQL),
    "coupon_grant_days": (PJ.coupon_grant_days, PJ.COUPON_GRANT_DAYS_SQL),
    "recharge_amounts": (PJ.recharge_amounts, PJ.RECHARGE_AMOUNTS_SQL),
    "latest_delivery_duration": (PJ.latest_delivery_duration, PJ.LATEST_DELIVERY_DURATION_SQL),
    "delivery_duration_as_written": (PJ.delivery_duration_as_written, PJ.DELIVERY_DURATION_AS_WRITTEN_SQL),
    "latest_feedback_type": (PJ.latest_feedback_type, PJ.LATEST_FEEDBACK_TYPE_SQL),
    "profile_build": (PJ.profile_build, PJ.PROFILE_BUILD_SQL),
    "profile_build_as_written": (PJ.profile_build_as_written, PJ.PROFILE_BUILD_AS_WRITTEN_SQL),
    "audience_selection": (AJ.audience_selection, AJ.AUDIENCE_SELECTION_SQL),
    "audience_match": (AJ.audience_match, AJ.AUDIENCE_MATCH_SQL),
    "audience_not_match": (AJ.audience_not_match, AJ.AUDIENCE_NOT_MATCH_SQL),
    "audience_range_both": (AJ.audience_range_both, AJ.AUDIENCE_RANGE_BOTH_SQL),
    "audience_range_gte": (AJ.audience_range_gte, AJ.AUDIENCE_RANGE_GTE_SQL),
    "audience_range_lte": (AJ.audience_range_lte, AJ.AUDIENCE_RANGE_LTE_SQL),
    "audience_field_exists": (AJ.audience_field_exists, AJ.AUDIENCE_FIELD_EXISTS_SQL),
    "audience_page": (AJ.audience_page, AJ.AUDIENCE_PAGE_SQL),
    "audience_export": (AJ.audience_export, AJ.AUDIENCE_EXPORT_SQL),
    "audience_export_full": (AJ.audience_export_full, AJ.AUDIENCE_EXPORT_FULL_SQL),
    "follower_repeat_buyers": (AJ.follower_repeat_buyers, AJ.FOLLOWER_REPEAT_BUYERS_SQL),
    "audience_sizes": (AJ.audience_sizes, AJ.AUDIENCE_SIZES_SQL),
    "audience_event_activity": (AJ.audience_event_activity, AJ.AUDIENCE_EVENT_ACTIVITY_SQL),
    "expired_free_coupon_members": (AJ.expired_free_coupon_members, AJ.EXPIRED_FREE_COUPON_MEMBERS_SQL),
    "member_tag_assignment": (AJ.member_tag_assignment, AJ.MEMBER_TAG_ASSIGNMENT_SQL),
    "tag_coverage": (AJ.tag_coverage, AJ.TAG_COVERAGE_SQL),
    "tag_overlap": (AJ.tag_overlap, AJ.TAG_OVERLAP_SQL),
    "tag_changes": (AJ.tag_changes, AJ.TAG_CHANGES_SQL),
    "campaign_exports": (AJ.campaign_exports, AJ.CAMPAIGN_EXPORTS_SQL),
    "audience_overlap": (AJ.audience_overlap, AJ.AUDIENCE_OVERLAP_SQL),
    "delivery_order_times": (BJ.delivery_order_times, BJ.DELIVERY_ORDER_TIMES_SQL),
    "deliveries_under_way": (BJ.deliveries_under_way, BJ.DELIVERIES_UNDER_WAY_SQL),
    "app_visits": (BJ.app_visits, BJ.APP_VISITS_SQL),
    "coupon_conversion": (BJ.coupon_conversion, BJ.COUPON_CONVERSION_SQL),
    "signup_cohort_retention": (BJ.signup_cohort_retention, BJ.SIGNUP_COHORT_RETENTION_SQL),
    "sex_distribution": (RJ.sex_distribution, RJ.SEX_DISTRIBUTION_SQL),
    "channel_distribution": (RJ.channel_distribution, RJ.CHANNEL_DISTRIBUTION_SQL),
    "subscription_counts": (RJ.subscription_counts, RJ.SUBSCRIPTION_COUNTS_SQL),
    "member_heat": (RJ.member_heat, RJ.MEMBER_HEAT_SQL),
    "member_overview_report": (RJ.member_overview_report, RJ.MEMBER_OVERVIEW_REPORT_SQL),
    "distribution_shares": (RJ.distribution_shares, RJ.DISTRIBUTION_SHARES_SQL),
    "member_heat_shares": (RJ.member_heat_shares, RJ.MEMBER_HEAT_SHARES_SQL),
    "subscription_shares": (RJ.subscription_shares, RJ.SUBSCRIPTION_SHARES_SQL),
    "purchase_funnel": (RJ.purchase_funnel, RJ.PURCHASE_FUNNEL_SQL),
    "purchase_funnel_report": (RJ.purchase_funnel_report, RJ.PURCHASE_FUNNEL_REPORT_SQL),
    "funnel_by_channel": (RJ.funnel_by_channel, RJ.FUNNEL_BY_CHANNEL_SQL),
    "event_funnel": (RJ.event_funnel, RJ.EVENT_FUNNEL_SQL),
    "event_funnel_rates": (RJ.event_funnel_rates, RJ.EVENT_FUNNEL_RATES_SQL),
    "daily_registrations": (RJ.daily_registrations, RJ.DAILY_REGISTRATIONS_SQL),
    "daily_orders": (RJ.daily_orders, RJ.DAILY_ORDERS_SQL),
    "week_over_week_report": (RJ.week_over_week_report, RJ.WEEK_OVER_WEEK_REPORT_SQL),
    "free_coupon_reminders": (RJ.free_coupon_reminders, RJ.FREE_COUPON_REMINDERS_SQL),
    "coupon_reminders": (RJ.coupon_reminders, RJ.COUPON_REMINDERS_SQL),
    "coupon_expiry_buckets": (RJ.coupon_expiry_buckets, RJ.COUPON_EXPIRY_BUCKETS_SQL),
    "coupon_reminder_report": (RJ.coupon_reminder_report, RJ.COUPON_REMINDER_REPORT_SQL),
    "daily_member_growth": (RJ.daily_member_growth, RJ.DAILY_MEMBER_GROWTH_SQL),
    "daily_gmv": (RJ.daily_gmv, RJ.DAILY_GMV_SQL),
    "opening_gmv": (RJ.opening_gmv, RJ.OPENING_GMV_SQL),
    "growth_series_report": (RJ.growth_series_report, RJ.GROWTH_SERIES_REPORT_SQL),
    "growth_series_as_written": (RJ.growth_series_as_written, RJ.GROWTH_SERIES_AS_WRITTEN_SQL),
    "commodity_group_sales": (RJ.commodity_group_sales, RJ.COMMODITY_GROUP_SALES_SQL),
    "slow_delivery_daily": (RJ.slow_delivery_daily, RJ.SLOW_DELIVERY_DAILY_SQL),
    "source_table_audit": (RJ.source_table_audit, RJ.SOURCE_TABLE_AUDIT_SQL),
    "parse_time_pattern": (DJ.parse_time_pattern, DJ.PARSE_TIME_PATTERN_SQL),
    "detect_time_styles": (DJ.detect_time_styles, DJ.DETECT_TIME_STYLES_SQL),
    "time_text_validity": (DJ.time_text_validity, DJ.TIME_TEXT_VALIDITY_SQL),
    "format_times": (DJ.format_times, DJ.FORMAT_TIMES_SQL),
    "reformat_time_texts": (DJ.reformat_time_texts, DJ.REFORMAT_TIME_TEXTS_SQL),
    "shift_times": (DJ.shift_times, DJ.SHIFT_TIMES_SQL),
    "shift_time_texts": (DJ.shift_time_texts, DJ.SHIFT_TIME_TEXTS_SQL),
    "time_parts": (DJ.time_parts, DJ.TIME_PARTS_SQL),
    "date_and_time_text": (DJ.date_and_time_text, DJ.DATE_AND_TIME_TEXT_SQL),
    "weekday_info": (DJ.weekday_info, DJ.WEEKDAY_INFO_SQL),
    "days_between": (DJ.days_between, DJ.DAYS_BETWEEN_SQL),
    "signup_time_cleaning": (DJ.signup_time_cleaning, DJ.SIGNUP_TIME_CLEANING_SQL),
    "stream_event_dedup": (SJ.stream_event_dedup, SJ.STREAM_EVENT_DEDUP_SQL),
    "stream_daily_counts": (SJ.stream_daily_counts, SJ.STREAM_DAILY_COUNTS_SQL),
    "stream_event_funnel": (SJ.stream_event_funnel, SJ.STREAM_EVENT_FUNNEL_SQL),
    "stream_audience_events": (SJ.stream_audience_events, SJ.STREAM_AUDIENCE_EVENTS_SQL),
    "profile_refresh_stream": (SJ.stream_profile_refresh, PJ.PROFILE_BUILD_SQL),
}

STREAMS = {"stream_event_dedup", "stream_daily_counts", "stream_event_funnel",
           "stream_audience_events", "profile_refresh_stream"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, workdir, name, folder):
    job, sql = CASES[name]
    source = os.path.join(data_dir, folder)
    kwargs = {"out": workdir} if name in STREAMS else {}
    assert_same(job(spark, source, **kwargs), sql, source)

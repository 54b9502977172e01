"""Approximate summaries and member models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crema.operators import analytics as A
from crema.operators.schemas import DEFAULT_AS_OF
from crema.sources.tables import PROFILE_SOURCES, load_tables

# Default cutoff of the repurchase model: a month before the report day.
PROPENSITY_CUTOFF = dt.date(2019, 10, 31)


def approx_daily_active_members(spark: SparkSession, source: str) -> DataFrame:
    """Approximate distinct members active in the app per day."""
    return A.approx_daily_active_members(load_tables(spark, source).app_events)


def approx_delivery_duration_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median and upper percentiles of delivery seconds."""
    return A.approx_delivery_duration_quantiles(load_tables(spark, source).deliveries)


def approx_spend_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate deciles of members' total spend."""
    return A.approx_spend_quantiles(load_tables(spark, source).member_orders)


def member_rfm_segments(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Buying members in five recency / frequency / spend segments (k-means)."""
    return A.member_rfm_segments(load_tables(spark, source).member_orders, as_of)


def repurchase_propensity(spark: SparkSession, source: str, cutoff=PROPENSITY_CUTOFF) -> DataFrame:
    """Score each buying member for ordering again in the 30 days after ``cutoff``."""
    tables = load_tables(spark, source).load_all(PROFILE_SOURCES)
    return A.repurchase_scores(tables, cutoff)

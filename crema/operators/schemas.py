"""Output schemas and the shop's business codes."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T

SPEND = T.DecimalType(28, 2)
RECHARGE = T.DecimalType(20, 3)

# One row per member: own attributes, then the folded features.
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("phone", T.StringType()),
        T.StructField("sex", T.IntegerType()),
        T.StructField("channel", T.IntegerType()),
        T.StructField("sub_open_id", T.StringType()),
        T.StructField("address", T.LongType()),
        T.StructField("reg_time", T.DateType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("order_time", T.DateType()),
        T.StructField("order_money", SPEND),
        T.StructField("fav_goods", T.ArrayType(T.LongType())),
        T.StructField("free_coupon_time", T.ArrayType(T.DateType())),
        T.StructField("coupon_times", T.ArrayType(T.DateType())),
        T.StructField("charge_money", RECHARGE),
        T.StructField("over_time", T.LongType()),
        T.StructField("feedback", T.IntegerType()),
    ]
)

# Field names of the search-index documents, in profile column order.
DOCUMENT_FIELDS = {
    "member_id": "memberId",
    "phone": "phone",
    "sex": "sex",
    "channel": "channel",
    "sub_open_id": "subOpenId",
    "address": "address",
    "reg_time": "regTime",
    "order_count": "orderCount",
    "order_time": "orderTime",
    "order_money": "orderMoney",
    "fav_goods": "favGoods",
    "free_coupon_time": "freeCouponTime",
    "coupon_times": "couponTimes",
    "charge_money": "chargeMoney",
    "over_time": "overTime",
    "feedback": "feedBack",
}


@dataclass(frozen=True)
class Rules:
    """Business codes the operators rely on."""

    absent_text: str = "null"  # stored text meaning "no value" in phone and mp_open_id
    completed_status: int = 2  # order_status that counts as a completed order
    free_coupon_id: int = 1  # first-order-free coupon
    recharge_channel: int = 1  # coupon_channel of coupons bought by recharge
    gift_channel: int = 2  # coupon_channel of free and gift coupons
    coupon_life_days: int = 8  # a coupon is valid this many days from its grant day
    incomplete_address: int = -1  # address_default_id of an incomplete profile


RULES = Rules()

# The dashboards' fixed "today".
DEFAULT_AS_OF = dt.date(2019, 11, 30)

# Sign-up channel and sex labels shown on the dashboards.
SEX_LABELS = {1: "male", 2: "female", -1: "unknown"}
CHANNEL_LABELS = {1: "iOS", 2: "Android", 3: "mini program", 4: "official account", 5: "H5"}

# Commodity groups by id range (inclusive bounds).
COMMODITY_GROUPS = (
    ("coffee", 1, 4),
    ("juice", 5, 9),
    ("snacks", 10, 14),
    ("merchandise", 15, 19),
)


def as_date(value) -> dt.date:
    """Accept a date, a datetime or ``yyyy-MM-dd`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_datetime(value) -> dt.datetime:
    """Accept a datetime, a date (midnight) or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))

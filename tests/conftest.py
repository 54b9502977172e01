"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from crema.session import local_session
from crema.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="crema-test-")
    session = local_session(
        cores="*",
        shuffle_partitions=8,
        app="crema-tests",
        **{"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "8g"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="crema-run-")


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def money(text: str | None):
    return None if text is None else Decimal(text)


def frame(spark, name: str, rows: list[dict]):
    """A DataFrame with table ``name``'s declared schema; missing columns are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame(
        [tuple(r.get(f.name) for f in schema.fields) for r in rows], schema
    )


def fixture_tables(spark) -> dict:
    """A small made-up shop for the tests (report day 2019-11-30).

    phone and mp_open_id use the text 'null' for "absent" and real NULLs as well.
    """
    members = [
        dict(id=1, phone="10000000001", sex=1, member_channel=1, mp_open_id="oid1", address_default_id=10, create_time=ts("2019-11-01 09:00:00")),
        dict(id=2, phone="null", sex=2, member_channel=2, mp_open_id="null", address_default_id=-1, create_time=ts("2019-11-16 00:00:00")),
        dict(id=3, phone="10000000003", sex=2, member_channel=3, mp_open_id="oid3", address_default_id=11, create_time=ts("2019-11-22 00:00:00")),
        dict(id=4, phone=None, sex=-1, member_channel=3, mp_open_id=None, address_default_id=-1, create_time=ts("2019-11-23 12:00:00")),
        dict(id=6, phone="10000000006", sex=1, member_channel=5, mp_open_id="null", address_default_id=12, create_time=ts("2019-11-29 23:59:59")),
        dict(id=7, phone="10000000007", sex=None, member_channel=1, mp_open_id="oid7", address_default_id=13, create_time=ts("2019-11-30 00:00:00")),
    ]
    orders = [
        dict(order_id=1, member_id=1, order_status=2, origin_price=money("40.00"), pay_price=money("30.00"), create_time=ts("2019-11-16 10:00:00")),
        dict(order_id=2, member_id=1, order_status=2, origin_price=money("25.00"), pay_price=money("20.00"), create_time=ts("2019-11-22 08:00:00")),
        dict(order_id=3, member_id=3, order_status=2, origin_price=money("60.00"), pay_price=money("50.00"), create_time=ts("2019-11-23 09:00:00")),
        dict(order_id=4, member_id=3, order_status=1, origin_price=money("10.00"), pay_price=money("10.00"), create_time=ts("2019-11-25 09:00:00")),
        dict(order_id=6, member_id=6, order_status=2, origin_price=money("120.00"), pay_price=money("100.00"), create_time=ts("2019-11-30 00:00:00")),
    ]
    items = [dict(order_id=1, commodity_id=1), dict(order_id=1, commodity_id=2), dict(order_id=2, commodity_id=1),
             dict(order_id=3, commodity_id=5), dict(order_id=4, commodity_id=5)]
    coupons = [dict(id=1, coupon_price=money("0.00"), coupon_name="free"), dict(id=2, coupon_price=money("40.00"), coupon_name="c40"),
               dict(id=3, coupon_price=money("100.00"), coupon_name="c100")]
    grants = [
        dict(member_id=1, coupon_id=1, coupon_channel=2, create_time=ts("2019-11-10 09:00:00")),
        dict(member_id=1, coupon_id=1, coupon_channel=2, create_time=ts("2019-11-23 00:00:00")),
        dict(member_id=1, coupon_id=2, coupon_channel=1, create_time=ts("2019-11-23 10:00:00")),
        dict(member_id=1, coupon_id=3, coupon_channel=1, create_time=ts("2019-11-23 11:00:00")),
        dict(member_id=3, coupon_id=2, coupon_channel=2, create_time=ts("2019-11-22 23:59:59")),
        dict(member_id=3, coupon_id=1, coupon_channel=1, create_time=ts("2019-11-25 10:00:00")),
        dict(member_id=6, coupon_id=9, coupon_channel=1, create_time=ts("2019-11-29 23:59:59")),
    ]
    deliveries = [
        dict(member_id=1, pick_time=ts("2019-11-16 10:05:00"), arrive_time=ts("2019-11-16 10:25:00")),
        dict(member_id=1, pick_time=ts("2019-11-22 08:05:00"), arrive_time=ts("2019-11-22 08:35:00")),
        dict(member_id=3, pick_time=ts("2019-11-23 09:10:00"), arrive_time=ts("2019-11-23 09:25:00")),
        dict(member_id=3, pick_time=ts("2019-11-25 09:10:00"), arrive_time=None),
    ]
    feedback = [dict(id=1, member_id=1, feedback_type=2), dict(id=2, member_id=1, feedback_type=4),
                dict(id=3, member_id=3, feedback_type=1)]
    return {
        "members": frame(spark, "members", members),
        "member_orders": frame(spark, "member_orders", orders),
        "order_items": frame(spark, "order_items", items),
        "coupons": frame(spark, "coupons", coupons),
        "coupon_grants": frame(spark, "coupon_grants", grants),
        "deliveries": frame(spark, "deliveries", deliveries),
        "feedback": frame(spark, "feedback", feedback),
    }

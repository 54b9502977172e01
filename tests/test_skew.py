"""Jobs on tables where one member holds a third of the rows, with shuffle joins
forced and adaptive skew splitting made eager: results must not change."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crema.plans import activity_jobs as BJ
from crema.plans import audience_jobs as AJ
from crema.plans import date_jobs as DJ
from crema.plans import profile_jobs as PJ
from crema.plans import report_jobs as RJ
from crema.sources.tables import SCHEMAS
from oracle import assert_same

HOT = 7
ARROW = {
    "bigint": pa.int64(), "int": pa.int32(), "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"), "decimal(18,2)": pa.decimal128(18, 2),
}


def write(folder: str, name: str, rows: list[tuple], files: int = 1):
    """Write a table as ``folder/name.parquet``, or as ``files`` files in ``folder/name/``
    (several files give several map tasks, which adaptive skew splitting needs)."""
    schema = pa.schema([(f.name, ARROW[f.dataType.simpleString()]) for f in SCHEMAS[name].fields])

    def table(part):
        columns = list(zip(*part)) if part else [[] for _ in schema]
        return pa.table([pa.array(c, type=t.type) for c, t in zip(columns, schema)], schema=schema)

    if files == 1:
        pq.write_table(table(rows), f"{folder}/{name}.parquet")
        return
    os.makedirs(f"{folder}/{name}")
    for i in range(files):
        pq.write_table(table(rows[i::files]), f"{folder}/{name}/part-{i}.parquet")


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    """Made-up shop tables for the test: member 7 holds a third of every fact table."""
    rnd = random.Random(11)
    folder = str(tmp_path_factory.mktemp("skewed"))
    base = dt.datetime(2019, 11, 1)

    def when(i):
        return base + dt.timedelta(minutes=37 * i)

    def who(i):
        return HOT if i % 3 == 0 else rnd.randint(1, 300)

    write(folder, "members", [(m, "null" if m % 9 == 0 else f"1380000{m:04d}", m % 3 - 1 or 1, m % 5 + 1,
                               "null" if m % 4 == 0 else f"o{m}", -1 if m % 6 == 0 else m, when(m)) for m in range(1, 301)])
    orders = [(o, who(o), rnd.choice([1, 2, 2, 3]), Decimal(f"{rnd.randint(100, 9000) / 100:.2f}"),
               Decimal(f"{rnd.randint(0, 8000) / 100:.2f}"), when(o)) for o in range(1, 3001)]
    write(folder, "member_orders", orders, files=6)
    items = [(o, rnd.choice([1, 1, 1, 5, 12, 17, 22, None])) for o in range(1, 3001) for _ in range(rnd.randint(0, 3))]
    write(folder, "order_items", items + items[:50], files=6)
    write(folder, "coupons", [(c, Decimal(c * 10), f"c{c}") for c in range(1, 8)])
    grants = [(who(g), rnd.choice([1, 1, 2, 3, 9]), rnd.choice([1, 2, None]), when(g)) for g in range(1, 1501)]
    write(folder, "coupon_grants", grants + grants[:30], files=6)
    write(folder, "deliveries", [(who(d), when(d), when(d) + dt.timedelta(seconds=rnd.randint(-60, 4000))) for d in range(1, 901)], files=6)
    write(folder, "feedback", [(f, who(f), rnd.choice([1, 2, 3, 4, None]), "x", when(f)) for f in range(1, 301)])
    events = [(e, who(e) if e % 7 else None, dt.datetime(2019, 11, 24) + dt.timedelta(minutes=3 * e),
               rnd.choice(["impression", "click", " add_cart", "ORDER", "recharge", "search"]), "home", None,
               dt.datetime(2019, 11, 24) + dt.timedelta(minutes=3 * e, seconds=5)) for e in range(1, 3001)]
    write(folder, "app_events", events + events[:100], files=6)
    write(folder, "store_signups", [(1, "S1", HOT, "1", "2019-11-05", None)])
    return folder


@pytest.fixture()
def eager_skew_handling(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k in settings:
        spark.conf.unset(k)


@pytest.mark.parametrize(
    "job, sql",
    [
        (PJ.profile_build, PJ.PROFILE_BUILD_SQL),
        (PJ.profile_build_as_written, PJ.PROFILE_BUILD_AS_WRITTEN_SQL),
        (AJ.audience_event_activity, AJ.AUDIENCE_EVENT_ACTIVITY_SQL),
        (AJ.tag_overlap, AJ.TAG_OVERLAP_SQL),
        (RJ.source_table_audit, RJ.SOURCE_TABLE_AUDIT_SQL),
        (RJ.commodity_group_sales, RJ.COMMODITY_GROUP_SALES_SQL),
        (RJ.funnel_by_channel, RJ.FUNNEL_BY_CHANNEL_SQL),
        (DJ.days_between, DJ.DAYS_BETWEEN_SQL),
        (AJ.tag_changes, AJ.TAG_CHANGES_SQL),
        (BJ.delivery_order_times, BJ.DELIVERY_ORDER_TIMES_SQL),
        (BJ.app_visits, BJ.APP_VISITS_SQL),
        (BJ.coupon_conversion, BJ.COUPON_CONVERSION_SQL),
        (BJ.signup_cohort_retention, BJ.SIGNUP_COHORT_RETENTION_SQL),
    ],
)
def test_hot_member_changes_nothing(spark, skewed, eager_skew_handling, job, sql):
    assert_same(job(spark, skewed), sql, skewed)


def test_hot_member_partition_is_split(spark, skewed, eager_skew_handling):
    df = DJ.days_between(spark, skewed)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan

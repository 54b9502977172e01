"""Profile jobs: build, store and export the member profile and its features.

Each job takes a Spark session and the folder holding the raw tables and
returns a DataFrame. Jobs that store something write it first (overwriting
earlier output, so reruns are idempotent) and return what they wrote.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables; the test suite runs them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crema.operators import profiles as P
from crema.operators.schemas import DOCUMENT_FIELDS
from crema.sources.builds import latest_build, new_build
from crema.sources.sinks import job_folder, read_profiles, write_profiles, write_table
from crema.sources.tables import PROFILE_SOURCES, load_tables


def member_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Members' own columns under profile names."""
    return P.member_attributes(load_tables(spark, source).members)


def member_order_features(spark: SparkSession, source: str) -> DataFrame:
    """Order count, last order day, money paid and goods per member of the orders table."""
    t = load_tables(spark, source)
    return P.order_features(t.member_orders, t.order_items)


def member_order_features_as_written(spark: SparkSession, source: str) -> DataFrame:
    """Order features counting and paying an order once per line row."""
    t = load_tables(spark, source)
    return P.order_features(t.member_orders, t.order_items, as_written=True)


def free_coupon_days(spark: SparkSession, source: str) -> DataFrame:
    """Days on which each member was granted the free coupon."""
    return P.free_coupon_dates(load_tables(spark, source).coupon_grants)


def coupon_grant_days(spark: SparkSession, source: str) -> DataFrame:
    """Grant day of every other coupon per member, repeats kept."""
    return P.coupon_dates(load_tables(spark, source).coupon_grants)


def recharge_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Money paid for recharge coupons per member (half of each coupon's price)."""
    t = load_tables(spark, source)
    return P.recharge_amount(t.coupon_grants, t.coupons)


def latest_delivery_duration(spark: SparkSession, source: str) -> DataFrame:
    """Seconds taken by each member's latest completed delivery."""
    return P.delivery_duration(load_tables(spark, source).deliveries)


def delivery_duration_as_written(spark: SparkSession, source: str) -> DataFrame:
    """Latest arrival minus latest pick-up per member."""
    return P.delivery_duration(load_tables(spark, source).deliveries, as_written=True)


def latest_feedback_type(spark: SparkSession, source: str) -> DataFrame:
    """Type of each member's most recent feedback item."""
    return P.latest_feedback(load_tables(spark, source).feedback)


def profiles_of(spark: SparkSession, source: str) -> DataFrame:
    """Lazy profiles straight from the raw tables.

    Queries that use only some profile columns get the unused feature joins
    removed by the optimizer (each feature is unique per member).
    """
    return P.build_profiles(load_tables(spark, source))


def profile_build(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Build the profile table from the seven tables and store it.

    The tables are read with their declared schemas (a type mismatch fails the
    job before anything is written). The new build replaces the earlier one for
    every later reader; frames that already read the earlier one keep working.
    Returns the stored table.
    """
    tables = load_tables(spark, source).load_all(PROFILE_SOURCES)
    build = new_build(spark, job_folder(spark, "profiles", source, out))
    write_profiles(P.build_profiles(tables), build)
    return read_profiles(spark, build)


def stored_profiles(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """The profile table as last built for these tables; built now only if there is none."""
    build = latest_build(spark, job_folder(spark, "profiles", source, out))
    return read_profiles(spark, build) if build else profile_build(spark, source, out)


def profile_build_as_written(spark: SparkSession, source: str) -> DataFrame:
    """The legacy profile, with its row multiplication and double counting, for reconciling old numbers."""
    return P.build_profiles_as_written(load_tables(spark, source).load_all(PROFILE_SOURCES))


def profile_documents(profiles: DataFrame) -> DataFrame:
    """``(member_id, document)``: one JSON document per profile with index field names.

    NULL fields are left out, empty arrays kept, dates written ``yyyy-MM-dd``.
    """
    fields = [F.col(c).alias(name) for c, name in DOCUMENT_FIELDS.items()]
    return profiles.select(
        "member_id",
        F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).alias("document"),
    )


def profile_document_export(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Export profiles as JSON documents, one per line, replacing earlier output."""
    docs = profile_documents(profiles_of(spark, source))
    target = job_folder(spark, "profile_documents", source, out)
    write_table(docs.select(F.col("document").alias("value")), target, fmt="text")
    return docs


# ------------------------------------------------------------------ reference SQL

MEMBER_ATTRIBUTES_SQL = """
SELECT id AS member_id, phone, sex, member_channel AS channel, mp_open_id AS sub_open_id,
       address_default_id AS address, CAST(create_time AS DATE) AS reg_time
FROM members
"""

ORDER_FEATURES_SQL = """
SELECT o.member_id,
       count(*) AS order_count,
       CAST(max(o.create_time) AS DATE) AS order_time,
       CAST(sum(o.pay_price) AS DECIMAL(28,2)) AS order_money,
       list_sort(list_distinct(flatten(list(coalesce(g.goods, []))))) AS fav_goods
FROM member_orders o
LEFT JOIN (SELECT order_id, list(DISTINCT commodity_id) FILTER (WHERE commodity_id IS NOT NULL) AS goods
           FROM order_items GROUP BY order_id) g ON o.order_id = g.order_id
GROUP BY o.member_id
"""

ORDER_FEATURES_AS_WRITTEN_SQL = """
SELECT o.member_id,
       count(*) AS order_count,
       CAST(max(o.create_time) AS DATE) AS order_time,
       CAST(sum(o.pay_price) AS DECIMAL(28,2)) AS order_money,
       list_sort(list_distinct(list(i.commodity_id))) AS fav_goods
FROM member_orders o LEFT JOIN order_items i ON o.order_id = i.order_id
GROUP BY o.member_id
"""

FREE_COUPON_DAYS_SQL = """
SELECT member_id, list_sort(list(DISTINCT CAST(create_time AS DATE))) AS free_coupon_time
FROM coupon_grants
WHERE coupon_id = 1 AND create_time IS NOT NULL
GROUP BY member_id
"""

COUPON_GRANT_DAYS_SQL = """
SELECT member_id, list_sort(list(CAST(create_time AS DATE))) AS coupon_times
FROM coupon_grants
WHERE coupon_id <> 1 AND create_time IS NOT NULL
GROUP BY member_id
"""

RECHARGE_AMOUNTS_SQL = """
SELECT g.member_id, CAST(sum(c.coupon_price * 0.5) AS DECIMAL(20,3)) AS charge_money
FROM coupon_grants g LEFT JOIN coupons c ON g.coupon_id = c.id
WHERE g.coupon_channel = 1
GROUP BY g.member_id
"""

LATEST_DELIVERY_DURATION_SQL = """
SELECT member_id, over_time FROM (
  SELECT member_id, date_diff('second', pick_time, arrive_time) AS over_time,
         row_number() OVER (PARTITION BY member_id ORDER BY arrive_time DESC, pick_time DESC) AS rn
  FROM deliveries WHERE pick_time IS NOT NULL AND arrive_time IS NOT NULL)
WHERE rn = 1
"""

DELIVERY_DURATION_AS_WRITTEN_SQL = """
SELECT member_id, date_diff('second', max(pick_time), max(arrive_time)) AS over_time
FROM deliveries GROUP BY member_id
"""

LATEST_FEEDBACK_TYPE_SQL = """
SELECT member_id, feedback FROM (
  SELECT member_id, feedback_type AS feedback,
         row_number() OVER (PARTITION BY member_id ORDER BY id DESC) AS rn
  FROM feedback)
WHERE rn = 1
"""

PROFILE_BUILD_SQL = f"""
SELECT m.member_id, m.phone, m.sex, m.channel, m.sub_open_id, m.address, m.reg_time,
       o.order_count, o.order_time, o.order_money, o.fav_goods,
       f.free_coupon_time, c.coupon_times, r.charge_money, d.over_time, b.feedback
FROM ({MEMBER_ATTRIBUTES_SQL}) m
LEFT JOIN ({ORDER_FEATURES_SQL}) o ON m.member_id = o.member_id
LEFT JOIN ({FREE_COUPON_DAYS_SQL}) f ON m.member_id = f.member_id
LEFT JOIN ({COUPON_GRANT_DAYS_SQL}) c ON m.member_id = c.member_id
LEFT JOIN ({RECHARGE_AMOUNTS_SQL}) r ON m.member_id = r.member_id
LEFT JOIN ({LATEST_DELIVERY_DURATION_SQL}) d ON m.member_id = d.member_id
LEFT JOIN ({LATEST_FEEDBACK_TYPE_SQL}) b ON m.member_id = b.member_id
"""

PROFILE_BUILD_AS_WRITTEN_SQL = f"""
SELECT m.member_id, m.phone, m.sex, m.channel, m.sub_open_id, m.address, m.reg_time,
       o.order_count, o.order_time, o.order_money, o.fav_goods,
       f.free_coupon_time, c.coupon_times, r.charge_money, d.over_time, b.feedback
FROM ({MEMBER_ATTRIBUTES_SQL}) m
LEFT JOIN ({ORDER_FEATURES_AS_WRITTEN_SQL}) o ON m.member_id = o.member_id
LEFT JOIN (SELECT member_id, CAST(create_time AS DATE) AS free_coupon_time
           FROM coupon_grants WHERE coupon_id = 1) f ON m.member_id = f.member_id
LEFT JOIN ({COUPON_GRANT_DAYS_SQL}) c ON m.member_id = c.member_id
LEFT JOIN ({RECHARGE_AMOUNTS_SQL}) r ON m.member_id = r.member_id
LEFT JOIN ({DELIVERY_DURATION_AS_WRITTEN_SQL}) d ON m.member_id = d.member_id
LEFT JOIN (SELECT member_id, feedback_type AS feedback FROM feedback) b ON m.member_id = b.member_id
"""


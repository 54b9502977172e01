"""Audience jobs: select members by tags, page and export them, evaluate the
preset tag catalog.

Selections that only need some profile columns run on lazy profiles, where
the optimizer drops the feature joins they do not use. The export jobs read
the stored profile table, as a download would.
"""

from __future__ import annotations

import datetime as dt
import re
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from crema.functions.tags import parse_tags, selection_predicate
from crema.operators import audience as A
from crema.operators import catalog as C
from crema.operators import reports as R
from crema.operators.profiles import ROW_TIMES, build_profiles, tables_on
from crema.operators.schemas import DEFAULT_AS_OF, PROFILE_SCHEMA, as_date
from crema.plans.profile_jobs import PROFILE_BUILD_SQL, profile_build, profiles_of, stored_profiles
from crema.sources.builds import latest_build, new_build, write_build
from crema.sources.sinks import export_audience, export_campaigns, job_folder
from crema.sources.tables import PROFILE_SOURCES, load_tables

# Default selections of the audience jobs (name, value, type).
MALE_OR_MINI_PROGRAM_NON_FOLLOWERS_EXCLUDED = [
    ("sex", "1", "match"),
    ("channel", "3", "match"),
    ("subOpenId", "null", "notMatch"),
]
FOLLOWING_REPEAT_BUYERS = [("orderCount", "2", "rangeGte"), ("subOpenId", "null", "notMatch")]

# Campaigns whose phone files ``campaign_exports`` writes by default.
CAMPAIGNS = {
    "repeat_followers": {"selectedTags": FOLLOWING_REPEAT_BUYERS},
    "free_coupon_expired": {"selectedTags": [("freeCouponTime", "2019-11-21", "match")]},
    "slow_or_complained": {"selectedTags": [("overTime", "2700", "rangeGte"), ("feedBack", "4", "match")]},
}
# Audiences that ``audience_overlap`` stores and compares by default.
COMPARED_AUDIENCES = {
    "repeat_followers": FOLLOWING_REPEAT_BUYERS,
    "men_or_mini_program": MALE_OR_MINI_PROGRAM_NON_FOLLOWERS_EXCLUDED,
}

# Candidate audiences sized by ``audience_sizes`` by default.
DEFAULT_SELECTIONS = {
    "all": [],
    "male_or_mini_program": [("sex", "1", "match"), ("channel", "3", "match")],
    "followers": [("subOpenId", "null", "notMatch")],
    "male_follower": [("sex", "1", "match"), ("subOpenId", "null", "notMatch")],
    "spend_50_100": [("orderMoney", "50-100", "rangeBoth")],
    "spend_upto_50": [("orderMoney", "50", "rangeLte")],
    "slow_900": [("overTime", "900", "rangeGte")],
    "juice_5": [("favGoods", "5", "match")],
    "has_goods": [("favGoods", "", "exists")],
}


def _ids_and_phones(profiles: DataFrame, tags) -> DataFrame:
    return A.select_audience(profiles, tags).select("member_id", "phone")


def audience_selection(spark: SparkSession, source: str, tags=None) -> DataFrame:
    """Members selected by a tag request (default: male or mini-program sign-ups,
    minus non-followers)."""
    tags = MALE_OR_MINI_PROGRAM_NON_FOLLOWERS_EXCLUDED if tags is None else tags
    return _ids_and_phones(profiles_of(spark, source), tags)


def audience_match(spark: SparkSession, source: str, tags=None) -> DataFrame:
    """Members matching any of several match tags (default: bought commodity 5, or female)."""
    tags = [("favGoods", "5", "match"), ("sex", "2", "match")] if tags is None else tags
    return _ids_and_phones(profiles_of(spark, source), tags)


def audience_not_match(spark: SparkSession, source: str, tags=None) -> DataFrame:
    """Members left after excluding notMatch tags (default: the non-followers)."""
    tags = [("subOpenId", "null", "notMatch")] if tags is None else tags
    return _ids_and_phones(profiles_of(spark, source), tags)


def audience_range_both(spark: SparkSession, source: str, tags=None) -> DataFrame:
    """Members with a field in a closed range (default: spend 50 to 100)."""
    tags = [("orderMoney", "50-100", "rangeBoth")] if tags is None else tags
    return _ids_and_phones(profiles_of(spark, source), tags)


def audience_range_gte(spark: SparkSession, source: str, tags=None) -> DataFrame:
    """Members with a field at least a bound (default: latest delivery took 30 minutes or more)."""
    tags = [("overTime", "1800", "rangeGte")] if tags is None else tags
    return _ids_and_phones(profiles_of(spark, source), tags)


def audience_range_lte(spark: SparkSession, source: str, tags=None) -> DataFrame:
    """Members with a field at most a bound (default: spend up to 50)."""
    tags = [("orderMoney", "50", "rangeLte")] if tags is None else tags
    return _ids_and_phones(profiles_of(spark, source), tags)


def audience_field_exists(spark: SparkSession, source: str, tags=None) -> DataFrame:
    """Members for whom a field has a value (default: bought at least one commodity)."""
    tags = [("favGoods", "", "exists")] if tags is None else tags
    return _ids_and_phones(profiles_of(spark, source), tags)


def follower_repeat_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Members who follow the official account and have ordered at least twice."""
    return _ids_and_phones(profiles_of(spark, source), FOLLOWING_REPEAT_BUYERS)


def audience_page(
    spark: SparkSession, source: str, tags=None, offset: int = 1000, limit: int | None = 1000
) -> DataFrame:
    """One page of an audience in member id order (default: everyone, second page)."""
    audience = A.select_audience(profiles_of(spark, source), tags or [])
    return A.audience_page(audience, offset=offset, limit=limit)


def _stored_audience(spark: SparkSession, source: str, tags, out: str | None) -> DataFrame:
    tags = parse_tags(FOLLOWING_REPEAT_BUYERS if tags is None else tags)
    # Unknown tag names or types fail here, before any table is built.
    selection_predicate(tags, PROFILE_SCHEMA)
    profiles = profile_build(spark, source, out=f"{out}/profiles" if out else None)
    return A.select_audience(profiles, tags)


def audience_export(
    spark: SparkSession, source: str, tags=None, limit: int = A.DEFAULT_PAGE_SIZE, out: str | None = None
) -> DataFrame:
    """The audience download: the first ``limit`` selected members by id, written as
    ``[id,phone]`` CR LF lines. Reads the stored profile table."""
    page = A.audience_page(_stored_audience(spark, source, tags, out), limit=limit)
    export_audience(page, f"{job_folder(spark, 'audience_export', source, out)}/member.txt")
    return page


def audience_export_full(spark: SparkSession, source: str, tags=None, out: str | None = None) -> DataFrame:
    """Export a whole audience (no page cap) as ``[id,phone]`` CR LF lines."""
    audience = _stored_audience(spark, source, tags, out).select("member_id", "phone")
    export_audience(audience, f"{job_folder(spark, 'audience_export_full', source, out)}/member.txt")
    return audience


def campaign_exports(
    spark: SparkSession, source: str, requests: dict | None = None, out: str | None = None
) -> DataFrame:
    """One phone file per campaign, selected from the profile table as it is stored.

    ``requests`` maps campaign names to ``{"selectedTags": [...]}`` requests. All
    of them are checked before anything is read or written. A profile table is
    built only if none is stored yet. One scan of it feeds every file. Each run
    writes to a folder of its own, with one folder per campaign in it.
    """
    requests = CAMPAIGNS if requests is None else requests
    tags = {_checked_name(name): _checked_request(request) for name, request in requests.items()}
    profiles = stored_profiles(spark, source, out=f"{out}/profiles" if out else None)
    selected = A.campaign_members(profiles, tags)
    export_campaigns(selected, list(tags), new_build(spark, job_folder(spark, "campaign_exports", source, out)))
    return selected


def _checked_name(name: str) -> str:
    if not re.fullmatch(r"[\w .-]+", name):
        raise ValueError(f"campaign {name!r} cannot name a folder; use letters, digits, spaces and . _ -")
    return name


def _checked_request(request) -> list:
    if request is None or isinstance(request, (list, tuple)):
        raise ValueError("a campaign request is an object with selectedTags")
    tags = parse_tags(request)
    selection_predicate(tags, PROFILE_SCHEMA)
    return tags


def store_audience(
    spark: SparkSession, source: str, name: str, tags, out: str | None = None
) -> DataFrame:
    """Keep the members selected by ``tags`` under ``name``, replacing what it held; returns them as stored."""
    selected = _ids_and_phones(profiles_of(spark, source), tags)
    return spark.read.parquet(write_build(selected, _audience_folder(spark, source, name, out)))


def read_audience(spark: SparkSession, source: str, name: str, out: str | None = None) -> DataFrame:
    """The audience kept under ``name``, as it was stored. A name never stored raises KeyError."""
    build = latest_build(spark, _audience_folder(spark, source, name, out))
    if build is None:
        raise KeyError(f"no audience is stored as {name!r}")
    return spark.read.parquet(build)


def _audience_folder(spark: SparkSession, source: str, name: str, out: str | None) -> str:
    return f"{job_folder(spark, 'audiences', source, out)}/{quote(name, safe='')}"


def audience_overlap(
    spark: SparkSession, source: str, first: str | None = None, second: str | None = None, out: str | None = None
) -> DataFrame:
    """Members in both of two stored audiences, with the phone that the first one holds.

    Without names it selects and stores the two audiences of
    ``COMPARED_AUDIENCES`` and compares those. Named audiences are compared as
    they were stored; one of ``COMPARED_AUDIENCES`` is stored first if it never was.
    """
    names = [first, second]
    for i, (name, tags) in enumerate(COMPARED_AUDIENCES.items()):
        folder = _audience_folder(spark, source, name, out)
        if names[i] is None or (name in names and latest_build(spark, folder) is None):
            store_audience(spark, source, name, tags, out)
        names[i] = names[i] or name
    mine, other = (read_audience(spark, source, name, out) for name in names)
    return A.shared_members(mine, other)


def audience_sizes(spark: SparkSession, source: str, selections: dict | None = None) -> DataFrame:
    """Size many candidate audiences in one pass over the profiles."""
    return A.audience_sizes(profiles_of(spark, source), selections or DEFAULT_SELECTIONS)


def member_tag_assignment(
    spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Evaluate every preset tag on every profile; store the (member, tag) pairs that hold."""
    tags = C.assign_tags(profiles_of(spark, source), C.preset_catalog(as_of))
    return spark.read.parquet(write_build(tags, job_folder(spark, "member_tags", source, out)))


def tag_changes(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, before=None) -> DataFrame:
    """Members who gained or lost a preset tag between the ends of two days (default: since the day before)."""
    as_of = as_date(as_of)
    before = as_of - dt.timedelta(days=1) if before is None else as_date(before)
    tables = load_tables(spark, source).load_all(PROFILE_SOURCES)
    return C.tag_changes(
        build_profiles(tables_on(tables, as_of)), C.preset_catalog(as_of),
        build_profiles(tables_on(tables, before)), C.preset_catalog(before),
    )


def tag_coverage(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Members per preset tag, zeros included."""
    return C.tag_coverage(profiles_of(spark, source), C.preset_catalog(as_of))


def tag_overlap(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Members holding both tags, for every pair of preset tags."""
    return C.tag_overlap(spark, profiles_of(spark, source), C.preset_catalog(as_of))


def coupon_expiry_tag_members(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Members holding each coupon-expiry tag, with phone, for reminder pushes."""
    t = load_tables(spark, source)
    return R.coupon_expiry_tag_members(t.members, t.coupon_grants, as_of)


def expired_free_coupon_members(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Members whose free coupon expired exactly one to seven days ago, with phone."""
    t = load_tables(spark, source)
    return R.expired_free_coupon_members(t.members, t.coupon_grants, as_of)


def audience_event_activity(
    spark: SparkSession, source: str, tags=None, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Per audience member and event type: distinct app events in the last week."""
    tags = FOLLOWING_REPEAT_BUYERS if tags is None else tags
    audience = A.select_audience(profiles_of(spark, source), tags)
    return R.audience_event_activity(audience, load_tables(spark, source).app_events, as_of)


# ------------------------------------------------------------------ reference SQL

_PROFILES = f"({PROFILE_BUILD_SQL}) p"

AUDIENCE_SELECTION_SQL = f"""
SELECT member_id, phone FROM {_PROFILES}
WHERE (coalesce(sex = 1, false) OR coalesce(channel = 3, false))
  AND NOT coalesce(sub_open_id = 'null', false)
"""

AUDIENCE_MATCH_SQL = f"""
SELECT member_id, phone FROM {_PROFILES}
WHERE coalesce(list_contains(fav_goods, 5), false) OR coalesce(sex = 2, false)
"""

AUDIENCE_NOT_MATCH_SQL = f"""
SELECT member_id, phone FROM {_PROFILES} WHERE NOT coalesce(sub_open_id = 'null', false)
"""

AUDIENCE_RANGE_BOTH_SQL = f"""
SELECT member_id, phone FROM {_PROFILES} WHERE coalesce(order_money BETWEEN 50 AND 100, false)
"""

AUDIENCE_RANGE_GTE_SQL = f"""
SELECT member_id, phone FROM {_PROFILES} WHERE coalesce(over_time >= 1800, false)
"""

AUDIENCE_RANGE_LTE_SQL = f"""
SELECT member_id, phone FROM {_PROFILES} WHERE coalesce(order_money <= 50, false)
"""

AUDIENCE_FIELD_EXISTS_SQL = f"""
SELECT member_id, phone FROM {_PROFILES} WHERE fav_goods IS NOT NULL AND len(fav_goods) > 0
"""

AUDIENCE_PAGE_SQL = """
SELECT id AS member_id, phone FROM members ORDER BY id LIMIT 1000 OFFSET 1000
"""

FOLLOWER_REPEAT_BUYERS_SQL = """
SELECT m.id AS member_id, m.phone
FROM members m JOIN (SELECT member_id, count(*) AS n FROM member_orders GROUP BY member_id) o
  ON m.id = o.member_id
WHERE o.n >= 2 AND (m.mp_open_id IS NULL OR m.mp_open_id <> 'null')
"""

AUDIENCE_EXPORT_SQL = f"""
{FOLLOWER_REPEAT_BUYERS_SQL} ORDER BY member_id LIMIT 1000
"""

AUDIENCE_EXPORT_FULL_SQL = FOLLOWER_REPEAT_BUYERS_SQL

CAMPAIGN_EXPORTS_SQL = f"""
WITH p AS ({PROFILE_BUILD_SQL})
SELECT 'repeat_followers' AS campaign, member_id, phone FROM p
  WHERE order_count >= 2 AND NOT coalesce(sub_open_id = 'null', false)
UNION ALL SELECT 'free_coupon_expired', member_id, phone FROM p WHERE list_contains(free_coupon_time, DATE '2019-11-21')
UNION ALL SELECT 'slow_or_complained', member_id, phone FROM p
  WHERE coalesce(over_time >= 2700, false) OR coalesce(feedback = 4, false)
"""

AUDIENCE_OVERLAP_SQL = f"""
SELECT member_id, phone FROM ({FOLLOWER_REPEAT_BUYERS_SQL})
WHERE member_id IN (SELECT member_id FROM ({AUDIENCE_SELECTION_SQL}))
"""

AUDIENCE_SIZES_SQL = f"""
WITH p AS ({PROFILE_BUILD_SQL})
SELECT 'all' AS selection, count(*) AS members FROM p
UNION ALL SELECT 'male_or_mini_program', count(*) FROM p
  WHERE coalesce(sex = 1, false) OR coalesce(channel = 3, false)
UNION ALL SELECT 'followers', count(*) FROM p WHERE NOT coalesce(sub_open_id = 'null', false)
UNION ALL SELECT 'male_follower', count(*) FROM p
  WHERE coalesce(sex = 1, false) AND NOT coalesce(sub_open_id = 'null', false)
UNION ALL SELECT 'spend_50_100', count(*) FROM p WHERE coalesce(order_money BETWEEN 50 AND 100, false)
UNION ALL SELECT 'spend_upto_50', count(*) FROM p WHERE coalesce(order_money <= 50, false)
UNION ALL SELECT 'slow_900', count(*) FROM p WHERE coalesce(over_time >= 900, false)
UNION ALL SELECT 'juice_5', count(*) FROM p WHERE coalesce(list_contains(fav_goods, 5), false)
UNION ALL SELECT 'has_goods', count(*) FROM p WHERE len(fav_goods) > 0
"""

EXPIRED_FREE_COUPON_MEMBERS_SQL = """
SELECT DISTINCT g.member_id, CAST(DATE '2019-11-30' - CAST(g.create_time AS DATE) - 8 AS INTEGER) AS days_ago,
       m.phone
FROM coupon_grants g JOIN members m ON g.member_id = m.id
WHERE g.coupon_id = 1
  AND CAST(g.create_time AS DATE) BETWEEN DATE '2019-11-15' AND DATE '2019-11-21'
"""

AUDIENCE_EVENT_ACTIVITY_SQL = f"""
SELECT e.member_id, lower(trim(e.event_type)) AS event_type, count(DISTINCT e.event_id) AS events
FROM app_events e
WHERE e.event_time >= TIMESTAMP '2019-11-23 00:00:00' AND e.event_time < TIMESTAMP '2019-11-30 00:00:00'
  AND e.member_id IN (SELECT member_id FROM ({FOLLOWER_REPEAT_BUYERS_SQL}))
GROUP BY 1, 2
"""


def _catalog_sql_conditions(as_of=DEFAULT_AS_OF) -> list[tuple[str, str, str]]:
    """(group, tag, SQL condition over the profile) for each preset tag."""
    as_of = as_date(as_of)

    def day(n):
        return f"DATE '{(as_of - dt.timedelta(days=n)).isoformat()}'"

    out = [("sex", str(v), f"sex = {v}") for v in (1, 2, -1)]
    out += [("channel", str(v), f"channel = {v}") for v in range(1, 6)]
    out += [
        ("engagement", "registered", "reg_time IS NOT NULL"),
        ("engagement", "incomplete", "address = -1"),
        ("engagement", "free_coupon", "len(free_coupon_time) > 0"),
        ("engagement", "one_order", "order_count = 1"),
        ("engagement", "repeat", "order_count >= 2"),
        ("following", "yes", "sub_open_id IS NULL OR sub_open_id <> 'null'"),
        ("following", "no", "sub_open_id = 'null'"),
    ]
    out += [("registered_within", str(n), f"reg_time >= {day(n)}") for n in range(1, 8)]
    out += [("ordered_within", str(n), f"order_time >= {day(n)}") for n in range(1, 8)]
    out += [
        ("free_coupon_expired", str(n), f"list_contains(free_coupon_time, {day(8 + n)})")
        for n in range(1, 8)
    ]
    out += [
        ("coupon_expired", str(n), f"list_contains(coupon_times, {day(8 + n)})") for n in (1, 3, 5, 7)
    ]
    bands = ((10, 50), (50, 100), (100, 200), (200, 500), (500, 1000))
    out += [("recharge_band", f"{a}-{b}", f"charge_money BETWEEN {a} AND {b}") for a, b in bands]
    out += [("spend_band", f"{a}-{b}", f"order_money BETWEEN {a} AND {b}") for a, b in bands]
    for group, lo, hi in (("coffee", 1, 4), ("juice", 5, 9), ("snacks", 10, 14), ("merchandise", 15, 19)):
        out += [(group, str(v), f"list_contains(fav_goods, {v})") for v in range(lo, hi + 1)]
    out += [("slow_delivery", str(s), f"over_time >= {s}") for s in (900, 1800, 2700, 3600)]
    out += [("feedback", str(v), f"feedback = {v}") for v in range(1, 5)]
    return out


def _tag_table_sql(as_of=DEFAULT_AS_OF, profiles: str = f"p AS ({PROFILE_BUILD_SQL})") -> str:
    parts = [
        f"SELECT member_id, '{g}' AS tag_group, '{t}' AS tag FROM p WHERE coalesce({c}, false)"
        for g, t, c in _catalog_sql_conditions(as_of)
    ]
    return f"WITH {profiles}\n" + "\nUNION ALL ".join(parts)


MEMBER_TAG_ASSIGNMENT_SQL = _tag_table_sql()


def _tags_on_sql(day: str) -> str:
    """The tags held at the end of a day, from the rows that the tables held by then."""
    then = [
        f"{table}_then AS (SELECT * FROM {table} WHERE {at} IS NULL OR {at} < DATE '{day}' + 1)"
        for table, at in ROW_TIMES.items()
    ]
    profiles = re.sub(rf"FROM ({'|'.join(ROW_TIMES)})\b", r"FROM \1_then", PROFILE_BUILD_SQL)
    return _tag_table_sql(day, ", ".join([*then, f"p AS ({profiles})"]))


TAG_CHANGES_SQL = f"""
WITH a AS ({_tags_on_sql("2019-11-30")}), b AS ({_tags_on_sql("2019-11-29")})
SELECT *, 'gained' AS change FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL SELECT *, 'lost' FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

TAG_COVERAGE_SQL = f"""
WITH p AS ({PROFILE_BUILD_SQL})
""" + "\nUNION ALL ".join(
    f"SELECT '{g}' AS tag_group, '{t}' AS tag, count(*) FILTER (WHERE coalesce({c}, false)) AS members FROM p"
    for g, t, c in _catalog_sql_conditions()
)

TAG_OVERLAP_SQL = f"""
WITH a AS ({MEMBER_TAG_ASSIGNMENT_SQL}),
tags AS (SELECT DISTINCT * FROM (VALUES {", ".join(f"('{g}', '{t}')" for g, t, _ in _catalog_sql_conditions())}) v(tag_group, tag)),
pairs AS (SELECT x.tag_group AS tag_group_a, x.tag AS tag_a, y.tag_group AS tag_group_b, y.tag AS tag_b
          FROM tags x JOIN tags y ON (x.tag_group, x.tag) < (y.tag_group, y.tag)),
both_ AS (SELECT x.tag_group AS tag_group_a, x.tag AS tag_a, y.tag_group AS tag_group_b, y.tag AS tag_b,
                 count(*) AS members
          FROM a x JOIN a y ON x.member_id = y.member_id AND (x.tag_group, x.tag) < (y.tag_group, y.tag)
          GROUP BY 1, 2, 3, 4)
SELECT pairs.*, coalesce(both_.members, 0) AS members
FROM pairs LEFT JOIN both_ USING (tag_group_a, tag_a, tag_group_b, tag_b)
"""

COUPON_EXPIRY_TAG_MEMBERS_SQL = """
SELECT DISTINCT CASE WHEN coupon_id = 1 THEN 'free_coupon_expired' ELSE 'coupon_expired' END AS tag_group,
       CAST(n AS VARCHAR) AS tag, m.id AS member_id, m.phone
FROM (SELECT *, date_diff('day', CAST(create_time AS DATE), DATE '2019-11-30') - 8 AS n FROM coupon_grants) g
JOIN members m ON m.id = g.member_id
WHERE (coupon_id = 1 AND n BETWEEN 1 AND 7) OR (coupon_id <> 1 AND n IN (1, 3, 5, 7))
"""

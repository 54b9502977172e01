"""Smaller helpers: column-list time normalization, shares and the command-line runner."""

from __future__ import annotations

import datetime as dt

from crema.__main__ import available_jobs, main
from crema.functions.dates import normalize_time_columns
from crema.operators.reports import with_share


def test_normalize_time_columns(spark):
    df = spark.createDataFrame([("2019-1-5", "08:05"), ("junk", None)], "a string, b string")
    out = normalize_time_columns(df, ["a", "b"], suffix="_at", style_suffix="_style").collect()
    assert out[0].a_at == dt.datetime(2019, 1, 5) and out[0].a_style == "yyyy-MM-dd"
    assert out[0].b_at == dt.datetime(1970, 1, 1, 8, 5) and out[0].b_style == "HH:mm"
    assert out[1].a_at is None and out[1].a_style is None and out[1].b_at is None


def test_with_share(spark):
    report = spark.createDataFrame([(1, 3), (2, 1), (None, 4)], "code int, n bigint")
    rows = {r.code: (r.label, r.n, r.share_pct) for r in with_share(report, "n", "code", {1: "one"}).collect()}
    assert rows == {1: ("one", 3, 37.5), 2: (None, 1, 12.5), None: (None, 4, 50.0)}


def test_command_line_runner(spark, sf001, workdir, capsys):
    jobs = available_jobs()
    assert {"profile_build", "audience_export", "growth_series_report", "stream_profile_refresh"} <= set(jobs)
    assert main(["run", "member_heat", sf001, "--save", f"{workdir}/heat", "--format", "json"]) == 0
    (row,) = spark.read.json(f"{workdir}/heat").collect()
    assert row.registered > 0 and row.with_coupon > 0
    assert main(["list"]) == 0
    assert "profile_build" in capsys.readouterr().out


def test_event_types_lose_all_white_space(spark):
    from crema.operators.reports import normalized_event_type

    rows = spark.createDataFrame([("Click\t",), ("\n order ",)], "event_type string").select(normalized_event_type()).collect()
    assert [r[0] for r in rows] == ["click", "order"]


def test_a_request_without_tags_is_refused():
    import pytest

    from crema.functions.tags import parse_tags

    for request in ({}, '{"selectedTag": []}'):
        with pytest.raises(ValueError):
            parse_tags(request)
    assert parse_tags({"selectedTags": []}) == []


def test_coupon_expiry_tags_match_their_sql(spark, sf001):
    from crema.plans import audience_jobs
    from oracle import assert_same

    result = audience_jobs.coupon_expiry_tag_members(spark, sf001)
    assert result.count() > 0
    assert_same(result, audience_jobs.COUPON_EXPIRY_TAG_MEMBERS_SQL, sf001)

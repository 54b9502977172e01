"""Profile builds, campaign files and stored audiences: what is read, and what stays readable."""

from __future__ import annotations

import glob
import os
import shutil

import pytest

from crema.functions.tags import UnknownTag
from crema.plans import audience_jobs as AJ
from crema.plans import profile_jobs as PJ
from crema.sources.builds import latest_build, new_build, write_build


def lines(folder: str) -> list[str]:
    return "".join(open(p, newline="").read() for p in sorted(glob.glob(f"{folder}/part-*"))).split("\r\n")[:-1]


@pytest.fixture()
def shop(sf001, workdir):
    """Copies of the shop's tables that a test may change, without the app events."""
    for name in ("members", "member_orders", "order_items", "coupons", "coupon_grants", "deliveries", "feedback"):
        shutil.copyfile(f"{sf001}/{name}.parquet", f"{workdir}/{name}.parquet")
    return workdir


def test_two_sources_and_rebuilds_keep_earlier_frames_readable(spark, sf001, shop):
    first = PJ.profile_build(spark, sf001)
    n = first.count()
    spark.read.parquet(f"{sf001}/members.parquet").where("id % 2 = 0").write.parquet(f"{shop}/half")
    os.remove(f"{shop}/members.parquet")
    os.rename(f"{shop}/half", f"{shop}/members.parquet")
    other = PJ.profile_build(spark, shop)
    again = PJ.profile_build(spark, sf001)
    assert first.count() == again.count() == n > other.count() > 0


def test_incomplete_builds_are_not_seen(spark, workdir):
    table = f"{workdir}/t"
    assert latest_build(spark, table) is None
    folder = write_build(spark.range(3), table)
    os.makedirs(new_build(spark, table))
    assert latest_build(spark, table).endswith(os.path.basename(folder))
    assert spark.read.parquet(write_build(spark.range(5), table)).count() == 5
    assert spark.read.parquet(latest_build(spark, table)).count() == 5 and spark.read.parquet(folder).count() == 3


def test_campaigns_read_the_profiles_as_stored(spark, shop, workdir):
    requests = {
        "buyers": {"selectedTags": [("orderCount", "2", "rangeGte")]},
        "nobody": {"selectedTags": [{"name": "orderCount", "value": "99999", "type": "rangeGte"}]},
        "everyone": {"selectedTags": []},
    }
    rows = AJ.campaign_exports(spark, shop, requests, out=f"{workdir}/out").collect()
    full = {r.member_id for r in AJ.audience_export_full(spark, shop, requests["buyers"], out=f"{workdir}/full").collect()}
    assert {r.member_id for r in rows if r.campaign == "buyers"} == full
    folder = latest_build(spark, f"{workdir}/out").removeprefix("file:")
    for name in requests:
        mine = sorted((r.member_id, r.phone) for r in rows if r.campaign == name)
        assert lines(f"{folder}/campaign={name}") == [f"[{i},{'null' if p is None else p}]" for i, p in mine]
    assert glob.glob(f"{folder}/campaign=nobody/part-*") and not lines(f"{folder}/campaign=nobody")
    # rows that reach the raw tables later do not show until the next profile build
    os.remove(f"{shop}/member_orders.parquet")
    again = AJ.campaign_exports(spark, shop, requests, out=f"{workdir}/out").collect()
    assert sorted(again, key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("bad, error", [
    ({}, ValueError), (None, ValueError), ([("sex", "1", "match")], ValueError),
    ({"selectedTags": [("shoeSize", "42", "match")]}, UnknownTag), ({"selectedTags": [("sex", "1", "similar")]}, UnknownTag),
])
def test_one_bad_campaign_stops_all_before_writing(spark, sf001, workdir, bad, error):
    with pytest.raises(error):
        AJ.campaign_exports(spark, sf001, {"good": {"selectedTags": []}, "bad": bad}, out=f"{workdir}/out")
    assert not os.path.exists(f"{workdir}/out")


def test_audiences_are_compared_as_stored(spark, shop, workdir):
    out = f"{workdir}/out"
    both = AJ.audience_overlap(spark, shop, out=out)
    swapped = AJ.audience_overlap(spark, shop, "men_or_mini_program", "repeat_followers", out=out)
    ids = sorted(r.member_id for r in both.collect())
    assert ids == sorted(r.member_id for r in swapped.collect()) and ids
    itself = AJ.audience_overlap(spark, shop, "repeat_followers", "repeat_followers", out=out)
    assert itself.count() == AJ.read_audience(spark, shop, "repeat_followers", out=out).count()
    AJ.store_audience(spark, shop, "夏 / women", [("sex", "2", "match")], out=out)
    stored = AJ.read_audience(spark, shop, "夏 / women", out=out).count()
    os.remove(f"{shop}/members.parquet")
    assert AJ.audience_overlap(spark, shop, "夏 / women", "夏 / women", out=out).count() == stored > 0
    with pytest.raises(KeyError):
        AJ.audience_overlap(spark, shop, "repeat_followers", "never stored", out=out)


def test_tag_changes_swap_with_the_days(spark, sf001):
    forward = AJ.tag_changes(spark, sf001, "2019-11-30", "2019-11-27").collect()
    back = AJ.tag_changes(spark, sf001, "2019-11-27", "2019-11-30").collect()
    other = {"gained": "lost", "lost": "gained"}
    assert sorted((*r[:3], other[r.change]) for r in forward) == sorted(tuple(r) for r in back) and forward
    assert AJ.tag_changes(spark, sf001, "2019-11-30", "2019-11-30").count() == 0

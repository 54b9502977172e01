"""Streaming jobs over input that arrives in pieces, with stops, restarts and a
replayed batch: the final output must equal the batch answer."""

from __future__ import annotations

import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest

from crema.plans.profile_jobs import PROFILE_BUILD_SQL
from crema.streaming import jobs as SJ
from oracle import assert_same

GROWING = ("members", "member_orders", "order_items", "coupon_grants", "deliveries", "feedback", "app_events")
PIECES = 4


def split_source(src: str, dst: str, pieces: range):
    """Copy the tables into ``dst``: fixed tables whole, growing tables as numbered
    piece files (only the pieces in ``pieces``)."""
    os.makedirs(dst, exist_ok=True)
    for name in ("coupons", "store_signups"):
        shutil.copyfile(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")
    for name in GROWING:
        table = pq.read_table(f"{src}/{name}.parquet")
        os.makedirs(f"{dst}/{name}", exist_ok=True)
        size = -(-table.num_rows // PIECES)
        for i in pieces:
            pq.write_table(table.slice(i * size, size), f"{dst}/{name}/part-{i:03d}.parquet")


def replay_last_batch(job_folder: str):
    """Forget that the last batch was committed, so a restart runs it again."""
    commits = sorted(glob.glob(f"{job_folder}/_checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


JOBS = {
    "profile_refresh": (SJ.stream_profile_refresh, PROFILE_BUILD_SQL),
    "event_dedup": (SJ.stream_event_dedup, SJ.STREAM_EVENT_DEDUP_SQL),
    "daily_counts": (SJ.stream_daily_counts, SJ.STREAM_DAILY_COUNTS_SQL),
    "event_funnel": (SJ.stream_event_funnel, SJ.STREAM_EVENT_FUNNEL_SQL),
    "audience_events": (SJ.stream_audience_events, SJ.STREAM_AUDIENCE_EVENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_pieces_restart_and_replay(spark, sf001, workdir, name):
    job, sql = JOBS[name]
    source, out = f"{workdir}/source", f"{workdir}/out"
    split_source(sf001, source, range(0, 2))
    job(spark, source, out=out, max_files_per_trigger=1)
    split_source(sf001, source, range(2, PIECES))
    replay_last_batch(out)
    result = job(spark, source, out=out, max_files_per_trigger=1)
    if name == "audience_events":
        # the audience was fixed when the job first started, from the first pieces
        first = f"{workdir}/first"
        split_source(sf001, first, range(0, 2))
        from oracle import duck, rows
        from crema.plans.audience_jobs import FOLLOWER_REPEAT_BUYERS_SQL

        con = duck(source)
        ids = [r[0] for r in duck(first).execute(FOLLOWER_REPEAT_BUYERS_SQL).fetchall()]
        con.execute("CREATE TABLE audience(member_id BIGINT)")
        if ids:
            con.executemany("INSERT INTO audience VALUES (?)", [(i,) for i in ids])
        expected = con.execute(
            "SELECT event_id, member_id, event_time, event_type FROM app_events "
            "WHERE member_id IN (SELECT member_id FROM audience)"
        ).fetchall()
        assert rows(result.collect()) == rows(expected)
    else:
        assert_same(result, sql, source)
    commits = glob.glob(f"{out}/_checkpoint/commits/[0-9]*")
    assert len(commits) >= 3


def test_rerun_without_new_input_changes_nothing(spark, sf001, workdir):
    source, out = f"{workdir}/source", f"{workdir}/out"
    split_source(sf001, source, range(0, PIECES))
    first = SJ.stream_event_dedup(spark, source, out=out).count()
    again = SJ.stream_event_dedup(spark, source, out=out).count()
    assert first == again


def test_profile_refresh_with_many_buckets(spark, sf001, workdir):
    source, out = f"{workdir}/source", f"{workdir}/out"
    split_source(sf001, source, range(0, 2))
    SJ.stream_profile_refresh(spark, source, out=out, max_files_per_trigger=1, buckets=8)
    split_source(sf001, source, range(2, PIECES))
    with pytest.raises(ValueError):
        SJ.stream_profile_refresh(spark, source, out=out, buckets=16)
    result = SJ.stream_profile_refresh(spark, source, out=out, max_files_per_trigger=1)
    assert_same(result, PROFILE_BUILD_SQL, source)
    assert len(glob.glob(f"{out}/profiles/bucket=*")) == 8


def test_events_that_arrive_newest_first_all_count(spark, sf001, workdir):
    source = f"{workdir}/source"
    split_source(sf001, source, range(0, PIECES))
    for i in range(PIECES):  # the order of files is that of their times
        os.utime(f"{source}/app_events/part-{i:03d}.parquet", (1_000_000 - 1000 * i,) * 2)
    result = SJ.stream_event_dedup(spark, source, out=f"{workdir}/out", max_files_per_trigger=1)
    assert_same(result, SJ.STREAM_EVENT_DEDUP_SQL, source)


def test_an_audience_stream_keeps_to_its_tags(spark, sf001, workdir):
    source = f"{workdir}/source"
    split_source(sf001, source, range(0, 1))
    follow = lambda sex: SJ.stream_audience_events(spark, source, [("sex", sex, "match")], out=f"{workdir}/out")
    follow("1")
    with pytest.raises(ValueError):
        follow("2")


@pytest.mark.parametrize("job, sql, late", [(SJ.stream_profile_refresh, PROFILE_BUILD_SQL, "feedback"),
                                            (SJ.stream_event_dedup, SJ.STREAM_EVENT_DEDUP_SQL, "app_events")])
def test_a_table_may_start_without_rows(spark, sf001, workdir, job, sql, late):
    source, out = f"{workdir}/source", f"{workdir}/out"
    split_source(sf001, source, range(PIECES))
    table = pq.read_table(f"{sf001}/{late}.parquet")
    for path in glob.glob(f"{source}/{late}/*"):
        os.remove(path)
    pq.write_table(table.slice(0, 0), f"{source}/{late}/part-000.parquet")
    assert_same(job(spark, source, out=out), sql, source)
    pq.write_table(table, f"{source}/{late}/part-001.parquet")
    assert_same(job(spark, source, out=out), sql, source)

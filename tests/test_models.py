"""Approximate summaries against exact answers, and the two member models."""

from __future__ import annotations

import os

import numpy as np
import pytest

from crema.operators.analytics import propensity_features
from crema.plans import analytics_jobs as J
from crema.sources.tables import load_tables
from oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_daily_active_members_within_five_percent(spark, source):
    got = {r.day: r.active_members for r in J.approx_daily_active_members(spark, source).collect()}
    exact = dict(
        duck(source).execute(
            "SELECT CAST(event_time AS DATE), count(DISTINCT member_id) FROM app_events "
            "WHERE member_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def _rank_error(values: list, value, q: float) -> float:
    values = sorted(values)
    n = len(values)
    positions = [i + 1 for i, v in enumerate(values) if v == value]
    assert positions, f"{value} is not a value of the data"
    return min(abs(p - q * n) for p in positions) / n


def test_delivery_quantiles(spark, source):
    got = J.approx_delivery_duration_quantiles(spark, source).collect()
    assert [r.q for r in got] == [0.5, 0.9, 0.95, 0.99]
    durations = [
        r[0]
        for r in duck(source).execute(
            "SELECT date_diff('second', pick_time, arrive_time) FROM deliveries "
            "WHERE pick_time IS NOT NULL AND arrive_time IS NOT NULL"
        ).fetchall()
    ]
    for r in got:
        assert _rank_error(durations, r.seconds, r.q) <= 0.01


def test_spend_deciles(spark, source):
    got = J.approx_spend_quantiles(spark, source).collect()
    assert [r.q for r in got] == pytest.approx([0.1 * i for i in range(1, 10)])
    spend = [
        r[0]
        for r in duck(source).execute(
            "SELECT sum(pay_price) s FROM member_orders GROUP BY member_id HAVING s IS NOT NULL"
        ).fetchall()
    ]
    for r in got:
        assert _rank_error(spend, r.order_money, r.q) <= 0.01


def test_rfm_segments_are_a_kmeans_fixed_point(spark, source):
    seg = J.member_rfm_segments(spark, source).toPandas()
    exact = duck(source).execute(
        "SELECT member_id, CAST(DATE '2019-11-30' - CAST(max(create_time) AS DATE) AS INTEGER), "
        "count(*), coalesce(CAST(sum(pay_price) AS DOUBLE), 0) FROM member_orders GROUP BY member_id"
    ).fetchall()
    assert len(seg) == len(exact)
    by_id = {r[0]: r[1:] for r in exact}
    for row in seg.itertuples():
        assert (row.recency_days, row.frequency) == by_id[row.member_id][:2]
        assert row.monetary == pytest.approx(by_id[row.member_id][2])
    x = seg[["recency_days", "frequency", "monetary"]].to_numpy(dtype=float)
    sd = x.std(axis=0)
    z = (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0)
    labels = seg.segment.to_numpy()
    assert sorted(set(labels)) == [0, 1, 2, 3, 4]
    centres = np.array([z[labels == k].mean(axis=0) for k in range(5)])
    d = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2) ** 0.5
    own = d[np.arange(len(z)), labels]
    assert (own <= d.min(axis=1) + 1e-6).all()


def test_repurchase_scores_rank_buyers(spark, source):
    scores = J.repurchase_propensity(spark, source)
    labels = propensity_features(load_tables(spark, source), "2019-10-31").select("member_id", "label")
    df = scores.join(labels, "member_id").toPandas()
    assert scores.count() == len(df) == df.member_id.nunique()
    assert df.score.between(0, 1).all()
    pos, neg = df[df.label == 1].score.to_numpy(), df[df.label == 0].score.to_numpy()
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert wins / (len(pos) * len(neg)) >= 0.65
    scored = duck(source).execute(
        "SELECT count(DISTINCT o.member_id) FROM member_orders o JOIN members m ON o.member_id = m.id "
        "WHERE o.create_time < TIMESTAMP '2019-10-31 00:00:00'"
    ).fetchall()[0][0]
    assert len(df) == scored

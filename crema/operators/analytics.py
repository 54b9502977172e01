"""Approximate aggregates and member models.

Approximate distinct counts and quantiles use Spark's mergeable sketches
(HyperLogLog++ and the Greenwald-Khanna summary of ``percentile_approx``), so
each partition is summarised map-side and only sketches are shuffled.

The models train with Spark ML on one row per member. Only model state
(five centres, a coefficient vector) ever reaches the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crema.operators.common import date_lit, day_start, seconds_between
from crema.operators.schemas import DEFAULT_AS_OF, RULES, SPEND, Rules, as_date

# Relative standard deviation of the distinct-member sketch (about 0.5%).
DISTINCT_RSD = 0.005
# Accuracy of percentile_approx: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_daily_active_members(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct members with any app event, per calendar day."""
    return (
        events.where(F.col("member_id").isNotNull())
        .groupBy(F.to_date("event_time").alias("day"))
        .agg(F.approx_count_distinct("member_id", rsd).cast("double").alias("active_members"))
    )


def _quantile_rows(df: DataFrame, value: Column, qs: tuple, name: str, dtype) -> DataFrame:
    summary = df.agg(
        F.percentile_approx(value, list(qs), QUANTILE_ACCURACY).alias("v")
    )
    return summary.select(
        F.posexplode(F.col("v")).alias("i", "x")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("x").cast(dtype).alias(name),
    )


DURATION_QUANTILES = (0.5, 0.9, 0.95, 0.99)
SPEND_QUANTILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def approx_delivery_duration_quantiles(deliveries: DataFrame, qs=DURATION_QUANTILES) -> DataFrame:
    """Approximate quantiles of delivery seconds over completed delivery rows."""
    done = deliveries.where(F.col("pick_time").isNotNull() & F.col("arrive_time").isNotNull())
    return _quantile_rows(
        done, seconds_between(F.col("pick_time"), F.col("arrive_time")), qs, "seconds", "bigint"
    )


def member_spend(orders: DataFrame) -> DataFrame:
    """Total paid per member of the orders table (NULL when all payments are NULL)."""
    return orders.groupBy("member_id").agg(F.sum("pay_price").cast(SPEND).alias("order_money"))


def approx_spend_quantiles(orders: DataFrame, qs=SPEND_QUANTILES) -> DataFrame:
    """Approximate deciles of members' total spend (members with a known spend)."""
    spend = member_spend(orders).where(F.col("order_money").isNotNull())
    return _quantile_rows(spend, F.col("order_money"), qs, "order_money", SPEND)


# ---------------------------------------------------------------- RFM segments


def rfm_features(orders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency (days since last order), frequency (orders) and monetary (paid) per buyer."""
    as_of = as_date(as_of)
    return orders.groupBy("member_id").agg(
        F.datediff(date_lit(as_of), F.to_date(F.max("create_time"))).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("pay_price").cast("double"), F.lit(0.0)).alias("monetary"),
    )


_RFM = ("recency_days", "frequency", "monetary")


def _standardized(features: DataFrame) -> DataFrame:
    stats = features.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in _RFM],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in _RFM],
    ).first()
    cols = []
    for i, c in enumerate(_RFM):
        mean, sd = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        z = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd) if sd > 0 else F.lit(0.0)
        cols.append(z.alias(f"z{i}"))
    return features.select("*", *cols)


def _sq_dist(centre) -> Column:
    return sum(((F.col(f"z{i}") - F.lit(float(c))) ** 2 for i, c in enumerate(centre)), F.lit(0.0))


def _assign(df: DataFrame, centres: list) -> DataFrame:
    d = [_sq_dist(c) for c in centres]
    best = F.least(*d)
    seg = None
    for k, dk in enumerate(d):
        seg = F.when(dk == best, F.lit(k)) if seg is None else seg.when(dk == best, F.lit(k))
    return df.withColumn("segment", seg)


def kmeans_fixed_point(
    points: DataFrame, k: int = 5, seed: int = 7, max_rounds: int = 1000, tol: float = 1e-12
) -> DataFrame:
    """Lloyd's k-means on columns ``z0..z2`` run to a fixed point.

    Spark ML's k-means (k-means|| start) gives the first centres; Lloyd rounds
    then repeat until the centres no longer move, so every segment's centre
    is the mean of its members and each member is nearest its own centre.
    Each round is one distributed aggregate returning ``k`` rows. An empty
    segment is re-seeded with the point farthest from its own centre, each with
    another one. Raises an error if the centres still move after ``max_rounds``.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    dims = [c for c in points.columns if c.startswith("z")]
    vec = VectorAssembler(inputCols=dims, outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-9).fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centres) < k:
        centres.append(list(centres[-1]))
    for _ in range(max_rounds):
        assigned = _assign(points, centres)
        rows = {
            r["segment"]: r
            for r in assigned.groupBy("segment")
            .agg(*[F.avg(c).alias(c) for c in dims], F.count(F.lit(1)).alias("n"))
            .collect()
        }
        distance = F.least(*[_sq_dist(c) for c in centres])
        farthest = iter(
            points.select(*dims).distinct().where(distance > 0).orderBy(distance.desc(), *dims).limit(k - len(rows)).collect()
            if len(rows) < k
            else []
        )
        new = []
        for s in range(k):
            row = rows.get(s) or next(farthest, None)
            new.append([float(row[c]) for c in dims] if row else centres[s])
        moved = max(abs(a - b) for c0, c1 in zip(centres, new) for a, b in zip(c0, c1))
        centres = new
        if moved <= tol:
            return _assign(points, centres)
    raise RuntimeError(f"the segments still change after {max_rounds} rounds")


def member_rfm_segments(orders: DataFrame, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Buying members in ``k`` segments by standardized recency, frequency and spend.

    The standardized features are checkpointed to the session's checkpoint
    folder: every k-means round rereads them, and the checkpoint keeps the
    rounds from recomputing the order aggregation or depending on a lost
    executor's cache.
    """
    from crema.sources.sinks import output_root

    output_root(orders.sparkSession)
    z = _standardized(rfm_features(orders, as_of)).checkpoint(eager=True)
    out = kmeans_fixed_point(z, k=k)
    return out.select(
        "member_id", F.col("segment").cast("int"), "recency_days", "frequency", "monetary"
    )


# ---------------------------------------------------------------- repurchase propensity

PROPENSITY_HORIZON_DAYS = 30


def propensity_features(tables, cutoff, rules: Rules = RULES) -> DataFrame:
    """Per known member with an order before ``cutoff``: features from rows before
    ``cutoff`` and the label "ordered in the next 30 days"."""
    cutoff = as_date(cutoff)
    start = day_start(cutoff)
    end = day_start(cutoff, PROPENSITY_HORIZON_DAYS)
    orders = tables["member_orders"]
    before = orders.where(F.col("create_time") < start)
    recent = day_start(cutoff, -30)
    feats = before.groupBy("member_id").agg(
        F.count(F.lit(1)).cast("double").alias("orders"),
        F.count_if(F.col("create_time") >= recent).cast("double").alias("orders_30d"),
        F.count_if(F.col("order_status") == rules.completed_status).cast("double").alias("completed"),
        F.datediff(date_lit(cutoff), F.to_date(F.max("create_time"))).cast("double").alias("recency"),
        F.datediff(date_lit(cutoff), F.to_date(F.min("create_time"))).cast("double").alias("tenure"),
        F.coalesce(F.sum("pay_price"), F.lit(0)).cast("double").alias("paid"),
    )
    grants = (
        tables["coupon_grants"]
        .where(F.col("create_time") < start)
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).cast("double").alias("grants"),
            F.count_if(F.col("coupon_channel") == rules.recharge_channel).cast("double").alias("recharges"),
        )
    )
    lines = (
        before.select("order_id", "member_id")
        .join(tables["order_items"], "order_id")
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).cast("double").alias("lines"))
    )
    deliveries = (
        tables["deliveries"]
        .where((F.col("pick_time") < start) & (F.col("arrive_time") < start))
        .groupBy("member_id")
        .agg(F.count_if(F.col("arrive_time") >= recent).cast("double").alias("deliveries_30d"))
    )
    feedback = (
        tables["feedback"]
        .where(F.col("create_time") < start)
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).cast("double").alias("feedbacks"))
    )
    labels = (
        orders.where((F.col("create_time") >= start) & (F.col("create_time") < end))
        .groupBy("member_id")
        .agg(F.lit(1.0).alias("label"))
    )
    known = tables["members"].select(F.col("id").alias("member_id"))
    return (
        feats.join(known, "member_id", "left_semi")
        .join(grants, "member_id", "left")
        .join(lines, "member_id", "left")
        .join(deliveries, "member_id", "left")
        .join(feedback, "member_id", "left")
        .join(labels, "member_id", "left")
        .na.fill(0.0, ["grants", "recharges", "lines", "deliveries_30d", "feedbacks", "label"])
        .withColumn("log_paid", F.log1p("paid"))
        .withColumn("per_day", F.col("orders") / (F.col("tenure") + F.lit(1.0)))
    )


PROPENSITY_INPUTS = (
    "orders", "orders_30d", "completed", "recency", "tenure", "log_paid", "per_day",
    "grants", "recharges", "lines", "deliveries_30d", "feedbacks",
)


def repurchase_scores(tables, cutoff=dt.date(2019, 10, 31)) -> DataFrame:
    """Probability of ordering again within 30 days of ``cutoff``, per buying member.

    A logistic regression on standardized features, trained on the same
    members with the labels observed after the cutoff. The feature table (one
    row per buying member) is checkpointed once, since fitting passes over it
    several times and scoring once more.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    from crema.sources.sinks import output_root

    output_root(tables["members"].sparkSession)
    data = propensity_features(tables, cutoff).checkpoint(eager=True)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(PROPENSITY_INPUTS), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    )
    model = pipeline.fit(data)
    return model.transform(data).select(
        "member_id", vector_to_array("probability")[1].alias("score")
    )

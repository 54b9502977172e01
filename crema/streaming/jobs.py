"""Structured Streaming jobs over the growing tables.

Every job keeps its progress in a checkpoint folder next to its output, so a
stopped job resumes where it left off, and writes its output so that a
replayed micro-batch leaves the same result (file sinks commit each batch
once; ``foreachBatch`` writers overwrite exactly the partitions a batch owns).

The jobs run with ``trigger(availableNow=True)``: they process everything
that has arrived, then stop. Run them on a schedule, or pass
``available_now=False`` to keep them running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crema.functions.tags import parse_tags
from crema.plans.audience_jobs import FOLLOWER_REPEAT_BUYERS_SQL, FOLLOWING_REPEAT_BUYERS
from crema.operators import profiles as P
from crema.operators.audience import select_audience
from crema.operators.common import bounded_broadcast
from crema.operators.reports import APP_FUNNEL_STAGES, normalized_event_type
from crema.operators.schemas import PROFILE_SCHEMA, SPEND
from crema.sources.sinks import job_folder
from crema.sources.tables import SCHEMAS, load_tables, read_table
from crema.streaming.sources import read_stream


def _run(writer, available_now: bool = True):
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _delete(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this job wrote earlier in the same batch."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


# ---------------------------------------------------------------- event dedup


# Stored events with their folders' columns. Declared, as the first batches may hold no rows.
STORED_EVENTS = T.StructType(
    [*SCHEMAS["app_events"].fields, T.StructField("batch", T.LongType()), T.StructField("arrival_day", T.DateType())]
)


def stream_event_dedup(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Drop repeated deliveries of app events; one row per event id.

    Copies of an event share its arrival time, so each batch is compared with
    the stored events of its own arrival days only, however late they come.
    Every batch has a folder of its own, which a replay overwrites with the
    same events.
    """
    folder = job_folder(spark, "event_dedup", source, out)
    events = read_stream(spark, source, "app_events", max_files_per_trigger=max_files_per_trigger)
    path = f"{folder}/events"

    def apply(batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(F.to_date("recv_time"), F.lit("1970-01-01").cast("date"))
        new = batch.dropDuplicates(["event_id"]).withColumn("arrival_day", day)
        if _exists(spark, path):
            days = [r[0] for r in new.select("arrival_day").distinct().collect()]
            stored = spark.read.schema(STORED_EVENTS).parquet(path).where(F.col("arrival_day").isin(days) & (F.col("batch") != batch_id))
            known = stored.select(F.col("event_id").alias("known_id"))
            new = new.join(known, F.col("event_id").eqNullSafe(F.col("known_id")), "left_anti")
        new.write.mode("overwrite").partitionBy("arrival_day").parquet(f"{path}/batch={batch_id}")

    _run(
        events.writeStream.foreachBatch(apply).option("checkpointLocation", f"{folder}/_checkpoint"),
        available_now,
    )
    if not _exists(spark, path):
        return spark.createDataFrame([], SCHEMAS["app_events"])
    return spark.read.schema(STORED_EVENTS).parquet(path).select(*SCHEMAS["app_events"].fieldNames())


# ---------------------------------------------------------------- daily counts


def stream_daily_counts(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Live sign-ups, orders and GMV per calendar day from the member and order streams.

    Both streams feed one aggregation keyed by day (no watermark: a late row
    still counts). The state holds one row per day. Each batch rewrites the
    small day table from the complete result, which makes replays harmless.
    """
    folder = job_folder(spark, "daily_counts", source, out)
    zero = F.lit(0).cast("bigint")
    members = (
        read_stream(spark, source, "members", max_files_per_trigger=max_files_per_trigger)
        .where(F.col("create_time").isNotNull())
        .select(
            F.to_date("create_time").alias("day"),
            F.lit(1).cast("bigint").alias("r"),
            zero.alias("o"),
            F.lit(None).cast(SPEND).alias("g"),
        )
    )
    orders = (
        read_stream(spark, source, "member_orders", max_files_per_trigger=max_files_per_trigger)
        .where(F.col("create_time").isNotNull())
        .select(
            F.to_date("create_time").alias("day"),
            zero.alias("r"),
            F.lit(1).cast("bigint").alias("o"),
            F.col("origin_price").cast(SPEND).alias("g"),
        )
    )
    counts = (
        members.unionByName(orders)
        .groupBy("day")
        .agg(
            F.sum("r").alias("registrations"),
            F.sum("o").alias("orders"),
            F.coalesce(F.sum("g"), F.lit(0)).cast(SPEND).alias("gmv"),
        )
    )
    table = f"{folder}/daily_counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    _run(
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{folder}/_checkpoint"),
        available_now,
    )
    return spark.read.parquet(table)


# ---------------------------------------------------------------- daily app funnel


def _stage_bits() -> F.Column:
    t = normalized_event_type()
    expr = None
    for i, s in enumerate(APP_FUNNEL_STAGES):
        expr = F.when(t == s, F.lit(1 << i)) if expr is None else expr.when(t == s, F.lit(1 << i))
    return expr


def funnel_from_bits(state: DataFrame) -> DataFrame:
    """Per day with a stage-1 member: members reaching each stage (all earlier ones too)."""
    n = len(APP_FUNNEL_STAGES)
    counts = state.groupBy("day").agg(
        *[
            F.count_if(F.col("bits").bitwiseAND(F.lit((1 << k) - 1)) == F.lit((1 << k) - 1)).alias(f"c{k}")
            for k in range(1, n + 1)
        ]
    )
    args = []
    for k, s in enumerate(APP_FUNNEL_STAGES, 1):
        args += [F.lit(k), F.lit(s), F.col(f"c{k}")]
    return counts.where(F.col("c1") > 0).select(
        "day", F.stack(F.lit(n), *args).alias("stage_no", "stage", "members")
    )


def stream_event_funnel(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Live daily app funnel: per day, members reaching each stage and all earlier ones.

    State is a table of (day, member, stage bits), partitioned by day. Each
    batch ORs its bits into the days it touches and recomputes those days'
    funnel rows. OR is idempotent, so a replayed batch changes nothing, and a
    late event simply updates its day.
    """
    folder = job_folder(spark, "event_funnel", source, out)
    state_path, result_path = f"{folder}/state", f"{folder}/funnel"
    events = read_stream(spark, source, "app_events", max_files_per_trigger=max_files_per_trigger)

    def publish(staging: str) -> None:
        staged = spark.read.parquet(staging)
        _overwrite_partitions(staged, state_path, "day")
        _overwrite_partitions(funnel_from_bits(staged), result_path, "day")

    def apply(batch: DataFrame, batch_id: int) -> None:
        staging = f"{folder}/_staging/state-{batch_id}"
        if _exists(spark, f"{staging}/_SUCCESS"):
            # The job stopped while it replaced folders, some of which may be gone.
            return publish(staging)
        bits = (
            batch.where(F.col("member_id").isNotNull())
            .select(F.to_date("event_time").alias("day"), "member_id", _stage_bits().alias("bit"))
            .where(F.col("bit").isNotNull())
            .groupBy("day", "member_id")
            .agg(F.bit_or("bit").alias("bits"))
        )
        days = [r["day"] for r in bits.select("day").distinct().collect()]
        if not days:
            return
        merged = bits
        if _exists(spark, state_path):
            old = spark.read.parquet(state_path).where(F.col("day").isin(days))
            merged = old.select("day", "member_id", "bits").unionByName(bits)
        merged = merged.groupBy("day", "member_id").agg(F.bit_or("bits").alias("bits"))
        merged.write.mode("overwrite").parquet(staging)
        publish(staging)
        _delete(spark, f"{staging}/_SUCCESS")
        _delete(spark, staging)

    _run(
        events.writeStream.foreachBatch(apply).option("checkpointLocation", f"{folder}/_checkpoint"),
        available_now,
    )
    if not _exists(spark, result_path):
        return spark.createDataFrame([], "day date, stage_no int, stage string, members bigint")
    return spark.read.parquet(result_path).select(
        "day", F.col("stage_no").cast("int"), "stage", F.col("members").cast("bigint")
    )


# ---------------------------------------------------------------- audience events


def stream_audience_events(
    spark: SparkSession,
    source: str,
    tags=None,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Follow the app events of an audience as they arrive.

    The audience is selected once, at the first start, and stored; restarts
    reuse it, so the followed set does not change under a running job. Events
    are matched with a stream-static semi join (the audience is broadcast
    after a size check).
    """
    tags = parse_tags(FOLLOWING_REPEAT_BUYERS if tags is None else tags)
    request = repr(tags)
    folder = job_folder(spark, "audience_events", source, out, request)
    audience_path, request_path = f"{folder}/audience", f"{folder}/request"
    if not _exists(spark, f"{request_path}/_SUCCESS"):
        spark.createDataFrame([(request,)], "request string").write.mode("overwrite").parquet(request_path)
    elif spark.read.parquet(request_path).first()[0] != request:
        raise ValueError(f"{folder} follows the audience of other tags")
    if not _exists(spark, f"{audience_path}/_SUCCESS"):
        profiles = P.build_profiles(load_tables(spark, source))
        select_audience(profiles, tags).select("member_id").write.mode("overwrite").parquet(
            audience_path
        )
    ids = bounded_broadcast(spark.read.parquet(audience_path))
    events = (
        read_stream(spark, source, "app_events", max_files_per_trigger=max_files_per_trigger)
        .where(F.col("member_id").isNotNull())
        .join(ids, "member_id", "left_semi")
        .select("event_id", "member_id", "event_time", "event_type")
    )
    _run(
        events.writeStream.format("parquet")
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .option("path", f"{folder}/events")
        .outputMode("append"),
        available_now,
    )
    return spark.read.schema(
        "event_id bigint, member_id bigint, event_time timestamp_ntz, event_type string"
    ).parquet(f"{folder}/events")


# ---------------------------------------------------------------- profile refresh

# Tables read as streams by the profile refresh; coupons is a fixed dimension.
GROWING_TABLES = ("members", "member_orders", "order_items", "coupon_grants", "deliveries", "feedback")
# Column each landed table is bucketed by: the member, or for order lines the order.
LANDING_KEYS = {
    "members": "id",
    "member_orders": "member_id",
    "order_items": "order_id",
    "coupon_grants": "member_id",
    "deliveries": "member_id",
    "feedback": "member_id",
}
# Members per hash bucket aimed for when a profile refresh first starts; the
# bucket count (a power of two, at most MAX_BUCKETS) is then kept for good.
MEMBERS_PER_BUCKET = 250_000
MAX_BUCKETS = 4096


# Which member each landed order belongs to.
ORDER_INDEX = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("member_id", T.LongType())])


def _bucket(col: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _envelope(df: DataFrame, name: str) -> DataFrame:
    cols = [F.lit(name).alias("table")]
    for t in GROWING_TABLES:
        struct = F.struct(*[F.col(f.name) for f in SCHEMAS[t].fields])
        cols.append((struct if t == name else F.lit(None).cast(SCHEMAS[t])).alias(t))
    return df.select(*cols)


def _layout_buckets(spark: SparkSession, folder: str, source: str, buckets: int | None) -> int:
    """Bucket count of a refresh output: chosen once, from the member count at
    first start (or ``buckets``), and stored next to the output."""
    path = f"{folder}/layout"
    if _exists(spark, f"{path}/_SUCCESS"):
        stored = spark.read.parquet(path).first()["buckets"]
        if buckets is not None and buckets != stored:
            raise ValueError(f"this output uses {stored} buckets; it cannot change to {buckets}")
        return stored
    if buckets is None:
        members = read_table(spark, source, "members").count()
        buckets = 1
        while buckets < MAX_BUCKETS and buckets * MEMBERS_PER_BUCKET < members:
            buckets *= 2
    spark.createDataFrame([(buckets,)], "buckets int").write.mode("overwrite").parquet(path)
    return buckets


def stream_profile_refresh(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Keep the profile table current as member, order, line, grant, delivery and
    feedback rows arrive.

    The six growing tables stream into one query. Each micro-batch

    1. lands its rows in per-table landing folders, partitioned by batch id
       and by hash bucket of the member (order lines: of the order, with an
       order-to-member index bucketed the same way); a replay overwrites its
       own batch folder, so nothing is landed twice;
    2. finds the members it touches (order lines via the order index);
    3. rebuilds those members' profiles from everything landed so far, reading
       only the touched buckets, with the same operators as the batch build;
    4. upserts them: the profile table is partitioned into the same buckets
       and only touched buckets are rewritten, from a staged copy.

    Every step is a deterministic function of the landed rows, so the final
    table equals a batch build over all input, whatever the batch boundaries
    and however often the job stops and restarts. The work of a batch grows
    with the buckets it touches, not with the history. The bucket count is
    fixed when the output is first created: ``buckets``, or a power of two
    giving about ``MEMBERS_PER_BUCKET`` members per bucket.
    """
    folder = job_folder(spark, "profile_refresh", source, out)
    buckets = _layout_buckets(spark, folder, source, buckets)
    landing, table = f"{folder}/landing", f"{folder}/profiles"
    coupons = read_table(spark, source, "coupons")
    streams = [
        _envelope(read_stream(spark, source, t, max_files_per_trigger=max_files_per_trigger), t)
        for t in GROWING_TABLES
    ]
    unioned = streams[0]
    for s in streams[1:]:
        unioned = unioned.unionByName(s)

    def landed(name: str, wanted: list[int], cols: list[str] | None = None) -> DataFrame:
        schema = SCHEMAS.get(name, ORDER_INDEX)
        path = f"{landing}/{name}"
        if not wanted or not _exists(spark, path):
            return spark.createDataFrame([], schema).select(*(cols or schema.names))
        # A table may have landed no rows yet, so its schema cannot come from its files.
        stored = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])
        return spark.read.schema(stored).parquet(path).where(F.col("bucket").isin(wanted)).select(*(cols or schema.names))

    def bucket_list(df: DataFrame, key: str) -> list[int]:
        return [r[0] for r in df.select(_bucket(key, buckets)).distinct().collect()]

    def apply(batch: DataFrame, batch_id: int) -> None:
        profiles_path = f"{folder}/_staging/profiles-{batch_id}"
        if _exists(spark, f"{profiles_path}/_SUCCESS"):
            # The job stopped while it replaced buckets, some of which may be gone.
            return _overwrite_partitions(spark.read.parquet(profiles_path), table, "bucket")
        batch = batch.persist()
        staged = []
        try:
            for t in GROWING_TABLES:
                rows = batch.where(F.col("table") == t).select(f"{t}.*")
                (
                    rows.withColumn("bucket", _bucket(LANDING_KEYS[t], buckets))
                    .write.mode("overwrite")
                    .partitionBy("bucket")
                    .parquet(f"{landing}/{t}/batch_id={batch_id}")
                )
            orders_in_batch = batch.where(F.col("table") == "member_orders").select("member_orders.*")
            (
                orders_in_batch.select("order_id", "member_id")
                .withColumn("bucket", _bucket("order_id", buckets))
                .write.mode("overwrite")
                .partitionBy("bucket")
                .parquet(f"{landing}/order_index/batch_id={batch_id}")
            )
            item_orders = batch.where(F.col("table") == "order_items").select(
                F.col("order_items.order_id").alias("order_id")
            )
            via_lines = (
                landed("order_index", bucket_list(item_orders, "order_id"), ["order_id", "member_id"])
                .join(item_orders, "order_id", "left_semi")
                .select("member_id")
            )
            touched = via_lines.unionByName(
                batch.where(F.col("table") == "members").select(F.col("members.id").alias("member_id"))
            )
            for t in ("member_orders", "coupon_grants", "deliveries", "feedback"):
                touched = touched.unionByName(
                    batch.where(F.col("table") == t).select(F.col(f"{t}.member_id").alias("member_id"))
                )
            touched_path = f"{folder}/_staging/touched-{batch_id}"
            staged.append(touched_path)
            touched.where(F.col("member_id").isNotNull()).distinct().write.mode("overwrite").parquet(
                touched_path
            )
            touched = bounded_broadcast(spark.read.parquet(touched_path))
            member_buckets = bucket_list(touched, "member_id")

            def only_touched(name: str) -> DataFrame:
                key = LANDING_KEYS[name]
                return landed(name, member_buckets).join(
                    touched.withColumnRenamed("member_id", key), key, "left_semi"
                )

            restricted = {t: only_touched(t) for t in ("members", "member_orders", "coupon_grants", "deliveries", "feedback")}
            restricted["coupons"] = coupons
            order_ids = restricted["member_orders"].select("order_id")
            restricted["order_items"] = landed("order_items", bucket_list(order_ids, "order_id")).join(
                order_ids, "order_id", "left_semi"
            )
            rebuilt = P.build_profiles(restricted).withColumn("bucket", _bucket("member_id", buckets))
            merged = rebuilt
            if _exists(spark, table):
                kept = (
                    spark.read.parquet(table)
                    .where(F.col("bucket").isin(member_buckets))
                    .join(touched, "member_id", "left_anti")
                )
                merged = kept.select(*rebuilt.columns).unionByName(rebuilt)
            staged.append(profiles_path)
            merged.write.mode("overwrite").partitionBy("bucket").parquet(profiles_path)
            _overwrite_partitions(spark.read.parquet(profiles_path), table, "bucket")
            _delete(spark, f"{profiles_path}/_SUCCESS")
            for path in staged:
                _delete(spark, path)
        finally:
            batch.unpersist()

    _run(
        unioned.writeStream.foreachBatch(apply).option("checkpointLocation", f"{folder}/_checkpoint"),
        available_now,
    )
    if not _exists(spark, table):
        return spark.createDataFrame([], PROFILE_SCHEMA)
    return spark.read.parquet(table).select(
        *[F.col(f.name).cast(f.dataType) for f in PROFILE_SCHEMA.fields]
    )


# ------------------------------------------------------------------ reference SQL
# What each stream's output holds once all input has arrived.

STREAM_EVENT_DEDUP_SQL = "SELECT DISTINCT * FROM app_events"

STREAM_DAILY_COUNTS_SQL = """
SELECT day, CAST(sum(r) AS BIGINT) AS registrations, CAST(sum(o) AS BIGINT) AS orders,
       CAST(coalesce(sum(g), 0) AS DECIMAL(28,2)) AS gmv
FROM (SELECT CAST(create_time AS DATE) AS day, 1 AS r, 0 AS o, NULL AS g
      FROM members WHERE create_time IS NOT NULL
      UNION ALL
      SELECT CAST(create_time AS DATE), 0, 1, origin_price FROM member_orders WHERE create_time IS NOT NULL)
GROUP BY day
"""

STREAM_EVENT_FUNNEL_SQL = """
WITH e AS (SELECT CAST(event_time AS DATE) AS day, member_id, lower(trim(event_type)) AS t
           FROM app_events WHERE member_id IS NOT NULL),
f AS (SELECT day, member_id, bool_or(t = 'impression') AS f1, bool_or(t = 'click') AS f2,
             bool_or(t = 'add_cart') AS f3, bool_or(t = 'order') AS f4, bool_or(t = 'recharge') AS f5
      FROM e GROUP BY day, member_id),
c AS (SELECT day, count(*) FILTER (WHERE f1) AS c1, count(*) FILTER (WHERE f1 AND f2) AS c2,
             count(*) FILTER (WHERE f1 AND f2 AND f3) AS c3,
             count(*) FILTER (WHERE f1 AND f2 AND f3 AND f4) AS c4,
             count(*) FILTER (WHERE f1 AND f2 AND f3 AND f4 AND f5) AS c5
      FROM f GROUP BY day)
SELECT day, 1 AS stage_no, 'impression' AS stage, c1 AS members FROM c WHERE c1 > 0
UNION ALL SELECT day, 2, 'click', c2 FROM c WHERE c1 > 0
UNION ALL SELECT day, 3, 'add_cart', c3 FROM c WHERE c1 > 0
UNION ALL SELECT day, 4, 'order', c4 FROM c WHERE c1 > 0
UNION ALL SELECT day, 5, 'recharge', c5 FROM c WHERE c1 > 0
"""

STREAM_AUDIENCE_EVENTS_SQL = f"""
SELECT event_id, member_id, event_time, event_type FROM app_events
WHERE member_id IN (SELECT member_id FROM ({FOLLOWER_REPEAT_BUYERS_SQL}))
"""

"""Deliveries tied to the orders they served."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crema.operators.common import seconds_between

# Orders of these states never reach a courier: pending and cancelled.
NEVER_DELIVERED = (1, 3)


def latest_before(
    rows: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str, found: Column, name: str
) -> DataFrame:
    """``rows`` with the latest event of the same ``key`` at or before each row's time, as column ``name``.

    ``found`` is what to keep of an event: a struct that starts with its time
    and breaks ties by what follows. Rows without such an event get NULL.

    Rows and events are sorted together by key and day, never a whole key at
    once, and each day starts from the last event of the days before it. A key
    with a large share of all rows is thus spread over as many tasks as it has
    days.
    """
    day = lambda at: F.to_date(at).alias("_day")
    columns = [F.col(c) for c in rows.columns]
    both = rows.select(F.col(key).alias("_key"), day(row_time), F.col(row_time).alias("_at"), F.struct(*columns).alias("_row")).unionByName(
        events.select(F.col(key).alias("_key"), day(event_time), F.col(event_time).alias("_at"), found.alias("_event")),
        allowMissingColumns=True,
    )
    # An event of the same moment comes before the row, and the greatest event last.
    in_day = (
        Window.partitionBy("_key", "_day")
        .orderBy("_at", F.col("_row").isNotNull(), "_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    days_before = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        both.groupBy("_key", "_day")
        .agg(F.max("_event").alias("_last"))
        .select("_key", "_day", F.max("_last").over(days_before).alias("_carried"))
        .where(F.col("_carried").isNotNull())
    )
    return (
        both.withColumn("_seen", F.last("_event", ignorenulls=True).over(in_day))
        .where(F.col("_row").isNotNull())
        .join(carried, ["_key", "_day"], "left")
        .select("_row.*", F.coalesce("_seen", "_carried").alias(name))
    )


def delivery_order_times(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Per picked-up delivery: the member's latest order before the pick-up, and the wait until arrival.

    Deliveries carry no order id, so time decides. Pending and cancelled orders
    do not count; of orders made at the same moment the greatest id does.
    Repeated rows are one delivery, and a delivery without an order stays.
    """
    picked = deliveries.where(F.col("pick_time").isNotNull()).select("member_id", "pick_time", "arrive_time").distinct()
    served = orders.where(
        F.col("create_time").isNotNull()
        & (F.col("order_status").isNull() | ~F.col("order_status").isin(*NEVER_DELIVERED))
    )
    order = F.struct(F.col("create_time").alias("ordered_at"), "order_id")
    matched = latest_before(picked, served, "member_id", "pick_time", "create_time", order, "order")
    return matched.select(
        "member_id",
        "pick_time",
        "arrive_time",
        "order.order_id",
        "order.ordered_at",
        seconds_between(F.col("order.ordered_at"), F.col("arrive_time")).alias("wait_seconds"),
    )


def deliveries_under_way(deliveries: DataFrame) -> DataFrame:
    """Per clock hour: deliveries picked up, the most under way at one moment, and how many were under way on average.

    A delivery is under way from its pick-up up to, but not at, its arrival.
    Repeated rows are one delivery; those without a positive duration are left out.
    Hours without any have no row.

    Each delivery is cut at full hours. Starts and ends are then added up per
    moment before they are put in order, hour by hour.
    """
    hour_of = lambda at: F.date_trunc("hour", F.col(at)).cast("timestamp_ntz")
    second_of_hour = lambda at: F.minute(at) * 60 + F.date_part(F.lit("SECOND"), F.col(at))
    parts = (
        deliveries.where(F.col("arrive_time") > F.col("pick_time"))
        .select("member_id", "pick_time", "arrive_time")
        .distinct()
        .withColumn("hour", F.explode(F.sequence(hour_of("pick_time"), hour_of("arrive_time"), F.expr("INTERVAL 1 HOUR"))))
        .select(
            "hour",
            (F.col("hour") == hour_of("pick_time")).alias("picked"),
            F.when(F.col("hour") == hour_of("pick_time"), second_of_hour("pick_time")).otherwise(0).alias("begin"),
            F.when(F.col("hour") == hour_of("arrive_time"), second_of_hour("arrive_time")).otherwise(3600).alias("end"),
        )
        .where(F.col("end") > F.col("begin"))
    )
    step = lambda at, change, picked: F.struct(F.col(at).alias("at"), F.lit(change).alias("change"), picked.alias("picked"))
    steps = F.array(step("begin", 1, F.col("picked").cast("int")), step("end", -1, F.lit(0)))
    in_order = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        parts.select("hour", F.explode(steps).alias("s"))
        .groupBy("hour", "s.at")
        .agg(F.sum("s.change").alias("change"), F.sum("s.picked").alias("picked"))
        .withColumn("under_way", F.sum("change").over(in_order))
        .groupBy("hour")
        .agg(
            F.sum("picked").alias("picked"),
            F.max("under_way").alias("peak"),
            # Every start takes its second off the sum and every end adds its own.
            (-F.sum(F.col("change") * F.col("at")).cast("double") / 3600).alias("average"),
        )
    )

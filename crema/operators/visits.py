"""Visits: the app event log cut at pauses, and how far each visit got."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crema.operators.reports import APP_FUNNEL_STAGES, normalized_event_type

VISIT_GAP = dt.timedelta(minutes=30)


def _advanced(reached: Column, stages_now: Column, n: int) -> Column:
    """The stage reached after a moment whose events have the stages of the bit set ``stages_now``."""
    for stage in range(1, n + 1):
        step = (reached == stage - 1) & (F.getbit(stages_now, F.lit(stage - 1)) == 1)
        reached = F.when(step, F.lit(stage)).otherwise(reached)
    return reached


def app_visits(events: DataFrame, gap: dt.timedelta = VISIT_GAP, stages=APP_FUNNEL_STAGES) -> DataFrame:
    """One row per visit: member, first and last event time, events, and the funnel stage reached.

    A visit ends where a member pauses for more than ``gap``. It has reached
    stage k if events of stages 1 to k can be picked from it in order of time;
    events of the same moment may be taken in any order. Anonymous events are
    left out and copies of an event count once.

    An account may hold a large share of all events and never pause, so no
    visit is gathered whole. Events are first cut into pieces within each hour.
    A piece is summed up by the stage it leads to from every stage a visit may
    have reached before it. Pieces are then joined to visits.
    """
    n = len(stages)
    kind = normalized_event_type()
    stage_bit = F.coalesce(
        *[F.when(kind == s, F.lit(1 << i)) for i, s in enumerate(stages)], F.lit(0)
    )
    hour = F.date_trunc("hour", F.col("event_time")).cast("timestamp_ntz")
    moments = (
        events.where(F.col("member_id").isNotNull())
        .select("member_id", "event_time", "event_id", stage_bit.alias("bit"))
        .withColumn("hour", hour)
        .groupBy("member_id", "hour", "event_time")
        .agg(F.count_distinct("event_id").alias("events"), F.bit_or("bit").alias("bits"))
    )
    pause = F.lit(gap)
    in_hour = Window.partitionBy("member_id", "hour").orderBy("event_time")
    after_pause = F.col("event_time") > F.lag("event_time").over(in_hour) + pause
    starting = F.array(*[F.lit(k) for k in range(n + 1)])
    leads_to = F.aggregate(
        F.array_sort(F.collect_list(F.struct("event_time", "bits"))),
        starting,
        lambda reached, moment: F.transform(reached, lambda k: _advanced(k, moment["bits"], n)),
    )
    pieces = (
        moments.withColumn("cut", F.coalesce(after_pause, F.lit(False)).cast("int"))
        .withColumn("piece", F.sum("cut").over(in_hour))
        .groupBy("member_id", "hour", "piece")
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.sum("events").alias("events"),
            leads_to.alias("leads_to"),
        )
    )
    in_order = Window.partitionBy("member_id").orderBy("first")
    new_visit = F.coalesce(F.col("first") > F.lag("last").over(in_order) + pause, F.lit(True))
    reached = F.aggregate(
        F.array_sort(F.collect_list(F.struct("first", "leads_to"))),
        F.lit(0),
        lambda k, piece: F.element_at(piece["leads_to"], k + 1),
    )
    return (
        pieces.withColumn("new_visit", new_visit.cast("int"))
        .withColumn("visit", F.sum("new_visit").over(in_order))
        .groupBy("member_id", "visit")
        .agg(
            F.min("first").alias("visit_start"),
            F.max("last").alias("visit_end"),
            F.sum("events").alias("events"),
            reached.alias("stage_reached"),
        )
        .drop("visit")
    )

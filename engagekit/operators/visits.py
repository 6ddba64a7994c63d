"""Visits: runs of a user's events without a long pause."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import epoch_micros

SECOND = 1_000_000


def user_visits(events: DataFrame, as_of: date, idle_minutes: int = 30, slot: str | None = None) -> DataFrame:
    """One row per visit: a visit ends when its user does nothing for more than `idle_minutes`.

    Events are ordered by time, then session id.  All events of a user within one slot of
    `idle_minutes` belong together, so each slot is aggregated first, and only slots are put in
    order.  Their number per user is bounded by the time span, however busy an account is.
    `slot` names a column that already numbers the slots of `idle_minutes`.
    """
    idle = idle_minutes * 60 * SECOND
    number = F.col(slot) if slot else F.floor(epoch_micros("created_at") / F.lit(idle))
    slots = (events.where(F.col("user_id").isNotNull() & (F.col("activity_date") <= F.lit(as_of)))
             .select("user_id", number.alias("slot"), "event_id", "number_of_documents",
                     F.struct("created_at", "session_id", "event_id").alias("here"))
             .groupBy("user_id", "slot")
             .agg(F.min("here").alias("first"), F.max("here").alias("last"), F.count("*").alias("events"),
                  F.collect_set("event_id").alias("kinds"), F.sum("number_of_documents").alias("documents"))
             # Session ids only order events of the same moment, which is over within a slot.
             .withColumns({c: F.struct(F.col(f"{c}.created_at"), F.col(f"{c}.event_id")) for c in ("first", "last")}))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = epoch_micros("first.created_at") - epoch_micros(F.lag("last.created_at").over(in_order))
    visits = (slots.withColumn("starts", F.coalesce(pause > idle, F.lit(True)).cast("long"))
              .withColumn("visit", F.sum("starts").over(in_order))
              .groupBy("user_id", "visit")
              .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("kinds")))).cast("long").alias("event_kinds"),
                   F.coalesce(F.sum("documents"), F.lit(0)).alias("documents")))
    before = epoch_micros(F.lag("last.created_at").over(Window.partitionBy("user_id").orderBy("visit")))
    started, ended = epoch_micros("first.created_at"), epoch_micros("last.created_at")
    return visits.select(
        "user_id", F.col("first.created_at").alias("started_at"), F.col("last.created_at").alias("ended_at"),
        ((ended - started) / F.lit(float(SECOND))).alias("duration_seconds"),
        "events", "event_kinds", "documents",
        F.col("first.event_id").alias("first_event_id"), F.col("last.event_id").alias("last_event_id"),
        ((started - before) / F.lit(float(SECOND))).alias("idle_seconds"))

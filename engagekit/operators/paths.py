"""What users do next: steps between features, and features that come before power use."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import epoch_micros
from engagekit.operators.ranking import exact_median_by_ranges

SECOND = 1_000_000


def feature_steps(events: DataFrame, as_of: date, minute: str | None = None) -> DataFrame:
    """Each event of a user's day with the one after it: user_id, from_event_id, to_event_id, wait (microseconds).

    Events are ordered by time, then session id.  Within a minute a window
    finds the next event; between minutes, a second one over the minutes'
    first and last events does, so a heavy account's day isn't sorted in one task.
    `minute` names a column that already numbers the minutes.
    """
    at = epoch_micros("created_at")
    rows = (events.where(F.col("user_id").isNotNull() & (F.col("activity_date") <= F.lit(as_of)))
            .select("user_id", "activity_date", (F.col(minute) if minute else F.floor(at / F.lit(60 * SECOND))).alias("minute"),
                    F.struct(at.alias("at"), "session_id", "event_id").alias("here")))
    in_minute = Window.partitionBy("user_id", "activity_date", "minute").orderBy("here")
    placed = rows.select("*", F.lead("here").over(in_minute).alias("next"), F.lag("here").over(in_minute).alias("prior"))
    # A minute's edge events carry on to the next minute; the others already know their successor.
    edges = (placed.where("next is null or prior is null").groupBy("user_id", "activity_date", "minute")
             .agg(F.min("here").alias("first"), F.max("here").alias("here"))
             # Session ids only order events of the same moment, which is over within a minute.
             .withColumns({c: F.struct(F.col(f"{c}.at"), F.col(f"{c}.event_id")) for c in ("first", "here")}))
    by_minute = Window.partitionBy("user_id", "activity_date").orderBy("minute")
    between = edges.select("user_id", "here", F.lead("first").over(by_minute).alias("next"))
    step = ["user_id", F.col("here.event_id").alias("from_event_id"), F.col("next.event_id").alias("to_event_id"),
            (F.col("next.at") - F.col("here.at")).alias("wait")]
    return placed.where("next is not null").select(*step).union(between.where("next is not null").select(*step))


def feature_paths(steps: DataFrame) -> DataFrame:
    """Per pair of features: steps, users, share of the steps from the first one, and median seconds.

    `steps` is read several times, so pass a written table.
    """
    pair = ["from_event_id", "to_event_id"]
    counts = (steps.groupBy(*pair, "user_id").agg(F.count("*").alias("n"))
              .groupBy(*pair).agg(F.sum("n").alias("steps"), F.count("*").alias("users")))
    median = exact_median_by_ranges(steps, pair, "wait")
    leaving = F.sum("steps").over(Window.partitionBy("from_event_id"))
    return (counts.join(median, pair)
            .select(*pair, "steps", "users", (F.col("steps") / leaving).alias("share"),
                    (F.col("median") / F.lit(float(SECOND))).alias("median_seconds")))


def power_user_drivers(user_months: DataFrame, events: DataFrame, as_of: date) -> DataFrame:
    """How much likelier users of each feature are to become power users in the next month.

    `user_months` has user_id, activity_month, total_queries and is_power_user.
    Counted are active months of users who have not been power users yet, from
    the feature's first month on and with a whole month after them.
    """
    month = F.to_date("activity_month")
    first_power = F.min(F.when(F.col("is_power_user"), month)).over(Window.partitionBy("user_id"))
    base = (user_months.select("user_id", month.alias("month"), "total_queries", first_power.alias("first_power"))
            .where((F.col("total_queries") > 0) & (F.col("month") < F.lit(as_of.replace(day=1)))
                   & (F.col("first_power").isNull() | (F.col("month") < F.col("first_power"))))
            .select("user_id", "month", F.coalesce(F.col("first_power") == F.add_months("month", 1), F.lit(False))
                    .cast("long").alias("converted")))
    uses = (events.where(F.col("activity_date") <= F.lit(as_of))
            .select("event_id", "user_id", F.trunc("activity_date", "month").alias("month")).distinct())
    used = (uses.join(base, ["user_id", "month"]).groupBy("event_id")
            .agg(F.count("*").alias("used"), F.sum("converted").alias("used_converted")))
    per_month = base.groupBy("month").agg(F.count("*").alias("rows"), F.sum("converted").alias("converted"))
    months = F.sequence(F.min("month"), F.lit(as_of.replace(day=1)), F.expr("interval 1 month"))
    every = (uses.groupBy("event_id").agg(months.alias("months"))
             .select("event_id", F.explode("months").alias("month")).join(per_month, "month", "left")
             .groupBy("event_id").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
                                      F.coalesce(F.sum("converted"), F.lit(0)).alias("converted")))
    counts = (every.join(used, "event_id", "left").na.fill(0, ["used", "used_converted"])
              .select("event_id", "used", "used_converted", (F.col("rows") - F.col("used")).alias("unused"),
                      (F.col("converted") - F.col("used_converted")).alias("unused_converted")))
    lift = F.try_divide(F.try_divide("used_converted", "used"), F.try_divide("unused_converted", "unused"))
    return counts.select("*", lift.alias("lift"))

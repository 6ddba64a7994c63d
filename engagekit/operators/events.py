"""Event-level reports: daily summaries per event kind and activity counts.

The raw event table is the only large input, so every operator here
aggregates it first (with map-side partial aggregation) and only then
joins, windows or fills gaps on the much smaller aggregate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import (audit_stamp, day_label, epoch_micros, half_up_ratio,
                                         month_label, surrogate_key)
from engagekit.operators.spines import day_spine
from engagekit.operators.staging import events_until
from engagekit.settings import DEFAULT_SETTINGS, ReportSettings

EVENT_IDENTITY = ["event_id", "event_type", "event_name"]

DAILY_SUMMARY_COLUMNS = [
    "activity_date", "event_type", "event_id", "event_name", "unique_users", "total_users",
    "total_queries", "total_documents_uploaded", "average_feedback_score", "event_launch_date",
    "_unique_key", "_updated_at",
]


def daily_event_activity(events: DataFrame, as_of: date) -> DataFrame:
    """Per event identity and day: distinct users, user rows, rows, documents and feedback totals."""
    e = events_until(events, as_of)
    return (e.groupBy(*EVENT_IDENTITY, "activity_date")
            .agg(F.countDistinct("user_id").alias("unique_users"),
                 F.count("user_id").alias("total_users"),
                 F.count(F.lit(1)).alias("total_queries"),
                 F.sum("number_of_documents").alias("total_documents_uploaded"),
                 F.sum("feedback_score").alias("feedback_sum"),
                 F.count("feedback_score").alias("feedback_count")))


def event_launch_dates(daily: DataFrame) -> DataFrame:
    """Earliest active day of each event identity (NULL parts are part of the identity)."""
    return daily.groupBy(*EVENT_IDENTITY).agg(F.min("activity_date").alias("event_launch_date"))


def daily_event_summary(events: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS,
                        daily: DataFrame | None = None) -> DataFrame:
    """Gap-free daily usage of each event kind from its launch day to as_of.

    The spine (identity x day) comes from the launch dates of the daily
    aggregate.  Identity parts may be NULL, so the gap-filling join is
    NULL-safe.
    """
    daily = daily if daily is not None else daily_event_activity(events, settings.as_of)
    launches = event_launch_dates(daily)
    spine = day_spine(launches, "event_launch_date", settings.as_of, out_col="activity_date")
    return fill_event_days(spine, daily, settings)


def fill_event_days(spine: DataFrame, daily: DataFrame, settings: ReportSettings) -> DataFrame:
    """Published summary rows for spine keys (identity, day, launch), zero-filled from `daily`."""
    d = daily.alias("d")
    s = spine.alias("s")
    cond = None
    for c in EVENT_IDENTITY + ["activity_date"]:
        piece = F.col(f"s.{c}").eqNullSafe(F.col(f"d.{c}"))
        cond = piece if cond is None else cond & piece
    j = s.join(d, cond, "left")
    zero = F.lit(0).cast("long")
    out = j.select(
        F.col("s.activity_date").alias("activity_date"),
        F.col("s.event_type").alias("event_type"),
        F.col("s.event_id").alias("event_id"),
        F.col("s.event_name").alias("event_name"),
        F.coalesce(F.col("d.unique_users"), zero).alias("unique_users"),
        F.coalesce(F.col("d.total_users"), zero).alias("total_users"),
        F.coalesce(F.col("d.total_queries"), zero).alias("total_queries"),
        F.coalesce(F.col("d.total_documents_uploaded"), zero).alias("total_documents_uploaded"),
        F.coalesce(half_up_ratio(F.col("d.feedback_sum"), F.col("d.feedback_count")),
                   F.lit(0).cast("decimal(16,2)")).alias("average_feedback_score"),
        F.col("s.event_launch_date").alias("event_launch_date"),
    )
    return (out.withColumn("_unique_key", surrogate_key("event_id", day_label("activity_date")))
            .withColumn("_updated_at", audit_stamp(settings.run_ts))
            .select(*DAILY_SUMMARY_COLUMNS))


def event_kind_catalog(raw_events: DataFrame, as_of: date) -> DataFrame:
    """Per raw event id: first and last day, rows, and how many names and types it arrives with."""
    e = raw_events.withColumn("d", F.to_date("eventts")).filter(F.col("d") <= F.lit(as_of))
    return (e.groupBy(F.col("eventid").alias("event_id"))
            .agg(F.min("d").alias("launch_date"), F.max("d").alias("last_seen_date"),
                 F.count(F.lit(1)).alias("event_rows"),
                 F.size(F.collect_set("eventname")).cast("long").alias("name_variants"),
                 F.size(F.collect_set("eventtype")).cast("long").alias("type_variants")))


def _user_days(events: DataFrame, as_of: date) -> DataFrame:
    """Distinct (user, day) pairs with their row counts; the skew-safe base for day counts."""
    e = events_until(events, as_of).filter(F.col("user_id").isNotNull())
    return e.groupBy("user_id", "activity_date").agg(F.count(F.lit(1)).alias("rows"))


def monthly_active_days(events: DataFrame, as_of: date) -> DataFrame:
    """Distinct active days and event rows per user and month."""
    ud = _user_days(events, as_of)
    return (ud.groupBy("user_id", month_label("activity_date").alias("activity_month"))
            .agg(F.count(F.lit(1)).alias("active_days"), F.sum("rows").cast("long").alias("event_rows")))


def activity_streaks(events: DataFrame, as_of: date) -> DataFrame:
    """Longest run of consecutive active days per user and month (runs cut at month ends).

    Gaps-and-islands on distinct (user, day) rows: a day minus its rank
    within the user-month is constant along a run.  A window partition
    holds at most 31 rows.
    """
    ud = (_user_days(events, as_of)
          .withColumn("activity_month", month_label("activity_date")))
    w = Window.partitionBy("user_id", "activity_month").orderBy("activity_date")
    runs = ud.withColumn("island", F.date_sub("activity_date", F.row_number().over(w)))
    per_run = runs.groupBy("user_id", "activity_month", "island").agg(F.count(F.lit(1)).alias("len"))
    return (per_run.groupBy("user_id", "activity_month")
            .agg(F.max("len").cast("long").alias("longest_streak"),
                 F.sum("len").cast("long").alias("active_days")))


def dau_mau(events: DataFrame, as_of: date) -> DataFrame:
    """Daily active users beside the same calendar month's active users, and their ratio."""
    ud = _user_days(events, as_of).select("user_id", "activity_date")
    dau = ud.groupBy("activity_date").agg(F.count(F.lit(1)).alias("dau"))
    mau = (ud.select("user_id", F.trunc("activity_date", "month").alias("m")).distinct()
           .groupBy("m").agg(F.count(F.lit(1)).alias("mau")))
    return (dau.join(mau, F.trunc(dau["activity_date"], "month") == mau["m"], "inner")
            .select("activity_date", F.col("dau").cast("long"), F.col("mau").cast("long"),
                    (F.col("dau") / F.col("mau")).cast("double").alias("stickiness")))


def partial_months(events: DataFrame, as_of: date) -> DataFrame:
    """Months from the first event month to as_of's month, flagged when their data is incomplete."""
    e = events_until(events, as_of)
    per_month = e.groupBy(F.trunc("activity_date", "month").alias("m")).agg(
        F.count(F.lit(1)).alias("event_rows"), F.max("activity_date").alias("newest"))
    bounds = per_month.agg(F.min("m").alias("first"), F.max("newest").alias("newest_event_date"))
    spine = bounds.select("newest_event_date", F.explode(
        F.sequence("first", F.lit(as_of.replace(day=1)), F.expr("INTERVAL 1 MONTH"))).alias("m"))
    j = spine.join(per_month.select("m", "event_rows"), "m", "left")
    month_end = F.last_day("m")
    return j.select(
        month_label("m").alias("activity_month"),
        F.coalesce("event_rows", F.lit(0)).cast("long").alias("event_rows"),
        "newest_event_date",
        month_end.alias("month_end"),
        ((month_end > F.lit(as_of)) | (month_end > F.col("newest_event_date"))).alias("is_partial"))


def late_arrivals_by_month(raw_events: DataFrame, late_after_hours: int = 24,
                           close_after_days: int = 2) -> DataFrame:
    """Late and after-close deliveries per month of the event time.

    A month closes at 00:00 of its last day plus `close_after_days` + 1
    (the third day of the next month by default).
    """
    delay_s = epoch_micros("ingestedat") - epoch_micros("eventts")
    closes = F.date_add(F.last_day(F.to_date("eventts")), close_after_days + 1).cast("timestamp_ntz")
    return (raw_events.groupBy(month_label("eventts").alias("activity_month"))
            .agg(F.count(F.lit(1)).alias("event_rows"),
                 F.count_if(delay_s > F.lit(late_after_hours * 3600 * 1_000_000)).alias("late_rows"),
                 F.count_if(F.col("ingestedat") > closes).alias("after_close_rows"),
                 (F.max(delay_s) / F.lit(3600.0 * 1_000_000)).alias("max_delay_hours")))


def feedback_trend_by_event_kind(events: DataFrame, as_of: date) -> DataFrame:
    """Monthly event-weighted mean feedback per event id, with its direction against last month.

    Months run gap-free from each id's first month to as_of's month.  A
    month without feedback has a NULL mean and a NULL direction, and so
    does the month after it.  Directions compare the exact ratios by
    cross-multiplying integer sums and counts.
    """
    e = events_until(events, as_of)
    monthly = (e.groupBy("event_id", F.trunc("activity_date", "month").alias("month"))
               .agg(F.count("feedback_score").alias("feedback_rows"),
                    F.sum("feedback_score").alias("_fb_sum")))
    first = monthly.groupBy("event_id").agg(F.min("month").alias("_first"))
    spine = first.select("event_id", F.explode(F.sequence(
        "_first", F.lit(as_of.replace(day=1)), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    j = spine.join(monthly, ["event_id", "month"], "left").select(
        "event_id", "month", F.coalesce("feedback_rows", F.lit(0)).cast("long").alias("feedback_rows"),
        F.coalesce("_fb_sum", F.lit(0)).cast("long").alias("_fb_sum"))
    w = Window.partitionBy("event_id").orderBy("month")
    j = j.withColumn("_p_rows", F.lag("feedback_rows").over(w)).withColumn("_p_sum", F.lag("_fb_sum").over(w))
    known = (F.col("feedback_rows") > 0) & (F.col("_p_rows") > 0)
    cur = F.col("_fb_sum").cast("decimal(38,0)") * F.col("_p_rows").cast("decimal(38,0)")
    pri = F.col("_p_sum").cast("decimal(38,0)") * F.col("feedback_rows").cast("decimal(38,0)")
    direction = F.when(known & (cur > pri), "upward").when(known & (cur < pri), "downward") \
        .when(known & (cur == pri), "flat")
    mean = F.when(F.col("feedback_rows") > 0, F.col("_fb_sum") / F.col("feedback_rows")).cast("double")
    prior = F.when(F.col("_p_rows") > 0, F.col("_p_sum") / F.col("_p_rows")).cast("double")
    return j.select("event_id", month_label("month").alias("activity_month"), "feedback_rows",
                    mean.alias("mean_feedback"), prior.alias("prior_mean_feedback"),
                    direction.alias("feedback_trend"))

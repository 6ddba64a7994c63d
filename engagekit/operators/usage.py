"""Attribution of events to users and firms, and per-user usage reports.

Joins between the event table and the user directory happen only after
events are reduced to per-(user, month, ...) counts.  The reduction uses
map-side partial aggregation, so a user that delivers a large share of
all events (an integration account) contributes one row per month to the
join instead of millions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import month_label
from engagekit.operators.engagement import power_user_flag
from engagekit.operators.staging import events_until, is_eligible_user

PRODUCT_AREAS = ["assistant", "vault", "workflow"]


def _user_month_counts(events: DataFrame, as_of: date, *extra: str) -> DataFrame:
    e = events_until(events, as_of)
    return (e.groupBy("user_id", month_label("activity_date").alias("activity_month"), *extra)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("feedback_score").alias("feedback_rows"),
                 F.sum("feedback_score").alias("feedback_sum")))


def firm_feature_mix(events: DataFrame, users: DataFrame, as_of: date) -> DataFrame:
    """Share of each firm's monthly events by product area."""
    e = events.filter(F.col("event_type").isin(*PRODUCT_AREAS))
    c = _user_month_counts(e, as_of, "event_type")
    u = users.filter(F.col("firm_id").isNotNull()).select("user_id", "firm_id")
    g = (c.join(u, "user_id", "inner")
         .groupBy("firm_id", "activity_month", "event_type")
         .agg(F.sum("rows").cast("long").alias("event_rows")))
    w = Window.partitionBy("firm_id", "activity_month")
    return g.withColumn("share", (F.col("event_rows") / F.sum("event_rows").over(w)).cast("double"))


def feedback_coverage(events: DataFrame, users: DataFrame, as_of: date,
                      min_count: int = 10) -> DataFrame:
    """Feedback response rate and event-weighted mean score per firm and month."""
    c = _user_month_counts(events, as_of)
    u = users.filter(F.col("firm_id").isNotNull()).select("user_id", "firm_id")
    g = (c.join(u, "user_id", "inner")
         .groupBy("firm_id", "activity_month")
         .agg(F.sum("rows").cast("long").alias("event_rows"),
              F.sum("feedback_rows").cast("long").alias("feedback_rows"),
              F.sum("feedback_sum").alias("_fb_sum")))
    reported = F.col("feedback_rows") >= min_count
    return g.select(
        "firm_id", "activity_month", "event_rows", "feedback_rows",
        (F.col("feedback_rows") / F.col("event_rows")).cast("double").alias("response_rate"),
        F.when(reported, F.col("_fb_sum") / F.col("feedback_rows")).cast("double").alias("mean_score"),
        reported.alias("is_reported"))


def orphan_users(users_raw: DataFrame, firms_raw: DataFrame) -> DataFrame:
    """Users whose non-NULL firm reference matches no CRM account exactly."""
    u = users_raw.filter(F.col("firmid").isNotNull())
    f = firms_raw.select(F.col("id__c").alias("firmid"))
    return (u.join(f, "firmid", "left_anti")
            .select(F.col("id").alias("user_id"), F.col("firmid").alias("firm_id")))


def orphan_events(events_raw: DataFrame, users_raw: DataFrame) -> DataFrame:
    """Per unknown non-NULL user id: its event rows and first and last event dates."""
    per_user = (events_raw.filter(F.col("userid").isNotNull())
                .groupBy(F.col("userid").alias("user_id"))
                .agg(F.count(F.lit(1)).alias("event_rows"),
                     F.min(F.to_date("eventts")).alias("first_event_date"),
                     F.max(F.to_date("eventts")).alias("last_event_date")))
    known = users_raw.select(F.col("id").alias("user_id"))
    return per_user.join(known, "user_id", "left_anti")


def unattributed_usage(events: DataFrame, users: DataFrame, firms: DataFrame, as_of: date) -> DataFrame:
    """Event rows per month by the first reason no firm report can attribute them (or 'attributed')."""
    e = events_until(events, as_of)
    per_user = e.groupBy("user_id", month_label("activity_date").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("rows"))
    u = users.select("user_id", "firm_id", is_eligible_user().alias("_eligible"),
                     F.col("activation_date"), F.lit(True).alias("_known_user"))
    f = firms.select("firm_id", F.col("is_active").alias("_firm_active"), F.lit(True).alias("_known_firm"))
    j = per_user.join(u, "user_id", "left").join(f, "firm_id", "left")
    reason = (F.when(F.col("user_id").isNull(), "null_user")
              .when(F.col("_known_user").isNull(), "unknown_user")
              .when(~F.col("_eligible") | F.col("activation_date").isNull(), "ineligible_user")
              .when(F.col("firm_id").isNull(), "null_firm")
              .when(F.col("_known_firm").isNull(), "unknown_firm")
              .when(~F.coalesce(F.col("_firm_active"), F.lit(False)), "inactive_firm")
              .otherwise("attributed"))
    return (j.groupBy("activity_month", reason.alias("reason"))
            .agg(F.sum("rows").cast("long").alias("event_rows")))


def top_users_by_firm_month(engagement: DataFrame, k: int = 10) -> DataFrame:
    """Users ranked within firm and month by queries; ranks up to k (ties at the edge included).

    The rank of each distinct query count comes from per-value counts, so
    a firm with a very large user base is never sorted in one task.
    """
    rows = (engagement.filter((F.col("total_queries") > 0) & F.col("firm_id").isNotNull())
            .select("activity_month", "firm_id", "user_id", "total_queries"))
    grp = ["firm_id", "activity_month"]
    vc = rows.groupBy(*grp, "total_queries").agg(F.count(F.lit(1)).alias("_cnt"))
    w = (Window.partitionBy(*grp).orderBy(F.col("total_queries").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranks = (vc.withColumn("user_rank", (F.sum("_cnt").over(w) - F.col("_cnt") + 1).cast("long"))
             .filter(F.col("user_rank") <= k).drop("_cnt"))
    return (rows.join(ranks, grp + ["total_queries"], "inner")
            .select("activity_month", "firm_id", "user_id", "total_queries", "user_rank"))


def true_recency(engagement_detail: DataFrame, events: DataFrame, as_of: date) -> DataFrame:
    """Days since the user's last activity in this or any earlier month, beside in-month recency.

    Monthly last-active dates (including months before activation) are
    carried forward along each user's months with a running maximum.
    """
    e = events_until(events, as_of).filter(F.col("user_id").isNotNull())
    monthly = e.groupBy("user_id", F.trunc("activity_date", "month").alias("month")).agg(
        F.max("activity_date").alias("_last"))
    spine = engagement_detail.select("user_id", "month", "activity_month", "days_since_last_active",
                                     F.lit(True).alias("_row"))
    both = spine.join(monthly, ["user_id", "month"], "full")
    w = (Window.partitionBy("user_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = both.withColumn("last_active_any", F.max("_last").over(w)).filter(F.col("_row"))
    ref = F.least(F.last_day("month"), F.lit(as_of))
    return carried.select(
        "activity_month", "user_id", "last_active_any",
        F.datediff(ref, F.col("last_active_any")).cast("long").alias("days_since_any_activity"),
        "days_since_last_active")


def power_user_feedback(events: DataFrame, engagement: DataFrame, as_of: date) -> DataFrame:
    """How power users rate each feature, beside everyone else's ratings.

    A rating counts for the side that its user is on in that month.  Scores other than 1 to 5 are
    invalid.  `gap` is negative where power users are less satisfied.
    """
    ratings = (events.where(F.col("feedback_score").between(1, 5) & (F.col("activity_date") <= F.lit(as_of)))
               .groupBy("user_id", month_label("activity_date").alias("activity_month"), "event_id")
               .agg(F.count("*").alias("ratings"), F.sum("feedback_score").alias("scores")))
    sides = engagement.select("user_id", "activity_month", F.coalesce(power_user_flag(), F.lit(False)).alias("power"))
    totals = ratings.join(sides, ["user_id", "activity_month"]).groupBy("event_id").agg(*[
        F.coalesce(F.sum(F.when(side, F.col(c))), F.lit(0)).alias(f"{name}_{c}")
        for name, side in (("power", F.col("power")), ("other", ~F.col("power"))) for c in ("ratings", "scores")])
    power, other = [F.try_divide(F.col(f"{name}_scores"), F.col(f"{name}_ratings")) for name in ("power", "other")]
    return totals.select("event_id", "power_ratings", power.alias("power_mean"),
                         "other_ratings", other.alias("other_mean"), (power - other).alias("gap"))

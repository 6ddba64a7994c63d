"""Monthly user engagement: activity, recency and tier per eligible user and month.

Events are reduced to one row per (user, month) before any join, with
partial aggregation on the map side, so a user that produces a large
share of all events never concentrates raw rows in one task.  The user
spine (user x month) is then left-joined to that activity on both keys.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.functions.columns import (IDLE_RECENCY_DAYS, NEVER_ACTIVE_DATE, audit_stamp,
                                         half_up_ratio, month_label, surrogate_key)
from engagekit.operators.spines import month_spine
from engagekit.operators.staging import eligible_users, events_until
from engagekit.settings import DEFAULT_SETTINGS, ReportSettings

ENGAGEMENT_COLUMNS = [
    "activity_month", "user_id", "firm_id", "total_queries", "last_active_date",
    "unique_query_types", "total_documents_uploaded", "average_feedback_score",
    "feedbacks_submitted", "days_since_last_active", "engagement_level", "_unique_key", "_updated_at",
]

# Tier thresholds: queries, recency in days, distinct event types.
HIGH_MIN_QUERIES, HIGH_MAX_RECENCY, HIGH_TYPES = 100, 5, 3
MEDIUM_QUERIES, MEDIUM_RECENCY, MEDIUM_MIN_TYPES = (50, 99), (6, 15), 2
LOW_MAX_QUERIES, LOW_MIN_RECENCY_EXCL, LOW_MIN_TYPES = 49, 15, 1


def monthly_user_activity(events: DataFrame, as_of: date) -> DataFrame:
    """Per (user_id, month): queries, last active date, types, documents and feedback totals."""
    e = events_until(events, as_of).filter(F.col("user_id").isNotNull())
    per_type = (e.groupBy("user_id", F.trunc("activity_date", "month").alias("month"), "event_type")
                .agg(F.count(F.lit(1)).alias("queries"), F.max("activity_date").alias("last_active_date"),
                     F.sum("number_of_documents").alias("documents"), F.sum("feedback_score").alias("scores"),
                     F.count("feedback_score").alias("feedbacks")))
    return (per_type.groupBy("user_id", "month")
            .agg(F.sum("queries").alias("total_queries"),
                 F.max("last_active_date").alias("last_active_date"),
                 F.count("event_type").alias("unique_query_types"),
                 F.sum("documents").alias("total_documents_uploaded"),
                 F.sum("scores").alias("feedback_sum"),
                 F.sum("feedbacks").alias("feedbacks_submitted")))


def activity_recency(month: Column, last_active: Column, as_of: date) -> Column:
    """Days from the month's last activity to the month end (or as_of in the open month); 999 if idle."""
    ref = F.least(F.last_day(month), F.lit(as_of))
    return F.when(last_active.isNull(), F.lit(IDLE_RECENCY_DAYS)).otherwise(
        F.datediff(ref, last_active)).cast("long")


def engagement_level(queries: Column, recency: Column, types: Column) -> Column:
    """First matching tier: high, medium, low, zero, else na."""
    return (F.when((queries >= HIGH_MIN_QUERIES) & (recency <= HIGH_MAX_RECENCY)
                   & (types == HIGH_TYPES), "high")
            .when(queries.between(*MEDIUM_QUERIES) & recency.between(*MEDIUM_RECENCY)
                  & (types >= MEDIUM_MIN_TYPES), "medium")
            .when((queries <= LOW_MAX_QUERIES) & (recency > LOW_MIN_RECENCY_EXCL)
                  & (types >= LOW_MIN_TYPES), "low")
            .when(queries == 0, "zero")
            .otherwise("na"))


def fill_user_months(spine: DataFrame, activity: DataFrame, as_of: date) -> DataFrame:
    """Left-join activity onto the user-month spine; idle months get zeros and sentinels."""
    j = spine.join(activity, ["user_id", "month"], "left")
    last_active = F.col("last_active_date")
    return j.select(
        "month", "user_id", "firm_id",
        F.coalesce("total_queries", F.lit(0)).cast("long").alias("total_queries"),
        F.coalesce(last_active, F.lit(NEVER_ACTIVE_DATE)).alias("last_active_date"),
        F.coalesce("unique_query_types", F.lit(0)).cast("long").alias("unique_query_types"),
        F.coalesce("total_documents_uploaded", F.lit(0)).cast("long").alias("total_documents_uploaded"),
        F.coalesce("feedback_sum", F.lit(0)).cast("long").alias("feedback_sum"),
        F.coalesce("feedbacks_submitted", F.lit(0)).cast("long").alias("feedbacks_submitted"),
        activity_recency(F.col("month"), last_active, as_of).alias("days_since_last_active"),
    )


def monthly_user_engagement(events: DataFrame, users: DataFrame,
                            settings: ReportSettings = DEFAULT_SETTINGS,
                            detail: bool = False) -> DataFrame:
    """Gap-free monthly engagement of each eligible user.

    `events` and `users` are the staged base tables.  With `detail`, the
    month start (`month`) and the feedback sum (`feedback_sum`, for exact
    firm-level means) are kept beside the published columns.
    """
    eligible = eligible_users(users, settings.as_of).select("user_id", "firm_id", "cohort_month")
    spine = month_spine(eligible, "cohort_month", settings.start, settings.as_of)
    filled = fill_user_months(spine, monthly_user_activity(events, settings.as_of), settings.as_of)
    return finish_engagement(filled, settings, detail)


def finish_engagement(filled: DataFrame, settings: ReportSettings, detail: bool = False) -> DataFrame:
    """Derive the published engagement columns from a filled user-month table."""
    q, r, t = F.col("total_queries"), F.col("days_since_last_active"), F.col("unique_query_types")
    avg = F.coalesce(half_up_ratio("feedback_sum", "feedbacks_submitted"),
                     F.lit(0).cast("decimal(16,2)"))
    out = (filled
           .withColumn("activity_month", month_label("month"))
           .withColumn("average_feedback_score", avg)
           .withColumn("engagement_level", engagement_level(q, r, t))
           .withColumn("_unique_key", surrogate_key("user_id", "activity_month"))
           .withColumn("_updated_at", audit_stamp(settings.run_ts)))
    cols = list(ENGAGEMENT_COLUMNS)
    if detail:
        cols += ["month", "feedback_sum"]
    return out.select(*cols)


def power_user_flag() -> Column:
    """The fixed power-user rule on an engagement row."""
    return ((F.col("total_queries") >= 100) & (F.col("unique_query_types") == 3)
            & (F.col("feedbacks_submitted") > 20) & (F.col("days_since_last_active") <= 5))


POWER_USER_COLUMNS = ["activity_month", "user_id", "firm_id", "total_queries",
                      "unique_query_types", "feedbacks_submitted", "days_since_last_active"]


def power_user_list(engagement: DataFrame) -> DataFrame:
    """User-months that meet the fixed power-user thresholds."""
    return engagement.filter(power_user_flag()).select(*POWER_USER_COLUMNS)


def engagement_level_distribution(engagement: DataFrame) -> DataFrame:
    """Users and queries per month and tier."""
    return (engagement.groupBy("activity_month", "engagement_level")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("total_queries").cast("long").alias("total_queries")))


def engagement_transitions(engagement: DataFrame) -> DataFrame:
    """Counts of users moving from last month's tier to this month's.

    The previous calendar month is matched with an equi-join on
    (user, month - 1) rather than a window, so no user's history has to
    sit in one task.
    """
    cur = engagement.select("user_id", F.to_date(F.concat("activity_month", F.lit("-01"))).alias("m"),
                            "activity_month", F.col("engagement_level").alias("to_level"))
    prev = engagement.select("user_id",
                             F.add_months(F.to_date(F.concat("activity_month", F.lit("-01"))), 1).alias("m"),
                             F.col("engagement_level").alias("from_level"))
    return (cur.join(prev, ["user_id", "m"], "inner")
            .groupBy("activity_month", "from_level", "to_level")
            .agg(F.count(F.lit(1)).alias("users")))


def user_reactivation(engagement_detail: DataFrame, min_idle_months: int = 2) -> DataFrame:
    """Users active again after at least `min_idle_months` idle months, per month and firm.

    A window per user (one row per month since activation) carries the
    last active month forward; a user is reactivated in month m when it
    is active in m, was active before, and the months in between were idle.
    """
    from pyspark.sql import Window
    w = (Window.partitionBy("user_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, -1))
    active = F.col("total_queries") > 0
    prior = engagement_detail.withColumn("_last_active", F.max(F.when(active, F.col("month"))).over(w))
    gap = F.months_between("month", "_last_active") - 1
    back = prior.filter(active & F.col("_last_active").isNotNull() & (gap >= min_idle_months))
    return (back.groupBy("activity_month", "firm_id")
            .agg(F.count(F.lit(1)).alias("reactivated_users"),
                 F.sum("total_queries").cast("long").alias("returning_queries")))

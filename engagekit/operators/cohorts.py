"""Activation cohorts: the model as the project defines it, and true retention.

`user_cohort_analysis` reproduces the cohort model's own arithmetic, in
which cohort size is counted inside each reporting month (so the rate of
a non-empty month is always 1).  `cohort_retention` is the usable curve:
the share of the whole cohort active in each month since activation,
with zero rows for idle months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.columns import (audit_stamp, day_label, half_up_ratio,
                                         null_safe_join_condition, surrogate_key)
from engagekit.operators.spines import month_spine
from engagekit.operators.staging import eligible_users, events_until
from engagekit.settings import DEFAULT_SETTINGS, ReportSettings

COHORT_COLUMNS = ["cohort_month", "reporting_month", "firm_id", "months_since_acquisition",
                  "retained_users", "users_in_cohort", "total_queries", "retention_rate",
                  "_unique_key", "_updated_at"]


def monthly_query_counts(events: DataFrame, as_of) -> DataFrame:
    """Event rows per (user, month)."""
    e = events_until(events, as_of).filter(F.col("user_id").isNotNull())
    return (e.groupBy("user_id", F.trunc("activity_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("queries")))


def _finish(df: DataFrame, settings: ReportSettings) -> DataFrame:
    return (df.withColumn("_unique_key", surrogate_key("cohort_month", "reporting_month", "firm_id"))
            .withColumn("_updated_at", audit_stamp(settings.run_ts))
            .select(*COHORT_COLUMNS))


def user_cohort_analysis(events: DataFrame, users: DataFrame,
                         settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Cohort x reporting month x firm, as the cohort model computes it.

    Each user is paired with its months of activity at or after its
    cohort month; a user with none keeps one row with a NULL month.
    """
    u = eligible_users(users).select("user_id", "firm_id", "cohort_month")
    act = monthly_query_counts(events, settings.as_of)
    a, b = u.alias("u"), act.alias("a")
    paired = a.join(b, (F.col("u.user_id") == F.col("a.user_id"))
                    & (F.col("a.month") >= F.col("u.cohort_month")), "left").select(
        F.col("u.user_id").alias("user_id"), F.col("u.firm_id").alias("firm_id"),
        F.col("u.cohort_month").alias("cohort_month"), F.col("a.month").alias("month"),
        F.col("a.queries").alias("queries"))
    # Rows are unique per (user, month), so plain counts equal distinct user counts.
    g = (paired.groupBy("cohort_month", "month", "firm_id")
         .agg(F.count(F.lit(1)).alias("users_in_cohort"),
              F.count("month").alias("retained_users"),
              F.coalesce(F.sum("queries"), F.lit(0)).alias("total_queries")))
    out = g.select(
        day_label("cohort_month").alias("cohort_month"),
        day_label("month").alias("reporting_month"),
        "firm_id",
        F.months_between("month", "cohort_month").cast("long").alias("months_since_acquisition"),
        F.col("retained_users").cast("long"), F.col("users_in_cohort").cast("long"),
        F.col("total_queries").cast("long"),
        F.coalesce(half_up_ratio("retained_users", "users_in_cohort"),
                   F.lit(0).cast("decimal(16,2)")).alias("retention_rate"))
    return _finish(out, settings)


def cohort_retention(events: DataFrame, users: DataFrame,
                     settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Share of each (cohort, firm) active in each month from activation to as_of."""
    u = eligible_users(users, settings.as_of).select("user_id", "firm_id", "cohort_month")
    sizes = u.groupBy("cohort_month", "firm_id").agg(F.count(F.lit(1)).alias("users_in_cohort"))
    spine = month_spine(sizes, "cohort_month", None, settings.as_of)
    act = monthly_query_counts(events, settings.as_of)
    active = (u.join(act, "user_id", "inner").filter(F.col("month") >= F.col("cohort_month"))
              .groupBy("cohort_month", "firm_id", "month")
              .agg(F.count(F.lit(1)).alias("retained_users"), F.sum("queries").alias("total_queries")))
    s, a = spine.alias("s"), active.alias("a")
    j = s.join(a, null_safe_join_condition(s, a, ["cohort_month", "firm_id", "month"]), "left")
    out = j.select(
        day_label(F.col("s.cohort_month")).alias("cohort_month"),
        day_label(F.col("s.month")).alias("reporting_month"),
        F.col("s.firm_id").alias("firm_id"),
        F.months_between(F.col("s.month"), F.col("s.cohort_month")).cast("long").alias("months_since_acquisition"),
        F.coalesce(F.col("a.retained_users"), F.lit(0)).cast("long").alias("retained_users"),
        F.col("s.users_in_cohort").cast("long").alias("users_in_cohort"),
        F.coalesce(F.col("a.total_queries"), F.lit(0)).cast("long").alias("total_queries"),
        half_up_ratio(F.coalesce(F.col("a.retained_users"), F.lit(0)), F.col("s.users_in_cohort"))
        .alias("retention_rate"))
    return _finish(out, settings)


def cohort_retention_by_segment(retention: DataFrame, firms: DataFrame) -> DataFrame:
    """Cohort retention rolled up from firms to market segment (unknown firms form a NULL segment)."""
    f = firms.select("firm_id", "market_segment")
    j = retention.join(f, "firm_id", "left")
    g = (j.groupBy("cohort_month", "reporting_month", "market_segment")
         .agg(F.sum("users_in_cohort").cast("long").alias("users_in_cohort"),
              F.sum("retained_users").cast("long").alias("retained_users")))
    return g.withColumn("retention_rate",
                        (F.col("retained_users") / F.col("users_in_cohort")).cast("double"))


ADOPTION_AREAS = ["vault", "workflow"]


def feature_adoption_by_cohort(events: DataFrame, users: DataFrame,
                               settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per activation cohort: how many users adopted each product area, and after how many months.

    A user adopts an area with its first event of that type (exact value)
    in or after its cohort month.  Events are reduced to each user's first
    month per area before joining the cohort users.
    """
    u = eligible_users(users, settings.as_of).select("user_id", "cohort_month")
    e = (events_until(events, settings.as_of)
         .filter(F.col("user_id").isNotNull() & F.col("event_type").isin(*ADOPTION_AREAS))
         .groupBy("user_id", "event_type", F.trunc("activity_date", "month").alias("month"))
         .agg(F.count(F.lit(1)).alias("_n")))
    first = (u.join(e, "user_id", "inner").filter(F.col("month") >= F.col("cohort_month"))
             .groupBy("user_id", "event_type")
             .agg(F.min(F.months_between("month", "cohort_month")).alias("_months")))
    per_user = first.groupBy("user_id").agg(
        *[F.min(F.when(F.col("event_type") == a, F.col("_months"))).alias(f"_{a}") for a in ADOPTION_AREAS])
    j = u.join(per_user, "user_id", "left")
    aggs = [F.count(F.lit(1)).alias("users_in_cohort")]
    for a in ADOPTION_AREAS:
        aggs += [F.count(f"_{a}").alias(f"{a}_adopters"),
                 F.avg(f"_{a}").cast("double").alias(f"avg_months_to_{a}")]
    return (j.groupBy(day_label("cohort_month").alias("cohort_month")).agg(*aggs)
            .select("cohort_month", F.col("users_in_cohort").cast("long"),
                    *[c for a in ADOPTION_AREAS for c in (F.col(f"{a}_adopters").cast("long"),
                                                          f"avg_months_to_{a}")]))

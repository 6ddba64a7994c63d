"""Firm figures as they stood when their month was closed, beside what late deliveries made of them.

A month is closed at the start of the next one.  Usage sums add up, so one pass
over the events splits each user's month by how many month ends passed before
delivery; every version of the figures is a sum over these parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.columns import month_label
from engagekit.operators.firms import TREND_METRICS, firm_months, firm_monthly_rollup, with_labels
from engagekit.operators.spines import month_spine
from engagekit.operators.staging import eligible_users, events_until
from engagekit.settings import DEFAULT_SETTINGS, ReportSettings

FIGURES = ["total_queries", "total_documents_uploaded", "feedbacks_submitted", "firm_health", "firm_growth_trend"]
# Month ends that may pass before an event is delivered, for it to count: none in a month's own closing, one when
# the next month is closed and compares with this one, any number today.
OWN_CLOSE, NEXT_CLOSE, TODAY = 0, 1, 2


def usage_versions(events: DataFrame, users: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each eligible user's monthly usage in three versions (column `version`).

    `events` are staged events with `ingested_at`.
    """
    month = F.trunc("activity_date", "month")
    ends_passed = F.least(F.greatest(F.months_between(F.trunc("ingested_at", "month"), month), F.lit(0)), F.lit(TODAY))
    parts = (events_until(events, settings.as_of).where("user_id is not null")
             .groupBy("user_id", month.alias("month"), ends_passed.cast("int").alias("late"))
             .agg(F.count("*").alias("total_queries"), F.sum("number_of_documents").alias("total_documents_uploaded"),
                  F.count("feedback_score").alias("feedbacks_submitted"), F.sum("feedback_score").alias("feedback_sum")))
    sums = ["total_queries", "total_documents_uploaded", "feedbacks_submitted", "feedback_sum"]
    activity = parts.groupBy("user_id", "month").agg(F.array(*[
        F.struct(F.lit(version).alias("version"), *[F.coalesce(F.sum(F.when(F.col("late") <= version, F.col(c))), F.lit(0))
                                                    .alias(c) for c in sums])
        for version in (OWN_CLOSE, NEXT_CLOSE, TODAY)]).alias("versions"))
    eligible = eligible_users(users, settings.as_of).select("user_id", "firm_id", "cohort_month")
    spine = month_spine(eligible, "cohort_month", settings.start, settings.as_of)
    idle = F.array(*[F.struct(F.lit(version).alias("version"), *[F.lit(0).cast("long").alias(c) for c in sums])
                     for version in (OWN_CLOSE, NEXT_CLOSE, TODAY)])
    return (spine.join(activity, ["user_id", "month"], "left")
            .select("firm_id", "month", F.explode(F.coalesce("versions", idle)).alias("v")).select("firm_id", "month", "v.*"))


def firm_figures(versions: DataFrame, firms: DataFrame, this: int, prior: int,
                 settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Figures and labels per firm and month from version `this`; trends compare with the month before in `prior`."""
    def months(version: int) -> DataFrame:
        return firm_months(firm_monthly_rollup(versions.where(F.col("version") == version)), firms, settings)

    before = months(prior).select("firm_id", F.add_months("month", 1).alias("month"),
                                  *[F.col(m).alias(f"prior_month_{m}") for m in TREND_METRICS])
    return (with_labels(months(this).join(before, ["firm_id", "month"], "left"))
            .select(month_label("month").alias("reporting_month"), "firm_id", *FIGURES))


def compare_versions(closed: DataFrame, now: DataFrame) -> DataFrame:
    """Both versions of each firm month side by side, and whether any figure differs."""
    key = ["reporting_month", "firm_id"]
    sides = [df.select(*key, *[F.col(c).alias(f"{c}_{side}") for c in FIGURES])
             for df, side in ((closed, "at_close"), (now, "now"))]
    changed = ~F.lit(True)
    for figure in FIGURES:
        changed |= ~F.col(f"{figure}_at_close").eqNullSafe(F.col(f"{figure}_now"))
    return sides[0].join(sides[1], key).select(
        *key, *[f"{c}_{side}" for c in FIGURES for side in ("at_close", "now")], changed.alias("is_restated"))

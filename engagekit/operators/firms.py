"""Firm-level monthly usage, trends, health and growth.

User-month engagement rows are aggregated to (firm, month) on those two
keys alone, then joined to the gap-free spine of active firms; firm
attributes ride on the spine, so the aggregation never groups by a dozen
descriptive columns.  Month-on-month comparisons use one window per firm
(at most one row per month), shared by all five metrics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import (audit_stamp, exact_mean, month_label, round_decimal,
                                         surrogate_key, trend)
from engagekit.operators.spines import month_spine
from engagekit.operators.staging import active_firms
from engagekit.settings import DEFAULT_SETTINGS, ReportSettings

FIRM_ATTRIBUTES = ["firm_name", "practice_area", "client_base", "client_service_region",
                   "client_service_sub_region", "market_segment", "country", "state", "city",
                   "zip_code", "firm_size", "arr_in_thousands_usd"]

TREND_METRICS = ["active_users", "total_queries", "total_documents_uploaded",
                 "average_feedback_score", "average_queries_per_user"]

FIRM_SUMMARY_COLUMNS = (
    ["reporting_month", "firm_id"] + FIRM_ATTRIBUTES
    + ["active_users", "total_queries", "total_documents_uploaded", "average_feedback_score",
       "feedbacks_submitted", "average_queries_per_user"]
    + [f"prior_month_{m}" for m in TREND_METRICS]
    + [f"{m}_trend" for m in TREND_METRICS]
    + ["firm_health", "firm_growth_trend", "_unique_key", "_updated_at"])

# Adoption bands of the health rule, as fractions (numerator, denominator).
HEALTHY_MIN = (4, 5)          # 0.8
MODERATE_RANGE = ((1, 2), (79, 100))   # 0.5 to 0.79
AT_RISK_BELOW = (1, 2)        # 0.5


def firm_month_spine(firms: DataFrame, settings: ReportSettings) -> DataFrame:
    """Active firms x months from their registration month (clamped to start) to as_of's month."""
    return month_spine(active_firms(firms), "registered_month_start", settings.start,
                       settings.as_of)


def firm_monthly_rollup(engagement_detail: DataFrame) -> DataFrame:
    """Per (firm, month): users (idle ones too), users with any query, usage sums and the exact sum of user mean scores."""
    user_mean = F.coalesce(exact_mean("feedback_sum", "feedbacks_submitted"),
                           F.lit(0).cast("decimal(38,18)"))
    return (engagement_detail.groupBy("firm_id", "month")
            .agg(F.count(F.lit(1)).alias("active_users"),
                 F.count_if(F.col("total_queries") > 0).alias("engaged_users"),
                 F.sum("total_queries").alias("total_queries"),
                 F.sum("total_documents_uploaded").alias("total_documents_uploaded"),
                 F.sum("feedbacks_submitted").alias("feedbacks_submitted"),
                 F.sum(user_mean.cast("decimal(38,18)")).alias("_mean_sum")))


def health_label(active_users: Column, size: Column, qpu_trend: Column) -> Column:
    """healthy / moderate / at_risk from adoption (users / headcount) and the queries-per-user trend.

    Bands are compared on integers (users * den vs size * num), so 0.79 <
    adoption < 0.8 matches no band and gives 'na', as does a missing size.
    """
    ok_trend = qpu_trend.isin("flat", "upward")
    known = size.isNotNull() & (size != 0) & active_users.isNotNull()
    (hn, hd), ((mln, mld), (mhn, mhd)), (rn, rd) = HEALTHY_MIN, MODERATE_RANGE, AT_RISK_BELOW
    a, s = active_users.cast("decimal(38,0)"), size.cast("decimal(38,0)")
    # Signs matter for the cross-multiplication; sizes are headcounts (>= 0).
    return (F.when(known & (a * hd >= s * hn) & (qpu_trend == "upward"), "healthy")
            .when(known & (a * mld >= s * mln) & (a * mhd <= s * mhn) & ok_trend, "moderate")
            .when(known & (a * rd < s * rn) & ok_trend, "at_risk")
            .otherwise("na"))


def growth_label(users_trend: Column, queries_trend: Column) -> Column:
    return (F.when((users_trend == "upward") & (queries_trend == "upward"), "growing")
            .when((users_trend == "flat") & (queries_trend == "flat"), "stable")
            .otherwise("declining"))


def firm_months(usage: DataFrame, firms: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Unrounded monthly metrics of each active firm, zeros in months without users.

    `usage` is a `firm_monthly_rollup`.
    """
    spine = firm_month_spine(firms, settings).select("firm_id", "month", *FIRM_ATTRIBUTES)
    j = spine.join(usage, ["firm_id", "month"], "left")
    zero = F.lit(0).cast("long")
    return j.select(
        "firm_id", "month", *FIRM_ATTRIBUTES,
        F.coalesce("active_users", zero).alias("active_users"),
        F.coalesce("engaged_users", zero).alias("engaged_users"),
        F.coalesce("total_queries", zero).cast("long").alias("total_queries"),
        F.coalesce("total_documents_uploaded", zero).cast("long").alias("total_documents_uploaded"),
        F.coalesce("feedbacks_submitted", zero).cast("long").alias("feedbacks_submitted"),
        F.coalesce(F.try_divide(F.col("_mean_sum"), F.col("active_users").cast("decimal(20,0)")),
                   F.lit(0).cast("decimal(38,18)")).alias("average_feedback_score"),
        exact_mean("total_queries", "active_users").alias("average_queries_per_user"),
    )


def firm_usage_summary(engagement_detail: DataFrame, firms: DataFrame,
                       settings: ReportSettings = DEFAULT_SETTINGS,
                       keep_exact: bool = False) -> DataFrame:
    """Monthly usage, month-on-month trends, health and growth per active firm.

    `engagement_detail` is monthly user engagement with its `month` and
    `feedback_sum` detail columns; `firms` is the staged firm table.
    """
    base = firm_months(firm_monthly_rollup(engagement_detail), firms, settings)
    w = Window.partitionBy("firm_id").orderBy("month")
    labelled = with_labels(base.select("*", *[F.lag(m).over(w).alias(f"prior_month_{m}") for m in TREND_METRICS]))
    if keep_exact:
        return labelled
    dec = {c: round_decimal(c) for c in
           ["average_feedback_score", "average_queries_per_user",
            "prior_month_average_feedback_score", "prior_month_average_queries_per_user"]}
    out = labelled.select(
        month_label("month").alias("reporting_month"),
        *[dec[c].alias(c) if c in dec else F.col(c)
          for c in FIRM_SUMMARY_COLUMNS if c not in ("reporting_month", "_unique_key", "_updated_at")])
    return (out.withColumn("_unique_key", surrogate_key("firm_id", "reporting_month"))
            .withColumn("_updated_at", audit_stamp(settings.run_ts))
            .select(*FIRM_SUMMARY_COLUMNS))


def with_labels(months: DataFrame) -> DataFrame:
    """Add trends, health and growth to firm months that carry their prior month's metrics (NULL counts as 0)."""
    prior = {f"prior_month_{m}" for m in TREND_METRICS}
    with_prior = months.select(*[F.coalesce(c, F.lit(0)).alias(c) if c in prior else c for c in months.columns])
    # The feedback mean is a mean of rounded user means, so its last decimals say nothing.
    exact = {"average_feedback_score": lambda c: F.round(c, 12)}
    trended = with_prior.select(
        "*", *[trend(*(exact.get(m, F.col)(c) for c in (m, f"prior_month_{m}"))).alias(f"{m}_trend")
               for m in TREND_METRICS])
    return trended.select(
        "*",
        health_label(F.col("active_users"), F.col("firm_size"),
                     F.col("average_queries_per_user_trend")).alias("firm_health"),
        growth_label(F.col("active_users_trend"), F.col("total_queries_trend")).alias("firm_growth_trend"),
    )


def firm_health_distribution(summary: DataFrame) -> DataFrame:
    """Firms and their active users per month, health label and growth label."""
    return (summary.groupBy("reporting_month", "firm_health", "firm_growth_trend")
            .agg(F.count(F.lit(1)).alias("firms"), F.sum("active_users").cast("long").alias("active_users")))


def firm_health_with_size(summary: DataFrame, sizes: DataFrame) -> DataFrame:
    """Health recomputed with the headcount in force at each month end.

    `sizes` has (firm_id, reporting_month, size_at_month_end).
    """
    j = summary.select("reporting_month", "firm_id", "active_users",
                       "average_queries_per_user_trend").join(
        sizes.select("firm_id", "reporting_month", "size_at_month_end"),
        ["firm_id", "reporting_month"], "left")
    size = F.col("size_at_month_end")
    adoption = F.when(size.isNull() | (size == 0), F.lit(None).cast("double")).otherwise(
        F.col("active_users") / size)
    return j.select("reporting_month", "firm_id", "active_users", "size_at_month_end",
                    adoption.alias("adoption_rate"), "average_queries_per_user_trend",
                    health_label(F.col("active_users"), size,
                                 F.col("average_queries_per_user_trend")).alias("firm_health"))


def firm_health_transitions(summary: DataFrame) -> DataFrame:
    """Firms moving from last month's health label to this month's, per month.

    The previous month is matched with an equi-join on (firm, month - 1).
    """
    month = F.to_date(F.concat("reporting_month", F.lit("-01")))
    cur = summary.select("firm_id", month.alias("m"), "reporting_month",
                         F.col("firm_health").alias("to_health"))
    prev = summary.select("firm_id", F.add_months(month, 1).alias("m"), F.col("firm_health").alias("from_health"))
    return (cur.join(prev, ["firm_id", "m"], "inner")
            .groupBy("reporting_month", "from_health", "to_health")
            .agg(F.count(F.lit(1)).alias("firms")))


def account_expansion_signals(summary: DataFrame, share: tuple[int, int] = (9, 10),
                              min_months: int = 3) -> DataFrame:
    """Firm-months whose active users have exceeded `share` of headcount for `min_months` months running.

    `summary` is the firm summary with its exact columns.  Only users with a
    query in the month (engaged_users) count, so idle users never make a firm
    a candidate.  A month qualifies when they make up more than `share` of
    firm_size (compared on integers).  The run length ending at each month is the distance to the
    firm's last non-qualifying month, from one window per firm (a firm has
    one row per month).
    """
    num, den = share
    idx = (F.year("month") * 12 + F.month("month")).cast("long")
    size = F.col("firm_size")
    qualifies = (size.isNotNull() & (size > 0)
                 & (F.col("active_users").cast("decimal(38,0)") * den > size.cast("decimal(38,0)") * num))
    w = (Window.partitionBy("firm_id").orderBy("_idx")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = (summary.select(month_label("month").alias("reporting_month"), "month", "firm_id", "firm_name", "firm_size",
                              F.col("engaged_users").alias("active_users"))
              .withColumn("_idx", idx).withColumn("_q", qualifies))
    runs = marked.withColumn("_last_bad", F.max(F.when(~F.col("_q"), F.col("_idx"))).over(w)) \
        .withColumn("_first", F.min("_idx").over(w))
    streak = F.col("_idx") - F.coalesce(F.col("_last_bad"), F.col("_first") - 1)
    return (runs.withColumn("months_above", F.when(F.col("_q"), streak).otherwise(0).cast("long"))
            .filter(F.col("months_above") >= min_months)
            .select("reporting_month", "firm_id", "firm_name", "firm_size", "active_users",
                    (F.col("active_users") / F.col("firm_size")).cast("double").alias("adoption_rate"),
                    "months_above"))

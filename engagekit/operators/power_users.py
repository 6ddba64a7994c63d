"""Power-user penetration per firm and month, ranked against segment peers.

A segment is month x size band x practice area x client base x market
segment.  Its exact p90 and each firm's rank come from per-(segment,
ratio) counts (see `ranking`), so no task ever sorts a whole segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import audit_stamp, month_label
from engagekit.operators.engagement import power_user_flag
from engagekit.operators.firms import firm_month_spine
from engagekit.operators.ranking import attach, exact_quantile, rank_desc, value_counts
from engagekit.settings import DEFAULT_SETTINGS, ReportSettings

SEGMENT_VALUES = ["firm_size_category", "practice_area", "client_base", "market_segment"]
SEGMENT = ["activity_month"] + SEGMENT_VALUES

INSIGHT_COLUMNS = [
    "activity_month", "firm_id", "firm_name", "practice_area", "client_base",
    "client_service_region", "client_service_sub_region", "market_segment", "country",
    "firm_size", "firm_size_category", "unique_users", "power_users", "power_users_ratio",
    "power_user_rank", "power_user_category", "power_user_ratio_category", "p90_threshold",
    "_updated_at",
]

TOP_DECILE = "Top 10% Power Users"
NOT_TOP = "Not a Power User"


def firm_size_category(size: Column) -> Column:
    """'0-99', '100-499', '500-999', else '1000+' (a missing size lands in '1000+')."""
    return (F.when(size < 100, "0-99")
            .when(size.between(100, 499), "100-499")
            .when(size.between(500, 999), "500-999")
            .otherwise("1000+"))


def power_ratio_category(ratio: Column) -> Column:
    """Share bands of power users; ratios strictly between 0.79 and 0.8 get NULL."""
    return (F.when(ratio >= 0.8, "80%+ Power Users")
            .when(ratio.between(0.5, 0.79), "50% - 79% Power Users")
            .when(ratio < 0.5, "0% - 49% Power Users"))


def firm_power_user_counts(engagement_detail: DataFrame, active_only: bool = False) -> DataFrame:
    """Per (firm, month): users with an engagement row (or only active ones) and power users."""
    e = engagement_detail
    users = F.count_if(F.col("total_queries") > 0) if active_only else F.count(F.lit(1))
    return (e.groupBy("firm_id", "month")
            .agg(users.alias("unique_users"), F.count_if(power_user_flag()).alias("power_users")))


def segment_thresholds(rows: DataFrame, p: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """Per segment: value counts of the ratio and the exact p-quantile (NULL for incomplete segments)."""
    counts = value_counts(rows, SEGMENT, "power_users_ratio")
    p90 = exact_quantile(rows, SEGMENT, "power_users_ratio", p, out_col="p90_threshold", counts=counts)
    complete = None
    for c in SEGMENT_VALUES:
        piece = F.col(c).isNotNull()
        complete = piece if complete is None else complete & piece
    p90 = p90.withColumn("p90_threshold", F.when(complete, F.col("p90_threshold")))
    return counts, p90


def power_user_insights(engagement_detail: DataFrame, firms: DataFrame,
                        settings: ReportSettings = DEFAULT_SETTINGS,
                        sizes: DataFrame | None = None, active_only: bool = False,
                        require_positive: bool = False) -> DataFrame:
    """Power users per active firm and month with segment p90, rank and labels.

    `sizes` (firm_id, month, size_at_month_end) replaces the current
    headcount with the one in force at month end.  `active_only` counts
    only users active that month, and `require_positive` withholds the
    top-decile label from a zero ratio.
    """
    spine = firm_month_spine(firms, settings)
    if sizes is not None:
        spine = (spine.drop("firm_size")
                 .join(sizes.select("firm_id", "month", F.col("size_at_month_end").alias("firm_size")),
                       ["firm_id", "month"], "left"))
    usage = firm_power_user_counts(engagement_detail, active_only)
    j = spine.join(usage, ["firm_id", "month"], "left")
    size = F.col("firm_size")
    pu = F.coalesce(F.col("power_users"), F.lit(0)).cast("long")
    rows = j.select(
        month_label("month").alias("activity_month"), "firm_id", "firm_name", "practice_area",
        "client_base", "client_service_region", "client_service_sub_region", "market_segment",
        "country", size.cast("long").alias("firm_size"),
        firm_size_category(size).alias("firm_size_category"),
        F.coalesce(F.col("unique_users"), F.lit(0)).cast("long").alias("unique_users"),
        pu.alias("power_users"),
        F.coalesce(F.try_divide(pu.cast("double"),
                                F.when(size != 0, size.cast("double"))), F.lit(0.0)).alias("power_users_ratio"),
    )
    counts, p90 = segment_thresholds(rows)
    ranked = rank_desc(rows, SEGMENT, "power_users_ratio", out_col="power_user_rank", counts=counts)
    out = attach(ranked, p90, SEGMENT)
    ratio, thr = F.col("power_users_ratio"), F.col("p90_threshold")
    top = (ratio >= thr) & (ratio > 0) if require_positive else (ratio >= thr)
    return (out.withColumn("power_user_category", F.when(top, TOP_DECILE).otherwise(NOT_TOP))
            .withColumn("power_user_ratio_category", power_ratio_category(ratio))
            .withColumn("_updated_at", audit_stamp(settings.run_ts))
            .select(*INSIGHT_COLUMNS))


def realized_power_ratio(insights: DataFrame) -> DataFrame:
    """Power users over the users seen that month instead of headcount."""
    return insights.select(
        "activity_month", "firm_id", "unique_users", "power_users", "power_users_ratio",
        F.when(F.col("unique_users") != 0, F.col("power_users") / F.col("unique_users"))
        .cast("double").alias("realized_ratio"))


def near_threshold_firms(insights: DataFrame, margin: float = 0.05) -> DataFrame:
    """Firms below their segment's p90 by at most `margin`."""
    gap = F.col("p90_threshold") - F.col("power_users_ratio")
    return (insights.filter(F.col("p90_threshold").isNotNull()
                            & (F.col("power_users_ratio") < F.col("p90_threshold"))
                            & (gap <= F.lit(margin)))
            .select("activity_month", "firm_id", "power_users_ratio", "p90_threshold", gap.alias("gap")))


def power_ratio_trend(insights: DataFrame) -> DataFrame:
    """Month-on-month direction of each firm's power-user ratio (first month against 0)."""
    w = Window.partitionBy("firm_id").orderBy("activity_month")
    prior = F.coalesce(F.lag("power_users_ratio").over(w), F.lit(0.0))
    r = insights.select("activity_month", "firm_id", "power_users_ratio", prior.alias("prior_ratio"))
    return r.withColumn("ratio_trend", F.when(F.col("power_users_ratio") > F.col("prior_ratio"), "upward")
                        .when(F.col("power_users_ratio") < F.col("prior_ratio"), "downward")
                        .otherwise("flat"))


def segment_power_summary(insights: DataFrame) -> DataFrame:
    """Per complete segment: firms, power users, threshold, best ratio and top-decile firms."""
    complete = insights.dropna(subset=SEGMENT_VALUES)
    return (complete.groupBy(*SEGMENT)
            .agg(F.count(F.lit(1)).alias("firms"),
                 F.sum("power_users").cast("long").alias("power_users"),
                 F.max("p90_threshold").alias("p90_threshold"),
                 F.max("power_users_ratio").alias("max_ratio"),
                 F.count_if(F.col("power_user_category") == TOP_DECILE).alias("top_decile_firms")))


def hybrid_power_users(engagement_detail: DataFrame, firms: DataFrame, active_days: DataFrame,
                       min_days: int = 5, min_types: int = 2, p: float = 0.9) -> DataFrame:
    """Power users by active days, breadth and the segment's p90 of user query volume.

    Population: engagement rows of active firms with all four segment
    values known.  `active_days` has (user_id, activity_month, active_days).
    """
    f = (firms.filter(F.col("is_active") == F.lit(True))
         .select("firm_id", firm_size_category(F.col("firm_size")).alias("firm_size_category"),
                 "practice_area", "client_base", "market_segment")
         .dropna(subset=SEGMENT_VALUES))
    pop = (engagement_detail.select("activity_month", "user_id", "firm_id", "total_queries",
                                    "unique_query_types")
           .join(f, "firm_id", "inner"))
    p90 = exact_quantile(pop, SEGMENT, "total_queries", p, out_col="segment_p90")
    with_p90 = pop.join(p90, SEGMENT, "left")
    with_days = with_p90.join(active_days.select("user_id", "activity_month", "active_days"),
                              ["user_id", "activity_month"], "left")
    days = F.coalesce(F.col("active_days"), F.lit(0)).cast("long")
    return with_days.select(
        "activity_month", "user_id", "firm_id", "total_queries", days.alias("active_days"),
        "unique_query_types", "segment_p90",
        ((days >= min_days) & (F.col("unique_query_types") >= min_types)
         & (F.col("total_queries") >= F.col("segment_p90"))).alias("is_power_user"),
        *SEGMENT_VALUES)

"""Deactivation risk of firms from their monthly usage trends.

Every CRM firm (active or not) gets a monthly usage history over the same
firm x month spine as the firm summary.  Features summarize the recent
months: level and trend of active users and queries per user, the share
of months with falling queries, adoption of the headcount and tenure.
A logistic regression (Spark ML, trained in a distributed way) learns
which profiles belong to firms the CRM already marks inactive; active
firms are then scored with the probability of that class.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.operators.firms import firm_monthly_rollup
from engagekit.operators.spines import month_spine
from engagekit.settings import DEFAULT_SETTINGS, ReportSettings, new_output_dir

FEATURES = ["recent_active_users", "recent_queries_per_user", "user_change", "qpu_change",
            "falling_query_months", "recent_adoption", "tenure_months", "idle_share"]
RECENT_MONTHS = 3


def firm_usage_features(engagement_detail: DataFrame, firms: DataFrame,
                        settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per firm: usage features over its months, plus `label` = inactive in the CRM."""
    f = (firms.withColumn("registered_month_start", F.trunc(F.to_date("sys_created_at"), "month"))
         .select("firm_id", "firm_size", "is_active", "registered_month_start"))
    spine = month_spine(f, "registered_month_start", settings.start, settings.as_of)
    usage = firm_monthly_rollup(engagement_detail).select(
        "firm_id", "month", F.col("engaged_users").alias("active_users"), "total_queries")
    m = (spine.join(usage, ["firm_id", "month"], "left")
         .select("firm_id", "month", "firm_size", "is_active",
                 F.coalesce("active_users", F.lit(0)).cast("double").alias("users"),
                 F.coalesce("total_queries", F.lit(0)).cast("double").alias("queries")))
    w = Window.partitionBy("firm_id").orderBy(F.col("month").desc())
    m = (m.withColumn("_age", F.row_number().over(w))
         .withColumn("qpu", F.when(F.col("users") > 0, F.col("queries") / F.col("users")).otherwise(0.0))
         .withColumn("_prev_q", F.lead("queries").over(w)))
    recent = F.col("_age") <= RECENT_MONTHS
    earlier = (F.col("_age") > RECENT_MONTHS) & (F.col("_age") <= 2 * RECENT_MONTHS)
    g = m.groupBy("firm_id").agg(
        F.avg(F.when(recent, F.col("users"))).alias("recent_active_users"),
        F.avg(F.when(recent, F.col("qpu"))).alias("recent_queries_per_user"),
        F.avg(F.when(earlier, F.col("users"))).alias("_earlier_users"),
        F.avg(F.when(earlier, F.col("qpu"))).alias("_earlier_qpu"),
        F.avg((F.col("queries") < F.col("_prev_q")).cast("double")).alias("falling_query_months"),
        F.max(F.when(F.col("_age") == 1, F.col("users") / F.when(F.col("firm_size") > 0, F.col("firm_size"))))
        .alias("recent_adoption"),
        F.count(F.lit(1)).cast("double").alias("tenure_months"),
        F.avg((F.col("queries") == 0).cast("double")).alias("idle_share"),
        F.first("is_active").alias("is_active"))
    return g.select(
        "firm_id", "is_active",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in
          ["recent_active_users", "recent_queries_per_user", "falling_query_months", "recent_adoption",
           "tenure_months", "idle_share"]],
        F.coalesce(F.col("recent_active_users") - F.col("_earlier_users"), F.lit(0.0)).alias("user_change"),
        F.coalesce(F.col("recent_queries_per_user") - F.col("_earlier_qpu"), F.lit(0.0)).alias("qpu_change"),
        F.when(F.col("is_active") == F.lit(False), 1.0).otherwise(0.0).alias("label"))


def fit_risk_model(features: DataFrame, reg_param: float = 0.1) -> PipelineModel:
    """Standardize the features and fit a logistic regression on firms with a known CRM state.

    The model is saved and loaded again, which leaves out its training summary:
    that refers to the session, which can't be sent to tasks once it has observed metrics.
    """
    known = features.filter(F.col("is_active").isNotNull())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", regParam=reg_param,
                           probabilityCol="_probability", predictionCol="_prediction",
                           rawPredictionCol="_raw_prediction"),
    ])
    path = new_output_dir(features.sparkSession, "risk-model")
    pipeline.fit(known).write().save(path)
    return PipelineModel.load(path)


def score_firms(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of the inactive class for each firm, with a risk band."""
    scored = model.transform(features)
    p = vector_to_array("_probability")[1]
    return (scored.select("firm_id", *FEATURES, p.alias("risk_score"))
            .withColumn("risk_band", F.when(F.col("risk_score") >= 0.5, "high")
                        .when(F.col("risk_score") >= 0.2, "medium").otherwise("low")))


def firm_deactivation_risk(engagement_detail: DataFrame, firms: DataFrame,
                           settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Score every active firm's risk of becoming inactive."""
    features = firm_usage_features(engagement_detail, firms, settings)
    model = fit_risk_model(features)
    active = features.filter(F.col("is_active") == F.lit(True))
    names = firms.select("firm_id", "firm_name", "market_segment")
    return score_firms(model, active).join(names, "firm_id", "left").select(
        "firm_id", "firm_name", "market_segment", *FEATURES, "risk_score", "risk_band")

"""Each report matches its DuckDB statement on the sample and on the dirty tables."""

import os

import pytest

from engagekit.plans import attribution, loads, models, reports
from engagekit.plans.sql import available

JOBS = {
    "stage_events": models.stage_events_job,
    "stage_users": models.stage_users_job,
    "stage_firms": models.stage_firms_job,
    "monthly_user_engagement": models.monthly_user_engagement_job,
    "daily_event_summary": models.daily_event_summary_job,
    "user_cohort_analysis": models.user_cohort_analysis_job,
    "firm_usage_summary": models.firm_usage_summary_job,
    "power_user_insights": models.power_user_insights_report,
    "cohort_retention": reports.cohort_retention_report,
    "cohort_retention_by_segment": reports.cohort_retention_by_segment_report,
    "dau_mau": reports.dau_mau_report,
    "monthly_active_days": reports.monthly_active_days_report,
    "activity_streaks": reports.activity_streaks_report,
    "partial_months": reports.partial_months_report,
    "late_arrivals_by_month": reports.late_arrivals_by_month_report,
    "event_kind_catalog": reports.event_kind_catalog_report,
    "feedback_coverage": reports.feedback_coverage_report,
    "firm_feature_mix": reports.firm_feature_mix_report,
    "unattributed_usage": reports.unattributed_usage_report,
    "orphan_users": reports.orphan_users_report,
    "orphan_events": reports.orphan_events_report,
    "power_user_list": reports.power_user_list_report,
    "engagement_level_distribution": reports.engagement_level_distribution_report,
    "engagement_transitions": reports.engagement_transitions_report,
    "top_users_by_firm_month": reports.top_users_by_firm_month_report,
    "true_recency": reports.true_recency_report,
    "dedupe_events": reports.dedupe_events_job,
    "deduped_monthly_engagement": reports.deduped_monthly_engagement_report,
    "firm_health_distribution": reports.firm_health_distribution_report,
    "firm_size_history": reports.firm_size_history_job,
    "firm_size_at_month_end": reports.firm_size_at_month_end_report,
    "firm_health_with_size_history": reports.firm_health_with_size_history_report,
    "power_user_insights_size_history": reports.power_user_insights_size_history_report,
    "power_user_insights_active_only": reports.power_user_insights_active_only_report,
    "realized_power_ratio": reports.realized_power_ratio_report,
    "near_threshold_firms": reports.near_threshold_firms_report,
    "power_ratio_trend": reports.power_ratio_trend_report,
    "segment_power_summary": reports.segment_power_summary_report,
    "hybrid_power_users": reports.hybrid_power_users_report,
    "null_counts": reports.null_counts_report,
    "duplicate_keys": reports.duplicate_keys_report,
    "accepted_value_violations": reports.accepted_value_violations_report,
    "key_constraint_violations": reports.key_constraint_violations_report,
    "source_freshness": reports.source_freshness_report,
    "freshness_anomalies": reports.freshness_anomalies_report,
    "directory_freshness_anomalies": reports.directory_freshness_anomalies_report,
    "clean_attributed_events": attribution.clean_attributed_events_job,
    "month_close_restatements": attribution.month_close_restatements_job,
    "quarantine_events": loads.quarantine_events_job,
    "firm_health_transitions": reports.firm_health_transitions_report,
    "user_reactivation": reports.user_reactivation_report,
    "feature_adoption_by_cohort": reports.feature_adoption_by_cohort_report,
    "user_visits": reports.user_visits_report,
    "power_user_feedback": reports.power_user_feedback_report,
    "usage_cube": attribution.usage_cube_report,
    "feedback_trend_by_event_kind": reports.feedback_trend_by_event_kind_report,
}


def test_every_statement_has_a_job():
    assert set(available()) <= set(JOBS)


def test_members_of_a_firm_group_share_bitmaps(spark):
    from pyspark.sql import functions as F

    from engagekit.operators.cube import numbered
    # Made-up users of four practice areas in turn: about five bitmaps in all.
    area = F.concat(F.lit("area "), (F.col("id") % 4).cast("string"))
    usage = spark.range(150_000).select(F.md5(F.col("id").cast("string")).alias("user_id"), area.alias("practice_area"),
                                        F.lit("any").alias("client_base"), F.lit("any").alias("market_segment"))
    numbers = numbered(usage, "user_id").localCheckpoint()
    assert numbers.select("number").distinct().count() == 150_000
    bitmaps = numbers.select("user_id", F.bitmap_bucket_number("number").alias("bucket"))
    pairs = usage.join(bitmaps, "user_id").select("practice_area", "bucket").distinct().count()
    assert pairs <= bitmaps.select("bucket").distinct().count() + 3

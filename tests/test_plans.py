"""Physical plans stay on the fast path: no nested-loop or cartesian joins, no Python UDFs."""

import os
import re

import pytest

from engagekit.operators import paths, visits
from engagekit.plans import models, reports

LAZY_REPORTS = {
    "power_user_insights": models.power_user_insights_report,
    "cohort_retention": reports.cohort_retention_report,
    "dau_mau": reports.dau_mau_report,
    "activity_streaks": reports.activity_streaks_report,
    "feedback_coverage": reports.feedback_coverage_report,
    "firm_feature_mix": reports.firm_feature_mix_report,
    "unattributed_usage": reports.unattributed_usage_report,
    "engagement_transitions": reports.engagement_transitions_report,
    "top_users_by_firm_month": reports.top_users_by_firm_month_report,
    "true_recency": reports.true_recency_report,
    "deduped_monthly_engagement": reports.deduped_monthly_engagement_report,
    "firm_size_at_month_end": reports.firm_size_at_month_end_report,
    "power_user_insights_size_history": reports.power_user_insights_size_history_report,
    "hybrid_power_users": reports.hybrid_power_users_report,
    "approx_heavy_users": reports.approx_heavy_users_report,
    "user_visits": reports.user_visits_report,
    "power_user_feedback": reports.power_user_feedback_report,
    "freshness_anomalies": reports.freshness_anomalies_report,
    "directory_freshness_anomalies": reports.directory_freshness_anomalies_report,
}
SLOW_OR_QUADRATIC = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", sorted(LAZY_REPORTS))
def test_plan_has_no_slow_operators(spark, name):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = LAZY_REPORTS[name](spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in SLOW_OR_QUADRATIC if op in plan]


def test_event_scans_are_pruned_and_filtered(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = reports.dau_mau_report(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<eventts:timestamp_ntz,userid:string>" in plan
    assert "PushedFilters: [IsNotNull(eventts), LessThan(eventts," in plan


@pytest.mark.parametrize("name", ["visits", "steps"])
def test_users_events_are_moved_once_after_removing_repeats(spark, name):
    """Events move by session id, then by user and time; only figures of whole slots move by user alone."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    seconds = {"visits": 1800, "steps": 60}[name]
    events = reports.deduplicated_events(spark, data_dir, bucket_seconds=seconds, slot="slot")
    as_of = reports.S.as_of
    placed = {"visits": lambda: visits.user_visits(events, as_of, 30, "slot"),
              "steps": lambda: paths.feature_steps(events, as_of, "slot")}[name]()
    plain = {"visits": lambda: visits.user_visits(events.drop("slot"), as_of, 30),
             "steps": lambda: paths.feature_steps(events.drop("slot"), as_of)}[name]()
    plan = placed._jdf.queryExecution().executedPlan().toString()
    keys = {re.sub(r"#\d+L?", "", found) for found in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)}
    assert len(keys) == 3, keys
    assert placed.exceptAll(plain).isEmpty() and plain.exceptAll(placed).isEmpty()

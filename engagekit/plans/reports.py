"""Report jobs derived from the core models and the raw tables.

Each function takes a Spark session and the folder holding the raw
tables and returns the report as a DataFrame; parameters default to the
project's rules (reporting date, thresholds, tolerances).
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators import approx, cohorts, engagement, events, firms, history, power_users
from engagekit.operators import freshness, paths, quality, usage, visits
from engagekit.operators.dedupe import dedupe_events
from engagekit.plans.inputs import raw, staged_events, staged_firms, staged_users
from engagekit.plans.models import engagement_detail
from engagekit.settings import DEFAULT_SETTINGS, ReportSettings, materialize, new_output_dir
from engagekit.sources.contracts import ACCEPTED_VALUES, NOT_NULL
from engagekit.sources.raw import FRESHNESS_COLUMNS
from engagekit.sources.tables import publish_table

S = DEFAULT_SETTINGS


# --- engagement-derived -------------------------------------------------------

def power_user_list_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """User-months meeting the fixed power-user thresholds."""
    return engagement.power_user_list(engagement_detail(spark, data_dir, settings))


def engagement_level_distribution_report(spark: SparkSession, data_dir: str,
                                         settings: ReportSettings = S) -> DataFrame:
    """Eligible users and their queries per month and engagement tier."""
    return engagement.engagement_level_distribution(engagement_detail(spark, data_dir, settings))


def engagement_transitions_report(spark: SparkSession, data_dir: str,
                                  settings: ReportSettings = S) -> DataFrame:
    """Users moving between engagement tiers from one calendar month to the next."""
    return engagement.engagement_transitions(engagement_detail(spark, data_dir, settings))


def top_users_by_firm_month_report(spark: SparkSession, data_dir: str,
                                   settings: ReportSettings = S, k: int = 10) -> DataFrame:
    """The k heaviest users of each firm each month."""
    return usage.top_users_by_firm_month(engagement_detail(spark, data_dir, settings), k)


def true_recency_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Days since the last activity in any month beside the in-month recency."""
    return usage.true_recency(engagement_detail(spark, data_dir, settings),
                              staged_events(spark, data_dir, settings), settings.as_of)


def deduplicated_events(spark: SparkSession, data_dir: str, settings: ReportSettings = S,
                        tolerance_seconds: float = 3.0, **slots) -> DataFrame:
    return dedupe_events(staged_events(spark, data_dir, settings, keep_ingested_at=True), tolerance_seconds, **slots)


def dedupe_events_job(spark: SparkSession, data_dir: str, settings: ReportSettings = S,
                      tolerance_seconds: float = 3.0, output_dir: str | None = None) -> DataFrame:
    """Write the deduplicated base events table (each session id once)."""
    df = deduplicated_events(spark, data_dir, settings, tolerance_seconds)
    path = output_dir or new_output_dir(spark, "events_deduplicated")
    return publish_table(df, path, key=["session_id"]).select(*df.columns)


def deduped_monthly_engagement_report(spark: SparkSession, data_dir: str,
                                      settings: ReportSettings = S,
                                      tolerance_seconds: float = 3.0) -> DataFrame:
    """Monthly user engagement over deduplicated events."""
    ev = deduplicated_events(spark, data_dir, settings, tolerance_seconds)
    return engagement.monthly_user_engagement(ev, staged_users(spark, data_dir, settings), settings)


# --- cohorts ------------------------------------------------------------------

def cohort_retention_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """True retention curve per activation cohort and firm, zero rows for idle months."""
    return cohorts.cohort_retention(staged_events(spark, data_dir, settings),
                                    staged_users(spark, data_dir, settings), settings)


def cohort_retention_by_segment_report(spark: SparkSession, data_dir: str,
                                       settings: ReportSettings = S) -> DataFrame:
    """Cohort retention rolled up to market segment."""
    return cohorts.cohort_retention_by_segment(cohort_retention_report(spark, data_dir, settings),
                                               staged_firms(spark, data_dir, settings))


# --- events -------------------------------------------------------------------

def dau_mau_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Daily active users beside the month's active users."""
    return events.dau_mau(staged_events(spark, data_dir, settings), settings.as_of)


def monthly_active_days_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Distinct active days and rows per user and month."""
    return events.monthly_active_days(staged_events(spark, data_dir, settings), settings.as_of)


def activity_streaks_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Longest run of consecutive active days per user and month."""
    return events.activity_streaks(staged_events(spark, data_dir, settings), settings.as_of)


def partial_months_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Months whose event data is incomplete."""
    return events.partial_months(staged_events(spark, data_dir, settings), settings.as_of)


def late_arrivals_by_month_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Late and after-close deliveries per month of event time."""
    return events.late_arrivals_by_month(raw(spark, data_dir, "telemetry_events"))


def event_kind_catalog_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Launch date, volume and name/type variants of each event id."""
    return events.event_kind_catalog(raw(spark, data_dir, "telemetry_events"), settings.as_of)


# --- attribution --------------------------------------------------------------

def feedback_coverage_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S,
                             min_count: int = 10) -> DataFrame:
    """Feedback response rate and event-weighted score per firm and month."""
    return usage.feedback_coverage(staged_events(spark, data_dir, settings),
                                   staged_users(spark, data_dir, settings), settings.as_of, min_count)


def firm_feature_mix_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Share of each firm's monthly events by product area."""
    return usage.firm_feature_mix(staged_events(spark, data_dir, settings),
                                  staged_users(spark, data_dir, settings), settings.as_of)


def unattributed_usage_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Event rows per month by why no firm report can attribute them."""
    return usage.unattributed_usage(staged_events(spark, data_dir, settings),
                                    staged_users(spark, data_dir, settings),
                                    staged_firms(spark, data_dir, settings), settings.as_of)


def orphan_users_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Users whose firm reference matches no CRM account."""
    return usage.orphan_users(raw(spark, data_dir, "app_users"), raw(spark, data_dir, "crm_firms"))


def orphan_events_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Events whose user id matches no user in the directory, per user id."""
    return usage.orphan_events(raw(spark, data_dir, "telemetry_events"), raw(spark, data_dir, "app_users"))


# --- firms and power users ------------------------------------------------------

def firm_usage_summary_frame(spark: SparkSession, data_dir: str, settings: ReportSettings = S,
                             keep_exact: bool = False) -> DataFrame:
    return firms.firm_usage_summary(engagement_detail(spark, data_dir, settings),
                                    staged_firms(spark, data_dir, settings), settings, keep_exact)


def firm_health_distribution_report(spark: SparkSession, data_dir: str,
                                    settings: ReportSettings = S) -> DataFrame:
    """Firms by health and growth label per month."""
    return firms.firm_health_distribution(firm_usage_summary_frame(spark, data_dir, settings))


def size_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.firm_size_history(raw(spark, data_dir, "firm_size_snapshots"))


def firm_size_history_job(spark: SparkSession, data_dir: str, settings: ReportSettings = S,
                          output_dir: str | None = None) -> DataFrame:
    """Write the type-2 headcount history, replacing the previous version of the table."""
    df = size_history(spark, data_dir)
    path = output_dir or new_output_dir(spark, "firm_size_history")
    return publish_table(df, path, key=["firm_id", "valid_from"]).select(*df.columns)


def _month_end_sizes(spark: SparkSession, data_dir: str, settings: ReportSettings) -> DataFrame:
    spine = firms.firm_month_spine(staged_firms(spark, data_dir, settings), settings)
    return history.firm_size_at_month_end(spine, size_history(spark, data_dir))


def firm_size_at_month_end_report(spark: SparkSession, data_dir: str,
                                  settings: ReportSettings = S) -> DataFrame:
    """Headcount in force at each month end per active firm month."""
    return _month_end_sizes(spark, data_dir, settings)


def firm_health_with_size_history_report(spark: SparkSession, data_dir: str,
                                         settings: ReportSettings = S) -> DataFrame:
    """Firm health recomputed with the month-end headcount."""
    return firms.firm_health_with_size(firm_usage_summary_frame(spark, data_dir, settings),
                                       _month_end_sizes(spark, data_dir, settings))


def insights_frame(spark: SparkSession, data_dir: str, settings: ReportSettings = S, **kw) -> DataFrame:
    return power_users.power_user_insights(engagement_detail(spark, data_dir, settings),
                                           staged_firms(spark, data_dir, settings), settings, **kw)


def power_user_insights_size_history_report(spark: SparkSession, data_dir: str,
                                            settings: ReportSettings = S) -> DataFrame:
    """Power-user insights with the month-end headcount."""
    sizes = (_month_end_sizes(spark, data_dir, settings)
             .select("firm_id", F.to_date(F.concat("reporting_month", F.lit("-01"))).alias("month"),
                     "size_at_month_end"))
    return insights_frame(spark, data_dir, settings, sizes=sizes)


def power_user_insights_active_only_report(spark: SparkSession, data_dir: str,
                                           settings: ReportSettings = S) -> DataFrame:
    """Power-user insights counting active users only, top decile only with a positive ratio."""
    return insights_frame(spark, data_dir, settings, active_only=True, require_positive=True)


def realized_power_ratio_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Power users over users seen that month."""
    return power_users.realized_power_ratio(insights_frame(spark, data_dir, settings))


def near_threshold_firms_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S,
                                margin: float = 0.05) -> DataFrame:
    """Firms just below their segment's p90."""
    return power_users.near_threshold_firms(insights_frame(spark, data_dir, settings), margin)


def power_ratio_trend_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Month-on-month direction of each firm's power-user ratio."""
    return power_users.power_ratio_trend(insights_frame(spark, data_dir, settings))


def segment_power_summary_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Per segment and month: firms, power users, threshold and top-decile firms."""
    return power_users.segment_power_summary(insights_frame(spark, data_dir, settings))


def hybrid_frame(spark: SparkSession, data_dir: str, settings: ReportSettings = S,
                 min_days: int = 5, min_types: int = 2) -> DataFrame:
    days = events.monthly_active_days(staged_events(spark, data_dir, settings), settings.as_of)
    return power_users.hybrid_power_users(engagement_detail(spark, data_dir, settings),
                                          staged_firms(spark, data_dir, settings), days,
                                          min_days, min_types)


def hybrid_power_users_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S,
                              min_days: int = 5, min_types: int = 2) -> DataFrame:
    """Power users by active days, breadth and the segment's p90 of user queries."""
    return hybrid_frame(spark, data_dir, settings, min_days, min_types).drop(*power_users.SEGMENT_VALUES)


# --- approximate ----------------------------------------------------------------

def approx_daily_unique_users_report(spark: SparkSession, data_dir: str,
                                     settings: ReportSettings = S) -> DataFrame:
    """Estimated distinct users per day."""
    return approx.approx_daily_unique_users(raw(spark, data_dir, "telemetry_events"), settings.as_of)


def approx_firm_monthly_users_report(spark: SparkSession, data_dir: str,
                                     settings: ReportSettings = S) -> DataFrame:
    """Estimated distinct users per firm and month."""
    return approx.approx_firm_monthly_users(raw(spark, data_dir, "telemetry_events"),
                                            raw(spark, data_dir, "app_users"), settings.as_of)


def approx_segment_p90_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Segment p90 of firm power-user ratios with an approximate quantile."""
    ins = insights_frame(spark, data_dir, settings).dropna(subset=power_users.SEGMENT_VALUES)
    return approx.approx_quantiles(ins, power_users.SEGMENT, "power_users_ratio", [0.9], ["approx_p90"],
                                   count_name="firms")


def approx_segment_query_quantiles_report(spark: SparkSession, data_dir: str,
                                          settings: ReportSettings = S) -> DataFrame:
    """Approximate quantiles of users' monthly queries per segment."""
    pop = hybrid_frame(spark, data_dir, settings)
    q = approx.approx_quantiles(pop, power_users.SEGMENT, "total_queries", [0.5, 0.9, 0.99],
                                ["q50", "q90", "q99"], count_name="users")
    return q.select(*power_users.SEGMENT, "users", *[F.col(c).cast("long").alias(c) for c in ("q50", "q90", "q99")])


def approx_heavy_users_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Users with at least 1% of a month's events, from a Count-Min sketch."""
    return approx.approx_heavy_users(raw(spark, data_dir, "telemetry_events"))


# --- data quality -----------------------------------------------------------------

RAW_TABLES = ["telemetry_events", "app_users", "crm_firms", "firm_size_snapshots"]
RAW_KEYS = {"telemetry_events": "sessionid", "app_users": "id", "crm_firms": "id__c"}
RAW_ACCEPTED = {
    ("telemetry_events", "eventtype"): ACCEPTED_VALUES[("events", "event_type")],
    ("crm_firms", "practice_area__c"): ACCEPTED_VALUES[("firms", "practice_area")],
    ("crm_firms", "client_base__c"): ACCEPTED_VALUES[("firms", "client_base")],
    ("crm_firms", "client_service_region__c"): ACCEPTED_VALUES[("firms", "client_service_region")],
    ("crm_firms", "client_service_sub_region__c"): ACCEPTED_VALUES[("firms", "client_service_sub_region")],
    ("crm_firms", "market_segment__c"): ACCEPTED_VALUES[("firms", "market_segment")],
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_counts_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """NULLs in every column of the four raw tables."""
    return _union([quality.null_counts(t, raw(spark, data_dir, t)) for t in RAW_TABLES])


def duplicate_keys_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Key values occurring more than once in the raw events, users and firms."""
    return _union([quality.duplicate_keys(t, raw(spark, data_dir, t), k) for t, k in RAW_KEYS.items()])


def accepted_value_violations_report(spark: SparkSession, data_dir: str,
                                     settings: ReportSettings = S) -> DataFrame:
    """Values outside the declared lists for event type and firm classifications."""
    return _union([quality.accepted_value_violations(t, raw(spark, data_dir, t), c, v)
                   for (t, c), v in RAW_ACCEPTED.items()])


def key_constraint_violations_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S,
                                     output_dir: str | None = None) -> DataFrame:
    """Primary-key and not-null violations of the staged events, users and firms.

    A staged table without violations is written to its folder under `output_dir`; one with any isn't.
    """
    staged = {"events": staged_events(spark, data_dir, settings),
              "users": staged_users(spark, data_dir, settings),
              "firms": staged_firms(spark, data_dir, settings)}
    keys = {"events": "session_id", "users": "user_id", "firms": "firm_id"}
    found = materialize(_union([quality.key_constraint_violations(t, df, keys[t], NOT_NULL[t])
                                for t, df in staged.items()]), "constraint_violations")
    blocked = {row["table_name"] for row in found.where("violations > 0").select("table_name").distinct().collect()}
    base = output_dir or new_output_dir(spark, "checked_tables")
    for t, df in staged.items():
        if t not in blocked:
            publish_table(df, f"{base}/{t}", key=[keys[t]], not_null=NOT_NULL[t])
    return found


def _end_of(settings: ReportSettings) -> datetime:
    return datetime.combine(settings.as_of + timedelta(days=1), datetime.min.time())


def source_freshness_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S,
                            max_age_hours: float = 24.0) -> DataFrame:
    """Age of each raw source's newest row against a maximum age."""
    return _union([quality.source_freshness(t, raw(spark, data_dir, t), FRESHNESS_COLUMNS[t],
                                            _end_of(settings), max_age_hours) for t in RAW_TABLES])


def freshness_anomalies_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Unusual gaps in event delivery in the last two days (warn only)."""
    return freshness.freshness_anomalies(spark, raw(spark, data_dir, "telemetry_events"), "ingestedat",
                                       settings.as_of)


def directory_freshness_anomalies_report(spark: SparkSession, data_dir: str,
                                         settings: ReportSettings = S) -> DataFrame:
    """Unusual gaps in updates of the user directory and CRM accounts (warn only)."""
    frames = []
    for t in ("app_users", "crm_firms"):
        r = freshness.freshness_anomalies(spark, raw(spark, data_dir, t), FRESHNESS_COLUMNS[t], settings.as_of)
        frames.append(r.select(F.lit(t).alias("table_name"), "*"))
    return _union(frames)


def freshness_backtest_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S,
                              first_run: date = date(2023, 7, 2)) -> DataFrame:
    """Outcome of the delivery check on each past day, to choose bucket size and direction."""
    return freshness.freshness_backtest(spark, raw(spark, data_dir, "telemetry_events"), "ingestedat",
                                        first_run, settings.as_of)


# --- behaviour ----------------------------------------------------------------------

def feature_paths_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Which feature users turn to next within a day, how often and how soon."""
    events = deduplicated_events(spark, data_dir, settings, bucket_seconds=60, slot="minute")
    return paths.feature_paths(materialize(paths.feature_steps(events, settings.as_of, "minute"), "feature-steps"))


def power_user_drivers_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """How much likelier users of each event kind are to become power users the next month."""
    return paths.power_user_drivers(hybrid_power_users_report(spark, data_dir, settings),
                                    staged_events(spark, data_dir, settings), settings.as_of)


def user_visits_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S,
                       idle_minutes: int = 30) -> DataFrame:
    """Each user's events grouped into visits parted by idle time."""
    events = deduplicated_events(spark, data_dir, settings, bucket_seconds=idle_minutes * 60, slot="slot")
    return visits.user_visits(events, settings.as_of, idle_minutes, "slot")


def power_user_feedback_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Features that power users rate lower or higher than other users do."""
    return usage.power_user_feedback(deduplicated_events(spark, data_dir, settings),
                                     engagement_detail(spark, data_dir, settings, written=False), settings.as_of)


# --- account risk -------------------------------------------------------------------

def firm_deactivation_risk_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Risk score of each active firm, learned from firms already inactive in the CRM."""
    from engagekit.operators.risk import firm_deactivation_risk
    return firm_deactivation_risk(engagement_detail(spark, data_dir, settings),
                                  staged_firms(spark, data_dir, settings), settings)


# --- movement and adoption ------------------------------------------------------------

def firm_health_transitions_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Firms moving between health labels from one month to the next."""
    return firms.firm_health_transitions(firm_usage_summary_frame(spark, data_dir, settings))


def user_reactivation_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S,
                             min_idle_months: int = 2) -> DataFrame:
    """Users active again after two or more idle months, per month and firm."""
    return engagement.user_reactivation(engagement_detail(spark, data_dir, settings), min_idle_months)


def feature_adoption_by_cohort_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Vault and workflow adoption per activation cohort."""
    return cohorts.feature_adoption_by_cohort(staged_events(spark, data_dir, settings),
                                              staged_users(spark, data_dir, settings), settings)


def account_expansion_signals_report(spark: SparkSession, data_dir: str, settings: ReportSettings = S) -> DataFrame:
    """Firms whose active users stay above 90% of headcount for three months running."""
    return firms.account_expansion_signals(firm_usage_summary_frame(spark, data_dir, settings, keep_exact=True))


def feedback_trend_by_event_kind_report(spark: SparkSession, data_dir: str,
                                        settings: ReportSettings = S) -> DataFrame:
    """Monthly mean feedback per event kind and its direction against the previous month."""
    return events.feedback_trend_by_event_kind(staged_events(spark, data_dir, settings), settings.as_of)

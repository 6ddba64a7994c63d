"""Jobs that build and publish the base, core and curated models.

Each job takes a Spark session and the folder holding the raw tables,
stages what it needs, builds its model, enforces the published contract,
checks the key and not-null constraints, and writes the table (facts
partitioned by month).  It returns the published table as read back.
`output_dir` defaults to a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators.cohorts import user_cohort_analysis
from engagekit.operators.engagement import monthly_user_engagement
from engagekit.operators.events import daily_event_summary
from engagekit.operators.firms import firm_usage_summary
from engagekit.operators.power_users import power_user_insights
from engagekit.operators.spines import calendar
from engagekit.plans.inputs import staged_events, staged_firms, staged_users
from engagekit.plans.schema_checks import assert_raw_schema
from engagekit.settings import DEFAULT_SETTINGS, ReportSettings, materialize, new_output_dir
from engagekit.sources.contracts import KEYS, enforce_contract
from engagekit.sources.tables import publish_table

# Columns that each model guarantees non-NULL by construction; a NULL
# there blocks the write.  Declared not-null columns that the data may
# still break (for example a user's missing firm) are reported by the
# quality checks instead.
WRITE_GUARDS: dict[str, list[str]] = {
    "events": ["session_id", "activity_date", "event_id", "created_at"],
    "users": ["user_id"],
    "firms": ["firm_id", "firm_name"],
    "dim_calendar": ["core_calendar_id", "calendar_date"],
    "fact_daily_event_summary": ["activity_date", "event_id", "_unique_key"],
    "fact_monthly_user_engagement": ["activity_month", "user_id", "engagement_level", "_unique_key"],
    "fact_user_cohort_analysis": ["cohort_month"],
    "firm_usage_summary": ["reporting_month", "firm_id", "_unique_key"],
    "power_user_insights": ["activity_month", "firm_id"],
}

# Keys whose NULL parts are values of their own: an event kind without a name, a cohort
# month without activity, users without a firm.
NULL_SAFE_KEYS = {"fact_daily_event_summary", "fact_user_cohort_analysis"}

# Partition column of written event tables (month of the event date).
EVENT_PARTITION = "event_month"

PARTITIONS: dict[str, list[str]] = {
    "fact_daily_event_summary": ["summary_month"],
    "fact_monthly_user_engagement": ["activity_month"],
    "firm_usage_summary": ["reporting_month"],
}


def publish_model(df: DataFrame, name: str, output_dir: str | None, spark: SparkSession) -> DataFrame:
    """Enforce the contract of `name`, check constraints and write it; return the written rows."""
    df = enforce_contract(df, name)
    path = output_dir or new_output_dir(spark, name)
    columns = df.columns
    parts = PARTITIONS.get(name)
    to_write = df
    if parts == ["summary_month"]:
        to_write = df.withColumn("summary_month", F.date_format("activity_date", "yyyy-MM"))
    written = publish_table(to_write, path, partition_by=parts,
                            key=KEYS[name], not_null=WRITE_GUARDS.get(name),
                            null_safe_key=name in NULL_SAFE_KEYS)
    return written.select(*columns)


def stage_events_job(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS,
                     output_dir: str | None = None) -> DataFrame:
    """Stage raw telemetry into the base events table (no filter, no dedupe)."""
    assert_raw_schema(spark, data_dir, "telemetry_events")
    df = enforce_contract(staged_events(spark, data_dir, settings), "events")
    path = output_dir or new_output_dir(spark, "events")
    # Partitioned by event month so later readers prune by date.  Input splits arrive in
    # delivery order and each covers few months, so no shuffle is needed for few files.
    # Repeated deliveries are kept, so the key is not unique here.
    return publish_table(df.withColumn(EVENT_PARTITION, F.date_format("activity_date", "yyyy-MM")),
                         path, partition_by=[EVENT_PARTITION]).select(*df.columns)


def stage_users_job(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS,
                    output_dir: str | None = None) -> DataFrame:
    """Stage the raw user directory into the base users table."""
    assert_raw_schema(spark, data_dir, "app_users")
    return publish_model(staged_users(spark, data_dir, settings), "users", output_dir, spark)


def stage_firms_job(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS,
                    output_dir: str | None = None) -> DataFrame:
    """Stage raw CRM accounts into the base firms table."""
    assert_raw_schema(spark, data_dir, "crm_firms")
    return publish_model(staged_firms(spark, data_dir, settings), "firms", output_dir, spark)


def calendar_job(spark: SparkSession, data_dir: str | None = None,
                 settings: ReportSettings = DEFAULT_SETTINGS, output_dir: str | None = None) -> DataFrame:
    """Build the day calendar dimension."""
    df = calendar(spark, settings.start, settings.as_of, settings.years_ahead, settings.run_ts)
    return publish_model(df, "dim_calendar", output_dir, spark)


def monthly_user_engagement_job(spark: SparkSession, data_dir: str,
                                settings: ReportSettings = DEFAULT_SETTINGS,
                                output_dir: str | None = None) -> DataFrame:
    """Gap-free monthly engagement per eligible user, published partitioned by month."""
    df = monthly_user_engagement(staged_events(spark, data_dir, settings),
                                 staged_users(spark, data_dir, settings), settings)
    return publish_model(df, "fact_monthly_user_engagement", output_dir, spark)


def daily_event_summary_job(spark: SparkSession, data_dir: str,
                            settings: ReportSettings = DEFAULT_SETTINGS,
                            output_dir: str | None = None) -> DataFrame:
    """Gap-free daily usage per event kind, published partitioned by month."""
    df = daily_event_summary(staged_events(spark, data_dir, settings), settings)
    return publish_model(df, "fact_daily_event_summary", output_dir, spark)


def user_cohort_analysis_job(spark: SparkSession, data_dir: str,
                             settings: ReportSettings = DEFAULT_SETTINGS,
                             output_dir: str | None = None) -> DataFrame:
    """The cohort model as defined; months without activity and missing firms are NULL parts of its key."""
    df = user_cohort_analysis(staged_events(spark, data_dir, settings),
                              staged_users(spark, data_dir, settings), settings)
    return publish_model(df, "fact_user_cohort_analysis", output_dir, spark)


def engagement_detail(spark: SparkSession, data_dir: str,
                      settings: ReportSettings = DEFAULT_SETTINGS, written: bool = True) -> DataFrame:
    """Monthly engagement with the detail columns the firm-level rollups need.

    Written to the shared folder by default: most reports built on it use
    it in several branches, and it is the one intermediate that depends on
    the full event table.  A job that reads it once passes `written=False`.
    """
    df = monthly_user_engagement(staged_events(spark, data_dir, settings),
                                 staged_users(spark, data_dir, settings), settings, detail=True)
    return materialize(df, "engagement_detail") if written else df


def published_engagement(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS,
                         output_dir: str | None = None) -> DataFrame:
    """Publish monthly engagement by month, with the exact feedback sums beside its columns, and read it back.

    Firm means need the sums: the published means have two decimals.
    """
    df = engagement_detail(spark, data_dir, settings, written=False)
    path = output_dir or new_output_dir(spark, "fact_monthly_user_engagement")
    return publish_table(df, path, PARTITIONS["fact_monthly_user_engagement"], KEYS["fact_monthly_user_engagement"],
                         WRITE_GUARDS["fact_monthly_user_engagement"]).select(*df.columns)


def firm_usage_summary_job(spark: SparkSession, data_dir: str,
                           settings: ReportSettings = DEFAULT_SETTINGS,
                           output_dir: str | None = None,
                           engagement: DataFrame | None = None) -> DataFrame:
    """Monthly usage, trends, health and growth per active firm, published by month."""
    eng = engagement if engagement is not None else published_engagement(spark, data_dir, settings)
    df = firm_usage_summary(eng, staged_firms(spark, data_dir, settings), settings)
    return publish_model(df, "firm_usage_summary", output_dir, spark)


def power_user_insights_report(spark: SparkSession, data_dir: str,
                               settings: ReportSettings = DEFAULT_SETTINGS,
                               engagement: DataFrame | None = None) -> DataFrame:
    """Power-user penetration per active firm and month (an analysis: not published)."""
    eng = engagement if engagement is not None else engagement_detail(spark, data_dir, settings)
    df = power_user_insights(eng, staged_firms(spark, data_dir, settings), settings)
    return enforce_contract(df, "power_user_insights")

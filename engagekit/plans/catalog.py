"""Build every model from source tables of the catalog and publish it there under its declared name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators.cohorts import user_cohort_analysis
from engagekit.operators.engagement import monthly_user_engagement
from engagekit.operators.events import daily_event_summary
from engagekit.operators.firms import firm_usage_summary
from engagekit.operators.spines import calendar
from engagekit.operators.staging import stage_events, stage_firms, stage_users
from engagekit.plans.models import NULL_SAFE_KEYS, WRITE_GUARDS
from engagekit.plans.schema_checks import SchemaDriftError, compare_schema
from engagekit.settings import DEFAULT_SETTINGS, ReportSettings, materialize
from engagekit.sources.catalog import point_to, publish_to, quoted
from engagekit.sources.contracts import KEYS, enforce_contract
from engagekit.sources.raw import RAW_SCHEMAS, read_as_delivered, source_path

# Catalog names of the raw sources.
SOURCE_TABLES = {"telemetry_events": "events", "app_users": "users", "crm_firms": "firms__c"}
SOURCE_DATABASE, MODEL_DATABASE = "product_raw", "product_analytics_models"
PARTITIONS = {"fact_monthly_user_engagement": ["activity_month"], "firm_usage_summary": ["reporting_month"]}


def register_sources(spark: SparkSession, data_dir: str, database: str = SOURCE_DATABASE) -> None:
    """Give the raw tables of a folder their catalog names."""
    for source, name in SOURCE_TABLES.items():
        point_to(spark, database, name, source_path(data_dir, source), read_as_delivered(spark, data_dir, source).schema)


def read_catalog_source(spark: SparkSession, database: str, source: str) -> DataFrame:
    """A raw source by its catalog name; drift from its declared columns and types stops here."""
    df = spark.table(quoted(database, SOURCE_TABLES[source]))
    drift = [row for row in compare_schema(source, df.schema, RAW_SCHEMAS[source]) if row[4] != "ok"]
    if drift:
        raise SchemaDriftError(f"{source}: {drift}")
    return df


def publish_models(spark: SparkSession, sources: str = SOURCE_DATABASE, database: str = MODEL_DATABASE,
                   settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Build eight tables in order of dependence, each from those published before it.

    Contracts and constraints are enforced before a table takes its name; a later run replaces the tables.
    Returns table_name, row_count and column_count as read back from the catalog.
    """
    if sources == database:
        raise ValueError("raw and published tables share names, so they need two databases")
    published: dict[str, DataFrame] = {}

    def publish(name: str, df: DataFrame) -> DataFrame:
        # Repeated deliveries are kept, so events have no unique key here.
        published[name] = publish_to(database, name, enforce_contract(df, name), PARTITIONS.get(name),
                                     None if name == "events" else KEYS[name], WRITE_GUARDS[name], name in NULL_SAFE_KEYS)
        return published[name]

    events = publish("events", stage_events(read_catalog_source(spark, sources, "telemetry_events"), settings.run_ts))
    users = publish("users", stage_users(read_catalog_source(spark, sources, "app_users"), settings.run_ts))
    firms = publish("firms", stage_firms(read_catalog_source(spark, sources, "crm_firms"), settings.run_ts))
    publish("dim_calendar", calendar(spark, settings.start, settings.as_of, settings.years_ahead, settings.run_ts))
    publish("fact_daily_event_summary", daily_event_summary(events, settings))
    # Firm means need the exact feedback sums, which the published engagement table doesn't carry.
    detail = materialize(monthly_user_engagement(events, users, settings, detail=True), "engagement_detail")
    publish("fact_monthly_user_engagement", detail.drop("month", "feedback_sum"))
    publish("fact_user_cohort_analysis", user_cohort_analysis(events, users, settings))
    publish("firm_usage_summary", firm_usage_summary(detail, firms, settings))
    counts = [table.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"),
                        F.lit(len(table.columns)).cast("long").alias("column_count")) for name, table in published.items()]
    result = counts[0]
    for count in counts[1:]:
        result = result.unionAll(count)
    return result


def publish_to_catalog_job(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Name the raw tables of a folder in the catalog, then build and publish all models from there."""
    register_sources(spark, data_dir)
    return publish_models(spark, settings=settings)

"""Jobs on repaired events and on months restated by late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators import repair, restatements
from engagekit.operators.cube import usage_cube
from engagekit.operators.dedupe import dedupe_events
from engagekit.plans.inputs import staged_events, staged_firms, staged_users
from engagekit.settings import DEFAULT_SETTINGS, ReportSettings, materialize, new_output_dir
from engagekit.sources.tables import finish_merge, merge_partitions, publish_table, table_exists

CLOSED_PARTITION = ["reporting_month"]


def clean_attributed_events_job(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS,
                                output_dir: str | None = None) -> DataFrame:
    """Write one clean event table for all reports (`events`), and what could not be repaired (`unresolved`)."""
    base = output_dir or new_output_dir(spark, "clean_events")
    users, firms = staged_users(spark, data_dir, settings), staged_firms(spark, data_dir, settings)
    events = dedupe_events(staged_events(spark, data_dir, settings, keep_ingested_at=True))
    # Only what the clean table needs is written and moved.
    events = materialize(events.select(*[c for c in events.columns if c in repair.CLEAN_EVENT_COLUMNS]), "deduplicated")
    attributed = materialize(repair.attributed_users(events, users, firms), "attributed_users")
    publish_table(repair.unresolved(events, users, firms, attributed), f"{base}/unresolved")
    return publish_table(repair.attribute_events(events, attributed), f"{base}/events", key=["session_id"]).select(
        *repair.CLEAN_EVENT_COLUMNS)


def usage_cube_report(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Exact usage, users and firms at every level of period, product area and firm group."""
    return usage_cube(clean_attributed_events_job(spark, data_dir, settings), settings.as_of)


def month_close_restatements_job(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS,
                                 output_dir: str | None = None) -> DataFrame:
    """Close the months before `as_of` that aren't closed yet, and compare all closed figures with today's.

    Closed figures are a table of their own, one partition a month.  A later run with the same
    `output_dir` adds months to it and leaves the others as they are.
    """
    table = f"{output_dir or new_output_dir(spark, 'month_close')}/closed_firm_months"
    firms = staged_firms(spark, data_dir, settings)
    versions = materialize(restatements.usage_versions(
        staged_events(spark, data_dir, settings, keep_ingested_at=True), staged_users(spark, data_dir, settings), settings),
        "usage_versions")
    over = F.col("reporting_month") < settings.as_of_month.strftime("%Y-%m")
    closing = restatements.firm_figures(versions, firms, restatements.OWN_CLOSE, restatements.NEXT_CLOSE, settings).where(over)
    if table_exists(spark, table):
        finish_merge(spark, table, CLOSED_PARTITION)
        closing = closing.join(_closed(spark, table, closing).select("reporting_month").distinct(), "reporting_month", "left_anti")
    merge_partitions(closing, table, CLOSED_PARTITION)
    now = restatements.firm_figures(versions, firms, restatements.TODAY, restatements.TODAY, settings)
    return restatements.compare_versions(_closed(spark, table, closing), now)


def _closed(spark: SparkSession, table: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(table)

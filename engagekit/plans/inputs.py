"""Staged inputs shared by the report jobs.

Each job reads the raw sources from a data folder with their declared
schemas and stages them.  Nothing is materialized here: staging is a
projection that Catalyst fuses into the scan, so a report that needs
three columns reads three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagekit.operators.staging import stage_events, stage_firms, stage_users
from engagekit.settings import DEFAULT_SETTINGS, ReportSettings
from engagekit.sources.raw import read_source


def staged_events(spark: SparkSession, data_dir: str,
                  settings: ReportSettings = DEFAULT_SETTINGS, keep_ingested_at: bool = False) -> DataFrame:
    return stage_events(read_source(spark, data_dir, "telemetry_events"), settings.run_ts,
                        keep_ingested_at=keep_ingested_at)


def staged_users(spark: SparkSession, data_dir: str,
                 settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    return stage_users(read_source(spark, data_dir, "app_users"), settings.run_ts)


def staged_firms(spark: SparkSession, data_dir: str,
                 settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    return stage_firms(read_source(spark, data_dir, "crm_firms"), settings.run_ts)


def raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_source(spark, data_dir, table)

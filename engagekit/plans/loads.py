"""Loading jobs: validated staging, incremental merges and the full model build.

These jobs write tables and keep them current:

* `quarantine_events_job` publishes clean staged events and quarantines
  the rest with a reason; the row counts must reconcile.
* `engagement_restatement_merge_job` keeps the published monthly
  engagement table current by restating only the user-months that newly
  delivered events touch, recording a delivery high-water mark.
* `daily_summary_incremental_job` extends the published daily summary
  batch by batch, re-merging days that received late rows.
* `build_all_models_job` stages the sources and builds every model in
  dependency order, enforcing contracts.

Merges are exact: a touched key is recomputed from all events delivered
so far rather than patched with deltas, so rerunning a step after a stop
gives the same table.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.columns import month_label, ntz
from engagekit.operators import validation
from engagekit.operators.engagement import finish_engagement, fill_user_months, monthly_user_activity
from engagekit.operators.events import (DAILY_SUMMARY_COLUMNS, EVENT_IDENTITY, daily_event_activity,
                                         daily_event_summary, fill_event_days)
from engagekit.operators.firms import firm_usage_summary
from engagekit.operators.power_users import power_user_insights
from engagekit.operators.spines import calendar, day_spine, month_spine
from engagekit.operators.staging import eligible_users
from engagekit.plans.inputs import staged_events, staged_firms, staged_users
from engagekit.plans.models import EVENT_PARTITION, publish_model
from engagekit.plans.schema_checks import assert_raw_schema
from engagekit.settings import DEFAULT_SETTINGS, ReportSettings, materialize, new_output_dir
from engagekit.sources.contracts import CONTRACTS, enforce_contract
from engagekit.sources.tables import expose, finish_merge, merge_partitions, publish_table, table_exists

S = DEFAULT_SETTINGS
EVENT_COLUMNS = [c.split()[0] for c in CONTRACTS["events"].split(", ")]


class ReconciliationError(RuntimeError):
    """Clean and quarantined rows do not add up to the input rows."""


# --- validated staging ----------------------------------------------------------

def quarantine_events_job(spark: SparkSession, data_dir: str, settings: ReportSettings = S,
                          output_dir: str | None = None) -> DataFrame:
    """Publish clean staged events and quarantine the rest; return the quarantined rows."""
    assert_raw_schema(spark, data_dir, "telemetry_events")
    events = staged_events(spark, data_dir, settings, keep_ingested_at=True)
    users = staged_users(spark, data_dir, settings)
    base = output_dir or new_output_dir(spark, "validated_events")
    classified = materialize(validation.classify_events(events, users, settings.as_of), "classified_events")
    clean_path, quarantine_path = f"{base}/events", f"{base}/quarantine"
    (validation.clean(classified, EVENT_COLUMNS)
     .withColumn(EVENT_PARTITION, F.date_format("activity_date", "yyyy-MM"))
     .write.mode("overwrite").partitionBy(EVENT_PARTITION).parquet(clean_path))
    validation.quarantined(classified).write.mode("overwrite").parquet(quarantine_path)
    n_in = events.count()
    n_clean = spark.read.parquet(clean_path).count()
    held = spark.read.parquet(quarantine_path)
    if n_clean + held.count() != n_in:
        raise ReconciliationError(f"input {n_in} != clean {n_clean} + quarantined {held.count()}")
    return held.select(*validation.QUARANTINE_COLUMNS)


# --- incremental engagement ------------------------------------------------------

def _read_state(spark: SparkSession, path: str) -> dict:
    if not table_exists(spark, path):
        return {}
    rows = spark.read.json(path).orderBy(F.col("run").desc()).limit(1).collect()
    return rows[0].asDict() if rows else {}


def _write_state(spark: SparkSession, path: str, state: dict) -> None:
    spark.createDataFrame([(json.dumps(state, default=str),)], "value string") \
        .write.mode("append").text(path)


def restate_engagement(events: DataFrame, users: DataFrame, touched: DataFrame,
                       settings: ReportSettings) -> DataFrame:
    """Engagement rows for the touched (user_id, month) keys, recomputed from all events."""
    eligible = eligible_users(users, settings.as_of).select("user_id", "firm_id", "cohort_month")
    spine = month_spine(eligible, "cohort_month", settings.start, settings.as_of)
    spine = spine.join(touched, ["user_id", "month"], "left_semi")
    months = touched.select("month").distinct()
    ev = events.join(months.withColumnRenamed("month", "_m"),
                     F.trunc("activity_date", "month") == F.col("_m"), "left_semi")
    activity = monthly_user_activity(ev, settings.as_of).join(touched, ["user_id", "month"], "left_semi")
    return finish_engagement(fill_user_months(spine, activity, settings.as_of), settings)


def engagement_restatement_merge_job(spark: SparkSession, data_dir: str, settings: ReportSettings = S,
                                     first_cutoff: datetime = datetime(2024, 4, 20),
                                     output_dir: str | None = None) -> DataFrame:
    """Publish engagement from deliveries before `first_cutoff`, then merge the rest.

    Run 1 builds the table from the first deliveries.  Run 2 finds the
    user-months touched by later deliveries, recomputes exactly those
    from all delivered events, and overwrites only the months they fall
    in.  The high-water mark of delivery time is recorded after each run;
    a rerun restates at most the rows delivered at that very time and
    leaves the table unchanged.
    """
    base = output_dir or new_output_dir(spark, "engagement_merge")
    table, state_path = f"{base}/fact_monthly_user_engagement", f"{base}/_state"
    events = staged_events(spark, data_dir, settings, keep_ingested_at=True)
    users = staged_users(spark, data_dir, settings)
    for cutoff in (first_cutoff, None):
        merge_engagement_deliveries(spark, events, users, table, state_path, settings, cutoff)
    # A rerun of the last step finds no new deliveries.
    merge_engagement_deliveries(spark, events, users, table, state_path, settings, None)
    return spark.read.parquet(table).select(*[c.split()[0] for c in CONTRACTS["fact_monthly_user_engagement"].split(", ")])


def merge_engagement_deliveries(spark: SparkSession, events: DataFrame, users: DataFrame, table: str,
                                state_path: str, settings: ReportSettings,
                                cutoff: datetime | None) -> None:
    """Merge deliveries after the recorded high-water mark (and before `cutoff`) into `table`."""
    state = _read_state(spark, state_path)
    hwm = state.get("high_water_mark")
    delivered = events if cutoff is None else events.filter(F.col("ingested_at") < ntz(cutoff))
    if hwm is None:
        from engagekit.operators.engagement import monthly_user_engagement
        df = enforce_contract(monthly_user_engagement(delivered, users, settings),
                              "fact_monthly_user_engagement")
        publish_table(df, table, partition_by=["activity_month"], key=["user_id", "activity_month"])
    else:
        finish_merge(spark, table, ["activity_month"])
        # Rows may still arrive with the mark's own time, so these are taken again; that changes nothing.
        fresh = delivered.filter(F.col("ingested_at") >= F.lit(hwm).cast("timestamp_ntz"))
        touched = (fresh.filter(F.col("user_id").isNotNull()
                                & (F.col("activity_date") <= F.lit(settings.as_of)))
                   .select("user_id", F.trunc("activity_date", "month").alias("month")).distinct())
        touched = materialize(touched, "touched_user_months")
        if touched.limit(1).count() == 0:
            return
        updated = restate_engagement(delivered, users, touched, settings)
        months = touched.select(month_label("month").alias("activity_month")).distinct()
        current = spark.read.parquet(table).join(months, "activity_month", "left_semi")
        kept = current.join(updated.select("user_id", "activity_month"), ["user_id", "activity_month"],
                            "left_anti")
        merged = kept.unionByName(updated.select(*kept.columns))
        merge_partitions(merged, table, ["activity_month"])
    new_hwm = delivered.agg(F.max("ingested_at")).first()[0]
    _write_state(spark, state_path, {"run": (state.get("run") or 0) + 1,
                                     "high_water_mark": str(new_hwm)})


# --- incremental daily summary ---------------------------------------------------

DAILY_BATCH_BOUNDS = [datetime(2024, 3, 1), datetime(2024, 4, 1), datetime(2024, 4, 20)]


def daily_summary_incremental_job(spark: SparkSession, data_dir: str, settings: ReportSettings = S,
                                  bounds: list[datetime] | None = None,
                                  output_dir: str | None = None) -> DataFrame:
    """Merge delivery batches one by one into the published daily summary.

    Batches are split at delivery times `bounds`.  Each run restates the
    (event identity, day) rows its batch touches, plus every row of an
    identity whose launch day moved earlier, computed from all events
    delivered up to that batch; processed batches are recorded, and a
    rerun of a recorded batch changes nothing.
    """
    bounds = bounds or DAILY_BATCH_BOUNDS
    base = output_dir or new_output_dir(spark, "daily_summary_incremental")
    table, log = f"{base}/fact_daily_event_summary", f"{base}/_batches"
    events = staged_events(spark, data_dir, settings, keep_ingested_at=True)
    edges = [None] + list(bounds) + [None]
    for i in range(len(edges) - 1):
        merge_daily_batch(spark, events, table, log, settings, i, edges[i], edges[i + 1])
    merge_daily_batch(spark, events, table, log, settings, len(edges) - 2, edges[-2], edges[-1])
    return spark.read.parquet(table).select(*DAILY_SUMMARY_COLUMNS)


def _processed_batches(spark: SparkSession, log: str) -> set[int]:
    if not table_exists(spark, log):
        return set()
    return {r[0] for r in spark.read.schema("batch long").json(log).collect()}


def merge_daily_batch(spark: SparkSession, events: DataFrame, table: str, log: str,
                      settings: ReportSettings, batch: int, lo: datetime | None,
                      hi: datetime | None) -> None:
    """Merge one delivery batch into the published daily summary.

    Restated keys are the (identity, day) pairs the batch delivered rows
    for, plus every day of an identity whose launch day moved earlier (or
    that is new).  Only events of restated keys are aggregated, from all
    deliveries up to the batch, and only the months they fall in are
    rewritten.
    """
    if batch in _processed_batches(spark, log):
        return
    ing = F.col("ingested_at")
    delivered = (events if hi is None else events.filter(ing < ntz(hi))).filter(
        F.col("activity_date") <= F.lit(settings.as_of))
    # A first build that was stopped left no success mark and starts anew.
    if not table_exists(spark, f"{table}/_SUCCESS"):
        summary = daily_event_summary(delivered.drop("ingested_at"), settings)
        publish_table(enforce_contract(summary, "fact_daily_event_summary")
                      .withColumn("summary_month", F.date_format("activity_date", "yyyy-MM")),
                      table, partition_by=["summary_month"])
    else:
        finish_merge(spark, table, ["summary_month"])
        current = spark.read.parquet(table)
        in_batch = delivered if lo is None else delivered.filter(ing >= ntz(lo))
        ident = F.struct(*EVENT_IDENTITY).alias("_id")
        touched = materialize(in_batch.select(ident, "activity_date").distinct(), "daily_touched")
        old_launch = current.select(ident, "event_launch_date").distinct()
        batch_first = touched.groupBy("_id").agg(F.min("activity_date").alias("_first"))
        launch = (batch_first.join(old_launch, "_id", "left")
                  .select("_id", F.least("_first", "event_launch_date").alias("event_launch_date"),
                          (F.col("event_launch_date").isNull()
                           | (F.col("_first") < F.col("event_launch_date"))).alias("_moved")))
        launch = materialize(launch, "daily_launch")
        moved_days = day_spine(launch.filter("_moved"), "event_launch_date", settings.as_of,
                               out_col="activity_date").select("_id", "activity_date")
        keys = materialize(touched.unionByName(moved_days).distinct(), "daily_restated_keys")
        # Unmoved identities keep their launch; moved ones take the new one.
        all_launch = (old_launch.join(launch.select("_id", F.col("event_launch_date").alias("_new")), "_id", "full")
                      .select("_id", F.coalesce("_new", "event_launch_date").alias("event_launch_date")))
        spine = (keys.join(all_launch, "_id", "left")
                 .select(*[F.col(f"_id.{c}").alias(c) for c in EVENT_IDENTITY], "activity_date",
                         "event_launch_date"))
        relevant = delivered.select(ident, *delivered.columns).join(keys, ["_id", "activity_date"], "left_semi")
        daily = daily_event_activity(relevant.drop("_id", "ingested_at"), settings.as_of)
        restated = fill_event_days(spine, daily, settings).withColumn(
            "summary_month", F.date_format("activity_date", "yyyy-MM"))
        restated = materialize(restated, "daily_restated")
        months = restated.select("summary_month").distinct()
        cur = current.join(months, "summary_month", "left_semi")
        kept = (cur.withColumn("_id", F.struct(*EVENT_IDENTITY))
                .join(keys, ["_id", "activity_date"], "left_anti").drop("_id"))
        merged = kept.unionByName(restated.select(*kept.columns))
        merge_partitions(merged, table, ["summary_month"])
    spark.createDataFrame([(batch,)], "batch long").write.mode("append").json(log)


# --- full build --------------------------------------------------------------------

def build_all_models_job(spark: SparkSession, data_dir: str, settings: ReportSettings = S,
                         output_dir: str | None = None) -> DataFrame:
    """Stage the sources and build every model in dependency order.

    Every table is written under `output_dir` and exposed in the session
    as a view named after it (for example `firm_usage_summary`).  Returns
    one row per published table with its location and row count.
    Monthly engagement (with the feedback sums its rollups need) is
    written once and read back by the engagement table, the firm summary
    and the power-user analysis.
    """
    base = output_dir or new_output_dir(spark, "models")
    built = []

    def record(name: str, df: DataFrame, path: str) -> DataFrame:
        built.append((name, path, df.count()))
        return expose(df, name)

    for table, raw_name in (("events", "telemetry_events"), ("users", "app_users"), ("firms", "crm_firms")):
        assert_raw_schema(spark, data_dir, raw_name)
    events = enforce_contract(staged_events(spark, data_dir, settings), "events")
    publish_table(events.withColumn(EVENT_PARTITION, F.date_format("activity_date", "yyyy-MM")),
                  f"{base}/events", partition_by=[EVENT_PARTITION])
    events = record("events", spark.read.parquet(f"{base}/events").select(*events.columns), f"{base}/events")
    users = record("users", publish_model(staged_users(spark, data_dir, settings), "users",
                                          f"{base}/users", spark), f"{base}/users")
    firms = record("firms", publish_model(staged_firms(spark, data_dir, settings), "firms",
                                          f"{base}/firms", spark), f"{base}/firms")
    record("dim_calendar", publish_model(calendar(spark, settings.start, settings.as_of,
                                                  settings.years_ahead, settings.run_ts),
                                         "dim_calendar", f"{base}/dim_calendar", spark), f"{base}/dim_calendar")
    from engagekit.operators.cohorts import user_cohort_analysis
    from engagekit.operators.engagement import monthly_user_engagement
    record("fact_daily_event_summary",
           publish_model(daily_event_summary(events, settings), "fact_daily_event_summary",
                         f"{base}/fact_daily_event_summary", spark), f"{base}/fact_daily_event_summary")
    detail = materialize(monthly_user_engagement(events, users, settings, detail=True), "engagement_detail")
    record("fact_monthly_user_engagement",
           publish_model(detail.drop("month", "feedback_sum"), "fact_monthly_user_engagement",
                         f"{base}/fact_monthly_user_engagement", spark),
           f"{base}/fact_monthly_user_engagement")
    record("fact_user_cohort_analysis",
           publish_model(user_cohort_analysis(events, users, settings), "fact_user_cohort_analysis",
                         f"{base}/fact_user_cohort_analysis", spark),
           f"{base}/fact_user_cohort_analysis")
    record("firm_usage_summary",
           publish_model(firm_usage_summary(detail, firms, settings), "firm_usage_summary",
                         f"{base}/firm_usage_summary", spark), f"{base}/firm_usage_summary")
    insights = enforce_contract(power_user_insights(detail, firms, settings), "power_user_insights")
    insights.write.mode("overwrite").parquet(f"{base}/power_user_insights")
    record("power_user_insights", spark.read.parquet(f"{base}/power_user_insights"),
           f"{base}/power_user_insights")
    return spark.createDataFrame(built, "table_name string, location string, row_count long")

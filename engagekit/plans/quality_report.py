"""Run every declared data test on the staged and published tables.

The declared tests are the contracts' not-null columns, one uniqueness
test per table, the accepted-value lists and a freshness check per table.
Each table is built once (and written), then every test on it is a small
aggregation; the report has one row per test with its failure count,
severity and status.  Freshness only warns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators import quality
from engagekit.operators.freshness import freshness_anomalies
from engagekit.plans.loads import build_all_models_job
from engagekit.settings import DEFAULT_SETTINGS, ReportSettings, new_output_dir
from engagekit.sources.contracts import ACCEPTED_VALUES, NOT_NULL

S = DEFAULT_SETTINGS

# The column each table's uniqueness test runs on.
UNIQUE_TESTS = {
    "events": "session_id",
    "users": "user_id",
    "firms": "firm_id",
    "dim_calendar": "core_calendar_id",
    "fact_daily_event_summary": "_unique_key",
    "fact_monthly_user_engagement": "_unique_key",
    "fact_user_cohort_analysis": "_unique_key",
    "firm_usage_summary": "_unique_key",
}

# The column whose arrivals each table's freshness test watches.
FRESHNESS_TESTS = {
    "events": "created_at",
    "users": "sys_modified_at",
    "firms": "sys_modified_at",
    "dim_calendar": "_updated_at",
    "fact_daily_event_summary": "_updated_at",
    "fact_monthly_user_engagement": "_updated_at",
    "fact_user_cohort_analysis": "_updated_at",
    "firm_usage_summary": "_updated_at",
}

REPORT_DDL = ("table_name string, test_name string, column_name string, failures long, "
              "severity string, status string")


def _outcome(table: str, test: str, column: str, failures, severity: str = "error") -> DataFrame:
    return failures.select(
        F.lit(table).alias("table_name"), F.lit(test).alias("test_name"), F.lit(column).alias("column_name"),
        F.col("failures").cast("long").alias("failures"), F.lit(severity).alias("severity"),
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))


def table_tests(spark: SparkSession, name: str, df: DataFrame, settings: ReportSettings) -> list[DataFrame]:
    out = []
    nn = NOT_NULL.get(name, [])
    if nn:
        counts = quality.null_counts(name, df.select(*nn))
        out.append(counts.select(
            "table_name", F.lit("not_null").alias("test_name"), "column_name",
            F.col("null_count").alias("failures"), F.lit("error").alias("severity"),
            F.when(F.col("null_count") == 0, "pass").otherwise("fail").alias("status")))
    key = UNIQUE_TESTS.get(name)
    if key:
        dups = quality.duplicate_keys(name, df, key).agg(F.count(F.lit(1)).alias("failures"))
        out.append(_outcome(name, "unique", key, dups))
    for (t, c), values in ACCEPTED_VALUES.items():
        if t == name:
            bad = (quality.accepted_value_violations(name, df, c, values)
                   .agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("failures")))
            out.append(_outcome(name, "accepted_values", c, bad))
    ts = FRESHNESS_TESTS.get(name)
    if ts:
        fresh = freshness_anomalies(spark, df, ts, settings.as_of)
        out.append(fresh.agg(
            F.count_if(F.col("is_anomaly")).alias("failures"),
            F.max(F.col("status") == "insufficient_history").alias("_ih")).select(
            F.lit(name).alias("table_name"), F.lit("freshness_anomalies").alias("test_name"),
            F.lit(ts).alias("column_name"), F.col("failures").cast("long"), F.lit("warn").alias("severity"),
            F.when(F.col("_ih"), "insufficient_history").when(F.col("failures") > 0, "warn")
            .otherwise("pass").alias("status")))
    return out


def quality_report_job(spark: SparkSession, data_dir: str, settings: ReportSettings = S,
                       output_dir: str | None = None) -> DataFrame:
    """Build the models, then report one outcome per declared test."""
    base = output_dir or new_output_dir(spark, "quality")
    built = build_all_models_job(spark, data_dir, settings, output_dir=f"{base}/models").collect()
    frames = []
    for row in built:
        if row["table_name"] in UNIQUE_TESTS or row["table_name"] in NOT_NULL:
            frames += table_tests(spark, row["table_name"], spark.read.parquet(row["location"]), settings)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

"""Invariants of the models on the sample and dirty tables."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from engagekit.operators.cohorts import cohort_retention
from engagekit.operators.engagement import monthly_user_engagement
from engagekit.operators.events import daily_event_summary
from engagekit.operators.firms import firm_usage_summary
from engagekit.plans.inputs import staged_events, staged_firms, staged_users
from engagekit.settings import ReportSettings

SETTINGS = ReportSettings()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_engagement_keys_unique_and_months_gap_free(spark, data_dir):
    eng = monthly_user_engagement(staged_events(spark, data_dir), staged_users(spark, data_dir))
    assert eng.groupBy("user_id", "activity_month").count().filter("count > 1").count() == 0
    spans = (eng.groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("n"), F.min("activity_month").alias("first"))
             .withColumn("months", F.months_between(F.lit(date(2024, 4, 1)),
                                                    F.to_date(F.concat("first", F.lit("-01")))) + 1))
    assert spans.filter(F.col("n") != F.col("months")).count() == 0


def test_daily_totals_reconcile_with_events(spark, data_dir):
    events = staged_events(spark, data_dir)
    summary = daily_event_summary(events)
    in_range = events.filter(F.col("activity_date") <= F.lit(SETTINGS.as_of)).count()
    assert summary.agg(F.sum("total_queries")).first()[0] == in_range


def test_retention_rate_within_bounds(spark, data_dir):
    r = cohort_retention(staged_events(spark, data_dir), staged_users(spark, data_dir))
    assert r.filter((F.col("retention_rate") < 0) | (F.col("retention_rate") > 1)).count() == 0
    assert r.filter(F.col("retained_users") > F.col("users_in_cohort")).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    def build():
        eng = monthly_user_engagement(staged_events(spark, data_dir), staged_users(spark, data_dir), detail=True)
        df = firm_usage_summary(eng, staged_firms(spark, data_dir))
        return sorted(tuple(str(v) for v in r) for r in df.drop("_updated_at").collect())
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = build()
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = build()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert few == many

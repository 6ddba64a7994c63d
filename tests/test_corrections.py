"""Cases worked out by hand: flat feedback, idle users, hidden drift, late repeats and stopped merges."""

import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from engagekit.operators.firms import account_expansion_signals, firm_usage_summary
from engagekit.operators.staging import stage_firms
from engagekit.plans import models, reports
from engagekit.plans.schema_checks import SchemaDriftError, assert_raw_schema, raw_schema_check
from engagekit.settings import ReportSettings, new_output_dir
from engagekit.sources import tables
from engagekit.sources.raw import RAW_SCHEMAS
from engagekit.sources.tables import ConstraintError, table_exists
from engagekit.streaming.jobs import session_dedupe_stream

SETTINGS = ReportSettings(as_of=date(2024, 3, 31), start=date(2024, 2, 1))


def _summary(spark, users, **options):
    """Firm F's summary from (user, month, queries, feedback sum, feedbacks)."""
    detail = spark.createDataFrame(
        [(user, "F", date(2024, month, 1), queries, 0, score, count) for user, month, queries, score, count in users],
        "user_id string, firm_id string, month date, total_queries long, total_documents_uploaded long, "
        "feedback_sum long, feedbacks_submitted long")
    raw = {f.name: None for f in RAW_SCHEMAS["crm_firms"].fields} | {
        "id__c": "F", "account_name__c": "Made up", "firm_size__c": 3.0, "arr_in_usd__c": Decimal("1000.00"),
        "is_active__c": True, "created_at__c": datetime(2024, 1, 1), "last_modified_date__c": datetime(2024, 1, 1)}
    firms = stage_firms(spark.createDataFrame([tuple(raw.values())], RAW_SCHEMAS["crm_firms"]), SETTINGS.run_ts)
    return firm_usage_summary(detail, firms, SETTINGS, **options)


def test_equal_means_of_user_means_are_flat(spark):
    first, second = [(4, 3), (4, 3), (7, 3)], [(1, 1), (2, 1), (2, 1)]
    users = [(f"u{i}", month, 1, *score) for month, scores in ((2, first), (3, second)) for i, score in enumerate(scores)]
    trends = {r.reporting_month: r.average_feedback_score_trend for r in _summary(spark, users).collect()}
    assert trends["2024-03"] == "flat"


@pytest.mark.parametrize("queries, months", [(0, 0), (5, 1)])
def test_idle_users_make_no_expansion_candidate(spark, queries, months):
    users = [(f"u{i}", month, queries, 0, 0) for month in (2, 3) for i in range(3)]
    found = account_expansion_signals(_summary(spark, users, keep_exact=True), min_months=2).collect()
    assert len(found) == months


def _delivery(spark, sessions, folder):
    rows = [tuple({"sessionid": session, "ingestedat": at, "eventts": at}.get(f.name)
                  for f in RAW_SCHEMAS["telemetry_events"].fields) for session, at in sessions]
    spark.createDataFrame(rows, RAW_SCHEMAS["telemetry_events"]).coalesce(1).write.mode("append").parquet(folder)


def test_drift_in_a_later_file_is_found(spark, tmp_path):
    table = f"{tmp_path}/telemetry_events.parquet"
    _delivery(spark, [("a", datetime(2024, 1, 1))], table)
    spark.createDataFrame([("b", 1)], "sessionid string, surprise int").write.mode("append").parquet(table)
    found = {r.column_name: r.status for r in raw_schema_check(spark, str(tmp_path), ["telemetry_events"]).collect()}
    assert found["surprise"] == "extra" and found["userid"] == "missing" and found["sessionid"] == "ok"
    with pytest.raises(SchemaDriftError):
        assert_raw_schema(spark, str(tmp_path), "telemetry_events")


def test_session_delivered_again_after_months_is_dropped(spark, tmp_path):
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"
    _delivery(spark, [("a", datetime(2024, 1, 1))], landing)
    assert session_dedupe_stream(spark, landing, out).count() == 1
    _delivery(spark, [("a", datetime(2024, 3, 16)), ("b", datetime(2024, 3, 16))], landing)
    assert sorted(r.sessionid for r in session_dedupe_stream(spark, landing, out).collect()) == ["a", "b"]


def test_stream_stops_at_a_file_with_other_columns(spark, tmp_path):
    spark.createDataFrame([("b", 1)], "sessionid string, surprise int").write.parquet(f"{tmp_path}/landing")
    with pytest.raises(Exception, match="SchemaDriftError"):
        session_dedupe_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/out")


def test_stopped_merge_is_completed(spark, monkeypatch):
    table = new_output_dir(spark, "stopped-merge")
    tables.merge_partitions(spark.createDataFrame([("jan", 1), ("feb", 1)], "month string, n int"), table, ["month"])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(tables, "overwrite_partitions", stop)
        tables.merge_partitions(spark.createDataFrame([("feb", 2)], "month string, n int"), table, ["month"])
    tables.finish_merge(spark, table, ["month"])
    assert sorted(tuple(r) for r in spark.read.parquet(table).select("month", "n").collect()) == [("feb", 2), ("jan", 1)]


def test_training_starts_two_months_before_the_first_checked_day():
    from engagekit.operators.freshness import training_start
    assert training_start(date(2024, 3, 1), 2) == date(2024, 1, 1)
    assert training_start(date(2024, 4, 30), 2) == date(2024, 2, 29)
    assert training_start(date(2024, 1, 31), 2) == date(2023, 11, 30)


def test_tables_with_violations_are_not_written(spark):
    # Made-up directory rows; one user has no last name.
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder, out = new_output_dir(spark, "violations"), new_output_dir(spark, "checked")
    firms = spark.read.parquet(f"{source}/crm_firms.parquet")
    text = {f.name: "x" for f in firms.schema if f.dataType.typeName() == "string" and f.name != "id__c"}
    firms.na.fill(text).na.fill(1.0).withColumn("arr_in_usd__c", F.lit(1).cast("decimal(18,2)")).write.parquet(f"{folder}/crm_firms.parquet")
    for table in ("app_users", "telemetry_events"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    found = reports.key_constraint_violations_report(spark, folder, output_dir=out)
    bad = {r.table_name for r in found.where("violations > 0").collect()}
    assert found.count() == 26 and bad == {"events", "users"}
    assert table_exists(spark, f"{out}/firms") and not table_exists(spark, f"{out}/users")


def test_a_repeated_cohort_key_blocks_the_write(spark):
    out = new_output_dir(spark, "cohort-test")
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = models.user_cohort_analysis_job(spark, source, output_dir=out)
    count = rows.count()
    # NULL parts of the key equal each other, so a row with NULLs must not come twice either.
    double = rows.unionAll(rows.where("reporting_month is null").limit(1))
    with pytest.raises(ConstraintError):
        models.publish_model(double, "fact_user_cohort_analysis", out, spark)
    assert spark.read.parquet(out).count() == count

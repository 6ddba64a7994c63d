"""Repaired references, and closed months that stay as they were, on rows made up here."""

import os

from pyspark.sql import functions as F

from engagekit.operators import repair
from engagekit.plans.attribution import clean_attributed_events_job, month_close_restatements_job
from engagekit.settings import new_output_dir


def test_references_are_followed_only_if_one_row_fits(spark):
    events = spark.createDataFrame(
        [("e1", "usr_A"), ("e2", " USR_b\t"), ("e3", "usr_c"), ("e4", "usr_C"), ("e5", "nobody"), ("e6", None), ("e7", " usr_A")],
        "session_id string, user_id string").select(
        "*", F.lit(None).cast("date").alias("activity_date"), F.lit("x").alias("event_id"), F.lit(" Vault\n").alias("event_type"),
        F.lit(1).alias("number_of_documents"), F.lit(1).alias("feedback_score"), F.lit(None).cast("timestamp_ntz").alias("created_at"))
    # Two firms share the short id ending in 2; "usr_c" and "Usr_C" differ in case only.
    users = spark.createDataFrame([("usr_A", "firm00000000001"), ("usr_B", "firm00000000002"), ("usr_c", "firm00000000003XYZ"),
                                   ("Usr_C", "firm00000000004")], "user_id string, firm_id string")
    firms = spark.createDataFrame(
        [("firm00000000001AAA", "litigation ", None, "Tax"), ("firm00000000002AAA", None, None, None),
         ("firm00000000002BBB", None, None, None), ("firm00000000003XYZ", "Tax", " MIXED", "Large Firms")],
        "firm_id string, practice_area string, client_base string, market_segment string")
    attributed = repair.attributed_users(events, users, firms)
    found = {r.session_id: (r.user_id, r.firm_id, r.practice_area, r.client_base, r.market_segment)
             for r in repair.attribute_events(events, attributed).collect() if r.event_type == "vault"}
    nothing = (None,) * 5
    assert found == {"e1": ("usr_A", "firm00000000001AAA", "Litigation", None, None), "e2": ("usr_B", *nothing[1:]),
                     "e3": ("usr_c", "firm00000000003XYZ", None, "Mixed", "Large Firms"),
                     "e4": nothing, "e5": nothing, "e6": nothing, "e7": nothing}
    left = {tuple(r) for r in repair.unresolved(events, users, firms, attributed).collect()}
    assert left == {("events", "user_id", "usr_C", 1), ("events", "user_id", "nobody", 1), ("events", "user_id", " usr_A", 1),
                    ("users", "firm_id", "firm00000000002", 1), ("users", "firm_id", "firm00000000004", 1),
                    ("firms", "practice_area", "Tax", 1), ("firms", "market_segment", "Tax", 1)}


def test_unresolved_values_are_written_beside_the_clean_events(spark):
    out = new_output_dir(spark, "clean-test")
    clean = clean_attributed_events_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), output_dir=out)
    left = spark.read.parquet(f"{out}/unresolved")
    lost = left.where("table_name = 'events' and column_name = 'event_type'").agg(F.sum("rows")).first()[0] or 0
    assert clean.where("event_type is null").count() >= lost and left.count() > 0


def test_closed_months_stay_when_more_events_arrive(spark):
    source, later, out = (os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), new_output_dir(spark, "later-test"),
                          new_output_dir(spark, "close-test"))
    columns = ["reporting_month", "firm_id", "total_queries_at_close", "firm_health_at_close"]
    before = {tuple(r) for r in month_close_restatements_job(spark, source, output_dir=out).select(*columns).collect()}
    for table in ("app_users", "crm_firms"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{later}/{table}.parquet")
    events = spark.read.parquet(f"{source}/telemetry_events.parquet")
    events.unionAll(events).write.parquet(f"{later}/telemetry_events.parquet")
    # The second run finds every event twice, as if delivered in time.
    second = month_close_restatements_job(spark, later, output_dir=out)
    assert {tuple(r) for r in second.select(*columns).collect()} == before
    assert second.where("total_queries_now = 2 * total_queries_at_close and total_queries_now > 0 and is_restated").count() > 0

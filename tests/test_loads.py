"""Incremental and validated loads: exact end state, idempotent reruns, reconciled counts."""

import os
import random
from datetime import date, datetime

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from engagekit.operators.risk import FEATURES, firm_usage_features, fit_risk_model, score_firms
from engagekit.plans import loads
from engagekit.plans.inputs import staged_events
from engagekit.plans.sql import load_sql
from engagekit.settings import ReportSettings, new_output_dir
from tests.sql_compare import assert_same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def rows_of(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_daily_incremental_ends_equal_to_full_build(spark, data_dir):
    out = new_output_dir(spark, "test_daily")
    table = loads.daily_summary_incremental_job(spark, data_dir, output_dir=out)
    assert_same(table, load_sql("daily_event_summary"), data_dir)
    before = rows_of(table)
    events = staged_events(spark, data_dir, ReportSettings(), keep_ingested_at=True)
    loads.merge_daily_batch(spark, events, f"{out}/fact_daily_event_summary", f"{out}/_batches",
                            ReportSettings(), 1, datetime(2024, 3, 1), datetime(2024, 4, 1))
    assert rows_of(spark.read.parquet(f"{out}/fact_daily_event_summary").select(*table.columns)) == before


def test_quarantine_reconciles_and_matches_sql(spark, data_dir):
    out = new_output_dir(spark, "test_quarantine")
    held = loads.quarantine_events_job(spark, data_dir, output_dir=out)
    assert_same(held, load_sql("quarantine_events"), data_dir)
    clean = spark.read.parquet(f"{out}/events")
    raw = spark.read.parquet(f"{data_dir}/telemetry_events.parquet")
    assert clean.count() + held.count() == raw.count()
    assert clean.groupBy("session_id").count().filter("count > 1").count() == 0


def test_risk_model_separates_held_out_firms(spark):
    # Made-up firms: inactive ones lose users and queries over their last months.
    rng = random.Random(11)
    firms, engagement = [], []
    months = [date(2023, m, 1) for m in range(5, 13)] + [date(2024, m, 1) for m in range(1, 5)]
    for i in range(240):
        inactive = i % 3 == 0
        firms.append((f"f{i:03d}", 50, not inactive, datetime(2023, 5, 2)))
        for k, m in enumerate(months):
            fade = max(0.05, 1 - 0.12 * k) if inactive else 1.0
            users = max(1, int(rng.gauss(20, 3) * fade))
            for u in range(users):
                q = max(0, int(rng.gauss(40, 10) * fade))
                engagement.append((f"f{i:03d}", m, q, 0, 0, 0))
    fdf = spark.createDataFrame(firms, "firm_id string, firm_size long, is_active boolean, sys_created_at timestamp_ntz")
    edf = spark.createDataFrame(engagement, "firm_id string, month date, total_queries long, "
                                "total_documents_uploaded long, feedbacks_submitted long, feedback_sum long")
    feats = firm_usage_features(edf, fdf, ReportSettings())
    train = feats.filter(F.abs(F.hash("firm_id")) % 4 != 0)
    test = feats.filter(F.abs(F.hash("firm_id")) % 4 == 0)
    scored = score_firms(fit_risk_model(train), test).join(test.select("firm_id", "label"), "firm_id").toPandas()
    pos, neg = scored[scored.label == 1].risk_score, scored[scored.label == 0].risk_score
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc > 0.9
    assert set(FEATURES) <= set(scored.columns)


def test_risk_scores_in_a_session_that_has_observed_metrics(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    # Made-up features: every third firm is inactive and idle more often.
    rows = [(f"f{i}", i % 3 != 0, *[float(i % 5)] * (len(FEATURES) - 1), float(i % 3 == 0), float(i % 3 == 0)) for i in range(30)]
    features = spark.createDataFrame(
        rows, "firm_id string, is_active boolean, " + ", ".join(f"{c} double" for c in FEATURES) + ", label double")
    scores = {r.firm_id: r.risk_score for r in score_firms(fit_risk_model(features), features).collect()}
    assert len(scores) == 30 and scores["f0"] > 0.5 > scores["f1"]

"""Operators on small rows built in the test, including boundary and dirty cases.

All names, ids and values below are made up for the tests.
"""

from datetime import date, datetime, timedelta
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from engagekit.functions.columns import half_up_ratio, surrogate_key, whole_number
from engagekit.operators.cohorts import cohort_retention, user_cohort_analysis
from engagekit.operators.dedupe import dedupe_events
from engagekit.operators.engagement import engagement_level
from engagekit.operators.events import activity_streaks
from engagekit.operators.firms import health_label
from engagekit.operators.power_users import firm_size_category, power_ratio_category
from engagekit.operators.ranking import exact_quantile, rank_desc
from engagekit.operators.spines import calendar, month_spine
from engagekit.operators.staging import stage_events, stage_users
from engagekit.plans.inputs import staged_events
from engagekit.settings import ReportSettings
from engagekit.sources.contracts import ContractError, enforce_contract
from engagekit.sources.raw import RAW_SCHEMAS
from engagekit.sources.tables import constraint_violations

SETTINGS = ReportSettings()
RUN_TS = SETTINGS.run_ts


def one(spark, expr, ddl, rows):
    return [r[0] for r in spark.createDataFrame(rows, ddl).select(expr).collect()]


def test_surrogate_key_matches_md5_of_concatenation(spark):
    assert one(spark, surrogate_key("a", "b"), "a string, b string", [("u1", "2024-01")]) == \
        ["11bb9746a5e70499b029445424c6b461"]
    assert one(spark, surrogate_key("a", "b"), "a string, b string", [(None, "2024-01")]) == [None]


def test_half_up_ratio_and_whole_numbers(spark):
    got = one(spark, half_up_ratio("n", "d"), "n long, d long",
              [(1, 8), (201, 200), (2, 3), (-1, 8), (5, 0), (0, 7)])
    assert [None if v is None else float(v) for v in got] == [0.13, 1.01, 0.67, -0.13, None, 0.0]
    got = one(spark, whole_number("x"), "x double", [(2.5,), (-1.0,), (-2.5,), (2.4,), (None,)])
    assert got == [3, -1, -3, 2, None]


@pytest.mark.parametrize("q, r, t, level", [
    (100, 5, 3, "high"), (100, 6, 3, "na"), (100, 5, 4, "na"),
    (50, 6, 2, "medium"), (99, 15, 3, "medium"), (60, 2, 3, "na"),
    (49, 16, 1, "low"), (49, 15, 1, "na"), (0, 999, 0, "zero"),
])
def test_engagement_levels(spark, q, r, t, level):
    expr = engagement_level(F.col("q"), F.col("r"), F.col("t"))
    assert one(spark, expr, "q long, r long, t long", [(q, r, t)]) == [level]


@pytest.mark.parametrize("users, size, trend, label", [
    (160, 200, "upward", "healthy"), (159, 200, "upward", "na"), (158, 200, "upward", "moderate"),
    (99, 200, "upward", "at_risk"), (9, 10, "flat", "na"), (1, 10, "downward", "na"),
    (3, 0, "upward", "na"), (3, None, "upward", "na"), (1, 2, "flat", "moderate"),
])
def test_health_bands(spark, users, size, trend, label):
    expr = health_label(F.col("u"), F.col("s"), F.col("t"))
    assert one(spark, expr, "u long, s long, t string", [(users, size, trend)]) == [label]


def test_size_and_ratio_bands(spark):
    sizes = [(99,), (100,), (499,), (500,), (999,), (1000,), (None,)]
    assert one(spark, firm_size_category(F.col("s")), "s long", sizes) == \
        ["0-99", "100-499", "100-499", "500-999", "500-999", "1000+", "1000+"]
    ratios = [(0.795,), (0.8,), (0.79,), (0.5,), (0.49,)]
    assert one(spark, power_ratio_category(F.col("r")), "r double", ratios) == \
        [None, "80%+ Power Users", "50% - 79% Power Users", "50% - 79% Power Users", "0% - 49% Power Users"]


def test_exact_quantile_and_rank_match_numpy_and_pandas(spark):
    rng = random.Random(7)
    rows = []
    for g in range(6):
        n = rng.randint(1, 40)
        for _ in range(n):
            rows.append((f"g{g}", None if g == 5 else f"s{g % 2}", float(rng.randint(0, 6)) / 4))
    df = spark.createDataFrame(rows, "g string, s string, v double")
    got = {(r["g"], r["s"]): r["q"] for r in exact_quantile(df, ["g", "s"], "v", 0.9, "q").collect()}
    pdf = pd.DataFrame(rows, columns=["g", "s", "v"])
    for (g, s), part in pdf.groupby(["g", "s"], dropna=False):
        s = None if pd.isna(s) else s
        assert got[(g, s)] == pytest.approx(np.percentile(part["v"], 90), abs=1e-12)
    ranked = rank_desc(df, ["g", "s"], "v", "rk").toPandas()
    ranked["expect"] = ranked.groupby(["g", "s"], dropna=False)["v"].rank(method="min", ascending=False)
    assert (ranked["rk"] == ranked["expect"]).all()
    three = spark.createDataFrame([("a", 0.0), ("a", 0.5), ("a", 1.0)], "g string, v double")
    assert exact_quantile(three, ["g"], "v", 0.9, "q").first()["q"] == pytest.approx(0.9)


def test_month_spine_edges(spark):
    users = spark.createDataFrame([("a", date(2024, 2, 29)), ("b", date(2024, 5, 1)), ("c", None)],
                                  "u string, m date")
    got = month_spine(users, "m", date(2021, 1, 1), date(2024, 4, 29)).groupBy("u").count().collect()
    assert {r["u"]: r["count"] for r in got} == {"a": 3}


def test_calendar_size_and_first_day(spark):
    cal = calendar(spark, date(2021, 1, 1), date(2024, 4, 29), 50)
    assert cal.count() == 19477
    first = cal.filter(F.col("calendar_date") == F.lit(date(2021, 1, 1))).first()
    assert (first["year_month"], first["year_quarter"], first["week_number"], first["calendar_year"]) == \
        ("2021-01", "2021-q1", 53, 2021)


def _raw_events(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["telemetry_events"])


def _event(sid, ts, user="usr_a", kind="evt_x", name="X", etype="assistant", docs=1.0, fb=None,
           ing=None):
    return (sid, ts, user, kind, name, etype, docs, fb, ing or ts + timedelta(minutes=1))


def brute_force_dedupe(rows, tol):
    key = lambda r: (r[2], r[3], r[4], r[5], None if r[6] is None else round(r[6]), r[7])
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        by_key.setdefault(key(r), []).append(r)
    kept = []
    for group in by_key.values():
        prev = None
        for r in group:
            if prev is None or (r[1] - prev).total_seconds() > tol:
                kept.append(r[0])
            prev = r[1]
    return sorted(kept)


def test_dedupe_matches_brute_force_across_bucket_edges(spark):
    t0 = datetime(2024, 1, 1, 0, 0, 0)
    rows = [
        _event("s1", t0 + timedelta(seconds=58.5)),
        _event("s2", t0 + timedelta(seconds=61.0)),          # 2.5 s later, next minute bucket
        _event("s3", t0 + timedelta(seconds=64.5)),          # 3.5 s after s2: kept
        _event("s4", t0 + timedelta(seconds=64.5), name=None),  # other key (NULL name)
        _event("s5", t0 + timedelta(seconds=66.0), name=None),  # 1.5 s after s4: dropped
        _event("s6", t0 + timedelta(seconds=119.0), docs=None),
        _event("s7", t0 + timedelta(seconds=122.0), docs=None),  # exactly 3 s: dropped
        _event("s8", t0 + timedelta(seconds=300)),
        _event("s8", t0 + timedelta(seconds=300)),            # exact repeat
    ]
    rng = random.Random(3)
    for i in range(200):
        rows.append(_event(f"r{i:03d}", t0 + timedelta(seconds=rng.uniform(0, 400)),
                           user=rng.choice(["usr_a", "usr_b", None]), docs=rng.choice([1.0, None])))
    staged = stage_events(_raw_events(spark, rows), RUN_TS)
    got = sorted(r["session_id"] for r in dedupe_events(staged, 3.0).collect())
    assert got == brute_force_dedupe(rows, 3.0)
    exact_only = sorted(r["session_id"] for r in dedupe_events(staged, 0.0).collect())
    assert exact_only == brute_force_dedupe(rows, 0.0)


def test_dedupe_moves_events_twice_at_most(spark, sf001, capsys):
    # Once to bring the deliveries of a session together, once for the near repeats of a key.
    dedupe_events(staged_events(spark, sf001, keep_ingested_at=True), 3.0).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_streaks_cut_at_month_end(spark):
    days = [date(2024, 1, 30), date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 2), date(2024, 2, 5)]
    rows = [_event(f"s{i}", datetime.combine(d, datetime.min.time()) + timedelta(hours=9))
            for i, d in enumerate(days)]
    staged = stage_events(_raw_events(spark, rows), RUN_TS)
    got = {r["activity_month"]: (r["longest_streak"], r["active_days"])
           for r in activity_streaks(staged, date(2024, 4, 29)).collect()}
    assert got == {"2024-01": (2, 2), "2024-02": (2, 3)}


def _users(spark, rows):
    return stage_users(spark.createDataFrame(rows, RAW_SCHEMAS["app_users"]), RUN_TS)


def _user(uid, firm, activated, active=True, verified=True, admin=False):
    return (uid, firm, "F", "L", f"{uid}@example.test", "t", active, verified, admin, activated,
            None, None, activated)


def test_cohort_model_and_true_retention(spark):
    jan = datetime(2024, 1, 10)
    users = _users(spark, [_user("u1", "f1", jan), _user("u2", "f1", jan), _user("u3", "f1", jan),
                           _user("u4", "f1", jan)])
    events = stage_events(_raw_events(spark, [
        _event("e1", datetime(2024, 1, 12), user="u1"), _event("e2", datetime(2024, 1, 13), user="u2"),
        _event("e3", datetime(2024, 2, 3), user="u1")]), RUN_TS)
    model = {(r["reporting_month"], r["users_in_cohort"], r["retained_users"], float(r["retention_rate"]))
             for r in user_cohort_analysis(events, users, SETTINGS).collect()}
    assert model == {("2024-01-01", 2, 2, 1.0), ("2024-02-01", 1, 1, 1.0), (None, 2, 0, 0.0)}
    curve = {r["reporting_month"]: float(r["retention_rate"])
             for r in cohort_retention(events, users, SETTINGS).collect()}
    assert curve == {"2024-01-01": 0.5, "2024-02-01": 0.25, "2024-03-01": 0.0, "2024-04-01": 0.0}


def test_contract_enforcement_and_constraints(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "k string, v int")
    with pytest.raises(ContractError):
        enforce_contract(df, "k string")
    with pytest.raises(ContractError):
        enforce_contract(df, "k string, v int, w int")
    with pytest.raises(ContractError):
        enforce_contract(df, "k boolean, v int")
    assert enforce_contract(df, "k string, v bigint").dtypes == [("k", "string"), ("v", "bigint")]
    assert constraint_violations(df, ["k"], ["v"]) == {"primary_key": 3, "not_null:v": 0}


def test_salted_join_equals_plain_left_join(spark):
    from engagekit.operators.joins import salted_left_join
    # Made-up rows: one hot user with most rows, a NULL user and an unknown user.
    big = [(f"s{i}", "hot" if i % 10 else f"u{i % 7}") for i in range(500)] + [("sn", None), ("sx", "ghost")]
    small = [("hot", 1), ("u0", 2), ("u3", 3)]
    b = spark.createDataFrame(big, "session_id string, user_id string")
    s = spark.createDataFrame(small, "user_id string, v int")
    got = sorted(tuple(r) for r in salted_left_join(b, s, "user_id", "session_id", 8)
                 .select("session_id", "user_id", "v").collect())
    want = sorted(tuple(r) for r in b.join(s, "user_id", "left").select("session_id", "user_id", "v").collect())
    assert got == want


def test_time_arithmetic_ignores_the_session_zone(spark):
    from engagekit.functions.columns import epoch_micros, hour_start
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2024-03-10 does not exist in New York (daylight saving gap).
        t = datetime(2024, 3, 10, 2, 30, 15, 250000)
        df = spark.createDataFrame([(t,)], "t timestamp_ntz")
        row = df.select(epoch_micros("t").alias("u"), hour_start("t").alias("h"), audit_stamp_col()).first()
        assert row["u"] == 1710037815250000
        assert row["h"] == datetime(2024, 3, 10, 2, 0, 0)
        assert row["a"] == RUN_TS
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def audit_stamp_col():
    from engagekit.functions.columns import audit_stamp
    return audit_stamp(RUN_TS).alias("a")


def test_medians_by_ranges_are_exact(spark):
    from statistics import median

    from engagekit.operators.ranking import exact_median_by_ranges
    draw = random.Random(21)
    rows = [(draw.choice(["a", "b", None]), draw.choice([draw.randrange(-50, 50), draw.randrange(10**11)])) for _ in range(4000)]
    rows += [("one", 7), ("two", 3), ("two", 8), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v long")
    expected = {g: median(v for h, v in rows if h == g and v is not None) for g in ("a", "b", None, "one", "two")}
    for bits in (3, 12):
        assert {r.g: r.median for r in exact_median_by_ranges(df, ["g"], "v", bits=bits).collect()} == expected
    assert exact_median_by_ranges(df.where("v is null"), ["g"], "v").count() == 0

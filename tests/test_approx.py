"""Approximate reports stay within their error bounds of exact brute-force answers."""

import math
import os

import duckdb
import pytest

from engagekit.plans import reports

AS_OF = "DATE '2024-04-29'"


def con_for(data_dir):
    con = duckdb.connect()
    for t in ("telemetry_events", "app_users", "crm_firms"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_daily_unique_users_within_five_percent(spark, data_dir):
    got = {r["activity_date"]: r for r in reports.approx_daily_unique_users_report(spark, data_dir).collect()}
    exact = con_for(data_dir).execute(f"""
        SELECT CAST(eventts AS DATE), count(DISTINCT userid), count(*) FROM telemetry_events
        WHERE userid IS NOT NULL AND CAST(eventts AS DATE) <= {AS_OF} GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for d, users, rows in exact:
        assert got[d]["event_rows"] == rows
        assert abs(got[d]["approx_users"] - users) <= 0.05 * users


def test_firm_monthly_users_within_five_percent(spark, data_dir):
    got = {(r["firm_id"], r["activity_month"]): r
           for r in reports.approx_firm_monthly_users_report(spark, data_dir).collect()}
    exact = con_for(data_dir).execute(f"""
        SELECT u.firmid, strftime(e.eventts, '%Y-%m'), count(DISTINCT e.userid), count(*)
        FROM telemetry_events e JOIN app_users u ON u.id = e.userid
        WHERE u.firmid IS NOT NULL AND CAST(e.eventts AS DATE) <= {AS_OF} GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for firm, month, users, rows in exact:
        r = got[(firm, month)]
        assert r["event_rows"] == rows
        assert abs(r["approx_users"] - users) <= 0.05 * users


def test_heavy_users_bounds(spark, data_dir):
    got = {(r["activity_month"], r["user_id"]): r for r in reports.approx_heavy_users_report(spark, data_dir).collect()}
    exact = con_for(data_dir).execute("""
        WITH c AS (SELECT strftime(eventts, '%Y-%m') AS m, userid, count(*) AS n
                   FROM telemetry_events WHERE userid IS NOT NULL GROUP BY 1, 2)
        SELECT m, userid, n, n / sum(n) OVER (PARTITION BY m) FROM c""").fetchall()
    for month, user, n, share in exact:
        if share >= 0.01:
            r = got[(month, user)]
            assert abs(r["approx_rows"] - n) <= 0.1 * n
        elif share < 0.009:
            assert (month, user) not in got


def _rank_ok(values, q, p):
    n = len(values)
    le = sum(1 for v in values if v <= q)
    lt = sum(1 for v in values if v < q)
    return le >= math.floor((p - 0.01) * n) and lt <= math.ceil((p + 0.01) * n)


def test_segment_p90_is_a_value_with_small_rank_error(spark, data_dir):
    ins = reports.insights_frame(spark, data_dir).dropna(
        subset=["practice_area", "client_base", "market_segment"]).collect()
    groups = {}
    for r in ins:
        key = (r["activity_month"], r["firm_size_category"], r["practice_area"], r["client_base"],
               r["market_segment"])
        groups.setdefault(key, []).append(r["power_users_ratio"])
    got = reports.approx_segment_p90_report(spark, data_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r["activity_month"], r["firm_size_category"], r["practice_area"], r["client_base"],
                       r["market_segment"])]
        assert r["firms"] == len(vals)
        assert r["approx_p90"] in vals
        n = len(vals)
        assert sum(v <= r["approx_p90"] for v in vals) >= math.floor(0.89 * n)
        assert sum(v < r["approx_p90"] for v in vals) <= math.ceil(0.91 * n)


def test_segment_query_quantiles(spark, data_dir):
    pop = reports.hybrid_frame(spark, data_dir).collect()
    groups = {}
    for r in pop:
        key = (r["activity_month"], r["firm_size_category"], r["practice_area"], r["client_base"],
               r["market_segment"])
        groups.setdefault(key, []).append(r["total_queries"])
    got = reports.approx_segment_query_quantiles_report(spark, data_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r["activity_month"], r["firm_size_category"], r["practice_area"], r["client_base"],
                       r["market_segment"])]
        assert r["users"] == len(vals)
        for col, p in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
            assert r[col] in vals
            assert _rank_ok(vals, r[col], p)

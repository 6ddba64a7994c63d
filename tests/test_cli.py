from engagekit.__main__ import report_jobs


def test_every_report_job_is_reachable_by_name():
    jobs = report_jobs()
    for name in ("cohort_retention", "dau_mau", "hybrid_power_users", "approx_heavy_users",
                 "freshness_anomalies", "firm_deactivation_risk"):
        assert name in jobs
    assert all(callable(f) for f in jobs.values())

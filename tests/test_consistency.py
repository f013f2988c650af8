"""The marts agree where their definitions say they must, on real and odd tables."""

import os

import pytest

from martlet.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_marts_consistency_checks_pass(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = {r["check"]: r for r in jobs.validate_marts_consistency(spark, folder).collect()}
    assert set(got) == {
        "funnel_sessions_month",
        "funnel_purchase_sessions_month",
        "funnel_sessions_day",
        "segment_revenue_day",
        "revenue_identity_day",
    }
    for name, r in got.items():
        assert r["checked_periods"] > 0, name
        assert r["failed_periods"] == 0 and r["passed"], name


def test_cross_day_sessions_explain_the_daily_overcount(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    recon = {r["month"]: r for r in jobs.validate_raw_vs_mart(spark, folder).collect()}
    cross = {r["month"]: r for r in jobs.dq_cross_day_sessions(spark, folder).collect()}
    assert set(recon) == set(cross)
    for month, r in recon.items():
        # Summed daily sessions exceed exact monthly sessions by the extra session-days.
        assert r["session_diff"] == cross[month]["extra_daily_counts"]
        assert r["raw_distinct_sessions"] == cross[month]["sessions"]

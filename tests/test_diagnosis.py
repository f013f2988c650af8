"""The monthly diagnosis agrees with the detailed comparisons of each pair of months."""

import os

import pytest

from martlet.operators import funnels, scorecards, segments
from martlet.plans import jobs


def test_each_month_agrees_with_its_detailed_comparisons(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    monthly, funnel, seg = (part(spark, folder).cache() for part in (jobs.monthly_kpi_mart, jobs.monthly_funnel_mart, jobs.daily_segment_mart))
    got = {str(r["month"]): r for r in jobs.monthly_issue_diagnosis(spark, folder).collect()}
    assert sorted(got) == ["2020-12-01", "2021-01-01"]
    for month, row in got.items():
        split = scorecards.revenue_attribution(monthly, month).first()
        effects = {"sessions": split["sessions_effect"], "session_cvr": split["cvr_effect"], "aov": split["aov_effect"]}
        driver = min(effects, key=effects.get)
        expected = (driver, pytest.approx(effects[driver])) if effects[driver] < 0 else (None, None)
        assert (row["main_driver"], row["driver_effect"]) == expected
        assert row["revenue_change"] == pytest.approx(split["revenue_change"] / split["previous_revenue"])
        drops = [(r["rate"], r["relative_change"]) for r in funnels.funnel_period_comparison(funnel, month).collect() if r["largest_drop"]]
        assert (row["weakest_step"], row["step_change"]) == (drops[0] if drops else (None, None))
        worst = segments.segment_risk(seg, month, k=1).first()
        if worst["loss"] < 0:
            assert [row[c] for c in segments.SEGMENT] == [worst[c] for c in segments.SEGMENT]
            assert row["segment_loss"] == pytest.approx(worst["loss"])
        else:
            assert row["segment_loss"] is None

"""Marts combined from session touches equal the same marts built from events."""

import os

import pytest
from pyspark.sql import functions as F

from martlet.operators import funnels, kpis, scorecards, segments
from martlet.operators.touches import session_touches
from martlet.plans import jobs
from tests.compare import assert_same_rows

MARTS = [
    ("daily_kpi_mart", kpis.daily_kpi_mart, ["date"]),
    ("monthly_kpi_mart", kpis.monthly_kpi_mart, ["month"]),
    ("session_flags", funnels.session_flags, ["date", "session_id"]),
    ("daily_funnel_mart", funnels.daily_funnel_mart, ["date", "device_category", "source", "medium"]),
    ("monthly_funnel_mart", funnels.monthly_funnel_mart, ["month"]),
    ("monthly_funnel_by_segment", funnels.monthly_funnel_by_segment, ["month", "channel_group", "device_category"]),
    (
        "daily_segment_mart",
        segments.daily_segment_mart,
        ["date", "device_category", "source", "medium", "user_type"],
    ),
    (
        "monthly_segment_kpis",
        segments.monthly_segment_kpis,
        ["month", "channel_group", "device_category", "user_type"],
    ),
    ("trailing_period_comparison", scorecards.trailing_period_comparison, ["span"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,mart,keys", MARTS, ids=[m[0] for m in MARTS])
def test_touches_give_the_same_marts(spark, data_dir, scale, name, mart, keys):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    ev = jobs.flat(spark, folder)
    touches = session_touches(ev)
    assert_same_rows([r.asDict() for r in mart(touches).collect()], [r.asDict() for r in mart(ev).collect()], keys)


def test_touches_are_fewer_than_events(spark, data_dir):
    ev = jobs.flat(spark, os.path.join(data_dir, "sf0.01"))
    assert session_touches(ev).count() < ev.count()


def test_earliest_touch_puts_null_timestamps_first(spark):
    # Made-up events: one session whose first touch has a NULL and a later timestamp.
    from tests.events import event, events_df
    from martlet.operators.flatten import flatten_events

    a = event("2021-01-05", "u", 1, "page_view", source="news", medium="referral", ts=None)
    a = a[:1] + (None,) + a[2:]
    b = event("2021-01-05", "u", 1, "view_item", source="news", medium="referral", ts=500)
    c = event("2021-01-05", "u", 1, "view_item", source="ads", medium="cpc", ts=100)
    ev = flatten_events(events_df(spark, [a, b, c]))
    direct = funnels.session_flags(ev).collect()
    combined = funnels.session_flags(session_touches(ev)).collect()
    assert [(r["source"], r["medium"]) for r in direct] == [("news", "referral")]
    assert [(r["source"], r["medium"]) for r in combined] == [("news", "referral")]
    assert session_touches(ev).where(F.col("source") == "news").first()["touch_first_ts"] is None

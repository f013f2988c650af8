"""A twelve-event, hand-checked case covering NULL ids, repeats and cross-day sessions."""

import datetime as dt

import pytest

from martlet.operators import funnels, kpis, quality, scorecards, segments, trends
from martlet.operators.flatten import flatten_events
from tests.events import event, events_df

D = dt.date

# date, user, session, event, device, source, medium, transaction, revenue
FIXTURE = [
    ("2020-12-30", "a", 1, "view_item", "desktop", "google", "organic", None, None),
    ("2020-12-30", "a", 1, "add_to_cart", "desktop", "google", "organic", None, None),
    ("2020-12-30", "a", 1, "begin_checkout", "desktop", "google", "organic", None, None),
    ("2020-12-30", "a", 1, "purchase", "desktop", "google", "organic", "T1", 40.0),
    ("2020-12-30", "a", 1, "purchase", "desktop", "google", "organic", "T1", 40.0),
    ("2020-12-30", "b", 1, "view_item", "mobile", "(direct)", "(none)", None, None),
    ("2020-12-31", "b", 1, "begin_checkout", "mobile", "(direct)", "(none)", None, None),
    ("2020-12-31", "b", 1, "purchase", "mobile", "(direct)", "(none)", "(not set)", 20.0),
    ("2021-01-01", "a", 2, "purchase", "desktop", "google", "organic", None, None),
    ("2021-01-01", "c", None, "purchase", "tablet", None, None, "(not set)", 10.0),
    ("2021-01-01", None, 3, "page_view", "mobile", "(direct)", "cpc", None, None),
    ("2021-01-04", "c", 4, "view_item", "tablet", None, None, None, None),
]


@pytest.fixture(scope="module")
def ev(spark):
    rows = []
    for i, (date, user, session, name, device, source, medium, txn, revenue) in enumerate(FIXTURE):
        base = event(date, user, session, name, device, source, medium, txn, revenue)
        rows.append(base[:1] + (base[1] + i,) + base[2:])
    return flatten_events(events_df(spark, rows)).cache()


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_daily_kpis(ev):
    d = by(kpis.daily_kpi_mart(ev), "date")
    expect = {
        D(2020, 12, 30): (2, 2, 1, 1, 80.0, 0.5, 80.0),
        D(2020, 12, 31): (1, 1, 1, 1, 20.0, 1.0, 20.0),
        D(2021, 1, 1): (1, 2, 2, 1, 10.0, 1.0, 10.0),
        D(2021, 1, 4): (1, 1, 0, 0, 0.0, 0.0, None),
    }
    assert set(d) == set(expect)
    for day, (s, u, p, o, rev, cvr, aov) in expect.items():
        r = d[day]
        assert (r["sessions"], r["users"], r["purchasers"], r["orders"]) == (s, u, p, o)
        assert r["revenue"] == pytest.approx(rev)
        assert r["session_cvr"] == pytest.approx(cvr)
        assert (r["aov"] is None) if aov is None else r["aov"] == pytest.approx(aov)


def test_monthly_kpis(ev):
    m = by(kpis.monthly_kpi_mart(ev), "month")
    dec, jan = m[D(2020, 12, 1)], m[D(2021, 1, 1)]
    assert (dec["sessions"], dec["users"], dec["purchasers"], dec["orders"]) == (2, 2, 2, 2)
    assert dec["revenue"] == pytest.approx(100) and dec["session_cvr"] == 1 and dec["aov"] == pytest.approx(50)
    assert (jan["sessions"], jan["users"], jan["purchasers"], jan["orders"]) == (2, 2, 2, 1)
    assert jan["revenue"] == pytest.approx(10) and jan["session_cvr"] == 0.5 and jan["aov"] == pytest.approx(10)


def test_monthly_funnel(ev):
    f = by(funnels.monthly_funnel_mart(ev), "month")
    cols = [
        "sessions",
        "view_item_sessions",
        "add_to_cart_sessions",
        "checkout_sessions",
        "funnel_purchase_sessions",
        "purchase_sessions",
        "checkout_without_cart_sessions",
        "purchase_without_checkout_sessions",
    ]
    assert [f[D(2020, 12, 1)][c] for c in cols] == [2, 2, 1, 1, 1, 2, 1, 0]
    assert [f[D(2021, 1, 1)][c] for c in cols] == [2, 1, 0, 0, 0, 1, 0, 1]


def test_daily_funnel_null_rate(ev):
    rows = [r for r in funnels.daily_funnel_mart(ev).collect() if r["date"] == D(2020, 12, 31)]
    assert len(rows) == 1
    assert rows[0]["checkout_sessions"] == 1 and rows[0]["add_to_cart_sessions"] == 0
    assert rows[0]["cart_to_checkout_rate"] is None


def test_month_over_month(ev):
    row = scorecards.current_month_kpi_mart(kpis.monthly_kpi_mart(ev), "2021-01-01").collect()[0]
    assert row["revenue_mom_pct"] == pytest.approx(-0.9)
    assert row["sessions_mom_pct"] == pytest.approx(0.0)
    assert row["session_cvr_mom_point"] == pytest.approx(-0.5)
    assert row["aov_mom_pct"] == pytest.approx(-0.8)
    assert row["orders_mom_pct"] == pytest.approx(-0.5)


def test_reconciliation(ev):
    r = by(quality.validate_raw_vs_mart(ev, kpis.daily_kpi_mart(ev)), "month")[D(2020, 12, 1)]
    assert r["session_diff"] == 1
    assert (r["raw_orders"], r["mart_orders"]) == (3, 2)


def test_quality(ev):
    m = quality.dq_missing_identifiers(ev).collect()[0]
    assert (m["events"], m["null_user_pseudo_id_events"], m["null_session_id_events"]) == (12, 1, 2)
    p = quality.dq_purchase_transactions(ev).collect()[0]
    assert (p["purchase_events"], p["purchase_events_without_transaction_id"], p["distinct_transaction_ids"]) == (5, 1, 2)
    dup = [(r["transaction_id"], r["purchase_event_count"], r["revenue_sum"]) for r in quality.dq_duplicate_transactions(ev).collect()]
    assert dup == [("T1", 2, 80.0), ("(not set)", 2, 30.0)]


def test_segments(ev):
    seg = segments.daily_segment_mart(ev).collect()
    null_user = [r for r in seg if r["date"] == D(2021, 1, 1) and r["medium"] == "cpc"]
    assert len(null_user) == 1
    assert null_user[0]["user_type"] == "Returning" and null_user[0]["channel_group"] == "Paid Search"
    c_rows = {(r["date"], r["user_type"]) for r in seg if r["device_category"] == "tablet"}
    assert c_rows == {(D(2021, 1, 1), "New"), (D(2021, 1, 4), "Returning")}
    assert {r["channel_group"] for r in seg if r["device_category"] == "tablet"} == {"Other"}


def test_trends(ev):
    daily = kpis.daily_kpi_mart(ev)
    weekly = by(trends.weekly_rollup(daily), "week_start")
    assert weekly[D(2020, 12, 28)]["revenue"] == pytest.approx(110)
    assert weekly[D(2021, 1, 4)]["revenue"] == pytest.approx(0)
    day = trends.kpi_trend(daily).where("grain = 'day'").orderBy("period_start").collect()
    assert [round(r["revenue_ma7"], 2) for r in day] == [80.0, 50.0, 36.67, 27.5]


def test_revenue_identity(ev):
    for r in kpis.daily_kpi_mart(ev).collect():
        if r["purchase_sessions"]:
            assert r["sessions"] * r["session_cvr"] * r["aov"] == pytest.approx(r["revenue"])


def test_cross_day_sessions(ev):
    rows = by(quality.dq_cross_day_sessions(ev), "month")
    # b-1 has events on 12-30 and 12-31; a-1 on 12-30 only.
    dec = rows[D(2020, 12, 1)]
    assert (dec["sessions"], dec["cross_day_sessions"], dec["session_days"], dec["extra_daily_counts"]) == (2, 1, 3, 1)
    assert dec["cross_day_share"] == pytest.approx(0.5)
    # January: a-2 and c-4; events without a session key are left out.
    jan = rows[D(2021, 1, 1)]
    assert (jan["sessions"], jan["cross_day_sessions"], jan["session_days"], jan["extra_daily_counts"]) == (2, 0, 2, 0)

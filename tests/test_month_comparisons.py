"""Month comparisons on small marts, with results counted by hand."""

import datetime as dt

import pytest

from martlet.operators import funnels, scorecards, segments

DEC, JAN = dt.date(2020, 12, 5), dt.date(2021, 1, 5)
SEGMENT_ROWS = "date date, channel_group string, device_category string, user_type string, source_medium string, sessions long, users long, purchasers long, purchase_sessions long, orders long, revenue double"


@pytest.fixture(scope="module")
def seg(spark):
    def row(day, channel, device, label, sessions, bought, revenue):
        return (day, channel, device, "New", label, sessions, sessions, bought, bought, bought, revenue)

    rows = [
        row(DEC, "Email", "mobile", "news / email", 10, 5, 100.0),
        row(JAN, "Email", "mobile", "news / email", 10, 2, 40.0),
        row(DEC, "Email", None, "news / email", 4, 1, 60.0),  # same loss as above; the NULL device comes first
        row(DEC, "Direct", "desktop", "(direct) / (none)", 5, 0, None),
        row(JAN, "Direct", "desktop", "(direct) / (none)", 5, 1, 30.0),
        row(JAN, "Other", "tablet", "x / y", 3, 0, None),  # no revenue in either month
    ]
    return spark.createDataFrame(rows, SEGMENT_ROWS)


def test_segment_risk_ranks_losses_and_breaks_ties_by_key(seg):
    got = [(r["rank"], r["channel_group"], r["device_category"], r["loss"], r["change"]) for r in segments.segment_risk(seg, "2021-01-01").collect()]
    assert got == [(1, "Email", None, -60.0, -1.0), (2, "Email", "mobile", -60.0, -0.6), (3, "Direct", "desktop", 30.0, 0.0)]


def test_cvr_change_by_any_dimension_and_worst_k(seg):
    got = {r["source_medium"]: r["cvr_point_change"] for r in segments.segment_cvr_change(seg, "2021-01-01", ["source_medium"]).collect()}
    assert got == {"news / email": pytest.approx(0.2 - 6 / 14), "(direct) / (none)": pytest.approx(0.2), "x / y": None}
    worst = segments.segment_cvr_change(seg, "2021-01-01", ["source_medium"], k=1).collect()
    assert [r["source_medium"] for r in worst] == ["news / email"]


def test_filtered_context_and_its_decomposition(spark, seg):
    context = segments.kpi_context(spark.createDataFrame([], "month date"), seg, "2021-01-01", channel_group="Email")
    got = {r["period"]: r for r in context.collect()}
    assert (got["current"]["sessions"], got["current"]["revenue"], got["current"]["exact"]) == (10, 40.0, False)
    assert (got["previous"]["sessions"], got["previous"]["revenue"]) == (14, 160.0)
    changes = {r["metric"]: (r["change"], r["change_kind"]) for r in segments.kpi_decomposition(context).collect()}
    assert changes["revenue"] == (pytest.approx(-0.75), "relative")
    assert changes["session_cvr"] == (pytest.approx(0.2 - 6 / 14), "point")


def test_dimension_values_leave_nulls_out(seg):
    got = [tuple(r) for r in segments.dimension_values(seg).collect()]
    assert got == [
        ("channel_group", "Direct"), ("channel_group", "Email"), ("channel_group", "Other"),
        ("device_category", "desktop"), ("device_category", "mobile"), ("device_category", "tablet"),
        ("month", "2020-12"), ("month", "2021-01"), ("user_type", "New"),
    ]


def test_revenue_attribution_needs_both_months(spark):
    monthly = spark.createDataFrame(
        [(dt.date(2020, 12, 1), 1000.0, 100, 0.5, 20.0), (dt.date(2021, 1, 1), 900.0, 150, 0.2, 30.0)],
        "month date, revenue double, sessions long, session_cvr double, aov double")
    row = scorecards.revenue_attribution(monthly, "2021-01-01").first()
    assert (row["sessions_effect"], row["cvr_effect"], row["aov_effect"]) == (pytest.approx(500), pytest.approx(-900), pytest.approx(300))
    assert row["revenue_change"] == -100.0
    assert scorecards.revenue_attribution(monthly, "2020-12-01").count() == 0


def test_funnel_dropoff_and_largest_drop(spark):
    counts = "month date, sessions long, view_item_sessions long, add_to_cart_sessions long, checkout_sessions long, funnel_purchase_sessions long"
    rates = ", ".join(f"{r} double" for r in funnels.FUNNEL_RATES)
    rows = [(dt.date(2020, 12, 1), 100, 50, 20, 10, 5, 0.5, 0.4, 0.5, 0.5, 0.05, 0.05), (dt.date(2021, 1, 1), 100, 50, 10, 5, 0, 0.5, 0.2, 0.5, 0.0, 0.0, 0.0)]
    funnel = spark.createDataFrame(rows, f"{counts}, {rates}")
    lost = [(r["step"], r["lost_sessions"], r["dropoff_rate"]) for r in funnels.funnel_dropoff(funnel.where("month = '2021-01-01'")).orderBy("step_order").collect()]
    assert lost == [("session", None, None), ("view_item", 50, 0.5), ("add_to_cart", 40, 0.8), ("begin_checkout", 5, 0.5), ("purchase", 5, 1.0)]
    changes = {r["rate"]: (r["relative_change"], r["largest_drop"]) for r in funnels.funnel_period_comparison(funnel, "2021-01-01").collect()}
    assert changes["view_to_cart_rate"] == (-0.5, False) and changes["checkout_to_purchase_rate"] == (-1.0, True)
    assert changes["funnel_completion_rate"] == (-1.0, False)  # not a single step

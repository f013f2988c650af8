"""Trend operators on a made-up series with a gap, a NULL, a zero and ties, counted by hand."""

import datetime as dt
import os

import pytest

from martlet.operators import scorecards, trends
from martlet.operators.flatten import flatten_events
from martlet.plans import jobs
from tests.compare import assert_same_rows
from tests.events import event, events_df
from tests.plans_text import plan_text

DAY = lambda text: dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def daily(spark):
    """30 November to 3 December without the 2nd, and 1 January."""
    rows = [
        (DAY("2020-11-30"), 10, 2, 2, 40.0, 0.2, 20.0), (DAY("2020-12-01"), 20, 0, 0, 0.0, 0.0, None),
        (DAY("2020-12-03"), 20, 4, 4, 60.0, 0.2, 15.0), (DAY("2021-01-01"), 5, 1, 1, 60.0, 0.2, 60.0)]
    return spark.createDataFrame(rows, "date date, sessions long, purchase_sessions long, orders long, revenue double, session_cvr double, aov double")


def test_deltas_skip_gaps_and_are_null_after_a_zero(daily):
    got = [tuple(r)[1:] for r in trends.period_deltas(trends.kpi_trend(daily)).where("grain = 'day'").orderBy("period_start").collect()]
    assert got == [
        (DAY("2020-11-30"), None, None, None, None), (DAY("2020-12-01"), -1.0, 1.0, -0.2, -1.0),
        (DAY("2020-12-03"), None, 0.0, 0.2, None), (DAY("2021-01-01"), 0.0, -0.75, 0.0, 3.0)]


@pytest.mark.parametrize("chosen,expected", [
    ("2020-12-01", ("2020-12-01", "2020-11-30", 0.0, 20, 0.0, 0.0, -1.0, 1.0, -0.2, -1.0)),
    ("2020-12-02", ("2021-01-01", "2020-12-03", 60.0, 5, 0.2, 60.0, 0.0, -0.75, 0.0, 3.0)),  # absent: the latest
    ("2020-11-30", ("2020-11-30", None, 40.0, 10, 0.2, 20.0, None, None, None, None)),
])
def test_period_detail(daily, chosen, expected):
    row = tuple(trends.period_detail(trends.kpi_trend(daily), "day", chosen).first())
    assert tuple(str(v) if isinstance(v, dt.date) else v for v in row) == expected


def test_extremes_take_the_earliest_of_ties_and_nulls_as_0(daily):
    got = {r.metric: (str(r.last_date), r.last_value, str(r.max_date), r.max_value, str(r.min_date), r.min_value) for r in trends.series_extremes(daily).collect()}
    assert got == {
        "revenue": ("2021-01-01", 60.0, "2020-12-03", 60.0, "2020-12-01", 0.0), "sessions": ("2021-01-01", 5.0, "2020-12-01", 20.0, "2021-01-01", 5.0),
        "session_cvr": ("2021-01-01", 0.2, "2020-11-30", 0.2, "2020-12-01", 0.0), "aov": ("2021-01-01", 60.0, "2021-01-01", 60.0, "2020-12-01", 0.0)}


def test_months_begin_on_the_first_and_end_before_the_next(daily):
    dates = lambda month: [str(r.date) for r in trends.filter_month(daily, month).orderBy("date").collect()]
    assert dates("2020-12-01") == ["2020-12-01", "2020-12-03"] and dates("2020-11-01") == ["2020-11-30"] and dates("2021-02-01") == [] and len(dates(None)) == 4


def test_jobs_take_a_month_and_a_date_range(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    days = {str(r.period_start) for r in jobs.kpi_trend(spark, folder, month="2020-12-01").where("grain = 'day'").collect()}
    assert days and {d[:7] for d in days} == {"2020-12"}
    spark.conf.set("spark.martlet.start", "20201210")
    try:
        assert jobs.daily_mart(spark, folder).selectExpr("min(date)").first()[0] >= DAY("2020-12-10")
    finally:
        spark.conf.unset("spark.martlet.start")


def test_trailing_spans_with_nothing_before(spark):
    ev = flatten_events(events_df(spark, [event("2021-01-05", "a", 1, "purchase", revenue=9.0), event("2021-01-02", "a", 1, "scroll"), event("2021-01-02", "b", 1, "scroll")]))
    got = {r.span: r for r in scorecards.trailing_period_comparison(ev).collect()}
    recent, prior = got["recent"], got["prior"]
    assert (str(recent.start_date), str(recent.end_date), recent.sessions, recent.users, recent.revenue, recent.session_cvr) == ("2020-12-09", "2021-01-05", 2, 2, 9.0, 0.5)
    assert (str(prior.start_date), str(prior.end_date), prior.sessions, prior.revenue) == ("2020-11-11", "2020-12-08", 0, None)
    assert recent.revenue_change is recent.sessions_change is recent.session_cvr_point is None


def test_trailing_job_reads_the_dates_of_both_spans_alone(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = jobs.trailing_period_comparison(spark, folder)
    plan = plan_text(got)
    assert plan.count(") Scan parquet") == 1 and "GreaterThanOrEqual(event_date,20201207)" in plan
    assert_same_rows([r.asDict() for r in got.collect()], [r.asDict() for r in scorecards.trailing_period_comparison(jobs.flat(spark, folder)).collect()], ["span"])


def test_reconciliation_reads_events_once(spark, data_dir):
    assert "web_events" not in plan_text(jobs.validate_raw_vs_mart(spark, os.path.join(data_dir, "sf0.001")))

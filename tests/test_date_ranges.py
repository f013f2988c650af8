"""Distinct counts of date ranges and alarms over made-up series."""

import datetime as dt
import math
import os
import random

from martlet.operators import alarms, approx, kpis
from martlet.plans import jobs
from tests.plans_text import plan_text

MEASURES = ["sessions", "users", "purchasers", "purchase_sessions"]


def close(estimate, exact):
    return estimate == 0 if exact == 0 else abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_every_date_range_is_within_5_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    ev = jobs.flat(spark, folder).select("event_dt", "user_pseudo_id", "session_id", "event_name").distinct().toPandas()
    dates = sorted(ev["event_dt"].unique())
    got = {(r.start_date, r.end_date): r for r in jobs.date_range_distincts(spark, folder).collect()}
    assert len(got) == len(dates) * (len(dates) + 1) // 2
    for start, end in [*zip(dates, dates), (dates[0], dates[-1]), *(sorted(random.Random(i).sample(dates, 2)) for i in range(60))]:
        part = ev[(ev["event_dt"] >= start) & (ev["event_dt"] <= end)]
        bought = part[part["event_name"] == "purchase"]
        exact = [part["session_id"].nunique(), part["user_pseudo_id"].nunique(), bought["user_pseudo_id"].nunique(), bought["session_id"].nunique()]
        row = got[start, end]
        assert all(close(row[f"approx_{m}"], n) for m, n in zip(MEASURES, exact)), (start, end, row, exact)


def test_large_groups_stay_within_5_percent(spark):
    ids = spark.range(600_000).selectExpr("date_add(date'2021-01-01', cast(id % 3 as int)) event_dt", "cast(id % 250000 as string) user_pseudo_id", "cast(id as string) session_id", "if(id % 10 = 0, 'purchase', 'scroll') event_name")
    exact = kpis.daily_kpi_mart(ids.selectExpr("*", "0D purchase_revenue", "0L event_timestamp")).orderBy("date").collect()
    for got, row in zip(approx.approx_daily_distincts(ids).orderBy("date").collect(), exact):
        assert all(close(got[f"approx_{m}"], row[m]) for m in MEASURES)
    whole = approx.date_range_distincts(approx.daily_sketches(ids)).where("datediff(end_date, start_date) = 2").first()
    assert close(whole.approx_sessions, 600_000) and close(whole.approx_users, 250_000)


def test_ranges_are_answered_without_events_once_the_sketches_are_stored(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    jobs.date_range_distincts(spark, folder)
    assert "web_events" not in plan_text(jobs.date_range_distincts(spark, folder))


def series(spark, revenue):
    """Daily mart rows with made-up revenue."""
    first = dt.date(2021, 1, 1)
    return spark.createDataFrame([(first + dt.timedelta(i), v, 100, 0.1, None) for i, v in enumerate(revenue) if v is not None], "date date, revenue double, sessions long, session_cvr double, aov double")


def test_weeks_that_repeat_give_no_alarm_and_any_change_does(spark):
    week = [100.0, 90.0, 80.0, 85.0, 95.0, 140.0, 150.0]
    assert alarms.kpi_alarms(series(spark, week * 8)).collect() == []
    got = alarms.kpi_alarms(series(spark, week * 4 + [99.0])).collect()
    assert [(r.metric, r.span, r.direction, r.value, r.expected, r.spread, r.score) for r in got] == [("revenue", 1, "drop", 99.0, 100.0, 0.0, None)]


def test_a_planted_drop_is_found_among_noise(spark):
    noise = [100 + 20 * math.sin(i * 2.4) for i in range(60)]
    noise[50] = 5.0
    got = [(r.date, r.direction) for r in alarms.kpi_alarms(series(spark, noise)).where("metric = 'revenue' and span = 1").collect()]
    assert got == [(dt.date(2021, 2, 20), "drop")]
    gap = noise[:45] + [None] + noise[46:]  # a missing date leaves the four weeks incomplete
    assert alarms.kpi_alarms(series(spark, gap)).where("metric = 'revenue' and date > '2021-02-14'").collect() == []

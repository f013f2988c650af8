"""Ordered funnels, transitions, lost purchases and session statistics on small events, with
results counted by hand or by brute force. All events are made up for the tests."""

import datetime as dt
import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from martlet.operators import journeys, session_stats
from martlet.operators.flatten import flatten_events
from tests.events import event, events_df

START = int(dt.datetime(2021, 1, 5, 12, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
HOUR = 3_600_000_000


def flat(spark, rows):
    """Flat events from (user, session, name, microseconds after the start, revenue)."""
    return flatten_events(events_df(spark, [event("2021-01-05", u, s, n, ts=START + t, revenue=r[0] if r else None) for u, s, n, t, *r in rows]))


def test_ordered_funnel_counts_steps_in_order_and_equal_times_as_in_order(spark):
    rows = [
        ("a", 1, "session_start", 0), ("a", 1, "view_item", 2_000_000), ("a", 1, "add_to_cart", 2_000_000), ("a", 1, "begin_checkout", 5_000_000), ("a", 1, "purchase", 5_000_000),
        ("b", 1, "add_to_cart", 0), ("b", 1, "view_item", 4_000_000), ("b", 1, "purchase", 9_000_000),  # the cart came too early
        ("c", 1, "view_item", 0), ("c", 1, "add_to_cart", 0), ("c", 1, "view_item", HOUR), ("c", 1, "add_to_cart", 2 * HOUR),
        ("d", None, "view_item", 0),
    ]
    got = [(r.step, r.ordered_sessions, r.any_order_sessions, r.median_seconds) for r in journeys.ordered_funnel(flat(spark, rows + rows[:4])).orderBy("step_order").collect()]
    assert got == [("session", 3, 3, None), ("view_item", 3, 3, 2.0), ("add_to_cart", 2, 3, 0.0), ("begin_checkout", 1, 1, 3.0), ("purchase", 1, 1, 0.0)]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 2001, 5000])
def test_exact_medians(spark, size):
    rng = random.Random(size)
    values = [rng.choice([rng.randrange(10), rng.randrange(10**12)]) for _ in range(size)]
    rows = spark.createDataFrame([("g", v) for v in values] + [("g", None), ("none", None)], "g string, v long")
    ordered = sorted(values)
    assert [tuple(r) for r in journeys.exact_medians(rows, ["g"], "v").collect()] == [("g", (ordered[(size - 1) // 2] + ordered[size // 2]) / 2)]


def test_transitions_cross_hours_and_end_in_an_exit(spark):
    rows = [("a", 1, "b", 0), ("a", 1, "a", 0), ("a", 1, "b", 0), ("a", 1, "b", 3 * HOUR), ("a", 1, "c", 9 * HOUR), ("b", 2, "b", 5)]
    got = {(r.event_name, r.next_event): (r.transitions, r.sessions, r.share) for r in journeys.event_transitions(flat(spark, rows)).collect()}
    third = pytest.approx(1 / 3)
    assert got == {("a", "b"): (1, 1, 1.0), ("b", "b"): (1, 1, third), ("b", "c"): (1, 1, third), ("b", None): (1, 1, third), ("c", None): (1, 1, 1.0)}


def test_lost_purchases_take_the_last_session_before_them(spark):
    rows = [
        ("a", 5, "view_item", 0), ("a", 3, "scroll", 0), ("a", 9, "scroll", 10), ("a", None, "purchase", 5, 7.0), ("a", None, "purchase", 5, 7.0),
        ("a", None, "purchase", 30 * HOUR, 8.0), ("a", 9, "purchase", 11, 1.0),
        ("b", None, "purchase", 0, 2.0), ("b", 1, "scroll", 1), (None, 1, "purchase", 50, 3.0), (None, None, "purchase", 60, None),
    ]
    got = sorted(((r.purchase_revenue, r.matched_session_id, r.gap_seconds, r.adds_purchase_session) for r in journeys.purchase_session_match(flat(spark, rows)).collect()), key=str)
    assert got == [
        (2.0, None, None, False), (3.0, None, None, False), (7.0, "a-5", 5e-6, True), (7.0, "a-5", 5e-6, True),
        (8.0, "a-9", pytest.approx(108_000 - 11e-6), False), (None, None, None, False)]


def test_conversion_interval_covers_the_true_change_and_counts_users_once(spark):
    """Users visit often and convert alike, which an error over sessions would miss."""
    users = spark.range(40_000).select(
        F.concat(F.lit("u"), "id").alias("user_pseudo_id"), (F.rand(7) * 4 + 1).cast("int").alias("visits"), (F.rand(8) * F.rand(9) * 0.6).alias("rate"), "id")
    visits = users.select("*", F.explode(F.sequence(F.lit(1), F.col("visits"))).alias("visit"), F.explode(F.array(F.to_date(F.lit("2020-12-05")), F.to_date(F.lit("2021-01-05")))).alias("event_dt"))
    factor = F.when(F.month("event_dt") == 1, 0.8).otherwise(1.0)
    ev = visits.select(
        "event_dt", F.lit(1).cast("long").alias("event_timestamp"), "user_pseudo_id", F.when(F.rand(5) < F.col("rate") * factor, "purchase").otherwise("scroll").alias("event_name"),
        F.when(F.col("id") % 2 == 0, "mobile").alias("device_category"), F.lit("x").alias("source"), F.lit("email").alias("medium"), F.lit(None).cast("double").alias("purchase_revenue"),
        F.concat_ws("-", "user_pseudo_id", "visit", F.month("event_dt")).alias("session_id"))
    got = {(r.dimension, r.value): r for r in session_stats.cvr_change_certainty(ev, "2021-01-01").collect()}
    assert set(got) == {("all", "All"), ("channel_group", "Email"), ("device_category", "mobile"), ("device_category", None)}
    for row in got.values():
        assert row.lower < -0.03 < row.upper and row.verdict == "fall"


def test_order_percentiles_are_right_in_rank(spark):
    rng = random.Random(1)
    rows = [(f"u{i}", 1, "purchase", i, rng.choice([0.0, 20.0, round(rng.lognormvariate(3, 1), 2)])) for i in range(3000)]
    rows += [("u0", 1, "purchase", 7, 5.0), ("x", 1, "purchase", 0, None), ("y", None, "purchase", 0, 9.0)]
    values = sorted([rows[0][4] + 5.0] + [r[4] for r in rows[1:3000]])
    got = {r.dimension: r for r in session_stats.order_value_spread(flat(spark, rows)).collect()}
    assert got["all"].orders == 3000 and got["all"].mean_value == pytest.approx(sum(values) / 3000)
    for q, value in ((0.5, got["all"].median_value), (0.9, got["device_category"].p90_value)):
        assert value in values and bisect_left(values, value) <= (q + 0.01) * 3000 and bisect_right(values, value) >= (q - 0.01) * 3000

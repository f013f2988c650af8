"""Corrections of the event log, counted by hand. All events are made up for the tests."""

import datetime as dt

from martlet.operators.corrections import CORRECTIONS, corrected_monthly_kpis
from tests.events import event, events_df


def test_each_correction_changes_what_its_defect_did(spark):
    noon = int(dt.datetime(2021, 1, 6, 12, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    crowd = [event("2021-01-05", f"u{i}", 1, "scroll") for i in range(70)]
    final = [
        *crowd,
        crowd[0],  # delivered twice
        event("2021-01-06", "gone", 1, "purchase", transaction="T9", revenue=500.0),  # not in the re-export
        *[event("2021-01-07", "bot", i, "scroll") for i in range(5)],
        event("2021-02-01", "bot", 1, "scroll"),
    ]
    restated = [
        event("2021-01-06", "u1", 1, "view_item", ts=noon - 5),
        event("2021-01-06", "u1", 2, "purchase", ts=noon, transaction="T1", revenue=10.0),
        event("2021-01-06", "u1", 3, "purchase", ts=noon + 1, transaction="T1", revenue=12.0),  # the same order again
        event("2021-01-06", "u2", 1, "purchase", ts=noon, transaction="(not set)", revenue=1.0),
        event("2021-01-06", "u2", 1, "purchase", ts=noon + 1, transaction="(not set)", revenue=1.0),
        event("2021-01-06", "u3", None, "purchase", ts=noon, transaction="T2", revenue=7.0),  # its session is u3-1
        event("2021-01-06", None, None, "purchase", ts=noon, transaction="T3", revenue=None),
    ]
    rows = corrected_monthly_kpis(events_df(spark, final), events_df(spark, restated)).orderBy("month", "correction_order").collect()
    got = [(r.month.month, r.correction, r.events, r.sessions, r.purchase_sessions, r.revenue) for r in rows]
    january = [(77, 76, 1, 500.0), (83, 77, 3, 31.0), (82, 77, 3, 31.0), (81, 76, 2, 21.0), (81, 76, 3, 21.0), (76, 71, 3, 21.0)]
    # The only user of February holds all of its events, so the last correction leaves none.
    assert got == [(1, name, *counts) for name, counts in zip(CORRECTIONS, january)] + [(2, name, 1, 1, 0, 0.0) for name in CORRECTIONS[:5]]
    assert rows[5].session_cvr == 3 / 71 and rows[5].aov == 7.0 and rows[6].aov is None

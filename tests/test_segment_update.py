"""The updated segment mart must equal one built anew from all events."""

import datetime as dt
import os

import pytest

from martlet.operators import segments
from martlet.operators.flatten import flatten_events
from martlet.plans import jobs, segment_update
from martlet.sources.events import merge_intraday, refresh_events, scan_flat_source
from martlet.sources.tables import current_records
from tests.compare import assert_same_rows
from tests.events import event, events_df

KEYS = ["date", "device_category", "source", "medium", "user_type"]
NEW_YEAR = dt.date(2021, 1, 1)


def rows(df):
    return [r.asDict() for r in df.collect()]


def anew(spark, folder):
    final, restated, live = (scan_flat_source(spark, f"{folder}/{name}.parquet") for name in ("web_events", "web_events_restated", "web_events_intraday"))
    return segments.daily_segment_mart(flatten_events(merge_intraday(refresh_events(final, restated), live)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_update_equals_a_build_from_all_events(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = jobs.segment_mart_update(spark, folder)
    assert got.columns == anew(spark, folder).columns
    assert_same_rows(rows(got), rows(anew(spark, folder)), KEYS)
    assert_same_rows(rows(jobs.segment_mart_update(spark, folder)), rows(got), KEYS)


def test_labels_follow_first_dates_that_come_earlier_or_go(spark, scratch_dir):
    """Made-up visits: one user's first date vanishes, another gets an earlier one."""
    visits = [("2021-01-01", "gone"), ("2021-01-03", "gone"), ("2021-01-03", "late"), ("2021-01-04", "late"), ("2021-01-04", None), ("2021-01-05", "same")]
    flat = lambda days: flatten_events(events_df(spark, [event(day, user, 1, "scroll") for day, user in days]))
    segment_update.build_segment_store(flat(visits), scratch_dir)
    segment_update.update_segment_store(flat([("2021-01-01", "late")]), [NEW_YEAR], scratch_dir, "a")
    now = [v for v in visits if v[0] != "2021-01-01"] + [("2021-01-01", "late")]
    assert_same_rows(rows(segment_update.read_segment_mart(spark, scratch_dir)), rows(segments.daily_segment_mart(flat(now))), KEYS)
    # Dates whose labels stayed as they were are not written again.
    assert current_records(spark, f"{scratch_dir}/mart")[-1]["partitions"] == ["2021-01-01", "2021-01-03"]
    segment_update.update_segment_store(flat(visits).limit(0), [NEW_YEAR], scratch_dir, "b")
    left = [v for v in now if v[0] != "2021-01-01"]
    assert_same_rows(rows(segment_update.read_segment_mart(spark, scratch_dir)), rows(segments.daily_segment_mart(flat(left))), KEYS)


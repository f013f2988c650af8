"""Streams over the intraday export: final results equal batch, restarts count once."""

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest

from martlet.operators import funnels, kpis, quality
from martlet.operators.flatten import flatten_events
from martlet.sources.events import scan_events
from martlet.sources.tables import current_records, read_table
from martlet.streaming import intraday
from tests.compare import assert_same_rows

PARTS = 3


def split_into_files(src: str, folder: str, parts: int, first: int = 0) -> None:
    """Cut the table into `parts` files in row order, oldest modification time first."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    now = time.time() - 1000
    for i in range(parts):
        path = os.path.join(folder, f"part-{first + i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (now + first + i, now + first + i))


@pytest.fixture()
def stream_input(data_dir, scratch_dir):
    src = os.path.join(data_dir, "sf0.01", "web_events_intraday.parquet")
    folder = os.path.join(scratch_dir, "incoming")
    split_into_files(src, folder, PARTS)
    return src, folder


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_daily_kpi_stream_equals_batch_and_restart_counts_once(spark, stream_input, scratch_dir):
    src, folder = stream_input
    root = os.path.join(scratch_dir, "state")
    batch = kpis.daily_kpi_mart(flatten_events(scan_events(spark, src))).withColumnRenamed("date", "date")
    got = intraday.streaming_daily_kpi(spark, folder, root, files_per_batch=1)
    assert_same_rows(rows(got), rows(batch), ["date"])
    # A restart over the same input neither loses nor double-counts rows.
    again = intraday.streaming_daily_kpi(spark, folder, root, files_per_batch=1)
    assert_same_rows(rows(again), rows(batch), ["date"])


def test_late_file_updates_its_date(spark, data_dir, scratch_dir):
    src = os.path.join(data_dir, "sf0.01", "web_events_intraday.parquet")
    folder = os.path.join(scratch_dir, "incoming")
    table = pq.read_table(src)
    half = table.num_rows // 2
    os.makedirs(folder)
    pq.write_table(table.slice(0, half), os.path.join(folder, "part-000.parquet"))
    root = os.path.join(scratch_dir, "state")
    intraday.streaming_daily_kpi(spark, folder, root, files_per_batch=1)
    pq.write_table(table.slice(half), os.path.join(folder, "part-001.parquet"))
    got = intraday.streaming_daily_kpi(spark, folder, root, files_per_batch=1)
    batch = kpis.daily_kpi_mart(flatten_events(scan_events(spark, src)))
    assert_same_rows(rows(got), rows(batch), ["date"])


def test_repeated_batch_leaves_the_same_table_and_other_dates_alone(spark, scratch_dir):
    table = os.path.join(scratch_dir, "sessions")
    schema = "date date, session_id string, revenue double"
    day, other = dt.date(2021, 1, 30), dt.date(2021, 1, 31)
    keys = ["date", "session_id"]
    intraday.merge_by_date(spark.createDataFrame([(day, "a", 1.0), (day, None, 2.0), (other, "a", 3.0)], schema), table, keys)
    changed = spark.createDataFrame([(day, "a", 5.0), (day, None, 6.0), (day, "b", 7.0)], schema)
    for _ in range(2):
        intraday.merge_by_date(changed, table, keys)
        got = {tuple(r) for r in read_table(spark, table, changed.schema).collect()}
        assert got == {(day, "a", 5.0), (day, None, 6.0), (day, "b", 7.0), (other, "a", 3.0)}
        assert current_records(spark, table)[-1]["partitions"] == ["2021-01-30"]


def test_session_funnel_stream_equals_batch(spark, stream_input, scratch_dir):
    src, folder = stream_input
    got = intraday.streaming_session_funnel(spark, folder, os.path.join(scratch_dir, "state"), files_per_batch=1)
    batch = funnels.session_flags(flatten_events(scan_events(spark, src)))
    assert_same_rows(rows(got), rows(batch), ["date", "session_id"])


def test_duplicate_transactions_stream_equals_batch(spark, stream_input, scratch_dir):
    src, folder = stream_input
    root = os.path.join(scratch_dir, "state")
    got = intraday.streaming_duplicate_transactions(spark, folder, root, files_per_batch=1)
    batch = quality.dq_duplicate_transactions(flatten_events(scan_events(spark, src)))
    assert_same_rows(rows(got), rows(batch), ["transaction_id"])
    alerted = {r["transaction_id"] for r in intraday.duplicate_transaction_alerts(spark, root).collect()}
    assert alerted == {r["transaction_id"] for r in batch.collect()}


@pytest.mark.parametrize("job,keys", [(intraday.streaming_daily_kpi, ["date"]), (intraday.streaming_session_funnel, ["date", "session_id"]), (intraday.streaming_duplicate_transactions, ["transaction_id"])])
def test_stream_starts_anew_when_its_folder_is_overwritten_and_goes_on_when_it_grows(spark, data_dir, scratch_dir, job, keys):
    source = {size: os.path.join(data_dir, size, "web_events_intraday.parquet") for size in ("sf0.001", "sf0.01")}
    folder = f"{scratch_dir}/incoming"
    split_into_files(source["sf0.01"], folder, PARTS)
    job(spark, folder)
    split_into_files(source["sf0.001"], folder, PARTS)  # the same names with other rows
    split_into_files(source["sf0.001"], f"{scratch_dir}/fresh", PARTS)
    got = rows(job(spark, folder))
    assert_same_rows(got, rows(job(spark, f"{scratch_dir}/fresh")), keys)
    before = intraday.stream_root(spark, "made-up", folder)
    split_into_files(source["sf0.01"], folder, 1, first=PARTS)
    assert intraday.stream_root(spark, "made-up", folder) == before
    os.remove(f"{folder}/part-000.parquet")
    assert intraday.stream_root(spark, "made-up", folder) != before

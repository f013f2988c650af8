"""Kept work is not taken for current once its source was replaced at the same path."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martlet.operators import kpis, segments
from martlet.operators.flatten import flatten_events
from martlet.plans import jobs, marts
from martlet.sources.events import merge_intraday, refresh_events, scan_events, scan_flat_source, source_state, with_superseding_events
from martlet.sources.tables import commits, current_records
from tests.compare import assert_same_rows
from tests.plans_text import plan_text


def rows(df):
    return [r.asDict() for r in df.collect()]


def replace(data_dir, size, folder, name):
    os.makedirs(folder, exist_ok=True)
    shutil.copyfile(os.path.join(data_dir, size, name), os.path.join(folder, name))


@pytest.mark.parametrize(
    "job,keys",
    [
        (jobs.streaming_daily_kpi, ["date"]),
        (jobs.streaming_session_funnel, ["date", "session_id"]),
        (jobs.streaming_duplicate_transactions, ["transaction_id"]),
    ],
)
def test_stream_starts_anew_when_its_file_is_replaced(spark, data_dir, scratch_dir, job, keys):
    same, fresh = f"{scratch_dir}/same", f"{scratch_dir}/fresh"
    replace(data_dir, "sf0.1", same, "web_events_intraday.parquet")
    before = rows(job(spark, same))
    replace(data_dir, "sf0.001", same, "web_events_intraday.parquet")
    replace(data_dir, "sf0.001", fresh, "web_events_intraday.parquet")
    after = rows(job(spark, same))
    assert after != before
    assert_same_rows(after, rows(job(spark, fresh)), keys)


def test_resumed_build_starts_anew_when_events_are_replaced(spark, data_dir, scratch_dir):
    replace(data_dir, "odd", scratch_dir, "web_events.parquet")
    before = rows(jobs.build_marts(spark, scratch_dir))
    replace(data_dir, "sf0.001", scratch_dir, "web_events.parquet")
    after = rows(jobs.resume_mart_build(spark, scratch_dir))
    assert after != before
    assert_same_rows(after, rows(jobs.build_marts(spark, scratch_dir)), ["mart"])


def test_second_refresh_and_upsert_write_re_exported_dates_alone(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    days = sorted(r[0] for r in spark.read.parquet(f"{folder}/web_events_restated.parquet").select("event_date").distinct().collect())
    state = source_state(spark, jobs.events_path(folder))
    for job, name in ((jobs.refresh_event_shards, "event_shards"), (jobs.upsert_daily_kpi_mart, "upserted_daily_kpi_mart")):
        first = sorted(map(str, rows(job(spark, folder))))
        table = jobs.workspace(spark, folder, f"{name}/{state}")
        written = len(commits(spark, table))
        assert sorted(map(str, rows(job(spark, folder)))) == first
        new = commits(spark, table)[written:]
        assert [[d.replace("-", "") for d in r["partitions"]] for r in new] == [days]


def test_dates_that_left_the_re_export_return_to_the_final_shards(spark, data_dir, scratch_dir):
    """The re-export is replaced by one with its first date and an extra event of a new date."""
    replace(data_dir, "sf0.001", scratch_dir, "web_events.parquet")
    replace(data_dir, "sf0.001", scratch_dir, "web_events_restated.parquet")
    replace(data_dir, "sf0.001", scratch_dir, "web_events_intraday.parquet")
    jobs_and_keys = [(jobs.upsert_daily_kpi_mart, ["date"]), (jobs.segment_mart_update, ["date", "device_category", "source", "medium", "user_type"])]
    for job in (jobs.refresh_event_shards, *[job for job, _ in jobs_and_keys]):
        job(spark, scratch_dir)
    path = f"{scratch_dir}/web_events_restated.parquet"
    full = spark.read.parquet(path)
    for kept in (full.where("event_date = '20201127'").unionByName(full.where("event_date = '20201214'").limit(1).withColumn("event_date", F.lit("20210301"))), full.where("event_date = '20201214'")):
        table = kept.toArrow()
        os.remove(path)
        pq.write_table(table, path)
        final, restated = (scan_events(spark, f"{scratch_dir}/{name}.parquet") for name in ("web_events", "web_events_restated"))
        expected = refresh_events(final, restated)
        got = jobs.refresh_event_shards(spark, scratch_dir)
        assert sorted(map(str, rows(got))) == sorted(map(str, rows(expected)))
        assert_same_rows(rows(jobs.upsert_daily_kpi_mart(spark, scratch_dir)), rows(kpis.daily_kpi_mart(flatten_events(expected))), ["date"])
        merged = merge_intraday(expected, scan_events(spark, f"{scratch_dir}/web_events_intraday.parquet"))
        assert_same_rows(rows(jobs.segment_mart_update(spark, scratch_dir)), rows(segments.daily_segment_mart(flatten_events(merged))), jobs_and_keys[1][1])


def test_marts_are_published_together_or_not_at_all(spark, data_dir, scratch_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    events = scan_flat_source(spark, jobs.events_path(folder))
    got = {r["mart"]: r for r in marts.publish_marts(events, scratch_dir, jobs.MONTH).collect()}
    assert set(got) == set(marts.MARTS)
    published = {name: rows(mart) for name, mart in marts.published_marts(spark, scratch_dir).items()}
    assert {name: len(mart) for name, mart in published.items()} == {name: r["row_count"] for name, r in got.items()}
    failing = spark.createDataFrame([("made up for this test", False)], "check string, passed boolean")
    monkeypatch.setattr(marts, "validate_marts_consistency", lambda *_: failing)
    with pytest.raises(RuntimeError, match="made up for this test"):
        marts.publish_marts(events.limit(50), scratch_dir, jobs.MONTH)
    assert {name: rows(mart) for name, mart in marts.published_marts(spark, scratch_dir).items()} == published


def test_mart_job_stores_what_it_returns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = rows(jobs.daily_kpi_mart(spark, folder))
    records = current_records(spark, jobs.workspace(spark, folder, "reporting_marts/daily_kpi_mart"))
    assert len(records) == 1 and records[0]["rows"] == len(got)
    assert_same_rows(got, rows(jobs.daily_mart(spark, folder)), ["date"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_combined_sources_equal_refresh_then_merge_and_are_read_once(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    final, restated, live = (scan_flat_source(spark, jobs.events_path(folder, name)) for name in ("web_events", "web_events_restated", "web_events_intraday"))
    events = with_superseding_events(final, restated, live)
    assert plan_text(events).count("Scan parquet") <= 2 * 3  # each scan is listed in the tree and in the details
    expected = merge_intraday(refresh_events(final, restated), live)
    assert_same_rows(rows(kpis.daily_kpi_mart(flatten_events(events))), rows(kpis.daily_kpi_mart(flatten_events(expected))), ["date"])
    provisional = jobs.provisional_daily_kpi(spark, folder)
    assert plan_text(provisional).count("Scan parquet") <= 2 * 2
    merged = merge_intraday(final, live)
    flags = {r["event_date"] for r in rows(merged.where("provisional").select("event_date").distinct())}
    got = rows(provisional)
    assert {r["date"].strftime("%Y%m%d") for r in got if r["provisional"]} == flags
    assert_same_rows([{k: v for k, v in r.items() if k != "provisional"} for r in got], rows(kpis.daily_kpi_mart(flatten_events(merged))), ["date"])

"""Mart builds, resumed builds, upserts, shard refreshes and CSV round trips."""

import os

import pytest
from pyspark.sql import functions as F

from martlet.operators import funnels, kpis, scorecards, segments
from martlet.operators.flatten import flatten_events
from martlet.plans import marts
from martlet.schemas import DAILY_KPI_SCHEMA, EVENT_SCHEMA, MONTHLY_KPI_SCHEMA
from martlet.sources import csv_io
from martlet.sources.events import refresh_events, scan_events, scan_flat_source
from martlet.sources.tables import commits, read_table, replace_partitions, write_table
from tests.compare import assert_same_rows
from tests.plans_text import plan_text

MONTH = "2021-01-01"
KEYS = {
    "daily_kpi_mart": ["date"],
    "daily_funnel_mart": ["date", "device_category", "source", "medium"],
    "daily_segment_mart": ["date", "device_category", "source", "medium", "user_type"],
    "monthly_kpi_mart": ["month"],
    "monthly_funnel_mart": ["month"],
    "current_month_kpi_mart": ["current_month"],
}


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def expected_marts(raw):
    ev = flatten_events(raw)
    monthly = kpis.monthly_kpi_mart(ev)
    return {
        "daily_kpi_mart": kpis.daily_kpi_mart(ev),
        "daily_funnel_mart": funnels.daily_funnel_mart(ev),
        "daily_segment_mart": segments.daily_segment_mart(ev),
        "monthly_kpi_mart": monthly,
        "monthly_funnel_mart": funnels.monthly_funnel_mart(ev),
        "current_month_kpi_mart": scorecards.current_month_kpi_mart(monthly, MONTH),
    }


def assert_marts_equal(spark, target, raw):
    for name, df in expected_marts(raw).items():
        stored = read_table(spark, f"{target}/{name}")
        assert_same_rows(rows(stored.select(*df.columns)), rows(df), KEYS[name])


def test_build_writes_six_marts_and_rerun_is_identical(spark, small, scratch_dir):
    raw = scan_flat_source(spark, f"{small}/web_events.parquet", "20201101", "20210131")
    target = f"{scratch_dir}/marts"
    summary = {r["mart"]: r["row_count"] for r in marts.build_marts(raw, target, MONTH).collect()}
    assert list(summary) == marts.MARTS
    assert summary["monthly_kpi_mart"] == 3 and summary["current_month_kpi_mart"] == 1
    assert_marts_equal(spark, target, raw)
    first = {n: rows(read_table(spark, f"{target}/{n}")) for n in marts.MARTS}
    marts.build_marts(raw, target, MONTH)
    for n in marts.MARTS:
        assert_same_rows(rows(read_table(spark, f"{target}/{n}")), first[n], KEYS[n])


def test_resume_after_a_stop_mid_write(spark, small, scratch_dir, monkeypatch):
    raw = scan_flat_source(spark, f"{small}/web_events.parquet", "20201101", "20210131")
    target = f"{scratch_dir}/marts"
    original = marts.EVENT_MART_BUILDERS["daily_segment_mart"]

    def failing(ev):
        # Fails inside the write job, after some tasks may have written files.
        df = original(ev)
        return df.withColumn("sessions", F.when(F.col("sessions") >= 0, F.raise_error(F.lit("stopped"))))

    monkeypatch.setitem(marts.EVENT_MART_BUILDERS, "daily_segment_mart", failing)
    with pytest.raises(Exception):
        marts.build_marts(raw, target, MONTH)
    assert commits(spark, f"{target}/daily_segment_mart") == []
    assert len(commits(spark, f"{target}/daily_kpi_mart")) == 1
    monkeypatch.setitem(marts.EVENT_MART_BUILDERS, "daily_segment_mart", original)
    summary = {r["mart"]: r["row_count"] for r in marts.resume_mart_build(raw, target, MONTH).collect()}
    assert all(summary[n] > 0 for n in marts.MARTS)
    # Marts the stopped run committed were kept, the rest built once.
    assert len(commits(spark, f"{target}/daily_kpi_mart")) == 1
    assert len(commits(spark, f"{target}/daily_segment_mart")) == 1
    assert_marts_equal(spark, target, raw)
    # Resuming a finished build changes nothing.
    marts.resume_mart_build(raw, target, MONTH)
    assert len(commits(spark, f"{target}/monthly_kpi_mart")) == 1


def test_upsert_matches_rebuild_and_is_idempotent(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.01")
    raw = scan_events(spark, f"{folder}/web_events.parquet", "20201101", "20210131")
    restated = scan_events(spark, f"{folder}/web_events_restated.parquet", "20201101", "20210131")
    root = f"{scratch_dir}/daily"
    write_table(kpis.daily_kpi_mart(flatten_events(raw)), root, "date")
    expected = rows(kpis.daily_kpi_mart(flatten_events(refresh_events(raw, restated))))
    once = rows(marts.upsert_daily_kpi_mart(restated, root))
    assert_same_rows(once, expected, ["date"])
    twice = rows(marts.upsert_daily_kpi_mart(restated, root))
    assert_same_rows(twice, expected, ["date"])
    # Only the re-exported dates were rewritten.
    last = commits(spark, root)[-1]
    assert sorted(last["partitions"]) == ["2020-11-27", "2020-12-14", "2021-01-20"]


def test_refresh_replaces_whole_dates_only(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.01")
    raw = scan_events(spark, f"{folder}/web_events.parquet")
    restated = scan_events(spark, f"{folder}/web_events_restated.parquet")
    store = f"{scratch_dir}/shards"
    marts.import_event_shards(raw, store)
    refreshed = marts.refresh_event_shards(restated, store)
    counts = {r["event_date"]: r["n"] for r in refreshed.groupBy("event_date").agg(F.count("*").alias("n")).collect()}
    old = {r["event_date"]: r["n"] for r in raw.groupBy("event_date").agg(F.count("*").alias("n")).collect()}
    new = {r["event_date"]: r["n"] for r in restated.groupBy("event_date").agg(F.count("*").alias("n")).collect()}
    for d, n in old.items():
        assert counts[d] == new.get(d, n)
    assert refreshed.count() == refresh_events(raw, restated).count()
    assert sorted(commits(spark, store)[-1]["partitions"]) == sorted(new)
    again = marts.refresh_event_shards(restated, store)
    assert again.exceptAll(refreshed).count() == 0 and refreshed.exceptAll(again).count() == 0


def test_replace_partitions_on_dates(spark, scratch_dir):
    base = spark.createDataFrame([("2021-01-01", 1), ("2021-01-02", 2)], "d string, v int").withColumn(
        "date", F.to_date("d")
    ).drop("d")
    root = f"{scratch_dir}/t"
    write_table(base, root, "date")
    patch = spark.createDataFrame([("2021-01-02", 20), ("2021-01-03", 30)], "d string, v int").withColumn(
        "date", F.to_date("d")
    ).drop("d")
    replace_partitions(patch, root, "date")
    got = sorted((str(r["date"]), r["v"]) for r in read_table(spark, root).collect())
    assert got == [("2021-01-01", 1), ("2021-01-02", 20), ("2021-01-03", 30)]


def test_csv_round_trips(spark, small, scratch_dir):
    ev = flatten_events(scan_flat_source(spark, f"{small}/web_events.parquet", "20201101", "20210131"))
    daily = kpis.daily_kpi_mart(ev)
    path = csv_io.export_mart_csv(daily, f"{scratch_dir}/daily_csv")
    with open([os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == ",".join(DAILY_KPI_SCHEMA.fieldNames())
    assert_same_rows(rows(csv_io.read_mart_csv(spark, path, DAILY_KPI_SCHEMA)), rows(daily), ["date"])
    monthly = kpis.monthly_kpi_mart(ev)
    for fmt, name in ((["month"], "ym"), ([], "ymd")):
        p = csv_io.export_mart_csv(monthly, f"{scratch_dir}/monthly_{name}", month_text=fmt)
        back = csv_io.read_mart_csv(spark, p, MONTHLY_KPI_SCHEMA, month_columns=["month"])
        assert_same_rows(rows(back), rows(monthly), ["month"])


def test_scan_reads_declared_schema_and_range(spark, small):
    df = scan_events(spark, f"{small}/web_events.parquet", "20201201", "20201231")
    assert df.schema == EVENT_SCHEMA
    dates = {r[0] for r in df.select("event_date").distinct().collect()}
    assert dates and all("20201201" <= d <= "20201231" for d in dates)
    plan = plan_text(df)
    assert "PushedFilters" in plan and "20201201" in plan

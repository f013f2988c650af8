"""Each query against its DuckDB reference SQL over the same Parquet tables."""

import os

import duckdb
import pytest

from martlet.operators import alarms, corrections, diagnosis, funnels, items, journeys, kpis, orders, quality, segments, session_stats, trends
from martlet.plans import jobs
from tests.compare import assert_same_rows

CASES = [
    ("corrected_monthly_kpis", jobs.corrected_monthly_kpis, corrections.CORRECTED_MONTHLY_KPIS_SQL, ["month", "correction_order"]),
    ("kpi_alarms", jobs.kpi_alarms, alarms.KPI_ALARMS_SQL, ["metric", "span", "date"]),
    ("cvr_change_certainty", jobs.cvr_change_certainty, session_stats.CVR_CHANGE_CERTAINTY_SQL, ["dimension", "value"]),
    ("ordered_funnel", jobs.ordered_funnel, journeys.ORDERED_FUNNEL_SQL, ["month", "step_order"]),
    ("event_transitions", jobs.event_transitions, journeys.EVENT_TRANSITIONS_SQL, ["month", "event_name", "next_event"]),
    (
        "purchase_session_match",
        jobs.purchase_session_match,
        journeys.PURCHASE_SESSION_MATCH_SQL,
        ["event_timestamp", "user_pseudo_id", "transaction_id", "purchase_revenue"],
    ),
    (
        "monthly_selection_kpis",
        jobs.monthly_selection_kpis,
        segments.MONTHLY_SELECTION_KPIS_SQL,
        ["month", "channel_group", "device_category", "all_devices", "user_type"],
    ),
    ("channel_revenue_share", jobs.channel_revenue_share, diagnosis.CHANNEL_REVENUE_SHARE_SQL, ["channel_group"]),
    ("cvr_problem_segments", jobs.cvr_problem_segments, diagnosis.CVR_PROBLEM_SEGMENTS_SQL, ["dimension", "value"]),
    ("weekly_user_retention", jobs.weekly_user_retention, orders.WEEKLY_USER_RETENTION_SQL, ["cohort_week", "weeks_since_first"]),
    ("order_ledger", jobs.order_ledger, orders.ORDER_LEDGER_SQL, ["transaction_id", "user_pseudo_id"]),
    ("revenue_tracking_gaps", jobs.revenue_tracking_gaps, orders.REVENUE_TRACKING_GAPS_SQL, ["first_date"]),
    ("daily_kpi_mart", jobs.daily_kpi_mart, kpis.DAILY_KPI_MART_SQL, ["date"]),
    ("monthly_kpi_mart", jobs.monthly_kpi_mart, kpis.MONTHLY_KPI_MART_SQL, ["month"]),
    ("session_flags", jobs.session_flags, funnels.SESSION_FLAGS_SQL, ["date", "session_id"]),
    (
        "daily_funnel_mart",
        jobs.daily_funnel_mart,
        funnels.DAILY_FUNNEL_MART_SQL,
        ["date", "device_category", "source", "medium"],
    ),
    ("monthly_funnel_mart", jobs.monthly_funnel_mart, funnels.MONTHLY_FUNNEL_MART_SQL, ["month"]),
    ("user_first_seen", jobs.user_first_seen, segments.USER_FIRST_SEEN_SQL, ["user_pseudo_id"]),
    (
        "daily_segment_mart",
        jobs.daily_segment_mart,
        segments.DAILY_SEGMENT_MART_SQL,
        ["date", "device_category", "source", "medium", "user_type"],
    ),
    ("channel_mapping", jobs.channel_mapping, segments.CHANNEL_MAPPING_SQL, ["source", "medium"]),
    ("item_category_kpis", jobs.item_category_kpis, items.ITEM_CATEGORY_KPIS_SQL, ["month", "item_category"]),
    ("item_category_change", jobs.item_category_change, items.ITEM_CATEGORY_CHANGE_SQL, ["item_category"]),
    ("profile_coverage", jobs.profile_coverage, quality.PROFILE_COVERAGE_SQL, []),
    ("profile_event_mix", jobs.profile_event_mix, quality.PROFILE_EVENT_MIX_SQL, ["event_name"]),
    ("profile_monthly_kpis", jobs.profile_monthly_kpis, quality.PROFILE_MONTHLY_KPIS_SQL, ["month"]),
    (
        "profile_daily_completeness",
        jobs.profile_daily_completeness,
        quality.PROFILE_DAILY_COMPLETENESS_SQL,
        ["event_dt"],
    ),
    ("dq_missing_identifiers", jobs.dq_missing_identifiers, quality.DQ_MISSING_IDENTIFIERS_SQL, []),
    ("dq_purchase_transactions", jobs.dq_purchase_transactions, quality.DQ_PURCHASE_TRANSACTIONS_SQL, []),
    (
        "dq_duplicate_transactions",
        jobs.dq_duplicate_transactions,
        quality.DQ_DUPLICATE_TRANSACTIONS_SQL,
        ["transaction_id"],
    ),
    ("dq_revenue_reconciliation", jobs.dq_revenue_reconciliation, quality.DQ_REVENUE_RECONCILIATION_SQL, ["month"]),
    ("dq_session_grain", jobs.dq_session_grain, quality.DQ_SESSION_GRAIN_SQL, ["month"]),
    ("dq_cross_day_sessions", jobs.dq_cross_day_sessions, quality.DQ_CROSS_DAY_SESSIONS_SQL, ["month"]),
    ("validate_mart_summary", jobs.validate_mart_summary, quality.VALIDATE_MART_SUMMARY_SQL, []),
    ("validate_monthly_rollup", jobs.validate_monthly_rollup, quality.VALIDATE_MONTHLY_ROLLUP_SQL, ["month"]),
    ("validate_raw_vs_mart", jobs.validate_raw_vs_mart, quality.VALIDATE_RAW_VS_MART_SQL, ["month"]),
    (
        "monthly_segment_kpis",
        jobs.monthly_segment_kpis,
        segments.MONTHLY_SEGMENT_KPIS_SQL,
        ["month", "channel_group", "device_category", "user_type"],
    ),
    (
        "segment_kpis",
        jobs.segment_kpis,
        segments.SEGMENT_KPIS_SQL,
        ["month", "channel_group", "device_category", "user_type"],
    ),
    (
        "segment_daily_series",
        jobs.segment_daily_series,
        segments.SEGMENT_DAILY_SERIES_SQL,
        ["date", "channel_group", "device_category", "user_type"],
    ),
    ("period_totals", jobs.period_totals, trends.PERIOD_TOTALS_SQL, []),
    ("weekly_rollup", jobs.weekly_rollup, trends.WEEKLY_ROLLUP_SQL, ["week_start"]),
    ("monthly_rollup", jobs.monthly_rollup, trends.MONTHLY_ROLLUP_SQL, ["month"]),
    ("weekday_seasonality", jobs.weekday_seasonality, trends.WEEKDAY_SEASONALITY_SQL, ["weekday"]),
    ("calendar_attributes", jobs.calendar_attributes, trends.CALENDAR_ATTRIBUTES_SQL, ["date"]),
]

SCALES = ["sf0.001", "sf0.01", "odd"]


def _duckdb(folder: str):
    con = duckdb.connect()
    for name in ("web_events", "web_events_intraday", "web_events_restated"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, name, job, sql, keys):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = [r.asDict() for r in job(spark, folder).collect()]
    ref = _duckdb(folder).sql(sql).df().to_dict("records")
    if scale == "sf0.01":
        assert got, "query returned no rows"
    assert_same_rows(got, ref, keys)

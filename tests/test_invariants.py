"""Plan and partitioning invariants over the read-only jobs."""

import os
import re

import pytest

from martlet.operators import funnels, kpis, quality, segments, touches
from martlet.plans import jobs
from tests.compare import assert_same_rows
from tests.plans_text import plan_text

# Jobs that only read: the writing jobs (builds, refreshes, upserts, exports, streams)
# run Spark actions when called, and are covered by their own tests.
READ_ONLY = [
    "scan_events_job", "flatten_events_job", "event_param_lookup", "merge_intraday_events",
    "daily_mart", "monthly_mart", "segment_mart", "session_flags",
    "revenue_tracking_gaps", "weekly_user_retention",
    "monthly_funnel_by_segment", "user_first_seen", "monthly_segment_kpis",
    "channel_mapping", "item_category_kpis", "item_category_change",
    "profile_coverage", "profile_event_mix", "profile_monthly_kpis", "profile_daily_completeness",
    "dq_missing_identifiers", "dq_purchase_transactions", "dq_duplicate_transactions",
    "dq_revenue_reconciliation", "dq_session_grain", "dq_cross_day_sessions", "validate_mart_summary",
    "validate_monthly_rollup", "approx_daily_distincts", "approx_monthly_distincts",
    "approx_segment_sessions", "trailing_period_comparison", "revenue_attribution", "kpi_context",
    "kpi_decomposition", "segment_kpis", "segment_daily_series",
    "segment_risk", "segment_cvr_change", "dimension_values", "segment_drill_down", "segment_moving_average",
    "segment_period_deltas", "period_totals", "weekly_rollup", "monthly_rollup", "weekday_seasonality",
    "kpi_trend", "period_deltas", "series_extremes", "period_detail", "calendar_attributes",
]
PYTHON_OPERATORS = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"]
# Jobs whose output carries the nested columns, so their scans read them.
NESTED_OUTPUT = {"scan_events_job", "event_param_lookup", "merge_intraday_events"}
ITEMS_OUTPUT = {"item_category_kpis", "item_category_change"}


def check_plan(plan, name):
    for op in PYTHON_OPERATORS:
        assert op not in plan, f"{name} runs Python: {op}"
    schemas = re.findall(r"ReadSchema: (struct<.*>)", plan)
    assert schemas, name
    if name not in NESTED_OUTPUT:
        for schema in schemas:
            assert "item_name:" not in schema and ("items:" not in schema or name in ITEMS_OUTPUT), (name, schema)
            assert "platform:" not in schema and "stream_id:" not in schema, (name, schema)
    assert "PushedFilters" in plan


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_and_prunes_the_scan(spark, data_dir, name):
    check_plan(plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))), name)


def test_plan_of_the_touches_staged_for_reconciliation(spark, data_dir):
    """validate_raw_vs_mart reads its stage, so the plan that fills the stage is checked here."""
    ev = jobs.flat(spark, os.path.join(data_dir, "sf0.001"))
    check_plan(plan_text(touches.session_touches(ev, quality.purchase_event_count())), "validate_raw_vs_mart")


@pytest.mark.parametrize("mart", [funnels.daily_funnel_mart, funnels.monthly_funnel_mart])
def test_plan_of_a_written_funnel(spark, data_dir, mart):
    """The jobs return what they stored, so the plan that fills the table is checked here."""
    check_plan(plan_text(mart(jobs.flat(spark, os.path.join(data_dir, "sf0.001")))), mart.__name__)


@pytest.mark.parametrize(
    "mart,keys",
    [
        (kpis.daily_kpi_mart, ["date"]),
        (kpis.monthly_kpi_mart, ["month"]),
        (funnels.daily_funnel_mart, ["date", "device_category", "source", "medium"]),
        (segments.daily_segment_mart, ["date", "device_category", "source", "medium", "user_type"]),
    ],
)
def test_marts_do_not_depend_on_partitioning(spark, data_dir, mart, keys):
    ev = jobs.flat(spark, os.path.join(data_dir, "odd"))
    base = [r.asDict() for r in mart(ev).collect()]
    for shuffled in (ev.repartition(7, "user_pseudo_id"), ev.repartition(3), ev.coalesce(1)):
        assert_same_rows([r.asDict() for r in mart(shuffled).collect()], base, keys)

"""Reporting jobs: each reads the tables in a data folder and returns a DataFrame.

A data folder holds the shop's export as `web_events`, `web_events_intraday` and
`web_events_restated` (each a Parquet file or folder). Every job takes
`(spark, data_dir)`; defaults are the reporting span of the export (2020-11-01 to
2021-01-31) and its latest month, compared with the month before. Jobs that write
tables put them under the session's warehouse folder (`spark.sql.warehouse.dir`),
keyed by the data folder; streams keep their state under `spark.checkpoint.dir`.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet import __version__
from martlet.functions.columns import event_param, has_event_param
from martlet.operators import alarms, approx, corrections, diagnosis, funnels, items, journeys, kpis, orders, quality, scorecards, segments, session_stats, trends
from martlet.operators.flatten import flatten_events
from martlet.plans import marts, segment_update
from martlet.schemas import DAILY_KPI_SCHEMA, ITEM_READ_SCHEMA, MONTHLY_KPI_SCHEMA
from martlet.sources import csv_io
from martlet.sources.events import dates_without_shards, merge_intraday, scan_events, scan_flat_source, source_state, superseding_events, table_path, with_superseding_events
from martlet.sources.tables import current_records, new_version_id, read_table, replaced_partitions, write_table
from martlet.streaming import intraday

# Reporting span of the export, unless the session sets spark.martlet.start and
# spark.martlet.end (yyyyMMdd, both included), and the month the scorecards look at.
START = "20201101"
END = "20210131"
MONTH = "2021-01-01"


def span(spark: SparkSession) -> tuple[str, str]:
    """First and last date of the shards that the reporting jobs read."""
    return spark.conf.get("spark.martlet.start", START), spark.conf.get("spark.martlet.end", END)


def events_path(data_dir: str, name: str = "web_events") -> str:
    return table_path(data_dir, name)


def flat(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Flat events of the final daily shards in [start, end], read with the narrow schema.

    Both ends default to the reporting span.
    """
    first, last = span(spark)
    return flatten_events(scan_flat_source(spark, events_path(data_dir), start or first, end or last))


def touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session touches of the final shards, staged once so that the export is scanned once."""
    return marts.stage_session_touches(flat(spark, data_dir))


def daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.daily_kpi_mart(flat(spark, data_dir))


def segment_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.daily_segment_mart(flat(spark, data_dir))


def monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.monthly_kpi_mart(flat(spark, data_dir))


def workspace(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder for the tables a job writes: under the warehouse, keyed by the data folder."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    key = hashlib.sha1(f"{__version__}|{data_dir}".encode()).hexdigest()[:16]
    return f"{root}/martlet/{key}/{name}"


# ---- sources, flat events and shard maintenance ---------------------------------------


def scan_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_events(spark, events_path(data_dir), *span(spark))


def flatten_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat(spark, data_dir)


def event_param_lookup(spark: SparkSession, data_dir: str, key: str = "ga_session_id") -> DataFrame:
    """One parameter looked up by key in every event; the first entry with the key wins."""
    raw = scan_events(spark, events_path(data_dir), *span(spark))
    return raw.select(
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "event_bundle_sequence_id",
        F.lit(key).alias("param_key"),
        has_event_param("event_params", key).alias("param_present"),
        event_param("event_params", key, "string_value").alias("string_value"),
        event_param("event_params", key, "int_value").alias("int_value"),
        event_param("event_params", key, "double_value").alias("double_value"),
    )


def merge_intraday_events(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = scan_events(spark, events_path(data_dir))
    return merge_intraday(daily, scan_events(spark, events_path(data_dir, "web_events_intraday")))


def provisional_daily_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPI rows of final shards plus provisional intraday-only dates.

    A date is provisional exactly when it is an intraday date that the daily export lacks.
    Those dates are looked up first, so the events of each source are read once.
    """
    final, intraday = (scan_flat_source(spark, events_path(data_dir, name)) for name in ("web_events", "web_events_intraday"))
    fresh = sorted(dates_without_shards(final, intraday))
    mart = kpis.daily_kpi_mart(flatten_events(final.unionByName(intraday.where(F.col("event_date").isin(fresh)))))
    return mart.withColumn("provisional", F.col("date").isin([_day(date) for date in fresh]))


def _day(shard: str) -> dt.date:
    return dt.datetime.strptime(shard, "%Y%m%d").date()


def _shards(spark: SparkSession, root: str) -> list[str]:
    """Shards of the dates that were replaced in a stored table."""
    return [date.replace("-", "") for date in replaced_partitions(spark, root)]


def _kept(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of a stored table that later runs go on with while the export's files and the
    reporting span are the same."""
    other = "" if span(spark) == (START, END) else "-" + "-".join(span(spark))
    return f"{workspace(spark, data_dir, name)}/{source_state(spark, events_path(data_dir))}{other}"


def refresh_event_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard store after replacing the re-exported dates by their complete re-exports.

    The final shards are imported on the first run; after that, a run writes the
    re-exported dates alone. Dates that left the re-export get their final shards back.
    """
    store = _kept(spark, data_dir, "event_shards")
    final, restated = (scan_events(spark, events_path(data_dir, name)) for name in ("web_events", "web_events_restated"))
    if not current_records(spark, store):
        marts.import_event_shards(final, store)
    incoming, dates = superseding_events(final, restated, replaced_partitions(spark, store))
    return marts.refresh_event_shards(incoming, store, dates)


def upsert_daily_kpi_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily KPI mart after upserting every re-exported date.

    The mart is built on the first run; after that, it follows the re-export as
    refresh_event_shards does.
    """
    root = _kept(spark, data_dir, "upserted_daily_kpi_mart")
    if not current_records(spark, root):
        write_table(daily_mart(spark, data_dir), root, "date")
    final, restated = (scan_flat_source(spark, events_path(data_dir, name)) for name in ("web_events", "web_events_restated"))
    incoming, dates = superseding_events(final, restated, _shards(spark, root))
    return marts.upsert_daily_kpi_mart(incoming, root, [_day(date) for date in dates])


def segment_mart_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment mart over final shards, brought up to date with re-exported and provisional dates.

    The first run builds the mart from the final shards. Each run then takes in the dates that
    came or changed since, without reading the events of others, and keeps every user's New or
    Returning label right.
    """
    root = _kept(spark, data_dir, "segment_store")
    final, restated, provisional = (
        scan_flat_source(spark, events_path(data_dir, name)) for name in ("web_events", "web_events_restated", "web_events_intraday")
    )
    if not segment_update.has_segment_store(spark, root):
        segment_update.build_segment_store(flatten_events(final), root)
    state = "|".join(source_state(spark, events_path(data_dir, name)) for name in ("web_events_restated", "web_events_intraday"))
    if segment_update.applied_build(spark, root) != state:
        incoming, dates = superseding_events(final, restated, _shards(spark, f"{root}/user_days"), provisional)
        segment_update.update_segment_store(flatten_events(incoming), [_day(date) for date in dates], root, state)
    return segment_update.read_segment_mart(spark, root)


def nightly_mart_run(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    """All six marts over final, re-exported and provisional shards, checked and published as one set."""
    final, restated, provisional = (
        scan_flat_source(spark, events_path(data_dir, name)) for name in ("web_events", "web_events_restated", "web_events_intraday")
    )
    events = with_superseding_events(final, restated, provisional)
    return marts.publish_marts(events, workspace(spark, data_dir, "published_marts"), month)


def build_marts(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    target = workspace(spark, data_dir, "marts")
    raw = scan_flat_source(spark, events_path(data_dir), *span(spark))
    return marts.build_marts(raw, target, month, source_key=f"{data_dir}|{source_state(spark, events_path(data_dir))}|{'|'.join(span(spark))}")


def resume_mart_build(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    target = workspace(spark, data_dir, "marts")
    raw = scan_flat_source(spark, events_path(data_dir), *span(spark))
    return marts.resume_mart_build(raw, target, month, source_key=f"{data_dir}|{source_state(spark, events_path(data_dir))}|{'|'.join(span(spark))}")


def rebuild_marts_after_refresh(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    refreshed = refresh_event_shards(spark, data_dir).where(F.col("event_date").between(*span(spark)))
    target = workspace(spark, data_dir, "refreshed_marts")
    return marts.build_marts(refreshed, target, month, source_key=f"{data_dir}|refreshed|{'|'.join(span(spark))}")


def export_mart_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{workspace(spark, data_dir, 'exports')}/daily_kpi_mart-{new_version_id()}"
    csv_io.export_mart_csv(daily_mart(spark, data_dir), path)
    return csv_io.read_mart_csv(spark, path, DAILY_KPI_SCHEMA)


def read_mart_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{workspace(spark, data_dir, 'exports')}/monthly_kpi_mart-{new_version_id()}"
    csv_io.export_mart_csv(monthly_mart(spark, data_dir), path, month_text=["month"])
    return csv_io.read_mart_csv(spark, path, MONTHLY_KPI_SCHEMA, month_columns=["month"])


# ---- marts -------------------------------------------------------------------------


def _replace_mart(spark: SparkSession, data_dir: str, name: str, mart: DataFrame) -> DataFrame:
    """Write `mart` in place of the stored table `name` and return what is stored."""
    root = workspace(spark, data_dir, f"reporting_marts/{name}")
    write_table(mart, root)
    return read_table(spark, root, mart.schema)


def daily_kpi_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replace_mart(spark, data_dir, "daily_kpi_mart", daily_mart(spark, data_dir))


def monthly_kpi_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replace_mart(spark, data_dir, "monthly_kpi_mart", monthly_mart(spark, data_dir))


def session_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.session_flags(flat(spark, data_dir))


def daily_funnel_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replace_mart(spark, data_dir, "daily_funnel_mart", funnels.daily_funnel_mart(flat(spark, data_dir)))


def monthly_funnel_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replace_mart(spark, data_dir, "monthly_funnel_mart", funnels.monthly_funnel_mart(flat(spark, data_dir)))


def monthly_funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.monthly_funnel_by_segment(flat(spark, data_dir))


def user_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.user_first_seen(flat(spark, data_dir))


def daily_segment_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replace_mart(spark, data_dir, "daily_segment_mart", segment_mart(spark, data_dir))


def monthly_segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.monthly_segment_kpis(touches(spark, data_dir))


def monthly_selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.monthly_selection_kpis(touches(spark, data_dir))


def current_month_kpi_mart(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    """Scorecard from the stored monthly mart, which is brought up to date first."""
    monthly = monthly_kpi_mart(spark, data_dir)
    return _replace_mart(spark, data_dir, "current_month_kpi_mart", scorecards.current_month_kpi_mart(monthly, month))


def channel_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.channel_mapping(flat(spark, data_dir))


def item_category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.item_category_kpis(scan_events(spark, events_path(data_dir), *span(spark), ITEM_READ_SCHEMA))


def item_category_change(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    return items.item_category_change(item_category_kpis(spark, data_dir), month)


# ---- profiling, quality and validation -------------------------------------------------


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_coverage(flat(spark, data_dir))


def profile_event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_event_mix(flat(spark, data_dir))


def profile_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_monthly_kpis(flat(spark, data_dir))


def profile_daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_daily_completeness(flat(spark, data_dir))


def dq_missing_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_missing_identifiers(flat(spark, data_dir))


def dq_purchase_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_purchase_transactions(flat(spark, data_dir))


def dq_duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_duplicate_transactions(flat(spark, data_dir))


def dq_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_revenue_reconciliation(flat(spark, data_dir))


def dq_session_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_session_grain(flat(spark, data_dir))


def dq_cross_day_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_cross_day_sessions(flat(spark, data_dir))


def validate_mart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_mart_summary(daily_mart(spark, data_dir))


def validate_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_monthly_rollup(daily_mart(spark, data_dir))


def validate_raw_vs_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides are counted from session touches, staged once so that events are read once."""
    ev = marts.stage_session_touches(flat(spark, data_dir), extra=[quality.purchase_event_count()])
    return quality.validate_raw_vs_mart(ev, kpis.daily_kpi_mart(ev))


def validate_marts_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five marts from one scan: session touches are staged once in the shared folder,
    so the nested export is read once rather than once per mart."""
    ev = touches(spark, data_dir)
    return quality.validate_marts_consistency(
        kpis.daily_kpi_mart(ev),
        kpis.monthly_kpi_mart(ev),
        funnels.daily_funnel_mart(ev),
        funnels.monthly_funnel_mart(ev),
        segments.daily_segment_mart(ev),
    )


def date_range_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counts of every date range, from stored daily sketches.

    Events are read only if the sketches are missing or older than the export.
    """
    root = _kept(spark, data_dir, "daily_sketches")
    if not current_records(spark, root):
        write_table(approx.daily_sketches(flat(spark, data_dir)), root)
    return approx.date_range_distincts(read_table(spark, root))


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_distincts(flat(spark, data_dir))


def approx_monthly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_distincts(flat(spark, data_dir))


def approx_segment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_segment_sessions(flat(spark, data_dir))


# ---- scorecards and decomposition ------------------------------------------------------


def trailing_period_comparison(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """The latest date is looked up first, so only the shards of both spans are read."""
    dates = scan_events(spark, events_path(data_dir), *span(spark)).agg(F.max("event_date"))
    latest = dates.first()[0]
    if latest is None:
        return scorecards.trailing_period_comparison(flat(spark, data_dir), days=days)
    end = _day(latest)
    start = end - dt.timedelta(days=2 * days - 1)
    first = max(start.strftime("%Y%m%d"), span(spark)[0])
    return scorecards.trailing_period_comparison(flat(spark, data_dir, first, latest), end, days)


def revenue_attribution(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    return scorecards.revenue_attribution(monthly_mart(spark, data_dir), month)


def kpi_context(spark: SparkSession, data_dir: str, month: str = MONTH, **selection: str) -> DataFrame:
    """KPIs of a selection; name its channel_group, device_category or user_type, or none for all."""
    ev = flat(spark, data_dir)
    return segments.kpi_context(kpis.monthly_kpi_mart(ev), segments.daily_segment_mart(ev), month, **selection)


def kpi_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.kpi_decomposition(kpi_context(spark, data_dir))


def channel_revenue_share(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    return diagnosis.channel_revenue_share(touches(spark, data_dir), month)


def cvr_problem_segments(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    return diagnosis.cvr_problem_segments(touches(spark, data_dir), month)


def monthly_issue_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = touches(spark, data_dir)
    return diagnosis.monthly_issue_diagnosis(kpis.monthly_kpi_mart(ev), funnels.monthly_funnel_mart(ev), segments.daily_segment_mart(ev))


def kpi_alarms(spark: SparkSession, data_dir: str, limit: float = 3.0) -> DataFrame:
    return alarms.kpi_alarms(daily_mart(spark, data_dir), limit)


def cvr_change_certainty(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    return session_stats.cvr_change_certainty(flat(spark, data_dir), month)


# ---- sessions, event by event --------------------------------------------------------------


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.ordered_funnel(flat(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.event_transitions(flat(spark, data_dir))


def purchase_session_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.purchase_session_match(flat(spark, data_dir))


# ---- orders and cohorts ------------------------------------------------------------------


def order_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ledger; purchases without a usable transaction id are written to a table beside it."""
    ev = flat(spark, data_dir)
    write_table(orders.purchases_without_order(ev), workspace(spark, data_dir, "purchases_without_order"))
    return orders.order_ledger(ev)


def corrected_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    final, restated = (scan_events(spark, events_path(data_dir, name), *span(spark)) for name in ("web_events", "web_events_restated"))
    return corrections.corrected_monthly_kpis(final, restated)


def revenue_tracking_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.revenue_tracking_gaps(flat(spark, data_dir))


def order_value_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_stats.order_value_spread(flat(spark, data_dir))


def weekly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.weekly_user_retention(flat(spark, data_dir))


# ---- funnel diagnostics -----------------------------------------------------------------


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.funnel_dropoff(monthly_funnel_mart(spark, data_dir))


def funnel_period_comparison(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    return funnels.funnel_period_comparison(monthly_funnel_mart(spark, data_dir), month)


# ---- segment diagnostics ------------------------------------------------------------------


def segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_kpis(segment_mart(spark, data_dir))


def segment_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_daily_series(segment_mart(spark, data_dir))


def segment_risk(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    return segments.segment_risk(segment_mart(spark, data_dir), month)


def segment_cvr_change(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    return segments.segment_cvr_change(segment_mart(spark, data_dir), month)


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.dimension_values(segment_mart(spark, data_dir))


def segment_drill_down(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    seg = segment_mart(spark, data_dir)
    return segments.segment_drill_down(
        segments.segment_daily_series(seg), segments.segment_risk(seg, month), month
    )


def segment_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_moving_average(segment_mart(spark, data_dir))


def segment_period_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_period_deltas(segment_mart(spark, data_dir))


# ---- trends over the daily KPI mart ---------------------------------------------------


def period_totals(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    return trends.period_totals(daily_mart(spark, data_dir), month)


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.weekly_rollup(daily_mart(spark, data_dir))


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_rollup(daily_mart(spark, data_dir))


def weekday_seasonality(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    return trends.weekday_seasonality(daily_mart(spark, data_dir), month)


def kpi_trend(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    return trends.kpi_trend(daily_mart(spark, data_dir), month)


def period_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.period_deltas(kpi_trend(spark, data_dir))


def series_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.series_extremes(daily_mart(spark, data_dir))


def period_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.period_detail(kpi_trend(spark, data_dir), "day")


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.calendar_attributes(daily_mart(spark, data_dir))


# ---- streams over the intraday export ---------------------------------------------------


def streaming_daily_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return intraday.streaming_daily_kpi(spark, events_path(data_dir, "web_events_intraday"))


def streaming_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return intraday.streaming_session_funnel(spark, events_path(data_dir, "web_events_intraday"))


def streaming_duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return intraday.streaming_duplicate_transactions(spark, events_path(data_dir, "web_events_intraday"))

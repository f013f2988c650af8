"""Profiling, data-quality checks and mart validation.

Quality checks report; they never repair. Repeated rows and repeated transaction ids
stay in every count and in revenue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.columns import month_start, ratio_or_null
from martlet.operators.flatten import with_flat
from martlet.operators.kpis import over_daily_mart
from martlet.operators.touches import TOUCH_PURCHASE, TOUCH_REVENUE, event_touches, is_purchase, is_touches, purchase_revenue_term


def profile_coverage(ev: DataFrame) -> DataFrame:
    """First and last date, number of dates, events and distinct users: one row.

    Events are reduced to one row per (date, user) first, so the two distinct counts see
    few rows and the events are read once.
    """
    pairs = ev.groupBy("event_dt", "user_pseudo_id").agg(F.count("*").alias("events"))
    return pairs.agg(
        F.min("event_dt").alias("min_event_date"),
        F.max("event_dt").alias("max_event_date"),
        F.count_distinct("event_dt").alias("day_count"),
        F.coalesce(F.sum("events"), F.lit(0)).cast("long").alias("event_count"),
        F.count_distinct("user_pseudo_id").alias("user_count"),
    )


def profile_event_mix(ev: DataFrame) -> DataFrame:
    """Event count and distinct users per event name, largest first."""
    return (
        ev.groupBy("event_name")
        .agg(F.count(F.lit(1)).alias("event_count"), F.count_distinct("user_pseudo_id").alias("user_count"))
        .orderBy(F.desc("event_count"), "event_name")
    )


def profile_monthly_kpis(ev: DataFrame) -> DataFrame:
    """Monthly sanity profile; here orders count purchase events, not purchase sessions."""
    keys = ["month"]
    reduced = ev.withColumn("month", month_start("event_dt")).groupBy(*keys, "user_pseudo_id", "session_id").agg(
        F.max(is_purchase()).alias("purchase"),
        F.count_if(is_purchase()).alias("purchase_events"),
        F.sum(purchase_revenue_term()).alias("revenue"),
    )
    per_user = reduced.groupBy(*keys, "user_pseudo_id").agg(
        F.count("session_id").alias("sessions"),
        F.count(F.when(F.col("purchase"), F.col("session_id"))).alias("purchase_sessions"),
        F.max("purchase").alias("purchaser"),
        F.sum("purchase_events").alias("purchase_events"),
        F.sum("revenue").alias("revenue"),
    )
    totals = per_user.groupBy(*keys).agg(
        F.sum("sessions").alias("sessions"),
        F.count("user_pseudo_id").alias("users"),
        F.count_if(F.col("purchaser") & F.col("user_pseudo_id").isNotNull()).alias("purchasers"),
        F.sum("purchase_events").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("purchase_sessions").alias("purchase_sessions"),
    )
    return totals.select(
        "month",
        F.col("sessions").cast("long"),
        F.col("users").cast("long"),
        F.col("purchasers").cast("long"),
        F.col("orders").cast("long"),
        F.col("revenue").cast("double"),
        ratio_or_null("purchase_sessions", "sessions").alias("session_cvr"),
        ratio_or_null("revenue", "orders").alias("aov"),
    )


def profile_daily_completeness(ev: DataFrame) -> DataFrame:
    """Events and distinct users per date that has rows; gaps are not filled."""
    return ev.groupBy("event_dt").agg(
        F.count(F.lit(1)).alias("event_count"), F.count_distinct("user_pseudo_id").alias("user_count")
    )


def dq_missing_identifiers(ev: DataFrame) -> DataFrame:
    """Events, and events lacking a user id or a session key: one row."""
    return ev.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("user_pseudo_id").isNull()).alias("null_user_pseudo_id_events"),
        F.count_if(F.col("session_id").isNull()).alias("null_session_id_events"),
    )


def dq_purchase_transactions(ev: DataFrame) -> DataFrame:
    """Purchases, purchases without a transaction id, distinct ids and revenue: one row."""
    p = is_purchase()
    return ev.agg(
        F.count_if(p).alias("purchase_events"),
        F.count_if(p & F.col("transaction_id").isNull()).alias("purchase_events_without_transaction_id"),
        F.count_distinct(F.when(p, F.col("transaction_id"))).alias("distinct_transaction_ids"),
        F.sum(purchase_revenue_term()).alias("purchase_revenue"),
    )


def dq_duplicate_transactions(ev: DataFrame) -> DataFrame:
    """Transaction ids on more than one purchase event, with their count and revenue."""
    return (
        ev.where(is_purchase() & F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("purchase_event_count"), F.sum("purchase_revenue").alias("revenue_sum"))
        .where(F.col("purchase_event_count") > 1)
        .orderBy(F.desc("purchase_event_count"), F.desc_nulls_last("revenue_sum"), "transaction_id")
    )


def dq_revenue_reconciliation(ev: DataFrame) -> DataFrame:
    """Per month: purchase events, distinct transaction ids and revenue from events."""
    p = is_purchase()
    return ev.groupBy(month_start("event_dt").alias("month")).agg(
        F.count_if(p).alias("purchase_events"),
        F.count_distinct(F.when(p, F.col("transaction_id"))).alias("distinct_transaction_ids"),
        F.sum(purchase_revenue_term()).alias("revenue_from_events"),
    )


def dq_session_grain(ev: DataFrame) -> DataFrame:
    """Per month: distinct sessions, all events, and events per session.

    Rows without a session stay in the event count; a session spanning two months
    counts in both.
    """
    counts = ev.groupBy(month_start("event_dt").alias("month")).agg(
        F.count_distinct("session_id").alias("sessions"), F.count(F.lit(1)).alias("events")
    )
    return counts.select("month", "sessions", "events", ratio_or_null("events", "sessions").alias("events_per_session"))


def dq_cross_day_sessions(ev: DataFrame) -> DataFrame:
    """Per month: sessions seen on more than one date, and the extra counts they cause.

    The daily marts count a session once on every date it has events, so summed daily
    sessions exceed the month's distinct sessions by `extra_daily_counts`. Sessions are
    reduced to (month, session, date) and then (month, session) rows, each step with
    a partial aggregate before its shuffle, so one very long session never sends its
    events to one task. Events without a session are left out, as in the marts.
    """
    days = (
        ev.where(F.col("session_id").isNotNull())
        .select(month_start("event_dt").alias("month"), "session_id", "event_dt")
        .distinct()
    )
    per_session = days.groupBy("month", "session_id").agg(F.count(F.lit(1)).alias("dates"))
    counts = per_session.groupBy("month").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("dates") > 1).alias("cross_day_sessions"),
        F.sum("dates").cast("long").alias("session_days"),
    )
    return counts.select(
        "month",
        "sessions",
        "cross_day_sessions",
        "session_days",
        (F.col("session_days") - F.col("sessions")).alias("extra_daily_counts"),
        ratio_or_null("cross_day_sessions", "sessions").alias("cross_day_share"),
    )


def validate_mart_summary(daily: DataFrame) -> DataFrame:
    """Row count, date bounds and summed measures of the daily KPI mart: one row."""
    return daily.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.sum("sessions").cast("long").alias("sum_daily_sessions"),
        F.sum("users").cast("long").alias("sum_daily_users_warning"),
        F.sum("orders").cast("long").alias("orders"),
        F.sum("revenue").cast("double").alias("revenue"),
    )


def validate_monthly_rollup(daily: DataFrame) -> DataFrame:
    """Daily KPI mart summed to months, with ratios of the sums (NULL on 0)."""
    sums = daily.groupBy(month_start("date").alias("month")).agg(
        F.sum("sessions").cast("long").alias("sum_daily_sessions"),
        F.sum("purchase_sessions").cast("long").alias("sum_daily_purchase_sessions"),
        F.sum("orders").cast("long").alias("orders"),
        F.sum("revenue").cast("double").alias("revenue"),
    )
    return sums.select(
        "*",
        ratio_or_null("sum_daily_purchase_sessions", "sum_daily_sessions").alias("approx_session_cvr"),
        ratio_or_null("revenue", "orders").alias("aov"),
        ratio_or_null("revenue", "sum_daily_sessions").alias("approx_revenue_per_session"),
    )


def validate_raw_vs_mart(ev: DataFrame, daily: DataFrame) -> DataFrame:
    """Exact monthly counts from events beside monthly sums of the daily KPI mart.

    Both sides hold one row per month, so the inner join is tiny.
    """
    raw = profile_monthly_kpis_raw(ev)
    mart = daily.groupBy(month_start("date").alias("month")).agg(
        F.sum("sessions").cast("long").alias("mart_sum_daily_sessions"),
        F.sum("users").cast("long").alias("mart_sum_daily_users"),
        F.sum("purchasers").cast("long").alias("mart_sum_daily_purchasers"),
        F.sum("purchase_sessions").cast("long").alias("mart_sum_daily_purchase_sessions"),
        F.sum("orders").cast("long").alias("mart_orders"),
        F.sum("revenue").cast("double").alias("mart_revenue"),
    )
    j = raw.join(mart, "month", "inner")
    return j.select(
        "month",
        "raw_distinct_sessions",
        "mart_sum_daily_sessions",
        (F.col("mart_sum_daily_sessions") - F.col("raw_distinct_sessions")).alias("session_diff"),
        "raw_distinct_users",
        "mart_sum_daily_users",
        "raw_purchasers",
        "mart_sum_daily_purchasers",
        "raw_purchase_sessions",
        "mart_sum_daily_purchase_sessions",
        (F.col("mart_sum_daily_purchase_sessions") - F.col("raw_purchase_sessions")).alias("purchase_session_diff"),
        "raw_orders",
        "mart_orders",
        "raw_revenue",
        "mart_revenue",
    )


def purchase_event_count() -> Column:
    """Number of purchase events, for session touches that profile_monthly_kpis_raw gets."""
    return F.count_if(is_purchase()).alias("purchase_events")


def profile_monthly_kpis_raw(ev: DataFrame) -> DataFrame:
    """Exact monthly distinct counts, purchase events and revenue, named as raw_* columns.

    `ev` holds flat events, or session touches with purchase_event_count.
    """
    keys = ["month"]
    events = F.sum("purchase_events").alias("purchase_events") if is_touches(ev) else purchase_event_count()
    reduced = event_touches(ev).withColumn("month", month_start("event_dt")).groupBy(*keys, "user_pseudo_id", "session_id").agg(
        F.max(TOUCH_PURCHASE).alias("purchase"),
        events,
        F.sum(TOUCH_REVENUE).alias("revenue"),
    )
    per_user = reduced.groupBy(*keys, "user_pseudo_id").agg(
        F.count("session_id").alias("sessions"),
        F.count(F.when(F.col("purchase"), F.col("session_id"))).alias("purchase_sessions"),
        F.max("purchase").alias("purchaser"),
        F.sum("purchase_events").alias("purchase_events"),
        F.sum("revenue").alias("revenue"),
    )
    return per_user.groupBy(*keys).agg(
        F.sum("sessions").cast("long").alias("raw_distinct_sessions"),
        F.count("user_pseudo_id").cast("long").alias("raw_distinct_users"),
        F.count_if(F.col("purchaser") & F.col("user_pseudo_id").isNotNull()).cast("long").alias("raw_purchasers"),
        F.sum("purchase_sessions").cast("long").alias("raw_purchase_sessions"),
        F.sum("purchase_events").cast("long").alias("raw_orders"),
        F.sum("revenue").cast("double").alias("raw_revenue"),
    )


def _check(name: str, left: DataFrame, right: DataFrame, key: str, ok) -> DataFrame:
    """One check row: periods compared (full outer join on the period) and failures.

    Both sides hold one row per period, so the join is bounded by the calendar.
    """
    j = left.join(right, key, "full_outer")
    failed = F.coalesce(~ok, F.lit(True))
    return j.agg(
        F.count(F.lit(1)).cast("long").alias("checked_periods"),
        F.count_if(failed).cast("long").alias("failed_periods"),
    ).select(F.lit(name).alias("check"), "checked_periods", "failed_periods", (F.col("failed_periods") == 0).alias("passed"))


def _close(a, b, rel=1e-9):
    a, b = F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b
    return F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b), F.lit(1e-300))


def validate_marts_consistency(
    daily_kpi: DataFrame,
    monthly_kpi: DataFrame,
    daily_funnel: DataFrame,
    monthly_funnel: DataFrame,
    daily_segment: DataFrame,
) -> DataFrame:
    """Checks that the marts agree where their definitions say they must."""
    mf = monthly_funnel.select("month", F.col("sessions").alias("f_sessions"), F.col("purchase_sessions").alias("f_ps"))
    mk = monthly_kpi.select("month", F.col("sessions").alias("k_sessions"), F.col("purchase_sessions").alias("k_ps"))
    df_ = daily_funnel.groupBy("date").agg(F.sum("sessions").alias("f_sessions"))
    dk = daily_kpi.select(
        "date",
        F.col("sessions").alias("k_sessions"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("k_revenue"),
    )
    ds = daily_segment.groupBy("date").agg(F.sum(F.coalesce(F.col("revenue"), F.lit(0.0))).alias("s_revenue"))
    ident = daily_kpi.where(F.col("purchase_sessions") > 0)
    checks = [
        _check("funnel_sessions_month", mf, mk, "month", F.col("f_sessions") == F.col("k_sessions")),
        _check("funnel_purchase_sessions_month", mf, mk, "month", F.col("f_ps") == F.col("k_ps")),
        _check("funnel_sessions_day", df_, dk, "date", F.col("f_sessions") == F.col("k_sessions")),
        _check("segment_revenue_day", ds, dk, "date", _close("s_revenue", "k_revenue")),
        ident.agg(
            F.count(F.lit(1)).cast("long").alias("checked_periods"),
            F.count_if(
                F.coalesce(
                    ~_close(F.col("sessions") * F.col("session_cvr") * F.col("aov"), F.col("revenue")), F.lit(True)
                )
            )
            .cast("long")
            .alias("failed_periods"),
        ).select(
            F.lit("revenue_identity_day").alias("check"),
            "checked_periods",
            "failed_periods",
            (F.col("failed_periods") == 0).alias("passed"),
        ),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# Reference SQL (DuckDB) for the checks over flat events.
PROFILE_COVERAGE_SQL = with_flat(
    """
SELECT MIN(event_dt) AS min_event_date, MAX(event_dt) AS max_event_date,
  COUNT(DISTINCT event_dt) AS day_count, COUNT(*) AS event_count, COUNT(DISTINCT user_pseudo_id) AS user_count
FROM flat
"""
)
PROFILE_EVENT_MIX_SQL = with_flat(
    "SELECT event_name, COUNT(*) AS event_count, COUNT(DISTINCT user_pseudo_id) AS user_count FROM flat GROUP BY 1"
)
PROFILE_MONTHLY_KPIS_SQL = with_flat(
    """
, g AS (
  SELECT CAST(date_trunc('month', event_dt) AS DATE) AS month,
    COUNT(DISTINCT session_id) AS sessions, COUNT(DISTINCT user_pseudo_id) AS users,
    COUNT(DISTINCT CASE WHEN event_name = 'purchase' THEN user_pseudo_id END) AS purchasers,
    COUNT(*) FILTER (WHERE event_name = 'purchase') AS orders,
    SUM(CASE WHEN event_name = 'purchase' THEN purchase_revenue ELSE 0 END) AS revenue,
    COUNT(DISTINCT CASE WHEN event_name = 'purchase' THEN session_id END) AS ps
  FROM flat GROUP BY 1
)
SELECT month, sessions, users, purchasers, orders, revenue,
  ps::DOUBLE / NULLIF(sessions, 0) AS session_cvr, revenue / NULLIF(orders, 0) AS aov
FROM g
"""
)
PROFILE_DAILY_COMPLETENESS_SQL = with_flat(
    "SELECT event_dt, COUNT(*) AS event_count, COUNT(DISTINCT user_pseudo_id) AS user_count FROM flat GROUP BY 1"
)
DQ_MISSING_IDENTIFIERS_SQL = with_flat(
    """
SELECT COUNT(*) AS events, COUNT(*) FILTER (WHERE user_pseudo_id IS NULL) AS null_user_pseudo_id_events,
  COUNT(*) FILTER (WHERE session_id IS NULL) AS null_session_id_events
FROM flat
"""
)
DQ_PURCHASE_TRANSACTIONS_SQL = with_flat(
    """
SELECT COUNT(*) FILTER (WHERE event_name = 'purchase') AS purchase_events,
  COUNT(*) FILTER (WHERE event_name = 'purchase' AND transaction_id IS NULL) AS purchase_events_without_transaction_id,
  COUNT(DISTINCT CASE WHEN event_name = 'purchase' THEN transaction_id END) AS distinct_transaction_ids,
  SUM(CASE WHEN event_name = 'purchase' THEN purchase_revenue ELSE 0 END) AS purchase_revenue
FROM flat
"""
)
DQ_DUPLICATE_TRANSACTIONS_SQL = with_flat(
    """
SELECT transaction_id, COUNT(*) AS purchase_event_count, SUM(purchase_revenue) AS revenue_sum
FROM flat WHERE event_name = 'purchase' AND transaction_id IS NOT NULL
GROUP BY 1 HAVING COUNT(*) > 1
"""
)
DQ_REVENUE_RECONCILIATION_SQL = with_flat(
    """
SELECT CAST(date_trunc('month', event_dt) AS DATE) AS month,
  COUNT(*) FILTER (WHERE event_name = 'purchase') AS purchase_events,
  COUNT(DISTINCT CASE WHEN event_name = 'purchase' THEN transaction_id END) AS distinct_transaction_ids,
  SUM(CASE WHEN event_name = 'purchase' THEN purchase_revenue ELSE 0 END) AS revenue_from_events
FROM flat GROUP BY 1
"""
)
DQ_SESSION_GRAIN_SQL = with_flat(
    """
SELECT CAST(date_trunc('month', event_dt) AS DATE) AS month, COUNT(DISTINCT session_id) AS sessions,
  COUNT(*) AS events, COUNT(*)::DOUBLE / NULLIF(COUNT(DISTINCT session_id), 0) AS events_per_session
FROM flat GROUP BY 1
"""
)

# Reference SQL (DuckDB): one summary row of the daily KPI mart.
VALIDATE_MART_SUMMARY_SQL = over_daily_mart(
    """
SELECT COUNT(*)::BIGINT AS row_count, MIN(date) AS min_date, MAX(date) AS max_date,
  SUM(sessions)::BIGINT AS sum_daily_sessions, SUM(users)::BIGINT AS sum_daily_users_warning,
  SUM(orders)::BIGINT AS orders, SUM(revenue)::DOUBLE AS revenue
FROM daily
"""
)

# Reference SQL (DuckDB): daily mart rows summed per month with approximate ratios.
VALIDATE_MONTHLY_ROLLUP_SQL = over_daily_mart(
    """
, s AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month,
    SUM(sessions)::BIGINT AS sum_daily_sessions, SUM(purchase_sessions)::BIGINT AS sum_daily_purchase_sessions,
    SUM(orders)::BIGINT AS orders, SUM(revenue)::DOUBLE AS revenue
  FROM daily GROUP BY 1
)
SELECT month, sum_daily_sessions, sum_daily_purchase_sessions, orders, revenue,
  sum_daily_purchase_sessions::DOUBLE / NULLIF(sum_daily_sessions, 0) AS approx_session_cvr,
  revenue / NULLIF(orders, 0) AS aov,
  revenue / NULLIF(sum_daily_sessions, 0) AS approx_revenue_per_session
FROM s
"""
)

# Reference SQL (DuckDB): exact monthly counts from events beside monthly sums of the daily mart.
VALIDATE_RAW_VS_MART_SQL = over_daily_mart(
    f"""
, raw AS ({with_flat('''
  SELECT CAST(date_trunc('month', event_dt) AS DATE) AS month,
    COUNT(DISTINCT session_id) AS raw_distinct_sessions,
    COUNT(DISTINCT user_pseudo_id) AS raw_distinct_users,
    COUNT(DISTINCT CASE WHEN event_name = 'purchase' THEN user_pseudo_id END) AS raw_purchasers,
    COUNT(DISTINCT CASE WHEN event_name = 'purchase' THEN session_id END) AS raw_purchase_sessions,
    COUNT(CASE WHEN event_name = 'purchase' THEN 1 END) AS raw_orders,
    SUM(CASE WHEN event_name = 'purchase' THEN purchase_revenue ELSE 0 END) AS raw_revenue
  FROM flat GROUP BY 1''')})
, mart AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month,
    SUM(sessions) AS mart_sum_daily_sessions, SUM(users) AS mart_sum_daily_users,
    SUM(purchasers) AS mart_sum_daily_purchasers, SUM(purchase_sessions) AS mart_sum_daily_purchase_sessions,
    SUM(orders) AS mart_orders, SUM(revenue) AS mart_revenue
  FROM daily GROUP BY 1
)
SELECT month, raw_distinct_sessions, mart_sum_daily_sessions,
  mart_sum_daily_sessions - raw_distinct_sessions AS session_diff,
  raw_distinct_users, mart_sum_daily_users, raw_purchasers, mart_sum_daily_purchasers,
  raw_purchase_sessions, mart_sum_daily_purchase_sessions,
  mart_sum_daily_purchase_sessions - raw_purchase_sessions AS purchase_session_diff,
  raw_orders, mart_orders, raw_revenue, mart_revenue
FROM raw JOIN mart USING (month)
"""
)

# Reference SQL (DuckDB): sessions per month by the number of dates they span.
DQ_CROSS_DAY_SESSIONS_SQL = with_flat(
    """
, per_session AS (
  SELECT CAST(date_trunc('month', event_dt) AS DATE) AS month, session_id, COUNT(DISTINCT event_dt) AS dates
  FROM flat WHERE session_id IS NOT NULL GROUP BY 1, 2
)
SELECT month, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE dates > 1) AS cross_day_sessions,
  SUM(dates)::BIGINT AS session_days, SUM(dates)::BIGINT - COUNT(*) AS extra_daily_counts,
  (COUNT(*) FILTER (WHERE dates > 1))::DOUBLE / NULLIF(COUNT(*), 0) AS cross_day_share
FROM per_session GROUP BY 1
"""
)

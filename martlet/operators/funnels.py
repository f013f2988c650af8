"""Session flags and the two funnels built on them.

A session-period (session-day or session-month) gets one flag per funnel event.
The daily funnel counts steps independently (rates can exceed 1); the monthly
funnel is cumulative: a step needs every earlier step, in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.columns import channel_group, month_start, ratio_or_null, source_medium
from martlet.operators.flatten import with_flat
from martlet.operators.touches import FIRST_TS, FLAG_EVENTS, session_touches

FUNNEL_STEPS = ["has_view_item", "has_add_to_cart", "has_begin_checkout", "has_purchase"]


def session_periods(ev: DataFrame, period: str = "day", attribute: bool = True, extra: Sequence[Column] = ()) -> DataFrame:
    """One row per (period start, session_id) of events (or session touches) that have
    a session key.

    With `attribute`, source and medium come from the earliest event by timestamp
    (ties: smallest (source, medium) pair) and device_category from the earliest event
    with a device (ties: smallest value; NULL if none). Event order does not affect
    the flags. A session crossing a period boundary gives one row per period.
    `extra` aggregates of touches are added as columns.
    """
    period_col = F.col("event_dt") if period == "day" else month_start("event_dt")
    name = "date" if period == "day" else "month"
    aggs = []
    if attribute:
        aggs += [
            F.min(F.struct(FIRST_TS, "source", "medium")).alias("_first_touch"),
            F.min(F.when(F.col("device_category").isNotNull(), F.struct(FIRST_TS, "device_category"))).alias(
                "_first_device"
            ),
        ]
    aggs += [F.max(flag).alias(flag) for flag in FLAG_EVENTS]
    # Events are reduced by plain minima first; the ordered pairs below see few rows a session.
    touches = (ev if FIRST_TS in ev.columns else session_touches(ev)).where(F.col("session_id").isNotNull())
    grouped = touches.groupBy(period_col.alias(name), "session_id").agg(*aggs, *extra)
    dims = []
    if attribute:
        dims = [
            F.col("_first_device.device_category").alias("device_category"),
            F.col("_first_touch.source").alias("source"),
            F.col("_first_touch.medium").alias("medium"),
        ]
    return grouped.select(name, "session_id", *dims, *FLAG_EVENTS.keys(), *grouped.columns[len(grouped.columns) - len(extra) :])


def session_flags(ev: DataFrame) -> DataFrame:
    """Session-days with attributed device and traffic source and one flag per event."""
    return session_periods(ev, "day", attribute=True)


def daily_funnel_mart(ev: DataFrame) -> DataFrame:
    """Independent-step funnel per (date, device, source, medium) of session-days."""
    flags = session_flags(ev)
    counts = flags.groupBy("date", "device_category", "source", "medium").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("has_view_item").alias("view_item_sessions"),
        F.count_if("has_add_to_cart").alias("add_to_cart_sessions"),
        F.count_if("has_begin_checkout").alias("checkout_sessions"),
        F.count_if("has_purchase").alias("purchase_sessions"),
    )
    return counts.select(
        "date",
        "device_category",
        "source",
        "medium",
        source_medium("source", "medium").alias("source_medium"),
        channel_group("source", "medium").alias("channel_group"),
        "sessions",
        "view_item_sessions",
        "add_to_cart_sessions",
        "checkout_sessions",
        "purchase_sessions",
        ratio_or_null("view_item_sessions", "sessions").alias("session_to_view_rate"),
        ratio_or_null("add_to_cart_sessions", "view_item_sessions").alias("view_to_cart_rate"),
        ratio_or_null("checkout_sessions", "add_to_cart_sessions").alias("cart_to_checkout_rate"),
        ratio_or_null("purchase_sessions", "checkout_sessions").alias("checkout_to_purchase_rate"),
        ratio_or_null("purchase_sessions", "sessions").alias("session_to_purchase_rate"),
    )


def cumulative_counts(flags: DataFrame, keys: list[str]) -> DataFrame:
    """Cumulative step counts per `keys`: each step needs all earlier steps (any order)."""
    v, c, k, p = (F.col(s) for s in FUNNEL_STEPS)
    return flags.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(v).alias("view_item_sessions"),
        F.count_if(v & c).alias("add_to_cart_sessions"),
        F.count_if(v & c & k).alias("checkout_sessions"),
        F.count_if(v & c & k & p).alias("funnel_purchase_sessions"),
        F.count_if(p).alias("purchase_sessions"),
        F.count_if(k & ~c).alias("checkout_without_cart_sessions"),
        F.count_if(p & ~k).alias("purchase_without_checkout_sessions"),
    )


def monthly_funnel_mart(ev: DataFrame) -> DataFrame:
    """Cumulative funnel per month of session-months, with skipped-step counts."""
    counts = cumulative_counts(session_periods(ev, "month", attribute=False), ["month"])
    return counts.select(
        "month",
        "sessions",
        "view_item_sessions",
        "add_to_cart_sessions",
        "checkout_sessions",
        "funnel_purchase_sessions",
        "purchase_sessions",
        ratio_or_null("view_item_sessions", "sessions").alias("session_to_view_rate"),
        ratio_or_null("add_to_cart_sessions", "view_item_sessions").alias("view_to_cart_rate"),
        ratio_or_null("checkout_sessions", "add_to_cart_sessions").alias("cart_to_checkout_rate"),
        ratio_or_null("funnel_purchase_sessions", "checkout_sessions").alias("checkout_to_purchase_rate"),
        ratio_or_null("funnel_purchase_sessions", "sessions").alias("funnel_completion_rate"),
        ratio_or_null("purchase_sessions", "sessions").alias("session_to_purchase_rate"),
        "checkout_without_cart_sessions",
        "purchase_without_checkout_sessions",
    )


def monthly_funnel_by_segment(ev: DataFrame) -> DataFrame:
    """Cumulative monthly funnel per attributed channel group and device."""
    flags = session_periods(ev, "month", attribute=True).withColumn(
        "channel_group", channel_group("source", "medium")
    )
    counts = cumulative_counts(flags, ["month", "channel_group", "device_category"])
    return counts.select(
        "month",
        "channel_group",
        "device_category",
        "sessions",
        "view_item_sessions",
        "add_to_cart_sessions",
        "checkout_sessions",
        "funnel_purchase_sessions",
        "purchase_sessions",
        ratio_or_null("funnel_purchase_sessions", "sessions").alias("funnel_completion_rate"),
    )


FUNNEL_STEP_COLUMNS = [
    ("session", "sessions"),
    ("view_item", "view_item_sessions"),
    ("add_to_cart", "add_to_cart_sessions"),
    ("begin_checkout", "checkout_sessions"),
    ("purchase", "funnel_purchase_sessions"),
]


def funnel_dropoff(funnel: DataFrame) -> DataFrame:
    """Sessions lost and drop-off rate at each step of the monthly cumulative funnel.

    The five steps are unpivoted with `stack` inside each month's row, so the previous
    step is a column of the same row: no window or shuffle is needed.
    """
    pairs = ", ".join(
        f"{i}, '{step}', {col}, {'CAST(NULL AS BIGINT)' if i == 1 else FUNNEL_STEP_COLUMNS[i - 2][1]}"
        for i, (step, col) in enumerate(FUNNEL_STEP_COLUMNS, start=1)
    )
    long = funnel.selectExpr(
        "month", f"stack({len(FUNNEL_STEP_COLUMNS)}, {pairs}) AS (step_order, step, step_sessions, prev_sessions)"
    )
    return long.select(
        "month",
        F.col("step_order").cast("int").alias("step_order"),
        "step",
        F.col("step_sessions").cast("long").alias("step_sessions"),
        (F.col("prev_sessions") - F.col("step_sessions")).cast("long").alias("lost_sessions"),
        ratio_or_null(F.col("prev_sessions") - F.col("step_sessions"), "prev_sessions").alias("dropoff_rate"),
    )


FUNNEL_RATES = [
    "session_to_view_rate",
    "view_to_cart_rate",
    "cart_to_checkout_rate",
    "checkout_to_purchase_rate",
    "funnel_completion_rate",
    "session_to_purchase_rate",
]
STEP_RATES = FUNNEL_RATES[:4]


def funnel_period_comparison(funnel: DataFrame, month, comparison=None) -> DataFrame:
    """Change of each funnel rate between `month` and `comparison` (default: month before).

    largest_drop marks the step rate, among the four step-to-step rates, with the
    lowest relative change when that is negative (ties all marked). The two month rows
    are pivoted with a conditional aggregate; no join.
    """
    cur = F.to_date(F.lit(str(month)))
    prev = F.add_months(cur, -1) if comparison is None else F.to_date(F.lit(str(comparison)))
    two = funnel.where(F.col("month").isin(cur, prev))
    aggs = [F.count(F.when(F.col("month") == cur, 1)).alias("_n_cur"), F.count(F.when(F.col("month") == prev, 1)).alias("_n_prev")]
    for r in FUNNEL_RATES:
        aggs.append(F.max(F.when(F.col("month") == cur, F.col(r))).alias(f"cur_{r}"))
        aggs.append(F.max(F.when(F.col("month") == prev, F.col(r))).alias(f"prev_{r}"))
    wide = two.agg(*aggs).where((F.col("_n_cur") > 0) & (F.col("_n_prev") > 0))
    for r in FUNNEL_RATES:
        wide = wide.withColumn(f"rel_{r}", F.try_divide(F.col(f"cur_{r}") - F.col(f"prev_{r}"), F.col(f"prev_{r}")))
    wide = wide.withColumn("_worst", F.least(*[F.col(f"rel_{r}") for r in STEP_RATES]))
    stacked = ", ".join(f"'{r}', cur_{r}, prev_{r}, rel_{r}" for r in FUNNEL_RATES)
    long = wide.selectExpr(
        f"stack({len(FUNNEL_RATES)}, {stacked}) AS (rate, current_rate, previous_rate, relative_change)", "_worst"
    )
    is_step = F.col("rate").isin(*STEP_RATES)
    return long.select(
        "rate",
        "current_rate",
        "previous_rate",
        (F.col("current_rate") - F.col("previous_rate")).alias("point_change"),
        "relative_change",
        F.coalesce(
            is_step & (F.col("relative_change") == F.col("_worst")) & (F.col("_worst") < 0), F.lit(False)
        ).alias("largest_drop"),
    )


# Reference SQL (DuckDB): session-days and the independent-step daily funnel.
DAILY_FUNNEL_MART_SQL = with_flat(
    """
, sd AS (
  SELECT event_dt AS date, session_id,
    arg_min(device_category, (event_timestamp, device_category)) FILTER (WHERE device_category IS NOT NULL)
      AS device_category,
    min((event_timestamp, source, medium)) AS ft,
    bool_or(event_name = 'view_item') AS v, bool_or(event_name = 'add_to_cart') AS c,
    bool_or(event_name = 'begin_checkout') AS k, bool_or(event_name = 'purchase') AS p
  FROM flat WHERE session_id IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT date, device_category, ft[2] AS source, ft[3] AS medium,
    COUNT(*) AS sessions, COUNT(*) FILTER (WHERE v) AS view_item_sessions,
    COUNT(*) FILTER (WHERE c) AS add_to_cart_sessions, COUNT(*) FILTER (WHERE k) AS checkout_sessions,
    COUNT(*) FILTER (WHERE p) AS purchase_sessions
  FROM sd GROUP BY 1, 2, 3, 4
)
SELECT date, device_category, source, medium, source || ' / ' || medium AS source_medium,
  CASE WHEN medium = 'organic' THEN 'Organic Search'
       WHEN medium IN ('cpc', 'ppc', 'paidsearch') THEN 'Paid Search'
       WHEN medium = 'email' THEN 'Email' WHEN medium = 'referral' THEN 'Referral'
       WHEN medium = 'affiliate' THEN 'Affiliate'
       WHEN source = '(direct)' OR medium = '(none)' THEN 'Direct' ELSE 'Other' END AS channel_group,
  sessions, view_item_sessions, add_to_cart_sessions, checkout_sessions, purchase_sessions,
  view_item_sessions::DOUBLE / NULLIF(sessions, 0) AS session_to_view_rate,
  add_to_cart_sessions::DOUBLE / NULLIF(view_item_sessions, 0) AS view_to_cart_rate,
  checkout_sessions::DOUBLE / NULLIF(add_to_cart_sessions, 0) AS cart_to_checkout_rate,
  purchase_sessions::DOUBLE / NULLIF(checkout_sessions, 0) AS checkout_to_purchase_rate,
  purchase_sessions::DOUBLE / NULLIF(sessions, 0) AS session_to_purchase_rate
FROM g
"""
)

# Reference SQL (DuckDB): session-months and the cumulative monthly funnel.
MONTHLY_FUNNEL_MART_SQL = with_flat(
    """
, sm AS (
  SELECT CAST(date_trunc('month', event_dt) AS DATE) AS month, session_id,
    bool_or(event_name = 'view_item') AS v, bool_or(event_name = 'add_to_cart') AS c,
    bool_or(event_name = 'begin_checkout') AS k, bool_or(event_name = 'purchase') AS p
  FROM flat WHERE session_id IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT month, COUNT(*) AS sessions,
    COUNT(*) FILTER (WHERE v) AS view_item_sessions,
    COUNT(*) FILTER (WHERE v AND c) AS add_to_cart_sessions,
    COUNT(*) FILTER (WHERE v AND c AND k) AS checkout_sessions,
    COUNT(*) FILTER (WHERE v AND c AND k AND p) AS funnel_purchase_sessions,
    COUNT(*) FILTER (WHERE p) AS purchase_sessions,
    COUNT(*) FILTER (WHERE k AND NOT c) AS checkout_without_cart_sessions,
    COUNT(*) FILTER (WHERE p AND NOT k) AS purchase_without_checkout_sessions
  FROM sm GROUP BY 1
)
SELECT month, sessions, view_item_sessions, add_to_cart_sessions, checkout_sessions,
  funnel_purchase_sessions, purchase_sessions,
  view_item_sessions::DOUBLE / NULLIF(sessions, 0) AS session_to_view_rate,
  add_to_cart_sessions::DOUBLE / NULLIF(view_item_sessions, 0) AS view_to_cart_rate,
  checkout_sessions::DOUBLE / NULLIF(add_to_cart_sessions, 0) AS cart_to_checkout_rate,
  funnel_purchase_sessions::DOUBLE / NULLIF(checkout_sessions, 0) AS checkout_to_purchase_rate,
  funnel_purchase_sessions::DOUBLE / NULLIF(sessions, 0) AS funnel_completion_rate,
  purchase_sessions::DOUBLE / NULLIF(sessions, 0) AS session_to_purchase_rate,
  checkout_without_cart_sessions, purchase_without_checkout_sessions
FROM g
"""
)

# Reference SQL (DuckDB): one row per session-day with attribution and flags.
SESSION_FLAGS_SQL = with_flat(
    """
, sd AS (
  SELECT event_dt AS date, session_id,
    arg_min(device_category, (event_timestamp, device_category)) FILTER (WHERE device_category IS NOT NULL)
      AS device_category,
    min((event_timestamp, source, medium)) AS ft,
    bool_or(event_name = 'session_start') AS has_session_start,
    bool_or(event_name = 'view_item') AS has_view_item, bool_or(event_name = 'add_to_cart') AS has_add_to_cart,
    bool_or(event_name = 'begin_checkout') AS has_begin_checkout, bool_or(event_name = 'purchase') AS has_purchase
  FROM flat WHERE session_id IS NOT NULL GROUP BY 1, 2
)
SELECT date, session_id, device_category, ft[2] AS source, ft[3] AS medium,
  has_session_start, has_view_item, has_add_to_cart, has_begin_checkout, has_purchase
FROM sd
"""
)

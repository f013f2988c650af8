"""Customer segments: new-or-returning user type, the daily segment mart and the
segment diagnostics read from it.

A segment is channel group x device x user type. Selections use `None` for "All".
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.columns import (
    channel_group,
    month_start,
    ratio_or_null,
    ratio_or_zero,
    relative_change,
    source_medium,
    week_start,
)
from martlet.operators.flatten import with_flat
from martlet.operators.kpis import KPI_RATIOS_SQL, KPI_SELECT_SQL, kpi_block, kpi_totals, session_grain, user_grain

SEGMENT = ["channel_group", "device_category", "user_type"]
BASE_SUMS = ["sessions", "users", "purchasers", "purchase_sessions", "orders"]


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return F.to_date(F.lit(str(value)))


def user_first_seen(ev: DataFrame) -> DataFrame:
    """Earliest event date of each non-NULL user within the scanned events."""
    return (
        ev.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(F.min("event_dt").alias("first_seen_date"))
    )


#: Parts that one user's sessions of a day are spread over when they get their user type.
SPREAD = 16


def label_user_type(sessions: DataFrame) -> DataFrame:
    """Attach user_type to session-level rows carrying user_pseudo_id, session_id and event_dt.

    'New' on the user's first date among these rows, else 'Returning'; a NULL user is
    Returning. The first dates (one row per user) are joined on the user, the date and a
    part of the session's hash, so a bot with very many sessions is spread over tasks.
    """
    first_days = user_first_seen(sessions).select(
        "user_pseudo_id",
        F.col("first_seen_date").alias("event_dt"),
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part"),
        F.lit("New").alias("user_type"),
    )
    parted = sessions.withColumn("_part", F.pmod(F.xxhash64("session_id"), F.lit(SPREAD)).cast("int"))
    labelled = parted.join(first_days, ["user_pseudo_id", "event_dt", "_part"], "left").drop("_part")
    return labelled.withColumn("user_type", F.coalesce("user_type", F.lit("Returning")))


def segment_totals(per_user: DataFrame, keys: list[str]) -> DataFrame:
    """Segment mart rows from labelled rows unique on (keys, user); see user_grain."""
    block = kpi_totals(per_user, [*keys, "user_type"])
    labels = [source_medium("source", "medium").alias("source_medium"), channel_group("source", "medium").alias("channel_group")]
    return block.select(*keys, *labels, "user_type", *[c for c in block.columns if c not in [*keys, "user_type"]])


def daily_segment_mart(ev: DataFrame) -> DataFrame:
    """KPI block per (date, device, source, medium, user type); an event counts in its own group.

    User type depends on (user, date) only and the date is a key, so it is attached after
    sessions are reduced per user. A user then has at most one row for each date and
    traffic source, which bounds the window that finds the first date.
    """
    keys = ["event_dt", "device_category", "source", "medium"]
    per_user = user_grain(session_grain(ev, keys), keys)
    first = F.min("event_dt").over(Window.partitionBy("user_pseudo_id"))
    is_new = F.col("user_pseudo_id").isNotNull() & (F.col("event_dt") == first)
    labelled = per_user.withColumn("user_type", F.when(is_new, F.lit("New")).otherwise(F.lit("Returning")))
    return segment_totals(labelled.withColumnRenamed("event_dt", "date"), ["date", *keys[1:]])


def _segment_sessions(ev: DataFrame) -> DataFrame:
    """One row per (month, segment, user, session) with its purchase flag and revenue."""
    fine = ["event_dt", "channel_group", "device_category"]
    labelled = label_user_type(session_grain(ev.withColumn("channel_group", channel_group()), fine))
    return labelled.groupBy(month_start("event_dt").alias("month"), *SEGMENT, "user_pseudo_id", "session_id").agg(
        F.max("purchase").alias("purchase"), F.sum("revenue").alias("revenue")
    )


def monthly_segment_kpis(ev: DataFrame) -> DataFrame:
    """Exact monthly KPI block per (month, channel group, device, user type) from events.

    The events are read twice (first dates, then sessions); pass staged session touches
    to spare the second scan of the nested export.
    """
    return kpi_block(_segment_sessions(ev), ["month", *SEGMENT])


def monthly_selection_kpis(ev: DataFrame) -> DataFrame:
    """Exact monthly KPI block for every selection of channel group, device and user type.

    Each dimension is either one value or 'All'; all_devices tells an unrestricted device
    from one that is named 'All'. Every session row goes to its eight selections and is
    reduced again there, so a session or user in several segments counts once in each
    selection.
    """
    every = F.lit("All")
    selections = F.array(
        *[
            F.struct(
                (F.col("channel_group") if channel else every).alias("channel_group"),
                (F.col("device_category") if device else every).alias("device_category"),
                F.lit(not device).alias("all_devices"),
                (F.col("user_type") if user_type else every).alias("user_type"),
            )
            for channel in (True, False)
            for device in (True, False)
            for user_type in (True, False)
        ]
    )
    keys = ["month", "channel_group", "device_category", "all_devices", "user_type"]
    chosen = _segment_sessions(ev).select("month", F.inline(selections), "user_pseudo_id", "session_id", "purchase", "revenue")
    once = chosen.groupBy(*keys, "user_pseudo_id", "session_id").agg(
        F.max("purchase").alias("purchase"), F.sum("revenue").alias("revenue")
    )
    return kpi_block(once, keys)


def channel_mapping(ev: DataFrame) -> DataFrame:
    """Channel group and label of every (source, medium) pair seen, with its event count."""
    return ev.groupBy("source", "medium").agg(F.count(F.lit(1)).alias("events")).select(
        "source",
        "medium",
        source_medium("source", "medium").alias("source_medium"),
        channel_group("source", "medium").alias("channel_group"),
        "events",
    )


def filter_segment(seg: DataFrame, month=None, channel_group=None, device_category=None, user_type=None) -> DataFrame:
    """Rows of one calendar month (half-open date range, so it pushes down) and dimensions."""
    out = seg
    if month is not None:
        start = _date(month)
        out = out.where((F.col("date") >= start) & (F.col("date") < F.add_months(start, 1)))
    for name, value in (("channel_group", channel_group), ("device_category", device_category), ("user_type", user_type)):
        if value is not None:
            out = out.where(F.col(name) == F.lit(value))
    return out


def _sum0(name: str) -> Column:
    return F.coalesce(F.sum(F.col(name)), F.lit(0))


def _summed(keys: list, measures: list[str], revenue=True) -> list[Column]:
    cols = [_sum0(m).cast("long").alias(m) for m in measures]
    if revenue:
        cols.append(F.coalesce(F.sum("revenue"), F.lit(0.0)).cast("double").alias("revenue"))
    return cols


def segment_kpis(seg: DataFrame) -> DataFrame:
    """Monthly KPIs per segment summed from daily segment rows, ratios recomputed (0 on 0)."""
    sums = seg.groupBy(month_start("date").alias("month"), *SEGMENT).agg(*_summed([], BASE_SUMS))
    return sums.select(
        "month",
        *SEGMENT,
        *BASE_SUMS,
        "revenue",
        ratio_or_zero("purchase_sessions", "sessions").alias("session_cvr"),
        ratio_or_zero("purchasers", "users").alias("user_cvr"),
        ratio_or_zero("revenue", "purchase_sessions").alias("aov"),
        ratio_or_zero("revenue", "sessions").alias("revenue_per_session"),
    )


def segment_daily_series(seg: DataFrame, month=None, channel_group=None, device_category=None, user_type=None) -> DataFrame:
    """Daily sums per segment over its sources and mediums, with ratios (0 on 0)."""
    rows = filter_segment(seg, month, channel_group, device_category, user_type)
    sums = rows.groupBy("date", *SEGMENT).agg(*_summed([], ["sessions", "purchase_sessions", "orders"]))
    return sums.select(
        "date",
        *SEGMENT,
        "sessions",
        "purchase_sessions",
        "orders",
        "revenue",
        ratio_or_zero("purchase_sessions", "sessions").alias("session_cvr"),
        ratio_or_zero("revenue", "purchase_sessions").alias("aov"),
        ratio_or_zero("revenue", "sessions").alias("revenue_per_session"),
    )


def kpi_context(monthly: DataFrame, seg: DataFrame, month, channel_group=None, device_category=None, user_type=None) -> DataFrame:
    """Current and previous month KPIs for a selection, with an `exact` flag.

    Unfiltered selections read the monthly mart, whose distinct counts are exact;
    filtered ones sum the matching daily segment rows of each month that has rows.
    """
    cur = _date(month)
    prev = F.add_months(cur, -1)
    period = F.when(F.col("month") == cur, F.lit("current")).otherwise(F.lit("previous"))
    measures = BASE_SUMS + ["revenue", "session_cvr", "user_cvr", "aov", "revenue_per_session"]
    if channel_group is None and device_category is None and user_type is None:
        rows = monthly.where(F.col("month").isin(cur, prev))
        return rows.select(period.alias("period"), "month", *measures, F.lit(True).alias("exact"))
    match = F.lit(True)
    for name, value in (("channel_group", channel_group), ("device_category", device_category), ("user_type", user_type)):
        if value is not None:
            match = match & F.coalesce(F.col(name) == F.lit(value), F.lit(False))
    months = seg.withColumn("month", month_start("date")).where(F.col("month").isin(cur, prev))
    sums = months.groupBy("month").agg(
        *[F.coalesce(F.sum(F.when(match, F.col(m))), F.lit(0)).cast("long").alias(m) for m in BASE_SUMS],
        F.coalesce(F.sum(F.when(match, F.col("revenue"))), F.lit(0.0)).cast("double").alias("revenue"),
    )
    return sums.select(
        period.alias("period"),
        "month",
        *BASE_SUMS,
        "revenue",
        ratio_or_zero("purchase_sessions", "sessions").alias("session_cvr"),
        ratio_or_zero("purchasers", "users").alias("user_cvr"),
        ratio_or_zero("revenue", "purchase_sessions").alias("aov"),
        ratio_or_zero("revenue", "sessions").alias("revenue_per_session"),
        F.lit(False).alias("exact"),
    )


DECOMPOSITION_METRICS = ["revenue", "sessions", "session_cvr", "aov", "revenue_per_session"]


def kpi_decomposition(context: DataFrame) -> DataFrame:
    """One row per metric with current and previous value and the monthly change.

    The change of session_cvr is in points, the others relative. Changes are listed,
    not apportioned.
    """
    aggs = []
    for m in DECOMPOSITION_METRICS:
        aggs.append(F.max(F.when(F.col("period") == "current", F.col(m).cast("double"))).alias(f"c_{m}"))
        aggs.append(F.max(F.when(F.col("period") == "previous", F.col(m).cast("double"))).alias(f"p_{m}"))
    wide = context.agg(*aggs)
    stacked = ", ".join(f"'{m}', c_{m}, p_{m}" for m in DECOMPOSITION_METRICS)
    long = wide.selectExpr(f"stack({len(DECOMPOSITION_METRICS)}, {stacked}) AS (metric, current_value, previous_value)")
    point = F.col("metric") == "session_cvr"
    return long.select(
        "metric",
        "current_value",
        "previous_value",
        F.when(point, F.col("current_value") - F.col("previous_value"))
        .otherwise(relative_change("current_value", "previous_value"))
        .alias("change"),
        F.when(point, F.lit("point")).otherwise(F.lit("relative")).alias("change_kind"),
    )


def _two_month_sums(seg: DataFrame, month, measures: list[str], dimensions: list[str] = SEGMENT) -> DataFrame:
    cur = _date(month)
    prev = F.add_months(cur, -1)
    m = month_start("date")
    rows = seg.where((F.col("date") >= prev) & (F.col("date") < F.add_months(cur, 1)))
    aggs = []
    for name in measures:
        aggs.append(F.coalesce(F.sum(F.when(m == cur, F.col(name))), F.lit(0)).alias(f"current_{name}"))
        aggs.append(F.coalesce(F.sum(F.when(m == prev, F.col(name))), F.lit(0)).alias(f"previous_{name}"))
    return rows.groupBy(*dimensions).agg(*aggs)


def segment_risk(seg: DataFrame, month, k: int = 6, channel_group=None, device_category=None, user_type=None) -> DataFrame:
    """The k segments with the lowest revenue change (largest loss) against the month before.

    Segments with revenue in either month are ranked by loss, then by their keys
    (NULL first). Growing segments can fill the list when fewer segments lose.
    """
    rows = filter_segment(seg, None, channel_group, device_category, user_type)
    sums = _two_month_sums(rows, month, ["revenue"]).select(
        *SEGMENT,
        F.col("previous_revenue").cast("double").alias("previous"),
        F.col("current_revenue").cast("double").alias("current"),
    )
    kept = sums.where((F.col("current") > 0) | (F.col("previous") > 0))
    scored = kept.withColumn("loss", F.col("current") - F.col("previous")).withColumn(
        "change", ratio_or_zero("loss", "previous")
    )
    order = [F.col("loss").asc(), *[F.col(c).asc_nulls_first() for c in SEGMENT]]
    top = scored.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *SEGMENT, "previous", "current", "loss", "change")


def segment_cvr_change(seg: DataFrame, month, dimensions: list[str] = SEGMENT, k: int | None = None) -> DataFrame:
    """Session CVR of each segment in `month` and the month before, and its point change.

    `dimensions` are columns of the daily segment mart, source_medium among them. With
    `k`, only the k segments whose CVR fell most are returned, ties in order of their keys.
    """
    sums = _two_month_sums(seg, month, ["sessions", "purchase_sessions"], dimensions)
    cur_cvr = ratio_or_null("current_purchase_sessions", "current_sessions")
    prev_cvr = ratio_or_null("previous_purchase_sessions", "previous_sessions")
    changes = sums.select(
        *dimensions,
        F.col("current_sessions").cast("long").alias("current_sessions"),
        F.col("current_purchase_sessions").cast("long").alias("current_purchase_sessions"),
        F.col("previous_sessions").cast("long").alias("previous_sessions"),
        F.col("previous_purchase_sessions").cast("long").alias("previous_purchase_sessions"),
        cur_cvr.alias("current_cvr"),
        prev_cvr.alias("previous_cvr"),
        (cur_cvr - prev_cvr).alias("cvr_point_change"),
    )
    if k is None:
        return changes
    return changes.orderBy(F.asc_nulls_last("cvr_point_change"), *dimensions).limit(k)


def dimension_values(seg: DataFrame) -> DataFrame:
    """Distinct months ('yyyy-MM') and segment values for selection lists, NULLs left out."""
    long = seg.select(
        F.explode(
            F.array(
                F.struct(F.lit("month").alias("dimension"), F.date_format("date", "yyyy-MM").alias("value")),
                *[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in SEGMENT],
            )
        ).alias("dv")
    ).select("dv.dimension", "dv.value")
    return long.where(F.col("value").isNotNull()).distinct().orderBy("dimension", "value")


def segment_drill_down(series: DataFrame, risk: DataFrame, month) -> DataFrame:
    """Daily series of the rank-1 risk segment within `month` (NULL device matches NULL)."""
    top = risk.where(F.col("rank") == 1).select(*[F.col(c).alias(f"_t_{c}") for c in SEGMENT])
    cond = [series[c].eqNullSafe(top[f"_t_{c}"]) for c in SEGMENT]
    start = _date(month)
    rows = series.where((F.col("date") >= start) & (F.col("date") < F.add_months(start, 1)))
    # Ranks come from row_number, so `top` holds at most one row: safe to broadcast.
    return rows.join(F.broadcast(top), cond, "left_semi")


def segment_moving_average(seg: DataFrame, window: int = 7) -> DataFrame:
    """Trailing `window`-row mean of daily sessions and revenue per channel group.

    Each group's window holds one row per date, so its size is bounded by the calendar.
    """
    daily = seg.groupBy("channel_group", "date").agg(
        _sum0("sessions").cast("long").alias("sessions"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).cast("double").alias("revenue"),
    )
    w = Window.partitionBy("channel_group").orderBy("date").rowsBetween(1 - window, 0)
    return daily.select(
        "channel_group",
        "date",
        "sessions",
        "revenue",
        F.avg("sessions").over(w).alias("sessions_ma7"),
        F.avg("revenue").over(w).alias("revenue_ma7"),
    )


def segment_period_deltas(seg: DataFrame) -> DataFrame:
    """Week-over-week change of sessions, revenue and CVR per channel group."""
    weekly = seg.groupBy("channel_group", week_start("date").alias("week_start")).agg(
        _sum0("sessions").cast("long").alias("sessions"),
        _sum0("purchase_sessions").cast("long").alias("purchase_sessions"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).cast("double").alias("revenue"),
    )
    weekly = weekly.withColumn("session_cvr", ratio_or_zero("purchase_sessions", "sessions"))
    w = Window.partitionBy("channel_group").orderBy("week_start")
    return weekly.select(
        "channel_group",
        "week_start",
        "sessions",
        "purchase_sessions",
        "revenue",
        "session_cvr",
        relative_change("sessions", F.lag("sessions").over(w)).alias("sessions_change"),
        relative_change("revenue", F.lag("revenue").over(w)).alias("revenue_change"),
        (F.col("session_cvr") - F.lag("session_cvr").over(w)).alias("session_cvr_change"),
    )


# Reference SQL (DuckDB): the channel group of a (source, medium) pair, rule by rule.
CHANNEL_GROUP_SQL = """CASE WHEN medium = 'organic' THEN 'Organic Search'
       WHEN medium IN ('cpc', 'ppc', 'paidsearch') THEN 'Paid Search'
       WHEN medium = 'email' THEN 'Email' WHEN medium = 'referral' THEN 'Referral'
       WHEN medium = 'affiliate' THEN 'Affiliate'
       WHEN source = '(direct)' OR medium = '(none)' THEN 'Direct' ELSE 'Other' END"""

# Reference SQL (DuckDB): flat events labelled with first-seen user type (over the whole range).
_LABELLED_SQL = """
, fs AS (SELECT user_pseudo_id, MIN(event_dt) AS first_seen_date FROM flat WHERE user_pseudo_id IS NOT NULL GROUP BY 1)
, lab AS (
  SELECT f.*, CASE WHEN f.event_dt = fs.first_seen_date THEN 'New' ELSE 'Returning' END AS user_type
  FROM flat f LEFT JOIN fs USING (user_pseudo_id)
)"""

# Reference SQL (DuckDB): the daily segment mart with first-seen user types.
DAILY_SEGMENT_MART_SQL = with_flat(
    f"""{_LABELLED_SQL}
, agg AS (
  SELECT event_dt AS date, device_category, source, medium, user_type,
    COUNT(DISTINCT session_id) AS sessions,
    COUNT(DISTINCT user_pseudo_id) AS users,
    COUNT(DISTINCT CASE WHEN event_name = 'purchase' THEN user_pseudo_id END) AS purchasers,
    COUNT(DISTINCT CASE WHEN event_name = 'purchase' THEN session_id END) AS purchase_sessions,
    SUM(CASE WHEN event_name = 'purchase' THEN purchase_revenue ELSE 0 END) AS revenue
  FROM lab GROUP BY 1, 2, 3, 4, 5
)
SELECT date, device_category, source, medium, source || ' / ' || medium AS source_medium,
  {CHANNEL_GROUP_SQL} AS channel_group,
  user_type, sessions, users, purchasers, purchase_sessions, purchase_sessions AS orders, revenue,
  purchase_sessions::DOUBLE / NULLIF(sessions, 0) AS session_cvr,
  purchasers::DOUBLE / NULLIF(users, 0) AS user_cvr,
  revenue / NULLIF(purchase_sessions, 0) AS aov,
  revenue / NULLIF(sessions, 0) AS revenue_per_session
FROM agg
"""
)

# Reference SQL (DuckDB): first event date per user in the range.
USER_FIRST_SEEN_SQL = with_flat(
    "SELECT user_pseudo_id, MIN(event_dt) AS first_seen_date FROM flat WHERE user_pseudo_id IS NOT NULL GROUP BY 1"
)

# Reference SQL (DuckDB): distinct (source, medium) pairs with channel labels.
CHANNEL_MAPPING_SQL = with_flat(
    f"""
SELECT source, medium, source || ' / ' || medium AS source_medium,
  {CHANNEL_GROUP_SQL} AS channel_group,
  COUNT(*) AS events
FROM flat GROUP BY source, medium
"""
)


def over_segment_mart(body: str) -> str:
    """Prefix a DuckDB query with the `seg` CTE holding the daily segment mart."""
    return f"WITH seg AS ({DAILY_SEGMENT_MART_SQL})\n{body}"


_SEGMENT_SUMS_SQL = """
  COALESCE(SUM(sessions), 0)::BIGINT AS sessions, COALESCE(SUM(users), 0)::BIGINT AS users,
  COALESCE(SUM(purchasers), 0)::BIGINT AS purchasers, COALESCE(SUM(purchase_sessions), 0)::BIGINT AS purchase_sessions,
  COALESCE(SUM(orders), 0)::BIGINT AS orders, COALESCE(SUM(revenue), 0)::DOUBLE AS revenue
"""

# Reference SQL (DuckDB): daily segment rows summed per month and segment, ratios 0 on 0.
SEGMENT_KPIS_SQL = over_segment_mart(
    f"""
, s AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, channel_group, device_category, user_type, {_SEGMENT_SUMS_SQL}
  FROM seg GROUP BY 1, 2, 3, 4
)
SELECT month, channel_group, device_category, user_type, sessions, users, purchasers, purchase_sessions, orders, revenue,
  COALESCE(purchase_sessions::DOUBLE / NULLIF(sessions, 0), 0) AS session_cvr,
  COALESCE(purchasers::DOUBLE / NULLIF(users, 0), 0) AS user_cvr,
  COALESCE(revenue / NULLIF(purchase_sessions, 0), 0) AS aov,
  COALESCE(revenue / NULLIF(sessions, 0), 0) AS revenue_per_session
FROM s
"""
)

# Reference SQL (DuckDB): daily segment rows summed per date and segment, ratios 0 on 0.
SEGMENT_DAILY_SERIES_SQL = over_segment_mart(
    f"""
, s AS (
  SELECT date, channel_group, device_category, user_type, {_SEGMENT_SUMS_SQL}
  FROM seg GROUP BY 1, 2, 3, 4
)
SELECT date, channel_group, device_category, user_type, sessions, purchase_sessions, orders, revenue,
  COALESCE(purchase_sessions::DOUBLE / NULLIF(sessions, 0), 0) AS session_cvr,
  COALESCE(revenue / NULLIF(purchase_sessions, 0), 0) AS aov,
  COALESCE(revenue / NULLIF(sessions, 0), 0) AS revenue_per_session
FROM s
"""
)

# Reference SQL (DuckDB): exact monthly KPIs per segment, recounted from labelled events.
MONTHLY_SEGMENT_KPIS_SQL = with_flat(
    f"""{_LABELLED_SQL}
, agg AS (
  SELECT CAST(date_trunc('month', event_dt) AS DATE) AS month, {CHANNEL_GROUP_SQL} AS channel_group,
    device_category, user_type, {KPI_SELECT_SQL}
  FROM lab GROUP BY 1, 2, 3, 4
)
SELECT month, channel_group, device_category, user_type, {KPI_RATIOS_SQL} FROM agg
"""
)

# Reference SQL (DuckDB): exact monthly KPIs for every selection, 'All' included.
MONTHLY_SELECTION_KPIS_SQL = with_flat(
    f"""{_LABELLED_SQL}
, named AS (
  SELECT *, CAST(date_trunc('month', event_dt) AS DATE) AS month, {CHANNEL_GROUP_SQL} AS channel FROM lab
), agg AS (
  SELECT month, CASE WHEN GROUPING(channel) = 1 THEN 'All' ELSE channel END AS channel_group,
    CASE WHEN GROUPING(device_category) = 1 THEN 'All' ELSE device_category END AS device,
    GROUPING(device_category) = 1 AS all_devices,
    CASE WHEN GROUPING(user_type) = 1 THEN 'All' ELSE user_type END AS type_of_user, {KPI_SELECT_SQL}
  FROM named GROUP BY GROUPING SETS (
    (month, channel, device_category, user_type), (month, channel, device_category), (month, channel, user_type),
    (month, device_category, user_type), (month, channel), (month, device_category), (month, user_type), (month))
)
SELECT month, channel_group, device AS device_category, all_devices, type_of_user AS user_type, {KPI_RATIOS_SQL} FROM agg
"""
)

"""Trend analytics over the daily KPI mart: rollups, moving averages, period deltas.

The mart holds one row per date, so windows over it are bounded by the calendar,
not by event volume. Rollups sum daily rows; their distinct counts therefore
overstate exact period values (a session crossing midnight counts on both days).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.columns import (
    month_start,
    ratio_or_zero,
    relative_change,
    week_of_month,
    week_start,
    weekday_index,
    weekday_name,
)
from martlet.operators.kpis import over_daily_mart
from martlet.operators.segments import _date

ROLLUP_MEASURES = ["sessions", "orders", "revenue", "purchase_sessions"]
TREND_METRICS = ["revenue", "sessions", "session_cvr", "aov"]
# Weekday labels, Monday first.
WEEKDAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def filter_month(mart: DataFrame, month=None, date_col: str = "date") -> DataFrame:
    """Rows of one calendar month, or all rows when month is None."""
    if month is None:
        return mart
    start = _date(month)
    return mart.where((F.col(date_col) >= start) & (F.col(date_col) < F.add_months(start, 1)))


def _rollup_aggs():
    return [
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("long").alias("sessions"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).cast("double").alias("revenue"),
        F.coalesce(F.sum("purchase_sessions"), F.lit(0)).cast("long").alias("purchase_sessions"),
    ]


def _rollup_ratios():
    return [
        ratio_or_zero("purchase_sessions", "sessions").alias("session_cvr"),
        ratio_or_zero("revenue", "purchase_sessions").alias("aov"),
    ]


def period_totals(daily: DataFrame, month=None) -> DataFrame:
    """Scorecard totals of the selected rows: exactly one row (zeros when empty)."""
    return filter_month(daily, month).agg(*_rollup_aggs()).select(*ROLLUP_MEASURES, *_rollup_ratios())


def weekly_rollup(daily: DataFrame) -> DataFrame:
    """Daily rows summed per Monday-start week; partial edge weeks kept as they are."""
    sums = daily.groupBy(week_start("date").alias("week_start")).agg(*_rollup_aggs())
    return sums.select("week_start", *ROLLUP_MEASURES, *_rollup_ratios())


def monthly_rollup(daily: DataFrame) -> DataFrame:
    """Daily rows summed per calendar month (not the exact monthly mart)."""
    sums = daily.groupBy(month_start("date").alias("month")).agg(*_rollup_aggs())
    return sums.select("month", *ROLLUP_MEASURES, *_rollup_ratios())


def weekday_seasonality(daily: DataFrame, month=None) -> DataFrame:
    """Mean daily revenue per weekday, Monday first: always seven rows."""
    spark = daily.sparkSession
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    days = spark.range(7).select(F.col("id").cast("int").alias("weekday"))
    per_day = filter_month(daily, month).groupBy(weekday_index("date").cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.coalesce(F.col("revenue"), F.lit(0.0))).alias("avg_revenue")
    )
    return days.join(per_day, "weekday", "left").select(
        "weekday",
        F.element_at(names, F.col("weekday") + 1).alias("weekday_name"),
        F.coalesce(F.col("days"), F.lit(0)).cast("long").alias("days"),
        F.coalesce(F.col("avg_revenue"), F.lit(0.0)).alias("avg_revenue"),
    )


def moving_average(series: DataFrame, metric: str, window: int = 7, by: tuple = (), order: str = "date"):
    """Trailing mean over the current row and window-1 rows before it (rows, not days).

    A NULL value counts as 0; the window is shorter at the start.
    """
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(1 - window, 0)
    return F.avg(F.coalesce(F.col(metric).cast("double"), F.lit(0.0))).over(w)


def kpi_trend(daily: DataFrame, month=None) -> DataFrame:
    """KPI series at day, week and month grain; seven-row moving averages at day grain."""
    rows = filter_month(daily, month)
    # Tag every row with its grain so the day-grain window partitions on it instead
    # of running unpartitioned.
    day = rows.select(
        F.lit("day").alias("grain"),
        F.col("date").alias("period_start"),
        "sessions",
        "purchase_sessions",
        "orders",
        "revenue",
        "session_cvr",
        "aov",
    )
    day = day.select(
        "*",
        *[
            moving_average(m, m, 7, by=("grain",), order="period_start").alias(f"{m}_ma7")
            for m in ["revenue", "sessions", "session_cvr", "aov"]
        ],
    )
    nulls = [F.lit(None).cast("double").alias(f"{m}_ma7") for m in ["revenue", "sessions", "session_cvr", "aov"]]
    cols = ["sessions", "purchase_sessions", "orders", "revenue", "session_cvr", "aov"]
    week = weekly_rollup(rows).select(F.lit("week").alias("grain"), F.col("week_start").alias("period_start"), *cols, *nulls)
    mon = monthly_rollup(rows).select(F.lit("month").alias("grain"), F.col("month").alias("period_start"), *cols, *nulls)
    return day.unionByName(week).unionByName(mon)


def _delta_columns(w) -> dict:
    """Change of each trend metric against the previous row of window `w`, by name."""
    out = {}
    for m in TREND_METRICS:
        cur = F.coalesce(F.col(m).cast("double"), F.lit(0.0))
        prev = F.lag(cur).over(w)
        if m == "session_cvr":
            out["session_cvr_change"] = (cur - prev).alias("session_cvr_change")
        else:
            out[f"{m}_change"] = relative_change(cur, prev).alias(f"{m}_change")
    return out


def period_deltas(trend: DataFrame) -> DataFrame:
    """Change of each KPI against the previous row of the same grain.

    Relative for revenue, sessions and AOV (NULL from 0), in points for CVR; NULL on
    each grain's first row. Gaps are skipped, not filled.
    """
    d = _delta_columns(Window.partitionBy("grain").orderBy("period_start"))
    return trend.select(
        "grain", "period_start", d["revenue_change"], d["sessions_change"], d["session_cvr_change"], d["aov_change"]
    )


def series_extremes(daily: DataFrame) -> DataFrame:
    """Last, highest and lowest point of each daily KPI series (earliest date wins ties)."""
    stacked = ", ".join(f"'{m}', CAST(COALESCE({m}, 0) AS DOUBLE)" for m in TREND_METRICS)
    long = daily.selectExpr("date", f"stack({len(TREND_METRICS)}, {stacked}) AS (metric, value)")
    return long.groupBy("metric").agg(
        F.max("date").alias("last_date"),
        F.max_by("value", "date").alias("last_value"),
        F.min_by("date", F.struct(-F.col("value"), F.col("date"))).alias("max_date"),
        F.max("value").alias("max_value"),
        F.min_by("date", F.struct(F.col("value"), F.col("date"))).alias("min_date"),
        F.min("value").alias("min_value"),
    )


def period_detail(trend: DataFrame, grain: str = "day", period_start=None) -> DataFrame:
    """One period's four KPIs with changes against the previous row of its series.

    The selected period if present, else the latest.
    """
    rows = trend.where(F.col("grain") == grain)
    w = Window.partitionBy("grain").orderBy("period_start")
    vals = {m: F.coalesce(F.col(m).cast("double"), F.lit(0.0)) for m in TREND_METRICS}
    with_prev = rows.select(
        "period_start",
        F.lag("period_start").over(w).alias("previous_start"),
        vals["revenue"].alias("revenue"),
        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
        vals["session_cvr"].alias("session_cvr"),
        vals["aov"].alias("aov"),
        *_delta_columns(w).values(),
    )
    selected = F.lit(False) if period_start is None else (F.col("period_start") == _date(period_start))
    return (
        with_prev.orderBy(selected.desc(), F.col("period_start").desc())
        .limit(1)
        .select(
            "period_start",
            "previous_start",
            "revenue",
            "sessions",
            "session_cvr",
            "aov",
            "revenue_change",
            "sessions_change",
            "session_cvr_change",
            "aov_change",
        )
    )


def calendar_attributes(df: DataFrame, date: str = "date") -> DataFrame:
    """Month key, week start, weekday index and name, and week of month of each date."""
    d = F.col(date)
    return df.select(
        d.alias("date"),
        F.date_format(d, "yyyy-MM").alias("month_key"),
        week_start(d).alias("week_start"),
        weekday_index(d).cast("int").alias("weekday"),
        weekday_name(d).alias("weekday_name"),
        week_of_month(d).alias("week_of_month"),
    )


# Reference SQL (DuckDB): summed daily rows with ratios that are 0 on a 0 denominator.
_ROLLUP_SUMS_SQL = """
  COALESCE(SUM(sessions), 0)::BIGINT AS sessions,
  COALESCE(SUM(orders), 0)::BIGINT AS orders,
  COALESCE(SUM(revenue), 0)::DOUBLE AS revenue,
  COALESCE(SUM(purchase_sessions), 0)::BIGINT AS purchase_sessions
"""
_ROLLUP_RATIOS_SQL = """
  sessions, orders, revenue, purchase_sessions,
  COALESCE(purchase_sessions::DOUBLE / NULLIF(sessions, 0), 0) AS session_cvr,
  COALESCE(revenue / NULLIF(purchase_sessions, 0), 0) AS aov
"""

# Reference SQL (DuckDB): totals of every daily mart row.
PERIOD_TOTALS_SQL = over_daily_mart(
    f"""
, s AS (SELECT {_ROLLUP_SUMS_SQL} FROM daily)
SELECT {_ROLLUP_RATIOS_SQL} FROM s
"""
)

# Reference SQL (DuckDB): daily rows summed per ISO (Monday-start) week.
WEEKLY_ROLLUP_SQL = over_daily_mart(
    f"""
, s AS (SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, {_ROLLUP_SUMS_SQL} FROM daily GROUP BY 1)
SELECT week_start, {_ROLLUP_RATIOS_SQL} FROM s
"""
)

# Reference SQL (DuckDB): daily rows summed per calendar month.
MONTHLY_ROLLUP_SQL = over_daily_mart(
    f"""
, s AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, {_ROLLUP_SUMS_SQL} FROM daily GROUP BY 1)
SELECT month, {_ROLLUP_RATIOS_SQL} FROM s
"""
)

# Reference SQL (DuckDB): mean daily revenue per weekday over all mart rows, seven rows.
WEEKDAY_SEASONALITY_SQL = over_daily_mart(
    """
, w AS (SELECT * FROM (VALUES (0, 'Mon'), (1, 'Tue'), (2, 'Wed'), (3, 'Thu'), (4, 'Fri'), (5, 'Sat'), (6, 'Sun'))
        AS t(weekday, weekday_name))
, d AS (SELECT isodow(date) - 1 AS weekday, COUNT(*) AS days, AVG(COALESCE(revenue, 0)) AS avg_revenue
        FROM daily GROUP BY 1)
SELECT w.weekday::INT AS weekday, w.weekday_name, COALESCE(d.days, 0)::BIGINT AS days,
  COALESCE(d.avg_revenue, 0)::DOUBLE AS avg_revenue
FROM w LEFT JOIN d USING (weekday)
"""
)

# Reference SQL (DuckDB): calendar labels of each mart date.
CALENDAR_ATTRIBUTES_SQL = over_daily_mart(
    """
SELECT date, strftime(date, '%Y-%m') AS month_key, CAST(date_trunc('week', date) AS DATE) AS week_start,
  (isodow(date) - 1)::INT AS weekday, strftime(date, '%a') AS weekday_name,
  ((day(date) - 1) // 7 + 1)::INT AS week_of_month
FROM daily
"""
)

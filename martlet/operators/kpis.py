"""The KPI kernel and the KPI marts built on it.

KPI block: sessions, users, purchasers, purchase_sessions, orders (= purchase
sessions), revenue, then session_cvr, user_cvr, aov and revenue_per_session.

Four exact distinct counts at once would make Spark expand every input row once per
distinct column. The kernel instead reduces in three hash-aggregation stages:
(keys, user, session) -> (keys, user) -> keys, with only counts, sums and maxima,
which all combine map-side. A hot user or session therefore collapses to one partial
row per map task before any shuffle, so skewed keys never land whole on one task.
A session key embeds its user id, so sessions counted per user add up exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.columns import month_start, ratio_or_null
from martlet.operators.flatten import with_flat
from martlet.operators.touches import TOUCH_PURCHASE, TOUCH_REVENUE, event_touches


def session_grain(ev: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Reduce flat events or session touches to one row per (keys, user, session):
    purchase flag and revenue."""
    return event_touches(ev).groupBy(*keys, "user_pseudo_id", "session_id").agg(
        F.max(TOUCH_PURCHASE).alias("purchase"),
        F.sum(TOUCH_REVENUE).alias("revenue"),
    )


def user_grain(reduced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (keys, user) from session_grain rows: session counts, purchaser flag, revenue."""
    return reduced.groupBy(*keys, "user_pseudo_id").agg(
        F.count("session_id").alias("sessions"),
        F.count(F.when(F.col("purchase"), F.col("session_id"))).alias("purchase_sessions"),
        F.max("purchase").alias("purchaser"),
        F.sum("revenue").alias("revenue"),
    )


def kpi_totals(per_user: DataFrame, keys: Sequence[str]) -> DataFrame:
    """KPI block per `keys` from rows unique on (keys, user) (see user_grain)."""
    totals = per_user.groupBy(*keys).agg(
        F.sum("sessions").alias("sessions"),
        F.count("user_pseudo_id").alias("users"),
        F.count_if(F.col("purchaser") & F.col("user_pseudo_id").isNotNull()).alias("purchasers"),
        F.sum("purchase_sessions").alias("purchase_sessions"),
        F.sum("revenue").alias("revenue"),
    )
    return totals.select(*keys, *kpi_columns())


def kpi_block(reduced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """KPI block per `keys` from rows unique on (keys, user, session) (see session_grain)."""
    return kpi_totals(user_grain(reduced, keys), keys)


def kpi_columns() -> list[Column]:
    """The ten KPI columns from sessions, users, purchasers, purchase_sessions, revenue."""
    return [
        F.col("sessions").cast("long").alias("sessions"),
        F.col("users").cast("long").alias("users"),
        F.col("purchasers").cast("long").alias("purchasers"),
        F.col("purchase_sessions").cast("long").alias("purchase_sessions"),
        F.col("purchase_sessions").cast("long").alias("orders"),
        F.col("revenue").cast("double").alias("revenue"),
        ratio_or_null("purchase_sessions", "sessions").alias("session_cvr"),
        ratio_or_null("purchasers", "users").alias("user_cvr"),
        ratio_or_null("revenue", "purchase_sessions").alias("aov"),
        ratio_or_null("revenue", "sessions").alias("revenue_per_session"),
    ]


def kpis(ev: DataFrame, keys: Sequence[str]) -> DataFrame:
    """KPI block per `keys` over flat events (or over session_grain rows of finer keys)."""
    return kpi_block(session_grain(ev, keys), keys)


def daily_kpi_mart(ev: DataFrame) -> DataFrame:
    """One KPI row per event date that has events."""
    return kpis(ev.withColumnRenamed("event_dt", "date"), ["date"])


def monthly_kpi_mart(ev: DataFrame) -> DataFrame:
    """One KPI row per calendar month, with distinct counts recounted over the month.

    Never derived from the daily mart: a session or user active on several days
    counts once here, so summed daily counts overstate it.
    """
    return kpis(ev.withColumn("month", month_start("event_dt")), ["month"])


KPI_SELECT_SQL = """
  COUNT(DISTINCT session_id) AS sessions,
  COUNT(DISTINCT user_pseudo_id) AS users,
  COUNT(DISTINCT CASE WHEN event_name = 'purchase' THEN user_pseudo_id END) AS purchasers,
  COUNT(DISTINCT CASE WHEN event_name = 'purchase' THEN session_id END) AS purchase_sessions,
  COUNT(DISTINCT CASE WHEN event_name = 'purchase' THEN session_id END) AS orders,
  SUM(CASE WHEN event_name = 'purchase' THEN purchase_revenue ELSE 0 END) AS revenue
"""

KPI_RATIOS_SQL = """
  sessions, users, purchasers, purchase_sessions, orders, revenue,
  purchase_sessions::DOUBLE / NULLIF(sessions, 0) AS session_cvr,
  purchasers::DOUBLE / NULLIF(users, 0) AS user_cvr,
  revenue / NULLIF(purchase_sessions, 0) AS aov,
  revenue / NULLIF(sessions, 0) AS revenue_per_session
"""

# Reference SQL (DuckDB): the daily KPI mart recounted with plain distinct counts.
DAILY_KPI_MART_SQL = with_flat(
    f"""
, agg AS (SELECT event_dt AS date, {KPI_SELECT_SQL} FROM flat GROUP BY event_dt)
SELECT date, {KPI_RATIOS_SQL} FROM agg
"""
)

# Reference SQL (DuckDB): the monthly KPI mart with month-level distinct counts.
MONTHLY_KPI_MART_SQL = with_flat(
    f"""
, agg AS (SELECT CAST(date_trunc('month', event_dt) AS DATE) AS month, {KPI_SELECT_SQL} FROM flat GROUP BY 1)
SELECT month, {KPI_RATIOS_SQL} FROM agg
"""
)



def over_daily_mart(body: str) -> str:
    """Prefix a DuckDB query with the `daily` CTE holding the daily KPI mart."""
    return f"WITH daily AS ({DAILY_KPI_MART_SQL})\n{body}"

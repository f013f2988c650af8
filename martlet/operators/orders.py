"""Orders, gaps in revenue tracking, and how cohorts of users come back and buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.columns import NOT_SET, ratio_or_null, week_start
from martlet.operators.flatten import with_flat
from martlet.operators.touches import is_purchase


def has_usable_id() -> Column:
    """Whether a purchase carries a transaction id that can name an order."""
    return F.coalesce(F.col("transaction_id") != NOT_SET, F.lit(False))


def purchases_without_order(ev: DataFrame) -> DataFrame:
    """Purchase events, unchanged, that no order can be made of."""
    return ev.where(is_purchase() & ~has_usable_id())


def order_ledger(ev: DataFrame) -> DataFrame:
    """One row per (transaction id, user): repeated purchase events are one order.

    order_revenue is the highest revenue of the order's events and counted_revenue their
    sum, as the KPI marts count it. shared_id marks ids that several users carry. The
    orders are written to the checkpoint folder once; ids with several users are then
    joined back, which adaptive execution splits where one id has very many orders.
    """
    orders = ev.where(is_purchase() & has_usable_id()).groupBy("transaction_id", "user_pseudo_id").agg(
        F.min("event_dt").alias("order_date"),
        F.count("*").alias("purchase_events"),
        F.max("purchase_revenue").alias("order_revenue"),
        F.sum("purchase_revenue").alias("counted_revenue"),
    ).checkpoint()
    shared = orders.groupBy("transaction_id").agg(F.count("*").alias("_orders")).where("_orders > 1")
    return orders.join(shared, "transaction_id", "left").select(
        *orders.columns,
        (F.col("counted_revenue") - F.col("order_revenue")).alias("repeated_revenue"),
        F.col("_orders").isNotNull().alias("shared_id"),
    )


def revenue_tracking_gaps(ev: DataFrame) -> DataFrame:
    """Runs of dates on which at least half of the purchases had no revenue, or revenue 0.

    Dates without purchases neither belong to a run nor end it.
    """
    untracked = F.coalesce(F.col("purchase_revenue") == 0, F.lit(True))
    days = ev.where(is_purchase()).groupBy("event_dt").agg(
        F.count("*").alias("purchases"), F.count_if(untracked).alias("untracked"), F.sum("purchase_revenue").alias("revenue"))
    days = days.withColumn("broken", F.col("untracked") * 2 >= F.col("purchases"))
    so_far = Window.partitionBy(F.lit(0)).orderBy("event_dt")  # one row per date
    # Broken dates of one run have the same number of sound dates before them.
    runs = days.withColumn("run", F.count_if(~F.col("broken")).over(so_far)).where("broken").groupBy("run")
    return runs.agg(
        F.min("event_dt").alias("first_date"),
        F.max("event_dt").alias("last_date"),
        F.count("*").alias("broken_dates"),
        F.sum("purchases").alias("purchase_events"),
        F.sum("untracked").alias("untracked_purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("tracked_revenue"),
    ).drop("run")


def weekly_user_retention(ev: DataFrame) -> DataFrame:
    """Activity and purchases of each weekly cohort of users, from its first week on.

    Events are reduced to one row per user and week first, so the window that finds a
    user's first week holds one row per calendar week at most. Weeks in which nobody of a
    cohort came back have a row of zeros, up to the last week of the events.
    """
    revenue = F.sum(F.when(is_purchase(), F.col("purchase_revenue")))
    weeks = ev.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id", week_start("event_dt").alias("week")).agg(
        F.max(is_purchase()).alias("bought"), revenue.alias("revenue"))
    weeks = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_pseudo_id")))
    seen = weeks.groupBy("cohort_week", "week").agg(
        F.count("*").alias("active_users"), F.count_if("bought").alias("purchasers"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))

    # What follows works on one row per cohort and week. A row also stands for the empty
    # weeks after it.
    cohort = Window.partitionBy("cohort_week")
    last_week = F.max("week").over(Window.partitionBy(F.lit(0)))
    until = F.coalesce(F.date_sub(F.lead("week").over(cohort.orderBy("week")), 7), last_week)
    filled = seen.select(
        "*",
        F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_users"))).over(cohort).alias("cohort_users"),
        until.alias("until"),
    ).withColumn("at", F.explode(F.expr("sequence(week, until, interval 7 days)")))
    own = lambda name, nothing: F.when(F.col("at") == F.col("week"), F.col(name)).otherwise(F.lit(nothing)).alias(name)
    rows = filled.select("cohort_week", (F.datediff("at", "cohort_week") / 7).cast("int").alias("weeks_since_first"), "cohort_users", own("active_users", 0), own("purchasers", 0), own("revenue", 0.0))
    return rows.select("cohort_week", "weeks_since_first", "cohort_users", "active_users", "purchasers", ratio_or_null("active_users", "cohort_users").alias("retention_rate"), "revenue")


# Reference SQL (DuckDB): one row per order.
ORDER_LEDGER_SQL = with_flat(
    """
, o AS (
  SELECT transaction_id, user_pseudo_id, MIN(event_dt) AS order_date, COUNT(*) AS purchase_events,
    MAX(purchase_revenue) AS order_revenue, SUM(purchase_revenue) AS counted_revenue
  FROM flat WHERE event_name = 'purchase' AND transaction_id <> '(not set)' GROUP BY 1, 2
)
SELECT *, counted_revenue - order_revenue AS repeated_revenue, COUNT(*) OVER (PARTITION BY transaction_id) > 1 AS shared_id FROM o
"""
)

# Reference SQL (DuckDB): runs of dates whose revenue was mostly not tracked.
REVENUE_TRACKING_GAPS_SQL = with_flat(
    """
, d AS (
  SELECT event_dt, COUNT(*) AS n, COUNT(*) FILTER (WHERE COALESCE(purchase_revenue, 0) = 0) AS u, SUM(purchase_revenue) AS r
  FROM flat WHERE event_name = 'purchase' GROUP BY 1
), g AS (
  SELECT *, 2 * u >= n AS broken, ROW_NUMBER() OVER (ORDER BY event_dt) - ROW_NUMBER() OVER (PARTITION BY 2 * u >= n ORDER BY event_dt) AS run FROM d
)
SELECT MIN(event_dt) AS first_date, MAX(event_dt) AS last_date, COUNT(*) AS broken_dates, SUM(n)::BIGINT AS purchase_events,
  SUM(u)::BIGINT AS untracked_purchases, COALESCE(SUM(r), 0) AS tracked_revenue
FROM g WHERE broken GROUP BY run
"""
)

# Reference SQL (DuckDB): weekly cohorts, gaps filled from a list of weeks.
WEEKLY_USER_RETENTION_SQL = with_flat(
    """
, w AS (
  SELECT user_pseudo_id AS u, CAST(date_trunc('week', event_dt) AS DATE) AS week, bool_or(event_name = 'purchase') AS p,
    SUM(purchase_revenue) FILTER (WHERE event_name = 'purchase') AS r
  FROM flat WHERE user_pseudo_id IS NOT NULL GROUP BY 1, 2
), c AS (SELECT u, MIN(week) AS cohort_week FROM w GROUP BY 1)
, n AS (SELECT cohort_week, COUNT(*) AS cohort_users FROM c GROUP BY 1)
, a AS (
  SELECT cohort_week, week, COUNT(*) AS active, COUNT(*) FILTER (WHERE p) AS buyers, SUM(r) AS r FROM w JOIN c USING (u) GROUP BY 1, 2
), grid AS (SELECT n.*, k.week FROM n JOIN (SELECT DISTINCT week FROM w) k ON k.week >= n.cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) / 7 AS INTEGER) AS weeks_since_first, cohort_users,
  COALESCE(active, 0) AS active_users, COALESCE(buyers, 0) AS purchasers,
  COALESCE(active, 0) / cohort_users AS retention_rate, COALESCE(r, 0) AS revenue
FROM grid LEFT JOIN a USING (cohort_week, week)
"""
)

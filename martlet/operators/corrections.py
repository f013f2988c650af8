"""Monthly KPIs under one correction of the event log after another.

A month's fall can come from the log alone: shards exported anew, rows delivered twice, orders
reported twice, purchases that lost their session, or one user (a crawler, a test) behind a good
part of the traffic. Each correction applies to the events that the one before left, so the
difference of two neighbouring rows is what that defect does to the month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.columns import month_start, ratio_or_null
from martlet.operators.flatten import FLAT_EVENTS_SQL, flatten_events
from martlet.operators.journeys import purchase_session_match
from martlet.operators.orders import has_usable_id
from martlet.operators.touches import TOUCH_PURCHASE, TOUCH_REVENUE, event_touches, is_purchase
from martlet.sources.events import restated_dates

CORRECTIONS = ["none", "re-exports", "repeated rows", "repeated purchases", "missing sessions", "dominant users"]
#: A user with one event in so many of a month's, or more, is dominant: at most 20 a month are.
DOMINANT = 20
EVENT = ["event_dt", "event_timestamp", "event_name", "user_pseudo_id", "ga_session_id", "session_id", "transaction_id", "purchase_revenue"]


def _both_exports(final: DataFrame, restated: DataFrame) -> DataFrame:
    """Flat events of both exports from one scan of each.

    exported marks the rows of `final`, and current those left once every re-exported date is
    replaced. row names the table row by a digest of all its columns, which is all that
    finding repeated rows has to shuffle of them.
    """
    row = F.sha2(F.to_json(F.struct(*final.columns), {"ignoreNullFields": "false"}), 256)
    replaced = F.broadcast(restated_dates(restated).withColumn("replaced", F.lit(True)))  # one row for each date
    old = final.withColumns({"row": row, "exported": F.lit(True)}).join(replaced, "event_date", "left")
    old = old.withColumn("current", F.col("replaced").isNull())
    new = restated.select(*final.columns).withColumns({"row": row, "exported": F.lit(False), "current": F.lit(True)})
    extra = ("row", "exported", "current")
    return flatten_events(old, extra).unionByName(flatten_events(new, extra)).select(*EVENT, *extra)


def _orders_once(ev: DataFrame) -> DataFrame:
    """Events with only the earliest purchase of each order, which carries the order's revenue."""
    ordered = is_purchase() & has_usable_id()
    order = ["transaction_id", "user_pseudo_id"]
    earliest = F.min(F.struct("event_timestamp", F.col("session_id").isNull().alias("lost"), "session_id", "event_dt", "event_name", "ga_session_id"))
    orders = ev.where(ordered).groupBy(*order).agg(earliest.alias("event"), F.max("purchase_revenue").alias("purchase_revenue"))
    return ev.where(~ordered).unionByName(orders.select(*order, "purchase_revenue", "event.*").select(*EVENT))


def _sessions_found(ev: DataFrame) -> DataFrame:
    """Events whose purchases without a session have that of the user's last event before them."""
    lost, at = is_purchase() & F.col("session_id").isNull(), ["user_pseudo_id", "event_timestamp"]
    found = purchase_session_match(ev).where("matched_session_id is not null").select(*at, "matched_session_id").distinct()
    matched = ev.where(lost).join(found, at, "left").withColumn("session_id", F.col("matched_session_id"))
    return ev.where(~lost).unionByName(matched.select(*EVENT))


def _session_months(ev: DataFrame) -> DataFrame:
    return event_touches(ev).groupBy(month_start("event_dt").alias("month"), "user_pseudo_id", "session_id").agg(
        F.count("*").alias("events"), F.max(TOUCH_PURCHASE).alias("purchase"), F.sum(TOUCH_REVENUE).alias("revenue"))


def _without_dominant_users(sessions: DataFrame) -> DataFrame:
    total = sessions.groupBy("month").agg(F.sum("events").alias("total"))
    users = sessions.groupBy("month", "user_pseudo_id").agg(F.sum("events").alias("events"))
    dominant = users.join(F.broadcast(total), "month").where(F.col("events") * DOMINANT >= F.col("total"))
    return sessions.join(F.broadcast(dominant.select("month", "user_pseudo_id")), ["month", "user_pseudo_id"], "left_anti")


def corrected_monthly_kpis(final: DataFrame, restated: DataFrame) -> DataFrame:
    """One row per month and correction that left events, in the order of CORRECTIONS.

    `final` are the nested events of the daily shards and `restated` those of re-exported dates.
    Repeated rows are equal in every column. Purchases without a usable transaction id stay as
    they are, and so do purchases for which no session is found. Events without a user are
    never taken for those of one dominant user.
    """
    both = _both_exports(final, restated).checkpoint()
    once = both.where("current").select(*EVENT, "row").distinct().select(*EVENT).checkpoint()
    orders = _orders_once(once)
    found = _session_months(_sessions_found(orders)).checkpoint()
    steps = [*map(_session_months, (both.where("exported"), both.where("current"), once, orders)), found, _without_dominant_users(found)]
    named = [step.select(F.lit(i).alias("correction_order"), F.lit(name).alias("correction"), "*") for i, (name, step) in enumerate(zip(CORRECTIONS, steps))]
    kpis = reduce(DataFrame.unionByName, named).groupBy("month", "correction_order", "correction").agg(
        F.sum("events").alias("events"),
        F.count("session_id").alias("sessions"),
        F.count_if(F.col("purchase") & F.col("session_id").isNotNull()).alias("purchase_sessions"),
        F.sum("revenue").alias("revenue"),
    )
    return kpis.select("*", ratio_or_null("purchase_sessions", "sessions").alias("session_cvr"), ratio_or_null("revenue", "purchase_sessions").alias("aov"))


# Reference SQL (DuckDB): every correction as a table of events of its own.
CORRECTED_MONTHLY_KPIS_SQL = f"""
WITH refreshed AS (
  SELECT * FROM web_events WHERE event_date NOT IN (SELECT event_date FROM web_events_restated) UNION ALL SELECT * FROM web_events_restated
), single AS (SELECT DISTINCT * FROM refreshed)
, e0 AS ({FLAT_EVENTS_SQL})
, e1 AS ({FLAT_EVENTS_SQL.replace("FROM web_events", "FROM refreshed")})
, e2 AS ({FLAT_EVENTS_SQL.replace("FROM web_events", "FROM single")})
, o AS (SELECT *, COALESCE(event_name = 'purchase' AND transaction_id <> '(not set)', FALSE) AS ordered FROM e2)
, r AS (
  SELECT *, MAX(purchase_revenue) OVER (PARTITION BY ordered, transaction_id, user_pseudo_id) AS best,
    ROW_NUMBER() OVER (PARTITION BY ordered, transaction_id, user_pseudo_id ORDER BY event_timestamp, session_id NULLS LAST, event_dt) AS place
  FROM o
)
, e3 AS (SELECT * EXCLUDE (ordered, best, place) REPLACE (CASE WHEN ordered THEN best ELSE purchase_revenue END AS purchase_revenue) FROM r WHERE place = 1 OR NOT ordered)
, p AS (SELECT DISTINCT user_pseudo_id, event_timestamp FROM e3 WHERE event_name = 'purchase' AND session_id IS NULL)
, m AS (
  SELECT p.user_pseudo_id, p.event_timestamp, arg_max(e.session_id, e.event_timestamp::HUGEINT * 100000000000 + e.ga_session_id) AS found
  FROM p JOIN e3 e ON e.user_pseudo_id = p.user_pseudo_id AND e.session_id IS NOT NULL AND e.event_timestamp <= p.event_timestamp GROUP BY 1, 2
)
, e4 AS (
  SELECT e3.* REPLACE (CASE WHEN event_name = 'purchase' THEN COALESCE(session_id, found) ELSE session_id END AS session_id)
  FROM e3 LEFT JOIN m USING (user_pseudo_id, event_timestamp)
)
, n AS (
  SELECT *, COUNT(*) OVER (PARTITION BY date_trunc('month', event_dt), user_pseudo_id) AS own, COUNT(*) OVER (PARTITION BY date_trunc('month', event_dt)) AS every FROM e4
)
, e5 AS (SELECT * EXCLUDE (own, every) FROM n WHERE user_pseudo_id IS NULL OR own < 0.05 * every)
, steps AS (
  SELECT 0 AS correction_order, 'none' AS correction, * FROM e0 UNION ALL SELECT 1, 're-exports', * FROM e1 UNION ALL SELECT 2, 'repeated rows', * FROM e2
  UNION ALL SELECT 3, 'repeated purchases', * FROM e3 UNION ALL SELECT 4, 'missing sessions', * FROM e4 UNION ALL SELECT 5, 'dominant users', * FROM e5
)
, k AS (
  SELECT CAST(date_trunc('month', event_dt) AS DATE) AS month, correction_order, correction, COUNT(*) AS events, COUNT(DISTINCT session_id) AS sessions,
    COUNT(DISTINCT session_id) FILTER (WHERE event_name = 'purchase') AS purchase_sessions,
    SUM(CASE WHEN event_name = 'purchase' THEN purchase_revenue ELSE 0 END) AS revenue
  FROM steps GROUP BY 1, 2, 3
)
SELECT *, purchase_sessions / NULLIF(sessions, 0) AS session_cvr, revenue / NULLIF(purchase_sessions, 0) AS aov FROM k
"""

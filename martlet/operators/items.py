"""Item-category drill-down over the products carried by each event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.columns import event_param, month_start, relative_change, session_key
from martlet.operators.flatten import parse_event_date
from martlet.operators.segments import _date

CHANGE_MEASURES = ["item_views", "cart_adds", "purchase_sessions", "item_revenue"]


def item_category_kpis(raw: DataFrame) -> DataFrame:
    """Monthly item views, cart adds, purchase sessions, quantity and revenue per category.

    Each product entry is paired with its event; categories are exact text, NULL its
    own group. Scan with ITEM_READ_SCHEMA to read no more than is used here.
    """
    ga = event_param("event_params", "ga_session_id", "int_value")
    entries = raw.select(
        month_start(parse_event_date("event_date")).alias("month"),
        F.col("event_name"),
        session_key("user_pseudo_id", ga).alias("session_id"),
        F.explode("items").alias("item"),
    )
    purchase = F.coalesce(F.col("event_name") == "purchase", F.lit(False))
    return entries.groupBy("month", F.col("item.item_category").alias("item_category")).agg(
        F.count_if(F.col("event_name") == "view_item").alias("item_views"),
        F.count_if(F.col("event_name") == "add_to_cart").alias("cart_adds"),
        F.count_distinct(F.when(purchase, F.col("session_id"))).alias("purchase_sessions"),
        F.coalesce(F.sum(F.when(purchase, F.col("item.quantity"))), F.lit(0)).cast("long").alias("purchased_quantity"),
        F.coalesce(F.sum(F.when(purchase, F.col("item.item_revenue"))), F.lit(0.0)).alias("item_revenue"),
    )


def item_category_change(categories: DataFrame, month) -> DataFrame:
    """Each item category's measures in `month` and the month before, with changes.

    Reads item_category_kpis rows. One row per category with rows in either month; a
    measure a category lacks in a month counts as 0. `<measure>_change` is relative
    (NULL when the previous value is 0) and `item_revenue_delta` is the revenue
    difference, for ranking categories by what they gained or lost. The two months
    are pivoted with conditional sums over the per-category rows, so no join.
    """
    cur = _date(month)
    prev = F.add_months(cur, -1)
    rows = categories.where(F.col("month").isin(cur, prev))
    is_cur = F.col("month") == cur

    def total(measure: str, current: bool):
        picked = F.when(is_cur if current else ~is_cur, F.col(measure))
        return F.coalesce(F.sum(picked), F.lit(0)).alias(f"{'current' if current else 'previous'}_{measure}")

    sums = rows.groupBy("item_category").agg(*[total(m, c) for m in CHANGE_MEASURES for c in (True, False)])
    cols = []
    for m in CHANGE_MEASURES:
        kind = "double" if m == "item_revenue" else "long"
        cols += [
            F.col(f"current_{m}").cast(kind).alias(f"current_{m}"),
            F.col(f"previous_{m}").cast(kind).alias(f"previous_{m}"),
            relative_change(f"current_{m}", f"previous_{m}").alias(f"{m}_change"),
        ]
    delta = (F.col("current_item_revenue") - F.col("previous_item_revenue")).cast("double")
    return sums.select("item_category", *cols, delta.alias("item_revenue_delta"))


# Reference SQL (DuckDB): product entries paired with their events, per month and category.
ITEM_CATEGORY_KPIS_SQL = f"""
WITH e AS (
  SELECT CAST(date_trunc('month', CAST(strptime(event_date, '%Y%m%d') AS DATE)) AS DATE) AS month, event_name,
    user_pseudo_id || '-' || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR)
      AS session_id,
    UNNEST(items) AS item
  FROM web_events WHERE event_date BETWEEN '20201101' AND '20210131'
)
SELECT month, item.item_category AS item_category,
  COUNT(*) FILTER (WHERE event_name = 'view_item') AS item_views,
  COUNT(*) FILTER (WHERE event_name = 'add_to_cart') AS cart_adds,
  COUNT(DISTINCT CASE WHEN event_name = 'purchase' THEN session_id END) AS purchase_sessions,
  COALESCE(SUM(CASE WHEN event_name = 'purchase' THEN item.quantity END), 0) AS purchased_quantity,
  COALESCE(SUM(CASE WHEN event_name = 'purchase' THEN item.item_revenue END), 0) AS item_revenue
FROM e GROUP BY 1, 2
"""


# Reference SQL (DuckDB): January 2021 against December 2020 per item category.
ITEM_CATEGORY_CHANGE_SQL = f"""
WITH k AS ({ITEM_CATEGORY_KPIS_SQL}),
s AS (
  SELECT item_category,
    COALESCE(SUM(item_views) FILTER (WHERE month = DATE '2021-01-01'), 0) AS cv,
    COALESCE(SUM(item_views) FILTER (WHERE month = DATE '2020-12-01'), 0) AS pv,
    COALESCE(SUM(cart_adds) FILTER (WHERE month = DATE '2021-01-01'), 0) AS cc,
    COALESCE(SUM(cart_adds) FILTER (WHERE month = DATE '2020-12-01'), 0) AS pc,
    COALESCE(SUM(purchase_sessions) FILTER (WHERE month = DATE '2021-01-01'), 0) AS cp,
    COALESCE(SUM(purchase_sessions) FILTER (WHERE month = DATE '2020-12-01'), 0) AS pp,
    COALESCE(SUM(item_revenue) FILTER (WHERE month = DATE '2021-01-01'), 0) AS cr,
    COALESCE(SUM(item_revenue) FILTER (WHERE month = DATE '2020-12-01'), 0) AS pr
  FROM k WHERE month IN (DATE '2021-01-01', DATE '2020-12-01') GROUP BY 1
)
SELECT item_category,
  cv::BIGINT AS current_item_views, pv::BIGINT AS previous_item_views, (cv - pv)::DOUBLE / NULLIF(pv, 0) AS item_views_change,
  cc::BIGINT AS current_cart_adds, pc::BIGINT AS previous_cart_adds, (cc - pc)::DOUBLE / NULLIF(pc, 0) AS cart_adds_change,
  cp::BIGINT AS current_purchase_sessions, pp::BIGINT AS previous_purchase_sessions,
  (cp - pp)::DOUBLE / NULLIF(pp, 0) AS purchase_sessions_change,
  cr::DOUBLE AS current_item_revenue, pr::DOUBLE AS previous_item_revenue,
  (cr - pr)::DOUBLE / NULLIF(pr, 0) AS item_revenue_change,
  (cr - pr)::DOUBLE AS item_revenue_delta
FROM s
"""

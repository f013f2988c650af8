"""Flat events: one row per nested event with the fields every mart reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.columns import NOT_SET, event_param, session_key


def parse_event_date(col="event_date"):
    """yyyyMMdd text to a date; text that is not a valid date fails the job.

    The check does not depend on the session's ANSI setting.
    """
    raw = F.col(col) if isinstance(col, str) else col
    parsed = F.try_to_date(raw, "yyyyMMdd")
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit("invalid event_date: "), raw))).otherwise(
        parsed
    )


def flatten_events(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Project nested events to flat rows; repeated rows stay repeated.

    source and medium default to '(not set)' but keep their text exactly; the session
    key is the user id and the integer `ga_session_id` parameter (a value held only
    as text does not count). `extra` columns of `raw` are carried along unchanged.
    """
    ga = event_param("event_params", "ga_session_id", "int_value")
    return raw.select(
        parse_event_date("event_date").alias("event_dt"),
        F.col("event_timestamp"),
        F.col("user_pseudo_id"),
        F.col("event_name"),
        F.col("device.category").alias("device_category"),
        F.coalesce(F.col("traffic_source.source"), F.lit(NOT_SET)).alias("source"),
        F.coalesce(F.col("traffic_source.medium"), F.lit(NOT_SET)).alias("medium"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
        ga.alias("ga_session_id"),
        session_key("user_pseudo_id", ga).alias("session_id"),
        *extra,
    )


# Reference SQL (DuckDB) for the flat projection over the `web_events` view.
FLAT_EVENTS_SQL = """
SELECT
  CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_dt,
  event_timestamp,
  user_pseudo_id,
  event_name,
  device.category AS device_category,
  COALESCE(traffic_source.source, '(not set)') AS source,
  COALESCE(traffic_source.medium, '(not set)') AS medium,
  ecommerce.transaction_id AS transaction_id,
  ecommerce.purchase_revenue AS purchase_revenue,
  list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
  user_pseudo_id || '-' || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR)
    AS session_id
FROM web_events
WHERE event_date BETWEEN '20201101' AND '20210131'
"""


def with_flat(body: str) -> str:
    """Prefix a DuckDB query with the `flat` CTE of flat events."""
    return f"WITH flat AS ({FLAT_EVENTS_SQL})\n{body}"

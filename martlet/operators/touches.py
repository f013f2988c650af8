"""Session touches: the partial aggregates every session mart is combined from.

A touch is one (date, user, session, device, source, medium) group of flat events,
carrying the earliest event timestamp, a purchase flag, purchase revenue and one
flag per funnel event. Every mart measure combines these with max, min or sum, so
a mart built from touches equals one built from the events themselves.

A flat event is a one-event touch: `event_touches` adds the touch columns as a
projection, so a mart computed straight from events keeps its single aggregation
plan. `session_touches` groups events into touches, typically ten to a hundred
times fewer rows than events; a mart build stages that table once and derives all
of its marts from it instead of from every event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PURCHASE = "purchase"
# Funnel flag column and the event name that sets it.
FLAG_EVENTS = {
    "has_session_start": "session_start",
    "has_view_item": "view_item",
    "has_add_to_cart": "add_to_cart",
    "has_begin_checkout": "begin_checkout",
    "has_purchase": "purchase",
}
TOUCH_KEYS = ["event_dt", "user_pseudo_id", "session_id", "device_category", "source", "medium"]
FIRST_TS = "touch_first_ts"
TOUCH_PURCHASE = "touch_purchase"
TOUCH_REVENUE = "touch_revenue"


def is_purchase(name="event_name") -> Column:
    """True for events named exactly 'purchase', False otherwise (NULL names included)."""
    c = F.col(name) if isinstance(name, str) else name
    return F.coalesce(c == F.lit(PURCHASE), F.lit(False))


def purchase_revenue_term() -> Column:
    """Revenue an event adds: its purchase revenue on purchases, 0 on other events.

    A purchase with NULL revenue adds nothing, so a sum is NULL only when every row
    is such a purchase.
    """
    return F.when(is_purchase(), F.col("purchase_revenue")).otherwise(F.lit(0.0))


def is_touches(df: DataFrame) -> bool:
    return TOUCH_PURCHASE in df.columns


def event_touches(ev: DataFrame) -> DataFrame:
    """Flat events with the touch columns added (each event its own touch).

    Touches pass through unchanged, so mart operators accept either.
    """
    if is_touches(ev):
        return ev
    return ev.select(
        "*",
        F.col("event_timestamp").alias(FIRST_TS),
        is_purchase().alias(TOUCH_PURCHASE),
        purchase_revenue_term().alias(TOUCH_REVENUE),
        *[F.coalesce(F.col("event_name") == F.lit(e), F.lit(False)).alias(f) for f, e in FLAG_EVENTS.items()],
    )


#: Stands for a NULL timestamp in minima, so that they stay hash aggregates of plain longs.
BEFORE_ALL = -(2**63)


def session_touches(ev: DataFrame, *extra: Column) -> DataFrame:
    """One row per (date, user, session, device, source, medium) of flat events.

    `extra` aggregates of flat events are carried along.

    The earliest timestamp is taken with NULL first, as when events are ordered
    directly. Rows without a user or session stay, grouped by their NULL keys, so
    their revenue still reaches the KPI marts.
    """
    t = event_touches(ev)
    return t.groupBy(*TOUCH_KEYS).agg(
        F.nullif(F.min(F.coalesce(FIRST_TS, F.lit(BEFORE_ALL))), F.lit(BEFORE_ALL)).alias(FIRST_TS),
        F.max(TOUCH_PURCHASE).alias(TOUCH_PURCHASE),
        F.sum(TOUCH_REVENUE).alias(TOUCH_REVENUE),
        *[F.max(f).alias(f) for f in FLAG_EVENTS],
        *extra,
    )

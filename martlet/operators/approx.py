"""Approximate distinct counts from HyperLogLog sketches.

A sketch of a group has a fixed size, whatever the data volume or key skew, and sketches can
be merged: the sketch of a month is that of its days together. So a table with one row of
sketches for each date answers any date range without another look at the events. With 2^14
registers the standard error is 0.8 %, so 5 % is over six standard errors away; groups of up
to some hundred ids are counted almost exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.columns import channel_group, month_start
from martlet.operators.touches import is_purchase

REGISTERS_LOG2 = 14
MEASURES = ["sessions", "users", "purchasers", "purchase_sessions"]


def _estimate(sketch: Column, name: str) -> Column:
    """The count of a sketch; a group without ids has no sketch and counts 0."""
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias(f"approx_{name}")


def _sketches(rows: DataFrame, *keys: str | Column, measures: list[str] = MEASURES) -> DataFrame:
    """One row for each group of flat events with a sketch of each measure's distinct ids."""
    bought = is_purchase()
    ids = {
        "sessions": F.col("session_id"),
        "users": F.col("user_pseudo_id"),
        "purchasers": F.when(bought, F.col("user_pseudo_id")),
        "purchase_sessions": F.when(bought, F.col("session_id")),
    }
    return rows.groupBy(*keys).agg(*[F.hll_sketch_agg(ids[m], F.lit(REGISTERS_LOG2)).alias(m) for m in measures])


def daily_sketches(ev: DataFrame) -> DataFrame:
    """Per date, mergeable sketches of its sessions, users, purchasers and purchase sessions."""
    return _sketches(ev, F.col("event_dt").alias("date"))


def approx_daily_distincts(ev: DataFrame) -> DataFrame:
    """Estimated daily sessions, users, purchasers and purchase sessions."""
    return daily_sketches(ev).select("date", *[_estimate(F.col(m), m) for m in MEASURES])


def date_range_distincts(sketches: DataFrame) -> DataFrame:
    """Estimated distinct counts of every range between two dates of `sketches`.

    `sketches` has one row for each date (see daily_sketches). For each first date, the
    sketches of the dates from it on are merged one after the other, so each range costs one
    merge. Nothing here grows with the events, only with the number of ranges.
    """
    dates = sketches.agg(F.collect_list("date")).scalar()
    starts = sketches.withColumn("_dates", dates).select(F.explode(F.filter("_dates", lambda start: start <= F.col("date"))).alias("start_date"), *sketches.columns)
    so_far = Window.partitionBy("start_date").orderBy("date")
    return starts.select("start_date", F.col("date").alias("end_date"), *[_estimate(F.hll_union_agg(m).over(so_far), m) for m in MEASURES])


def approx_monthly_distincts(ev: DataFrame) -> DataFrame:
    """Estimated monthly sessions and users over the whole month of events."""
    found = _sketches(ev, month_start("event_dt").alias("month"), measures=MEASURES[:2])
    return found.select("month", *[_estimate(F.col(m), m) for m in MEASURES[:2]])


def approx_segment_sessions(ev: DataFrame) -> DataFrame:
    """Estimated monthly sessions and users per channel group and device."""
    keys = [month_start("event_dt").alias("month"), channel_group().alias("channel_group"), F.col("device_category")]
    found = _sketches(ev, *keys, measures=MEASURES[:2])
    return found.select("month", "channel_group", "device_category", *[_estimate(F.col(m), m) for m in MEASURES[:2]])

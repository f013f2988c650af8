"""Upkeep of the segment mart as dates arrive or are re-exported.

Whether a user counts as New on a date depends on all other dates, so the mart can't be
mended from the new events alone. Three tables are kept side by side:

- `user_days`: what each user did per date, device, source and medium; partitioned by date;
- `first_dates`: the first date of each user;
- `mart`: the segment mart itself; partitioned by date.

An update replaces the user days of the incoming dates, finds the users whose first date
moved, and recomputes the mart of the incoming dates and of the dates that those users'
labels changed on. Events are read for incoming dates only. `first_dates` is written last:
an update that stopped before it is simply done again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.kpis import session_grain, user_grain
from martlet.operators.segments import segment_totals
from martlet.sources.tables import current_records, read_table, replace_partitions, write_table

KEYS = ["date", "device_category", "source", "medium"]


def user_days(ev: DataFrame) -> DataFrame:
    """One row per (date, device, source, medium, user) of flat events."""
    return user_grain(session_grain(ev.withColumnRenamed("event_dt", "date"), KEYS), KEYS)


def first_dates(days: DataFrame) -> DataFrame:
    """The first date of each user."""
    return days.where("user_pseudo_id is not null").groupBy("user_pseudo_id").agg(F.min("date").alias("date"))


def _mart(days: DataFrame, firsts: DataFrame) -> DataFrame:
    """Segment mart of some dates. A user has few rows a date, so the join has no hot key."""
    new = firsts.withColumn("user_type", F.lit("New"))
    labelled = days.join(new, ["user_pseudo_id", "date"], "left").withColumn("user_type", F.coalesce("user_type", F.lit("Returning")))
    return segment_totals(labelled, KEYS)


def build_segment_store(ev: DataFrame, root: str) -> None:
    """Write the three tables anew from all flat events."""
    spark = ev.sparkSession
    days = user_days(ev)
    write_table(days, f"{root}/user_days", "date")
    stored = read_table(spark, f"{root}/user_days", days.schema)
    firsts = first_dates(stored)
    write_table(_mart(stored, firsts), f"{root}/mart", "date")
    write_table(firsts, f"{root}/first_dates")


def has_segment_store(spark: SparkSession, root: str) -> bool:
    return bool(current_records(spark, f"{root}/first_dates"))


def read_segment_mart(spark: SparkSession, root: str) -> DataFrame:
    mart = read_table(spark, f"{root}/mart")
    return mart.select("date", *[c for c in mart.columns if c != "date"])


def applied_build(spark: SparkSession, root: str) -> str | None:
    """Name of the last update that was finished."""
    return current_records(spark, f"{root}/first_dates")[-1]["build"]


def update_segment_store(ev: DataFrame, dates: Iterable, root: str, build: str | None = None) -> None:
    """Let the flat events `ev` take the place of all stored events of `dates`.

    `ev` holds events of these dates only; a date it has no event of is removed. The dates,
    and those whose labels change, are listed on the driver: there is one for each calendar
    day at most.
    """
    spark = ev.sparkSession
    incoming, dates = user_days(ev), sorted(set(dates))
    replace_partitions(incoming, f"{root}/user_days", "date", build, dates)
    days = read_table(spark, f"{root}/user_days", incoming.schema)

    known = read_table(spark, f"{root}/first_dates")
    in_dates = F.col("date").isin(dates)
    # A user whose first date came in anew may have lost it, and all other dates count again.
    unsure = known.where(in_dates).select("user_pseudo_id")
    candidates = known.where(~in_dates).unionByName(first_dates(days.where(in_dates))).unionByName(first_dates(days.join(unsure, "user_pseudo_id", "left_semi")))
    firsts = first_dates(candidates).checkpoint()

    before, after = known.withColumnRenamed("date", "before"), firsts.withColumnRenamed("date", "after")
    moved = before.join(after, "user_pseudo_id", "full").where("not before <=> after")
    relabelled = moved.select(F.explode(F.array("before", "after")).alias("date")).where("date is not null").distinct()
    changed = sorted({*dates, *(row["date"] for row in relabelled.collect())})
    replace_partitions(_mart(days.where(F.col("date").isin(changed)), firsts), f"{root}/mart", "date", build, changed)
    write_table(firsts, f"{root}/first_dates", build=build)

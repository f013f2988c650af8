"""Reading the nested event export and combining its shard variants.

The export is one table of daily shards keyed by the `event_date` text column. A
store laid out as ``event_date=yyyyMMdd`` folders gets partition pruning from the
range filter; a flat Parquet file gets row-group skipping from the pushed filter.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.schemas import EVENT_SCHEMA, FLAT_READ_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` in a folder of tables: `<name>.parquet` or `<name>`."""
    base = data_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base and not base.startswith("file:"):
        return candidate
    local = candidate[len("file:") :] if candidate.startswith("file:") else candidate
    return candidate if os.path.exists(local) else f"{base}/{name}"


def scan_events(
    spark: SparkSession,
    path: str,
    start: str | None = None,
    end: str | None = None,
    schema: T.StructType = EVENT_SCHEMA,
) -> DataFrame:
    """Rows of the daily shards whose `event_date` lies in [start, end] (yyyyMMdd text).

    The schema is declared, never inferred; `None` leaves that side of the range open.
    """
    df = spark.read.schema(schema).parquet(path)
    if start is not None:
        df = df.where(F.col("event_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("event_date") <= F.lit(end))
    return df.select(*schema.fieldNames())


def scan_flat_source(spark: SparkSession, path: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Shard scan with only the leaves `flatten_events` reads (see FLAT_READ_SCHEMA)."""
    return scan_events(spark, path, start, end, schema=FLAT_READ_SCHEMA)


def restated_dates(restated: DataFrame) -> DataFrame:
    """Distinct shard dates of a re-export: one row per date, so bounded by the calendar."""
    return restated.select("event_date").distinct()


def refresh_events(events: DataFrame, restated: DataFrame) -> DataFrame:
    """Events with every re-exported date replaced as a whole by its re-export.

    Dates are matched, not rows: all old rows of a re-exported date go, all of its new
    rows (late arrivals and corrected values included) come in, other dates pass
    through untouched. The date list is one row per calendar day (a few hundred for a
    year of shards), so it is broadcast: the events stream past it with no shuffle,
    rather than being hash-partitioned on a key with one value per day.
    """
    kept = events.join(F.broadcast(restated_dates(restated)), "event_date", "left_anti")
    return kept.unionByName(restated.select(*events.columns))


def merge_intraday(daily: DataFrame, intraday: DataFrame) -> DataFrame:
    """Final daily rows plus provisional intraday rows of dates the daily export lacks.

    A date the daily export has is final there, so its intraday rows are left out.
    Only the intraday dates are looked up in the daily export, so a store partitioned by
    date prunes the rest; both date lists have one row per calendar day and are broadcast.
    """
    final = daily.withColumn("provisional", F.lit(False))
    own = F.broadcast(restated_dates(intraday))
    covered = restated_dates(daily.join(own, "event_date", "left_semi"))
    fresh = intraday.join(F.broadcast(covered), "event_date", "left_anti")
    return final.unionByName(fresh.select(*daily.columns).withColumn("provisional", F.lit(True)))


def _dates(rows: DataFrame) -> set[str]:
    return {row[0] for row in restated_dates(rows).collect()}


def dates_without_shards(final: DataFrame, provisional: DataFrame) -> set[str]:
    """Dates (yyyyMMdd) of provisional rows that `final` lacks; only these dates are looked up in it."""
    dates = _dates(provisional)
    return dates - _dates(final.where(F.col("event_date").isin(sorted(dates))))


def with_superseding_events(final: DataFrame, restated: DataFrame, provisional: DataFrame) -> DataFrame:
    """Final rows with every re-exported date replaced, plus provisional rows of dates in neither.

    The dates are looked up first, so each source's events are read once, past a short list.
    """
    incoming, dates = superseding_events(final, restated, (), provisional)
    return final.where(~F.col("event_date").isin(dates)).unionByName(incoming.select(*final.columns))


def superseding_events(
    final: DataFrame, restated: DataFrame, replaced: Iterable[str], provisional: DataFrame | None = None
) -> tuple[DataFrame, list[str]]:
    """The events that a store built from `final` needs to be up to date, and their dates.

    Those are all events of re-exported dates; of provisional dates that `final` lacks; and,
    from `final`, of dates in `replaced` (dates the store took from earlier re-exports or
    provisional rows) that neither of the two has any more. A date can be without events: it
    must leave the store. Dates are yyyyMMdd text, and there is one for each calendar day at most.
    """
    within = lambda rows, wanted: rows.where(F.col("event_date").isin(sorted(wanted)))
    incoming, taken = restated, _dates(restated)
    if provisional is not None:
        fresh = dates_without_shards(final, provisional) - taken
        incoming, taken = incoming.unionByName(within(provisional, fresh)), taken | fresh
    returned = set(replaced) - taken
    if returned:
        incoming = incoming.unionByName(within(final, returned))
    return incoming, sorted(taken | returned)


def source_state(spark: SparkSession, path: str) -> str:
    """What the files at `path` are now: their number, names, sizes and change times.

    Only file listings are read. The text differs once a file is added, removed or
    replaced, so work that was kept for an earlier state isn't taken for current.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return "-".join(str(v) for v in files.agg(F.count("*"), F.sum(each)).first())

"""Builders for small nested event tables used by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from martlet.schemas import EVENT_SCHEMA


def event(
    date: str,
    user: str | None,
    session: int | None,
    name: str,
    device: str | None = "desktop",
    source: str | None = "google",
    medium: str | None = "organic",
    transaction: str | None = None,
    revenue: float | None = None,
    ts: int | None = None,
    params: list | None = None,
    items: list | None = None,
) -> tuple:
    """One nested event row in the export's shape; `date` is yyyy-MM-dd."""
    day = dt.date.fromisoformat(date)
    if ts is None:
        ts = int(dt.datetime(day.year, day.month, day.day, 12, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    if params is None:
        params = [("page_title", (None, None, None, None))]
        if session is not None:
            params.append(("ga_session_id", (None, session, None, None)))
    ecommerce = None
    if name == "purchase" or transaction is not None or revenue is not None:
        ecommerce = (None, revenue, None, None, None, transaction)
    traffic = None if source is None and medium is None else ("camp", medium, source)
    return (
        day.strftime("%Y%m%d"),
        ts,
        name,
        params,
        1,
        user,
        ts,
        None if device is None else (device, "os", "browser"),
        traffic,
        ecommerce,
        items or [],
        "WEB",
        "1",
    )


def events_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def write_events(spark: SparkSession, rows: list[tuple], path: str) -> str:
    events_df(spark, rows).coalesce(1).write.parquet(path)
    return path

"""Building, resuming and upserting the six marts as versioned tables.

A build scans the shards of its date range once, groups the events into session
touches and stages those as Parquet in the shared checkpoint folder (cutting the
lineage, so a lost executor re-reads the stage instead of re-scanning the nested
export), then writes each mart from the stage as a new committed version. The
current-month scorecard reads the monthly mart just written. Every build is recorded with its parameters, so a stopped build can be finished:
marts the stopped run committed stay, the others are built again under the same
build id, and anything a stopped write left behind is never referenced.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor, wait
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.operators.flatten import flatten_events
from martlet.operators.funnels import daily_funnel_mart, monthly_funnel_mart
from martlet.operators.kpis import daily_kpi_mart, monthly_kpi_mart
from martlet.operators.quality import validate_marts_consistency
from martlet.operators.scorecards import current_month_kpi_mart
from martlet.operators.segments import daily_segment_mart
from martlet.operators.touches import session_touches
from martlet.schemas import DAILY_KPI_SCHEMA, EVENT_SCHEMA, MONTHLY_KPI_SCHEMA
from martlet.sources.tables import (
    current_records,
    new_version_id,
    read_table,
    replace_partitions,
    table_rows,
    write_table,
)

MARTS = [
    "daily_kpi_mart",
    "daily_funnel_mart",
    "daily_segment_mart",
    "monthly_kpi_mart",
    "monthly_funnel_mart",
    "current_month_kpi_mart",
]
EVENT_MART_BUILDERS = {
    "daily_kpi_mart": daily_kpi_mart,
    "daily_funnel_mart": daily_funnel_mart,
    "daily_segment_mart": daily_segment_mart,
    "monthly_kpi_mart": monthly_kpi_mart,
    "monthly_funnel_mart": monthly_funnel_mart,
}
# The daily KPI mart is partitioned by date so re-exported dates can be upserted alone.
PARTITION_COLUMNS = {"daily_kpi_mart": "date"}
BUILD_LOG = "_builds"
BUILD_LOG_SCHEMA = T.StructType(
    [T.StructField("build", T.StringType()), T.StructField("params", T.StringType())]
)
SUMMARY_SCHEMA = "mart string, row_count bigint"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`)."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a folder on shared storage")
    return folder.rstrip("/")


def stage_session_touches(ev: DataFrame, stage_root: str | None = None, extra: Iterable[Column] = ()) -> DataFrame:
    """Group flat events into session touches, write them as Parquet in a fresh shared
    folder and read them back.

    Every event mart is combined from touches (see `martlet.operators.touches`), and
    touches are far fewer than events, so the marts read a small staged table rather
    than the nested export. The written table cuts the lineage: a lost executor
    re-reads the stage instead of re-scanning the export. `extra` aggregates of flat events
    are staged along.
    """
    spark = ev.sparkSession
    root = stage_root or f"{shared_folder(spark)}/martlet-stage"
    folder = f"{root}/{new_version_id()}"
    staged = session_touches(ev, *extra)
    staged.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(staged.schema).parquet(folder)


def _record_build(spark: SparkSession, target: str, build: str, params: str) -> None:
    spark.createDataFrame([(build, params)], BUILD_LOG_SCHEMA).coalesce(1).write.mode("append").json(
        f"{target}/{BUILD_LOG}"
    )


def _builds(spark: SparkSession, target: str, params: str) -> list:
    try:
        log = spark.read.schema(BUILD_LOG_SCHEMA).json(f"{target}/{BUILD_LOG}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return log.where(log.params == params).orderBy("build").collect()


def _params(source_key: str, month, comparison) -> str:
    return json.dumps({"source": source_key, "month": str(month), "comparison": None if comparison is None else str(comparison)})


def _summary(spark: SparkSession, target: str) -> DataFrame:
    rows = [(name, table_rows(spark, f"{target}/{name}")) for name in MARTS]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def _build(
    spark: SparkSession,
    raw: DataFrame,
    target: str,
    month,
    comparison,
    build: str,
    names: list[str],
    stage_root: str | None,
) -> None:
    event_marts = [n for n in names if n in EVENT_MART_BUILDERS]
    if event_marts:
        ev = stage_session_touches(flatten_events(raw), stage_root)
        # The marts only read the stage and each commits on its own, so their write jobs
        # are submitted together and Spark runs them side by side. Every write is
        # waited for before the first failure is raised; marts that committed stay.
        with ThreadPoolExecutor(max_workers=len(event_marts)) as pool:
            writes = [
                pool.submit(
                    write_table, EVENT_MART_BUILDERS[name](ev), f"{target}/{name}", PARTITION_COLUMNS.get(name), build
                )
                for name in event_marts
            ]
            wait(writes)
        for done in writes:
            done.result()
    if "current_month_kpi_mart" in names:
        monthly = read_table(spark, f"{target}/monthly_kpi_mart", MONTHLY_KPI_SCHEMA)
        write_table(current_month_kpi_mart(monthly, month, comparison), f"{target}/current_month_kpi_mart", None, build)


def build_marts(
    raw: DataFrame,
    target: str,
    month,
    comparison=None,
    source_key: str = "events",
    stage_root: str | None = None,
) -> DataFrame:
    """Rebuild all six marts from `raw` (the range's shards) under `target`.

    Each mart becomes a new committed version that replaces the previous one as a
    whole. Returns one row per mart with the rows written.
    """
    spark = raw.sparkSession
    build = new_version_id()
    _record_build(spark, target, build, _params(source_key, month, comparison))
    _build(spark, raw, target, month, comparison, build, MARTS, stage_root)
    return _summary(spark, target)


def resume_mart_build(
    raw: DataFrame,
    target: str,
    month,
    comparison=None,
    source_key: str = "events",
    stage_root: str | None = None,
) -> DataFrame:
    """Finish the latest build with these parameters, or run one if there is none.

    A mart counts as done only when its current version was committed by that build;
    every other mart, missing or left partial, is built again and committed
    atomically, so no table keeps rows of the stopped attempt or holds them twice.
    """
    spark = raw.sparkSession
    params = _params(source_key, month, comparison)
    builds = _builds(spark, target, params)
    if not builds:
        return build_marts(raw, target, month, comparison, source_key, stage_root)
    build = builds[-1]["build"]
    todo = []
    for name in MARTS:
        records = current_records(spark, f"{target}/{name}")
        if not (len(records) == 1 and records[0]["build"] == build):
            todo.append(name)
    if "monthly_kpi_mart" in todo and "current_month_kpi_mart" not in todo:
        # The scorecard reads the monthly mart, so it follows a rebuilt one.
        todo.append("current_month_kpi_mart")
    _build(spark, raw, target, month, comparison, build, todo, stage_root)
    return _summary(spark, target)


def _mart_set(spark: SparkSession, target: str, name: str, mart_set: str) -> DataFrame:
    return spark.read.parquet(f"{target}/{name}").where(F.col("mart_set") == mart_set).drop("mart_set")


def published_marts(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The marts of the latest published set by name; none if nothing was published yet."""
    try:
        latest = spark.read.parquet(f"{target}/published").agg(F.max("mart_set")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {name: _mart_set(spark, target, name, latest) for name in MARTS}


def publish_marts(raw: DataFrame, target: str, month, comparison=None, stage_root: str | None = None) -> DataFrame:
    """Build all six marts from `raw`, check that they agree, and publish them as one set.

    Each mart is a Parquet table partitioned by mart_set. The table `published`, partitioned
    alike, gets its rows once every check has passed, and readers take the latest set found
    there (see published_marts); if a check fails, the job stops and the set published before
    stays. Returns those rows, one per published mart: its number of rows, first and last
    period, and the sum of its sessions.
    """
    spark = raw.sparkSession
    mart_set = new_version_id()

    def store(name: str, mart: DataFrame) -> DataFrame:
        mart.write.parquet(f"{target}/{name}/mart_set={mart_set}")
        return _mart_set(spark, target, name, mart_set)

    ev = stage_session_touches(flatten_events(raw), stage_root)
    with ThreadPoolExecutor(max_workers=len(EVENT_MART_BUILDERS)) as pool:  # Spark runs the writes side by side
        built = dict(zip(EVENT_MART_BUILDERS, pool.map(lambda name: store(name, EVENT_MART_BUILDERS[name](ev)), EVENT_MART_BUILDERS)))
    scorecard = current_month_kpi_mart(built["monthly_kpi_mart"], month, comparison)
    built["current_month_kpi_mart"] = store("current_month_kpi_mart", scorecard)
    checks = validate_marts_consistency(
        *(built[name] for name in ("daily_kpi_mart", "monthly_kpi_mart", "daily_funnel_mart", "monthly_funnel_mart", "daily_segment_mart"))
    )
    failed = [row["check"] for row in checks.where("not passed").collect()]  # one row per check
    if failed:
        raise RuntimeError(f"marts not published, these checks failed: {', '.join(sorted(failed))}")

    def summary(name: str, mart: DataFrame) -> DataFrame:
        period = next(c for c in ("date", "month", "current_month") if c in mart.columns)
        return mart.agg(
            F.lit(name).alias("mart"), F.count("*").alias("row_count"), F.min(period).alias("first_period"),
            F.max(period).alias("last_period"), F.coalesce(F.sum("sessions"), F.lit(0)).cast("long").alias("sessions"))

    rows = reduce(DataFrame.unionByName, (summary(name, mart) for name, mart in built.items()))
    rows.coalesce(1).write.parquet(f"{target}/published/mart_set={mart_set}")  # one file, so all rows appear at once
    return _mart_set(spark, target, "published", mart_set)


def upsert_daily_kpi_mart(restated_raw: DataFrame, mart_root: str, dates: Iterable = ()) -> DataFrame:
    """Replace the stored daily KPI rows of the re-exported dates; other dates stay.

    Running it again with the same re-export rewrites the same dates with the same
    rows, so the mart does not change. `dates` that have no events any more go.
    """
    spark = restated_raw.sparkSession
    rows = daily_kpi_mart(flatten_events(restated_raw))
    replace_partitions(rows, mart_root, "date", values=dates)
    return read_table(spark, mart_root, DAILY_KPI_SCHEMA)


def import_event_shards(raw: DataFrame, store_root: str) -> dict:
    """Write events as a shard store partitioned by `event_date` (a new full version)."""
    return write_table(raw.select(*EVENT_SCHEMA.fieldNames()), store_root, "event_date")


def refresh_event_shards(restated: DataFrame, store_root: str, dates: Iterable = ()) -> DataFrame:
    """Replace whole shards of the store by their re-exports; other dates are not rewritten.

    `dates` that have no events any more go.
    """
    replace_partitions(restated.select(*EVENT_SCHEMA.fieldNames()), store_root, "event_date", values=dates)
    return read_table(restated.sparkSession, store_root, EVENT_SCHEMA)

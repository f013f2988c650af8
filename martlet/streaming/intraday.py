"""Tables over the intraday event stream that stay up to date as events arrive.

Each stream is one grouped aggregate in update mode: Spark's state store holds the totals
of every session (or transaction id) and hands on those that a micro-batch changed. They
replace their older rows in a table partitioned by date, so a batch reads its own rows and
the dates it touched, and rewrites only those dates. Because the rows are totals, not
increments, a batch that Spark repeats after a crash leaves the same tables. No row is
dropped for being late: there is no watermark, so the state grows with the sessions seen.
Long-running streams should use the RocksDB state store, which keeps it on disk
(`spark.sql.streaming.stateStore.providerClass`).
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet import __version__
from martlet.operators.flatten import flatten_events
from martlet.operators.kpis import kpi_block, session_grain
from martlet.operators.touches import FLAG_EVENTS, event_touches, is_purchase
from martlet.schemas import DAILY_KPI_SCHEMA, EVENT_SCHEMA
from martlet.sources.tables import current_records, new_version_id, read_table, replace_partitions

#: Most new files that one micro-batch takes; more files make fewer, larger batches.
FILES_PER_BATCH = 64


def _local(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def _is_file(path: str) -> bool:
    return os.path.isfile(_local(path))


FILES_SEEN = "generation string, path string, length bigint, modificationTime timestamp"


def stream_root(spark: SparkSession, name: str, source: str) -> str:
    """A stream's own folder under the shared checkpoint folder, keyed by its source.

    New files continue the stream. Once a file that it has taken in was replaced or removed,
    its totals can't be mended, so the stream starts anew in another folder. The files seen are
    kept as a table beside these folders.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a folder on shared storage")
    base = f"{folder.rstrip('/')}/martlet-streams/{name}/{hashlib.sha1(f'{__version__}|{source}'.encode()).hexdigest()[:16]}"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source).select("path", "length", "modificationTime")
    seen = _stored(spark, f"{base}/files", FILES_SEEN)
    generation = seen.agg(F.max("generation")).first()[0]
    seen = seen.where(F.col("generation") == generation).drop("generation")
    if generation is None or not seen.join(files, files.columns, "left_anti").isEmpty():
        generation, seen = new_version_id(), seen.limit(0)
    fresh = files.join(seen, files.columns, "left_anti").select(F.lit(generation).alias("generation"), "*")
    fresh.write.mode("append").parquet(f"{base}/files")
    return f"{base}/{generation}"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows appended to the folder `path` so far; none if it doesn't exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_event_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The intraday export as a stream of nested events, in file and row order.

    `path` is a folder the export drops files into, or a single Parquet file (then its
    folder is watched for that file name only).
    """
    reader = spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if _is_file(path):
        folder, name = os.path.split(_local(path))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(totals: DataFrame, root: str, handler) -> None:
    """Process all that has arrived; `handler` gets the totals each batch changed."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()  # used more than once, computed once
        try:
            if not changed.isEmpty():
                handler(changed, batch_id)
        finally:
            changed.unpersist()

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint")
    writer.foreachBatch(handle).trigger(availableNow=True).start().awaitTermination()


def merge_by_date(changed: DataFrame, table: str, keys: list[str]) -> Column:
    """Put `changed` rows in place of the stored rows with equal `keys`; add those that are new.

    Only the dates in `changed` are read and written. Returns the condition that selects
    these dates, a list bounded by the calendar.
    """
    spark = changed.sparkSession
    touched = F.col("date").isin(*[row["date"] for row in changed.select("date").distinct().collect()])
    merged = changed
    if current_records(spark, table):
        new = changed.select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
        kept = read_table(spark, table, changed.schema).where(touched).join(new, same, "left_anti")
        merged = kept.unionByName(changed)
    replace_partitions(merged, table, "date")
    return touched


def _final(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    if not current_records(spark, table):
        return spark.createDataFrame([], schema)
    return read_table(spark, table, schema)


def streaming_daily_kpi(
    spark: SparkSession, source: str, root: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Keep a daily KPI table of the intraday stream up to date; returns its final rows."""
    root = root or stream_root(spark, "daily_kpi", source)
    sessions, result = f"{root}/sessions", f"{root}/daily_kpi"
    flat = flatten_events(read_event_stream(spark, source, files_per_batch)).withColumnRenamed("event_dt", "date")

    def handle(changed: DataFrame, batch_id: int) -> None:
        touched = merge_by_date(changed, sessions, ["date", "user_pseudo_id", "session_id"])
        replace_partitions(kpi_block(read_table(spark, sessions, changed.schema).where(touched), ["date"]), result, "date")

    _run(session_grain(flat, ["date"]), root, handle)
    return _final(spark, result, DAILY_KPI_SCHEMA)


SESSION_FLAGS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        *[T.StructField(name, T.StringType()) for name in ("session_id", "device_category", "source", "medium")],
        *[T.StructField(f, T.BooleanType()) for f in FLAG_EVENTS],
    ]
)


def streaming_session_funnel(
    spark: SparkSession, source: str, root: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Maintain session-day funnel flags over the intraday stream; returns the final rows."""
    root = root or stream_root(spark, "session_funnel", source)
    result = f"{root}/session_flags"
    touches = event_touches(flatten_events(read_event_stream(spark, source, files_per_batch)))
    with_device = F.when(F.col("device_category").isNotNull(), F.struct("event_timestamp", "device_category"))
    flags = touches.where(F.col("session_id").isNotNull()).groupBy(F.col("event_dt").alias("date"), "session_id").agg(
        F.min(F.struct("event_timestamp", "source", "medium")).alias("first_touch"),
        F.min(with_device).alias("first_device"),
        *[F.max(f).alias(f) for f in FLAG_EVENTS],
    )
    rows = flags.select(
        "date", "session_id", "first_device.device_category", "first_touch.source", "first_touch.medium", *FLAG_EVENTS
    )
    _run(rows, root, lambda changed, batch_id: merge_by_date(changed, result, ["date", "session_id"]))
    return _final(spark, result, SESSION_FLAGS_SCHEMA)


ALERT_SCHEMA = "transaction_id string, purchase_event_count bigint, revenue_sum double, batch_id bigint"


def streaming_duplicate_transactions(
    spark: SparkSession, source: str, root: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Flag transaction ids as soon as a second purchase event carries them.

    Each batch appends the repeated ids whose totals it changed to an alert table, so the
    table grows with the repeats, not with the events. The result has the latest totals.
    """
    root = root or stream_root(spark, "duplicate_transactions", source)
    flat = flatten_events(read_event_stream(spark, source, files_per_batch))
    totals = flat.where(is_purchase() & F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count("*").alias("purchase_event_count"), F.sum("purchase_revenue").alias("revenue_sum")
    )

    def handle(changed: DataFrame, batch_id: int) -> None:
        repeated = changed.where("purchase_event_count > 1").withColumn("batch_id", F.lit(batch_id).cast("long"))
        repeated.write.mode("append").parquet(f"{root}/alerts")

    _run(totals, root, handle)
    latest = F.max_by(F.struct("purchase_event_count", "revenue_sum"), "batch_id").alias("latest")
    return _stored(spark, f"{root}/alerts", ALERT_SCHEMA).groupBy("transaction_id").agg(latest).select("transaction_id", "latest.*")


def duplicate_transaction_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Ids that repeat, with the batch that made them repeat."""
    return _stored(spark, f"{root}/alerts", ALERT_SCHEMA).groupBy("transaction_id").agg(F.min("batch_id").alias("batch_id"))

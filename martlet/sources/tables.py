"""Versioned Parquet tables with atomic replacement.

Plain Parquet has no atomic overwrite: Spark's overwrite mode deletes the old files
before the new ones exist, so a reader or a crash in between sees a half table. Here
every write lands in a fresh version folder, and a table's content is named by its
commit log: one small JSON record per committed version, appended with Spark's own
job commit, so a record appears whole or not at all. Readers resolve the newest
records, so they see the previous complete version or the new one, never a partial
write; a stopped writer leaves only an unreferenced folder. Nothing is deleted.

A record either replaces the whole table or, for a table partitioned by a date
column, replaces just the partitions it lists (the shard refresh and mart upsert).
With a table format such as Delta Lake on the classpath, `replaceWhere` and
`CREATE OR REPLACE TABLE` give the same guarantees.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_DIR = "_commits"
LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("partition_column", T.StringType()),
        T.StructField("partitions", T.ArrayType(T.StringType())),
        T.StructField("full", T.BooleanType()),
        T.StructField("rows", T.LongType()),
        T.StructField("build", T.StringType()),
        T.StructField("written_at", T.StringType()),
    ]
)


def new_version_id() -> str:
    """Sortable unique id: nanosecond clock, then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def _commit(spark: SparkSession, root: str, record: dict) -> dict:
    spark.createDataFrame([record], LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/{LOG_DIR}")
    return record


def commits(spark: SparkSession, root: str) -> list:
    """Committed version records of a table, oldest first (one small row per write)."""
    try:
        log = spark.read.schema(LOG_SCHEMA).json(f"{root}/{LOG_DIR}")
        return log.orderBy("version").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _dealt(df: DataFrame, partition_by: str) -> DataFrame:
    """`df` with the rows of a partition value brought together, so that it gets few files.

    Adaptive execution splits values with very many rows over several tasks.
    """
    return df.hint("rebalance", partition_by)


def write_table(
    df: DataFrame, root: str, partition_by: str | None = None, build: str | None = None
) -> dict:
    """Write `df` as a new complete version of the table at `root` and commit it."""
    spark = df.sparkSession
    version = new_version_id()
    folder = f"{root}/v-{version}"
    writer = (_dealt(df, partition_by) if partition_by else df).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(folder)
    rows = spark.read.schema(df.schema).parquet(folder).count()
    return _commit(
        spark,
        root,
        {
            "version": version,
            "folder": folder,
            "partition_column": partition_by,
            "partitions": None,
            "full": True,
            "rows": rows,
            "build": build,
            "written_at": _dt.datetime.now(_dt.timezone.utc).isoformat(),
        },
    )


def _text(value) -> str:
    return value.isoformat() if isinstance(value, (_dt.date, _dt.datetime)) else str(value)


def replace_partitions(df: DataFrame, root: str, partition_by: str, build: str | None = None, values: Iterable = ()) -> dict:
    """Replace only the partitions of `partition_by` present in `df`; others stay as they are.

    `values` names partitions that are replaced even if `df` has no row of them: they go.
    The partition values listed in the record are the distinct values of a date
    column, so they are bounded by the calendar.
    """
    spark = df.sparkSession
    current = commits(spark, root)
    if not current or not any(r["full"] for r in current):
        return write_table(df, root, partition_by, build)
    if current[-1]["partition_column"] != partition_by:
        raise ValueError(f"table at {root} is not partitioned by {partition_by}")
    version = new_version_id()
    folder = f"{root}/v-{version}"
    _dealt(df, partition_by).write.mode("errorifexists").partitionBy(partition_by).parquet(folder)
    written = spark.read.schema(df.schema).parquet(folder)
    values = {_text(v) for v in values} | {_text(r[0]) for r in written.select(partition_by).distinct().collect()}
    rows = written.count()
    return _commit(
        spark,
        root,
        {
            "version": version,
            "folder": folder,
            "partition_column": partition_by,
            "partitions": sorted(values),
            "full": False,
            "rows": rows,
            "build": build,
            "written_at": _dt.datetime.now(_dt.timezone.utc).isoformat(),
        },
    )


def _read_folder(spark: SparkSession, folder: str, schema: T.StructType | None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(folder)
    return df if schema is None else df.select(*schema.fieldNames())


def current_records(spark: SparkSession, root: str) -> list:
    """The newest full version and the partial replacements committed after it."""
    records = commits(spark, root)
    fulls = [i for i, r in enumerate(records) if r["full"]]
    if not fulls:
        return []
    return records[fulls[-1] :]


def replaced_partitions(spark: SparkSession, root: str) -> set[str]:
    """Values of the partitions that were replaced since the table was last written as a whole."""
    return {value for record in current_records(spark, root)[1:] for value in record["partitions"]}


def read_table(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """The current content of a versioned table.

    Each partition value is read from the newest version that holds it; the union
    has one branch per version involved, each pruned to its own partitions.
    """
    records = current_records(spark, root)
    if not records:
        raise FileNotFoundError(f"no committed version of the table at {root}")
    base, partials = records[0], records[1:]
    if not partials:
        return _read_folder(spark, base["folder"], schema)
    column = base["partition_column"]
    owner: dict[str, str] = {}
    for r in partials:
        for value in r["partitions"]:
            owner[value] = r["folder"]
    by_folder: dict[str, list[str]] = {}
    for value, folder in owner.items():
        by_folder.setdefault(folder, []).append(value)
    text = F.col(column).cast("string")
    out = _read_folder(spark, base["folder"], schema).where(~text.isin(*owner.keys()))
    for folder, values in by_folder.items():
        out = out.unionByName(_read_folder(spark, folder, schema).where(text.isin(*values)))
    return out


def table_rows(spark: SparkSession, root: str) -> int:
    """Row count of the current content, from the commit records alone."""
    records = current_records(spark, root)
    if not records:
        return 0
    if len(records) == 1:
        return records[0]["rows"]
    return read_table(spark, root).count()

"""CSV exports of marts for BI tools, and typed reads of such exports.

Exports carry one header row in the mart's column order, dates as yyyy-MM-dd and
NULL as an empty field. Reads declare the schema (no inference) and fail on rows
that do not fit it. Month columns may arrive as yyyy-MM or yyyy-MM-dd text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def export_mart_csv(df: DataFrame, path: str, month_text: list[str] | None = None) -> str:
    """Write `df` as a CSV folder with a header row; `month_text` columns as yyyy-MM.

    The folder must not exist yet, so an export never replaces files in place.
    """
    out = df
    for c in month_text or []:
        out = out.withColumn(c, F.date_format(F.col(c), "yyyy-MM"))
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .csv(path)
    )
    return path


def parse_month_or_date(col) -> F.Column:
    """yyyy-MM-dd or yyyy-MM text to a date; yyyy-MM becomes the first of the month.

    Text in neither form fails the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.coalesce(F.try_to_date(c, "yyyy-MM-dd"), F.try_to_date(c, "yyyy-MM"))
    return F.when(c.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit("invalid date text: "), c))).otherwise(
        parsed
    )


def read_mart_csv(
    spark: SparkSession, path: str, schema: T.StructType, month_columns: list[str] | None = None
) -> DataFrame:
    """Read a mart CSV export with the declared schema.

    `month_columns` (DateType fields of `schema`) accept yyyy-MM or yyyy-MM-dd text
    and become the first day of their month. Empty fields become NULL.
    """
    month_columns = month_columns or []
    text_schema = T.StructType(
        [T.StructField(f.name, T.StringType()) if f.name in month_columns else f for f in schema.fields]
    )
    df = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        if f.name in month_columns:
            cols.append(F.trunc(parse_month_or_date(f.name), "month").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)

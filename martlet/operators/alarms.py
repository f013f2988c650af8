"""Alarms: days and weeks on which a KPI left its usual weekday level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.operators.kpis import over_daily_mart

METRICS = ["revenue", "sessions", "session_cvr", "aov"]
BASE_WEEKS = 4
#: Below this share of the expected value, a spread or a distance is rounding noise.
NOISE = 1e-9


def kpi_alarms(daily: DataFrame, limit: float = 3.0, spans: tuple[int, ...] = (1, 7)) -> DataFrame:
    """Metrics, spans and dates of the daily KPI mart that are at least `limit` noise widths off.

    The `span` dates up to a date are compared with the four weeks before them. `expected` is
    the mean level of their weekdays in those weeks, `spread` the usual distance of single
    dates from their weekday's level, and `score` the distance in units of the noise that the
    mean of `span` dates would have. Dates are judged only if the mart has all of the span and
    the four weeks. Where the weeks repeat exactly, any change is an alarm, with a spread of 0
    and no score.

    The windows hold one row for each date of a metric.
    """
    series = daily.select("date", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias("x")) for m in METRICS])))
    days = 7 * BASE_WEEKS
    found = None
    for span in spans:
        until = Window.partitionBy("metric").orderBy("date").rowsBetween(1 - days - span, 0)
        held = series.select("metric", "date", F.min("date").over(until).alias("first"), F.collect_list("x").over(until).alias("x"))
        held = held.where((F.size("x") == days + span) & (F.datediff("date", "first") == days + span - 1))
        # Place i of the base has the weekday of place i % 7, and so has place i of the span.
        week = F.sequence(F.lit(0), F.lit(6))
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        level = F.transform(week, lambda i: sum(F.get(F.col("x"), i + 7 * k) for k in range(BASE_WEEKS)) / BASE_WEEKS)
        judged = held.withColumn("level", level).select(
            "metric", F.lit(span).alias("span"), "date",
            (total(F.slice("x", days + 1, span)) / span).alias("value"),
            (total(F.transform(F.sequence(F.lit(0), F.lit(span - 1)), lambda i: F.get("level", i % 7))) / span).alias("expected"),
            F.sqrt(total(F.transform(F.slice("x", 1, days), lambda v, i: F.pow(v - F.get("level", i % 7), 2))) / (days - 7)).alias("spread"))
        found = judged if found is None else found.unionByName(judged)
    apart = F.col("value") - F.col("expected")
    steady = F.col("spread") <= NOISE * F.abs("expected")
    noise = F.col("spread") * F.sqrt((1 + 1 / BASE_WEEKS) / F.col("span"))
    scored = found.withColumn("score", F.when(~steady, F.round(F.try_divide(apart, noise), 6)))
    alarm = F.when(steady, F.abs(apart) > NOISE * F.abs("expected")).otherwise(F.abs("score") >= limit)
    return scored.where(alarm).select(
        "metric", "span", "date", F.when(F.col("value") < F.col("expected"), "drop").otherwise("rise").alias("direction"),
        "value", "expected", F.when(steady, 0.0).otherwise(F.col("spread")).alias("spread"), "score")


# Reference SQL (DuckDB): weekday levels by joining each date with the days before it.
KPI_ALARMS_SQL = over_daily_mart(
    """
, s AS (
  SELECT date AS d, 'revenue' AS metric, COALESCE(revenue, 0)::DOUBLE AS x FROM daily
  UNION ALL SELECT date, 'sessions', sessions::DOUBLE FROM daily
  UNION ALL SELECT date, 'session_cvr', COALESCE(session_cvr, 0) FROM daily
  UNION ALL SELECT date, 'aov', COALESCE(aov, 0) FROM daily
), w AS (
  SELECT a.metric, n.span, a.d AS day, b.d, b.x, date_diff('day', b.d, a.d) >= n.span AS base, isodow(b.d) AS wd
  FROM s a CROSS JOIN (VALUES (1), (7)) n(span) JOIN s b ON a.metric = b.metric AND date_diff('day', b.d, a.d) BETWEEN 0 AND 27 + n.span
), l AS (SELECT metric, span, day, wd, AVG(x) AS level FROM w WHERE base GROUP BY ALL)
, r AS (
  SELECT metric, span, day AS date, COUNT(*) AS n, AVG(x) FILTER (WHERE NOT base) AS value, AVG(level) FILTER (WHERE NOT base) AS expected,
    SQRT(SUM((x - level) ** 2) FILTER (WHERE base) / 21) AS spread
  FROM w JOIN l USING (metric, span, day, wd) GROUP BY ALL
), j AS (
  SELECT *, spread <= 1e-9 * ABS(expected) AS steady FROM r WHERE n = 28 + span
), k AS (
  SELECT *, CASE WHEN NOT steady THEN ROUND((value - expected) / (spread * SQRT(1.25 / span)), 6) END AS score FROM j
)
SELECT metric, span, date, CASE WHEN value < expected THEN 'drop' ELSE 'rise' END AS direction, value, expected,
  CASE WHEN steady THEN 0 ELSE spread END AS spread, score
FROM k WHERE CASE WHEN steady THEN ABS(value - expected) > 1e-9 * ABS(expected) ELSE ABS(score) >= 3 END
"""
)

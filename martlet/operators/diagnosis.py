"""Why revenue changed: shares of the channels, conversion losses, and a verdict per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.columns import channel_group, month_start, ratio_or_null, relative_change, source_medium
from martlet.operators.flatten import with_flat
from martlet.operators.funnels import STEP_RATES, session_periods
from martlet.operators.scorecards import revenue_effects
from martlet.operators.segments import _LABELLED_SQL, CHANNEL_GROUP_SQL, SEGMENT, _date, label_user_type
from martlet.operators.touches import TOUCH_PURCHASE, TOUCH_REVENUE


def _in_two_months(touches: DataFrame, month) -> DataFrame:
    start = _date(month)
    return touches.where((F.col("event_dt") >= F.add_months(start, -1)) & (F.col("event_dt") < F.add_months(start, 1)))


def channel_revenue_share(touches: DataFrame, month) -> DataFrame:
    """Each channel group's share of revenue and sessions in `month` and the month before.

    `touches` are staged session touches. Revenue belongs to the group of the purchase's
    own source; a session counts once a month, in the group of its first event. Groups
    with events in either month have a row. A share is NULL if the month's sum is 0.
    """
    start, rows = _date(month), _in_two_months(touches, month)
    none = F.lit(0).cast("long")

    def split(month_column, value, name):
        return [F.when(month_column == m, value).otherwise(F.lit(0)).alias(f"{w}_{name}") for w, m in (("current", start), ("previous", F.add_months(start, -1)))]

    revenue = rows.select(
        channel_group().alias("channel_group"),
        *split(month_start("event_dt"), F.coalesce(TOUCH_REVENUE, F.lit(0.0)), "revenue"),
        none.alias("current_sessions"), none.alias("previous_sessions"),
    )
    sessions = session_periods(rows, "month").select(
        channel_group().alias("channel_group"),
        F.lit(0.0).alias("current_revenue"), F.lit(0.0).alias("previous_revenue"),
        *split(F.col("month"), F.lit(1).cast("long"), "sessions"),
    )
    measures = [f"{when}_{name}" for name in ("revenue", "sessions") for when in ("current", "previous")]
    sums = revenue.unionByName(sessions).groupBy("channel_group").agg(*[F.sum(m).alias(m) for m in measures])
    everything = Window.partitionBy(F.lit(0))  # one row per channel group
    out = ["channel_group"]
    for name in ("revenue", "sessions"):
        label = name.removesuffix("s")
        current, previous = (ratio_or_null(f"{when}_{name}", F.sum(f"{when}_{name}").over(everything)) for when in ("current", "previous"))
        out += [f"current_{name}", f"previous_{name}", current.alias(f"current_{label}_share"), previous.alias(f"previous_{label}_share"), (current - previous).alias(f"{label}_share_change")]
    return sums.select(*out)


def cvr_problem_segments(touches: DataFrame, month) -> DataFrame:
    """Values of four dimensions ranked by the purchase sessions their conversion fall cost.

    `touches` are staged session touches over the whole range, as user types depend on
    first dates. The loss is what the current sessions would have bought at the previous
    month's conversion, less what they bought; it is negative where conversion rose.
    """
    start = _date(month)
    labelled = _in_two_months(label_user_type(touches), month)
    values = {"channel_group": channel_group(), "source_medium": source_medium(), "device_category": F.col("device_category"), "user_type": F.col("user_type")}
    each = F.inline(F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in values.items()]))
    is_current = (month_start("event_dt") == start).alias("is_current")
    once = labelled.select(each, is_current, "session_id", TOUCH_PURCHASE).groupBy("dimension", "value", "is_current", "session_id").agg(F.max(TOUCH_PURCHASE).alias("bought"))
    counts = []
    for when, own in (("current", F.col("is_current")), ("previous", ~F.col("is_current"))):
        counts += [F.count(F.when(own, F.col("session_id"))).alias(f"{when}_sessions"), F.count(F.when(own & F.col("bought"), F.col("session_id"))).alias(f"{when}_purchase_sessions")]
    rated = once.groupBy("dimension", "value").agg(*counts).select(
        "*",
        ratio_or_null("current_purchase_sessions", "current_sessions").alias("current_cvr"),
        ratio_or_null("previous_purchase_sessions", "previous_sessions").alias("previous_cvr"),
    )
    lost = F.round(F.col("current_sessions") * (F.col("previous_cvr") - F.col("current_cvr")), 6)
    scored = rated.withColumn("cvr_point_change", F.col("current_cvr") - F.col("previous_cvr")).withColumn("lost_purchase_sessions", lost)
    rank = F.rank().over(Window.partitionBy("dimension").orderBy(F.desc_nulls_last("lost_purchase_sessions")))
    return scored.withColumn("problem_rank", F.when(F.col("lost_purchase_sessions").isNotNull(), rank.cast("long")))


DRIVERS = ["sessions", "session_cvr", "aov"]


def monthly_issue_diagnosis(monthly: DataFrame, funnel: DataFrame, segments: DataFrame) -> DataFrame:
    """One row per month that follows another: revenue change, main driver, weakest step, worst segment.

    Takes the monthly KPI mart, the monthly funnel mart and the daily segment mart. What
    did not get worse is NULL: a driver, step or segment is named only for a loss.
    """
    by_month = Window.partitionBy(F.lit(0)).orderBy("month")  # one row per month

    def with_month_before(mart: DataFrame, columns: list[str]) -> DataFrame:
        before = mart.withColumn("before", F.lag(F.struct("month", *columns)).over(by_month))
        return before.where(F.col("before.month") == F.add_months("month", -1))

    def first_lowest(names, values, name, value):
        lowest = F.least(*values)
        found = F.coalesce(*[F.when(v == lowest, F.lit(n)) for n, v in zip(names, values)])
        return [F.when(lowest < 0, found).alias(name), F.when(lowest < 0, lowest).alias(value)]

    pairs = with_month_before(monthly, ["revenue", *DRIVERS])
    effects = revenue_effects(*([F.col(f"{side}{m}").cast("double") for m in DRIVERS] for side in ("before.", "")))
    revenue = pairs.select(
        "month", F.col("before.month").alias("comparison_month"),
        relative_change("revenue", "before.revenue").alias("revenue_change"),
        *first_lowest(DRIVERS, effects, "main_driver", "driver_effect"),
    )
    changes = [relative_change(r, f"before.{r}") for r in STEP_RATES]
    steps = with_month_before(funnel, STEP_RATES).select("month", *first_lowest(STEP_RATES, changes, "weakest_step", "step_change"))

    # A month's revenue is the current value of that month and the previous one of the next.
    sums = segments.groupBy(month_start("date").alias("own"), *SEGMENT).agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    sides = F.array(
        F.struct(F.col("own").alias("month"), F.col("revenue").alias("current"), F.lit(0.0).alias("previous")),
        F.struct(F.add_months("own", 1).alias("month"), F.lit(0.0).alias("current"), F.col("revenue").alias("previous")),
    )
    compared = sums.select(*SEGMENT, F.inline(sides)).groupBy("month", *SEGMENT).agg(F.sum("current").alias("current"), F.sum("previous").alias("previous"))
    compared = compared.where("current > 0 or previous > 0")
    worst = compared.groupBy("month").agg(F.min(F.struct((F.col("current") - F.col("previous")).alias("segment_loss"), *SEGMENT)).alias("worst"))
    losing = worst.where("worst.segment_loss < 0").select("month", *[f"worst.{c}" for c in (*SEGMENT, "segment_loss")])
    return revenue.join(steps, "month", "left").join(losing, "month", "left")


# Reference SQL (DuckDB): channel shares of January 2021 against December 2020.
CHANNEL_REVENUE_SHARE_SQL = with_flat(
    f"""
, two AS (SELECT *, event_dt >= DATE '2021-01-01' AS cur FROM flat WHERE event_dt BETWEEN DATE '2020-12-01' AND DATE '2021-01-31')
, r AS (
  SELECT {CHANNEL_GROUP_SQL} AS channel_group,
    COALESCE(SUM(purchase_revenue) FILTER (WHERE cur AND event_name = 'purchase'), 0) AS cr,
    COALESCE(SUM(purchase_revenue) FILTER (WHERE NOT cur AND event_name = 'purchase'), 0) AS pr
  FROM two GROUP BY 1
), firsts AS (
  SELECT cur, session_id, min((event_timestamp, source, medium)) AS ft FROM two WHERE session_id IS NOT NULL GROUP BY 1, 2
), named AS (SELECT cur, ft[2] AS source, ft[3] AS medium FROM firsts)
, s AS (
  SELECT {CHANNEL_GROUP_SQL} AS channel_group, COUNT(*) FILTER (WHERE cur) AS cs, COUNT(*) FILTER (WHERE NOT cur) AS ps
  FROM named GROUP BY 1
), j AS (SELECT channel_group, cr, pr, COALESCE(cs, 0) AS cs, COALESCE(ps, 0) AS ps FROM r LEFT JOIN s USING (channel_group))
, sh AS (
  SELECT *, cr / NULLIF(SUM(cr) OVER (), 0) AS crs, pr / NULLIF(SUM(pr) OVER (), 0) AS prs,
    cs / NULLIF(SUM(cs) OVER (), 0) AS css, ps / NULLIF(SUM(ps) OVER (), 0) AS pss FROM j
)
SELECT channel_group, cr AS current_revenue, pr AS previous_revenue, crs AS current_revenue_share,
  prs AS previous_revenue_share, crs - prs AS revenue_share_change, cs AS current_sessions, ps AS previous_sessions,
  css AS current_session_share, pss AS previous_session_share, css - pss AS session_share_change FROM sh
"""
)

# Reference SQL (DuckDB): conversion losses of January 2021 against December 2020.
CVR_PROBLEM_SEGMENTS_SQL = with_flat(
    f"""{_LABELLED_SQL}
, two AS (
  SELECT *, event_dt >= DATE '2021-01-01' AS cur, {CHANNEL_GROUP_SQL} AS ch FROM lab
  WHERE event_dt BETWEEN DATE '2020-12-01' AND DATE '2021-01-31'
), dims AS (
  SELECT 'channel_group' AS dimension, ch AS value, cur, session_id, event_name FROM two
  UNION ALL SELECT 'source_medium', source || ' / ' || medium, cur, session_id, event_name FROM two
  UNION ALL SELECT 'device_category', device_category, cur, session_id, event_name FROM two
  UNION ALL SELECT 'user_type', user_type, cur, session_id, event_name FROM two
), c AS (
  SELECT dimension, value, COUNT(DISTINCT session_id) FILTER (WHERE cur) AS current_sessions,
    COUNT(DISTINCT session_id) FILTER (WHERE cur AND event_name = 'purchase') AS current_purchase_sessions,
    COUNT(DISTINCT session_id) FILTER (WHERE NOT cur) AS previous_sessions,
    COUNT(DISTINCT session_id) FILTER (WHERE NOT cur AND event_name = 'purchase') AS previous_purchase_sessions
  FROM dims GROUP BY 1, 2
), r AS (
  SELECT *, current_purchase_sessions / NULLIF(current_sessions, 0) AS current_cvr,
    previous_purchase_sessions / NULLIF(previous_sessions, 0) AS previous_cvr FROM c
), l AS (
  SELECT *, current_cvr - previous_cvr AS cvr_point_change,
    ROUND(current_sessions * (previous_cvr - current_cvr), 6) AS lost_purchase_sessions FROM r
)
SELECT *, CASE WHEN lost_purchase_sessions IS NOT NULL THEN
  RANK() OVER (PARTITION BY dimension ORDER BY lost_purchase_sessions DESC NULLS LAST) END AS problem_rank FROM l
"""
)

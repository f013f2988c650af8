"""Statistics over single sessions: is a conversion change more than chance, and how are
order values spread? Both are given for all sessions, per channel group and per device.

Sessions belong to the month of their events, and have the channel and device of their first
event in it, as in the monthly funnel by segment.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.columns import channel_group
from martlet.operators.flatten import with_flat
from martlet.operators.funnels import session_periods
from martlet.operators.segments import _date
from martlet.operators.touches import is_purchase, session_touches

CONFIDENCE_95 = 1.96
#: An expected number of conversions, or of sessions without one, that is too low for a verdict.
FEW_CONVERSIONS = 5


def _dimensions() -> Column:
    """The row's group among all sessions, its channel group and its device."""
    group = lambda name, value: F.struct(F.lit(name).alias("dimension"), value.alias("value"))
    return F.array(group("all", F.lit("All")), group("channel_group", channel_group()), group("device_category", F.col("device_category")))


def cvr_change_certainty(ev: DataFrame, month) -> DataFrame:
    """Change of session CVR against the month before, with a 95 % interval and a verdict.

    Sessions of one user are not independent, so the error is that of a mean over users: each
    user's share in the change is squared and summed. The squares are built from sums of
    products of the user's session and conversion counts, which partial aggregates can hold.
    verdict is 'fall' or 'rise' if the interval leaves out 0, and 'unclear' otherwise or if
    fewer than about five conversions would be expected in either month.
    """
    now = _date(month)
    before = F.add_months(now, -1)
    near = ev.where((F.col("event_dt") >= before) & (F.col("event_dt") < F.add_months(now, 1)))
    sessions = session_periods(near, "month", extra=[F.min("user_pseudo_id").alias("user")])
    current, bought = F.col("month") == now, F.col("has_purchase")
    counts = {"n1": current, "c1": current & bought, "n0": ~current, "c0": ~current & bought}
    users = sessions.select("user", F.inline(_dimensions()), *[c.cast("long").alias(name) for name, c in counts.items()])
    users = users.groupBy("dimension", "value", "user").agg(*[F.sum(name).alias(name) for name in counts])
    products = [(a, b) for a, b in combinations_with_replacement(counts, 2)]
    sums = users.groupBy("dimension", "value").agg(
        *[F.sum(name).alias(name) for name in counts], *[F.sum((F.col(a) * F.col(b)).cast("double")).alias(a + b) for a, b in products])

    # A user's share in the change is n1 * w["n1"] + c1 * w["c1"] + n0 * w["n0"] + c0 * w["c0"].
    rate = lambda i: F.try_divide(F.col(f"c{i}").cast("double"), F.col(f"n{i}"))
    one = lambda i: F.try_divide(F.lit(1.0), F.col(f"n{i}"))
    w = {"n1": -rate(1) * one(1), "c1": one(1), "n0": rate(0) * one(0), "c0": -one(0)}
    square = sum((1 if a == b else 2) * w[a] * w[b] * F.col(a + b) for a, b in products)
    rows = sums.select(
        "dimension", "value", F.col("n1").alias("current_sessions"), F.col("n0").alias("previous_sessions"), "c1", "c0",
        rate(1).alias("current_cvr"), rate(0).alias("previous_cvr"), (rate(1) - rate(0)).alias("cvr_change"),
        F.sqrt(F.greatest(square, F.lit(0.0) * square)).alias("standard_error"))
    margin = CONFIDENCE_95 * F.col("standard_error")
    rows = rows.withColumns({"lower": F.col("cvr_change") - margin, "upper": F.col("cvr_change") + margin})
    both = F.col("current_sessions") + F.col("previous_sessions")
    few = F.least("current_sessions", "previous_sessions") * (F.col("c1") + F.col("c0")) < FEW_CONVERSIONS * both
    verdict = F.when(few, "unclear").when(F.col("upper") < 0, "fall").when(F.col("lower") > 0, "rise").otherwise("unclear")
    return rows.withColumn("verdict", verdict).drop("c1", "c0")


def order_value_spread(ev: DataFrame) -> DataFrame:
    """Number, mean, median and 90th percentile of order values per month.

    An order is a session-month with a purchase, and worth the sum of its purchase revenue;
    orders whose revenue is unknown are left out. Percentiles come from mergeable quantile
    summaries: their rank is right to 0.1 % of the orders.
    """
    value = F.sum(F.when(is_purchase(), F.col("purchase_revenue"))).alias("order_value")
    orders = session_periods(session_touches(ev, value), "month", extra=[F.sum("order_value").alias("order_value")])
    rows = orders.where(F.col("order_value").isNotNull()).select("month", F.inline(_dimensions()), "order_value")
    spread = F.percentile_approx("order_value", [0.5, 0.9], 1000)
    found = rows.groupBy("month", "dimension", "value").agg(F.count("*").alias("orders"), F.avg("order_value").alias("mean_value"), spread.alias("spread"))
    return found.select("month", "dimension", "value", "orders", "mean_value", F.get("spread", F.lit(0)).alias("median_value"), F.get("spread", F.lit(1)).alias("p90_value"))


_SESSION_MONTHS_SQL = """
, f AS (SELECT *, CAST(date_trunc('month', event_dt) AS DATE) AS month FROM flat WHERE session_id IS NOT NULL)
, t AS (
  SELECT month, session_id, ANY_VALUE(user_pseudo_id) AS u, bool_or(COALESCE(event_name = 'purchase', false)) AS b,
    SUM(purchase_revenue) FILTER (WHERE event_name = 'purchase') AS v,
    MIN({'t': event_timestamp, 's': source, 'm': medium}) AS o,
    MIN({'t': event_timestamp, 'd': device_category}) FILTER (WHERE device_category IS NOT NULL) AS d
  FROM f GROUP BY 1, 2
), g AS (
  SELECT month, session_id, u, b, v, d.d AS device, CASE
    WHEN o.m = 'organic' THEN 'Organic Search' WHEN o.m IN ('cpc', 'ppc', 'paidsearch') THEN 'Paid Search' WHEN o.m = 'email' THEN 'Email'
    WHEN o.m = 'referral' THEN 'Referral' WHEN o.m = 'affiliate' THEN 'Affiliate' WHEN o.s = '(direct)' OR o.m = '(none)' THEN 'Direct' ELSE 'Other' END AS channel
  FROM t
), x AS (
  SELECT 'all' AS dimension, 'All' AS value, month, u, b, v FROM g UNION ALL
  SELECT 'channel_group', channel, month, u, b, v FROM g UNION ALL SELECT 'device_category', device, month, u, b, v FROM g
)
"""

# Reference SQL (DuckDB): each user's share in the change of January 2021, squared.
CVR_CHANGE_CERTAINTY_SQL = with_flat(
    _SESSION_MONTHS_SQL
    + """
, q AS (
  SELECT dimension, value, u, COUNT(*) FILTER (WHERE month = '2021-01-01') AS n1, COUNT(*) FILTER (WHERE month = '2021-01-01' AND b) AS c1,
    COUNT(*) FILTER (WHERE month = '2020-12-01') AS n0, COUNT(*) FILTER (WHERE month = '2020-12-01' AND b) AS c0
  FROM x WHERE month IN ('2020-12-01', '2021-01-01') GROUP BY 1, 2, 3
), s AS (SELECT dimension, value, SUM(n1) AS m1, SUM(c1) AS k1, SUM(n0) AS m0, SUM(c0) AS k0 FROM q GROUP BY 1, 2)
, r AS (
  SELECT s.*, k1 / NULLIF(m1, 0) AS r1, k0 / NULLIF(m0, 0) AS r0,
    SQRT(SUM(((c1 - n1 * k1 / NULLIF(m1, 0)) / NULLIF(m1, 0) - (c0 - n0 * k0 / NULLIF(m0, 0)) / NULLIF(m0, 0)) ** 2)) AS e
  FROM q JOIN s ON q.dimension = s.dimension AND q.value IS NOT DISTINCT FROM s.value GROUP BY ALL
)
SELECT dimension, value, m1::BIGINT AS current_sessions, m0::BIGINT AS previous_sessions, r1 AS current_cvr, r0 AS previous_cvr, r1 - r0 AS cvr_change,
  e AS standard_error, r1 - r0 - 1.96 * e AS lower, r1 - r0 + 1.96 * e AS upper,
  CASE WHEN LEAST(m1, m0) * (k1 + k0) < 5 * (m1 + m0) THEN 'unclear' WHEN r1 - r0 + 1.96 * e < 0 THEN 'fall' WHEN r1 - r0 - 1.96 * e > 0 THEN 'rise' ELSE 'unclear' END AS verdict
FROM r
"""
)

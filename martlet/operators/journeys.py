"""What happens inside sessions, event by event: ordered funnels, the way from event to
event, and the session behind a purchase that came without one.

A session or user may have very many events. Nothing here sorts all of them in one task:
they are dealt by hour as well, and only one row for each hour is looked at together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.columns import month_start, ratio_or_null
from martlet.operators.flatten import with_flat
from martlet.operators.funnels import FUNNEL_STEP_COLUMNS, FUNNEL_STEPS, cumulative_counts
from martlet.operators.segments import SPREAD
from martlet.operators.touches import is_purchase

HOUR = 3_600_000_000  # in the microseconds of event_timestamp
STEPS = [step for step, _ in FUNNEL_STEP_COLUMNS]


def _hour() -> Column:
    return F.floor(F.col("event_timestamp") / F.lit(HOUR)).alias("hour")


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median of a whole-number column for each group; the mean of the middle two values
    where their number is even. NULLs don't count. Meant for few groups, such as months: one row
    of each is broadcast.

    Approximate percentiles enclose the median first, so that only the few distinct values
    between them are sorted, however large a group is.
    """
    rows = rows.where(F.col(value).isNotNull())
    around = rows.groupBy(*keys).agg(F.count("*").alias("_n"), F.percentile_approx(value, [0.499, 0.501], 10_000).alias("_around"))
    low, high = F.get("_around", F.lit(0)), F.get("_around", F.lit(1))
    near = rows.join(F.broadcast(around), keys).where(F.col(value) <= high)
    counts = near.groupBy(*keys, "_n", F.greatest(F.col(value), low - 1).alias("_value")).agg(F.count("*").alias("_rows"))
    upto = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_value"))
    reached = counts.withColumn("_upto", upto)
    at = lambda rank: F.min(F.when(F.col("_upto") >= rank, F.col("_value")))
    middle = reached.groupBy(*keys).agg(at(F.floor((F.col("_n") + 1) / 2)).alias("_a"), at(F.floor(F.col("_n") / 2) + 1).alias("_b"))
    return middle.select(*keys, ((F.col("_a") + F.col("_b")) / 2).alias("median"))


def ordered_funnel(ev: DataFrame) -> DataFrame:
    """Monthly funnel in which a step counts only at or after the step before it.

    Per month and step: the session-months that reach it in order, those that have all steps up
    to it in any order (as the cumulative monthly funnel counts), and the median seconds since
    the step before. A session-month reaches a step at the earliest such event, so only the
    events of one step are compared with the sessions that reached the last.
    """
    keys = ["month", "session_id"]
    step = F.when(F.col("event_name").isin(STEPS[1:]), F.col("event_name"))
    # One scan of the events: the times of each step, and of all other events the first one.
    events = ev.where(F.col("session_id").isNotNull()).groupBy(
        month_start("event_dt").alias("month"), "session_id", step.alias("step"), F.when(step.isNotNull(), F.col("event_timestamp")).alias("at")
    ).agg(F.min("event_timestamp").alias("first")).checkpoint()
    flags = [F.max(F.col("step").eqNullSafe(name)).alias(flag) for flag, name in zip(FUNNEL_STEPS, STEPS[1:])]
    sessions = events.groupBy(*keys).agg(F.min("first").alias("reached"), *flags)
    months = cumulative_counts(sessions, ["month"])
    counts = [F.struct(F.lit(i).alias("step_order"), F.lit(name).alias("step"), F.col(column).alias("any_order_sessions")) for i, (name, column) in enumerate(FUNNEL_STEP_COLUMNS, start=1)]

    reached = sessions.select(*keys, F.lit(1).alias("step_order"), "reached", F.lit(None).cast("long").alias("waited"))
    found = [reached]
    for order, name in enumerate(STEPS[1:], start=2):
        last = found[-1].select(*keys, F.col("reached").alias("last"))
        later = events.where(F.col("step") == name).join(last, keys).where(F.col("at") >= F.col("last"))
        now = later.groupBy(*keys, "last").agg(F.min("at").alias("reached"))
        found.append(now.select(*keys, F.lit(order).alias("step_order"), "reached", (F.col("reached") - F.col("last")).alias("waited")).checkpoint())
    every = reduce(DataFrame.unionByName, found)
    counted = every.groupBy("month", "step_order").agg(F.count("*").alias("ordered_sessions"))
    medians = exact_medians(every, ["month", "step_order"], "waited")
    rows = months.select("month", F.inline(F.array(*counts))).join(counted, ["month", "step_order"], "left").join(medians, ["month", "step_order"], "left")
    return rows.select("month", "step_order", "step", F.coalesce("ordered_sessions", F.lit(0)).alias("ordered_sessions"), "any_order_sessions", (F.col("median") / 1e6).alias("median_seconds"))


def event_transitions(ev: DataFrame) -> DataFrame:
    """How often each event of a session-month is followed by which other, per month.

    Events of the same time and name are one; at equal times names decide the order.
    next_event is NULL where the session-month ends. share is the part of the event's
    transitions in that month.
    """
    session = ["month", "session_id"]
    event = F.struct("event_timestamp", "event_name")
    events = ev.where(F.col("session_id").isNotNull()).select(month_start("event_dt").alias("month"), "session_id", "event_timestamp", "event_name").distinct()
    hours = events.withColumn("hour", _hour()).groupBy(*session, "hour").agg(F.min(event).alias("first"))
    following = hours.select(*session, "hour", F.lead("first").over(Window.partitionBy(*session).orderBy("hour"))["event_name"].alias("later"))
    in_hour = Window.partitionBy(*session, "hour").orderBy("event_timestamp", "event_name")
    inside = events.withColumn("hour", _hour()).select("*", F.lead("event_name").over(in_hour).alias("next"), F.lead(F.lit(True)).over(in_hour).isNull().alias("last"))
    steps = inside.join(following, [*session, "hour"]).select(*session, "event_name", F.when(F.col("last"), F.col("later")).otherwise(F.col("next")).alias("next_event"))
    each = steps.groupBy(*session, "event_name", "next_event").agg(F.count("*").alias("n"))
    total = each.groupBy("month", "event_name", "next_event").agg(F.sum("n").alias("transitions"), F.count("*").alias("sessions"))
    share = ratio_or_null("transitions", F.sum("transitions").over(Window.partitionBy("month", "event_name")))
    return total.withColumn("share", share)


def purchase_session_match(ev: DataFrame) -> DataFrame:
    """Each purchase without a session, with the session of the user's last event before it.

    At equal times the highest session number counts. adds_purchase_session tells whether the
    session found has no purchase of its own. Purchases without a user, or whose user had no
    session before, are not matched. Repeated purchase events stay repeated.
    """
    user_hour = ["user_pseudo_id", "hour"]
    lost = ev.where(is_purchase() & F.col("session_id").isNull()).select("event_timestamp", "user_pseudo_id", "transaction_id", "purchase_revenue").checkpoint()
    # The events of one user are spread over tasks by a part of their time's hash.
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    users = lost.where("user_pseudo_id is not null").select("user_pseudo_id").distinct().select("user_pseudo_id", parts)
    session = F.struct("event_timestamp", "ga_session_id", "session_id")
    part = F.pmod(F.xxhash64("event_timestamp"), F.lit(SPREAD)).cast("int")
    seen = ev.where(F.col("session_id").isNotNull()).withColumn("part", part).join(users, ["user_pseudo_id", "part"], "left_semi")
    # One row for each user and time is enough.
    seen = seen.groupBy("user_pseudo_id", "event_timestamp").agg(F.max(session).alias("seen"))

    hours = seen.groupBy("user_pseudo_id", _hour()).agg(F.max("seen").alias("seen")).unionByName(lost.select("user_pseudo_id", _hour(), F.lit(None).alias("seen")).distinct())
    hours = hours.groupBy(*user_hour).agg(F.max("seen").alias("seen"))
    earlier = Window.partitionBy("user_pseudo_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select(*user_hour, F.max("seen").over(earlier).alias("before"))

    columns = ["transaction_id", "purchase_revenue"]
    both = lost.withColumns({"seen": F.lit(None), "lost": F.lit(True)}).unionByName(seen.withColumn("lost", F.lit(False)), allowMissingColumns=True).withColumn("hour", _hour())
    until = Window.partitionBy(*user_hour).orderBy("event_timestamp").rangeBetween(Window.unboundedPreceding, 0)
    own = both.withColumn("now", F.max("seen").over(until)).where("lost")
    matched = own.join(before, user_hour, "left").withColumn("match", F.when(F.col("user_pseudo_id").isNotNull(), F.coalesce("now", "before")))
    bought = ev.where(is_purchase() & F.col("session_id").isNotNull()).select(F.col("session_id").alias("matched_session_id"), F.lit(True).alias("bought")).distinct()
    found = matched.select("event_timestamp", "user_pseudo_id", *columns, F.col("match")["session_id"].alias("matched_session_id"), ((F.col("event_timestamp") - F.col("match")["event_timestamp"]) / 1e6).alias("gap_seconds"))
    return found.join(bought, "matched_session_id", "left").select(
        "event_timestamp", "user_pseudo_id", *columns, "matched_session_id", "gap_seconds",
        (F.col("matched_session_id").isNotNull() & F.col("bought").isNull()).alias("adds_purchase_session"))


# Reference SQL (DuckDB): the steps are found one after the other for each session-month.
ORDERED_FUNNEL_SQL = with_flat(
    """
, e AS (SELECT CAST(date_trunc('month', event_dt) AS DATE) AS month, session_id AS s, event_timestamp AS t, event_name AS n FROM flat WHERE session_id IS NOT NULL)
, a AS (SELECT month, s, MIN(t) AS t1, bool_or(n = 'view_item') AS v, bool_or(n = 'add_to_cart') AS c, bool_or(n = 'begin_checkout') AS k, bool_or(n = 'purchase') AS p FROM e GROUP BY 1, 2)
, b AS (SELECT a.*, (SELECT MIN(t) FROM e WHERE e.month = a.month AND e.s = a.s AND n = 'view_item' AND t >= t1) AS t2 FROM a)
, c AS (SELECT b.*, (SELECT MIN(t) FROM e WHERE e.month = b.month AND e.s = b.s AND n = 'add_to_cart' AND t >= t2) AS t3 FROM b)
, d AS (SELECT c.*, (SELECT MIN(t) FROM e WHERE e.month = c.month AND e.s = c.s AND n = 'begin_checkout' AND t >= t3) AS t4 FROM c)
, f AS (SELECT d.*, (SELECT MIN(t) FROM e WHERE e.month = d.month AND e.s = d.s AND n = 'purchase' AND t >= t4) AS t5 FROM d)
SELECT month, 1 AS step_order, 'session' AS step, COUNT(t1) AS ordered_sessions, COUNT(*) AS any_order_sessions, NULL::DOUBLE AS median_seconds FROM f GROUP BY 1
UNION ALL SELECT month, 2, 'view_item', COUNT(t2), COUNT(*) FILTER (WHERE v), MEDIAN(t2 - t1) / 1e6 FROM f GROUP BY 1
UNION ALL SELECT month, 3, 'add_to_cart', COUNT(t3), COUNT(*) FILTER (WHERE v AND c), MEDIAN(t3 - t2) / 1e6 FROM f GROUP BY 1
UNION ALL SELECT month, 4, 'begin_checkout', COUNT(t4), COUNT(*) FILTER (WHERE v AND c AND k), MEDIAN(t4 - t3) / 1e6 FROM f GROUP BY 1
UNION ALL SELECT month, 5, 'purchase', COUNT(t5), COUNT(*) FILTER (WHERE v AND c AND k AND p), MEDIAN(t5 - t4) / 1e6 FROM f GROUP BY 1
"""
)

# Reference SQL (DuckDB): one window over each session-month.
EVENT_TRANSITIONS_SQL = with_flat(
    """
, e AS (SELECT DISTINCT CAST(date_trunc('month', event_dt) AS DATE) AS month, session_id AS s, event_timestamp AS t, event_name FROM flat WHERE session_id IS NOT NULL)
, n AS (SELECT *, LEAD(event_name) OVER (PARTITION BY month, s ORDER BY t, event_name) AS next_event FROM e)
SELECT month, event_name, next_event, COUNT(*) AS transitions, COUNT(DISTINCT s) AS sessions,
  COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY month, event_name) AS share
FROM n GROUP BY 1, 2, 3
"""
)

# Reference SQL (DuckDB): every earlier event of the user is compared.
PURCHASE_SESSION_MATCH_SQL = with_flat(
    """
, p AS (SELECT ROW_NUMBER() OVER () AS i, * FROM flat WHERE event_name = 'purchase' AND session_id IS NULL)
, m AS (
  SELECT i, arg_max({'s': e.session_id, 't': e.event_timestamp}, (e.event_timestamp::HUGEINT * 100000000000 + e.ga_session_id)) AS m
  FROM p JOIN flat e ON e.user_pseudo_id = p.user_pseudo_id AND e.session_id IS NOT NULL AND e.event_timestamp <= p.event_timestamp GROUP BY 1
)
SELECT event_timestamp, user_pseudo_id, transaction_id, purchase_revenue, m.s AS matched_session_id, (event_timestamp - m.t) / 1e6 AS gap_seconds,
  m.s IS NOT NULL AND m.s NOT IN (SELECT session_id FROM flat WHERE event_name = 'purchase' AND session_id IS NOT NULL) AS adds_purchase_session
FROM p LEFT JOIN m USING (i)
"""
)

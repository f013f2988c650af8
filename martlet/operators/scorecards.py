"""Month-over-month scorecards and the revenue decomposition.

Revenue = sessions x session CVR x AOV. Comparisons pivot the two months' rows with
conditional aggregates over the (tiny) monthly mart, so no join pairs them up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.columns import point_change, relative_change
from martlet.operators.kpis import kpi_block, session_grain
from martlet.operators.segments import _date


def _pivot_two(monthly: DataFrame, cur: Column, prev: Column, measures: list[str]) -> DataFrame:
    """One row holding each measure for both months, or no row if either is missing."""
    rows = monthly.where(F.col("month").isin(cur, prev))
    aggs = [
        F.count(F.when(F.col("month") == cur, 1)).alias("_n_cur"),
        F.count(F.when(F.col("month") == prev, 1)).alias("_n_prev"),
    ]
    for m in measures:
        aggs.append(F.max(F.when(F.col("month") == cur, F.col(m))).alias(f"c_{m}"))
        aggs.append(F.max(F.when(F.col("month") == prev, F.col(m))).alias(f"p_{m}"))
    return rows.agg(*aggs).where((F.col("_n_cur") > 0) & (F.col("_n_prev") > 0))


def current_month_kpi_mart(monthly: DataFrame, month, comparison=None) -> DataFrame:
    """One scorecard row: relative changes, and a point change for session CVR.

    No row when either month is missing from the monthly mart.
    """
    cur = _date(month)
    prev = F.add_months(cur, -1) if comparison is None else _date(comparison)
    measures = ["revenue", "sessions", "session_cvr", "aov", "revenue_per_session", "orders"]
    wide = _pivot_two(monthly, cur, prev, measures)
    out = [cur.alias("current_month"), prev.alias("comparison_month")]
    for m in measures:
        value = F.col(f"c_{m}")
        out.append(value.cast("long" if m in ("sessions", "orders") else "double").alias(m))
        if m == "session_cvr":
            out.append(point_change(f"c_{m}", f"p_{m}").alias("session_cvr_mom_point"))
        else:
            out.append(relative_change(f"c_{m}", f"p_{m}").alias(f"{m}_mom_pct"))
    return wide.select(*out)


def revenue_effects(before: list[Column], now: list[Column]) -> list[Column]:
    """Revenue change from sessions, CVR and AOV, substituted one at a time in this order.

    Both lists hold sessions, session CVR and AOV of a month. The three effects sum to
    the change of their product.
    """
    (s0, c0, a0), (s1, c1, a1) = before, now
    return [(s1 - s0) * c0 * a0, s1 * (c1 - c0) * a0, s1 * c1 * (a1 - a0)]


def revenue_attribution(monthly: DataFrame, month, comparison=None) -> DataFrame:
    """Split the revenue change into sessions, CVR and AOV effects, one factor at a time.

    No row when either month is missing. See revenue_effects for the split.
    """
    cur = _date(month)
    prev = F.add_months(cur, -1) if comparison is None else _date(comparison)
    wide = _pivot_two(monthly, cur, prev, ["revenue", "sessions", "session_cvr", "aov"])
    factors = ["sessions", "session_cvr", "aov"]
    before, now = ([F.col(f"{side}_{m}").cast("double") for m in factors] for side in ("p", "c"))
    sessions_effect, cvr_effect, aov_effect = revenue_effects(before, now)
    return wide.select(
        cur.alias("month"),
        prev.alias("comparison_month"),
        F.col("p_revenue").cast("double").alias("previous_revenue"),
        F.col("c_revenue").cast("double").alias("current_revenue"),
        (F.col("c_revenue") - F.col("p_revenue")).cast("double").alias("revenue_change"),
        sessions_effect.alias("sessions_effect"),
        cvr_effect.alias("cvr_effect"),
        aov_effect.alias("aov_effect"),
    )


def trailing_period_comparison(ev: DataFrame, end=None, days: int = 28) -> DataFrame:
    """KPIs of the `days` dates ending on `end` against the `days` dates before.

    `end` defaults to the latest event date, resolved as a scalar subquery. Distinct
    counts are exact over each span. The two span rows are pivoted into one row to
    compute the changes and stacked back, so both spans always appear.
    """
    end_col = ev.agg(F.max("event_dt")).scalar() if end is None else _date(end)
    age = F.datediff(end_col, F.col("event_dt"))
    span = F.when((age >= 0) & (age < days), F.lit("recent")).when((age >= days) & (age < 2 * days), F.lit("prior"))
    tagged = ev.withColumn("span", span).where(F.col("span").isNotNull())
    block = kpi_block(session_grain(tagged, ["span"]), ["span"])
    counts = ["sessions", "users", "purchasers", "purchase_sessions", "orders"]
    doubles = ["revenue", "session_cvr", "user_cvr", "aov", "revenue_per_session"]
    aggs = []
    for m in counts + doubles:
        for tag in ("recent", "prior"):
            aggs.append(F.max(F.when(F.col("span") == tag, F.col(m))).alias(f"{tag}_{m}"))
    wide = block.agg(*aggs)
    for m in counts:
        for tag in ("recent", "prior"):
            wide = wide.withColumn(f"{tag}_{m}", F.coalesce(F.col(f"{tag}_{m}"), F.lit(0)).cast("long"))
    wide = wide.select(
        "*",
        relative_change("recent_revenue", "prior_revenue").alias("revenue_change"),
        relative_change("recent_sessions", "prior_sessions").alias("sessions_change"),
        relative_change("recent_aov", "prior_aov").alias("aov_change"),
        point_change("recent_session_cvr", "prior_session_cvr").alias("session_cvr_point"),
    )
    changes = ["revenue_change", "sessions_change", "aov_change", "session_cvr_point"]
    rows = []
    for offset, tag in enumerate(("recent", "prior")):
        vals = ", ".join(f"{tag}_{m}" for m in counts + doubles)
        chg = ", ".join(changes) if tag == "recent" else ", ".join("CAST(NULL AS DOUBLE)" for _ in changes)
        rows.append(f"'{tag}', {offset}, {vals}, {chg}")
    names = ", ".join(["span", "_offset"] + counts + doubles + changes)
    long = wide.selectExpr(f"stack(2, {', '.join(rows)}) AS ({names})")
    return long.select(
        "span",
        F.date_sub(end_col, F.col("_offset") * days + (days - 1)).alias("start_date"),
        F.date_sub(end_col, F.col("_offset") * days).alias("end_date"),
        *counts,
        *doubles,
        *changes,
    )

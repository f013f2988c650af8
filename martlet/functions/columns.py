"""Scalar Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_SET = "(not set)"

# Channel grouping of a (source, medium) pair: the first rule that holds wins.
# Comparisons are exact, case-sensitive text with no trimming, so 'Email' or
# 'email ' fall through to Other.
CHANNEL_RULES: list[tuple[str, str, tuple[str, ...]]] = [
    ("Organic Search", "medium", ("organic",)),
    ("Paid Search", "medium", ("cpc", "ppc", "paidsearch")),
    ("Email", "medium", ("email",)),
    ("Referral", "medium", ("referral",)),
    ("Affiliate", "medium", ("affiliate",)),
]
DIRECT_SOURCE = "(direct)"
DIRECT_MEDIUM = "(none)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_param(params="event_params", key: str = "ga_session_id", field: str = "int_value") -> Column:
    """Value field of the first parameter whose key is exactly `key`; NULL when absent.

    A repeated key does not fail the row: later entries are ignored. The lookup finds
    the key's position in the array of keys and reads that element of the value
    field's array, so it needs no lambda and stays in generated code.
    """
    arr = _col(params)
    position = F.array_position(arr["key"], F.lit(key)).cast("int")
    return F.get(arr["value"][field], position - 1)


def has_event_param(params="event_params", key: str = "ga_session_id") -> Column:
    """Whether any parameter has exactly the key `key`."""
    return F.array_contains(_col(params)["key"], F.lit(key))


def session_key(user="user_pseudo_id", session_number="ga_session_id") -> Column:
    """User id, a dash, then the session number; NULL if either part is NULL."""
    return F.concat(_col(user), F.lit("-"), _col(session_number).cast("string"))


def source_medium(source="source", medium="medium") -> Column:
    """'source / medium' label, each part defaulting to '(not set)'."""
    return F.concat(
        F.coalesce(_col(source), F.lit(NOT_SET)), F.lit(" / "), F.coalesce(_col(medium), F.lit(NOT_SET))
    )


def channel_group(source="source", medium="medium") -> Column:
    """Default channel group of a traffic source and medium (see CHANNEL_RULES)."""
    src, med = _col(source), _col(medium)
    expr = None
    for label, field, values in CHANNEL_RULES:
        target = med if field == "medium" else src
        cond = target.isin(*values)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when((src == DIRECT_SOURCE) | (med == DIRECT_MEDIUM), F.lit("Direct")).otherwise(F.lit("Other"))


def ratio_or_null(num, den) -> Column:
    """num / den as double, NULL when den is 0 or either side is NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ratio_or_zero(num, den) -> Column:
    """num / den as double, 0 when den is 0 (the dashboard rollup convention)."""
    return F.coalesce(ratio_or_null(num, den), F.lit(0.0))


def relative_change(current, previous) -> Column:
    """(current - previous) / previous as a fraction; NULL when previous is 0 or NULL."""
    cur, prev = _col(current).cast("double"), _col(previous).cast("double")
    return F.try_divide(cur - prev, prev)


def point_change(current, previous) -> Column:
    """current - previous, for rates whose change is read in points."""
    return _col(current).cast("double") - _col(previous).cast("double")


def month_start(d) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(d), "month")


def week_start(d) -> Column:
    """Monday on or before the date (ISO week start), as a date."""
    return F.trunc(_col(d), "week")


def weekday_index(d) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(_col(d))


def weekday_name(d) -> Column:
    """'Mon' through 'Sun'."""
    return F.date_format(_col(d), "E")


def week_of_month(d) -> Column:
    """floor((day of month - 1) / 7) + 1, from 1 to 5."""
    return (F.floor((F.dayofmonth(_col(d)) - 1) / 7) + 1).cast("int")

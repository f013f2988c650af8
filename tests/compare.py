"""Row-set comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if hasattr(v, "date") and not isinstance(v, str) and hasattr(v, "hour"):
        return v.date()
    return v


def assert_same_rows(spark_rows: list[dict], ref_rows: list[dict], keys: list[str], rel: float = 1e-9):
    """Equal as keyed row sets; doubles within a relative tolerance, NULLs equal."""
    assert len(spark_rows) == len(ref_rows), f"row count {len(spark_rows)} != {len(ref_rows)}"

    def key(r):
        return tuple((0, "") if _norm(r[k]) is None else (1, str(_norm(r[k]))) for k in keys)

    a = sorted(spark_rows, key=key)
    b = sorted(ref_rows, key=key)
    for ra, rb in zip(a, b):
        for col in ra:
            x, y = _norm(ra[col]), _norm(rb[col])
            if x is None or y is None:
                assert x is None and y is None, f"{col}: {x!r} != {y!r} in {ra}"
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), f"{col}: {x} != {y} in {ra}"
            else:
                assert x == y, f"{col}: {x!r} != {y!r} in {ra}"

"""Row-set comparison with a numeric tolerance."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def same_rows(spark_df, duck_rows, columns, rel=1e-6, abs_tol=1e-9, key=None):
    """Assert the Spark result and the DuckDB rows hold the same rows."""
    pdf = spark_df.toPandas()
    assert list(pdf.columns) == list(columns), (list(pdf.columns), list(columns))
    left = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), (len(left), len(right))
    idx = key if key is not None else list(range(len(columns)))
    left.sort(key=lambda r: _key([r[i] for i in idx]))
    right.sort(key=lambda r: _key([r[i] for i in idx]))
    for a, b in zip(left, right):
        for name, x, y in zip(columns, a, b):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) \
                    and not isinstance(x, bool) and not isinstance(y, bool):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), \
                    (name, a, b)
            else:
                assert x == y, (name, a, b)

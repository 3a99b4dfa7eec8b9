"""Row-level encodings: calendar parts, cyclical features, bins and flags."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations in calendar order, for months 1 to 12.
MONTH_LABELS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Compass sectors of a bearing in degrees: right-closed bins with their labels.
# (0, 45] N, (45, 135] E, (135, 225] S, (225, 315] W, (315, 360] N.
COMPASS_EDGES = (0.0, 45.0, 135.0, 225.0, 315.0, 360.0)
COMPASS_LABELS = ("N", "E", "S", "W", "N")

# Sector names in the order reports list them.
COMPASS_ORDER = ("N", "E", "S", "W")

# Standard primary sky-cover codes, from clear to overcast.
SKY_CODES = ("CLR", "FEW", "SCT", "BKN", "OVC")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def labelled_bins(c: str | Column, edges: Sequence[float], labels: Sequence[str],
                  include_lowest: bool = False) -> Column:
    """Right-closed bins ``(edges[i], edges[i+1]]`` with repeatable labels.

    A value equal to the first edge has no bin unless ``include_lowest``;
    values outside the edges are NULL.
    """
    x = _col(c)
    expr = None
    for i, label in enumerate(labels):
        lo, hi = float(edges[i]), float(edges[i + 1])
        cond = (x > lo) & (x <= hi)
        if i == 0 and include_lowest:
            cond = (x >= lo) & (x <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def compass_sector(degrees: str | Column) -> Column:
    """Compass sector of a bearing; calm (exactly 0) and values outside (0, 360] are NULL."""
    return labelled_bins(degrees, COMPASS_EDGES, COMPASS_LABELS)


def position_in(c: str | Column, levels: Sequence[str], base: int = 1) -> Column:
    """Position of a value in a fixed level list (``base`` for the first), else NULL."""
    x = _col(c)
    expr = None
    for i, level in enumerate(levels):
        cond = x == F.lit(level)
        expr = (F.when(cond, F.lit(i + base)) if expr is None
                else expr.when(cond, F.lit(i + base)))
    return expr


def month_label(c: str | Column) -> Column:
    """Jan to Dec for months 1 to 12, NULL otherwise."""
    m = _col(c)
    return F.when(m.between(1, 12),
                  F.try_element_at(F.array(*[F.lit(x) for x in MONTH_LABELS]), m.cast("int")))


def cyclical(c: str | Column, period: float) -> tuple[Column, Column]:
    """Sine and cosine of 2 pi x / period."""
    angle = _col(c).cast("double") * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def hhmm_hour(c: str | Column) -> Column:
    """Hour of an HHMM integer by floor division; minutes are not validated."""
    return F.floor(_col(c) / F.lit(100)).cast("int")


def value_flag(c: str | Column, value) -> Column:
    """1 where the column equals ``value`` (NULL-safe), else 0."""
    return _col(c).eqNullSafe(F.lit(value)).cast("int")


def half_even(c: str | Column, scale: int = 0) -> Column:
    """Round half to even."""
    return F.bround(_col(c), scale)


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(date: str | Column, days_after: int = 0) -> Column:
    """00:00 UTC of a date plus ``days_after`` days, as a timestamp."""
    return F.timestamp_micros((F.unix_date(_col(date)) + F.lit(days_after)).cast("long")
                              * F.lit(MICROS_PER_DAY))

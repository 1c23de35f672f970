"""Spreading date ranges over calendar months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.functions.dates import month_start


def month_range(first: Column, n: int) -> Column:
    """Array of ``n`` month starts beginning with the month of ``first``."""
    m = month_start(first)
    return F.sequence(m, F.add_months(m, n - 1), F.expr("INTERVAL 1 MONTH"))


def expand_months(
    df: DataFrame,
    start_col: str,
    end_col: str,
    month_col: str = "month",
    window_first: Column | None = None,
    window_last: Column | None = None,
    prorate: tuple[str, ...] = (),
) -> DataFrame:
    """One row per month that a row's ``[start, end]`` range touches.

    A NULL start gives no row; a NULL end means the start day alone; a range
    ending in a month before its start month gives no row. Months are clipped
    to ``[window_first, window_last]`` (month starts) when given. Columns in
    ``prorate`` are scaled by the share of the range's calendar days that fall
    in each month, so they still sum to the original over all months; other
    columns repeat in full.
    """
    start = F.col(start_col)
    end = F.coalesce(F.col(end_col), start)
    lo = month_start(start)
    hi = month_start(end)
    if window_first is not None:
        lo = F.greatest(lo, window_first)
    if window_last is not None:
        hi = F.least(hi, window_last)
    ok = start.isNotNull() & (lo <= hi)
    if prorate:
        ok = ok & (end >= start)
    # Filter before building the sequence: an inverted range would raise.
    rows = df.where(ok).withColumn(
        month_col, F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
    )
    if prorate:
        m = F.col(month_col)
        days = F.datediff(end, start) + 1
        overlap = F.datediff(F.least(end, F.last_day(m)), F.greatest(start, m)) + 1
        for c in prorate:
            rows = rows.withColumn(c, F.col(c) * overlap / days)
    return rows

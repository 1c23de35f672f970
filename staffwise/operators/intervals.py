"""Interval lookup: which validity periods cover a date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def covers(date: Column, start: Column, end: Column) -> Column:
    """Closed ``[start, end]`` covers the date; a NULL end is open."""
    return (start <= date) & (end.isNull() | (date <= end))


def covering_intervals(
    probes: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    date_col: str,
    start_col: str,
    end_col: str,
    how: str = "left",
) -> DataFrame:
    """Join each probe to every interval of the same key that covers its date.

    The join is an equi-join on the keys with the range as a residual
    condition, so Spark hashes or sorts on the keys and never builds a
    cartesian product; a skewed key is split by adaptive skew-join handling.
    Interval columns must not clash with probe columns except for the keys.
    """
    keys = list(keys)
    p = probes.alias("_p")
    i = intervals.alias("_i")
    cond = [F.col(f"_p.{k}") == F.col(f"_i.{k}") for k in keys]
    cond.append(covers(F.col(f"_p.{date_col}"), F.col(f"_i.{start_col}"), F.col(f"_i.{end_col}")))
    joined = p.join(i, cond, how)
    return joined.select("_p.*", *[F.col(f"_i.{c}") for c in intervals.columns if c not in keys])

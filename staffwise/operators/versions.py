"""Keeping the newest version of each keyed row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (compared in sequence).

    Implemented as a ``max_by`` aggregation rather than a ranking window, so
    Spark reduces each key map-side before the shuffle and never sorts the
    whole table. Rows with a NULL order value lose to any other row. When the
    order ties, rows must be identical for the result to be deterministic; add
    tie-breaking columns to ``order`` otherwise.
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    payload = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(payload, rank).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns])
    )

"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size that is broadcast on purpose.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate for ``df``, read from its plan statistics.

    Nothing is executed; for a Parquet scan the estimate follows the file sizes
    of the columns read.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def small_side(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if its estimated size is within ``limit_bytes``.

    Policy tables (pay bands, calendars) stay small however many people there
    are; this check keeps that promise honest. Beyond the limit no hint is
    given and the planner picks a shuffle join, with adaptive execution free
    to broadcast after measuring the real size.
    """
    return F.broadcast(df) if estimated_bytes(df) <= limit_bytes else df

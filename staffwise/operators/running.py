"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_before(df: DataFrame, keys: Sequence[str], coarse: Sequence[str], fine: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    A group (``keys``) is ordered by ``coarse``, then ``fine``. Only rows that agree in
    both ``keys`` and ``coarse`` share a task; the totals of earlier parts are carried
    over from a summary with one row per part. Choose ``coarse`` so that a part of the
    largest group is small. Key columns must not be NULL.
    """
    part = [*keys, *coarse]
    earlier = Window.partitionBy(*keys).orderBy(*coarse).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*part).orderBy(*fine).rowsBetween(Window.unboundedPreceding, -1)
    carried = df.groupBy(*part).agg(F.sum(value).alias("_part")).select(
        *part, F.coalesce(F.sum("_part").over(earlier), F.lit(0.0)).alias("_carried"))
    rows = df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0.0)))
    return rows.join(carried, part).withColumn(name, F.col("_inside") + F.col("_carried")).drop("_inside", "_carried")

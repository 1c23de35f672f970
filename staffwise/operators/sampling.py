"""Exact-size repeatable samples without sending the population through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_SHIFT = 48


def sample_exact(df: DataFrame, key: str, k: Column, seed: int) -> DataFrame:
    """``k`` distinct rows of ``df`` chosen by a seeded hash of ``key``.

    Every key gets a pseudo-random 64-bit hash of (seed, key); the sample is
    the ``k`` smallest hashes (all rows when ``k`` exceeds them), so the same seed and data always give the same
    sample and each key is equally likely to be drawn. The threshold is found
    without sorting the population: hashes are counted in 65,536 buckets by
    their top bits, a running total over those counts finds the bucket where
    the k-th hash falls, and only that bucket is ranked. ``k`` may be a
    scalar expression such as an aggregate of ``df``.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    pop = df.select("*", h.alias("_h")).withColumn("_b", F.shiftright("_h", _BUCKET_SHIFT))
    counts = pop.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # Asking for more rows than exist gives the whole population.
    k = F.least(k, counts.agg(F.sum("_n")).scalar())
    # One row per occupied bucket: at most 65,536 rows in this running total.
    running = counts.withColumn(
        "_upto", F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    cut = running.where((F.col("_upto") - F.col("_n") < k) & (F.col("_upto") >= k))
    cut_bucket = cut.select("_b").scalar()
    taken_before = cut.select(F.col("_upto") - F.col("_n")).scalar()
    below = pop.where(F.col("_b") < cut_bucket)
    edge = pop.where(F.col("_b") == cut_bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("_b").orderBy("_h", key))
    )
    edge = edge.where(F.col("_r") <= k - taken_before).drop("_r")
    return below.unionByName(edge).drop("_h", "_b")

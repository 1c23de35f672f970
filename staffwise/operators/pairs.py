"""Pairs of date ranges of the same key that share at least one day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overlapping_pairs(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    order_cols: Sequence[str],
    bucket: str = "month",
) -> DataFrame:
    """Every pair (a, b) of rows with equal keys whose closed ranges overlap.

    ``a`` precedes ``b`` in ``order_cols`` (which must tell any two rows apart).
    A NULL end is open. Output columns are ``a_<col>`` and ``b_<col>`` for
    every input column plus ``overlap_days`` (NULL when both are open).

    A self-join on the key alone would compare all pairs of a person's rows.
    Instead each row is copied into the ``bucket`` periods (month or year) it
    spans and rows meet only inside a shared period; a pair is kept once, in
    the period where the later of the two starts falls. Open ends are capped
    at the key's latest start, because any overlap begins by then, so the
    copies stay bounded and comparisons track the number of true overlaps.
    """
    keys = list(keys)
    unit = {"month": "month", "year": "year"}[bucket]
    step = F.expr("INTERVAL 1 MONTH") if unit == "month" else F.expr("INTERVAL 1 YEAR")
    bound = df.groupBy(*keys).agg(F.max(start_col).alias("_bound"))
    rows = df.join(bound, keys)
    last = F.least(F.coalesce(F.col(end_col), F.col("_bound")), F.col("_bound"))
    rows = rows.where(F.trunc(F.col(start_col), unit) <= F.trunc(last, unit)).withColumn(
        "_p", F.explode(F.sequence(F.trunc(F.col(start_col), unit), F.trunc(last, unit), step))
    ).drop("_bound")
    cols = df.columns
    a = rows.select(*[F.col(c).alias(f"a_{c}") for c in cols], F.col("_p").alias("_pa"))
    b = rows.select(*[F.col(c).alias(f"b_{c}") for c in cols], F.col("_p").alias("_pb"))
    a_start, b_start = F.col(f"a_{start_col}"), F.col(f"b_{start_col}")
    a_end, b_end = F.col(f"a_{end_col}"), F.col(f"b_{end_col}")
    a_key = F.struct(*[F.col(f"a_{c}") for c in order_cols])
    b_key = F.struct(*[F.col(f"b_{c}") for c in order_cols])
    cond = [F.col(f"a_{k}") == F.col(f"b_{k}") for k in keys] + [
        F.col("_pa") == F.col("_pb"),
        a_key < b_key,
        a_start <= F.coalesce(b_end, a_start),
        b_start <= F.coalesce(a_end, b_start),
        F.col("_pa") == F.trunc(F.greatest(a_start, b_start), unit),
    ]
    pairs = a.join(b, cond)
    overlap = F.datediff(F.least(a_end, b_end), F.greatest(a_start, b_start)) + 1
    return pairs.drop("_pa", "_pb").withColumn("overlap_days", overlap)

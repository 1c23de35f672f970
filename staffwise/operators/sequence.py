"""Previous and next rows in date order, without one task per key.

``lag`` and ``lead`` over a window partitioned by key put each key's rows in
one task. Here rows are ordered inside (key, month) partitions; the first row
of a month takes its neighbour from the nearest earlier month through a small
table of per-(key, month) last rows, which has at most one row per key and
month. The result equals ``lag``/``lead`` over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions.dates import month_index

_B = "_seq_bucket"


def neighbour_rows(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    tie_cols: Sequence[str],
    payload: Sequence[str],
    direction: str = "previous",
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``<prefix><col>`` for each payload column from the neighbouring row.

    Rows of a key are ordered by ``date_col`` then ``tie_cols`` (which should
    tell a key's rows apart); ``direction`` is ``previous`` or ``next``. The
    first (or last) row of a key gets NULLs. Rows with a NULL date are
    returned with NULL neighbours and take no part.
    """
    keys, ties, payload = list(keys), list(tie_cols), list(payload)
    forward = direction == "next"
    if direction not in ("previous", "next"):
        raise ValueError("direction is 'previous' or 'next'")
    order_cols = [date_col, *ties]
    rows = df.where(F.col(date_col).isNotNull()).withColumn(_B, month_index(date_col))
    value = F.struct(*[F.col(c).alias(c) for c in payload])
    rank = F.struct(*[F.col(c).alias(c) for c in order_cols])
    order = [F.col(c).desc() if forward else F.col(c).asc() for c in order_cols]

    inside = F.lag(value).over(Window.partitionBy(*keys, _B).orderBy(*order))
    rows = rows.withColumn("_inside", inside)

    # Last row of each (key, month) in scan order, then the one of the month before it.
    pick = F.min_by(value, rank) if forward else F.max_by(value, rank)
    ends = rows.groupBy(*keys, _B).agg(pick.alias("_end"))
    month_order = F.col(_B).desc() if forward else F.col(_B).asc()
    carry = ends.select(*keys, _B, F.lag("_end").over(Window.partitionBy(*keys).orderBy(month_order)).alias("_carry"))

    out = rows.join(carry, [*keys, _B], "left")
    nb = F.coalesce(F.col("_inside"), F.col("_carry"))
    out = out.select(*df.columns, *[nb[c].alias(f"{prefix}{c}") for c in payload])
    undated = df.where(F.col(date_col).isNull()).select(
        *df.columns, *[F.lit(None).cast(dict(df.dtypes)[c]).alias(f"{prefix}{c}") for c in payload]
    )
    return out.unionByName(undated)

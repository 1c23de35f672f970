"""Merging date ranges into maximal spells (gaps and islands)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions.dates import month_index

_OPEN = dt.date(9999, 12, 31)
_B = "_rng_bucket"
_E = "_rng_end"


def merge_ranges(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_days: int,
    spell_col: str = "spell_start",
) -> DataFrame:
    """Tag each row with the start of the spell it belongs to.

    Rows of one key chain into a spell while each starts no more than
    ``gap_days`` after the latest end seen so far (``gap_days=1`` joins
    adjacent ranges, ``0`` only overlapping ones). A NULL end is open and
    absorbs every later start. Group by ``keys + [spell_col]`` to get each
    spell's end and totals. Rows need a start; drop inverted ranges first.

    The running "latest end so far" and "start of the current spell" are
    computed inside (key, start month) partitions and carried across months
    through per-(key, month) summaries, so a key with a very long history is
    spread over many tasks rather than scanned in one.
    """
    keys = list(keys)
    start = F.col(start_col)
    rows = df.withColumn(_E, F.coalesce(F.col(end_col), F.lit(_OPEN))).withColumn(_B, month_index(start_col))
    order = [start, F.col(_E)]
    in_month = Window.partitionBy(*keys, _B).orderBy(*order)
    by_month = Window.partitionBy(*keys).orderBy(_B)
    before = Window.unboundedPreceding

    # Latest end among all earlier rows: inside the month, then from earlier months.
    rows = rows.withColumn("_reach_in", F.max(_E).over(in_month.rowsBetween(before, -1)))
    month_ends = rows.groupBy(*keys, _B).agg(F.max(_E).alias("_month_end"))
    reach_carry = month_ends.select(
        *keys, _B, F.max("_month_end").over(by_month.rowsBetween(before, -1)).alias("_reach_carry")
    )
    rows = rows.join(reach_carry, [*keys, _B], "left")
    reach = F.greatest("_reach_in", "_reach_carry")
    # date_add on the open sentinel would overflow; an open reach absorbs everything.
    starts_new = reach.isNull() | ((reach < F.lit(_OPEN)) & (start > F.date_add(reach, gap_days)))
    rows = rows.withColumn("_new_start", F.when(starts_new, start))

    # Start of the current spell: the latest new-spell start so far.
    rows = rows.withColumn(
        "_spell_in", F.last("_new_start", ignorenulls=True).over(in_month.rowsBetween(before, Window.currentRow))
    )
    month_spells = rows.groupBy(*keys, _B).agg(F.max("_new_start").alias("_month_spell"))
    spell_carry = month_spells.select(
        *keys, _B, F.last("_month_spell", ignorenulls=True).over(by_month.rowsBetween(before, -1)).alias("_spell_carry")
    )
    rows = rows.join(spell_carry, [*keys, _B], "left")
    return rows.withColumn(spell_col, F.coalesce("_spell_in", "_spell_carry")).drop(
        _B, _E, "_reach_in", "_reach_carry", "_new_start", "_spell_in", "_spell_carry"
    )


def open_end(c: str) -> Column:
    """Turn the internal open-end sentinel back into NULL."""
    return F.when(F.col(c) < F.lit(_OPEN), F.col(c))


def end_or_open(c: str) -> Column:
    """An end date with NULL read as open, for max() over a spell."""
    return F.coalesce(F.col(c), F.lit(_OPEN))

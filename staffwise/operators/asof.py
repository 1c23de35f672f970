"""As-of lookup: the nearest history date on either side of each probe date.

Spark has no as-of join. Joining on the key with a range condition would
compare every probe with every change of the same key, so instead probes and
history dates are unioned and ordered, and a running ``last(..., ignorenulls)``
carries the nearest history date to each probe.

To keep a heavy key (one person with a very long history) from landing in a
single task, the running scan is partitioned by key *and* month. A probe whose
month holds no usable history date takes the carry from a second, much smaller
scan over per-(key, month) summaries, which has at most one row per key and
month. Both scans together cost one shuffle of the inputs plus shuffles of the
summaries; no pair of rows is ever materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions.dates import month_index

_D = "_asof_d"
_B = "_asof_b"
_PROBE = "_asof_probe"
_FLAG = "_asof_flag"


def asof_dates(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    history_date_col: str,
    before: str | None = "date_before",
    after: str | None = "date_after",
    strict_before: bool = False,
    strict_after: bool = False,
    flag_col: str | None = None,
) -> DataFrame:
    """Nearest history dates before and after each distinct probe (keys, date).

    Returns one row per distinct non-NULL (keys, ``date_col``) of ``probes`` with
    ``before`` = the latest history date on or before the probe date (strictly
    before with ``strict_before``) and ``after`` = the earliest on or after it
    (strictly after with ``strict_after``); NULL when that side has none. Pass
    ``None`` for a side that is not needed. History rows with a NULL key or date
    are ignored. Keys compare exactly.

    With ``flag_col`` (a boolean column of ``history``) the same sides are also
    computed over the flagged history rows only, as ``<before>_<flag_col>``
    and ``<after>_<flag_col>``, in the same scan.
    """
    keys = list(keys)
    sides = [s for s in (before, after) if s]
    if not sides:
        raise ValueError("ask for at least one side")

    def nonnull(df: DataFrame, col: str) -> DataFrame:
        cond = F.col(col).isNotNull()
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        return df.where(cond)

    # Neither input is de-duplicated up front (that would shuffle each of them
    # once more): repeated history dates do not change a running maximum, and
    # repeated probes are dropped inside the scan, where they sit side by side.
    p = nonnull(probes.select(*keys, date_col), date_col).select(*keys, F.col(date_col).alias(_D))
    h = nonnull(history, history_date_col).select(
        *keys,
        F.col(history_date_col).alias(_D),
        (F.col(flag_col).cast("boolean") if flag_col else F.lit(True)).alias(_FLAG),
    )
    p = p.withColumn(_B, month_index(_D))
    h = h.withColumn(_B, month_index(_D))

    # Channels: all history rows, and with a flag also the flagged ones only.
    channels = [("", F.lit(True))]
    if flag_col:
        channels.append((f"_{flag_col}", F.col(_FLAG)))
    hist_cols = {suffix: f"_asof_h{i}" for i, (suffix, _) in enumerate(channels)}

    probe_rows = p.withColumn(_PROBE, F.lit(True))
    hist_rows = h.withColumn(_PROBE, F.lit(False))
    for suffix, cond in channels:
        probe_rows = probe_rows.withColumn(hist_cols[suffix], F.lit(None).cast("date"))
        hist_rows = hist_rows.withColumn(hist_cols[suffix], F.when(cond, F.col(_D)))
    rows = probe_rows.unionByName(hist_rows.drop(_FLAG))

    # Level 1: running scan inside each (key, month). At equal dates a history
    # row must precede the probe when the side is inclusive and follow it when
    # strict; booleans sort false first.
    def scan_order(descending: bool, strict: bool) -> Window:
        tie = ~F.col(_PROBE) if strict else F.col(_PROBE)
        d = F.col(_D).desc() if descending else F.col(_D).asc()
        return Window.partitionBy(*keys, _B).orderBy(d, tie.asc())

    def scan_window(descending: bool, strict: bool) -> Window:
        return scan_order(descending, strict).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    side_specs = []
    if before:
        side_specs.append((before, scan_window(False, strict_before), F.max, False))
    if after:
        side_specs.append((after, scan_window(True, strict_after), F.min, True))
    # (output column, scan window, summary aggregate, descending months, history column)
    outputs = [
        (f"{name}{suffix}", w, agg, desc, hist_cols[suffix]) for name, w, agg, desc in side_specs for suffix, _ in channels
    ]
    # In scan order, a probe repeating the one just before it is a duplicate.
    first_w = scan_order(False, strict_before) if before else scan_order(True, strict_after)
    repeat = (F.lag(_PROBE).over(first_w) & (F.lag(_D).over(first_w) == F.col(_D))).cast("boolean")
    level1 = rows.select(
        *keys, _D, _B, _PROBE, repeat.alias("_repeat"),
        *[F.last(col, ignorenulls=True).over(w).alias(out) for out, w, _, _, col in outputs],
    ).where(F.col(_PROBE) & ~F.coalesce(F.col("_repeat"), F.lit(False))).drop("_repeat")

    # Level 2: carry from earlier (or later) months via per-month summaries.
    summary = _summaries(h, keys, outputs, channels, hist_cols).withColumn(_PROBE, F.lit(False))
    missing = F.lit(False)
    for out, *_ in outputs:
        missing = missing | F.col(out).isNull()
    need = level1.where(missing).select(*keys, _B).distinct().withColumn(_PROBE, F.lit(True))
    for c in summary.columns:
        if c not in need.columns:
            need = need.withColumn(c, F.lit(None).cast("date"))
    months = need.unionByName(summary)
    carries = []
    for out, _, _, desc, _ in outputs:
        b = F.col(_B).desc() if desc else F.col(_B).asc()
        w = Window.partitionBy(*keys).orderBy(b, (~F.col(_PROBE)).asc()).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        carries.append(F.last(f"_s_{out}", ignorenulls=True).over(w).alias(f"{out}_carry"))
    carry = months.select(*keys, _B, _PROBE, *carries).where(F.col(_PROBE)).drop(_PROBE)

    out = level1.drop(_PROBE).join(carry, [*keys, _B], "left")
    return out.select(
        *keys,
        F.col(_D).alias(date_col),
        *[F.coalesce(F.col(o), F.col(f"{o}_carry")).alias(o) for o, *_ in outputs],
    )


def _summaries(h: DataFrame, keys, outputs, channels, hist_cols) -> DataFrame:
    """Per (key, month): the latest (before sides) or earliest (after sides) history date per channel."""
    conds = dict(channels)
    aggs = []
    for out, _, agg, _, col in outputs:
        suffix = next(s for s, c in hist_cols.items() if c == col)
        aggs.append(agg(F.when(conds[suffix], F.col(_D))).alias(f"_s_{out}"))
    return h.groupBy(*keys, _B).agg(*aggs)

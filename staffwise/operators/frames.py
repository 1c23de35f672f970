"""Table-shaping helpers: conforming headers, projecting what exists, counts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class MissingColumnError(ValueError):
    """A required column has none of its accepted spellings in the table."""


def _norm_header(name: str) -> str:
    return " ".join(name.strip().lower().replace("_", " ").split())


def conform_columns(
    df: DataFrame, aliases: Mapping[str, Sequence[str]], required: Iterable[str] = ()
) -> DataFrame:
    """Rename columns to target names, taking the first alias present.

    Headers compare trimmed, lower-cased, with underscores read as spaces. A
    target with no alias present is left out, unless it is ``required``, in
    which case ``MissingColumnError`` is raised; nothing is skipped silently.
    Only the schema is inspected; the result is a single ``select``.
    """
    present = {_norm_header(c): c for c in df.columns}
    picks = []
    for target, names in aliases.items():
        found = next((present[_norm_header(n)] for n in (target, *names) if _norm_header(n) in present), None)
        if found is None:
            if target in set(required):
                raise MissingColumnError(f"no column for {target!r}; tried {[target, *names]}")
            continue
        picks.append(F.col(f"`{found}`").alias(target))
    return df.select(*picks)


def select_present(df: DataFrame, columns: Sequence[str] = (), containing: Sequence[str] = ()) -> DataFrame:
    """Project the listed columns that exist, plus any whose name contains a word."""
    words = [w.lower() for w in containing]
    keep = [c for c in df.columns if c in set(columns) or any(w in c.lower() for w in words)]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def value_counts(df: DataFrame, col: str, top: int | None = None) -> DataFrame:
    """Frequencies of the non-NULL values of ``col``, most frequent first.

    With ``top`` only the first ``top`` values are returned (ties broken by
    value), which is the report's size, not a cap on the counting.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    ordered = counts.orderBy(F.col("count").desc(), F.col(col).asc())
    return ordered.limit(top) if top else ordered


def top_k(df: DataFrame, order: Sequence, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (give a full tie-break) with their rank.

    Spark keeps only the best ``k`` rows per task before merging, so the
    ranking window sees ``k`` rows at most.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *df.columns)


def check_domain(df: DataFrame, col: str, allowed: Iterable[str]) -> DataFrame:
    """Every distinct value of ``col`` (NULL included) with its rows and whether it is allowed."""
    allowed = list(allowed)
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "allowed", F.coalesce(F.col(col).isin(*allowed), F.lit(False))
    )


def match_coverage(df: DataFrame, marker: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows and rows whose ``marker`` is NULL (no match found), overall or per group."""
    agg = [F.count(F.lit(1)).alias("rows"), F.count_if(F.col(marker).isNull()).alias("unmatched")]
    return df.groupBy(*by).agg(*agg) if by else df.agg(*agg)


def filter_keys(df: DataFrame, col: str, keys) -> DataFrame:
    """Keep rows whose ``col`` is in ``keys``: a list of values, or a DataFrame
    with that column (a semi-join, so the key table is never collected)."""
    if isinstance(keys, DataFrame):
        return df.join(keys.select(col).distinct(), col, "left_semi")
    return df.where(F.col(col).isin(*list(keys)))

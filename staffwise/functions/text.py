"""Text normalisation for join keys and comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks).

    Spark's ``trim`` removes spaces only, so exports padded with tabs need this.
    """
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL or empty text, so that blank keys never match each other."""
    c = _c(c)
    return F.when(F.length(c) > 0, c)


def norm_email(c: Column | str, all_whitespace: bool = False) -> Column:
    """Join key for an email: trimmed, lower-cased, NULL when blank.

    ``all_whitespace`` strips tabs and line breaks too (roster exports carry them).
    """
    s = strip_ws(c) if all_whitespace else F.trim(_c(c))
    return blank_to_null(F.lower(s))


def fold(c: Column | str) -> Column:
    """Case-folded, space-trimmed text for case-insensitive equality."""
    return F.upper(F.trim(_c(c)))


def norm_key(c: Column | str) -> Column:
    """Folded text with inner runs of white space collapsed to one space."""
    return F.lower(F.regexp_replace(strip_ws(c), r"\s+", " "))

"""Date expressions: effective dates, month and week buckets, lenient parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text formats seen in pay-band sheets, tried in this order.
BAND_DATE_FORMATS = ("MMMM d, yyyy", "MMM d, yyyy", "yyyy-MM-dd")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def effective_date(salary_start: Column | str = "salary_start_date", hire: Column | str = "start_date") -> Column:
    """The date a pay record takes effect: its salary start date, else the hire date."""
    return F.coalesce(_c(salary_start), _c(hire))


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_c(c), "month")


def month_index(c: Column | str) -> Column:
    """Months since year 0: a dense integer bucket for monthly partitioning."""
    c = _c(c)
    return F.year(c) * 12 + F.month(c) - 1


def week_start(c: Column | str) -> Column:
    """The Monday on or before the date."""
    c = _c(c)
    return F.date_sub(c, F.weekday(c))


def parse_text_date(c: Column | str, formats: Sequence[str] = BAND_DATE_FORMATS) -> Column:
    """First format that parses the trimmed text; NULL for blank or junk text."""
    t = F.trim(_c(c))
    return F.coalesce(*[F.try_to_date(t, fmt) for fmt in formats])

"""Generic DataFrame operators; they know column names only through parameters."""

from staffwise.operators.asof import asof_dates
from staffwise.operators.frames import (
    MissingColumnError,
    check_domain,
    conform_columns,
    filter_keys,
    match_coverage,
    select_present,
    top_k,
    value_counts,
)
from staffwise.operators.intervals import covering_intervals
from staffwise.operators.joins import small_side
from staffwise.operators.months import expand_months, month_range
from staffwise.operators.pairs import overlapping_pairs
from staffwise.operators.ranges import merge_ranges
from staffwise.operators.sampling import sample_exact
from staffwise.operators.sequence import neighbour_rows
from staffwise.operators.versions import latest_by

__all__ = [
    "asof_dates",
    "MissingColumnError",
    "check_domain",
    "conform_columns",
    "filter_keys",
    "match_coverage",
    "select_present",
    "top_k",
    "value_counts",
    "covering_intervals",
    "small_side",
    "expand_months",
    "month_range",
    "overlapping_pairs",
    "merge_ranges",
    "sample_exact",
    "neighbour_rows",
    "latest_by",
]

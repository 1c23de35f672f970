"""Column expressions shared by the jobs. All are native Spark expressions."""

from staffwise.functions.text import blank_to_null, fold, norm_email, norm_key, strip_ws
from staffwise.functions.dates import (
    effective_date,
    month_index,
    month_start,
    parse_text_date,
    week_start,
)
from staffwise.functions.lookups import (
    LEADERSHIP_ROLES,
    LEAVE_CATEGORIES,
    OFFICE_REGIONS,
    ORG_KIND_SPELLINGS,
    SENSITIVE_KEYWORDS,
    leave_category,
    org_kind,
    region_of_office,
)

__all__ = [
    "blank_to_null",
    "fold",
    "norm_email",
    "norm_key",
    "strip_ws",
    "effective_date",
    "month_index",
    "month_start",
    "parse_text_date",
    "week_start",
    "LEADERSHIP_ROLES",
    "LEAVE_CATEGORIES",
    "OFFICE_REGIONS",
    "ORG_KIND_SPELLINGS",
    "SENSITIVE_KEYWORDS",
    "leave_category",
    "org_kind",
    "region_of_office",
]

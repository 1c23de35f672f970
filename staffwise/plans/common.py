"""Building blocks shared by the jobs: cohorts, current versions, rosters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.functions import LEADERSHIP_ROLES, effective_date, fold, norm_email
from staffwise.operators import conform_columns, latest_by

# The staffing data was extracted on this day; reports default to it as "today".
EXTRACT_DATE = dt.date(2026, 7, 1)
# Pay history before this day is out of scope for the consulting cohort.
COHORT_FLOOR = dt.date(2016, 1, 1)
# Pay bands switch from nearest-salary steps to recorded steps on this day.
BAND_CUTOVER = dt.date(2022, 2, 1)


def as_date(d: dt.date | str) -> Column:
    """A date literal from a ``date`` or ISO text; bad text raises at once."""
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def with_effective_date(pay: DataFrame, name: str = "comp_effective_date") -> DataFrame:
    """Add the pay record's effective date: salary start, else hire date."""
    return pay.withColumn(name, effective_date("salary_start_date", "start_date"))


def consulting_cohort(
    pay: DataFrame,
    hired_from: dt.date | str = COHORT_FLOOR,
    or_status: str | None = None,
) -> DataFrame:
    """Pay rows of the CONSULTING division hired on or after ``hired_from``.

    Division compares trimmed and case-folded. With ``or_status`` a row whose
    folded status equals it is admitted whatever its hire date. A NULL hire
    date fails the date test.
    """
    hired = F.col("start_date") >= as_date(hired_from)
    if or_status is not None:
        hired = hired | (fold("user_status") == or_status.upper())
    return pay.where((fold("division") == "CONSULTING") & hired)


def current_entries(time_entries: DataFrame) -> DataFrame:
    """Newest version of every time entry (greatest ``updated_at`` per ``entry_id``)."""
    return latest_by(time_entries, ["entry_id"], ["updated_at"])


def merge_current(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge a batch into a current-entries table; newer ``updated_at`` wins.

    Idempotent: merging the same rows again, in any order or split into any
    batches, gives the same table.
    """
    return current_entries(current.unionByName(new_rows.select(*current.columns)))


def leadership_staff(staff: DataFrame) -> DataFrame:
    """Staff whose role is exactly one of the six leadership roles."""
    return staff.where(F.col("role").isin(*LEADERSHIP_ROLES))


# Header spellings of the org roster export, per conformed column.
ROSTER_ALIASES = {
    "seq": (),
    "email": ("work email", "employee email", "e-mail"),
    "department": ("dept",),
    "division": ("div",),
    "office_location": ("location", "office", "current office location"),
}


def roster_by_email(roster: DataFrame) -> DataFrame:
    """Newest roster line per normalised email (greatest ``seq``).

    Headers are taken by their accepted spellings (``ROSTER_ALIASES``), so
    exports naming them differently conform alike. Emails are stripped of
    all surrounding white space and lower-cased; blank emails are dropped so
    they never match.
    """
    r = conform_columns(roster, ROSTER_ALIASES, required=("seq", "email"))
    for c in ("department", "division", "office_location"):
        if c not in r.columns:
            r = r.withColumn(c, F.lit(None).cast("string"))
    r = r.select(
        norm_email("email", all_whitespace=True).alias("email"), "seq", "department", "division", "office_location"
    ).where(F.col("email").isNotNull())
    return latest_by(r, ["email"], ["seq"])


def title_dates(title_changes: DataFrame, with_null_titles: bool = False) -> DataFrame:
    """Distinct (employee_number, title_change_date, title) of the title history."""
    t = title_changes.where(F.col("employee_number").isNotNull() & F.col("title_change_date").isNotNull())
    if not with_null_titles:
        t = t.where(F.col("title").isNotNull())
    return t.select("employee_number", "title_change_date", "title").distinct()


def pay_probes(pay: DataFrame, *extra: str) -> DataFrame:
    """Distinct (employee_number, comp_effective_date, extra...) with a date."""
    p = with_effective_date(pay)
    return p.select("employee_number", "comp_effective_date", *extra).where(
        F.col("comp_effective_date").isNotNull()
    ).distinct()


def org_rows(org: DataFrame) -> DataFrame:
    """Org history with a normalised email and the kind of each org type."""
    from staffwise.functions import org_kind

    return org.select(
        norm_email("email").alias("email"),
        org_kind("org_type").alias("kind"),
        "org_type",
        "org_unit",
        F.col("assignment_start_date").alias("start"),
        F.col("assignment_end_date").alias("end"),
    )


def mlt_transitions(org: DataFrame) -> DataFrame:
    """First day of a division assignment to MLT, per normalised email."""
    o = org_rows(org)
    return (
        o.where((o.kind == "division") & (fold("org_unit") == "MLT") & o.email.isNotNull())
        .groupBy("email")
        .agg(F.min("start").alias("transition_date"))
    )

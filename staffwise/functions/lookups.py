"""Fixed vocabularies of the workforce data and lookups over them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffwise.functions.text import fold

# The six leadership roles of the staffing tool, matched exactly (case and spaces count).
LEADERSHIP_ROLES = ("Design", "Principal", "Program Management", "Strategy", "Studio", "Tech")

# Leave types per dashboard category; any other type, or none, is "Other".
LEAVE_CATEGORIES = {
    "Vacation": ("Vacation", "UAE Vacation", "Work From Anywhere"),
    "Sick Leave": ("Sick", "UAE Sick Time"),
    "Parental Leave": ("Parental Leave (UAE)", "Prenatal Leave"),
    "Family Leave": ("Family Caregiver Leave", "Family Caregiver Leave (UAE)", "Bereavement"),
    "Other": ("Jury Duty", "UAE Study Leave"),
}

# Office location to working-calendar region.
OFFICE_REGIONS = {
    "New York": "US",
    "Austin": "US",
    "Chicago": "US",
    "Remote": "US",
    "London": "UK",
    "Dubai": "UAE",
    "Abu Dhabi": "UAE",
}

# Spellings of the org history's type column, case-folded, per kind of org unit.
ORG_KIND_SPELLINGS = {
    "department": ("DEPARTMENT", "DEPARTMENTS", "DEPARTMENT(S)"),
    "division": ("DIVISION", "DIVISIONS", "DIVISION(S)"),
    "office": (
        "OFFICE LOCATION",
        "OFFICE LOCATIONS",
        "OFFICE LOCATION(S)",
        "LOCATION",
        "LOCATIONS",
        "LOCATION(S)",
        "OFFICE",
    ),
}

# Header keywords that mark a column as personal or free-text data (substring match).
SENSITIVE_KEYWORDS = (
    # names and identifiers
    "name", "first name", "last name", "middle name", "preferred name", "legal name",
    "nickname", "full name", "display name",
    "employee id", "employee number", "namely id", "user id", "uuid",
    # contact
    "email", "e-mail", "phone", "mobile", "cell", "home phone",
    # address
    "address", "street", "apt", "suite", "city", "state", "province", "county",
    "postal", "zipcode", "zip", "country",
    # personal identifiers
    "birth", "dob", "date of birth", "ssn", "social security", "national id",
    "national identifier", "nin", "sin", "passport", "visa",
    # financial and tax
    "bank", "account", "acct", "routing", "iban", "swift", "tax", "withholding",
    # emergency contacts and dependants
    "emergency", "dependent",
    # manager details
    "manager name", "manager email", "manager phone",
    # free text and attachments
    "note", "notes", "comment", "comments", "attachment", "attachments", "description",
)


def _map_literal(pairs: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])


def leave_category(leave_type: Column | str, default: str = "Other") -> Column:
    """Dashboard category of an exact leave type; unknown or NULL gives ``default``."""
    c = F.col(leave_type) if isinstance(leave_type, str) else leave_type
    flat = {t: cat for cat, types in LEAVE_CATEGORIES.items() for t in types}
    return F.coalesce(F.try_element_at(_map_literal(flat), c), F.lit(default))


def region_of_office(location: Column | str) -> Column:
    """Calendar region of an office location; NULL when the office is unknown."""
    c = F.col(location) if isinstance(location, str) else location
    return F.try_element_at(_map_literal(OFFICE_REGIONS), c)


def org_kind(org_type: Column | str, keep_unknown: bool = False) -> Column:
    """``department``, ``division`` or ``office`` for any spelling of an org type.

    Other types give NULL, or their folded lower-case text with ``keep_unknown``.
    """
    f = fold(org_type)
    flat = {s: kind for kind, spellings in ORG_KIND_SPELLINGS.items() for s in spellings}
    kind = F.try_element_at(_map_literal(flat), f)
    return F.coalesce(kind, F.lower(f)) if keep_unknown else kind

"""The leadership roster: defaults, repeatable samples and export bundles."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.operators import sample_exact
from staffwise.plans.bookings import booked_by_person_month, staffed
from staffwise.plans.common import EXTRACT_DATE, current_entries, leadership_staff, roster_by_email
from staffwise.session import new_state_dir
from staffwise.sources.exports import BundleItem, export, export_bundle, read_export
from staffwise.sources.tables import read_table

DEFAULT_LOCATION = "Remote"
DEFAULT_DEPARTMENT = "Leadership"


def with_defaults(staff: DataFrame) -> DataFrame:
    """Leadership roster with full names and missing fields filled.

    A missing employee number becomes ``EMP-`` and the id zero-padded to at
    least six digits (longer ids are kept whole).
    """
    leaders = leadership_staff(staff)
    return leaders.select(
        "id",
        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        "first_name",
        "last_name",
        F.coalesce("employee_number", F.concat(F.lit("EMP-"), F.format_string("%06d", F.col("id")))).alias(
            "employee_number"
        ),
        F.coalesce("location", F.lit(DEFAULT_LOCATION)).alias("office_location"),
        F.col("role").alias("job_title"),
        F.coalesce("discipline", F.lit(DEFAULT_DEPARTMENT)).alias("departments"),
    )


def roster_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the leadership roster with defaults filled in."""
    return with_defaults(read_table(spark, data_dir, "staff"))


def sample(staff: DataFrame, seed: int = 42, share: float = 0.3, minimum: int = 20) -> DataFrame:
    """A repeatable sample of leadership ids: ``min(n, max(minimum, floor(share * n)))``."""
    pop = leadership_staff(staff).select("id")
    n = F.count(F.lit(1))
    k = pop.agg(F.least(n, F.greatest(F.lit(minimum), F.floor(n * share)))).scalar()
    return sample_exact(pop, "id", k, seed)


def sample_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: a seeded sample of about 30% of the leadership roster, at least 20."""
    return sample(read_table(spark, data_dir, "staff"))


def bundle_items(table: Callable[[str], DataFrame]) -> list[BundleItem]:
    """The staffing tables to export; ``table`` opens an input only when an item is built."""
    return [
        BundleItem(
            "staffed_bookings",
            "Time entries of leadership-role users with current department, division and office.",
            lambda: staffed(table("time_entries"), table("staff"), table("org_roster")),
        ),
        BundleItem("leadership_users", "Staff in the six leadership roles.", lambda: leadership_staff(table("staff"))),
        BundleItem("org_units", "Newest org roster line per normalised email.", lambda: roster_by_email(table("org_roster"))),
    ]


def export_bundle_manifest(
    spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Job: export the staffing tables under one run stamp; return the manifest."""
    run_ts = run_ts or dt.datetime.combine(EXTRACT_DATE, dt.time())
    out_dir = out_dir or new_state_dir(spark, "bundles")
    return export_bundle(spark, bundle_items(lambda name: read_table(spark, data_dir, name)), out_dir, run_ts)


def report_export_formats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: export booked hours per person and month as CSV and as JSON lines
    and read both back; the result lists every row read back with its format.
    """
    out_dir = out_dir or new_state_dir(spark, "formats")
    table = booked_by_person_month(current_entries(read_table(spark, data_dir, "time_entries")))
    frames = []
    for fmt in ("csv", "json"):
        path = f"{out_dir}/{fmt}"
        export(table, path, fmt)
        frames.append(read_export(spark, path, table.schema, fmt).withColumn("format", F.lit(fmt)))
    return frames[0].unionByName(frames[1])


# The same results in DuckDB SQL, for tests.

ROSTER_WITH_DEFAULTS_SQL = """
SELECT id, first_name || ' ' || last_name AS full_name, first_name, last_name,
  coalesce(employee_number, 'EMP-' || lpad(CAST(id AS VARCHAR), CAST(greatest(6, length(CAST(id AS VARCHAR))) AS INTEGER), '0'))
    AS employee_number,
  coalesce(location, 'Remote') AS office_location, role AS job_title, coalesce(discipline, 'Leadership') AS departments
FROM staff WHERE role IN ('Design', 'Principal', 'Program Management', 'Strategy', 'Studio', 'Tech')
"""

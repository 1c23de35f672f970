"""Time bookings: current versions, hours by person, client, phase and month.

A time entry is revised by writing it again with a later ``updated_at``; most
reports read only the newest version of each entry. Hour sums ignore NULLs
and are 0 when every value is NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from staffwise.functions import LEADERSHIP_ROLES, month_start, norm_email, week_start
from staffwise.functions.text import strip_ws
from staffwise.operators import check_domain, match_coverage, small_side, top_k
from staffwise.plans.common import (
    EXTRACT_DATE,
    as_date,
    current_entries,
    leadership_staff,
    roster_by_email,
)
from staffwise.session import new_state_dir
from staffwise.sources.tables import read_table

HOURS = ("incurred_hours", "scheduled_hours", "total_hours")


def hours_sum(c: str) -> Column:
    """Sum ignoring NULLs, 0 when all are NULL."""
    return F.coalesce(F.sum(c), F.lit(0.0)).alias(c)


def time_entries_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the newest version of every time entry."""
    return current_entries(read_table(spark, data_dir, "time_entries"))


def booked_by_person_month(entries: DataFrame) -> DataFrame:
    """Hours and entry counts per user and month of the entry date."""
    return entries.groupBy("user_id", month_start("entry_date").alias("month")).agg(
        *[hours_sum(h) for h in HOURS], F.count(F.lit(1)).alias("entries")
    )


def booked_hours_person_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: hours booked per user and calendar month (current versions)."""
    return booked_by_person_month(current_entries(read_table(spark, data_dir, "time_entries")))


def late_entries(entries: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Share of incurred entries recorded more than ``late_after_days`` after the day worked."""
    lag = F.datediff(F.to_date("updated_at"), F.col("entry_date"))
    rows = entries.where(F.col("incurred_hours") > 0).withColumn("_lag", lag)
    out = rows.groupBy(month_start("entry_date").alias("month")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("_lag") > late_after_days).alias("late_entries"),
        F.max("_lag").alias("max_lag_days"),
    )
    return out.select(
        "month", "entries", "late_entries", (100.0 * F.col("late_entries") / F.col("entries")).alias("late_pct"),
        "max_lag_days",
    )


def late_entries_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: monthly share of time entries booked more than a week late."""
    return late_entries(current_entries(read_table(spark, data_dir, "time_entries")))


def placeholder_demand(entries: DataFrame, staff: DataFrame, placeholder_name: str = "Placeholder") -> DataFrame:
    """Scheduled hours on placeholder resources per client and month."""
    ph = staff.where(F.col("first_name") == placeholder_name).select(F.col("id").alias("user_id"))
    rows = entries.join(small_side(ph), "user_id", "left_semi")
    return rows.groupBy("client", month_start("entry_date").alias("month")).agg(
        hours_sum("scheduled_hours"), F.count(F.lit(1)).alias("entries")
    )


def placeholder_demand_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: unstaffed demand, as hours scheduled on the placeholder resource."""
    return placeholder_demand(
        current_entries(read_table(spark, data_dir, "time_entries")), read_table(spark, data_dir, "staff")
    )


def client_hours(entries: DataFrame) -> DataFrame:
    """Hours and distinct people per client and month."""
    return entries.groupBy("client", month_start("entry_date").alias("month")).agg(
        *[hours_sum(h) for h in HOURS], F.count_distinct("user_id").alias("users")
    )


def client_hours_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: hours and headcount per client and month."""
    return client_hours(current_entries(read_table(spark, data_dir, "time_entries")))


def burn(entries: DataFrame) -> DataFrame:
    """Incurred against still-scheduled hours per client and phase."""
    out = entries.groupBy("client", "phase_name").agg(
        hours_sum("incurred_hours"),
        hours_sum("scheduled_hours"),
        F.min("entry_date").alias("first_date"),
        F.max("entry_date").alias("last_date"),
    )
    den = F.col("incurred_hours") + F.col("scheduled_hours")
    return out.select(
        "client", "phase_name", "incurred_hours", "scheduled_hours",
        F.when(den != 0, 100.0 * F.col("incurred_hours") / den).alias("burn_pct"),
        "first_date", "last_date",
    )


def phase_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: burn rate of every client phase."""
    return burn(current_entries(read_table(spark, data_dir, "time_entries")))


def top_clients(entries: DataFrame, k: int = 10, internal: str = "Internal") -> DataFrame:
    """The ``k`` external clients with the most incurred hours, ranked."""
    totals = (
        entries.where(F.col("client").isNotNull() & (F.col("client") != internal))
        .groupBy("client")
        .agg(hours_sum("incurred_hours"))
    )
    return top_k(totals, [F.col("incurred_hours").desc(), F.col("client").asc()], k)


def top_clients_by_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the ten external clients with the most incurred hours."""
    return top_clients(current_entries(read_table(spark, data_dir, "time_entries")))


def rows_per_role(entries: DataFrame, staff: DataFrame) -> DataFrame:
    """Booking rows, distinct users and rows per user for each staff role.

    Rows are counted per user before the join, so a user with a very large
    share of the bookings is reduced map-side and never floods one task.
    """
    per_user = entries.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows"))
    joined = per_user.join(staff.select(F.col("id").alias("user_id"), "role"), "user_id")
    out = joined.groupBy("role").agg(F.sum("_rows").alias("rows"), F.count_distinct("user_id").alias("users"))
    return out.select("role", "rows", "users", F.bround(F.col("rows") / F.col("users"), 1).alias("rows_per_user"))


def records_per_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: booking volume per staff role, all versions counted."""
    return rows_per_role(read_table(spark, data_dir, "time_entries"), read_table(spark, data_dir, "staff"))


def roles_outside(staff: DataFrame, allowed=LEADERSHIP_ROLES) -> DataFrame:
    """Role values outside ``allowed`` (exact), NULL included, with user counts."""
    return check_domain(staff, "role", allowed).where(~F.col("allowed")).select("role", F.col("rows").alias("users"))


def role_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: staff role spellings outside the six leadership roles."""
    return roles_outside(read_table(spark, data_dir, "staff"))


STAFFED_COLUMNS = [
    "entry_id", "user_id", "entry_date", "client", "phase_name", "incurred_hours", "scheduled_hours",
    "total_hours", "updated_at", "first_name", "last_name", "email", "role", "discipline", "employee_number",
    "department", "division", "office_location",
]


def leaders_with_org(staff: DataFrame, roster: DataFrame) -> DataFrame:
    """Leadership users with department, division and office from the roster.

    The staff table's own org columns are replaced, with no fallback: a user
    without a roster line gets NULLs. Blank emails never match.
    """
    users = leadership_staff(staff).drop("department", "division", "location")
    users = users.withColumn("_email", norm_email("email", all_whitespace=True))
    org = roster_by_email(roster).select(
        F.col("email").alias("_email"), "department", "division", "office_location"
    )
    return users.join(org, "_email", "left").drop("_email")


def staffed(entries: DataFrame, staff: DataFrame, roster: DataFrame) -> DataFrame:
    """Every time entry of a leadership user with the user's current org units."""
    users = leaders_with_org(staff, roster).withColumnRenamed("id", "user_id")
    # Users are broadcast while their size estimate allows, so a user with a
    # large share of all bookings never lands in one shuffle partition; beyond
    # that the join shuffles and adaptive execution splits a skewed user.
    return entries.join(small_side(users), "user_id").select(*STAFFED_COLUMNS)


def staffed_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: leadership bookings (all versions) with current org units."""
    return staffed(
        read_table(spark, data_dir, "time_entries"),
        read_table(spark, data_dir, "staff"),
        read_table(spark, data_dir, "org_roster"),
    )


def current_org_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: newest roster line per normalised email."""
    return roster_by_email(read_table(spark, data_dir, "org_roster")).select(
        "email", "seq", "department", "division", "office_location"
    )


def org_match(staff: DataFrame, roster: DataFrame) -> DataFrame:
    """Leadership users per role and how many find no roster line."""
    users = leadership_staff(staff).withColumn("_email", norm_email("email", all_whitespace=True))
    emails = (
        roster.select(norm_email("employee_email", all_whitespace=True).alias("_email"))
        .where(F.col("_email").isNotNull())
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    joined = users.join(emails, "_email", "left")
    return match_coverage(joined, "_hit", by=["role"]).withColumnRenamed("rows", "users")


def org_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: leadership users without a current roster line, per role."""
    return org_match(read_table(spark, data_dir, "staff"), read_table(spark, data_dir, "org_roster"))


def weekly_hours(entries: DataFrame) -> DataFrame:
    """Incurred and scheduled hours per user and Monday-starting week."""
    return entries.groupBy("user_id", week_start("entry_date").alias("week_start")).agg(
        hours_sum("incurred_hours"), hours_sum("scheduled_hours"), F.count_distinct("entry_date").alias("days_booked")
    )


def weekly_hours_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: weekly hours per person."""
    return weekly_hours(current_entries(read_table(spark, data_dir, "time_entries")))


def latest_preview(entries: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently dated entries, ties by entry id."""
    shown = entries.select("entry_id", "user_id", "entry_date", "client", "total_hours")
    return top_k(shown, [F.col("entry_date").desc(), F.col("entry_id").asc()], n, rank_col="position")


def latest_entries_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: a ten-row look at the latest current time entries."""
    return latest_preview(current_entries(read_table(spark, data_dir, "time_entries")))


def users_by_client_month(entries: DataFrame) -> DataFrame:
    """Distinct people per client and month over all rows.

    The count is exact: Spark plans it as a two-level aggregation (first by
    client, month and user, then by client and month), which reduces repeats
    map-side and is well inside the tolerance asked of an estimate, including
    exactness for small groups that a sketch cannot promise.
    """
    return entries.groupBy("client", month_start("entry_date").alias("month")).agg(
        F.count_distinct("user_id").alias("approx_users")
    )


def approx_users_by_client_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: people booking time per client and month."""
    return users_by_client_month(read_table(spark, data_dir, "time_entries"))


def hours_quantiles_by_role(entries: DataFrame, staff: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of monthly booked hours per role."""
    pm = entries.groupBy("user_id", month_start("entry_date").alias("month")).agg(hours_sum("total_hours"))
    vals = pm.join(staff.select(F.col("id").alias("user_id"), "role"), "user_id")
    q = F.percentile_approx("total_hours", [0.5, 0.9], accuracy)
    out = vals.groupBy("role").agg(F.count(F.lit(1)).alias("person_months"), q.alias("_q"))
    return out.select("role", "person_months", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_hours_quantiles_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: spread of monthly booked hours per person, by role."""
    return hours_quantiles_by_role(
        current_entries(read_table(spark, data_dir, "time_entries")), read_table(spark, data_dir, "staff")
    )


def profile(df: DataFrame) -> DataFrame:
    """Per column: type, rows, non-NULL and distinct counts, sums and date range.

    Each column has an aggregation of its own, which reads just that column and
    counts each value once before the shuffle.
    """
    out = None
    for f in df.schema.fields:
        kind = f.dataType.simpleString().replace("timestamp_ntz", "timestamp")
        value, n = F.col("value"), F.col("n")
        values = df.groupBy(F.col(f.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        one = values.agg(
            F.coalesce(F.sum(n), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(value.isNotNull(), n)), F.lit(0)).alias("non_null"),
            F.count(value).alias("distinct_values"),
            (F.sum(value * n) if kind == "double" else F.lit(None).cast("double")).alias("value_sum"),
            (F.min(value) if kind == "date" else F.lit(None).cast("date")).alias("min_date"),
            (F.max(value) if kind == "date" else F.lit(None).cast("date")).alias("max_date"),
        ).select(F.lit(f.name).alias("column_name"), F.lit(kind).alias("data_type"), "*")
        out = one if out is None else out.unionByName(one)
    return out


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: column profile of the time entries table."""
    return profile(read_table(spark, data_dir, "time_entries"))


def _rules(df: DataFrame, table: str, rules: dict[str, Column], distinct_rows: bool, distinct_key: str | None):
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(cond).alias(name) for name, cond in rules.items()]
    if distinct_key:
        aggs.append(F.count_distinct(distinct_key).alias("_keys"))
    wide = df.agg(*aggs)
    items = [F.struct(F.lit(name).alias("rule"), F.col(name).cast("bigint").alias("violations")) for name in rules]
    if distinct_rows:
        # Distinct whole rows need their own shuffle; it runs as a scalar subquery.
        n_distinct = df.distinct().agg(F.count(F.lit(1))).scalar()
        items.append(F.struct(F.lit("repeated_rows").alias("rule"), (F.col("_rows") - n_distinct).alias("violations")))
    if distinct_key:
        items.append(
            F.struct(F.lit("stale_versions").alias("rule"), (F.col("_rows") - F.col("_keys")).alias("violations"))
        )
    return wide.select(F.col("_rows"), F.explode(F.array(*items)).alias("r")).select(
        F.lit(table).alias("table_name"), "r.rule", "r.violations", F.col("_rows").alias("total_rows")
    )


def quality_report(entries: DataFrame, pay: DataFrame, today: dt.date | str = EXTRACT_DATE) -> DataFrame:
    """Violation counts of the standard rules over time entries and pay records."""
    te = _rules(
        entries,
        "time_entries",
        {
            "null_user": F.col("user_id").isNull(),
            "null_incurred": F.col("incurred_hours").isNull(),
            "negative_hours": F.col("incurred_hours") < 0,
            "future_incurred": (F.col("incurred_hours") > 0) & (F.col("entry_date") >= as_date(today)),
        },
        distinct_rows=True,
        distinct_key="entry_id",
    )
    status = F.lower("user_status")
    pr = _rules(
        pay,
        "pay_records",
        {
            "blank_email": F.col("work_email").isNull() | (F.trim("work_email") == ""),
            "null_salary": F.col("salary").isNull(),
            "start_after_end": F.col("salary_start_date") > F.col("salary_end_date"),
            "unknown_status": F.coalesce(~status.isin("active employee", "inactive employee"), F.lit(True)),
        },
        distinct_rows=True,
        distinct_key=None,
    )
    return te.unionByName(pr)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: data-quality rule violations in time entries and pay records."""
    return quality_report(read_table(spark, data_dir, "time_entries"), read_table(spark, data_dir, "pay_records"))


TRACKED_COLUMNS = ["user_id", "entry_date", "client", "phase_name", "incurred_hours", "scheduled_hours", "total_hours"]


def version_history(entries: DataFrame) -> DataFrame:
    """Every version of every time entry, when it was valid and what it changed.

    An entry has a handful of versions, so ordering them within the entry is cheap.
    """
    rows = entries.select("entry_id", "updated_at", *TRACKED_COLUMNS).distinct()
    order = Window.partitionBy("entry_id").orderBy("updated_at")
    before = F.lag(F.struct(*TRACKED_COLUMNS)).over(order)
    rows = rows.withColumns({
        "version": F.row_number().over(order), "valid_to": F.lead("updated_at").over(order), "_before": before,
    })
    changes = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in TRACKED_COLUMNS
    ]))
    return rows.select(
        "entry_id", "version", F.col("updated_at").alias("valid_from"), "valid_to", *TRACKED_COLUMNS,
        F.when(F.col("version") == 1, F.array().cast("array<string>")).otherwise(changes).alias("changed_columns"),
    )


def time_entries_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: audit trail of the time entries."""
    return version_history(read_table(spark, data_dir, "time_entries"))


def with_faults(entries: DataFrame, staff: DataFrame) -> DataFrame:
    """The current version of every entry with the list of reasons to reject it."""
    known = staff.select(F.col("id").alias("user_id"), F.lit(True).alias("_known")).distinct()
    faults = F.array_compact(F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_user")),
        F.when(F.coalesce(F.length(strip_ws("client")), F.lit(0)) == 0, F.lit("missing_client")),
        F.when(F.col("incurred_hours").isNull(), F.lit("missing_hours")),
    ))
    return current_entries(entries).join(known, "user_id", "left").withColumn("reasons", faults).drop("_known")


def time_entries_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: write sound entries as a table and the others, with reasons, to quarantine.

    Returns the quarantine table. Fails if the two tables together do not hold
    every entry exactly once.
    """
    out_dir = out_dir or new_state_dir(spark, "validated_entries")
    entries = read_table(spark, data_dir, "time_entries")
    checked = with_faults(entries, read_table(spark, data_dir, "staff"))
    # One pass writes both: the flag becomes the folder.
    checked.withColumn("rejected", F.size("reasons") > 0).write.partitionBy("rejected").parquet(out_dir)
    written = spark.read.schema(StructType([*checked.schema.fields, StructField("rejected", BooleanType())])).parquet(out_dir)
    want = entries.agg(F.count_distinct("entry_id")).first()[0]
    rows, ids = written.agg(F.count(F.lit(1)), F.count_distinct("entry_id")).first()
    if not rows == ids == want:
        raise ValueError(f"{want} entries came in, but {rows} rows of {ids} entries were written")
    return written.where("rejected").select(
        "entry_id", "user_id", "entry_date", "client", "incurred_hours", "total_hours", "updated_at", "reasons"
    )


# The same results in DuckDB SQL, for tests.

_CURRENT_SQL = """
  SELECT * FROM time_entries t
  WHERE updated_at = (SELECT max(updated_at) FROM time_entries u WHERE u.entry_id = t.entry_id)
"""
_CUR = f"(SELECT DISTINCT * FROM ({_CURRENT_SQL}))"

TIME_ENTRIES_CURRENT_SQL = f"SELECT * FROM {_CUR}"

BOOKED_HOURS_PERSON_MONTH_SQL = f"""
SELECT user_id, CAST(date_trunc('month', entry_date) AS DATE) AS month,
  coalesce(sum(incurred_hours), 0) AS incurred_hours, coalesce(sum(scheduled_hours), 0) AS scheduled_hours,
  coalesce(sum(total_hours), 0) AS total_hours, count(*) AS entries
FROM {_CUR} GROUP BY 1, 2
"""

LATE_ENTRIES_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', entry_date) AS DATE) AS month, count(*) AS entries,
  count(*) FILTER (WHERE date_diff('day', entry_date, CAST(updated_at AS DATE)) > 7) AS late_entries,
  100.0 * count(*) FILTER (WHERE date_diff('day', entry_date, CAST(updated_at AS DATE)) > 7) / count(*) AS late_pct,
  CAST(max(date_diff('day', entry_date, CAST(updated_at AS DATE))) AS INTEGER) AS max_lag_days
FROM {_CUR} WHERE incurred_hours > 0 GROUP BY 1
"""

PLACEHOLDER_DEMAND_BY_MONTH_SQL = f"""
SELECT client, CAST(date_trunc('month', entry_date) AS DATE) AS month,
  coalesce(sum(scheduled_hours), 0) AS scheduled_hours, count(*) AS entries
FROM {_CUR} WHERE user_id IN (SELECT id FROM staff WHERE first_name = 'Placeholder') GROUP BY 1, 2
"""

CLIENT_HOURS_BY_MONTH_SQL = f"""
SELECT client, CAST(date_trunc('month', entry_date) AS DATE) AS month,
  coalesce(sum(incurred_hours), 0) AS incurred_hours, coalesce(sum(scheduled_hours), 0) AS scheduled_hours,
  coalesce(sum(total_hours), 0) AS total_hours, count(DISTINCT user_id) AS users
FROM {_CUR} GROUP BY 1, 2
"""

PHASE_BURN_SQL = f"""
WITH g AS (
  SELECT client, phase_name, coalesce(sum(incurred_hours), 0) AS incurred_hours,
    coalesce(sum(scheduled_hours), 0) AS scheduled_hours, min(entry_date) AS first_date, max(entry_date) AS last_date
  FROM {_CUR} GROUP BY 1, 2)
SELECT client, phase_name, incurred_hours, scheduled_hours,
  CASE WHEN incurred_hours + scheduled_hours <> 0
       THEN 100.0 * incurred_hours / (incurred_hours + scheduled_hours) END AS burn_pct,
  first_date, last_date
FROM g
"""

TOP_CLIENTS_BY_HOURS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY incurred_hours DESC, client COLLATE "C") AS INTEGER) AS rank,
  client, incurred_hours
FROM (SELECT client, coalesce(sum(incurred_hours), 0) AS incurred_hours FROM {_CUR}
      WHERE client IS NOT NULL AND client <> 'Internal' GROUP BY 1)
QUALIFY rank <= 10
"""

RECORDS_PER_ROLE_SQL = """
SELECT s.role, count(*) AS rows, count(DISTINCT t.user_id) AS users,
  round_even(count(*) / count(DISTINCT t.user_id), 1) AS rows_per_user
FROM time_entries t JOIN staff s ON s.id = t.user_id GROUP BY 1
"""

ROLE_DOMAIN_CHECK_SQL = """
SELECT role, count(*) AS users FROM staff
WHERE role IS NULL OR role NOT IN ('Design', 'Principal', 'Program Management', 'Strategy', 'Studio', 'Tech')
GROUP BY 1
"""

_ROSTER_SQL = """
  SELECT * FROM (
    SELECT nullif(lower(regexp_replace(employee_email, '^\\s+|\\s+$', '', 'g')), '') AS email, seq,
      dept AS department, div AS division, current_office_location AS office_location,
      row_number() OVER (PARTITION BY nullif(lower(regexp_replace(employee_email, '^\\s+|\\s+$', '', 'g')), '')
                         ORDER BY seq DESC) AS r
    FROM org_roster) WHERE r = 1 AND email IS NOT NULL
"""

CURRENT_ORG_BY_EMAIL_SQL = f"SELECT email, seq, department, division, office_location FROM ({_ROSTER_SQL})"

STAFFED_BOOKINGS_SQL = f"""
WITH r AS ({_ROSTER_SQL}),
u AS (SELECT s.id, s.first_name, s.last_name, s.email, s.role, s.discipline, s.employee_number,
        r.department, r.division, r.office_location
      FROM staff s LEFT JOIN r ON r.email = nullif(lower(regexp_replace(s.email, '^\\s+|\\s+$', '', 'g')), '')
      WHERE s.role IN ('Design', 'Principal', 'Program Management', 'Strategy', 'Studio', 'Tech'))
SELECT t.entry_id, t.user_id, t.entry_date, t.client, t.phase_name, t.incurred_hours, t.scheduled_hours,
  t.total_hours, t.updated_at, u.first_name, u.last_name, u.email, u.role, u.discipline, u.employee_number,
  u.department, u.division, u.office_location
FROM time_entries t JOIN u ON u.id = t.user_id
"""

ORG_MATCH_COVERAGE_SQL = f"""
WITH r AS (SELECT DISTINCT nullif(lower(regexp_replace(employee_email, '^\\s+|\\s+$', '', 'g')), '') AS email
           FROM org_roster)
SELECT s.role, count(*) AS users,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.email
     = nullif(lower(regexp_replace(s.email, '^\\s+|\\s+$', '', 'g')), ''))) AS unmatched
FROM staff s WHERE s.role IN ('Design', 'Principal', 'Program Management', 'Strategy', 'Studio', 'Tech')
GROUP BY 1
"""

WEEKLY_HOURS_BY_PERSON_SQL = f"""
SELECT user_id, CAST(entry_date - CAST(isodow(entry_date) - 1 AS INTEGER) AS DATE) AS week_start,
  coalesce(sum(incurred_hours), 0) AS incurred_hours, coalesce(sum(scheduled_hours), 0) AS scheduled_hours,
  count(DISTINCT entry_date) AS days_booked
FROM {_CUR} GROUP BY 1, 2
"""

LATEST_ENTRIES_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY entry_date DESC, entry_id) AS INTEGER) AS position,
  entry_id, user_id, entry_date, client, total_hours
FROM {_CUR} QUALIFY position <= 10
"""

APPROX_USERS_BY_CLIENT_MONTH_SQL = """
SELECT client, CAST(date_trunc('month', entry_date) AS DATE) AS month, count(DISTINCT user_id) AS approx_users
FROM time_entries GROUP BY 1, 2
"""

DATA_QUALITY_REPORT_SQL = """
WITH t AS (SELECT count(*) AS n,
    count(*) FILTER (WHERE user_id IS NULL) AS null_user,
    count(*) FILTER (WHERE incurred_hours IS NULL) AS null_incurred,
    count(*) FILTER (WHERE incurred_hours < 0) AS negative_hours,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM time_entries)) AS repeated_rows,
    count(*) - count(DISTINCT entry_id) AS stale_versions,
    count(*) FILTER (WHERE incurred_hours > 0 AND entry_date >= DATE '2026-07-01') AS future_incurred
  FROM time_entries),
p AS (SELECT count(*) AS n,
    count(*) FILTER (WHERE work_email IS NULL OR trim(work_email) = '') AS blank_email,
    count(*) FILTER (WHERE salary IS NULL) AS null_salary,
    count(*) FILTER (WHERE salary_start_date > salary_end_date) AS start_after_end,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pay_records)) AS repeated_rows,
    count(*) FILTER (WHERE coalesce(lower(user_status) NOT IN ('active employee', 'inactive employee'), true))
      AS unknown_status
  FROM pay_records)
SELECT 'time_entries' AS table_name, rule, violations, n AS total_rows
FROM t UNPIVOT (violations FOR rule IN (null_user, null_incurred, negative_hours, repeated_rows, stale_versions,
  future_incurred))
UNION ALL
SELECT 'pay_records', rule, violations, n
FROM p UNPIVOT (violations FOR rule IN (blank_email, null_salary, start_after_end, repeated_rows, unknown_status))
"""


class UnexpectedRoleError(ValueError):
    """Rows outside the selected roles reached an export of selected roles."""


def check_roles(df: DataFrame, allowed=LEADERSHIP_ROLES) -> None:
    """Fail unless every row's role is one of ``allowed`` (one aggregation)."""
    bad = df.where(F.col("role").isNull() | ~F.col("role").isin(*allowed)).groupBy("role").count().limit(10).collect()
    if bad:
        raise UnexpectedRoleError(f"unexpected roles: {[(r['role'], r['count']) for r in bad]}")


def export_staffed_bookings(spark: SparkSession, data_dir: str, out_dir: str, run_ts) -> tuple[DataFrame, DataFrame]:
    """Check and export leadership bookings and users under one run stamp.

    Checks that only the six roles remain, counts users per role without a
    roster line, then writes bookings and users with a manifest. Returns the
    manifest and the per-role match counts.
    """
    from staffwise.sources.exports import BundleItem, export_bundle

    entries = read_table(spark, data_dir, "time_entries")
    staff = read_table(spark, data_dir, "staff")
    roster = read_table(spark, data_dir, "org_roster")
    users = leaders_with_org(staff, roster)
    check_roles(users)
    coverage = org_match(staff, roster)
    items = [
        BundleItem("staffed_bookings", "Leadership bookings with current org units.", lambda: staffed(entries, staff, roster)),
        BundleItem("leadership_users", "Leadership users with current org units.", lambda: users),
    ]
    return export_bundle(spark, items, out_dir, run_ts, complete=True), coverage

TIME_ENTRIES_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT entry_id, updated_at, user_id, entry_date, client, phase_name, incurred_hours, scheduled_hours, total_hours
           FROM time_entries),
w AS (SELECT *, row_number() OVER o AS version, lead(updated_at) OVER o AS valid_to,
        lag(user_id) OVER o AS b1, lag(entry_date) OVER o AS b2, lag(client) OVER o AS b3, lag(phase_name) OVER o AS b4,
        lag(incurred_hours) OVER o AS b5, lag(scheduled_hours) OVER o AS b6, lag(total_hours) OVER o AS b7
      FROM v WINDOW o AS (PARTITION BY entry_id ORDER BY updated_at))
SELECT entry_id, CAST(version AS INTEGER) AS version, updated_at AS valid_from, valid_to, user_id, entry_date, client, phase_name,
  incurred_hours, scheduled_hours, total_hours,
  CASE WHEN version = 1 THEN [] ELSE list_filter([
    CASE WHEN user_id IS DISTINCT FROM b1 THEN 'user_id' END, CASE WHEN entry_date IS DISTINCT FROM b2 THEN 'entry_date' END,
    CASE WHEN client IS DISTINCT FROM b3 THEN 'client' END, CASE WHEN phase_name IS DISTINCT FROM b4 THEN 'phase_name' END,
    CASE WHEN incurred_hours IS DISTINCT FROM b5 THEN 'incurred_hours' END,
    CASE WHEN scheduled_hours IS DISTINCT FROM b6 THEN 'scheduled_hours' END,
    CASE WHEN total_hours IS DISTINCT FROM b7 THEN 'total_hours' END], lambda x: x IS NOT NULL) END AS changed_columns
FROM w
"""

TIME_ENTRIES_VALIDATION_SQL = """
WITH cur AS (SELECT DISTINCT * FROM time_entries t
             WHERE updated_at = (SELECT max(updated_at) FROM time_entries u WHERE u.entry_id = t.entry_id)),
f AS (SELECT *, list_filter([
        CASE WHEN user_id NOT IN (SELECT id FROM staff) THEN 'unknown_user' END,
        CASE WHEN coalesce(regexp_replace(client, '\\s', '', 'g'), '') = '' THEN 'missing_client' END,
        CASE WHEN incurred_hours IS NULL THEN 'missing_hours' END], lambda x: x IS NOT NULL) AS reasons FROM cur)
SELECT entry_id, user_id, entry_date, client, incurred_hours, total_hours, updated_at, reasons FROM f WHERE len(reasons) > 0
"""

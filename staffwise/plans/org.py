"""Org-unit history: which department, division and office a person was in.

The org history holds one row per person, org type and validity period, with
several spellings of each type. These jobs answer interval questions over it
(what covered a date, merged periods, monthly headcount, transfers) and find
each person's move into the MLT division, which ends their consulting pay
history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions import fold, month_start, norm_email, org_kind
from staffwise.operators import asof_dates, covering_intervals, merge_ranges, neighbour_rows, small_side
from staffwise.operators.ranges import end_or_open, open_end
from staffwise.plans.common import (
    COHORT_FLOOR,
    as_date,
    mlt_transitions,
    org_rows,
    with_effective_date,
)
from staffwise.sources.tables import read_table

KINDS = ("department", "division", "office")


def pay_email_probes(pay: DataFrame) -> DataFrame:
    """Distinct (normalised email, effective date) of pay records, both present."""
    p = with_effective_date(pay)
    return (
        p.select(norm_email("work_email").alias("email"), "comp_effective_date")
        .where(F.col("email").isNotNull() & F.col("comp_effective_date").isNotNull())
        .distinct()
    )


def units_at_date(probes: DataFrame, org: DataFrame) -> DataFrame:
    """Department, division and office assignment covering each probe date.

    Of the covering assignments of a kind the latest start wins, then the
    smallest unit. An older open assignment is not hidden by a later one that
    has already ended, because only covering rows take part.
    """
    o = org_rows(org).where(F.col("kind").isNotNull() & F.col("email").isNotNull())
    o = o.select("email", "kind", F.col("org_unit").alias("unit"), "start", "end")
    cov = covering_intervals(probes, o, ["email"], "comp_effective_date", "start", "end")
    rank = F.struct((-F.unix_date("start")).alias("s"), F.col("unit").alias("u"))
    aggs = []
    for k in KINDS:
        pick = F.min_by(F.when(F.col("kind") == k, F.struct("unit", "start", "end")), F.when(F.col("kind") == k, rank))
        aggs.append(pick.alias(k))
    out = cov.groupBy("email", "comp_effective_date").agg(*aggs)
    return out.select(
        "email",
        "comp_effective_date",
        F.col("department.unit").alias("department"),
        F.col("department.start").alias("department_start"),
        F.col("department.end").alias("department_end"),
        F.col("division.unit").alias("division"),
        F.col("division.start").alias("division_start"),
        F.col("division.end").alias("division_end"),
        F.col("office.unit").alias("office_location"),
        F.col("office.start").alias("office_start"),
        F.col("office.end").alias("office_end"),
    )


def comp_org_units_at_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: org units in force at every pay record's email and effective date."""
    pay = read_table(spark, data_dir, "pay_records")
    return units_at_date(pay_email_probes(pay), read_table(spark, data_dir, "org_assignments"))


def coverage_flags(probes: DataFrame, org: DataFrame) -> DataFrame:
    """Whether each (email, comp_effective_date) has any org history and a
    department, division and office assignment covering the date."""
    o = org_rows(org).where(F.col("email").isNotNull())
    known = o.select("email").distinct().withColumn("_any", F.lit(True))
    typed = o.where(F.col("kind").isNotNull()).select("email", "kind", "start", "end")
    cov = covering_intervals(probes, typed, ["email"], "comp_effective_date", "start", "end", how="inner")
    flags = cov.groupBy("email", "comp_effective_date").agg(
        *[F.bool_or(F.col("kind") == k).alias(f"_{k}") for k in KINDS]
    )
    out = probes.join(known, "email", "left").join(flags, ["email", "comp_effective_date"], "left")
    return out.select(
        "email",
        "comp_effective_date",
        F.coalesce("_any", F.lit(False)).alias("has_any_org"),
        F.coalesce("_department", F.lit(False)).alias("has_department"),
        F.coalesce("_division", F.lit(False)).alias("has_division"),
        F.coalesce("_office", F.lit(False)).alias("has_office"),
    )


def org_coverage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: org-history coverage of every pay record's email and effective date."""
    pay = read_table(spark, data_dir, "pay_records")
    return coverage_flags(pay_email_probes(pay), read_table(spark, data_dir, "org_assignments"))


def mlt_transition_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the first day of each person's division assignment to MLT."""
    return mlt_transitions(read_table(spark, data_dir, "org_assignments"))


def rows_before_transition(
    pay: DataFrame, org: DataFrame, scope: str = "CONSULT", floor: dt.date | str = COHORT_FLOOR,
    in_scope: Column | None = None,
) -> DataFrame:
    """Pay periods in consulting scope, each cut the day before the move to MLT.

    People who moved keep the rows that took effect before the move, whatever
    their division; the others keep rows whose division contains ``scope``, or
    for which ``in_scope`` holds when it is given.
    Periods ending before ``floor`` are dropped. Repeated rows stay repeated.
    """
    trans = mlt_transitions(org).withColumnRenamed("email", "_email")
    p = with_effective_date(pay).withColumn("_email", norm_email("work_email"))
    # One row per person who moved: broadcast while its estimate allows.
    p = p.join(small_side(trans), "_email", "left")
    moved = F.col("transition_date").isNotNull()
    day_before = F.date_sub("transition_date", 1)
    keep = F.when(moved, F.col("comp_effective_date") < F.col("transition_date")).otherwise(
        fold("division").contains(scope.upper()) if in_scope is None else in_scope
    )
    truncated = F.when(moved, F.least(F.coalesce("salary_end_date", day_before), day_before)).otherwise(
        F.col("salary_end_date")
    )
    p = p.where(keep).withColumn("truncated_end", truncated)
    return p.where(F.col("truncated_end").isNull() | (F.col("truncated_end") >= as_date(floor)))


def comp_rows_before_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: consulting-scope pay periods truncated at the move into MLT."""
    rows = rows_before_transition(
        read_table(spark, data_dir, "pay_records"), read_table(spark, data_dir, "org_assignments")
    )
    return rows.select(
        "employee_number", "work_email", "division", "salary", "comp_effective_date", "salary_end_date",
        "transition_date", "truncated_end",
    )


def terminations_by_email(pay: DataFrame, title_changes: DataFrame) -> DataFrame:
    """Per normalised work email: inactive flag and latest termination date."""
    links = pay.select(
        norm_email("work_email").alias("email"),
        "employee_number",
        (fold("user_status") == "INACTIVE EMPLOYEE").alias("_inactive"),
    ).where(F.col("email").isNotNull())
    inactive = links.groupBy("email").agg(F.bool_or("_inactive").alias("inactive"))
    term = title_changes.groupBy("employee_number").agg(F.max("termination_date").alias("_term"))
    email_term = (
        links.select("email", "employee_number")
        .distinct()
        .join(term, "employee_number")
        .groupBy("email")
        .agg(F.max("_term").alias("termination_date"))
    )
    return inactive.join(email_term, "email", "left")


def close_intervals(org: DataFrame, pay: DataFrame, title_changes: DataFrame) -> DataFrame:
    """Fill the open end of an inactive person's assignments with their termination.

    Existing ends are never changed; every input row is kept once.
    """
    status = terminations_by_email(pay, title_changes).withColumnRenamed("email", "_email")
    o = org.withColumn("_email", norm_email("email")).join(status, "_email", "left")
    closed = F.coalesce(
        F.col("assignment_end_date"), F.when(F.col("inactive"), F.col("termination_date"))
    )
    return o.select(
        "email", "org_type", "org_unit", "assignment_start_date", "assignment_end_date", closed.alias("closed_end")
    )


def org_intervals_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: org assignments with the open ends of leavers closed."""
    return close_intervals(
        read_table(spark, data_dir, "org_assignments"),
        read_table(spark, data_dir, "pay_records"),
        read_table(spark, data_dir, "title_changes"),
    )


def coalesce_assignments(org: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent assignments to the same unit into periods.

    Rows group by email, kind (unknown types keep their folded text) and
    folded unit. A row ending before it starts stays alone.
    """
    rows = org.select(
        norm_email("email").alias("email"),
        org_kind("org_type", keep_unknown=True).alias("org_kind"),
        F.lower(F.trim("org_unit")).alias("org_unit"),
        F.col("assignment_start_date").alias("start"),
        F.col("assignment_end_date").alias("end"),
    ).where(F.col("email").isNotNull() & F.col("start").isNotNull())
    keys = ["email", "org_kind", "org_unit"]
    inverted = F.col("end") < F.col("start")
    good = merge_ranges(rows.where(~inverted | F.col("end").isNull()), keys, "start", "end", gap_days=1)
    merged = good.groupBy(*keys, "spell_start").agg(F.max(end_or_open("end")).alias("_end"))
    merged = merged.select(*keys, F.col("spell_start").alias("period_start"), open_end("_end").alias("period_end"))
    alone = rows.where(inverted).select(*keys, F.col("start").alias("period_start"), F.col("end").alias("period_end"))
    return merged.unionByName(alone.distinct())


def org_interval_coalesce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: maximal assignment periods per person, kind and unit."""
    return coalesce_assignments(read_table(spark, data_dir, "org_assignments"))


def headcount(org: DataFrame, first: dt.date | str = COHORT_FLOOR, last: dt.date | str = "2026-06-01") -> DataFrame:
    """Distinct people per division covered on the first day of each month.

    Each assignment is spread over the month starts it covers inside the
    range, then counted; open ends run to the last month.
    """
    o = org_rows(org).where((F.col("kind") == "division") & F.col("email").isNotNull())
    lo_d, hi_d = month_start(as_date(first)), month_start(as_date(last))
    first_covered = F.when(F.dayofmonth("start") == 1, F.col("start")).otherwise(
        F.add_months(month_start("start"), 1)
    )
    lo = F.greatest(first_covered, lo_d)
    hi = F.least(month_start(F.coalesce(F.col("end"), hi_d)), hi_d)
    rows = o.where(F.col("start").isNotNull() & (lo <= hi)).select(
        "email",
        F.upper(F.trim("org_unit")).alias("division"),
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    return rows.groupBy("month", "division").agg(F.count_distinct("email").alias("headcount"))


def headcount_by_month_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: monthly division headcount from the org history, 2016 to mid-2026."""
    return headcount(read_table(spark, data_dir, "org_assignments"))


def department_transfers(org: DataFrame) -> DataFrame:
    """Moves between departments per year: a row whose unit differs from the
    previous row's (ignoring case) in each person's start order."""
    rows = (
        org_rows(org)
        .where((F.col("kind") == "department") & F.col("email").isNotNull() & F.col("start").isNotNull())
        .select("email", "start", F.trim("org_unit").alias("unit"))
        .distinct()
    )
    rows = neighbour_rows(rows, ["email"], "start", ["unit"], ["unit"], prefix="_prev_").withColumnRenamed(
        "_prev_unit", "_prev"
    )
    moves = rows.where(F.col("_prev").isNotNull() & (F.lower("unit") != F.lower("_prev")))
    return moves.groupBy(
        F.year("start").alias("year"), F.col("_prev").alias("from_department"), F.col("unit").alias("to_department")
    ).agg(F.count(F.lit(1)).alias("transfers"))


def department_transfers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: yearly counts of department-to-department moves."""
    return department_transfers(read_table(spark, data_dir, "org_assignments"))


def transition_pay(pay: DataFrame, org: DataFrame) -> DataFrame:
    """Last salary before and first salary on or after each move into MLT."""
    trans = mlt_transitions(org)
    p = with_effective_date(pay).select(
        norm_email("work_email").alias("email"), "comp_effective_date", "salary"
    ).where(F.col("email").isNotNull() & F.col("comp_effective_date").isNotNull())
    near = asof_dates(
        trans, p, ["email"], "transition_date", "comp_effective_date", "before_date", "after_date", strict_before=True
    )
    best = p.groupBy("email", "comp_effective_date").agg(F.max("salary").alias("salary"))
    before = best.select("email", F.col("comp_effective_date").alias("before_date"), F.col("salary").alias("before_salary"))
    after = best.select("email", F.col("comp_effective_date").alias("after_date"), F.col("salary").alias("after_salary"))
    return (
        near.join(before, ["email", "before_date"], "left")
        .join(after, ["email", "after_date"], "left")
        .select("email", "transition_date", "before_date", "before_salary", "after_date", "after_salary")
    )


def mlt_transition_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: salary either side of each person's move into MLT."""
    return transition_pay(read_table(spark, data_dir, "pay_records"), read_table(spark, data_dir, "org_assignments"))


# The same results in DuckDB SQL, written with correlated subqueries, for tests.

_ORG_SQL = """
  SELECT nullif(lower(trim(email)), '') AS email, org_unit AS unit,
    assignment_start_date AS s, assignment_end_date AS e,
    CASE WHEN upper(trim(org_type)) IN ('DEPARTMENT', 'DEPARTMENTS', 'DEPARTMENT(S)') THEN 'department'
         WHEN upper(trim(org_type)) IN ('DIVISION', 'DIVISIONS', 'DIVISION(S)') THEN 'division'
         WHEN upper(trim(org_type)) IN ('OFFICE LOCATION', 'OFFICE LOCATIONS', 'OFFICE LOCATION(S)',
           'LOCATION', 'LOCATIONS', 'LOCATION(S)', 'OFFICE') THEN 'office' END AS kind
  FROM org_assignments
"""
_EMAIL_PROBES_SQL = """
  SELECT DISTINCT nullif(lower(trim(work_email)), '') AS email,
    coalesce(salary_start_date, start_date) AS comp_effective_date FROM pay_records
  WHERE nullif(lower(trim(work_email)), '') IS NOT NULL AND coalesce(salary_start_date, start_date) IS NOT NULL
"""

COMP_ORG_UNITS_AT_DATE_SQL = f"""
WITH o AS ({_ORG_SQL}), p AS ({_EMAIL_PROBES_SQL}),
cov AS (
  SELECT p.email, p.comp_effective_date, o.kind, o.unit, o.s, o.e,
    row_number() OVER (PARTITION BY p.email, p.comp_effective_date, o.kind
                       ORDER BY o.s DESC, o.unit COLLATE "C") AS r
  FROM p JOIN o ON o.email = p.email AND o.kind IS NOT NULL
   AND o.s <= p.comp_effective_date AND (o.e IS NULL OR p.comp_effective_date <= o.e))
SELECT p.email, p.comp_effective_date,
  d.unit AS department, d.s AS department_start, d.e AS department_end,
  v.unit AS division, v.s AS division_start, v.e AS division_end,
  f.unit AS office_location, f.s AS office_start, f.e AS office_end
FROM p
LEFT JOIN cov d ON d.email = p.email AND d.comp_effective_date = p.comp_effective_date AND d.kind = 'department' AND d.r = 1
LEFT JOIN cov v ON v.email = p.email AND v.comp_effective_date = p.comp_effective_date AND v.kind = 'division' AND v.r = 1
LEFT JOIN cov f ON f.email = p.email AND f.comp_effective_date = p.comp_effective_date AND f.kind = 'office' AND f.r = 1
"""

ORG_COVERAGE_FLAGS_SQL = f"""
WITH o AS ({_ORG_SQL}), p AS ({_EMAIL_PROBES_SQL})
SELECT p.email, p.comp_effective_date,
  EXISTS (SELECT 1 FROM o WHERE o.email = p.email) AS has_any_org,
  EXISTS (SELECT 1 FROM o WHERE o.email = p.email AND o.kind = 'department' AND o.s <= p.comp_effective_date
          AND (o.e IS NULL OR p.comp_effective_date <= o.e)) AS has_department,
  EXISTS (SELECT 1 FROM o WHERE o.email = p.email AND o.kind = 'division' AND o.s <= p.comp_effective_date
          AND (o.e IS NULL OR p.comp_effective_date <= o.e)) AS has_division,
  EXISTS (SELECT 1 FROM o WHERE o.email = p.email AND o.kind = 'office' AND o.s <= p.comp_effective_date
          AND (o.e IS NULL OR p.comp_effective_date <= o.e)) AS has_office
FROM p
"""

MLT_TRANSITION_DATES_SQL = f"""
WITH o AS ({_ORG_SQL})
SELECT email, min(s) AS transition_date FROM o
WHERE kind = 'division' AND upper(trim(unit)) = 'MLT' AND email IS NOT NULL GROUP BY email
"""

COMP_ROWS_BEFORE_TRANSITION_SQL = f"""
WITH t AS ({MLT_TRANSITION_DATES_SQL}),
p AS (SELECT pr.*, coalesce(salary_start_date, start_date) AS comp_effective_date, t.transition_date
      FROM pay_records pr LEFT JOIN t ON t.email = nullif(lower(trim(pr.work_email)), '')),
k AS (
  SELECT *, CASE WHEN transition_date IS NOT NULL
      THEN least(coalesce(salary_end_date, transition_date - 1), transition_date - 1)
      ELSE salary_end_date END AS truncated_end
  FROM p
  WHERE CASE WHEN transition_date IS NOT NULL THEN comp_effective_date < transition_date
             ELSE upper(division) LIKE '%CONSULT%' END)
SELECT employee_number, work_email, division, salary, comp_effective_date, salary_end_date,
  transition_date, truncated_end
FROM k WHERE truncated_end IS NULL OR truncated_end >= DATE '2016-01-01'
"""

ORG_INTERVALS_CLOSED_SQL = """
WITH l AS (
  SELECT nullif(lower(trim(work_email)), '') AS email, employee_number,
    upper(trim(user_status)) = 'INACTIVE EMPLOYEE' AS inactive
  FROM pay_records WHERE nullif(lower(trim(work_email)), '') IS NOT NULL),
i AS (SELECT email, bool_or(inactive) AS inactive FROM l GROUP BY email),
tt AS (SELECT employee_number, max(termination_date) AS term FROM title_changes GROUP BY employee_number),
et AS (SELECT l.email, max(tt.term) AS term FROM (SELECT DISTINCT email, employee_number FROM l) l
       JOIN tt USING (employee_number) GROUP BY l.email)
SELECT o.email, o.org_type, o.org_unit, o.assignment_start_date, o.assignment_end_date,
  coalesce(o.assignment_end_date, CASE WHEN i.inactive THEN et.term END) AS closed_end
FROM org_assignments o
LEFT JOIN i ON i.email = nullif(lower(trim(o.email)), '')
LEFT JOIN et ON et.email = nullif(lower(trim(o.email)), '')
"""

HEADCOUNT_BY_MONTH_DIVISION_SQL = f"""
WITH o AS ({_ORG_SQL}),
m AS (SELECT CAST(d AS DATE) AS month FROM generate_series(DATE '2016-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) g(d))
SELECT m.month, upper(trim(o.unit)) AS division, count(DISTINCT o.email) AS headcount
FROM m JOIN o ON o.kind = 'division' AND o.email IS NOT NULL AND o.s <= m.month AND (o.e IS NULL OR o.e >= m.month)
GROUP BY 1, 2
"""

DEPARTMENT_TRANSFERS_BY_YEAR_SQL = f"""
WITH o AS ({_ORG_SQL}),
d AS (SELECT DISTINCT email, s, trim(unit) AS unit FROM o
      WHERE kind = 'department' AND email IS NOT NULL AND s IS NOT NULL),
l AS (SELECT *, lag(unit) OVER (PARTITION BY email ORDER BY s, unit COLLATE "C") AS prev FROM d)
SELECT CAST(year(s) AS INTEGER) AS year, prev AS from_department, unit AS to_department, count(*) AS transfers
FROM l WHERE prev IS NOT NULL AND lower(unit) <> lower(prev) GROUP BY 1, 2, 3
"""

MLT_TRANSITION_PAY_SQL = f"""
WITH t AS ({MLT_TRANSITION_DATES_SQL}),
p AS (SELECT nullif(lower(trim(work_email)), '') AS email, coalesce(salary_start_date, start_date) AS d,
        max(salary) AS salary FROM pay_records
      WHERE nullif(lower(trim(work_email)), '') IS NOT NULL AND coalesce(salary_start_date, start_date) IS NOT NULL
      GROUP BY 1, 2),
n AS (SELECT t.*,
  (SELECT max(d) FROM p WHERE p.email = t.email AND p.d < t.transition_date) AS before_date,
  (SELECT min(d) FROM p WHERE p.email = t.email AND p.d >= t.transition_date) AS after_date FROM t)
SELECT n.email, n.transition_date, n.before_date, b.salary AS before_salary, n.after_date, a.salary AS after_salary
FROM n LEFT JOIN p b ON b.email = n.email AND b.d = n.before_date
LEFT JOIN p a ON a.email = n.email AND a.d = n.after_date
"""

ORG_INTERVAL_COALESCE_SQL = """
WITH r AS (
  SELECT nullif(lower(trim(email)), '') AS email,
    CASE WHEN upper(trim(org_type)) IN ('DEPARTMENT', 'DEPARTMENTS', 'DEPARTMENT(S)') THEN 'department'
         WHEN upper(trim(org_type)) IN ('DIVISION', 'DIVISIONS', 'DIVISION(S)') THEN 'division'
         WHEN upper(trim(org_type)) IN ('OFFICE LOCATION', 'OFFICE LOCATIONS', 'OFFICE LOCATION(S)',
           'LOCATION', 'LOCATIONS', 'LOCATION(S)', 'OFFICE') THEN 'office'
         ELSE lower(upper(trim(org_type))) END AS org_kind,
    lower(trim(org_unit)) AS org_unit, assignment_start_date AS s, assignment_end_date AS e
  FROM org_assignments),
ok AS (SELECT *, coalesce(e, DATE '9999-12-31') AS ee FROM r
       WHERE email IS NOT NULL AND s IS NOT NULL AND (e IS NULL OR e >= s)),
w AS (SELECT *, max(ee) OVER (PARTITION BY email, org_kind, org_unit ORDER BY s, ee
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM ok),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR (reach < DATE '9999-12-31' AND s > reach + 1) THEN 1 ELSE 0 END)
        OVER (PARTITION BY email, org_kind, org_unit ORDER BY s, ee ROWS UNBOUNDED PRECEDING) AS spell FROM w)
SELECT email, org_kind, org_unit, min(s) AS period_start,
  CASE WHEN max(ee) = DATE '9999-12-31' THEN NULL ELSE max(ee) END AS period_end
FROM g GROUP BY email, org_kind, org_unit, spell
UNION ALL
SELECT DISTINCT email, org_kind, org_unit, s, e FROM r WHERE email IS NOT NULL AND s IS NOT NULL AND e < s
"""

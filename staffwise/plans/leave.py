"""Leave: who is away, when, and for how long.

Leave records come from an HR export. Past leave is ``used``, future leave
``scheduled``; rows with neither are accruals. The leadership jobs keep the
leave of people in the six leadership roles, matched by full name or employee
number, and spread it over a four-month reporting window.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions import leave_category, month_start
from staffwise.functions.text import blank_to_null, strip_ws
from staffwise.operators import expand_months, merge_ranges, overlapping_pairs, small_side
from staffwise.plans.common import EXTRACT_DATE, as_date, leadership_staff
from staffwise.sources.tables import read_table

LOG = logging.getLogger(__name__)

DETAIL_COLUMNS = [
    "seq", "full_name", "first_name", "last_name", "employee_number", "leave_type", "leave_category",
    "start_date", "departure_date", "used", "scheduled",
]


def roster_flags(leave: DataFrame, staff: DataFrame) -> DataFrame:
    """Flag each leave row matched to the leadership roster by name and by number.

    One left join per key against the distinct roster values, so a row that
    matches both is still one row and no OR condition forces a nested loop.
    Comparison is exact; NULL never matches.
    """
    leaders = leadership_staff(staff)
    names = (
        leaders.select(F.concat("first_name", F.lit(" "), "last_name").alias("full_name"))
        .where(F.col("full_name").isNotNull())
        .distinct()
        .withColumn("by_name", F.lit(True))
    )
    numbers = (
        leaders.select("employee_number")
        .where(F.col("employee_number").isNotNull())
        .distinct()
        .withColumn("by_number", F.lit(True))
    )
    out = leave.join(small_side(names), "full_name", "left").join(small_side(numbers), "employee_number", "left")
    return out.withColumn("by_name", F.coalesce("by_name", F.lit(False))).withColumn(
        "by_number", F.coalesce("by_number", F.lit(False))
    )


def is_actual(df: DataFrame) -> Column:
    """Taken or booked leave, as opposed to an accrual row."""
    return (F.col("used") > 0) | (F.col("scheduled") > 0)


def detail(leave: DataFrame, staff: DataFrame) -> DataFrame:
    """Actual leave of leadership people with its dashboard category."""
    flagged = roster_flags(leave, staff)
    rows = flagged.where((F.col("by_name") | F.col("by_number")) & is_actual(flagged))
    return rows.withColumn("leave_category", leave_category("leave_type")).select(*DETAIL_COLUMNS)


def leave_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: leadership leave records with categories."""
    return detail(read_table(spark, data_dir, "leave_records"), read_table(spark, data_dir, "staff"))


def _key(c: str) -> Column:
    """Text without surrounding white space or case; blank text is NULL."""
    return blank_to_null(F.lower(strip_ws(c)))


def resolve_staff(leave: DataFrame, staff: DataFrame) -> DataFrame:
    """The staff member behind every leave record, and the rule that found them.

    An employee number that one staff row holds decides. Otherwise the people
    with the record's full name are candidates, except those known under another
    number; one candidate, or one in the record's department and office, is
    taken. Names are looked up once per distinct record key, so people with
    thousands of leave rows cost one lookup.
    """
    people = staff.select(
        F.col("id").alias("staff_id"), _key("employee_number").alias("s_number"), _key("department").alias("s_unit"),
        _key("location").alias("s_office"), blank_to_null(F.lower(strip_ws(F.concat("first_name", F.lit(" "), "last_name")))).alias("name"),
    )
    numbers = people.where(F.col("s_number").isNotNull()).groupBy(F.col("s_number").alias("number")).agg(
        F.min("staff_id").alias("by_number"), F.count(F.lit(1)).alias("n")).where("n = 1").drop("n")
    keys = ["number", "name", "unit", "office"]
    records = leave.select("seq", _key("employee_number").alias("number"), _key("full_name").alias("name"),
                           _key("departments").alias("unit"), _key("office_location").alias("office"))
    probes = records.select(*keys).distinct()
    other = F.coalesce(F.col("s_number") != F.col("number"), F.lit(False))
    same_unit = (F.col("s_unit") == F.col("unit")) & (F.col("s_office") == F.col("office"))
    found = probes.join(people, "name").where(~other).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("named"), F.min("staff_id").alias("by_name"),
        F.count_if(same_unit).alias("placed"), F.min(F.when(same_unit, F.col("staff_id"))).alias("by_unit"))
    found = found.select(*[F.col(k).alias(f"f_{k}") for k in keys], "named", "by_name", "placed", "by_unit")
    rows = records.join(numbers, "number", "left").join(found, [F.col(k).eqNullSafe(F.col(f"f_{k}")) for k in keys], "left")
    method = (
        F.when(F.col("by_number").isNotNull(), "number").when(F.col("named") == 1, "name")
        .when(F.col("placed") == 1, "name_and_unit").when(F.col("named") > 0, "ambiguous").otherwise("none")
    )
    return rows.withColumn("method", method).select(
        "seq",
        F.when(F.col("method") == "number", F.col("by_number")).when(F.col("method") == "name", F.col("by_name"))
        .when(F.col("method") == "name_and_unit", F.col("by_unit")).alias("staff_id"),
        "method",
    )


def leave_staff_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: which staff member each leave record belongs to."""
    return resolve_staff(read_table(spark, data_dir, "leave_records"), read_table(spark, data_dir, "staff"))


def by_staff_month(leave: DataFrame, staff: DataFrame, today: dt.date | str = EXTRACT_DATE) -> DataFrame:
    """Leave days and categories per resolved staff id and month of today's window.

    A record counts in full in every month it touches; one that ends before it starts
    touches none. Records that belong to no single person are left out; ``resolve_staff``
    lists them.
    """
    who = resolve_staff(leave, staff).where(F.col("staff_id").isNotNull())
    inverted = F.coalesce(F.col("departure_date") < F.col("start_date"), F.lit(False))
    rows = leave.where(is_actual(leave) & ~inverted).withColumn("leave_category", leave_category("leave_type"))
    rows = spread(rows.select("seq", "leave_category", "start_date", "departure_date", "used", "scheduled").join(who, "seq"),
                  month_start(as_date(today)))
    by_category = rows.groupBy("staff_id", "month", "leave_category").agg(
        F.min("seq").alias("first"), F.sum("used").alias("used"), F.sum("scheduled").alias("scheduled"))
    return by_category.groupBy("staff_id", "month").agg(
        F.sum("used").alias("used"), F.sum("scheduled").alias("scheduled"),
        F.array_sort(F.collect_list(F.struct("first", "leave_category"))).alias("kinds"),
    ).withColumn("categories", F.array_join("kinds.leave_category", ", ")).drop("kinds")


def coverage_alerts(leave: DataFrame, staff: DataFrame, today: dt.date | str = EXTRACT_DATE, threshold: float = 0.1) -> DataFrame:
    """Departments and window months in which more than ``threshold`` of the leaders are away."""
    months = F.sequence(month_start(as_date(today)), F.add_months(month_start(as_date(today)), 3), F.expr("INTERVAL 1 MONTH"))
    leaders = leadership_staff(staff).select(F.col("id").alias("staff_id"), "department", F.explode(months).alias("month"))
    away = by_staff_month(leave, staff, today).select("staff_id", "month", F.lit(1).alias("away"))
    out = leaders.join(away, ["staff_id", "month"], "left").groupBy("department", "month").agg(
        F.count(F.lit(1)).alias("leaders"), F.count("away").alias("away"))
    return out.withColumn("share_away", F.col("away") / F.col("leaders")).where(F.col("share_away") > threshold)


def leave_coverage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: where and when too much of the leadership is on leave.

    Logs how many leave records belong to no single person and so count for nobody.
    """
    leave, staff = read_table(spark, data_dir, "leave_records"), read_table(spark, data_dir, "staff")
    lost = resolve_staff(leave, staff).where(F.col("staff_id").isNull()).groupBy("method").count().collect()
    LOG.info("leave records without a staff member: %s", {r["method"]: r["count"] for r in lost})
    return coverage_alerts(leave, staff)


def data_anchor(rows: DataFrame, today: dt.date | str = EXTRACT_DATE, n: int = 4) -> Column:
    """First month of the window: ``n`` months ending at the latest start month.

    Evaluated once as a scalar subquery. Without any start date the window is
    today's month and the following ones.
    """
    latest = rows.agg(F.max("start_date")).scalar()
    return F.coalesce(F.add_months(month_start(latest), -(n - 1)), month_start(as_date(today)))


def month_window(first: Column, n: int = 4) -> tuple[Column, Column]:
    return first, F.add_months(first, n - 1)


def leave_month_window(spark: SparkSession, data_dir: str, today: dt.date | str = EXTRACT_DATE) -> DataFrame:
    """Job: the four reporting months ending at the latest leadership leave start."""
    d = detail(read_table(spark, data_dir, "leave_records"), read_table(spark, data_dir, "staff"))
    latest = d.agg(F.max("start_date").alias("_latest"))
    first = F.coalesce(F.add_months(month_start("_latest"), -3), month_start(as_date(today)))
    months = F.sequence(first, F.add_months(first, 3), F.expr("INTERVAL 1 MONTH"))
    return latest.select(F.explode(months).alias("month"))


def spread(detail_rows: DataFrame, first: Column, n: int = 4) -> DataFrame:
    """Leave rows repeated in full in every window month they touch."""
    lo, hi = month_window(first, n)
    return expand_months(detail_rows, "start_date", "departure_date", "month", lo, hi)


def by_person_month(rows: DataFrame) -> DataFrame:
    """Per full name and month: sums, categories in first-seen order, first names.

    Categories are reduced to one row per (person, month, category) before
    they are gathered, so the list per group is bounded by the category set.
    """
    named = rows.where(F.col("full_name").isNotNull())
    cats = (
        named.groupBy("full_name", "month", "leave_category")
        .agg(F.min("seq").alias("_first"))
        .groupBy("full_name", "month")
        .agg(F.array_sort(F.collect_list(F.struct("_first", "leave_category"))).alias("_cats"))
        .select("full_name", "month", F.array_join(F.col("_cats.leave_category"), ", ").alias("categories"))
    )

    def first_by_seq(c: str) -> Column:
        return F.min_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c)

    sums = named.groupBy("full_name", "month").agg(
        first_by_seq("first_name"),
        first_by_seq("last_name"),
        first_by_seq("employee_number"),
        F.sum("used").alias("used"),
        F.sum("scheduled").alias("scheduled"),
    )
    return sums.join(cats, ["full_name", "month"]).select(
        "full_name", "month", "first_name", "last_name", "employee_number", "used", "scheduled", "categories"
    )


def person_month(leave: DataFrame, staff: DataFrame, today: dt.date | str = EXTRACT_DATE) -> DataFrame:
    """Leave per person and month over the data-anchored window."""
    d = detail(leave, staff)
    return by_person_month(spread(d, data_anchor(d, today)))


def leave_person_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: leadership leave per person and month, data-anchored window."""
    return person_month(read_table(spark, data_dir, "leave_records"), read_table(spark, data_dir, "staff"))


def month_totals(expanded: DataFrame) -> DataFrame:
    """Used and scheduled days (one decimal) and distinct people per month."""
    return expanded.groupBy("month").agg(
        F.bround(F.sum("used"), 1).alias("used"),
        F.bround(F.sum("scheduled"), 1).alias("scheduled"),
        F.count_distinct("full_name").alias("people"),
    )


def leave_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: monthly leave totals over the data-anchored window."""
    d = detail(read_table(spark, data_dir, "leave_records"), read_table(spark, data_dir, "staff"))
    return month_totals(spread(d, data_anchor(d)))


def leave_person_month_clock(spark: SparkSession, data_dir: str, today: dt.date | str = EXTRACT_DATE) -> DataFrame:
    """Job: leadership leave per person for today's month and the next three."""
    d = detail(read_table(spark, data_dir, "leave_records"), read_table(spark, data_dir, "staff"))
    return by_person_month(spread(d, month_start(as_date(today))))


def prorated(detail_rows: DataFrame) -> DataFrame:
    """Leave split across months by each month's share of the record's days."""
    rows = expand_months(detail_rows, "start_date", "departure_date", "month", prorate=("used", "scheduled"))
    return (
        rows.where(F.col("full_name").isNotNull())
        .groupBy("full_name", "month")
        .agg(F.sum("used").alias("used"), F.sum("scheduled").alias("scheduled"))
    )


def leave_prorated_person_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: leadership leave per person and month, prorated by calendar days."""
    return prorated(detail(read_table(spark, data_dir, "leave_records"), read_table(spark, data_dir, "staff")))


def actual_spans(leave: DataFrame) -> DataFrame:
    """Actual leave with a number and a start; ``end`` is departure, else start."""
    rows = leave.where(F.col("employee_number").isNotNull() & F.col("start_date").isNotNull() & is_actual(leave))
    rows = rows.withColumn("end", F.coalesce("departure_date", "start_date"))
    return rows.where(F.col("end") >= F.col("start_date"))


def overlaps(leave: DataFrame) -> DataFrame:
    """Pairs of one employee's leave records whose dates overlap."""
    rows = actual_spans(leave).select(
        "employee_number", "seq", "leave_type", "start_date", "departure_date", "used", "scheduled", "end"
    )
    pairs = overlapping_pairs(rows, ["employee_number"], "start_date", "end", ["seq"], bucket="month")
    same = F.lit(True)
    for c in ("leave_type", "start_date", "departure_date", "used", "scheduled"):
        same = same & F.equal_null(F.col(f"a_{c}"), F.col(f"b_{c}"))
    return pairs.select(
        F.col("a_employee_number").alias("employee_number"),
        F.col("a_seq").alias("seq_a"),
        F.col("b_seq").alias("seq_b"),
        "overlap_days",
        same.alias("same_content"),
    )


def leave_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: overlapping leave records of one employee (likely double entry)."""
    return overlaps(read_table(spark, data_dir, "leave_records"))


def spells(leave: DataFrame, gap_days: int = 3) -> DataFrame:
    """Continuous absences: records chained while gaps stay within ``gap_days``."""
    ident = ["employee_number", "leave_type", "start_date", "departure_date", "used", "scheduled"]
    rows = actual_spans(leave).select(*ident, "end").distinct()
    tagged = merge_ranges(rows, ["employee_number"], "start_date", "end", gap_days)
    return tagged.groupBy("employee_number", "spell_start").agg(
        F.max("end").alias("spell_end"),
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("used") + F.col("scheduled")).alias("days"),
    )


def leave_absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: continuous absence spells per employee."""
    return spells(read_table(spark, data_dir, "leave_records"))


def type_counts(leave: DataFrame) -> DataFrame:
    """Rows per exact leave type, NULL types left out."""
    return leave.where(F.col("leave_type").isNotNull()).groupBy("leave_type").agg(F.count(F.lit(1)).alias("records"))


def leave_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: how often each leave type occurs."""
    return type_counts(read_table(spark, data_dir, "leave_records"))


def match_counts(leave: DataFrame, staff: DataFrame) -> DataFrame:
    """Leave rows by how they match the leadership roster."""
    f = roster_flags(leave, staff)
    kind = (
        F.when(F.col("by_name") & F.col("by_number"), "both")
        .when(F.col("by_name"), "name_only")
        .when(F.col("by_number"), "number_only")
        .otherwise("neither")
    )
    return f.groupBy(kind.alias("match_kind")).agg(F.count(F.lit(1)).alias("records"))


def leave_roster_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: leave rows matched by name only, number only, both or neither."""
    return match_counts(read_table(spark, data_dir, "leave_records"), read_table(spark, data_dir, "staff"))


def balance(leave: DataFrame) -> DataFrame:
    """Used, scheduled and accrued days and accrual rows per employee and year."""
    rows = leave.where(F.col("employee_number").isNotNull())
    return rows.groupBy("employee_number", "accrual_year").agg(
        F.sum("used").alias("used"),
        F.sum("scheduled").alias("scheduled"),
        F.sum("scheduled_from_accrued").alias("accrued"),
        F.count_if((F.col("used") == 0) & (F.col("scheduled") == 0)).alias("accrual_rows"),
    )


def leave_balance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: leave balance per employee and accrual year."""
    return balance(read_table(spark, data_dir, "leave_records"))


# The same results in DuckDB SQL, for tests.

_DETAIL_SQL = """
  SELECT l.*, CASE
      WHEN leave_type IN ('Vacation', 'UAE Vacation', 'Work From Anywhere') THEN 'Vacation'
      WHEN leave_type IN ('Sick', 'UAE Sick Time') THEN 'Sick Leave'
      WHEN leave_type IN ('Parental Leave (UAE)', 'Prenatal Leave') THEN 'Parental Leave'
      WHEN leave_type IN ('Family Caregiver Leave', 'Family Caregiver Leave (UAE)', 'Bereavement') THEN 'Family Leave'
      ELSE 'Other' END AS leave_category
  FROM leave_records l
  WHERE (l.full_name IN (SELECT first_name || ' ' || last_name FROM staff
                         WHERE role IN ('Design', 'Principal', 'Program Management', 'Strategy', 'Studio', 'Tech')
                           AND first_name || ' ' || last_name IS NOT NULL)
      OR l.employee_number IN (SELECT employee_number FROM staff
                         WHERE role IN ('Design', 'Principal', 'Program Management', 'Strategy', 'Studio', 'Tech')
                           AND employee_number IS NOT NULL))
    AND (l.used > 0 OR l.scheduled > 0)
"""

LEAVE_DETAIL_SQL = f"""
SELECT seq, full_name, first_name, last_name, employee_number, leave_type, leave_category, start_date,
  departure_date, used, scheduled FROM ({_DETAIL_SQL})
"""

_WINDOW_SQL = f"""
  SELECT coalesce(CAST(date_trunc('month', max(start_date)) AS DATE) - INTERVAL 3 MONTH,
                  DATE '2026-07-01') AS lo FROM ({_DETAIL_SQL})
"""

LEAVE_MONTH_WINDOW_SQL = f"""
SELECT CAST(lo + INTERVAL (k) MONTH AS DATE) AS month FROM ({_WINDOW_SQL}), range(4) r(k)
"""


def _expanded_sql(window_sql: str) -> str:
    return f"""
  SELECT d.*, CAST(m AS DATE) AS month
  FROM ({_DETAIL_SQL}) d, ({window_sql}) w,
    generate_series(CAST(w.lo AS TIMESTAMP), CAST(w.lo AS TIMESTAMP) + INTERVAL 3 MONTH, INTERVAL 1 MONTH) g(m)
  WHERE d.start_date IS NOT NULL
    AND CAST(m AS DATE) >= date_trunc('month', d.start_date)
    AND CAST(m AS DATE) <= date_trunc('month', coalesce(d.departure_date, d.start_date))
"""


def _person_month_sql(window_sql: str) -> str:
    return f"""
WITH e AS ({_expanded_sql(window_sql)}),
c AS (SELECT full_name, month, leave_category, min(seq) AS f FROM e GROUP BY 1, 2, 3),
cs AS (SELECT full_name, month, string_agg(leave_category, ', ' ORDER BY f) AS categories FROM c GROUP BY 1, 2)
SELECT e.full_name, e.month,
  arg_min(first_name, seq) FILTER (WHERE first_name IS NOT NULL) AS first_name,
  arg_min(last_name, seq) FILTER (WHERE last_name IS NOT NULL) AS last_name,
  arg_min(employee_number, seq) FILTER (WHERE employee_number IS NOT NULL) AS employee_number,
  sum(used) AS used, sum(scheduled) AS scheduled, any_value(cs.categories) AS categories
FROM e JOIN cs USING (full_name, month) WHERE e.full_name IS NOT NULL GROUP BY 1, 2
"""


LEAVE_PERSON_MONTH_SQL = _person_month_sql(_WINDOW_SQL)
LEAVE_PERSON_MONTH_CLOCK_SQL = _person_month_sql("SELECT DATE '2026-07-01' AS lo")

LEAVE_MONTH_TOTALS_SQL = f"""
SELECT month, round_even(sum(used), 1) AS used, round_even(sum(scheduled), 1) AS scheduled,
  count(DISTINCT full_name) AS people
FROM ({_expanded_sql(_WINDOW_SQL)}) GROUP BY 1
"""

LEAVE_PRORATED_PERSON_MONTH_SQL = f"""
WITH d AS (SELECT *, coalesce(departure_date, start_date) AS e FROM ({_DETAIL_SQL})
           WHERE start_date IS NOT NULL AND coalesce(departure_date, start_date) >= start_date),
x AS (SELECT d.*, CAST(m AS DATE) AS month FROM d,
        generate_series(CAST(date_trunc('month', d.start_date) AS TIMESTAMP),
                        CAST(date_trunc('month', d.e) AS TIMESTAMP), INTERVAL 1 MONTH) g(m)),
k AS (SELECT *, (date_diff('day', greatest(start_date, month), least(e, last_day(month))) + 1.0)
                / (date_diff('day', start_date, e) + 1) AS share FROM x)
SELECT full_name, month, sum(used * share) AS used, sum(scheduled * share) AS scheduled
FROM k WHERE full_name IS NOT NULL GROUP BY 1, 2
"""

_SPANS_SQL = """
  SELECT *, coalesce(departure_date, start_date) AS e FROM leave_records
  WHERE employee_number IS NOT NULL AND start_date IS NOT NULL AND (used > 0 OR scheduled > 0)
    AND coalesce(departure_date, start_date) >= start_date
"""

LEAVE_OVERLAP_REPORT_SQL = f"""
WITH s AS ({_SPANS_SQL})
SELECT a.employee_number, a.seq AS seq_a, b.seq AS seq_b,
  CAST(date_diff('day', greatest(a.start_date, b.start_date), least(a.e, b.e)) + 1 AS INTEGER) AS overlap_days,
  (a.leave_type IS NOT DISTINCT FROM b.leave_type AND a.start_date IS NOT DISTINCT FROM b.start_date
   AND a.departure_date IS NOT DISTINCT FROM b.departure_date AND a.used IS NOT DISTINCT FROM b.used
   AND a.scheduled IS NOT DISTINCT FROM b.scheduled) AS same_content
FROM s a JOIN s b ON a.employee_number = b.employee_number AND a.seq < b.seq
  AND a.start_date <= b.e AND b.start_date <= a.e
"""

LEAVE_ABSENCE_SPELLS_SQL = f"""
WITH s AS (SELECT DISTINCT employee_number, leave_type, start_date, departure_date, used, scheduled, e
           FROM ({_SPANS_SQL})),
r AS (SELECT *, max(e) OVER (PARTITION BY employee_number ORDER BY start_date, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM s),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR start_date > reach + 3 THEN 1 ELSE 0 END)
        OVER (PARTITION BY employee_number ORDER BY start_date, e ROWS UNBOUNDED PRECEDING) AS spell FROM r)
SELECT employee_number, min(start_date) AS spell_start, max(e) AS spell_end, count(*) AS records,
  sum(used + scheduled) AS days
FROM g GROUP BY employee_number, spell
"""

LEAVE_TYPE_COUNTS_SQL = """
SELECT leave_type, count(*) AS records FROM leave_records WHERE leave_type IS NOT NULL GROUP BY 1
"""

LEAVE_ROSTER_MATCH_COUNTS_SQL = """
WITH s AS (SELECT * FROM staff WHERE role IN ('Design', 'Principal', 'Program Management', 'Strategy', 'Studio', 'Tech')),
f AS (SELECT
  coalesce(full_name IN (SELECT first_name || ' ' || last_name FROM s WHERE first_name || ' ' || last_name IS NOT NULL), false) AS n,
  coalesce(employee_number IN (SELECT employee_number FROM s WHERE employee_number IS NOT NULL), false) AS k
  FROM leave_records)
SELECT CASE WHEN n AND k THEN 'both' WHEN n THEN 'name_only' WHEN k THEN 'number_only' ELSE 'neither' END
  AS match_kind, count(*) AS records
FROM f GROUP BY 1
"""

LEAVE_BALANCE_BY_YEAR_SQL = """
SELECT employee_number, accrual_year, sum(used) AS used, sum(scheduled) AS scheduled,
  sum(scheduled_from_accrued) AS accrued, count(*) FILTER (WHERE used = 0 AND scheduled = 0) AS accrual_rows
FROM leave_records WHERE employee_number IS NOT NULL GROUP BY 1, 2
"""

LEAVE_STAFF_RESOLUTION_SQL = r"""
WITH s AS (SELECT id, nullif(lower(regexp_replace(first_name || ' ' || last_name, '^\s+|\s+$', '', 'g')), '') AS name,
    nullif(lower(regexp_replace(employee_number, '^\s+|\s+$', '', 'g')), '') AS num,
    nullif(lower(regexp_replace(department, '^\s+|\s+$', '', 'g')), '') AS dept,
    nullif(lower(regexp_replace(location, '^\s+|\s+$', '', 'g')), '') AS office FROM staff),
l AS (SELECT seq, nullif(lower(regexp_replace(full_name, '^\s+|\s+$', '', 'g')), '') AS name,
    nullif(lower(regexp_replace(employee_number, '^\s+|\s+$', '', 'g')), '') AS num,
    nullif(lower(regexp_replace(departments, '^\s+|\s+$', '', 'g')), '') AS dept,
    nullif(lower(regexp_replace(office_location, '^\s+|\s+$', '', 'g')), '') AS office FROM leave_records),
n AS (SELECT num, min(id) AS id FROM s WHERE num IS NOT NULL GROUP BY 1 HAVING count(*) = 1),
c AS (SELECT l.seq, count(s.id) AS k, min(s.id) AS id,
    count(s.id) FILTER (WHERE s.dept = l.dept AND s.office = l.office) AS ku,
    min(s.id) FILTER (WHERE s.dept = l.dept AND s.office = l.office) AS idu
  FROM l LEFT JOIN s ON s.name = l.name AND (s.num IS NULL OR l.num IS NULL OR s.num = l.num) GROUP BY 1)
SELECT l.seq, CASE WHEN n.id IS NOT NULL THEN n.id WHEN c.k = 1 THEN c.id WHEN c.ku = 1 THEN c.idu END AS staff_id,
  CASE WHEN n.id IS NOT NULL THEN 'number' WHEN c.k = 1 THEN 'name' WHEN c.ku = 1 THEN 'name_and_unit'
       WHEN c.k > 0 THEN 'ambiguous' ELSE 'none' END AS method
FROM l LEFT JOIN n USING (num) JOIN c USING (seq)
"""

_STAFF_LEAVE_MONTHS_SQL = f"""
  SELECT r.staff_id, CAST(m AS DATE) AS month, l.used, l.scheduled
  FROM leave_records l JOIN ({LEAVE_STAFF_RESOLUTION_SQL}) r USING (seq),
    generate_series(DATE '2026-07-01', DATE '2026-10-01', INTERVAL 1 MONTH) g(m)
  WHERE r.staff_id IS NOT NULL AND (l.used > 0 OR l.scheduled > 0)
    AND l.start_date < m + INTERVAL 1 MONTH AND coalesce(l.departure_date, l.start_date) >= m
    AND coalesce(l.departure_date, l.start_date) >= l.start_date
"""

_LEADER_MONTHS_SQL = """
  SELECT s.id, s.department, CAST(m AS DATE) AS month
  FROM staff s, generate_series(DATE '2026-07-01', DATE '2026-10-01', INTERVAL 1 MONTH) g(m)
  WHERE s.role IN ('Design', 'Principal', 'Program Management', 'Strategy', 'Studio', 'Tech')
"""

LEAVE_SHARE_BY_DEPARTMENT_SQL = f"""
WITH a AS (SELECT staff_id, month, sum(used) + sum(scheduled) AS d FROM ({_STAFF_LEAVE_MONTHS_SQL}) GROUP BY 1, 2),
p AS ({_LEADER_MONTHS_SQL})
SELECT p.department, p.month, count(DISTINCT p.id) AS people,
  count(DISTINCT p.id) FILTER (WHERE a.d > 0) AS people_on_leave, coalesce(sum(a.d), 0) AS leave_days,
  100.0 * count(DISTINCT p.id) FILTER (WHERE a.d > 0) / count(DISTINCT p.id) AS share_on_leave_pct
FROM p LEFT JOIN a ON a.staff_id = p.id AND a.month = p.month
GROUP BY 1, 2
"""

LEAVE_COVERAGE_ALERTS_SQL = f"""
WITH a AS (SELECT DISTINCT staff_id, month FROM ({_STAFF_LEAVE_MONTHS_SQL})), p AS ({_LEADER_MONTHS_SQL})
SELECT p.department, p.month, count(*) AS leaders, count(a.staff_id) AS away, count(a.staff_id) / count(*) AS share_away
FROM p LEFT JOIN a ON a.staff_id = p.id AND a.month = p.month
GROUP BY 1, 2 HAVING count(a.staff_id) / count(*) > 0.1
"""


def export_leave_reports(spark: SparkSession, data_dir: str, out_dir: str, run_ts) -> DataFrame:
    """Write leave detail, person-month and monthly totals under one run stamp.

    Returns the manifest of the written tables.
    """
    from staffwise.sources.exports import BundleItem, export_bundle

    leave = read_table(spark, data_dir, "leave_records")
    staff = read_table(spark, data_dir, "staff")
    d = detail(leave, staff)
    items = [
        BundleItem("leave_detail", "Actual leave of leadership people with categories.", lambda: d),
        BundleItem(
            "leave_person_month",
            "Leave days per person and month, data-anchored four-month window.",
            lambda: by_person_month(spread(d, data_anchor(d))),
        ),
        BundleItem(
            "leave_month_totals",
            "Used and scheduled days and people per month of the window.",
            lambda: month_totals(spread(d, data_anchor(d))),
        ),
    ]
    return export_bundle(spark, items, out_dir, run_ts, complete=True)

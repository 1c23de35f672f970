"""Which job title was in force when a salary took effect.

Pay records carry a job title that is often stale; the title history says
when titles changed. These jobs match each pay record's effective date to the
title history with as-of lookups, explain the records that cannot be matched,
and summarise the history itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions import fold, norm_email, norm_key
from staffwise.operators import asof_dates, neighbour_rows, small_side
from staffwise.plans.common import (
    consulting_cohort,
    title_dates,
    with_effective_date,
)
from staffwise.plans.org import coverage_flags
from staffwise.sources.tables import read_table

WINDOW_DAYS = 15

PAY_COLUMNS = [
    "employee_number", "first_name", "last_name", "job_title", "title_date_used", "comp_effective_date",
    "title_match_strategy", "division", "department", "office_location", "level", "step", "salary",
    "salary_currency", "salary_notes", "type", "employee_type", "user_status", "start_date",
    "salary_start_date", "salary_end_date",
]


def _raw_probes(pay: DataFrame) -> DataFrame:
    """(employee_number, comp_effective_date) of every pay row, repeats included.

    The as-of scan drops repeated probes itself, so no separate distinct
    (and shuffle) is needed before it.
    """
    return with_effective_date(pay).select("employee_number", "comp_effective_date")


def resolve_titles(pay: DataFrame, title_changes: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Title in force at each pay row's effective date, with the rule that chose it.

    Priority: the latest change at most ``window_days`` before the date, then
    the earliest at most ``window_days`` after it (both ``window±15d``), then
    the latest change at any distance before (``fallback_before``), else the
    row's own title (``no_match``). A 15-day-old change beats one a day later:
    the order is by rule, not by distance. Several titles on the chosen day
    give one row each; every input row, repeats included, yields a row.
    """
    hist = title_dates(title_changes)
    pay = with_effective_date(pay)
    probes = pay.select("employee_number", "comp_effective_date")
    near = asof_dates(probes, hist, ["employee_number"], "comp_effective_date", "title_change_date")
    gap_b = F.datediff("comp_effective_date", "date_before")
    gap_a = F.datediff("date_after", "comp_effective_date")
    in_window = (gap_b <= window_days) | (gap_a <= window_days)
    chosen = (
        near.select(
            "employee_number",
            "comp_effective_date",
            F.when(gap_b <= window_days, F.col("date_before"))
            .when(gap_a <= window_days, F.col("date_after"))
            .otherwise(F.col("date_before"))
            .alias("title_date_used"),
            F.when(in_window, F.lit(f"window±{window_days}d"))
            .when(F.col("date_before").isNotNull(), F.lit("fallback_before"))
            .alias("_strategy"),
        )
        .join(
            hist.withColumnRenamed("title_change_date", "title_date_used").withColumnRenamed("title", "_title"),
            ["employee_number", "title_date_used"],
            "left",
        )
    )
    out = pay.join(chosen, ["employee_number", "comp_effective_date"], "left")
    return out.withColumn("job_title", F.coalesce("_title", "job_title")).withColumn(
        "title_match_strategy", F.coalesce("_strategy", F.lit("no_match"))
    )


def title_override(pay: DataFrame, title_changes: DataFrame) -> DataFrame:
    """Consulting pay rows (hired 2016 on) with their resolved title."""
    return resolve_titles(consulting_cohort(pay), title_changes).select(*PAY_COLUMNS)


def comp_title_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: pay records of the consulting cohort with the title in force."""
    return title_override(read_table(spark, data_dir, "pay_records"), read_table(spark, data_dir, "title_changes"))


def titles_before(pay: DataFrame, title_changes: DataFrame) -> DataFrame:
    """Latest non-NULL title change on or before each (person, effective date)."""
    hist = title_dates(title_changes)
    near = asof_dates(
        _raw_probes(pay), hist, ["employee_number"], "comp_effective_date", "title_change_date", after=None
    )
    return (
        near.join(
            hist.withColumnRenamed("title_change_date", "date_before"), ["employee_number", "date_before"], "left"
        )
        .select(
            "employee_number",
            "comp_effective_date",
            "title",
            F.col("date_before").alias("title_change_date"),
            F.datediff("comp_effective_date", "date_before").alias("days_before"),
        )
    )


def title_asof_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the title change in force at each pay effective date, any distance back."""
    return titles_before(read_table(spark, data_dir, "pay_records"), read_table(spark, data_dir, "title_changes"))


def titles_after(pay: DataFrame, title_changes: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Earliest non-NULL title change on or after each date, within ``window_days``."""
    hist = title_dates(title_changes)
    near = asof_dates(
        _raw_probes(pay), hist, ["employee_number"], "comp_effective_date", "title_change_date", before=None
    )
    near = near.withColumn(
        "date_after",
        F.when(F.datediff("date_after", "comp_effective_date") <= window_days, F.col("date_after")),
    )
    return near.join(
        hist.withColumnRenamed("title_change_date", "date_after"), ["employee_number", "date_after"], "left"
    ).select(
        "employee_number",
        "comp_effective_date",
        "title",
        F.col("date_after").alias("title_change_date"),
        F.datediff("date_after", "comp_effective_date").alias("days_after"),
    )


def title_asof_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the first title change in the 15 days after each pay effective date."""
    return titles_after(read_table(spark, data_dir, "pay_records"), read_table(spark, data_dir, "title_changes"))


def _with_neighbour_titles(near: DataFrame, hist: DataFrame) -> DataFrame:
    """Attach the titles on the prior and next change dates, and the day gaps."""
    prior = hist.select(
        "employee_number", F.col("title_change_date").alias("prior_date"), F.col("title").alias("prior_title")
    )
    nxt = hist.select(
        "employee_number", F.col("title_change_date").alias("next_date"), F.col("title").alias("next_title")
    )
    return (
        near.join(prior, ["employee_number", "prior_date"], "left")
        .join(nxt, ["employee_number", "next_date"], "left")
        .select(
            "employee_number",
            "comp_effective_date",
            "prior_date",
            "prior_title",
            F.datediff("comp_effective_date", "prior_date").alias("days_from_prior"),
            "next_date",
            "next_title",
            F.datediff("next_date", "comp_effective_date").alias("days_to_next"),
        )
    )


def neighbours(probes: DataFrame, title_changes: DataFrame) -> DataFrame:
    """Nearest title change on each side of every probe, NULL titles included.

    A change on the probe date counts on both sides. Each distinct pair of
    (prior title, next title) on the chosen dates gives one row.
    """
    hist = title_dates(title_changes, with_null_titles=True)
    near = asof_dates(
        probes, hist, ["employee_number"], "comp_effective_date", "title_change_date", "prior_date", "next_date"
    )
    return _with_neighbour_titles(near, hist)


def title_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the nearest title change on each side of every pay effective date."""
    pay = read_table(spark, data_dir, "pay_records")
    return neighbours(_raw_probes(pay), read_table(spark, data_dir, "title_changes"))


def misalignment_report(
    pay: DataFrame, title_changes: DataFrame, org: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Consulting pay rows with no non-NULL title change within ``window_days``.

    Rows that only have an older title (a fallback) are listed too. Each row
    carries the nearest change on each side, a reason and notes on which org
    units fail to cover the effective date. The cohort also admits rows whose
    status is ACTIVE whatever their hire date.
    """
    cohort = with_effective_date(consulting_cohort(pay, or_status="ACTIVE")).withColumn(
        "_email", norm_email("work_email")
    )
    # One as-of pass gives both the neighbours (all changes, NULL titles
    # included) and the nearest changes with a title, for the 15-day test.
    hist = title_dates(title_changes, with_null_titles=True)
    near = asof_dates(
        cohort.select("employee_number", "comp_effective_date"),
        hist.withColumn("titled", F.col("title").isNotNull()),
        ["employee_number"], "comp_effective_date", "title_change_date", "prior_date", "next_date",
        flag_col="titled",
    )
    matched = (F.datediff("comp_effective_date", "prior_date_titled") <= window_days) | (
        F.datediff("next_date_titled", "comp_effective_date") <= window_days
    )
    near = near.select(
        "employee_number", "comp_effective_date", "prior_date", "next_date",
        F.coalesce(matched, F.lit(False)).alias("_matched"),
    )
    # Coverage is computed for every cohort email and date: it does not depend
    # on the title match, so the as-of result is read once.
    cover_probes = cohort.select(F.col("_email").alias("email"), "comp_effective_date").where(
        F.col("email").isNotNull() & F.col("comp_effective_date").isNotNull()
    ).distinct()
    flags = coverage_flags(cover_probes, org).withColumnRenamed("email", "_email")
    # Org history belongs to the email alone, so undated rows find it too.
    known = org.select(norm_email("email").alias("_email")).distinct().withColumn("_known", F.lit(True))
    people = title_changes.select("employee_number").distinct().withColumn("_has_history", F.lit(True))
    prior = hist.select(
        "employee_number", F.col("title_change_date").alias("prior_date"), F.col("title").alias("prior_title")
    )
    nxt = hist.select(
        "employee_number", F.col("title_change_date").alias("next_date"), F.col("title").alias("next_title")
    )
    # Undated rows have no as-of row and are never matched: they stay in the report.
    rows = (
        cohort.join(near, ["employee_number", "comp_effective_date"], "left")
        .where(~F.coalesce("_matched", F.lit(False)))
        .join(prior, ["employee_number", "prior_date"], "left")
        .join(nxt, ["employee_number", "next_date"], "left")
        .join(small_side(people), ["employee_number"], "left")
        .join(flags, ["_email", "comp_effective_date"], "left")
        .join(known, ["_email"], "left")
        .withColumn("days_from_prior", F.datediff("comp_effective_date", "prior_date"))
        .withColumn("days_to_next", F.datediff("next_date", "comp_effective_date"))
    )
    unmatched = f"no title within ±{window_days}d and none before used as fallback"
    reason = (
        F.when(F.col("_has_history").isNull(), F.lit("no title history for employee"))
        .when(F.col("comp_effective_date").isNull(), F.lit(unmatched))
        .when(F.col("prior_date").isNull(), F.concat(F.lit("only future titles; nearest +"), F.col("days_to_next").cast("string"), F.lit("d")))
        .when(F.col("next_date").isNull(), F.concat(F.lit("only older titles; nearest -"), F.col("days_from_prior").cast("string"), F.lit("d")))
        .otherwise(F.lit(unmatched))
    )
    notes = F.when(F.col("_email").isNull(), F.lit("missing work email")).otherwise(
        F.concat_ws(
            "; ",
            F.when(F.col("_known").isNull(), F.lit("no org-units for email")),
            F.when(~F.coalesce("has_department", F.lit(False)), F.lit("no Department covering comp date")),
            F.when(~F.coalesce("has_division", F.lit(False)), F.lit("no Division covering comp date")),
            F.when(~F.coalesce("has_office", F.lit(False)), F.lit("no Office Location covering comp date")),
        )
    )
    return rows.select(
        "employee_number",
        "first_name",
        "last_name",
        "division",
        "department",
        F.col("job_title").alias("comp_job_title_original"),
        "comp_effective_date",
        F.col("prior_date").alias("nearest_change_before"),
        F.col("prior_title").alias("nearest_title_before"),
        "days_from_prior",
        F.col("next_date").alias("nearest_change_after"),
        F.col("next_title").alias("nearest_title_after"),
        "days_to_next",
        reason.alias("reason"),
        "work_email",
        notes.alias("org_units_notes"),
    )


def title_misalignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: consulting pay records whose title cannot be confirmed, with reasons."""
    return misalignment_report(
        read_table(spark, data_dir, "pay_records"),
        read_table(spark, data_dir, "title_changes"),
        read_table(spark, data_dir, "org_assignments"),
    )


def title_attributes(title_changes: DataFrame) -> DataFrame:
    """Per employee: latest termination, greatest preferred name, history rows."""
    return title_changes.groupBy("employee_number").agg(
        F.max("termination_date").alias("termination_date"),
        F.max("preferred_first_name").alias("preferred_first_name"),
        F.count(F.lit(1)).alias("title_history_rows"),
    )


def employee_title_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: termination date, preferred name and history size per employee."""
    return title_attributes(read_table(spark, data_dir, "title_changes"))


def canonical_titles(pay: DataFrame, title_changes: DataFrame) -> DataFrame:
    """Map each raw title spelling to its group's most used spelling.

    Spellings group when equal after trimming, collapsing inner white space
    and case-folding. Ties go to the smallest spelling in binary order.
    """
    spellings = (
        pay.select(F.col("job_title").alias("raw_title"))
        .unionByName(title_changes.select(F.col("title").alias("raw_title")))
        .where(F.col("raw_title").isNotNull())
        .groupBy("raw_title")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("_group", norm_key("raw_title"))
    )
    best = spellings.groupBy("_group").agg(
        F.min_by("raw_title", F.struct((-F.col("rows")).alias("r"), F.col("raw_title").alias("t"))).alias(
            "canonical_title"
        )
    )
    return spellings.join(best, "_group").select("raw_title", "canonical_title", "rows")


def title_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: canonical spelling of every job title seen in pay and title history."""
    return canonical_titles(read_table(spark, data_dir, "pay_records"), read_table(spark, data_dir, "title_changes"))


def title_spells(title_changes: DataFrame) -> DataFrame:
    """Spells of one title per employee, with start, end and length.

    A spell begins where the title differs (ignoring case and surrounding
    spaces) from the previous change's. It ends the day before the next spell;
    the last ends at the employee's termination date when that is not before
    its start, else it stays open. Neighbouring changes come from
    ``neighbour_rows``, which spreads an employee's history over
    (employee, month) tasks.
    """
    rows = title_dates(title_changes)
    rows = neighbour_rows(rows, ["employee_number"], "title_change_date", ["title"], ["title"], prefix="_prev_")
    rows = rows.withColumn("_new", F.col("_prev_title").isNull() | (fold("title") != fold("_prev_title")))
    starts = rows.where("_new").select(
        "employee_number", F.col("title_change_date").alias("spell_start"), "title"
    )
    starts = neighbour_rows(
        starts, ["employee_number"], "spell_start", ["title"], ["spell_start"], direction="next", prefix="_next_"
    ).withColumnRenamed("_next_spell_start", "_next")
    term = title_changes.groupBy("employee_number").agg(F.max("termination_date").alias("_term"))
    spells = starts.join(term, "employee_number", "left")
    end = F.when(F.col("_next").isNotNull(), F.date_sub("_next", 1)).when(
        F.col("_term") >= F.col("spell_start"), F.col("_term")
    )
    return spells.select(
        "employee_number",
        "spell_start",
        "title",
        end.alias("spell_end"),
        (F.datediff(end, F.col("spell_start")) + 1).alias("days"),
    )


def title_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: how long each employee held each title."""
    return title_spells(read_table(spark, data_dir, "title_changes"))


# The same results in DuckDB SQL, by correlated subqueries, for tests.

_PROBES_SQL = """
  SELECT DISTINCT employee_number, coalesce(salary_start_date, start_date) AS comp_effective_date
  FROM pay_records WHERE coalesce(salary_start_date, start_date) IS NOT NULL
"""
_TITLES_SQL = """
  SELECT DISTINCT employee_number, title_change_date, title FROM title_changes
  WHERE title IS NOT NULL AND title_change_date IS NOT NULL AND employee_number IS NOT NULL
"""

COMP_TITLE_OVERRIDE_SQL = f"""
WITH c AS (
  SELECT *, coalesce(salary_start_date, start_date) AS comp_effective_date FROM pay_records
  WHERE upper(trim(division)) = 'CONSULTING' AND start_date >= DATE '2016-01-01'),
h AS ({_TITLES_SQL}),
p AS (SELECT DISTINCT employee_number, comp_effective_date FROM c WHERE comp_effective_date IS NOT NULL),
n AS (
  SELECT p.*,
    (SELECT max(title_change_date) FROM h WHERE h.employee_number = p.employee_number
       AND h.title_change_date <= p.comp_effective_date) AS b,
    (SELECT min(title_change_date) FROM h WHERE h.employee_number = p.employee_number
       AND h.title_change_date >= p.comp_effective_date) AS a
  FROM p),
ch AS (
  SELECT employee_number, comp_effective_date,
    CASE WHEN date_diff('day', b, comp_effective_date) <= 15 THEN b
         WHEN date_diff('day', comp_effective_date, a) <= 15 THEN a ELSE b END AS used,
    CASE WHEN date_diff('day', b, comp_effective_date) <= 15
           OR date_diff('day', comp_effective_date, a) <= 15 THEN 'window±15d'
         WHEN b IS NOT NULL THEN 'fallback_before' END AS strategy
  FROM n)
SELECT c.employee_number, c.first_name, c.last_name, coalesce(h.title, c.job_title) AS job_title,
  ch.used AS title_date_used, c.comp_effective_date, coalesce(ch.strategy, 'no_match') AS title_match_strategy,
  c.division, c.department, c.office_location, c.level, c.step, c.salary, c.salary_currency,
  c.salary_notes, c.type, c.employee_type, c.user_status, c.start_date, c.salary_start_date,
  c.salary_end_date
FROM c
LEFT JOIN ch ON ch.employee_number = c.employee_number AND ch.comp_effective_date = c.comp_effective_date
LEFT JOIN h ON h.employee_number = ch.employee_number AND h.title_change_date = ch.used
"""

TITLE_ASOF_BACKWARD_SQL = f"""
WITH p AS ({_PROBES_SQL}), h AS ({_TITLES_SQL}),
m AS (SELECT p.*, (SELECT max(title_change_date) FROM h WHERE h.employee_number = p.employee_number
        AND h.title_change_date <= p.comp_effective_date) AS d FROM p)
SELECT m.employee_number, m.comp_effective_date, h.title, m.d AS title_change_date,
  CAST(date_diff('day', m.d, m.comp_effective_date) AS INTEGER) AS days_before
FROM m LEFT JOIN h ON h.employee_number = m.employee_number AND h.title_change_date = m.d
"""

TITLE_ASOF_FORWARD_SQL = f"""
WITH p AS ({_PROBES_SQL}), h AS ({_TITLES_SQL}),
m AS (SELECT p.*, (SELECT min(title_change_date) FROM h WHERE h.employee_number = p.employee_number
        AND h.title_change_date BETWEEN p.comp_effective_date AND p.comp_effective_date + INTERVAL 15 DAY) AS d
      FROM p)
SELECT m.employee_number, m.comp_effective_date, h.title, m.d AS title_change_date,
  CAST(date_diff('day', m.comp_effective_date, m.d) AS INTEGER) AS days_after
FROM m LEFT JOIN h ON h.employee_number = m.employee_number AND h.title_change_date = m.d
"""

TITLE_NEIGHBORS_SQL = f"""
WITH p AS ({_PROBES_SQL}),
h AS (SELECT DISTINCT employee_number, title_change_date, title FROM title_changes
      WHERE title_change_date IS NOT NULL),
m AS (SELECT p.*,
  (SELECT max(title_change_date) FROM h WHERE h.employee_number = p.employee_number
     AND h.title_change_date <= p.comp_effective_date) AS prior_date,
  (SELECT min(title_change_date) FROM h WHERE h.employee_number = p.employee_number
     AND h.title_change_date >= p.comp_effective_date) AS next_date FROM p)
SELECT m.employee_number, m.comp_effective_date, m.prior_date, hp.title AS prior_title,
  CAST(date_diff('day', m.prior_date, m.comp_effective_date) AS INTEGER) AS days_from_prior,
  m.next_date, hn.title AS next_title,
  CAST(date_diff('day', m.comp_effective_date, m.next_date) AS INTEGER) AS days_to_next
FROM m
LEFT JOIN h hp ON hp.employee_number = m.employee_number AND hp.title_change_date = m.prior_date
LEFT JOIN h hn ON hn.employee_number = m.employee_number AND hn.title_change_date = m.next_date
"""

EMPLOYEE_TITLE_ATTRIBUTES_SQL = """
SELECT employee_number, max(termination_date) AS termination_date,
  max(preferred_first_name COLLATE "C") AS preferred_first_name, count(*) AS title_history_rows
FROM title_changes GROUP BY employee_number
"""

TITLE_MISALIGNMENT_REPORT_SQL = """
WITH c AS (
  SELECT *, coalesce(salary_start_date, start_date) AS comp_effective_date FROM pay_records
  WHERE upper(trim(division)) = 'CONSULTING'
    AND (start_date >= DATE '2016-01-01' OR upper(trim(user_status)) = 'ACTIVE')),
h AS (SELECT * FROM title_changes WHERE title_change_date IS NOT NULL),
o AS (SELECT nullif(lower(trim(email)), '') AS email, upper(trim(org_type)) AS t,
        assignment_start_date AS s, assignment_end_date AS e FROM org_assignments),
u AS (
  SELECT c.* FROM c WHERE NOT EXISTS (
    SELECT 1 FROM h WHERE h.employee_number = c.employee_number AND h.title IS NOT NULL
      AND abs(date_diff('day', h.title_change_date, c.comp_effective_date)) <= 15)),
n AS (SELECT u.*,
  (SELECT max(title_change_date) FROM h WHERE h.employee_number = u.employee_number
     AND h.title_change_date <= u.comp_effective_date) AS pd,
  (SELECT min(title_change_date) FROM h WHERE h.employee_number = u.employee_number
     AND h.title_change_date >= u.comp_effective_date) AS nd,
  EXISTS (SELECT 1 FROM title_changes t WHERE t.employee_number = u.employee_number) AS has_hist,
  nullif(lower(trim(u.work_email)), '') AS em
  FROM u),
ht AS (SELECT DISTINCT employee_number, title_change_date, title FROM h)
SELECT n.employee_number, n.first_name, n.last_name, n.division, n.department,
  n.job_title AS comp_job_title_original, n.comp_effective_date,
  n.pd AS nearest_change_before, hp.title AS nearest_title_before,
  CAST(date_diff('day', n.pd, n.comp_effective_date) AS INTEGER) AS days_from_prior,
  n.nd AS nearest_change_after, hn.title AS nearest_title_after,
  CAST(date_diff('day', n.comp_effective_date, n.nd) AS INTEGER) AS days_to_next,
  CASE WHEN NOT n.has_hist THEN 'no title history for employee'
       WHEN n.pd IS NULL THEN 'only future titles; nearest +' || CAST(date_diff('day', n.comp_effective_date, n.nd) AS VARCHAR) || 'd'
       WHEN n.nd IS NULL THEN 'only older titles; nearest -' || CAST(date_diff('day', n.pd, n.comp_effective_date) AS VARCHAR) || 'd'
       ELSE 'no title within ±15d and none before used as fallback' END AS reason,
  n.work_email,
  CASE WHEN n.em IS NULL THEN 'missing work email' ELSE concat_ws('; ',
    CASE WHEN NOT EXISTS (SELECT 1 FROM o WHERE o.email = n.em) THEN 'no org-units for email' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM o WHERE o.email = n.em AND o.t IN ('DEPARTMENT', 'DEPARTMENTS', 'DEPARTMENT(S)')
      AND n.comp_effective_date >= o.s AND (o.e IS NULL OR n.comp_effective_date <= o.e)) THEN 'no Department covering comp date' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM o WHERE o.email = n.em AND o.t IN ('DIVISION', 'DIVISIONS', 'DIVISION(S)')
      AND n.comp_effective_date >= o.s AND (o.e IS NULL OR n.comp_effective_date <= o.e)) THEN 'no Division covering comp date' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM o WHERE o.email = n.em AND o.t IN ('OFFICE LOCATION', 'OFFICE LOCATIONS',
      'OFFICE LOCATION(S)', 'LOCATION', 'LOCATIONS', 'LOCATION(S)', 'OFFICE')
      AND n.comp_effective_date >= o.s AND (o.e IS NULL OR n.comp_effective_date <= o.e)) THEN 'no Office Location covering comp date' END
  ) END AS org_units_notes
FROM n
LEFT JOIN ht hp ON hp.employee_number = n.employee_number AND hp.title_change_date = n.pd
LEFT JOIN ht hn ON hn.employee_number = n.employee_number AND hn.title_change_date = n.nd
"""

TITLE_NORMALIZATION_SQL = """
WITH s AS (
  SELECT raw_title, count(*) AS rows,
    lower(regexp_replace(trim(raw_title, ' ' || chr(9) || chr(10) || chr(13)), '\\s+', ' ', 'g')) AS g
  FROM (SELECT job_title AS raw_title FROM pay_records UNION ALL SELECT title FROM title_changes)
  WHERE raw_title IS NOT NULL GROUP BY raw_title),
b AS (SELECT g, arg_min(raw_title, (-rows, raw_title COLLATE "C")) AS canonical_title FROM s GROUP BY g)
SELECT s.raw_title, b.canonical_title, s.rows FROM s JOIN b USING (g)
"""

TITLE_TENURE_SQL = """
WITH r AS (SELECT DISTINCT employee_number, title_change_date, title FROM title_changes
           WHERE title IS NOT NULL AND title_change_date IS NOT NULL),
l AS (SELECT *, lag(title) OVER (PARTITION BY employee_number ORDER BY title_change_date, title COLLATE "C") AS prev
      FROM r),
s AS (SELECT employee_number, title_change_date AS spell_start, title FROM l
      WHERE prev IS NULL OR upper(trim(prev)) <> upper(trim(title))),
n AS (SELECT *, lead(spell_start) OVER (PARTITION BY employee_number ORDER BY spell_start, title COLLATE "C") AS nxt
      FROM s),
t AS (SELECT employee_number, max(termination_date) AS term FROM title_changes GROUP BY 1),
e AS (SELECT n.*, CASE WHEN nxt IS NOT NULL THEN CAST(nxt - 1 AS DATE)
                       WHEN t.term >= spell_start THEN t.term END AS spell_end
      FROM n LEFT JOIN t USING (employee_number))
SELECT employee_number, spell_start, title, spell_end,
  CAST(date_diff('day', spell_start, spell_end) + 1 AS INTEGER) AS days
FROM e
"""


def history_gaps(pay: DataFrame, title_changes: DataFrame) -> DataFrame:
    """Pay effective dates that come before any title history of the person.

    These records cannot get a title from history at all; ``gap_days`` is the
    wait until the first recorded change (NULL titles included).
    """
    hist = title_dates(title_changes, with_null_titles=True)
    near = asof_dates(
        _raw_probes(pay), hist, ["employee_number"], "comp_effective_date", "title_change_date", "_before", "_after"
    )
    return near.where(F.col("_before").isNull() & F.col("_after").isNotNull()).select(
        "employee_number",
        "comp_effective_date",
        F.col("_after").alias("first_title_date"),
        F.datediff("_after", "comp_effective_date").alias("gap_days"),
    )


def title_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: pay records dated before the person's title history begins."""
    return history_gaps(read_table(spark, data_dir, "pay_records"), read_table(spark, data_dir, "title_changes"))


TITLE_HISTORY_GAPS_SQL = f"""
WITH p AS ({_PROBES_SQL}),
h AS (SELECT DISTINCT employee_number, title_change_date FROM title_changes WHERE title_change_date IS NOT NULL),
m AS (SELECT p.*,
  (SELECT max(title_change_date) FROM h WHERE h.employee_number = p.employee_number
     AND h.title_change_date <= p.comp_effective_date) AS b,
  (SELECT min(title_change_date) FROM h WHERE h.employee_number = p.employee_number
     AND h.title_change_date >= p.comp_effective_date) AS a FROM p)
SELECT employee_number, comp_effective_date, a AS first_title_date,
  CAST(date_diff('day', comp_effective_date, a) AS INTEGER) AS gap_days
FROM m WHERE b IS NULL AND a IS NOT NULL
"""


def normalize_titles(df: DataFrame, mapping: DataFrame, col: str = "job_title") -> DataFrame:
    """Replace ``col`` by its canonical spelling where ``mapping`` has one.

    ``mapping`` has ``raw_title`` and ``canonical_title`` (as produced by
    :func:`canonical_titles`); unmapped titles stay as they are. The mapping
    is broadcast when its estimated size allows, else joined by shuffle.
    """
    from staffwise.operators import small_side

    m = small_side(mapping.select(F.col("raw_title").alias("_raw"), F.col("canonical_title").alias("_canon")))
    out = df.join(m, F.col(col) == F.col("_raw"), "left")
    return out.withColumn(col, F.coalesce("_canon", F.col(col))).drop("_raw", "_canon")


def export_misalignment_report(spark: SparkSession, data_dir: str, out_dir: str, run_ts) -> str:
    """Write the misalignment report as a CSV snapshot named by the run time.

    Returns the folder written. Any failure to write propagates, so a run
    that cannot deliver its report fails.
    """
    from staffwise.sources.exports import write_snapshot

    return write_snapshot(title_misalignment_report(spark, data_dir), out_dir, "title_misalignment_report", run_ts)

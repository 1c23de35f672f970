"""What people's pay means in money: for clients' work, and for raising pay to its bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions import month_start, region_of_office
from staffwise.functions.text import blank_to_null, fold, strip_ws
from staffwise.operators import asof_dates
from staffwise.plans.bands import clean, in_force
from staffwise.plans.capacity import calendar_hours
from staffwise.plans.common import EXTRACT_DATE, as_date, current_entries, with_effective_date
from staffwise.sources.tables import read_table


def salaries_on(days: DataFrame, pay: DataFrame) -> DataFrame:
    """Salary and currency in force for each (number, entry_date) of ``days``; days before any pay have no row.

    Of several records that begin on one day the greatest salary counts, then the
    smallest currency.
    """
    rows = with_effective_date(pay, "since").where(F.col("salary").isNotNull() & F.col("since").isNotNull())
    rank = F.struct(-F.col("salary"), F.col("salary_currency").isNull(), "salary_currency")
    rates = rows.groupBy(blank_to_null(fold("employee_number")).alias("number"), "since").agg(
        F.min_by(F.struct("salary", "salary_currency"), rank).alias("pay"))
    found = asof_dates(days, rates, ["number"], "entry_date", "since", before="since", after=None)
    return found.join(rates, ["number", "since"]).select("number", "entry_date", "pay.*")


def labour_cost(entries: DataFrame, staff: DataFrame, pay: DataFrame, calendar: DataFrame) -> DataFrame:
    """Hours and their cost per client, month and currency; hours without a price have a NULL currency.

    Hours are first summed per person, client and day. Prices are looked up once per
    person and day, so people with very many bookings cost no more lookups than others.
    """
    hours = entries.where(F.col("incurred_hours").isNotNull()).groupBy("user_id", "client", "entry_date").agg(
        F.sum("incurred_hours").alias("hours"))
    people = staff.select(F.col("id").alias("user_id"), blank_to_null(fold("employee_number")).alias("number"), region_of_office("location").alias("region"))
    hours = hours.join(people, "user_id", "left").withColumn("month", month_start("entry_date"))
    days = hours.where(F.col("number").isNotNull()).select("number", "entry_date").distinct()
    priced = hours.join(salaries_on(days, pay), ["number", "entry_date"], "left").join(calendar_hours(calendar), ["region", "month"], "left")
    known = F.col("salary").isNotNull() & F.col("salary_currency").isNotNull() & F.coalesce(F.col("net_working_hours") > 0, F.lit(False))
    cost = F.col("hours") * F.col("salary").cast("double") / 12 / F.col("net_working_hours")
    return priced.groupBy("client", "month", F.when(known, F.col("salary_currency")).alias("salary_currency")).agg(
        F.sum("hours").alias("incurred_hours"), F.sum(F.when(known, cost)).alias("labour_cost"))


def client_labour_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: what the work for each client cost per month, at the salaries of the day."""
    entries = read_table(spark, data_dir, "time_entries").select("entry_id", "user_id", "client", "entry_date", "incurred_hours", "updated_at")
    return labour_cost(current_entries(entries), *(read_table(spark, data_dir, t) for t in ("staff", "pay_records", "work_calendar")))


def adjustment_budget(pay: DataFrame, raw_bands: DataFrame, today: dt.date | str = EXTRACT_DATE) -> DataFrame:
    """Per department and level, who is paid below their band's target and what closing the gap costs a year."""
    day = as_date(today)
    rows = with_effective_date(pay, "since").where(
        F.col("salary").isNotNull() & (F.col("since") <= day) & (F.col("salary_end_date").isNull() | (F.col("salary_end_date") >= day)))
    places = [x for c in ("department", "level", "step") for x in (F.col(c).isNull(), F.col(c))]
    newest = F.struct(F.datediff(day, "since"), -F.col("salary"), *places)
    people = rows.groupBy("employee_number").agg(F.min_by(F.struct("department", "level", "step", "salary"), newest).alias("now")).select("now.*")
    people = people.select("salary", *[blank_to_null(strip_ws(c)).alias(c) for c in ("department", "level", "step")])
    bands = clean(raw_bands).where(in_force(day)).select(F.explode("departments").alias("unit"), "level", "step", "target_annual_salary_usd")
    targets = bands.groupBy(fold("unit").alias("_unit"), fold("level").alias("_level"), fold("step").alias("_step")).agg(
        F.min("target_annual_salary_usd").alias("target"))
    same = (fold("department") == F.col("_unit")) & (fold("level") == F.col("_level")) & (fold("step") == F.col("_step"))
    gap = F.col("target") - F.col("salary")
    return people.join(targets, same, "left").groupBy("department", "level").agg(
        F.count(F.lit(1)).alias("people"), F.count_if(F.col("target").isNull()).alias("without_target"), F.count_if(gap > 0).alias("below_target"),
        F.coalesce(F.sum(F.when(gap > 0, gap)), F.lit(0)).cast("decimal(22,2)").alias("budget"))


def pay_adjustment_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the yearly cost of raising everyone below their band's target up to it."""
    return adjustment_budget(read_table(spark, data_dir, "pay_records"), read_table(spark, data_dir, "pay_bands"))


CLIENT_LABOUR_COST_SQL = """
WITH e AS (SELECT DISTINCT * FROM time_entries t
           WHERE updated_at = (SELECT max(updated_at) FROM time_entries u WHERE u.entry_id = t.entry_id) AND incurred_hours IS NOT NULL),
s AS (SELECT id, nullif(upper(trim(employee_number)), '') AS number, CASE WHEN location IN ('New York', 'Austin', 'Chicago', 'Remote') THEN 'US'
        WHEN location = 'London' THEN 'UK' WHEN location IN ('Dubai', 'Abu Dhabi') THEN 'UAE' END AS region FROM staff),
p AS (SELECT nullif(upper(trim(employee_number)), '') AS number, coalesce(salary_start_date, start_date) AS since, salary, salary_currency,
        row_number() OVER (PARTITION BY upper(trim(employee_number)), coalesce(salary_start_date, start_date)
                           ORDER BY salary DESC, salary_currency NULLS LAST) AS place
      FROM pay_records WHERE salary IS NOT NULL AND coalesce(salary_start_date, start_date) IS NOT NULL),
r AS (SELECT * FROM p WHERE place = 1),
h AS (SELECT e.*, s.number, c.net_working_hours AS net FROM e LEFT JOIN s ON s.id = e.user_id
      LEFT JOIN (SELECT DISTINCT region, month, net_working_hours FROM work_calendar) c
        ON c.region = s.region AND c.month = date_trunc('month', e.entry_date)),
x AS (SELECT h.*, r.salary, r.salary_currency, coalesce(r.salary IS NOT NULL AND r.salary_currency IS NOT NULL AND net > 0, false) AS priced
      FROM h ASOF LEFT JOIN r ON r.number = h.number AND h.entry_date >= r.since)
SELECT client, CAST(date_trunc('month', entry_date) AS DATE) AS month, CASE WHEN priced THEN salary_currency END AS salary_currency,
  sum(incurred_hours) AS incurred_hours, sum(CASE WHEN priced THEN incurred_hours * CAST(salary AS DOUBLE) / 12 / net END) AS labour_cost
FROM x GROUP BY ALL
"""

PAY_ADJUSTMENT_BUDGET_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY employee_number ORDER BY coalesce(salary_start_date, start_date) DESC, salary DESC,
             department NULLS LAST, level NULLS LAST, step NULLS LAST) AS place
           FROM pay_records WHERE salary IS NOT NULL AND coalesce(salary_start_date, start_date) <= DATE '2026-07-01'
             AND (salary_end_date IS NULL OR salary_end_date >= DATE '2026-07-01')),
b AS (SELECT upper(trim(unnest(string_split(department, ',')))) AS unit, upper(trim(level)) AS level, upper(trim(step)) AS step,
        TRY_CAST(replace(replace(replace(annual_salary_usd, '$', ''), ',', ''), ' ', '') AS DECIMAL(12, 2)) AS target,
        coalesce(try_strptime(trim(salary_start_effective_date), '%B %d, %Y'), try_strptime(trim(salary_start_effective_date), '%b %d, %Y'),
                 try_strptime(trim(salary_start_effective_date), '%Y-%m-%d')) AS first,
        coalesce(try_strptime(trim(salary_end_effective_date), '%B %d, %Y'), try_strptime(trim(salary_end_effective_date), '%b %d, %Y'),
                 try_strptime(trim(salary_end_effective_date), '%Y-%m-%d')) AS last FROM pay_bands),
t AS (SELECT unit, level, step, min(target) AS target FROM b WHERE first <= DATE '2026-07-01' AND (last IS NULL OR last >= DATE '2026-07-01') GROUP BY ALL)
SELECT nullif(trim(p.department), '') AS department, nullif(trim(p.level), '') AS level, count(*) AS people,
  count(*) FILTER (WHERE target IS NULL) AS without_target, count(*) FILTER (WHERE salary < target) AS below_target,
  coalesce(sum(target - salary) FILTER (WHERE salary < target), 0) AS budget
FROM p LEFT JOIN t ON t.unit = upper(trim(p.department)) AND t.level = upper(trim(p.level)) AND t.step = upper(trim(p.step))
WHERE place = 1 GROUP BY 1, 2
"""

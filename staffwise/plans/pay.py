"""Pay history: salary changes, overlapping periods, leavers and the full
effective-dated projection of the consulting pay history.

The projections put everything together: each pay period in consulting scope
(cut at the move into MLT) gets the title in force, the department, division
and office covering its effective date, the person's termination date and a
pay band. Titles and org units match on the raw effective date; bands match on
the effective date raised to the 2016 floor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.functions import fold, month_start, norm_email
from staffwise.operators import asof_dates, filter_keys, neighbour_rows, overlapping_pairs, small_side
from staffwise.operators.ranges import end_or_open
from staffwise.plans import bands as band_plans
from staffwise.plans.common import BAND_CUTOVER, COHORT_FLOOR, as_date, consulting_cohort, with_effective_date
from staffwise.session import checkpoint_root
from staffwise.plans.org import pay_email_probes, rows_before_transition, terminations_by_email, units_at_date
from staffwise.plans.titles import resolve_titles, title_attributes
from staffwise.sources.tables import read_table


def quantiles_by_level(pay: DataFrame, since: dt.date | str = BAND_CUTOVER, accuracy: int = 10000) -> DataFrame:
    """Approximate salary quartiles per trimmed level for records effective since ``since``.

    ``percentile_approx`` keeps a bounded sketch per group; with this accuracy
    the returned ranks are within 1/accuracy of the exact ones.
    """
    rows = with_effective_date(pay).where(
        F.col("salary").isNotNull() & (F.col("comp_effective_date") >= as_date(since))
    )
    q = F.percentile_approx("salary", [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy(F.trim("level").alias("level")).agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
    return out.select("level", "records", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))])


def salary_quantiles_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: salary quartiles per level in the current band period."""
    return quantiles_by_level(read_table(spark, data_dir, "pay_records"))


def change_events(pay: DataFrame) -> DataFrame:
    """Each person's salary points in date order with the previous point.

    The previous point comes from ``neighbour_rows``, which spreads a
    person's history over (person, month) tasks.
    """
    points = (
        with_effective_date(pay)
        .where(F.col("salary").isNotNull() & F.col("comp_effective_date").isNotNull())
        .groupBy("employee_number", "comp_effective_date")
        .agg(F.max("salary").alias("salary"))
    )
    points = neighbour_rows(
        points, ["employee_number"], "comp_effective_date", [], ["comp_effective_date", "salary"], prefix="previous_"
    ).withColumnRenamed("previous_comp_effective_date", "previous_date")
    prev = F.col("previous_salary").cast("double")
    pct = F.when(prev != 0, 100.0 * (F.col("salary").cast("double") - prev) / prev)
    return points.select(
        "employee_number", "comp_effective_date", "salary", "previous_date", "previous_salary", pct.alias("change_pct")
    )


def salary_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: salary changes per person with the percentage change."""
    return change_events(read_table(spark, data_dir, "pay_records"))


def period_overlaps(pay: DataFrame) -> DataFrame:
    """Pairs of one person's distinct salary periods that share a day."""
    periods = (
        pay.where(F.col("salary_start_date").isNotNull())
        .select("employee_number", F.col("salary_start_date").alias("start"), F.col("salary_end_date").alias("end"))
        .where(F.col("end").isNull() | (F.col("end") >= F.col("start")))
        .distinct()
        .withColumn("_end_key", end_or_open("end"))
    )
    pairs = overlapping_pairs(periods, ["employee_number"], "start", "end", ["start", "_end_key"], bucket="year")
    return pairs.select(
        F.col("a_employee_number").alias("employee_number"),
        F.col("a_start").alias("a_start"),
        F.col("a_end").alias("a_end"),
        F.col("b_start").alias("b_start"),
        F.col("b_end").alias("b_end"),
        F.col("overlap_days").cast("int").alias("overlap_days"),
    )


def comp_period_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: overlapping salary periods, a data-quality finding."""
    return period_overlaps(read_table(spark, data_dir, "pay_records"))


def leavers(title_changes: DataFrame, pay: DataFrame) -> DataFrame:
    """Leavers per month of termination and their last department.

    The department is the one on the person's pay record with the latest
    effective date on or before the termination (an as-of lookup), ties to
    the greatest department.
    """
    term = (
        title_changes.groupBy("employee_number")
        .agg(F.max("termination_date").alias("termination_date"))
        .where(F.col("termination_date").isNotNull())
    )
    p = with_effective_date(pay).where(F.col("comp_effective_date").isNotNull())
    near = asof_dates(term, p, ["employee_number"], "termination_date", "comp_effective_date", "_d", None)
    dept = p.groupBy("employee_number", F.col("comp_effective_date").alias("_d")).agg(
        F.max("department").alias("department")
    )
    rows = near.join(dept, ["employee_number", "_d"], "left")
    return rows.groupBy(month_start("termination_date").alias("month"), "department").agg(
        F.count_distinct("employee_number").alias("leavers")
    )


def terminations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: leavers per month by last department."""
    return leavers(read_table(spark, data_dir, "title_changes"), read_table(spark, data_dir, "pay_records"))


def _band_date(floor: dt.date | str) -> Column:
    """Effective date raised to the floor; an undated row stays undated."""
    d = F.col("comp_effective_date")
    return F.when(d.isNotNull(), F.greatest(d, as_date(floor)))


def _in_consulting() -> Column:
    """Whether the division in force, else the record's own, is a consulting one."""
    return F.coalesce(fold(F.coalesce("resolved_division", "division")).contains("CONSULT"), F.lit(False))


def _history_base(
    pay: DataFrame, titles: DataFrame, org: DataFrame, floor: dt.date | str, employees=None
) -> DataFrame:
    """Scope, titles, org units, termination and open-end closing, shared by both projections.

    ``employees`` (a list of employee numbers or a DataFrame of them) narrows
    the pay records first, so every lookup after it works on those people only.
    Org units are resolved before the scope is applied: a row belongs to
    consulting if the division in force then (else the record's own) or the
    department in force then says so.
    """
    if employees is not None:
        pay = filter_keys(pay, "employee_number", employees)
    units = units_at_date(pay_email_probes(pay), org).withColumnRenamed("email", "_email").withColumnRenamed(
        "department", "resolved_department"
    ).withColumnRenamed("division", "resolved_division").withColumnRenamed("office_location", "resolved_office")
    dated = with_effective_date(pay).withColumn("_email", norm_email("work_email"))
    placed = dated.join(units, ["_email", "comp_effective_date"], "left")
    in_scope = _in_consulting() | F.coalesce(fold("resolved_department").contains("CONSULT"), F.lit(False))
    scoped = rows_before_transition(placed, org, floor=floor, in_scope=in_scope)
    rows = resolve_titles(scoped.withColumn("comp_job_title_original", F.col("job_title")).drop("comp_effective_date"), titles)
    attrs = title_attributes(titles).select("employee_number", "termination_date", "preferred_first_name")
    rows = rows.join(small_side(attrs), "employee_number", "left")
    # Open assignment ends of inactive people close at their termination date.
    status = terminations_by_email(pay, titles).select(
        F.col("email").alias("_email"), F.col("inactive").alias("_inactive"), F.col("termination_date").alias("_term")
    )
    rows = rows.join(small_side(status), "_email", "left")
    for c in ("department_end", "division_end", "office_end"):
        unit_start = c.replace("_end", "_start")
        rows = rows.withColumn(
            c,
            F.when(
                F.col(unit_start).isNotNull(),
                F.coalesce(F.col(c), F.when(F.col("_inactive"), F.col("_term"))),
            ),
        )
    # Active since the floor: truncated end (open means forever) and termination on or after it.
    floor_d = as_date(floor)
    rows = rows.where(
        (F.col("truncated_end").isNull() | (F.col("truncated_end") >= floor_d))
        & (F.col("termination_date").isNull() | (F.col("termination_date") >= floor_d))
    )
    return rows.withColumn("band_effective_date", _band_date(floor)).withColumnRenamed("start_date", "hire_date")


HISTORY_COLUMNS = [
    "employee_number", "first_name", "last_name", "preferred_first_name", "work_email", "job_title",
    "comp_job_title_original", "title_date_used", "title_match_strategy", "division", "department", "resolved_department", "department_start",
    "department_end", "resolved_division", "division_start", "division_end", "resolved_office", "office_start",
    "office_end", "comp_effective_date", "band_effective_date", "salary_end_date", "truncated_end",
    "transition_date", "termination_date", "user_status", "type", "employee_type", "hire_date", "salary_start_date",
    "salary", "salary_currency", "salary_notes", "level", "step",
    "target_annual_salary_usd", "band_match_tier",
]


def _materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` once to the shared checkpoint folder and read it from there.

    The band lookup reads the resolved rows twice (for its probes and for the
    join back); cutting the lineage here keeps the title, org-unit and
    termination lookups from being computed again for each read, and a lost
    executor recovers from the written copy.
    """
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint(eager=True)


def _nearest_in_tier(cands: DataFrame, keys: list[str]) -> DataFrame:
    """Of each probe's best-tier bands, the one whose target is nearest the salary."""
    gap = F.abs(F.col("salary").cast("double") - F.col("target_annual_salary_usd").cast("double"))
    rank = F.struct(
        F.col("band_match_tier").alias("tier"),
        F.coalesce(gap, F.lit(float("inf"))).alias("gap"),
        F.col("target_annual_salary_usd").alias("t"),
        F.col("band_level").alias("l"),
        F.col("band_step").alias("s"),
    )
    payload = F.struct("band_match_tier", "band_level", "band_step", "target_annual_salary_usd")
    return cands.groupBy(*keys).agg(F.min_by(payload, rank).alias("_band")).select(*keys, "_band.*")


def history_projection(
    pay: DataFrame,
    titles: DataFrame,
    org: DataFrame,
    bands: DataFrame,
    floor: dt.date | str = COHORT_FLOOR,
    employees=None,
) -> DataFrame:
    """Consulting pay history with resolved title, org units and a title-matched band.

    Bands come in two tiers: the resolved title in the band's title list and
    the department (resolved department, else resolved division, else the
    record's own) in its department list; else the title alone. Title lists
    carry every step of a level, so of the winning tier's bands the one whose
    target is nearest the salary is taken; level, step and target come from
    that band. Band matching runs on distinct (title, department, band date,
    salary) probes and joins back, so pay rows are never multiplied.
    """
    rows = _materialize(_history_base(pay, titles, org, floor, employees))
    rows = rows.withColumn("_band_dept", F.coalesce("resolved_department", "resolved_division", "department"))
    keys = ["job_title", "_band_dept", "band_effective_date", "salary"]
    probes = rows.select(*keys).where(F.col("job_title").isNotNull() & F.col("band_effective_date").isNotNull()).distinct()
    b = small_side(band_plans.title_bands(bands))
    cond = [
        F.lower(F.trim(probes.job_title)) == b._title,
        band_plans.in_force(probes.band_effective_date),
    ]
    cands = probes.join(b, cond).select(
        *keys,
        F.when(F.array_contains("_depts", F.lower(F.trim("_band_dept"))), 1).otherwise(2).alias("band_match_tier"),
        F.col("level").alias("band_level"),
        F.col("step").alias("band_step"),
        "target_annual_salary_usd",
    )
    picked = _nearest_in_tier(cands, keys)
    out = _join_null_safe(rows.drop("level", "step"), picked, keys)
    out = out.withColumnRenamed("band_level", "level").withColumnRenamed("band_step", "step")
    return out.select(*HISTORY_COLUMNS)


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on keys where NULL equals NULL, keeping one copy of the keys."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def comp_history_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the effective-dated consulting pay history with title-matched bands."""
    return history_projection(
        read_table(spark, data_dir, "pay_records"),
        read_table(spark, data_dir, "title_changes"),
        read_table(spark, data_dir, "org_assignments"),
        read_table(spark, data_dir, "pay_bands"),
    )


def history_exact_match(
    pay: DataFrame,
    titles: DataFrame,
    org: DataFrame,
    bands: DataFrame,
    floor: dt.date | str = COHORT_FLOOR,
    employees=None,
) -> DataFrame:
    """Variant projection: level and step from the pay record, exact title bands.

    Band tiers: 1, the whole title list equals the resolved title (ignoring
    case and surrounding spaces) in a band whose department list mentions
    CONSULT; 2, the same without the department test; 3, the record's
    ``<level> - Step <step>`` equals the band's step level, for people in a
    consulting division. Title tiers keep
    the band at the record's own step when there is one. The target comes from
    the lowest tier found.
    """
    rows = _materialize(_history_base(pay, titles, org, floor, employees))
    rows = rows.withColumn("_consulting", _in_consulting())
    keys = ["job_title", "level", "step", "band_effective_date", "salary", "_consulting"]
    probes = rows.select(*keys).where(F.col("band_effective_date").isNotNull()).distinct()
    c = band_plans.clean(bands)
    b = small_side(
        c.select(
            F.lower(F.array_join("titles", ", ")).alias("_whole"),
            F.exists("departments", lambda d: F.upper(d).contains("CONSULT")).alias("_consult"),
            F.col("level").alias("band_level"),
            F.col("step").alias("band_step"),
            "step_level",
            "target_annual_salary_usd",
            "band_start",
            "band_end",
        )
    )
    # A list whose whole text is the title: the title with its commas normalised.
    title_key = F.lower(F.array_join(band_plans.split_list("job_title"), ", "))
    own_step = F.col("step").isNull() | (F.col("band_step") == F.trim("step"))
    by_title = probes.join(b, [title_key == b._whole, band_plans.in_force(probes.band_effective_date)]).where(own_step)
    by_title = by_title.select(
        *keys, F.when(F.col("_consult"), 1).otherwise(2).alias("band_match_tier"), "band_level", "band_step",
        "target_annual_salary_usd",
    )
    by_ls = probes.join(
        b, [band_plans.level_key() == b.step_level, band_plans.in_force(probes.band_effective_date), probes["_consulting"]]
    ).select(*keys, F.lit(3).alias("band_match_tier"), "band_level", "band_step", "target_annual_salary_usd")
    picked = _nearest_in_tier(by_title.unionByName(by_ls), keys).drop("band_level", "band_step")
    out = _join_null_safe(rows, picked, keys)
    return out.select(*HISTORY_COLUMNS)


def comp_history_exact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the pay-history projection with exact title and level-step bands."""
    return history_exact_match(
        read_table(spark, data_dir, "pay_records"),
        read_table(spark, data_dir, "title_changes"),
        read_table(spark, data_dir, "org_assignments"),
        read_table(spark, data_dir, "pay_bands"),
    )


# Records of other people a comparison group needs before a wider one is used.
LEAST_OTHERS = 5
# Stands in where nobody else's pay is known at all.
UNKNOWN_SALARY = 100_000


def expected_salaries(pay: DataFrame) -> DataFrame:
    """What each consulting record would be expected to pay, judged by other people's pay.

    The expectation is the mean salary of other people at the same level and
    step in the same band period; where too few are known, at the same level and
    step, then at the same level, then of everybody. A person's own records are
    taken out of the sums exactly, in decimal arithmetic, so they never
    influence the result. Group totals are one row per level, step and period.
    """
    rows = with_effective_date(consulting_cohort(pay.distinct())).where(F.col("salary") > 0)
    date = F.col("comp_effective_date")
    period = F.when(date < as_date("2020-01-01"), 1).when(date < as_date(BAND_CUTOVER), 2).otherwise(3)
    rows = rows.select(
        "employee_number", "comp_effective_date", "level", "step", "salary",
        F.coalesce(fold("level"), F.lit("")).alias("_level"), F.coalesce(fold("step"), F.lit("")).alias("_step"), period.alias("_period"))
    expected = []
    for k, keys in enumerate((["_level", "_step", "_period"], ["_level", "_step"], ["_level"], [])):
        key = F.concat_ws("|", *keys) if keys else F.lit("")
        totals = rows.groupBy(key.alias(f"_key{k}")).agg(F.sum("salary").alias(f"_sum{k}"), F.count(F.lit(1)).alias(f"_n{k}"))
        own = Window.partitionBy("employee_number", *keys)
        rows = rows.withColumns({f"_key{k}": key, f"_own{k}": F.sum("salary").over(own), f"_m{k}": F.count(F.lit(1)).over(own)})
        rows = rows.join(small_side(totals), f"_key{k}")
        others = F.col(f"_n{k}") - F.col(f"_m{k}")
        mean = (F.col(f"_sum{k}") - F.col(f"_own{k}")).cast("double") / others
        expected.append(F.when(others >= (LEAST_OTHERS if keys else 1), mean))
    rows = rows.withColumn("expected_salary", F.coalesce(*expected, F.lit(float(UNKNOWN_SALARY))))
    gap = 100.0 * (F.col("salary").cast("double") - F.col("expected_salary")) / F.col("expected_salary")
    return rows.select("employee_number", "comp_effective_date", "level", "step", "salary", "expected_salary", gap.alias("gap_pct"))


def expected_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: expected against actual salary for every consulting pay record."""
    return expected_salaries(read_table(spark, data_dir, "pay_records"))


# The same results in DuckDB SQL, for tests.

SALARY_CHANGE_EVENTS_SQL = """
WITH p AS (SELECT employee_number, coalesce(salary_start_date, start_date) AS comp_effective_date,
             max(salary) AS salary FROM pay_records
           WHERE salary IS NOT NULL AND coalesce(salary_start_date, start_date) IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(comp_effective_date) OVER w AS previous_date, lag(salary) OVER w AS previous_salary
      FROM p WINDOW w AS (PARTITION BY employee_number ORDER BY comp_effective_date))
SELECT *, CASE WHEN previous_salary <> 0 THEN 100.0 * (CAST(salary AS DOUBLE) - CAST(previous_salary AS DOUBLE))
                                              / CAST(previous_salary AS DOUBLE) END AS change_pct
FROM l
"""

COMP_PERIOD_OVERLAPS_SQL = """
WITH p AS (SELECT DISTINCT employee_number, salary_start_date AS s, salary_end_date AS e FROM pay_records
           WHERE salary_start_date IS NOT NULL AND (salary_end_date IS NULL OR salary_end_date >= salary_start_date))
SELECT a.employee_number, a.s AS a_start, a.e AS a_end, b.s AS b_start, b.e AS b_end,
  CASE WHEN a.e IS NULL AND b.e IS NULL THEN NULL
       ELSE CAST(date_diff('day', greatest(a.s, b.s), least(coalesce(a.e, b.e), coalesce(b.e, a.e))) + 1 AS INTEGER)
  END AS overlap_days
FROM p a JOIN p b ON a.employee_number = b.employee_number
  AND (a.s < b.s OR (a.s = b.s AND coalesce(a.e, DATE '9999-12-31') < coalesce(b.e, DATE '9999-12-31')))
  AND a.s <= coalesce(b.e, a.s) AND b.s <= coalesce(a.e, b.s)
"""

TERMINATIONS_BY_MONTH_SQL = """
WITH t AS (SELECT employee_number, max(termination_date) AS term FROM title_changes GROUP BY 1
           HAVING max(termination_date) IS NOT NULL),
p AS (SELECT employee_number, coalesce(salary_start_date, start_date) AS d, department FROM pay_records
      WHERE coalesce(salary_start_date, start_date) IS NOT NULL),
k AS (SELECT t.*, (SELECT max(d) FROM p WHERE p.employee_number = t.employee_number AND p.d <= t.term) AS d FROM t),
x AS (SELECT k.employee_number, k.term,
        (SELECT max(department COLLATE "C") FROM p WHERE p.employee_number = k.employee_number AND p.d = k.d) AS department
      FROM k)
SELECT CAST(date_trunc('month', term) AS DATE) AS month, department, count(DISTINCT employee_number) AS leavers
FROM x GROUP BY 1, 2
"""

"""The full pay history, followed by hand for a few made-up people."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staffwise.plans import bookings, pay, titles
from tests.oracle import assert_same, duck
from tests.test_edge_cases import ORG_SCHEMA, PAY_SCHEMA, TITLE_SCHEMA, pay_row

D = dt.date
BAND_SCHEMA = (
    "comp_group string, department string, roles_titles string, level string, step string, step_level string, "
    "annual_salary_usd string, salary_start_effective_date string, salary_end_effective_date string"
)


@pytest.fixture(scope="module")
def frames(spark):
    people = [
        pay_row("MOVED", D(2018, 1, 1), "m@x.com", salary=Decimal("100000")),
        pay_row("MOVED", D(2021, 1, 1), "m@x.com", salary=Decimal("120000")),
        # The record says Operations, the org history says Consulting, and the other way round.
        pay_row("INNER", D(2019, 1, 1), "i@x.com", division="Operations", salary=Decimal("101000")),
        pay_row("OUTER", D(2019, 1, 1), "o@x.com", division="Consulting"),
        pay_row("LEFT", D(2019, 1, 1), "l@x.com", status="INACTIVE EMPLOYEE"),
    ]
    org = [
        ("m@x.com", "Division", "Consulting", D(2017, 1, 1), D(2020, 5, 31)), ("m@x.com", "Division", "MLT", D(2020, 6, 1), None),
        ("i@x.com", "Division", "Consulting Services", D(2017, 1, 1), None), ("i@x.com", "Department", "Data", D(2018, 1, 1), None),
        ("o@x.com", "Division", "Operations", D(2017, 1, 1), None), ("l@x.com", "Department", "Design", D(2017, 1, 1), None),
    ]
    changes = [("MOVED", "Analyst", D(2018, 1, 5), None, None), ("INNER", "Analyst", D(2018, 6, 1), None, "Ina"),
               ("LEFT", "Analyst", D(2019, 1, 1), D(2020, 2, 2), None)]
    bands = [("Consulting", "Data, Consulting", "Analyst, Engineer", f"C{n}", str(n), f"C{n} - Step {n}", f"${money},000", "January 1, 2016", None)
             for n, money in ((1, 90), (2, 102), (3, 130))]
    return (spark.createDataFrame(people, PAY_SCHEMA), spark.createDataFrame(changes, TITLE_SCHEMA),
            spark.createDataFrame(org, ORG_SCHEMA), spark.createDataFrame(bands, BAND_SCHEMA))


def test_projection_follows_each_person(frames):
    got = {r.employee_number: r for r in pay.history_projection(*frames).collect()}
    assert set(got) == {"MOVED", "INNER", "LEFT"}
    moved, inner, left = got["MOVED"], got["INNER"], got["LEFT"]
    assert (moved.comp_effective_date, moved.truncated_end, moved.job_title) == (D(2018, 1, 1), D(2020, 5, 31), "Analyst")
    assert (inner.resolved_division, inner.resolved_department, inner.preferred_first_name) == ("Consulting Services", "Data", "Ina")
    assert (inner.job_title, inner.level, inner.step, inner.target_annual_salary_usd) == ("Analyst", "C2", "2", Decimal("102000.00"))
    assert (left.resolved_department, left.department_end, left.termination_date) == ("Design", D(2020, 2, 2), D(2020, 2, 2))
    assert (left.hire_date, left.salary_start_date, left.type, left.employee_type, left.salary_notes) == (
        D(2017, 1, 1), D(2019, 1, 1), "T", "FT", None)


def test_level_and_step_bands_are_for_consulting_divisions(spark, frames):
    people, changes, org, bands = frames
    bands = bands.withColumn("step_level", F.when(F.col("step") == "2", "C3 - Step 2").otherwise(F.col("step_level")))
    # Known to consulting by department only: in scope, but not for the last tier.
    row = spark.createDataFrame([pay_row("DEPT", D(2019, 1, 1), "d@x.com", division="Operations")], PAY_SCHEMA)
    org = org.union(spark.createDataFrame([("d@x.com", "Department", "Consulting Ops", D(2017, 1, 1), None)], ORG_SCHEMA))
    got = {r.employee_number: r.band_match_tier for r in pay.history_exact_match(people.union(row), changes, org, bands).collect()}
    assert got == {"MOVED": 3, "INNER": 3, "LEFT": 3, "DEPT": None}


def test_an_undated_row_knows_its_org_history(spark, frames):
    _, changes, org, _ = frames
    undated = spark.createDataFrame([pay_row("LEFT", None, "l@x.com", start=None, status="ACTIVE")], PAY_SCHEMA)
    row, = titles.misalignment_report(undated, changes, org).collect()
    assert row.reason.startswith("no title within") and "no org-units" not in row.org_units_notes


def test_profile_counts_each_column(spark, sf_small):
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS rows, count({c}) AS non_null, count(DISTINCT {c}) AS distinct_values FROM time_entries"
        for c in ("entry_id", "user_id", "entry_date", "client", "phase_name", "incurred_hours", "scheduled_hours", "total_hours", "updated_at"))
    got = bookings.table_profile(spark, sf_small).select("column_name", "rows", "non_null", "distinct_values")
    assert_same(got, duck(sf_small), parts)


def test_hour_quantiles_are_within_one_percent_of_their_rank(spark, sf_small):
    values = duck(sf_small).execute("""
        WITH cur AS (SELECT DISTINCT * FROM time_entries t WHERE updated_at = (SELECT max(updated_at) FROM time_entries u WHERE u.entry_id = t.entry_id))
        SELECT s.role, sum(total_hours) FROM cur JOIN staff s ON s.id = cur.user_id GROUP BY s.role, s.id, date_trunc('month', entry_date)""").fetchall()
    for r in bookings.approx_hours_quantiles_by_role(spark, sf_small).collect():
        mine = sorted(v for role, v in values if role == r.role)
        assert r.person_months == len(mine)
        for share, got in ((0.5, r.p50), (0.9, r.p90)):
            below, upto = sum(v < got - 1e-9 for v in mine), sum(v <= got + 1e-9 for v in mine)
            assert below <= (share + 0.01) * len(mine) + 1 and upto >= (share - 0.01) * len(mine) - 1


def test_expected_salaries_are_close_and_never_use_the_persons_own(spark, sf_small):
    from staffwise.sources.tables import read_table

    records = read_table(spark, sf_small, "pay_records")
    got = pay.expected_salaries(records)
    rows = got.collect()
    gaps = sorted(abs(r.gap_pct) for r in rows)
    assert gaps[len(gaps) // 2] <= 6 and all(r.expected_salary > 0 for r in rows)
    someone = rows[0].employee_number
    raised = records.withColumn("salary", F.when(F.col("employee_number") == someone, F.col("salary") * 3 + 1).otherwise(F.col("salary")).cast("decimal(12,2)"))

    def expected(table):
        return sorted((str(r.comp_effective_date), r.level, r.step, r.expected_salary) for r in table.where(F.col("employee_number") == someone).collect())

    assert expected(pay.expected_salaries(raised)) == expected(got)
    alone = spark.createDataFrame([pay_row("ONE"), pay_row("ONE")], PAY_SCHEMA)
    assert [r.expected_salary for r in pay.expected_salaries(alone).collect()] == [pay.UNKNOWN_SALARY]

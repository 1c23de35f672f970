"""Hand-worked edge cases for the pay-history, leave, roster and privacy logic.

All people, emails and numbers here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staffwise.operators import expand_months
from staffwise.plans import leave, org, pay, privacy, titles
from staffwise.plans.bookings import leaders_with_org
from staffwise.plans.common import roster_by_email

D = dt.date
PAY_SCHEMA = (
    "employee_number string, work_email string, first_name string, last_name string, job_title string, "
    "division string, department string, office_location string, level string, step string, "
    "salary decimal(12,2), salary_currency string, salary_notes string, type string, employee_type string, "
    "user_status string, start_date date, salary_start_date date, salary_end_date date"
)
TITLE_SCHEMA = (
    "employee_number string, title string, title_change_date date, termination_date date, preferred_first_name string"
)
ORG_SCHEMA = "email string, org_type string, org_unit string, assignment_start_date date, assignment_end_date date"


def pay_row(emp, eff=D(2020, 6, 16), email=None, title="Own Title", division="CONSULTING", status="Active Employee",
            end=None, start=D(2017, 1, 1), salary=Decimal("100000.00")):
    return (emp, email, "F", "L", title, division, "Consulting", "NY", "C3", "2", salary, "USD", None, "T", "FT",
            status, start, eff, end)


CASES = {
    "E1": ([("A", D(2020, 6, 16))], [("A", "window±15d")]),
    "E2": ([("A", D(2020, 6, 1)), ("B", D(2020, 6, 17))], [("A", "window±15d")]),
    "E3": ([("A", D(2020, 5, 31)), ("B", D(2020, 7, 1))], [("B", "window±15d")]),
    "E4": ([("A", D(2020, 5, 31)), ("B", D(2020, 7, 2))], [("A", "fallback_before")]),
    "E5": ([("A", D(2020, 5, 31))], [("A", "fallback_before")]),
    "E6": ([("B", D(2020, 7, 2))], [("Own Title", "no_match")]),
    "E7": ([(None, D(2020, 6, 16))], [("Own Title", "no_match")]),
    "E8": ([], [("Own Title", "no_match")]),
    "E9": ([("A", D(2020, 6, 10)), ("B", D(2020, 6, 10))], [("A", "window±15d"), ("B", "window±15d")]),
}


@pytest.fixture(scope="module")
def title_case_frames(spark):
    p = spark.createDataFrame([pay_row(e) for e in CASES], PAY_SCHEMA)
    t = spark.createDataFrame(
        [(e, title, d, None, None) for e, (hist, _) in CASES.items() for title, d in hist], TITLE_SCHEMA
    )
    return p, t


def test_title_priority_rules(spark, title_case_frames):
    p, t = title_case_frames
    got = {}
    for r in titles.title_override(p, t).collect():
        got.setdefault(r.employee_number, []).append((r.job_title, r.title_match_strategy))
    for emp, (_, want) in CASES.items():
        assert sorted(got[emp]) == sorted(want), emp


def test_repeated_pay_rows_are_kept(spark, title_case_frames):
    p, t = title_case_frames
    doubled = p.unionByName(p.where("employee_number = 'E1'"))
    out = titles.title_override(doubled, t).where("employee_number = 'E1'")
    assert out.count() == 2


def test_misalignment_reasons(spark, title_case_frames):
    p, t = title_case_frames
    o = spark.createDataFrame([], ORG_SCHEMA)
    rows = {r.employee_number: r for r in titles.misalignment_report(p, t, o).collect()}
    assert set(rows) == {"E4", "E5", "E6", "E7", "E8"}
    assert rows["E4"].reason == "no title within ±15d and none before used as fallback"
    assert rows["E5"].reason == "only older titles; nearest -16d"
    assert rows["E6"].reason == "only future titles; nearest +16d"
    assert rows["E7"].days_from_prior == 0 and rows["E7"].days_to_next == 0
    assert rows["E8"].reason == "no title history for employee"
    assert all(r.org_units_notes == "missing work email" for r in rows.values())


def test_org_notes_order(spark):
    p = spark.createDataFrame([pay_row("N1", email=" Person@Example.test ")], PAY_SCHEMA)
    t = spark.createDataFrame([], TITLE_SCHEMA)
    o = spark.createDataFrame(
        [("person@example.test", "Division", "Consulting", D(2019, 1, 1), None)], ORG_SCHEMA
    )
    r = titles.misalignment_report(p, t, o).collect()[0]
    assert r.org_units_notes == "no Department covering comp date; no Office Location covering comp date"
    none = titles.misalignment_report(p, t, spark.createDataFrame([], ORG_SCHEMA)).collect()[0]
    assert none.org_units_notes.startswith("no org-units for email; no Department")


def test_interval_lookup_prefers_covering_latest_start(spark):
    o = spark.createDataFrame(
        [("x@example.test", "Department", "X", D(2019, 1, 1), None),
         ("x@example.test", "Departments", "Y", D(2020, 1, 1), D(2020, 3, 31))],
        ORG_SCHEMA,
    )
    probes = spark.createDataFrame(
        [("x@example.test", d) for d in (D(2020, 3, 31), D(2020, 4, 1), D(2018, 12, 31))],
        "email string, comp_effective_date date",
    )
    got = {r.comp_effective_date: (r.department, r.department_end) for r in org.units_at_date(probes, o).collect()}
    assert got[D(2020, 3, 31)] == ("Y", D(2020, 3, 31))
    assert got[D(2020, 4, 1)] == ("X", None)
    assert got[D(2018, 12, 31)] == (None, None)


def test_truncation_at_transition(spark):
    p = spark.createDataFrame(
        [pay_row("T1", eff=D(2020, 1, 1), email="t@example.test", division="Other"),
         pay_row("T1", eff=D(2021, 5, 1), email="t@example.test", division="Other")],
        PAY_SCHEMA,
    )
    o = spark.createDataFrame([("T@example.test ", "Divisions", " mlt ", D(2021, 5, 1), None)], ORG_SCHEMA)
    rows = org.rows_before_transition(p, o).collect()
    assert len(rows) == 1
    assert rows[0].comp_effective_date == D(2020, 1, 1)
    assert rows[0].truncated_end == D(2021, 4, 30)


def test_band_date_floor_keeps_undated_rows_undated(spark):
    df = spark.createDataFrame([(D(2014, 3, 1),), (None,)], "comp_effective_date date")
    got = [r[0] for r in df.select(pay._band_date("2016-01-01")).collect()]
    assert got == [D(2016, 1, 1), None]


def test_close_intervals_for_leavers(spark):
    p = spark.createDataFrame([pay_row("C1", email="c@example.test", status="INACTIVE EMPLOYEE")], PAY_SCHEMA)
    t = spark.createDataFrame([("C1", "A", D(2018, 1, 1), D(2022, 1, 31), None)], TITLE_SCHEMA)
    o = spark.createDataFrame(
        [("c@example.test", "Office", "NY", D(2018, 1, 1), None),
         ("c@example.test", "Office", "LDN", D(2021, 1, 1), D(2023, 1, 1))],
        ORG_SCHEMA,
    )
    got = sorted(r.closed_end for r in org.close_intervals(o, p, t).collect())
    assert got == [D(2022, 1, 31), D(2023, 1, 1)]


def test_leave_match_by_name_or_number_once(spark):
    staff = spark.createDataFrame(
        [(1, "Ann", "Lee", "a@example.test", "Design", None, "London", "EMP-1", None, None, None),
         (2, "Bo", "Kim", "b@example.test", "Tech", None, "Dubai", "EMP-2", None, None, None)],
        "id bigint, first_name string, last_name string, email string, role string, discipline string, "
        "location string, employee_number string, hire_date date, department string, division string",
    )
    rows = [
        (1, "Ann Lee", None), (2, None, "EMP-2"), (3, "Bo Kim", "EMP-2"), (4, "Cy Day", "EMP-9"), (5, "Ann Lee ", None),
    ]
    lv = spark.createDataFrame(
        [(seq, name, None, None, num, "Vacation", D(2025, 7, 1), None, 1.0, 0.0) for seq, name, num in rows],
        "seq bigint, full_name string, first_name string, last_name string, employee_number string, "
        "leave_type string, start_date date, departure_date date, used double, scheduled double",
    )
    kept = sorted(r.seq for r in leave.detail(lv, staff).collect())
    assert kept == [1, 2, 3]


def test_month_expansion_full_and_prorated(spark):
    df = spark.createDataFrame(
        [(1, D(2025, 7, 28), D(2025, 8, 6), 10.0), (2, D(2025, 7, 3), None, 1.0), (3, None, D(2025, 7, 3), 1.0),
         (4, D(2025, 8, 3), D(2025, 7, 3), 1.0)],
        "k int, start_date date, departure_date date, used double",
    )
    full = {(r.k, r.month): r.used for r in expand_months(df, "start_date", "departure_date").collect()}
    assert full == {(1, D(2025, 7, 1)): 10.0, (1, D(2025, 8, 1)): 10.0, (2, D(2025, 7, 1)): 1.0}
    pro = {
        (r.k, r.month): round(r.used, 9)
        for r in expand_months(df, "start_date", "departure_date", prorate=("used",)).collect()
    }
    assert pro == {(1, D(2025, 7, 1)): 4.0, (1, D(2025, 8, 1)): 6.0, (2, D(2025, 7, 1)): 1.0}


def test_data_anchored_window(spark):
    df = spark.createDataFrame([(D(2025, 5, 31),), (D(2025, 1, 2),)], "start_date date")
    first = df.select(leave.data_anchor(df).alias("m")).first().m
    assert first == D(2025, 2, 1)
    empty = spark.createDataFrame([], "start_date date")
    assert spark.range(1).select(leave.data_anchor(empty, "2026-07-15").alias("m")).first().m == D(2026, 7, 1)


def test_roster_newest_line_and_blank_emails(spark):
    roster = spark.createDataFrame(
        [(1, " A@X.example\t", "Old", "D1", "NY"), (2, "a@x.example", "New", "D2", "LDN"), (3, None, "N", "D", "X"),
         (4, "  ", "B", "D", "X")],
        "seq bigint, employee_email string, dept string, div string, current_office_location string",
    )
    r = roster_by_email(roster).collect()
    assert [(x.email, x.department) for x in r] == [("a@x.example", "New")]
    staff = roster.sparkSession.createDataFrame(
        [(1, "A", "B", "A@x.example", "Design", None, "NY", None, None, "own", "own"),
         (2, "C", "D", None, "Tech", None, "NY", None, None, "own", "own")],
        "id bigint, first_name string, last_name string, email string, role string, discipline string, "
        "location string, employee_number string, hire_date date, department string, division string",
    )
    got = {u.id: u.department for u in leaders_with_org(staff, roster).collect()}
    assert got == {1: "New", 2: None}


def test_division_filter_keeps_nulls(spark):
    df = spark.createDataFrame([("mlt",), ("Consulting",), (None,)], "division string")
    kept = [r.division for r in df.where(privacy.row_filter(df)).collect()]
    assert sorted(kept, key=str) == sorted(["Consulting", None], key=str)


def test_sensitive_columns_with_keep():
    cols = ["First Name", "Business Unit", "Salary", "Salary Notes", "Employee Id"]
    cfg = privacy.SanitizeConfig(keep=("employee id",))
    removed = privacy.sensitive_columns(cols, cfg)
    assert [c for c in cols if c not in removed] == ["Salary", "Employee Id"]
    whole = privacy.SanitizeConfig(whole_words=True)
    assert "Business Unit" not in privacy.sensitive_columns(cols, whole)


def test_bad_cutoff_raises(spark):
    df = spark.createDataFrame([(D(2020, 1, 1),)], "start_date date")
    with pytest.raises(ValueError):
        privacy.sanitize({"t": df}, privacy.SanitizeConfig(min_start_date="not a date"))


def test_employee_number_default_padding(spark):
    from staffwise.plans.roster import with_defaults

    staff = spark.createDataFrame(
        [(7, "P", "H", None, "Tech", None, None, None, None, None, None),
         (12345678, "Q", "R", None, "Tech", "Eng", "London", None, None, None, None)],
        "id bigint, first_name string, last_name string, email string, role string, discipline string, "
        "location string, employee_number string, hire_date date, department string, division string",
    )
    got = {r.id: (r.employee_number, r.office_location, r.departments) for r in with_defaults(staff).collect()}
    assert got[7] == ("EMP-000007", "Remote", "Leadership")
    assert got[12345678] == ("EMP-12345678", "London", "Eng")


def test_leave_categories(spark):
    from staffwise.functions import leave_category

    df = spark.createDataFrame([("UAE Sick Time",), ("vacation",), (None,), ("Bereavement",)], "t string")
    got = [r[0] for r in df.select(leave_category("t")).collect()]
    assert got == ["Sick Leave", "Other", "Other", "Family Leave"]


def test_projection_keeps_one_row_per_pay_row(spark, sf_small):
    from staffwise.sources.tables import read_table

    p, t = read_table(spark, sf_small, "pay_records"), read_table(spark, sf_small, "title_changes")
    o, b = read_table(spark, sf_small, "org_assignments"), read_table(spark, sf_small, "pay_bands")
    base = pay._history_base(p, t, o, "2016-01-01")
    for f in (pay.history_projection, pay.history_exact_match):
        assert f(p, t, o, b).count() == base.count()
    assert base.where(F.col("truncated_end") < F.lit(D(2016, 1, 1))).count() == 0


def test_conform_columns_by_alias(spark):
    from staffwise.operators import MissingColumnError, conform_columns, select_present

    df = spark.createDataFrame([(1, "a@example.test", "Ops")], "seq bigint, `Employee Email` string, Dept string")
    out = conform_columns(df, {"seq": (), "email": ("work email", "employee email"), "department": ("dept",),
                               "division": ("div",)}, required=("email",))
    assert out.columns == ["seq", "email", "department"]
    with pytest.raises(MissingColumnError):
        conform_columns(df, {"division": ("div",)}, required=("division",))
    assert select_present(df, ["seq", "nothing"], containing=["mail"]).columns == ["seq", "Employee Email"]


def test_value_counts_and_domain(spark):
    from staffwise.operators import check_domain, top_k, value_counts

    df = spark.createDataFrame([("Tech",), ("Tech",), ("design",), (None,)], "role string")
    assert [(r.role, r["count"]) for r in value_counts(df, "role").collect()] == [("Tech", 2), ("design", 1)]
    dom = {r.role: (r.rows, r.allowed) for r in check_domain(df, "role", ["Tech"]).collect()}
    assert dom == {"Tech": (2, True), "design": (1, False), None: (1, False)}
    assert [r.rank for r in top_k(df, [F.col("role").asc_nulls_last()], 2).collect()] == [1, 2]


def test_filter_keys_by_list_and_table(spark, title_case_frames):
    from staffwise.operators import filter_keys

    p, _ = title_case_frames
    assert filter_keys(p, "employee_number", ["E1", "E2"]).count() == 2
    ids = spark.createDataFrame([("E3",), ("E3",), ("ZZ",)], "employee_number string")
    assert [r.employee_number for r in filter_keys(p, "employee_number", ids).collect()] == ["E3"]


def test_normalize_titles_with_derived_mapping(spark):
    p = spark.createDataFrame(
        [pay_row("M1", title="Senior  Designer"), pay_row("M2", title="senior designer"),
         pay_row("M3", title="senior designer"), pay_row("M4", title="Analyst")], PAY_SCHEMA
    )
    t = spark.createDataFrame([], TITLE_SCHEMA)
    mapping = titles.canonical_titles(p, t)
    out = {r.employee_number: r.job_title for r in titles.normalize_titles(p, mapping).collect()}
    assert out == {"M1": "senior designer", "M2": "senior designer", "M3": "senior designer", "M4": "Analyst"}


def test_projection_allow_list(spark, sf_tiny):
    from staffwise.sources.tables import read_table

    p, t = read_table(spark, sf_tiny, "pay_records"), read_table(spark, sf_tiny, "title_changes")
    o, b = read_table(spark, sf_tiny, "org_assignments"), read_table(spark, sf_tiny, "pay_bands")
    full = pay.history_projection(p, t, o, b)
    some = [r.employee_number for r in full.select("employee_number").distinct().limit(3).collect()]
    part = pay.history_projection(p, t, o, b, employees=some)
    assert part.count() == full.where(F.col("employee_number").isin(*some)).count() > 0

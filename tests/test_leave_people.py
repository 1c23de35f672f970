"""Leave goes to the right person, and capacity reports follow it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staffwise.plans import capacity, leave
from tests.oracle import assert_same, duck

# Made-up people: two share a name, one is known by number only.
STAFF = [
    (1, "Ann", "Lee", "Tech", "E1", "Austin", "Data"), (2, "Ann", "Lee", "Design", "E2", "London", "Brand"),
    (3, "Bo", "Ray", "Tech", "E3", "Austin", "Data"), (4, "Cy", "Dow", "Tech", None, "Austin", "Data"),
]
LEAVE = [
    (1, "Ann Lee", "E1", "Data", "Austin", 2.0), (2, "Robert Ray", " e3 ", None, None, 3.0), (3, "ann lee ", None, "Brand", "London", 4.0),
    (4, "Ann Lee", None, None, None, 5.0), (5, "Cy Dow", "E9", None, None, 6.0), (6, "Nobody", None, None, None, 7.0),
]


@pytest.fixture()
def tables(spark):
    staff = spark.createDataFrame(STAFF, "id long, first_name string, last_name string, role string, employee_number string, location string, department string")
    day = dt.date(2026, 7, 6)
    rows = [(s, n, e, d, o, "Vacation", day, None, u, 0.0) for s, n, e, d, o, u in LEAVE]
    records = spark.createDataFrame(rows, "seq long, full_name string, employee_number string, departments string, office_location string, "
                                          "leave_type string, start_date date, departure_date date, used double, scheduled double")
    return staff, records


def test_each_record_resolves_to_one_person_or_says_why_not(tables):
    staff, records = tables
    got = {r.seq: (r.staff_id, r.method) for r in leave.resolve_staff(records, staff).collect()}
    assert got == {1: (1, "number"), 2: (3, "number"), 3: (2, "name_and_unit"), 4: (None, "ambiguous"), 5: (4, "name"), 6: (None, "none")}


def test_leave_days_are_neither_doubled_nor_lost(tables):
    staff, records = tables
    got = {r.staff_id: r.used for r in leave.by_staff_month(records, staff).collect()}
    assert got == {1: 2.0, 2: 4.0, 3: 3.0, 4: 6.0}


def test_leave_that_ends_before_it_starts_keeps_nobody_away(tables):
    staff, records = tables
    records = records.withColumn("departure_date", F.date_sub("start_date", 3))
    assert leave.by_staff_month(records, staff).collect() == []
    assert leave.coverage_alerts(records, staff).collect() == []


@pytest.mark.parametrize("job,sql", [
    (leave.leave_staff_resolution, leave.LEAVE_STAFF_RESOLUTION_SQL), (leave.leave_coverage_alerts, leave.LEAVE_COVERAGE_ALERTS_SQL),
], ids=["resolution", "coverage"])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_overview_leave_equals_the_resolved_records(spark, sf_small):
    from pyspark.sql import functions as F
    from staffwise.plans.common import leadership_staff
    from staffwise.sources.tables import read_table

    staff, records = read_table(spark, sf_small, "staff"), read_table(spark, sf_small, "leave_records")
    leaders = leadership_staff(staff).select(F.col("id").alias("staff_id"))
    want = leave.by_staff_month(records, staff).join(leaders, "staff_id").agg(F.sum(F.col("used") + F.col("scheduled"))).first()[0]
    got = capacity.capacity_overview(spark, sf_small).agg(F.sum("leave_days")).first()[0]
    assert got == pytest.approx(want)


def test_a_deal_is_judged_by_its_total_and_trends_use_all_months(spark):
    # Made-up deals: one large only in sum.
    day = dt.date(2026, 7, 1)
    deals = spark.createDataFrame(
        [("a", "Acme", "Web", "Proposal", day, 60_000.0, "US"), ("a", "Acme", "Web", "Proposal", dt.date(2026, 8, 1), 60_000.0, "US"),
         ("b", "Bolt", "App", "Proposal", day, 90_000.0, "US")],
        "opportunity_id string, account_name string, engagement_name string, stage string, schedule_month date, schedule_amount double, region string")
    none = spark.createDataFrame([], "capacity_pct double, month date, region string, user_id long, full_name string, leave_days double")
    got = [(r.subject, r.month, r.value) for r in capacity.alerts(none, deals).collect()]
    assert got == [("a / Acme / Web", day, 120_000.0)]

    entries = spark.createDataFrame(
        [(i, 1, dt.date(2024 + i // 12, i % 12 + 1, 1), 10.0 * i, dt.datetime(2026, 1, 1)) for i in range(30)],
        "entry_id long, user_id long, entry_date date, total_hours double, updated_at timestamp")
    staff = spark.createDataFrame([(1, "Tech")], "id long, role string")
    ahead = {r.month: r.hours for r in capacity.forecast(entries, staff).where("kind = 'forecast'").collect()}
    assert len(ahead) == 6 and ahead[dt.date(2026, 7, 1)] == pytest.approx(300.0)

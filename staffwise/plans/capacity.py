"""Leadership capacity: booked hours against each region's working hours.

For every leadership person and each month of the reporting window, booked
hours (current versions of time entries) are compared with the region's net
working hours from the calendar. The overview adds leave and the region's
weighted deal pipeline, and the alerts pick out what a leader should see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions import OFFICE_REGIONS, month_index, month_start, region_of_office
from staffwise.operators.joins import small_side
from staffwise.operators.months import month_range
from staffwise.plans import deals as deal_plans
from staffwise.plans import leave as leave_plans
from staffwise.plans.bookings import hours_sum
from staffwise.plans.calendar import HOURS_PER_DAY
from staffwise.plans.common import EXTRACT_DATE, as_date, current_entries, leadership_staff
from staffwise.sources.tables import read_table

WINDOW_MONTHS = 4
REGIONS = ("US", "UK", "UAE")


def window(today: dt.date | str = EXTRACT_DATE, n: int = WINDOW_MONTHS) -> tuple[Column, Column]:
    """First and last month start of the window beginning at today's month."""
    first = month_start(as_date(today))
    return first, F.add_months(first, n - 1)


def leader_months(staff: DataFrame, today: dt.date | str = EXTRACT_DATE, n: int = WINDOW_MONTHS) -> DataFrame:
    """One row per leadership person and window month, with the person's region."""
    return leadership_staff(staff).select(
        F.col("id").alias("user_id"),
        "first_name",
        "last_name",
        "role",
        "department",
        "location",
        region_of_office("location").alias("region"),
        F.explode(month_range(as_date(today), n)).alias("month"),
    )


def booked_in_window(entries: DataFrame, today: dt.date | str = EXTRACT_DATE, n: int = WINDOW_MONTHS) -> DataFrame:
    """Total booked hours per user and window month over current versions.

    The month filter follows the choice of current version (an older version
    may be dated elsewhere). The sum is reduced map-side, so a user holding a
    large share of all entries does not flood a task.
    """
    first, last = window(today, n)
    cur = current_entries(entries)
    cur = cur.where((F.col("entry_date") >= first) & (F.col("entry_date") <= F.last_day(last)))
    return cur.groupBy("user_id", month_start("entry_date").alias("month")).agg(
        F.sum("total_hours").alias("booked_hours")
    )


def calendar_hours(calendar: DataFrame) -> DataFrame:
    """Net working hours per (region, month).

    The calendar is a fixed table (regions times months, a few hundred
    rows whatever the number of people), so it is broadcast once its
    estimated size confirms that.
    """
    return small_side(calendar.select("region", "month", "net_working_hours").distinct())


def capacity(entries: DataFrame, staff: DataFrame, calendar: DataFrame, today: dt.date | str = EXTRACT_DATE) -> DataFrame:
    """Booked hours as a percentage of net working hours per person and month."""
    grid = leader_months(staff, today)
    booked = booked_in_window(entries, today)
    out = (
        grid.join(booked, ["user_id", "month"], "left")
        .join(calendar_hours(calendar), ["region", "month"], "left")
        .withColumn("booked_hours", F.coalesce("booked_hours", F.lit(0.0)))
    )
    net = F.col("net_working_hours")
    return out.withColumn(
        "capacity_pct", F.when(net != 0, 100.0 * F.col("booked_hours") / net)
    )


def capacity_by_person_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: leadership capacity per person for the current month and the next three."""
    return capacity(
        read_table(spark, data_dir, "time_entries"),
        read_table(spark, data_dir, "staff"),
        read_table(spark, data_dir, "work_calendar"),
    ).select("user_id", "month", "region", "booked_hours", "net_working_hours", "capacity_pct")


def rollup(cap: DataFrame) -> DataFrame:
    """Capacity by (department, region, month), (department, month) and month."""
    base = cap.where(F.col("net_working_hours").isNotNull())
    g = base.groupingSets(
        [["department", "region", "month"], ["department", "month"], ["month"]], "department", "region", "month"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count_distinct("user_id").alias("people"),
        F.sum("booked_hours").alias("booked_hours"),
        F.sum(F.col("net_working_hours").cast("bigint")).alias("net_working_hours"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 2, 1).otherwise(2)
    net = F.col("net_working_hours")
    return g.select(
        "department", "region", "month", level.alias("grouping_level"), "people", "booked_hours", "net_working_hours",
        F.when(net != 0, 100.0 * F.col("booked_hours") / net).alias("capacity_pct"),
    )


def capacity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: capacity subtotals by department, region and month."""
    return rollup(
        capacity(
            read_table(spark, data_dir, "time_entries"),
            read_table(spark, data_dir, "staff"),
            read_table(spark, data_dir, "work_calendar"),
        )
    )


def bench(entries: DataFrame, staff: DataFrame, today: dt.date | str = EXTRACT_DATE) -> DataFrame:
    """Leadership people with no booked hours (sum zero or no entries) in a window month."""
    grid = leader_months(staff, today)
    booked = booked_in_window(entries, today)
    out = grid.join(booked, ["user_id", "month"], "left")
    return out.where(F.coalesce("booked_hours", F.lit(0.0)) == 0).select(
        "user_id", "month", "first_name", "last_name", "role"
    )


def bench_people_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: leaders with nothing booked in a month of the window."""
    return bench(read_table(spark, data_dir, "time_entries"), read_table(spark, data_dir, "staff"))


def region_pipeline(deals: DataFrame, today: dt.date | str = EXTRACT_DATE) -> DataFrame:
    """Weighted deal amount per region and window month."""
    first, last = window(today)
    rows = deals.withColumn("month", month_start("schedule_month")).where(
        (F.col("month") >= first) & (F.col("month") <= last) & F.col("region").isNotNull()
    )
    return rows.groupBy("region", "month").agg(F.sum(deal_plans.weighted()).alias("weighted_amount"))


def free_vs_deals(
    deals: DataFrame, entries: DataFrame, staff: DataFrame, calendar: DataFrame, today: dt.date | str = EXTRACT_DATE
) -> DataFrame:
    """Unbooked leadership hours against weighted deals, per region and month."""
    cap = capacity(entries, staff, calendar, today).where(F.col("net_working_hours").isNotNull())
    free = cap.groupBy("region", "month").agg(
        F.sum(F.col("net_working_hours") - F.col("booked_hours")).alias("free_hours")
    )
    pipe = region_pipeline(deals, today)
    # The output frame is the fixed set of regions times window months.
    frame = (
        deals.sparkSession.range(1)
        .select(F.explode(F.array(*[F.lit(r) for r in REGIONS])).alias("region"))
        .select("region", F.explode(month_range(as_date(today), WINDOW_MONTHS)).alias("month"))
    )
    out = frame.join(free, ["region", "month"], "left").join(pipe, ["region", "month"], "left")
    return out.select(
        "region",
        "month",
        F.coalesce("free_hours", F.lit(0.0)).alias("free_hours"),
        F.coalesce("weighted_amount", F.lit(0.0)).alias("weighted_amount"),
    )


def deals_vs_free_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: weighted pipeline against free leadership hours per region."""
    return free_vs_deals(
        read_table(spark, data_dir, "deal_schedule"),
        read_table(spark, data_dir, "time_entries"),
        read_table(spark, data_dir, "staff"),
        read_table(spark, data_dir, "work_calendar"),
    )


def pipeline_coverage_ratio(spark: SparkSession, data_dir: str, hourly_rate: float = 200.0) -> DataFrame:
    """Job: how much of the free leadership hours the weighted deals would fill."""
    both = deals_vs_free_capacity(spark, data_dir)
    deal_hours = F.col("weighted_amount") / hourly_rate
    return both.select(
        "region", "month", "free_hours", deal_hours.alias("deal_hours"),
        F.when(F.col("free_hours") > 0, deal_hours / F.col("free_hours")).alias("coverage_ratio"),
    )


def overview(
    entries: DataFrame,
    staff: DataFrame,
    calendar: DataFrame,
    leave: DataFrame,
    deals: DataFrame,
    today: dt.date | str = EXTRACT_DATE,
) -> DataFrame:
    """Master person-month table: capacity, leave and the region's pipeline.

    Leave belongs to the staff member that its record resolves to, so people who
    share a name keep their own (full amounts in each month touched); leave days
    become hours at the calendar's 9 hours per day, and
    available hours are what is left of net hours after bookings and leave.
    Every lookup is unique on its join key, so no row is multiplied.
    """
    cap = capacity(entries, staff, calendar, today).withColumn(
        "full_name", F.concat("first_name", F.lit(" "), "last_name")
    )
    lv = leave_plans.by_staff_month(leave, staff, today).select(
        F.col("staff_id").alias("user_id"), "month", F.col("used").alias("leave_used"), F.col("scheduled").alias("leave_scheduled"),
        F.col("categories").alias("leave_categories"),
    )
    pipe = region_pipeline(deals, today).withColumnRenamed("weighted_amount", "region_weighted_pipeline")
    out = cap.join(lv, ["user_id", "month"], "left").join(pipe, ["region", "month"], "left")
    leave_days = F.coalesce("leave_used", F.lit(0.0)) + F.coalesce("leave_scheduled", F.lit(0.0))
    return out.select(
        "user_id", "month", "full_name", "role", "department", "region", "booked_hours", "net_working_hours",
        "capacity_pct",
        leave_days.alias("leave_days"),
        (leave_days * HOURS_PER_DAY).alias("leave_hours"),
        (F.col("net_working_hours") - F.col("booked_hours") - leave_days * HOURS_PER_DAY).alias("available_hours"),
        "leave_categories",
        F.coalesce("region_weighted_pipeline", F.lit(0.0)).alias("region_weighted_pipeline"),
    )


def capacity_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the leadership dashboard's person-month master table."""
    return overview(
        read_table(spark, data_dir, "time_entries"),
        read_table(spark, data_dir, "staff"),
        read_table(spark, data_dir, "work_calendar"),
        read_table(spark, data_dir, "leave_records"),
        read_table(spark, data_dir, "deal_schedule"),
    )


def alerts(
    ov: DataFrame,
    deals: DataFrame,
    today: dt.date | str = EXTRACT_DATE,
    over_pct: float = 100.0,
    deal_amount: float = 100_000.0,
) -> DataFrame:
    """Over-allocation, upcoming leave and high-value open deals as alert rows.

    A deal's value is the sum of all it has scheduled in the window; its alert
    stands in the first of these months.
    """
    over = ov.where(F.col("capacity_pct") > over_pct).select(
        F.lit("over_allocation").alias("alert_type"), "month", "region", "user_id",
        F.col("full_name").alias("subject"), F.col("capacity_pct").alias("value"),
    )
    away = ov.where(F.col("leave_days") > 0).select(
        F.lit("upcoming_leave").alias("alert_type"), "month", "region", "user_id",
        F.col("full_name").alias("subject"), F.col("leave_days").alias("value"),
    )
    first, last = window(today)
    big = (
        deals.withColumn("month", month_start("schedule_month"))
        .where(
            (F.col("month") >= first)
            & (F.col("month") <= last)
            & ~F.col("stage").isin(deal_plans.WON, deal_plans.LOST)
        )
        .groupBy("opportunity_id")
        .agg(
            F.min("month").alias("month"), F.max("region").alias("region"), F.min("account_name").alias("account_name"),
            F.min("engagement_name").alias("engagement_name"), F.sum("schedule_amount").cast("double").alias("value"),
        )
        .where(F.col("value") >= deal_amount)
        .select(
            F.lit("high_value_deal").alias("alert_type"), "month", "region", F.lit(None).cast("bigint").alias("user_id"),
            F.concat_ws(" / ", "opportunity_id", "account_name", "engagement_name").alias("subject"), "value",
        )
    )
    return over.unionByName(away).unionByName(big)


def capacity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: alerts for leaders over the reporting window."""
    deals = read_table(spark, data_dir, "deal_schedule")
    ov = overview(
        read_table(spark, data_dir, "time_entries"),
        read_table(spark, data_dir, "staff"),
        read_table(spark, data_dir, "work_calendar"),
        read_table(spark, data_dir, "leave_records"),
        deals,
    )
    return alerts(ov, deals)


def forecast(
    entries: DataFrame,
    staff: DataFrame,
    today: dt.date | str = EXTRACT_DATE,
    horizon_months: int = 6,
) -> DataFrame:
    """Booked hours per role and month, extended past the last booked month.

    Each role's monthly totals over all complete months, those before today's,
    are fitted with a least-squares line (``regr_slope`` and
    ``regr_intercept`` aggregates), which is projected for ``horizon_months``
    after the last month holding any entry; projections never go below 0.
    Rows are ``kind='booked'`` for months with entries and ``'forecast'``
    beyond them.
    """
    cur = current_entries(entries)
    per_user = cur.groupBy("user_id", month_start("entry_date").alias("month")).agg(hours_sum("total_hours"))
    roles = staff.select(F.col("id").alias("user_id"), "role")
    per_role = per_user.join(roles, "user_id").groupBy("role", "month").agg(F.sum("total_hours").alias("hours"))
    fit = (
        per_role.where(F.col("month") < month_start(as_date(today)))
        .withColumn("_x", month_index("month").cast("double"))
        .groupBy("role")
        .agg(
            F.regr_slope("hours", "_x").alias("_slope"),
            F.regr_intercept("hours", "_x").alias("_icpt"),
            F.avg("hours").alias("_mean"),
        )
    )
    last = per_role.agg(F.max("month")).scalar()
    future = fit.select(
        "role", "_slope", "_icpt", "_mean",
        F.explode(F.sequence(F.add_months(last, 1), F.add_months(last, horizon_months), F.expr("INTERVAL 1 MONTH"))).alias(
            "month"
        ),
    )
    x = month_index("month").cast("double")
    projected = F.greatest(F.lit(0.0), F.coalesce(F.col("_icpt") + F.col("_slope") * x, F.col("_mean")))
    booked = per_role.select("role", "month", "hours", F.lit("booked").alias("kind"))
    return booked.unionByName(future.select("role", "month", projected.alias("hours"), F.lit("forecast").alias("kind")))


def capacity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: booked hours per role with a six-month trend forecast."""
    return forecast(read_table(spark, data_dir, "time_entries"), read_table(spark, data_dir, "staff"))


# The same results in DuckDB SQL, for tests.

_REGION_CASE = "CASE " + " ".join(f"WHEN s.location = '{k}' THEN '{v}'" for k, v in OFFICE_REGIONS.items()) + " END"

_CAPACITY_SQL = f"""
  WITH cur AS (SELECT DISTINCT * FROM time_entries t
               WHERE updated_at = (SELECT max(updated_at) FROM time_entries u WHERE u.entry_id = t.entry_id)),
  m AS (SELECT CAST(d AS DATE) AS month FROM generate_series(DATE '2026-07-01', DATE '2026-10-01', INTERVAL 1 MONTH) g(d)),
  g AS (SELECT s.id AS user_id, s.first_name, s.last_name, s.role, s.department, m.month, {_REGION_CASE} AS region
        FROM staff s, m WHERE s.role IN ('Design', 'Principal', 'Program Management', 'Strategy', 'Studio', 'Tech')),
  b AS (SELECT user_id, CAST(date_trunc('month', entry_date) AS DATE) AS month, sum(total_hours) AS h
        FROM cur GROUP BY 1, 2),
  c AS (SELECT DISTINCT region, month, net_working_hours FROM work_calendar)
  SELECT g.*, coalesce(b.h, 0) AS booked_hours, c.net_working_hours,
    CASE WHEN c.net_working_hours <> 0 THEN 100.0 * coalesce(b.h, 0) / c.net_working_hours END AS capacity_pct
  FROM g LEFT JOIN b ON b.user_id = g.user_id AND b.month = g.month
  LEFT JOIN c ON c.region = g.region AND c.month = g.month
"""

CAPACITY_BY_PERSON_MONTH_SQL = f"""
SELECT user_id, month, region, booked_hours, net_working_hours, capacity_pct FROM ({_CAPACITY_SQL})
"""

CAPACITY_ROLLUP_SQL = f"""
SELECT department, region, month,
  CASE grouping(department, region, month) WHEN 0 THEN 0 WHEN 2 THEN 1 ELSE 2 END AS grouping_level,
  count(DISTINCT user_id) AS people, sum(booked_hours) AS booked_hours,
  sum(net_working_hours) AS net_working_hours,
  CASE WHEN sum(net_working_hours) <> 0 THEN 100.0 * sum(booked_hours) / sum(net_working_hours) END AS capacity_pct
FROM ({_CAPACITY_SQL}) WHERE net_working_hours IS NOT NULL
GROUP BY GROUPING SETS ((department, region, month), (department, month), (month))
"""

BENCH_PEOPLE_MONTH_SQL = f"""
SELECT user_id, month, first_name, last_name, role FROM ({_CAPACITY_SQL}) WHERE booked_hours = 0
"""

DEALS_VS_FREE_CAPACITY_SQL = f"""
WITH cap AS ({_CAPACITY_SQL}),
f AS (SELECT region, month, sum(net_working_hours - booked_hours) AS free_hours FROM cap
      WHERE net_working_hours IS NOT NULL GROUP BY 1, 2),
d AS (SELECT region, CAST(date_trunc('month', schedule_month) AS DATE) AS month,
        sum(CAST(schedule_amount AS DOUBLE) * probability / 100.0) AS w FROM deal_schedule GROUP BY 1, 2),
k AS (SELECT r.region, CAST(g AS DATE) AS month FROM (VALUES ('US'), ('UK'), ('UAE')) r(region),
        generate_series(DATE '2026-07-01', DATE '2026-10-01', INTERVAL 1 MONTH) t(g))
SELECT k.region, k.month, coalesce(f.free_hours, 0) AS free_hours, coalesce(d.w, 0) AS weighted_amount
FROM k LEFT JOIN f USING (region, month) LEFT JOIN d USING (region, month)
"""


PIPELINE_COVERAGE_RATIO_SQL = f"""
SELECT region, month, free_hours, weighted_amount / 200 AS deal_hours,
  CASE WHEN free_hours > 0 THEN weighted_amount / 200 / free_hours END AS coverage_ratio
FROM ({DEALS_VS_FREE_CAPACITY_SQL})
"""


def utilization(entries: DataFrame, staff: DataFrame, calendar: DataFrame, today: dt.date | str = EXTRACT_DATE) -> DataFrame:
    """Booked against net working hours per discipline, region and window month.

    People without a calendar row for their region are left out, so the
    ratio compares like with like.
    """
    cap = capacity(entries, staff, calendar, today).where(F.col("net_working_hours").isNotNull())
    disc = staff.select(F.col("id").alias("user_id"), "discipline")
    out = cap.join(disc, "user_id").groupBy("discipline", "region", "month").agg(
        F.count_distinct("user_id").alias("people"),
        F.sum("booked_hours").alias("booked_hours"),
        F.sum(F.col("net_working_hours").cast("bigint")).alias("net_working_hours"),
    )
    net = F.col("net_working_hours")
    return out.withColumn("utilization_pct", F.when(net != 0, 100.0 * F.col("booked_hours") / net))


def utilization_by_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: leadership utilization per discipline and region for the window months."""
    return utilization(
        read_table(spark, data_dir, "time_entries"),
        read_table(spark, data_dir, "staff"),
        read_table(spark, data_dir, "work_calendar"),
    )


def leave_share(staff: DataFrame, leave: DataFrame, today: dt.date | str = EXTRACT_DATE) -> DataFrame:
    """Share of each department's leadership people with leave in a window month.

    Leave belongs to the staff member that its record resolves to; a person with
    any used or scheduled leave touching the month counts as away.
    """
    away = leave_plans.by_staff_month(leave, staff, today).select(
        F.col("staff_id").alias("user_id"), "month", (F.col("used") + F.col("scheduled")).alias("leave_days"))
    rows = leader_months(staff, today).join(away, ["user_id", "month"], "left")
    out = rows.groupBy("department", "month").agg(
        F.count_distinct("user_id").alias("people"),
        F.count_distinct(F.when(F.col("leave_days") > 0, F.col("user_id"))).alias("people_on_leave"),
        F.coalesce(F.sum("leave_days"), F.lit(0.0)).alias("leave_days"),
    )
    return out.withColumn("share_on_leave_pct", 100.0 * F.col("people_on_leave") / F.col("people"))


def leave_share_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: how much of each department's leadership is away per window month."""
    return leave_share(read_table(spark, data_dir, "staff"), read_table(spark, data_dir, "leave_records"))


UTILIZATION_BY_DISCIPLINE_SQL = f"""
SELECT c.discipline, c.region, c.month, count(DISTINCT c.user_id) AS people, sum(c.booked_hours) AS booked_hours,
  sum(c.net_working_hours) AS net_working_hours,
  CASE WHEN sum(c.net_working_hours) <> 0 THEN 100.0 * sum(c.booked_hours) / sum(c.net_working_hours) END
    AS utilization_pct
FROM (SELECT cap.*, s.discipline FROM ({_CAPACITY_SQL}) cap JOIN staff s ON s.id = cap.user_id) c
WHERE c.net_working_hours IS NOT NULL
GROUP BY 1, 2, 3
"""

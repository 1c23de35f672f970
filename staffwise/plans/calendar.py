"""Working calendars: net working hours per region and month.

Each region's calendar lists, per month, its holidays, an optional first
closure day (the office closes from then to month end) and the stated net
working hours, 9 per working day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.sources.tables import read_table

HOURS_PER_DAY = 9
HOLIDAY_COLUMNS = [f"holiday_{i}" for i in range(1, 6)]


def conform(calendar: DataFrame) -> DataFrame:
    """One typed row per (region, month), holidays as an ordered list.

    ``month`` is the key even where start and end dates carry a wrong year;
    the closure day is read as ``MM-dd-yyyy`` and is NULL when unreadable.
    """
    holidays = F.array_compact(F.array(*[F.col(c) for c in HOLIDAY_COLUMNS if c in calendar.columns]))
    return calendar.select(
        "region",
        "month",
        "start_date",
        "end_date",
        holidays.alias("holidays"),
        "net_working_hours",
        "working_days" if "working_days" in calendar.columns else F.lit(None).cast("int").alias("working_days"),
        F.try_to_date(F.trim("first_closure_day"), "MM-dd-yyyy").alias("first_closure_day"),
        "billable_days",
        "total_closures",
    )


def calendar_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the conformed calendar of all regions."""
    return conform(read_table(spark, data_dir, "work_calendar"))


class DuplicateMonthError(ValueError):
    """A calendar holds the same region and month twice."""


def write_calendar(calendar: DataFrame, path: str) -> None:
    """Write a conformed calendar as Parquet after checking its key.

    Rows equal in region and month are rejected, since downstream joins
    would multiply hours.
    """
    dupes = calendar.groupBy("region", "month").count().where("count > 1").limit(5).collect()
    if dupes:
        keys = ", ".join(f"{r['region']} {r['month']}" for r in dupes)
        raise DuplicateMonthError(f"calendar repeats region and month: {keys}")
    calendar.write.mode("errorifexists").parquet(path)


def is_weekday(d):
    """Monday to Friday."""
    return F.weekday(d) < 5


def hours_check(calendar: DataFrame) -> DataFrame:
    """Recompute net hours from weekdays, holidays and closures, and compare.

    All day arithmetic runs as array expressions on each month's row.
    """
    c = conform(calendar)
    days = F.sequence(F.col("month"), F.last_day("month"))
    weekdays = F.size(F.filter(days, is_weekday))
    hol = F.array_distinct(
        F.filter("holidays", lambda h: is_weekday(h) & (F.trunc(h, "month") == F.col("month")))
    )
    closures = F.when(
        F.col("first_closure_day").isNull(), F.lit(0)
    ).otherwise(
        F.size(
            F.filter(
                days,
                lambda d: is_weekday(d) & (d >= F.col("first_closure_day")) & ~F.array_contains("holidays", d),
            )
        )
    )
    out = c.select("region", "month", "net_working_hours", weekdays.alias("weekdays"),
                   F.size(hol).alias("holiday_days"), closures.alias("closure_days"))
    computed = (HOURS_PER_DAY * (F.col("weekdays") - F.col("holiday_days") - F.col("closure_days"))).cast("int")
    return out.select(
        "region", "month", "weekdays", "holiday_days", "closure_days", computed.alias("computed_hours"),
        "net_working_hours", F.coalesce(computed == F.col("net_working_hours"), F.lit(False)).alias("matches"),
    )


def calendar_hours_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: months whose stated working hours differ from the recomputed ones."""
    return hours_check(read_table(spark, data_dir, "work_calendar"))


# The same results in DuckDB SQL, for tests.

CALENDAR_INGEST_SQL = """
SELECT region, month, start_date, end_date,
  list_filter([holiday_1, holiday_2, holiday_3, holiday_4, holiday_5], lambda x: x IS NOT NULL) AS holidays,
  net_working_hours, working_days, try_strptime(trim(first_closure_day), '%m-%d-%Y')::DATE AS first_closure_day,
  billable_days, total_closures
FROM work_calendar
"""

CALENDAR_HOURS_CHECK_SQL = """
WITH c AS (SELECT *, try_strptime(trim(first_closure_day), '%m-%d-%Y')::DATE AS fc,
             list_filter([holiday_1, holiday_2, holiday_3, holiday_4, holiday_5], lambda x: x IS NOT NULL) AS hs
           FROM work_calendar),
d AS (SELECT c.region, c.month, CAST(g AS DATE) AS day, c.fc, c.hs FROM c,
        generate_series(CAST(c.month AS TIMESTAMP), CAST(last_day(c.month) AS TIMESTAMP), INTERVAL 1 DAY) t(g)),
k AS (SELECT region, month,
        count(*) FILTER (WHERE isodow(day) <= 5) AS weekdays,
        count(*) FILTER (WHERE isodow(day) <= 5 AND list_contains(hs, day)) AS holiday_days,
        count(*) FILTER (WHERE isodow(day) <= 5 AND fc IS NOT NULL AND day >= fc AND NOT list_contains(hs, day))
          AS closure_days
      FROM d GROUP BY 1, 2)
SELECT DISTINCT c.region, c.month, CAST(k.weekdays AS INTEGER) AS weekdays,
  CAST(k.holiday_days AS INTEGER) AS holiday_days, CAST(k.closure_days AS INTEGER) AS closure_days,
  CAST(9 * (k.weekdays - k.holiday_days - k.closure_days) AS INTEGER) AS computed_hours, c.net_working_hours,
  coalesce(9 * (k.weekdays - k.holiday_days - k.closure_days) = c.net_working_hours, false) AS matches
FROM c JOIN k USING (region, month)
"""

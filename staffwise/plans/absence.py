"""How many people are away at once.

Every absence spell adds a person on its first day and takes them off after its last.
Summed per day, these changes give the number away by one running total over the days
on which it changes; no spell is ever spread over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.operators import merge_ranges
from staffwise.plans.leave import LEAVE_STAFF_RESOLUTION_SQL, is_actual, resolve_staff
from staffwise.sources.tables import read_table


def spells_away(leave: DataFrame, staff: DataFrame) -> DataFrame:
    """Days on which staff are away, as ranges that don't overlap per person, cut at the turn of years."""
    last = F.coalesce("departure_date", "start_date")
    days = leave.where(is_actual(leave) & (last >= F.col("start_date"))).select("seq", "start_date", last.alias("last"))
    owned = days.join(resolve_staff(leave, staff).where(F.col("staff_id").isNotNull()), "seq").select("staff_id", "start_date", "last").distinct()
    spells = merge_ranges(owned, ["staff_id"], "start_date", "last", 0).groupBy("staff_id", "spell_start").agg(F.max("last").alias("last"))
    years = F.explode(F.sequence(F.year("spell_start"), F.year("last"))).alias("year")
    return spells.select("staff_id", "spell_start", "last", years).select(
        "staff_id", "year", F.greatest("spell_start", F.make_date("year", F.lit(1), F.lit(1))).alias("first"),
        F.least("last", F.make_date("year", F.lit(12), F.lit(31))).alias("last"))


def peaks(spells: DataFrame, group: str) -> DataFrame:
    """Per group and year: the most people away at once, when first and on how many days."""
    change = F.explode(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("by")),
                               F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("by")))).alias("change")
    steps = spells.select(group, "year", change).groupBy(group, "year", "change.day").agg(F.sum("change.by").alias("by")).where("by <> 0")
    in_order = Window.partitionBy(group, "year").orderBy("day")
    runs = steps.select(group, "year", "day", F.sum("by").over(in_order).alias("away"), F.lead("day").over(in_order).alias("until"))
    best = runs.groupBy(group, "year", "away").agg(
        F.min(F.struct("day", "until")).alias("run"), F.sum(F.datediff("until", "day")).cast("int").alias("peak_days"))
    return best.groupBy(group, "year").agg(F.max_by(F.struct("away", "run", "peak_days"), "away").alias("top")).select(
        group, "year", F.col("top.away").alias("peak_away"), F.col("top.run.day").alias("peak_start"),
        F.date_sub("top.run.until", 1).alias("peak_end"), "top.peak_days")


def leave_peak_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: when most of each department was away at once in a year, to plan cover."""
    leave, staff = read_table(spark, data_dir, "leave_records"), read_table(spark, data_dir, "staff")
    spells = spells_away(leave, staff).join(staff.select(F.col("id").alias("staff_id"), "department"), "staff_id")
    return peaks(spells, "department")

LEAVE_PEAK_BY_DEPARTMENT_SQL = f"""
WITH r AS ({LEAVE_STAFF_RESOLUTION_SQL}),
d AS (SELECT DISTINCT s.department, r.staff_id, CAST(g.day AS DATE) AS day
      FROM leave_records l JOIN r USING (seq) JOIN staff s ON s.id = r.staff_id,
        generate_series(CAST(l.start_date AS TIMESTAMP), CAST(coalesce(l.departure_date, l.start_date) AS TIMESTAMP), INTERVAL 1 DAY) g(day)
      WHERE l.used > 0 OR l.scheduled > 0),
c AS (SELECT department, year(day) AS year, day, count(*) AS away FROM d GROUP BY ALL),
m AS (SELECT *, max(away) OVER (PARTITION BY department, year) AS peak FROM c),
p AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY department, year ORDER BY day) AS INTEGER) AS run FROM m WHERE away = peak),
f AS (SELECT department, year, run, min(day) AS first, max(day) AS last FROM p GROUP BY ALL)
SELECT p.department, p.year, max(peak) AS peak_away, min(f.first) AS peak_start, min(f.last) AS peak_end, count(DISTINCT p.day) AS peak_days
FROM p JOIN f ON f.department IS NOT DISTINCT FROM p.department AND f.year = p.year GROUP BY ALL
"""

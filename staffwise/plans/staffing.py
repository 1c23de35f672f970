"""Staffing plans: who could take over the hours that nobody does yet.

Work that has no person yet is booked on a placeholder. The plan shares these hours
among leadership people who have worked for the client before and have time left in
the month, and shows what stays uncovered.

Hours are shared in rounds. In each round everyone with free hours picks the client
they know best among those with open hours, and each client takes its pickers in the
order of how well they know it until its hours are covered. Whoever has hours left
picks again. A round either covers a client or uses up its pickers, so the rounds end
when no client with open hours is known to anyone with free hours.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions import month_start
from staffwise.operators.running import running_before
from staffwise.plans.capacity import calendar_hours, leader_months, window
from staffwise.plans.common import EXTRACT_DATE, as_date, current_entries
from staffwise.session import stored
from staffwise.sources.tables import read_table

PLACEHOLDER = "Placeholder"
#: Hours below this are nothing to plan with.
LEAST_HOURS = 0.005
#: Pickers of one client who know it about equally well are dealt over this many tasks.
SPREAD = 64


def work_by_client(entries: DataFrame, today: dt.date | str = EXTRACT_DATE) -> DataFrame:
    """Current time entries summed per person, client and month, as far as a plan needs them.

    ``worked`` holds hours done before today; ``scheduled`` and ``total`` those of the
    planning window.
    """
    first, last = window(today)
    ahead = F.col("entry_date").between(first, F.last_day(last))
    done = (F.col("entry_date") < as_date(today)) & (F.col("incurred_hours") > 0)
    return entries.where(ahead | done).groupBy("user_id", "client", month_start("entry_date").alias("month")).agg(
        F.sum(F.when(done, F.col("incurred_hours"))).alias("worked"),
        F.sum(F.when(ahead, F.col("scheduled_hours"))).alias("scheduled"),
        F.sum(F.when(ahead, F.col("total_hours"))).alias("total"))


def open_demand(work: DataFrame, staff: DataFrame) -> DataFrame:
    """Hours booked on placeholders per client and month."""
    nobody = staff.where(F.col("first_name") == PLACEHOLDER).select(F.col("id").alias("user_id"))
    return work.join(nobody, "user_id", "left_semi").groupBy("month", "client").agg(
        F.sum("scheduled").alias("hours")).where(F.col("hours") > 0)


def free_hours(work: DataFrame, staff: DataFrame, calendar: DataFrame, today: dt.date | str = EXTRACT_DATE) -> DataFrame:
    """Working hours of each leadership person and month that are not booked yet."""
    booked = work.groupBy("user_id", "month").agg(F.sum("total").alias("booked"))
    people = leader_months(staff, today).where(F.col("first_name") != PLACEHOLDER)
    free = F.col("net_working_hours") - F.coalesce("booked", F.lit(0.0))
    return people.join(booked, ["user_id", "month"], "left").join(calendar_hours(calendar), ["region", "month"]).select(
        "month", "user_id", free.alias("free")).where(F.col("free") > 0)


def known_clients(work: DataFrame) -> DataFrame:
    """Hours each person has worked for each client so far; nobody knows an unnamed client."""
    return work.where(F.col("worked").isNotNull() & F.col("client").isNotNull()).groupBy("user_id", "client").agg(
        F.sum("worked").alias("worked"))


def share_demand(demand: DataFrame, free: DataFrame, known: DataFrame) -> DataFrame:
    """Give the demand of each month and client to people who know the client and are free.

    Returns month, client, user_id and hours, all above zero; a NULL user_id holds what
    stays uncovered. Nobody gets more than their free hours, and a client has uncovered
    hours only if nobody who knows it has any left.
    """
    demand = stored(demand, "staffing_demand")
    options = free.join(known, "user_id").join(demand.select("month", "client"), ["month", "client"], "left_semi")
    options = stored(options, "staffing_options")
    rounds: list[DataFrame] = []
    while True:
        left, still_free = demand.withColumnRenamed("hours", "open"), options
        if rounds:
            given = reduce(DataFrame.unionByName, rounds)
            covered = given.groupBy("month", "client").agg(F.sum("hours").alias("covered"))
            used = given.groupBy("month", "user_id").agg(F.sum("hours").alias("used"))
            left = left.join(covered, ["month", "client"], "left").withColumn("open", F.col("open") - F.coalesce("covered", F.lit(0.0)))
            still_free = still_free.join(used, ["month", "user_id"], "left").withColumn(
                "free", F.col("free") - F.coalesce("used", F.lit(0.0)))
        able = still_free.where(F.col("free") > LEAST_HOURS).join(
            left.where(F.col("open") > LEAST_HOURS).select("month", "client", "open"), ["month", "client"])
        picks = able.groupBy("month", "user_id").agg(
            F.max_by(F.struct("client", "worked", "free", "open"), F.struct("worked", "client")).alias("pick")).select("month", "user_id", "pick.*")
        picks = picks.withColumn("standing", -F.floor(F.log2("worked"))).withColumn(
            "deal", F.pmod(F.xxhash64("user_id"), F.lit(SPREAD)))
        queue = running_before(picks, ["month", "client"], ["standing", "deal"], ["user_id"], "free", "before")
        hours = F.least("free", F.col("open") - F.col("before"))
        given = stored(queue.select("month", "client", "user_id", hours.alias("hours")).where(F.col("hours") > LEAST_HOURS), "staffing_round")
        if given.isEmpty():
            break
        rounds.append(given)
    uncovered = left.where(F.col("open") > LEAST_HOURS).select("month", "client", F.lit(None).cast("long").alias("user_id"), F.col("open").alias("hours"))
    if not rounds:
        return uncovered
    plan = reduce(DataFrame.unionByName, rounds).groupBy("month", "client", "user_id").agg(F.sum("hours").alias("hours"))
    return plan.unionByName(uncovered)


def placeholder_staffing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: leadership people for the hours booked on the placeholder, and what nobody can cover."""
    entries = current_entries(read_table(spark, data_dir, "time_entries").select(
        "entry_id", "user_id", "entry_date", "client", "incurred_hours", "scheduled_hours", "total_hours", "updated_at"))
    work = stored(work_by_client(entries), "staffing_work")
    staff, calendar = read_table(spark, data_dir, "staff"), read_table(spark, data_dir, "work_calendar")
    return share_demand(open_demand(work, staff), free_hours(work, staff, calendar), known_clients(work))

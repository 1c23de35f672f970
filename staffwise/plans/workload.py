"""Lasting changes in what people book.

A person's months are divided into periods of steady hours. Each further period must
explain more than it costs, so ordinary ups and downs leave a series whole. The best
division is found exactly: for every month, the best division of the months before it
is extended by one more period.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions import month_start
from staffwise.plans.common import EXTRACT_DATE, as_date, current_entries
from staffwise.sources.tables import read_table

#: What a further period costs, in variances between neighbouring months times ln(months).
PERIOD_COST = 3.0
#: Scores closer than this share of the whole are ties; rounding must not decide.
TIE = 1e-9

PERIOD = "user_id long, first_month date, first int, months int, mean_hours double, change double"


def steady_periods(hours: np.ndarray, cost: float = PERIOD_COST) -> list[int]:
    """Starts of the periods that divide ``hours`` with the lowest score.

    The score sums the squared differences from each period's mean and adds
    ``cost * V * ln(n)`` per further period, where V is half the mean squared
    difference between neighbouring months. Ties go to fewer periods, then to the
    earliest break.
    """
    n = len(hours)
    if n == 1:
        return [0]
    penalty = cost * float(np.mean(np.diff(hours) ** 2)) / 2 * math.log(n)
    centred = hours - hours.mean()
    sums, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred**2))
    near = TIE * (squares[-1] + penalty)
    # best[i] divides the months from i on, so that the earliest break is chosen first.
    best, count, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n, int)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        score = spread + best[ends] + np.where(ends < n, penalty, 0)
        tied = ends[score <= score.min() + near]
        fewest = tied[count[tied] == count[tied].min()]
        following[i] = fewest[0]
        best[i], count[i] = score[fewest[0] - i - 1], count[fewest[0]] + 1
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def monthly_series(entries: DataFrame, today: dt.date | str = EXTRACT_DATE) -> DataFrame:
    """Incurred hours per person as one list of months, from the first entry's to the last before today's.

    Sums per person and month are formed first, so a list has one number per month
    however many entries a person holds.
    """
    until = month_start(as_date(today))
    past = entries.where(F.col("entry_date") < as_date(today))
    months = past.groupBy("user_id", month_start("entry_date").alias("month")).agg(F.coalesce(F.sum("incurred_hours"), F.lit(0.0)).alias("hours"))
    return months.groupBy("user_id").agg(
        F.min("month").alias("first_month"), F.map_from_entries(F.collect_list(F.struct("month", "hours"))).alias("hours"),
    ).select(
        "user_id", "first_month",
        F.transform(F.sequence("first_month", F.add_months(until, -1), F.expr("INTERVAL 1 MONTH")),
                    lambda m: F.coalesce(F.try_element_at("hours", m), F.lit(0.0))).alias("hours"))


def lasting_changes(entries: DataFrame, today: dt.date | str = EXTRACT_DATE) -> DataFrame:
    """One row per person and period of steady hours, with the change from the period before."""

    def periods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for user, month, hours in zip(*(batch.column(c).to_pylist() for c in ("user_id", "first_month", "hours")), strict=True):
                series = np.array(hours)
                starts, before = steady_periods(series), None
                for a, z in zip(starts, [*starts[1:], len(series)], strict=True):
                    mean = float(series[a:z].mean())
                    rows.append((user, month, a, z - a, mean, None if before is None else mean - before))
                    before = mean
            if rows:
                types = [pa.int64(), pa.date32(), pa.int32(), pa.int32(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                                 names=["user_id", "first_month", "first", "months", "mean_hours", "change"])

    series = monthly_series(entries, today)
    # The rows are small but take time each, so they are dealt over a fixed number of tasks.
    # Dealt by user_id itself they would stay in the few tasks that summed them.
    tasks = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = series.repartition(tasks, F.xxhash64("user_id")).mapInArrow(periods, PERIOD)
    start = F.add_months("first_month", F.col("first"))
    return found.select("user_id", start.alias("period_start"), F.add_months(start, F.col("months") - 1).alias("period_end"),
                        "months", "mean_hours", "change")


def workload_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: when each person's booked hours changed for good, a sign of overload, idle time or missing bookings."""
    entries = read_table(spark, data_dir, "time_entries").select("entry_id", "user_id", "entry_date", "incurred_hours", "updated_at")
    return lasting_changes(current_entries(entries))

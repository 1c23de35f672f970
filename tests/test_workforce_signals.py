"""Peak absence, lasting workload changes and misspelt titles."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from staffwise.operators.spelling import closest_spellings
from staffwise.plans import absence, title_policy, workload
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job,sql", [
    (absence.leave_peak_by_department, absence.LEAVE_PEAK_BY_DEPARTMENT_SQL),
    (title_policy.title_policy_check, title_policy.TITLE_POLICY_CHECK_SQL),
], ids=["peak", "titles"])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_spellings_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    known = ["".join(rng.choices("abcé ", k=rng.randint(1, 7))) for _ in range(40)]
    texts = ["".join(rng.choices("abcé ", k=rng.randint(1, 9))) for _ in range(300)] + ["a" * 400]

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = list(itertools.accumulate(zip(b, row, row[1:]), lambda left, c: min(left + 1, c[2] + 1, c[1] + (c[0] != x)), initial=i))
        return row[-1]

    want = {}
    for t in texts:
        best = min((edits(t, k), k.encode()) for k in known)
        if best[0] <= 2:
            want[t] = best[0], best[1].decode()
    got = closest_spellings(spark.createDataFrame([(t,) for t in texts], "t string"), spark.createDataFrame([(k,) for k in known], "k string"), "t", "k")
    assert {r.t: (r.edits, r.k) for r in got.collect()} == want


def best_division(hours):
    """Try every division of a short series."""
    n = len(hours)
    v = np.mean(np.diff(hours) ** 2) / 2 if n > 1 else 0
    best = None
    for k in range(n):
        for breaks in itertools.combinations(range(1, n), k):
            starts = [0, *breaks]
            parts = [hours[a:z] for a, z in zip(starts, [*breaks, n])]
            score = sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * v * math.log(n) * k
            if best is None or (round(score, 6), k, starts) < best:
                best = round(score, 6), k, starts
    return best[2]


def test_periods_equal_trying_every_division():
    rng = np.random.default_rng(6)
    for _ in range(60):
        levels = np.repeat(rng.integers(0, 4, 4) * 40, rng.integers(1, 4, 4))[:11]
        hours = levels + rng.integers(-8, 9, len(levels)).astype(float)
        assert workload.steady_periods(hours) == best_division(hours), hours
    assert workload.steady_periods(np.array([5.0])) == [0]
    assert workload.steady_periods(np.zeros(12)) == [0]


def test_planted_changes_are_found_and_steady_people_left_alone(spark):
    rng, rows, entry = random.Random(8), [], 0
    for user in range(30):
        for month in range(24):
            # Every third person works half time from the 13th month on and books nothing in the 20th.
            if user % 3 == 0 and month == 19:
                continue
            for _ in range(4):
                entry += 1
                hours = 40 + rng.uniform(-3, 3) if user % 3 or month < 12 else 12 + rng.uniform(-3, 3)
                rows.append((entry, user, dt.date(2024 + (6 + month) // 12, 1 + (6 + month) % 12, 9), hours, dt.datetime(2026, 1, 1)))
    df = spark.createDataFrame(rows, "entry_id long, user_id long, entry_date date, incurred_hours double, updated_at timestamp")
    periods, false_breaks = {}, 0
    for r in workload.lasting_changes(df).orderBy("user_id", "period_start").collect():
        periods.setdefault(r.user_id, []).append(r)
    for user, found in periods.items():
        assert sum(r.months for r in found) == 24
        assert found[-1].period_end == dt.date(2026, 6, 1)
        if user % 3:
            false_breaks += len(found) - 1
        else:
            assert found[1].period_start == dt.date(2025, 7, 1)
            assert found[1].change < -80
    assert false_breaks <= 2

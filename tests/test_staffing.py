"""The staffing plan keeps its promises to clients and people."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from staffwise.operators.running import running_before
from staffwise.plans import staffing
from tests.oracle import duck

LAWS_SQL = """
WITH cur AS (SELECT DISTINCT * FROM time_entries t WHERE updated_at = (SELECT max(updated_at) FROM time_entries u WHERE u.entry_id = t.entry_id)),
demand AS (SELECT date_trunc('month', entry_date)::DATE AS month, client, sum(scheduled_hours) AS hours FROM cur JOIN staff ON id = user_id
  WHERE first_name = 'Placeholder' AND entry_date BETWEEN '2026-07-01' AND '2026-10-31' GROUP BY ALL HAVING sum(scheduled_hours) > 0),
people AS (SELECT id, CASE WHEN location IN ('New York', 'Austin', 'Chicago', 'Remote') THEN 'US' WHEN location = 'London' THEN 'UK'
    WHEN location IN ('Dubai', 'Abu Dhabi') THEN 'UAE' END AS region FROM staff
  WHERE role IN ('Design', 'Principal', 'Program Management', 'Strategy', 'Studio', 'Tech') AND first_name <> 'Placeholder'),
booked AS (SELECT user_id, date_trunc('month', entry_date)::DATE AS month, sum(total_hours) AS hours FROM cur GROUP BY ALL),
free AS (SELECT id AS user_id, c.month, net_working_hours - coalesce(hours, 0) AS hours FROM people
  JOIN (SELECT DISTINCT region, month, net_working_hours FROM work_calendar WHERE month BETWEEN '2026-07-01' AND '2026-10-01') c USING (region)
  LEFT JOIN booked b ON b.user_id = id AND b.month = c.month),
knows AS (SELECT DISTINCT user_id, client FROM cur WHERE incurred_hours > 0 AND entry_date < '2026-07-01'),
given AS (SELECT user_id, month, sum(hours) AS hours FROM plan WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT
  (SELECT max(abs(d.hours - coalesce(p.hours, 0))) FROM demand d
     LEFT JOIN (SELECT month, client, sum(hours) AS hours FROM plan GROUP BY ALL) p ON p.month = d.month AND p.client IS NOT DISTINCT FROM d.client),
  (SELECT max(g.hours - greatest(coalesce(f.hours, 0), 0)) FROM given g LEFT JOIN free f USING (user_id, month)),
  (SELECT count(*) FROM plan p ANTI JOIN knows k ON k.user_id = p.user_id AND k.client = p.client WHERE user_id IS NOT NULL),
  (SELECT count(*) FROM plan p JOIN knows k ON k.client = p.client JOIN free f ON f.user_id = k.user_id AND f.month = p.month
     LEFT JOIN given g ON g.user_id = k.user_id AND g.month = p.month
   WHERE p.user_id IS NULL AND p.hours > 0.01 AND f.hours - coalesce(g.hours, 0) > 0.01)
"""


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_plan_covers_what_people_can_and_no_more(spark, request, which):
    data_dir = request.getfixturevalue(which)
    plan = staffing.placeholder_staffing_plan(spark, data_dir).toPandas()
    con = duck(data_dir)
    con.register("plan", plan)
    missing, over, unknown, missed = con.sql(LAWS_SQL).fetchall()[0]
    assert len(plan) > 100
    assert plan.hours.min() > 0
    assert missing < 0.01
    assert over < 0.01
    assert (unknown, missed) == (0, 0)


@pytest.mark.parametrize("seed", [1, 2])
def test_clients_that_compete_for_the_same_people(spark, seed):
    rng = random.Random(seed)
    demand = {(m, c): rng.choice([5.0, 60.5, 400.0]) for m in "12" for c in "abcdef"}
    free = {(m, u): rng.choice([1.0, 20.25, 90.0]) for m in "12" for u in range(25)}
    known = {(u, c): float(rng.randint(1, 500)) for u in range(25) for c in "abcdeg" if rng.random() < 0.4}
    plan = staffing.share_demand(
        spark.createDataFrame([(*k, h) for k, h in demand.items()], "month string, client string, hours double"),
        spark.createDataFrame([(*k, h) for k, h in free.items()], "month string, user_id long, free double"),
        spark.createDataFrame([(*k, h) for k, h in known.items()], "user_id long, client string, worked double")).collect()
    got, used, uncovered = defaultdict(float), defaultdict(float), {}
    for r in plan:
        got[r.month, r.client] += r.hours
        if r.user_id is None:
            uncovered[r.month, r.client] = r.hours
        else:
            used[r.month, r.user_id] += r.hours
            assert (r.user_id, r.client) in known
    assert got == pytest.approx(demand)
    assert all(h <= free[k] + 1e-9 for k, h in used.items())
    assert uncovered
    for m, c in uncovered:
        assert all(used[m, u] == pytest.approx(free[m, u]) for u in range(25) if (u, c) in known)


def test_running_totals_are_carried_between_parts(spark):
    rng = random.Random(3)
    rows = [(k, rng.randint(0, 5), i, float(rng.randint(-3, 9))) for i, k in enumerate(rng.choices("xxxxxy", k=300))]
    df = spark.createDataFrame(rows, "k string, part int, i int, v double")
    got = {r.i: r.before for r in running_before(df, ["k"], ["part"], ["i"], "v", "before").select("i", F.col("before")).collect()}
    want, total = {}, defaultdict(float)
    for k, _, i, v in sorted(rows):
        want[i] = total[k]
        total[k] += v
    assert got == want

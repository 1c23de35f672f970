"""Operators agree with brute force on random inputs, whatever the partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staffwise.operators import asof_dates, latest_by, merge_ranges, overlapping_pairs, sample_exact
from staffwise.operators.ranges import end_or_open, open_end
from pyspark.sql import functions as F

BASE = dt.date(2020, 1, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

days = st.integers(min_value=0, max_value=400)
keys = st.sampled_from(["a", "b", "c"])


def d(n):
    return BASE + dt.timedelta(days=n)


@SETTINGS
@given(
    probes=st.lists(st.tuples(keys, days), max_size=25),
    hist=st.lists(st.tuples(keys, days), max_size=25),
    strict=st.booleans(),
)
def test_asof_matches_brute_force(spark, probes, hist, strict):
    p = spark.createDataFrame([(k, d(x)) for k, x in probes], "k string, pd date").repartition(3)
    h = spark.createDataFrame([(k, d(x)) for k, x in hist], "k string, hd date").repartition(2)
    out = asof_dates(p, h, ["k"], "pd", "hd", strict_before=strict).collect()
    assert len(out) == len({(r.k, r.pd) for r in out}), "one row per distinct probe"
    got = {(r.k, r.pd): (r.date_before, r.date_after) for r in out}
    want = {}
    for k, x in set(probes):
        before = [y for kk, y in hist if kk == k and (y < x if strict else y <= x)]
        after = [y for kk, y in hist if kk == k and y >= x]
        want[(k, d(x))] = (d(max(before)) if before else None, d(min(after)) if after else None)
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(keys, days, st.one_of(st.none(), st.integers(0, 60))), max_size=20, unique_by=lambda r: r[:2]))
def test_overlapping_pairs_match_brute_force(spark, rows):
    data = [(k, i, d(s), None if n is None else d(s + n)) for i, (k, s, n) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, id int, s date, e date")
    got = {(r.a_id, r.b_id, r.overlap_days) for r in overlapping_pairs(df, ["k"], "s", "e", ["id"]).collect()}
    want = set()
    far = dt.date(9999, 12, 31)
    for a in data:
        for b in data:
            if a[0] == b[0] and a[1] < b[1]:
                lo, hi = max(a[2], b[2]), min(a[3] or far, b[3] or far)
                if lo <= hi:
                    want.add((a[1], b[1], None if a[3] is None and b[3] is None else (hi - lo).days + 1))
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(keys, days, st.one_of(st.none(), st.integers(0, 30))), max_size=20), gap=st.integers(0, 4))
def test_merge_ranges_match_brute_force(spark, rows, gap):
    data = [(k, d(s), None if n is None else d(s + n)) for k, s, n in rows]
    df = spark.createDataFrame(data, "k string, s date, e date")
    tagged = merge_ranges(df, ["k"], "s", "e", gap)
    spells = tagged.groupBy("k", "spell_start").agg(F.min("s").alias("lo"), F.max(end_or_open("e")).alias("_m"))
    assert spells.where(F.col("lo") != F.col("spell_start")).count() == 0
    got = {(r.k, r.lo, r.hi) for r in spells.select("k", "lo", open_end("_m").alias("hi")).collect()}
    want = set()
    far = dt.date(9999, 12, 31)
    for k in {r[0] for r in data}:
        spans = sorted((s, e or far) for kk, s, e in data if kk == k)
        cur = None
        for s, e in spans:
            if cur and (cur[1] == far or s <= cur[1] + dt.timedelta(days=gap)):
                cur = (cur[0], max(cur[1], e))
            else:
                if cur:
                    want.add((k, cur[0], None if cur[1] == far else cur[1]))
                cur = (s, e)
        if cur:
            want.add((k, cur[0], None if cur[1] == far else cur[1]))
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 8), st.integers(0, 5), st.integers(0, 100)), max_size=30))
def test_latest_by_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, v int, payload int").repartition(4)
    got = {(r.k, r.v, r.payload) for r in latest_by(df, ["k"], ["v", "payload"]).collect()}
    want = {}
    for k, v, p in rows:
        if k not in want or (v, p) > want[k]:
            want[k] = (v, p)
    assert got == {(k, v, p) for k, (v, p) in want.items()}


@SETTINGS
@given(n=st.integers(0, 60), k=st.integers(0, 70), seed=st.integers(0, 5))
def test_sample_exact_size_and_repeatability(spark, n, k, seed):
    df = spark.range(n).withColumnRenamed("id", "uid").repartition(3)
    size = F.lit(k)
    first = sorted(r.uid for r in sample_exact(df, "uid", size, seed).collect())
    again = sorted(r.uid for r in sample_exact(df.repartition(5), "uid", size, seed).collect())
    assert first == again
    assert len(first) == min(n, k) and len(set(first)) == len(first)
    assert all(0 <= x < n for x in first)


@SETTINGS
@given(
    rows=st.lists(st.tuples(keys, st.integers(0, 900), st.integers(0, 3), st.integers(0, 50)), max_size=30,
                  unique_by=lambda r: r[:3]),
    forward=st.booleans(),
)
def test_neighbour_rows_match_lag_and_lead(spark, rows, forward):
    from staffwise.operators import neighbour_rows

    data = [(k, d(x), t, v) for k, x, t, v in rows]
    df = spark.createDataFrame(data, "k string, dt date, t int, v int").repartition(3)
    out = neighbour_rows(df, ["k"], "dt", ["t"], ["v", "dt"], direction="next" if forward else "previous", prefix="n_")
    got = {(r.k, r.dt, r.t): (r.n_v, r.n_dt) for r in out.collect()}
    want = {}
    for k in {r[0] for r in data}:
        seq = sorted((r for r in data if r[0] == k), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(seq):
            j = i + 1 if forward else i - 1
            nb = seq[j] if 0 <= j < len(seq) else None
            want[(k, r[1], r[2])] = (nb[3], nb[1]) if nb else (None, None)
    assert got == want


@SETTINGS
@given(
    probes=st.lists(st.tuples(keys, days), max_size=20),
    hist=st.lists(st.tuples(keys, days, st.booleans()), max_size=25),
)
def test_asof_flagged_sides_match_brute_force(spark, probes, hist):
    p = spark.createDataFrame([(k, d(x)) for k, x in probes], "k string, pd date")
    h = spark.createDataFrame([(k, d(x), f) for k, x, f in hist], "k string, hd date, f boolean").repartition(2)
    out = asof_dates(p, h, ["k"], "pd", "hd", "b", "a", flag_col="f").collect()
    assert len(out) == len({(r.k, r.pd) for r in out}), "one row per distinct probe"
    got = {(r.k, r.pd): (r.b, r.a, r.b_f, r.a_f) for r in out}
    want = {}
    for k, x in set(probes):
        def near(rows, pick):
            return d(pick(rows)) if rows else None
        allb = [y for kk, y, _ in hist if kk == k and y <= x]
        alla = [y for kk, y, _ in hist if kk == k and y >= x]
        fb = [y for kk, y, f in hist if kk == k and f and y <= x]
        fa = [y for kk, y, f in hist if kk == k and f and y >= x]
        want[(k, d(x))] = (near(allb, max), near(alla, min), near(fb, max), near(fa, min))
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 700), st.integers(0, 120), st.floats(0, 50, allow_nan=False)), max_size=20))
def test_prorated_months_keep_each_total(spark, rows):
    from staffwise.operators import expand_months

    data = [(i, d(s), d(s + n), v) for i, (s, n, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k int, start_date date, departure_date date, used double")
    out = expand_months(df, "start_date", "departure_date", prorate=("used",))
    sums = {r.k: r.total for r in out.groupBy("k").agg(F.sum("used").alias("total")).collect()}
    assert set(sums) == {r[0] for r in data}
    for k, _, _, v in data:
        assert abs(sums[k] - v) <= 1e-9 * max(1.0, v)

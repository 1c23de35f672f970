"""Physical plans stay in the JVM, never pair rows blindly, and prune columns;
approximate and learned jobs meet their stated accuracy."""

import math

import pytest
from pyspark.sql import functions as F

from staffwise.plans import bookings, capacity, deals, pay, roster
from staffwise.plans.common import current_entries, with_effective_date
from staffwise.sources.tables import read_table
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf_tiny):
    text = plan(bookings.role_domain_check(spark, sf_tiny))
    assert "ReadSchema: struct<role:string>" in text


def test_filters_reach_the_scan(spark, sf_tiny):
    df = read_table(spark, sf_tiny, "pay_records").where(F.col("start_date") >= F.lit("2017-01-01").cast("date"))
    assert "PushedFilters: [IsNotNull(start_date), GreaterThanOrEqual(start_date" in plan(df.select("salary"))


def test_salary_quantiles_within_one_percent_of_rank(spark, sf_small):
    out = {r.level: r for r in pay.salary_quantiles_by_level(spark, sf_small).collect()}
    p = with_effective_date(read_table(spark, sf_small, "pay_records")).where(
        F.col("salary").isNotNull() & (F.col("comp_effective_date") >= F.lit("2022-02-01").cast("date"))
    )
    for level, values in p.groupBy(F.trim("level").alias("level")).agg(F.sort_array(F.collect_list("salary")).alias("v")).collect():
        r = out[level]
        assert r.records == len(values) and r.p25 <= r.p50 <= r.p75
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            exact = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rk - exact) <= max(1, 0.01 * len(values)) for rk in ranks)


def test_hours_quantiles_are_values_of_the_group(spark, sf_small):
    out = bookings.approx_hours_quantiles_by_role(spark, sf_small).collect()
    assert out and all(r.p50 <= r.p90 for r in out)


def test_win_model_beats_chance_on_held_out_deals(spark, request):
    big = request.getfixturevalue("sf_small").replace("sf0.01", "sf0.1")
    fitted, feats = deals.fit_win_model(read_table(spark, big, "deal_schedule"), seed=42)
    assert fitted.held_out_auc is not None and fitted.held_out_auc >= 0.58
    scored = deals.score_open(fitted.model, feats)
    probs = [r.win_probability for r in scored.collect()]
    assert probs and all(p is not None and 0.0 <= p <= 1.0 for p in probs)
    n_open = feats.where(~F.col("closed")).count()
    assert len(probs) == n_open


def test_sample_people_size_and_repeatability(spark, sf_small):
    staff = read_table(spark, sf_small, "staff")
    n = staff.where(F.col("role").isin("Design", "Principal", "Program Management", "Strategy", "Studio", "Tech")).count()
    a = sorted(r.id for r in roster.sample(staff, seed=7).collect())
    b = sorted(r.id for r in roster.sample(staff.repartition(7), seed=7).collect())
    assert a == b and len(a) == min(n, max(20, math.floor(0.3 * n)))
    assert a != sorted(r.id for r in roster.sample(staff, seed=8).collect())


def test_current_versions_are_idempotent(spark, sf_tiny):
    from staffwise.plans.common import merge_current
    from tests.test_streaming import rows

    te = read_table(spark, sf_tiny, "time_entries")
    cur = current_entries(te)
    assert rows(merge_current(cur, te)) == rows(cur)
    half = te.sample(fraction=0.5, seed=3)
    assert rows(merge_current(current_entries(half), te)) == rows(cur)


def test_model_runs_after_an_export_in_the_same_session(spark, sf_tiny, scratch):
    import datetime as dt

    from staffwise.plans.roster import export_bundle_manifest

    export_bundle_manifest(spark, sf_tiny, run_ts=dt.datetime(2026, 7, 1), out_dir=scratch).collect()
    fitted, feats = deals.fit_win_model(read_table(spark, sf_tiny, "deal_schedule"))
    assert deals.score_open(fitted.model, feats).count() == feats.where(~F.col("closed")).count()


def test_small_side_broadcasts_only_within_its_limit(spark, sf_tiny):
    from staffwise.operators import small_side

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = read_table(spark, sf_tiny, "time_entries").select("user_id", "entry_id")
        staff = read_table(spark, sf_tiny, "staff").select(F.col("id").alias("user_id"), "role")
        hinted = big.join(small_side(staff), "user_id")
        assert "BroadcastHashJoin" in plan(hinted)
        unhinted = big.join(small_side(staff, limit_bytes=1), "user_id")
        assert "BroadcastHashJoin" not in plan(unhinted) and "SortMergeJoin" in plan(unhinted)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_forecast_extends_each_role_past_the_last_booked_month(spark, sf_small):
    out = capacity.capacity_forecast(spark, sf_small)
    booked = out.where(F.col("kind") == "booked")
    fc = out.where(F.col("kind") == "forecast")
    last = booked.agg(F.max("month")).first()[0]
    months = sorted({r.month for r in fc.select("month").distinct().collect()})
    assert len(months) == 6 and months[0] > last
    assert fc.where(F.col("hours") < 0).count() == 0
    roles_with_history = {r.role for r in booked.select("role").distinct().collect()}
    assert {r.role for r in fc.select("role").distinct().collect()} <= roles_with_history

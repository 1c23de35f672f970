"""Past deals are scored with what was known then, and well enough to tell them apart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from staffwise.plans import deals
from staffwise.sources.tables import read_table

CUTOFF = dt.date(2025, 1, 1)


def rows(df):
    return {(r.cutoff, r.opportunity_id): r for r in df.collect()}


def test_later_changes_alter_no_earlier_score(spark, sf_small):
    changes, schedule = read_table(spark, sf_small, "deal_changes"), read_table(spark, sf_small, "deal_schedule")
    whole = rows(deals.win_backtest(changes, schedule))
    later = F.col("changed_at") >= F.lit(CUTOFF).cast("timestamp_ntz")
    # Later changes are turned around, dropped or joined by invented ones.
    turned = changes.withColumn("stage", F.when(later, F.when(F.col("stage") == deals.WON, deals.LOST).otherwise(deals.WON)).otherwise(F.col("stage")))
    turned = turned.where(~later | (F.col("change_id") % 3 != 0))
    added = changes.where(~later).limit(40).withColumn("changed_at", F.lit(CUTOFF).cast(changes.schema["changed_at"].dataType))
    added = added.withColumn("change_id", F.col("change_id") + 10**9)
    changed = rows(deals.win_backtest(turned.unionByName(added), schedule))
    early = [k for k in whole if k[0] <= CUTOFF]
    assert len(early) > 50
    assert early == [k for k in whole if k[0] <= CUTOFF and k in changed]
    for k in early:
        assert changed[k].win_probability == whole[k].win_probability
        assert changed[k].stage_then == whole[k].stage_then


def test_rows_are_the_deals_open_at_each_cutoff(spark, sf_small):
    got = rows(deals.deal_win_backtest(spark, sf_small))
    history = {}
    for r in read_table(spark, sf_small, "deal_changes").orderBy("changed_at", "change_id").collect():
        history.setdefault(r.opportunity_id, []).append((r.changed_at, r.stage))
    want = {}
    for quarter in range(10):
        cutoff = dt.date(2024 + quarter // 4, 1 + quarter % 4 * 3, 1)
        for deal, changes in history.items():
            then = [s for at, s in changes if at.date() < cutoff]
            if then and then[-1] not in (deals.WON, deals.LOST):
                want[cutoff, deal] = then[-1], {deals.WON: True, deals.LOST: False}.get(changes[-1][1])
    assert {k: (r.stage_then, r.won) for k, r in got.items()} == want
    assert all(0 <= r.win_probability <= 1 for r in got.values())


def test_scores_tell_won_from_lost_deals(spark, sf_small):
    data_dir = os.path.join(os.path.dirname(sf_small), "sf0.1")
    quality = {r.cutoff: r for r in deals.ranking_quality(deals.deal_win_backtest(spark, data_dir)).collect()}
    assert len(quality) == 11
    assert quality[None].won + quality[None].lost > 300
    assert quality[None].auc > 0.7


def test_area_under_the_curve_equals_counting_pairs(spark):
    scored = [(0.1, False), (0.2, True), (0.2, False), (0.7, True), (0.6, False), (0.9, True), (0.5, None)]
    df = spark.createDataFrame([(CUTOFF, s, w) for s, w in scored], "cutoff date, win_probability double, won boolean")
    pairs = [(a > b) + (a == b) / 2 for a, x in scored if x for b, y in scored if y is False]
    assert [r.auc for r in deals.ranking_quality(df).collect()] == pytest.approx([sum(pairs) / len(pairs)] * 2)

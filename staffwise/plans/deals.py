"""Deal schedule: pipeline by month, region and partner, and a win model.

Each opportunity has one row per scheduled month with an amount and a win
probability (0 to 100). Weighted amounts are ``amount * probability / 100``
over rows where both are present.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.functions import month_start
from staffwise.plans.common import as_date
from staffwise.session import stored
from staffwise.sources.tables import read_table

log = logging.getLogger(__name__)

WON, LOST = "Closed Won", "Closed Lost"


def weighted(amount: str = "schedule_amount", probability: str = "probability") -> Column:
    """Probability-weighted amount; NULL when either input is NULL."""
    return F.col(amount).cast("double") * F.col(probability) / 100.0


def deals_by_month(deals: DataFrame) -> DataFrame:
    """Scheduled and weighted amounts and opportunities per region and month."""
    return deals.groupBy("region", month_start("schedule_month").alias("month")).agg(
        F.coalesce(F.sum("schedule_amount"), F.lit(0).cast("decimal(24,2)")).alias("scheduled_amount"),
        F.coalesce(F.sum(weighted()), F.lit(0.0)).alias("weighted_amount"),
        F.count_distinct("opportunity_id").alias("opportunities"),
    )


def weighted_deals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: deal pipeline per region and month."""
    return deals_by_month(read_table(spark, data_dir, "deal_schedule"))


def by_partner(deals: DataFrame) -> DataFrame:
    """Open weighted pipeline and won and lost amounts per primary partner."""
    stage = F.col("stage")
    is_open = ~stage.isin(WON, LOST)
    zero = F.lit(0).cast("decimal(24,2)")
    return deals.groupBy("primary_partner").agg(
        F.coalesce(F.sum(F.when(is_open, weighted())), F.lit(0.0)).alias("open_weighted"),
        F.coalesce(F.sum(F.when(stage == WON, F.col("schedule_amount"))), zero).alias("won_amount"),
        F.coalesce(F.sum(F.when(stage == LOST, F.col("schedule_amount"))), zero).alias("lost_amount"),
        F.count_distinct(F.when(is_open, F.col("opportunity_id"))).alias("open_deals"),
        F.count_distinct(F.when(stage == WON, F.col("opportunity_id"))).alias("won_deals"),
        F.count_distinct(F.when(stage == LOST, F.col("opportunity_id"))).alias("lost_deals"),
    )


def deals_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: pipeline and outcomes per primary partner."""
    return by_partner(read_table(spark, data_dir, "deal_schedule"))


def _months_between(a: Column, b: Column) -> Column:
    """Whole months from a's month to b's month."""
    return (F.year(b) * 12 + F.month(b)) - (F.year(a) * 12 + F.month(a))


def monthly_spread(deals: DataFrame) -> DataFrame:
    """Per opportunity: schedule rows and months against the engagement's months."""
    out = deals.groupBy("opportunity_id").agg(
        F.count(F.lit(1)).alias("schedule_rows"),
        F.coalesce(F.sum("schedule_amount"), F.lit(0).cast("decimal(24,2)")).alias("total_amount"),
        month_start(F.min("schedule_month")).alias("first_month"),
        month_start(F.max("schedule_month")).alias("last_month"),
        F.min_by(F.struct("engagement_start_date", "engagement_end_date"), "schedule_id").alias("_eng"),
        F.count_distinct(month_start("schedule_month")).alias("_months"),
    )
    months = (_months_between(F.col("_eng.engagement_start_date"), F.col("_eng.engagement_end_date")) + 1).cast("int")
    return out.select(
        "opportunity_id", "schedule_rows", "total_amount", "first_month", "last_month",
        months.alias("engagement_months"), (months - F.col("_months")).cast("int").alias("gap_months"),
    )


def deal_schedule_monthly_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: scheduled months of each opportunity against its engagement."""
    return monthly_spread(read_table(spark, data_dir, "deal_schedule"))


def opportunity_features(deals: DataFrame) -> DataFrame:
    """One row per opportunity with model inputs and, when closed, its label.

    Stage and probability are outcomes or judgements of the outcome, so they
    are not inputs; only the stage decides the label.
    """
    region_counts = (
        deals.where(F.col("region").isNotNull())
        .groupBy("opportunity_id", "region")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("opportunity_id")
        .agg(F.max_by("region", F.struct("_n", "region")).alias("region"))
    )
    per_opp = deals.groupBy("opportunity_id").agg(
        F.coalesce(F.sum("schedule_amount").cast("double"), F.lit(0.0)).alias("amount"),
        F.count(F.lit(1)).alias("schedule_months"),
        F.min("account_name").alias("account_name"),
        F.min("primary_partner").alias("primary_partner"),
        F.min("engagement_start_date").alias("engagement_start_date"),
        F.max("engagement_end_date").alias("engagement_end_date"),
        F.max(F.when(F.col("stage") == WON, 1).when(F.col("stage") == LOST, 0)).alias("label"),
        F.max(F.col("stage").isin(WON, LOST).cast("int")).alias("_closed"),
    )
    out = per_opp.join(region_counts, "opportunity_id", "left")
    amount = F.col("amount")
    return out.select(
        "opportunity_id",
        F.col("label").cast("double").alias("label"),
        (F.col("_closed") == 1).alias("closed"),
        (F.signum(amount) * F.log1p(F.abs(amount))).alias("log_amount"),
        F.col("schedule_months").cast("double").alias("schedule_months"),
        (_months_between(F.col("engagement_start_date"), F.col("engagement_end_date")) + 1)
        .cast("double")
        .alias("engagement_months"),
        F.month("engagement_start_date").cast("double").alias("start_month"),
        F.coalesce("region", F.lit("?")).alias("region"),
        F.coalesce("primary_partner", F.lit("?")).alias("primary_partner"),
        F.coalesce("account_name", F.lit("?")).alias("account_name"),
    )


@dataclass
class WinModel:
    model: object
    held_out_auc: float | None
    path: str | None


def fit_win_model(deals: DataFrame, seed: int = 42, save_to: str | None = None) -> tuple[WinModel, DataFrame]:
    """Train a logistic win model on closed opportunities.

    Inputs are the amount (signed log), the number of schedule rows, the
    engagement's length and start month, and the region (one-hot). Partner
    and account are left out: partners are nearly unique per opportunity and
    accounts too sparse to generalise, so they only add noise. A fifth of the
    closed opportunities (chosen by ``seed``) is held out and the area under
    the ROC curve on it is reported. Returns the model and the feature table
    of all opportunities.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    # Training, evaluation and scoring each read the features: write them once
    # to the shared folder instead of holding them in executor memory.
    feats = stored(opportunity_features(deals), "win_features")
    closed = feats.where("closed")
    train, test = closed.randomSplit([0.8, 0.2], seed=seed)
    stages = [
        StringIndexer(inputCol="region", outputCol="_region_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="_region_idx", outputCol="_region_vec", handleInvalid="keep"),
        VectorAssembler(
            inputCols=["log_amount", "schedule_months", "engagement_months", "start_month", "_region_vec"],
            outputCol="features",
            handleInvalid="keep",
        ),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(train)
    auc = None
    scored = model.transform(test)
    if not scored.isEmpty():
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    log.info("win model held-out AUC: %s", auc)
    if save_to:
        model.write().overwrite().save(save_to)
    return WinModel(model, auc, save_to), feats


def score_open(model, feats: DataFrame) -> DataFrame:
    """Win probability in [0, 1] for every opportunity that is still open."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(feats.where(~F.col("closed")))
    return scored.select("opportunity_id", vector_to_array("probability")[1].alias("win_probability"))


def deal_win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: train on closed deals, save the model, score the open ones."""
    from staffwise.session import new_state_dir

    fitted, feats = fit_win_model(read_table(spark, data_dir, "deal_schedule"), save_to=new_state_dir(spark, "win_model"))
    return score_open(fitted.model, feats)


def forecast_accuracy(changes: DataFrame, first: dt.date | str = "2023-01-01", last: dt.date | str = "2026-06-01") -> DataFrame:
    """Per month and stage: the deals open on its first day against what became of them.

    A change is a deal's state on every first day after it, up to the next
    change, so each change is copied into the months it covers and no deal is
    compared with all months.
    """
    order = Window.partitionBy("opportunity_id").orderBy("changed_at", "change_id")
    until = F.lead("changed_at").over(order)
    outcome = changes.groupBy("opportunity_id").agg(
        F.max_by(F.struct("stage", "amount"), F.struct("changed_at", "change_id")).alias("final"))
    months = F.sequence(as_date(first), as_date(last), F.expr("INTERVAL 1 MONTH"))
    at = changes.schema["changed_at"].dataType
    covered = F.filter(months, lambda m: (m.cast(at) > F.col("changed_at")) & (F.col("until").isNull() | (m.cast(at) <= F.col("until"))))
    states = changes.withColumn("until", until).withColumn("month", F.explode(covered)).where(~F.col("stage").isin(WON, LOST))
    won, lost = F.col("final.stage") == WON, F.col("final.stage") == LOST
    weighted_value = F.col("amount").cast("double") * F.col("probability") / 100.0
    return states.join(outcome, "opportunity_id").groupBy("month", "stage").agg(
        F.count(F.lit(1)).alias("open_deals"),
        F.coalesce(F.sum(weighted_value), F.lit(0.0)).alias("weighted_amount"),
        F.count_if(won).alias("won_deals"),
        F.count_if(lost).alias("lost_deals"),
        F.coalesce(F.sum(F.when(won, F.col("final.amount"))), F.lit(0)).cast("decimal(24,2)").alias("won_amount"),
    )


def deal_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: how the weighted pipeline of past months turned out."""
    return forecast_accuracy(read_table(spark, data_dir, "deal_changes"))


#: Deals that a feature value must have seen before its own win rate outweighs the general one.
PRIOR_DEALS = 8.0


def states_at(changes: DataFrame, days: Column) -> DataFrame:
    """Every deal's state at the start of each of ``days`` (an array of dates), as ``day``.

    The state is the latest change before that day. A change sent again under another
    id counts once. Each change is copied to the days on which it was the latest, so no
    deal is compared with all days, and nothing later than a day shapes its row.
    """
    once = changes.groupBy("opportunity_id", "changed_at", "stage", "probability", "amount").agg(F.max("change_id").alias("change_id"))
    order = Window.partitionBy("opportunity_id").orderBy("changed_at", "change_id")
    at = changes.schema["changed_at"].dataType
    rows = once.withColumn("until", F.lead("changed_at").over(order)).withColumn("steps", F.row_number().over(order))
    covered = F.filter(days, lambda d: (d.cast(at) > F.col("changed_at")) & (F.col("until").isNull() | (d.cast(at) <= F.col("until"))))
    return rows.withColumn("day", F.explode(covered)).drop("until", "change_id")


def _evidence(states: DataFrame) -> DataFrame:
    """Each state's features as rows (feature, value); the first is the stated probability."""
    value = {
        "probability": F.coalesce(F.round(F.col("probability") / 10).cast("int").cast("string"), F.lit("?")),
        "stage": F.col("stage"), "region": F.coalesce("region", F.lit("?")),
        "steps": F.least("steps", F.lit(8)).cast("string"),
    }
    features = F.array(*[F.struct(F.lit(k).alias("feature"), v.alias("value")) for k, v in value.items()])
    return states.select("*", F.explode(features).alias("_f")).select("*", "_f.feature", "_f.value").drop("_f")


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def win_backtest(changes: DataFrame, deals: DataFrame, first: dt.date | str = "2024-01-01", last: dt.date | str = "2026-04-01",
                 history_from: dt.date | str = "2022-01-01") -> DataFrame:
    """Score the deals open at each quarter's start with what was known then.

    For each cutoff the model learns from earlier quarters: how deals that were open
    then, and had closed by the cutoff, turned out per stated probability, stage, region
    and number of steps taken. The evidence adds up as log-odds, each rate drawn towards
    the general one while few deals support it. Where little has closed yet, the stated
    probability speaks for itself. ``won`` is what became of the deal later.
    """
    regions = deals.where(F.col("region").isNotNull()).groupBy("opportunity_id").agg(F.min("region").alias("region"))
    quarters = F.sequence(as_date(history_from), as_date(last), F.expr("INTERVAL 3 MONTH"))
    states = states_at(changes, quarters).join(regions, "opportunity_id", "left")
    closed = F.col("stage").isin(WON, LOST)
    still_open = states.where(~closed)
    known = states.where(closed & (F.col("day") >= as_date(first))).select(
        "opportunity_id", F.col("day").alias("cutoff"), (F.col("stage") == WON).cast("double").alias("won"))
    lessons = _evidence(still_open).join(known, "opportunity_id").where(F.col("day") < F.col("cutoff"))
    rates = lessons.groupBy("cutoff", "feature", "value").agg(F.sum("won").alias("wins"), F.count(F.lit(1)).alias("seen"))
    general = rates.where(F.col("feature") == "stage").groupBy("cutoff").agg(
        ((F.sum("wins") + PRIOR_DEALS / 2) / (F.sum("seen") + PRIOR_DEALS)).alias("general"))
    asked = _evidence(still_open.where(F.col("day") >= as_date(first))).withColumnRenamed("day", "cutoff")
    asked = asked.join(rates, ["cutoff", "feature", "value"], "left").join(general, "cutoff", "left")
    general_rate = F.coalesce("general", F.lit(0.5))
    stated = F.least(F.greatest(F.col("probability") / 100, F.lit(0.02)), F.lit(0.98))
    prior = F.when(F.col("feature") == "probability", F.coalesce(stated, general_rate)).otherwise(general_rate)
    rate = (F.coalesce("wins", F.lit(0.0)) + PRIOR_DEALS * prior) / (F.coalesce("seen", F.lit(0)) + PRIOR_DEALS)
    odds = F.sum(_log_odds(rate) - _log_odds(general_rate)) + F.first(_log_odds(general_rate))
    scores = asked.groupBy("cutoff", "opportunity_id").agg(F.first("stage").alias("stage_then"), F.round(1 / (1 + F.exp(-odds)), 10).alias("win_probability"))
    final = changes.groupBy("opportunity_id").agg(F.max_by("stage", F.struct("changed_at", "change_id")).alias("final"))
    won = F.when(F.col("final") == WON, True).when(F.col("final") == LOST, False)
    return scores.join(final, "opportunity_id").select("cutoff", "opportunity_id", "stage_then", "win_probability", won.alias("won"))


def ranking_quality(scores: DataFrame) -> DataFrame:
    """Area under the ROC curve per cutoff, over deals whose outcome is known, and over all (NULL cutoff).

    Scores are compared to four decimals, so one row per distinct score is enough.
    """
    per_cutoff = scores.where(F.col("won").isNotNull()).groupBy("cutoff", F.round("win_probability", 4).alias("score")).agg(
        F.count_if("won").alias("won"), F.count_if(~F.col("won")).alias("lost"))
    overall = per_cutoff.groupBy("score").agg(F.sum("won").alias("won"), F.sum("lost").alias("lost"))
    rows = per_cutoff.unionByName(overall.withColumn("cutoff", F.lit(None).cast("date")))
    below = Window.partitionBy("cutoff").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("lost_below", F.coalesce(F.sum("lost").over(below), F.lit(0)))
    pairs = F.sum("won") * F.sum("lost")
    return rows.groupBy("cutoff").agg(
        F.sum("won").alias("won"), F.sum("lost").alias("lost"),
        F.when(pairs > 0, F.sum(F.col("won") * (F.col("lost_below") + F.col("lost") / 2)) / pairs).alias("auc"))


def deal_win_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: how well past quarters' open deals could have been told apart; logs the quality per cutoff."""
    scores = stored(win_backtest(read_table(spark, data_dir, "deal_changes"), read_table(spark, data_dir, "deal_schedule")), "deal_win_backtest")
    for r in ranking_quality(scores).orderBy("cutoff").collect():
        log.info("deals open on %s: %d won, %d lost, area under the curve %s", r.cutoff or "any cutoff", r.won, r.lost, r.auc)
    return scores


# The same results in DuckDB SQL, for tests.

WEIGHTED_DEALS_BY_MONTH_SQL = """
SELECT region, CAST(date_trunc('month', schedule_month) AS DATE) AS month,
  coalesce(sum(schedule_amount), 0) AS scheduled_amount,
  coalesce(sum(CAST(schedule_amount AS DOUBLE) * probability / 100.0), 0) AS weighted_amount,
  count(DISTINCT opportunity_id) AS opportunities
FROM deal_schedule GROUP BY 1, 2
"""

DEALS_BY_PARTNER_SQL = """
SELECT primary_partner,
  coalesce(sum(CAST(schedule_amount AS DOUBLE) * probability / 100.0)
    FILTER (WHERE stage NOT IN ('Closed Won', 'Closed Lost')), 0) AS open_weighted,
  coalesce(sum(schedule_amount) FILTER (WHERE stage = 'Closed Won'), 0) AS won_amount,
  coalesce(sum(schedule_amount) FILTER (WHERE stage = 'Closed Lost'), 0) AS lost_amount,
  count(DISTINCT opportunity_id) FILTER (WHERE stage NOT IN ('Closed Won', 'Closed Lost')) AS open_deals,
  count(DISTINCT opportunity_id) FILTER (WHERE stage = 'Closed Won') AS won_deals,
  count(DISTINCT opportunity_id) FILTER (WHERE stage = 'Closed Lost') AS lost_deals
FROM deal_schedule GROUP BY 1
"""

DEAL_SCHEDULE_MONTHLY_SPREAD_SQL = """
WITH f AS (SELECT opportunity_id, engagement_start_date AS s, engagement_end_date AS e,
             row_number() OVER (PARTITION BY opportunity_id ORDER BY schedule_id) AS r FROM deal_schedule),
g AS (SELECT opportunity_id, count(*) AS schedule_rows, coalesce(sum(schedule_amount), 0) AS total_amount,
        CAST(date_trunc('month', min(schedule_month)) AS DATE) AS first_month,
        CAST(date_trunc('month', max(schedule_month)) AS DATE) AS last_month,
        count(DISTINCT date_trunc('month', schedule_month)) AS n
      FROM deal_schedule GROUP BY 1)
SELECT g.opportunity_id, schedule_rows, total_amount, first_month, last_month,
  CAST((year(e) * 12 + month(e)) - (year(s) * 12 + month(s)) + 1 AS INTEGER) AS engagement_months,
  CAST((year(e) * 12 + month(e)) - (year(s) * 12 + month(s)) + 1 - n AS INTEGER) AS gap_months
FROM g JOIN f ON f.opportunity_id = g.opportunity_id AND f.r = 1
"""

DEAL_FORECAST_ACCURACY_SQL = """
WITH c AS (SELECT *, lead(changed_at) OVER (PARTITION BY opportunity_id ORDER BY changed_at, change_id) AS until,
             last_value(stage) OVER w AS final_stage, last_value(amount) OVER w AS final_amount
           FROM deal_changes
           WINDOW w AS (PARTITION BY opportunity_id ORDER BY changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
m AS (SELECT CAST(g AS DATE) AS month FROM generate_series(DATE '2023-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) t(g))
SELECT month, stage, count(*) AS open_deals, coalesce(sum(CAST(amount AS DOUBLE) * probability / 100.0), 0) AS weighted_amount,
  count(*) FILTER (WHERE final_stage = 'Closed Won') AS won_deals, count(*) FILTER (WHERE final_stage = 'Closed Lost') AS lost_deals,
  coalesce(sum(final_amount) FILTER (WHERE final_stage = 'Closed Won'), 0) AS won_amount
FROM m JOIN c ON c.changed_at < m.month AND (c.until IS NULL OR c.until >= m.month)
WHERE stage NOT IN ('Closed Won', 'Closed Lost') GROUP BY 1, 2
"""

"""Step four (the dashboard table) and step five (per-ticker models).

Order: daily rollup -> train -> predict -> rank.  Training needs only the
rollup, so a run can fit on the rollup and predict with those models, or
predict with models written by an earlier run (:func:`cycle`).

Predictions on training days are in-sample, and the panel's back-fill lets
later values reach earlier days, so basket returns are not out-of-sample.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.derived import Derived
from tickerflow.functions import columns as C
from tickerflow.operators import models, ranking, transforms
from tickerflow.operators.common import with_kind
from tickerflow.plans import score_panel
from tickerflow.session import stored
from tickerflow.sources import io

DAILY_FEATURES = ("ai_score", "sentiment_score", "health_score")
DAILY_COEFS = {"ai_score": "coef_ai", "sentiment_score": "coef_sentiment", "health_score": "coef_health"}


def daily_rollup(panel: DataFrame) -> DataFrame:
    """Per (ticker, UTC date, sector): mean scores and returns of the panel rows."""
    return panel.groupBy("ticker", F.col("date_utc").alias("date"), "stock_category").agg(
        F.avg("composite_score").alias("score"), F.avg("ai_score").alias("ai_score"),
        F.avg("sentiment_score").alias("sentiment_score"), F.avg("health_score").alias("health_score"),
        F.avg("day_return_pct").alias("day_return_pct"), F.avg("next_day_return_pct").alias("next_day_return_pct"))


def align(rollup: DataFrame, bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Rollup and cleaned bars side by side; days with either survive."""
    prices = bars.select("ticker", F.col("trade_date").alias("date"), "close", "ret", "next_ret")
    out = rollup.drop("stock_category").join(prices, ["ticker", "date"], "full")
    return transforms.lookup_sector(out, tickers)


def fit_daily_models(daily: DataFrame) -> DataFrame:
    """Per-ticker least squares of next-day return on the three daily scores."""
    rows = daily.select("ticker", F.col("next_ret").alias("y"), *DAILY_FEATURES)
    train = models.training_rows(rows, DAILY_FEATURES, "y")
    fitted = models.fit_ols(train, DAILY_FEATURES, "y")
    return fitted.select("ticker", "intercept", *[F.col(f"b{i}").alias(DAILY_COEFS[f])
                                                  for i, f in enumerate(DAILY_FEATURES)], "data_points")


def predict_daily(daily: DataFrame, fitted: DataFrame | None) -> DataFrame:
    w = Window.partitionBy("ticker").orderBy("date")
    if fitted is None:
        out = daily.withColumn("predicted", F.lit(None).cast("double"))
    else:
        raw = F.col("intercept")
        for f in DAILY_FEATURES:
            raw = raw + F.col(DAILY_COEFS[f]) * F.col(f)
        out = (daily.join(fitted.drop("data_points"), "ticker", "left")
               .withColumn("predicted", C.clip(raw, models.PREDICTION_CLIP))
               .drop("intercept", *DAILY_COEFS.values()))
    return out.withColumn("predicted_yesterday", F.coalesce(F.lag("predicted").over(w), F.lit(0.0)))


def build(daily: DataFrame, tickers: DataFrame, fitted: DataFrame | None,
          start: dt.date = ranking.RUNNING_SUM_START) -> DataFrame:
    base = predict_daily(daily, fitted)
    aligned = base.select("ticker", "date", "score", "close", "ret", "next_ret")
    rolling = ranking.rolling_rank_composite(aligned)
    trailing = ranking.trailing_weeks_rank(aligned)
    out = (base.join(rolling, ["ticker", "date"], "left")
           .join(trailing.drop("week_index", "week_label"), ["ticker", "date"], "left")
           .withColumn("week_index", C.week_index(F.col("date")))
           .withColumn("week_label", C.week_label(F.col("date")))
           .withColumn("predicted_yesterday_rank", ranking.cross_rank(F.col("predicted_yesterday"))))
    # Daily top-10 basket by yesterday's prediction rank, stocks only.
    stocks = with_kind(out, tickers).where(F.col("kind") == "stock")
    bw = Window.partitionBy("date").orderBy(F.col("predicted_yesterday_rank").asc_nulls_last(), F.col("ticker"))
    members = stocks.withColumn("_rn", F.row_number().over(bw)).where(F.col("_rn") <= ranking.BASKET_SIZE)
    per_date = members.groupBy("date").agg(
        F.avg(F.coalesce("ret", F.lit(0.0))).alias("top10_today"),
        F.avg(F.coalesce("next_ret", F.lit(0.0))).alias("top10_tomorrow"),
        F.avg(F.coalesce("predicted", F.lit(0.0))).alias("top10_predicted"))
    universe = ranking.universe_mean(stocks)
    per_date = per_date.join(universe, "date", "full")
    flag = F.col("date") >= F.lit(start)
    per_date = per_date.select(
        "date", "top10_today", "top10_tomorrow", "top10_predicted", "all_tickers_daily_avg",
        *[ranking.running_from(F.col(c), "date", flag).alias(f"{c}_cumulative")
          for c in ("top10_today", "top10_tomorrow", "top10_predicted", "all_tickers_daily_avg")])
    weekly = ranking.weekly_top10_baskets(trailing, aligned, tickers).select(
        "week_index", "ticker", F.col("weekly_return").alias("weekly_ticker_movement"),
        F.col("basket_mean").alias("weekly_avg_movement"), F.col("basket_cumulative").alias("weekly_cumulative"))
    return (out.join(per_date, "date", "left").join(weekly, ["week_index", "ticker"], "left")
            .select("ticker", "date", "stock_category", "week_index", "week_label", "score", "ai_score",
                    "sentiment_score", "health_score", "day_return_pct", "next_day_return_pct", "close", "ret", "next_ret",
                    "predicted", "predicted_yesterday",
                    "trailing_score", "score_7", "score_change", "trailing_rank", "rank_change", "rank_7",
                    "composite_rank", "predicted_yesterday_rank", "weekly_ticker_movement", "weekly_avg_movement",
                    "weekly_cumulative", "top10_today", "top10_tomorrow", "top10_predicted",
                    "top10_today_cumulative", "top10_tomorrow_cumulative", "top10_predicted_cumulative",
                    "all_tickers_daily_avg", "all_tickers_daily_avg_cumulative"))


def daily_table(spark: SparkSession, d: Derived, folder: str) -> DataFrame:
    panel = score_panel.run(spark, d, folder)
    return align(daily_rollup(panel), d.bars, d.t.tickers)


def run(spark: SparkSession, d: Derived, folder: str) -> DataFrame:
    """Rollup, fit on the rollup, predict, rank; overwrite the dashboard table, in order of date and ticker."""
    daily = stored(daily_table(spark, d, folder), "daily")
    fitted = stored(fit_daily_models(daily), "daily_models")
    path = os.path.join(folder, "daily_rankings")
    io.write_overwrite(build(daily, d.t.tickers, fitted).orderBy("date", "ticker"), path)
    return spark.read.parquet(path)


def cycle(spark: SparkSession, d: Derived, folder: str, cycles: int = 2) -> DataFrame:
    """Alternate ranking and training; each run predicts with the models the previous run wrote."""
    daily_path = os.path.join(folder, "daily")
    io.write_overwrite(daily_table(spark, d, folder), daily_path)
    daily = spark.read.parquet(daily_path)
    previous_models = None
    rankings_path = None
    for i in range(cycles):
        fitted = spark.read.parquet(previous_models) if previous_models else None
        rankings_path = os.path.join(folder, f"daily_rankings_{i}")
        io.write_overwrite(build(daily, d.t.tickers, fitted), rankings_path)
        ranked = spark.read.parquet(rankings_path)
        models_path = os.path.join(folder, f"models_{i}")
        io.write_overwrite(fit_daily_models(ranked.select("ticker", "date", "next_ret", *DAILY_FEATURES)),
                           models_path)
        previous_models = models_path
    return spark.read.parquet(rankings_path)


@dataclasses.dataclass
class TrainingRun:
    models: DataFrame
    metrics: DataFrame
    outliers: DataFrame
    n_fitted: int
    n_skipped: int
    mean_r2: float | None


def train_and_store(spark: SparkSession, train: DataFrame, folder: str) -> TrainingRun:
    """Fit per-ticker models, write models and metrics, count outliers, report the run."""
    train = stored(train, "training")
    models_path, metrics_path = os.path.join(folder, "models"), os.path.join(folder, "model_metrics")
    fitted = models.train_models(train).withColumn("last_updated", F.current_timestamp())
    io.write_overwrite(fitted, models_path)
    saved = spark.read.parquet(models_path)
    io.write_overwrite(models.model_metrics(train).withColumn("last_updated", F.current_timestamp()), metrics_path)
    metrics = spark.read.parquet(metrics_path)
    outliers_path = os.path.join(folder, "feature_outliers")
    io.write_overwrite(models.feature_outliers(train), outliers_path)
    outliers = spark.read.parquet(outliers_path)
    summary = models.run_summary(models.group_sizes(train), metrics).first()
    logging.getLogger("tickerflow.models").info(
        "training run: %s tickers fitted, %s skipped, mean R2 %s", summary["n_fitted"], summary["n_skipped"],
        summary["mean_r2"])
    return TrainingRun(saved.drop("last_updated"), metrics, outliers, summary["n_fitted"], summary["n_skipped"],
                       summary["mean_r2"])


INTRADAY_FEATURES = ("impact", "rating_score", "analyst_score", "article_sentiment")


def intraday_rows(d: Derived) -> DataFrame:
    """Per merged article: the 60-minute forward return and four features."""
    keys = ["ticker", "publish_date", "title"]
    rows = (d.context.select(*keys, "rating_score", "analyst_score")
            .join(d.sentiment.select(*keys, "article_sentiment"), keys, "left")
            .join(d.forward.select(*keys, F.col("fwd_60").alias("y")), keys, "left")
            .join(d.impacts.select("ticker", "title", "impact"), ["ticker", "title"], "left")
            .withColumn("impact", F.coalesce(F.col("impact"), F.lit(0)).cast("double"))
            .withColumn("rating_score", F.col("rating_score").cast("double")))
    return models.training_rows(rows, INTRADAY_FEATURES, "y", bound=None)


def intraday_inference(d: Derived) -> DataFrame:
    return models.ols_inference(intraday_rows(d), INTRADAY_FEATURES, "y", min_rows=models.MIN_ROWS)

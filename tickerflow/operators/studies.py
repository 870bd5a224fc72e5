"""Studies over the daily tables: what scores, sentiment and publishers say about later prices.

All of them read finished tables (the daily rankings, the article facts, the
aligned daily scores), so they can be rerun without touching the steps that
made those. Only the two that need an algorithm per stock hand a stock's rows
to pandas; such a group has one row per trading day, whatever the news volume.
"""

from __future__ import annotations

import datetime as dt
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions import columns as C
from tickerflow.functions.stats import min_norm_solve
from tickerflow.operators import models, news, prices, ranking
from tickerflow.operators import transforms as T
from tickerflow.operators.common import with_kind

SCORES = ("ai_score", "sentiment_score", "health_score")
NO_MOVE = 1e-9


def _stocks(rows: DataFrame, tickers: DataFrame) -> DataFrame:
    return with_kind(rows, tickers).where(F.col("kind") == "stock").drop("kind")


# --- sectors -------------------------------------------------------------------------

def sector_comparison(ranked: DataFrame, tickers: DataFrame, start: dt.date = ranking.RUNNING_SUM_START) -> DataFrame:
    """Sectors side by side per date: mean score and its rank, mean return, best stock, return to date from ``start``."""
    best_first = F.when(F.col("score").isNotNull(), F.struct((-C.round9(F.col("score"))).alias("s"), "ticker"))
    daily = (_stocks(ranked, tickers).groupBy("date", F.col("stock_category").alias("sector"))
             .agg(F.count(F.lit(1)).alias("n_stocks"), F.avg("score").alias("mean_score"),
                  F.avg("ret").alias("mean_ret"), F.min(best_first).getField("ticker").alias("leader")))
    counted = F.when(F.col("date") >= F.lit(start), F.coalesce("mean_ret", F.lit(0.0))).otherwise(F.lit(0.0))
    return daily.select("date", "sector", "n_stocks", "mean_score", "mean_ret",
                        ranking.cross_rank(F.col("mean_score")).alias("score_rank"), "leader",
                        F.sum(counted).over(Window.partitionBy("sector").orderBy("date")).alias("cum_ret"))


# --- attention -----------------------------------------------------------------------

WEEKS_BEFORE = 4


def sunday_of(day: Column) -> Column:
    return F.date_sub(day, F.dayofweek(day) - 1)


def weekly_attention(articles: DataFrame, bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per ticker and week (Sunday to Saturday), how unusual its news coverage was, beside volume and return.

    Every ticker has a row for each week from the first to the last with any
    article. ``share`` is its part of the week's articles, ``attention`` its
    articles against its mean over the four weeks before, ``volume_ratio`` the
    week's mean volume against the mean over all its bars, which also stands in
    for a missing volume. A division by 0 or NULL gives NULL.
    """
    keys = ["ticker", "week_start"]
    counts = (articles.where("title IS NOT NULL").groupBy("ticker", sunday_of(F.to_date("publish_date")).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("n_articles")))
    first, last = articles.where("title IS NOT NULL").agg(
        *[sunday_of(F.to_date(f("publish_date"))) for f in (F.min, F.max)]).first()
    weeks = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 7 DAYS"))
    rows = tickers.where("ticker IS NOT NULL").select("ticker").distinct().withColumn("week_start", F.explode(weeks))
    traded = T.ticker_daily_mean(bars, "volume", "usual", ["ticker"]).groupBy(
        "ticker", sunday_of(F.col("trade_date")).alias("week_start")).agg(
        F.try_divide(F.avg(F.coalesce("volume", "usual")), F.max("usual")).alias("volume_ratio"),
        F.sum("ret").alias("week_return"))
    rows = T.attach_group_results(T.attach_group_results(rows, counts, keys, {"n_articles": 0}), traded, keys)
    in_order = Window.partitionBy("ticker").orderBy("week_start")
    before = F.when(F.row_number().over(in_order) > WEEKS_BEFORE,
                    F.avg("n_articles").over(in_order.rowsBetween(-WEEKS_BEFORE, -1)))
    n = F.col("n_articles")
    return rows.select(*keys, "n_articles", F.try_divide(n, F.sum(n).over(Window.partitionBy("week_start"))).alias("share"),
                       F.try_divide(n, before).alias("attention"), "volume_ratio", "week_return")


WEEKLY_ATTENTION_SQL = f"""
WITH articles AS (
  SELECT ticker, CAST(publish_date AS DATE) - CAST(dayofweek(publish_date) AS INTEGER) AS week_start
  FROM ({news.MERGE_FEEDS_SQL}) WHERE title IS NOT NULL),
weeks AS (SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS)) AS DATE) AS week_start
          FROM articles),
counts AS (
  SELECT t.ticker, w.week_start, (SELECT count(*) FROM articles a WHERE a.ticker = t.ticker AND a.week_start = w.week_start)
         AS n_articles
  FROM (SELECT DISTINCT ticker FROM tickers WHERE ticker IS NOT NULL) t, weeks w),
bars AS (
  SELECT *, avg(volume) OVER (PARTITION BY ticker) AS usual, trade_date - CAST(dayofweek(trade_date) AS INTEGER) AS week_start
  FROM ({prices.BAR_RETURNS_SQL})),
traded AS (SELECT ticker, week_start, avg(coalesce(volume, usual)) / nullif(max(usual), 0) AS volume_ratio,
                  sum(ret) AS week_return FROM bars GROUP BY ALL)
SELECT ticker, week_start, n_articles, n_articles / nullif(sum(n_articles) OVER (PARTITION BY week_start), 0) AS share,
       CASE WHEN row_number() OVER w > 4 THEN n_articles / nullif(
         avg(n_articles) OVER (PARTITION BY ticker ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), 0) END
       AS attention, volume_ratio, week_return
FROM counts LEFT JOIN traded USING (ticker, week_start)
WINDOW w AS (PARTITION BY ticker ORDER BY week_start)"""


# --- publishers ----------------------------------------------------------------------

def _plain_name(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def publisher_track_record(facts: DataFrame, publishers: DataFrame) -> DataFrame:
    """Per publisher, how often an article's sentiment had the sign of the next hour's price move.

    Names are compared in lower case and without surrounding white space. An
    article makes a call if it has both a sentiment and a move.
    """
    sentiment, move = F.col("average_sentiment"), F.col("diff_60")
    call = (F.abs(sentiment) > NO_MOVE) & (F.abs(move) > NO_MOVE)
    hit = call & (F.signum(sentiment) == F.signum(move))
    found = (facts.withColumn("publisher", _plain_name(F.col("publisher"))).where(F.col("publisher") != "")
             .groupBy("publisher")
             .agg(F.count(F.lit(1)).alias("n_articles"), F.count_if(call).alias("n_calls"),
                  F.count_if(hit).alias("n_hits"), F.avg(F.when(call, F.signum(sentiment) * move)).alias("mean_move")))
    weights = (publishers.groupBy(_plain_name(F.col("publisher")).alias("publisher"))
               .agg(F.max("weight").cast("long").alias("weight")))
    return found.join(weights, "publisher", "left").select(
        "publisher", "weight", "n_articles", "n_calls", "n_hits",
        F.try_divide(F.col("n_hits"), F.col("n_calls")).alias("hit_rate"), "mean_move")


# --- sentiment and returns -----------------------------------------------------------

def correlation(x: np.ndarray, y: np.ndarray) -> float | None:
    """Pearson correlation; None for fewer than 3 pairs or when a side is constant to 9 decimals."""
    if len(x) < 3 or np.ptp(x.round(9)) == 0 or np.ptp(y.round(9)) == 0:
        return None
    return float(np.clip(np.corrcoef(x, y)[0, 1], -1, 1))


def permutation_p(x: np.ndarray, y: np.ndarray, orderings: int = 40_000, seed: int = 7) -> float:
    """Share of the orderings of ``y`` that correlate with ``x`` at least as strongly as the given one.

    Up to 7 values, all orderings are tried; beyond, seeded random ones, which
    put the share within 0.01 of the exact one but for one case in 10,000.
    """
    x, y = (x - x.mean()) / x.std(), (y - y.mean()) / y.std()
    least = abs(x @ y) / len(x) - 1e-9
    if len(y) <= 7:
        return float((np.abs(np.array(list(permutations(y))) @ x) / len(x) >= least).mean())
    rng, found, block = np.random.default_rng(seed), 1, 2000
    for _ in range(orderings // block):
        mixed = rng.permuted(np.tile(y, (block, 1)), axis=1)
        found += int((np.abs(mixed @ x) / len(x) >= least).sum())
    return found / (orderings + 1)


def sentiment_price_link(aligned: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per stock, correlation of the daily score with same-day and next-day return, and a test of the latter."""
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        later, same = rows.dropna(subset=["next_ret"]), rows.dropna(subset=["ret"])
        x, y = later["score"].to_numpy(), later["next_ret"].to_numpy()
        next_day = correlation(x, y)
        return pd.DataFrame({
            "ticker": rows["ticker"].iloc[:1], "n": len(later),
            "corr_same": correlation(same["score"].to_numpy(), same["ret"].to_numpy()), "corr_next": next_day,
            "p_value": None if next_day is None else permutation_p(x, y)})

    scored = _stocks(aligned, tickers).where("score IS NOT NULL").select("ticker", "date", "score", "ret", "next_ret")
    return (scored.groupBy("ticker")
            .applyInPandas(link, "ticker string, n bigint, corr_same double, corr_next double, p_value double")
            .where("n > 0"))


# --- mixes of the scores ---------------------------------------------------------------

def score_weight_sweep(ranked: DataFrame, tickers: DataFrame, parts: int = 10) -> DataFrame:
    """Mean next-day return of the daily top-10 basket for every mix of the three scores in steps of 1/``parts``.

    Scores are standardised per date over the stocks that have all three and a
    next-day return. ``mean_excess`` is the return above the mean of those stocks.
    """
    rows = _stocks(ranked, tickers).select("date", "ticker", "next_ret", *SCORES).dropna()
    day = Window.partitionBy("date")
    for s in SCORES:
        spread = F.max(C.round9(F.col(s))).over(day) - F.min(C.round9(F.col(s))).over(day)
        rows = rows.withColumn(f"z_{s}", F.when(
            spread > 0, F.try_divide(F.col(s) - F.avg(s).over(day), F.stddev_pop(s).over(day))).otherwise(F.lit(0.0)))
    rows = rows.withColumn("market", F.avg("next_ret").over(day))
    mixes = (rows.withColumn("w_ai", F.explode(F.sequence(F.lit(0), F.lit(parts))))
             .withColumn("w_sentiment", F.explode(F.sequence(F.lit(0), F.lit(parts) - F.col("w_ai"))))
             .withColumn("w_health", F.lit(parts) - F.col("w_ai") - F.col("w_sentiment")))
    weights = ["w_ai", "w_sentiment", "w_health"]
    mixed = sum((F.col(w) * F.col(f"z_{s}") for w, s in zip(weights, SCORES)), F.lit(0.0)) / parts
    best = Window.partitionBy("date", *weights).orderBy(C.round9(mixed).desc(), "ticker")
    baskets = (mixes.withColumn("place", F.row_number().over(best)).where(F.col("place") <= ranking.BASKET_SIZE)
               .groupBy("date", *weights).agg(F.avg("next_ret").alias("basket"), F.first("market").alias("market")))
    return (baskets.groupBy(*[F.col(w).cast("long").alias(w) for w in weights])
            .agg(F.count(F.lit(1)).alias("n_days"), F.avg("basket").alias("mean_return"),
                 F.avg(F.col("basket") - F.col("market")).alias("mean_excess")))


# --- out-of-sample test ------------------------------------------------------------------

def predict_forward(rows: pd.DataFrame) -> pd.DataFrame:
    """Each day's prediction for one stock, by least squares on the days whose next-day return was known by then."""
    rows = rows.sort_values("date").reset_index(drop=True)
    x, y = rows[list(SCORES)].to_numpy(float), rows["next_ret"].to_numpy(float)
    usable = ~np.isnan(x).any(axis=1) & (np.abs(y) <= models.LABEL_BOUND)
    counts, predicted = [], []
    for today in range(len(rows)):
        # The next bar of every earlier day is dated today at the latest.
        known = np.flatnonzero(usable[:today])
        counts.append(len(known))
        if len(known) < models.MIN_ROWS or np.isnan(x[today]).any():
            predicted.append(None)
            continue
        mean_x, mean_y = x[known].mean(axis=0), y[known].mean()
        away = x[known] - mean_x
        slopes = min_norm_solve(away.T @ away / len(known), away.T @ (y[known] - mean_y) / len(known))
        value = mean_y + slopes @ (x[today] - mean_x)
        predicted.append(float(np.clip(value, -models.PREDICTION_CLIP, models.PREDICTION_CLIP)))
    return pd.DataFrame({"ticker": rows["ticker"], "date": rows["date"], "n_train": counts,
                         "predicted": pd.Series(predicted, dtype=float), "actual": rows["next_ret"]})


def walk_forward_backtest(ranked: DataFrame, tickers: DataFrame) -> DataFrame:
    """The daily top-10 strategy, its models fitted only to returns known by each day, against the mean of all stocks."""
    bars = _stocks(ranked, tickers).where("close IS NOT NULL").select("ticker", "date", "next_ret", *SCORES)
    rows = bars.groupBy("ticker").applyInPandas(
        predict_forward, "ticker string, date date, n_train bigint, predicted double, actual double")
    best = Window.partitionBy("date").orderBy(C.round9(F.col("predicted")).desc_nulls_last(), "ticker")
    rows = rows.withColumn("is_member", F.col("predicted").isNotNull() & (F.row_number().over(best) <= ranking.BASKET_SIZE))
    days = rows.groupBy("date").agg(F.avg(F.when(F.col("is_member"), F.col("actual"))).alias("basket_return"),
                                    F.avg("actual").alias("market_return"))
    excess = F.coalesce(F.col("basket_return") - F.col("market_return"), F.lit(0.0))
    days = days.withColumn("cum_excess", F.sum(excess).over(Window.orderBy("date")))  # one row per date
    return rows.join(days, "date").select("ticker", "date", "n_train", "predicted", "actual", "is_member",
                                          "basket_return", "market_return", "cum_excess")

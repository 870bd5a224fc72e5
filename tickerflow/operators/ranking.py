"""Daily scores aligned with prices, cross-sectional ranks and top-10 baskets.

Ticker windows run over one row per ticker and day; date windows run over
one row per ticker on a date, so no window partition grows with news volume.
Running sums are taken over a table of one row per date (or week).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions import columns as C
from tickerflow.operators.common import in_universe, with_kind

BASKET_SIZE = 10
RUNNING_SUM_START = dt.date(2025, 1, 1)


def daily_news_score(news: DataFrame, tickers: DataFrame) -> DataFrame:
    """Mean landed sentiment per (ticker, UTC date); repeated rows count."""
    ts = C.parse_publish_time(F.col("publish_date"))
    rows = (in_universe(news, tickers)
            .where(F.col("overall_sentiment_score").isNotNull())
            .withColumn("_ts", ts).where(F.col("_ts").isNotNull())
            .withColumn("date", F.to_date(C.desk_to_utc(F.col("_ts")))))
    return rows.groupBy("ticker", "date").agg(F.avg("overall_sentiment_score").alias("score"))


def align_scores_prices(scores: DataFrame, bars: DataFrame) -> DataFrame:
    """Full outer join of daily scores and cleaned bars on (ticker, date)."""
    prices = bars.select("ticker", F.col("trade_date").alias("date"), "close", "ret", "next_ret")
    return scores.join(prices, ["ticker", "date"], "full").select(
        "ticker", "date", "score", "close", "ret", "next_ret")


def cross_rank(value: Column, partition: str = "date") -> Column:
    """Descending rank within the partition, ties sharing the lowest rank; NULL stays NULL."""
    v = C.round9(value)
    r = F.rank().over(Window.partitionBy(partition).orderBy(v.desc_nulls_last()))
    return F.when(v.isNotNull(), r).cast("long")


def rolling_rank_composite(aligned: DataFrame, n: int = 7) -> DataFrame:
    """7-row mean score, score change, their daily ranks and the composite rank."""
    w = Window.partitionBy("ticker").orderBy("date")
    filled = F.last("score", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    out = (aligned.select("ticker", "date", "score")
           .withColumn("score_7", F.avg("score").over(w.rowsBetween(-(n - 1), 0)))
           .withColumn("_f", filled))
    prev = F.lag("_f").over(w)
    out = out.withColumn("score_change", F.when(prev != 0, (F.col("_f") - prev) / prev * 100))
    out = (out.withColumn("rank_7", cross_rank(F.col("score_7")))
           .withColumn("rank_change", cross_rank(F.col("score_change"))))
    return out.select("ticker", "date", "score_7", "score_change", "rank_7", "rank_change",
                      ((F.col("rank_7") + F.col("rank_change")) / 2).alias("composite_rank"))


def running_from(value: Column, order: str, start_flag: Column) -> Column:
    """Running sum over rows flagged on/after the start; earlier rows show 0."""
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    contrib = F.when(start_flag, F.coalesce(value, F.lit(0.0))).otherwise(F.lit(0.0))
    return F.when(start_flag, F.sum(contrib).over(w)).otherwise(F.lit(0.0))


def universe_mean(stocks: DataFrame) -> DataFrame:
    """Equal-weight mean daily return of the given stock rows (NULL return counts 0)."""
    return stocks.groupBy("date").agg(F.avg(F.coalesce(F.col("ret"), F.lit(0.0))).alias("all_tickers_daily_avg"))


def top10_rolling_basket(ranks: DataFrame, aligned: DataFrame, tickers: DataFrame,
                         k: int = BASKET_SIZE, start: dt.date = RUNNING_SUM_START) -> DataFrame:
    """Per date, the k stocks best by rank_7 and their same- and next-day mean returns."""
    rows = with_kind(ranks.join(aligned.select("ticker", "date", "ret", "next_ret"), ["ticker", "date"]),
                     tickers).where(F.col("kind") == "stock")
    w = Window.partitionBy("date").orderBy(F.col("rank_7").asc_nulls_last(), F.col("ticker"))
    members = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    per_date = members.groupBy("date").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_rn", "ticker"))), lambda x: x["ticker"]).alias("members"),
        F.avg(F.coalesce(F.col("ret"), F.lit(0.0))).alias("basket_today"),
        F.avg(F.coalesce(F.col("next_ret"), F.lit(0.0))).alias("basket_tomorrow"))
    on_or_after = F.col("date") >= F.lit(start)
    return per_date.select(
        "date", "members", "basket_today", "basket_tomorrow",
        running_from(F.col("basket_today"), "date", on_or_after).alias("cum_today"),
        running_from(F.col("basket_tomorrow"), "date", on_or_after).alias("cum_tomorrow"))


def trailing_weeks_rank(aligned: DataFrame, weeks: int = 1) -> DataFrame:
    """Mean score over the previous ``weeks`` trading weeks, ranked per date."""
    out = (aligned.select("ticker", "date", "score")
           .withColumn("week_index", C.week_index(F.col("date")))
           .withColumn("week_label", C.week_label(F.col("date"))))
    w = Window.partitionBy("ticker").orderBy("week_index").rangeBetween(-weeks, -1)
    out = out.withColumn("trailing_score", F.avg("score").over(w))
    return out.select("ticker", "date", "week_index", "week_label", "trailing_score",
                      cross_rank(F.col("trailing_score")).alias("trailing_rank"))


def weekly_top10_baskets(trailing: DataFrame, aligned: DataFrame, tickers: DataFrame,
                         k: int = BASKET_SIZE, start: dt.date = RUNNING_SUM_START) -> DataFrame:
    """Per trading week, the k stocks best by last trailing rank, their returns and the basket."""
    rows = with_kind(trailing.join(aligned.select("ticker", "date", "ret"), ["ticker", "date"]), tickers) \
        .where(F.col("kind") == "stock")
    weekly = rows.groupBy("week_index", "ticker").agg(
        F.sum(F.coalesce(F.col("ret"), F.lit(0.0))).alias("weekly_return"),
        F.max(F.when(F.col("trailing_rank").isNotNull(),
                     F.struct("date", "trailing_rank"))).getField("trailing_rank").alias("last_rank"),
        F.max("date").alias("_last_day"))
    w = Window.partitionBy("week_index").orderBy(F.col("last_rank").asc_nulls_last(), F.col("ticker"))
    weekly = weekly.withColumn("is_member", F.row_number().over(w) <= k)
    wk = Window.partitionBy("week_index")
    weekly = (weekly
              .withColumn("member_return", F.when(F.col("is_member"), F.col("weekly_return")).otherwise(F.lit(0.0)))
              .withColumn("basket_mean", F.avg(F.when(F.col("is_member"), F.col("weekly_return"))).over(wk))
              .withColumn("_week_last", F.max("_last_day").over(wk)))
    per_week = weekly.groupBy("week_index").agg(F.max("basket_mean").alias("bm"),
                                                F.max("_week_last").alias("wl"))
    per_week = per_week.select("week_index", running_from(
        F.col("bm"), "week_index", F.col("wl") >= F.lit(start)).alias("basket_cumulative"))
    return weekly.join(per_week, "week_index").select(
        "week_index", "ticker", "weekly_return", "last_rank", "is_member", "member_return", "basket_mean",
        "basket_cumulative")


def friday_rankings(aligned: DataFrame) -> DataFrame:
    """Change between each ticker's last two Friday scores, its rank, and the 4-Friday mean."""
    base = aligned.select("ticker", "date", "score")
    last = base.groupBy("ticker").agg(F.max("date").alias("_last"))
    f1 = F.next_day(F.date_sub(F.col("_last"), 7), "FRI")
    anchors = last.select("ticker", f1.alias("_f1"), F.date_sub(f1, 7).alias("_f0"))
    with_anchor = base.join(anchors, "ticker")
    ends = with_anchor.groupBy("ticker").agg(
        F.max(F.when(F.col("date") == F.col("_f1"), F.struct("score"))).getField("score").alias("_s1"),
        F.max(F.when(F.col("date") == F.col("_f0"), F.struct("score"))).getField("score").alias("_s0"))
    change = F.coalesce(F.when(F.col("_s0") != 0, (F.col("_s1") - F.col("_s0")) / F.col("_s0") * 100),
                        F.lit(0.0))
    out = base.join(ends.select("ticker", change.alias("friday_change")), "ticker")
    is_friday = F.dayofweek("date") == 6
    fw = Window.partitionBy("ticker", "_fri").orderBy("date").rowsBetween(-3, 0)
    out = out.withColumn("_fri", is_friday)
    out = out.withColumn("_m4", F.when(F.col("_fri"), F.avg("score").over(fw)))
    cw = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    carried = F.last(F.when(F.col("_fri"), F.struct(F.col("_m4").alias("v"))), ignorenulls=True).over(cw)
    out = out.withColumn("friday_mean_4", carried.getField("v"))
    return out.select("ticker", "date", "friday_change",
                      cross_rank(F.col("friday_change")).alias("friday_rank"), "friday_mean_4")


# --- expected-result statements (DuckDB) stating what the jobs above return ----------------------

def _aligned_cte() -> str:
    from tickerflow.operators.prices import CLEAN_BARS_SQL_CTE
    return CLEAN_BARS_SQL_CTE + """,
news_scores AS (
  SELECT ticker, CAST(ts + INTERVAL 7 HOUR AS DATE) AS date, avg(overall_sentiment_score) AS score
  FROM (SELECT ticker, overall_sentiment_score, {publish_ts} AS ts FROM news_raw
        WHERE ticker IN (SELECT ticker FROM universe) AND overall_sentiment_score IS NOT NULL)
  WHERE ts IS NOT NULL GROUP BY ALL
),
aligned AS (
  SELECT coalesce(s.ticker, b.ticker) AS ticker, coalesce(s.date, b.trade_date) AS date, s.score,
         b.close, b.ret, b.next_ret
  FROM news_scores s FULL OUTER JOIN bar_returns b ON s.ticker = b.ticker AND s.date = b.trade_date
),
rolling AS (
  SELECT ticker, date, score_7, score_change,
    CASE WHEN score_7 IS NOT NULL THEN rank() OVER (PARTITION BY date ORDER BY round(score_7, 9) DESC NULLS LAST) END AS rank_7,
    CASE WHEN score_change IS NOT NULL
         THEN rank() OVER (PARTITION BY date ORDER BY round(score_change, 9) DESC NULLS LAST) END AS rank_change
  FROM (
    SELECT ticker, date, score_7,
           CASE WHEN fp IS NULL OR fp = 0 THEN NULL ELSE (f - fp) / fp * 100 END AS score_change
    FROM (SELECT *, lag(f) OVER (PARTITION BY ticker ORDER BY date) AS fp FROM (
      SELECT ticker, date,
        avg(score) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS score_7,
        last_value(score IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
      FROM aligned)))
),
trailing_scores AS (
  SELECT ticker, date, week_index, week_label, trailing_score,
    CASE WHEN trailing_score IS NOT NULL
         THEN rank() OVER (PARTITION BY date ORDER BY round(trailing_score, 9) DESC NULLS LAST) END AS trailing_rank
  FROM (
    SELECT ticker, date, week_index, week_label,
      avg(score) OVER (PARTITION BY ticker ORDER BY week_index RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS trailing_score
    FROM (SELECT *, CAST(floor((date_diff('day', DATE '1970-01-01', date) - 2) / 7.0) AS BIGINT) AS week_index,
                 CAST(weekofyear(date + INTERVAL 2 DAY) AS BIGINT) AS week_label FROM aligned))
)""".format(publish_ts=C.PUBLISH_TS_SQL.format(col="publish_date"))


ALIGNED_DAILY_SCORES_SQL = "WITH " + _aligned_cte() + "\nSELECT ticker, date, score, close, ret, next_ret FROM aligned"

ROLLING_RANK_COMPOSITE_SQL = "WITH " + _aligned_cte() + """
SELECT ticker, date, score_7, score_change, rank_7, rank_change, (rank_7 + rank_change) / 2 AS composite_rank
FROM rolling"""

TRAILING_WEEKS_RANK_SQL = "WITH " + _aligned_cte() + """
SELECT ticker, date, week_index, week_label, trailing_score, trailing_rank FROM trailing_scores"""

TOP10_ROLLING_BASKET_SQL = "WITH " + _aligned_cte() + """,
stock_rows AS (
  SELECT r.ticker, r.date, r.rank_7, a.ret, a.next_ret
  FROM rolling r JOIN aligned a USING (ticker, date) JOIN universe u USING (ticker) WHERE u.kind = 'stock'
),
chosen AS (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY rank_7 ASC NULLS LAST, ticker) AS rn FROM stock_rows
),
per_date AS (
  SELECT date, list(ticker ORDER BY rn) AS members, avg(coalesce(ret, 0.0)) AS basket_today,
         avg(coalesce(next_ret, 0.0)) AS basket_tomorrow
  FROM chosen WHERE rn <= 10 GROUP BY date
)
SELECT date, members, basket_today, basket_tomorrow,
  CASE WHEN date >= DATE '2025-01-01' THEN sum(CASE WHEN date >= DATE '2025-01-01' THEN basket_today ELSE 0 END)
       OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) ELSE 0 END AS cum_today,
  CASE WHEN date >= DATE '2025-01-01' THEN sum(CASE WHEN date >= DATE '2025-01-01' THEN basket_tomorrow ELSE 0 END)
       OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) ELSE 0 END AS cum_tomorrow
FROM per_date"""

WEEKLY_TOP10_BASKETS_SQL = "WITH " + _aligned_cte() + """,
stock_rows AS (
  SELECT t.*, a.ret FROM trailing_scores t JOIN aligned a USING (ticker, date) JOIN universe u USING (ticker)
  WHERE u.kind = 'stock'
),
weekly AS (
  SELECT week_index, ticker, sum(coalesce(ret, 0.0)) AS weekly_return,
         arg_max(trailing_rank, date) FILTER (WHERE trailing_rank IS NOT NULL) AS last_rank,
         max(date) AS last_day
  FROM stock_rows GROUP BY week_index, ticker
),
members AS (
  SELECT *, row_number() OVER (PARTITION BY week_index ORDER BY last_rank ASC NULLS LAST, ticker) <= 10 AS is_member
  FROM weekly
),
baskets AS (
  SELECT week_index, avg(weekly_return) FILTER (WHERE is_member) AS basket_mean, max(last_day) AS week_last
  FROM members GROUP BY week_index
),
running AS (
  SELECT week_index, basket_mean,
    CASE WHEN week_last >= DATE '2025-01-01'
         THEN sum(CASE WHEN week_last >= DATE '2025-01-01' THEN coalesce(basket_mean, 0) ELSE 0 END)
              OVER (ORDER BY week_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         ELSE 0 END AS basket_cumulative
  FROM baskets
)
SELECT m.week_index, m.ticker, m.weekly_return, m.last_rank, m.is_member,
       CASE WHEN m.is_member THEN m.weekly_return ELSE 0 END AS member_return, r.basket_mean, r.basket_cumulative
FROM members m JOIN running r USING (week_index)"""

FRIDAY_RANKINGS_SQL = "WITH " + _aligned_cte() + """,
anchors AS (
  SELECT ticker, last_day - CAST((dayofweek(last_day) + 2) % 7 AS INTEGER) AS f1
  FROM (SELECT ticker, max(date) AS last_day FROM aligned GROUP BY ticker)
),
ends AS (
  SELECT a.ticker, s1.score AS s1, s0.score AS s0 FROM anchors a
  LEFT JOIN aligned s1 ON s1.ticker = a.ticker AND s1.date = a.f1
  LEFT JOIN aligned s0 ON s0.ticker = a.ticker AND s0.date = a.f1 - 7
),
changes AS (
  SELECT ticker, CASE WHEN s0 IS NULL OR s1 IS NULL OR s0 = 0 THEN 0.0 ELSE (s1 - s0) / s0 * 100 END AS friday_change
  FROM ends
),
fridays AS (
  SELECT ticker, date, avg(score) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS m4
  FROM aligned WHERE dayofweek(date) = 5
),
friday_rows AS (
  SELECT a.ticker, a.date, c.friday_change, f.m4 AS friday_mean_4
  FROM aligned a JOIN changes c USING (ticker)
  ASOF LEFT JOIN fridays f ON f.ticker = a.ticker AND a.date >= f.date
)
SELECT ticker, date, friday_change,
  CASE WHEN friday_change IS NOT NULL
       THEN rank() OVER (PARTITION BY date ORDER BY round(friday_change, 9) DESC NULLS LAST) END AS friday_rank,
  friday_mean_4
FROM friday_rows"""

"""Article signals: market context, analyst and rating series, sentiment,
headline impact and the blended panel scores.

Per-ticker-day figures are computed as grouped aggregates and joined back
rather than as windows over ticker partitions: a heavily covered ticker is
then reduced map-side, and AQE can split a skewed join partition, which it
cannot do for a window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions import columns as C
from tickerflow.operators.common import least_row, pick_one

NO_IMPACT = 0


def rating_series(stock_ratings: DataFrame) -> DataFrame:
    """One rating row per (symbol, date): the least row on repeats."""
    r = stock_ratings.withColumn("rating_date", C.parse_iso_date(F.col("rating_date"))) \
        .where(F.col("rating_date").isNotNull() & F.col("symbol").isNotNull())
    return least_row(r, ["symbol", "rating_date"])


def analyst_rows(analyst_snapshots: DataFrame) -> DataFrame:
    """One analyst snapshot per (symbol, fetch_date): the least row on repeats."""
    a = analyst_snapshots.where(F.col("symbol").isNotNull() & F.col("fetch_date").isNotNull())
    return least_row(a, ["symbol", "fetch_date"])


def analyst_scores(analyst_snapshots: DataFrame) -> DataFrame:
    """Vote-weighted analyst score, target scores against the fetched price, valuation label."""
    a = analyst_rows(analyst_snapshots)
    price = F.col("current_price")
    out = a.select(
        "symbol", "fetch_date",
        C.analyst_score(F.col("strong_buy"), F.col("buy"), F.col("hold"), F.col("sell"),
                        F.col("strong_sell")).alias("analyst_score"),
        C.target_score(F.col("target_high_price"), price).alias("reward_score"),
        C.target_score(F.col("target_low_price"), price).alias("risk_score"),
        C.target_score(F.col("target_median_price"), price).alias("target_score"),
        "target_median_price")
    return out.withColumn("valuation_status", C.valuation_status(F.col("target_score")))


def ticker_day_statuses(stock_ratings: DataFrame, analyst_snapshots: DataFrame) -> DataFrame:
    """Rating category and day-over-day statuses per (symbol, date).

    Each series is compared with its own previous row; the windows run over
    one row per symbol and day.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    ratings = rating_series(stock_ratings).select(
        "symbol", F.col("rating_date").alias("date"), "rating_score")
    ratings = ratings.withColumn("rating_status",
                                 C.compare_status(F.col("rating_score"), F.lag("rating_score").over(w)))
    analyst = analyst_scores(analyst_snapshots).select(
        "symbol", F.col("fetch_date").alias("date"), "analyst_score", "target_median_price")
    prev_target = F.lag("target_median_price").over(w)
    analyst = (analyst
               .withColumn("analyst_status",
                           C.compare_status(F.col("analyst_score"), F.lag("analyst_score").over(w)))
               .withColumn("price_change_status",
                           C.compare_status(F.col("target_median_price"), prev_target, "Increase", "Decrease"))
               .withColumn("target_pct_change",
                           F.coalesce(C.pct_change(F.col("target_median_price"), prev_target), F.lit(0.0))))
    both = ratings.join(analyst, ["symbol", "date"], "full")
    return both.select(
        "symbol", "date", "rating_score",
        C.rating_category(F.col("rating_score")).alias("rating_category"),
        F.coalesce(F.col("rating_status"), F.lit("Unknown")).alias("rating_status"),
        "analyst_score",
        F.coalesce(F.col("analyst_status"), F.lit("Unknown")).alias("analyst_status"),
        "target_median_price",
        F.coalesce(F.col("price_change_status"), F.lit("Unknown")).alias("price_change_status"),
        F.coalesce(F.col("target_pct_change"), F.lit(0.0)).alias("target_pct_change"))


def article_market_context(merged: DataFrame, grid: DataFrame, stock_ratings: DataFrame,
                           analyst_snapshots: DataFrame, bars: DataFrame) -> DataFrame:
    """Quarter-hour quote, day's rating, analyst targets and bar for each merged article."""
    arts = (merged.where(F.col("title").isNotNull())
            .withColumn("bucket", C.round_to_quarter_hour(F.col("publish_date")))
            .withColumn("day", F.to_date("bucket")))
    quotes = grid.select("ticker", F.col("minute").alias("bucket"), "current_price")
    ratings = rating_series(stock_ratings).select(
        F.col("symbol").alias("ticker"), F.col("rating_date").alias("day"), "rating_score")
    analyst = analyst_rows(analyst_snapshots).select(
        F.col("symbol").alias("ticker"), F.col("fetch_date").alias("day"),
        C.analyst_score(F.col("strong_buy"), F.col("buy"), F.col("hold"), F.col("sell"),
                        F.col("strong_sell")).alias("analyst_score"),
        "target_high_price", "target_low_price", "target_median_price")
    closes = bars.select("ticker", F.col("trade_date").alias("day"), "close")
    out = (arts.join(quotes, ["ticker", "bucket"], "left")
           .join(ratings, ["ticker", "day"], "left")
           .join(analyst, ["ticker", "day"], "left")
           .join(closes, ["ticker", "day"], "left"))
    price = F.col("current_price")
    return out.select(
        "ticker", "publish_date", "title", "bucket", "day", "current_price", "rating_score", "analyst_score",
        C.target_score(F.col("target_high_price"), price).alias("reward_score"),
        C.target_score(F.col("target_low_price"), price).alias("risk_score"),
        C.target_score(F.col("target_median_price"), price).alias("target_score"),
        "target_median_price", "close",
        *[c for c in merged.columns if c not in ("ticker", "publish_date", "title")])


def sentiment_classes(context: DataFrame) -> DataFrame:
    """Article, ticker-day and market sentiment with three-way classes."""
    arts = context.withColumn("article_sentiment",
                              C.row_mean(F.col("textblob_sentiment"), F.col("vader_sentiment")))
    ticker_day = arts.groupBy("ticker", "day").agg(F.avg("article_sentiment").alias("ticker_day_sentiment"))
    market = arts.groupBy("day").agg(F.avg("article_sentiment").alias("market_sentiment"))
    out = arts.join(ticker_day, ["ticker", "day"], "left").join(market, ["day"], "left")
    return (out
            .withColumn("article_class", C.sentiment_class3(F.col("article_sentiment")))
            .withColumn("ticker_day_class", C.sentiment_class3(F.col("ticker_day_sentiment")))
            .withColumn("market_class", C.sentiment_class3(F.col("market_sentiment"))))


def market_daily_means(sentiment: DataFrame, forward: DataFrame) -> DataFrame:
    """Per day: mean article sentiment and mean quote return at publication, one vote per article."""
    keys = ["ticker", "publish_date", "title"]
    arts = sentiment.join(forward.select(*keys, "ret_0"), keys, "left")
    return arts.groupBy("day").agg(
        F.avg("article_sentiment").alias("market_sentiment"),
        F.avg("ret_0").alias("market_return"),
        F.count(F.lit(1)).alias("n_articles"))


def next_article_day_values(sentiment: DataFrame) -> DataFrame:
    """Per (ticker, article day): ticker-day sentiment of the next later day with articles."""
    days = sentiment.groupBy("ticker", "day").agg(F.max("ticker_day_sentiment").alias("ticker_day_sentiment"))
    w = Window.partitionBy("ticker").orderBy("day")
    return days.select("ticker", "day", "ticker_day_sentiment",
                       F.lead("day").over(w).alias("next_day"),
                       F.lead("ticker_day_sentiment").over(w).alias("next_day_sentiment"))


def headline_impact(impact_replies: DataFrame) -> DataFrame:
    """Latest stored reply per (ticker, title), parsed to an integer impact."""
    replies = impact_replies.where(F.col("title").isNotNull())
    order = [-F.unix_micros(F.col("replied_at")), F.col("reply").isNull(), F.col("reply")]
    best = pick_one(replies, ["ticker", "title"], order, ["reply"])
    return best.withColumn("impact", C.parse_impact(F.col("reply")))


def pending_impact_pairs(merged: DataFrame, impact_replies: DataFrame) -> DataFrame:
    """Distinct (ticker, title) of merged articles without any stored reply."""
    pairs = merged.where(F.col("title").isNotNull()).select("ticker", "title").distinct()
    return pairs.join(impact_replies.select("ticker", "title"), ["ticker", "title"], "left_anti")


def publisher_weighted_impact(merged: DataFrame, publishers: DataFrame, impacts: DataFrame) -> DataFrame:
    """Publisher weight x impact, blended half and half with its ticker-day mean."""
    arts = merged.where(F.col("title").isNotNull()).select("ticker", "publish_date", "title", "publisher")
    weights = publishers.select(F.col("publisher").alias("_pub"), F.col("weight").cast("long").alias("weight"))
    arts = (arts.join(weights, F.col("publisher") == F.col("_pub"), "left").drop("_pub")
            .join(impacts.select("ticker", "title", "impact"), ["ticker", "title"], "left")
            .withColumn("weight", F.coalesce(F.col("weight"), F.lit(0).cast("long")))
            .withColumn("impact", F.coalesce(F.col("impact"), F.lit(NO_IMPACT).cast("long")))
            .withColumn("_w", (F.col("impact") * F.col("weight")).cast("double"))
            .withColumn("_d", F.to_date("publish_date")))
    day_mean = arts.groupBy("ticker", "_d").agg(F.avg("_w").alias("_wm"))
    out = arts.join(day_mean, ["ticker", "_d"], "left")
    return out.select("ticker", "publish_date", "title", "publisher", "weight", "impact",
                      (0.5 * F.col("_w") + 0.5 * F.col("_wm")).alias("ai_score"))


def panel_scores(sentiment: DataFrame, weighted: DataFrame, statuses: DataFrame) -> DataFrame:
    """AI, sentiment, health and composite scores per merged article, from its context with sentiment."""
    keys = ["ticker", "publish_date", "title"]
    st = statuses.select(F.col("symbol").alias("ticker"), F.col("date").alias("day"), "target_pct_change")
    out = (sentiment.select(*keys, "day", "rating_score", "analyst_score", "target_score", "article_sentiment",
                            "ticker_day_sentiment", "market_sentiment")
           .join(weighted.select(*keys, "ai_score"), keys, "left")
           .join(st, ["ticker", "day"], "left"))
    sentiment_score = (0.5 * F.col("article_sentiment") + 0.3 * F.col("ticker_day_sentiment")
                       + 0.2 * F.col("market_sentiment"))
    health = (25 * F.coalesce(F.col("rating_score"), F.lit(2)) + 0.5 * F.col("analyst_score")
              + 1.25 * F.col("target_score") + 6.25 * F.col("target_pct_change"))
    out = out.withColumn("sentiment_score", sentiment_score).withColumn("health_score", health)
    return out.select(*keys, "ai_score", "sentiment_score", "health_score",
                      C.row_mean(F.col("ai_score"), F.col("sentiment_score"),
                                 F.col("health_score")).alias("composite_score"))


def densify_calendar(merged: DataFrame, tickers: DataFrame) -> DataFrame:
    """Every tracked ticker on every calendar day; filler rows where a day has no article.

    The global date span is two scalar subqueries (partially aggregated,
    one value each); exploding ``sequence(lo, hi)`` per ticker yields the
    grid, which grows with days x tickers, never with article volume.
    """
    arts = merged.withColumn("date", F.to_date("publish_date"))
    lo, hi = arts.agg(F.min("date")).scalar(), arts.agg(F.max("date")).scalar()
    grid = tickers.select("ticker").distinct().select("ticker", F.explode(F.sequence(lo, hi)).alias("date"))
    have = arts.select("ticker", "date").distinct()
    fill_days = grid.join(have, ["ticker", "date"], "left_anti")
    real = arts.join(tickers.select("ticker").distinct(), "ticker", "left_semi").select(
        F.concat(F.col("ticker"), F.lit("_"), F.date_format("publish_date", "yyyy-MM-dd_HH:mm:ss")).alias("unique_id"),
        "ticker", "date", "publish_date", "title", F.lit(False).alias("is_fill"))
    fill = fill_days.select(
        F.concat(F.col("ticker"), F.lit("_"), F.date_format("date", "yyyyMMdd"), F.lit("_fill")).alias("unique_id"),
        "ticker", "date", F.col("date").cast("timestamp_ntz").alias("publish_date"),
        F.lit(None).cast("string").alias("title"), F.lit(True).alias("is_fill"))
    return real.unionByName(fill)


# --- expected-result statements (DuckDB) stating what the jobs above return ----------------------

_ANALYST_CTE = """
analyst_one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, fetch_date ORDER BY
      current_price NULLS LAST, target_high_price NULLS LAST, target_low_price NULLS LAST,
      target_mean_price NULLS LAST, target_median_price NULLS LAST, strong_buy NULLS LAST, buy NULLS LAST,
      hold NULLS LAST, sell NULLS LAST, strong_sell NULLS LAST) AS rn
    FROM analyst_snapshots)
  WHERE rn = 1
),
analyst_scored AS (
  SELECT symbol, fetch_date,
    CASE WHEN n = 0 THEN NULL ELSE (100 * sb + 75 * b + 50 * h + 25 * s) / n + n / 4.0 END AS analyst_score,
    CASE WHEN current_price <> 0 THEN (target_high_price - current_price) / current_price * 100 END AS reward_score,
    CASE WHEN current_price <> 0 THEN (target_low_price - current_price) / current_price * 100 END AS risk_score,
    CASE WHEN current_price <> 0 THEN (target_median_price - current_price) / current_price * 100 END AS target_score,
    target_median_price
  FROM (SELECT *, coalesce(strong_buy, 0) AS sb, coalesce(buy, 0) AS b, coalesce(hold, 0) AS h,
               coalesce(sell, 0) AS s, coalesce(strong_sell, 0) AS ss,
               coalesce(strong_buy, 0) + coalesce(buy, 0) + coalesce(hold, 0) + coalesce(sell, 0)
                 + coalesce(strong_sell, 0) AS n
        FROM analyst_one)
)"""

ANALYST_SCORES_SQL = "WITH " + _ANALYST_CTE + """
SELECT symbol, fetch_date, analyst_score, reward_score, risk_score, target_score,
  CASE WHEN target_score IS NULL THEN 'Unknown' WHEN target_score > 3 THEN 'Overvalued'
       WHEN target_score >= 0 THEN 'Slightly Overvalued' WHEN target_score >= -3 THEN 'Slightly Undervalued'
       ELSE 'Undervalued' END AS valuation_status
FROM analyst_scored"""

_RATING_CTE = """
rating_one AS (
  SELECT symbol, rating_date, rating_score FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, rating_date ORDER BY
      overall_rating NULLS LAST, recommendation NULLS LAST, rating_score NULLS LAST, dcf_score NULLS LAST,
      dcf_recommendation NULLS LAST, roe_score NULLS LAST, roe_recommendation NULLS LAST, roa_score NULLS LAST,
      roa_recommendation NULLS LAST, pe_score NULLS LAST, pe_recommendation NULLS LAST, pb_score NULLS LAST,
      pb_recommendation NULLS LAST) AS rn
    FROM (SELECT * REPLACE ({rating_date} AS rating_date) FROM stock_ratings))
  WHERE rn = 1 AND rating_date IS NOT NULL
)""".format(rating_date=C.ISO_DATE_SQL.format(col="rating_date"))


def _status(cur: str, prev: str, up: str = "Upgrade", down: str = "Down Grade") -> str:
    return (f"CASE WHEN round({cur}, 9) IS NULL OR round({prev}, 9) IS NULL THEN 'Unknown' "
            f"WHEN round({cur}, 9) > round({prev}, 9) THEN '{up}' "
            f"WHEN round({cur}, 9) < round({prev}, 9) THEN '{down}' ELSE 'No Change' END")


_STATUSES_CTE = """
rating_days AS (
  SELECT symbol, rating_date AS date, rating_score,
         lag(rating_score) OVER (PARTITION BY symbol ORDER BY rating_date) AS prev_rating
  FROM rating_one
),
analyst_days AS (
  SELECT symbol, fetch_date AS date, analyst_score, target_median_price,
         lag(analyst_score) OVER (PARTITION BY symbol ORDER BY fetch_date) AS prev_score,
         lag(target_median_price) OVER (PARTITION BY symbol ORDER BY fetch_date) AS prev_target
  FROM analyst_scored
),
statuses AS (
SELECT coalesce(r.symbol, a.symbol) AS symbol, coalesce(r.date, a.date) AS date, r.rating_score,
  CASE r.rating_score WHEN 5 THEN 'Great' WHEN 4 THEN 'Good' WHEN 3 THEN 'Neutral' WHEN 2 THEN 'Bad'
       WHEN 1 THEN 'Worst' ELSE 'Unknown' END AS rating_category,
  CASE WHEN r.symbol IS NULL THEN 'Unknown' ELSE """ + _status("r.rating_score", "r.prev_rating") + """ END AS rating_status,
  a.analyst_score,
  CASE WHEN a.symbol IS NULL THEN 'Unknown' ELSE """ + _status("a.analyst_score", "a.prev_score") + """ END AS analyst_status,
  a.target_median_price,
  CASE WHEN a.symbol IS NULL THEN 'Unknown' ELSE """ + _status("a.target_median_price", "a.prev_target",
                                                           "Increase", "Decrease") + """ END AS price_change_status,
  coalesce(CASE WHEN a.prev_target <> 0 THEN (a.target_median_price - a.prev_target) / a.prev_target * 100 END, 0.0)
    AS target_pct_change
FROM rating_days r FULL OUTER JOIN analyst_days a ON r.symbol = a.symbol AND r.date = a.date
)"""

TICKER_DAY_STATUSES_SQL = "WITH " + _ANALYST_CTE + "," + _RATING_CTE + "," + _STATUSES_CTE + "\nSELECT * FROM statuses"

_IMPACTS_CTE = """
impacts AS (
SELECT ticker, title, reply,
  CAST(CASE WHEN v BETWEEN -10 AND 10 THEN trunc(v) ELSE 0 END AS BIGINT) AS impact
FROM (
  SELECT ticker, title, reply, TRY_CAST(regexp_extract(reply, '(-?\\d+(\\.\\d+)?)', 1) AS DOUBLE) AS v
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker, title ORDER BY replied_at DESC, reply ASC NULLS LAST) AS rn
        FROM impact_replies WHERE title IS NOT NULL)
  WHERE rn = 1)
)"""

SCORE_HEADLINE_IMPACT_SQL = "WITH " + _IMPACTS_CTE + "\nSELECT * FROM impacts"


def _article_sql() -> str:
    from tickerflow.operators.news import STAGING_SQL_CTE
    from tickerflow.operators.prices import CLEAN_BARS_SQL_CTE, QUOTE_GRID_SQL_CTE
    return ",".join([STAGING_SQL_CTE, CLEAN_BARS_SQL_CTE, QUOTE_GRID_SQL_CTE, _ANALYST_CTE, _RATING_CTE,
                     _STATUSES_CTE, _IMPACTS_CTE]) + """,
arts AS (
  SELECT *, CAST(bucket AS DATE) AS day FROM (
    SELECT *, date_trunc('day', publish_date)
        + to_seconds(CAST(floor((hour(publish_date) * 3600 + minute(publish_date) * 60
                                 + floor(second(publish_date)) + 450) / 900) * 900 AS BIGINT)) AS bucket
    FROM merged WHERE title IS NOT NULL)
),
context AS (
  SELECT a.ticker, a.publish_date, a.title, a.bucket, a.day, g.current_price, g.percent_difference AS ret_0,
    r.rating_score, s.analyst_score,
    CASE WHEN g.current_price <> 0 THEN (o.target_high_price - g.current_price) / g.current_price * 100 END
      AS reward_score,
    CASE WHEN g.current_price <> 0 THEN (o.target_low_price - g.current_price) / g.current_price * 100 END
      AS risk_score,
    CASE WHEN g.current_price <> 0 THEN (o.target_median_price - g.current_price) / g.current_price * 100 END
      AS target_score,
    o.target_median_price, b.close, a.publisher, a.textblob_sentiment, a.vader_sentiment
  FROM arts a
  LEFT JOIN grid g ON g.ticker = a.ticker AND g.minute = a.bucket
  LEFT JOIN rating_one r ON r.symbol = a.ticker AND r.rating_date = a.day
  LEFT JOIN analyst_scored s ON s.symbol = a.ticker AND s.fetch_date = a.day
  LEFT JOIN analyst_one o ON o.symbol = a.ticker AND o.fetch_date = a.day
  LEFT JOIN bar_returns b ON b.ticker = a.ticker AND b.trade_date = a.day
),
sentiment AS (
  SELECT *, avg(article_sentiment) OVER (PARTITION BY ticker, day) AS ticker_day_sentiment,
         avg(article_sentiment) OVER (PARTITION BY day) AS market_sentiment
  FROM (SELECT *, CASE WHEN textblob_sentiment IS NULL AND vader_sentiment IS NULL THEN NULL
                       ELSE (coalesce(textblob_sentiment, 0) + coalesce(vader_sentiment, 0))
                            / ((textblob_sentiment IS NOT NULL)::INT + (vader_sentiment IS NOT NULL)::INT) END
                    AS article_sentiment
        FROM context)
),
weighted AS (
  SELECT *, 0.5 * w + 0.5 * avg(w) OVER (PARTITION BY ticker, CAST(publish_date AS DATE)) AS ai_score FROM (
    SELECT c.ticker, c.publish_date, c.title, c.publisher, coalesce(p.weight, 0) AS weight,
           coalesce(i.impact, 0) AS impact, CAST(coalesce(i.impact, 0) * coalesce(p.weight, 0) AS DOUBLE) AS w
    FROM arts c LEFT JOIN publishers p ON p.publisher = c.publisher
    LEFT JOIN impacts i ON i.ticker = c.ticker AND i.title = c.title)
)"""


def _class(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN 'Unknown' WHEN {col} >= 0.4 THEN 'Bullish' "
            f"WHEN {col} >= -0.2 THEN 'Neutral' ELSE 'Bearish' END")


ARTICLE_SQL_CTE = _article_sql()

ARTICLE_MARKET_CONTEXT_SQL = "WITH " + ARTICLE_SQL_CTE + """
SELECT ticker, publish_date, title, bucket, day, current_price, rating_score, analyst_score, reward_score,
  risk_score, target_score, target_median_price, close FROM context"""

SENTIMENT_CLASSES_SQL = "WITH " + ARTICLE_SQL_CTE + """
SELECT ticker, publish_date, title, day, article_sentiment, """ + _class("article_sentiment") + """ AS article_class,
  ticker_day_sentiment, """ + _class("ticker_day_sentiment") + """ AS ticker_day_class,
  market_sentiment, """ + _class("market_sentiment") + """ AS market_class
FROM sentiment"""

MARKET_DAILY_MEANS_SQL = "WITH " + ARTICLE_SQL_CTE + """
SELECT day, avg(article_sentiment) AS market_sentiment, avg(ret_0) AS market_return, count(*) AS n_articles
FROM sentiment GROUP BY day"""

NEXT_ARTICLE_DAY_VALUES_SQL = "WITH " + ARTICLE_SQL_CTE + """
SELECT ticker, day, ticker_day_sentiment,
  lead(day) OVER (PARTITION BY ticker ORDER BY day) AS next_day,
  lead(ticker_day_sentiment) OVER (PARTITION BY ticker ORDER BY day) AS next_day_sentiment
FROM (SELECT DISTINCT ticker, day, ticker_day_sentiment FROM sentiment)"""

PUBLISHER_WEIGHTED_IMPACT_SQL = "WITH " + ARTICLE_SQL_CTE + """
SELECT ticker, publish_date, title, publisher, weight, impact, ai_score FROM weighted"""

PANEL_SCORES_SQL = "WITH " + ARTICLE_SQL_CTE + """,
scored AS (
  SELECT c.ticker, c.publish_date, c.title, w.ai_score,
    0.5 * s.article_sentiment + 0.3 * s.ticker_day_sentiment + 0.2 * s.market_sentiment AS sentiment_score,
    25 * coalesce(c.rating_score, 2) + 0.5 * c.analyst_score + 1.25 * c.target_score + 6.25 * st.target_pct_change
      AS health_score
  FROM context c
  JOIN sentiment s ON s.ticker = c.ticker AND s.publish_date = c.publish_date AND s.title = c.title
  JOIN weighted w ON w.ticker = c.ticker AND w.publish_date = c.publish_date AND w.title = c.title
  LEFT JOIN statuses st ON st.symbol = c.ticker AND st.date = c.day
)
SELECT *, CASE WHEN ai_score IS NULL AND sentiment_score IS NULL AND health_score IS NULL THEN NULL
  ELSE (coalesce(ai_score, 0) + coalesce(sentiment_score, 0) + coalesce(health_score, 0))
       / ((ai_score IS NOT NULL)::INT + (sentiment_score IS NOT NULL)::INT + (health_score IS NOT NULL)::INT)
  END AS composite_score
FROM scored"""

PENDING_IMPACT_PAIRS_SQL = "WITH " + ARTICLE_SQL_CTE + """
SELECT DISTINCT ticker, title FROM arts
WHERE (ticker, title) NOT IN (SELECT (ticker, title) FROM impact_replies WHERE title IS NOT NULL)"""

DENSIFY_CALENDAR_SQL = "WITH " + ARTICLE_SQL_CTE + """,
dated AS (SELECT *, CAST(publish_date AS DATE) AS date FROM merged),
days AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT min(date) AS lo, max(date) AS hi FROM dated), generate_series(lo, hi, INTERVAL 1 DAY) g(d)
),
grid_days AS (SELECT t.ticker, d.date FROM (SELECT DISTINCT ticker FROM tickers) t, days d)
SELECT m.ticker || '_' || strftime(m.publish_date, '%Y-%m-%d_%H:%M:%S') AS unique_id, m.ticker, m.date,
       m.publish_date, m.title, false AS is_fill
FROM dated m WHERE m.ticker IN (SELECT ticker FROM tickers)
UNION ALL
SELECT g.ticker || '_' || strftime(g.date, '%Y%m%d') || '_fill', g.ticker, g.date, CAST(g.date AS TIMESTAMP),
       NULL, true
FROM grid_days g WHERE NOT EXISTS (SELECT 1 FROM dated m WHERE m.ticker = g.ticker AND m.date = g.date)"""

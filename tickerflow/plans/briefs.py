"""What happened to each watched stock in the last days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions import columns as C
from tickerflow.operators import news
from tickerflow.session import new_work_dir

BRIEF_SQL = """
WITH watched AS (SELECT ticker FROM {tickers} WHERE watched),
landed AS (
  SELECT ticker, publish_ts, title, avg(overall_sentiment_score) AS sentiment FROM {articles}
  WHERE publish_day BETWEEN date_sub(:as_of, :days_back) AND :as_of AND title IS NOT NULL
  GROUP BY ticker, publish_ts, title),
articles AS (
  SELECT ticker, count(*) AS n_articles, avg(sentiment) AS sentiment,
         min(struct(-unix_micros(CAST(publish_ts AS TIMESTAMP)) AS age, title)).title AS latest_title
  FROM landed GROUP BY ticker),
filed AS (
  SELECT ticker, count(DISTINCT accession_number) AS n_filings FROM {filings}
  WHERE filing_day BETWEEN date_sub(:as_of, :days_back) AND :as_of GROUP BY ticker),
prices AS (
  SELECT ticker, max_by(close, trade_date) AS close,
         max_by(close, trade_date) FILTER (WHERE trade_date < date_sub(:as_of, :days_back)) AS before
  FROM {bars} WHERE trade_date <= :as_of GROUP BY ticker)
SELECT ticker, coalesce(n_articles, 0) AS n_articles, latest_title, sentiment, coalesce(n_filings, 0) AS n_filings,
       close, try_divide(close, before) - 1 AS change
FROM watched LEFT JOIN articles USING (ticker) LEFT JOIN filed USING (ticker) LEFT JOIN prices USING (ticker)"""


def store_by_day(spark: SparkSession, landed: DataFrame) -> DataFrame:
    """Landed articles with a readable time in a table with a partition for each publish day."""
    rows = (landed.select("ticker", C.parse_publish_time(F.col("publish_date")).alias("publish_ts"), "title",
                          "overall_sentiment_score")
            .where("publish_ts IS NOT NULL").withColumn(news.HISTORY_PARTITION, F.to_date("publish_ts")))
    path = new_work_dir(spark, "articles_by_day")
    rows.repartition(news.HISTORY_PARTITION).write.partitionBy(news.HISTORY_PARTITION).parquet(path)
    return spark.read.parquet(path)


def watchlist_brief(spark: SparkSession, articles: DataFrame, filings: DataFrame, bars: DataFrame, tickers: DataFrame,
                    as_of: dt.date, days_back: int) -> DataFrame:
    """One row for each watched ticker, over the days from ``as_of - days_back`` to ``as_of``, both included.

    ``articles`` is a table partitioned by publish day, of which only the
    wanted days are read. Counts are 0 without news or filings; the change
    compares the latest close with the last one before these days.
    """
    filings = filings.withColumn("filing_day", C.parse_iso_date(F.col("filing_date")))
    return spark.sql(BRIEF_SQL, args={"as_of": as_of, "days_back": days_back},
                     tickers=tickers, articles=articles, filings=filings, bars=bars)

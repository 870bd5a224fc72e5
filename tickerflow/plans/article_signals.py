"""Step two: per-article signals, appended for articles not yet scored.

From the article facts: sentiment classes (article, ticker-day, market),
the next article day's values, publisher weight, headline impact, the
rating category and the rating, analyst, target and valuation statuses.
Only articles absent from the target are appended, and stored signals are
never revised. :func:`run` computes them over all landed news;
:func:`add_batch` over the days for which a batch brings news.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.derived import Derived
from tickerflow.functions import columns as C
from tickerflow.operators.transforms import article_id
from tickerflow.plans import article_facts
from tickerflow.session import stored
from tickerflow.sources import io
from tickerflow.sources.tables import NEWS_RAW

SUMMARY = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("day", T.DateType()), T.StructField("volume", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in (
        *[c for c in article_facts.FILLED if c != "volume"], "day_return_pct", "daily_average_sentiment",
        "first_target_score", *article_facts.SCORES)])
ARTICLE = ["ticker", "publish_date", "title"]
# Equal for all articles of a ticker's day.
DAILY = ["daily_average_sentiment", "day_return_pct", "rating_score", "analyst_score", "target_median_price", "close"]
MARKET = list(article_facts.MARKET.values())


def build(d: Derived, facts: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Signals of the articles in ``facts``; ``known`` has the summaries of other article days."""
    # Facts are filled forward and equal within a ticker's day, so ratings, their
    # category and the changes against the previous article day all agree.
    days = facts.groupBy("ticker", "day").agg(*[F.max(c).alias(c) for c in (*DAILY, *MARKET)])
    if known is not None:
        days = days.unionByName(known.select("ticker", "day", *DAILY), allowMissingColumns=True)
    w = Window.partitionBy("ticker").orderBy("day")
    rating, analyst, target = F.col("rating_score"), F.col("analyst_score"), F.col("target_median_price")
    before = lambda c: F.lag(c).over(w)
    by_day = days.select(
        "ticker", "day", *DAILY, *MARKET, F.lead("daily_average_sentiment").over(w).alias("next_day_sentiment"),
        F.lead("day_return_pct").over(w).alias("next_day_return_pct"), C.rating_category(rating).alias("rating_category"),
        C.compare_status(rating, before(rating)).alias("rating_status"),
        C.compare_status(analyst, before(analyst)).alias("analyst_status"),
        C.compare_status(target, before(target), "Increase", "Decrease").alias("price_change_status"),
        C.pct_change(target, before(target)).alias("target_pct_change"))
    weights = d.t.publishers.select(F.col("publisher").alias("_pub"), F.col("weight").cast("long").alias("publisher_weight"))
    # By title first: articles then do not take the values of their day along to either shuffle.
    out = (facts.drop("unique_id", *DAILY, *MARKET).join(d.impacts.select("ticker", "title", "impact"), ["ticker", "title"], "left")
           .join(weights, F.col("publisher") == F.col("_pub"), "left").drop("_pub")
           .join(by_day, ["ticker", "day"], "left")
           .withColumn("unique_id", article_id(F.col("ticker"), F.col("publish_date"))))
    return out.select(
        "unique_id", "ticker", "publish_date", "day", "publisher", "title",
        F.col("average_sentiment").alias("article_sentiment"),
        C.sentiment_class3(F.col("average_sentiment")).alias("article_sentiment_class"),
        F.col("daily_average_sentiment").alias("daily_avg_ticker_sentiment"),
        C.sentiment_class3(F.col("daily_average_sentiment")).alias("daily_sentiment_class"),
        F.col("market_sentiment").alias("average_market_sentiment"),
        C.sentiment_class3(F.col("market_sentiment")).alias("average_market_sentiment_class"),
        F.col("market_return").alias("average_market_percent_change"),
        "rating_score", F.coalesce(F.col("rating_category"), F.lit("Unknown")).alias("rating_category"),
        F.coalesce(F.col("rating_status"), F.lit("Unknown")).alias("rating_status"),
        "analyst_score", F.coalesce(F.col("analyst_status"), F.lit("Unknown")).alias("analyst_status"),
        F.coalesce(F.col("price_change_status"), F.lit("Unknown")).alias("price_change_status"),
        F.coalesce(F.col("target_pct_change"), F.lit(0.0)).alias("target_pct_change"),
        "target_score", C.valuation_status(F.col("target_score")).alias("valuation_status"),
        "diff_15", "diff_30", "diff_45", "diff_60", "fwd_60", "ret_0", "close", "day_return_pct",
        "next_day_sentiment", "next_day_return_pct",
        F.coalesce(F.col("publisher_weight"), F.lit(0).cast("long")).alias("publisher_weight"),
        F.coalesce(F.col("impact"), F.lit(0).cast("long")).alias("impact"))


def unseen(signals: DataFrame, seen: DataFrame) -> DataFrame:
    seen = seen.select(*[F.col(k).alias(f"_{k}") for k in ARTICLE])
    return signals.join(seen, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in ARTICLE], "left_anti")


def append_new(spark: SparkSession, signals: DataFrame, path: str) -> DataFrame:
    """Append signals of articles not stored yet; never revise stored rows.

    An article is its ticker, publish time and title: ``unique_id`` leaves out
    the title, so two articles of one minute may share it.
    """
    if io._exists(spark, path):
        signals = unseen(signals, spark.read.parquet(path))
    io.write_append(signals, path)
    return spark.read.parquet(path)


def run(spark: SparkSession, d: Derived, folder: str) -> DataFrame:
    facts_path = f"{folder}/article_facts"
    facts = article_facts.run(spark, d, facts_path, article_facts.WITHOUT_TEXTS)
    return append_new(spark, build(d, facts), f"{folder}/article_signals")


# --- in batches ---------------------------------------------------------------------------

BY_DAY = [T.StructField("batch", T.LongType()), T.StructField("article_day", T.DateType())]


def write_days(rows: DataFrame, path: str, batch_id: int) -> None:
    """Rows with an ``article_day``, by day in a folder for the batch, which a replay of the batch replaces."""
    rows.repartition("article_day").write.mode("overwrite").partitionBy("article_day").parquet(f"{path}/batch={batch_id}")


def read_days(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All that batches wrote to ``path``, with ``batch`` and ``article_day``."""
    return io.read_parquet_or_empty(spark, path, T.StructType(schema.fields + BY_DAY))


def add_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int, folder: str) -> None:
    """Land a batch of news under ``folder`` and store signals for its new articles.

    Means over a day need all its articles, so landed news is read again for
    the days on which the batch has any, and for no other. Of other days one
    row for each ticker is enough. A next day's values are those known when an
    article is first scored. Batches come in the order of their ids, and a
    replay gives the same result, as it looks at earlier batches only.
    """
    landed, summaries, target = (f"{folder}/{name}" for name in ("landed_news", "ticker_days", "article_signals"))
    published = C.round_to_quarter_hour(C.parse_publish_time(F.col("publish_date")))
    write_days(batch.withColumn("article_day", F.to_date(published)).where("article_day IS NOT NULL"), landed, batch_id)
    so_far = read_days(spark, landed, NEWS_RAW).where(F.col("batch") <= batch_id)
    days = [r[0] for r in so_far.where(F.col("batch") == batch_id).select("article_day").distinct().collect()]
    if not days:
        return
    affected = F.col("article_day").isin(days)
    d = Derived(spark, root, news_raw=so_far.where(affected).drop("batch", "article_day"))
    known = read_days(spark, summaries, SUMMARY).where((F.col("batch") < batch_id) & ~affected)
    latest = F.max_by(F.struct(*SUMMARY.names), "batch")  # a day has one summary for each batch with news of it
    known = known.groupBy("ticker", "day").agg(latest.alias("_s")).select("_s.*")
    facts = stored(article_facts.build(d, d.t.publishers, known, article_facts.WITHOUT_TEXTS), "article_facts")
    signals = build(d, facts, known)
    earlier = read_days(spark, target, signals.schema).where((F.col("batch") < batch_id) & affected)
    write_days(unseen(signals, earlier).withColumn("article_day", F.col("day")), target, batch_id)
    write_days(article_facts.day_summaries(facts).withColumn("article_day", F.col("day")), summaries, batch_id)

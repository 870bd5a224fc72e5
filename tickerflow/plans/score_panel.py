"""Step three: the dense ticker-day score panel (overwrite).

Signals are spread over every tracked ticker and every calendar day
between the first and last article day; days without articles get one
filler row.  Thirteen signal columns are filled forward and then backward
per ticker (the back-fill lets later values reach leading gaps, on purpose),
sectors are attached, and four scores are computed:

* AI score: impact x publisher weight, blended half and half with its ticker-day mean;
* sentiment score: 0.5 article + 0.3 ticker-day + 0.2 market sentiment;
* health score: 25 rating (missing rating 2) + 0.5 analyst score
  + 1.25 target score + 6.25 target change;
* composite score: the mean of the three that are present, not rescaled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.derived import Derived
from tickerflow.functions import columns as C
from tickerflow.operators.fills import fill_both_ways
from tickerflow.operators.transforms import drop_null_or_zero
from tickerflow.plans import article_signals
from tickerflow.sources import io

FILL_COLUMNS = [
    "impact", "publisher_weight", "article_sentiment", "daily_avg_ticker_sentiment", "average_market_sentiment",
    "rating_score", "analyst_score", "target_score", "target_pct_change", "diff_60", "fwd_60",
    "day_return_pct", "next_day_return_pct",
]


def densify(signals: DataFrame, tickers: DataFrame) -> DataFrame:
    """Every tracked ticker x every day of the article span; filler rows where a day has none."""
    arts = signals.withColumn("date", F.to_date("publish_date"))
    universe = tickers.select("ticker").distinct()
    lo, hi = arts.agg(F.min("date")).scalar(), arts.agg(F.max("date")).scalar()
    grid = universe.select("ticker", F.explode(F.sequence(lo, hi)).alias("date"))
    real = arts.join(universe, "ticker", "left_semi")
    missing = grid.join(real.select("ticker", "date").distinct(), ["ticker", "date"], "left_anti")
    fill = missing.select(
        F.concat(F.col("ticker"), F.lit("_"), F.date_format("date", "yyyyMMdd"), F.lit("_fill")).alias("unique_id"),
        "ticker", "date", F.col("date").cast("timestamp_ntz").alias("publish_date"))
    return real.unionByName(fill, allowMissingColumns=True)


def build(signals: DataFrame, tickers: DataFrame) -> DataFrame:
    panel = densify(signals, tickers).where("ticker IS NOT NULL AND date IS NOT NULL").select(
        "unique_id", "ticker", "date", "publish_date", "title", *FILL_COLUMNS)
    # With the title in the order, both steps of the fill read the same columns, so Spark deals the panel out once.
    panel = fill_both_ways(panel, FILL_COLUMNS, order=("publish_date", "unique_id", "title"))
    sectors = tickers.select("ticker", F.col("sector").alias("stock_category"))
    panel = panel.join(sectors, "ticker", "left")
    initial_ai = (F.col("impact") * F.col("publisher_weight")).cast("double")
    # The fill has dealt the panel out by ticker and day, so this mean moves no rows.
    panel = panel.withColumn("_ai", initial_ai).withColumn(
        "daily_avg_ai_score", F.avg("_ai").over(Window.partitionBy("ticker", "date")))
    sentiment = (0.5 * F.col("article_sentiment") + 0.3 * F.col("daily_avg_ticker_sentiment")
                 + 0.2 * F.col("average_market_sentiment"))
    health = (25 * F.coalesce(F.col("rating_score"), F.lit(2)) + 0.5 * F.col("analyst_score")
              + 1.25 * F.col("target_score") + 6.25 * F.col("target_pct_change"))
    panel = (panel.withColumn("ai_score", 0.5 * F.col("_ai") + 0.5 * F.col("daily_avg_ai_score"))
             .withColumn("sentiment_score", sentiment).withColumn("health_score", health))
    utc = C.desk_to_utc(F.col("publish_date"))
    return panel.select(
        "unique_id", "publish_date", utc.alias("publish_date_utc"), F.to_date(utc).alias("date_utc"), "date",
        "ticker", "title", F.coalesce(F.col("stock_category"), F.lit("Unknown")).alias("stock_category"),
        "ai_score", "daily_avg_ai_score", "sentiment_score", "health_score",
        C.row_mean(F.col("ai_score"), F.col("sentiment_score"), F.col("health_score")).alias("composite_score"),
        F.col("diff_60").alias("relative_1hr_change"), F.col("fwd_60").alias("open_1hr_change"),
        "day_return_pct", "next_day_return_pct")


def run(spark: SparkSession, d: Derived, folder: str) -> DataFrame:
    signals = article_signals.run(spark, d, folder)
    path = f"{folder}/score_panel"
    io.write_overwrite(build(signals, d.t.tickers), path)
    return spark.read.parquet(path)


def store_complete_rows(spark: SparkSession, panel: DataFrame, path: str) -> DataFrame:
    """Replace the table that regression studies read: panel rows without a NULL or a 0, values unchanged.

    Filler rows, indices and tickers without a sector are never among them.
    """
    complete = drop_null_or_zero(panel.select(
        "unique_id", "ticker", "date", "date_utc", "publish_date", "title",
        F.nullif("stock_category", F.lit("Unknown")).alias("sector"), "ai_score",
        F.col("daily_avg_ai_score").alias("daily_ai_score"), "sentiment_score", "health_score", "composite_score",
        F.col("relative_1hr_change").alias("diff_60"), F.col("open_1hr_change").alias("fwd_60"),
        F.col("day_return_pct").alias("day_return"), F.col("next_day_return_pct").alias("next_return")))
    io.write_overwrite(complete, path)
    return spark.read.parquet(path)

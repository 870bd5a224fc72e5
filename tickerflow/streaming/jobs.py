"""Streaming staging, filing archive, alerts and incremental signals."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import filings, news
from tickerflow.operators.transforms import conform_schema
from tickerflow.plans import article_signals as signals_plan
from tickerflow.sources import io
from tickerflow.sources.tables import FILINGS, NEWS_RAW, table_path

STAGED_STREAM_COLUMNS = ["grp", "ticker", "publish_date", "title", "link", "summary_sentiment",
                         "reliability_score", "lexical_diversity"]
# The landed columns from which those are made.
LANDED_STREAM_COLUMNS = ["feed", "ticker", "publish_date", "title", "link", "summary", "summary_polarity", "fetched_at"]


def read_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over a Parquet folder (or a single landed file) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if io.is_file(spark, source):
        # A single landed file: stream its folder, restricted to that file name.
        source, _, name = source.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(source)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def store_batch(rows: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch to a folder of its own, so that a replay replaces what it wrote before."""
    rows.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")


def read_batches(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(target).select(*columns)


def first_arrivals(stream: DataFrame, keys: list[str], days: int) -> DataFrame:
    """The first row of each key, for keys whose repeats all arrive within ``days`` days.

    Spark keeps the keys seen as streaming state and forgets each one ``days``
    days after it first arrived. Time is when a row arrives, not when it was
    published, so rows may come in any order and none is too late to be kept.
    """
    return (stream.withColumn("_arrived_at", F.current_timestamp()).withWatermark("_arrived_at", f"{days} days")
            .dropDuplicatesWithinWatermark(keys).drop("_arrived_at"))


# --- staging --------------------------------------------------------------------------

def stage_batch(raw_batch: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Both staging groups of one micro-batch, one row per (grp, ticker, publish_date)."""
    a = news.stage_multi_headline(raw_batch, lexicon).withColumn("grp", F.lit("a"))
    b = news.stage_search(raw_batch).withColumn("grp", F.lit("b"))
    return a.unionByName(b).select(*STAGED_STREAM_COLUMNS)


def ingest_news_stream(spark: SparkSession, source: str, lexicon: DataFrame, target: str, checkpoint: str,
                       late_days: int = 30) -> None:
    """Append each (grp, ticker, publish_date) key once, across runs and restarts.

    An article is polled for at most ``late_days`` days after it appeared. The
    stored history is never read, so a batch costs the same however long it is.
    """
    lexicon = lexicon.cache()
    usable = news.with_staging_key(read_stream(spark, source, NEWS_RAW)).select(*news.STAGING_KEY, *LANDED_STREAM_COLUMNS)
    new = first_arrivals(usable, news.STAGING_KEY, late_days).drop(*news.STAGING_KEY)

    def stage(batch: DataFrame, batch_id: int) -> None:
        # Staging looks at the other landed columns to choose among the rows of a key, and each key has one row here.
        store_batch(stage_batch(conform_schema(batch, NEWS_RAW), lexicon), target, batch_id)

    run_available(new, stage, checkpoint)


def ingest_news(spark: SparkSession, root: str, folder: str) -> DataFrame:
    target = os.path.join(folder, "staged")
    lexicon = spark.read.parquet(table_path(root, "lexicon"))
    ingest_news_stream(spark, table_path(root, "news_raw"), lexicon, target, os.path.join(folder, "_checkpoint"))
    return read_batches(spark, target, STAGED_STREAM_COLUMNS)


# --- filing archive ------------------------------------------------------------------------

def archive_filings_stream(spark: SparkSession, source: str, target: str, checkpoint: str) -> None:
    """Append each complete filing once; its key is remembered for good, since a feed may repeat it at any time."""
    complete = filings.complete_filings(read_stream(spark, source, FILINGS)).dropDuplicates(filings.FILING_KEY)
    run_available(complete, lambda batch, batch_id: store_batch(batch, target, batch_id), checkpoint)


def archive_filings(spark: SparkSession, root: str, folder: str) -> DataFrame:
    target = os.path.join(folder, "filing_history")
    archive_filings_stream(spark, table_path(root, "filings"), target, os.path.join(folder, "_checkpoint"))
    return read_batches(spark, target, filings.FILING_FIELDS)


# --- alerts --------------------------------------------------------------------------

def watchlist_alerts_stream(spark: SparkSession, news_source: str, filings_source: str, tickers: DataFrame,
                            outbox: str, checkpoint: str) -> None:
    """One alert for each link of a watched ticker in the filing and news streams.

    Links are remembered as streaming state without expiry, so stored alerts
    are never read again.
    """
    candidates = filings.alert_candidates(read_stream(spark, filings_source, FILINGS),
                                          read_stream(spark, news_source, NEWS_RAW), tickers)
    new = filings.label_alerts(candidates.dropDuplicates(["info"])).select(*filings.ALERT_COLUMNS)
    run_available(new, lambda batch, batch_id: store_batch(batch, outbox, batch_id), checkpoint)


def watchlist_alerts(spark: SparkSession, root: str, folder: str) -> DataFrame:
    outbox = os.path.join(folder, "outbox")
    tickers = spark.read.parquet(table_path(root, "tickers"))
    watchlist_alerts_stream(spark, table_path(root, "news_raw"), table_path(root, "filings"), tickers, outbox,
                            os.path.join(folder, "_checkpoint"))
    return read_batches(spark, outbox, filings.ALERT_COLUMNS)


# --- incremental signals ------------------------------------------------------------------

def article_signals_stream(spark: SparkSession, source: str, root: str, folder: str) -> None:
    """Land news under ``folder`` and score its new articles; other tables are read from ``root``."""
    run_available(read_stream(spark, source, NEWS_RAW),
                  lambda batch, batch_id: signals_plan.add_batch(spark, root, batch, batch_id, folder),
                  f"{folder}/_checkpoint")


def article_signals(spark: SparkSession, root: str, folder: str) -> DataFrame:
    article_signals_stream(spark, table_path(root, "news_raw"), root, folder)
    return spark.read.parquet(f"{folder}/article_signals").drop("batch", "article_day")

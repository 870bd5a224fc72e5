"""Declared schemas of the landed tables and a reader for a data folder.

Each landed table is one Parquet dataset ``<root>/<name>.parquet``.  Reading
through :class:`Tables` keeps scans lazy: Catalyst prunes columns and pushes
filters into each scan, so a job that needs two columns of ``news_raw``
reads only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NEWS_RAW = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("publish_date", T.StringType()),
    T.StructField("related_tickers", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("overall_sentiment_score", T.DoubleType()),
    T.StructField("overall_sentiment_label", T.StringType()),
    T.StructField("summary_polarity", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

QUOTE_POLLS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("polled_at", T.StringType()),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("previous_close", T.DoubleType()),
    T.StructField("percent_difference", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

FILINGS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("cik", T.StringType()),
    T.StructField("form_type", T.StringType()),
    T.StructField("filing_date", T.StringType()),
    T.StructField("accession_number", T.StringType()),
    T.StructField("filing_url", T.StringType()),
    T.StructField("seen_on", T.DateType()),
])

LANDED_TABLES = (
    "news_raw", "landed_payloads", "quote_polls", "daily_bars", "stock_ratings",
    "analyst_snapshots", "filings", "impact_replies", "news_pages", "tickers",
    "publishers", "lexicon",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class Tables:
    """Lazy access to the landed tables under one data folder."""

    def __init__(self, spark: SparkSession, root: str, given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._cache = dict(given or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in LANDED_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(table_path(self.root, name))
        return self._cache[name]

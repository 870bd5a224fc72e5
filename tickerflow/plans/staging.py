"""Load steps: staging news, storing replies, archiving filings, alert history.

Every load is a batch ``left_anti`` against what is already stored,
followed by an append, so re-running a load on the same input appends
nothing.  Counts are gathered with ``DataFrame.observe`` during the write
itself instead of extra passes over the data.
"""

from __future__ import annotations

import dataclasses
import logging
import os
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.functions import columns as C
from tickerflow.operators import filings, news, pages
from tickerflow.operators.common import with_kind
from tickerflow.session import new_work_dir
from tickerflow.sources import io
from tickerflow.operators.signals import headline_impact

STAGED_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("ticker", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("summary", T.StringType()),
    T.StructField("publisher", T.StringType()), T.StructField("link", T.StringType()),
    T.StructField("publish_date", T.TimestampNTZType()), T.StructField("type", T.StringType()),
    T.StructField("related_tickers", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("overall_sentiment_label", T.StringType()),
    T.StructField("overall_sentiment_score", T.DoubleType()),
    T.StructField("summary_sentiment", T.DoubleType()), T.StructField("title_sentiment", T.DoubleType()),
    T.StructField("reliability_score", T.DoubleType()), T.StructField("lexical_diversity", T.DoubleType()),
])

STAGED_HISTORY_SCHEMA = T.StructType([*STAGED_SCHEMA.fields, T.StructField("publish_day", T.DateType())])

SCORED_HISTORY_SCHEMA = T.StructType([
    *STAGED_HISTORY_SCHEMA.fields, T.StructField("title_compound", T.DoubleType()),
    T.StructField("summary_polarity", T.DoubleType()), T.StructField("summary_compound", T.DoubleType()),
    T.StructField("word_count", T.LongType()),
])

FILING_HISTORY_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("cik", T.StringType()),
    T.StructField("form_type", T.StringType()), T.StructField("filing_date", T.DateType()),
    T.StructField("accession_number", T.StringType()), T.StructField("filing_url", T.StringType()),
])

ALERT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in filings.ALERT_COLUMNS])

FILES_PER_DAY = 4

LOG = logging.getLogger("tickerflow.loads")

REPLY_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("reply", T.StringType()), T.StructField("replied_at", T.TimestampType()),
])


@dataclasses.dataclass
class LoadReport:
    table: DataFrame
    read: int | None = None
    kept: int | None = None

    @property
    def removed(self) -> int | None:
        if self.read is None or self.kept is None:
            return None
        return self.read - self.kept


def observed_rows(observation: Observation) -> int:
    """The rows counted while a write ran; Spark leaves out the count of a step that it finds empty."""
    try:
        return observation.get.get("n", 0)
    except Py4JJavaError:
        return 0


def append_and_read(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Append to a fresh table folder and return it read back."""
    path = new_work_dir(spark, purpose)
    io.write_append(df, path)
    return spark.read.parquet(path)


def append_bars(spark: SparkSession, bars: DataFrame, history_path: str) -> DataFrame:
    """Append cleaned bars of days not stored yet; returns the whole history.

    The history holds prices only. Returns are computed from it, because the
    next day's return of a stored bar is known only once that day is appended.
    """
    history = io.read_parquet_or_empty(spark, history_path, bars.schema)
    io.write_append(bars.join(history, ["ticker", "trade_date"], "left_anti").select(*bars.columns), history_path)
    return spark.read.schema(bars.schema).parquet(history_path)


def overwrite_if_rows(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the table only when the new result has rows; return the stored table."""
    io.write_overwrite(df, path, keep_when_empty=True)
    if not io._exists(spark, path):
        return spark.createDataFrame([], df.schema)
    return spark.read.parquet(path)


def stage_news(spark: SparkSession, raw: DataFrame, lexicon: DataFrame, group: str, history_path: str,
               keep_scores: bool = False) -> LoadReport:
    """Stage one feed group ('a': multi and headline, 'b': search) into its history.

    Keys already in the history are skipped and the batch is deduplicated on
    (ticker, publish_date); rows read, kept and removed are reported. With
    ``keep_scores`` all text scores are stored beside the staged columns.
    """
    history = io.read_parquet_or_empty(spark, history_path, STAGED_HISTORY_SCHEMA)
    feeds = ["multi", "headline"] if group == "a" else ["search"]
    seen = Observation(f"read_{group}")
    batch = raw.where(F.col("feed").isin(feeds)).observe(seen, F.count(F.lit(1)).alias("n"))
    if group == "a":
        staged = news.stage_multi_headline(batch, lexicon, history, keep_scores)
    else:
        staged = news.stage_search(batch, history, lexicon if keep_scores else None)
    kept = Observation(f"kept_{group}")
    staged = staged.withColumn(news.HISTORY_PARTITION, F.to_date("publish_date"))
    # A day's rows go to a few tasks, whatever the number of tasks before.
    staged = staged.repartition(news.HISTORY_PARTITION, F.pmod(F.hash("ticker"), F.lit(FILES_PER_DAY)))
    io.write_append(staged.observe(kept, F.count(F.lit(1)).alias("n")), history_path,
                    partition_by=[news.HISTORY_PARTITION])
    table = io.read_parquet_or_empty(spark, history_path, STAGED_HISTORY_SCHEMA).select(*news.STAGED_COLUMNS)
    report = LoadReport(table, read=observed_rows(seen), kept=observed_rows(kept))
    LOG.info("staged group %s: read %s, kept %s, removed %s", group, report.read, report.kept, report.removed)
    return report


def enrich_news_tables(spark: SparkSession, raw: DataFrame, lexicon: DataFrame, folder: str) -> DataFrame:
    """Stage both groups from an empty history, score them and replace the two news tables.

    Texts are scored while they are staged, where the rows of a ticker and time
    lie together, and are not shuffled for it again.
    """
    a_hist, b_hist = os.path.join(folder, "staged_a"), os.path.join(folder, "staged_b")
    stage_news(spark, raw, lexicon, "a", a_hist, keep_scores=True)
    stage_news(spark, raw, lexicon, "b", b_hist, keep_scores=True)
    staged = [io.read_parquet_or_empty(spark, path, SCORED_HISTORY_SCHEMA).drop(news.HISTORY_PARTITION)
              for path in (a_hist, b_hist)]
    a = news.enrich(staged[0], lexicon, "a", recompute_polarity=False)
    b = news.enrich(staged[1], lexicon, "b", recompute_polarity=True)
    io.write_overwrite(a, os.path.join(folder, "news_a"))
    io.write_overwrite(b, os.path.join(folder, "news_b"))
    return spark.read.parquet(os.path.join(folder, "news_a")).unionByName(
        spark.read.parquet(os.path.join(folder, "news_b")))


def request_replies(spark: SparkSession, pending: DataFrame, reply_path: str,
                    scorer: Callable[[list[str], list[str]], list[str | None]] | None = None) -> int:
    """Ask a caller-supplied scorer for replies to pending (ticker, title) pairs and store them.

    ``scorer(tickers, titles) -> replies`` runs inside tasks on Arrow batches
    (``mapInPandas``); its replies are appended to the reply table before any
    score is computed from them.  Without a scorer nothing is requested.
    Returns the number of stored new replies.
    """
    if scorer is None:
        return 0

    def ask(batches):
        import pandas as pd
        for pdf in batches:
            replies = scorer(pdf["ticker"].tolist(), pdf["title"].tolist())
            yield pd.DataFrame({"ticker": pdf["ticker"], "title": pdf["title"], "reply": replies,
                                "replied_at": pd.Timestamp.now(tz="UTC")})

    new = pending.select("ticker", "title").mapInPandas(ask, REPLY_SCHEMA)
    stored = Observation("replies_stored")
    io.write_append(new.observe(stored, F.count(F.lit(1)).alias("n")), reply_path)
    return observed_rows(stored)


def store_then_score_replies(spark: SparkSession, replies: DataFrame, reply_path: str) -> DataFrame:
    """Append replies not yet stored, then score from the stored table only.

    Scores never come from a reply that was not written first, so a retried
    task cannot change a score.
    """
    stored = io.read_parquet_or_empty(spark, reply_path, REPLY_SCHEMA)
    keys = REPLY_SCHEMA.names
    known = stored.select(*[F.col(k).alias(f"_{k}") for k in keys])
    new = (replies.select(*keys).join(known, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_anti")
           .distinct())
    io.write_append(new, reply_path)
    return headline_impact(spark.read.parquet(reply_path)).select("ticker", "title", "reply", "impact")


def archive_filings(spark: SparkSession, filings_df: DataFrame, history_path: str) -> LoadReport:
    """Append complete filings whose key is new to the filing history."""
    history = io.read_parquet_or_empty(spark, history_path, FILING_HISTORY_SCHEMA)
    rows = filings.archive_filings(filings_df, history)
    kept = Observation("filings_kept")
    io.write_append(rows.observe(kept, F.count(F.lit(1)).alias("n")), history_path)
    return LoadReport(spark.read.parquet(history_path), kept=observed_rows(kept))


def send_alerts(spark: SparkSession, filings_df: DataFrame, raw: DataFrame, tickers: DataFrame,
                history_path: str) -> LoadReport:
    """Append new watched links to the alert history (checked by link alone)."""
    sent = io.read_parquet_or_empty(spark, history_path, ALERT_SCHEMA)
    rows = filings.watchlist_alerts(filings_df, raw, tickers, sent)
    kept = Observation("alerts_kept")
    io.write_append(rows.observe(kept, F.count(F.lit(1)).alias("n")), history_path)
    return LoadReport(spark.read.parquet(history_path), kept=observed_rows(kept))


def write_outbox(spark: SparkSession, rendered: DataFrame, outbox_path: str) -> DataFrame:
    """Write rendered alerts to the outbox table; delivery happens elsewhere."""
    io.write_append(rendered, outbox_path)
    return spark.read.parquet(outbox_path)


def summarized_headlines(raw: DataFrame, page_table: DataFrame, tickers: DataFrame) -> DataFrame:
    """Tracked headline articles tagged Tech/General with a page summary in place of the summary."""
    heads = with_kind(raw.where(F.col("feed") == "headline"), tickers)
    summaries = pages.summarize_pages(pages.page_texts(raw, page_table))
    rows = heads.join(summaries.withColumnRenamed("summary", "_page_summary"), "link", "left")
    return rows.select(
        "ticker", "title", "publisher", "link",
        F.when(F.col("link").isNull(), F.lit(pages.PLACEHOLDER)).otherwise(F.col("_page_summary")).alias("summary"),
        "type", "related_tickers",
        F.when(F.col("kind") == "index", "General").otherwise("Tech").alias("category"),
        C.parse_publish_time(F.col("publish_date")).alias("publish_date"))


def ensure_all_tables(spark: SparkSession, warehouse: str) -> DataFrame:
    """Create every target table (and the warehouse folder) when absent; list them."""
    from tickerflow.plans.schemas import TARGET_TABLES
    rows = []
    for name, schema in TARGET_TABLES.items():
        path = os.path.join(warehouse, name)
        created = io.ensure_table(spark, path, schema)
        rows.append((name, path, created, len(schema.fields), spark.read.parquet(path).schema.simpleString()))
    return spark.createDataFrame(rows, "table string, path string, created boolean, n_columns int, schema string")

"""Filing archive and watchlist alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions import columns as C
from tickerflow.operators.common import pick_one
from tickerflow.operators.transforms import anti_join_new

FILING_FIELDS = ["ticker", "cik", "form_type", "filing_date", "accession_number", "filing_url"]
FILING_KEY = ["ticker", "filing_date", "form_type"]
ALERT_COLUMNS = ["ticker", "notification", "type", "info", "date", "source"]
NOTIFICATION = "News Notification"
ALERT_TYPE = "Informational"


def complete_filings(filings: DataFrame) -> DataFrame:
    """Rows with every field present and non-empty and a valid yyyy-MM-dd filing date."""
    cond = F.lit(True)
    for c in FILING_FIELDS:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != "")
    return (filings.where(cond)
            .withColumn("filing_date", C.parse_iso_date(F.col("filing_date")))
            .where(F.col("filing_date").isNotNull())
            .select(*FILING_FIELDS))


def archive_filings(filings: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Complete filings whose key is not yet stored; one per key (smallest accession)."""
    rows = complete_filings(filings)
    if history is not None:
        rows = anti_join_new(rows, history, FILING_KEY, bound_col="filing_date")
    order = [F.col("accession_number"), F.col("cik"), F.col("filing_url")]
    return pick_one(rows, FILING_KEY, order, ["cik", "accession_number", "filing_url"]).select(*FILING_FIELDS)


def alert_candidates(filings: DataFrame, news: DataFrame, tickers: DataFrame) -> DataFrame:
    """Filings and landed news as (ticker, info, date, source), watched tickers only, link present."""
    sec = filings.select("ticker", F.col("filing_url").alias("info"), F.col("filing_date").alias("date"),
                         F.lit("SEC").alias("source"))
    articles = news.select("ticker", F.col("link").alias("info"), F.col("publish_date").alias("date"),
                           F.col("publisher").alias("source"))
    watched = tickers.where(F.col("watched")).select("ticker").distinct()
    rows = sec.unionByName(articles).where(F.col("info").isNotNull())
    return rows.join(watched, "ticker", "left_semi")


def label_alerts(rows: DataFrame) -> DataFrame:
    return rows.select("ticker", F.lit(NOTIFICATION).alias("notification"), F.lit(ALERT_TYPE).alias("type"),
                       "info", "date", "source")


def watchlist_alerts(filings: DataFrame, news: DataFrame, tickers: DataFrame,
                     sent: DataFrame | None = None) -> DataFrame:
    """New watched links, one per (ticker, link): smallest date text, then source (NULL last)."""
    rows = alert_candidates(filings, news, tickers)
    if sent is not None:
        rows = rows.join(sent.select("info").distinct(), "info", "left_anti")
    order = [F.col("date").isNull(), F.col("date"), F.col("source").isNull(), F.col("source")]
    best = pick_one(rows, ["ticker", "info"], order, ["date", "source"])
    return label_alerts(best).select(*ALERT_COLUMNS)


def render_alerts(alerts: DataFrame) -> DataFrame:
    """E-mail subject and seven-line body per alert; NULL values are written 'None'."""
    def v(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("None"))
    body = F.concat_ws("\n", F.lit("New Notification:"),
                       F.concat(F.lit("Ticker: "), v("ticker")),
                       F.concat(F.lit("Notification: "), v("notification")),
                       F.concat(F.lit("Type: "), v("type")),
                       F.concat(F.lit("Info: "), v("info")),
                       F.concat(F.lit("Date: "), v("date")),
                       F.concat(F.lit("Source: "), v("source")))
    return alerts.select("ticker", "info",
                         F.concat(F.lit("New Notification for "), v("ticker")).alias("subject"),
                         body.alias("body"))


# --- expected-result statements (DuckDB) stating what the jobs above return ----------------------

ARCHIVE_FILINGS_SQL = """
WITH complete AS (
  SELECT ticker, cik, form_type, {filing_date} AS filing_date, accession_number, filing_url FROM filings
  WHERE ticker <> '' AND cik <> '' AND form_type <> '' AND filing_date <> '' AND accession_number <> ''
    AND filing_url <> ''
)
SELECT ticker, cik, form_type, filing_date, accession_number, filing_url FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, filing_date, form_type
                               ORDER BY accession_number, cik, filing_url) AS rn
  FROM complete WHERE filing_date IS NOT NULL)
WHERE rn = 1""".format(filing_date=C.ISO_DATE_SQL.format(col="filing_date"))

_ALERTS_CTE = """
candidates AS (
  SELECT * FROM (
    SELECT ticker, filing_url AS info, filing_date AS date, 'SEC' AS source FROM filings
    UNION ALL
    SELECT ticker, link, publish_date, publisher FROM news_raw)
  WHERE info IS NOT NULL AND ticker IN (SELECT ticker FROM tickers WHERE watched)
),
alerts AS (
  SELECT ticker, 'News Notification' AS notification, 'Informational' AS type, info, date, source FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, info ORDER BY date NULLS LAST, source NULLS LAST) AS rn
    FROM candidates)
  WHERE rn = 1
)"""

WATCHLIST_ALERTS_SQL = "WITH " + _ALERTS_CTE + "\nSELECT * FROM alerts"

RENDER_ALERTS_SQL = "WITH " + _ALERTS_CTE + """
SELECT ticker, info, 'New Notification for ' || coalesce(ticker, 'None') AS subject,
  'New Notification:' || chr(10) || 'Ticker: ' || coalesce(ticker, 'None') || chr(10)
  || 'Notification: ' || notification || chr(10) || 'Type: ' || type || chr(10)
  || 'Info: ' || coalesce(info, 'None') || chr(10) || 'Date: ' || coalesce(date, 'None') || chr(10)
  || 'Source: ' || coalesce(source, 'None') AS body
FROM alerts"""

"""Prices: cleaned daily bars, intraday quote grid and forward returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions import columns as C
from tickerflow.operators.common import in_universe, pick_one, with_kind

FORWARD_MINUTES = (15, 30, 45, 60)

BAR_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume", "ret", "next_ret"]


def clean_bars(daily_bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """One bar per tracked ticker and day, stock rows without a close dropped.

    Whole-row repeats collapse; a re-downloaded day keeps the greatest close
    (NULL lowest), then greatest volume.  Reduction is a hash aggregate on
    (ticker, trade_date), so it is partially aggregated before the shuffle.
    """
    bars = (in_universe(daily_bars, tickers)
            .withColumn("trade_date", C.parse_iso_date(F.col("trade_date")))
            .where(F.col("trade_date").isNotNull()))
    order = [F.col("close").isNull(), -F.col("close"), F.col("volume").isNull(), -F.col("volume"),
             F.col("open"), F.col("high"), F.col("low")]
    one = pick_one(bars, ["ticker", "trade_date"], order, ["open", "high", "low", "close", "volume"])
    kept = with_kind(one, tickers).where(~((F.col("kind") == "stock") & F.col("close").isNull()))
    return kept.drop("kind")


def bar_returns(daily_bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Cleaned bars with their returns."""
    return with_returns(clean_bars(daily_bars, tickers))


def with_returns(bars: DataFrame) -> DataFrame:
    """Bars with close-to-close return and the next row's return.

    The window is per ticker over daily rows, so a partition holds at most
    one row per calendar day regardless of news volume.
    """
    w = Window.partitionBy("ticker").orderBy("trade_date")
    prev = F.lag("close").over(w)
    bars = bars.withColumn("ret", F.try_divide(F.col("close") - prev, prev))
    bars = bars.withColumn("ret", F.when(prev != 0, F.col("ret")))
    return bars.withColumn("next_ret", F.lead("ret").over(w)).select(*BAR_COLUMNS)


def universe_daily_return(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Equal-weight mean return of stocks per trade date (NULL return counts 0)."""
    stocks = with_kind(bars, tickers).where(F.col("kind") == "stock")
    return (stocks.groupBy("trade_date")
            .agg(F.avg(F.coalesce(F.col("ret"), F.lit(0.0))).alias("avg_ret"),
                 F.count(F.lit(1)).alias("n_tickers")))


def latest_quote_snapshot(bars: DataFrame, as_of) -> DataFrame:
    """Latest bar per ticker as a quote stamped with the poll time (UTC-7)."""
    w = Window.partitionBy("ticker").orderBy("trade_date")
    with_prev = bars.withColumn("previous_close", F.lag("close").over(w))
    latest = pick_one(with_prev, ["ticker"], [-F.unix_date(F.col("trade_date"))],
                      ["trade_date", "close", "open", "high", "low", "volume", "previous_close"])
    polled = C.utc_instant_to_desk(F.lit(as_of).cast("timestamp"))
    return latest.select(
        "ticker", polled.alias("polled_at"), F.col("close").alias("current_price"), "open", "high", "low",
        "volume", "previous_close",
        F.when(F.col("previous_close") != 0, F.col("close") / F.col("previous_close") - 1).alias("percent_difference"))


def pivot_bars(bars: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """One row per date: close, volume and percent change (x100) per listed ticker."""
    wanted = bars.where(F.col("ticker").isin(list(symbols)))
    wide = (wanted.groupBy("trade_date").pivot("ticker", list(symbols))
            .agg(F.first("close").alias("close"), F.first("volume").alias("volume"),
                 F.first(F.col("ret") * 100).alias("pct")))
    out = [F.col("trade_date")]
    for s in symbols:
        prefix = s.lstrip("^").lower()
        for field, cast in (("close", "double"), ("volume", "bigint"), ("pct", "double")):
            out.append(F.col(f"`{s}_{field}`").cast(cast).alias(f"{prefix}_{field}"))
    return wide.select(*out)


def unpivot_bars(wide: DataFrame, symbols: Sequence[str], tickers: DataFrame,
                 fields: Sequence[str] = ("close", "volume", "pct")) -> DataFrame:
    """Wide per-date columns (``<prefix>_<field>``) back to one row per (ticker, date).

    Rows whose fields are all NULL are dropped (the ticker had no bar that
    day); stock rows without a close are dropped, index rows are kept.
    """
    parts = []
    for s in symbols:
        prefix = s.lstrip("^").lower()
        parts.append(F.struct(F.lit(s).alias("ticker"),
                              *[F.col(f"{prefix}_{f}").alias(f) for f in fields]))
    long = wide.select("trade_date", F.inline(F.array(*parts)))
    present = F.lit(False)
    for f in fields:
        present = present | F.col(f).isNotNull()
    long = with_kind(long.where(present), tickers)
    return long.where(~((F.col("kind") == "stock") & F.col("close").isNull())).drop("kind")


WIDE_FIELDS = {"open": "double", "high": "double", "low": "double", "close": "double", "volume": "bigint"}


def long_bars(wide: DataFrame, tickers: DataFrame, header: DataFrame | None = None) -> DataFrame:
    """A wide download (``trade_date`` and columns named ``<ticker>_<field>``) as one bar per date and ticker.

    With thousands of tickers, columns are too many for a table's schema.
    ``wide`` then has a line's texts as ``cells``, and ``header``, of one row,
    the column names in the same order as ``names``. Tickers are taken from the
    names as they are. Stocks without a close are left out; indices stay, even
    without any value.
    """
    if header is None:
        names = [c for c in wide.columns if c != "trade_date"]
        lines = wide.select("trade_date", F.array(*[F.lit(c) for c in names]).alias("names"),
                            F.array(*[F.col(f"`{c}`").cast("string") for c in names]).alias("cells"))
    else:
        lines = wide.crossJoin(F.broadcast(header))
    ticker = F.regexp_replace("names", "_[^_]*$", "")
    cells = lines.select("trade_date", F.inline(F.arrays_zip("names", "cells"))).select(
        "trade_date", ticker.alias("ticker"), F.substring_index("names", "_", -1).alias("_field"), "cells")
    long = cells.groupBy("trade_date", "ticker").agg(
        *[F.max(F.when(F.col("_field") == f, F.col("cells"))).cast(t).alias(f) for f, t in WIDE_FIELDS.items()])
    return (with_kind(long, tickers).where((F.col("kind") != "stock") | F.col("close").isNotNull())
            .select("ticker", "trade_date", *WIDE_FIELDS))


def simple_moving_average(bars: DataFrame, windows: Sequence[int] = (20, 50)) -> DataFrame:
    """Row-count moving averages of close; NULL until n non-NULL closes exist."""
    base = Window.partitionBy("ticker").orderBy("trade_date")
    out = bars.select("ticker", "trade_date", "close")
    for n in windows:
        w = base.rowsBetween(-(n - 1), 0)
        out = out.withColumn(f"sma_{n}", F.when(F.count("close").over(w) == n, F.avg("close").over(w)))
    return out


def quote_minute_grid(quote_polls: DataFrame) -> DataFrame:
    """One quote per (ticker, wall-clock minute): the earliest poll, then highest price."""
    polls = (quote_polls.withColumn("polled_at", C.parse_wall_clock_seconds(F.col("polled_at")))
             .where(F.col("polled_at").isNotNull())
             .withColumn("minute", F.date_trunc("minute", F.col("polled_at")).cast("timestamp_ntz")))
    order = [F.col("polled_at"), F.col("current_price").isNull(), -F.col("current_price")]
    fields = ["polled_at", "current_price", "open", "high", "low", "previous_close",
              "percent_difference", "volume"]
    return pick_one(polls, ["ticker", "minute"], order, fields).select("ticker", "minute", *fields)


def quotes_by_day(grid: DataFrame, minutes: Sequence[int] = FORWARD_MINUTES) -> DataFrame:
    """Per (ticker, day) its quotes by minute, and those of the next day that a forward return can reach."""
    quote = F.struct("minute", F.struct("current_price", "percent_difference"))
    day = F.to_date("minute")
    reached_from = F.to_date(F.timestamp_add("MINUTE", F.lit(-max(minutes)), F.col("minute")))
    return (grid.select("ticker", F.explode(F.array_distinct(F.array(day, reached_from))).alias("day"), quote.alias("_q"))
            .groupBy("ticker", "day").agg(F.map_from_entries(F.collect_list("_q")).alias("_quotes")))


def article_forward_returns(articles: DataFrame, grid: DataFrame,
                            minutes: Sequence[int] = FORWARD_MINUTES) -> DataFrame:
    """Quote return at the article's quarter hour and k minutes later, and the differences.

    ``articles`` holds distinct (ticker, publish_date, title).
    """
    return with_forward_returns(articles, quotes_by_day(grid, minutes), minutes).select(
        "ticker", "publish_date", "title", "bucket", "current_price", "ret_0",
        *[f"fwd_{k}" for k in minutes], *[f"diff_{k}" for k in minutes])


def with_forward_returns(articles: DataFrame, quotes: DataFrame, minutes: Sequence[int] = FORWARD_MINUTES) -> DataFrame:
    """``articles`` with all their columns, their quarter hour and its day, its quote and the returns from there.

    They meet the quotes (:func:`quotes_by_day`) by ticker and day, as they
    meet all other facts, so one shuffle serves both.
    """
    bucket = C.round_to_quarter_hour(F.col("publish_date"))
    out = articles.withColumn("bucket", bucket).withColumn("day", F.to_date("bucket")).join(quotes, ["ticker", "day"], "left")
    at = lambda k: F.try_element_at(F.col("_quotes"), F.timestamp_add("MINUTE", F.lit(k), F.col("bucket")))
    now = at(0)
    out = out.withColumns({"current_price": now["current_price"], "ret_0": now["percent_difference"], **{
        f"fwd_{k}": F.when(now.isNotNull(), at(k)["percent_difference"]) for k in minutes}}).drop("_quotes")
    return out.withColumns({f"diff_{k}": F.col(f"fwd_{k}") - F.col("ret_0") for k in minutes})


def pad_non_trading_days(bars: DataFrame, article_days: DataFrame) -> DataFrame:
    """Bars plus NULL-priced rows for article (ticker, date) whose date has no bar at all."""
    bar_dates = bars.select("trade_date").distinct()
    pads = (article_days.select("ticker", F.col("date").alias("trade_date")).distinct()
            .join(bar_dates, "trade_date", "left_anti")
            .select("ticker", "trade_date", F.lit(None).cast("double").alias("close"),
                    F.lit(None).cast("double").alias("ret")))
    return bars.select("ticker", "trade_date", "close", "ret").unionByName(pads)


# --- expected-result statements (DuckDB) stating what the jobs above return ----------------------

_CLEAN_BARS_CTE = """
universe AS (SELECT DISTINCT ticker, kind FROM tickers),
raw AS (SELECT DISTINCT * FROM daily_bars WHERE ticker IN (SELECT ticker FROM universe)),
parsed AS (
  SELECT ticker, {trade_date} AS trade_date, open, high, low, close, volume FROM raw
),
one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
                                 ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, open, high, low) AS rn
    FROM parsed WHERE trade_date IS NOT NULL)
  WHERE rn = 1
),
kept AS (
  SELECT o.* FROM one o JOIN universe u USING (ticker)
  WHERE NOT (u.kind = 'stock' AND o.close IS NULL)
),
with_prev AS (
  SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev FROM kept
),
bar_returns AS (
  SELECT ticker, trade_date, open, high, low, close, volume, ret,
         lead(ret) OVER (PARTITION BY ticker ORDER BY trade_date) AS next_ret
  FROM (SELECT *, CASE WHEN prev IS NULL OR prev = 0 OR close IS NULL THEN NULL
                       ELSE (close - prev) / prev END AS ret FROM with_prev)
)""".format(trade_date=C.ISO_DATE_SQL.format(col="trade_date"))

CLEAN_BARS_SQL_CTE = _CLEAN_BARS_CTE

BAR_RETURNS_SQL = "WITH " + _CLEAN_BARS_CTE + """
SELECT ticker, trade_date, open, high, low, close, volume, ret, next_ret FROM bar_returns"""

UNIVERSE_DAILY_RETURN_SQL = "WITH " + _CLEAN_BARS_CTE + """
SELECT b.trade_date, avg(coalesce(b.ret, 0.0)) AS avg_ret, count(*) AS n_tickers
FROM bar_returns b JOIN universe u USING (ticker) WHERE u.kind = 'stock'
GROUP BY b.trade_date"""

PIVOT_BARS_SQL = "WITH " + _CLEAN_BARS_CTE + """
SELECT trade_date,
  max(close) FILTER (WHERE ticker = 'NOVQX') AS novqx_close,
  max(volume) FILTER (WHERE ticker = 'NOVQX') AS novqx_volume,
  max(100 * ret) FILTER (WHERE ticker = 'NOVQX') AS novqx_pct,
  max(close) FILTER (WHERE ticker = '^CMPI') AS cmpi_close,
  max(volume) FILTER (WHERE ticker = '^CMPI') AS cmpi_volume,
  max(100 * ret) FILTER (WHERE ticker = '^CMPI') AS cmpi_pct,
  max(close) FILTER (WHERE ticker = '^BRDI') AS brdi_close,
  max(volume) FILTER (WHERE ticker = '^BRDI') AS brdi_volume,
  max(100 * ret) FILTER (WHERE ticker = '^BRDI') AS brdi_pct
FROM bar_returns WHERE ticker IN ('NOVQX', '^CMPI', '^BRDI')
GROUP BY trade_date"""

SIMPLE_MOVING_AVERAGE_SQL = "WITH " + _CLEAN_BARS_CTE + """
SELECT ticker, trade_date, close,
  CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
  CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50
FROM bar_returns
WINDOW w20 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)"""

LATEST_QUOTE_SNAPSHOT_SQL = "WITH " + _CLEAN_BARS_CTE + """
SELECT ticker, TIMESTAMP '2025-03-14 13:00:00' AS polled_at, close AS current_price, open, high, low, volume,
       prev AS previous_close, CASE WHEN prev <> 0 THEN close / prev - 1 END AS percent_difference
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS last_rn FROM with_prev)
WHERE last_rn = 1"""

_QUOTE_GRID_CTE = """
polls AS (
  SELECT *, date_trunc('minute', polled_ts) AS minute FROM (
    SELECT * REPLACE (polled_at AS polled_at),
           CASE WHEN regexp_full_match(polled_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                THEN try_strptime(polled_at, '%Y-%m-%d %H:%M:%S') END AS polled_ts
    FROM quote_polls)
  WHERE polled_ts IS NOT NULL
),
grid AS (
  SELECT ticker, minute, polled_ts AS polled_at, current_price, open, high, low, previous_close,
         percent_difference, volume
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker, minute
                                     ORDER BY polled_ts, current_price DESC NULLS LAST) AS rn FROM polls)
  WHERE rn = 1
)"""

QUOTE_GRID_SQL_CTE = _QUOTE_GRID_CTE

QUOTE_MINUTE_GRID_SQL = "WITH " + _QUOTE_GRID_CTE + "\nSELECT * FROM grid"

ARTICLE_FORWARD_RETURNS_SQL = "WITH " + _QUOTE_GRID_CTE + """,
arts AS (
  SELECT DISTINCT ticker, publish_ts AS publish_date, title FROM (
    SELECT ticker, title, {publish_ts} AS publish_ts FROM news_raw
    WHERE title IS NOT NULL AND regexp_matches(ticker, '\\S'))
  WHERE publish_ts IS NOT NULL
),
bucketed AS (
  SELECT *, date_trunc('day', publish_date)
      + to_seconds(CAST(floor((hour(publish_date) * 3600 + minute(publish_date) * 60
                               + floor(second(publish_date)) + 450) / 900) * 900 AS BIGINT)) AS bucket
  FROM arts
)
SELECT a.ticker, a.publish_date, a.title, a.bucket, g0.current_price, g0.percent_difference AS ret_0,
  CASE WHEN g0.ticker IS NOT NULL THEN g15.percent_difference END AS fwd_15,
  CASE WHEN g0.ticker IS NOT NULL THEN g30.percent_difference END AS fwd_30,
  CASE WHEN g0.ticker IS NOT NULL THEN g45.percent_difference END AS fwd_45,
  CASE WHEN g0.ticker IS NOT NULL THEN g60.percent_difference END AS fwd_60,
  CASE WHEN g0.ticker IS NOT NULL THEN g15.percent_difference END - g0.percent_difference AS diff_15,
  CASE WHEN g0.ticker IS NOT NULL THEN g30.percent_difference END - g0.percent_difference AS diff_30,
  CASE WHEN g0.ticker IS NOT NULL THEN g45.percent_difference END - g0.percent_difference AS diff_45,
  CASE WHEN g0.ticker IS NOT NULL THEN g60.percent_difference END - g0.percent_difference AS diff_60
FROM bucketed a
LEFT JOIN grid g0 ON g0.ticker = a.ticker AND g0.minute = a.bucket
LEFT JOIN grid g15 ON g15.ticker = a.ticker AND g15.minute = a.bucket + INTERVAL 15 MINUTE
LEFT JOIN grid g30 ON g30.ticker = a.ticker AND g30.minute = a.bucket + INTERVAL 30 MINUTE
LEFT JOIN grid g45 ON g45.ticker = a.ticker AND g45.minute = a.bucket + INTERVAL 45 MINUTE
LEFT JOIN grid g60 ON g60.ticker = a.ticker AND g60.minute = a.bucket + INTERVAL 60 MINUTE""".format(
    publish_ts=C.PUBLISH_TS_SQL.format(col="publish_date"))

PAD_NON_TRADING_DAYS_SQL = "WITH " + _CLEAN_BARS_CTE + """,
article_days AS (
  SELECT DISTINCT ticker, CAST(ts + INTERVAL 7 HOUR AS DATE) AS trade_date FROM (
    SELECT ticker, {publish_ts} AS ts FROM news_raw WHERE ticker IN (SELECT ticker FROM universe))
  WHERE ts IS NOT NULL
)
SELECT ticker, trade_date, close, ret FROM bar_returns
UNION ALL
SELECT ticker, trade_date, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM article_days
WHERE trade_date NOT IN (SELECT trade_date FROM bar_returns)""".format(
    publish_ts=C.PUBLISH_TS_SQL.format(col="publish_date"))

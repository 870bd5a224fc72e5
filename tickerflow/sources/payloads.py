"""Flatten landed provider payloads (JSON text) into tables.

Every payload is parsed with a declared schema through ``from_json``; the
work is per row and needs no shuffle except where one row per key is chosen.
A payload that is not valid JSON yields NULL from ``json_object_keys`` /
``json_array_length``, which is how invalid rows are dropped (``from_json``
alone would give an all-NULL struct).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions import columns as C
from tickerflow.operators.common import pick_one

MULTI_FEED = ("feed array<struct<title:string, summary:string, source:string, url:string, "
              "time_published:string, topics:string, overall_sentiment_score:double, "
              "overall_sentiment_label:string, ticker_sentiment:array<struct<ticker:string>>>>")
HEADLINE_FEED = ("array<struct<title:string, publisher:string, link:string, providerPublishTime:bigint, "
                 "type:string, relatedTickers:array<string>>>")
SEARCH_FEED = ("articles array<struct<title:string, description:string, url:string, publishedAt:string, "
               "source:struct<name:string>>>")
RATING_FIELDS = ("date string, rating string, ratingRecommendation string, ratingScore bigint, "
                 + ", ".join(f"ratingDetails{x}Score bigint, ratingDetails{x}Recommendation string"
                             for x in ("DCF", "ROE", "ROA", "PE", "PB")))
RATINGS = f"array<struct<{RATING_FIELDS.replace(' string', ':string').replace(' bigint', ':bigint')}>>"
RATINGS_ROW = "struct<symbol:string, " + RATINGS[len("array<struct<"):-1]
ANALYST_TREND = ("quoteSummary struct<result:array<struct<recommendationTrend:struct<trend:array<struct<"
                 "strongBuy:bigint, buy:bigint, hold:bigint, sell:bigint, strongSell:bigint>>>>>>")
QUOTE_FIELDS = ("currentPrice double, open double, dayHigh double, dayLow double, volume bigint, "
                "marketCap bigint, previousClose double, targetHighPrice double, targetLowPrice double, "
                "targetMeanPrice double, targetMedianPrice double")
QUOTE_WRAPPED = f"quote struct<{QUOTE_FIELDS.replace(' double', ':double').replace(' bigint', ':bigint')}>"
SUBMISSIONS = ("filings struct<recent:struct<form:array<string>, filingDate:array<string>, "
               "accessionNumber:array<string>>>")
SERIES_KEYS = (("Time Series (Daily)", "daily"), ("Weekly Time Series", "weekly"), ("Monthly Time Series", "monthly"))


def _kind(payloads: DataFrame, kind: str) -> DataFrame:
    return payloads.where(F.col("kind") == kind)


def _is_object(p: Column) -> Column:
    return F.json_object_keys(p).isNotNull()


def _is_array(p: Column) -> Column:
    return F.json_array_length(p).isNotNull()


def _has_key(p: Column, key: str) -> Column:
    return F.array_contains(F.json_object_keys(p), key)


def _multi_articles(payloads: DataFrame) -> DataFrame:
    p = F.col("payload")
    valid = _kind(payloads, "multi_feed").where(_is_object(p) & ~_has_key(p, "Note"))
    parsed = valid.select("payload_id", F.from_json(p, MULTI_FEED).alias("j"))
    return (parsed.where(F.col("j.feed").isNotNull())
            .select("payload_id", F.posexplode("j.feed").alias("_pos", "a")))


def _multi_time(text: Column) -> Column:
    """Compact UTC text -> UTC-7 wall clock cut to the minute."""
    pattern = r"^\d{8}T\d{6}$"
    return F.when(text.rlike(pattern),
                  F.date_trunc("minute", C.parse_publish_time(text)).cast("timestamp_ntz"))


def flatten_multi_feed(payloads: DataFrame, tickers: DataFrame) -> DataFrame:
    """One row per multi-feed article and tracked ticker it mentions."""
    arts = _multi_articles(payloads)
    article = ["payload_id", "_pos"]
    mentions = arts.select(*article, F.explode(F.array_distinct(F.col("a.ticker_sentiment.ticker"))).alias("ticker"))
    tracked = mentions.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
    related = tracked.groupBy(*article).agg(
        F.array_join(F.array_sort(F.collect_list("ticker")), ", ").alias("related_tickers"))
    rows = tracked.join(related, article).join(arts, article)
    return rows.select(
        "payload_id", "ticker", F.col("a.title").alias("title"), F.col("a.summary").alias("summary"),
        F.col("a.source").alias("publisher"), F.col("a.url").alias("link"),
        _multi_time(F.col("a.time_published")).alias("publish_date"), "related_tickers",
        F.col("a.overall_sentiment_score").alias("overall_sentiment_score"),
        F.col("a.overall_sentiment_label").alias("overall_sentiment_label"))


def flatten_multi_feed_articles(payloads: DataFrame) -> DataFrame:
    """One row per multi-feed article, all tickers joined, topics kept, no universe filter."""
    arts = _multi_articles(payloads)
    related = F.coalesce(F.array_join(F.col("a.ticker_sentiment.ticker"), ", "), F.lit(""))
    return arts.select(
        "payload_id", F.col("a.title").alias("title"), F.col("a.summary").alias("summary"),
        F.col("a.source").alias("publisher"), F.col("a.url").alias("link"),
        _multi_time(F.col("a.time_published")).alias("publish_date"), related.alias("related_tickers"),
        F.col("a.topics").alias("type"),
        F.col("a.overall_sentiment_score").alias("overall_sentiment_score"),
        F.col("a.overall_sentiment_label").alias("overall_sentiment_label"))


def flatten_headline_feed(payloads: DataFrame) -> DataFrame:
    """One article row per headline-feed element; epoch times parsed, missing text ''."""
    p = F.col("payload")
    valid = _kind(payloads, "headline_feed").where(_is_array(p))
    arts = valid.select("payload_id", F.col("subject").alias("ticker"),
                        F.explode(F.from_json(p, HEADLINE_FEED)).alias("a"))
    blank = F.lit("")
    return arts.select(
        "payload_id", "ticker",
        F.coalesce(F.col("a.title"), blank).alias("title"),
        F.coalesce(F.col("a.title"), blank).alias("summary"),
        F.coalesce(F.col("a.publisher"), blank).alias("publisher"),
        F.coalesce(F.col("a.link"), blank).alias("link"),
        F.timestamp_seconds(F.coalesce(F.col("a.providerPublishTime"), F.lit(0))).alias("publish_date"),
        F.coalesce(F.array_join(F.col("a.relatedTickers"), ", "), blank).alias("related_tickers"),
        F.coalesce(F.col("a.type"), blank).alias("type"),
        F.lit("headline").alias("source"))


def _iso_instant(text: Column) -> Column:
    pattern = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z$"
    second = F.regexp_extract(text, pattern, 6).cast("decimal(16,6)")
    # Spark would read second 60 as the next minute.
    wall = F.when(second < 60, F.try_make_timestamp_ntz(
        *[F.regexp_extract(text, pattern, i).cast("int") for i in range(1, 6)], second))
    # The session clock is UTC, so the UTC wall clock casts to the same instant.
    return F.when(text.rlike(pattern), wall.cast("timestamp"))


def _search_articles(payloads: DataFrame) -> DataFrame:
    p = F.col("payload")
    valid = _kind(payloads, "search_feed").where(_is_object(p))
    parsed = valid.select("payload_id", "subject", F.from_json(p, SEARCH_FEED).alias("j"))
    return parsed.where(F.col("j.articles").isNotNull()).select(
        "payload_id", "subject", F.explode("j.articles").alias("a"))


def flatten_search_feed(payloads: DataFrame) -> DataFrame:
    """One row per search-feed article under the searched ticker."""
    blank = F.lit("")
    return _search_articles(payloads).select(
        "payload_id", F.col("subject").alias("ticker"),
        F.coalesce(F.col("a.title"), blank).alias("title"),
        F.coalesce(F.col("a.description"), blank).alias("summary"),
        F.coalesce(F.col("a.source.name"), blank).alias("publisher"),
        F.coalesce(F.col("a.url"), blank).alias("link"),
        _iso_instant(F.col("a.publishedAt")).alias("publish_date"),
        F.lit("general").alias("type"), F.lit("").alias("related_tickers"), F.lit("search").alias("source"))


TITLE_TOKEN = r"[\p{L}\p{N}^]+"


def tag_by_title(payloads: DataFrame, tickers: DataFrame) -> DataFrame:
    """One row per search article and universe ticker named as a whole token in its title."""
    arts = _search_articles(payloads).where(F.col("a.title").isNotNull())
    tokens = arts.select(
        "payload_id", F.col("a.title").alias("title"), F.col("a.url").alias("link"),
        _iso_instant(F.col("a.publishedAt")).alias("publish_date"),
        F.posexplode(F.array_distinct(F.regexp_extract_all(F.col("a.title"), F.lit(TITLE_TOKEN), 0)))
        .alias("_pos", "ticker"))
    tagged = tokens.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
    return tagged.select("payload_id", "ticker", "title", "link", "publish_date")


def flatten_ratings(payloads: DataFrame) -> DataFrame:
    """One rating row per payload from its first array element."""
    p = F.col("payload")
    valid = _kind(payloads, "ratings").where(_is_array(p))
    schema = RATINGS.replace("array<struct<", "array<struct<symbol:string, ", 1)
    first = valid.select("payload_id", F.get(F.from_json(p, schema), 0).alias("r")).where(F.col("r").isNotNull())
    cols = [F.col("payload_id"), F.col("r.symbol").alias("symbol"),
            C.parse_iso_date(F.col("r.date")).alias("rating_date"),
            F.col("r.rating").alias("overall_rating"), F.col("r.ratingRecommendation").alias("recommendation"),
            F.col("r.ratingScore").alias("rating_score")]
    for x in ("DCF", "ROE", "ROA", "PE", "PB"):
        cols.append(F.col(f"r.ratingDetails{x}Score").alias(f"{x.lower()}_score"))
        cols.append(F.col(f"r.ratingDetails{x}Recommendation").alias(f"{x.lower()}_recommendation"))
    return first.select(*cols)


def _quote_object(p: Column) -> Column:
    """The quote object: the payload itself, or its 'quote' member when present."""
    return F.when(_has_key(p, "quote"), F.from_json(p, QUOTE_WRAPPED).getField("quote")) \
        .otherwise(F.from_json(p, QUOTE_FIELDS))


def flatten_quote_info(payloads: DataFrame) -> DataFrame:
    """Price fields of quote-info payloads, flat or wrapped under 'quote'."""
    p = F.col("payload")
    valid = _kind(payloads, "quote_info").where(_is_object(p))
    q = valid.select("payload_id", F.col("subject").alias("ticker"), "fetched_at", _quote_object(p).alias("q"))
    return q.select("payload_id", "ticker", "fetched_at",
                    F.col("q.currentPrice").alias("current_price"), F.col("q.open").alias("open"),
                    F.col("q.dayHigh").alias("high"), F.col("q.dayLow").alias("low"),
                    F.col("q.volume").alias("volume"), F.col("q.marketCap").alias("market_cap"),
                    F.col("q.previousClose").alias("previous_close"))


def _latest_per_day(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    keyed = df.withColumn("fetch_date", F.to_date("fetched_at"))
    order = [-F.unix_micros(F.col("fetched_at")), -F.col("payload_id")]
    return pick_one(keyed, ["subject", "fetch_date"], order, list(fields))


def flatten_analyst(payloads: DataFrame) -> DataFrame:
    """One analyst row per (symbol, fetch day): latest trend payload joined to latest quote info."""
    p = F.col("payload")
    trend = _kind(payloads, "analyst_trend").where(_is_object(p)).select(
        "subject", "fetched_at", "payload_id",
        F.get(F.get(F.from_json(p, ANALYST_TREND).getField("quoteSummary").getField("result"), 0)
              .getField("recommendationTrend").getField("trend"), 0).alias("t"))
    trend = _latest_per_day(trend, ["t"])
    quote = _kind(payloads, "quote_info").where(_is_object(p)).select(
        "subject", "fetched_at", "payload_id", _quote_object(p).alias("q"))
    quote = _latest_per_day(quote, ["q"])
    joined = trend.join(quote, ["subject", "fetch_date"], "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        F.col("subject").alias("symbol"), "fetch_date",
        F.col("q.currentPrice").alias("current_price"),
        F.col("q.targetHighPrice").alias("target_high_price"), F.col("q.targetLowPrice").alias("target_low_price"),
        F.col("q.targetMeanPrice").alias("target_mean_price"),
        F.col("q.targetMedianPrice").alias("target_median_price"),
        F.coalesce(F.col("t.strongBuy"), zero).alias("strong_buy"), F.coalesce(F.col("t.buy"), zero).alias("buy"),
        F.coalesce(F.col("t.hold"), zero).alias("hold"), F.coalesce(F.col("t.sell"), zero).alias("sell"),
        F.coalesce(F.col("t.strongSell"), zero).alias("strong_sell"))


def _number(text: Column, cast: str) -> Column:
    return text.try_cast(cast) if cast == "double" else F.when(
        text.rlike(r"^\s*[+-]?\d+\s*$"), F.trim(text).try_cast("bigint"))


def flatten_series_map(payloads: DataFrame) -> DataFrame:
    """One OHLCV row per date key of daily, weekly or monthly price-series payloads."""
    p = F.col("payload")
    valid = _kind(payloads, "price_series").where(_is_object(p))
    series = "map<string, map<string, string>>"
    outs = []
    for key, interval in SERIES_KEYS:
        j = F.from_json(p, f"`Meta Data` struct<`2. Symbol`:string>, `{key}` {series}")
        part = valid.select("payload_id", j.alias("j")).where(F.col("j").getField(key).isNotNull())
        outs.append(part.select("payload_id", F.col("j").getField("Meta Data").getField("2. Symbol").alias("symbol"),
                                F.lit(interval).alias("interval"),
                                F.explode(F.col("j").getField(key)).alias("k", "v")))
    rows = outs[0].unionByName(outs[1]).unionByName(outs[2])
    fields = F.transform_keys(F.col("v"), lambda k, _: F.regexp_replace(k, r"^\d+\.\s", ""))
    rows = rows.withColumn("f", fields)
    return rows.select(
        "payload_id", "symbol", "interval", C.parse_iso_date(F.col("k")).alias("date"),
        _number(F.col("f")["open"], "double").alias("open"), _number(F.col("f")["high"], "double").alias("high"),
        _number(F.col("f")["low"], "double").alias("low"), _number(F.col("f")["close"], "double").alias("close"),
        _number(F.col("f")["volume"], "bigint").alias("volume"))


def filer_directory(payloads: DataFrame, tickers: DataFrame) -> DataFrame:
    """Universe tickers with 10-digit zero-padded filer ids."""
    p = F.col("payload")
    valid = _kind(payloads, "filer_directory").where(_is_object(p))
    entries = valid.select(F.explode(F.map_values(
        F.from_json(p, "map<string, struct<cik_str:bigint, ticker:string, title:string>>"))).alias("e"))
    rows = entries.select(F.upper(F.col("e.ticker")).alias("ticker"),
                          F.lpad(F.col("e.cik_str").cast("string"), 10, "0").alias("cik"))
    rows = rows.where(F.col("cik").isNotNull())
    return rows.join(tickers.select("ticker").distinct(), "ticker", "left_semi").distinct()


DEFAULT_FILING_BASE = "https://filings.example/Archives/edgar/data"


def filing_url(base: str, cik: Column, accession: Column) -> Column:
    """base / filer id without zeros / accession without dashes / accession-index.html."""
    return F.concat_ws("/", F.lit(base), F.regexp_replace(cik, r"^0+", ""), F.regexp_replace(accession, "-", ""),
                       F.concat(accession, F.lit("-index.html")))


def extract_filings(payloads: DataFrame, tickers: DataFrame, as_of, base: str = DEFAULT_FILING_BASE) -> DataFrame:
    """Each universe filer's first filing dated ``as_of`` in its latest submissions payload."""
    p = F.col("payload")
    filers = filer_directory(payloads, tickers)
    subs = _kind(payloads, "submissions").where(_is_object(p)).select(
        F.col("subject").alias("cik"), "fetched_at", "payload_id", F.from_json(p, SUBMISSIONS).alias("j"))
    latest = pick_one(subs, ["cik"], [-F.unix_micros(F.col("fetched_at")), -F.col("payload_id")], ["j"])
    recent = F.col("j.filings.recent")
    zipped = F.arrays_zip(recent.getField("form").alias("form"), recent.getField("filingDate").alias("fd"),
                          recent.getField("accessionNumber").alias("acc"))
    day = F.lit(as_of).cast("date")
    hit = F.get(F.filter(zipped, lambda e: C.parse_iso_date(e["fd"]) == day), 0)
    found = latest.select("cik", hit.alias("h")).where(F.col("h").isNotNull())
    rows = filers.join(found, "cik")
    return rows.select("ticker", "cik", F.col("h.form").alias("form_type"),
                       C.parse_iso_date(F.col("h.fd")).alias("filing_date"),
                       filing_url(base, F.col("cik"), F.col("h.acc")).alias("filing_url"))


# --- expected-result statements (DuckDB) stating what the jobs above return ----------------------

_MULTI_ARTICLES_CTE = """
multi_valid AS (
  SELECT payload_id, payload FROM landed_payloads
  WHERE kind = 'multi_feed' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND NOT list_contains(json_keys(payload), 'Note') AND json_type(payload, '$.feed') = 'ARRAY'
),
multi_articles AS (
  SELECT payload_id, pos, json_extract(payload, '$.feed[' || pos || ']') AS a
  FROM (SELECT payload_id, payload, unnest(range(CAST(json_array_length(payload, '$.feed') AS BIGINT))) AS pos FROM multi_valid)
),
multi_fields AS (
  SELECT payload_id, pos, a->>'title' AS title, a->>'summary' AS summary, a->>'source' AS publisher,
    a->>'url' AS link,
    CASE WHEN regexp_full_match(a->>'time_published', '\\d{8}T\\d{6}')
         THEN date_trunc('minute', try_strptime(a->>'time_published', '%Y%m%dT%H%M%S') - INTERVAL 7 HOUR) END
      AS publish_date,
    TRY_CAST(a->>'overall_sentiment_score' AS DOUBLE) AS overall_sentiment_score,
    a->>'overall_sentiment_label' AS overall_sentiment_label, a->>'topics' AS topics,
    CASE WHEN json_type(a, '$.ticker_sentiment') = 'ARRAY'
         THEN CAST(json_extract_string(a, '$.ticker_sentiment[*].ticker') AS VARCHAR[]) END AS tickers
  FROM multi_articles
)"""

FLATTEN_MULTI_FEED_SQL = "WITH " + _MULTI_ARTICLES_CTE + """,
mentions AS (
  SELECT DISTINCT payload_id, pos, t AS ticker
  FROM (SELECT payload_id, pos, unnest(tickers) AS t FROM multi_fields)
  WHERE t IN (SELECT ticker FROM tickers)
),
related AS (
  SELECT payload_id, pos, array_to_string(list_sort(list(ticker)), ', ') AS related_tickers
  FROM mentions GROUP BY payload_id, pos
)
SELECT f.payload_id, m.ticker, f.title, f.summary, f.publisher, f.link, f.publish_date, r.related_tickers,
  f.overall_sentiment_score, f.overall_sentiment_label
FROM mentions m JOIN related r USING (payload_id, pos) JOIN multi_fields f USING (payload_id, pos)"""

FLATTEN_MULTI_FEED_ARTICLES_SQL = "WITH " + _MULTI_ARTICLES_CTE + """
SELECT payload_id, title, summary, publisher, link, publish_date,
  coalesce(array_to_string(tickers, ', '), '') AS related_tickers, topics AS type, overall_sentiment_score,
  overall_sentiment_label
FROM multi_fields"""

_HEADLINE_CTE = """
headline_valid AS (
  SELECT payload_id, subject, payload FROM landed_payloads
  WHERE kind = 'headline_feed' AND json_valid(payload) AND json_type(payload) = 'ARRAY'
),
headline_elements AS (
  SELECT payload_id, subject, json_extract(payload, '$[' || pos || ']') AS a
  FROM (SELECT *, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS pos FROM headline_valid)
),
headline_rows AS (
  SELECT payload_id, subject AS ticker, coalesce(a->>'title', '') AS title, coalesce(a->>'title', '') AS summary,
    coalesce(a->>'publisher', '') AS publisher, coalesce(a->>'link', '') AS link,
    make_timestamp(coalesce(TRY_CAST(a->>'providerPublishTime' AS BIGINT), 0) * 1000000) AS publish_date,
    coalesce(array_to_string(CASE WHEN json_type(a, '$.relatedTickers') = 'ARRAY'
                                  THEN CAST(json_extract_string(a, '$.relatedTickers[*]') AS VARCHAR[]) END, ', '), '')
      AS related_tickers,
    coalesce(a->>'type', '') AS type, 'headline' AS source
  FROM headline_elements
)"""

FLATTEN_HEADLINE_FEED_SQL = "WITH " + _HEADLINE_CTE + "\nSELECT * FROM headline_rows"

_SEARCH_CTE = """
search_valid AS (
  SELECT payload_id, subject, payload FROM landed_payloads
  WHERE kind = 'search_feed' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.articles') = 'ARRAY'
),
search_articles AS (
  SELECT payload_id, subject, json_extract(payload, '$.articles[' || pos || ']') AS a
  FROM (SELECT *, unnest(range(CAST(json_array_length(payload, '$.articles') AS BIGINT))) AS pos FROM search_valid)
),
search_fields AS (
  SELECT payload_id, subject, a->>'title' AS title, a->>'description' AS description, a->'source'->>'name' AS pub,
    a->>'url' AS url,
    CASE WHEN regexp_full_match(a->>'publishedAt', '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
         THEN try_strptime(a->>'publishedAt', '%Y-%m-%dT%H:%M:%SZ') END AS publish_date
  FROM search_articles
)"""

FLATTEN_SEARCH_FEED_SQL = "WITH " + _SEARCH_CTE + """
SELECT payload_id, subject AS ticker, coalesce(title, '') AS title, coalesce(description, '') AS summary,
  coalesce(pub, '') AS publisher, coalesce(url, '') AS link, publish_date, 'general' AS type,
  '' AS related_tickers, 'search' AS source
FROM search_fields"""

TAG_BY_TITLE_SQL = "WITH " + _SEARCH_CTE + """,
numbered AS (SELECT *, row_number() OVER () AS article_no FROM search_fields WHERE title IS NOT NULL),
named AS (
  SELECT DISTINCT article_no, tok FROM (
    SELECT article_no, unnest(regexp_extract_all(title, '[\\pL\\pN^]+')) AS tok FROM numbered)
)
SELECT n.payload_id, t.tok AS ticker, n.title, n.url AS link, n.publish_date
FROM named t JOIN numbered n USING (article_no) WHERE t.tok IN (SELECT ticker FROM tickers)"""

FLATTEN_RATINGS_SQL = """
WITH firsts AS (
  SELECT payload_id, json_extract(payload, '$[0]') AS r FROM landed_payloads
  WHERE kind = 'ratings' AND json_valid(payload) AND json_type(payload) = 'ARRAY' AND json_array_length(payload) > 0
)
SELECT payload_id, r->>'symbol' AS symbol,
  CASE WHEN regexp_full_match(r->>'date', '\\d{4}-\\d{2}-\\d{2}')
       THEN CAST(try_strptime(r->>'date', '%Y-%m-%d') AS DATE) END AS rating_date,
  r->>'rating' AS overall_rating, r->>'ratingRecommendation' AS recommendation,
  TRY_CAST(r->>'ratingScore' AS BIGINT) AS rating_score,
  TRY_CAST(r->>'ratingDetailsDCFScore' AS BIGINT) AS dcf_score, r->>'ratingDetailsDCFRecommendation' AS dcf_recommendation,
  TRY_CAST(r->>'ratingDetailsROEScore' AS BIGINT) AS roe_score, r->>'ratingDetailsROERecommendation' AS roe_recommendation,
  TRY_CAST(r->>'ratingDetailsROAScore' AS BIGINT) AS roa_score, r->>'ratingDetailsROARecommendation' AS roa_recommendation,
  TRY_CAST(r->>'ratingDetailsPEScore' AS BIGINT) AS pe_score, r->>'ratingDetailsPERecommendation' AS pe_recommendation,
  TRY_CAST(r->>'ratingDetailsPBScore' AS BIGINT) AS pb_score, r->>'ratingDetailsPBRecommendation' AS pb_recommendation
FROM firsts"""

_QUOTE_OBJECT_CTE = """
quote_objects AS (
  SELECT payload_id, subject, fetched_at,
    CASE WHEN list_contains(json_keys(payload), 'quote') THEN json_extract(payload, '$.quote') ELSE payload END AS q
  FROM landed_payloads
  WHERE kind = 'quote_info' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
)"""

FLATTEN_QUOTE_INFO_SQL = "WITH " + _QUOTE_OBJECT_CTE + """
SELECT payload_id, subject AS ticker, fetched_at, TRY_CAST(q->>'currentPrice' AS DOUBLE) AS current_price,
  TRY_CAST(q->>'open' AS DOUBLE) AS open, TRY_CAST(q->>'dayHigh' AS DOUBLE) AS high,
  TRY_CAST(q->>'dayLow' AS DOUBLE) AS low, TRY_CAST(q->>'volume' AS BIGINT) AS volume,
  TRY_CAST(q->>'marketCap' AS BIGINT) AS market_cap, TRY_CAST(q->>'previousClose' AS DOUBLE) AS previous_close
FROM quote_objects"""

FLATTEN_ANALYST_SQL = "WITH " + _QUOTE_OBJECT_CTE + """,
trends AS (
  SELECT subject, CAST(fetched_at AS DATE) AS fetch_date,
    json_extract(payload, '$.quoteSummary.result[0].recommendationTrend.trend[0]') AS t,
    row_number() OVER (PARTITION BY subject, CAST(fetched_at AS DATE) ORDER BY fetched_at DESC, payload_id DESC) AS rn
  FROM landed_payloads
  WHERE kind = 'analyst_trend' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
),
quotes AS (
  SELECT subject, CAST(fetched_at AS DATE) AS fetch_date, q,
    row_number() OVER (PARTITION BY subject, CAST(fetched_at AS DATE) ORDER BY fetched_at DESC, payload_id DESC) AS rn
  FROM quote_objects
)
SELECT t.subject AS symbol, t.fetch_date,
  TRY_CAST(q.q->>'currentPrice' AS DOUBLE) AS current_price, TRY_CAST(q.q->>'targetHighPrice' AS DOUBLE) AS target_high_price,
  TRY_CAST(q.q->>'targetLowPrice' AS DOUBLE) AS target_low_price,
  TRY_CAST(q.q->>'targetMeanPrice' AS DOUBLE) AS target_mean_price,
  TRY_CAST(q.q->>'targetMedianPrice' AS DOUBLE) AS target_median_price,
  coalesce(TRY_CAST(t.t->>'strongBuy' AS BIGINT), 0) AS strong_buy, coalesce(TRY_CAST(t.t->>'buy' AS BIGINT), 0) AS buy,
  coalesce(TRY_CAST(t.t->>'hold' AS BIGINT), 0) AS hold, coalesce(TRY_CAST(t.t->>'sell' AS BIGINT), 0) AS sell,
  coalesce(TRY_CAST(t.t->>'strongSell' AS BIGINT), 0) AS strong_sell
FROM trends t LEFT JOIN quotes q ON q.subject = t.subject AND q.fetch_date = t.fetch_date AND q.rn = 1
WHERE t.rn = 1"""

FLATTEN_SERIES_MAP_SQL = """
WITH valid AS (
  SELECT payload_id, payload FROM landed_payloads
  WHERE kind = 'price_series' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
),
series AS (
  SELECT payload_id, payload->'Meta Data'->>'2. Symbol' AS symbol, k AS series_key, payload->k AS s FROM valid,
    (VALUES ('Time Series (Daily)'), ('Weekly Time Series'), ('Monthly Time Series')) v(k)
  WHERE json_type(payload->k) = 'OBJECT'
),
entries AS (
  SELECT payload_id, symbol, series_key, d, json_extract(s, '$."' || d || '"') AS e
  FROM (SELECT *, unnest(json_keys(s)) AS d FROM series)
)
SELECT payload_id, symbol,
  CASE series_key WHEN 'Time Series (Daily)' THEN 'daily' WHEN 'Weekly Time Series' THEN 'weekly' ELSE 'monthly' END
    AS interval,
  CASE WHEN regexp_full_match(d, '\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS date,
  TRY_CAST(e->>'1. open' AS DOUBLE) AS open, TRY_CAST(e->>'2. high' AS DOUBLE) AS high,
  TRY_CAST(e->>'3. low' AS DOUBLE) AS low, TRY_CAST(e->>'4. close' AS DOUBLE) AS close,
  TRY_CAST(trim(e->>'5. volume') AS BIGINT) AS volume
FROM entries"""

_FILERS_CTE = """
filers AS (
  SELECT DISTINCT upper(payload->k->>'ticker') AS ticker,
    lpad(CAST(TRY_CAST(payload->k->>'cik_str' AS BIGINT) AS VARCHAR), 10, '0') AS cik
  FROM (SELECT payload, unnest(json_keys(payload)) AS k FROM landed_payloads
        WHERE kind = 'filer_directory' AND json_valid(payload) AND json_type(payload) = 'OBJECT')
  WHERE upper(payload->k->>'ticker') IN (SELECT ticker FROM tickers)
    AND TRY_CAST(payload->k->>'cik_str' AS BIGINT) IS NOT NULL
)"""

FILER_DIRECTORY_SQL = "WITH " + _FILERS_CTE + "\nSELECT ticker, cik FROM filers"

EXTRACT_FILINGS_SQL = "WITH " + _FILERS_CTE + """,
latest AS (
  SELECT subject AS cik, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY subject ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM landed_payloads WHERE kind = 'submissions' AND json_valid(payload) AND json_type(payload) = 'OBJECT')
  WHERE rn = 1
),
entries AS (
  SELECT cik, i,
    json_extract_string(payload, '$.filings.recent.form[' || i || ']') AS form,
    json_extract_string(payload, '$.filings.recent.filingDate[' || i || ']') AS fd,
    json_extract_string(payload, '$.filings.recent.accessionNumber[' || i || ']') AS acc
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(payload, '$.filings.recent.filingDate'), 0) AS BIGINT))) AS i FROM latest)
),
hits AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cik ORDER BY i) AS rn FROM entries
                 WHERE fd = '2025-01-31')
  WHERE rn = 1
)
SELECT f.ticker, f.cik, h.form AS form_type, CAST(h.fd AS DATE) AS filing_date,
  'https://filings.example/Archives/edgar/data/' || CAST(CAST(f.cik AS BIGINT) AS VARCHAR) || '/'
    || replace(h.acc, '-', '') || '/' || h.acc || '-index.html' AS filing_url
FROM filers f JOIN hits h USING (cik)"""


def _headline_labels_sql() -> str:
    from tickerflow.functions.text import TEXT_SCORES_SQL_CTE
    return "WITH " + _HEADLINE_CTE + """,
texts AS (SELECT DISTINCT title AS text FROM headline_rows),""" + TEXT_SCORES_SQL_CTE + """
SELECT text AS title, polarity,
  CASE WHEN polarity > 0.35 THEN 'Bullish' WHEN polarity > 0.15 THEN 'Somewhat-Bullish'
       WHEN polarity >= -0.15 THEN 'Neutral' WHEN polarity >= -0.35 THEN 'Somewhat-Bearish' ELSE 'Bearish' END AS label
FROM text_scores"""


HEADLINE_SENTIMENT_LABELS_SQL = _headline_labels_sql()

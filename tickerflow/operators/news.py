"""News: time normalisation, staging, enrichment and the feed merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions import columns as C
from tickerflow.functions import text as X
from tickerflow.operators.common import in_universe, nulls_last_key
from tickerflow.operators.transforms import anti_join_new, first_ticker

STAGED_COLUMNS = [
    "feed", "ticker", "title", "summary", "publisher", "link", "publish_date", "type",
    "related_tickers", "source", "overall_sentiment_label", "overall_sentiment_score",
    "summary_sentiment", "title_sentiment", "reliability_score", "lexical_diversity",
]

ENRICHED_COLUMNS = [
    "grp", "ticker", "title", "summary", "publisher", "link", "type", "related_tickers", "source",
    "publish_date", "word_count", "lexical_diversity", "reliability_score", "textblob_sentiment",
    "vader_sentiment", "bert_sentiment", "bert_confidence", "headline_sentiment",
]

# A staged group has one article per ticker and time.
ARTICLE_KEY = ["ticker", "publish_date"]

# Staged histories are stored partitioned by the publish day.
HISTORY_PARTITION = "publish_day"

TIE_BREAK_COLUMNS = ["summary", "publisher", "related_tickers", "source", "type", "overall_sentiment_score",
                     "overall_sentiment_label", "landed_polarity", "feed"]

MERGED_FIELDS = [
    "source", "publisher", "link", "summary", "related_tickers", "word_count", "reliability_score",
    "textblob_sentiment", "vader_sentiment", "bert_sentiment", "bert_confidence",
]


def normalize_timestamps(news: DataFrame) -> DataFrame:
    """Parse mixed publish texts to the UTC-7 wall clock; drop rows that do not parse."""
    ts = C.parse_publish_time(F.col("publish_date"))
    return (news.select("feed", "ticker", "title", "link", "fetched_at", ts.alias("publish_ts"))
            .where(F.col("publish_ts").isNotNull())
            .withColumn("publish_text", F.date_format("publish_ts", "yyyy-MM-dd HH:mm:ss")))


STAGING_KEY = ["_group", "_ticker", "_publish_date"]


def with_staging_key(news: DataFrame) -> DataFrame:
    """Landed rows that can be staged, with the key under which they are: feed group, ticker and time."""
    group = F.when(F.col("feed") == "search", "b").when(F.col("feed").isin("multi", "headline"), "a")
    keyed = news.withColumns(dict(zip(STAGING_KEY, (group, first_ticker(F.col("ticker")),
                                                    C.parse_publish_time(F.col("publish_date"))))))
    return keyed.where(F.col("_group").isNotNull() & (F.col("_ticker") != "") & F.col("_publish_date").isNotNull())


GROUP_FEEDS = {"a": ["multi", "headline"], "b": ["search"]}


def _first_fetched(news: DataFrame, groups: str, history: DataFrame | None = None) -> DataFrame:
    """One landed row per feed group, ticker and time, of keys not staged in ``history``.

    It is the earliest fetch, then the smallest title and link (NULLs last).
    Rows are dealt out by ticker and time first: to choose among texts, Spark
    sorts them, and a partition then holds few enough to be sorted in memory,
    however large the landed files are. Both groups' rows of a ticker and time
    stay there, and are scored and merged without another shuffle.
    """
    feed = F.col("feed")
    landed = (news.where(feed.isin([f for g in groups for f in GROUP_FEEDS[g]]))
              .withColumn("ticker", first_ticker(F.col("ticker")))
              .where(F.col("ticker") != "")
              .withColumn("publish_date", C.parse_publish_time(F.col("publish_date")))
              .where(F.col("publish_date").isNotNull())
              .withColumnRenamed("summary_polarity", "landed_polarity"))
    if history is not None:
        # Only the batch's time range of the history is read (pruned by
        # partition and row-group statistics), however long the history is.
        landed = anti_join_new(landed, history, ARTICLE_KEY, bound_col="publish_date", partition_col=HISTORY_PARTITION)
    # Beyond the stated title and link, every other field breaks ties, so the
    # choice is total and repeatable.
    fields = ["title", "link", *TIE_BREAK_COLUMNS]
    row = F.struct("fetched_at", *nulls_last_key(fields))
    dealt = landed.select(*ARTICLE_KEY, "fetched_at", *fields).repartition(*ARTICLE_KEY)
    first = dealt.groupBy(*ARTICLE_KEY).agg(
        *[F.min(F.when(feed.isin(GROUP_FEEDS[g]), row)).alias(g) for g in groups])
    found = F.filter(F.array(*[F.struct(F.lit(g).alias("grp"), F.col(g).alias("row")) for g in groups]),
                     lambda r: r["row"].isNotNull())
    return first.select(*ARTICLE_KEY, F.inline(found)).select(
        *ARTICLE_KEY, "grp", *[F.col("row").getField(f"_v{i}").alias(c) for i, c in enumerate(fields)])


SCORE_COLUMNS = ["title_compound", "summary_polarity", "summary_compound", "word_count"]


def _staged_fields(batch: DataFrame) -> DataFrame:
    """Staged columns; search articles keep the polarity measured at extract time and have some fields fixed."""
    search = F.col("grp") == "b"
    return batch.withColumns({
        "summary_sentiment": F.when(search, F.coalesce(F.col("landed_polarity"), F.lit(0.0)))
                              .otherwise(F.col("summary_polarity")),
        "title_sentiment": F.when(~search, F.col("title_polarity")),
        "type": F.when(search, F.lit("Story")).otherwise(F.col("type")),
        "related_tickers": F.when(search, F.col("ticker")).otherwise(F.col("related_tickers")),
        "overall_sentiment_label": F.when(~search, F.col("overall_sentiment_label")),
        "overall_sentiment_score": F.when(~search, F.col("overall_sentiment_score")),
    }).withColumn("reliability_score", X.reliability(F.col("summary_sentiment")))


def staged_scored(news: DataFrame, lexicon: DataFrame, groups: str = "ab", history: DataFrame | None = None) -> DataFrame:
    """Staged rows of the feed groups plus every text score, each text tokenised once."""
    scored = X.score_article_texts(_first_fetched(news, groups, history), lexicon, ARTICLE_KEY)
    return _staged_fields(scored).select("grp", *STAGED_COLUMNS, *SCORE_COLUMNS)


def stage_multi_headline(news: DataFrame, lexicon: DataFrame, history: DataFrame | None = None,
                         keep_scores: bool = False) -> DataFrame:
    """Stage multi-ticker and headline articles with polarity, reliability and diversity.

    ``keep_scores`` adds the other text scores, which :func:`enrich` then takes over.
    """
    return staged_scored(news, lexicon, "a", history).select(*STAGED_COLUMNS, *(SCORE_COLUMNS if keep_scores else []))


def stage_search(news: DataFrame, history: DataFrame | None = None, lexicon: DataFrame | None = None) -> DataFrame:
    """Stage search-feed articles, keeping the polarity measured at extract time.

    A ``lexicon`` adds the text scores, which :func:`enrich` then takes over.
    """
    if lexicon is not None:
        return staged_scored(news, lexicon, "b", history).select(*STAGED_COLUMNS, *SCORE_COLUMNS)
    unscored = {c: F.lit(None).cast("double") for c in ("title_polarity", "summary_polarity")}
    staged = _staged_fields(_first_fetched(news, "b", history).withColumns(unscored))
    return staged.withColumn("lexical_diversity", X.lexical_diversity(F.col("summary"))).select(*STAGED_COLUMNS)


def enrich(staged: DataFrame, lexicon: DataFrame, grp: str | None, recompute_polarity: bool) -> DataFrame:
    """Word count, polarity and compound scores for one staged group, or for rows that name their own.

    Rows that already carry the text scores (from :func:`staged_scored`) are
    not tokenised again.
    """
    if not set(SCORE_COLUMNS) <= set(staged.columns):
        staged = X.score_article_texts(staged, lexicon, ARTICLE_KEY).drop("title_polarity")
    textblob = F.col("summary_polarity") if recompute_polarity else F.col("summary_sentiment")
    return staged.select(
        (F.lit(grp) if grp else F.col("grp")).alias("grp"), "ticker", "title", "summary", "publisher", "link", "type",
        "related_tickers", "source", "publish_date", "word_count", "lexical_diversity", "reliability_score",
        textblob.alias("textblob_sentiment"), F.col("summary_compound").alias("vader_sentiment"),
        F.lit(0.0).alias("bert_sentiment"), F.lit(0.0).alias("bert_confidence"),
        F.col("title_compound").alias("headline_sentiment"))


def enrich_news(news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Both scored groups: 'a' (multi and headline) and 'b' (search)."""
    return enrich(staged_scored(news, lexicon), lexicon, None, recompute_polarity=True)


def merge_feeds(enriched: DataFrame, tickers: DataFrame) -> DataFrame:
    """Full outer merge of groups a and b on (ticker, publish_date, title), a winning.

    The few articles of a ticker and time are merged with each other as lists,
    which needs no shuffle where they already lie in one partition.
    """
    article = F.struct("title", *MERGED_FIELDS)
    groups = in_universe(enriched, tickers).groupBy(*ARTICLE_KEY).agg(
        *[F.collect_set(F.when(F.col("grp") == g, article)).alias(g) for g in "ab"])
    a, b, timed = F.col("a"), F.col("b"), F.col("publish_date").isNotNull()
    same = lambda x, y: F.coalesce((x["title"] == y["title"]) & timed, F.lit(False))
    both = lambda x, y: F.struct(*[F.coalesce(x[c], y[c]).alias(c) for c in ["title", *MERGED_FIELDS]])
    matched = F.flatten(F.transform(a, lambda x: F.transform(F.filter(b, lambda y: same(x, y)), lambda y: both(x, y))))
    alone = [F.filter(one, lambda x: ~F.exists(other, lambda y: same(x, y))) for one, other in ((a, b), (b, a))]
    return groups.select(*ARTICLE_KEY, F.inline(F.array_distinct(F.concat(matched, *alone)))).select(
        *ARTICLE_KEY, "title", *MERGED_FIELDS)


# --- expected-result statements (DuckDB) stating what the jobs above return ----------------------

def _staging_sql() -> str:
    """CTEs staged_a, staged_b, enriched and merged over news_raw, lexicon and tickers."""
    ws = X.UNICODE_WHITE_SPACE_SQL
    return """
base AS (
  SELECT * REPLACE (trim(split_part(coalesce(ticker, ''), ',', 1)) AS ticker, {publish_ts} AS publish_date)
  FROM news_raw
),
picked AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY CASE WHEN feed = 'search' THEN 'b' ELSE 'a' END, ticker, publish_date
      ORDER BY fetched_at, title NULLS LAST, link NULLS LAST, summary NULLS LAST, publisher NULLS LAST,
               related_tickers NULLS LAST, source NULLS LAST, type NULLS LAST, overall_sentiment_score NULLS LAST,
               overall_sentiment_label NULLS LAST, summary_polarity NULLS LAST, feed NULLS LAST) AS rn
    FROM base
    WHERE feed IN ('multi', 'headline', 'search') AND ticker <> '' AND publish_date IS NOT NULL)
  WHERE rn = 1
),
texts AS (
  SELECT DISTINCT text FROM (SELECT title AS text FROM picked UNION ALL SELECT summary FROM picked)
  WHERE text IS NOT NULL
),
{text_scores},
word_stats AS (
  SELECT text, len(w) AS word_count,
         CASE WHEN len(w) > 0 THEN len(list_distinct(w)) / len(w) ELSE 0.0 END AS lexical_diversity
  FROM (SELECT text, regexp_extract_all(text, '[^{ws}]+') AS w FROM texts)
),
staged AS (
  SELECT CASE WHEN p.feed = 'search' THEN 'b' ELSE 'a' END AS grp, p.feed, p.ticker, p.title, p.summary,
    p.publisher, p.link, p.publish_date,
    CASE WHEN p.feed = 'search' THEN 'Story' ELSE p.type END AS type,
    CASE WHEN p.feed = 'search' THEN p.ticker ELSE p.related_tickers END AS related_tickers, p.source,
    CASE WHEN p.feed = 'search' THEN NULL ELSE p.overall_sentiment_label END AS overall_sentiment_label,
    CASE WHEN p.feed = 'search' THEN NULL ELSE p.overall_sentiment_score END AS overall_sentiment_score,
    CASE WHEN p.feed = 'search' THEN coalesce(p.summary_polarity, 0.0) ELSE coalesce(ss.polarity, 0.0) END
      AS summary_sentiment,
    CASE WHEN p.feed = 'search' THEN NULL ELSE coalesce(ts.polarity, 0.0) END AS title_sentiment,
    coalesce(ss.polarity, 0.0) AS summary_polarity_now,
    coalesce(ss.compound, 0.0) AS summary_compound, coalesce(ts.compound, 0.0) AS title_compound,
    coalesce(wsum.word_count, 0) AS word_count, coalesce(wsum.lexical_diversity, 0.0) AS lexical_diversity
  FROM picked p
  LEFT JOIN text_scores ss ON ss.text = p.summary
  LEFT JOIN text_scores ts ON ts.text = p.title
  LEFT JOIN word_stats wsum ON wsum.text = p.summary
),
staged_rows AS (
  SELECT *, greatest(0.0, 1 - abs(summary_sentiment)) AS reliability_score FROM staged
),
enriched AS (
  SELECT grp, ticker, title, summary, publisher, link, type, related_tickers, source, publish_date, word_count,
    lexical_diversity, reliability_score,
    CASE WHEN grp = 'a' THEN summary_sentiment ELSE summary_polarity_now END AS textblob_sentiment,
    summary_compound AS vader_sentiment, 0.0 AS bert_sentiment, 0.0 AS bert_confidence,
    title_compound AS headline_sentiment
  FROM staged_rows
),
merged AS (
  SELECT DISTINCT * FROM (
    SELECT coalesce(a.ticker, b.ticker) AS ticker, coalesce(a.publish_date, b.publish_date) AS publish_date,
      coalesce(a.title, b.title) AS title, coalesce(a.source, b.source) AS source,
      coalesce(a.publisher, b.publisher) AS publisher, coalesce(a.link, b.link) AS link,
      coalesce(a.summary, b.summary) AS summary, coalesce(a.related_tickers, b.related_tickers) AS related_tickers,
      coalesce(a.word_count, b.word_count) AS word_count,
      coalesce(a.reliability_score, b.reliability_score) AS reliability_score,
      coalesce(a.textblob_sentiment, b.textblob_sentiment) AS textblob_sentiment,
      coalesce(a.vader_sentiment, b.vader_sentiment) AS vader_sentiment,
      coalesce(a.bert_sentiment, b.bert_sentiment) AS bert_sentiment,
      coalesce(a.bert_confidence, b.bert_confidence) AS bert_confidence
    FROM (SELECT * FROM enriched WHERE grp = 'a') a
    FULL OUTER JOIN (SELECT * FROM enriched WHERE grp = 'b') b
      ON a.ticker = b.ticker AND a.publish_date = b.publish_date AND a.title = b.title)
  WHERE ticker IN (SELECT ticker FROM tickers)
)""".format(publish_ts=C.PUBLISH_TS_SQL.format(col="publish_date"), text_scores=X.TEXT_SCORES_SQL_CTE, ws=ws)


STAGING_SQL_CTE = _staging_sql()

_STAGED_SELECT = """
SELECT feed, ticker, title, summary, publisher, link, publish_date, type, related_tickers, source,
  overall_sentiment_label, overall_sentiment_score, summary_sentiment, title_sentiment, reliability_score,
  lexical_diversity
FROM staged_rows WHERE grp = '{grp}'"""

STAGE_NEWS_MULTI_HEADLINE_SQL = "WITH " + STAGING_SQL_CTE + _STAGED_SELECT.format(grp="a")
STAGE_NEWS_SEARCH_SQL = "WITH " + STAGING_SQL_CTE + _STAGED_SELECT.format(grp="b")
ENRICH_NEWS_SQL = "WITH " + STAGING_SQL_CTE + "\nSELECT * FROM enriched"
MERGE_FEEDS_SQL = "WITH " + STAGING_SQL_CTE + "\nSELECT * FROM merged"

NORMALIZE_TIMESTAMPS_SQL = """
SELECT feed, ticker, title, link, fetched_at, publish_ts, strftime(publish_ts, '%Y-%m-%d %H:%M:%S') AS publish_text
FROM (SELECT *, {publish_ts} AS publish_ts FROM news_raw) WHERE publish_ts IS NOT NULL""".format(
    publish_ts=C.PUBLISH_TS_SQL.format(col="publish_date"))

FILTER_STORIES_SQL = """
SELECT feed, ticker, title, summary, publisher, link, publish_date, related_tickers, source, type,
  overall_sentiment_score, overall_sentiment_label, summary_polarity, fetched_at
FROM news_raw WHERE lower(type) = 'story'"""

_ALL_TEXTS = """
texts AS (
  SELECT DISTINCT text FROM (SELECT title AS text FROM news_raw UNION ALL SELECT summary FROM news_raw)
  WHERE text IS NOT NULL
),"""

SCORE_POLARITY_SQL = "WITH " + _ALL_TEXTS + X.TEXT_SCORES_SQL_CTE + "\nSELECT text, polarity FROM text_scores"
SCORE_COMPOUND_SQL = "WITH " + _ALL_TEXTS + X.TEXT_SCORES_SQL_CTE + "\nSELECT text, compound FROM text_scores"
TEXT_STATS_SQL = """WITH texts AS (SELECT DISTINCT summary AS text FROM news_raw WHERE summary IS NOT NULL),
""" + X.TEXT_SCORES_SQL_CTE + """
SELECT s.text, len(w) AS word_count,
  CASE WHEN len(w) > 0 THEN len(list_distinct(w)) / len(w) ELSE 0.0 END AS lexical_diversity,
  greatest(0.0, 1 - abs(s.polarity)) AS reliability_score
FROM (SELECT text, polarity, regexp_extract_all(text, '[^{ws}]+') AS w FROM text_scores) s""".format(
    ws=X.UNICODE_WHITE_SPACE_SQL)

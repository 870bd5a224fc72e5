"""One callable per named query: ``job(spark, data_dir) -> DataFrame``.

Each job reads the landed tables under ``data_dir`` (see
:mod:`tickerflow.sources.tables`) and returns its result lazily.  Jobs whose
purpose is a write (staging, archiving, alert history, snapshots) perform
the write into a fresh folder under the session's checkpoint root and
return the table read back, so a caller sees exactly what was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.derived import Derived
from tickerflow.functions import columns as C
from tickerflow.functions import text as X
from tickerflow.operators import filings, models, news, pages, prices, ranking, signals, studies
from tickerflow.operators import transforms
from tickerflow.operators.common import in_universe
from tickerflow.plans import article_facts, article_signals, briefs, daily_rankings, score_panel, staging
from tickerflow.session import new_work_dir
from tickerflow.sources import io, payloads, records
from tickerflow.sources.tables import NEWS_RAW
from tickerflow import streaming

PIVOT_TICKERS = ("NOVQX", "^CMPI", "^BRDI")
DEFAULT_AS_OF = dt.datetime(2025, 3, 14, 20, 0, 0)


def _d(spark: SparkSession, root: str) -> Derived:
    return Derived(spark, root)


# --- prices -----------------------------------------------------------------

def bar_returns(spark, root):
    """Daily bars cleaned to one per tracked ticker and day, added to the bar history, with their returns."""
    d = _d(spark, root)
    history = staging.append_bars(spark, prices.clean_bars(d.t.daily_bars, d.t.tickers),
                                  new_work_dir(spark, "bar_history"))
    return prices.with_returns(history)


def universe_daily_return(spark, root):
    """Equal-weight mean daily return of the stock universe (indices excluded)."""
    d = _d(spark, root)
    return prices.universe_daily_return(d.bars, d.t.tickers)


def latest_quote_snapshot(spark, root, as_of: dt.datetime = DEFAULT_AS_OF):
    """Latest bar per ticker as a quote stamped with the poll time; appended to the quote table."""
    d = _d(spark, root)
    snap = prices.latest_quote_snapshot(d.bars, as_of)
    return staging.append_and_read(spark, snap, "quotes")


def pivot_bars(spark, root, symbols=PIVOT_TICKERS):
    """Wide per-date table of close, volume and percent change for a fixed list of tickers."""
    return prices.pivot_bars(_d(spark, root).bars, symbols)


def simple_moving_average(spark, root):
    """20- and 50-row moving averages of close per ticker."""
    return prices.simple_moving_average(_d(spark, root).bars)


def quote_minute_grid(spark, root):
    """Intraday polls reduced to one quote per ticker and wall-clock minute."""
    return _d(spark, root).grid


def article_forward_returns(spark, root):
    """Quote return at each article's quarter hour and 15-60 minutes later."""
    d = _d(spark, root)
    ts = C.parse_publish_time(F.col("publish_date"))
    arts = (d.t.news_raw.where(F.col("title").isNotNull() & F.col("ticker").rlike(r"\S"))
            .select("ticker", ts.alias("publish_date"), "title")
            .where(F.col("publish_date").isNotNull()).distinct())
    return prices.article_forward_returns(arts, d.grid)


def pad_non_trading_days(spark, root):
    """Bars plus NULL-priced rows for article days on which no ticker traded."""
    d = _d(spark, root)
    return prices.pad_non_trading_days(d.bars, article_days(d))


def article_days(d: Derived) -> DataFrame:
    """Distinct (ticker, UTC date) of tracked articles with a parseable time."""
    ts = C.parse_publish_time(F.col("publish_date"))
    rows = in_universe(d.t.news_raw, d.t.tickers).withColumn("_ts", ts).where(F.col("_ts").isNotNull())
    return rows.select("ticker", F.to_date(C.desk_to_utc(F.col("_ts"))).alias("date")).distinct()


def truncate_quotes(spark, root):
    """Empty a stored quote table in place, keeping its schema."""
    d = _d(spark, root)
    path = new_work_dir(spark, "quotes")
    d.t.quote_polls.write.parquet(path)
    return io.truncate_table(spark, path)


# --- news and text ---------------------------------------------------------

def normalize_timestamps(spark, root):
    """Mixed publish-time texts parsed to one UTC-7 wall-clock format; failures dropped."""
    return news.normalize_timestamps(_d(spark, root).t.news_raw)


def filter_stories(spark, root):
    """Landed articles whose type is 'story' in any letter case."""
    return transforms.filter_stories(_d(spark, root).t.news_raw)


def _scored_texts(d: Derived, texts: DataFrame, **scores: str) -> DataFrame:
    """Each distinct text of a one-column table, with its lexicon scores."""
    texts = texts.toDF("text").where(F.col("text").isNotNull())
    return X.score_text(texts.distinct(), X.text_scores(texts, d.t.lexicon), "text", **scores)


def score_polarity(spark, root):
    """Lexicon polarity of every distinct title and summary."""
    d = _d(spark, root)
    return _scored_texts(d, d.t.news_raw.select(F.explode(F.array("title", "summary"))), polarity="polarity")


def score_compound(spark, root):
    """Lexicon compound score of every distinct title and summary."""
    d = _d(spark, root)
    return _scored_texts(d, d.t.news_raw.select(F.explode(F.array("title", "summary"))), compound="compound")


def text_stats(spark, root):
    """Word count, lexical diversity and reliability of every distinct summary."""
    d = _d(spark, root)
    scored = _scored_texts(d, d.t.news_raw.select("summary"), polarity="_polarity")
    return scored.select("text", X.word_count(F.col("text")).alias("word_count"),
                         X.lexical_diversity(F.col("text")).alias("lexical_diversity"),
                         X.reliability(F.col("_polarity")).alias("reliability_score"))


def headline_sentiment_labels(spark, root):
    """Five-way sentiment label of each distinct headline-feed title."""
    d = _d(spark, root)
    titles = payloads.flatten_headline_feed(d.t.landed_payloads).select("title")
    scored = _scored_texts(d, titles, polarity="polarity").withColumnRenamed("text", "title")
    return scored.withColumn("label", C.sentiment_label5(F.col("polarity")))


def stage_news_multi_headline(spark, root):
    """Stage multi-ticker and headline articles into a fresh history and return it."""
    d = _d(spark, root)
    return staging.stage_news(spark, d.t.news_raw, d.t.lexicon, "a", new_work_dir(spark, "staged_a")).table


def stage_news_search(spark, root):
    """Stage search-feed articles into a fresh history and return it."""
    d = _d(spark, root)
    return staging.stage_news(spark, d.t.news_raw, d.t.lexicon, "b", new_work_dir(spark, "staged_b")).table


def enrich_news(spark, root):
    """Score both staged groups and replace the two scored news tables."""
    d = _d(spark, root)
    return staging.enrich_news_tables(spark, d.t.news_raw, d.t.lexicon, new_work_dir(spark, "news"))


def merge_feeds(spark, root):
    """Full outer merge of the two scored groups on ticker, time and title."""
    return _d(spark, root).merged


def csv_round_trip(spark, root, run_ts: dt.datetime | None = None):
    """Write landed news as a time-stamped CSV snapshot and read it back with its schema."""
    d = _d(spark, root)
    folder = new_work_dir(spark, "news_csv")
    path = io.write_csv_snapshot(d.t.news_raw, folder, run_ts or dt.datetime.now(dt.timezone.utc))
    return io.read_csv(spark, path, NEWS_RAW, missing_ok=False)


# --- article context and signals ---------------------------------------------

def article_market_context(spark, root):
    """Quarter-hour quote, day's rating, analyst targets and bar for each merged article."""
    return _d(spark, root).context.select(
        "ticker", "publish_date", "title", "bucket", "day", "current_price", "rating_score", "analyst_score",
        "reward_score", "risk_score", "target_score", "target_median_price", "close")


def analyst_scores(spark, root):
    """Vote-weighted analyst score, target scores and valuation label per stock and day."""
    return _d(spark, root).analyst.drop("target_median_price")


def ticker_day_statuses(spark, root):
    """Rating category and day-over-day rating, analyst and target statuses."""
    return _d(spark, root).statuses


def score_headline_impact(spark, root):
    """Store replies, then score each (ticker, title) from the stored latest reply."""
    d = _d(spark, root)
    return staging.store_then_score_replies(spark, d.t.impact_replies, new_work_dir(spark, "replies"))


def pending_impact_pairs(spark, root):
    """Merged (ticker, title) pairs that still need a model reply."""
    d = _d(spark, root)
    return signals.pending_impact_pairs(d.merged, d.t.impact_replies)


def publisher_weighted_impact(spark, root):
    """Publisher-weighted headline impact blended with its ticker-day mean."""
    return _d(spark, root).weighted


def sentiment_classes(spark, root):
    """Article, ticker-day and market sentiment with three-way classes."""
    return _d(spark, root).sentiment.select(
        "ticker", "publish_date", "title", "day", "article_sentiment", "article_class", "ticker_day_sentiment",
        "ticker_day_class", "market_sentiment", "market_class")


def market_daily_means(spark, root):
    """Per day: mean article sentiment and mean quote return at publication."""
    d = _d(spark, root)
    return signals.market_daily_means(d.sentiment, d.forward)


def next_article_day_values(spark, root):
    """Ticker-day sentiment of each ticker's next day with articles."""
    return signals.next_article_day_values(_d(spark, root).sentiment)


def panel_scores(spark, root):
    """AI, sentiment, health and composite scores per merged article."""
    return _d(spark, root).panel


def densify_calendar(spark, root):
    """Every tracked ticker on every calendar day, with filler rows."""
    d = _d(spark, root)
    return signals.densify_calendar(d.merged, d.t.tickers)


# --- payload flattening ---------------------------------------------------------

def flatten_multi_feed(spark, root):
    """Multi-ticker payloads to one row per article and tracked ticker (table replaced if non-empty)."""
    d = _d(spark, root)
    return staging.overwrite_if_rows(spark, payloads.flatten_multi_feed(d.t.landed_payloads, d.t.tickers),
                                     new_work_dir(spark, "raw_multi"))


def flatten_multi_feed_articles(spark, root):
    """Multi-ticker payloads to one row per article, all tickers kept."""
    return payloads.flatten_multi_feed_articles(_d(spark, root).t.landed_payloads)


def flatten_headline_feed(spark, root):
    """Headline payloads to article rows (table replaced if non-empty)."""
    d = _d(spark, root)
    return staging.overwrite_if_rows(spark, payloads.flatten_headline_feed(d.t.landed_payloads),
                                     new_work_dir(spark, "raw_headline"))


def flatten_search_feed(spark, root):
    """Search payloads to article rows (table replaced if non-empty)."""
    d = _d(spark, root)
    return staging.overwrite_if_rows(spark, payloads.flatten_search_feed(d.t.landed_payloads),
                                     new_work_dir(spark, "raw_search"))


def tag_by_title(spark, root):
    """Search articles tagged with every universe ticker named in the title."""
    d = _d(spark, root)
    return payloads.tag_by_title(d.t.landed_payloads, d.t.tickers)


def flatten_ratings(spark, root):
    """Rating payloads to one daily rating row each; appended."""
    d = _d(spark, root)
    return staging.append_and_read(spark, payloads.flatten_ratings(d.t.landed_payloads), "ratings")


def flatten_analyst(spark, root):
    """Latest analyst-trend and quote payloads per ticker and day; appended."""
    d = _d(spark, root)
    return staging.append_and_read(spark, payloads.flatten_analyst(d.t.landed_payloads), "analyst")


def flatten_quote_info(spark, root):
    """Quote-info payloads, flat or wrapped, projected to price fields."""
    return payloads.flatten_quote_info(_d(spark, root).t.landed_payloads)


def flatten_series_map(spark, root):
    """Date-keyed price-series payloads to one OHLCV row per date."""
    return payloads.flatten_series_map(_d(spark, root).t.landed_payloads)


def filer_directory(spark, root):
    """Universe tickers with zero-padded filer ids."""
    d = _d(spark, root)
    return payloads.filer_directory(d.t.landed_payloads, d.t.tickers)


def load_provider_records(spark, root):
    """Every landed response as semi-structured records; unusable ones are set aside."""
    return records.load_records(spark, _d(spark, root).t.landed_payloads, new_work_dir(spark, "provider_records"))


def extract_filings(spark, root, as_of: dt.date = dt.date(2025, 1, 31), base: str = payloads.DEFAULT_FILING_BASE):
    """Each filer's first filing dated ``as_of``, with its index URL; replaces the filings table."""
    d = _d(spark, root)
    rows = payloads.extract_filings(d.t.landed_payloads, d.t.tickers, as_of, base)
    path = new_work_dir(spark, "filings")
    io.write_overwrite(rows, path)
    return spark.read.parquet(path)


# --- filings and alerts ---------------------------------------------------------

def archive_filings(spark, root):
    """Complete, not yet stored filings appended to a fresh filing history."""
    d = _d(spark, root)
    return staging.archive_filings(spark, d.t.filings, new_work_dir(spark, "filing_history")).table


def watchlist_alerts(spark, root):
    """New watched links appended to a fresh alert history."""
    d = _d(spark, root)
    return staging.send_alerts(spark, d.t.filings, d.t.news_raw, d.t.tickers,
                               new_work_dir(spark, "alerts")).table


def render_alerts(spark, root):
    """Alerts rendered as e-mail subject and body into an outbox table."""
    d = _d(spark, root)
    alerts = filings.watchlist_alerts(d.t.filings, d.t.news_raw, d.t.tickers)
    return staging.write_outbox(spark, filings.render_alerts(alerts), new_work_dir(spark, "outbox"))


# --- pages ------------------------------------------------------------------------

def page_lead_text(spark, root):
    """Lead paragraph text of each article page, or a placeholder."""
    d = _d(spark, root)
    return pages.page_lead_text(pages.page_texts(d.t.news_raw, d.t.news_pages))


def summarize_pages(spark, root):
    """Five-sentence extractive summary of each article page."""
    d = _d(spark, root)
    return pages.summarize_pages(pages.page_texts(d.t.news_raw, d.t.news_pages))


def summarize_news_feed(spark, root):
    """Tracked headline articles with page summaries, tagged Tech or General; appended."""
    d = _d(spark, root)
    rows = staging.summarized_headlines(d.t.news_raw, d.t.news_pages, d.t.tickers)
    return staging.append_and_read(spark, rows, "summaries")


# --- models -----------------------------------------------------------------------

def train_models(spark, root):
    """Fit per-stock models and write the models and metrics tables; returns the models."""
    d = _d(spark, root)
    return daily_rankings.train_and_store(spark, d.training, new_work_dir(spark, "models")).models


def model_metrics(spark, root):
    """In-sample fit quality and feature statistics per fitted stock."""
    return models.model_metrics(_d(spark, root).training)


def predict_next_day(spark, root):
    """Clipped next-day prediction per stock day, with yesterday's prediction."""
    d = _d(spark, root)
    return models.predict(d.model_rows, models.train_models(d.training))


def training_data_audit(spark, root):
    """Training rows per stock and whether it reaches the fitting minimum."""
    return models.group_sizes(_d(spark, root).training)


def feature_outliers(spark, root):
    """Per model column, training rows beyond three standard deviations."""
    return models.feature_outliers(_d(spark, root).training)


def training_run_summary(spark, root):
    """Stocks fitted and skipped and their mean R2."""
    d = _d(spark, root)
    return models.run_summary(models.group_sizes(d.training), models.model_metrics(d.training))


def fit_grouped_simple(spark, root, drop_zero: bool = False):
    """Per-stock slope and intercept of next-day return on the daily news score."""
    return models.fit_simple(_d(spark, root).model_rows, drop_zero=drop_zero)


def holdout_evaluate(spark, root):
    """Repeatable 80/20 split per stock; held-out predictions with R2 and MSE (written)."""
    d = _d(spark, root)
    out = models.holdout_evaluate(d.model_rows)
    path = new_work_dir(spark, "holdout_predictions")
    io.write_overwrite(out, path)
    return spark.read.parquet(path)


def ols_inference_daily(spark, root):
    """Three-score daily regression with standard errors and p-values per stock."""
    return models.ols_inference(_d(spark, root).training, models.FEATURES, models.LABEL)


def ols_inference_intraday(spark, root):
    """60-minute post-article return on impact, rating, analyst score and sentiment, with p-values."""
    return daily_rankings.intraday_inference(_d(spark, root))


# --- rankings ---------------------------------------------------------------------

def aligned_daily_scores(spark, root):
    """Daily news score and cleaned prices side by side per ticker and day."""
    return _d(spark, root).aligned


def rolling_rank_composite(spark, root):
    """Daily ranks of the 7-row mean score and the score change, and their mean."""
    return ranking.rolling_rank_composite(_d(spark, root).aligned)


def top10_rolling_basket(spark, root):
    """Each day's ten best stocks by 7-row score and their running returns."""
    d = _d(spark, root)
    return ranking.top10_rolling_basket(ranking.rolling_rank_composite(d.aligned), d.aligned, d.t.tickers)


def trailing_weeks_rank(spark, root, weeks: int = 1):
    """Mean score over previous trading weeks, ranked per date."""
    return ranking.trailing_weeks_rank(_d(spark, root).aligned, weeks)


def weekly_top10_baskets(spark, root):
    """Each week's ten best stocks by trailing rank and the basket's running sum."""
    d = _d(spark, root)
    return ranking.weekly_top10_baskets(ranking.trailing_weeks_rank(d.aligned), d.aligned, d.t.tickers)


def friday_rankings(spark, root):
    """Change between each ticker's last two Friday scores, its rank and the 4-Friday mean."""
    return ranking.friday_rankings(_d(spark, root).aligned)


# --- end-to-end jobs ----------------------------------------------------------------

def build_article_facts(spark, root):
    """Step one: merged articles with market facts, fills, changes and market means (written)."""
    d = _d(spark, root)
    return article_facts.run(spark, d, new_work_dir(spark, "article_facts"))


def build_article_signals(spark, root):
    """Step two: per-article signals appended for ids not yet scored."""
    d = _d(spark, root)
    return article_signals.run(spark, d, new_work_dir(spark, "article_signals"))


def build_score_panel(spark, root):
    """Step three: dense ticker-day panel with the four scores (written)."""
    d = _d(spark, root)
    return score_panel.run(spark, d, new_work_dir(spark, "score_panel"))


def build_daily_rankings(spark, root):
    """Step four: the daily dashboard table of ranks, predictions and baskets (written)."""
    d = _d(spark, root)
    return daily_rankings.run(spark, d, new_work_dir(spark, "daily_rankings"))


def rank_train_cycle(spark, root, cycles: int = 2):
    """Alternate ranking and training runs, each predicting with the previous run's models."""
    d = _d(spark, root)
    return daily_rankings.cycle(spark, d, new_work_dir(spark, "rank_train"), cycles)


def ensure_tables(spark, root):
    """Create every target table with its declared schema when absent; list them."""
    return staging.ensure_all_tables(spark, new_work_dir(spark, "warehouse"))


# --- studies over the finished tables -------------------------------------------------

def test_train_table(spark, root):
    """The score panel's complete rows, written as the table that regression studies read."""
    d = _d(spark, root)
    folder = new_work_dir(spark, "test_train")
    return score_panel.store_complete_rows(spark, score_panel.run(spark, d, folder), f"{folder}/test_train")


def sector_comparison(spark, root):
    """Sectors compared day by day: score, rank, return and leading stock."""
    return studies.sector_comparison(build_daily_rankings(spark, root), _d(spark, root).t.tickers)


def weekly_attention(spark, root):
    """Stocks that the news has started to talk about: each week's coverage against the weeks before."""
    d = _d(spark, root)
    return studies.weekly_attention(d.merged, d.bars, d.t.tickers)


def publisher_track_record(spark, root):
    """How often each publisher's sentiment pointed the way the price went in the next hour."""
    d = _d(spark, root)
    facts = article_facts.run(spark, d, new_work_dir(spark, "article_facts"), article_facts.WITHOUT_TEXTS)
    return studies.publisher_track_record(facts, d.t.publishers)


def sentiment_price_link(spark, root):
    """How each stock's daily sentiment goes with its returns, with a permutation test."""
    d = _d(spark, root)
    return studies.sentiment_price_link(d.aligned, d.t.tickers)


def score_weight_sweep(spark, root):
    """What the daily top-10 basket would have earned under every mix of the three scores."""
    return studies.score_weight_sweep(build_daily_rankings(spark, root), _d(spark, root).t.tickers)


def walk_forward_backtest(spark, root):
    """Out-of-sample test of the daily top-10 strategy."""
    return studies.walk_forward_backtest(build_daily_rankings(spark, root), _d(spark, root).t.tickers)


def watchlist_brief(spark, root, as_of: dt.date = DEFAULT_AS_OF.date(), days_back: int = 5):
    """Articles, sentiment, filings and price change of each watched stock in the last days."""
    d = _d(spark, root)
    return briefs.watchlist_brief(spark, briefs.store_by_day(spark, d.t.news_raw), d.t.filings, d.bars, d.t.tickers,
                                  as_of, days_back)


# --- streaming ------------------------------------------------------------------------

def stream_ingest_news(spark, root):
    """Stream landed news into the staged table, each key once across restarts."""
    return streaming.ingest_news(spark, root, new_work_dir(spark, "stream_news"))


def stream_archive_filings(spark, root):
    """Stream filings into the history, each key once across restarts."""
    return streaming.archive_filings(spark, root, new_work_dir(spark, "stream_filings"))


def stream_watchlist_alerts(spark, root):
    """Stream watched links into the outbox, each link once across restarts."""
    return streaming.watchlist_alerts(spark, root, new_work_dir(spark, "stream_alerts"))


def stream_article_signals(spark, root):
    """Stream landed news and append signals only for unseen article ids."""
    return streaming.article_signals(spark, root, new_work_dir(spark, "stream_signals"))

"""DuckDB statements stating the expected result of the fixed-output queries.

Each statement lives beside the code of its query (a ``*_SQL`` constant in
the same module) and reads the landed tables registered as views under
their own names.  Tests run the job and the statement over the same data
and compare the two results as bags of rows.
"""

from __future__ import annotations

from tickerflow.operators import filings, models, news, prices, ranking, signals, studies
from tickerflow.sources import io, payloads

ORACLE_SQL: dict[str, str] = {
    "bar_returns": prices.BAR_RETURNS_SQL,
    "universe_daily_return": prices.UNIVERSE_DAILY_RETURN_SQL,
    "pivot_bars": prices.PIVOT_BARS_SQL,
    "simple_moving_average": prices.SIMPLE_MOVING_AVERAGE_SQL,
    "latest_quote_snapshot": prices.LATEST_QUOTE_SNAPSHOT_SQL,
    "quote_minute_grid": prices.QUOTE_MINUTE_GRID_SQL,
    "article_forward_returns": prices.ARTICLE_FORWARD_RETURNS_SQL,
    "pad_non_trading_days": prices.PAD_NON_TRADING_DAYS_SQL,
    "aligned_daily_scores": ranking.ALIGNED_DAILY_SCORES_SQL,
    "rolling_rank_composite": ranking.ROLLING_RANK_COMPOSITE_SQL,
    "trailing_weeks_rank": ranking.TRAILING_WEEKS_RANK_SQL,
    "top10_rolling_basket": ranking.TOP10_ROLLING_BASKET_SQL,
    "weekly_top10_baskets": ranking.WEEKLY_TOP10_BASKETS_SQL,
    "friday_rankings": ranking.FRIDAY_RANKINGS_SQL,
    "weekly_attention": studies.WEEKLY_ATTENTION_SQL,
    "analyst_scores": signals.ANALYST_SCORES_SQL,
    "ticker_day_statuses": signals.TICKER_DAY_STATUSES_SQL,
    "score_headline_impact": signals.SCORE_HEADLINE_IMPACT_SQL,
    "archive_filings": filings.ARCHIVE_FILINGS_SQL,
    "watchlist_alerts": filings.WATCHLIST_ALERTS_SQL,
    "render_alerts": filings.RENDER_ALERTS_SQL,
    "normalize_timestamps": news.NORMALIZE_TIMESTAMPS_SQL,
    "filter_stories": news.FILTER_STORIES_SQL,
    "score_polarity": news.SCORE_POLARITY_SQL,
    "score_compound": news.SCORE_COMPOUND_SQL,
    "text_stats": news.TEXT_STATS_SQL,
    "stage_news_multi_headline": news.STAGE_NEWS_MULTI_HEADLINE_SQL,
    "stage_news_search": news.STAGE_NEWS_SEARCH_SQL,
    "enrich_news": news.ENRICH_NEWS_SQL,
    "merge_feeds": news.MERGE_FEEDS_SQL,
    "article_market_context": signals.ARTICLE_MARKET_CONTEXT_SQL,
    "sentiment_classes": signals.SENTIMENT_CLASSES_SQL,
    "market_daily_means": signals.MARKET_DAILY_MEANS_SQL,
    "next_article_day_values": signals.NEXT_ARTICLE_DAY_VALUES_SQL,
    "publisher_weighted_impact": signals.PUBLISHER_WEIGHTED_IMPACT_SQL,
    "panel_scores": signals.PANEL_SCORES_SQL,
    "pending_impact_pairs": signals.PENDING_IMPACT_PAIRS_SQL,
    "densify_calendar": signals.DENSIFY_CALENDAR_SQL,
    "flatten_multi_feed": payloads.FLATTEN_MULTI_FEED_SQL,
    "flatten_multi_feed_articles": payloads.FLATTEN_MULTI_FEED_ARTICLES_SQL,
    "flatten_headline_feed": payloads.FLATTEN_HEADLINE_FEED_SQL,
    "flatten_search_feed": payloads.FLATTEN_SEARCH_FEED_SQL,
    "tag_by_title": payloads.TAG_BY_TITLE_SQL,
    "flatten_ratings": payloads.FLATTEN_RATINGS_SQL,
    "flatten_quote_info": payloads.FLATTEN_QUOTE_INFO_SQL,
    "flatten_analyst": payloads.FLATTEN_ANALYST_SQL,
    "flatten_series_map": payloads.FLATTEN_SERIES_MAP_SQL,
    "filer_directory": payloads.FILER_DIRECTORY_SQL,
    "extract_filings": payloads.EXTRACT_FILINGS_SQL,
    "headline_sentiment_labels": payloads.HEADLINE_SENTIMENT_LABELS_SQL,
    "training_data_audit": models.TRAINING_DATA_AUDIT_SQL,
    "feature_outliers": models.FEATURE_OUTLIERS_SQL,
    "fit_grouped_simple": models.FIT_GROUPED_SIMPLE_SQL,
    "holdout_evaluate": models.HOLDOUT_EVALUATE_SQL,
    "csv_round_trip": io.CSV_ROUND_TRIP_SQL,
    "truncate_quotes": io.TRUNCATE_QUOTES_SQL,
}

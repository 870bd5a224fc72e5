"""Shared derivations over one data folder.

Many jobs start from the same cleaned inputs (bars with returns, the merged
news feed, the quote grid, the article context).  :class:`Derived` builds
each one lazily, once per instance, as an unevaluated DataFrame; Spark
plans every job as a whole, so nothing is materialised unless a job asks.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import models, news, prices, ranking, signals
from tickerflow.session import ensure_small_tasks, ensure_utc, stored
from tickerflow.sources.tables import Tables


class Derived:
    def __init__(self, spark: SparkSession, root: str, **tables: DataFrame):
        """``tables`` take the place of landed ones of their names."""
        ensure_utc(spark)
        ensure_small_tasks(spark)
        self.spark = spark
        self.root = root
        self.t = Tables(spark, root, tables)

    # prices
    @cached_property
    def bars(self) -> DataFrame:
        return prices.bar_returns(self.t.daily_bars, self.t.tickers)

    @cached_property
    def grid(self) -> DataFrame:
        return prices.quote_minute_grid(self.t.quote_polls)

    # news
    @cached_property
    def enriched(self) -> DataFrame:
        return news.enrich_news(self.t.news_raw, self.t.lexicon)

    @cached_property
    def merged(self) -> DataFrame:
        """The merged, text-scored news, computed once and checkpointed.

        Most article jobs read it in several branches of one plan; writing it
        once as a table under the shared ``spark.checkpoint.dir`` keeps the
        text scoring from running once per branch and cuts the lineage.
        """
        return stored(news.merge_feeds(self.enriched, self.t.tickers), "merged_news")

    @cached_property
    def merged_articles(self) -> DataFrame:
        return self.merged.where(F.col("title").isNotNull())

    # article context and signals
    @cached_property
    def ratings(self) -> DataFrame:
        return signals.rating_series(self.t.stock_ratings)

    @cached_property
    def analyst(self) -> DataFrame:
        return signals.analyst_scores(self.t.analyst_snapshots)

    @cached_property
    def context(self) -> DataFrame:
        return signals.article_market_context(self.merged, self.grid, self.t.stock_ratings,
                                              self.t.analyst_snapshots, self.bars)

    @cached_property
    def forward(self) -> DataFrame:
        keys = self.merged_articles.select("ticker", "publish_date", "title").distinct()
        return prices.article_forward_returns(keys, self.grid)

    @cached_property
    def sentiment(self) -> DataFrame:
        return signals.sentiment_classes(self.context)

    @cached_property
    def impacts(self) -> DataFrame:
        return signals.headline_impact(self.t.impact_replies)

    @cached_property
    def weighted(self) -> DataFrame:
        return signals.publisher_weighted_impact(self.merged, self.t.publishers, self.impacts)

    @cached_property
    def statuses(self) -> DataFrame:
        return signals.ticker_day_statuses(self.t.stock_ratings, self.t.analyst_snapshots)

    @cached_property
    def panel(self) -> DataFrame:
        return signals.panel_scores(self.sentiment, self.weighted, self.statuses)

    # daily scores, ranks, models
    @cached_property
    def daily_scores(self) -> DataFrame:
        return ranking.daily_news_score(self.t.news_raw, self.t.tickers)

    @cached_property
    def aligned(self) -> DataFrame:
        return ranking.align_scores_prices(self.daily_scores, self.bars)

    @cached_property
    def model_rows(self) -> DataFrame:
        return models.model_rows(self.bars, self.t.tickers, self.ratings, self.analyst, self.daily_scores)

    @cached_property
    def training(self) -> DataFrame:
        return models.training_rows(self.model_rows)

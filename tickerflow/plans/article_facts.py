"""Step one: merged articles with their market facts.

Merge the two scored news groups, attach the quarter-hour quote and its
forward returns, the day's rating, analyst targets and bar, fill the daily
facts forward per ticker, derive the day return and daily changes, flag
quality articles, add market means and write the table (overwrite).

Scores of price targets compare them with the matched quote. An article
without one takes over its ticker's last scores.

Daily facts are constant within a ticker-day, so the forward fill, the
day-over-day changes and all means are computed on one row per (ticker, day)
and joined to the articles, whose texts move only once.  Windows therefore never hold more than one row per
calendar day of a ticker, however heavily it is covered by news.

That one row per ticker and day is also all that later articles need to know
of earlier ones. :func:`day_summaries` keeps it, and :func:`build` takes it as
``known``, so that new days can be added without reading old articles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.derived import Derived
from tickerflow.functions import columns as C
from tickerflow.operators import news, prices, signals
from tickerflow.operators import transforms as T
from tickerflow.operators.fills import carry_over_days, day_ends, fill_within_days
from tickerflow.session import stored
from tickerflow.sources import io

MIN_WORDS = 8
DAILY_CHANGES = {"rating_score": "rating_pct_change", "analyst_score": "analyst_pct_change",
                 "target_median_price": "target_median_pct_change"}
FILLED = ["rating_score", "analyst_score", "target_median_price", "target_high_price", "target_low_price",
          "open", "high", "low", "close", "volume"]
SCORES = ["reward_score", "risk_score", "target_score"]
ORDER = ["publish_date", "title"]
COLUMNS = ["day", "ticker", "bucket", *ORDER, *news.MERGED_FIELDS, "current_price", "ret_0",
           *[f"{kind}_{k}" for kind in ("fwd", "diff") for k in prices.FORWARD_MINUTES], *FILLED, "day_return_pct",
           *DAILY_CHANGES.values(), *SCORES, "day_change_pct", "average_sentiment", "meets_quality",
           "daily_average_sentiment", "target_score_pct_change", "market_sentiment", "market_return", "unique_id"]
# What later steps read: of an article's texts, they need its title and publisher only.
WITHOUT_TEXTS = [c for c in COLUMNS if c not in ("source", "link", "summary", "related_tickers")]
MARKET = {"average_sentiment": "market_sentiment", "ret_0": "market_return"}


def daily_facts(d: Derived, days: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Per (ticker, article day): rating, analyst targets and bar, filled forward per ticker; ``known`` days as well."""
    ratings = d.ratings.select(F.col("symbol").alias("ticker"), F.col("rating_date").alias("day"), "rating_score")
    votes = [F.col(c) for c in ("strong_buy", "buy", "hold", "sell", "strong_sell")]
    analyst = signals.analyst_rows(d.t.analyst_snapshots).select(
        F.col("symbol").alias("ticker"), F.col("fetch_date").alias("day"), C.analyst_score(*votes).alias("analyst_score"),
        "target_median_price", "target_high_price", "target_low_price")
    bars = d.bars.select("ticker", F.col("trade_date").alias("day"), "open", "high", "low", "close", "volume")
    facts = (days.join(ratings, ["ticker", "day"], "left").join(analyst, ["ticker", "day"], "left")
             .join(bars, ["ticker", "day"], "left"))
    if known is not None:
        facts = facts.unionByName(known.withColumn("n_articles", F.lit(1).cast("long")).select(*facts.columns))
    w = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return facts.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in FILLED})


def day_changes(facts: DataFrame) -> DataFrame:
    """Day return of the close (x100) and first-value changes against the previous article day."""
    w = Window.partitionBy("ticker").orderBy("day")
    prev_close = F.lag("close").over(w)
    change = C.pct_change(F.col("close"), prev_close)
    # With no previous day, a day with several articles reads a 0 change
    # (its second row compares equal closes); a lone article stays NULL.
    out = facts.withColumn("day_return_pct", F.when(change.isNotNull(), change)
                           .when(F.col("close").isNotNull() & (F.col("n_articles") > 1), F.lit(0.0)))
    for src, name in DAILY_CHANGES.items():
        out = out.withColumn(name, F.rint(C.pct_change(F.col(src), F.lag(src).over(w)) * 100) / 100)
    return out


def with_target_scores(articles: DataFrame) -> DataFrame:
    """Scores of the price targets against the matched quote; NULL without one."""
    price = F.col("current_price")
    return articles.withColumns({
        "reward_score": C.target_score(F.col("target_high_price"), price),
        "risk_score": C.target_score(F.col("target_low_price"), price),
        "target_score": C.target_score(F.col("target_median_price"), price)})


def first_target_score() -> Column:
    return F.min(F.when(F.col("target_score").isNotNull(), F.struct(*ORDER, "target_score"))).getField("target_score")


def target_changes(days: DataFrame) -> DataFrame:
    """Change of each article day's first target score against the ticker's article day before."""
    before = F.lag("_first").over(Window.partitionBy("ticker").orderBy("day"))
    return days.withColumn("target_score_pct_change", F.rint(C.pct_change(F.col("_first"), before) * 100) / 100)


def ticker_days(articles: DataFrame, facts: DataFrame, quotes: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """All that an article needs to know of its day and those before: one row per ticker and day of ``facts``.

    Only times, titles and sentiments of the articles are read for it.
    """
    slim = articles.select("ticker", *ORDER, "average_sentiment")
    scored = with_target_scores(prices.with_forward_returns(slim, quotes).join(facts, ["ticker", "day"], "left"))
    days = scored.groupBy("ticker", "day").agg(
        *day_ends(SCORES, ORDER), F.min(F.struct(*ORDER, "target_score")).getField("target_score").alias("_own"),
        F.avg("average_sentiment").alias("daily_average_sentiment"),
        *[f(c).alias(f"_{name}_{c}") for c in MARKET for name, f in (("sum", F.sum), ("n", F.count))])
    if known is not None:  # the last scores of a known day stand in for its articles
        days = days.unionByName(known.select(
            "ticker", "day", F.struct("first_target_score").alias("_known"), *[F.col(c).alias(f"_last_{c}") for c in SCORES]),
            allowMissingColumns=True)
    days = carry_over_days(days.withColumn("_any", F.col("_first_target_score")), SCORES, day="day", backfill=False)
    first = F.coalesce("_own", "_carried_target_score", "_any")
    if known is not None:
        first = F.when(F.col("_known").isNotNull(), F.col("_known.first_target_score")).otherwise(first)
    days = target_changes(days.withColumn("_first", first)).drop("_known", "_own", "_any", "_first")
    return facts.join(days, ["ticker", "day"])


def market_means(days: DataFrame) -> DataFrame:
    """Per day over all tickers, one vote per article: mean sentiment and mean return at publication."""
    mean = lambda c: F.try_divide(F.sum(f"_sum_{c}"), F.sum(f"_n_{c}"))
    return days.groupBy("day").agg(*[mean(c).alias(name) for c, name in MARKET.items()])


def day_summaries(facts: DataFrame) -> DataFrame:
    """What later articles need to know of each ticker's article day: its facts, its scores and its mean sentiment."""
    last = F.max(F.struct("publish_date", "title", *SCORES))
    same = [*FILLED, "day_return_pct", "daily_average_sentiment"]  # equal for all articles of the day
    return (facts.groupBy("ticker", "day")
            .agg(*[F.max(c).alias(c) for c in same], first_target_score().alias("first_target_score"), last.alias("_last"))
            .select("ticker", "day", *same, "first_target_score", *[f"_last.{c}" for c in SCORES]))


def build(d: Derived, publishers: DataFrame, known: DataFrame | None = None, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Facts of the articles in ``d``; ``known`` has the summaries of other article days, which fills and changes follow.

    What depends on other articles is worked out by ticker and day first. The
    articles with their texts are then dealt out once, by ticker and day;
    texts that are not among the ``columns`` stay behind.
    """
    articles = d.merged_articles.withColumn(
        "average_sentiment", C.row_mean(F.col("textblob_sentiment"), F.col("vader_sentiment")))
    quotes = stored(prices.quotes_by_day(d.grid), "quotes_by_day")
    counts = (articles.groupBy("ticker", F.to_date(C.round_to_quarter_hour(F.col("publish_date"))).alias("day"))
              .agg(F.count(F.lit(1)).alias("n_articles")))
    facts = day_changes(daily_facts(d, counts, known))
    days = stored(ticker_days(articles, facts, quotes, known), "ticker_days")
    sums = [f"_{name}_{c}" for c in MARKET for name in ("sum", "n")]
    arts = prices.with_forward_returns(articles, quotes).join(days.drop("n_articles", *sums), ["ticker", "day"], "left")
    arts = (fill_within_days(with_target_scores(arts), SCORES, "ticker", "day", ORDER)
            .withColumn("day_change_pct", T.open_to_close_pct(F.col("open"), F.col("close"))))
    out = (T.flag_quality(arts, publishers, MIN_WORDS)
           .join(F.broadcast(market_means(days)), ["day"], "left")  # one row per calendar day
           .withColumn("unique_id", T.article_id(F.col("ticker"), F.col("publish_date"))))
    order = [F.col("link").asc_nulls_last(), F.col("publisher").asc_nulls_last()]
    return T.dedupe_keep_first(out, ["ticker", "day", *ORDER], order).select(*columns)


def run(spark: SparkSession, d: Derived, path: str, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Build and overwrite the article facts table; return it read back."""
    io.write_overwrite(build(d, d.t.publishers, columns=columns), path)
    return spark.read.parquet(path)

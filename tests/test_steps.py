"""The article steps, loads and text rules on small inputs with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerflow import jobs
from tickerflow.derived import Derived
from tickerflow.functions import columns as C
from tickerflow.operators import models, pages, prices
from tickerflow.plans import article_facts, article_signals, daily_rankings, staging
from tickerflow.session import new_work_dir
from tickerflow.sources import io


@pytest.fixture(scope="module")
def steps(spark, sf_small):
    """Steps one and two over the smallest landed tables."""
    d = Derived(spark, sf_small)
    folder = new_work_dir(spark, "steps")
    facts = article_facts.run(spark, d, f"{folder}/facts")
    signals = article_signals.append_new(spark, article_signals.build(d, facts), f"{folder}/signals")
    return d, facts, signals, f"{folder}/signals"


def test_facts_keep_every_titled_article(steps):
    d, facts, _, _ = steps
    articles = d.merged_articles.select("ticker", "publish_date", "title").distinct()
    assert facts.count() == articles.count()
    assert {r[0] for r in facts.select("meets_quality").distinct().collect()} == {True, False}


def test_facts_are_filled_forward_and_never_across_tickers(steps):
    _, facts, _, _ = steps
    days = facts.select("ticker", "day", "rating_score", "close").distinct().orderBy("ticker", "day").collect()
    last: dict[str, tuple] = {}
    for r in days:
        before = last.get(r.ticker, (None, None))
        assert not (before[0] is not None and r.rating_score is None)
        assert not (before[1] is not None and r.close is None)
        last[r.ticker] = (r.rating_score, r.close)


def test_target_scores_are_carried_forward_and_compared_by_day(steps):
    """Once a ticker has a target score, every later article has one; changes follow each day's first score."""
    _, facts, _, _ = steps
    last, first_of_day, unmatched = {}, {}, 0
    for r in facts.orderBy("ticker", "publish_date", "title").collect():
        before = last.get(r.ticker)
        if r.current_price is None and before is not None:
            unmatched += 1
            assert (r.target_score, r.reward_score, r.risk_score) == before
        if r.target_score is not None:
            last[r.ticker] = r.target_score, r.reward_score, r.risk_score
            first_of_day.setdefault((r.ticker, r.day), (r.target_score, r.target_score_pct_change))
    assert unmatched > 10
    days = sorted(first_of_day.items())
    for ((ticker, _), (old, _)), ((other, _), (new, change)) in zip(days, days[1:]):
        if ticker == other:
            assert change == pytest.approx((new - old) / old * 100, abs=0.0051)


def test_rated_articles_have_a_category_and_matching_status(steps):
    _, _, signals, _ = steps
    assert signals.where("rating_score IS NOT NULL AND rating_category = 'Unknown'").count() == 0
    days = signals.select("ticker", "day", "rating_score", "rating_status").distinct().orderBy("ticker", "day").collect()
    for a, b in zip(days, days[1:]):
        if a.ticker == b.ticker and a.rating_score is not None:
            assert b.rating_status == ("No Change" if a.rating_score == b.rating_score else
                                       "Upgrade" if a.rating_score < b.rating_score else "Down Grade")


def test_signals_are_appended_once_in_any_number_of_batches(spark, steps):
    d, facts, signals, path = steps
    again = article_signals.append_new(spark, article_signals.build(d, facts), path)
    assert again.count() == signals.count() == facts.count()
    parts = new_work_dir(spark, "parts")
    built = article_signals.build(d, facts)
    for k in range(3):
        article_signals.append_new(spark, built.where(F.pmod(F.hash("title"), F.lit(3)) <= k), parts)
    keys = ["ticker", "publish_date", "title"]
    assert spark.read.parquet(parts).select(keys).exceptAll(again.select(keys)).count() == 0
    assert spark.read.parquet(parts).count() == again.count()


def test_rollup_covers_the_whole_history(spark):
    panel = spark.createDataFrame(
        [("AAAA", dt.date(2024, 11, 20), "Tech", 1.0, 1.0, 1.0, 1.0, 4.0, 6.0),
         ("AAAA", dt.date(2024, 11, 20), "Tech", 1.0, 1.0, 1.0, 1.0, None, 8.0),
         ("AAAA", dt.date(2025, 1, 2), "Tech", 3.0, 1.0, 1.0, 1.0, 2.0, None)],
        "ticker string, date_utc date, stock_category string, composite_score double, ai_score double, "
        "sentiment_score double, health_score double, day_return_pct double, next_day_return_pct double")
    assert {(r.date.year, r.score, r.day_return_pct, r.next_day_return_pct)
            for r in daily_rankings.daily_rollup(panel).collect()} == {(2024, 1.0, 4.0, 7.0), (2025, 3.0, 2.0, None)}


def test_bar_history_takes_each_day_once(spark, sf_small):
    d, path = Derived(spark, sf_small), new_work_dir(spark, "bars")
    bars = prices.clean_bars(d.t.daily_bars, d.t.tickers).cache()
    cut = bars.select(F.expr("percentile_approx(trade_date, 0.5)")).first()[0]
    staging.append_bars(spark, bars.where(F.col("trade_date") <= F.lit(cut)), path)
    stored = staging.append_bars(spark, bars, path)
    assert prices.with_returns(stored).exceptAll(d.bars).count() == 0 and stored.count() == bars.count()


def test_second_sixty_is_no_time(spark):
    times = ["2025-01-02 17:26:60", "2025-01-02 17:26:59", "2025-02-30 10:00:00"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(C.parse_publish_time(F.col("t"))).collect()
    assert [r[0] is None for r in rows] == [True, False, True]


def test_csv_keeps_texts_that_look_like_its_null_marker(spark):
    rows = [(1, "\\N"), (2, None), (3, "\\\\N"), (4, ""), (5, "x\\N"), (6, 'a "b"\nc,')]
    df, path = spark.createDataFrame(rows, "k int, t string"), new_work_dir(spark, "csv")
    io.write_csv(df, path)
    assert sorted(map(tuple, io.read_csv(spark, path, df.schema).collect())) == rows


def test_paragraphs_without_end_tags_and_in_comments(spark):
    html = "<body><!-- <p>hidden</p> --><p>one<p class=a>two</p><div><p>three</div>no<p>\n four </p></body>"
    row = spark.createDataFrame([(html,)], "h string").select(pages.paragraph_text(F.col("h"))).first()
    assert row[0].split() == ["one", "two", "three", "four"]


def test_sentences_are_trimmed(spark):
    texts = spark.createDataFrame([("l", "\n First one. Second one.\t")], "link string, text string")
    assert pages.summarize_pages(texts).first().summary == "First one. Second one."


def test_replies_without_text_are_stored_once(spark):
    at = dt.datetime(2025, 1, 2)
    replies = spark.createDataFrame([("AAAA", "t", None, at), ("AAAA", "u", "7", at)], staging.REPLY_SCHEMA)
    path = new_work_dir(spark, "replies")
    for _ in range(3):
        staging.store_then_score_replies(spark, replies, path)
    assert spark.read.parquet(path).count() == 2


def test_exact_fits_have_no_standard_errors(spark):
    rows = [("AAAA", float(i), float(i * i % 7), 3.0 + 0.1 * i - 0.7 * (i * i % 7)) for i in range(30)]
    train = spark.createDataFrame(rows, "ticker string, f_a double, f_b double, y double")
    found = models.ols_inference(train, ["f_a", "f_b"], "y").collect()
    assert found and all(r.std_error is None and r.p_value is None for r in found)


def test_outliers_are_written_with_the_models(spark, sf_small):
    folder = new_work_dir(spark, "models")
    daily_rankings.train_and_store(spark, Derived(spark, sf_small).training, folder)
    assert spark.read.parquet(f"{folder}/feature_outliers").count() == len(models.FEATURES) + 1


def test_empty_feeds_give_an_empty_table(spark, sf_small):
    d, path = Derived(spark, sf_small), new_work_dir(spark, "staged")
    report = staging.stage_news(spark, d.t.news_raw.limit(0), d.t.lexicon, "b", path)
    assert report.table.count() == 0 and report.kept == 0


def test_whole_ranking_job_has_scores_before_december(spark, sf_small):
    ranked = jobs.build_daily_rankings(spark, sf_small)
    assert ranked.where("date < '2024-12-01' AND score IS NOT NULL").count() > 0

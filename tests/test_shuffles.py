"""Articles carry long texts, so plans move them seldom: where they are dealt out, and how often."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_bag
from tickerflow.derived import Derived
from tickerflow.operators import news, prices
from tickerflow.operators.fills import fill_both_ways
from tickerflow.plans import article_facts, article_signals, score_panel
from tickerflow.session import FIRST_PARTITIONS, TASK_SIZES, ensure_small_tasks, new_work_dir
from tickerflow.sources import io


def dealt_by(df) -> list[str]:
    """The keys of each shuffle in a plan, without their ids."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]


@pytest.fixture(scope="module")
def d(spark, sf_small):
    return Derived(spark, sf_small)


def test_scoring_and_merging_move_articles_by_ticker_and_time_only(d):
    merged = news.merge_feeds(news.enrich_news(d.t.news_raw, d.t.lexicon), d.t.tickers)
    assert set(dealt_by(merged)) - {"_u"} == {"ticker, publish_date"}


def test_landed_news_is_not_sorted_before_it_is_dealt_out(d):
    plan = news.stage_search(d.t.news_raw)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan.split("Exchange hashpartitioning(ticker", 1)[1]


def test_shuffles_start_with_many_partitions(spark):
    before = {key: spark.conf.get(key, None) for key in (FIRST_PARTITIONS, "spark.sql.shuffle.partitions")}
    for own, expected in (("8", "96"), ("500", None)):
        spark.conf.unset(FIRST_PARTITIONS)
        spark.conf.set("spark.sql.shuffle.partitions", own)
        ensure_small_tasks(spark)
        assert spark.conf.get(FIRST_PARTITIONS, None) == expected
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_facts_meet_articles_by_ticker_and_day(d):
    keys = dealt_by(article_facts.build(d, d.t.publishers))
    assert "ticker, day" in keys and not [k for k in keys if "title" in k or "bucket" in k]


def test_a_fill_deals_rows_out_by_ticker_and_day(spark):
    rows = [("AAAA", dt.datetime(2025, 1, 1, 10), "u1", 1.0), ("AAAA", dt.datetime(2025, 1, 2, 9), "u2", None)]
    df = spark.createDataFrame(rows, "ticker string, publish_date timestamp_ntz, unique_id string, a double") \
        .withColumn("date", F.to_date("publish_date"))
    filled = fill_both_ways(df, ["a"])
    assert set(dealt_by(filled)) <= {"ticker, date", "ticker"} and [r.a for r in filled.collect()] == [1.0, 1.0]


@pytest.fixture()
def planned_at_once(spark):
    """Plans as for large tables, with all shuffles that Spark would use twice already found."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="module")
def facts(spark, d):
    return article_facts.run(spark, d, new_work_dir(spark, "facts"))


def test_signals_take_the_values_of_their_day_in_the_last_shuffle(d, facts, planned_at_once):
    assert [k for k in dealt_by(article_signals.build(d, facts)) if k in ("ticker, day", "ticker, title")][0] == "ticker, day"


def test_articles_leave_the_values_of_their_day_behind(d, facts, planned_at_once):
    plan = article_signals.build(d, facts)._jdf.queryExecution().executedPlan().toString()
    scans = [re.findall(r"(\w+)#", scan) for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)]
    articles = [scan for scan in scans if {"title", "publisher"} <= set(scan)]
    assert articles and not [scan for scan in articles if {"rating_score", "close", "market_return", "unique_id"} & set(scan)]


def test_later_steps_store_facts_without_texts(spark, d, facts):
    folder = new_work_dir(spark, "steps")
    signals = article_signals.run(spark, d, folder)
    assert not {"summary", "link", "related_tickers"} & set(spark.read.parquet(f"{folder}/article_facts").columns)
    assert_same_bag(signals.toPandas(), article_signals.build(d, facts).toPandas())


def test_the_panel_is_dealt_out_once(spark, d, facts, planned_at_once):
    signals = article_signals.append_new(spark, article_signals.build(d, facts), new_work_dir(spark, "signals"))
    plan = score_panel.build(signals, d.t.tickers)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"[-+] Exchange hashpartitioning\(.*REPARTITION_BY_COL", plan)) == 1


def test_tasks_stay_small_unless_the_session_says_otherwise(spark):
    plain, own, key = spark.newSession(), spark.newSession(), "spark.sql.files.maxPartitionBytes"
    own.conf.set(key, "8m")
    ensure_small_tasks(plain)
    ensure_small_tasks(own)
    assert (plain.conf.get(key), own.conf.get(key)) == (TASK_SIZES[key], "8m")


def test_merge_pairs_equal_titles_and_keeps_the_rest(spark):
    at, other = dt.datetime(2025, 1, 1, 10), {c: None for c in news.MERGED_FIELDS}
    rows = [("a", "AAAA", at, "x", "pa", None), ("b", "AAAA", at, "x", "pb", "lb"), ("a", "AAAA", at, None, "pa", None),
            ("b", "AAAA", at, None, "pb", None), ("b", "AAAA", at, "y", "pb", None), ("a", "ZZZZ", at, "x", "pa", None)]
    df = spark.createDataFrame(rows, "grp string, ticker string, publish_date timestamp_ntz, title string, publisher string, link string")
    df = df.withColumns({c: F.lit(None).cast("string") for c in other if c not in df.columns})
    merged = news.merge_feeds(df, spark.createDataFrame([("AAAA",)], "ticker string"))
    assert sorted(map(str, merged.select("title", "publisher", "link").toPandas().values.tolist())) == sorted(
        map(str, [["x", "pa", "lb"], [None, "pa", None], [None, "pb", None], ["y", "pb", None]]))


def test_forward_returns_reach_past_midnight(spark):
    at = lambda h, m, day=1: dt.datetime(2025, 1, day, h, m)
    polls = spark.createDataFrame([("AAAA", at(23, 45), 10.0, 0.1), ("AAAA", at(0, 15, 2), 11.0, 0.3)],
                                  "ticker string, minute timestamp_ntz, current_price double, percent_difference double")
    arts = spark.createDataFrame([("AAAA", at(23, 44), "x")], "ticker string, publish_date timestamp_ntz, title string")
    r = prices.article_forward_returns(arts, polls).first()
    assert (r.current_price, r.ret_0, r.fwd_15, r.fwd_30) == (10.0, 0.1, None, 0.3)


def test_csv_is_written_in_files_of_bounded_length(spark, monkeypatch):
    monkeypatch.setattr(io, "CSV_ROWS_PER_FILE", 10)
    df, path = spark.range(35).selectExpr("id", "'a\n' || id AS t").coalesce(1), new_work_dir(spark, "csv")
    io.write_csv(df, path)
    assert spark.read.text(path).select("_metadata.file_path").distinct().count() == 4
    assert sorted(map(tuple, io.read_csv(spark, path, df.schema).collect())) == sorted(map(tuple, df.collect()))


def test_a_wide_download_may_have_more_columns_than_a_table(spark):
    """Five columns for each of 4,000 tickers, made up for the test."""
    tickers = spark.range(4000).selectExpr("'T_' || id AS ticker", "'stock' AS kind")
    header = tickers.orderBy("ticker").agg(F.flatten(F.transform(F.array_sort(F.collect_list("ticker")), lambda t: F.array(
        *[F.concat(t, F.lit(f"_{f}")) for f in prices.WIDE_FIELDS]))).alias("names"))
    wide = header.select(F.lit(dt.date(2025, 1, 2)).alias("trade_date"), F.transform("names", lambda n: F.when(
        n.endswith("_volume"), "7").otherwise("1.5")).alias("cells"))
    bars = prices.long_bars(wide, tickers, header)
    assert bars.where("close = 1.5 AND volume = 7").count() == 4000 and bars.select("ticker").distinct().count() == 4000

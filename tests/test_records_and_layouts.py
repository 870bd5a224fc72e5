"""Semi-structured records, files under old layouts, and briefs for any day."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_bag, duck
from tickerflow import jobs
from tickerflow.plans import briefs
from tickerflow.session import new_work_dir
from tickerflow.sources.layouts import read_layouts
from tickerflow.sources.records import load_records

# Responses made up for the test.
RESPONSES = [
    ("multi_feed", '{"feed": [{"t": 1}, {"t": 1}]}', "loaded", 2), ("multi_feed", '{"Note": "wait"}', "empty", 0),
    ("multi_feed", '{"feed": {"t": 1}}', "empty", 0), ("search_feed", '{"articles": []}', "empty", 0),
    ("headline_feed", " [1, {}]\n", "loaded", 2), ("ratings", '[{"a": 1}', "invalid", 0), ("ratings", "null", "empty", 0),
    ("analyst_trend", '{"quoteSummary": {"result": [{"recommendationTrend": {"trend": [1, 2]}}, {}, '
                      '{"recommendationTrend": {"trend": [3]}}]}}', "loaded", 3),
    ("price_series", '{"Weekly Time Series": {"2025-01-03": {"4. close": "1"}, "2025-01-10": {}}}', "loaded", 2),
    ("filer_directory", '{"0": {"ticker": "AAAA"}, "1": 7}', "loaded", 2), ("filer_directory", "[1]", "empty", 0),
    ("submissions", '{"filings": {"recent": {"accessionNumber": ["a", "b"]}}}', "loaded", 2),
    ("quote_info", '{"price": 1, "price": 2}', "loaded", 1), ("quote_info", "{} {}", "invalid", 0),
    ("quote_info", '{"a": 1}}', "invalid", 0), ("quote_info", '{"a": 1}]', "invalid", 0), ("news", "", "invalid", 0)]


def test_every_response_has_one_outcome(spark):
    rows = [(i, kind, None, None, text) for i, (kind, text, *_) in enumerate(RESPONSES)]
    payloads = spark.createDataFrame(rows, "payload_id long, kind string, subject string, fetched_at timestamp, payload string")
    folder = new_work_dir(spark, "records")
    found = {r.payload_id: (r.outcome, r.n_records) for r in load_records(spark, payloads, folder).collect()}
    assert found == {i: tuple(r[2:]) for i, r in enumerate(RESPONSES)}
    records = spark.read.parquet(f"{folder}/records")
    assert records.count() == sum(r[3] for r in RESPONSES)
    close = records.selectExpr("try_variant_get(record, '$.value[\"4. close\"]', 'string') AS c").where("c IS NOT NULL")
    assert [r.c for r in close.collect()] == ["1"]


def test_a_file_without_tickers_is_rejected(spark):
    path = new_work_dir(spark, "layout")
    spark.createDataFrame([("2025-01-02", 1.0)], "Date string, Close double").write.parquet(path)
    with pytest.raises(ValueError, match="ticker"):
        read_layouts(spark, [path])


def test_texts_become_numbers_and_missing_columns_are_null(spark):
    old, new = new_work_dir(spark, "layout"), new_work_dir(spark, "layout")
    spark.createDataFrame([("AAAA", "2024-12-31", "1.5", None)], "Ticker string, Date string, Close string, Volume string").write.parquet(old)
    spark.createDataFrame([("AAAA", "2025-01-02", 2.0)], "ticker string, trade_date string, close double").write.parquet(new)
    rows = read_layouts(spark, [old, new]).select("trade_date", "close", "open", "volume", "layout").collect()
    assert sorted(map(tuple, rows)) == [("2024-12-31", 1.5, None, None, 1), ("2025-01-02", 2.0, None, None, 2)]


@pytest.mark.parametrize("as_of, days_back", [(dt.date(2025, 3, 14), 5), (dt.date(2024, 12, 2), 0), (dt.date(2020, 1, 1), 9)])
def test_brief_for_any_day(spark, odd, as_of, days_back):
    """Article and filing counts against a plain count of the landed rows."""
    found = jobs.watchlist_brief(spark, odd, as_of, days_back)
    counts = found.select("ticker", "n_articles", "n_filings").toPandas()
    jobs.normalize_timestamps(spark, odd).select("ticker", "title", "publish_ts").write.parquet(path := new_work_dir(spark, "times"))
    low, high = as_of - dt.timedelta(days_back), as_of
    assert_same_bag(counts, duck(odd, f"""
        SELECT ticker, (SELECT count(DISTINCT (publish_ts, title)) FROM read_parquet('{path}/*.parquet') n
                        WHERE n.ticker = t.ticker AND title IS NOT NULL AND publish_ts::DATE BETWEEN '{low}' AND '{high}') AS n_articles,
               (SELECT count(DISTINCT accession_number) FROM filings f WHERE f.ticker = t.ticker
                AND try_cast(filing_date AS DATE) BETWEEN '{low}' AND '{high}'
                AND regexp_full_match(filing_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')) AS n_filings
        FROM tickers t WHERE watched"""))


def test_brief_reads_only_the_wanted_days(spark, sf_small):
    d = jobs._d(spark, sf_small)
    stored = briefs.store_by_day(spark, d.t.news_raw)
    brief = briefs.watchlist_brief(spark, stored, d.t.filings, d.bars, d.t.tickers, dt.date(2025, 3, 14), 5)
    plan = brief._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(publish_day" in plan and "publish_day#" in plan.split("PartitionFilters: ")[1]

"""Round trips, idempotent loads and restartable streams."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from tests.compare import assert_same_bag, duck
from tickerflow import jobs, streaming
from tickerflow.operators import filings as filing_ops
from tickerflow.operators import news
from tickerflow.plans import staging
from tickerflow.sources import io
from tickerflow.sources.tables import FILINGS, NEWS_RAW


def test_csv_round_trip_is_exact(spark, sf001):
    got = jobs.csv_round_trip(spark, sf001, dt.datetime(2025, 3, 14, 12, 0, 0)).toPandas()
    want = duck(sf001, "SELECT * FROM news_raw")
    assert_same_bag(got, want, digits=17)


def test_csv_snapshot_missing_folder(spark, tmp_path):
    empty = io.read_csv(spark, str(tmp_path / "absent"), NEWS_RAW, missing_ok=True)
    assert empty.count() == 0 and empty.schema == NEWS_RAW


def test_truncate_keeps_schema(spark, sf001):
    got = jobs.truncate_quotes(spark, sf001)
    assert got.count() == 0
    src = spark.read.parquet(f"{sf001}/quote_polls.parquet")
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in src.schema]


def test_staging_rerun_appends_nothing(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/news_raw.parquet")
    lexicon = spark.read.parquet(f"{sf001}/lexicon.parquet")
    path = str(tmp_path / "staged_a")
    first = staging.stage_news(spark, raw, lexicon, "a", path)
    n = first.table.count()
    assert first.kept == n and first.read >= n and first.removed == first.read - n
    second = staging.stage_news(spark, raw, lexicon, "a", path)
    assert second.kept == 0 and second.table.count() == n


def test_staged_texts_are_scored_once(spark, sf001, tmp_path):
    """Articles made up for the test: polled twice, without texts, under a blank ticker."""
    at = dt.datetime(2025, 1, 2, 12, tzinfo=dt.timezone.utc)
    article = lambda feed, ticker, title, summary, polarity=None: (
        feed, ticker, title, summary, None, None, "2025-01-02 10:00:00", None, None, None, None, None, polarity, at)
    rows = [article("multi", "AAAA", "Not a strong gain", "Profits surge, no loss"), article("search", "AAAA", None, "Weak loss", 0.5),
            article("headline", "BBBB", None, None), article("search", "BBBB", "Strong gain", None), article("search", " ", "x", "y")]
    raw = spark.createDataFrame([*rows, *rows], NEWS_RAW)
    lexicon = spark.read.parquet(f"{sf001}/lexicon.parquet")
    got = staging.enrich_news_tables(spark, raw, lexicon, str(tmp_path))
    assert_same_bag(got.toPandas(), news.enrich_news(raw, lexicon).toPandas(), digits=17)
    assert got.count() == 4 and got.where("vader_sentiment <> 0").count() == 2
    for grp in "ab":
        plan = news.enrich(spark.read.parquet(str(tmp_path / f"staged_{grp}")), lexicon, grp, grp == "b")
        assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()


def test_archive_and_alert_reruns_append_nothing(spark, sf001, tmp_path):
    fil = spark.read.parquet(f"{sf001}/filings.parquet")
    raw = spark.read.parquet(f"{sf001}/news_raw.parquet")
    tick = spark.read.parquet(f"{sf001}/tickers.parquet")
    hist = str(tmp_path / "history")
    n = staging.archive_filings(spark, fil, hist).table.count()
    assert staging.archive_filings(spark, fil, hist).kept == 0
    assert spark.read.parquet(hist).count() == n
    sent = str(tmp_path / "sent")
    m = staging.send_alerts(spark, fil, raw, tick, sent).table.count()
    assert staging.send_alerts(spark, fil, raw, tick, sent).kept == 0
    assert spark.read.parquet(sent).count() == m


def _land_in_chunks(spark, source: str, folder: str, parts: int, schema) -> list[str]:
    """Split a landed table into ``parts`` files by a hash of its rows; returns the chunk folders."""
    df = spark.read.schema(schema).parquet(source)
    bucket = F.abs(F.xxhash64(*df.columns)) % parts
    chunks = []
    for i in range(parts):
        chunk = os.path.join(folder, f"chunk_{i}")
        df.where(bucket == i).coalesce(1).write.parquet(chunk)
        chunks.append(chunk)
    return chunks


def _run_in_pieces(spark, tmp_path, source, schema, run_one):
    """Move chunks into a landing folder one run at a time (with a restart each time)."""
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, chunk in enumerate(_land_in_chunks(spark, source, str(tmp_path / "chunks"), 3, schema)):
        for name in os.listdir(chunk):
            if name.endswith(".parquet"):
                os.link(os.path.join(chunk, name), landing / f"part_{i}_{name}")
        run_one(str(landing))
        run_one(str(landing))  # a restart with nothing new must add nothing


def test_stream_ingest_news_once_per_key_across_restarts(spark, sf001, tmp_path):
    lexicon = spark.read.parquet(f"{sf001}/lexicon.parquet")
    target, ckpt = str(tmp_path / "staged"), str(tmp_path / "ckpt")
    _run_in_pieces(spark, tmp_path, f"{sf001}/news_raw.parquet", NEWS_RAW,
                   lambda src: streaming.jobs.ingest_news_stream(spark, src, lexicon, target, ckpt))
    got = spark.read.parquet(target).toPandas()
    assert not got.duplicated(["grp", "ticker", "publish_date"]).any()
    want_a = jobs.stage_news_multi_headline(spark, sf001).select("ticker", "publish_date").toPandas()
    want_b = jobs.stage_news_search(spark, sf001).select("ticker", "publish_date").toPandas()
    assert len(got[got.grp == "a"]) == len(want_a) and len(got[got.grp == "b"]) == len(want_b)
    keys_a = set(map(tuple, got[got.grp == "a"][["ticker", "publish_date"]].astype(str).to_numpy()))
    assert keys_a == set(map(tuple, want_a.astype(str).to_numpy()))


def test_a_news_stream_moves_only_what_it_stages(spark, sf001, tmp_path, monkeypatch):
    """Articles made up for the test: polled twice, without texts or link, and under a blank ticker or time."""
    at = dt.datetime(2025, 1, 2, 12, tzinfo=dt.timezone.utc)
    rows = [(feed, ticker, title, summary, "P", None, time, ticker, "s", "Story", 0.1, "Neutral", polarity, at)
            for feed, ticker, title, summary, time, polarity in (
                ("multi", "AAAA,BBBB", "Strong gain", "Profits surge, no loss", "2025-01-02 10:00:00", None),
                ("search", "AAAA", None, "Weak loss", "2025-01-02 10:00:00", 0.5), ("headline", "BBBB", None, None, "2025-01-02 10:00:00", None),
                ("search", None, "x", "y", "2025-01-02 10:00:00", None), ("search", "AAAA", "x", "y", None, None))]
    raw = spark.createDataFrame([*rows, *rows], NEWS_RAW)
    raw.write.parquet(str(tmp_path / "landing"))
    moved, first_arrivals = [], streaming.jobs.first_arrivals
    monkeypatch.setattr(streaming.jobs, "first_arrivals", lambda stream, *a: moved.extend(stream.columns) or first_arrivals(stream, *a))
    lexicon = spark.read.parquet(f"{sf001}/lexicon.parquet")
    streaming.jobs.ingest_news_stream(spark, str(tmp_path / "landing"), lexicon, str(tmp_path / "staged"), str(tmp_path / "ckpt"))
    assert "summary" in moved and not {"publisher", "source", "related_tickers", "type"} & set(moved)
    got = streaming.jobs.read_batches(spark, str(tmp_path / "staged"), streaming.jobs.STAGED_STREAM_COLUMNS)
    assert got.count() == 3
    assert_same_bag(got.toPandas(), streaming.jobs.stage_batch(raw, lexicon).toPandas(), digits=17)


def test_stream_archive_filings_once_per_key(spark, sf001, tmp_path):
    target, ckpt = str(tmp_path / "history"), str(tmp_path / "ckpt")
    _run_in_pieces(spark, tmp_path, f"{sf001}/filings.parquet", FILINGS,
                   lambda src: streaming.jobs.archive_filings_stream(spark, src, target, ckpt))
    got = spark.read.parquet(target).toPandas()
    assert not got.duplicated(list(filing_ops.FILING_KEY)).any()
    want = jobs.archive_filings(spark, sf001).toPandas()
    assert set(map(tuple, got[filing_ops.FILING_KEY].astype(str).to_numpy())) == \
        set(map(tuple, want[filing_ops.FILING_KEY].astype(str).to_numpy()))


def test_stream_watchlist_alerts_one_row_per_link(spark, sf001, tmp_path):
    got = jobs.stream_watchlist_alerts(spark, sf001).toPandas()
    want = duck(sf001, """
        SELECT DISTINCT info FROM (
          SELECT ticker, filing_url AS info FROM filings UNION ALL SELECT ticker, link FROM news_raw)
        WHERE info IS NOT NULL AND ticker IN (SELECT ticker FROM tickers WHERE watched)""")
    assert not got["info"].duplicated().any()
    assert set(got["info"]) == set(want["info"])
    assert isinstance(got, pd.DataFrame)


def test_requested_replies_are_stored_before_scoring(spark, tmp_path):
    # Tickers, titles and replies are made up for the test.
    pending = spark.createDataFrame([("AA", "AA wins order"), ("BB", "BB misses")], "ticker string, title string")
    path = str(tmp_path / "replies")

    def scorer(tickers, titles):
        return ["Score: 4.5" if t.startswith("AA") else "n/a" for t in titles]

    assert staging.request_replies(spark, pending, path, scorer) == 2
    scored = staging.store_then_score_replies(spark, spark.read.parquet(path), str(tmp_path / "stored"))
    assert sorted((r.ticker, r.impact) for r in scored.collect()) == [("AA", 4), ("BB", 0)]
    assert staging.request_replies(spark, pending, path) == 0


def test_a_replayed_batch_replaces_what_it_wrote(spark, tmp_path):
    target = str(tmp_path / "outbox")
    batch = spark.range(5)
    streaming.jobs.store_batch(batch, target, 0)
    streaming.jobs.store_batch(batch, target, 0)
    streaming.jobs.store_batch(batch.where("id = 9"), target, 1)
    assert sorted(r.id for r in streaming.jobs.read_batches(spark, target, ["id"]).collect()) == [0, 1, 2, 3, 4]


def test_stored_history_is_not_read_by_a_later_batch(spark, sf_small, tmp_path):
    """The history is moved away between two runs: the second still knows every key."""
    lexicon = spark.read.parquet(f"{sf_small}/lexicon.parquet")
    landing, target, ckpt = tmp_path / "landing", tmp_path / "staged", str(tmp_path / "ckpt")
    for run in range(2):
        spark.read.parquet(f"{sf_small}/news_raw.parquet").coalesce(1).write.mode("append").parquet(str(landing))
        streaming.jobs.ingest_news_stream(spark, str(landing), lexicon, str(target), ckpt)
        if run == 0:
            assert spark.read.parquet(str(target)).count() > 0
            target.rename(tmp_path / "moved")
    assert not target.exists() or spark.read.parquet(str(target)).isEmpty()

"""Small cases for the general table steps."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.operators import transforms as TR


def test_filters(spark):
    df = spark.createDataFrame([("AA", "Story", 9, "P"), ("  ", "story", 9, "P"), (None, None, 9, "P"),
                                ("BB", "news", 7, "P"), ("CC", "STORY", 8, "p")],
                               "ticker string, type string, word_count bigint, publisher string")
    assert [r.ticker for r in TR.drop_blank_keys(df).collect()] == ["AA", "BB", "CC"]
    assert sorted(r.type for r in TR.filter_stories(df).collect()) == ["STORY", "Story", "story"]
    pubs = spark.createDataFrame([("P", 5)], "publisher string, weight bigint")
    q = TR.filter_quality(df.withColumn("title", F.lit("t")), pubs)
    assert sorted(r.ticker or "" for r in q.collect()) == ["", "  ", "AA"]
    assert [r.ticker for r in TR.filter_universe(df, ["AA", "BB"], exclude=["BB"]).collect()] == ["AA"]


def test_filter_recent(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, d, 12),) for d in (1, 3, 4, 5)], "ts timestamp_ntz")
    got = [r.ts.day for r in TR.filter_recent(df, "ts", dt.date(2025, 1, 5), 2).collect()]
    assert got == [3, 4, 5]
    assert [r.ts.day for r in TR.filter_recent(df, "ts", dt.date(2025, 1, 5), 0).collect()] == [5]


def test_cleaning(spark):
    df = spark.createDataFrame([("a", 1.0, "2"), ("b", 0.0, "x"), (None, 2.0, "inf"), ("c", 3.0, "NaN")],
                               "k string, v double, s string")
    assert [r.k for r in TR.drop_null_or_zero(df, ["k", "v"]).collect()] == ["a", "c"]
    got = TR.sanitize_numeric(df, ["s"], {"s": 0.0}).orderBy("v").collect()
    assert [r.s for r in got] == [0.0, 2.0, 0.0, 0.0]


def test_conform_schema(spark):
    df = spark.createDataFrame([("x", 1)], "Unique_ID string, n int")
    schema = T.StructType([T.StructField("unique_id", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("source", T.StringType()), T.StructField("extra", T.DoubleType())])
    out = TR.conform_schema(df, schema, renames={"Unique_ID": "unique_id"}, constants={"source": "search"},
                            required=["unique_id"])
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in schema]
    assert out.collect()[0].asDict() == {"unique_id": "x", "n": 1, "source": "search",
                                                                  "extra": None}
    with pytest.raises(ValueError):
        TR.conform_schema(df, schema, required=["unique_id"])


def test_anti_join_new_and_group_steps(spark):
    stored = spark.createDataFrame([("A", dt.date(2025, 1, 1)), ("A", dt.date(2024, 1, 1))], "t string, d date")
    batch = spark.createDataFrame([("A", dt.date(2025, 1, 1)), ("B", dt.date(2025, 1, 2))], "t string, d date")
    assert [r.t for r in TR.anti_join_new(batch, stored, ["t", "d"], bound_col="d").collect()] == ["B"]
    df = spark.createDataFrame([("A", 1.0), ("A", None), ("A", 3.0), ("B", None)], "ticker string, x double")
    got = sorted((r.ticker, r.x) for r in TR.impute_group_mean(df, ["x"]).collect())
    assert got[:3] == [("A", 1.0), ("A", 2.0), ("A", 3.0)] and got[3][1] is None
    first = TR.dedupe_keep_first(spark.createDataFrame([("A", 2), ("A", 1), ("B", 5)], "k string, v int"),
                                 ["k"], [F.col("v")])
    assert sorted((r.k, r.v) for r in first.collect()) == [("A", 1), ("B", 5)]


def test_a_batch_is_read_once_when_nothing_is_stored(spark, sf_small):
    batch = spark.read.parquet(f"{sf_small}/daily_bars.parquet").select("close", "ticker", "trade_date")
    keys = ["ticker", "trade_date"]
    new = TR.anti_join_new(batch, spark.createDataFrame([], batch.schema), keys, bound_col="trade_date")
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert new.columns == [*keys, "close"] and new.count() == batch.count()
    # A stored key with a NULL matches nothing, and neither does a batch's.
    odd = spark.createDataFrame([("A", None), (None, dt.date(2025, 1, 1)), ("A", None)], "t string, d date")
    for stored in (odd.limit(0), odd):
        assert TR.anti_join_new(odd, stored, ["t", "d"], bound_col="d").count() == 3


def test_union_lookup_and_columns(spark):
    a = spark.createDataFrame([("^X", 1)], "ticker string, n int")
    b = spark.createDataFrame([("AB", "t")], "ticker string, title string")
    u = TR.union_feeds([a, b], tags=["General", "Tech"])
    assert sorted((r.ticker, r.category) for r in u.collect()) == [("AB", "Tech"), ("^X", "General")]
    tickers = spark.createDataFrame([("AB", "Energy")], "ticker string, sector string")
    assert sorted(r.stock_category for r in TR.lookup_sector(u, tickers).collect()) == ["Energy", "Unknown"]
    df = spark.createDataFrame([("AA, BB", dt.datetime(2025, 1, 5, 9, 3, 2), 100.0, 101.015)],
                               "t string, ts timestamp_ntz, o double, c double")
    row = df.select(TR.first_ticker(F.col("t")).alias("f"), TR.first_ticker(F.lit(",BB")).alias("g"),
                    TR.article_id(F.lit("AA"), F.col("ts")).alias("id"), TR.sunday_week(F.col("ts")).alias("w"),
                    TR.open_to_close_pct(F.col("o"), F.col("c")).alias("p")).collect()[0]
    assert (row.f, row.g, row.id, row.w) == ("AA", "", "AA_2025-01-05_09:03:02", 1)
    assert math.isclose(row.p, 1.02) or math.isclose(row.p, 1.01)


def test_pivot_then_unpivot_gives_the_bars_back(spark, sf001):
    from tickerflow import jobs
    from tickerflow.operators import prices
    symbols = ("NOVQX", "^CMPI", "^BRDI")
    bars = jobs.bar_returns(spark, sf001).where(F.col("ticker").isin(list(symbols)))
    tickers = spark.read.parquet(f"{sf001}/tickers.parquet")
    wide = prices.pivot_bars(bars, symbols)
    back = prices.unpivot_bars(wide, symbols, tickers)
    want = bars.select("trade_date", "ticker", "close", "volume", (F.col("ret") * 100).alias("pct"))
    # A bar whose three fields are all NULL looks like "no bar" in the wide table.
    want = want.where(F.col("close").isNotNull() | F.col("volume").isNotNull() | F.col("pct").isNotNull())
    assert sorted(map(tuple, back.select(want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_write_csv_modes(spark, tmp_path):
    from tickerflow.sources import io
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    path = str(tmp_path / "out")
    io.write_csv(df, path)
    io.write_csv(df, path, mode="append")
    assert io.read_csv(spark, path, df.schema).count() == 2
    snap = io.write_csv(df, path, run_ts=dt.datetime(2025, 1, 1))
    assert "run_ts=20250101T000000000000Z" in snap and io.read_csv(spark, snap, df.schema).count() == 1

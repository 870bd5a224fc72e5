"""Hand-computed cases for formulas, thresholds and edge rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerflow.functions import columns as C
from tickerflow.functions import text as X
from tickerflow.operators import ranking


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_round_to_quarter_hour(spark):
    ts = [dt.datetime(2025, 1, 2, 10, 7, 29), dt.datetime(2025, 1, 2, 10, 7, 30), dt.datetime(2025, 1, 2, 23, 52, 30)]
    got = one_col(spark, ts, "t timestamp_ntz", C.round_to_quarter_hour)
    assert got == [dt.datetime(2025, 1, 2, 10, 0), dt.datetime(2025, 1, 2, 10, 15), dt.datetime(2025, 1, 3, 0, 0)]


def test_publish_time_layouts(spark):
    texts = ["02/04/2025 01:15", "2025-01-22 17:26:54", "2024-11-21T16:05:22Z", "20250212T073157",
             "2025-02-30 10:00:00", "N/A", "", None, "13/01/2025 10:00", "2025-01-22 17:26:54 "]
    got = one_col(spark, texts, "t string", C.parse_publish_time)
    assert got[:4] == [dt.datetime(2025, 2, 4, 1, 15), dt.datetime(2025, 1, 22, 10, 26, 54),
                       dt.datetime(2024, 11, 21, 9, 5, 22), dt.datetime(2025, 2, 12, 0, 31, 57)]
    assert got[4:] == [None] * 6


def test_parse_impact(spark):
    replies = ["-7.9", "Score: 3.2", "11", "n/a", "-.5", "+4", "7/10", None, ""]
    assert one_col(spark, replies, "r string", C.parse_impact) == [-7, 3, 0, 0, 5, 4, 7, 0, 0]


def test_labels(spark):
    assert one_col(spark, [0.35, 0.15, -0.15, -0.35, 0.36, -0.36], "x double", C.sentiment_label5) == [
        "Somewhat-Bullish", "Neutral", "Neutral", "Somewhat-Bearish", "Bullish", "Bearish"]
    assert one_col(spark, [0.4, -0.2, -0.21, None], "x double", C.sentiment_class3) == [
        "Bullish", "Neutral", "Bearish", "Unknown"]
    assert one_col(spark, [3.01, 0.0, -3.0, -3.01, None], "x double", C.valuation_status) == [
        "Overvalued", "Slightly Overvalued", "Slightly Undervalued", "Undervalued", "Unknown"]
    assert one_col(spark, [5, 4, 3, 2, 1, 0, None], "x bigint", C.rating_category) == [
        "Great", "Good", "Neutral", "Bad", "Worst", "Unknown", "Unknown"]


def test_analyst_and_target_scores(spark):
    df = spark.createDataFrame([(4, 2, 2, 0, 0), (0, 0, 0, 0, 0), (None, 1, None, None, None)],
                               "a bigint, b bigint, c bigint, d bigint, e bigint")
    got = [r[0] for r in df.select(C.analyst_score(*[F.col(c) for c in "abcde"])).collect()]
    assert got == [pytest.approx(83.25), None, pytest.approx(75.25)]
    df = spark.createDataFrame([(150.0, 100.0), (80.0, 100.0), (110.0, 0.0), (None, 100.0)], "t double, p double")
    got = [r[0] for r in df.select(C.target_score(F.col("t"), F.col("p"))).collect()]
    assert got == [pytest.approx(50.0), pytest.approx(-20.0), None, None]


def test_row_mean_and_clip(spark):
    df = spark.createDataFrame([(30.0, None, 120.0), (None, None, None)], "a double, b double, c double")
    got = [r[0] for r in df.select(C.row_mean(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [75.0, None]
    assert one_col(spark, [0.08, -0.2, None, 0.01], "x double", lambda c: C.clip(c, 0.05)) == [0.05, -0.05, None, 0.01]


def test_trading_week(spark):
    days = [dt.date(2024, 12, 27), dt.date(2024, 12, 28), dt.date(2025, 1, 3), dt.date(2025, 1, 4)]
    assert one_col(spark, days, "d date", C.week_label) == [52, 1, 1, 2]
    idx = one_col(spark, days, "d date", C.week_index)
    assert idx[1] == idx[2] == idx[0] + 1 and idx[3] == idx[2] + 1


def test_word_stats_and_first_ticker_rule(spark):
    texts = ["a A a b", "", None, "x y  z"]
    counts = one_col(spark, texts, "t string", X.word_count)
    div = one_col(spark, texts, "t string", X.lexical_diversity)
    assert counts == [4, 0, 0, 3]
    assert div == [0.75, 0.0, 0.0, 1.0]


def test_polarity_and_compound_negation(spark):
    # Lexicon and texts are made up for the test.
    lex = spark.createDataFrame([("good", 0.5, 2.0, False), ("bad", -0.5, -2.0, False), ("not", 0.0, 0.0, True)],
                                "token string, polarity double, valence double, is_negator boolean")
    texts = spark.createDataFrame([("Good!",), ("not good",), ("not a b good",), ("not a b c good",), ("",)], "t string")
    scored = {r["t"]: r for r in X.score_text(texts, X.text_scores(texts, lex), "t", polarity="p", compound="c").collect()}
    got = [scored[r["t"]] for r in texts.collect()]
    assert [r["p"] for r in got] == [0.5, -0.25, 0.5, 0.5, 0.0]
    want_c = [2 / (4 + 15) ** 0.5, -1.48 / (1.48 ** 2 + 15) ** 0.5, -1.48 / (1.48 ** 2 + 15) ** 0.5,
              2 / (4 + 15) ** 0.5, 0.0]
    assert [r["c"] for r in got] == [pytest.approx(w) for w in want_c]


def test_large_lexicons_are_joined_not_broadcast(spark):
    """A lexicon beyond the broadcast size gives the same scores. Tokens are made up for the test."""
    lex = spark.range(50_000).selectExpr("concat('w', id) AS token", "0.5D AS polarity", "1.0D AS valence",
                                         "id = 7 AS is_negator")
    texts = spark.createDataFrame([("w3 w49999 x",), ("w7 w8",), ("w3 w49999 x",), (None,)], "t string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = X.score_text(texts, X.text_scores(texts, lex), "t", polarity="p").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(r["p"] for r in got) == [-0.25, 0.0, 0.5, 0.5]


def test_cross_rank_and_score_change(spark):
    df = spark.createDataFrame([("A", dt.date(2025, 1, 1), 9.0), ("B", dt.date(2025, 1, 1), 9.0),
                                ("C", dt.date(2025, 1, 1), 5.0), ("D", dt.date(2025, 1, 1), None)],
                               "ticker string, date date, v double")
    got = dict(df.select("ticker", ranking.cross_rank(F.col("v")).alias("r")).collect())
    assert got == {"A": 1, "B": 1, "C": 3, "D": None}
    aligned = spark.createDataFrame([("A", dt.date(2025, 1, d), s, None, None, None)
                                     for d, s in [(1, 10.0), (2, None), (3, 15.0)]],
                                    "ticker string, date date, score double, close double, ret double, next_ret double")
    got = ranking.rolling_rank_composite(aligned).orderBy("date").select("score_change").collect()
    assert [r[0] for r in got] == [None, 0.0, 50.0]


def test_top10_ties_pad_and_running_sum(spark):
    tickers = spark.createDataFrame([(f"T{i:02d}", "stock") for i in range(12)], "ticker string, kind string")
    day = dt.date(2025, 1, 2)
    ranks = spark.createDataFrame([(f"T{i:02d}", day, None, None, 1, None, None) for i in range(12)],
                                  "ticker string, date date, score_7 double, score_change double, rank_7 bigint, "
                                  "rank_change bigint, composite_rank double")
    aligned = spark.createDataFrame([(f"T{i:02d}", day, None, None, 0.01, None) for i in range(12)],
                                    "ticker string, date date, score double, close double, ret double, "
                                    "next_ret double")
    row = ranking.top10_rolling_basket(ranks, aligned, tickers).collect()[0]
    assert row["members"] == [f"T{i:02d}" for i in range(10)]
    assert row["basket_today"] == pytest.approx(0.01) and row["basket_tomorrow"] == 0.0
    per_date = spark.createDataFrame([(dt.date(2024, 12, 31), 0.5), (dt.date(2025, 1, 1), 0.01),
                                      (dt.date(2025, 1, 2), None), (dt.date(2025, 1, 3), 0.02)], "date date, v double")
    got = per_date.select(ranking.running_from(F.col("v"), "date", F.col("date") >= F.lit(dt.date(2025, 1, 1))))
    assert [r[0] for r in got.orderBy(F.col("date")).collect()] == [0.0, 0.01, pytest.approx(0.01), pytest.approx(0.03)]

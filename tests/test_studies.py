"""The studies on small tables whose answers are known."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from tickerflow.operators import prices, studies
from tickerflow.plans import staging
from tickerflow.session import new_work_dir

DAY = [dt.date(2025, 1, 1) + dt.timedelta(i) for i in range(40)]


@pytest.fixture(scope="module")
def tickers(spark):
    return spark.createDataFrame([("AAAA", "stock"), ("BBBB", "stock"), ("CCCC", "stock"), ("^IDX", "index")],
                                 "ticker string, kind string")


def test_sectors(spark, tickers):
    rows = [(dt.date(2024, 12, 31), "AAAA", "Tech", 1.0, 0.5), (DAY[0], "AAAA", "Tech", 2.0, 0.1),
            (DAY[0], "BBBB", "Tech", 2.0, 0.3), (DAY[0], "CCCC", "Energy", None, None), (DAY[1], "AAAA", "Tech", None, 0.1),
            (DAY[0], "^IDX", "Unknown", 9.0, 0.9)]
    ranked = spark.createDataFrame(rows, "date date, ticker string, stock_category string, score double, ret double")
    got = {(r.date, r.sector): r for r in studies.sector_comparison(ranked, tickers).collect()}
    assert len(got) == 4
    first = got[DAY[0], "Tech"]
    assert (first.n_stocks, first.score_rank, first.leader) == (2, 1, "AAAA") and first.cum_ret == pytest.approx(0.2)
    none = got[DAY[0], "Energy"]
    assert (none.score_rank, none.leader, none.mean_ret, none.cum_ret) == (None, None, None, 0.0)
    assert got[dt.date(2024, 12, 31), "Tech"].cum_ret == 0.0 and got[DAY[1], "Tech"].cum_ret == pytest.approx(0.3)


def test_publishers(spark):
    facts = spark.createDataFrame(
        [("The Wire ", 0.5, 0.02), ("THE WIRE", -0.5, 0.01), ("the wire", 0.0, 0.01), (" ", 0.5, 0.1), (None, 0.5, 0.1),
         ("Other", 0.5, None)], "publisher string, average_sentiment double, diff_60 double")
    weights = spark.createDataFrame([("The Wire", 5), ("the wire", 7)], "publisher string, weight bigint")
    got = {r.publisher: tuple(r)[1:] for r in studies.publisher_track_record(facts, weights).collect()}
    assert got == {"the wire": (7, 3, 2, 1, 0.5, pytest.approx(0.005)), "other": (None, 1, 0, 0, None, None)}


def test_permutation_shares():
    x, y = np.array([1.0, 2, 3, 4, 5]), np.array([1.0, 3, 2, 5, 4])
    all_shares = [abs(np.corrcoef(x, p)[0, 1]) >= abs(np.corrcoef(x, y)[0, 1]) - 1e-9 for p in permutations(y)]
    assert studies.permutation_p(x, y) == pytest.approx(np.mean(all_shares))
    x, y = np.arange(8.0), np.array([3.0, 1, 4, 1, 5, 9, 2, 6])
    orders = np.array(list(permutations(y))) - y.mean()
    strength = np.abs(orders @ (x - x.mean()))
    assert abs(studies.permutation_p(x, y) - (strength >= strength[0] - 1e-6).mean()) < 0.02


def test_links(spark, tickers):
    rows = [("AAAA", d, float(i), float(-i), float(i)) for i, d in enumerate(DAY)]
    rows += [("BBBB", DAY[0], 1.0, None, 1.0), ("CCCC", DAY[0], 1.0, 0.1, None), ("^IDX", DAY[0], 1.0, 1.0, 1.0)]
    aligned = spark.createDataFrame(rows, "ticker string, date date, score double, ret double, next_ret double")
    got = {r.ticker: r for r in studies.sentiment_price_link(aligned, tickers).collect()}
    assert set(got) == {"AAAA", "BBBB"} and tuple(got["BBBB"])[1:] == (1, None, None, None)
    assert got["AAAA"].corr_same == pytest.approx(-1) and got["AAAA"].corr_next == pytest.approx(1)
    assert 0 < got["AAAA"].p_value < 0.001


def test_mixes_against_a_plain_loop(spark):
    rng, names = np.random.default_rng(1), [f"T{i:02}" for i in range(14)]
    frame = pd.DataFrame([(d, t, *rng.normal(size=4)) for d in DAY[:3] for t in names],
                         columns=["date", "ticker", "next_ret", *studies.SCORES])
    frame["health_score"] = 2.0
    stocks = spark.createDataFrame([(t, "stock") for t in names], "ticker string, kind string")
    got = {(r.w_ai, r.w_sentiment, r.w_health): r for r in
           studies.score_weight_sweep(spark.createDataFrame(frame), stocks).collect()}
    assert len(got) == 66
    for a, s, h in ((10, 0, 0), (3, 5, 2), (0, 0, 10)):
        returns = []
        for _, day in frame.groupby("date"):
            z = [(day[c] - day[c].mean()) / day[c].std(ddof=0) for c in studies.SCORES[:2]]
            best = day.assign(m=-(a * z[0] + s * z[1]).round(9)).sort_values(["m", "ticker"]).head(10)
            returns.append((best["next_ret"].mean(), best["next_ret"].mean() - day["next_ret"].mean()))
        row = got[a, s, h]
        assert (row.n_days, row.mean_return, row.mean_excess) == (3, *map(pytest.approx, np.mean(returns, axis=0)))


def test_backtest_knows_only_the_past(spark, tickers):
    rng = np.random.default_rng(2)
    frame = pd.DataFrame({"ticker": "AAAA", "date": DAY, "close": 1.0, "next_ret": rng.normal(0, 0.01, 40),
                          **{c: rng.normal(size=40) for c in studies.SCORES}})
    whole = studies.predict_forward(frame)
    changed = frame.assign(next_ret=frame["next_ret"].where(frame.index < 20, 0.04))
    assert whole["predicted"][:21].equals(studies.predict_forward(changed)["predicted"][:21])
    assert whole["n_train"].tolist() == list(range(40)) and whole["predicted"].notna().tolist() == [i >= 10 for i in range(40)]
    known = np.column_stack([np.ones(25), frame[list(studies.SCORES)][:25]])
    fit = np.linalg.lstsq(known, frame["next_ret"][:25], rcond=None)[0]
    assert whole["predicted"][25] == pytest.approx(np.clip(fit @ [1, *frame.loc[25, list(studies.SCORES)]], -0.05, 0.05))
    rows = studies.walk_forward_backtest(spark.createDataFrame(frame), tickers).orderBy("date").collect()
    assert [r.is_member for r in rows] == [i >= 10 for i in range(40)]
    assert rows[0].basket_return is None and rows[-1].cum_excess == pytest.approx(0)


def test_wide_download_is_loaded_once(spark, tickers):
    wide = spark.createDataFrame(
        [(DAY[0], 1.0, 2.0, 0.5, 1.5, 10, None, None, None, None, None),
         (DAY[1], 1.0, 2.0, 0.5, None, 10, 5.0, 6.0, 4.0, 5.5, None)],
        "trade_date date, " + ", ".join(f"`{s}_{f}` {'bigint' if f == 'volume' else 'double'}" for s in ("AAAA", "^IDX")
                                        for f in ("open", "high", "low", "close", "volume")))
    bars, path = prices.long_bars(wide, tickers), new_work_dir(spark, "wide")
    staging.append_bars(spark, bars, path)
    stored = staging.append_bars(spark, bars, path)
    assert sorted((r.ticker, r.trade_date, r.close) for r in stored.collect()) == [
        ("AAAA", DAY[0], 1.5), ("^IDX", DAY[0], None), ("^IDX", DAY[1], 5.5)]

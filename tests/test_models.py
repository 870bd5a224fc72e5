"""Per-ticker least squares against NumPy on the same training rows, and hand cases."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tests.compare import duck
from tickerflow import jobs
from tickerflow.functions.stats import t_two_sided_p
from tickerflow.operators import models

FEATURES = ["x_rating", "x_analyst", "x_sent"]


def numpy_fits(train: pd.DataFrame) -> dict[str, tuple[float, np.ndarray, int, float, float]]:
    """ticker -> (intercept, coefficients, n, sse, sst) by centred minimum-norm lstsq."""
    out = {}
    for ticker, g in train.groupby("ticker"):
        if len(g) < 10:
            continue
        x = g[FEATURES].to_numpy(float)
        y = g["y"].to_numpy(float)
        xc, yc = x - x.mean(axis=0), y - y.mean()
        beta = np.linalg.lstsq(xc, yc, rcond=None)[0]
        intercept = y.mean() - beta @ x.mean(axis=0)
        resid = y - (intercept + x @ beta)
        out[ticker] = (intercept, beta, len(g), float(resid @ resid), float(yc @ yc))
    return out


@pytest.fixture(scope="module")
def training(sf001):
    return duck(sf001, models.TRAINING_ROWS_SQL)


def test_train_models_matches_lstsq(spark, sf001, training):
    expected = numpy_fits(training)
    got = jobs.train_models(spark, sf001).toPandas().set_index("ticker")
    assert set(got.index) == set(expected)
    for ticker, (intercept, beta, n, _, _) in expected.items():
        row = got.loc[ticker]
        assert row["data_points"] == n
        np.testing.assert_allclose([row["intercept"], row["coef_rating"], row["coef_analyst"], row["coef_sent"]],
                                   [intercept, *beta], rtol=1e-6, atol=1e-9)


def test_model_metrics_match_numpy(spark, sf001, training):
    expected = numpy_fits(training)
    got = jobs.model_metrics(spark, sf001).toPandas().set_index("ticker")
    for ticker, (_, _, n, sse, sst) in expected.items():
        row = got.loc[ticker]
        assert row["mse"] == pytest.approx(sse / n, rel=1e-6, abs=1e-12)
        assert row["r2"] == pytest.approx(1 - sse / sst, rel=1e-6)
        g = training[training.ticker == ticker]
        assert row["sent_std"] == pytest.approx(g["x_sent"].std(ddof=1), rel=1e-9)


def test_ols_inference_matches_numpy(spark, sf001, training):
    got = jobs.ols_inference_daily(spark, sf001).toPandas()
    for ticker, g in training.groupby("ticker"):
        if len(g) < 10:
            continue
        x = np.column_stack([np.ones(len(g)), g[FEATURES].to_numpy(float)])
        y = g["y"].to_numpy(float)
        rows = got[got.ticker == ticker].set_index("term")
        if np.linalg.matrix_rank(x) < 4:
            assert rows["std_error"].isna().all()
            continue
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        resid = y - x @ beta
        sigma2 = resid @ resid / (len(g) - 4)
        se = np.sqrt(np.diag(sigma2 * np.linalg.inv(x.T @ x)))
        for i, term in enumerate(["intercept", *FEATURES]):
            assert rows.loc[term, "estimate"] == pytest.approx(beta[i], rel=1e-5, abs=1e-9)
            assert rows.loc[term, "std_error"] == pytest.approx(se[i], rel=1e-5)
            assert rows.loc[term, "p_value"] == pytest.approx(t_two_sided_p(beta[i] / se[i], len(g) - 4), rel=1e-6)


def test_predictions_are_clipped_and_lagged(spark, sf001, training):
    fits = numpy_fits(training)
    rows = duck(sf001, models.MODEL_ROWS_SQL)
    got = jobs.predict_next_day(spark, sf001).toPandas().set_index(["ticker", "trade_date"])
    for ticker, g in rows.groupby("ticker"):
        g = g.sort_values("trade_date")
        prev = 0.0
        for rec in g.itertuples():
            key = (ticker, pd.Timestamp(rec.trade_date).date())
            want = None
            if ticker in fits and not any(pd.isna(getattr(rec, f)) for f in FEATURES):
                intercept, beta, *_ = fits[ticker]
                raw = intercept + beta @ np.array([getattr(rec, f) for f in FEATURES])
                want = min(max(raw, -0.05), 0.05)
            row = got.loc[key]
            if want is None:
                assert pd.isna(row["predicted"])
            else:
                assert row["predicted"] == pytest.approx(want, rel=1e-6, abs=1e-12)
            assert row["predicted_yesterday"] == pytest.approx(prev, rel=1e-6, abs=1e-12)
            prev = 0.0 if want is None else want


def test_training_run_summary(spark, sf001, training):
    fits = numpy_fits(training)
    sizes = training.groupby("ticker").size()
    row = jobs.training_run_summary(spark, sf001).toPandas().iloc[0]
    assert row["n_fitted"] == (sizes >= 10).sum()
    assert row["n_skipped"] == (sizes < 10).sum()
    r2 = [1 - sse / sst for (_, _, _, sse, sst) in fits.values() if sst != 0]
    assert row["mean_r2"] == pytest.approx(np.mean(r2), rel=1e-6)


def test_constant_features_get_zero_and_small_groups_are_skipped(spark):
    rows = [("A", float(i), 3.0, 7.0, 0.01 + 0.002 * i) for i in range(10)]
    rows += [("B", float(i), 1.0 * i, 2.0, 0.001 * i) for i in range(9)]
    df = spark.createDataFrame(rows, "ticker string, x_rating double, x_analyst double, x_sent double, y double")
    got = models.train_models(df).toPandas().set_index("ticker")
    assert list(got.index) == ["A"]
    a = got.loc["A"]
    assert a["intercept"] == pytest.approx(0.01)
    assert a["coef_rating"] == pytest.approx(0.002)
    assert a["coef_analyst"] == pytest.approx(0.0, abs=1e-12)
    assert a["coef_sent"] == pytest.approx(0.0, abs=1e-12)


def test_clip_never_turns_null_into_a_bound(spark):
    df = spark.createDataFrame([("A", 1, 1.0, 1.0, 40.0), ("A", 2, 1.0, 1.0, -100.0), ("A", 3, None, 1.0, 1.0)],
                               "ticker string, d int, x_rating double, x_analyst double, x_sent double")
    df = df.withColumnRenamed("d", "trade_date")
    fitted = spark.createDataFrame([("A", 0.0, 0.0, 0.0, 0.002, 10)],
                                   "ticker string, intercept double, coef_rating double, coef_analyst double, "
                                   "coef_sent double, data_points bigint")
    got = models.predict(df, fitted).orderBy("trade_date").toPandas()
    assert list(got["predicted"][:2]) == [pytest.approx(0.05), pytest.approx(-0.05)]
    assert math.isnan(got["predicted"][2]) or got["predicted"][2] is None
    assert list(got["predicted_yesterday"]) == [0.0, pytest.approx(0.05), pytest.approx(-0.05)]


@pytest.mark.parametrize("t,df,p", [(12.706, 1, 0.05), (2.571, 5, 0.05), (2.228, 10, 0.05), (2.086, 20, 0.05),
                                    (3.169, 10, 0.01), (1.812, 10, 0.10), (0.0, 7, 1.0)])
def test_student_t_tail_matches_tables(t, df, p):
    assert t_two_sided_p(t, df) == pytest.approx(p, abs=5e-4)


def test_t_tail_matches_closed_forms():
    for t in (0.0, 0.3, 1.0, 4.0, 50.0):
        assert t_two_sided_p(t, 1) == pytest.approx(1 - 2 / np.pi * np.arctan(t), abs=1e-12)
        assert t_two_sided_p(-t, 2) == pytest.approx(1 - t / np.sqrt(2 + t * t), abs=1e-12)

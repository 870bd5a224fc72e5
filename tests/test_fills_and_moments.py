"""Fills in blocks against a plain window, and merged moments against NumPy."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickerflow.operators import models
from tickerflow.operators.fills import fill_both_ways
from tickerflow.session import new_work_dir


def test_fill_in_blocks_equals_a_plain_window(spark):
    rng = random.Random(4)
    start = dt.datetime(2025, 1, 1)
    rows = [(rng.choice(["AAAA", "BBBB", "CCCC"]), start + dt.timedelta(minutes=rng.randrange(4 * 1440)), f"u{i}",
             rng.choice([None, None, rng.random()]), rng.choice([None, None, None, i])) for i in range(900)]
    df = spark.createDataFrame(rows, "ticker string, publish_date timestamp_ntz, unique_id string, a double, b int") \
        .withColumn("date", F.to_date("publish_date")).withColumn("b", F.when(F.col("ticker") != "CCCC", F.col("b")))
    w = Window.partitionBy("ticker").orderBy("publish_date", "unique_id")
    last = lambda c: F.last(c, True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    first = lambda c: F.first(c, True).over(w.rowsBetween(0, Window.unboundedFollowing))
    forward = df.withColumns({c: last(c) for c in "ab"})
    both = df.withColumns({c: F.coalesce(last(c), first(c)) for c in "ab"})
    assert fill_both_ways(df, ["a", "b"], backfill=False).exceptAll(forward).isEmpty()
    assert fill_both_ways(df, ["a", "b"]).exceptAll(both).isEmpty()


def test_models_take_new_days_without_old_rows(spark):
    rng = np.random.default_rng(2)
    rows = [("AAAA", dt.date(2025, 1, 1 + i % 9), 1000 + x, 0.3, z, 0.2 * x - z + 0.1 * float(rng.normal()))
            for i in range(120) for x, z in [rng.normal(size=2).tolist()]]
    rows += [("BBBB", dt.date(2025, 1, 1 + i), 0.1, 0.3, 7.7, float(i % 3)) for i in range(12)]
    train = spark.createDataFrame(rows, "ticker string, trade_date date, x_a double, x_b double, x_c double, y double")
    features, path = ["x_a", "x_b", "x_c"], new_work_dir(spark, "sums")
    models.add_days(spark, train.where("trade_date < '2025-01-06'"), path, features, "y")
    merged = models.add_days(spark, train.where("trade_date >= '2025-01-05'"), path, features, "y")  # one day comes again

    held = np.array([r[2:] for r in rows if r[0] == "AAAA"])
    x = np.column_stack([np.ones(len(held)), held[:, 0], held[:, 2]])
    beta, sse, *_ = np.linalg.lstsq(x, held[:, 3], rcond=None)
    fitted = {r.ticker: r for r in models.fit_moments(merged, 3).collect()}
    assert np.allclose([fitted["AAAA"].intercept + 0.0, fitted["AAAA"].b0, fitted["AAAA"].b1, fitted["AAAA"].b2],
                       [beta[0], beta[1], 0, beta[2]], atol=1e-7)
    assert fitted["AAAA"].n == 120 and np.isclose(fitted["AAAA"].sse, sse[0])
    assert [fitted["BBBB"][b] for b in ("b0", "b1", "b2")] == [0, 0, 0]
    metrics = {r.ticker: r for r in models.metrics_from_moments(merged, features).collect()}
    assert np.isclose(metrics["AAAA"].r2, 1 - sse[0] / ((held[:, 3] - held[:, 3].mean()) ** 2).sum())
    assert np.isclose(metrics["AAAA"].a_std, held[:, 0].std(ddof=1))

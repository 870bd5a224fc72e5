"""Per-ticker linear models: training rows, fitting, metrics, inference, prediction.

The pass over the data is one grouped aggregation of centred moments per
ticker (count, means, population covariances), which Spark combines
partially on the map side - a ticker holding a third of all rows costs no
more than any other.  Only the small algebra on one row per ticker
(a pseudo-inverse for singular groups, t tails) runs in pandas, through
``mapInPandas`` over that per-ticker table.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.functions import columns as C
from tickerflow.functions.stats import min_norm_solve, t_two_sided_p
from tickerflow.operators.common import with_kind

FEATURES = ("x_rating", "x_analyst", "x_sent")
COEF_NAMES = {"x_rating": "coef_rating", "x_analyst": "coef_analyst", "x_sent": "coef_sent"}
LABEL = "y"
LABEL_BOUND = 0.05
MIN_ROWS = 10
PREDICTION_CLIP = 0.05


def model_rows(bars: DataFrame, tickers: DataFrame, ratings: DataFrame, analyst: DataFrame,
               daily_scores: DataFrame) -> DataFrame:
    """One row per stock and trade date: next-day return and the three daily features."""
    stocks = with_kind(bars, tickers).where(F.col("kind") == "stock")
    rating = ratings.select(F.col("symbol").alias("ticker"), F.col("rating_date").alias("trade_date"),
                            F.col("rating_score").cast("double").alias("x_rating"))
    analyst_f = analyst.select(F.col("symbol").alias("ticker"), F.col("fetch_date").alias("trade_date"),
                               F.col("analyst_score").alias("x_analyst"))
    sent = daily_scores.select("ticker", F.col("date").alias("trade_date"), F.col("score").alias("x_sent"))
    return (stocks.select("ticker", "trade_date", F.col("next_ret").alias("y"))
            .join(rating, ["ticker", "trade_date"], "left")
            .join(analyst_f, ["ticker", "trade_date"], "left")
            .join(sent, ["ticker", "trade_date"], "left"))


def training_rows(rows: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL,
                  bound: float | None = LABEL_BOUND) -> DataFrame:
    """Rows with label and every feature present, label within +-bound."""
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    if bound is not None:
        cond = cond & (F.col(label) >= -bound) & (F.col(label) <= bound)
    return rows.where(cond)


def group_sizes(train: DataFrame, group: str = "ticker", min_rows: int = MIN_ROWS) -> DataFrame:
    return (train.groupBy(group).agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("viable", F.col("n_rows") >= min_rows))


def moments(train: DataFrame, features: Sequence[str], label: str, *group: str) -> DataFrame:
    """Count, means and population (co)variances per group (the ticker, or the one given) in one aggregation."""
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(label).alias("my"), F.var_pop(label).alias("vy")]
    for i, f in enumerate(features):
        aggs.append(F.avg(f).alias(f"mx{i}"))
        aggs.append(F.covar_pop(f, label).alias(f"cxy{i}"))
    for i, j in combinations_with_replacement(range(len(features)), 2):
        aggs.append(F.covar_pop(features[i], features[j]).alias(f"c{i}_{j}"))
    return train.groupBy(*(group or ("ticker",))).agg(*aggs)


def merge_moments(parts: DataFrame, k: int) -> DataFrame:
    """Moments per ticker from those of parts of its rows, such as days, with the same ``k`` features.

    Each covariance is the mean of those within the parts plus that of the
    parts' means, which are centred first, so nothing is lost to rounding.
    """
    weight = F.col("n")
    names = ["my", *[f"mx{i}" for i in range(k)]]
    pairs = {"vy": ("my", "my"), **{f"cxy{i}": (f"mx{i}", "my") for i in range(k)},
             **{f"c{i}_{j}": (f"mx{i}", f"mx{j}") for i, j in combinations_with_replacement(range(k), 2)}}
    whole = Window.partitionBy("ticker")
    total = F.sum(weight).over(whole)
    parts = parts.withColumns({f"_{m}": F.sum(weight * F.col(m)).over(whole) / total for m in names})
    return parts.groupBy("ticker").agg(
        F.sum(weight).alias("n"), *[F.first(f"_{m}").alias(m) for m in names],
        *[(F.sum(weight * (F.col(c) + (F.col(a) - F.col(f"_{a}")) * (F.col(b) - F.col(f"_{b}")))) / F.sum(weight)).alias(c)
          for c, (a, b) in pairs.items()])


CONSTANT = 1e-24  # a variance below this share of the squared mean is rounding


def _centred(row, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means of the features, their covariances, and those with the label; constant features have none."""
    cov, mean = np.zeros((k, k)), np.array([row[f"mx{i}"] for i in range(k)])
    for i, j in combinations_with_replacement(range(k), 2):
        cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    varies = np.diag(cov) > CONSTANT * mean ** 2
    return mean, cov * np.outer(varies, varies), np.array([row[f"cxy{i}"] for i in range(k)]) * varies


def _least_squares(row, k: int) -> tuple[float, np.ndarray, float]:
    """Intercept, coefficients and squared error of one group; missing where it can't be solved."""
    mean, cov, with_label = _centred(row, k)
    try:
        beta = min_norm_solve(cov, with_label)
    except np.linalg.LinAlgError:  # one ill-conditioned group must not stop the others
        return np.nan, np.full(k, np.nan), np.nan
    error = row["vy"] - 2 * beta @ with_label + beta @ cov @ beta
    return float(row["my"] - beta @ mean), beta, max(0.0, float(error) * row["n"])


def fit_moments(sums: DataFrame, k: int, min_rows: int = MIN_ROWS) -> DataFrame:
    """``sums`` of groups with enough rows, with their intercept, ``k`` coefficients b0, b1... and ``sse``, ``sst``.

    Coefficients are those of least norm where several fit alike.
    """
    fitted = ["intercept", *[f"b{i}" for i in range(k)], "sse"]

    def solve(frames):
        for frame in frames:
            solved = [_least_squares(row, k) for row in frame.to_dict("records")]
            values = pd.DataFrame([(a, *b, e) for a, b, e in solved], columns=fitted, dtype=float)
            yield pd.concat([frame.reset_index(drop=True), values], axis=1)

    schema = ", ".join(f"{name} {kind}" for name, kind in sums.dtypes) + "".join(f", {name} double" for name in fitted)
    return sums.where(F.col("n") >= min_rows).mapInPandas(solve, schema).withColumn("sst", F.col("vy") * F.col("n"))


def fit_ols(train: DataFrame, features: Sequence[str], label: str, group: str = "ticker",
            min_rows: int = MIN_ROWS) -> DataFrame:
    """Least squares with intercept per group; minimum-norm coefficients when singular."""
    fitted = fit_moments(moments(train, features, label, group), len(features), min_rows)
    return fitted.select(group, "intercept", F.col("n").alias("data_points"), *[f"b{i}" for i in range(len(features))])


def train_models(train: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL,
                 min_rows: int = MIN_ROWS) -> DataFrame:
    fitted = fit_ols(train, features, label, "ticker", min_rows)
    return fitted.select("ticker", "intercept",
                         *[F.col(f"b{i}").alias(COEF_NAMES.get(f, f"coef_{f}")) for i, f in enumerate(features)],
                         "data_points")


def _prediction(features: Sequence[str]):
    expr = F.col("intercept")
    for i, f in enumerate(features):
        expr = expr + F.col(f"b{i}") * F.col(f)
    return expr


def model_metrics(train: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL,
                  min_rows: int = MIN_ROWS) -> DataFrame:
    """In-sample MSE, RMSE, R2 and feature means and sample deviations per fitted ticker."""
    return metrics_from_moments(moments(train, features, label), features, min_rows)


def metrics_from_moments(sums: DataFrame, features: Sequence[str] = FEATURES, min_rows: int = MIN_ROWS) -> DataFrame:
    fitted = fit_moments(sums, len(features), min_rows)
    mse = F.col("sse") / F.col("n")
    spread = lambda i: F.sqrt(F.greatest(F.col(f"c{i}_{i}"), F.lit(0.0)) * F.col("n") / F.nullif(F.col("n") - 1, F.lit(0)))
    return fitted.select(
        "ticker", mse.alias("mse"), F.sqrt(mse).alias("rmse"),
        F.when(F.col("sst") != 0, 1 - F.col("sse") / F.col("sst")).alias("r2"),
        *[c for i, f in enumerate(features) for c in (F.col(f"mx{i}").alias(f"{f[2:]}_mean"), spread(i).alias(f"{f[2:]}_std"))],
        F.col("n").alias("data_points"))


EXACT_FIT = 1e-13  # a smaller share of the label's variance is rounding


def _inference_frame(frame: pd.DataFrame, k: int, terms: Sequence[str]) -> pd.DataFrame:
    rows = []
    for row in frame.to_dict("records"):
        n, sse, sst = int(row["n"]), row["sse"], row["sst"]
        mean, cov, _ = _centred(row, k)
        estimate = [row["intercept"], *[row[f"b{i}"] for i in range(k)]]
        xtx = np.empty((k + 1, k + 1))
        xtx[0, 0] = n
        xtx[0, 1:] = xtx[1:, 0] = n * mean
        xtx[1:, 1:] = n * (cov + np.outer(mean, mean))
        error, p_value, dof = [None] * (k + 1), [None] * (k + 1), n - k - 1
        if dof > 0 and sse > EXACT_FIT * sst and np.linalg.matrix_rank(xtx) == k + 1:
            inverse = np.linalg.inv(xtx)
            for i in range(k + 1):
                if (variance := sse / dof * inverse[i, i]) > 0:
                    error[i] = float(np.sqrt(variance))
                    p_value[i] = float(t_two_sided_p(estimate[i] / error[i], dof))
        r2 = None if sst == 0 else 1.0 - sse / sst
        rows += [(row["ticker"], term, estimate[i], error[i], p_value[i], r2, n) for i, term in enumerate(terms)]
    return pd.DataFrame(rows, columns=["ticker", "term", "estimate", "std_error", "p_value", "r2", "n"])


def ols_inference(train: DataFrame, features: Sequence[str], label: str, min_rows: int = MIN_ROWS) -> DataFrame:
    """Coefficients, standard errors, two-sided p-values and R2 per ticker and term."""
    return inference_from_moments(moments(train, features, label), features, min_rows)


def inference_from_moments(sums: DataFrame, features: Sequence[str], min_rows: int = MIN_ROWS) -> DataFrame:
    k, terms = len(features), ["intercept", *features]
    schema = "ticker string, term string, estimate double, std_error double, p_value double, r2 double, n bigint"
    return fit_moments(sums, k, min_rows).mapInPandas(
        lambda frames: (_inference_frame(frame, k, terms) for frame in frames), schema)


def add_days(spark: SparkSession, train: DataFrame, path: str, features: Sequence[str], label: str,
             day: str = "trade_date") -> DataFrame:
    """Store the moments of the days in ``train``, replacing those of the same days; returns all stored moments merged.

    A model is fitted to the result without reading the rows of earlier days again.
    """
    daily = moments(train, features, label, "ticker", day)
    (daily.repartition(day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day).parquet(path))
    return merge_moments(spark.read.parquet(path), len(features))


def predict(rows: DataFrame, models: DataFrame, features: Sequence[str] = FEATURES,
            clip: float = PREDICTION_CLIP) -> DataFrame:
    """Intercept plus dot product, clipped; NULL without a model or with a NULL feature."""
    coefs = models.select("ticker", "intercept",
                          *[F.col(COEF_NAMES.get(f, f"coef_{f}")).alias(f"b{i}") for i, f in enumerate(features)])
    raw = _prediction(features)
    w = Window.partitionBy("ticker").orderBy("trade_date")
    out = rows.join(coefs, "ticker", "left").withColumn("predicted", C.clip(raw, clip))
    return out.select("ticker", "trade_date", "predicted",
                      F.coalesce(F.lag("predicted").over(w), F.lit(0.0)).alias("predicted_yesterday"))


def feature_outliers(train: DataFrame, cols: Sequence[str] = (*FEATURES, LABEL), z: float = 3.0) -> DataFrame:
    """Per column: global mean, sample deviation and the count beyond z deviations."""
    stack = "stack({n}, {pairs}) as (column_name, value)".format(
        n=len(cols), pairs=", ".join(f"'{c}', cast({c} as double)" for c in cols))
    long = train.selectExpr(stack)
    stats = long.groupBy("column_name").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"))
    joined = long.join(F.broadcast(stats), "column_name")
    far = F.abs(F.col("value") - F.col("mean")) > z * F.col("stddev")
    counts = joined.groupBy("column_name").agg(F.count_if(F.coalesce(far, F.lit(False))).alias("n_outliers"))
    return stats.join(counts, "column_name").select("column_name", "mean", "stddev", "n_outliers")


def run_summary(audit: DataFrame, metrics: DataFrame) -> DataFrame:
    """Exactly one row: fitted and skipped tickers and mean R2."""
    counts = audit.agg(F.count_if(F.col("viable")).alias("n_fitted"),
                       F.count_if(~F.col("viable")).alias("n_skipped"))
    return counts.select("n_fitted", "n_skipped", metrics.agg(F.avg("r2")).scalar().alias("mean_r2"))


def fit_simple(rows: DataFrame, x: str = "x_sent", y: str = LABEL, drop_zero: bool = False,
               min_rows: int = 2, group: str = "ticker") -> DataFrame:
    """Slope and intercept of y on one feature per group; constant x gives slope 0."""
    data = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    if drop_zero:
        data = data.where((F.col(x) != 0) & (F.col(y) != 0))
    agg = data.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
                                  F.var_pop(x).alias("vx"), F.covar_pop(x, y).alias("cxy"))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0))
    return (agg.where(F.col("n") >= min_rows).withColumn("slope", slope)
            .select(group, "slope", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"), "n"))


def holdout_evaluate(rows: DataFrame, x: str = "x_sent", y: str = LABEL, seed: int = 42,
                     test_share: int = 5, min_rows: int = 5) -> DataFrame:
    """Repeatable hash split per ticker: fit on the larger part, score the held-out rows."""
    data = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col("ticker"), F.lit(":"), F.date_format("trade_date", "yyyy-MM-dd")))
    sizes = data.groupBy("ticker").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_rows)
    w = Window.partitionBy("ticker").orderBy(h)
    ranked = (data.join(sizes, "ticker")
              .withColumn("_rn", F.row_number().over(w))
              .withColumn("_test", F.col("_rn") <= F.ceil(F.col("_n") / test_share)))
    fitted = fit_simple(ranked.where(~F.col("_test")), x, y, min_rows=1)
    test = ranked.where(F.col("_test")).join(fitted.drop("n"), "ticker")
    test = test.withColumn("predicted", F.col("intercept") + F.col("slope") * F.col(x))
    wt = Window.partitionBy("ticker")
    err = F.col(y) - F.col("predicted")
    sse = F.sum(err * err).over(wt)
    sst = F.var_pop(y).over(wt) * F.count(F.lit(1)).over(wt)
    return test.select(
        "ticker", "trade_date", F.col(x).alias("x_sent"), F.col(y).alias("actual"), "predicted",
        F.when(sst != 0, 1 - sse / sst).alias("r2"), (sse / F.count(F.lit(1)).over(wt)).alias("mse"))


# --- expected-result statements (DuckDB) stating what the jobs above return ----------------------

def _model_rows_cte() -> str:
    from tickerflow.operators.ranking import _aligned_cte
    from tickerflow.operators.signals import _ANALYST_CTE, _RATING_CTE
    return _aligned_cte() + "," + _ANALYST_CTE + "," + _RATING_CTE + """,
model_rows AS (
  SELECT b.ticker, b.trade_date, b.next_ret AS y, CAST(r.rating_score AS DOUBLE) AS x_rating,
         s.analyst_score AS x_analyst, n.score AS x_sent
  FROM bar_returns b JOIN universe u USING (ticker)
  LEFT JOIN rating_one r ON r.symbol = b.ticker AND r.rating_date = b.trade_date
  LEFT JOIN analyst_scored s ON s.symbol = b.ticker AND s.fetch_date = b.trade_date
  LEFT JOIN news_scores n ON n.ticker = b.ticker AND n.date = b.trade_date
  WHERE u.kind = 'stock'
),
training AS (
  SELECT * FROM model_rows
  WHERE y IS NOT NULL AND x_rating IS NOT NULL AND x_analyst IS NOT NULL AND x_sent IS NOT NULL
    AND y BETWEEN -0.05 AND 0.05
)"""


MODEL_ROWS_SQL_CTE = _model_rows_cte()

TRAINING_ROWS_SQL = "WITH " + MODEL_ROWS_SQL_CTE + "\nSELECT * FROM training"
MODEL_ROWS_SQL = "WITH " + MODEL_ROWS_SQL_CTE + "\nSELECT * FROM model_rows"

TRAINING_DATA_AUDIT_SQL = "WITH " + MODEL_ROWS_SQL_CTE + """
SELECT ticker, count(*) AS n_rows, count(*) >= 10 AS viable FROM training GROUP BY ticker"""

FEATURE_OUTLIERS_SQL = "WITH " + MODEL_ROWS_SQL_CTE + """,
long_rows AS (
  SELECT 'x_rating' AS column_name, x_rating AS value FROM training UNION ALL
  SELECT 'x_analyst', x_analyst FROM training UNION ALL
  SELECT 'x_sent', x_sent FROM training UNION ALL
  SELECT 'y', y FROM training
),
stats AS (SELECT column_name, avg(value) AS mean, stddev_samp(value) AS stddev FROM long_rows GROUP BY column_name)
SELECT s.column_name, s.mean, s.stddev,
  count(*) FILTER (WHERE abs(l.value - s.mean) > 3 * s.stddev) AS n_outliers
FROM stats s JOIN long_rows l USING (column_name) GROUP BY s.column_name, s.mean, s.stddev"""

_SIMPLE_FIT = """
  SELECT ticker, CASE WHEN var_pop(x_sent) > 0 THEN covar_pop(x_sent, y) / var_pop(x_sent) ELSE 0.0 END AS slope,
    avg(y) - CASE WHEN var_pop(x_sent) > 0 THEN covar_pop(x_sent, y) / var_pop(x_sent) ELSE 0.0 END * avg(x_sent)
      AS intercept,
    count(*) AS n
  FROM {rows} GROUP BY ticker"""

FIT_GROUPED_SIMPLE_SQL = "WITH " + MODEL_ROWS_SQL_CTE + """,
simple_rows AS (SELECT * FROM model_rows WHERE x_sent IS NOT NULL AND y IS NOT NULL),
fits AS (""" + _SIMPLE_FIT.format(rows="simple_rows") + """)
SELECT * FROM fits WHERE n >= 2"""

HOLDOUT_EVALUATE_SQL = "WITH " + MODEL_ROWS_SQL_CTE + """,
simple_rows AS (
  SELECT *, count(*) OVER (PARTITION BY ticker) AS n_all,
    row_number() OVER (PARTITION BY ticker
                       ORDER BY md5('42:' || ticker || ':' || strftime(trade_date, '%Y-%m-%d'))) AS rn
  FROM model_rows WHERE x_sent IS NOT NULL AND y IS NOT NULL
),
split AS (SELECT *, rn <= ceil(n_all / 5.0) AS is_test FROM simple_rows WHERE n_all >= 5),
train_rows AS (SELECT * FROM split WHERE NOT is_test),
fits AS (""" + _SIMPLE_FIT.format(rows="train_rows") + """),
tested AS (
  SELECT s.ticker, s.trade_date, s.x_sent, s.y AS actual, f.intercept + f.slope * s.x_sent AS predicted
  FROM split s JOIN fits f USING (ticker) WHERE s.is_test
)
SELECT ticker, trade_date, x_sent, actual, predicted,
  CASE WHEN sum((actual - avg_a) ^ 2) OVER t = 0 THEN NULL
       ELSE 1 - sum((actual - predicted) ^ 2) OVER t / sum((actual - avg_a) ^ 2) OVER t END AS r2,
  sum((actual - predicted) ^ 2) OVER t / count(*) OVER t AS mse
FROM (SELECT *, avg(actual) OVER (PARTITION BY ticker) AS avg_a FROM tested)
WINDOW t AS (PARTITION BY ticker)"""

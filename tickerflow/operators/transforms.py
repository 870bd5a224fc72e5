"""General-purpose table steps used across the jobs.

Small, composable ``DataFrame -> DataFrame`` functions: universe and quality
filters, cleaning rules, schema conformance, incremental anti-joins,
lookups, keep-first deduplication and group-mean imputation.  Each is a
plain Spark expression or join, so Catalyst pushes filters and prunes
columns through them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.functions import columns as C

MIN_WORDS = 8
ZERO = 1e-12


def scan_table(spark: SparkSession, path: str, cols: Sequence[str] | None = None,
               where: Column | str | None = None) -> DataFrame:
    """Read a Parquet table, optionally projected and filtered (both pushed into the scan)."""
    df = spark.read.parquet(path)
    if where is not None:
        df = df.where(where)
    return df.select(*cols) if cols else df


def load_json_records(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON-lines records into a table; a declared schema avoids an inference pass."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def filter_universe(df: DataFrame, include: DataFrame | Iterable[str] | None = None,
                    exclude: Iterable[str] = (), col: str = "ticker") -> DataFrame:
    """Keep tracked symbols (a table joins as a semi join, a short list as ``isin``); drop named ones."""
    if isinstance(include, DataFrame):
        df = df.join(include.select(F.col("ticker").alias("_u")).distinct(), F.col(col) == F.col("_u"), "left_semi")
    elif include is not None:
        df = df.where(F.col(col).isin(list(include)))
    excluded = list(exclude)
    return df.where(~F.col(col).isin(excluded)) if excluded else df


def filter_quality(df: DataFrame, publishers: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Title present, at least ``min_words`` words, publisher on the (case-sensitive) allow-list."""
    return flag_quality(df, publishers, min_words).where("meets_quality").drop("meets_quality")


def flag_quality(df: DataFrame, publishers: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All rows, with ``meets_quality``: whether :func:`filter_quality` would keep the row."""
    allowed = publishers.select(F.col("publisher").alias("_p"), F.lit(True).alias("_listed")).distinct()
    meets = F.col("title").isNotNull() & (F.col("word_count") >= min_words) & F.col("_listed")
    return (df.join(allowed, F.col("publisher") == F.col("_p"), "left")
            .withColumn("meets_quality", F.coalesce(meets, F.lit(False))).drop("_p", "_listed"))


def filter_recent(df: DataFrame, ts_col: str, as_of: dt.date, days_back: int) -> DataFrame:
    """Rows dated on or after ``as_of - days_back`` (0 keeps the same day only)."""
    return df.where(F.to_date(F.col(ts_col)) >= F.date_sub(F.lit(as_of), days_back))


def filter_stories(df: DataFrame) -> DataFrame:
    """Rows whose type, lower-cased, is exactly 'story' (NULL type dropped)."""
    return df.where(F.lower(F.col("type")) == "story")


def drop_blank_keys(df: DataFrame, col: str = "ticker") -> DataFrame:
    """Drop NULL or white-space-only keys."""
    return df.where(F.col(col).rlike(r"(?U)\S"))


def drop_null_or_zero(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any column or a 0 (up to rounding) in any numeric column."""
    cols = list(cols or df.columns)
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if c in numeric:
            cond = cond & (F.abs(c) >= ZERO)
    return df.where(cond)


def sanitize_numeric(df: DataFrame, cols: Sequence[str], defaults: Mapping[str, float] | None = None) -> DataFrame:
    """Text that is not a number, NaN and +-inf become NULL; then per-column defaults."""
    out = df
    for c in cols:
        v = F.col(c).try_cast("double")
        out = out.withColumn(c, F.when(F.isnan(v) | (F.abs(v) == float("inf")), F.lit(None)).otherwise(v))
    return out.fillna(dict(defaults or {}))


def conform_schema(df: DataFrame, schema: T.StructType, renames: Mapping[str, str] | None = None,
                   constants: Mapping[str, object] | None = None, required: Sequence[str] = ()) -> DataFrame:
    """Rename, add constants or NULLs, cast and order columns as ``schema``; fail if a required column is absent."""
    renamed = df
    for old, new in (renames or {}).items():
        renamed = renamed.withColumnRenamed(old, new)
    missing = [c for c in required if c not in renamed.columns]
    if missing:
        raise ValueError(f"required columns absent: {missing}")
    consts = dict(constants or {})
    cols = []
    for field in schema.fields:
        if field.name in consts:
            cols.append(F.lit(consts[field.name]).cast(field.dataType).alias(field.name))
        elif field.name in renamed.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return renamed.select(*cols)


def anti_join_new(batch: DataFrame, target: DataFrame, keys: Sequence[str],
                  bound_col: str | None = None, partition_col: str | None = None) -> DataFrame:
    """Rows of ``batch`` whose key is not stored in ``target``.

    With ``bound_col``, the target is first limited to the batch's range of
    that column (usually a time), so Parquet statistics keep the scan of a
    long history small; with ``partition_col`` (the target's date partition
    column) the same range also prunes whole partitions. With an empty target
    nothing is looked up: Spark leaves out a join with a table that it knows to
    be empty, and the batch is not read for its range.
    """
    stored = target
    if bound_col and target.isEmpty():
        stored = target.limit(0)
    elif bound_col:
        lo, hi = batch.agg(F.min(bound_col)).scalar(), batch.agg(F.max(bound_col)).scalar()
        stored = stored.where(F.col(bound_col).between(lo, hi))
        if partition_col and partition_col in target.columns:
            stored = stored.where(F.col(partition_col).between(F.to_date(lo), F.to_date(hi)))
    return batch.join(stored.select(*keys).distinct(), list(keys), "left_anti")


def lookup_sector(df: DataFrame, tickers: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """Attach the ticker's sector; unmapped tickers read ``unknown``."""
    sectors = tickers.select(F.col("ticker").alias("_t"), F.col("sector").alias("stock_category"))
    out = df.join(sectors, F.col("ticker") == F.col("_t"), "left").drop("_t")
    return out.withColumn("stock_category", F.coalesce(F.col("stock_category"), F.lit(unknown)))


def attach_group_results(df: DataFrame, results: DataFrame, keys: Sequence[str],
                         fill: Mapping[str, object] | None = None) -> DataFrame:
    """Copy per-group results (one row per key) back onto detail rows; fill the unmatched."""
    return df.join(results, list(keys), "left").fillna(dict(fill or {}))


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key under a total ``order`` (``dropDuplicates`` would keep any row)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def ticker_daily_mean(df: DataFrame, col: str, out: str, keys: Sequence[str] = ("ticker", "day")) -> DataFrame:
    """Mean of ``col`` per (ticker, day) attached to each row (grouped aggregate joined back)."""
    means = df.groupBy(*keys).agg(F.avg(col).alias(out))
    return df.join(means, list(keys), "left")


def impute_group_mean(df: DataFrame, cols: Sequence[str], key: str = "ticker") -> DataFrame:
    """Missing values take their group's mean."""
    means = df.groupBy(key).agg(*[F.avg(c).alias(f"_m_{c}") for c in cols])
    out = df.join(means, key, "left")
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_m_{c}"))).drop(f"_m_{c}")
    return out


def union_feeds(frames: Sequence[DataFrame], tags: Sequence[str] | None = None, tag_col: str = "category") -> DataFrame:
    """Bag union by column name, optionally tagging each input."""
    out = None
    for i, frame in enumerate(frames):
        part = frame.withColumn(tag_col, F.lit(tags[i])) if tags else frame
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def first_ticker(col: Column) -> Column:
    """Trimmed text before the first comma; NULL reads ''."""
    return F.trim(F.substring_index(F.coalesce(col, F.lit("")), ",", 1))


def article_id(ticker: Column, ts: Column) -> Column:
    """Ticker, '_', then the time as yyyy-MM-dd_HH:mm:ss."""
    return F.concat(ticker, F.lit("_"), F.date_format(ts, "yyyy-MM-dd_HH:mm:ss"))


def sunday_week(ts: Column) -> Column:
    """Week 0-53 of the year, weeks starting on Sunday."""
    return F.floor((F.dayofyear(ts) + 7 - F.dayofweek(ts)) / 7).cast("int")


def open_to_close_pct(open_: Column, close: Column) -> Column:
    """(close - open) / open x 100, half-to-even at 2 decimals; NULL when undefined."""
    return F.rint(C.pct_change(close, open_) * 100) / 100

"""Small shared DataFrame helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last_key(cols: Sequence[str], descending: Sequence[str] = ()) -> list[Column]:
    """Sort key fields so that a struct ``min`` orders NULLs last.

    Spark compares structs field by field with NULL lowest; prefixing each
    column with ``isnull`` pushes NULLs to the end.  Columns named in
    ``descending`` are compared greatest first (NULL still last).
    """
    out: list[Column] = []
    for i, c in enumerate(cols):
        out.append(F.col(c).isNull().alias(f"_n{i}"))
        if c in descending:
            out.append(F.struct(F.col(c)).alias(f"_v{i}"))
        else:
            out.append(F.col(c).alias(f"_v{i}"))
    return out


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """One row per key: the row whose ``order`` struct is least.

    This is a hash aggregate (partial aggregation before the shuffle), so a
    hot key is reduced on the map side instead of being sorted in one task.
    """
    key_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    row = F.struct(key_struct.alias("_k"), F.struct(*[F.col(c) for c in payload]).alias("_p"))
    return (df.groupBy(*keys).agg(F.min(row).alias("_best"))
            .select(*keys, *[F.col("_best._p").getField(c).alias(c) for c in payload]))


def least_row(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the least row ordering every other column ascending, NULLs last."""
    rest = [c for c in df.columns if c not in keys]
    order = []
    for c in rest:
        order.append(F.col(c).isNull())
        order.append(F.col(c))
    return pick_one(df, keys, order, rest)


def in_universe(df: DataFrame, tickers: DataFrame, col: str = "ticker") -> DataFrame:
    """Rows whose ticker equals a tracked ticker exactly (semi join)."""
    universe = tickers.select(F.col("ticker").alias("_u")).distinct()
    return df.join(universe, F.col(col) == F.col("_u"), "left_semi")


def with_kind(df: DataFrame, tickers: DataFrame, col: str = "ticker") -> DataFrame:
    """Attach tickers.kind for an exactly equal ticker (inner join)."""
    kinds = tickers.select(F.col("ticker").alias("_t"), F.col("kind"))
    return df.join(kinds, F.col(col) == F.col("_t")).drop("_t")

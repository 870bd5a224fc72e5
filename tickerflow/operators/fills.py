"""Forward and backward fills of article-level columns per ticker, day by day.

A plain ``last(c, ignorenulls) OVER (PARTITION BY ticker ORDER BY ts)`` puts
all articles of a ticker into one task, which no setting can split. Here the
last and first value of each day are carried from day to day, on one row per
ticker and day, and only a day's articles are filled together. Articles are
dealt out once, by ticker and day. The result equals that of the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_ends(cols: Sequence[str], order: Sequence[str]) -> list[Column]:
    """Aggregates of a day's rows: the last and the first non-NULL value of each column."""
    at = F.struct(*[F.col(c) for c in order])
    value = {c: F.when(F.col(c).isNotNull(), F.struct(at.alias("at"), F.col(c).alias("v"))) for c in cols}
    return [f(v).getField("v").alias(f"_{name}_{c}") for c, v in value.items() for name, f in (("last", F.max), ("first", F.min))]


def carry_over_days(days: DataFrame, cols: Sequence[str], key: str = "ticker", day: str = "date",
                    backfill: bool = True) -> DataFrame:
    """:func:`day_ends` replaced by ``_carried_*``: what a row of the day takes if it and those before it have no value."""
    before = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = {c: F.last(f"_last_{c}", ignorenulls=True).over(before) for c in cols}
    if backfill:
        carried = {c: F.coalesce(v, F.first(f"_first_{c}", ignorenulls=True).over(whole)) for c, v in carried.items()}
    ends = [f"_{name}_{c}" for c in cols for name in ("last", "first")]
    return days.select("*", *[v.alias(f"_carried_{c}") for c, v in carried.items()]).drop(*ends)


def fill_within_days(df: DataFrame, cols: Sequence[str], key: str, day: str, order: Sequence[str]) -> DataFrame:
    """Each row takes its day's last value so far, or else what was carried to its day."""
    so_far = (Window.partitionBy(key, day).orderBy(*[F.col(c).asc_nulls_last() for c in order])
              .rowsBetween(Window.unboundedPreceding, 0))
    return df.withColumns({c: F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.col(f"_carried_{c}")) for c in cols}) \
        .drop(*[f"_carried_{c}" for c in cols])


def fill_both_ways(df: DataFrame, cols: Sequence[str], key: str = "ticker", day: str = "date",
                   order: Sequence[str] = ("publish_date", "unique_id"), backfill: bool = True) -> DataFrame:
    """Carry the last non-NULL value of each column forward, then (``backfill``) the first one to leading gaps.

    ``order`` begins with the time of a row, which never falls from one ``day``
    to the next; rows of one ticker must differ in ``order``.
    """
    # Dealt out before they are aggregated: a task seldom has two articles of a ticker's day beforehand.
    rows = df.repartition(key, day)
    days = carry_over_days(rows.groupBy(key, day).agg(*day_ends(cols, order)), cols, key, day, backfill)
    return fill_within_days(rows.join(days, [key, day], "left"), cols, key, day, order).select(*df.columns)

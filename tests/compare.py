"""Bag comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

from tests.conftest import LANDED


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).df()


def _canon(v, digits: int):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NaT:
        return "<null>"
    if isinstance(v, float):
        if math.isnan(v):
            return "<null>"
        r = round(v, digits)
        if r == int(r) and abs(r) < 1e15:
            return str(int(r))
        return f"{r:.{digits}f}"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return "<null>"
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        # Pandas turns DATE into midnight timestamps on one side only.
        return v.date().isoformat() if v.time() == dt.time() else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        items = v.tolist() if hasattr(v, "tolist") else v
        return "[" + ",".join(_canon(x, digits) for x in items) + "]"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    try:
        if pd.isna(v):
            return "<null>"
    except (TypeError, ValueError):
        pass
    return str(v)


def _close(a: tuple, b: tuple, digits: int) -> bool:
    """Whether rows agree but for the last digit of their fractions."""
    return all(x == y or "." in x and "." in y and _number(x) is not None and _number(y) is not None
               and abs(_number(x) - _number(y)) < 1.5 * 10 ** -digits for x, y in zip(a, b))


def _number(text: str) -> float | None:
    try:
        return float(text)
    except ValueError:
        return None


def canonical_rows(df: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_canon(v, digits) for v in rec))
    return sorted(rows)


def assert_same_bag(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 6) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = canonical_rows(actual, list(actual.columns), digits)
    e = canonical_rows(expected, list(expected.columns), digits)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    from collections import Counter
    extra, missing = Counter(a) - Counter(e), Counter(e) - Counter(a)
    # Equal values may lie on both sides of a rounding border.
    for row in list(extra.elements()):
        near = next((other for other in missing if _close(row, other, digits)), None)
        if near is not None:
            extra, missing = extra - Counter([row]), missing - Counter([near])
    assert not extra and not missing, (
        f"{sum(extra.values())} unexpected rows, {sum(missing.values())} missing rows; "
        f"unexpected {list(extra)[:2]}; missing {list(missing)[:2]}")

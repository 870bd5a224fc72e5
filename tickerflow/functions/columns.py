"""Column expressions: time handling, labels and score formulas.

Everything here is a native Spark expression, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feeds land their times as text in four layouts.  The first is already the
# desk's fixed UTC-7 wall clock; the other three are UTC.  Each layout is
# validated by one whole-text pattern; its fields then sit at fixed
# positions (1-based start, length) for year, month, day, hour, minute and
# second.
_PUBLISH_LAYOUTS = (
    (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$", ((7, 4), (1, 2), (4, 2), (12, 2), (15, 2), None), False),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)), True),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$", ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)), True),
    (r"^\d{8}T\d{6}$", ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2), (14, 2)), True),
)

DESK_OFFSET_HOURS = 7  # fixed UTC-7, no daylight saving


def _wall_clock(text: Column, positions) -> Column:
    parts = [F.lit(0) if p is None else F.substring(text, p[0], p[1]).cast("int") for p in positions]
    y, mo, d, h, mi, sec = parts
    # Spark would read second 60 as the next minute.
    return F.when(sec < 60, F.try_make_timestamp_ntz(y, mo, d, h, mi, sec.cast("decimal(16,6)")))


def parse_publish_time(text: Column) -> Column:
    """Publish text -> TIMESTAMP_NTZ on the fixed UTC-7 wall clock.

    Only whole-text matches of the four layouts parse; impossible dates,
    '', 'N/A' and NULL give NULL.
    """
    expr = None
    for pattern, positions, is_utc in _PUBLISH_LAYOUTS:
        value = _wall_clock(text, positions)
        if is_utc:
            value = value - F.expr(f"INTERVAL {DESK_OFFSET_HOURS} HOURS")
        expr = F.when(text.rlike(pattern), value) if expr is None else expr.when(text.rlike(pattern), value)
    return expr.otherwise(F.lit(None).cast("timestamp_ntz"))


def parse_wall_clock_seconds(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text -> TIMESTAMP_NTZ kept as written."""
    pattern, positions, _ = _PUBLISH_LAYOUTS[1]
    return F.when(text.rlike(pattern), _wall_clock(text, positions))


def parse_iso_date(text: Column) -> Column:
    """'yyyy-MM-dd' text -> DATE; anything else (or an impossible date) -> NULL."""
    pattern = r"^(\d{4})-(\d{2})-(\d{2})$"
    return F.when(text.rlike(pattern), F.try_to_date(text, "yyyy-MM-dd"))


def desk_to_utc(ts_ntz: Column) -> Column:
    """UTC-7 wall clock -> UTC wall clock (adds 7 hours)."""
    return ts_ntz + F.expr(f"INTERVAL {DESK_OFFSET_HOURS} HOURS")


def utc_instant_to_desk(ts: Column) -> Column:
    """A UTC instant (TIMESTAMP) -> fixed UTC-7 wall clock (TIMESTAMP_NTZ)."""
    # The session clock is pinned to UTC (see session.ensure_utc), so the
    # cast yields the UTC wall clock.
    return ts.cast("timestamp_ntz") - F.expr(f"INTERVAL {DESK_OFFSET_HOURS} HOURS")


def seconds_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts))


def round_to_quarter_hour(ts_ntz: Column, seconds: int = 900) -> Column:
    """Nearest quarter hour, halves up; 23:52:30 rolls into the next day."""
    day_start = F.date_trunc("day", ts_ntz).cast("timestamp_ntz")
    offset = F.floor((seconds_of_day(ts_ntz) + seconds // 2) / seconds) * seconds
    return F.timestamp_add("SECOND", offset.cast("long"), day_start)


def epoch_minute(ts_ntz: Column) -> Column:
    """Minutes since 1970-01-01 00:00 of a wall-clock value (zone free)."""
    return F.unix_date(F.to_date(ts_ntz)).cast("long") * 1440 + F.hour(ts_ntz) * 60 + F.minute(ts_ntz)


def week_index(d: Column) -> Column:
    """Saturday-to-Friday trading week number, continuous across years."""
    return F.floor((F.unix_date(d) - 2) / 7).cast("long")


def week_label(d: Column) -> Column:
    """ISO week of the date plus two days (the Saturday-start label)."""
    return F.weekofyear(F.date_add(d, 2)).cast("long")


def round9(c: Column) -> Column:
    """Round before comparing or ranking so summation noise cannot flip order."""
    return F.round(c, 9)


def pct_change(new: Column, old: Column) -> Column:
    """(new - old) / old x 100; NULL when undefined."""
    return F.try_divide(new - old, old) * 100


def sentiment_label5(x: Column) -> Column:
    return (F.when(x > 0.35, "Bullish").when(x > 0.15, "Somewhat-Bullish")
            .when(x >= -0.15, "Neutral").when(x >= -0.35, "Somewhat-Bearish")
            .otherwise("Bearish"))


def sentiment_class3(x: Column) -> Column:
    return (F.when(x.isNull(), "Unknown").when(x >= 0.4, "Bullish")
            .when(x >= -0.2, "Neutral").otherwise("Bearish"))


def rating_category(score: Column) -> Column:
    return (F.when(score == 5, "Great").when(score == 4, "Good").when(score == 3, "Neutral")
            .when(score == 2, "Bad").when(score == 1, "Worst").otherwise("Unknown"))


def valuation_status(target_score: Column) -> Column:
    """Target above price reads as 'Overvalued' - the desk's own convention."""
    return (F.when(target_score.isNull(), "Unknown").when(target_score > 3, "Overvalued")
            .when(target_score >= 0, "Slightly Overvalued")
            .when(target_score >= -3, "Slightly Undervalued").otherwise("Undervalued"))


def compare_status(cur: Column, prev: Column, up: str = "Upgrade", down: str = "Down Grade") -> Column:
    c, p = round9(cur), round9(prev)
    return (F.when(c.isNull() | p.isNull(), "Unknown").when(c > p, up)
            .when(c < p, down).otherwise("No Change"))


def analyst_score(sb: Column, b: Column, h: Column, s: Column, ss: Column) -> Column:
    """Vote-weighted 100/75/50/25/0 mean plus a coverage bonus of votes / 4."""
    votes = [F.coalesce(c, F.lit(0)) for c in (sb, b, h, s, ss)]
    n = votes[0] + votes[1] + votes[2] + votes[3] + votes[4]
    weighted = 100 * votes[0] + 75 * votes[1] + 50 * votes[2] + 25 * votes[3]
    return F.when(n != 0, weighted.cast("double") / n + n / 4.0)


def target_score(target: Column, price: Column) -> Column:
    """(target - price) / price x 100, NULL when undefined."""
    return F.when(price != 0, (target - price) / price * 100)


def parse_impact(reply: Column) -> Column:
    """First signed decimal of a model reply, truncated toward zero.

    No number, NULL, or a value outside [-10, 10] scores 0.
    """
    text = F.regexp_extract(reply, r"(-?\d+(\.\d+)?)", 1)
    value = F.when(text != "", text.try_cast("double"))
    # A double cast to bigint truncates toward zero: -7.9 -> -7.
    return (F.when(value.isNotNull() & (value >= -10) & (value <= 10), value)
            .otherwise(F.lit(0.0)).cast("long"))


def row_mean(*cols: Column) -> Column:
    """Mean of the non-NULL values among the given columns; NULL if none."""
    total = None
    count = None
    for c in cols:
        v = F.coalesce(c, F.lit(0.0))
        k = F.when(c.isNotNull(), 1).otherwise(0)
        total = v if total is None else total + v
        count = k if count is None else count + k
    return F.when(count > 0, total / count)


def clip(x: Column, bound: float) -> Column:
    """Limit to [-bound, bound]; NULL stays NULL."""
    return F.when(x.isNotNull(), F.greatest(F.least(x, F.lit(bound)), F.lit(-bound)))


# The same publish-time rule in DuckDB SQL, for the expected-result statements that
# check the jobs; ``{col}`` is the text column.
PUBLISH_TS_SQL = """CASE
  WHEN regexp_full_match({col}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}')
    THEN try_strptime({col}, '%m/%d/%Y %H:%M')
  WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
    THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') - INTERVAL 7 HOUR
  WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z')
    THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%SZ') - INTERVAL 7 HOUR
  WHEN regexp_full_match({col}, '\\d{{8}}T\\d{{6}}')
    THEN try_strptime({col}, '%Y%m%dT%H%M%S') - INTERVAL 7 HOUR
END"""

ISO_DATE_SQL = "CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"

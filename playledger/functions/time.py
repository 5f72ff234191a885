"""Epochs, calendar parts and chart windows.

All times are UTC wall clock stored as zoneless timestamps (timestamp_ntz), so
results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch accepted as a play time: 9999-12-31 23:59:59 UTC.
MAX_EPOCH = 253402300799

# Chart ranges and the trailing play window each one summarises.
RANGE_SPANS = {
    "short_term": ("days", 28),
    "medium_term": ("months", 6),
    "long_term": ("months", 12),
}

# Chart ranges in feed order (not alphabetical).
RANGE_ORDER = ["short_term", "medium_term", "long_term"]

_EPOCH0 = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_status(text) -> Column:
    """Classify an epoch text: 'no_date', 'not_integer', 'out_of_range' or 'ok'.

    A valid epoch is only ASCII digits with a value at most MAX_EPOCH; leading
    zeros are allowed. Decimals, exponents, signs and words are not integers.
    """
    t = _c(text)
    digits = t.rlike(r"^[0-9]+\z")
    stripped = F.ltrim(t, F.lit("0"))
    in_range = (F.length(stripped) < 12) | (
        (F.length(stripped) == 12) & (stripped <= F.lit(str(MAX_EPOCH)))
    )
    return (F.when(t.isNull(), F.lit("no_date"))
            .when(~digits, F.lit("not_integer"))
            .when(~in_range, F.lit("out_of_range"))
            .otherwise(F.lit("ok")))


def parse_epoch(text) -> Column:
    """Epoch seconds from text, or NULL when the text is not a valid epoch."""
    t = _c(text)
    stripped = F.ltrim(t, F.lit("0"))
    ok = t.rlike(r"^[0-9]+\z") & ((F.length(stripped) < 12) | (
        (F.length(stripped) == 12) & (stripped <= F.lit(str(MAX_EPOCH)))))
    return F.when(ok, F.when(stripped == "", F.lit(0)).otherwise(
        stripped.try_cast("bigint"))).cast("bigint")


def epoch_to_ts(uts) -> Column:
    """Epoch seconds to a zoneless UTC wall-clock timestamp."""
    return F.timestamp_add("SECOND", _c(uts), F.expr(_EPOCH0))


def ts_to_epoch(ts) -> Column:
    """Zoneless wall-clock timestamp back to epoch seconds."""
    t = _c(ts)
    days = F.datediff(F.to_date(t), F.lit(dt.date(1970, 1, 1)))
    secs = F.hour(t) * 3600 + F.minute(t) * 60 + F.floor(F.second(t)).cast("int")
    return (days.cast("bigint") * 86400 + secs).cast("bigint")


def epoch_of(value: dt.datetime | str) -> int:
    """Epoch seconds of a UTC wall-clock datetime (or 'YYYY-MM-DD HH:MM:SS')."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return int((value - dt.datetime(1970, 1, 1)).total_seconds())


def window_start_epoch(as_of: dt.datetime | str, time_range: str) -> int:
    """Start of the play window matching a chart range, as epoch seconds.

    28 days for short_term, 6 calendar months for medium_term and one calendar
    year for long_term, counted back from ``as_of``; the window has no upper
    bound. Month arithmetic clamps to the month's last day.
    """
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    unit, n = RANGE_SPANS[time_range]
    if unit == "days":
        start = as_of - dt.timedelta(days=n)
    else:
        m = as_of.month - 1 - n
        year, month = as_of.year + m // 12, m % 12 + 1
        import calendar
        day = min(as_of.day, calendar.monthrange(year, month)[1])
        start = as_of.replace(year=year, month=month, day=day)
    return epoch_of(start)


def window_start_date(end, time_range) -> Column:
    """First day of the play window of a chart range that ends where day ``end`` begins.

    NULL for a range without a window. Months clamp to their last day.
    """
    out = F.lit(None).cast("date")
    for name, (unit, n) in RANGE_SPANS.items():
        start = F.date_sub(_c(end), n) if unit == "days" else F.add_months(_c(end), -n)
        out = F.when(_c(time_range) == name, start).otherwise(out)
    return out


def calendar_parts(ts) -> dict[str, Column]:
    """Date, hour, year, month, day and weekday (Monday = 0) of a timestamp."""
    t = _c(ts)
    d = F.to_date(t)
    return {
        "date": d,
        "hour": F.hour(t).cast("int"),
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "weekday": F.weekday(d).cast("int"),
    }


def parse_added_at(text) -> Column:
    """ISO-8601 text to a zoneless timestamp of its wall-clock part.

    The zone suffix ('Z' or '+00:00') is ignored, as the source always sends UTC.
    """
    t = _c(text)
    wall = F.regexp_replace(t, "(Z|[+-][0-9]{2}:?[0-9]{2})$", "")
    return wall.try_cast("timestamp_ntz")
